"""The documents table and what its operators share.

A document is a row with ``doc_id`` (bigint), ``text``, ``lang``, ``source`` and
``n_chars``. Any column may be null and rows may repeat. Operators select the
columns they need first, so further columns never clash with their own.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

#: Lower-cases A-Z and leaves every other byte of UTF-8 text as it is.
LOWER_ASCII = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table in a folder of Parquet tables."""
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def row_key(docs: DataFrame) -> Column:
    """A hash of all of a row's columns; with ``doc_id`` it finds the row again. Rows that
    share both are equal throughout, so any of them can stand for another."""
    def hashed(field: T.StructField) -> list[Column]:
        value = F.col("`" + field.name.replace("`", "``") + "`")
        # hashes pass over nulls and refuse maps
        return [value.isNull(), value.cast("string") if "map<" in field.dataType.simpleString() else value]

    return F.xxhash64(*[x for field in docs.schema.fields for x in hashed(field)]).alias("row_key")


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts of an Arrow batch as UTF-8; a null text is empty."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def map_batches(df: DataFrame, schema: str,
                rows: Callable[[Iterator[pa.RecordBatch]], Iterator[dict | pa.RecordBatch]]) -> DataFrame:
    """``mapInArrow`` for functions that yield columns by name."""
    arrow = _arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in rows(batches):
            yield pa.RecordBatch.from_arrays(
                [x if isinstance(x, pa.Array) else pa.array(x, type=f.type)
                 for f in arrow for x in [columns[f.name]]], schema=arrow)

    return df.mapInArrow(run, schema)


def _arrow_schema(schema: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
             "boolean": pa.bool_(), "binary": pa.binary(), "array<binary>": pa.list_(pa.binary()),
             "array<int>": pa.list_(pa.int32())}
    return pa.schema([(name, kinds[kind]) for name, kind in
                      (part.split(" ") for part in schema.split(", "))])


def text_slices(batch: pa.RecordBatch, most_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """A batch in slices of bounded text, at least one document each."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().cumsum()
    start = 0
    while start < len(batch):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + most_bytes, side="right")))
        yield batch.slice(start, end - start)
        start = end


@contextmanager
def many_small_objects():
    """Holds Python's search for circular references, which would go through all of a
    large table again and again while words are added."""
    enabled = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if enabled:
            gc.enable()


class WordTable(dict):
    """Values of words, worked out for all new ones of some texts at once. It starts
    anew beyond ``most`` words or ``most_bytes`` of them, so its memory stays bounded."""

    def __init__(self, values: Callable[[list], Iterable], known: dict | None = None,
                 most: int = 400_000, most_bytes: int = 32_000_000):
        super().__init__(known or {})
        self.values_of, self.known = values, known or {}
        self.most, self.most_bytes, self.bytes = most + len(self.known), most_bytes, 0

    def _make_room(self) -> None:
        if len(self) > self.most or self.bytes > self.most_bytes:
            self.clear()
            self.update(self.known)
            self.bytes = 0

    def look_up(self, texts: list[list]) -> list[list]:
        """The values of each text's words, none of which may be None. Every word is looked
        for once, which counts where the table is too large for the processor's caches."""
        self._make_room()
        found = [list(map(self.get, own)) for own in texts]
        new = list({word for own, values in zip(texts, found) for word, value in zip(own, values) if value is None})
        if not new:
            return found
        self.bytes += sum(map(len, new))
        values_of = dict(zip(new, self.values_of(new)))
        self.update(values_of)
        return [[values_of[word] if value is None else value for word, value in zip(own, values)]
                for own, values in zip(texts, found)]

    def admit(self, texts: Iterable[list]) -> None:
        """After this, each word of the texts has a value."""
        self._make_room()
        new = list(set().union(*texts).difference(self))
        self.bytes += sum(map(len, new))
        self.update(zip(new, self.values_of(new)))


_KEPT: dict = {}


def kept_by_worker(key, make: Callable):
    """``make()``, which a Python worker keeps for its next tasks until one asks for
    another ``key``. It holds one such object, so its memory stays bounded."""
    if _KEPT.get("key") != key:
        _KEPT.clear()
        _KEPT.update(key=key, value=make())
    return _KEPT["value"]


def frequent_words(docs: DataFrame, most: int) -> DataFrame:
    """``word``: about the ``most`` most frequent parts between spaces in all texts.

    Every task sums its words up in a sketch of bounded size, and only sketches are
    shuffled, never words: first those of a group of tasks meet, then the groups.
    """
    tracked = 4 * most
    return (docs.select(F.explode(F.split("text", " ")).alias("word"), (F.spark_partition_id() % 64).alias("group"))
            .where("word <> ''").groupBy("group").agg(F.expr(f"approx_top_k_accumulate(word, {tracked})").alias("s"))
            .groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(s, {tracked})").alias("s"))
            .select(F.explode(F.expr(f"approx_top_k_estimate(s, {most})")).alias("x")).select(F.col("x.item").alias("word")))


def take_rows(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as an operator takes them, with all their columns.

    ``judged`` has ``doc_id``, ``row_key``, ``repeats`` (how many rows carry both)
    and ``copies``, how many rows to take for all of these together.
    """
    marked = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), row_key(docs).alias("key"))

    def taken(rows: DataFrame, chosen: DataFrame) -> DataFrame:
        chosen = chosen.where("copies > 0").select(
            F.col("doc_id").alias("id_"), F.col("row_key").alias("key_"), F.col("copies").cast("long").alias("copies"))
        return (rows.join(chosen, F.col("id").eqNullSafe(F.col("id_")) & (F.col("key") == F.col("key_")))
                .select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*"))

    several = judged.where("repeats > 1")
    once = taken(marked, judged.where("repeats = 1"))
    if several.isEmpty():
        return once
    return once.unionByName(taken(marked.dropDuplicates(["id", "key"]), several))
