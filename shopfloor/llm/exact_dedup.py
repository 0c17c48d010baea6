"""Exact de-duplication through a minimal perfect hash over repeated digests.

Texts are equal when they are identical after lower-casing A-Z. Digests that more
than one row carries go into an index: shards of a minimal perfect hash whose
slots hold the full digest and the locator of the row that stays. Every row then
looks its digest up; the stored digest is compared byte by byte, since a perfect
hash gives any foreign key a slot too. Rows that are no members are groups of
their own.

Null text counts as empty, so all null and empty texts are one group. A null
``doc_id`` ranks below every other. Rows that repeat in full count each, and one
of them stays. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.documents import (LOWER_ASCII, map_batches, read_documents, row_key, take_rows,
                                     text_bytes)
from shopfloor.sources.sinks import ensure_checkpoint_dir

#: Digests in one shard of the index, and rows that look up one copy of a shard.
SHARD_DIGESTS = 50_000
LOOKUP_ROWS = 200_000


class PerfectHash:
    """A minimal perfect hash over digests, by levels of collision-free bits.

    Each level hashes the keys left over into a bit array twice their number and
    keeps the bits that exactly one key hits; a key's slot is the rank of its bit.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks, before = [], 0
        for bits in levels:
            self.ranks.append(before + np.cumsum(bits, dtype=np.int64) - bits)
            before += int(bits.sum())

    @staticmethod
    def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        words = digests.view(np.uint64).reshape(-1, 4)
        mixed = words[:, level % 4] * np.uint64(2 * level + 0x9E3779B97F4A7C15) + words[:, (level + 1) % 4]
        return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, digests: np.ndarray) -> PerfectHash:
        """``digests``: distinct rows of 32 bytes."""
        levels = []
        while len(digests):
            at = cls._place(digests, len(levels), 2 * len(digests))
            hits = np.bincount(at, minlength=2 * len(digests))
            levels.append(hits == 1)
            digests = digests[hits[at] > 1]
        return cls(levels)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest; -1 for some that aren't in the hash."""
        slot, left = np.full(len(digests), -1, np.int64), np.arange(len(digests))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            at = self._place(digests[left], level, len(bits))
            hit = bits[at]
            slot[left[hit]] = ranks[at[hit]]
            left = left[~hit]
        return slot

    def dump(self) -> list[bytes]:
        return [len(x).to_bytes(8, "little") + np.packbits(x).tobytes() for x in self.levels]

    @classmethod
    def load(cls, parts: list[bytes]) -> PerfectHash:
        return cls([np.unpackbits(np.frombuffer(x, np.uint8, offset=8),
                                  count=int.from_bytes(x[:8], "little")).astype(bool) for x in parts])


def _rows(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint8).reshape(-1, 32)


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row_key``, ``digest`` (SHA-256 of the normalised text) and
    ``repeats``, the number of rows that agree in all three."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for b in batches:
            yield {"doc_id": b.column("doc_id"), "row_key": b.column("row_key"),
                   "digest": [hashlib.sha256(x.translate(LOWER_ASCII)).digest() for x in text_bytes(b)]}

    return (map_batches(docs.select("doc_id", "text", row_key(docs)),
                        "doc_id long, row_key long, digest binary", rows)
            .groupBy("doc_id", "row_key", "digest").agg(F.count(F.lit(1)).alias("repeats")))


def build_index(winners: DataFrame, shards: int) -> DataFrame:
    """Index rows (``shard``, ``hash``, ``digests``, ``locators``) over ``winners``:
    distinct ``digest`` with ``keep_id``, ``keep_key`` and ``copies``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for shard, t in _by_shard(batches):
            digests = _rows(t.column("digest").to_pylist())
            found = PerfectHash.build(digests)
            slot = found.slots(digests)
            keep = t.column("keep_id")
            locators = np.zeros((4, len(slot)), np.int64)
            for line, x in zip(locators, (keep.fill_null(0), keep.is_valid().cast(pa.int64()),
                                          t.column("keep_key"), t.column("copies"))):
                line[slot] = x.to_numpy()
            ordered = np.empty_like(digests)
            ordered[slot] = digests
            yield {"shard": [shard], "hash": [found.dump()], "digests": [ordered.tobytes()],
                   "locators": [locators.tobytes()]}

    return map_batches(winners.withColumn("shard", _shard(shards)).repartition("shard")
                       .sortWithinPartitions("shard"),
                       "shard long, hash array<binary>, digests binary, locators binary", rows)


def _shard(shards: int):
    return F.pmod(F.xxhash64("digest"), F.lit(shards))


def _by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Tables of one shard each, from batches sorted by shard."""
    held: list[pa.RecordBatch] = []
    for b in batches:
        shard = b.column("shard").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1), len(shard)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                if held and held[0].column("shard")[0].as_py() != shard[start]:
                    yield held[0].column("shard")[0].as_py(), pa.Table.from_batches(held)
                    held = []
                held.append(b.slice(start, end - start))
    if held:
        yield held[0].column("shard")[0].as_py(), pa.Table.from_batches(held)


def look_up(digests: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """``digests`` with ``keep_id``, ``keep_key`` and ``copies`` from the index, all
    null for rows whose digest it doesn't hold.

    A shard that many rows ask for is copied, so that hot digests spread over as
    many tasks as their rows need.
    """
    names, asked = digests.columns, digests.withColumn("shard", _shard(shards))
    spread = asked.groupBy("shard").agg(
        F.ceil(F.sum(F.lit(1)) / LOOKUP_ROWS).cast("long").alias("spread"))
    none = {f"i_{c}": F.lit(None).cast(t) for c, t in
            (("hash", "array<binary>"), ("digests", "binary"), ("locators", "binary"))}
    requests = asked.join(spread, "shard").select(
        "shard", F.pmod(F.xxhash64("doc_id", "row_key"), "spread").alias("part"),
        F.lit(1).alias("kind"), *names, *[v.alias(k) for k, v in none.items()])
    slots = index.join(spread, "shard").select(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("spread") - 1)).alias("part"),
        F.lit(0).alias("kind"), *[F.lit(None).cast(digests.schema[c].dataType).alias(c) for c in names],
        *[F.col(k[2:]).alias(k) for k in none])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        shard, found, held, locators = None, None, None, None
        for b in batches:
            for t in _runs(b):
                if t.column("kind")[0].as_py() == 0:
                    shard = t.column("shard")[0].as_py()
                    found = PerfectHash.load(t.column("i_hash")[0].as_py())
                    held = _rows([t.column("i_digests")[0].as_py()])
                    locators = np.frombuffer(t.column("i_locators")[0].as_py(), np.int64).reshape(4, -1)
                    continue
                out = {c: t.column(c) for c in names}
                if t.column("shard")[0].as_py() != shard:
                    yield out | {c: pa.nulls(len(t), pa.int64()) for c in ("keep_id", "keep_key", "copies")}
                    continue
                own = _rows(t.column("digest").to_pylist())
                slot = found.slots(own)
                member = (slot >= 0) & (held[slot] == own).all(axis=1)
                keep_id, valid, keep_key, copies = locators[:, slot]
                yield out | {"keep_id": pa.array(keep_id, mask=~(member & (valid == 1))),
                             "keep_key": pa.array(keep_key, mask=~member),
                             "copies": pa.array(copies, mask=~member)}

    return map_batches(requests.unionByName(slots).repartition("shard", "part")
                       .sortWithinPartitions("shard", "part", "kind"),
                       "doc_id long, row_key long, digest binary, repeats long, "
                       "keep_id long, keep_key long, copies long", rows)


def _runs(b: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of one shard and kind; an index row is a slice of its own."""
    shard, kind = b.column("shard").to_numpy(), b.column("kind").to_numpy()
    new = (np.diff(shard) != 0) | (np.diff(kind) != 0) | (kind[1:] == 0)
    cuts = [0, *(np.flatnonzero(new) + 1), len(shard)]
    return (b.slice(s, e - s) for s, e in zip(cuts, cuts[1:]) if e > s)


def judge_copies(docs: DataFrame) -> DataFrame:
    """For each distinct ``doc_id`` and text: the row of its group that stays
    (``keep_id``, ``keep_key``), ``group_size``, ``repeats`` and ``kept``."""
    ensure_checkpoint_dir(docs.sparkSession)
    digests = text_digests(docs).checkpoint()
    winners = (digests.groupBy("digest")
               .agg(F.max(F.struct("doc_id", "row_key")).alias("last"), F.sum("repeats").alias("copies"))
               .where("copies > 1")
               .select("digest", F.col("last.doc_id").alias("keep_id"),
                       F.col("last.row_key").alias("keep_key"), "copies")).checkpoint()
    shards = winners.count() // SHARD_DIGESTS + 1
    found = look_up(digests, build_index(winners, shards), shards)
    member = F.col("copies").isNotNull()
    return found.select(
        "doc_id", "row_key", "digest", "repeats",
        F.when(member, F.col("keep_id")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.coalesce("copies", "repeats").alias("group_size"),
        (~member | (F.col("keep_id").eqNullSafe(F.col("doc_id"))
                    & (F.col("keep_key") == F.col("row_key")))).alias("kept"))


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document, dropped ones too: ``doc_id``, ``keep_id`` (the row of
    its group that stays, the one with the largest id), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text."""
    return (judge_copies(docs)
            .withColumn("nth", F.explode(F.sequence(F.lit(1).cast("long"), F.col("repeats"))))
            .select("doc_id", "keep_id", "group_size", (F.col("kept") & (F.col("nth") == 1)).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    return take_rows(docs, judge_copies(docs).withColumn("copies", F.col("kept").cast("int")).checkpoint())


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``exact_copies`` of the documents table."""
    return exact_copies(read_documents(spark, tables_dir))
