"""Byte-level BPE encoding and decoding by a file of merge ranks.

A split pattern cuts a text into pre-tokens. Each starts as single bytes, and the
neighbouring pair with the lowest rank merges again and again until no pair has
one; decoding joins the pieces' bytes.

The most frequent words of the whole corpus are encoded by Spark: a higher-order
function folds the merges over the byte array of each distinct word, with the
ranks as a literal map. Their ids reach every task as a table of fixed size; the
tasks encode the other words as they meet them and remember a bounded number.

Null text counts as empty and has no ids. Rows that repeat are answered alike. An
empty table gives an empty result.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.documents import WordTable, frequent_words, map_batches, read_documents, text_slices

RANKS = "byte_bpe_multi_50k.tiktoken"
#: How the rank files' pre-tokens are cut.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words that Spark encodes for all tasks, and their longest length in characters.
FREQUENT_WORDS, FREQUENT_CHARS = 8_000, 16
#: Parts of the literal rank map; a look-up reads one of them.
RANK_PARTS = 8_192

_APART = re.compile(r"\s (?:\s|$)")
_BEFORE_WORD = re.compile(r" (?=\S)")


def read_ranks(path: str) -> dict[bytes, int]:
    """Pieces and their ranks from a ``.tiktoken`` file: base64 and number by line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def tokenizer_path(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _rank_of(ranks: dict[bytes, int]):
    """A function from a piece to its rank or null. A piece's bytes are the code
    points of a string; its checksum says in which part of the map it is."""
    parts: list[dict[str, int]] = [{} for _ in range(RANK_PARTS)]
    for piece, rank in ranks.items():
        key = piece.decode("latin-1")
        parts[zlib.crc32(key.encode()) % RANK_PARTS][key] = rank
    literal = F.from_json(F.lit(json.dumps(parts)), "array<map<string,int>>")
    return lambda piece: F.get(literal, (F.crc32(piece) % RANK_PARTS).cast("int"))[piece]


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def merge_words(words: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``word`` and its ``ids``; each word is one pre-token."""
    rank = _rank_of(ranks)

    def merge(pieces: Column, _: Column) -> Column:
        pairs = F.zip_with(F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0))), F.slice(pieces, 2, F.size(pieces)),
                           lambda a, b: rank(F.concat(a, b)))

        def at(place: Column) -> Column:
            return F.when(place.isNull(), pieces).otherwise(F.concat(
                F.slice(pieces, 1, place - 1), F.array(F.concat(pieces[place - 1], pieces[place])),
                F.slice(pieces, place + 2, F.size(pieces))))

        lowest = _bound(pairs, lambda r: F.array_position(r, F.array_min(r)).cast("int"))
        return _bound(lowest, at)

    letters = F.split(F.decode(F.encode("word", "UTF-8"), "ISO-8859-1"), "")
    merged = F.aggregate(F.sequence(F.lit(1), F.greatest(F.size("letters"), F.lit(1))), F.col("letters"), merge)
    return (words.select("word", letters.alias("letters")).select("word", merged.alias("pieces"))
            .select("word", F.transform("pieces", rank).alias("ids")))


class ByteBpe:
    """Encodes and decodes texts; ``known`` has the ids of some words that follow a space."""

    def __init__(self, ranks: dict[bytes, int], known: dict[str, bytes] | None = None):
        coding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.ids_of = lambda text: array("I", coding.encode_ordinary(text)).tobytes()
        self.words = WordTable(lambda words: [self.ids_of(f" {x}") for x in words], known)
        self.pieces = {rank: piece for piece, rank in ranks.items()}

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text. No pre-token reaches over a space that a word follows
        or that follows a word, so texts are encoded in parts cut before such spaces."""
        parts = [(_BEFORE_WORD.split(x) if _APART.search(x) else x.split(" ")) for x in texts]
        self.words.admit(x[1:] for x in parts)
        for own in parts:
            yield np.frombuffer(self.ids_of(own[0]) + b"".join(map(self.words.__getitem__, own[1:])), np.uint32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids.tolist()))


def _coder(docs: DataFrame, path: str):
    """A function that makes the ``ByteBpe`` of a task."""
    ranks = read_ranks(path)
    words = (frequent_words(docs, FREQUENT_WORDS).where(F.col("word").rlike(r"^\p{L}+$") & (F.length("word") <= FREQUENT_CHARS))
             .select(F.concat(F.lit(" "), "word").alias("word")).repartition(16))
    known = {x.word[1:]: array("I", x.ids).tobytes() for x in merge_words(words, ranks).collect()}
    shared = docs.sparkSession.sparkContext.broadcast((ranks, known))
    return lambda: ByteBpe(*shared.value)


def _texts(b: pa.RecordBatch) -> list[str]:
    return [x or "" for x in b.column("text").to_pylist()]


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and ``n_tokens`` of each row."""
    coder = _coder(docs, path or tokenizer_path(RANKS))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        own = coder()
        for batch in batches:
            for b in text_slices(batch):
                ids = list(own.encode(_texts(b)))
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield {"doc_id": b.column("doc_id"), "n_tokens": np.diff(ends),
                       "ids": pa.ListArray.from_arrays(ends, np.concatenate(ids).astype(np.int32))}

    return map_batches(docs.select("doc_id", "text"), "doc_id long, ids array<int>, n_tokens long", rows)


def document_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of ids, the SHA-256 of the ids in decimal, joined by
    commas, and that of the bytes decoded from them."""
    docs = read_documents(spark, tables_dir)
    coder = _coder(docs, tokenizer_path(RANKS))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        own = coder()
        decimal = {rank: str(rank) for rank in own.pieces}
        for batch in batches:
            for b in text_slices(batch):
                out = {"doc_id": b.column("doc_id"), "n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
                for ids in own.encode(_texts(b)):
                    out["n_tokens"].append(len(ids))
                    listed = ",".join(map(decimal.__getitem__, ids.tolist()))
                    out["ids_sha256"].append(hashlib.sha256(listed.encode()).hexdigest())
                    out["decoded_sha256"].append(hashlib.sha256(own.decode(ids)).hexdigest())
                yield out

    return map_batches(docs.select("doc_id", "text"),
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", rows)
