"""Near-duplicates by SimHash, linked through a Gray-order hierarchical index.

A document's fingerprint has a bit set where more than half of its word shingles'
hashes have it. Two fingerprints link when they differ in few bits, and documents
that a chain of links joins are one group.

Fingerprints that differ in at most ``k`` bits agree in at least one of ``k + 1``
blocks of bits, so each is dealt out by the pattern of each block. A block pattern
that many fingerprints share is divided again by the blocks of its other bits,
until the parts are small; nothing is cut off. Within a part, fingerprints are
sorted by Gray rank, which puts similar ones side by side. Runs of neighbours
become nodes that keep the bits all of them share, and nodes of nodes above them.
A search walks down from the top, adds up the bits in which it differs from each
node's pattern, and drops a whole group as soon as that is more than ``k``.

Null text counts as empty. Texts without words have fingerprint zero, which links
like any other. Null ids are never a group's id unless it has no other. Rows that
repeat are of one group. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.documents import (LOWER_ASCII, map_batches, read_documents, row_key, take_rows,
                                     text_bytes)
from shopfloor.operators.components import connected_components
from shopfloor.operators.lookup import join_single
from shopfloor.sources.sinks import ensure_checkpoint_dir

HASH_SEED = 42
#: Fingerprints with one block pattern beyond which it is divided again.
PART_ROWS = 4_096
#: Fingerprints that a task indexes at once, children of a node, and searches at a time.
INDEX_ROWS, FANOUT, SEARCHES = 500_000, 16, 2_048


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the XXH64 hashes of all word shingles, repeats included."""
    words = text.translate(LOWER_ASCII).split()
    if not words:
        return 0
    hashed = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return hashed(b" ".join(words), HASH_SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    n, ones = len(words) - shingle + 1, np.zeros(64, np.int64)
    hashes = np.fromiter((hashed(x, HASH_SEED) for x in shingles), np.uint64, n)
    for start in range(0, n, 4_096):
        part = hashes[start:start + 4_096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, ``row_key`` and ``fingerprint`` (64 bits as a bigint) of each row."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for b in batches:
            found = np.array([fingerprint(x, shingle) for x in text_bytes(b)], np.uint64)
            yield {"doc_id": b.column("doc_id"), "row_key": b.column("row_key"),
                   "fingerprint": pa.array(found.view(np.int64))}

    return map_batches(docs.select("doc_id", "text", row_key(docs)),
                       "doc_id long, row_key long, fingerprint long", rows)


def _blocks(bits: list[int], k: int) -> list[list[int]]:
    return [bits[i * len(bits) // (k + 1):(i + 1) * len(bits) // (k + 1)] for i in range(k + 1)]


def _mask(bits: list[int]) -> int:
    mask = sum(1 << b for b in bits)
    return mask - (1 << 64) if mask >> 63 else mask


def deal_out(distinct: DataFrame, k: int, part_rows: int = PART_ROWS) -> DataFrame:
    """``mask``, ``pattern`` and ``fingerprint``: the parts in which any two
    fingerprints that differ in at most ``k`` bits meet at least once."""
    parts, level, paths = [], distinct.select("fingerprint"), {0: []}
    while True:
        finer = {old: [_mask(fixed + block) for block in _blocks([b for b in range(64) if b not in fixed], k)]
                 for old, fixed in paths.items()}
        paths = {_mask(fixed + block): fixed + block for fixed in paths.values()
                 for block in _blocks([b for b in range(64) if b not in fixed], k)}
        choose = F.array(*[F.lit(m) for m in finer[0]]) if 0 in finer else _choice(finer)
        dealt = level.select(F.explode(choose).alias("mask"), "fingerprint").select(
            "mask", F.col("mask").bitwiseAND(F.col("fingerprint")).alias("pattern"), "fingerprint")
        full = (dealt.groupBy("mask", "pattern").count().where(F.col("count") > part_rows)
                .select("mask", "pattern").checkpoint())
        few_bits_left = min(64 - len(x) for x in paths.values()) < part_rows.bit_length()
        if few_bits_left or full.isEmpty():
            parts.append(dealt)
            break
        parts.append(dealt.join(full, ["mask", "pattern"], "left_anti"))
        level = dealt.join(full, ["mask", "pattern"], "left_semi").select("mask", "fingerprint")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _choice(finer: dict[int, list[int]]) -> Column:
    """The finer masks of a row's mask."""
    pairs = [x for old, new in finer.items() for x in (F.lit(old), F.array(*[F.lit(m) for m in new]))]
    return F.create_map(*pairs)[F.col("mask")]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each 64-bit word in Gray order."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Fingerprints in runs of one part each, sorted by Gray rank, under a tree of
    the bits that neighbours share."""

    def __init__(self, parts: np.ndarray, codes: np.ndarray):
        """``parts``: ascending number of each fingerprint's part; in it ``codes`` are sorted."""
        self.codes, self.levels = codes, []
        owner, both, either = parts, codes, codes
        while True:
            new = np.r_[True, owner[1:] != owner[:-1]]
            first = np.flatnonzero(new)
            place = np.arange(len(owner)) - np.repeat(first, np.diff(np.r_[first, len(owner)]))
            starts = np.flatnonzero(place % FANOUT == 0)
            both, either = np.bitwise_and.reduceat(both, starts), np.bitwise_or.reduceat(either, starts)
            self.levels.append((np.r_[starts, len(owner)], ~(both ^ either), both))
            owner = owner[starts]
            if len(np.unique(owner)) == len(owner):
                break
        self.top = np.searchsorted(owner, parts)
        own, above = [], None
        for starts, shared, pattern in reversed(self.levels):
            fresh = shared if above is None else shared & ~np.repeat(above[1], np.diff(above[0]))
            own.append((starts, fresh, pattern))
            above = (starts, shared)
        self.levels = own

    def pairs(self, asked: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the ``asked`` fingerprints and of later ones within ``k`` bits."""
        who, node, apart = asked, self.top[asked], np.zeros(len(asked), np.int64)
        for starts, shared, pattern in self.levels:
            apart = apart + np.bitwise_count((self.codes[who] ^ pattern[node]) & shared[node])
            near = apart <= k
            who, node, apart = who[near], node[near], apart[near]
            n = starts[node + 1] - starts[node]
            child = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(starts[node], n)
            who, node, apart = np.repeat(who, n), child, np.repeat(apart, n)
        near = node > who
        who, node = who[near], node[near]
        near = np.bitwise_count(self.codes[who] ^ self.codes[node]) <= k
        return who[near], node[near]


def _root(root: np.ndarray, x: np.ndarray) -> np.ndarray:
    x = root[x]
    while not np.array_equal(up := root[x], x):
        x = up
    return x


def link_parts(mask: np.ndarray, pattern: np.ndarray, codes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is within ``k`` bits in a part, one for each fingerprint
    at most instead of all pairs."""
    order = np.lexsort((gray_rank(codes), pattern, mask))
    mask, pattern, codes = mask[order], pattern[order], codes[order]
    new = np.r_[True, (mask[1:] != mask[:-1]) | (pattern[1:] != pattern[:-1])]
    part = np.cumsum(new) - 1
    several = np.bincount(part)[part] > 1
    part, codes = part[several], codes[several]
    root = np.arange(len(codes))
    if len(codes):
        index = GrayIndex(part, codes)
        for start in range(0, len(codes), SEARCHES):
            a, b = index.pairs(np.arange(start, min(start + SEARCHES, len(codes))), k)
            while len(a):
                ra, rb = _root(root, a), _root(root, b)
                apart = ra != rb
                a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
                np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
    top = _root(root, np.arange(len(codes)))
    linked = top != np.arange(len(codes))
    return codes[linked], codes[top[linked]]


def near_links(distinct: DataFrame, k: int, part_rows: int = PART_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``k`` bits."""
    def solve(held: list[pa.RecordBatch]) -> dict:
        t = pa.Table.from_batches(held)
        a, b = link_parts(*(t.column(c).to_numpy() for c in ("mask", "pattern")),
                          t.column("fingerprint").to_numpy().view(np.uint64), k)
        return {"a": pa.array(a.view(np.int64)), "b": pa.array(b.view(np.int64))}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        held, n = [], 0
        for b in batches:
            if n >= INDEX_ROWS:
                last = tuple(held[-1].column(c)[-1] for c in ("mask", "pattern"))
                same = (b.column("mask").to_numpy() == last[0].as_py()) & (b.column("pattern").to_numpy() == last[1].as_py())
                end = int(np.argmin(same)) if not same.all() else len(b)
                held.append(b.slice(0, end))
                b = b.slice(end)
                if len(b):
                    yield solve(held)
                    held, n = [], 0
            held.append(b)
            n += len(b)
        if n:
            yield solve(held)

    return map_batches(deal_out(distinct, k, part_rows).repartition("mask", "pattern")
                       .sortWithinPartitions("mask", "pattern"), "a long, b long", rows)


def fingerprint_groups(prints: DataFrame, k: int) -> DataFrame:
    """``fingerprint`` and ``component_id``, the smallest id among the documents that
    links join with it, for each distinct fingerprint."""
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(near_links(distinct, k)).withColumnRenamed("node", "fingerprint")
    grouped = (distinct.join(roots, "fingerprint", "left")
               .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))).checkpoint()
    least = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return join_single(grouped, least, "root").select("fingerprint", "root", "component_id").checkpoint()


def near_duplicates(docs: DataFrame, shingle: int = 3, k: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of each row:
    documents whose fingerprints differ in at most ``k`` bits, or that a chain of
    such pairs joins, share a component."""
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    return (prints.join(fingerprint_groups(prints, k), "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, k: int = 2) -> DataFrame:
    """``docs`` with one row of each group, the one with the smallest id."""
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    rows = (prints.groupBy("doc_id", "row_key", "fingerprint").agg(F.count(F.lit(1)).alias("repeats"))
            .join(fingerprint_groups(prints, k), "fingerprint"))
    row = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_key")
    first = rows.groupBy("root").agg(F.min(row).alias("first"))
    judged = join_single(rows, first, "root").select("doc_id", "row_key", "repeats", (row == F.col("first")).cast("int").alias("copies"))
    return take_rows(docs, judged.checkpoint())


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``near_duplicates`` of the documents table, by 3-word shingles and 2 bits."""
    return near_duplicates(read_documents(spark, tables_dir))
