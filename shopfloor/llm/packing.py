"""Packing documents into training sequences of a fixed size, in their order.

Tokens of a task's documents form one stream, which is cut into sequences. Dynamic
programming picks the cuts that cost least in total: the padding behind each sequence,
and a penalty for a cut that isn't at the end of a document, lower at the end of a
sentence than within one. The best start of a sequence is the least of the costs at all
cuts within its reach, which a monotone queue holds ready, so the time grows with the
number of possible cuts. A sequence as long as a power of two needs no padding.

Documents are packed where they are read, without a shuffle. A stream is planned in
stretches of bounded size; the cuts near the end of a stretch are chosen with the next.
Null text counts as empty; such a document has the end id only. Repeated rows are packed
each. A very long text is held as a whole, but its sequences are not. An empty table gives
an empty result.
"""

from __future__ import annotations

import json
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from shopfloor.llm.byte_bpe import tokenizer_path
from shopfloor.llm.documents import kept_by_worker, map_batches, read_documents, text_bytes, text_slices
from shopfloor.llm.token_files import TOKENIZER, WordEncoder

#: What a cut costs, in tokens of padding, within a sentence and at its end.
WITHIN_SENTENCE, AFTER_SENTENCE = 64, 8
#: Cuts within sentences are possible at so many places along a sequence.
PLACES = 16
#: Sequences of these lengths may stay as they are.
SHORTEST_UNPADDED = 64
#: Tokens planned together.
STRETCH = 500_000
SENTENCE_ENDS = [".", "!", "?", "...", "…", "。", "！", "？", "।"]
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def choose_cuts(places: list[int], penalties: list[int], size: int, last: bool) -> list[int]:
    """The cheapest way through ``places``, possible cuts in ascending order from 0 on,
    no two further apart than ``size``. With ``last`` it leads to the last place, else to
    the best one from which a sequence could reach beyond it."""
    unpadded = [2 ** k for k in range(size.bit_length()) if SHORTEST_UNPADDED <= 2 ** k < size]
    index = {place: i for i, place in enumerate(places)}
    # level: cost plus place, in whose order starts stay for any later end
    cost, came, level, queue = [0], [0], [0], deque([0])
    for i in range(1, len(places)):
        end = places[i]
        while places[queue[0]] < end - size:
            queue.popleft()
        start = queue[0]
        least = level[start] + size - end
        for length in unpadded:
            other = index.get(end - length)
            if other is not None and cost[other] < least:
                start, least = other, cost[other]
        least += penalties[i]
        cost.append(least)
        came.append(start)
        level.append(least + end)
        while queue and level[queue[-1]] >= least + end:
            queue.pop()
        queue.append(i)
    at = len(places) - 1
    if not last:
        at = min((i for i in range(at, -1, -1) if places[i] > places[-1] - size), key=cost.__getitem__)
    cuts = [places[at]]
    while at:
        at = came[at]
        cuts.append(places[at])
    return cuts[::-1]


class Packer:
    """Packs the documents of one task. ``stops`` and ``digits`` say which ids end a
    sentence, unless a digit follows."""

    def __init__(self, size: int, stops: np.ndarray, digits: np.ndarray, first_sequence: int):
        self.size, self.stops, self.digits, self.sequence = size, stops, digits, first_sequence
        self.held: list[tuple[int | None, bytes, int]] = []  # document, its ids, how many are packed
        self.tokens = 0

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        """Takes a document and gives the pieces that are final."""
        self.held.append((doc_id, ids, 0))
        self.tokens += len(ids) // 4
        if self.tokens >= STRETCH:
            yield from self._pack(last=False)

    def finish(self) -> Iterator[tuple]:
        """The remaining pieces."""
        if self.held:
            yield from self._pack(last=True)

    def _places(self, last: bool) -> tuple[list[int], list[int]]:
        penalty = np.full(self.tokens + 1, -1)
        penalty[::max(1, self.size // PLACES)] = WITHIN_SENTENCE
        if last:  # lets the last sequence do without padding
            tail = self.tokens - 2 ** np.arange(self.size.bit_length() - 1)
            penalty[tail[tail > 0]] = WITHIN_SENTENCE
        end = 0
        for _, ids, packed in self.held:
            own = np.frombuffer(ids, "<u4", offset=4 * packed)
            penalty[end + 1 + np.flatnonzero(self.stops[own[:-1]] & ~self.digits[own[1:]])] = AFTER_SENTENCE
            end += len(own)
            penalty[end] = 0
        places = np.flatnonzero(penalty >= 0)
        return places.tolist(), penalty[places].tolist()

    def _pack(self, last: bool) -> Iterator[tuple]:
        cuts = choose_cuts(*self._places(last), self.size, last)
        held, at, start = self.held, 0, 0  # start: where document ``at`` has its first unpacked id
        for begin, end in zip(cuts, cuts[1:]):
            while begin < end:
                doc_id, ids, packed = held[at]
                left = len(ids) // 4 - packed
                length = min(end - begin, left)
                yield (doc_id, packed, length, zlib.crc32(memoryview(ids)[4 * packed:4 * (packed + length)]),
                       len(ids) // 4, self.sequence, begin - start)
                begin += length
                held[at] = doc_id, ids, packed + length
                at += length == left
            start, self.sequence = end, self.sequence + 1
        self.held, self.tokens = held[at:], self.tokens - cuts[-1]


def pack(docs: DataFrame, end_id: int, size: int = 4096, path: str | None = None) -> DataFrame:
    """The pieces that ``docs`` are packed in: ``doc_id``; ``start``, the ids of the document
    before the piece; ``length``; ``ids_crc32``; ``doc_tokens``, the ids of the document
    with ``end_id`` behind them; ``sequence_id``; and ``offset``, where it begins there."""
    with open(path or tokenizer_path(TOKENIZER), encoding="utf-8") as file:
        definition = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = end_id.to_bytes(4, "little")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoder = kept_by_worker(("word encoder", shared.value), lambda: WordEncoder(shared.value))
        packer = Packer(size, *_marks(shared.value, encoder, end_id), TaskContext.get().partitionId() << 33)
        for batch in batches:
            for b in text_slices(batch):
                pieces = [p for doc_id, ids in zip(b.column("doc_id").to_pylist(), encoder.encode(text_bytes(b)))
                          for p in packer.add(doc_id, ids + end)]
                yield _columns(pieces)
        yield _columns(list(packer.finish()))

    return map_batches(docs.select("doc_id", "text"), PIECES, rows)


def _marks(definition: str, encoder: WordEncoder, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Which ids end a sentence, and which are digits."""
    model = json.loads(definition)["model"]
    most = max(end_id, encoder.mark, *model["vocab"].values()) + 2
    stops, digits = np.zeros(most, bool), np.zeros(most, bool)
    stops[[np.frombuffer(x, "<u4")[-1] for x in encoder.encode([x.encode() for x in SENTENCE_ENDS])]] = True
    digits[[i for token, i in model["vocab"].items() if token.removesuffix(model["end_of_word_suffix"]).isdecimal()]] = True
    return stops, digits


def _columns(pieces: list[tuple]) -> dict:
    return dict(zip([x.split(" ")[0] for x in PIECES.split(", ")], zip(*pieces) if pieces else [[]] * 7))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table in sequences of 4096 tokens, each document ended by id 2."""
    return pack(read_documents(spark, tables_dir), end_id=2)
