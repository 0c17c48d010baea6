"""Language identification by interpolated Kneser-Ney character models.

Each language has a model of the letters in its words, learned from labelled
documents. All models lie in one pair of arrays: sorted hashes of letter sequences
and, for each, one value per language. A text's language is the one with the
lowest cross-entropy per letter. Documents set aside in training calibrate the
score and the limit beyond which a text looks like none of the languages.

Labelled documents are sampled: ``SAMPLE_DOCUMENTS`` of each language at most, and of
each its first ``SAMPLE_CHARS`` characters. Three fifths teach the models, the others
calibrate. A null text or one
without letters is ``und`` with score 0, and so is every text if no document is
labelled. Rows that repeat are answered alike. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shopfloor.llm.documents import (WordTable, map_batches, read_documents, row_key, take_rows,
                                     text_bytes, text_slices)
from shopfloor.sources.sinks import ensure_checkpoint_dir

SAMPLE_DOCUMENTS, SAMPLE_CHARS = 500, 50_000
#: Letters in the longest sequence counted, and letters that any text may contain.
ORDER, ALPHABET = 4, 2_000
UNKNOWN = "und"

_NO_LETTERS = re.compile(r"[\W\d_]+")
#: The same where marks, such as the vowel signs of many scripts, belong to the letter before.
_NO_MARKED_LETTERS = regex.compile(r"^\p{M}+|(?:[\W\d_]\p{M}*)+")
_FACTOR = 0x9E3779B97F4A7C15


def letters(word: bytes) -> str:
    """The lower-case letters of a word, other characters as single spaces around
    and between them; empty if there are none."""
    pattern = _NO_LETTERS if word.isascii() else _NO_MARKED_LETTERS
    found = pattern.sub(" ", word.decode().lower()).strip()
    return f" {found} " if any(map(str.isalpha, found)) else ""


@dataclass
class Sequences:
    """Every letter sequence of some words, by order: ``grams[n - 1]`` has the hash of
    the ``n`` characters that end at each position, ``full[n - 1]`` whether the word
    has so many, ``begins[n - 1]`` whether they start with its first."""

    word: np.ndarray
    grams: list[np.ndarray]
    full: list[np.ndarray]
    begins: list[np.ndarray]

    @classmethod
    def of(cls, words: list[str]) -> Sequences:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        word = np.repeat(np.arange(len(words)), lengths)
        place = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        grams, full, begins = [], [], []
        for n in range(ORDER):
            shifted = np.r_[np.zeros(min(n, len(codes)), np.uint64), codes[:max(0, len(codes) - n)]]
            grams.append((grams[-1] if n else np.uint64(0)) + shifted * np.uint64(pow(_FACTOR, n, 1 << 64)))
            full.append(place >= n)
            begins.append(place == n)
        return cls(word, grams, full, begins)


def _key(grams: np.ndarray, n: int, context: bool) -> np.ndarray:
    """Distinct hashes for sequences of each length, as such and as contexts."""
    mixed = (grams + np.uint64(2 * n + context)) * np.uint64(_FACTOR)
    return mixed ^ (mixed >> np.uint64(31))


class CharacterModels:
    """Kneser-Ney models of several languages in sorted hash arrays.

    ``values[i, l]`` belongs to ``keys[i]`` in language ``l``: for a sequence its own
    discounted probability, for a context the weight of the shorter sequences.
    """

    def __init__(self, languages: list[str], keys: np.ndarray, values: np.ndarray):
        self.languages, self.keys, self.values = languages, keys, values

    @classmethod
    def fit(cls, counts: dict[str, dict[str, int]]) -> CharacterModels:
        """``counts``: by language, how often each of its words occurs."""
        languages, keys, values, owner = sorted(counts), [], [], []
        for at, language in enumerate(languages):
            words = list(counts[language])
            weight = np.fromiter(counts[language].values(), np.int64, len(words))
            for key, value in cls._parts(Sequences.of(words), weight):
                keys.append(key)
                values.append(value)
                owner.append(np.full(len(key), at))
        unique, place = np.unique(np.concatenate(keys), return_inverse=True)
        table = np.zeros((len(unique), len(languages)), np.float32)
        table[place, np.concatenate(owner)] = np.concatenate(values)
        return cls(languages, unique, table)

    @staticmethod
    def _parts(s: Sequences, weight: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        seen = s.full[1]  # a word's first position is its context only
        for n in range(ORDER):
            at = seen & s.full[n]
            grams, first = np.unique(s.grams[n][at], return_index=True)
            often = np.bincount(np.searchsorted(grams, s.grams[n][at]), weight[s.word[at]], len(grams))
            if n < ORDER - 1:  # count what can stand before, where anything can
                longer = np.unique(s.grams[n + 1][seen & s.full[n + 1]], return_index=True)[1]
                ends = s.grams[n][seen & s.full[n + 1]][longer]
                before = np.bincount(np.searchsorted(grams, ends), minlength=len(grams))
                often = np.where(s.begins[n][at][first], often, before)
            context = np.r_[np.uint64(0), s.grams[n - 1][:-1]][at][first] if n else np.zeros(len(grams), np.uint64)
            contexts, place = np.unique(context, return_inverse=True)
            total, kinds = np.bincount(place, often), np.bincount(place)
            once, twice = (often == 1).sum(), (often == 2).sum()
            discount = min(0.95, max(0.1, once / max(1, once + 2 * twice)))
            yield _key(grams, n, False), (often - discount).clip(0) / total[place]
            yield _key(contexts, n, True), discount * kinds / total

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, back = np.unique(keys, return_inverse=True)
        at = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return at[back], (self.keys[at] == keys)[back]

    def entropies(self, words: list[str]) -> np.ndarray:
        """For each word, its letters' number and negative log-likelihood by language."""
        out = np.zeros((len(words), 1 + len(self.languages)))
        s = Sequences.of(words)
        seen = s.full[1]
        if not seen.any():
            return out
        p = np.full((int(seen.sum()), len(self.languages)), 1 / ALPHABET)
        for n in range(ORDER):
            context = np.r_[np.uint64(0), s.grams[n - 1][:-1]][seen] if n else np.zeros(len(p), np.uint64)
            reaches = s.full[n][seen]
            at, known = self._find(_key(context, n, True))
            weight = np.where((known & reaches)[:, None], self.values[at], 0)
            at, known = self._find(_key(s.grams[n][seen], n, False))
            own = np.where((known & reaches)[:, None], self.values[at], 0)
            p = own + np.where(weight > 0, weight, 1) * p
        owner = s.word[seen]
        out[:, 0] = np.bincount(owner, minlength=len(words))
        for at in range(len(self.languages)):
            out[:, at + 1] = np.bincount(owner, -np.log(p[:, at]), len(words))
        return out


@dataclass
class Calibration:
    """``sharpness`` turns differences in cross-entropy into probabilities. A text is
    accepted if its cross-entropy is no more than ``usual + slack * (spread +
    1 / sqrt(letters))`` in its language."""

    sharpness: float
    usual: np.ndarray
    spread: float
    slack: float

    @classmethod
    def fit(cls, truth: np.ndarray, sizes: np.ndarray, entropies: np.ndarray) -> Calibration:
        """``entropies``: per letter, one row for each document set aside."""
        languages = entropies.shape[1]
        best, own = entropies.argmin(axis=1), entropies.min(axis=1)  # some labels are wrong
        usual = np.array([np.median(own[best == at]) if (best == at).any() else np.median(own)
                          for at in range(languages)]) if len(own) else np.full(languages, np.log(ALPHABET))
        over = own - usual[best]
        spread = max(0.05, float(np.std(over[sizes >= np.median(sizes)]))) if len(own) else 1.0
        # all but the oddest hundredth of the documents set aside pass with room to spare
        slack = 6 * max(1.0, float(np.quantile(over / (spread + 1 / np.sqrt(sizes)), 0.99))) if len(own) else 1.0
        least = min((2.0 ** x for x in range(-2, 9)),
                    key=lambda x: -np.log(softmax(-x * entropies)[np.arange(len(truth)), truth] + 1e-9).sum())
        return cls(least, usual, spread, slack)

    def accepts(self, best: np.ndarray, sizes: np.ndarray, entropy: np.ndarray) -> np.ndarray:
        return entropy <= self.usual[best] + self.slack * (self.spread + 1 / np.sqrt(sizes.clip(1)))


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _text_entropies(table: EntropyTable, texts: list[bytes]) -> np.ndarray:
    """Like ``CharacterModels.entropies``, for whole texts."""
    words = [x.split() for x in texts]
    table.admit(words)
    out = np.zeros((len(texts), table.rows.shape[1]))
    for line, own in zip(out, words):
        line[:] = table.rows[np.fromiter(map(table.__getitem__, own), np.int64, len(own))].sum(axis=0, dtype=float)
    return out


class EntropyTable(WordTable):
    """Each word's row in ``rows``, which has its result of ``CharacterModels.entropies``."""

    def __init__(self, model: CharacterModels):
        super().__init__(self._add)
        self.model, self.rows = model, np.zeros((0, 1 + len(model.languages)), np.float32)

    def _add(self, words: list[bytes]) -> range:
        start = len(self)
        if start + len(words) > len(self.rows):
            self.rows = np.resize(self.rows, (2 * (start + len(words)), self.rows.shape[1]))
        self.rows[start:start + len(words)] = self.model.entropies([letters(x) for x in words])
        return range(start, start + len(words))


def sample_labelled(docs: DataFrame, may_learn: Column) -> tuple[DataFrame, DataFrame]:
    """Labelled documents to learn from and to calibrate with (``lang``, ``text``)."""
    rank = F.row_number().over(W.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = (docs.where(may_learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
              .select("doc_id", "lang").distinct().withColumn("rank", rank)
              .where(F.col("rank") <= SAMPLE_DOCUMENTS))
    texts = (docs.select("doc_id", "lang", "text").where(F.col("text").isNotNull())
             .join(F.broadcast(chosen), ["doc_id", "lang"])  # a bounded number for each language
             .groupBy("lang", "rank")  # an id may repeat in any number of rows
             .agg(F.min(F.substring("text", 1, SAMPLE_CHARS)).alias("text")).checkpoint())
    teaches = F.col("rank") % 5 < 3
    return texts.where(teaches), texts.where(~teaches)


def train(docs: DataFrame, may_learn: Column) -> tuple[CharacterModels, Calibration] | None:
    """Models of the languages among the labelled ``docs`` that ``may_learn`` picks;
    None without any."""
    ensure_checkpoint_dir(docs.sparkSession)
    learn, check = sample_labelled(docs, may_learn)
    counts: dict[str, dict[str, int]] = {}
    for lang, word, n in (learn.select("lang", F.explode(F.split("text", r"\s+")).alias("word"))
                          .groupBy("lang", "word").count().collect()):
        if found := letters(word.encode()):
            own = counts.setdefault(lang, {})
            own[found] = own.get(found, 0) + n
    if not counts:
        return None
    model = CharacterModels.fit(counts)
    rows = [(r.lang, r.text.encode()) for r in check.collect() if r.lang in counts]
    found = _text_entropies(EntropyTable(model), [x for _, x in rows])
    some = found[:, 0] > 0 if len(rows) else np.zeros(0, bool)
    truth = np.array([model.languages.index(x) for x, _ in rows], np.int64)[some]
    found = found[some] if len(rows) else np.zeros((0, 1 + len(model.languages)))
    return model, Calibration.fit(truth, found[:, 0], found[:, 1:] / found[:, :1])


def identify(docs: DataFrame, trained: tuple[CharacterModels, Calibration] | None) -> DataFrame:
    """``doc_id``, ``row_key``, ``lang_pred``, ``score`` and ``accepted`` (false where the
    text looks like none of the languages) of each row."""
    shared = docs.sparkSession.sparkContext.broadcast(trained)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        if shared.value is None:
            for b in batches:
                yield {"doc_id": b.column("doc_id"), "row_key": b.column("row_key"), "lang_pred": [UNKNOWN] * len(b),
                       "score": [0.0] * len(b), "accepted": [False] * len(b)}
            return
        model, calibration = shared.value
        table, names = EntropyTable(model), np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for b in text_slices(batch):
                found = _text_entropies(table, text_bytes(b))
                sizes, entropy = found[:, 0], found[:, 1:] / found[:, :1].clip(1)
                best, some = entropy.argmin(axis=1), sizes > 0
                score = softmax(-calibration.sharpness * entropy).max(axis=1)
                accepted = some & calibration.accepts(best, sizes, entropy.min(axis=1))
                yield {"doc_id": b.column("doc_id"), "row_key": b.column("row_key"),
                       "lang_pred": names[np.where(some, best, len(names) - 1)],
                       "score": np.where(some, score, 0.0), "accepted": accepted}

    return map_batches(docs.select("doc_id", "text", row_key(docs)),
                       "doc_id long, row_key long, lang_pred string, score double, accepted boolean", rows)


def held_out() -> Column:
    """A quarter of the documents, by id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document in the documents table, learned from three
    quarters of them; ``held_out`` marks the rest."""
    docs = read_documents(spark, tables_dir)
    found = identify(docs, train(docs, ~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without those that look like none of the languages in it; all of them
    if no language can be learned, because no document outside the held-out quarter has
    both a label and letters."""
    trained = train(docs, ~held_out())
    if trained is None:
        return docs
    found = identify(docs, trained)
    return take_rows(docs, found.groupBy("doc_id", "row_key")
                     .agg(F.count(F.lit(1)).alias("repeats"), F.sum(F.col("accepted").cast("int")).alias("copies"))
                     .checkpoint())
