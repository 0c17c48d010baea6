"""Spelling variants: rare words that are one letter away from a far more frequent one.

Near words are found by asymmetric chunks. Of two words that differ by one inserted,
deleted or replaced letter, the one that isn't longer is cut into two halves. The edit
leaves one half whole, and the other word has it as a gram at the same place or one
further on. Of the half with the edit, cut in two again, one part stays whole as well;
it belongs to what is joined, so that groups of words with a common beginning or ending
stay small. A word is thus compared with words that share three quarters of it. The
comparison itself decides, so hashes that collide do no harm.

Words are maximal runs of letters A-Z, a-z and U+00C0 to U+00FF, of which only A-Z are
lower-cased. Null and empty texts have none, texts of any length are read whole, and
repeated rows count each. A table without words gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.documents import LOWER_ASCII, map_batches, text_bytes, text_slices
from shopfloor.sources.sinks import stage_table

LETTERS = "A-Za-zÀ-ÿ"
#: Bytes of text whose words a task counts at once.
COUNTED_TOGETHER = 16_000_000
#: Two halves of two parts each.
PARTS = 4


def count_words(docs: DataFrame, shortest: int, least: int) -> DataFrame:
    """``word`` and ``n``, how often it occurs in ``text`` of all rows, for words of at
    least ``shortest`` letters and ``least`` occurrences. Tasks add up the words of some
    texts at a time, so frequent ones are few rows before any shuffle."""
    run = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for b in text_slices(batch, COUNTED_TOGETHER):
                counts = Counter()
                for text in text_bytes(b):
                    counts.update(run.findall(text.translate(LOWER_ASCII).decode()))
                yield {"word": list(counts), "n": list(counts.values())}

    return (map_batches(docs.select("text"), "word string, n long", rows)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` with their counts ``a_n``, ``b_n``, each once, of distinct words
    of at least four letters that one inserted, deleted or replaced letter tells apart."""
    halves = _keys(words, 0).select("key", "part", "start", "end", F.col("word").alias("a"), F.col("n").alias("a_n"))
    grams = _keys(words, 0).unionByName(_keys(words, 1)).select("key", F.col("word").alias("b"), F.col("n").alias("b_n"))
    size, end = F.col("end") - F.col("start"), F.col("end")
    shift = F.length("b") - F.length("a")
    edited, other = F.substring("a", F.col("start") + 1, size), F.substring("b", F.col("start") + 1, size + shift)
    around = ((F.substring("a", F.lit(1), F.col("start")) == F.substring("b", F.lit(1), F.col("start")))
              & (F.substring("a", end + 1, F.length("a")) == F.substring("b", end + 1 + shift, F.length("b"))))
    # where several parts could hold the edit, the pair belongs to the first
    first = (F.col("part") == PARTS - 1) | (edited != F.substring(other, F.lit(1), size))
    return halves.join(grams, "key").where(
        (shift.isin(0, 1)) & ((shift == 1) | (F.col("a") < F.col("b"))) & first & around
        & _one_edit(edited, other, size, shift)).select("a", "a_n", "b", "b_n")


def _one_edit(a: Column, b: Column, size: Column, shift: Column) -> Column:
    """Whether one edit leads from ``a`` to ``b``, which has ``shift`` more letters."""
    # levenshtein takes time with the square of the length; beyond some letters, halving finds the first difference
    def further(same: Column, step: Column) -> Column:
        reach = (same + step).cast("int")
        return F.when(F.substring(a, F.lit(1), reach) == F.substring(b, F.lit(1), reach), F.least(reach, size)).otherwise(same)

    steps = F.transform(F.sequence(F.ceil(F.log2(size)).cast("int"), F.lit(0)), lambda power: F.pow(F.lit(2), power).cast("int"))
    same = F.aggregate(steps, F.lit(0), further)
    rest = F.substring(a, same + 2 - shift, size) == F.substring(b, same + 2, size + shift)
    return F.when(size <= 64, F.levenshtein(a, b, 1) == 1).otherwise((a != b) & rest)


def _keys(words: DataFrame, shift: int) -> DataFrame:
    """Each word once for every part that an edit may fall into: ``key`` stands for the
    letters around that part, which is ``shift`` letters longer than in the other word."""
    size = F.length("word") - shift

    def key(part: Column) -> Column:
        start, end = F.floor(size * part / PARTS), F.floor(size * (part + 1) / PARTS)
        return F.struct(
            part.alias("part"), start.cast("int").alias("start"), end.cast("int").alias("end"),
            F.xxhash64(size, part, F.substring("word", F.lit(1), start.cast("int")),
                       F.substring("word", (end + shift + 1).cast("int"), F.length("word"))).alias("key"))

    parts = F.array(*[key(F.lit(i)) for i in range(PARTS)])
    return words.select("word", "n", F.inline(parts))


def spelling_variants(docs: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Each word of ``count_words`` with the form it is a variant of.

    ``form`` is the most frequent near word (of equals, the first in code-point order) if
    it occurs at least ``ratio`` times as often, else null, and ``form_n`` its count;
    ``root`` is where the forms lead to in the end; ``n_near`` counts the near words.
    """
    if shortest < PARTS or ratio < 2:
        raise ValueError(f"words need at least {PARTS} letters, and forms twice the occurrences")
    words = stage_table(count_words(docs, shortest, least), "words")
    pairs = stage_table(near_words(words), "near-words")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    best = both.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    judged = words.join(best, "word", "left").withColumn("best_n", -F.col("best.less"))
    found = F.col("best_n") >= ratio * F.col("n")
    judged = stage_table(judged.select(
        "word", F.when(found, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(found, F.col("best_n")).alias("form_n")), "forms")
    roots = _follow(judged.where("form is not null").select("word", "form"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form reached from it. Counts rise along the forms,
    so there are no circles; each round doubles the steps taken."""
    now = forms.withColumnRenamed("form", "root")
    while True:
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = stage_table(now.join(onward, "root", "left").select("word", "root", "next"), "roots")
        now = stepped.select("word", F.coalesce("next", "root").alias("root"))
        if stepped.where("next is not null").isEmpty():
            return now
