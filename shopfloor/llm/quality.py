"""Quality rules: counts of what marks bad text, and likeness to trusted documents.

The likeness is a log-likelihood ratio. Words and word pairs are hashed into buckets;
one multinomial over the buckets comes from trusted documents, another from the whole
corpus. A document's ratio, divided by the number of its words and pairs, says which
of the two it resembles. Every document is judged by the same threshold.

Only built-in functions run on the texts. Null text has no words and fails. Rows that
repeat are answered alike. Without trusted documents all ratios are 0 and pass. An
empty table gives an empty result.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.documents import read_documents

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 1 << 16
#: Trusted documents that the target is learned from, at most.
TRUSTED_DOCUMENTS = 5_000
#: Weight of the corpus in the target, in words and pairs, and the lowest ratio that passes.
PRIOR, THRESHOLD = 50_000, -0.2
WINDOW = 5


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def _hashes(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda x: F.xxhash64(x))


def _buckets(hashes: Column) -> Column:
    """The buckets of a document's words and word pairs."""
    bucket = lambda x: F.pmod(x, F.lit(BUCKETS)).cast("int")
    pairs = F.zip_with(hashes, F.slice(hashes, 2, F.greatest(F.size(hashes), F.lit(1))), lambda a, b: bucket(F.shiftrightunsigned(a, 17).bitwiseXOR(b)))
    return F.concat(F.transform(hashes, bucket), F.filter(pairs, lambda x: x.isNotNull()))


def repeated_words(hashes: Column) -> Column:
    """Words in windows of ``WINDOW`` words that occur more than once."""
    windows = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - WINDOW + 1, F.lit(0))),
                          lambda x, i: F.xxhash64(x, *[F.get(hashes, i + j) for j in range(1, WINDOW)]))

    def covered(sorted_windows: Column) -> Column:
        again = F.filter(sorted_windows, lambda x, i: F.coalesce(x["h"] == F.get(sorted_windows, i - 1)["h"], F.lit(False))
                         | F.coalesce(x["h"] == F.get(sorted_windows, i + 1)["h"], F.lit(False)))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(F.array_sort(F.transform(again, lambda x: x["i"])), start, lambda a, i: F.struct(
            i.alias("last"), (a["n"] + F.least(i - a["last"], F.lit(WINDOW))).alias("n")), lambda a: a["n"])

    return _bound(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(
        _bound(F.array_sort(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), covered)))


def likelihood_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """For each bucket, the log of its share among ``trusted`` documents (``doc_id``)
    over its share in the corpus."""
    chosen = (trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCUMENTS)
              .select("doc_id", F.lit(1).alias("trusted")))
    counts = {x.bucket: (x.n, x.own) for x in
              (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")  # at most TRUSTED_DOCUMENTS ids
               .select("trusted", _hashes(F.col("text")).alias("hashes"))
               .select("trusted", F.explode(_buckets(F.col("hashes"))).alias("bucket"))
               .groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.count("trusted").alias("own")).collect())}
    everything, own = (sum(x) for x in zip(*counts.values())) if counts else (0, 0)
    if not own:
        return [0.0] * BUCKETS
    return [round(math.log((counts[b][1] / counts[b][0] * everything + PRIOR) / (own + PRIOR)), 5) if b in counts else 0.0
            for b in range(BUCKETS)]


def judge_quality(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (fewer than 10 words, or over a fifth of them
    repeated), ``kept`` and ``ratio``."""
    ratios = F.from_json(F.lit(json.dumps(likelihood_ratios(docs, trusted))), "array<double>")
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD))
    grams = F.greatest(2 * F.size("hashes") - 1, F.lit(1))
    ratio = F.aggregate(_buckets(F.col("hashes")), F.lit(0.0), lambda a, b: a + F.get(ratios, b)) / grams
    counted = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
               .select("doc_id", "text", _hashes(F.col("text")).alias("hashes"), lines.alias("lines"))
               .select("doc_id", F.size("hashes").cast("long").alias("n_words"),
                       F.length(F.regexp_replace("text", r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
                       F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                       repeated_words(F.col("hashes")).alias("n_repeat_words"), ratio.alias("ratio")))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          failed.alias("base_failed"), (~failed & (F.col("ratio") >= threshold)).alias("kept"), "ratio")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``judge_quality`` of the documents table; documents labelled as good are trusted."""
    labels = spark.read.schema("doc_id long, quality int").parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return judge_quality(read_documents(spark, tables_dir), labels.where("quality = 1"))
