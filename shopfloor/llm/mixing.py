"""Mixing sources to target weights by entropy balancing.

Each source has a target number of words. Among all document rates between none
and ``ceiling`` copies that meet the targets, entropy balancing takes those that
stay closest to one copy each. They have the form ``ceiling / (1 + (ceiling - 1)
* exp(-tilt * size))``: every source has one tilt, the solution of a convex dual
problem. Newton steps find all tilts together. Documents of one source and size
have equal rates, so the steps run over counts of these, not over documents.

Rates become whole copies by rounding their running sum over a source's sizes in
ascending order; the words taken then miss the target by about half a document at
most. Which documents of a size get the further copy depends on hashes of their
ids, so reruns agree.

Null text has size 0, and such documents are taken once. Null is a source of its
own. Rows that repeat count each. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shopfloor.llm.documents import read_documents, row_key, take_rows
from shopfloor.sources.sinks import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Relative miss of a target at which the Newton steps end, and the most steps.
TOLERANCE, STEPS = 1e-6, 60
#: Documents of one source and size beyond which they are numbered in parts.
PART_ROWS = 10_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, ceiling: float) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with each source's ``target``.

    Sources in the order of their names, null last, take the ``weights`` in turn
    and share ``share`` times all words by them. No target exceeds ``ceiling``
    times its source's size; the others share the excess by weight.
    """
    everything, by_limit = W.partitionBy(), W.orderBy(F.col("source_size") / F.col("weight"), "place")
    before = by_limit.rowsBetween(W.unboundedPreceding, -1)
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last()))
    limit = ceiling * F.col("source_size")
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    full = F.col("level") * F.col("weight") >= limit
    return (sizes.withColumn("place", place)
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                               (F.col("place") - 1) % len(weights) + 1))
            .withColumn("level", level)
            .withColumn("common", F.max(F.when(~full, F.col("level"))).over(everything))
            .select("source", "source_size", "place",
                    F.when(full, limit).otherwise(F.col("common") * F.col("weight")).alias("target")))


def _rate(tilt: Column, size: Column, ceiling: float) -> Column:
    return F.lit(ceiling) / (1 + (ceiling - 1) * F.exp(-F.least(F.greatest(tilt * size, F.lit(-600.0)), F.lit(600.0))))


def solve_tilts(counts: DataFrame, targets: DataFrame, ceiling: float) -> DataFrame:
    """``place`` and ``tilt`` of each source whose target is below its ceiling.

    ``counts``: ``place``, ``size`` above 0 and ``n``. A Newton step that leaves the
    interval known to hold the solution is replaced by the interval's middle.
    """
    state = targets.where((F.col("source_size") > 0) & (F.col("target") < ceiling * F.col("source_size") * (1 - 1e-9))).select(
        "place", "target", F.lit(0.0).alias("tilt"), F.lit(-64.0).alias("low"), F.lit(64.0).alias("high"),
        F.lit(1.0).alias("miss")).checkpoint()
    for _ in range(STEPS):
        rate = _rate(F.col("tilt"), F.col("size"), ceiling)
        words = F.col("n") * F.col("size") * rate
        slope = words * F.col("size") * (1 - rate / ceiling)
        over = F.col("words") > F.col("target")
        step = F.col("tilt") - (F.col("words") - F.col("target")) / F.col("slope")
        low, high = F.when(over, F.col("low")).otherwise(F.col("tilt")), F.when(over, F.col("tilt")).otherwise(F.col("high"))
        state = (counts.join(state, "place").groupBy("place", "target", "tilt", "low", "high")
                 .agg(F.sum(words).alias("words"), F.sum(slope).alias("slope"))
                 .select("place", "target", "tilt", low.alias("low"), high.alias("high"), step.alias("step"),
                         F.abs(F.col("words") / F.col("target") - 1).alias("miss"))
                 .select("place", "target", F.when(F.col("miss") < TOLERANCE, F.col("tilt"))
                         .when((F.col("step") > F.col("low")) & (F.col("step") < F.col("high")), F.col("step"))
                         .otherwise((F.col("low") + F.col("high")) / 2).alias("tilt"), "low", "high", "miss")
                 .checkpoint())
        if (state.agg(F.max("miss")).first()[0] or 0) < TOLERANCE:
            break
    return state.select("place", "tilt")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                ceiling: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``size`` in words, ``source_size``, ``target``
    of its source, ``taken`` (words the mix takes of it), ``copies``, ``source`` and
    ``row_key``."""
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                        row_key(docs)).checkpoint()
    grouped = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    targets = source_targets(grouped.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")),
                             weights, share, ceiling).checkpoint()
    counts = grouped.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    tilts = solve_tilts(counts.where("size > 0").select("place", F.col("size"), "n").checkpoint(), targets, ceiling)
    sizes = W.partitionBy("place").orderBy("size")
    upto = F.floor(F.sum(F.col("n") * F.col("rate")).over(sizes) + 0.5)
    rounded = (counts.join(tilts, "place", "left")
               .withColumn("rate", F.when(F.col("size") == 0, 1.0).when(F.col("tilt").isNull(), float(ceiling))
                           .otherwise(_rate(F.col("tilt"), F.col("size"), ceiling)))
               .withColumn("upto", upto)
               .withColumn("total", F.col("upto") - F.coalesce(F.lag("upto").over(sizes), F.lit(0)))
               .select(F.struct("source", "size").alias("kind"), "n", "source_size", "target",
                       F.floor(F.col("total") / F.col("n")).alias("each"), (F.col("total") % F.col("n")).alias("more"),
                       F.ceil(F.col("n") / PART_ROWS).alias("parts")).checkpoint())
    rows = (sized.withColumn("kind", F.struct("source", "size")).join(rounded, "kind")
            .withColumn("part", F.struct("kind", F.pmod(F.xxhash64("doc_id", "row_key"), "parts").alias("k"))))
    parts = W.partitionBy("kind").orderBy("part")
    share_of = lambda upto: F.floor(F.col("more") * upto / F.col("n"))
    quotas = (rows.where("parts > 1").groupBy("kind", "part", "more", "n").agg(F.count(F.lit(1)).alias("m"))
              .withColumn("upto", F.sum("m").over(parts))
              .select("part", (share_of(F.col("upto")) - share_of(F.col("upto") - F.col("m"))).alias("quota")))
    nth = F.row_number().over(W.partitionBy("part").orderBy(F.xxhash64("doc_id"), "doc_id", "row_key"))
    copies = F.col("each") + (nth <= F.coalesce("quota", "more")).cast("long")
    return (rows.join(quotas, "part", "left").withColumn("copies", copies)
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                    "copies", "source", "row_key"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mix takes it."""
    return take_rows(docs, mix_sources(docs).groupBy("doc_id", "row_key")
                     .agg(F.count(F.lit(1)).alias("repeats"), F.sum("copies").alias("copies")).checkpoint())


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``mix_sources`` of the documents table: one and a half times its words, sources
    weighing 3, 1 and 2 in turn, no document more than twice."""
    return mix_sources(read_documents(spark, tables_dir))
