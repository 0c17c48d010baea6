"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.lookup import join_single
from shopfloor.sources.sinks import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for every node that has a
    link to another one. ``links`` has bigint columns ``a`` and ``b``.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest one, then each node hands its smaller neighbours
    and itself to the smallest. Long chains shorten by a factor each time, so the
    rounds grow with the logarithm of the longest chain. The links are
    checkpointed each round, so a lost executor costs one round at most. A node with
    very many links is split over tasks.
    """
    ensure_checkpoint_dir(links.sparkSession)
    now = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
           .distinct().checkpoint())
    mark = _mark(now)
    while mark[0]:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (join_single(both.where("b > a"), least, "a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        now = (join_single(large, least, "a")
               .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                         F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
               .select("x.*").where("a <> b").distinct().checkpoint())
        before, mark = mark, _mark(now)
        if mark == before:
            break
    roots = now.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())


def _mark(links: DataFrame) -> tuple:
    """Number and order-free checksum of the links."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
