"""Stored tables that get a new version with each load, in full or by what changed.

A version is a folder ``version=N`` that is written once. Only versions whose write
ended are read, so a load that stopped anywhere can simply be started again.

A table derived from another one group by group, such as the intervals of each machine,
keeps its unchanged groups: a version holds the rows of those groups alone whose source
rows changed. Beside it lies the list of all groups (``<table>-groups``), with the
version that holds each one's rows and a stamp of the source rows that they come from.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.sources.sinks import child_folders, path_exists, write_table

_VERSION = "version="
#: Versions that a derived table may be spread over before it is written as a whole again.
MOST_VERSIONS = 16


def versions(spark: SparkSession, folder: str) -> list[str]:
    """The versions of a table whose write ended, oldest first."""
    found = [f"{folder}/{name}" for name in child_folders(spark, folder) if name.startswith(_VERSION)]
    return [path for path in found if path_exists(spark, f"{path}/_SUCCESS")]


def _number(path: str) -> int:
    return int(path.rsplit(_VERSION, 1)[1])


def _next(spark: SparkSession, *folders: str) -> int:
    return 1 + max((_number(name) for folder in folders for name in child_folders(spark, folder)
                    if name.startswith(_VERSION)), default=-1)


def _path(folder: str, number: int) -> str:
    return f"{folder}/{_VERSION}{number:08d}"


def add_version(df: DataFrame, folder: str) -> None:
    """Write a table's next version."""
    write_table(df, _path(folder, _next(df.sparkSession, folder)))


def _groups(spark: SparkSession, folder: str) -> DataFrame | None:
    """The groups of a derived table (``key``, ``stamp``, ``held_in``), none before its first load.
    The list is written before the rows, so the last version with rows has both."""
    done = versions(spark, folder)
    return spark.read.parquet(_path(f"{folder}-groups", _number(done[-1]))) if done else None


def _held_in(groups: DataFrame) -> list[int]:
    return sorted(x.held_in for x in groups.select("held_in").distinct().collect())  # MOST_VERSIONS at most


def refresh_groups(source: DataFrame, key: str, stamp: Column, build: Callable[[DataFrame], DataFrame],
                   folder: str) -> None:
    """Bring the table ``build(source)`` in ``folder`` up to date.

    ``build`` must work on each value of ``key`` by itself and return that column.
    ``stamp`` is an aggregate that differs whenever a group's rows do. Only groups
    with a new stamp are built and written; groups that left the source drop out.
    """
    spark, groups = source.sparkSession, f"{folder}-groups"
    number, known = _next(spark, folder, groups), _groups(spark, folder)
    now = source.groupBy(F.col(key).alias("key")).agg(stamp.alias("stamp"))
    if known is None or len(_held_in(known)) >= MOST_VERSIONS:
        known = None
        listed = now.withColumn("held_in", F.lit(number))
    else:
        before = known.select(F.col("key").alias("_key"), F.col("stamp").alias("_stamp"), "held_in")
        same = F.col("key").eqNullSafe(F.col("_key")) & F.col("stamp").eqNullSafe(F.col("_stamp"))
        listed = now.join(before, same, "left").select("key", "stamp", F.coalesce("held_in", F.lit(number)).alias("held_in"))
    write_table(listed, _path(groups, number))
    if known is not None:
        changed = spark.read.parquet(_path(groups, number)).where(F.col("held_in") == number).select("key")
        source = source.join(changed, source[key].eqNullSafe(changed["key"]), "left_semi")
    write_table(build(source), _path(folder, number))


def read_groups(spark: SparkSession, key: str, folder: str) -> DataFrame:
    """The current rows of a table that :func:`refresh_groups` keeps."""
    groups = _groups(spark, folder)
    if groups is None:
        raise ValueError(f"{folder} holds no table yet")
    used = _held_in(groups) or [_number(versions(spark, folder)[-1])]
    if used == [_number(versions(spark, folder)[-1])]:  # written as a whole
        return spark.read.parquet(_path(folder, used[0]))
    parts = [spark.read.parquet(_path(folder, x)).withColumn("_held_in", F.lit(x)) for x in used]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.join(groups, rows[key].eqNullSafe(groups["key"]) & (F.col("_held_in") == F.col("held_in")),
                     "left_semi").drop("_held_in")
