"""Stores that streaming jobs write one micro-batch at a time.

Structured Streaming replays a micro-batch after a failure with the same epoch
id. Every write here goes to a folder named after that epoch and replaces it, so
a replay rewrites the same rows instead of adding copies: exactly-once output on
top of at-least-once execution. Readers list the epochs present and combine them.

Tables whose rows replace or offset each other are merged now and then, so a reader has
one summary of the older epochs and the few epochs since. A summary holds epochs that can't
be replayed any more and is never changed; the epochs in it stay on disk, unread.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.sources.sinks import child_folders, path_exists

EPOCH = "epoch"
GROUP = "_group"
PRESENT = "_present"
WRITTEN = "_written"
_SUMMARY = "upto="
#: Epochs since the last summary, in number and as a share of those in it, that call for a new one.
SUMMARY_EPOCHS, SUMMARY_SHARE = 8, 0.25


class EpochTable:
    """A table whose rows are written per micro-batch, each in ``epoch=N``.

    ``merge`` reduces the rows of several epochs to fewer that mean the same; without it
    nothing is merged.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 merge: Callable[[DataFrame], DataFrame] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.merge = merge

    def write(self, df: DataFrame, epoch_id: int) -> None:
        """Write an epoch. All epochs before it have ended, so those may be merged."""
        df.select(*[F.col(f.name) for f in self.schema.fields]).write.mode("overwrite").parquet(
            f"{self.path}/{EPOCH}={epoch_id}")
        if self.merge:
            _, upto, since = self._files(epoch_id)
            if len(since) >= max(SUMMARY_EPOCHS, SUMMARY_SHARE * upto):
                self.merge(self.read(epoch_id)).write.parquet(
                    f"{self.path}-summaries/{_SUMMARY}{epoch_id - 1:012d}-{uuid.uuid4().hex}")

    def _files(self, before: int | None) -> tuple[str | None, int, list[str]]:
        """The latest summary of epochs ``before`` one, the last epoch in it, and the epochs since."""
        summaries, upto = f"{self.path}-summaries", -1
        newest = None
        for name in child_folders(self.spark, summaries) if self.merge else []:
            last = int(name.removeprefix(_SUMMARY).split("-")[0])
            if last > upto and (before is None or last < before) and path_exists(self.spark, f"{summaries}/{name}/_SUCCESS"):
                newest, upto = f"{summaries}/{name}", last
        epochs = [int(name.split("=")[1]) for name in child_folders(self.spark, self.path)]
        return newest, upto, [f"{self.path}/{EPOCH}={x}" for x in epochs if x > upto and (before is None or x < before)]

    def read(self, before: int | None = None) -> DataFrame:
        """All rows written so far, or ``before`` an epoch, with the ``epoch`` they were
        written in."""
        full = T.StructType(self.schema.fields + [T.StructField(EPOCH, T.LongType())])
        summary, _, since = self._files(before)
        found = self.spark.read.schema(full).parquet(summary) if summary else None
        if since:
            recent = self.spark.read.schema(full).option("basePath", self.path).parquet(*since)
            found = found.unionByName(recent) if summary else recent
        return self.spark.createDataFrame([], full) if found is None else found


class KeyedView:
    """A result table kept as replacements of whole groups of rows.

    Each micro-batch writes, for every group it touched, the group's complete new
    rows, or one tombstone row when the group has no rows any more. The current
    view keeps, per group, the rows of the newest epoch that wrote it. Groups are
    identified by the non-null string column ``_group``.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.schema = schema
        self.log = EpochTable(spark, path, T.StructType(
            [T.StructField(GROUP, T.StringType())] + schema.fields
            + [T.StructField(PRESENT, T.BooleanType())]), merge=self._newest)

    def replace(self, epoch_id: int, rows: DataFrame, touched: DataFrame) -> None:
        """Replace the groups in ``touched`` (a frame of ``_group``) by ``rows``.

        ``rows`` is read twice (the rows, then the groups that still have rows),
        so it is kept for the length of the write.
        """
        rows = rows.persist()
        try:
            live = rows.withColumn(PRESENT, F.lit(True))
            gone = (touched.select(GROUP).distinct()
                    .join(rows.select(GROUP).distinct(), GROUP, "left_anti")
                    .select(GROUP, *[F.lit(None).cast(f.dataType).alias(f.name)
                                     for f in self.schema.fields],
                            F.lit(False).alias(PRESENT)))
            self.log.write(live.unionByName(gone), epoch_id)
        finally:
            rows.unpersist()

    def current(self, before: int | None = None) -> DataFrame:
        """The view now, or as it was ``before`` an epoch. A micro-batch that builds on
        the view must ask for the latter: when it is replayed, its own epoch is present
        already and about to be replaced."""
        return self._newest(self.log.read(before)).select(*[F.col(f.name) for f in self.schema.fields])

    @staticmethod
    def _newest(log: DataFrame) -> DataFrame:
        """Of each group the rows of the epoch that wrote it last."""
        newest = log.groupBy(GROUP).agg(F.max(EPOCH).alias(EPOCH))
        return log.join(newest, [GROUP, EPOCH]).filter(F.col(PRESENT)).select(*log.columns)


class RowLog:
    """A table of rows with a key, where a micro-batch adds rows and withdraws single old ones.

    Rows stay where they were written. A withdrawal names a row by its key and the epoch
    that wrote it, so readers leave out a short list of rows and need not look for the
    newest copy of each.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str):
        self.schema, self.key = schema, key
        self.rows = EpochTable(spark, f"{path}/rows", schema)
        self.withdrawn = EpochTable(spark, f"{path}/withdrawn", T.StructType(
            [T.StructField(key, schema[key].dataType), T.StructField(WRITTEN, T.LongType())]))

    def write(self, epoch_id: int, rows: DataFrame, withdrawn: DataFrame) -> None:
        """Add ``rows`` and withdraw those of earlier epochs in ``withdrawn`` (the key and ``_written``)."""
        self.rows.write(rows, epoch_id)
        self.withdrawn.write(withdrawn, epoch_id)

    def read(self, before: int | None = None, only: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
        """The rows now, or as they were ``before`` an epoch, with the epoch that wrote them as ``_written``.
        ``only`` chooses among them, before withdrawn rows are looked for."""
        return (only(self.rows.read(before)).withColumnRenamed(EPOCH, WRITTEN)
                .join(self.withdrawn.read(before).select(self.key, WRITTEN), [self.key, WRITTEN], "left_anti")
                .select(*self.schema.names, WRITTEN))

    def current(self, before: int | None = None) -> DataFrame:
        return self.read(before).drop(WRITTEN)

    def _near(self, rows: DataFrame) -> Column | None:
        """Whether a key is in the range of those of ``rows``. Only stored keys in it are compared
        with new ones, so rows that arrive in the order of their keys cost little."""
        first, last = rows.agg(F.min(self.key), F.max(self.key)).first()
        return None if first is None else F.col(self.key).between(first, last)

    def unseen(self, rows: DataFrame, epoch_id: int) -> DataFrame:
        """Those of ``rows`` whose key no earlier epoch wrote."""
        near = self._near(rows)
        return rows if near is None else rows.join(self.rows.read(epoch_id).filter(near).select(self.key), self.key, "left_anti")

    def seen(self, rows: DataFrame, epoch_id: int) -> DataFrame:
        """The current rows, as :meth:`read` gives them, that have a key of ``rows``."""
        near = self._near(rows)
        stored = self.read(epoch_id)
        return stored.limit(0) if near is None else stored.filter(near).join(rows.select(self.key), self.key, "left_semi")
