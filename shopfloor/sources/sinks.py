"""Writers for query results and stored tables.

Results leave Spark through its own distributed writers; no row passes through
the Python driver. JSON output is JSON Lines, one object per row, with null
fields written out so every row has every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss"}


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists",
                     partition_by: list[str] | None = None) -> None:
    """Write rows as JSON Lines, keeping null fields; arrays stay nested arrays.
    Lists of pairs, which hold epoch seconds, are written in plain digits, where doubles
    would get an exponent. An existing target is refused unless ``mode`` says otherwise."""
    plain = {f.name: F.col(f.name).cast("array<array<decimal(20,6)>>") for f in df.schema.fields
             if f.dataType.simpleString() == "array<array<double>>"}
    writer = df.withColumns(plain).write.mode(mode).options(**_TIMES).option("ignoreNullFields", "false")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows that :func:`write_json_lines` wrote."""
    return spark.read.schema(schema).options(**_TIMES).json(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> None:
    """Write a stored table as Parquet, optionally partitioned by columns. An
    existing target is refused unless ``mode`` says otherwise."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a stored Parquet table."""
    write_table(df, path, partition_by, mode="append")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(x.getPath().getName() for x in fs.listStatus(hpath) if x.isDirectory())


def is_table(spark: SparkSession, path: str) -> bool:
    """Whether a stored table is at ``path``: a file, or a folder whose first write ended.

    A folder without rows, such as a write that stopped early leaves behind, is no
    table yet. One with data but without Spark's success mark may hold part of its
    rows only and is refused.
    """
    if not path_exists(spark, path):
        return False
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = {x.getPath().getName() for x in fs.listStatus(hpath)}
    if fs.getFileStatus(hpath).isFile() or "_SUCCESS" in names:
        return True
    if any(not x.startswith(("_", ".")) for x in names):
        raise ValueError(f"{path} holds data of a write that did not end")
    return False


def workspace_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint location for stored tables.

    The location comes from ``spark.checkpoint.dir``; a session without one gets
    the folder Spark already uses for checkpoints, if any, and an error otherwise,
    since a machine-local folder would not survive the loss of an executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        checkpoint = spark.sparkContext.getCheckpointDir()
        if not checkpoint:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for stored tables")
        base = checkpoint
    return "/".join([base.rstrip("/"), "shopfloor", *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD checkpoints at ``spark.checkpoint.dir`` when none is set yet."""
    if spark.sparkContext.getCheckpointDir():
        return
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for checkpoints")
    spark.sparkContext.setCheckpointDir(base)


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result as Parquet under the shared checkpoint location
    and return a frame that reads it back.

    Cuts the lineage of a relation that several later stages read, so it is
    computed once; the written copy also survives the loss of the executors that
    computed it. Each call writes a new folder.
    """
    import uuid

    spark = df.sparkSession
    path = workspace_dir(spark, "staged", f"{name}-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
