"""Declared schemas of the plant tables and how to read them.

Each raw table is read with its declared schema instead of an inferred one, so a
file that lacks a column or carries it with another type fails at read time
rather than giving a silently different answer. Extra columns in the files are
ignored; Spark prunes the rest of the columns away at the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TELEMETRY_SCHEMA = T.StructType([
    T.StructField("machine_id", T.StringType()),
    T.StructField("property", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("timestamp", T.LongType()),   # device time, epoch milliseconds
    T.StructField("offset", T.LongType()),      # position in the delivery log
])

EXECUTION_INTERVAL_SCHEMA = T.StructType([
    T.StructField("machine_id", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("next_timestamp", T.TimestampType()),
    T.StructField("offset", T.LongType()),
])

PUNCH_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("date_start", T.TimestampType()),
    T.StructField("date_stop", T.TimestampType()),
])

NUMBERED_PUNCH_SCHEMA = T.StructType(PUNCH_SCHEMA.fields + [
    T.StructField("shift_num", T.LongType()),
    T.StructField("date", T.DateType()),
])

USER_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("password", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("middle_name", T.StringType()),
])

KEY_CHECK_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

NAME_SCHEMA = T.StructType([
    T.StructField("first", T.StringType()),
    T.StructField("middle", T.StringType()),
    T.StructField("last", T.StringType()),
])

SIGNUP_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("password", T.StringType()),
    T.StructField("name", NAME_SCHEMA),
    T.StructField("requested_at", T.TimestampType()),
])

LOGIN_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("password", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "machine_state": TELEMETRY_SCHEMA,
    "machine_values": TELEMETRY_SCHEMA,
    "machine_execution_state": EXECUTION_INTERVAL_SCHEMA,
    "timeclock_shifts": PUNCH_SCHEMA,
    "timeclock_shifts_count": NUMBERED_PUNCH_SCHEMA,
    "users": USER_SCHEMA,
    "key_checks": KEY_CHECK_SCHEMA,
    "signups": SIGNUP_SCHEMA,
    "logins": LOGIN_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet file or folder at ``path`` with the schema declared for ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables, with its declared schema."""
    return read_path(spark, table_path(tables_dir, name), name)


def read_order() -> Column:
    """Where a row of a file read stands: files by the time they were written, then by
    path, then the row's place in its file. How Spark packs files into tasks has no part in it."""
    at = F.col("_metadata")
    return F.struct(at["file_modification_time"].alias("written"), at["file_path"].alias("path"),
                    at["row_index"].alias("row"))


def read_jdbc(spark: SparkSession, url: str, name: str, partition_column: str,
              lower_bound: int, upper_bound: int, num_partitions: int,
              properties: dict[str, str] | None = None, table: str | None = None) -> DataFrame:
    """Read table ``name`` from a database over JDBC in ``num_partitions`` parallel
    range queries on ``partition_column`` (for example ``offset`` or ``id``), and
    project it to the declared schema. Filters and column selections applied to
    the result are pushed into the database queries by Spark.
    """
    df = spark.read.jdbc(url, table or name, column=partition_column, lowerBound=lower_bound,
                         upperBound=upper_bound, numPartitions=num_partitions,
                         properties=properties or {})
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
