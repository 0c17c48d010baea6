"""Compare a Spark result with a DuckDB answer as multisets of normalized rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["machine_state", "machine_values", "timeclock_shifts", "users", "key_checks",
          "signups", "logins"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, kind):
    if v is None:
        return None
    if kind == "ts":
        if isinstance(v, dt.datetime):
            if v.tzinfo is None:
                v = v.replace(tzinfo=dt.timezone.utc)
            return int(round(v.timestamp() * 1_000_000))
        return int(v)
    if kind == "ntz":
        return v.replace(tzinfo=None).isoformat() if isinstance(v, dt.datetime) else str(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, _kind_of_value(x)) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _kind_of_value(x):
    return "ts" if isinstance(x, dt.datetime) else "plain"


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    kinds, cols = [], []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
            kinds.append("ts")
        elif isinstance(f.dataType, T.TimestampNTZType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
            kinds.append("ntz_str")
        else:
            cols.append(F.col(f.name))
            kinds.append("plain")
    rows = df.select(*cols).collect()
    return kinds, [tuple(_cell(v, k) for v, k in zip(r, kinds)) for r in rows]


def _cell(v, kind):
    if kind == "ntz_str":
        return None if v is None else str(v).replace("T", " ")
    return _norm(v, kind)


def duck_rows(con, sql: str, kinds: list[str]) -> list[tuple]:
    rows = con.execute(sql).fetchall()
    return [tuple(_cell(v, k) for v, k in zip(r, kinds)) for r in rows]


def _split(row):
    exact = tuple(v if not isinstance(v, float) else "<f>" for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _close(a, b) -> bool:
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6) for x, y in zip(a, b))


def assert_same(df: DataFrame, con, sql: str) -> int:
    """Equal as multisets; floats match within a relative 1e-9 (sums differ in order)."""
    kinds, got = spark_rows(df)
    want = duck_rows(con, sql, kinds)
    if Counter(got) == Counter(want):
        return len(got)
    groups: dict[tuple, list] = {}
    for row in want:
        exact, floats = _split(row)
        groups.setdefault(exact, []).append(floats)
    unexpected = []
    for row in got:
        exact, floats = _split(row)
        pool = groups.get(exact, [])
        hit = next((i for i, f in enumerate(pool) if _close(f, floats)), None)
        if hit is None:
            unexpected.append(row)
        else:
            pool.pop(hit)
    missing = [k + v for k, vs in groups.items() for v in vs]
    if unexpected or missing:
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; "
                             f"missing {missing[:5]}; unexpected {unexpected[:5]}")
    return len(got)
