"""Derived tables kept group by group."""

from pyspark.sql import functions as F

from shopfloor.sources import versions


def _refresh(spark, rows, folder, build=None):
    source = spark.createDataFrame(rows, "k string, v int")
    totals = build or (lambda df: df.groupBy("k").agg(F.sum("v").alias("total")))
    versions.refresh_groups(source, "k", F.bit_xor(F.xxhash64("v")), totals, folder)
    return {x.k: x.total for x in versions.read_groups(spark, "k", folder).collect()}


def _written(spark, folder):
    return {x.k for x in spark.read.parquet(versions.versions(spark, folder)[-1]).collect()}


def test_only_changed_groups_are_written(spark, tmp_path):
    folder = str(tmp_path / "totals")
    rows = [("a", 1), ("a", 2), ("b", 3), (None, 4)]
    assert _refresh(spark, rows, folder) == {"a": 3, "b": 3, None: 4}
    assert _refresh(spark, rows, folder) == {"a": 3, "b": 3, None: 4} and _written(spark, folder) == set()
    assert _refresh(spark, rows[:3], folder) == {"a": 3, "b": 3} and _written(spark, folder) == set()
    assert _refresh(spark, [*rows, ("b", 5)], folder) == {"a": 3, "b": 8, None: 4} and _written(spark, folder) == {"b", None}
    assert _refresh(spark, [*rows[1:], (None, 6), ("c", 7)], folder) == {"a": 2, "b": 3, None: 10, "c": 7}
    assert _refresh(spark, rows[:2], folder) == {"a": 3}  # groups that left the source
    assert _refresh(spark, [], folder) == {}
    assert _refresh(spark, rows, folder) == {"a": 3, "b": 3, None: 4}


def test_a_stopped_refresh_is_made_up_for(spark, tmp_path):
    folder = str(tmp_path / "totals")
    for known in ({}, {"a": 1}):
        rows = [("a", 1), ("b", len(known))]
        try:
            _refresh(spark, rows, folder, lambda df: 1 / 0)
        except ZeroDivisionError:
            pass
        if known:
            assert {x.k: x.total for x in versions.read_groups(spark, "k", folder).collect()} == {"a": 1, "b": 0}
        assert _refresh(spark, rows, folder) == {"a": 1, "b": len(known)}


def test_a_table_in_many_versions_is_written_whole_again(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "MOST_VERSIONS", 3)
    folder, rows = str(tmp_path / "totals"), {x: 0 for x in "abcdef"}
    sizes = []
    for i, x in enumerate("abcdef"):
        rows[x] = i + 1
        assert _refresh(spark, list(rows.items()), folder) == rows
        sizes.append(len(_written(spark, folder)))
    assert sizes == [6, 1, 1, 6, 1, 1]
