"""Account queries: identity clusters against a brute-force union-find, and the
worked request examples."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopfloor.jobs import accounts as jobs
from shopfloor.plans import accounts
from shopfloor.sources.tables import read_table


def _clusters_by_union_find(users):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for uid, username, email in users:
        parent.setdefault(uid, uid)
        for kind, key in (("u", username), ("e", email)):
            if key is None:
                continue
            norm = (kind, key.strip().lower())
            if norm in owner:
                a, b = find(uid), find(owner[norm])
                parent[max(a, b)] = min(a, b)
            else:
                owner[norm] = uid
    groups = {}
    for uid in parent:
        groups.setdefault(find(uid), []).append(uid)
    out = {}
    for members in groups.values():
        for m in members:
            out[m] = (min(members), len(members))
    return out


def test_identity_clusters_match_union_find(spark, odd):
    table = pq.read_table(f"{odd}/users.parquet", columns=["id", "username", "email"]).to_pylist()
    want = _clusters_by_union_find([(r["id"], r["username"], r["email"]) for r in table])
    got = {r.id: (r.cluster_id, r.cluster_size)
           for r in jobs.user_identity_clusters(spark, odd).collect()}
    assert got == want


def test_long_chains_of_accounts_are_one_cluster(spark):
    chain = spark.range(300).selectExpr("id", "concat('U', id div 2) AS username", "concat(' u', (id + 1) div 2, '@x ') AS email")
    rows = accounts.user_identity_clusters(chain.union(spark.sql("SELECT 900L, CAST(NULL AS STRING), CAST(NULL AS STRING)"))).collect()
    assert {(x.cluster_id, x.cluster_size) for x in rows if x.id < 900} == {(0, 300)}
    assert [(x.cluster_id, x.cluster_size) for x in rows if x.id == 900] == [(900, 1)]


USER_DDL = ("id bigint, username string, email string, password string, first_name string, "
            "last_name string, middle_name string")


def _users(spark):
    return spark.createDataFrame(
        [(1, "ana", "ana@example.com", "h1", None, None, None),
         (2, "Bo", "Bo@Example.com", "h2", None, None, None)], USER_DDL)


def _requests(spark, rows, ddl="request_id bigint, username string, email string"):
    return spark.createDataFrame(rows, ddl).withColumn(
        "requested_at", F.lit("2026-10-12 08:00:00").cast("timestamp"))


def test_check_keys_examples(spark):
    checks = _requests(spark, [(1, "ana", "new@example.com"), (2, "bo", "Bo@Example.com"),
                               (3, "", "ANA@example.com"), (4, None, None), (4, None, None)])
    got = {r.request_id: (r.username, r.email)
           for r in accounts.check_keys(checks, _users(spark)).collect()}
    assert got == {1: (True, False), 2: (False, True), 3: (None, False), 4: (None, None)}


def test_resolve_users_examples(spark):
    logins = _requests(spark, [(1, "Bo", "ANA@example.com"), (2, "Bo", ""),
                               (3, "Bo", "Bo@Example.com"), (4, None, None)])
    got = {r.request_id: (r.status, r.id)
           for r in accounts.resolve_users(logins, _users(spark)).collect()}
    assert got == {1: ("matched", 1), 2: ("matched", 2), 3: ("not_found", None),
                   4: ("invalid", None)}


def test_register_users_examples_and_rerun(spark):
    ddl = ("request_id bigint, username string, email string, password string, "
           "name struct<first:string,middle:string,last:string>")
    signups = _requests(spark, [
        (1, "cy", "cy@example.com", "h3", ("Cy", None, "Ray")),
        (2, "ana", "other@example.com", "h4", None),
        (3, "di", "cy@example.com", "h5", None),
        (4, "ed", "", "h6", None)], ddl)
    users = _users(spark)
    result = accounts.register_users(signups, users)
    got = {r.request_id: (r.status, r.id, r.first_name) for r in result.collect()}
    assert got == {1: ("accepted", 3, "Cy"), 2: ("exists", None, None),
                   3: ("duplicate_in_batch", None, None), 4: ("missing_required", None, None)}
    grown = users.unionByName(accounts.accepted_accounts(result))
    again = {r.request_id: r.status for r in accounts.register_users(signups, grown).collect()}
    assert again[1] == "exists"


def test_registered_accounts_are_stored_and_turn_accepted_into_exists(spark, sf0001):

    target = f"{tempfile.mkdtemp(prefix='users-')}/users"
    first = {r.request_id: r.status for r in jobs.register_users(spark, sf0001, target).collect()}
    second = {r.request_id: r.status for r in jobs.register_users(spark, sf0001, target).collect()}
    accepted = [k for k, v in first.items() if v == "accepted"]
    assert accepted and all(second[k] == "exists" for k in accepted)
    stored = spark.read.parquet(target)
    assert stored.count() == stored.select("id").distinct().count()


def test_registration_starts_over_after_a_first_write_that_stopped(spark, sf0001):
    target = f"{tempfile.mkdtemp(prefix='users-')}/users"
    os.makedirs(f"{target}/_temporary/0")
    issued = [r.id for r in jobs.register_users(spark, sf0001, target).collect() if r.id is not None]
    before = read_table(spark, sf0001, "users")
    assert min(issued) > before.agg({"id": "max"}).first()[0]
    assert spark.read.parquet(target).count() == before.count() + len(issued)


def test_half_copied_users_table_is_refused(spark, sf0001):
    target = f"{tempfile.mkdtemp(prefix='users-')}/users"
    read_table(spark, sf0001, "users").write.parquet(target)
    os.remove(f"{target}/_SUCCESS")
    with pytest.raises(ValueError):
        jobs.register_users(spark, sf0001, target)


def test_requests_for_one_hot_key_are_split(spark):
    """Half of the requests ask for one username, a quarter for none."""
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
             "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    try:
        name = (F.when(F.col("id") % 4 < 2, F.lit("demo")).when(F.col("id") % 4 == 2, F.concat(F.lit("u"), F.col("id"))))
        requests = spark.range(0, 60_000, 1, 8).select(
            F.col("id").alias("request_id"), name.alias("username"), F.lit(None).cast("string").alias("email"),
            F.lit(None).cast("timestamp").alias("requested_at"))
        users = spark.range(0, 2_000).select("id", F.when(F.col("id") == 0, "demo").otherwise(F.concat(F.lit("u"), "id"))
                                             .alias("username"), F.lit("x").alias("email"))
        found = accounts.check_keys(requests, users)
        rows = found.groupBy("username").count().collect()
        assert {x.username: x["count"] for x in rows} == {True: 30_000 + 500, False: 14_500, None: 15_000}
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_repaired_emails_stay_distinct_and_need_no_second_repair(spark):
    users = spark.createDataFrame([(1, "A@x"), (2, "a@x"), (3, "B@x"), (3, "B@x"), (4, None), (5, "c@x"), (6, "É@x")],
                                  "id long, email string").withColumn("status_", F.lit(1))
    found = accounts.repair_emails(users)
    assert found.columns == [*users.columns, "status"]
    assert sorted((x.id, x.email, x.status) for x in found.where("id <> 4").collect()) == [
        (1, "A@x", "clash"), (2, "a@x", "unchanged"), (3, "b@x", "repaired"), (3, "b@x", "repaired"),
        (5, "c@x", "unchanged"), (6, "é@x", "repaired")]
    assert accounts.repair_emails(found.drop("status")).where("status = 'repaired'").count() == 0
