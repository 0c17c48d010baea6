"""The nightly load: new deliveries into the stored tables, derived tables brought up to date.

The store is a folder of tables:

* ``machine_state``, ``machine_values`` and ``timeclock_shifts`` are merged as
  ``sources.ingest`` describes, each with its quarantine beside it.
* ``machine_execution_state`` and ``timeclock_shifts_count`` get a new version in each
  run, with the machines and employees whose rows changed (``sources.versions``). No
  stored file is ever rewritten.
* ``users`` holds the accounts from before the first run.
* ``registrations`` holds the answers to registration requests, a version for each run
  that had new ones. An accepted answer is the new account, so one write stores both:
  a run that stops has stored all of its answers or none, and the next one gives every
  request left over the answer and the id that it would have had.

Only versions whose write ended are read, so a run that stopped anywhere, the first one
included, can simply be started again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.plans.accounts import accepted_accounts, register_users
from shopfloor.plans.telemetry import EXECUTION, execution_intervals
from shopfloor.plans.timeclock import number_shifts
from shopfloor.sources import ingest
from shopfloor.sources.sinks import workspace_dir
from shopfloor.sources.tables import read_table, table_path
from shopfloor.sources.versions import add_version, read_groups, refresh_groups, versions

#: The derived tables: the column whose groups are built by themselves.
DERIVED = {"machine_execution_state": "machine_id", "timeclock_shifts_count": "employee_id"}


def read_accounts(spark: SparkSession, store: str) -> DataFrame:
    """All stored accounts: those from before the first run and the accepted ones since."""
    accounts = spark.read.parquet(versions(spark, f"{store}/users")[0])
    answers = versions(spark, f"{store}/registrations")
    return accounts.unionByName(accepted_accounts(spark.read.parquet(*answers))) if answers else accounts


def read_derived(spark: SparkSession, store: str, name: str) -> DataFrame:
    """The current ``machine_execution_state`` or ``timeclock_shifts_count``."""
    return read_groups(spark, DERIVED[name], f"{store}/{name}")


def _derive(store: str, state: DataFrame, punches: DataFrame) -> None:
    """Build the derived tables anew for machines with more rows and employees with other punches."""
    refresh_groups(state.where(F.col("property") == EXECUTION), DERIVED["machine_execution_state"], F.count(F.lit(1)),
                   execution_intervals, f"{store}/machine_execution_state")
    refresh_groups(punches, DERIVED["timeclock_shifts_count"], F.bit_xor(F.xxhash64("id", "date_start", "date_stop")),
                   number_shifts, f"{store}/timeclock_shifts_count")


def _register(spark: SparkSession, tables_dir: str, store: str) -> None:
    if not versions(spark, f"{store}/users"):
        add_version(read_table(spark, tables_dir, "users"), f"{store}/users")
    requests, answers = read_table(spark, tables_dir, "signups"), versions(spark, f"{store}/registrations")
    if answers:
        answered = spark.read.parquet(*answers).select("request_id")
        requests = requests.join(answered, "request_id", "left_anti")
    if not requests.isEmpty():
        add_version(register_users(requests, read_accounts(spark, store)), f"{store}/registrations")


def refresh_plant_tables(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Bring the deliveries in ``tables_dir`` into the store and report, for each of its
    six tables, the rows ``stored`` and the input rows or requests ``rejected``.

    Without a ``store`` a fresh one is made under the session's shared checkpoint location.
    """
    store = store or workspace_dir(spark, "store", uuid.uuid4().hex)
    rejected = {}
    for name in ("machine_state", "machine_values"):
        rejected[name] = ingest.ingest_telemetry(spark, table_path(tables_dir, name), f"{store}/{name}",
                                                 f"{store}/quarantine/{name}", name).quarantined
    rejected["timeclock_shifts"] = ingest.ingest_punches(
        spark, table_path(tables_dir, "timeclock_shifts"), f"{store}/timeclock_shifts",
        f"{store}/quarantine/timeclock_shifts").quarantined
    stored = {name: ingest.read_telemetry_table(spark, f"{store}/{name}", name)
              for name in ("machine_state", "machine_values")}
    stored["timeclock_shifts"] = ingest.read_punch_table(spark, f"{store}/timeclock_shifts")
    _derive(store, stored["machine_state"], stored["timeclock_shifts"])
    for name in DERIVED:
        stored[name] = read_derived(spark, store, name)
    _register(spark, tables_dir, store)
    stored["users"] = read_accounts(spark, store)

    answers = versions(spark, f"{store}/registrations")
    if answers:
        rejected["users"] = spark.read.parquet(*answers).filter(F.col("status") != F.lit("accepted")).count()
    counts = [table.agg(F.count(F.lit(1)).alias("stored")).select(
        F.lit(name).alias("table_name"), "stored", F.lit(rejected.get(name, 0)).cast("long").alias("rejected"))
        for name, table in stored.items()]
    return reduce(DataFrame.unionByName, counts)
