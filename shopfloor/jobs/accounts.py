"""Account report jobs over ``users`` and the request tables in a folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.text import is_present
from shopfloor.plans import accounts as plan
from shopfloor.plans import guessing
from shopfloor.sources.sinks import append_table, is_table, stage_table, workspace_dir, write_table
from shopfloor.sources.tables import read_path, read_table


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "users")


def check_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.check_keys(read_table(spark, tables_dir, "key_checks"), _users(spark, tables_dir))


def key_check_outcomes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.key_check_outcomes_daily(read_table(spark, tables_dir, "key_checks"),
                                         _users(spark, tables_dir))


def resolve_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.resolve_users(read_table(spark, tables_dir, "logins"), _users(spark, tables_dir))


def password_guessing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return guessing.password_guessing(read_table(spark, tables_dir, "logins"), _users(spark, tables_dir))


def login_outcomes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.login_outcomes_daily(read_table(spark, tables_dir, "logins"),
                                     _users(spark, tables_dir))


def register_users(spark: SparkSession, tables_dir: str, users_path: str | None = None) -> DataFrame:
    """Judge the ``signups`` batch against the accounts stored at ``users_path``
    (a Parquet table; it starts as a copy of the folder's ``users`` table), append the
    accepted accounts to it, and return the judgement. Without a path the table goes to
    a fresh folder under the session's shared checkpoint location.

    Every accepted row has a username, email and password by construction; the
    write is refused if any does not, so nothing incomplete is ever appended.
    """
    users_path = users_path or workspace_dir(spark, "accounts", f"users-{uuid.uuid4().hex}")
    if not is_table(spark, users_path):
        append_table(_users(spark, tables_dir), users_path)
    stored = read_path(spark, users_path, "users")
    registered = stage_table(plan.register_users(read_table(spark, tables_dir, "signups"), stored),
                             "registered")
    accepted = plan.accepted_accounts(registered)
    incomplete = accepted.filter(~(is_present("username") & is_present("email")
                                   & is_present("password"))).limit(1).count()
    if incomplete:
        raise ValueError("an accepted account lacks a username, email or password")
    append_table(accepted.select(*[F.col(c) for c in plan.ACCOUNT_COLUMNS]), users_path)
    return registered


def signup_outcomes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.signup_outcomes_daily(read_table(spark, tables_dir, "signups"),
                                      _users(spark, tables_dir))


def unreachable_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.unreachable_emails(_users(spark, tables_dir))


def users_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.users_key_conflicts(_users(spark, tables_dir))


def user_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.user_identity_clusters(_users(spark, tables_dir))


def repair_account_emails(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the users table with repaired emails to ``target/users`` and the accounts
    whose emails clash to ``target/clashes``; return each account's ``status`` and email.

    ``target`` must not hold these tables yet. Without one they go to a fresh folder
    under the session's shared checkpoint location.
    """
    target = target or workspace_dir(spark, "accounts", f"emails-{uuid.uuid4().hex}")
    judged = stage_table(plan.repair_emails(_users(spark, tables_dir)), "emails")
    write_table(judged.drop("status"), f"{target}/users")
    write_table(judged.filter(F.col("status") == F.lit("clash")).drop("status"), f"{target}/clashes")
    return judged.select("id", "status", "email")
