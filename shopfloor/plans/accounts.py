"""Account queries: key availability, sign-in resolution, batch registration and
audits of the stored ``users`` table.

Requests are tables of requests (``key_checks``, ``logins``, ``signups``); rows
that share a ``request_id`` are copies of one request and count once. Keys match
exactly unless a query says otherwise: case, surrounding spaces and Unicode form
all matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.temporal import utc_date
from shopfloor.functions.text import is_present, normalized_key
from shopfloor.operators import scan
from shopfloor.operators.components import connected_components
from shopfloor.operators.lookup import join_single
from shopfloor.plans.period import REQUEST_SCAN_WIDTH

ACCOUNT_COLUMNS = ["id", "username", "email", "password", "first_name", "last_name",
                   "middle_name"]


def _look_up(requests: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Left-join ``stored``, which has one row for each value of ``key``.

    Many requests may ask for one key. Adaptive execution can split such a key's
    requests only where both sides are shuffled for the join itself, and ``stored`` is
    often the result of an aggregate that is already laid out by ``key``. The join
    therefore also compares the key's length, which takes a layout of its own. Null and
    empty keys match nothing; in the length's place they get a spread of negative
    numbers, so they never meet in one task.
    """
    nowhere = -1 - F.pmod(F.xxhash64("request_id"), F.lit(4096))
    asked = requests.withColumn("_size", F.when(is_present(key), F.length(key)).otherwise(nowhere))
    return asked.join(stored.filter(is_present(key)).withColumn("_size", F.length(key).cast("long")),
                      [key, "_size"], "left").drop("_size")


def _flag_taken(requests: DataFrame, users: DataFrame, key: str, flag: str) -> DataFrame:
    """Add ``flag``, true where a stored account has the request's ``key``, else null."""
    return _look_up(requests, users.select(key).distinct().withColumn(flag, F.lit(True)), key)


# --------------------------------------------------------------------------
# Key availability


def answer_key_checks(requests: DataFrame, users: DataFrame) -> DataFrame:
    """:func:`check_keys` plus the request time."""
    req = requests.select("request_id", "username", "email", "requested_at").distinct()
    hits = _flag_taken(_flag_taken(req, users, "username", "_u_hit"), users, "email", "_e_hit")
    return hits.select(
        "request_id",
        F.when(is_present("username"), F.coalesce("_u_hit", F.lit(False))).alias("username"),
        F.when(is_present("email"), F.coalesce("_e_hit", F.lit(False))).alias("email"),
        "requested_at")


def check_keys(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Per request, whether its username and its email are already taken.

    A key that is null or empty gives null; otherwise true when a stored account
    has exactly that key. The two keys are judged independently.
    """
    return answer_key_checks(requests, users).drop("requested_at")


def key_check_outcomes_daily(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Daily counts of taken, free and missing answers for each key."""
    a = answer_key_checks(requests, users)

    def tally(c: str, want) -> Column:
        test = F.col(c).isNull() if want is None else (F.col(c) == F.lit(want))
        return F.count_if(test)

    return (a.groupBy(utc_date("requested_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 tally("username", True).alias("username_taken"),
                 tally("username", False).alias("username_free"),
                 tally("username", None).alias("username_missing"),
                 tally("email", True).alias("email_taken"),
                 tally("email", False).alias("email_free"),
                 tally("email", None).alias("email_missing")))


# --------------------------------------------------------------------------
# Sign-in resolution


def resolve_logins(requests: DataFrame, users: DataFrame) -> DataFrame:
    """:func:`resolve_users` plus the request time."""
    req = requests.select("request_id", "username", "email", "requested_at").distinct()
    kind = (F.when(is_present("email"), F.lit("email"))
            .when(is_present("username"), F.lit("username")))
    key = (F.when(is_present("email"), F.lower("email"))
           .when(is_present("username"), F.col("username")))
    asked = req.withColumn("_kind", kind).withColumn("_key", key)
    best = F.min(F.struct(F.col("id").alias("id"), F.col("username").alias("username")))
    by_email = users.groupBy(F.col("email").alias("_key")).agg(best.alias("_user")) \
        .withColumn("_kind", F.lit("email"))
    by_name = users.groupBy(F.col("username").alias("_key")).agg(best.alias("_user")) \
        .withColumn("_kind", F.lit("username"))
    lookup = by_email.unionByName(by_name)
    found = asked.join(lookup, ["_kind", "_key"], "left")
    status = (F.when(F.col("_kind").isNull(), F.lit("invalid"))
              .when(F.col("_user").isNotNull(), F.lit("matched"))
              .otherwise(F.lit("not_found")))
    return found.select("request_id", status.alias("status"),
                        F.col("_user")["id"].alias("id"),
                        F.col("_user")["username"].alias("username"), "requested_at")


def resolve_users(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Find the account each sign-in request names.

    A non-empty email is lower-cased and matched exactly against stored emails,
    with no fallback; otherwise a non-empty username is matched exactly;
    otherwise the request is ``invalid``. The lowest matching id wins. Passwords
    are not checked: this is record linkage, not authentication.
    """
    return resolve_logins(requests, users).drop("requested_at")


def login_outcomes_daily(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Daily counts of matched, not found and invalid sign-in requests."""
    r = resolve_logins(requests, users)
    return (r.groupBy(utc_date("requested_at").alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("requests")))


# --------------------------------------------------------------------------
# Batch registration


def judge_signups(requests: DataFrame, users: DataFrame,
                  scan_width: int = REQUEST_SCAN_WIDTH,
                  earlier_open_usernames: DataFrame | None = None,
                  earlier_survivor_emails: DataFrame | None = None,
                  issued_ids: DataFrame | None = None) -> DataFrame:
    """:func:`register_users` plus the request time.

    For a batch that continues earlier batches (in request order), pass the
    usernames of earlier open requests, the emails of earlier requests that
    survived the username check, and the ids already issued; the answer is then
    the one the whole sequence would get as a single batch.
    """
    req = (requests.select("request_id", "username", "email", "password", "name",
                           "requested_at").distinct())
    missing = ~(is_present("username") & is_present("email") & is_present("password"))
    flagged = _flag_taken(_flag_taken(req, users, "username", "_u_hit"), users, "email", "_e_hit")
    flagged = flagged.withColumn("_missing", missing).withColumn(
        "_exists", ~F.col("_missing") & (F.col("_u_hit").isNotNull() | F.col("_e_hit").isNotNull()))
    is_open = ~F.col("_missing") & ~F.col("_exists")
    # Lowest request per username among open requests, then per email among the survivors.
    first_u = flagged.filter(is_open).groupBy("username").agg(F.min("request_id").alias("_first_u"))
    by_name = _look_up(flagged, first_u, "username")
    dup_u = F.col("_first_u").isNotNull() & (F.col("request_id") > F.col("_first_u"))
    if earlier_open_usernames is not None:
        by_name = _flag_taken(by_name, earlier_open_usernames, "username", "_u_before")
        dup_u = dup_u | F.col("_u_before").isNotNull()
    by_name = by_name.withColumn("_dup_u", is_open & dup_u)
    survives = is_open & ~F.col("_dup_u")
    first_e = by_name.filter(survives).groupBy("email").agg(F.min("request_id").alias("_first_e"))
    by_mail = _look_up(by_name, first_e, "email")
    dup_e = F.col("_first_e").isNotNull() & (F.col("request_id") > F.col("_first_e"))
    if earlier_survivor_emails is not None:
        by_mail = _flag_taken(by_mail, earlier_survivor_emails, "email", "_e_before")
        dup_e = dup_e | F.col("_e_before").isNotNull()
    status = (F.when(F.col("_missing"), F.lit("missing_required"))
              .when(F.col("_exists"), F.lit("exists"))
              .when(F.col("_dup_u") | (survives & dup_e), F.lit("duplicate_in_batch"))
              .otherwise(F.lit("accepted")))
    judged = by_mail.withColumn("status", status).withColumn("_open", is_open).withColumn(
        "_survivor", survives)
    ids = users.select("id") if issued_ids is None else users.select("id").unionByName(issued_ids)
    return _assign_ids(judged, ids, scan_width)


def _assign_ids(judged: DataFrame, ids_taken: DataFrame, scan_width: int) -> DataFrame:
    """Give accepted requests ids after the largest stored id, in request order.

    One seed row carrying the stored maximum is put before every request and a
    running sum of ones over the accepted rows continues from it. The running sum
    is a bucketed scan, so the numbering never gathers the batch in one task.
    """
    seed = ids_taken.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("_add")).select(
        F.lit(True).alias("_seed"), F.lit(None).cast("long").alias("request_id"),
        F.lit(-scan.LONG_MAX).cast("long").alias("_order"), "_add")
    accepted = judged.filter(F.col("status") == F.lit("accepted")).select(
        F.lit(False).alias("_seed"), "request_id", F.col("request_id").alias("_order"),
        F.lit(1).cast("long").alias("_add"))
    numbered = scan.running_sum(seed.unionByName(accepted).withColumn("_all", F.lit(0)),
                                ["_all"], ["_order"], "_add", scan_width, out="_id")
    ids = numbered.filter(~F.col("_seed")).select("request_id", F.col("_id").alias("id"))
    name = F.col("name")
    return (judged.join(ids, "request_id", "left")
            .select("request_id", "status", "id", "username", "email", "password",
                    name["first"].alias("first_name"), name["middle"].alias("middle_name"),
                    name["last"].alias("last_name"), "requested_at", "_open", "_survivor"))


def register_users(requests: DataFrame, users: DataFrame,
                   scan_width: int = REQUEST_SCAN_WIDTH) -> DataFrame:
    """Validate a batch of registration requests, reject conflicts, assign ids.

    The first status that applies: ``missing_required`` (username, email or
    password null or empty), ``exists`` (username or email already stored),
    ``duplicate_in_batch`` (a lower open request has the same username, or,
    among those left, the same email), else ``accepted`` with the next id.
    """
    return judge_signups(requests, users, scan_width).drop("requested_at", "_open", "_survivor")


def signup_outcomes_daily(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Daily counts of registration outcomes, the whole table judged as one batch."""
    j = judge_signups(requests, users).drop("_open", "_survivor")
    return (j.groupBy(utc_date("requested_at").alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("requests")))


def accepted_accounts(registered: DataFrame) -> DataFrame:
    """The account rows that a registration result adds to ``users``."""
    return (registered.filter(F.col("status") == F.lit("accepted"))
            .select(*ACCOUNT_COLUMNS))


# --------------------------------------------------------------------------
# Stored-account audits


def unreachable_emails(users: DataFrame) -> DataFrame:
    """Accounts whose stored email is not all lower case, so that an email
    sign-in (which lower-cases only the supplied email) can never find them."""
    return (users.filter(F.col("email").isNotNull() & (F.col("email") != F.lower("email")))
            .select("id", "username", "email"))


def repair_emails(users: DataFrame) -> DataFrame:
    """Every account row, its columns as stored, with ``status`` and the email in
    lower case where that is safe.

    Sign-in looks for the lower-cased email, so an account whose stored email has upper
    case cannot be found. It is ``repaired`` unless the lower-cased email belongs to
    another account too (``clash``); the others are ``unchanged``. Accounts per email
    are compared by their smallest and largest id, so a repeated row is no clash.
    """
    target = F.lower("email")
    owners = (users.groupBy(target.alias("_target"))
              .agg(F.min("id").alias("_first"), F.max("id").alias("_last"))
              .filter(F.col("_first") < F.col("_last")).select("_target", F.lit(True).alias("_shared")))
    findable = F.coalesce(F.col("email") == target, F.lit(True))
    asked = users.filter(~findable).withColumn("_target", target).join(owners, "_target", "left")
    repaired = asked.withColumn("email", F.when(F.col("_shared"), F.col("email")).otherwise(F.col("_target")))
    status = F.when(F.col("_shared"), F.lit("clash")).otherwise(F.lit("repaired"))
    return (repaired.select(*users.columns, status.alias("status"))
            .unionByName(users.filter(findable).withColumn("status", F.lit("unchanged"))))


def _normalized_keys(users: DataFrame) -> DataFrame:
    def keys(kind: str) -> DataFrame:
        return (users.filter(F.col(kind).isNotNull())
                .select(F.lit(kind).alias("kind"), normalized_key(kind).alias("norm"), "id",
                        F.col(kind).alias("key")))

    return keys("username").unionByName(keys("email"))


def users_key_conflicts(users: DataFrame) -> DataFrame:
    """Usernames or emails shared by two or more accounts once surrounding space
    and case are ignored; ``exact`` when two of them are byte-identical."""
    return (_normalized_keys(users).groupBy("kind", "norm")
            .agg(F.array_sort(F.collect_list("id")).alias("ids"),
                 F.count(F.lit(1)).alias("_n"), F.countDistinct("key").alias("_distinct"))
            .filter(F.col("_n") >= 2)
            .select("kind", "norm", "ids", (F.col("_n") > F.col("_distinct")).alias("exact")))


def user_identity_clusters(users: DataFrame) -> DataFrame:
    """Connected groups of accounts linked by a normalized email or username.

    Each account is linked to the first one with the same key, so a key that very many
    share gives one link for each. ``cluster_id`` is the smallest id of the group.
    """
    keys = _normalized_keys(users).select("id", F.concat_ws(":", "kind", "norm").alias("shared"))
    firsts = keys.groupBy("shared").agg(F.min("id").alias("first"))
    roots = connected_components(join_single(keys, firsts, "shared").select(F.col("id").alias("a"), F.col("first").alias("b")))
    clusters = (users.select("id").distinct().join(roots.withColumnRenamed("node", "id"), "id", "left")
                .select("id", F.coalesce("root", "id").alias("cluster_id")))
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return join_single(clusters, sizes, "cluster_id").select("id", "cluster_id", "cluster_size")
