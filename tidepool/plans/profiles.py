"""User profile jobs over the profile change stream."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.streams import apply_changelog, latest_per_key, unbroken_periods
from tidepool.plans.common import table
from tidepool.session import work_path

PROFILE = ["user_id", "name", "balance", "age", "email"]


def current_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current profile per user: the latest change wins, a delete removes the user."""
    changes = table(spark, base_dir, "profile_changes")
    latest = latest_per_key(changes, ["user_id"], ["change_id"], ["op", "name", "balance", "age", "email"])
    return latest.where(F.col("op") != "-D").select(*PROFILE)


CURRENT_PROFILES_SQL = """
SELECT user_id, name, balance, age, email FROM (
    SELECT * FROM profile_changes QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY change_id DESC) = 1)
WHERE op <> '-D'
"""


def profile_changelog_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The multiset of profile rows the keyless changelog describes, with copy counts."""
    return apply_changelog(table(spark, base_dir, "profile_changes"), "op", PROFILE)


PROFILE_CHANGELOG_ROWS_SQL = """
SELECT user_id, name, balance, age, email, copies FROM (
    SELECT user_id, name, balance, age, email,
           CAST(sum(CASE WHEN op IN ('+I', '+U') THEN 1 WHEN op IN ('-U', '-D') THEN -1 ELSE 0 END) AS BIGINT) AS copies
    FROM profile_changes GROUP BY ALL)
WHERE copies > 0
"""


def profile_catalog_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current user directory appended twice to a new catalog table (created with its
    database if absent); values are cast to the table's types with checks."""
    from tidepool.sinks.catalog import append_table

    name = f"user_directory_{uuid.uuid4().hex[:12]}"
    directory = current_profiles(spark, base_dir).select("user_id", "name", "age")
    schema = "user_id STRING, name STRING, age INT"
    location = work_path(spark, "user-directory")
    for _ in range(2):
        append_table(spark, directory, "tidepool_profiles", name, schema, location=location)
    return spark.table(f"tidepool_profiles.{name}")


PROFILE_CATALOG_APPEND_SQL = """
WITH cur AS (SELECT user_id, name, age FROM (
    SELECT * FROM profile_changes QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY change_id DESC) = 1)
    WHERE op <> '-D')
SELECT * FROM cur UNION ALL SELECT * FROM cur
"""


def profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which profile a user had at any time: one row per unbroken period without a change."""
    changes = table(spark, base_dir, "profile_changes")
    return unbroken_periods(changes, ["user_id"], "change_time", "change_id", F.col("op").isin("+I", "+U"), PROFILE[1:])


PROFILE_HISTORY_SQL = """
WITH moments AS (SELECT DISTINCT user_id, change_time AS t FROM profile_changes),
held AS (
    SELECT m.user_id, m.t, arg_max(CASE WHEN op IN ('+I', '+U') THEN {'name': name, 'balance': balance, 'age': age, 'email': email} END,
                                   change_id) AS p,
           arg_max(op IN ('+I', '+U'), change_id) AS alive
    FROM moments m JOIN profile_changes c ON c.user_id = m.user_id AND c.change_time <= m.t GROUP BY m.user_id, m.t
),
states AS (SELECT user_id, t, CASE WHEN alive THEN CAST(p AS VARCHAR) END AS p FROM held),
kept AS (
    SELECT * FROM states QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY t) = 1
        OR p IS DISTINCT FROM lag(p) OVER (PARTITION BY user_id ORDER BY t)
),
periods AS (SELECT *, lead(t) OVER (PARTITION BY user_id ORDER BY t) AS until FROM kept)
SELECT q.user_id, q.t AS valid_from, until AS valid_to, h.p.name AS name, h.p.balance AS balance, h.p.age AS age, h.p.email AS email
FROM periods q JOIN held h ON h.user_id = q.user_id AND h.t = q.t WHERE q.p IS NOT NULL
"""
