"""Login security jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.patterns import match_sequence
from tidepool.plans.common import table


def login_failure_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three failed logins in a row by one user (event-time order) within ten seconds;
    four in a row give two overlapping matches."""
    return failure_bursts(table(spark, base_dir, "login_events").select("offset", "user_id", "status", "event_time"))


def failure_bursts(logins: DataFrame) -> DataFrame:
    """The bursts among login events."""
    failed = F.col("status") == F.lit("fail")
    matches = match_sequence(
        logins, ["user_id"], ["event_time", "offset"], [failed, failed, failed],
        ["offset", "event_time"], ts="event_time", within=10_000,
    )
    return matches.select(
        "user_id",
        F.col("step0.offset").alias("first_offset"),
        F.col("step0.event_time").alias("first_time"),
        F.col("step1.event_time").alias("second_time"),
        F.col("step2.event_time").alias("third_time"),
        ((F.col("step2.event_time") - F.col("step0.event_time")) / F.lit(1000)).cast("long").alias("span_seconds"),
    )


BURSTS_SQL = """
login_seq AS (
    SELECT user_id, "offset", status, event_time,
           lead(status, 1) OVER w AS s1, lead(status, 2) OVER w AS s2,
           lead(event_time, 1) OVER w AS t1, lead(event_time, 2) OVER w AS t2
    FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY event_time, "offset")
),
bursts AS (
    SELECT user_id, "offset" AS first_offset, event_time AS first_time, t1 AS second_time, t2 AS third_time,
           CAST(trunc((t2 - event_time) / 1000) AS BIGINT) AS span_seconds
    FROM login_seq WHERE status = 'fail' AND s1 = 'fail' AND s2 = 'fail' AND t2 - event_time < 10000
)"""

LOGIN_FAILURE_BURSTS_SQL = f"""
WITH {BURSTS_SQL}
SELECT * FROM bursts
"""
