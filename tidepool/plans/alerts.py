"""The alert feed: what the people on duty read.

Transactions and logins arrive as two streams, each with its own checkpoint. Both write to one
feed. A row may be days late and still raise an alert, or show that one was wrong.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import local_day
from tidepool.operators import scan
from tidepool.plans.common import table
from tidepool.plans.logins import BURSTS_SQL, failure_bursts
from tidepool.plans.payments import (
    FRAUD_MATCHES_SQL,
    FRAUD_RULE_ALERTS_SQL,
    LOCATION_FREQUENCY_ALERTS_SQL,
    amount_alerts,
    location_alerts,
    small_then_large,
)
from tidepool.session import use_utc, work_path
from tidepool.streaming.history import DayHistory, new_rows, revise, standing
from tidepool.streaming.runner import run_available
from tidepool.tables import stream_table

ALERT = "alert_type STRING, user_id STRING, alert_time BIGINT, source_id STRING, rule_id STRING, message STRING"
TXN = "tx_id STRING, `offset` BIGINT, user_id STRING, amount DOUBLE, status STRING, location STRING, event_time BIGINT"
LOGIN = "`offset` BIGINT, user_id STRING, status STRING, event_time BIGINT"
FRAUD_REACH_MS = 300_000
LOGIN_REACH_MS = 10_000


def user_alert_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """All fraud and login alerts as readable messages, written from the two streams and read back."""
    root = work_path(spark, "alert-feed")
    alert_feed_run(spark, base_dir, base_dir, root)
    return read_alert_feed(spark, root)


def alert_feed_run(spark: SparkSession, inbox: str, rules_dir: str, root: str, max_files: int | None = None) -> None:
    """One run of both streams: continues from the checkpoints under ``root``, or starts there.

    Rules are read again for every micro-batch. A new version counts from the next one on.
    """
    use_utc(spark)
    feed = {source: DayHistory(spark, f"{root}/feed-{source}", f"{ALERT}, change INT") for source in ("payments", "logins")}
    paid = DayHistory(spark, f"{root}/transactions", TXN)
    tried = DayHistory(spark, f"{root}/logins", LOGIN)

    def payments(batch: DataFrame, batch_id: int) -> None:
        days = new_rows(batch, batch_id, paid, "event_time", ["tx_id"], "offset")
        detect = lambda txns: payment_alerts(txns, table(spark, rules_dir, "fraud_rules"))
        revise(detect, "user_id", "event_time", FRAUD_REACH_MS, paid, feed["payments"], days, batch_id)

    def logins(batch: DataFrame, batch_id: int) -> None:
        days = new_rows(batch, batch_id, tried, "event_time", ["offset"], "offset")
        revise(login_alerts, "user_id", "event_time", LOGIN_REACH_MS, tried, feed["logins"], days, batch_id)

    txns = stream_table(spark, inbox, "txn_events", max_files).select("tx_id", "offset", "user_id", "amount", "status", "location", "event_time")
    tries = stream_table(spark, inbox, "login_events", max_files).select("offset", "user_id", "status", "event_time")
    for name, stream, write in (("payments", txns, payments), ("logins", tries, logins)):
        run_available(stream.writeStream.option("checkpointLocation", f"{root}/checkpoint-{name}").foreachBatch(write))


def read_alert_feed(spark: SparkSession, root: str) -> DataFrame:
    """The alerts that stand."""
    payments, logins = (standing(DayHistory(spark, f"{root}/feed-{s}", f"{ALERT}, change INT")) for s in ("payments", "logins"))
    return payments.unionByName(logins)


def payment_alerts(txns: DataFrame, rules: DataFrame) -> DataFrame:
    """Alerts of the three payment checks, each with the ``day`` it starts on."""
    chunk_rows = scan.chunk_rows_for(txns)
    pairs = small_then_large(txns, chunk_rows).select(*alert(
        "fraud_small_then_large", "large_time", "small_tx_id", None, local_day("small_time"),
        "User %s paid %.2f (%s) and %d s later %.2f (%s)", "user_id", "small_amount", "small_tx_id", "seconds", "large_amount", "large_tx_id",
    ))
    amounts = amount_alerts(txns, rules).select(*alert(
        "fraud_rule_alerts", "event_time", "tx_id", "rule_id", local_day("event_time"),
        "User %s paid %.2f (%s), more than rule %s allows", "user_id", "amount", "tx_id", "rule_id",
    ))
    places = location_alerts(txns, rules, chunk_rows).withColumn("source", F.col("day").cast("string")).select(*alert(
        "location_frequency_alerts", "alert_time", "source", "rule_id", F.col("day"),
        "User %s paid from %d places in a day, more than rule %s allows", "user_id", "location_count", "rule_id",
    ))
    return pairs.unionByName(amounts).unionByName(places)


def login_alerts(logins: DataFrame) -> DataFrame:
    """Alerts of the login check, each with the ``day`` it starts on."""
    return failure_bursts(logins).select(*alert(
        "login_failure_bursts", "third_time", "first_offset", None, local_day("first_time"),
        "User %s failed to log in three times within %d s", "user_id", "span_seconds",
    ))


def alert(kind: str, time: str, source: str, rule: str | None, day: Column, message: str, *values: str) -> list[Column]:
    shown = [F.coalesce(v, F.lit("unknown")) if v == "user_id" else F.col(v) for v in values]
    return [
        F.lit(kind).alias("alert_type"), F.col("user_id"), F.col(time).alias("alert_time"), F.col(source).cast("string").alias("source_id"),
        (F.col(rule) if rule else F.lit(None).cast("string")).alias("rule_id"), F.format_string(message, *shown).alias("message"), day.alias("day"),
    ]


USER_ALERT_FEED_SQL = f"""
SELECT 'fraud_small_then_large' AS alert_type, user_id, large_time AS alert_time, small_tx_id AS source_id, NULL AS rule_id,
       printf('User %s paid %.2f (%s) and %d s later %.2f (%s)', user_id, small_amount, small_tx_id, seconds, large_amount, large_tx_id) AS message
FROM (WITH {FRAUD_MATCHES_SQL} SELECT * FROM fraud)
UNION ALL
SELECT 'login_failure_bursts', user_id, third_time, CAST(first_offset AS VARCHAR), NULL,
       printf('User %s failed to log in three times within %d s', user_id, span_seconds)
FROM (WITH {BURSTS_SQL} SELECT * FROM bursts)
UNION ALL
SELECT 'fraud_rule_alerts', user_id, event_time, tx_id, rule_id,
       printf('User %s paid %.2f (%s), more than rule %s allows', coalesce(user_id, 'unknown'), amount, tx_id, rule_id)
FROM ({FRAUD_RULE_ALERTS_SQL})
UNION ALL
SELECT 'location_frequency_alerts', user_id, alert_time, CAST(day AS VARCHAR), rule_id,
       printf('User %s paid from %d places in a day, more than rule %s allows', user_id, location_count, rule_id)
FROM ({LOCATION_FREQUENCY_ALERTS_SQL})
"""
