"""Accounts that someone broke into and then emptied.

Logins and transactions arrive as two streams and are read as one log of events. A row may be
days late and still raise an alert, or show that one was wrong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import local_day
from tidepool.operators import scan
from tidepool.operators.joins import as_of_latest
from tidepool.operators.patterns import match_sequence
from tidepool.plans.common import FIRST_TXNS_SQL
from tidepool.session import use_utc, work_path
from tidepool.streaming.history import DayHistory, new_rows, revise, standing
from tidepool.streaming.runner import run_available
from tidepool.tables import stream_table

EVENT = "id STRING, `offset` BIGINT, user_id STRING, status STRING, amount DOUBLE, event_time BIGINT, tx_id STRING"
ALERT = "tx_id STRING, user_id STRING, amount DOUBLE, payment_time BIGINT, login_offset BIGINT, login_time BIGINT"
BURST_MS = 10_000
BREAK_IN_MS = 300_000
PAYMENT_MS = 86_400_000
LARGE = 3000


def account_takeover_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Large payments within a day of a break-in: a login that succeeds within five minutes of
    three failed ones in a row. Written from the two streams and read back."""
    root = work_path(spark, "takeovers")
    takeover_run(spark, base_dir, root)
    return read_takeovers(spark, root)


def takeover_run(spark: SparkSession, inbox: str, root: str, max_files: int | None = None) -> None:
    """One run over the input that is there: continues from the checkpoint under ``root``."""
    use_utc(spark)
    events, alerts = DayHistory(spark, f"{root}/events", EVENT), DayHistory(spark, f"{root}/alerts", f"{ALERT}, change INT")

    def write(batch: DataFrame, batch_id: int) -> None:
        days = new_rows(batch, batch_id, events, "event_time", ["id"], "offset")
        revise(takeovers, "user_id", "event_time", BURST_MS + BREAK_IN_MS + PAYMENT_MS, events, alerts, days, batch_id)

    logins = stream_table(spark, inbox, "login_events", max_files).select(
        F.concat(F.lit("login "), "offset").alias("id"), "offset", "user_id", "status", F.lit(None).cast("double").alias("amount"),
        "event_time", F.lit(None).cast("string").alias("tx_id"),
    )
    txns = stream_table(spark, inbox, "txn_events", max_files).select(
        F.concat(F.lit("payment "), "tx_id").alias("id"), "offset", "user_id", "status", "amount", "event_time", "tx_id"
    )
    stream = logins.unionByName(txns).writeStream.option("checkpointLocation", f"{root}/checkpoint")
    run_available(stream.foreachBatch(write))


def read_takeovers(spark: SparkSession, root: str) -> DataFrame:
    """The alerts that stand."""
    return standing(DayHistory(spark, f"{root}/alerts", f"{ALERT}, change INT"))


def takeovers(events: DataFrame) -> DataFrame:
    """The alerts among some users' events, each with the ``day`` of the first failed login."""
    # written once, as the ordered scan reads them several times
    logins = scan.materialize(events.where(F.col("tx_id").isNull()).select("user_id", "offset", "status", "event_time"))
    failed, succeeded = F.col("status") == "fail", F.col("status") == "success"
    tries = match_sequence(logins, ["user_id"], ["event_time", "offset"], [failed] * 3 + [succeeded], ["offset", "event_time"])
    break_ins = tries.where(
        (F.col("step2.event_time") - F.col("step0.event_time") < BURST_MS)
        & (F.col("step3.event_time") - F.col("step2.event_time") < BREAK_IN_MS)
    ).select("user_id", F.col("step3.event_time").alias("login_time"), F.col("step3.offset").alias("login_offset"),
             local_day(F.col("step0.event_time")).alias("day"))
    payments = events.where(F.col("tx_id").isNotNull() & succeeded & (F.col("amount") > LARGE)).select(
        "tx_id", "user_id", "amount", F.col("event_time").alias("payment_time")
    )
    # Only the latest break-in before a payment counts, so a busy user's payments never meet all of them.
    logins = scan.materialize(break_ins.select("user_id", "login_time", F.struct("login_time", "login_offset", "day").alias("login")))
    # Payments of users without a break-in raise no alert. The others are written once, too.
    payments = scan.materialize(payments.join(logins.select("user_id"), "user_id", "left_semi"))
    latest = as_of_latest(payments, logins, ["user_id"], "payment_time", "login_time", ["login_time"], ["login"], "tx_id")
    return latest.where(F.col("payment_time") - F.col("login.login_time") < PAYMENT_MS).select(
        "tx_id", "user_id", "amount", "payment_time", "login.login_offset", "login.login_time", "login.day"
    )


ACCOUNT_TAKEOVER_ALERTS_SQL = f"""
WITH {FIRST_TXNS_SQL},
tries AS (SELECT user_id, "offset", event_time, status, lag(status, 1) OVER w AS s3, lag(status, 2) OVER w AS s2, lag(status, 3) OVER w AS s1,
                 lag(event_time, 1) OVER w AS t3, lag(event_time, 3) OVER w AS t1
          FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY event_time, "offset")),
break_ins AS (SELECT * FROM tries WHERE status = 'success' AND s1 = 'fail' AND s2 = 'fail' AND s3 = 'fail'
              AND t3 - t1 < 10000 AND event_time - t3 < 300000)
SELECT t.tx_id, t.user_id, t.amount, t.event_time AS payment_time, b."offset" AS login_offset, b.event_time AS login_time
FROM first_txns t JOIN break_ins b ON b.user_id = t.user_id AND t.event_time - b.event_time >= 0 AND t.event_time - b.event_time < 86400000
WHERE t.status = 'success' AND t.amount > 3000
QUALIFY row_number() OVER (PARTITION BY t.tx_id ORDER BY b.event_time DESC, b."offset" DESC) = 1
"""
