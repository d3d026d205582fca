"""Windowed reports over the payment transaction log.

Event-time windows use ``event_time`` (epoch ms); arrival-time windows use the
stored ``arrival_time``, which stands in for the wall clock so that a replay of
the log gives the same windows as the live run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import ms_to_ts
from tidepool.operators import windows as W
from tidepool.operators.scan import range_frame
from tidepool.plans.common import FIRST_TXNS_SQL, arrival_order, first_deliveries, table

HOUR = 3_600_000


def window_top_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hourly window, the three locations with the highest single transaction."""
    txns = first_deliveries(spark, base_dir, "location", "amount", "event_time").where(F.col("amount").isNotNull())
    peaks = W.tumble(txns, ["location"], ms_to_ts("event_time"), "1 hour", {"max_amount": ("max", "amount")})
    ranked = W.rank_within(
        peaks, ["window_start"], [F.col("max_amount").desc(), F.col("location").asc_nulls_last()], 3
    )
    return ranked.select(
        "window_start", "window_end", F.col("rank").cast("int"), "location", "max_amount"
    )


WINDOW_TOP_LOCATIONS_SQL = f"""
WITH {FIRST_TXNS_SQL},
peaks AS (
    SELECT event_time - (((event_time % 3600000) + 3600000) % 3600000) AS ws, location,
           max(amount) AS max_amount
    FROM first_txns WHERE amount IS NOT NULL GROUP BY 1, 2
)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3600000) * 1000) AS window_end,
       CAST(rank AS INTEGER) AS rank, location, max_amount
FROM (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY max_amount DESC, location ASC NULLS LAST) AS rank
      FROM peaks)
WHERE rank <= 3
"""


def window_top_txns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three largest transactions per location in each hourly window."""
    txns = W.assign_windows(
        first_deliveries(spark, base_dir, "location", "amount", "event_time").where(F.col("amount").isNotNull()),
        ms_to_ts("event_time"),
        "1 hour",
    )
    ranked = W.rank_within(
        txns, ["window_start", "location"], [F.col("amount").desc(), F.col("tx_id").asc()], 3
    )
    return ranked.select(
        "window_start", "window_end", "location", F.col("rank").cast("int"), "tx_id", "amount"
    )


WINDOW_TOP_TXNS_SQL = f"""
WITH {FIRST_TXNS_SQL},
t AS (SELECT *, event_time - (((event_time % 3600000) + 3600000) % 3600000) AS ws
      FROM first_txns WHERE amount IS NOT NULL)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3600000) * 1000) AS window_end,
       location, CAST(rank AS INTEGER) AS rank, tx_id, amount
FROM (SELECT *, row_number() OVER (PARTITION BY ws, location ORDER BY amount DESC, tx_id) AS rank FROM t)
WHERE rank <= 3
"""


def window_top_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three largest transactions across all users in each one-minute window."""
    txns = W.assign_windows(
        first_deliveries(spark, base_dir, "user_id", "amount", "event_time").where(F.col("amount").isNotNull()),
        ms_to_ts("event_time"),
        "1 minute",
    )
    ranked = W.rank_within(txns, ["window_start"], [F.col("amount").desc(), F.col("tx_id").asc()], 3)
    return ranked.select(
        "window_start", "window_end", F.col("rank").cast("int"), "tx_id", "user_id", "amount"
    )


WINDOW_TOP_OVERALL_SQL = f"""
WITH {FIRST_TXNS_SQL},
t AS (SELECT *, event_time - (((event_time % 60000) + 60000) % 60000) AS ws
      FROM first_txns WHERE amount IS NOT NULL)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end,
       CAST(rank AS INTEGER) AS rank, tx_id, user_id, amount
FROM (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY amount DESC, tx_id) AS rank FROM t)
WHERE rank <= 3
"""


def window_top_amount_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and hourly window, the three largest transactions as ordered lists."""
    from tidepool.operators.ranking import window_top_list

    txns = table(spark, base_dir, "txn_events").select("user_id", "event_time", "arrival_time", "offset", "tx_id", "amount")
    out = window_top_list(txns, ["user_id"], ms_to_ts("event_time"), "1 hour", "amount", ["arrival_time", "offset"],
                          ["tx_id"], 3)
    return out.select("user_id", "window_start", "window_end", "top_tx_id", "top_amount").withColumnsRenamed(
        {"top_tx_id": "top_tx_ids", "top_amount": "top_amounts"}
    )


WINDOW_TOP_AMOUNT_LIST_SQL = """
WITH t AS (SELECT *, event_time - (((event_time % 3600000) + 3600000) % 3600000) AS ws
           FROM txn_events WHERE amount IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, ws ORDER BY amount DESC, arrival_time, "offset") AS rn
      FROM t)
SELECT user_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3600000) * 1000) AS window_end,
       list(tx_id ORDER BY rn) AS top_tx_ids, list(amount ORDER BY rn) AS top_amounts
FROM r WHERE rn <= 3 GROUP BY user_id, ws
"""


def top_txns_per_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three largest transactions of each location (ties by tx_id)."""
    txns = first_deliveries(spark, base_dir, "location", "amount").where(F.col("amount").isNotNull())
    ranked = W.rank_within(txns, ["location"], [F.col("amount").desc(), F.col("tx_id").asc()], 3)
    return ranked.select("location", F.col("rank").cast("int"), "tx_id", "amount")


TOP_TXNS_PER_LOCATION_SQL = f"""
WITH {FIRST_TXNS_SQL}
SELECT location, CAST(rank AS INTEGER) AS rank, tx_id, amount
FROM (SELECT *, row_number() OVER (PARTITION BY location ORDER BY amount DESC, tx_id) AS rank
      FROM first_txns WHERE amount IS NOT NULL)
WHERE rank <= 3
"""


def user_hourly_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and hour: count, total, min and max amount and the transactions holding them."""
    txns = table(spark, base_dir, "txn_events")
    stats = W.window_stats(txns, ["user_id"], ms_to_ts("event_time"), "1 hour", "amount", "tx_id", ["offset"])
    return stats.select(
        "user_id",
        "window_start",
        "window_end",
        F.col("rows").alias("txn_count"),
        F.col("total").alias("total_amount"),
        F.col("min_value").alias("min_amount"),
        F.col("max_value").alias("max_amount"),
        "min_tx_id",
        "max_tx_id",
    )


USER_HOURLY_STATS_SQL = """
WITH t AS (SELECT *, event_time - (((event_time % 3600000) + 3600000) % 3600000) AS ws FROM txn_events)
SELECT user_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3600000) * 1000) AS window_end,
       count(*) AS txn_count, sum(amount) AS total_amount, min(amount) AS min_amount, max(amount) AS max_amount,
       arg_min(tx_id, (amount, "offset")) FILTER (WHERE amount IS NOT NULL) AS min_tx_id,
       arg_max(tx_id, (amount, -"offset")) FILTER (WHERE amount IS NOT NULL) AS max_tx_id
FROM t GROUP BY user_id, ws
"""


def user_sliding_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user spend in one-hour windows advancing every thirty minutes."""
    txns = table(spark, base_dir, "txn_events")
    return W.hop(
        txns,
        ["user_id"],
        ms_to_ts("event_time"),
        "1 hour",
        "30 minutes",
        {"txn_count": ("rows", None), "total_amount": ("sum", "amount")},
    )


USER_SLIDING_TOTALS_SQL = """
WITH t AS (SELECT *, event_time - (((event_time % 1800000) + 1800000) % 1800000) AS s0 FROM txn_events),
w AS (SELECT user_id, amount, s0 AS ws FROM t UNION ALL SELECT user_id, amount, s0 - 1800000 FROM t)
SELECT user_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3600000) * 1000) AS window_end,
       count(*) AS txn_count, sum(amount) AS total_amount
FROM w GROUP BY user_id, ws
"""


def location_cumulative_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running totals per location within each UTC day, reported hour by hour."""
    txns = table(spark, base_dir, "txn_events")
    return W.cumulate(
        txns,
        ["location"],
        "event_time",
        HOUR,
        24 * HOUR,
        {"txn_count": ("rows", None), "total_amount": ("sum", "amount")},
    )


LOCATION_CUMULATIVE_DAILY_SQL = """
WITH t AS (SELECT location, amount, event_time - (((event_time % 86400000) + 86400000) % 86400000) AS d,
                  event_time FROM txn_events),
s AS (SELECT *, CAST(floor((event_time - d) / 3600000) AS INTEGER) AS step FROM t),
k AS (SELECT s.*, k FROM s, range(1, 25) AS r(k) WHERE k > step)
SELECT location, make_timestamp(d * 1000) AS window_start, make_timestamp((d + k * 3600000) * 1000) AS window_end,
       count(*) AS txn_count, sum(amount) AS total_amount
FROM k GROUP BY location, d, k
"""


def arrival_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions per location in ten-second windows of arrival time."""
    txns = table(spark, base_dir, "txn_events")
    return W.tumble(txns, ["location"], "arrival_time", "10 seconds", {"arrivals": ("rows", None)})


ARRIVAL_WINDOW_COUNTS_SQL = """
WITH t AS (SELECT location, epoch_us(arrival_time) AS us FROM txn_events),
w AS (SELECT location, us - (((us % 10000000) + 10000000) % 10000000) AS ws FROM t)
SELECT location, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       count(*) AS arrivals
FROM w GROUP BY location, ws
"""


def arrival_sliding_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions per location in ten-second arrival windows sliding every five seconds."""
    txns = table(spark, base_dir, "txn_events")
    return W.hop(txns, ["location"], "arrival_time", "10 seconds", "5 seconds", {"arrivals": ("rows", None)})


ARRIVAL_SLIDING_COUNTS_SQL = """
WITH t AS (SELECT location, epoch_us(arrival_time) AS us FROM txn_events),
s AS (SELECT location, us - (((us % 5000000) + 5000000) % 5000000) AS s0 FROM t),
w AS (SELECT location, s0 AS ws FROM s UNION ALL SELECT location, s0 - 5000000 FROM s)
SELECT location, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       count(*) AS arrivals
FROM w GROUP BY location, ws
"""


def arrival_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's transactions grouped into arrival-time sessions split by more than 3 s of quiet."""
    txns = table(spark, base_dir, "txn_events").where(F.col("user_id").isNotNull())
    txns = txns.withColumn("_arrival_us", F.unix_micros("arrival_time"))
    return W.session_islands(
        txns,
        ["user_id"],
        "_arrival_us",
        "offset",
        3_000_000,
        {"txn_count": ("rows", None), "total_amount": ("sum", "amount")},
        unit="us",
    )


ARRIVAL_SESSIONS_SQL = """
WITH t AS (SELECT user_id, amount, epoch_us(arrival_time) AS us, "offset" FROM txn_events WHERE user_id IS NOT NULL),
g AS (SELECT *, CASE WHEN us - lag(us) OVER (PARTITION BY user_id ORDER BY us, "offset") <= 3000000
                     THEN 0 ELSE 1 END AS new_session FROM t),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY us, "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, make_timestamp(min(us)) AS session_start, make_timestamp(max(us) + 3000000) AS session_end,
       count(*) AS txn_count, sum(amount) AS total_amount
FROM s GROUP BY user_id, sid
"""


def window_last_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and minute: total amount and the event time of the last transaction to arrive."""
    txns = table(spark, base_dir, "txn_events")
    out = W.window_reduce(txns, ["user_id"], ms_to_ts("event_time"), "1 minute", "amount", "event_time", arrival_order())
    return out.select(
        "user_id", "window_start", "window_end",
        F.col("total").alias("total_amount"), F.col("last_event_time").alias("last_event_time"),
    )


WINDOW_LAST_ARRIVAL_SQL = """
WITH t AS (SELECT *, event_time - (((event_time % 60000) + 60000) % 60000) AS ws FROM txn_events)
SELECT user_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end,
       sum(amount) AS total_amount, arg_max(event_time, (arrival_time, "offset")) AS last_event_time
FROM t GROUP BY user_id, ws
"""


def window_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """The transaction ids of each user's hourly window, in arrival order."""
    txns = table(spark, base_dir, "txn_events")
    out = W.window_members(txns, ["user_id"], ms_to_ts("event_time"), "1 hour", "tx_id", arrival_order())
    return out.withColumnRenamed("members", "tx_ids")


WINDOW_MEMBERS_SQL = """
WITH t AS (SELECT *, event_time - (((event_time % 3600000) + 3600000) % 3600000) AS ws FROM txn_events)
SELECT user_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3600000) * 1000) AS window_end,
       list(tx_id ORDER BY arrival_time, "offset") AS tx_ids
FROM t GROUP BY user_id, ws
"""


def hop_window_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every transaction tagged with both one-hour windows (sliding 30 min) holding it."""
    txns = table(spark, base_dir, "txn_events").select("offset", "tx_id", "event_time")
    out = W.assign_windows(txns, ms_to_ts("event_time"), "1 hour", "30 minutes")
    return out.select("offset", "tx_id", "window_start", "window_end")


HOP_WINDOW_ASSIGNMENT_SQL = """
WITH t AS (SELECT "offset", tx_id, event_time - (((event_time % 1800000) + 1800000) % 1800000) AS s0 FROM txn_events),
w AS (SELECT "offset", tx_id, s0 AS ws FROM t UNION ALL SELECT "offset", tx_id, s0 - 1800000 FROM t)
SELECT "offset", tx_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3600000) * 1000) AS window_end
FROM w
"""


def moving_avg_amount_10s(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, the mean amount over the ten seconds of event time up to each transaction."""
    txns = table(spark, base_dir, "txn_events").select("offset", "user_id", "amount", "event_time")
    out = range_frame(txns, ["user_id"], "event_time", 10_000, {"moving_avg": F.avg("amount")})
    return out.select("offset", "user_id", "moving_avg")


MOVING_AVG_AMOUNT_10S_SQL = """
SELECT "offset", user_id,
       avg(amount) OVER (PARTITION BY user_id ORDER BY event_time RANGE BETWEEN 10000 PRECEDING AND CURRENT ROW)
       AS moving_avg
FROM txn_events
"""
