"""Per-user running figures and count windows over the transaction log, in arrival order.

Arrival order is ``arrival_time``, ties by ``offset``. Every row counts, redelivered
copies included, as a live keyed reducer would see them; null amounts add nothing.
A null user forms its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import count_windows as CW
from tidepool.operators import running as R
from tidepool.operators.scan import Agg
from tidepool.plans.common import table

ARRIVAL = ["arrival_time", "offset"]
USER = ["user_id"]


def _txns(spark: SparkSession, base_dir: str, *extra: str) -> DataFrame:
    return table(spark, base_dir, "txn_events").select("offset", "user_id", "arrival_time", "amount", *extra)


def running_user_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running spend per user on every transaction, keeping the user's first tx_id."""
    out = R.running_sum(_txns(spark, base_dir, "tx_id"), USER, ARRIVAL, "amount", first_of="tx_id")
    return out.select("offset", "user_id", "running_total", "first_tx_id")


_ARRIVAL_WINDOW = 'PARTITION BY user_id ORDER BY arrival_time, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW'

RUNNING_USER_SUM_SQL = f"""
SELECT "offset", user_id, coalesce(sum(amount) OVER w, 0) AS running_total, first(tx_id) OVER w AS first_tx_id
FROM txn_events WINDOW w AS ({_ARRIVAL_WINDOW})
"""


def running_min_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running smallest and largest amount per user."""
    out = R.running_min_max(_txns(spark, base_dir), USER, ARRIVAL, "amount")
    return out.select("offset", "user_id", "running_min", "running_max")


RUNNING_MIN_MAX_SQL = f"""
SELECT "offset", user_id, min(amount) OVER w AS running_min, max(amount) OVER w AS running_max
FROM txn_events WINDOW w AS ({_ARRIVAL_WINDOW})
"""


def running_extreme_txn(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every transaction, the user's largest and smallest transaction so far (earliest wins ties)."""
    out = R.running_extreme_row(_txns(spark, base_dir, "tx_id"), USER, ARRIVAL, "amount", "tx_id")
    return out.select("offset", "user_id", "max_tx_id", "max_amount", "min_tx_id", "min_amount")


RUNNING_EXTREME_TXN_SQL = f"""
WITH n AS (SELECT *, row_number() OVER ({_ARRIVAL_WINDOW.replace(' ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW', '')}) AS rn
           FROM txn_events),
m AS (SELECT "offset", user_id,
        max(CASE WHEN amount IS NOT NULL THEN struct_pack(a := amount, r := -rn, t := tx_id) END) OVER w AS mx,
        min(CASE WHEN amount IS NOT NULL THEN struct_pack(a := amount, r := rn, t := tx_id) END) OVER w AS mn
      FROM n WINDOW w AS (PARTITION BY user_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT "offset", user_id, mx.t AS max_tx_id, mx.a AS max_amount, mn.t AS min_tx_id, mn.a AS min_amount FROM m
"""


def running_record_holder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's record transaction, replaced only by a strictly larger amount."""
    out = R.running_record(_txns(spark, base_dir, "tx_id", "event_time"), USER, ARRIVAL, "amount", "tx_id")
    return out.select(
        "offset", "user_id", "record_tx_id", "record_amount", F.col("event_time").alias("as_of")
    )


RUNNING_RECORD_HOLDER_SQL = f"""
WITH n AS (SELECT *, row_number() OVER ({_ARRIVAL_WINDOW.replace(' ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW', '')}) AS rn
           FROM txn_events),
m AS (SELECT "offset", user_id, event_time,
        max(CASE WHEN amount IS NOT NULL THEN struct_pack(a := amount, r := -rn, t := tx_id) END) OVER w AS mx
      FROM n WINDOW w AS (PARTITION BY user_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT "offset", user_id, mx.t AS record_tx_id, mx.a AS record_amount, event_time AS as_of FROM m
"""


def running_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running mean amount per user."""
    out = R.running_avg(_txns(spark, base_dir), USER, ARRIVAL, "amount")
    return out.select("offset", "user_id", "running_avg")


RUNNING_AVG_SQL = f"""
SELECT "offset", user_id, avg(amount) OVER w AS running_avg
FROM txn_events WINDOW w AS ({_ARRIVAL_WINDOW})
"""


def count_window_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's transactions totalled in consecutive pairs; an unpaired last row gives nothing."""
    return CW.count_tumble(
        _txns(spark, base_dir), USER, ARRIVAL, 2,
        {"first_offset": ("first", "offset"), "last_offset": ("last", "offset"), "total_amount": ("sum", "amount")},
    )


_RN = 'row_number() OVER (PARTITION BY user_id ORDER BY arrival_time, "offset")'

COUNT_WINDOW_TOTALS_SQL = f"""
WITH n AS (SELECT *, {_RN} AS rn FROM txn_events)
SELECT user_id, CAST((rn - 1) // 2 + 1 AS BIGINT) AS window_no, arg_min("offset", rn) AS first_offset,
       arg_max("offset", rn) AS last_offset, sum(amount) AS total_amount
FROM n GROUP BY user_id, (rn - 1) // 2 HAVING count(*) = 2
"""


def count_sliding_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """At every second transaction of a user, the total of the user's last four or fewer."""
    return CW.count_slide(
        _txns(spark, base_dir), USER, ARRIVAL, 4, 2,
        {"rows": ("rows", None), "total_amount": ("sum", "amount")},
    ).select("user_id", "at_row", "rows", "total_amount")


COUNT_SLIDING_TOTALS_SQL = f"""
WITH n AS (SELECT *, {_RN} AS rn FROM txn_events),
w AS (SELECT user_id, rn AS at_row,
             count(*) OVER (PARTITION BY user_id ORDER BY rn ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS rows,
             sum(amount) OVER (PARTITION BY user_id ORDER BY rn ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS total_amount
      FROM n)
SELECT user_id, at_row, rows, total_amount FROM w WHERE at_row % 2 = 0
"""


def count_cumulative_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """At every tenth transaction of a user, the user's total so far."""
    out = CW.count_cumulative(
        _txns(spark, base_dir), USER, ARRIVAL, 10, {"total_amount": Agg("sum", F.col("amount"))}
    )
    return out.select("user_id", "at_row", "total_amount")


COUNT_CUMULATIVE_TOTALS_SQL = f"""
WITH n AS (SELECT *, {_RN} AS rn,
                  sum(amount) OVER (PARTITION BY user_id ORDER BY arrival_time, "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_amount
           FROM txn_events)
SELECT user_id, rn AS at_row, total_amount FROM n WHERE rn % 10 = 0
"""


def count_cumulative_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """At every tenth transaction overall, the total so far across all users."""
    out = CW.count_cumulative(
        _txns(spark, base_dir), [], ARRIVAL, 10,
        {"total_amount": Agg("sum", F.col("amount"))},
    )
    return out.select("at_row", F.col("offset").alias("last_offset"), "total_amount")


COUNT_CUMULATIVE_ALL_SQL = """
WITH n AS (SELECT *, row_number() OVER (ORDER BY arrival_time, "offset") AS rn,
                  sum(amount) OVER (ORDER BY arrival_time, "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_amount
           FROM txn_events)
SELECT rn AS at_row, "offset" AS last_offset, total_amount FROM n WHERE rn % 10 = 0
"""


def count_evict_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """At every tenth transaction of a user, the total of only the five most recent."""
    return CW.count_evict(
        _txns(spark, base_dir), USER, ARRIVAL, 10, 5, {"total_amount": ("sum", "amount")}
    ).select("user_id", "at_row", "total_amount")


COUNT_EVICT_TOTALS_SQL = f"""
WITH n AS (SELECT *, {_RN} AS rn FROM txn_events),
w AS (SELECT user_id, rn AS at_row,
             sum(amount) OVER (PARTITION BY user_id ORDER BY rn ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS total_amount
      FROM n)
SELECT user_id, at_row, total_amount FROM w WHERE at_row % 10 = 0
"""


def daily_reset_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running spend per user that restarts after 24 hours without a transaction."""
    txns = _txns(spark, base_dir)
    out = R.running_sum_ttl(txns, USER, ARRIVAL, F.unix_micros("arrival_time"), "amount", 86_400_000_000)
    return out.select(
        "offset", "user_id", "running_total", F.timestamp_micros("segment_start_us").alias("segment_start")
    )


DAILY_RESET_TOTALS_SQL = f"""
WITH n AS (SELECT *, epoch_us(arrival_time) AS us, {_RN} AS rn FROM txn_events),
f AS (SELECT *, CASE WHEN us - lag(us) OVER (PARTITION BY user_id ORDER BY rn) < 86400000000 THEN 0 ELSE 1 END AS opens
      FROM n),
s AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg
      FROM f)
SELECT "offset", user_id,
       coalesce(sum(amount) OVER (PARTITION BY user_id, seg ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)
         AS running_total,
       first(arrival_time) OVER (PARTITION BY user_id, seg ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS segment_start
FROM s
"""
