"""Watermark and late-data jobs over the transaction log in arrival order.

Arrival order is ``arrival_time``, ties by ``offset``; every row counts, copies
included. The results are those a live event-time job with the same settings
produces, computed exactly from the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import ms_to_ts
from tidepool.operators import lateness as L
from tidepool.plans.common import table

ARRIVAL = ["arrival_time", "offset"]


def _txns(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "txn_events")


def watermark_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """The watermark in force before each transaction arrives (3 s allowed disorder)."""
    txns = _txns(spark, base_dir).select("offset", "event_time", "arrival_time")
    return L.watermark_trace(txns, "event_time", ARRIVAL, 3000).select("offset", "watermark")


WATERMARK_TRACE_SQL = """
SELECT "offset", max(event_time) OVER (ORDER BY arrival_time, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
       - 3001 AS watermark
FROM txn_events
"""


def marker_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """A punctuated watermark moved only by transactions above 10000, to their own time."""
    txns = _txns(spark, base_dir).select("offset", "event_time", "arrival_time", "amount")
    out = L.marker_watermark(txns, "event_time", ARRIVAL, F.col("amount") > 10000)
    return out.select("offset", "watermark", "is_marker")


MARKER_WATERMARK_SQL = """
SELECT "offset",
       max(CASE WHEN amount > 10000 THEN event_time END)
         OVER (ORDER BY arrival_time, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark,
       coalesce(amount > 10000, false) AS is_marker
FROM txn_events
"""

_CLASSIFIED = """
w AS (SELECT *, max(event_time) OVER (ORDER BY arrival_time, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  - {wm_gap} AS wm,
             event_time - (((event_time % 10000) + 10000) % 10000) AS ws
      FROM txn_events),
c AS (SELECT *, ws + 10000 AS we,
             CASE WHEN wm IS NULL OR wm < ws + 9999 THEN 'on_time'
                  WHEN wm < ws + 9999 + {lateness} THEN 'late' ELSE 'expired' END AS lstatus
      FROM w),
fin AS (SELECT max(event_time) - {wm_gap} AS final_wm FROM txn_events)"""


def event_time_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user ten-second event-time windows with a 3 s watermark: late rows dropped,
    each window emitted once when it closes."""
    txns = _txns(spark, base_dir)
    return L.window_results(
        txns, ["user_id"], "event_time", ARRIVAL, 10_000, 3000,
        {"rows": F.count(F.lit(1)), "total_amount": F.sum("amount")},
    )


EVENT_TIME_WINDOW_COUNTS_SQL = f"""
WITH {_CLASSIFIED.format(wm_gap=3001, lateness=0)}
SELECT user_id, make_timestamp(ws * 1000) AS window_start, make_timestamp(we * 1000) AS window_end,
       count(*) AS rows, sum(amount) AS total_amount
FROM c, fin WHERE lstatus = 'on_time' AND we - 1 <= final_wm
GROUP BY user_id, ws, we
"""


def window_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ten-second window's total at close, then a full revised result for every late
    row accepted within 5 s of lateness (2 s watermark delay)."""
    txns = _txns(spark, base_dir)
    return L.window_revisions(txns, ["user_id"], "event_time", ARRIVAL, 10_000, 2000, 5000, "amount")


WINDOW_REVISIONS_SQL = f"""
WITH {_CLASSIFIED.format(wm_gap=2001, lateness=5000)},
acc AS (SELECT c.*, CASE WHEN lstatus = 'late'
                         THEN row_number() OVER (PARTITION BY user_id, ws, lstatus ORDER BY arrival_time, "offset")
                         ELSE 0 END AS seq
        FROM c, fin WHERE lstatus <> 'expired' AND we - 1 <= final_wm),
steps AS (SELECT user_id, ws, we, seq, count(*) AS n, sum(amount) AS s FROM acc GROUP BY ALL)
SELECT user_id, make_timestamp(ws * 1000) AS window_start, make_timestamp(we * 1000) AS window_end,
       CAST(seq - CASE WHEN min(seq) OVER (PARTITION BY user_id, ws) = 0 THEN 0 ELSE 1 END AS INTEGER) AS revision,
       CAST(sum(n) OVER (PARTITION BY user_id, ws ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS rows,
       sum(s) OVER (PARTITION BY user_id, ws ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_amount
FROM steps
"""


def expired_late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions arriving after their window's allowed lateness ran out."""
    txns = _txns(spark, base_dir).select("offset", "tx_id", "user_id", "event_time", "arrival_time")
    return L.late_rows(txns, "event_time", ARRIVAL, 10_000, 2000, 5000)


EXPIRED_LATE_ROWS_SQL = f"""
WITH {_CLASSIFIED.format(wm_gap=2001, lateness=5000)}
SELECT "offset", tx_id, user_id, event_time, arrival_time, make_timestamp(we * 1000) AS window_end
FROM c WHERE lstatus = 'expired'
"""


def early_window_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Early running results of each location's one-minute window from its third row on."""
    txns = _txns(spark, base_dir)
    return L.window_early_results(txns, ["location"], ms_to_ts("event_time"), ARRIVAL, "1 minute", 3, "amount")


EARLY_WINDOW_RESULTS_SQL = """
WITH t AS (SELECT *, event_time - (((event_time % 60000) + 60000) % 60000) AS ws FROM txn_events),
n AS (SELECT location, ws, row_number() OVER w AS rows, sum(amount) OVER w AS total_amount FROM t
      WINDOW w AS (PARTITION BY location, ws ORDER BY arrival_time, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT location, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end,
       rows, total_amount
FROM n WHERE rows >= 3
"""
