"""Page-view and ad-click jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import local_day
from tidepool.operators import aggregates as A
from tidepool.operators import detectors as D
from tidepool.operators import windows as W
from tidepool.operators.joins import interval_join
from tidepool.plans.common import FIRST_TXNS_SQL, first_deliveries, table

VIEW_ORDER = ["view_id"]


def _views(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "page_views")


def view_count_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """A user's fifth page view and every later one (arrival order, never reset)."""
    views = _views(spark, base_dir).where(F.col("user_id").isNotNull()).select("user_id", "view_id")
    return D.count_reached(views, ["user_id"], VIEW_ORDER, 5, "view_number").select("user_id", "view_id", "view_number")


VIEW_COUNT_ALERTS_SQL = """
SELECT * FROM (SELECT user_id, view_id, row_number() OVER (PARTITION BY user_id ORDER BY view_id) AS view_number
               FROM page_views WHERE user_id IS NOT NULL)
WHERE view_number >= 5
"""


def view_count_alerts_ttl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fifth and later views, with the count forgotten after an hour without views."""
    views = _views(spark, base_dir).where(F.col("user_id").isNotNull()).select("user_id", "view_id", "view_time")
    out = D.count_reached_ttl(views, ["user_id"], VIEW_ORDER, "view_time", 5, 3_600_000, "view_number")
    return out.select("user_id", "view_id", "view_number")


VIEW_COUNT_ALERTS_TTL_SQL = """
WITH f AS (SELECT user_id, view_id,
                  CASE WHEN view_time - lag(view_time) OVER (PARTITION BY user_id ORDER BY view_id) < 3600000
                       THEN 0 ELSE 1 END AS opens
           FROM page_views WHERE user_id IS NOT NULL),
s AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY view_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg
      FROM f),
n AS (SELECT user_id, view_id, row_number() OVER (PARTITION BY user_id, seg ORDER BY view_id) AS view_number FROM s)
SELECT * FROM n WHERE view_number >= 5
"""


def page_path_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's views as consecutive three-page paths."""
    views = _views(spark, base_dir).where(F.col("user_id").isNotNull()).select("user_id", "view_id", "page")
    out = D.path_chunks(views, ["user_id"], VIEW_ORDER, "page", 3, "view_id")
    return out.select("user_id", "path_no", F.col("steps").alias("pages"), "last_view_id")


PAGE_PATH_CHUNKS_SQL = """
WITH n AS (SELECT user_id, view_id, page, row_number() OVER (PARTITION BY user_id ORDER BY view_id) AS rn
           FROM page_views WHERE user_id IS NOT NULL)
SELECT user_id, CAST((rn - 1) // 3 + 1 AS BIGINT) AS path_no, list(page ORDER BY rn) AS pages,
       arg_max(view_id, rn) AS last_view_id
FROM n GROUP BY user_id, (rn - 1) // 3 HAVING count(*) = 3
"""


def repeat_product_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """A user's third view of the same product (then counting starts again)."""
    views = _views(spark, base_dir).where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    out = D.repeat_item_alerts(views.select("view_id", "user_id", "product_id"), ["user_id"], "product_id", VIEW_ORDER, 3)
    return out.select("view_id", "user_id", "product_id")


REPEAT_PRODUCT_ALERTS_SQL = """
SELECT view_id, user_id, product_id FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, product_id ORDER BY view_id) AS rn
    FROM page_views WHERE user_id IS NOT NULL AND product_id IS NOT NULL)
WHERE rn % 3 = 0
"""


def page_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's views split into sessions by more than 30 minutes of inactivity."""
    views = _views(spark, base_dir).where(F.col("user_id").isNotNull())
    return W.session_islands(views, ["user_id"], "view_time", "view_id", 1_800_000, {"views": ("rows", None)})


PAGE_SESSIONS_SQL = """
WITH g AS (SELECT user_id, view_time,
                  CASE WHEN view_time - lag(view_time) OVER (PARTITION BY user_id ORDER BY view_time, view_id) <= 1800000
                       THEN 0 ELSE 1 END AS opens
           FROM page_views WHERE user_id IS NOT NULL),
s AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY view_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM (SELECT * FROM g ORDER BY user_id, view_time, opens DESC))
SELECT user_id, make_timestamp(min(view_time) * 1000) AS session_start,
       make_timestamp((max(view_time) + 1800000) * 1000) AS session_end, count(*) AS views
FROM s GROUP BY user_id, sid
"""


def page_pv_uv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views and distinct visitors per page and local day."""
    views = _views(spark, base_dir)
    return A.pv_uv(views, ["page", local_day("view_time").alias("day")], "user_id")


PAGE_PV_UV_SQL = """
SELECT page, CAST(make_timestamp((view_time + 28800000) * 1000) AS DATE) AS day, count(*) AS pv,
       count(DISTINCT user_id) AS uv
FROM page_views GROUP BY 1, 2
"""


def approx_page_uv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views and estimated distinct visitors per page and local day (fixed-size sketches)."""
    views = _views(spark, base_dir)
    return A.pv_uv_approx(views, ["page", local_day("view_time").alias("day")], "user_id")


def ad_click_purchase_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ad click matched to the same user's successful purchases within the next hour."""
    clicks = _views(spark, base_dir).where(F.col("ad_id").isNotNull()).select("view_id", "ad_id", "user_id", "view_time")
    buys = first_deliveries(spark, base_dir, "user_id", "amount", "event_time", "status").where(F.col("status") == "success").select(
        "tx_id", "user_id", "amount", "event_time"
    )
    pairs = interval_join(clicks, buys, ["user_id"], "view_time", "event_time", 0, 3_600_000, upper_inclusive=False)
    return pairs.select(
        "view_id", "ad_id", "tx_id", "user_id", "amount", (F.col("event_time") - F.col("view_time")).alias("delay_ms")
    )


AD_CLICK_PURCHASE_MATCH_SQL = f"""
WITH {FIRST_TXNS_SQL}
SELECT v.view_id, v.ad_id, t.tx_id, v.user_id, t.amount, t.event_time - v.view_time AS delay_ms
FROM page_views v JOIN first_txns t ON v.user_id = t.user_id
WHERE v.ad_id IS NOT NULL AND t.status = 'success'
  AND t.event_time - v.view_time >= 0 AND t.event_time - v.view_time < 3600000
"""
