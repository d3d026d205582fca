"""Order, shipment, product and stock jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import local_day, ms_to_ts
from tidepool.operators import count_windows as CW
from tidepool.operators import detectors as D
from tidepool.operators import joins as J
from tidepool.operators import windows as W
from tidepool.plans.common import table
from tidepool.session import use_utc, work_path
from tidepool.streaming.matching import match_streams, read_pairs
from tidepool.streaming.runner import run_available
from tidepool.tables import stream_table

BAND_LOW, BAND_HIGH = -7_200_000, 36_000_000  # shipments from 2 h before to 10 h after the order


def order_shipment_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders joined to their shipment events from 2 h before to 10 h after the order, both read
    as streams."""
    root = work_path(spark, "shipment-delays")
    return shipment_delays(match_run(spark, base_dir, root, "shipments"))


def shipment_delays(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "order_id", "user_id", "order_time", "shipping_time", "status",
        F.expr("(shipping_time - order_time) div 60000").alias("delay_minutes"),
    )


def match_run(spark: SparkSession, inbox: str, root: str, other: str, max_files: int | None = None) -> DataFrame:
    """One run of the join of orders with ``shipments`` or ``payments``: continues from the
    checkpoint under ``root`` and returns all pairs found so far."""
    use_utc(spark)
    # time of the event; columns in which a redelivered event equals the first one
    columns, time, redelivered = {
        "shipments": (["order_id", "shipping_time", "status"], "shipping_time", None),
        "payments": (["order_id", "pay_time"], "pay_time", ["order_id", "pay_time"]),
    }[other]
    orders = stream_table(spark, inbox, "order_placed", max_files).select("order_id", "user_id", "amount", "order_time")
    events = stream_table(spark, inbox, other, max_files).select(*columns)
    run_available(match_streams(orders, events, ["order_id"], "order_time", time, BAND_LOW, BAND_HIGH, root, redelivered))
    return read_pairs(orders, events, ["order_id"], root)


ORDER_SHIPMENT_DELAY_SQL = """
SELECT o.order_id, o.user_id, o.order_time, s.shipping_time, s.status,
       CAST(trunc((s.shipping_time - o.order_time) / 60000) AS BIGINT) AS delay_minutes
FROM order_placed o JOIN shipments s ON o.order_id = s.order_id
WHERE s.shipping_time - o.order_time BETWEEN -7200000 AND 36000000
"""


def orders_payments_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders joined to their payments from 2 h before to 10 h after the order, with the delay,
    both read as streams; a payment delivered again counts once."""
    return match_run(spark, base_dir, work_path(spark, "order-payments"), "payments").select(
        "order_id", "user_id", "amount", "order_time", "pay_time",
        F.expr("(pay_time - order_time) div 60000").alias("delay_minutes"),
    )


ORDERS_PAYMENTS_MATCH_SQL = """
SELECT o.order_id, o.user_id, o.amount, o.order_time, p.pay_time,
       CAST(trunc((p.pay_time - o.order_time) / 60000) AS BIGINT) AS delay_minutes
FROM order_placed o JOIN (SELECT DISTINCT order_id, pay_time FROM payments) p ON o.order_id = p.order_id
WHERE p.pay_time - o.order_time BETWEEN -7200000 AND 36000000
"""


def order_shipment_window_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and shipment events of the same order in the same one-hour window."""
    orders = table(spark, base_dir, "order_placed").select("order_id", "order_time")
    ships = table(spark, base_dir, "shipments").select("order_id", "shipping_time", "status")
    pairs = J.window_join(orders, ships, ["order_id"], ms_to_ts("order_time"), ms_to_ts("shipping_time"), "1 hour")
    return pairs.select("order_id", "window_start", "window_end", "order_time", "shipping_time", "status")


ORDER_SHIPMENT_WINDOW_MATCH_SQL = """
SELECT o.order_id, make_timestamp((o.order_time - (((o.order_time % 3600000) + 3600000) % 3600000)) * 1000) AS window_start,
       make_timestamp((o.order_time - (((o.order_time % 3600000) + 3600000) % 3600000) + 3600000) * 1000) AS window_end,
       o.order_time, s.shipping_time, s.status
FROM order_placed o JOIN shipments s ON o.order_id = s.order_id
WHERE o.order_time - (((o.order_time % 3600000) + 3600000) % 3600000)
    = s.shipping_time - (((s.shipping_time % 3600000) + 3600000) % 3600000)
"""


def daily_fulfillment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per local day: orders placed, how many shipped within the allowed window, and the
    mean first delay in minutes."""
    orders = table(spark, base_dir, "order_placed").select("order_id", "order_time")
    ships = table(spark, base_dir, "shipments").where(F.col("status") == "shipped").select("order_id", "shipping_time")
    pairs = J.interval_join(orders, ships, ["order_id"], "order_time", "shipping_time", BAND_LOW, BAND_HIGH)
    first = pairs.groupBy("order_id").agg(F.min(F.col("shipping_time") - F.col("order_time")).alias("_delay"))
    per_order = orders.join(first, "order_id", "left")
    daily = per_order.groupBy(local_day("order_time").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("_delay").alias("shipped_orders"),
        F.avg(F.col("_delay") / F.lit(60000.0)).alias("avg_first_delay_minutes"),
    )
    return daily.select(
        "day", "orders", "shipped_orders", (F.col("orders") - F.col("shipped_orders")).alias("unshipped_orders"),
        "avg_first_delay_minutes",
    )


DAILY_FULFILLMENT_SUMMARY_SQL = """
WITH f AS (
    SELECT o.order_id, o.order_time, min(s.shipping_time - o.order_time) AS d
    FROM order_placed o LEFT JOIN shipments s
      ON o.order_id = s.order_id AND s.status = 'shipped'
     AND s.shipping_time - o.order_time BETWEEN -7200000 AND 36000000
    GROUP BY o.order_id, o.order_time
)
SELECT CAST(make_timestamp((order_time + 28800000) * 1000) AS DATE) AS day, count(*) AS orders,
       count(d) AS shipped_orders, count(*) - count(d) AS unshipped_orders, avg(d / 60000.0) AS avg_first_delay_minutes
FROM f GROUP BY 1
"""


def enrich_orders_with_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order with the name its user had at order time, from the profile change stream."""
    orders = table(spark, base_dir, "order_placed").select("order_id", "user_id", "order_time")
    changes = table(spark, base_dir, "profile_changes").select("user_id", "change_id", "change_time", "op", "name")
    out = J.as_of_latest(orders, changes, ["user_id"], "order_time", "change_time", ["change_id"], ["op", "name"], "order_id")
    return out.select(
        "order_id", "user_id", "order_time",
        F.when(F.col("op").isin("+I", "+U"), F.col("name")).alias("name"),
    )


ENRICH_ORDERS_WITH_PROFILE_SQL = """
SELECT order_id, user_id, order_time, CASE WHEN op IN ('+I', '+U') THEN name END AS name FROM (
    SELECT o.order_id, o.user_id, o.order_time, c.op, c.name,
           row_number() OVER (PARTITION BY o.order_id ORDER BY c.change_id DESC NULLS LAST) AS rn
    FROM order_placed o LEFT JOIN profile_changes c ON o.user_id = c.user_id AND c.change_time <= o.order_time)
WHERE rn = 1
"""


def reserve_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product order confirmed or refused against stock levels that updates keep setting."""
    orders = table(spark, base_dir, "product_orders")
    stock = table(spark, base_dir, "stock_updates")
    return J.reserve_stock(orders, stock, "product_id", "order_id", "order_time", "quantity", "update_time", "stock")


def quantity_overflow_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """An alert when a product's accumulated quantity exceeds 100, then the sum restarts at 0."""
    orders = table(spark, base_dir, "product_orders").where(F.col("product_id").isNotNull())
    return D.overflow_alerts(orders, ["product_id"], ["order_time", "order_id"], "quantity", 100, "order_id").select(
        "product_id", "order_id", "total"
    )


def moving_avg_quantity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average quantity over each product's current and two preceding orders."""
    orders = table(spark, base_dir, "product_orders")
    out = CW.count_slide(
        orders, ["product_id"], ["order_time", "order_id"], 3, 1,
        {"_sum": ("sum", "quantity"), "_n": ("count", "quantity"), "order_id": ("last", "order_id")},
    )
    return out.select(
        "order_id", "product_id",
        F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")).alias("moving_avg"),
    )


MOVING_AVG_QUANTITY_SQL = """
SELECT order_id, product_id,
       avg(quantity) OVER (PARTITION BY product_id ORDER BY order_time, order_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
       AS moving_avg
FROM product_orders
"""


def product_offset_tumble(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity per product in five-minute windows shifted one minute from the epoch grid."""
    orders = table(spark, base_dir, "product_orders")
    return W.tumble(
        orders, ["product_id"], ms_to_ts("order_time"), "5 minutes",
        {"orders": ("rows", None), "quantity": ("sum", "quantity")}, offset="1 minute",
    ).select("product_id", "window_start", "window_end", "orders", F.col("quantity").cast("long"))


PRODUCT_OFFSET_TUMBLE_SQL = """
WITH t AS (SELECT *, order_time - ((((order_time - 60000) % 300000) + 300000) % 300000) AS ws FROM product_orders)
SELECT product_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 300000) * 1000) AS window_end,
       count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS quantity
FROM t GROUP BY product_id, ws
"""


def shipment_latest_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order with its latest known shipment status; of several at one time, the first in code point order.

    Shipments of unknown orders are the output of ``shipments_without_order``.
    """
    known = table(spark, base_dir, "shipments").where("status IS NOT NULL")
    newest = F.min(F.struct((-F.col("shipping_time")).alias("_age"), "status"))
    latest = known.groupBy("order_id").agg(newest.alias("_latest"))
    return table(spark, base_dir, "order_placed").select("order_id").join(latest, "order_id", "left").select(
        "order_id", "_latest.status", (-F.col("_latest._age")).alias("shipping_time")
    )


SHIPMENT_LATEST_STATUS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY shipping_time DESC, status) AS n
  FROM shipments WHERE status IS NOT NULL
)
SELECT o.order_id, r.status, r.shipping_time FROM order_placed o LEFT JOIN ranked r ON o.order_id = r.order_id AND r.n = 1
"""


def shipments_without_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shipment events of unknown orders, unchanged and with repeats, for the fulfilment team to trace."""
    return table(spark, base_dir, "shipments").join(table(spark, base_dir, "order_placed"), "order_id", "left_anti")


SHIPMENTS_WITHOUT_ORDER_SQL = """
SELECT * FROM shipments s WHERE NOT EXISTS (SELECT 1 FROM order_placed o WHERE o.order_id = s.order_id)
"""
