"""Reports that bring several tables together: orders from placing to delivery, all that is
known of a user, what ads earn, which products follow each other, and rings of accounts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import local_day
from tidepool.operators import scan
from tidepool.operators.graphs import linked_groups
from tidepool.operators.joins import as_of_latest
from tidepool.operators.ranking import top_n
from tidepool.operators.streams import latest_per_key
from tidepool.plans.common import FIRST_TXNS_SQL, first_deliveries, table

CREDIT_MS = 3_600_000
NEXT_VIEW_MS = 1_800_000


def order_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each order was paid, shipped and delivered, and the stage it has reached."""
    orders = table(spark, base_dir, "order_placed").select("order_id", "user_id", "order_time").distinct()
    paid = table(spark, base_dir, "payments").groupBy("order_id").agg(F.min("pay_time").alias("paid_time"))
    status = F.lower(F.trim("status"))
    sent = table(spark, base_dir, "shipments").groupBy("order_id").agg(
        F.min(F.when(status == "shipped", F.col("shipping_time"))).alias("shipped_time"),
        F.min(F.when(status == "delivered", F.col("shipping_time"))).alias("delivered_time"),
    )
    stage = (
        F.when(F.col("delivered_time").isNotNull(), "delivered")
        .when(F.col("shipped_time").isNotNull(), "shipped")
        .when(F.col("paid_time").isNotNull(), "paid")
        .otherwise("placed")
    )
    return orders.join(paid, "order_id", "left").join(sent, "order_id", "left").withColumn("stage", stage)


ORDER_LIFECYCLE_SQL = """
WITH paid AS (SELECT order_id, min(pay_time) AS paid_time FROM payments GROUP BY 1),
sent AS (SELECT order_id, min(shipping_time) FILTER (lower(trim(status)) = 'shipped') AS shipped_time,
                min(shipping_time) FILTER (lower(trim(status)) = 'delivered') AS delivered_time
         FROM shipments GROUP BY 1)
SELECT DISTINCT o.order_id, o.user_id, o.order_time, paid_time, shipped_time, delivered_time,
       CASE WHEN delivered_time IS NOT NULL THEN 'delivered' WHEN shipped_time IS NOT NULL THEN 'shipped'
            WHEN paid_time IS NOT NULL THEN 'paid' ELSE 'placed' END AS stage
FROM order_placed o LEFT JOIN paid USING (order_id) LEFT JOIN sent USING (order_id)
"""


def user_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile, spend, orders, failed logins, views and last sign of life of every user.

    All tables are stacked and grouped once, so each sends only one partial row per user
    and task over the network.
    """
    one = F.lit(1).cast("long")
    changes = latest_per_key(table(spark, base_dir, "profile_changes"), ["user_id"], ["change_id"], ["op", "name", "email"])
    exists = F.col("op") != "-D"
    txns = first_deliveries(spark, base_dir, "user_id", "status", "amount", "event_time")
    parts = [
        changes.select("user_id", F.when(exists, F.col("name")).alias("name"), F.when(exists, F.col("email")).alias("email")),
        txns.select("user_id", one.alias("txn_count"), F.when(F.col("status") == "success", F.col("amount")).alias("success_amount"),
                    F.col("event_time").alias("last_seen")),
        table(spark, base_dir, "order_placed").select("user_id", one.alias("order_count"), F.col("order_time").alias("last_seen")),
        table(spark, base_dir, "login_events").select("user_id", F.when(F.col("status") == "fail", one).alias("failed_logins"),
                                                      F.col("event_time").alias("last_seen")),
        table(spark, base_dir, "page_views").select("user_id", one.alias("view_count"), F.col("view_time").alias("last_seen")),
    ]
    stacked = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts).where(F.col("user_id").isNotNull())

    def total(column: str):
        return F.coalesce(F.sum(column), F.lit(0)).alias(column)

    return stacked.groupBy("user_id").agg(
        F.max("name").alias("name"), F.max("email").alias("email"), total("txn_count"), total("success_amount"),
        total("order_count"), total("failed_logins"), total("view_count"), F.max("last_seen").alias("last_seen"),
    )


USER_OVERVIEW_SQL = f"""
WITH {FIRST_TXNS_SQL},
profile AS (SELECT * FROM profile_changes QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY change_id DESC) = 1),
txns AS (SELECT user_id, count(*) AS n, sum(amount) FILTER (status = 'success') AS total, max(event_time) AS seen
         FROM first_txns GROUP BY 1),
placed AS (SELECT user_id, count(*) AS n, max(order_time) AS seen FROM order_placed GROUP BY 1),
logins AS (SELECT user_id, count(*) FILTER (status = 'fail') AS n, max(event_time) AS seen FROM login_events GROUP BY 1),
views AS (SELECT user_id, count(*) AS n, max(view_time) AS seen FROM page_views GROUP BY 1),
users AS (SELECT user_id FROM profile UNION SELECT user_id FROM txns UNION SELECT user_id FROM placed
          UNION SELECT user_id FROM logins UNION SELECT user_id FROM views)
SELECT user_id, CASE WHEN op <> '-D' THEN name END AS name, CASE WHEN op <> '-D' THEN email END AS email,
       coalesce(txns.n, 0) AS txn_count, coalesce(txns.total, 0) AS success_amount, coalesce(placed.n, 0) AS order_count,
       coalesce(logins.n, 0) AS failed_logins, coalesce(views.n, 0) AS view_count,
       greatest(txns.seen, placed.seen, logins.seen, views.seen) AS last_seen
FROM users LEFT JOIN profile USING (user_id) LEFT JOIN txns USING (user_id) LEFT JOIN placed USING (user_id)
LEFT JOIN logins USING (user_id) LEFT JOIN views USING (user_id) WHERE user_id IS NOT NULL
"""


def ad_revenue_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks, visitors, purchases and revenue per ad and local day. A purchase belongs to
    its user's last ad click, if that is less than an hour old."""
    clicks = table(spark, base_dir, "page_views").where(F.col("ad_id").isNotNull()).select(
        "user_id", "ad_id", "view_id", "view_time", F.col("view_time").alias("click_time")
    )
    purchases = first_deliveries(spark, base_dir, "user_id", "status", "amount", "event_time").where(
        (F.col("status") == "success") & F.col("user_id").isNotNull()
    ).select("tx_id", "user_id", "amount", "event_time")
    credited = as_of_latest(
        purchases, clicks, ["user_id"], "event_time", "view_time", ["view_time", "view_id"], ["ad_id", "click_time"], "tx_id"
    ).where(F.col("_found") & (F.col("event_time") - F.col("click_time") < CREDIT_MS))
    day = local_day("click_time").alias("day")
    earned = credited.groupBy("ad_id", day).agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("revenue"))
    shown = clicks.groupBy("ad_id", day).agg(F.count(F.lit(1)).alias("clicks"), F.countDistinct("user_id").alias("visitors"))
    return shown.join(earned, ["ad_id", "day"], "left").select(
        "ad_id", "day", "clicks", "visitors", F.coalesce("purchases", F.lit(0)).alias("purchases"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


AD_REVENUE_DAILY_SQL = f"""
WITH {FIRST_TXNS_SQL},
clicks AS (SELECT *, CAST(make_timestamp((view_time + 28800000) * 1000) AS DATE) AS day FROM page_views WHERE ad_id IS NOT NULL),
credited AS (
    SELECT c.ad_id, c.day, t.amount FROM first_txns t JOIN clicks c ON c.user_id = t.user_id
      AND t.event_time - c.view_time >= 0 AND t.event_time - c.view_time < 3600000
    WHERE t.status = 'success'
    QUALIFY row_number() OVER (PARTITION BY t.tx_id ORDER BY c.view_time DESC, c.view_id DESC) = 1),
earned AS (SELECT ad_id, day, count(*) AS purchases, sum(amount) AS revenue FROM credited GROUP BY ALL)
SELECT ad_id, day, clicks, visitors, coalesce(purchases, 0) AS purchases, coalesce(revenue, 0) AS revenue
FROM (SELECT ad_id, day, count(*) AS clicks, count(DISTINCT user_id) AS visitors FROM clicks GROUP BY ALL)
LEFT JOIN earned USING (ad_id, day)
"""


def next_product_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five products that visitors most often look at after each product, within half an
    hour, with their share of all such moves."""
    views = table(spark, base_dir, "page_views").where(F.col("product_id").isNotNull()).select(
        "user_id", "view_time", "view_id", "product_id"
    )
    view = F.struct("view_time", "view_id", "product_id")
    seen = scan.running(views, ["user_id"], ["view_time", "view_id"], {"_last": scan.Agg("max", view, exclusive=True)})
    moves = seen.where(
        (F.col("_last.product_id") != F.col("product_id")) & (F.col("view_time") - F.col("_last.view_time") <= NEXT_VIEW_MS)
    ).groupBy(F.col("_last.product_id").alias("product_id"), F.col("product_id").alias("next_product_id")).agg(
        F.count(F.lit(1)).alias("moves")
    )
    moves = scan.materialize(moves)
    totals = moves.groupBy("product_id").agg(F.sum("moves").alias("_all"))
    best = top_n(moves, ["product_id"], [F.desc("moves"), F.col("next_product_id")], 5)
    return best.join(totals, "product_id").select(
        "product_id", "rank", "next_product_id", "moves", (F.col("moves") / F.col("_all")).alias("share")
    )


NEXT_PRODUCT_VIEWS_SQL = """
WITH seen AS (SELECT product_id, view_time, lead(product_id) OVER w AS next_product_id, lead(view_time) OVER w AS next_time
              FROM page_views WHERE product_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY view_time, view_id)),
moves AS (SELECT product_id, next_product_id, count(*) AS moves FROM seen
          WHERE next_product_id <> product_id AND next_time - view_time <= 1800000 GROUP BY ALL)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY moves DESC, next_product_id) AS INT) AS rank,
       next_product_id, moves, moves / sum(moves) OVER (PARTITION BY product_id) AS share
FROM moves QUALIFY rank <= 5
"""


def linked_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rings of users who share login addresses, directly or through others.

    Every user of an address is linked to its first user only, so an address with very
    many users adds one link for each, not one for each pair.
    """
    used = table(spark, base_dir, "login_events").where(F.trim("ip") != "").select("user_id", "ip").distinct()
    common = used.groupBy("ip").agg(F.min("user_id").alias("first"), F.count(F.lit(1)).alias("users")).where("users > 1")
    shared = scan.materialize(used.join(common, "ip").select("user_id", "first"))
    rings = scan.materialize(linked_groups(shared, "user_id", "first"))
    sizes = rings.groupBy("root").agg(F.count(F.lit(1)).alias("ring_size"))
    counts = shared.groupBy("user_id").agg(F.count(F.lit(1)).alias("shared_ips"))
    return counts.join(rings.withColumnRenamed("node", "user_id"), "user_id").join(sizes, "root").select(
        "user_id", F.col("root").alias("ring_id"), "ring_size", "shared_ips"
    )


LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE used AS (SELECT DISTINCT user_id, ip FROM login_events WHERE trim(ip) <> ''),
shared AS (SELECT * FROM used QUALIFY count(*) OVER (PARTITION BY ip) > 1),
links AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM shared a JOIN shared b USING (ip)),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b),
rings AS (SELECT a AS user_id, min(b) AS ring_id, count(*) AS ring_size FROM reached GROUP BY 1)
SELECT user_id, ring_id, ring_size, count(*) AS shared_ips FROM rings JOIN shared USING (user_id) GROUP BY ALL
"""
