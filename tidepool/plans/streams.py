"""Jobs that run as streams: deduplicated tables, resumable totals, keyed upserts and
time-bucketed archives. Each runs its stream over the input available now and then
reads its sink back, which is what a downstream reader sees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import use_utc, work_path
from tidepool.sinks.files import read_time_buckets, write_time_buckets
from tidepool.sinks.topics import read_upserts
from tidepool.streaming import jobs as S
from tidepool.tables import SCHEMAS, stream_table
from tidepool.plans.common import table


def resumable_totals_run(spark: SparkSession, base_dir: str, sink: str, checkpoint: str, max_files: int | None = None):
    """One run of the per-user totals stream: continues from ``checkpoint`` and appends the
    updated totals to the upsert log at ``sink``."""
    use_utc(spark)
    txns = stream_table(spark, base_dir, "txn_events", max_files)
    return S.run(
        S.totals_into_upsert_log(
            txns, "tx_id", "offset", "user_id", "amount",
            f"{sink}-clean", sink, checkpoint, SCHEMAS["txn_events"],
        )
    )


def read_user_totals(spark: SparkSession, sink: str) -> DataFrame:
    """The current per-user totals in the upsert log at ``sink``."""
    return S.read_json_table(spark, read_upserts(spark, sink), "user_id STRING, total_amount DOUBLE, txn_count BIGINT")


def resumable_user_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user running spend from the transaction stream, checkpointed so that a stopped
    run resumes without losing or double counting rows; the result is the latest total
    per user in the upsert sink."""
    sink, checkpoint = work_path(spark, "user-totals"), work_path(spark, "user-totals-ckpt")
    resumable_totals_run(spark, base_dir, sink, checkpoint)
    return read_user_totals(spark, sink)


RESUMABLE_USER_TOTALS_SQL = """
WITH first_txns AS (SELECT * FROM txn_events QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY "offset") = 1)
SELECT user_id, sum(amount) AS total_amount, count(*) AS txn_count FROM first_txns
WHERE user_id IS NOT NULL GROUP BY user_id
"""


def product_quantity_upserts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total ordered quantity per product as a keyed upsert stream, read back as a table."""
    use_utc(spark)
    sink, checkpoint = work_path(spark, "product-qty"), work_path(spark, "product-qty-ckpt")
    orders = stream_table(spark, base_dir, "product_orders").where(F.col("product_id").isNotNull())
    totals = orders.groupBy("product_id").agg(F.sum("quantity").alias("total_quantity"))
    S.run(S.upsert_log_stream(totals, ["product_id"], ["total_quantity"], sink, checkpoint))
    return S.read_json_table(spark, read_upserts(spark, sink), "product_id STRING, total_quantity BIGINT")


PRODUCT_QUANTITY_UPSERTS_SQL = """
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM product_orders
WHERE product_id IS NOT NULL GROUP BY product_id
"""


def deduplicate_transactions_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean transaction table written by the streaming deduplicator, read back."""
    use_utc(spark)
    path, checkpoint = work_path(spark, "clean-txns"), work_path(spark, "clean-txns-ckpt")
    txns = stream_table(spark, base_dir, "txn_events")
    S.run(S.dedupe_into_table(txns, "tx_id", "offset", path, checkpoint,
                              SCHEMAS["txn_events"]))
    clean = spark.read.schema(f"{SCHEMAS['txn_events']}, batch_id BIGINT").parquet(path)
    return clean.drop("batch_id")


DEDUPLICATE_TRANSACTIONS_STREAM_SQL = """
SELECT "offset", tx_id, user_id, amount, status, event_time, ts, location, arrival_time FROM txn_events
QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY "offset") = 1
"""


def time_bucketed_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw transactions archived in dt/hour folders of local event time; the folders as read
    back, with their row counts."""
    path = work_path(spark, "txn-archive")
    write_time_buckets(table(spark, base_dir, "txn_events"), path, "event_time")
    back = read_time_buckets(spark, path, SCHEMAS["txn_events"])
    return back.groupBy("dt", "hour").agg(F.count(F.lit(1)).alias("rows"))


TIME_BUCKETED_ARCHIVE_SQL = """
SELECT strftime(make_timestamp((event_time + 28800000) * 1000), '%Y-%m-%d') AS dt,
       strftime(make_timestamp((event_time + 28800000) * 1000), '%H') AS hour, count(*) AS rows
FROM txn_events GROUP BY 1, 2
"""
