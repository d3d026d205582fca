"""Declared schemas of the platform's raw tables and a loader.

Readers always pass the schema; nothing is inferred from file contents. Reading
with a schema also lets Parquet prune to the projected columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "txn_events": (
        "offset BIGINT, tx_id STRING, user_id STRING, amount DOUBLE, status STRING, "
        "event_time BIGINT, ts STRING, location STRING, arrival_time TIMESTAMP"
    ),
    "login_events": (
        "offset BIGINT, user_id STRING, status STRING, event_time BIGINT, ts STRING, ip STRING"
    ),
    "sensor_readings": "device_id STRING, kind STRING, value DOUBLE, reading_time BIGINT",
    "order_placed": "order_id STRING, user_id STRING, amount INT, order_time BIGINT",
    "payments": "order_id STRING, pay_time BIGINT",
    "shipments": "order_id STRING, shipping_time BIGINT, status STRING, ts STRING",
    "product_orders": "order_id STRING, product_id STRING, quantity INT, order_time BIGINT",
    "stock_updates": "product_id STRING, stock INT, update_time BIGINT",
    "page_views": (
        "view_id BIGINT, user_id STRING, page STRING, product_id STRING, ad_id STRING, "
        "view_time BIGINT"
    ),
    "profile_changes": (
        "change_id BIGINT, op STRING, user_id STRING, name STRING, balance DOUBLE, age INT, "
        "email STRING, change_time BIGINT"
    ),
    "fraud_rules": (
        "rule_id STRING, max_amount DOUBLE, max_location_frequency INT, valid_from BIGINT"
    ),
    "topic_messages": (
        "topic STRING, kafka_partition INT, kafka_offset BIGINT, msg_key STRING, "
        "msg_value STRING, msg_time TIMESTAMP"
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def load_stream(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a folder of Parquet files of one table as a stream, with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read one table of ``base_dir`` (and any later files of the same name pattern) as a
    stream with its declared schema. A table may be one file or a folder of part files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{base_dir}/{name}*.parquet")
