"""Keyed message records: encoding for a topic, an upsert log, and reading it back.

A topic sink delivers at least once, so every record carries a stable key
(readers drop repeats by key). Upsert records carry the key as CSV text and the
value as JSON; a null value deletes the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.codecs import encode_csv, encode_json
from tidepool.operators.streams import latest_per_key


def encode_records(df: DataFrame, key: Column, value: dict[str, Column]) -> DataFrame:
    """``key``/``value`` string columns for a topic: the value is compact JSON."""
    return df.select(key.cast("string").alias("key"), encode_json(value).alias("value"))


def write_topic(df: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Send ``key``/``value`` records to a Kafka topic (stream or batch); at least once."""
    if df.isStreaming:
        return (
            df.writeStream.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start()
        )
    df.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None


def encode_upserts(df: DataFrame, keys: list[str], value: dict[str, Column] | None) -> DataFrame:
    """Upsert records: ``key`` is the CSV of ``keys``, ``value`` the JSON of ``value`` (or null,
    a delete)."""
    v = encode_json(value) if value is not None else F.lit(None).cast("string")
    return df.select(encode_csv([F.col(k) for k in keys]).alias("key"), v.alias("value"))


def append_upsert_log(records: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch of upsert records to a keyed log folder; rewriting a batch id replaces
    it, so a replayed batch is idempotent."""
    (
        records.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .withColumn("seq", F.monotonically_increasing_id())
        .write.mode("overwrite")
        .parquet(f"{path}/batch_id={batch_id}")
    )


def read_upserts(spark: SparkSession, path: str) -> DataFrame:
    """The table an upsert log describes: the last record per key wins and null values
    delete the key."""
    log = spark.read.schema("key STRING, value STRING, seq BIGINT, batch_id BIGINT").parquet(path)
    latest = latest_per_key(log, ["key"], ["batch_id", "seq"], ["value"])
    return latest.where(F.col("value").isNotNull())
