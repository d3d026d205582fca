"""Message topics: a thin Kafka reader and decoding of topic record frames.

Decoding works on any frame with the Kafka record columns (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``), so recorded topic tables and
live streams share the same code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(spark: SparkSession, servers: str, topic: str, start: str = "earliest", stream: bool = True,
               **options) -> DataFrame:
    """Records of a Kafka topic (``startingOffsets`` ``earliest`` or ``latest``) with key and
    value as text."""
    reader = (spark.readStream if stream else spark.read).format("kafka")
    reader = reader.option("kafka.bootstrap.servers", servers).option("subscribe", topic).option("startingOffsets", start)
    for k, v in options.items():
        reader = reader.option(k, v)
    return as_text_records(reader.load())


def as_text_records(records: DataFrame) -> DataFrame:
    """Kafka record columns with key and value cast to strings."""
    return records.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("msg_time"),
    )


def decode_values(records: DataFrame, fmt: str, schema: str, column: str = "msg_value") -> DataFrame:
    """Decode text values as ``json`` or ``csv`` with a declared schema; malformed values give
    null fields (permissive mode)."""
    if fmt == "json":
        body = F.from_json(F.col(column), schema, {"mode": "PERMISSIVE"})
    elif fmt == "csv":
        body = F.from_csv(F.col(column), schema, {"mode": "PERMISSIVE"})
    elif fmt == "raw":
        return records
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return records.select("*", body.alias("_body")).select(*records.columns, "_body.*")
