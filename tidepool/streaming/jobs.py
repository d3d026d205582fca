"""Streaming forms of the platform jobs.

Each job reads its input as a stream, keeps bounded state, and writes to a sink
whose commits follow the micro-batch ids recorded in the checkpoint, so a stop
and restart neither loses nor repeats output.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sinks.topics import append_upsert_log, encode_upserts
from tidepool.streaming.runner import run_available


def deduplicate_stream(stream: DataFrame, key: str, event_time: str, horizon: str) -> DataFrame:
    """Drop redelivered copies: the first row seen per ``key`` passes. State for a key is
    kept until the watermark on ``event_time`` passes ``horizon`` beyond it, which bounds
    the state by the redelivery horizon instead of by all keys ever seen."""
    return stream.withWatermark(event_time, horizon).dropDuplicatesWithinWatermark([key])


def read_written(spark: SparkSession, schema: str, path: str) -> DataFrame | None:
    """The table at ``path``, or None before its first batch; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def new_unique_rows(batch: DataFrame, batch_id: int, key: str, order: str, clean_path: str, schema: str) -> DataFrame:
    """The rows of one micro-batch that are first deliveries.

    Within the batch the copy with the smallest ``order`` wins (a hash aggregate);
    keys already written to ``clean_path`` by earlier batches are removed by an anti-join
    that reads only the key column, however late the copy is.
    Rows of the same batch id (a replay) are ignored, so replays are idempotent.
    """
    from tidepool.operators.transforms import first_per_key

    spark = batch.sparkSession
    first = first_per_key(batch, key, order)
    written = read_written(spark, f"{schema}, batch_id BIGINT", clean_path)
    if written is None:
        return first
    recent = written.where(F.col("batch_id") < F.lit(batch_id)).select(key)
    return first.join(recent, key, "left_anti")


def dedupe_into_table(stream: DataFrame, key: str, order: str, path: str,
                      checkpoint: str, schema: str):
    """Exact streaming deduplication into a Parquet table, one folder per micro-batch; a
    replayed batch rewrites its own folder, so a restart never writes a key twice."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = new_unique_rows(batch, batch_id, key, order, path, schema)
        fresh.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)


def totals_into_upsert_log(stream: DataFrame, key: str, order: str, group: str,
                           value: str, clean_path: str, log_path: str, checkpoint: str, schema: str):
    """Per-``group`` running total and count of first deliveries, written after every
    micro-batch to an upsert log with the record key ``group`` (and the batch id), so a
    reader keeps the last record per key and replays change nothing.

    Each batch adds its increments to the previous totals of the groups it touches,
    read from the log (earlier batch ids only).
    """
    from tidepool.operators.streams import latest_per_key

    spark = stream.sparkSession

    def previous_totals(log: DataFrame) -> DataFrame:
        latest = latest_per_key(log, ["key"], ["batch_id", "seq"], ["value"]).where(F.col("value").isNotNull())
        body = F.from_json(F.col("value"), f"{group} STRING, total_amount DOUBLE, txn_count BIGINT")
        return latest.select(body[group].alias(group), body["total_amount"].alias("_ps"), body["txn_count"].alias("_pn"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = new_unique_rows(batch, batch_id, key, order, clean_path, schema)
        fresh.write.mode("overwrite").parquet(f"{clean_path}/batch_id={batch_id}")
        fresh = spark.read.schema(schema).parquet(f"{clean_path}/batch_id={batch_id}")
        inc = fresh.where(F.col(group).isNotNull()).groupBy(group).agg(
            F.sum(value).alias("_s"), F.count(F.lit(1)).alias("_n")
        )
        log = read_written(spark, "key STRING, value STRING, seq BIGINT, batch_id BIGINT", log_path)
        prev = None if log is None else previous_totals(log.where(F.col("batch_id") < F.lit(batch_id)))
        if prev is not None:
            inc = inc.join(prev, group, "left")
        else:
            inc = inc.withColumn("_ps", F.lit(None).cast("double")).withColumn("_pn", F.lit(None).cast("long"))
        upd = inc.select(
            F.col(group),
            F.when(F.col("_ps").isNull(), F.col("_s")).when(F.col("_s").isNull(), F.col("_ps"))
            .otherwise(F.col("_ps") + F.col("_s")).alias("total_amount"),
            (F.coalesce(F.col("_pn"), F.lit(0)) + F.col("_n")).alias("txn_count"),
        )
        records = encode_upserts(upd, [group], {c: F.col(c) for c in [group, "total_amount", "txn_count"]})
        append_upsert_log(records, log_path, batch_id)

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)


def write_table_stream(stream: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None):
    """Append a stream to a Parquet table with exactly-once file commits."""
    writer = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def keyed_totals_stream(stream: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per-key running total and count, emitted as updates (update output mode)."""
    return stream.groupBy(*keys).agg(F.sum(value).alias("total_amount"), F.count(F.lit(1)).alias("txn_count"))


def upsert_log_stream(updates: DataFrame, keys: list[str], value_columns: list[str], log_path: str, checkpoint: str):
    """Write each micro-batch of keyed updates to an upsert log (key CSV, value JSON),
    one folder per batch id; a replayed batch overwrites its own folder."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        records = encode_upserts(batch, keys, {c: F.col(c) for c in keys + value_columns})
        append_upsert_log(records, log_path, batch_id)

    return updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)


def run(writer, timeout_s: float | None = None):
    return run_available(writer, timeout_s)


def read_json_table(spark: SparkSession, upserts: DataFrame, schema: str) -> DataFrame:
    """Decode the JSON values of a read-back upsert table into columns."""
    body = F.from_json(F.col("value"), schema)
    return upserts.select(body.alias("_v")).select("_v.*")


def join_current_versions(facts: DataFrame, read_versions, apply, path: str, checkpoint: str):
    """Join each micro-batch of facts with the versions table as it is at that moment.

    ``read_versions()`` re-reads the (small, changing) versions table on every batch,
    and ``apply(batch, versions)`` is the batch operator (a versioned rule check or an
    as-of lookup). A version written after some facts were processed does not revise
    them. Output goes to one folder per batch id, so replays overwrite themselves.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        apply(batch, read_versions()).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return facts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
