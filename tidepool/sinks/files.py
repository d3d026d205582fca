"""File sinks: time-bucketed archives and console previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.time import LOCAL_OFFSET_MS, format_event_time, local_hour_text

ROLL_ROWS = 1_000_000  # rows per file; with the trigger interval this bounds file size and age


def with_time_buckets(df: DataFrame, ts_ms: str | Column, offset_ms: int = LOCAL_OFFSET_MS) -> DataFrame:
    """Add ``dt`` (yyyy-MM-dd) and ``hour`` (two digits) of an epoch-ms column in local time."""
    ts = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return df.withColumn("dt", format_event_time(ts, "yyyy-MM-dd", offset_ms)).withColumn(
        "hour", local_hour_text(ts, offset_ms)
    )


def write_time_buckets(df: DataFrame, path: str, ts_ms: str, max_rows_per_file: int = ROLL_ROWS) -> None:
    """Write rows once into ``dt=YYYY-MM-DD/hour=HH`` folders by event time (batch)."""
    (
        with_time_buckets(df, ts_ms)
        .repartition("dt", "hour")
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", max_rows_per_file)
        .partitionBy("dt", "hour")
        .parquet(path)
    )


def archive_stream(stream: DataFrame, path: str, ts_ms: str, checkpoint: str, roll: str | None = "10 minutes",
                   max_rows_per_file: int = ROLL_ROWS):
    """Continuously archive a stream into ``dt/hour`` folders. The file sink commits each
    micro-batch in its log under the checkpoint, so a restart neither loses nor repeats
    rows; a new set of files is started every ``roll`` (``None`` processes what is
    available now and stops)."""
    writer = (
        with_time_buckets(stream, ts_ms)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", max_rows_per_file)
        .partitionBy("dt", "hour")
    )
    writer = writer.trigger(processingTime=roll) if roll else writer.trigger(availableNow=True)
    return writer.start()


def read_time_buckets(spark, path: str, schema: str) -> DataFrame:
    """Read an archive back with its declared schema plus the ``dt``/``hour`` folder values as text."""
    return spark.read.schema(f"{schema}, dt STRING, hour STRING").parquet(path)


def write_console(df: DataFrame, rows: int = 20, truncate: bool = False):
    """Print a preview: ``show`` for a table, the console sink for a stream (returns the query)."""
    if df.isStreaming:
        return df.writeStream.format("console").option("numRows", rows).option("truncate", truncate).start()
    df.show(rows, truncate=truncate)
    return None
