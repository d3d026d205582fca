"""Text socket source (a non-replayable stream of lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP text socket as a stream with one ``value`` column. The source keeps
    no offsets, so a restart cannot replay; use it for previews and tests only."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def split_lines(df: DataFrame, column: str) -> DataFrame:
    """Text into one ``value`` row per line, split at line breaks (a trailing carriage return
    is removed), as the socket source delivers it."""
    lines = df.where(F.col(column).isNotNull()).select(F.explode(F.split(F.col(column), "\n", -1)).alias("value"))
    return lines.select(F.regexp_replace(F.col("value"), "\r$", "").alias("value"))
