"""Interval joins of two streams that lose no row, however late it arrives.

Spark's own join of two streams drops rows behind the watermark. Here both inputs are kept by event
day. Each micro-batch joins the new rows of one side with the stored rows of the other that lie
within the band, so it reads a few days at most, and finds every pair once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.joins import interval_join
from tidepool.streaming.history import DayHistory, days_between, new_rows
from tidepool.streaming.jobs import read_written


def match_streams(left: DataFrame, right: DataFrame, keys: list[str], left_ms: str, right_ms: str, lower: int, upper: int,
                  root: str, redelivered: list[str] | None = None):
    """A writer that appends to ``root``/pairs each pair with equal ``keys`` and
    ``lower <= right_ms - left_ms <= upper``. Rows without a key or a time match nothing.

    Right rows equal in the ``redelivered`` columns are one row delivered again. Apart from
    ``keys``, the two sides share no column name.
    """
    spark = left.sparkSession
    sides = {name: (rows.columns, time, DayHistory(spark, f"{root}/{name}", rows.schema.toDDL()))
             for name, rows, time in (("left", left, left_ms), ("right", right, right_ms))}
    both = left.withColumn("_side", F.lit("left")).unionByName(right.withColumn("_side", F.lit("right")), allowMissingColumns=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        days = {}
        for name, (columns, time, history) in sides.items():
            rows = batch.where(F.col("_side") == name).dropna(subset=keys).select(*columns)
            days[name] = new_rows(rows, batch_id, history, time, redelivered if name == "right" else None)
        pairs = []
        # New left rows meet all right rows; new right rows then only the left ones of earlier batches.
        for name, other, first, last, until in (("left", "right", lower, upper, batch_id), ("right", "left", -upper, -lower, batch_id - 1)):
            if days[name]:
                columns, time, history = sides[name]
                fresh = history.days(days[name]).where(F.col("batch_id") == batch_id).select(*columns)
                reached = days_between(fresh, F.col(time) + first, F.col(time) + last)
                if reached:
                    held = sides[other][2].days(reached).where(F.col("batch_id") <= until).select(*sides[other][0])
                    a, b = (fresh, held) if name == "left" else (held, fresh)
                    pairs.append(interval_join(a, b, keys, left_ms, right_ms, lower, upper))
        if pairs:
            reduce(DataFrame.unionByName, pairs).write.mode("overwrite").parquet(f"{root}/pairs/batch_id={batch_id}")

    return both.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(write)


def read_pairs(left: DataFrame, right: DataFrame, keys: list[str], root: str) -> DataFrame:
    """The pairs found so far: the columns of both sides, the keys once."""
    schema = left.schema.toDDL() + ", " + right.drop(*keys).schema.toDDL()
    spark = left.sparkSession
    found = read_written(spark, schema, f"{root}/pairs")
    return spark.createDataFrame([], schema) if found is None else found.drop("batch_id")
