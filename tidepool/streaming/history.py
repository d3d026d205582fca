"""What a stream has brought so far, kept by event day.

A late row can change what was said about its own time, and only that. Jobs that must stay
exact however late rows arrive keep their input in a ``DayHistory`` and read back, in each
micro-batch, only the days that the new rows touch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import DAY_MS, local_day
from tidepool.session import shuffles_for


class DayHistory:
    """A Parquet table in folders by ``day`` and ``batch_id``.

    A replayed micro-batch replaces its own folders, so a restart repeats nothing.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store ``rows``, which have a ``day``, as those of one micro-batch."""
        writer = rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.partitionBy("day", "batch_id")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.path)

    def days(self, days: list[str]) -> DataFrame:
        """The rows of some days, with ``day`` and ``batch_id``; other days are not even listed."""
        schema = f"{self.schema}, day DATE, batch_id BIGINT"
        try:
            return self.spark.read.schema(schema).option("basePath", self.path).parquet(f"{self.path}/day={{{','.join(days)}}}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def all(self) -> DataFrame:
        """Every row, or none before the first batch."""
        return self.days(["*"])


def days_of(rows: DataFrame, time: Column) -> dict[str, int]:
    """The distinct days of a time, as text, with their numbers of rows: at most as many as the calendar has."""
    found = rows.groupBy(local_day(time).cast("string").alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    return {r.day: r.rows for r in sorted(found.where("day IS NOT NULL").collect())}


def days_between(rows: DataFrame, first: Column, last: Column) -> list[str]:
    """The distinct days from one time of a row to another, both included."""
    return distinct_days(rows, F.sequence(local_day(first), local_day(last)))


def distinct_days(rows: DataFrame, days: Column) -> list[str]:
    found = rows.select(F.explode(days.cast("array<string>")).alias("day")).distinct()
    return sorted(r.day for r in found.collect() if r.day is not None)


def new_rows(batch: DataFrame, batch_id: int, history: DayHistory, time: str, key: list[str] | None = None, order: str | None = None) -> list[str]:
    """Add a micro-batch to ``history``; returns the days it touches.

    With a ``key``, redelivered copies are left out: rows that share the key and their event time.
    The first one delivered stays, within the batch the one with the smallest ``order``. Rows
    without a ``time`` are left out.
    """
    from tidepool.operators.transforms import first_per_key

    batch = batch.where(F.col(time).isNotNull())
    arrived = days_of(batch, F.col(time))
    days = list(arrived)
    if days and not key:
        history.add(batch.withColumn("day", local_day(time)), batch_id)
    elif days:
        known = history.days(days).where(F.col("batch_id") < batch_id).select(*[F.col(k).alias(f"known_{k}") for k in key])
        same = [F.col(k).eqNullSafe(F.col(f"known_{k}")) for k in key]
        with shuffles_for(sum(arrived.values()) + known.count(), batch.sparkSession, history.spark):
            fresh = first_per_key(batch, key[0], order) if order else batch.dropDuplicates(key)
            history.add(fresh.join(known, same, "left_anti").withColumn("day", local_day(time)), batch_id)
    return days


def revise(detect: Callable[[DataFrame], DataFrame], user: str, time: str, reach: int, history: DayHistory,
           results: DayHistory, days: list[str], batch_id: int) -> None:
    """Bring ``results`` in line with the rows that micro-batch ``batch_id`` added to ``history``.

    ``detect`` finds results in rows of some users; each has a ``user`` and the ``day`` it starts on,
    and depends only on that user's rows of that day and the ``reach`` milliseconds after it. It
    is run on the user-days that new rows touch. What is new there is stored with a ``change``
    of 1, what no longer holds with -1, so every result is written once and a late row can
    withdraw one.
    """
    if not days:
        return
    fresh = history.days(days).where(F.col("batch_id") == batch_id)
    before = F.col(time) - reach
    touched = fresh.select(F.col(user).alias("own_user"), F.explode(F.sequence(local_day(before), local_day(time))).alias("own_day")).distinct()
    needed = days_between(fresh, before, F.col(time) + -(-reach // DAY_MS) * DAY_MS)
    if not needed:
        return
    held = history.days(needed).where(F.col("batch_id") <= batch_id)
    known = held.drop("day", "batch_id")
    with shuffles_for(held.count(), history.spark):
        if held.where(F.col("batch_id") < batch_id).isEmpty():
            # All rows are new, so every user-day is touched and nothing was said about them before.
            changes = detect(known).withColumn("change", F.lit(1))
        else:
            same_user = F.col(user).eqNullSafe(F.col("own_user"))
            own = same_user & (F.col("day") == F.col("own_day"))
            known = known.join(touched.select("own_user").distinct(), same_user, "left_semi")
            now = detect(known).join(touched, own, "left_semi").withColumn("change", F.lit(1))
            said = results.days(needed).where(F.col("batch_id") < batch_id).drop("batch_id").join(touched, own, "left_semi")
            changes = now.unionByName(said.withColumn("change", -F.col("change")))
        names = [c for c in changes.columns if c != "change"]
        changes = changes.groupBy(*names).agg(F.sum("change").cast("int").alias("change"))
        results.add(changes.where("change <> 0"), batch_id)


def standing(results: DayHistory) -> DataFrame:
    """The results that hold now, without ``day``."""
    rows = results.all().drop("batch_id")
    names = [c for c in rows.columns if c != "change"]
    return rows.groupBy(*names).agg(F.sum("change").alias("change")).where("change > 0").drop("change", "day")
