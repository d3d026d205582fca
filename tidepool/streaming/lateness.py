"""Exact window revisions and expired rows on a stream.

Spark's own watermark advances only between micro-batches, so its late-row
decisions are coarser than a per-row watermark. This job keeps the per-row rule:
inside each micro-batch the watermark before every row is the running maximum of
event time in arrival order, seeded with the high-water mark stored by the
previous batch. Per key and window a small state table holds the on-time count and
total, the accepted late count and total, and whether the window has closed; a
window leaves the state once its allowed lateness has run out.

State and output are written under ``path`` in one folder per batch id, and each
batch reads the state of the batch before it, so a replayed batch recomputes the
same result and overwrites its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators import scan
from tidepool.operators.scan import Agg

# the key is stored as (is null, value) so that a null key joins like any other
STATE_SCHEMA = (
    "kn BOOLEAN, kv STRING, w_start BIGINT, w_end BIGINT, on_rows BIGINT, on_sum DOUBLE, late_rows BIGINT, "
    "late_sum DOUBLE, closed BOOLEAN"
)


def _previous(spark: SparkSession, path: str, batch_id: int) -> tuple[DataFrame | None, int | None]:
    if batch_id == 0:
        return None, None
    state = spark.read.schema(STATE_SCHEMA).parquet(f"{path}/state/batch_id={batch_id - 1}")
    hwm = spark.read.schema("hwm BIGINT").parquet(f"{path}/hwm/batch_id={batch_id - 1}").first()
    return state, (hwm[0] if hwm else None)


def revisions_batch(batch: DataFrame, batch_id: int, path: str, key: str, ts_ms: str, order: list[str],
                    size_ms: int, delay_ms: int, lateness_ms: int, value: str) -> None:
    """Process one micro-batch: write its revisions, expired rows and the new state."""
    spark = batch.sparkSession
    prev, hwm_prev = _previous(spark, path, batch_id)
    rows = scan.running(batch, [], order, {"_mx": Agg("max", F.col(ts_ms), exclusive=True)})
    seen = F.greatest(F.col("_mx"), F.lit(hwm_prev)) if hwm_prev is not None else F.col("_mx")
    t = F.col(ts_ms)
    rows = rows.select(
        "*", (seen - F.lit(delay_ms + 1)).alias("_wm"),
        (t - F.pmod(t, F.lit(size_ms))).alias("w_start"),
    ).withColumn("w_end", F.col("w_start") + F.lit(size_ms)).withColumn("kn", F.col(key).isNull()).withColumn(
        "kv", F.coalesce(F.col(key).cast("string"), F.lit(""))
    )
    last = F.col("w_end") - F.lit(1)
    status = (
        F.when(F.col("_wm").isNull() | (F.col("_wm") < last), "on_time")
        .when(F.col("_wm") < last + F.lit(lateness_ms), "late")
        .otherwise("expired")
    )
    rows = rows.withColumn("_status", status)
    top = batch.agg(F.max(ts_ms)).first()[0]
    hwm = max(v for v in (hwm_prev, top) if v is not None) if (hwm_prev is not None or top is not None) else None
    wm_after = hwm - delay_ms - 1 if hwm is not None else None

    rows.where(F.col("_status") == "expired").select(
        *batch.columns, F.timestamp_millis("w_end").alias("window_end")
    ).write.mode("overwrite").parquet(f"{path}/expired/batch_id={batch_id}")

    on_time = rows.where(F.col("_status") == "on_time").groupBy("kn", "kv", "w_start", "w_end").agg(
        F.count(F.lit(1)).alias("b_on_rows"), F.sum(value).alias("b_on_sum")
    )
    late = rows.where(F.col("_status") == "late").withColumn(
        "_seq", F.row_number().over(Window.partitionBy("kn", "kv", "w_start").orderBy(*order))
    )
    late = late.withColumn(
        "_cum", F.sum(value).over(Window.partitionBy("kn", "kv", "w_start").orderBy("_seq")
                                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    late_agg = late.groupBy("kn", "kv", "w_start", "w_end").agg(
        F.count(F.lit(1)).alias("b_late_rows"), F.sum(value).alias("b_late_sum")
    )
    base = prev if prev is not None else spark.createDataFrame([], STATE_SCHEMA)
    cond = ["kn", "kv", "w_start", "w_end"]
    merged = base.join(on_time, cond, "full").join(late_agg, cond, "full").fillna(
        0, subset=["on_rows", "late_rows", "b_on_rows", "b_late_rows"]
    ).fillna(False, subset=["closed"])

    def add(a, b):
        return F.when(F.col(a).isNull(), F.col(b)).when(F.col(b).isNull(), F.col(a)).otherwise(F.col(a) + F.col(b))

    closes = (~F.col("closed")) & F.lit(wm_after is not None) & (F.col("w_end") - 1 <= F.lit(wm_after))
    state = merged.select(
        *cond, (F.col("on_rows") + F.col("b_on_rows")).alias("on_rows"), add("on_sum", "b_on_sum").alias("on_sum"),
        F.col("late_rows").alias("prev_late_rows"), F.col("late_sum").alias("prev_late_sum"),
        (F.col("late_rows") + F.col("b_late_rows")).alias("late_rows"), add("late_sum", "b_late_sum").alias("late_sum"),
        (F.col("closed") | closes).alias("closed"), closes.alias("_closes_now"),
    )
    # revision 0 when a window with on-time rows closes
    first = state.where(F.col("_closes_now") & (F.col("on_rows") > 0)).select(
        *cond, F.lit(0).alias("revision"), F.col("on_rows").alias("rows"), F.col("on_sum").alias("total_amount")
    )
    # one revision per accepted late row, numbered after the earlier emissions
    lr = late.join(state.select(*cond, "on_rows", "on_sum", "prev_late_rows", "prev_late_sum"), cond)
    offset_rev = F.when(F.col("on_rows") > 0, F.lit(0)).otherwise(F.lit(-1))
    base_sum = F.when(F.col("on_sum").isNull(), F.col("prev_late_sum")).when(
        F.col("prev_late_sum").isNull(), F.col("on_sum")).otherwise(F.col("on_sum") + F.col("prev_late_sum"))
    later = lr.select(
        *cond, (F.col("prev_late_rows") + F.col("_seq") + offset_rev).cast("int").alias("revision"),
        (F.col("on_rows") + F.col("prev_late_rows") + F.col("_seq")).alias("rows"),
        F.when(base_sum.isNull(), F.col("_cum")).when(F.col("_cum").isNull(), base_sum)
        .otherwise(base_sum + F.col("_cum")).alias("total_amount"),
    )
    first.unionByName(later).select(
        F.when(~F.col("kn"), F.col("kv")).alias(key), F.timestamp_millis("w_start").alias("window_start"),
        F.timestamp_millis("w_end").alias("window_end"), F.col("revision").cast("int").alias("revision"),
        F.col("rows").cast("long").alias("rows"), "total_amount",
    ).write.mode("overwrite").parquet(f"{path}/revisions/batch_id={batch_id}")

    keep = state if wm_after is None else state.where(F.col("w_end") - 1 + F.lit(lateness_ms) > F.lit(wm_after))
    keep.select(*cond, "on_rows", "on_sum", "late_rows", "late_sum", "closed").write.mode("overwrite").parquet(
        f"{path}/state/batch_id={batch_id}"
    )
    spark.createDataFrame([(hwm,)], "hwm BIGINT").write.mode("overwrite").parquet(f"{path}/hwm/batch_id={batch_id}")


def window_revisions_stream(stream: DataFrame, path: str, checkpoint: str, key: str, ts_ms: str, order: list[str],
                            size_ms: int, delay_ms: int, lateness_ms: int, value: str):
    """A streaming writer that emits exact window revisions and expired rows under ``path``."""
    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda b, i: revisions_batch(b, i, path, key, ts_ms, order, size_ms, delay_ms, lateness_ms, value)
    )


def read_revisions(spark: SparkSession, path: str, key: str, key_type: str = "STRING") -> DataFrame:
    return spark.read.schema(
        f"{key} {key_type}, window_start TIMESTAMP, window_end TIMESTAMP, revision INT, rows BIGINT, total_amount DOUBLE, "
        "batch_id BIGINT"
    ).parquet(f"{path}/revisions")
