"""Running aggregates per key in arrival order, emitted for every input row.

These are the batch forms of keyed streaming reducers (running sum, min, max,
whole-row extremes, averages). All of them run on the chunked scan of
``tidepool.operators.scan``, so a key holding a large share of the rows is still
processed by many tasks.

``order`` is a list of columns giving a total order within a key, e.g.
``[arrival_time, offset]``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators import scan
from tidepool.operators.scan import Agg


def _neg(c: Column, dtype: str) -> Column:
    if dtype.startswith("timestamp"):
        return -F.unix_micros(c.cast("timestamp"))
    return -c


def order_keys(df: DataFrame, order: list[str]) -> tuple[list[Column], list[Column]]:
    """Order columns ascending and negated (for "earliest wins" inside ``max``)."""
    types = dict(df.dtypes)
    asc = [F.unix_micros(F.col(o).cast("timestamp")) if types[o].startswith("timestamp") else F.col(o) for o in order]
    desc = [_neg(F.col(o), types[o]) for o in order]
    return asc, desc


def running_sum(df: DataFrame, keys: list[str], order: list[str], value: str, first_of: str | None = None,
                chunk_rows: int | None = None) -> DataFrame:
    """Adds ``running_total`` (0 until a non-null value) and optionally ``first_<col>``,
    the column's value at the key's first row."""
    aggs = {"running_total": Agg("sum", F.col(value))}
    if first_of:
        aggs[f"first_{first_of}"] = Agg("first", F.col(first_of))
    out = scan.running(df, keys, order, aggs, chunk_rows)
    return out.withColumn("running_total", F.coalesce(F.col("running_total"), F.lit(0).cast("double")))


def running_min_max(df: DataFrame, keys: list[str], order: list[str], value: str,
                    chunk_rows: int | None = None) -> DataFrame:
    """Adds ``running_min`` and ``running_max`` over the non-null values so far."""
    return scan.running(
        df, keys, order,
        {"running_min": Agg("min", F.col(value)), "running_max": Agg("max", F.col(value))},
        chunk_rows,
    )


def running_extreme_row(df: DataFrame, keys: list[str], order: list[str], value: str, label: str,
                        chunk_rows: int | None = None) -> DataFrame:
    """Adds ``max_<label>``/``max_<value>`` and ``min_<label>``/``min_<value>``: the row
    holding the largest and smallest value so far, the earliest winning ties."""
    asc, desc = order_keys(df, order)
    v = F.col(value)
    has = v.isNotNull()
    out = scan.running(
        df, keys, order,
        {
            "_max": Agg("max", F.when(has, F.struct(v.alias("v"), *desc, F.col(label).alias("l")))),
            "_min": Agg("min", F.when(has, F.struct(v.alias("v"), *asc, F.col(label).alias("l")))),
        },
        chunk_rows,
    )
    return out.select(
        *df.columns,
        F.col("_max.l").alias(f"max_{label}"), F.col("_max.v").alias(f"max_{value}"),
        F.col("_min.l").alias(f"min_{label}"), F.col("_min.v").alias(f"min_{value}"),
    )


def running_record(df: DataFrame, keys: list[str], order: list[str], value: str, label: str,
                   chunk_rows: int | None = None) -> DataFrame:
    """Adds ``record_<label>``/``record_<value>``: the record row, replaced only by a
    strictly larger value, i.e. the earliest row holding the running maximum."""
    out = running_extreme_row(df, keys, order, value, label, chunk_rows)
    return out.select(
        *df.columns,
        F.col(f"max_{label}").alias(f"record_{label}"), F.col(f"max_{value}").alias(f"record_{value}"),
    )


def running_avg(df: DataFrame, keys: list[str], order: list[str], value: str,
                chunk_rows: int | None = None) -> DataFrame:
    """Adds ``running_avg``, the true mean of the non-null values so far."""
    out = scan.running(
        df, keys, order,
        {"_s": Agg("sum", F.col(value)), "_n": Agg("count", F.col(value))},
        chunk_rows,
    )
    return out.select(
        *df.columns,
        F.when(F.col("_n") > 0, F.col("_s") / F.col("_n")).alias("running_avg"),
    )


def running_sum_ttl(df: DataFrame, keys: list[str], order: list[str], clock_us: Column, value: str,
                    ttl_us: int, chunk_rows: int | None = None) -> DataFrame:
    """A running total that restarts at a row ``ttl_us`` or more after the key's previous
    row. Adds ``running_total`` (0 if no value yet) and ``segment_start_us``.

    Rows are numbered, joined to their predecessor by number, and segment starts
    are carried forward by a running maximum; the per-segment total is again a
    chunked scan, so neither a hot key nor a long segment lands in one task. On a
    stream each key keeps its total, last clock and segment start in state.
    """
    if df.isStreaming:
        from tidepool.operators.custom import keyed_fold
        from tidepool.streaming.steps import total_ttl_step

        staged = df.withColumn("_clock", clock_us)
        schema = ", ".join([f"`{c}` {t}" for c, t in df.dtypes] + ["running_total double", "segment_start_us bigint"])
        return keyed_fold(staged, keys, order, lambda: None, total_ttl_step(df.columns, "_clock", value, ttl_us), schema)
    chunk_rows = chunk_rows or scan.chunk_rows_for(df)
    numbered = scan.materialize(scan.running(
        df.withColumn("_clock", clock_us), keys, order, {"_rn": Agg("count", F.lit(1))}, chunk_rows
    ))
    prev = scan.shift(numbered, keys, "_rn", ["_clock"], 1, prefix="_prev")
    flagged = prev.withColumn(
        "_open",
        F.when(
            F.col("_prev_clock").isNull() | (F.col("_clock") - F.col("_prev_clock") >= F.lit(ttl_us)),
            F.struct(F.col("_rn").alias("rn"), F.col("_clock").alias("clock")),
        ),
    )
    segmented = scan.materialize(
        scan.running(flagged, keys, ["_rn"], {"_seg": Agg("max", F.col("_open"))}, chunk_rows)
    )
    segmented = segmented.withColumn("_seg_rn", F.col("_seg.rn")).withColumn("segment_start_us", F.col("_seg.clock"))
    totals = scan.running(
        segmented, keys + ["_seg_rn"], ["_rn"], {"running_total": Agg("sum", F.col(value))}, chunk_rows
    )
    return totals.select(
        *df.columns,
        F.coalesce(F.col("running_total"), F.lit(0).cast("double")).alias("running_total"),
        "segment_start_us",
    )
