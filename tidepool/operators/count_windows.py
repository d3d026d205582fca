"""Count windows: windows cut by row number within a key instead of by time.

Rows are numbered per key in arrival order with the chunked scan; each window
is then an ordinary hash aggregate keyed by ``(keys, window number)``, whose
hash spreads a hot key over all partitions. Aggregates use the ``{name: (kind,
column)}`` form of ``tidepool.operators.windows`` plus ``first``/``last`` (the
value at the window's first or last row).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators import scan
from tidepool.operators.scan import Agg
from tidepool.operators.windows import Aggs

RN = "_rn"


def _aggs(aggs: Aggs) -> list[Column]:
    out = []
    for name, (kind, expr) in aggs.items():
        e = F.col(expr) if isinstance(expr, str) else expr
        if kind == "rows":
            out.append(F.count(F.lit(1)).alias(name))
        elif kind == "count":
            out.append(F.count(e).alias(name))
        elif kind == "sum":
            out.append(F.sum(e).alias(name))
        elif kind == "min":
            out.append(F.min(e).alias(name))
        elif kind == "max":
            out.append(F.max(e).alias(name))
        elif kind == "first":
            out.append(F.min_by(e, F.col(RN)).alias(name))
        elif kind == "last":
            out.append(F.max_by(e, F.col(RN)).alias(name))
        else:
            raise ValueError(kind)
    return out


def _fold(df: DataFrame, keys: list[str], order: list[str], step, counter: str, aggs: Aggs) -> DataFrame:
    from pyspark.sql import types as T

    from tidepool.operators.custom import keyed_fold

    types = {f.name: f.dataType for f in df.schema.fields}
    fields = [T.StructField(k, types[k]) for k in keys] + [T.StructField(counter, T.LongType())]
    for name, (kind, col) in aggs.items():
        if kind in ("rows", "count"):
            fields.append(T.StructField(name, T.LongType()))
        elif kind == "sum" and isinstance(types[col], T.IntegralType):
            fields.append(T.StructField(name, T.LongType()))
        else:
            fields.append(T.StructField(name, types[col]))
    return keyed_fold(df, keys, order, lambda: None, step, T.StructType(fields))


def number(df: DataFrame, keys: list[str], order: list[str], chunk_rows: int | None = None) -> DataFrame:
    """Add ``_rn``: 1, 2, ... per key in ``order``."""
    return scan.row_numbers(df, keys, order, RN, chunk_rows)


def count_tumble(df: DataFrame, keys: list[str], order: list[str], n: int, aggs: Aggs,
                 chunk_rows: int | None = None) -> DataFrame:
    """Consecutive groups of ``n`` rows per key; an unfinished last group is not emitted.
    One row per full window with ``window_no`` (1, 2, ...)."""
    if df.isStreaming:
        from tidepool.streaming.steps import count_tumble_step

        return _fold(df, keys, order, count_tumble_step(keys, n, aggs), "window_no", aggs)
    numbered = number(df, keys, order, chunk_rows)
    grouped = numbered.groupBy(*keys, F.floor((F.col(RN) - 1) / F.lit(n)).alias("_w")).agg(
        F.count(F.lit(1)).alias("_size"), *_aggs(aggs)
    )
    return grouped.where(F.col("_size") == F.lit(n)).select(
        *keys, (F.col("_w") + 1).cast("long").alias("window_no"), *aggs.keys()
    )


def count_slide(df: DataFrame, keys: list[str], order: list[str], size: int, slide: int, aggs: Aggs,
                chunk_rows: int | None = None) -> DataFrame:
    """At every ``slide``-th row n of a key, aggregate rows ``max(1, n - size + 1) .. n``.

    Each row is sent to the (at most ``ceil(size / slide)``) results whose frame
    holds it, so every result is a small hash group. Adds ``at_row``. On a stream,
    each key keeps its last ``size`` rows in state.
    """
    if df.isStreaming:
        from tidepool.streaming.steps import count_slide_step

        return _fold(df, keys, order, count_slide_step(keys, size, slide, aggs), "at_row", aggs)
    numbered = number(df, keys, order, chunk_rows)
    rn = F.col(RN)
    first_end = F.ceil(rn / F.lit(slide)) * F.lit(slide)
    ends = F.sequence(first_end.cast("long"), (rn + F.lit(size - 1)).cast("long"), F.lit(slide).cast("long"))
    spread = numbered.withColumn("_end", F.explode(F.when(first_end <= rn + F.lit(size - 1), ends).otherwise(F.array())))
    grouped = spread.groupBy(*keys, "_end").agg(
        F.max(F.col(RN) == F.col("_end")).alias("_closed"), *_aggs(aggs)
    )
    return grouped.where(F.col("_closed")).select(*keys, F.col("_end").alias("at_row"), *aggs.keys())


def count_cumulative(df: DataFrame, keys: list[str], order: list[str], every: int,
                     running: dict[str, Agg], chunk_rows: int | None = None) -> DataFrame:
    """At every ``every``-th row of a key, the running aggregates over all rows so far
    (nothing is purged). Adds ``at_row``."""
    aggs = {"at_row": Agg("count", F.lit(1)), **running}
    out = scan.running(df, keys, order, aggs, chunk_rows)
    return out.where(F.col("at_row") % F.lit(every) == 0)


def count_evict(df: DataFrame, keys: list[str], order: list[str], every: int, keep: int, aggs: Aggs,
                chunk_rows: int | None = None) -> DataFrame:
    """At every ``every``-th row, aggregate only the last ``keep`` rows."""
    return count_slide(df, keys, order, keep, every, aggs, chunk_rows)
