"""Event-time lateness audited over an arrival-ordered log.

A live stream job keeps one watermark for all keys: the largest event time seen
so far minus an allowed delay (minus 1 ms). Here the watermark *before each row*
is computed exactly as a running maximum in arrival order over the whole log
(the chunked scan with no key, so it runs in parallel ranges of arrival time),
and each row is classified against its window:

* on time: the watermark before it has not reached the window's last instant;
* late but accepted: the window has closed but not longer than the allowed
  lateness ago;
* expired: later than that.

Window results at close, revisions for accepted late rows, and the set-aside
expired rows all follow from this classification with ordinary aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators import scan
from tidepool.operators.scan import Agg


def watermark_trace(df: DataFrame, ts_ms: str, order: list[str], delay_ms: int, name: str = "watermark",
                    chunk_rows: int | None = None) -> DataFrame:
    """Add the watermark in force before each row: ``max(earlier ts) - delay - 1``, null first."""
    out = scan.running(df, [], order, {"_mx": Agg("max", F.col(ts_ms), exclusive=True)}, chunk_rows)
    return out.select(*df.columns, (F.col("_mx") - F.lit(delay_ms + 1)).alias(name))


def marker_watermark(df: DataFrame, ts_ms: str, order: list[str], marker: Column, name: str = "watermark",
                     chunk_rows: int | None = None) -> DataFrame:
    """Add a punctuated watermark: the largest ``ts`` among earlier marker rows (no delay),
    and ``is_marker``."""
    flagged = df.withColumn("is_marker", F.coalesce(marker, F.lit(False)))
    out = scan.running(
        flagged, [], order, {name: Agg("max", F.when(F.col("is_marker"), F.col(ts_ms)), exclusive=True)}, chunk_rows
    )
    return out


def final_watermark(df: DataFrame, ts_ms: str, delay_ms: int) -> int | None:
    """The watermark after the last row (a one-row global aggregate)."""
    top = df.agg(F.max(ts_ms)).first()[0]
    return None if top is None else top - delay_ms - 1


def classify(df: DataFrame, ts_ms: str, order: list[str], size_ms: int, delay_ms: int, lateness_ms: int = 0,
             chunk_rows: int | None = None) -> DataFrame:
    """Add ``watermark``, ``w_start``/``w_end`` (ms, tumbling, epoch-aligned) and ``lateness``:
    ``on_time``, ``late`` (accepted within ``lateness_ms``) or ``expired``."""
    traced = watermark_trace(df, ts_ms, order, delay_ms, "watermark", chunk_rows)
    t = F.col(ts_ms)
    start = t - F.pmod(t, F.lit(size_ms))
    last = start + F.lit(size_ms - 1)
    wm = F.col("watermark")
    status = (
        F.when(wm.isNull() | (wm < last), F.lit("on_time"))
        .when(wm < last + F.lit(lateness_ms), F.lit("late"))
        .otherwise(F.lit("expired"))
    )
    return traced.withColumn("w_start", start).withColumn("w_end", start + F.lit(size_ms)).withColumn("lateness", status)


def window_results(df: DataFrame, keys: list[str], ts_ms: str, order: list[str], size_ms: int, delay_ms: int,
                   aggs: dict[str, Column], chunk_rows: int | None = None) -> DataFrame:
    """Append-mode window results: rows arriving after their window closed are dropped,
    and only windows the final watermark has closed are emitted (once)."""
    rows = classify(df, ts_ms, order, size_ms, delay_ms, 0, chunk_rows)
    final = final_watermark(df, ts_ms, delay_ms)
    if final is None:
        return rows.limit(0).select(*keys, F.lit(None).cast("timestamp").alias("window_start"),
                                   F.lit(None).cast("timestamp").alias("window_end"), *[c.alias(n) for n, c in aggs.items()])
    kept = rows.where((F.col("lateness") == "on_time") & (F.col("w_end") - 1 <= F.lit(final)))
    grouped = kept.groupBy(*keys, "w_start", "w_end").agg(*[c.alias(n) for n, c in aggs.items()])
    return grouped.select(
        *keys, F.timestamp_millis("w_start").alias("window_start"), F.timestamp_millis("w_end").alias("window_end"),
        *aggs.keys(),
    )


def window_revisions(df: DataFrame, keys: list[str], ts_ms: str, order: list[str], size_ms: int, delay_ms: int,
                     lateness_ms: int, value: str, chunk_rows: int | None = None) -> DataFrame:
    """One row per window result: revision 0 when the window closes (over its on-time
    rows), then a full new result for every late row accepted within the lateness.

    Emissions are numbered from the first non-empty one: a window whose first
    accepted row is late emits revision 0 with that row. Unclosed windows give no
    row. Columns: keys, window_start, window_end, revision, rows, total_amount.
    """
    rows = classify(df, ts_ms, order, size_ms, delay_ms, lateness_ms, chunk_rows)
    final = final_watermark(df, ts_ms, delay_ms)
    if final is None:
        final = -(2**62)
    accepted = rows.where(
        (F.col("lateness") != "expired") & (F.col("w_end") - 1 <= F.lit(final))
    )
    group = keys + ["w_start", "w_end"]
    late_rank = Window.partitionBy(*group).orderBy(*order)
    late = accepted.where(F.col("lateness") == "late").withColumn("_seq", F.row_number().over(late_rank))
    on_time = accepted.where(F.col("lateness") == "on_time").withColumn("_seq", F.lit(0))
    steps = on_time.unionByName(late).groupBy(*group, "_seq").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s")
    )
    run = Window.partitionBy(*group).orderBy("_seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group)
    revised = steps.select(
        *group,
        (F.col("_seq") - F.when(F.min("_seq").over(whole) == 0, F.lit(0)).otherwise(F.lit(1))).cast("int").alias("revision"),
        F.sum("_n").over(run).cast("long").alias("rows"),
        F.sum("_s").over(run).alias("total_amount"),
    )
    return revised.select(
        *keys, F.timestamp_millis("w_start").alias("window_start"), F.timestamp_millis("w_end").alias("window_end"),
        "revision", "rows", "total_amount",
    )


def late_rows(df: DataFrame, ts_ms: str, order: list[str], size_ms: int, delay_ms: int, lateness_ms: int,
              chunk_rows: int | None = None) -> DataFrame:
    """The rows that arrive after their window's allowed lateness ran out (the side output
    of expired rows), with their window end."""
    rows = classify(df, ts_ms, order, size_ms, delay_ms, lateness_ms, chunk_rows)
    return rows.where(F.col("lateness") == "expired").select(*df.columns, F.timestamp_millis("w_end").alias("window_end"))


def window_early_results(df: DataFrame, keys: list[str], ts: Column, order: list[str], size: str, min_rows: int,
                         value: str) -> DataFrame:
    """Early results of each key's tumbling window: once it holds ``min_rows`` rows (arrival
    order), its running state after every further row; nothing purged or dropped.

    Each window bounds its group, so the per-window running aggregate stays small. On
    a stream each key and window keeps its count and total in state.
    """
    framed = df.select("*", F.window(ts, size).alias("_w"))
    if df.isStreaming:
        return _early_results_stream(framed, keys, order, min_rows, value)
    w = Window.partitionBy(*keys, "_w").orderBy(*order)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = framed.select(
        *keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
        F.row_number().over(w).cast("long").alias("rows"), F.sum(value).over(run).alias("total_amount"),
    )
    return numbered.where(F.col("rows") >= F.lit(min_rows))


def _early_results_stream(framed: DataFrame, keys: list[str], order: list[str], min_rows: int, value: str) -> DataFrame:
    from tidepool.operators.custom import keyed_fold

    staged = framed.select(
        *keys, *order, value, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")
    )
    types = dict(staged.dtypes)

    def step(state, row):
        rows, total = state or (0, None)
        rows += 1
        if row[value] is not None:
            total = row[value] if total is None else total + row[value]
        out = []
        if rows >= min_rows:
            out.append({**{k: row[k] for k in keys}, "window_start": row["window_start"],
                        "window_end": row["window_end"], "rows": rows, "total_amount": total})
        return (rows, total), out

    schema = ", ".join([f"`{k}` {types[k]}" for k in keys]
                       + ["window_start timestamp", "window_end timestamp", "rows bigint", f"total_amount {types[value]}"])
    return keyed_fold(staged, keys + ["window_start", "window_end"], order, lambda: None, step, schema)
