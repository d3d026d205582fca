"""Time windows over an event-time (or arrival-time) timestamp column.

Windows are half-open ``[start, end)`` and aligned to the Unix epoch (plus an
optional offset). They are built on Spark's ``window`` and ``session_window``
expressions, so every operator here also runs on a streaming DataFrame (after
``withWatermark`` on the same column).

Aggregates are given as ``{name: (kind, column)}`` with kind ``count`` (non-null
values), ``rows``, ``sum``, ``min`` or ``max``; these merge across pre-aggregated
parts, which ``cumulate`` relies on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators import scan

Aggs = dict[str, tuple[str, Column | str | None]]


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def agg_columns(aggs: Aggs) -> list[Column]:
    out = []
    for name, (kind, expr) in aggs.items():
        if kind == "rows":
            out.append(F.count(F.lit(1)).alias(name))
        elif kind == "count":
            out.append(F.count(_c(expr)).alias(name))
        elif kind == "sum":
            out.append(F.sum(_c(expr)).alias(name))
        elif kind == "min":
            out.append(F.min(_c(expr)).alias(name))
        elif kind == "max":
            out.append(F.max(_c(expr)).alias(name))
        else:
            raise ValueError(f"unknown aggregate kind {kind!r}")
    return out


def _merge_columns(aggs: Aggs) -> list[Column]:
    out = []
    for name, (kind, _) in aggs.items():
        if kind in ("rows", "count"):
            out.append(F.sum(name).cast("long").alias(name))
        elif kind == "sum":
            out.append(F.sum(name).alias(name))
        elif kind == "min":
            out.append(F.min(name).alias(name))
        else:
            out.append(F.max(name).alias(name))
    return out


def _flatten(df: DataFrame, window_col: str = "window") -> DataFrame:
    cols = [c for c in df.columns if c != window_col]
    return df.select(
        F.col(f"{window_col}.start").alias("window_start"),
        F.col(f"{window_col}.end").alias("window_end"),
        *cols,
    )


def window_of(ts: Column | str, size: str, slide: str | None = None, offset: str | None = None) -> Column:
    """The ``window`` struct (start, end) for a timestamp column."""
    return F.window(_c(ts), size, slide or size, offset) if offset else F.window(_c(ts), size, slide or size)


def tumble(
    df: DataFrame, keys: list[str], ts: Column | str, size: str, aggs: Aggs, offset: str | None = None
) -> DataFrame:
    """Tumbling windows per key: one row per key and non-empty window."""
    grouped = df.groupBy(window_of(ts, size, None, offset).alias("window"), *keys).agg(*agg_columns(aggs))
    out = _flatten(grouped)
    return out.select(*keys, "window_start", "window_end", *aggs.keys())


def hop(df: DataFrame, keys: list[str], ts: Column | str, size: str, slide: str, aggs: Aggs) -> DataFrame:
    """Sliding (hopping) windows of ``size`` starting every ``slide``."""
    grouped = df.groupBy(window_of(ts, size, slide).alias("window"), *keys).agg(*agg_columns(aggs))
    return _flatten(grouped).select(*keys, "window_start", "window_end", *aggs.keys())


def assign_windows(df: DataFrame, ts: Column | str, size: str, slide: str | None = None) -> DataFrame:
    """Add ``window_start``/``window_end``: one row per input row and containing window."""
    return _flatten(df.select("*", window_of(ts, size, slide).alias("window")))


def cumulate(
    df: DataFrame,
    keys: list[str],
    ts_ms: Column | str,
    step_ms: int,
    size_ms: int,
    aggs: Aggs,
) -> DataFrame:
    """Cumulating windows: outer windows of ``size_ms`` (epoch-aligned), each reported
    as ``[start, start + k * step_ms)`` for k = 1 .. size/step.

    Rows are first pre-aggregated per key and step, so the expansion to the
    growing windows happens on that small table, not on the rows. On a stream each key
    and outer window keeps its per-step partials in state and re-emits its growing
    windows after every micro-batch (the last row per window is current).
    """
    if size_ms % step_ms:
        raise ValueError("size must be a multiple of step")
    if df.isStreaming:
        return _cumulate_stream(df, keys, ts_ms, step_ms, size_ms, aggs)
    t = _c(ts_ms)
    start = t - F.pmod(t, F.lit(size_ms))
    steps = df.groupBy(
        *keys,
        start.alias("_start"),
        F.floor((t - start) / F.lit(step_ms)).cast("int").alias("_step"),
    ).agg(*agg_columns(aggs))
    n = size_ms // step_ms
    expanded = steps.select(
        "*", F.explode(F.sequence(F.col("_step") + F.lit(1), F.lit(n))).alias("_k")
    )
    out = expanded.groupBy(*keys, "_start", "_k").agg(*_merge_columns(aggs))
    return out.select(
        *keys,
        F.timestamp_millis(F.col("_start")).alias("window_start"),
        F.timestamp_millis(F.col("_start") + F.col("_k") * F.lit(step_ms)).alias("window_end"),
        *aggs.keys(),
    )


def session(df: DataFrame, keys: list[str], ts: Column | str, gap: str, aggs: Aggs) -> DataFrame:
    """Session windows with Spark's ``session_window`` (stream-capable).

    A row more than ``gap`` after the previous one starts a new session; a session
    ends ``gap`` after its last row.
    """
    grouped = df.groupBy(F.session_window(_c(ts), gap).alias("window"), *keys).agg(*agg_columns(aggs))
    return _flatten(grouped).select(
        *keys,
        F.col("window_start").alias("session_start"),
        F.col("window_end").alias("session_end"),
        *aggs.keys(),
    )


def session_islands(
    df: DataFrame,
    keys: list[str],
    ts_ms: str,
    tie: str,
    gap_ms: int,
    aggs: Aggs,
    chunk_rows: int | None = None,
    unit: str = "ms",
) -> DataFrame:
    """Batch sessions as gaps and islands, parallel even for a hot key.

    Rows are numbered per key in ``(ts_ms, tie)`` order, each row is joined to its
    predecessor by number, a gap greater than ``gap_ms`` opens a session (``ts_ms``
    and ``gap_ms`` share ``unit``, ms or us), and the
    session id is the running maximum of opening row numbers. Sessions are then
    plain hash aggregates, which pre-aggregate before the shuffle. On a stream this is
    Spark's ``session_window`` on the same column (which needs a watermark).
    """
    if df.isStreaming:
        to_ts = F.timestamp_micros if unit == "us" else F.timestamp_millis
        gap = f"{gap_ms} microseconds" if unit == "us" else f"{gap_ms} milliseconds"
        return session(df, keys, to_ts(F.col(ts_ms)), gap, aggs)
    chunk_rows = chunk_rows or scan.chunk_rows_for(df)
    numbered = scan.materialize(scan.row_numbers(df, keys, [ts_ms, tie], "_rn", chunk_rows))
    with_prev = scan.shift(numbered, keys, "_rn", [ts_ms], 1, prefix="_prev_")
    opened = with_prev.withColumn(
        "_open",
        F.when(
            F.col(f"_prev_{ts_ms}").isNull() | (F.col(ts_ms) - F.col(f"_prev_{ts_ms}") > F.lit(gap_ms)),
            F.col("_rn"),
        ),
    )
    sessions = scan.running(
        opened, keys, ["_rn"], {"_sid": scan.Agg("max", F.col("_open"))}, chunk_rows
    )
    grouped = sessions.groupBy(*keys, "_sid").agg(
        F.min(ts_ms).alias("_first"), F.max(ts_ms).alias("_last"), *agg_columns(aggs)
    )
    to_ts = F.timestamp_micros if unit == "us" else F.timestamp_millis
    return grouped.select(
        *keys,
        to_ts(F.col("_first")).alias("session_start"),
        to_ts(F.col("_last") + F.lit(gap_ms)).alias("session_end"),
        *aggs.keys(),
    )


def window_stats(
    df: DataFrame, keys: list[str], ts: Column | str, size: str, value: str, label: str, tie: list[str]
) -> DataFrame:
    """Windowed count, sum, min, max and the rows holding min and max (earliest wins ties)."""
    v = F.col(value)
    tie_cols = [F.col(t) for t in tie]
    has = v.isNotNull()
    grouped = df.groupBy(window_of(ts, size).alias("window"), *keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(v).alias("total"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.min(F.when(has, F.struct(v, *tie_cols, F.col(label)))).alias("_min"),
        F.max(F.when(has, F.struct(v, *[-t for t in tie_cols], F.col(label)))).alias("_max"),
    )
    return _flatten(grouped).select(
        *keys,
        "window_start",
        "window_end",
        "rows",
        "total",
        "min_value",
        "max_value",
        F.col(f"_min.{label}").alias(f"min_{label}"),
        F.col(f"_max.{label}").alias(f"max_{label}"),
    )


def window_reduce(
    df: DataFrame, keys: list[str], ts: Column | str, size: str, value: str, pick: str, arrival: list[Column]
) -> DataFrame:
    """Windowed sum of ``value`` and the ``pick`` column of the last row to arrive."""
    grouped = df.groupBy(window_of(ts, size).alias("window"), *keys).agg(
        F.sum(value).alias("total"),
        F.max_by(F.col(pick), F.struct(*arrival)).alias(f"last_{pick}"),
    )
    return _flatten(grouped).select(*keys, "window_start", "window_end", "total", f"last_{pick}")


def window_members(
    df: DataFrame, keys: list[str], ts: Column | str, size: str, member: str, arrival: list[Column]
) -> DataFrame:
    """The ``member`` values of each window, in arrival order.

    The list grows with the window, so use this only where a window's rows are
    bounded (the window length bounds them for a keyed event stream).
    """
    grouped = df.groupBy(window_of(ts, size).alias("window"), *keys).agg(
        F.sort_array(F.collect_list(F.struct(*arrival, F.col(member).alias("_m")))).alias("_members")
    )
    return _flatten(grouped).select(
        *keys, "window_start", "window_end", F.transform("_members", lambda s: s["_m"]).alias("members")
    )


def rank_within(df: DataFrame, groups: list[str], order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """Keep the top ``n`` rows per group by ``order`` with their 1-based rank.

    ``row_number() <= n`` is planned as a per-partition group limit before the
    shuffle, so only n rows per group and map task cross the network.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= F.lit(n))


def _cumulate_stream(df: DataFrame, keys: list[str], ts_ms, step_ms: int, size_ms: int, aggs: Aggs) -> DataFrame:
    from tidepool.streaming.stateful import keyed_fold_stream

    t = _c(ts_ms)
    staged = df.select(
        *keys, (t - F.pmod(t, F.lit(size_ms))).alias("cum_start"),
        F.floor(F.pmod(t, F.lit(size_ms)) / F.lit(step_ms)).cast("int").alias("cum_step"),
        *[(_c(e) if e is not None else F.lit(1)).alias(f"in_{n}") for n, (_k, e) in aggs.items()],
    )
    types = dict(staged.dtypes)
    n_steps = size_ms // step_ms

    def combine(kind, a, b):
        if a is None:
            return b
        if b is None:
            return a
        return a + b if kind in ("rows", "count", "sum") else (min(a, b) if kind == "min" else max(a, b))

    def step(state, row):
        if state is None:
            state = {"key": {k: row[k] for k in keys}, "start": row["cum_start"], "steps": {}}
        part = state["steps"].setdefault(row["cum_step"], {n: None for n in aggs})
        for name, (kind, _e) in aggs.items():
            v = row[f"in_{name}"]
            v = 1 if kind == "rows" else ((1 if v is not None else 0) if kind == "count" else v)
            part[name] = combine(kind, part[name], v)
        return state, []

    def emit(state):
        out, acc = [], {n: None for n in aggs}
        first = min(state["steps"])
        for k in range(first + 1, n_steps + 1):
            for name, (kind, _e) in aggs.items():
                acc[name] = combine(kind, acc[name], state["steps"].get(k - 1, {}).get(name))
            out.append({**state["key"], "window_start": state["start"], "window_end": state["start"] + k * step_ms,
                        **{n: (v if v is not None or aggs[n][0] not in ("rows", "count") else 0) for n, v in acc.items()}})
        return out

    def out_type(kind, name):
        return "bigint" if kind in ("rows", "count") else types[f"in_{name}"]

    schema = ", ".join([f"`{k}` {types[k]}" for k in keys] + ["window_start bigint", "window_end bigint"]
                       + [f"`{n}` {out_type(kind, n)}" for n, (kind, _e) in aggs.items()])
    folded = keyed_fold_stream(staged, keys + ["cum_start"], [], lambda: None, step, schema, at_batch_end=emit)
    return folded.select(
        *keys, F.timestamp_millis("window_start").alias("window_start"),
        F.timestamp_millis("window_end").alias("window_end"), *aggs.keys(),
    )
