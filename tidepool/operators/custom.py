"""Caller-supplied logic where Spark expressions cannot state it.

* ``keyed_fold``: sequential per-key state (with timers) over rows in order.
* ``map_custom``: a vectorised function of columns (Arrow-batched pandas UDF).
* ``flat_map_custom``: a function from a batch of rows to any number of rows.
* ``aggregate_custom``: create / add / merge / result accumulators per key.
* ``window_apply``: a function of a key's whole window of rows and its bounds.

Python runs inside tasks on Arrow batches; Spark partitions and shuffles the
work. Anything expressible as built-in expressions should use those instead.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidepool.operators import scan


def keyed_fold(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    init: Callable[[], Any],
    step: Callable[[Any, dict], tuple[Any, list[dict]]],
    out_schema: str | T.StructType,
    on_end: Callable[[Any, tuple], list[dict]] | None = None,
    fresh: Column | None = None,
) -> DataFrame:
    """Fold each key's rows in ``order``: ``step(state, row) -> (state, outputs)``.

    ``on_end(state, key)`` runs after a key's last row (end of input: every pending
    timer fires) and may emit final rows.

    On a streaming DataFrame the same step runs per micro-batch with the state kept
    in the state store (``tidepool.streaming.stateful``); ``on_end`` does not apply.

    Rows are hash-partitioned by key and sorted within partitions; each task
    streams its Arrow batches and carries the state across batch boundaries, so
    memory is bounded by one key's state, not by its rows. A fold is sequential
    within a key by nature, so one key's rows are processed by one task, unless
    ``fresh`` marks the rows whose outcome does not depend on the state before them:
    each such row then starts a part of its own, and parts are spread over all tasks.
    ``order`` must be a total order for that, and ``on_end`` would run for each part.
    Timers are part of the state: ``step`` fires the ones due before the row.
    """
    if df.isStreaming:
        from tidepool.streaming.stateful import keyed_fold_stream

        return keyed_fold_stream(df, keys, order, init, step, out_schema)
    if fresh is not None:
        df = scan.running(df, keys, order, {"_part": scan.Agg("count", F.when(fresh, F.lit(1)))})
        keys = [*keys, "_part"]
    fields = [f.name for f in (T._parse_datatype_string(out_schema) if isinstance(out_schema, str) else out_schema).fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sentinel = object()
        current = sentinel
        state = None
        for pdf in batches:
            out: list[dict] = []
            for row in pdf.to_dict("records"):
                for k, v in row.items():
                    if isinstance(v, float) and v != v:
                        row[k] = None
                key = tuple(row[k] for k in keys)
                if key != current:
                    if on_end is not None and current is not sentinel:
                        out.extend(on_end(state, current))
                    current, state = key, init()
                state, emitted = step(state, row)
                out.extend(emitted)
            if out:
                yield pd.DataFrame(out, columns=fields)
        if on_end is not None and current is not sentinel:
            tail = on_end(state, current)
            if tail:
                yield pd.DataFrame(tail, columns=fields)

    ordered = df.repartition(*[F.col(k) for k in keys]).sortWithinPartitions(*keys, *order)
    return ordered.mapInPandas(run, out_schema)


def map_custom(fn: Callable[..., pd.Series], return_type: str) -> Callable[..., Column]:
    """Wrap a vectorised function ``(pd.Series, ...) -> pd.Series`` as a column function."""
    return F.pandas_udf(fn, return_type)


def flat_map_custom(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of rows; it may return any number of rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = fn(pdf)
            if len(out):
                yield out

    return df.mapInPandas(run, schema)


def aggregate_custom(
    df: DataFrame,
    keys: list[str],
    create: Callable[[], Any],
    add: Callable[[Any, dict], Any],
    merge: Callable[[Any, Any], Any],
    result: Callable[[Any], dict],
    out_schema: str,
) -> DataFrame:
    """Per-key aggregation with caller accumulators.

    Each task first folds its own rows into one accumulator per key (a map-side
    combine, so a hot key sends one small accumulator per task); the partial
    accumulators are then shuffled by key and merged.
    """
    key_types = ", ".join(f"`{k}` {dict(df.dtypes)[k]}" for k in keys)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict = {}
        for pdf in batches:
            for row in pdf.to_dict("records"):
                for k, v in row.items():
                    if isinstance(v, float) and v != v:
                        row[k] = None
                key = tuple(row[k] for k in keys)
                accs[key] = add(accs[key] if key in accs else create(), row)
        if accs:
            yield pd.DataFrame(
                [dict(zip(keys, key), _acc=pickle.dumps(acc)) for key, acc in accs.items()],
                columns=keys + ["_acc"],
            )

    out_fields = [f.name for f in T._parse_datatype_string(out_schema).fields]

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = None
        for blob in pdf["_acc"]:
            part = pickle.loads(blob)
            acc = part if acc is None else merge(acc, part)
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(result(acc))
        return pd.DataFrame([row], columns=out_fields)

    partials = df.mapInPandas(partial, f"{key_types}, _acc binary")
    return partials.groupBy(*keys).applyInPandas(final, out_schema)


def window_apply(
    df: DataFrame,
    keys: list[str],
    ts: Column,
    size: str,
    fn: Callable[[tuple, pd.Timestamp, pd.Timestamp, dict[str, list]], list[dict]],
    schema: str,
) -> DataFrame:
    """Call ``fn(key, window_start, window_end, rows)`` once per key and tumbling window.

    ``rows`` maps each column but the keys to the list of its values in the window, nulls as
    None; ``fn`` returns output rows. Most windows hold a few rows only, so they reach Python
    many at a time and as plain lists: a data frame for each would cost far more than ``fn``.
    A window's rows are bounded by its length, which keeps each list small.
    """
    names = [c for c in df.columns if c not in keys]
    windows = df.groupBy(*keys, F.window(ts, size).alias("_w")).agg(F.collect_list(F.struct(*names)).alias("_rows"))
    listed = windows.select("_w.start", "_w.end", *keys, *[F.col("_rows")[c].alias(f"_{i}") for i, c in enumerate(names)])
    out_schema = to_arrow_schema(T._parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[dict] = []
            bounds = [column.to_pandas() for column in batch.columns[:2]]
            for start, end, *row in zip(*bounds, *[column.to_pylist() for column in batch.columns[2:]]):
                out.extend(fn(tuple(row[: len(keys)]), start, end, dict(zip(names, row[len(keys) :]))))
            yield pa.RecordBatch.from_pylist(out, schema=out_schema)

    return listed.mapInArrow(run, schema)
