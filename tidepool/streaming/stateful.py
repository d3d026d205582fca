"""Keyed folds on streams with ``transformWithStateInPandas``.

The same ``step(state, row) -> (state, outputs)`` functions that the batch
``keyed_fold`` runs are applied here per micro-batch: a key's new rows are sorted
by the order columns, folded starting from the state stored for the key, and the
state is written back. Rows of a later micro-batch come after those of an earlier
one, so the order columns must rise across batches (arrival order does). State is
one small value per key in the RocksDB state store, checkpointed with the query.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle


def _clean(row: dict) -> dict:
    for k, v in row.items():
        if isinstance(v, float) and v != v:
            row[k] = None
    return row


class FoldProcessor(StatefulProcessor):
    """Applies a fold step to each key's rows, carrying the state between micro-batches."""

    def __init__(self, order: list[str], init: Callable[[], Any], step: Callable, fields: list[str],
                 input_names: list[str], at_batch_end: Callable[[Any], list[dict]] | None = None):
        self.at_batch_end = at_batch_end
        self.input_names = input_names
        self.order = order
        self.init_state = init
        self.step = step
        self.fields = fields

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("fold", T.StructType([T.StructField("blob", T.BinaryType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True)
        # names that start with an underscore arrive positional; restore them by position
        batch.columns = self.input_names
        if self.order:
            batch = batch.sort_values(self.order, kind="stable", na_position="first")
        state = pickle.loads(self.state.get()[0]) if self.state.exists() else self.init_state()
        out: list[dict] = []
        for row in batch.to_dict("records"):
            state, emitted = self.step(state, _clean(row))
            out.extend(emitted)
        if self.at_batch_end is not None:
            out.extend(self.at_batch_end(state))
        self.state.update((pickle.dumps(state),))
        if out:
            yield pd.DataFrame(out, columns=self.fields)

    def close(self) -> None:
        pass


def keyed_fold_stream(
    stream: DataFrame,
    keys: list[str],
    order: list[str],
    init: Callable[[], Any],
    step: Callable[[Any, dict], tuple[Any, list[dict]]],
    out_schema: str | T.StructType,
    at_batch_end: Callable[[Any], list[dict]] | None = None,
) -> DataFrame:
    """The streaming form of ``tidepool.operators.custom.keyed_fold`` (append output).

    ``at_batch_end(state)`` may emit rows once per key and micro-batch, after its rows
    were folded (for example the key's updated aggregate).
    """
    schema = T._parse_datatype_string(out_schema) if isinstance(out_schema, str) else out_schema
    fields = [f.name for f in schema.fields]
    if not keys:
        stream = stream.withColumn("all_rows", F.lit(0))
        keys = ["all_rows"]
    return stream.groupBy(*[F.col(k) for k in keys]).transformWithStateInPandas(
        FoldProcessor(order, init, step, fields, stream.columns, at_batch_end), schema, "append", "none"
    )


def running_step(aggs: dict[str, tuple[str, str, bool]], passthrough: list[str], struct_fields: dict[str, list[str]]):
    """A fold step computing running aggregates per row.

    ``aggs`` maps output names to ``(kind, input column, exclusive)`` with kind
    ``count``, ``sum``, ``min``, ``max`` or ``first``; struct inputs (given in
    ``struct_fields``) compare field by field.
    """

    def as_value(name, v):
        if v is None:
            return None
        if name in struct_fields:
            return tuple(v[f] for f in struct_fields[name]) if isinstance(v, dict) else tuple(v)
        return v

    def as_output(name, v):
        if v is None or name not in struct_fields:
            return v
        return dict(zip(struct_fields[name], v))

    def step(state, row):
        if state is None:
            state = {"_rows": 0, **{n: None for n in aggs}}
        out = {c: row[c] for c in passthrough}
        after = dict(state)
        for name, (kind, col, _excl) in aggs.items():
            v = as_value(name, row[col])
            cur = state[name]
            if kind == "count":
                after[name] = (cur or 0) + (1 if v is not None else 0)
            elif kind == "sum":
                after[name] = cur if v is None else (v if cur is None else cur + v)
            elif kind == "min":
                after[name] = cur if v is None else (v if cur is None or v < cur else cur)
            elif kind == "max":
                after[name] = cur if v is None else (v if cur is None or v > cur else cur)
            elif kind == "first":
                after[name] = v if state["_rows"] == 0 else cur
        after["_rows"] = state["_rows"] + 1
        for name, (kind, _col, excl) in aggs.items():
            value = state[name] if excl else after[name]
            if kind == "count" and value is None:
                value = 0
            out[name] = as_output(name, value)
        return after, [out]

    return step


class EventTimeFoldProcessor(StatefulProcessor):
    """Buffers a key's rows until the watermark passes them, then folds them in event-time
    order. A timer at the earliest buffered time releases rows for keys that receive no
    new input. Rows that arrive already behind the watermark are folded at once, after
    the rows released before them."""

    def __init__(self, ts: str, order: list[str], init: Callable[[], Any], step: Callable, fields: list[str],
                 input_names: list[str], group_ties: bool = False):
        self.group_ties = group_ties
        self.ts, self.order, self.init_state, self.step = ts, order, init, step
        self.fields, self.input_names = fields, input_names

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("fold", T.StructType([T.StructField("blob", T.BinaryType())]))

    def _load(self):
        if self.state.exists():
            return pickle.loads(self.state.get()[0])
        return {"fold": self.init_state(), "buffer": [], "timer": None}

    def _release(self, st: dict, watermark: int) -> list[dict]:
        due = [r for r in st["buffer"] if r[self.ts] <= watermark]
        st["buffer"] = [r for r in st["buffer"] if r[self.ts] > watermark]
        out: list[dict] = []
        ordered = sorted(due, key=lambda r: tuple(r[o] for o in self.order))
        if self.group_ties:
            groups: list[list[dict]] = []
            for row in ordered:
                if groups and groups[-1][0][self.ts] == row[self.ts]:
                    groups[-1].append(row)
                else:
                    groups.append([row])
            for group in groups:
                st["fold"], emitted = self.step(st["fold"], group)
                out.extend(emitted)
        else:
            for row in ordered:
                st["fold"], emitted = self.step(st["fold"], row)
                out.extend(emitted)
        if st["timer"] is not None:
            self.handle.deleteTimer(st["timer"])
            st["timer"] = None
        if st["buffer"]:
            st["timer"] = min(r[self.ts] for r in st["buffer"])
            self.handle.registerTimer(st["timer"])
        return out

    def _emit(self, st: dict, out: list[dict]) -> Iterator[pd.DataFrame]:
        self.state.update((pickle.dumps(st),))
        if out:
            yield pd.DataFrame(out, columns=self.fields)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True)
        batch.columns = self.input_names
        st = self._load()
        st["buffer"].extend(_clean(r) for r in batch.to_dict("records"))
        yield from self._emit(st, self._release(st, timerValues.getCurrentWatermarkInMs()))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        st = self._load()
        st["timer"] = None
        yield from self._emit(st, self._release(st, timerValues.getCurrentWatermarkInMs()))

    def close(self) -> None:
        pass


def event_time_fold_stream(stream: DataFrame, keys: list[str], ts: str, order: list[str], init: Callable[[], Any],
                           step: Callable, out_schema: str | T.StructType, group_ties: bool = False) -> DataFrame:
    """Fold each key's rows in event-time order on a stream with a watermark.

    ``ts`` holds epoch milliseconds; the stream must carry a watermark on the
    matching timestamp column. Output rows are appended when the watermark passes
    the rows that produce them. With ``group_ties`` the step receives each list of
    rows sharing one event time at once.
    """
    schema = T._parse_datatype_string(out_schema) if isinstance(out_schema, str) else out_schema
    fields = [f.name for f in schema.fields]
    return stream.groupBy(*[F.col(k) for k in keys]).transformWithStateInPandas(
        EventTimeFoldProcessor(ts, order, init, step, fields, stream.columns, group_ties), schema, "append",
        "EventTime"
    )
