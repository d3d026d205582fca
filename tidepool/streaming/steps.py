"""Fold steps giving the stream forms of the arrival-order operators.

Each step sees one row at a time in arrival order and keeps only what the operator
needs: a row count, the last few rows, or a running total. The batch forms of the
same operators are chunked scans and hash aggregates.
"""

from __future__ import annotations

from collections import deque


def _total(values):
    nums = [v for v in values if v is not None]
    return sum(nums) if nums else None


def count_tumble_step(keys, n, aggs):
    """Groups of ``n`` consecutive rows; emits one row per full group."""

    def step(state, row):
        rows, done = state or ([], 0)
        rows = rows + [row]
        if len(rows) < n:
            return (rows, done), []
        done += 1
        out = {**{k: row[k] for k in keys}, "window_no": done}
        for name, (kind, col) in aggs.items():
            vals = [r[col] for r in rows] if col else None
            out[name] = {
                "rows": lambda: len(rows), "count": lambda: sum(v is not None for v in vals),
                "sum": lambda: _total(vals), "min": lambda: min((v for v in vals if v is not None), default=None),
                "max": lambda: max((v for v in vals if v is not None), default=None),
                "first": lambda: vals[0], "last": lambda: vals[-1],
            }[kind]()
        return ([], done), [out]

    return step


def count_slide_step(keys, size, slide, aggs):
    """At every ``slide``-th row, aggregates over the last ``size`` rows."""

    def step(state, row):
        last, n = state or (deque(maxlen=size), 0)
        last.append(row)
        n += 1
        if n % slide:
            return (last, n), []
        rows = list(last)
        out = {**{k: row[k] for k in keys}, "at_row": n}
        for name, (kind, col) in aggs.items():
            vals = [r[col] for r in rows] if col else None
            out[name] = {
                "rows": lambda: len(rows), "count": lambda: sum(v is not None for v in vals),
                "sum": lambda: _total(vals), "min": lambda: min((v for v in vals if v is not None), default=None),
                "max": lambda: max((v for v in vals if v is not None), default=None),
                "first": lambda: vals[0], "last": lambda: vals[-1],
            }[kind]()
        return (last, n), [out]

    return step


def path_step(keys, step_col, n, label):
    """Each ``n`` consecutive rows as one path, then start over."""

    def step(state, row):
        rows, done = state or ([], 0)
        rows = rows + [row]
        if len(rows) < n:
            return (rows, done), []
        done += 1
        out = {**{k: row[k] for k in keys}, "path_no": done, "steps": [r[step_col] for r in rows],
               f"last_{label}": row[label]}
        return ([], done), [out]

    return step


def count_ttl_step(passthrough, clock, n, ttl, name):
    """A count that restarts after ``ttl`` without rows; emits rows from the ``n``-th on."""

    def step(state, row):
        count, last = state or (0, None)
        t = row[clock]
        count = 1 if last is None or t - last >= ttl else count + 1
        out = [{**{c: row[c] for c in passthrough}, name: count}] if count >= n else []
        return (count, t), out

    return step


def total_ttl_step(passthrough, clock, value, ttl):
    """A running total that restarts after ``ttl`` without rows."""

    def step(state, row):
        total, last, start = state or (None, None, None)
        t = row[clock]
        if last is None or t - last >= ttl:
            total, start = None, t
        v = row[value]
        if v is not None:
            total = v if total is None else total + v
        out = {**{c: row[c] for c in passthrough}, "running_total": total if total is not None else 0.0,
               "segment_start_us": start}
        return (total, t, start), [out]

    return step
