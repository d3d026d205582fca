"""Keyed detectors: count alerts, paths, repeat alerts and folds that reset.

Counting detectors are row numbers of the chunked scan. Detectors whose state
resets on a condition that depends on the state itself (a sum that restarts once
it exceeds a limit, a streak with pending timers) are true folds; they run per key
in order with ``tidepool.operators.custom.keyed_fold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators import scan
from tidepool.operators.scan import Agg


def count_reached(df: DataFrame, keys: list[str], order: list[str], n: int, name: str = "count",
                  chunk_rows: int | None = None) -> DataFrame:
    """Rows at or after the key's ``n``-th, with their running count (never resets)."""
    out = scan.row_numbers(df, keys, order, name, chunk_rows)
    return out.where(F.col(name) >= F.lit(n))


def count_reached_ttl(df: DataFrame, keys: list[str], order: list[str], clock: str, n: int, ttl: int,
                      name: str = "count", chunk_rows: int | None = None) -> DataFrame:
    """Like ``count_reached``, but the count restarts at 1 on a row whose ``clock`` is at
    least ``ttl`` after the previous row's (state expiry)."""
    if df.isStreaming:
        from tidepool.operators.custom import keyed_fold
        from tidepool.streaming.steps import count_ttl_step

        schema = ", ".join([f"`{c}` {t}" for c, t in df.dtypes] + [f"`{name}` bigint"])
        return keyed_fold(df, keys, order, lambda: None, count_ttl_step(df.columns, clock, n, ttl, name), schema)
    chunk_rows = chunk_rows or scan.chunk_rows_for(df)
    numbered = scan.materialize(scan.row_numbers(df, keys, order, "_rn", chunk_rows))
    prev = scan.shift(numbered, keys, "_rn", [clock], 1, prefix="_prev_")
    gap = F.col(clock) - F.col(f"_prev_{clock}")
    flagged = prev.withColumn("_open", F.when(F.col(f"_prev_{clock}").isNull() | (gap >= F.lit(ttl)), F.col("_rn")))
    seg = scan.running(flagged, keys, ["_rn"], {"_seg": Agg("max", F.col("_open"))}, chunk_rows)
    out = seg.withColumn(name, F.col("_rn") - F.col("_seg") + F.lit(1))
    return out.where(F.col(name) >= F.lit(n)).select(*df.columns, name)


def path_chunks(df: DataFrame, keys: list[str], order: list[str], step: str, n: int, label: str,
                chunk_rows: int | None = None) -> DataFrame:
    """Each key's rows cut into consecutive groups of ``n``; an unfinished group gives nothing.
    One row per group: ``path_no``, ``steps`` (the ``step`` values in order), ``last_<label>``."""
    if df.isStreaming:
        from tidepool.operators.custom import keyed_fold
        from tidepool.streaming.steps import path_step

        types = dict(df.dtypes)
        schema = ", ".join([f"`{k}` {types[k]}" for k in keys]
                           + ["path_no bigint", f"steps array<{types[step]}>", f"`last_{label}` {types[label]}"])
        return keyed_fold(df, keys, order, lambda: None, path_step(keys, step, n, label), schema)
    numbered = scan.row_numbers(df, keys, order, "_rn", chunk_rows)
    grouped = numbered.groupBy(*keys, F.floor((F.col("_rn") - 1) / F.lit(n)).alias("_g")).agg(
        F.count(F.lit(1)).alias("_size"),
        F.sort_array(F.collect_list(F.struct(F.col("_rn"), F.col(step).alias("s")))).alias("_steps"),
        F.max_by(F.col(label), F.col("_rn")).alias(f"last_{label}"),
    )
    return grouped.where(F.col("_size") == F.lit(n)).select(
        *keys,
        (F.col("_g") + 1).cast("long").alias("path_no"),
        F.transform("_steps", lambda s: s["s"]).alias("steps"),
        f"last_{label}",
    )


def repeat_item_alerts(df: DataFrame, keys: list[str], item: str, order: list[str], n: int,
                       chunk_rows: int | None = None) -> DataFrame:
    """Rows that are the ``n``-th, ``2n``-th, ... occurrence of an item for a key (the count
    restarts after each alert)."""
    numbered = scan.row_numbers(df, keys + [item], order, "_rn", chunk_rows)
    return numbered.where(F.col("_rn") % F.lit(n) == 0).drop("_rn")


def overflow_alerts(df: DataFrame, keys: list[str], order: list[str], value: str, limit: float,
                    label: str) -> DataFrame:
    """Accumulate ``value`` per key in order; when the sum exceeds ``limit`` emit an alert
    (``keys``, ``label``, ``total``) and restart from zero with no carry.

    The restart depends on the running state itself, so this is a true fold.
    """
    from tidepool.operators.custom import keyed_fold

    def step(total, row):
        v = row[value]
        if v is None:
            return total, []
        total += v
        if total > limit:
            return 0, [{**{k: row[k] for k in keys}, label: row[label], "total": total}]
        return total, []

    key_types = ", ".join(f"`{k}` {dict(df.dtypes)[k]}" for k in keys)
    schema = f"{key_types}, `{label}` {dict(df.dtypes)[label]}, total bigint"
    needed = list(dict.fromkeys(keys + order + [value, label]))
    return keyed_fold(df.select(*needed), keys, order, lambda: 0, step, schema)


def streak_alerts(df: DataFrame, keys: list[str], order: list[str], clock: str, hot: str, n: int,
                  reset_after: int, carry: list[str], chunk_rows: int | None = None) -> DataFrame:
    """Alert when a key has ``n`` hot rows in a row (boolean column ``hot``).

    A non-hot row resets the count, and so does an alert. Every hot row also
    schedules a reset ``reset_after`` later (clock units); scheduled resets are
    never cancelled and fire before any row at or after their due time.
    One output row per alert with ``keys`` and ``carry`` of the n-th hot row.

    All resets but those by alerts are known from the rows alone. They stand as rows of
    their own among the others, and numbering the hot rows between two resets finds the
    alerts, so a key with very many rows is spread over many tasks.
    """
    is_hot = F.coalesce(F.col(hot), F.lit(False))
    needed = list(dict.fromkeys(keys + order + [clock] + carry))
    rows = df.select(*needed, F.lit(1).alias("_kind"), is_hot.alias("_hot"), F.col(clock).alias("_at"))
    due = rows.where(F.col("_hot") & F.col(clock).isNotNull()).select(
        *needed, F.lit(0).alias("_kind"), F.lit(False).alias("_hot"), (F.col(clock) + F.lit(reset_after)).alias("_at")
    )
    resets = {"_streak": scan.Agg("count", F.when(~F.col("_hot"), F.lit(1)))}
    marked = scan.running(rows.unionByName(due), keys, ["_at", "_kind", *order], resets, chunk_rows)
    streaks = scan.materialize(marked.where(F.col("_hot")).select(*needed, "_streak"))
    numbered = scan.row_numbers(streaks, [*keys, "_streak"], order, "_nth", chunk_rows)
    return numbered.where(F.col("_nth") % F.lit(n) == 0).select(*dict.fromkeys(keys + carry))
