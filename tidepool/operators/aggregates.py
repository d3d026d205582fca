"""Grouped aggregates: HAVING filters, grouping sets, rollup, cube, distinct counts,
word counts and sorted reports. All are single hash aggregations that combine on the
map side before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_having(df: DataFrame, keys: list[str], aggs: dict[str, Column], having: Column | None = None) -> DataFrame:
    """``GROUP BY keys`` with named aggregates and an optional ``HAVING`` predicate."""
    out = df.groupBy(*keys).agg(*[c.alias(n) for n, c in aggs.items()])
    return out.where(having) if having is not None else out


def _flags(columns: list[str]) -> list[Column]:
    return [F.grouping(c).cast("int").alias(f"g_{c}") for c in columns]


def grouping_sets(df: DataFrame, sets: list[list[str]], columns: list[str], aggs: dict[str, Column]) -> DataFrame:
    """Aggregate over several grouping sets at once; ``g_<col>`` is 1 where a set omits
    the column (so a null there is a subtotal, not a null value)."""
    grouped = df.groupingSets([[F.col(c) for c in s] for s in sets], *[F.col(c) for c in columns])
    return grouped.agg(*[c.alias(n) for n, c in aggs.items()], *_flags(columns))


def rollup(df: DataFrame, columns: list[str], aggs: dict[str, Column]) -> DataFrame:
    """Hierarchical subtotals from the full key down to the grand total, with ``g_<col>``."""
    return df.rollup(*columns).agg(*[c.alias(n) for n, c in aggs.items()], *_flags(columns))


def cube(df: DataFrame, columns: list[str], aggs: dict[str, Column]) -> DataFrame:
    """Subtotals for every combination of the columns, with ``g_<col>``."""
    return df.cube(*columns).agg(*[c.alias(n) for n, c in aggs.items()], *_flags(columns))


def sort_report(df: DataFrame, order: list[Column]) -> DataFrame:
    """A report in a stated order (a range-partitioned global sort)."""
    return df.orderBy(*order)


def pv_uv(df: DataFrame, keys: list[Column | str], visitor: str) -> DataFrame:
    """Views (``pv``) and exact distinct non-null visitors (``uv``) per group.

    On a stream, where distinct counts are not incremental, each group keeps its view
    count and visitor set in the state store and emits its updated figures once per
    micro-batch; the last row per group is the current value.
    """
    if df.isStreaming:
        return _pv_uv_stream(df, keys, visitor)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("pv"), F.count_distinct(F.col(visitor)).alias("uv"))


def pv_uv_approx(df: DataFrame, keys: list[Column | str], visitor: str, rsd: float = 0.01) -> DataFrame:
    """Views and a HyperLogLog++ estimate of distinct visitors (relative error ``rsd``).

    The sketch is a fixed-size buffer per group, so memory does not grow with the
    number of visitors and no per-visitor shuffle is needed.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pv"), F.approx_count_distinct(F.col(visitor), rsd).alias("uv_approx")
    )


def word_count(df: DataFrame, text: str, pattern: str = r"\s+") -> DataFrame:
    """Occurrences of each token, splitting at ``pattern``; empty tokens are dropped and
    tokens are kept exactly (case and punctuation)."""
    words = df.where(F.col(text).isNotNull()).select(F.explode(F.split(F.col(text), pattern)).alias("word"))
    return words.where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def _pv_uv_stream(df: DataFrame, keys: list[Column | str], visitor: str) -> DataFrame:
    from tidepool.streaming.stateful import keyed_fold_stream

    named = df.select(*[F.col(k) if isinstance(k, str) else k for k in keys], F.col(visitor).alias("visitor"))
    key_names = named.columns[:-1]
    types = dict(named.dtypes)

    def step(state, row):
        if state is None:
            state = {"key": {k: row[k] for k in key_names}, "pv": 0, "users": set()}
        state["pv"] += 1
        if row["visitor"] is not None:
            state["users"].add(row["visitor"])
        return state, []

    def emit(state):
        return [{**state["key"], "pv": state["pv"], "uv": len(state["users"])}] if state else []

    schema = ", ".join([f"`{k}` {types[k]}" for k in key_names] + ["pv bigint", "uv bigint"])
    return keyed_fold_stream(named, key_names, [], lambda: None, step, schema, at_batch_end=emit)
