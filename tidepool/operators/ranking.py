"""Top-N per key, as a table and as a stream of keyed rank upserts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.windows import rank_within


def top_n(df: DataFrame, keys: list[str], order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows per key by ``order`` with ``rank`` (batch)."""
    return rank_within(df, keys, order, n).withColumn("rank", F.col("rank").cast("int"))


def top_n_upserts(stream: DataFrame, keys: list[str], value: str, tie: str, n: int, carry: list[str],
                  arrival: list[str]) -> DataFrame:
    """Keep the top ``n`` rows per key (``value`` descending, ``tie`` ascending) on a stream
    and emit every rank whose holder changes as an upsert keyed by ``(keys, rank)``.

    Each key's state is at most ``n`` rows. Reading the upserts back (last per key and
    rank) gives the current top-N table.
    """
    from tidepool.operators.custom import keyed_fold

    types = dict(stream.dtypes)

    def step(top, row):
        if row[value] is None:
            return top, []
        entry = (row[value], row[tie], tuple(row[c] for c in carry))
        ranked = sorted(top + [entry], key=lambda e: (-e[0], e[1]))[:n]
        out = []
        for i, e in enumerate(ranked):
            if i >= len(top) or top[i] != e:
                out.append({**{k: row[k] for k in keys}, "rank": i + 1, value: e[0], tie: e[1],
                            **dict(zip(carry, e[2]))})
        return ranked, out

    schema = ", ".join(
        [f"`{k}` {types[k]}" for k in keys] + ["rank int", f"`{value}` {types[value]}", f"`{tie}` {types[tie]}"]
        + [f"`{c}` {types[c]}" for c in carry]
    )
    needed = list(dict.fromkeys(keys + arrival + [value, tie] + carry))
    return keyed_fold(stream.select(*needed), keys, arrival, lambda: [], step, schema)


def _field(name: str):
    return lambda s: s[name]


def window_top_list(df: DataFrame, keys: list[str], ts: Column, size: str, value: str, tie: list[str],
                    carry: list[str], n: int) -> DataFrame:
    """Per key and tumbling window, the first ``n`` rows by ``value`` descending (ties by
    ``tie`` ascending) as ordered lists ``top_<col>`` of ``value`` and ``carry``.

    On a table the group limit runs before the shuffle; on a stream (append mode after
    a watermark) each window aggregates the sorted candidates and keeps the first n.
    """
    cols = list(dict.fromkeys([value] + carry))
    if not df.isStreaming:
        framed = df.select("*", F.window(ts, size).alias("_w"))
        ranked = rank_within(framed.where(F.col(value).isNotNull()), keys + ["_w"],
                             [F.col(value).desc(), *[F.col(t).asc() for t in tie]], n)
        grouped = ranked.groupBy(*keys, "_w").agg(
            F.sort_array(F.collect_list(F.struct("rank", *[F.col(c) for c in cols]))).alias("_top")
        )
    else:
        entry = F.struct((-F.col(value)).alias("_neg"), *[F.col(t) for t in tie], *[F.col(c) for c in cols])
        grouped = df.where(F.col(value).isNotNull()).groupBy(*keys, F.window(ts, size).alias("_w")).agg(
            F.slice(F.sort_array(F.collect_list(entry)), 1, n).alias("_top")
        )
    return grouped.select(
        *keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
        *[F.transform("_top", _field(c)).alias(f"top_{c}") for c in cols],
    )
