"""Combining streams: plain unions, tagged unions of differently shaped inputs, and
changelog folding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_streams(*frames: DataFrame) -> DataFrame:
    """Union by column name; duplicates are kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def unify_streams(inputs: dict[str, tuple[DataFrame, dict[str, Column]]], tag: str = "source") -> DataFrame:
    """Map each tagged input to a common shape (``{column: expression}``) and union them,
    with the tag in column ``tag``."""
    parts = [df.select(*[c.alias(n) for n, c in columns.items()], F.lit(name).alias(tag))
             for name, (df, columns) in inputs.items()]
    return union_streams(*parts)


def apply_changelog(df: DataFrame, op: str, row_columns: list[str],
                    adds: tuple[str, ...] = ("+I", "+U"), removes: tuple[str, ...] = ("-U", "-D")) -> DataFrame:
    """The multiset of rows a keyless changelog describes: each add counts +1 and each
    removal -1 per distinct row (nulls compare equal); rows with a positive net count
    are returned with ``copies``. A hash aggregate, so it combines on the map side."""
    sign = F.when(F.col(op).isin(*adds), F.lit(1)).when(F.col(op).isin(*removes), F.lit(-1)).otherwise(F.lit(0))
    net = df.groupBy(*row_columns).agg(F.sum(sign).cast("long").alias("copies"))
    return net.where(F.col("copies") > 0)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """The row with the largest ``order`` per key (last write wins), as a hash aggregate of
    ``max_by`` that keeps one candidate per key and map task before the shuffle."""
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(*[F.col(o) for o in order])).alias("_last")
    )
    return latest.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in columns if c not in keys])


def unbroken_periods(changes: DataFrame, keys: list[str], time: str, version: str, lives: Column, columns: list[str]) -> DataFrame:
    """What each key held when: one row per longest period ``[valid_from, valid_to)`` without a change.

    At any time the change with the largest ``version`` among those up to it counts, so changes may
    arrive in any order and a replayed one starts no period. It gives ``columns`` if ``lives``, else
    nothing. ``valid_to`` is null while the last period lasts. A key with very many changes is
    scanned in several tasks.
    """
    from tidepool.operators import scan

    held = F.struct(version, F.when(lives, F.struct(*columns)).alias("row"))
    moments = changes.groupBy(*keys, time).agg(F.max_by(held, F.col(version)).alias("_held"))
    scanned = scan.running(moments, keys, [time], {
        "_now": scan.Agg("max", F.col("_held")), "_before": scan.Agg("max", F.col("_held"), exclusive=True),
    })
    starts = scanned.where(~F.col("_now.row").eqNullSafe(F.col("_before.row"))).select(*keys, F.col(time).alias("valid_from"), F.col("_now.row").alias("_row"))
    starts = scan.materialize(starts)
    ended = scan.running(starts, keys, [-F.col("valid_from")], {"valid_to": scan.Agg("min", F.col("valid_from"), exclusive=True)})
    return ended.where(F.col("_row").isNotNull()).select(*keys, "valid_from", "valid_to", *[F.col(f"_row.{c}").alias(c) for c in columns])
