"""Ordered scans per key that stay parallel when one key holds a large share of rows.

Running aggregates in arrival order are the backbone of many stream jobs (running
totals, row numbers, watermarks). ``Window.partitionBy(key).orderBy(order)`` puts
every row of a key in one task, so a key holding a third of the data would bound
the whole job. Here rows are first cut into *chunks*:

* a key with at most ``chunk_rows`` rows is one chunk;
* a hot key is split into ranges of its first order column, about ``chunk_rows``
  rows each (keys without any key columns are treated as one hot key). Quantiles of a
  sample set the limits, so bursts and far-off values leave the ranges even. Rows with
  equal values stay together.

Each chunk is scanned by an ordinary window partitioned by ``(keys, chunk)``. A
summary per hot chunk (count, sum, min, max, first) is folded in chunk order into
a *carry*, which is joined back and merged with the in-chunk values. Hot keys and
their chunks number at most about ``total / chunk_rows``, which bounds the two
tables that are broadcast.

All aggregates here are monoids, so the result equals a single ordered pass.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHUNK = "_chunk"
_MIN_CHUNK_ROWS = 1000
_SAMPLES = 32  # sampled rows for each chunk


@dataclass(frozen=True)
class Agg:
    """A running aggregate.

    kind: ``count`` (non-null values of ``expr``; use ``F.lit(1)`` for rows), ``sum``
    (null until a non-null value), ``min``, ``max`` (any orderable type, structs
    included; nulls ignored), or ``first`` (the value at the key's first row).
    exclusive: aggregate over the rows strictly before the current one.
    """

    kind: str
    expr: Column
    exclusive: bool = False


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _numeric(df: DataFrame, c: str | Column) -> Column:
    """The first order column as a number, for range cutting."""
    col = _as_col(c)
    if isinstance(c, str):
        dtype = df.schema[c].dataType
        if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            return F.unix_micros(col.cast("timestamp"))
        if isinstance(dtype, T.DateType):
            return F.unix_date(col).cast("long")
    return col.cast("long")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the session's checkpoint folder and continue from it.

    Operators that chain several scans cut the lineage between them: each scan reads
    its input more than once (hot keys, carries), so without the cut the plan and
    the recomputation would grow with every level. The table is computed once,
    lives in shared storage (a lost executor does not force recomputing earlier
    levels) and is read back column-pruned.
    """
    from tidepool.session import work_path

    path = work_path(df.sparkSession, "scan-stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def chunk_rows_for(df: DataFrame) -> int:
    """The chunk size for ``df``: one count, to be shared by chained scans of the same rows."""
    return default_chunk_rows(df.sparkSession, df.count())


def default_chunk_rows(spark, total: int) -> int:
    """About four chunks per shuffle partition, and never tiny chunks."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(_MIN_CHUNK_ROWS, math.ceil(total / max(1, 4 * partitions)))


def _limits(sample: Column, n: Column, chunk_rows: int, reach: int | None) -> Column:
    """The values at which the second and each later chunk starts, in ascending order.

    With ``reach``, limits are rounded to its multiples: a row then lies within
    ``reach`` of at most two later chunks, however dense the rows are.
    """
    m = F.ceil(n / F.lit(chunk_rows)).cast("int")
    ordered = F.sort_array(sample)
    picked = F.transform(F.sequence(F.lit(1), m - 1), lambda i: F.get(ordered, F.floor(i * F.size(sample) / m).cast("int")))
    if reach:
        picked = F.transform(picked, lambda v: F.ceil(v / F.lit(reach)) * F.lit(reach))
    return F.when((m > 1) & (F.size(sample) > 0), F.array_distinct(picked))


def _halvings(limits: Column) -> Column:
    """The step widths of a binary search in ``limits``: falling powers of two."""
    top = F.floor(F.log2(F.size(limits))).cast("int")
    return F.transform(F.sequence(top, F.lit(0), F.lit(-1)), lambda b: F.pow(F.lit(2), b).cast("int"))


def _place(limits: Column, steps: Column, value: Column) -> Column:
    """How many limits are at most ``value`` (0 for null, which sorts first)."""
    return F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(limits, at + step - 1) <= value, at + step).otherwise(at)
    ).cast("long")


def with_chunks(
    df: DataFrame,
    keys: list[str],
    order: list[str | Column],
    chunk_rows: int | None = None,
    reach: int | None = None,
) -> tuple[DataFrame, DataFrame | None, int]:
    """Add ``_chunk`` to ``df``; return it, the hot-key table (or None) and chunk_rows.

    The hot-key table has one row per hot key with its row count; its size is
    bounded by ``total / chunk_rows``. With ``reach``, a row is also copied, with
    ``_halo`` true, into every later chunk whose range starts within ``reach`` of
    its first order value, so a range frame looking back ``reach`` is complete
    inside each chunk.
    """
    base = df.withColumn("_p", _numeric(df, order[0]))
    if chunk_rows is None:
        chunk_rows = default_chunk_rows(df.sparkSession, base.count())
    # a hash picks the sample, so that a repeated task cuts at the same values
    hashed = F.xxhash64(*[F.col(k) for k in keys], *[_as_col(o) for o in order])
    sampled = F.pmod(hashed, F.lit(max(1, chunk_rows // _SAMPLES))) == 0

    if not keys:
        stats = base.agg(F.count(F.lit(1)).alias("n"), F.collect_list(F.when(sampled, F.col("_p"))).alias("sample"))
        limits = stats.select(_limits(F.col("sample"), F.col("n"), chunk_rows, reach)).first()[0]
        if not limits:
            out = base.withColumn(CHUNK, F.lit(0).cast("long"))
            if reach is not None:
                out = out.withColumn("_halo", F.lit(False))
            return out.drop("_p"), None, chunk_rows
        # one constant, however many limits there are
        cut = F.split(F.lit(",".join(map(str, limits))), ",").cast("array<bigint>")
        steps = F.array(*[F.lit(2 ** b) for b in range(len(limits).bit_length() - 1, -1, -1)])
        hot, joined, is_hot = None, base, F.lit(True)
    else:
        hot = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("_hn")).where(F.col("_hn") > F.lit(chunk_rows))
        named = hot.select(*[F.col(k).alias(f"_hk_{k}") for k in keys], "_hn")

        def same_key(left: DataFrame, right: DataFrame) -> Column:
            return reduce(and_, [left[k].eqNullSafe(right[f"_hk_{k}"]) for k in keys])

        # bounded: at most total / chunk_rows hot keys, and as many limits
        points = base.where(sampled).select(*keys, "_p")
        cuts = (
            points.join(F.broadcast(named), same_key(points, named))
            .groupBy(*[f"_hk_{k}" for k in keys])
            .agg(_limits(F.collect_list("_p"), F.first("_hn"), chunk_rows, reach).alias("_cut"))
            .where(F.size("_cut") > 0)
            .withColumn("_steps", _halvings(F.col("_cut")))
        )
        joined = base.join(F.broadcast(cuts), same_key(base, cuts), "left").drop(*[f"_hk_{k}" for k in keys])
        cut, steps, is_hot = F.col("_cut"), F.col("_steps"), F.col("_cut").isNotNull()
    own = F.when(is_hot, _place(cut, steps, F.col("_p"))).otherwise(F.lit(0).cast("long"))
    if reach is None:
        out = joined.withColumn(CHUNK, own)
    else:
        last = F.when(is_hot, _place(cut, steps, F.col("_p") + F.lit(reach))).otherwise(F.lit(0).cast("long"))
        out = joined.withColumn("_own", own).withColumn(CHUNK, F.explode(F.sequence(F.col("_own"), last)))
        out = out.withColumn("_halo", F.col(CHUNK) != F.col("_own")).drop("_own")
    if keys:
        out = out.withColumn("_hot_key", is_hot)
    return out.drop("_cut", "_steps", "_p"), hot, chunk_rows


def range_frame(
    df: DataFrame,
    keys: list[str],
    order_num: str,
    reach: int,
    aggs: dict[str, Column],
    chunk_rows: int | None = None,
) -> DataFrame:
    """Aggregate, for every row, the same-key rows with ``order_num`` in ``[v - reach, v]``.

    ``aggs`` maps output names to aggregate expressions (``F.avg(...)`` and the
    like). Hot keys are cut into ranges; each range also receives the rows of the
    ``reach`` before it, so every frame is computed within one chunk.
    """
    if df.isStreaming:
        raise ValueError("use range_mean_stream for streams")
    chunked, _, _ = with_chunks(df, keys, [order_num], chunk_rows, reach=reach)
    w = (
        Window.partitionBy(*[F.col(k) for k in keys], F.col(CHUNK))
        .orderBy(F.col(order_num))
        .rangeBetween(-reach, 0)
    )
    framed = chunked.select("*", *[expr.over(w).alias(name) for name, expr in aggs.items()])
    return framed.where(~F.col("_halo")).select(*df.columns, *aggs.keys())


def range_mean_stream(stream: DataFrame, keys: list[str], order_num: str, tie: str, reach: int, value: str,
                      name: str) -> DataFrame:
    """The stream form of a mean over ``[v - reach, v]`` per key (``order_num`` in epoch ms,
    with a watermark on its event time): each key keeps the rows of the last ``reach``
    in state and emits a row's mean once the watermark has passed its time, so rows
    with equal time see each other."""
    from collections import deque

    from tidepool.streaming.stateful import event_time_fold_stream

    cols = [c for c in stream.columns if not c.startswith("_")]

    def step(window, group):
        window = window if window is not None else deque()
        t = group[0][order_num]
        window.extend((t, r[value]) for r in group)
        while window and window[0][0] < t - reach:
            window.popleft()
        vals = [v for _t, v in window if v is not None]
        mean = sum(vals) / len(vals) if vals else None
        return window, [{**{c: r[c] for c in cols}, name: mean} for r in group]

    types = dict(stream.dtypes)
    schema = ", ".join([f"`{c}` {types[c]}" for c in cols] + [f"`{name}` double"])
    return event_time_fold_stream(stream, keys, order_num, [order_num, tie], lambda: None, step, schema,
                                  group_ties=True)


def _local(agg: Agg, w: Window) -> Column:
    frame = w.rowsBetween(Window.unboundedPreceding, -1 if agg.exclusive else Window.currentRow)
    if agg.kind == "count":
        return F.count(agg.expr).over(frame)
    if agg.kind == "sum":
        return F.sum(agg.expr).over(frame)
    if agg.kind == "min":
        return F.min(agg.expr).over(frame)
    if agg.kind == "max":
        return F.max(agg.expr).over(frame)
    if agg.kind == "first":
        return F.first(agg.expr).over(frame)
    raise ValueError(f"unknown running aggregate {agg.kind!r}")


def _summary(agg: Agg, order_struct: Column) -> Column:
    if agg.kind == "count":
        return F.count(agg.expr)
    if agg.kind == "sum":
        return F.sum(agg.expr)
    if agg.kind == "min":
        return F.min(agg.expr)
    if agg.kind == "max":
        return F.max(agg.expr)
    if agg.kind == "first":
        return F.min_by(agg.expr, order_struct)
    raise ValueError(agg.kind)


def _carry(agg: Agg, c: Column, w: Window) -> Column:
    frame = w.rowsBetween(Window.unboundedPreceding, -1)
    if agg.kind in ("count", "sum"):
        return F.sum(c).over(frame)
    if agg.kind == "min":
        return F.min(c).over(frame)
    if agg.kind == "max":
        return F.max(c).over(frame)
    if agg.kind == "first":
        return F.first(c).over(frame)
    raise ValueError(agg.kind)


def _merge(agg: Agg, carry: Column, local: Column, carry_rows: Column) -> Column:
    if agg.kind == "count":
        return F.coalesce(carry, F.lit(0)) + local
    if agg.kind == "sum":
        return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)
    if agg.kind == "min":
        return F.least(carry, local)
    if agg.kind == "max":
        return F.greatest(carry, local)
    if agg.kind == "first":
        return F.when(F.coalesce(carry_rows, F.lit(0)) > 0, carry).otherwise(local)
    raise ValueError(agg.kind)


def running(
    df: DataFrame,
    keys: list[str],
    order: list[str | Column],
    aggs: dict[str, Agg],
    chunk_rows: int | None = None,
) -> DataFrame:
    """Add one column per running aggregate, computed per key in ``order``.

    ``order`` must be a total order within a key (add a unique tie-breaker). On a
    streaming DataFrame the aggregates are kept per key in the state store and
    ``order`` must rise across micro-batches (arrival order does).
    """
    if df.isStreaming:
        return _running_stream(df, keys, order, aggs)
    chunked, hot, chunk_rows = with_chunks(df, keys, order, chunk_rows)
    order_cols = [_as_col(o) for o in order]
    w = Window.partitionBy(*[F.col(k) for k in keys], F.col(CHUNK)).orderBy(*order_cols)
    local_names = {name: f"_l_{name}" for name in aggs}
    scanned = chunked.select(
        "*", *[_local(a, w).alias(local_names[name]) for name, a in aggs.items()]
    )
    if keys and hot is None:
        carried, has_carry = scanned, False
    else:
        # summaries come from the scanned rows, which are already partitioned by
        # (keys, chunk): the aggregate needs no shuffle and reuses the scan's exchange
        hot_rows = scanned if not keys else scanned.where(F.col("_hot_key"))
        order_struct = F.struct(*order_cols)
        summ = hot_rows.groupBy(*keys, CHUNK).agg(
            F.count(F.lit(1)).alias("_s_rows"),
            *[_summary(a, order_struct).alias(f"_s_{name}") for name, a in aggs.items()],
        )
        wc = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(CHUNK)
        carry = summ.select(
            *[F.col(k).alias(f"_ck_{k}") for k in keys],
            F.col(CHUNK).alias("_ck_chunk"),
            F.sum("_s_rows").over(wc.rowsBetween(Window.unboundedPreceding, -1)).alias("_c_rows"),
            *[_carry(a, F.col(f"_s_{name}"), wc).alias(f"_c_{name}") for name, a in aggs.items()],
        )
        cond = scanned[CHUNK] == carry["_ck_chunk"]
        for k in keys:
            cond = cond & scanned[k].eqNullSafe(carry[f"_ck_{k}"])
        # bounded: one row per chunk of a hot key, about total / chunk_rows rows
        carried = scanned.join(F.broadcast(carry), cond, "left").drop(
            *[f"_ck_{k}" for k in keys], "_ck_chunk"
        )
        has_carry = True
    out_cols = []
    for name, a in aggs.items():
        local = F.col(local_names[name])
        if has_carry:
            out_cols.append(_merge(a, F.col(f"_c_{name}"), local, F.col("_c_rows")).alias(name))
        else:
            out_cols.append(local.alias(name))
    keep = [c for c in df.columns]
    return carried.select(*keep, *out_cols)


def _running_stream(df: DataFrame, keys: list[str], order: list[str | Column], aggs: dict[str, Agg]) -> DataFrame:
    from tidepool.streaming.stateful import keyed_fold_stream, running_step

    order_names = [o if isinstance(o, str) else f"_o{i}" for i, o in enumerate(order)]
    inputs = df.select(
        "*",
        *[_as_col(o).alias(n) for o, n in zip(order, order_names) if not isinstance(o, str)],
        *[a.expr.alias(f"_in_{name}") for name, a in aggs.items()],
    )
    types = {f.name: f.dataType for f in inputs.schema.fields}
    struct_fields = {
        name: [f.name for f in types[f"_in_{name}"].fields]
        for name in aggs if isinstance(types[f"_in_{name}"], T.StructType)
    }
    out_types = {}
    for name, a in aggs.items():
        t = types[f"_in_{name}"]
        widen = a.kind == "count" or (a.kind == "sum" and isinstance(t, T.IntegralType))
        out_types[name] = T.LongType() if widen else t
    schema = T.StructType(
        [T.StructField(c, types[c]) for c in df.columns]
        + [T.StructField(name, out_types[name]) for name in aggs]
    )
    step = running_step(
        {name: (a.kind, f"_in_{name}", a.exclusive) for name, a in aggs.items()}, df.columns, struct_fields
    )
    return keyed_fold_stream(inputs, keys, order_names, lambda: None, step, schema)


def row_numbers(
    df: DataFrame, keys: list[str], order: list[str | Column], name: str = "rn", chunk_rows: int | None = None
) -> DataFrame:
    """Number rows 1, 2, ... per key in ``order`` (skew-safe)."""
    return running(df, keys, order, {name: Agg("count", F.lit(1))}, chunk_rows)


def shift(
    df: DataFrame, keys: list[str], rn: str, columns: list[str], offset: int, prefix: str = "prev_"
) -> DataFrame:
    """Bring in ``columns`` of the row ``offset`` places earlier in the same key.

    Rows are addressed by ``(keys, rn)``, so this is an equi-join whose hash
    spreads even a hot key over all partitions. Missing rows give nulls.
    """
    other = df.select(
        *[F.col(k).alias(f"_sk_{k}") for k in keys],
        (F.col(rn) + F.lit(offset)).alias("_sk_rn"),
        *[F.col(c).alias(f"{prefix}{c}") for c in columns],
    )
    cond = df[rn] == other["_sk_rn"]
    for k in keys:
        cond = cond & df[k].eqNullSafe(other[f"_sk_{k}"])
    return df.join(other, cond, "left").drop(*[f"_sk_{k}" for k in keys], "_sk_rn")
