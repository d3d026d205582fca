"""Fixed-length sequence patterns over each key's ordered rows.

A match is ``k`` *adjacent* rows of a key (no other row of the key between them)
where row ``j`` satisfies step ``j``; matches may overlap. Rows are numbered per
key (chunked scan, so adjacency is decided before any filter); each row that
satisfies step ``j`` is then sent to the candidate match starting ``j`` rows
earlier, and a candidate is a match when all its steps arrived. Only rows that
satisfy some step are shuffled, and each to at most ``k`` candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators import scan


def match_sequence(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    steps: list[Column],
    carry: list[str],
    ts: str | None = None,
    within: int | None = None,
    chunk_rows: int | None = None,
) -> DataFrame:
    """One row per match: ``keys`` and a struct ``step0 .. step{k-1}`` of ``carry`` columns.

    With ``ts`` and ``within``, the last step's ``ts`` minus the first's must be
    less than ``within``.

    On a stream (with a watermark on the event time of ``ts``), each key's rows are
    held in state until the watermark passes them and then matched in ``order``
    keeping only the last ``k - 1`` rows, so a match is emitted once its last row is
    final.
    """
    if df.isStreaming:
        return _match_sequence_stream(df, keys, order, steps, carry, ts, within)
    k = len(steps)
    numbered = scan.row_numbers(df, keys, order, "_rn", chunk_rows)
    hits = F.filter(
        F.array(*[F.when(s, F.lit(j)) for j, s in enumerate(steps)]), lambda x: x.isNotNull()
    )
    cols = list(dict.fromkeys(carry + ([ts] if ts else [])))
    candidates = (
        numbered.where(F.exists(hits, lambda x: F.lit(True)))
        .select(*keys, "_rn", *cols, F.explode(hits).alias("_j"))
        .withColumn("_start", F.col("_rn") - F.col("_j"))
    )
    row = F.struct(*[F.col(c) for c in cols])
    grouped = candidates.groupBy(*keys, "_start").agg(
        *[F.max(F.when(F.col("_j") == j, row)).alias(f"step{j}") for j in range(k)]
    )
    complete = F.lit(True)
    for j in range(k):
        complete = complete & F.col(f"step{j}").isNotNull()
    out = grouped.where(complete)
    if ts is not None and within is not None:
        out = out.where(F.col(f"step{k - 1}.{ts}") - F.col(f"step0.{ts}") < F.lit(within))
    return out.drop("_start")


def _match_sequence_stream(df: DataFrame, keys: list[str], order: list[str], steps: list[Column], carry: list[str],
                           ts: str, within: int | None) -> DataFrame:
    from pyspark.sql import types as T

    from tidepool.streaming.stateful import event_time_fold_stream

    k = len(steps)
    cols = list(dict.fromkeys(carry + [ts]))
    hits = [f"hit{j}" for j in range(k)]
    flagged = df.select(
        *dict.fromkeys(keys + order + cols),
        *[F.coalesce(s, F.lit(False)).alias(h) for s, h in zip(steps, hits)],
    )
    types = {f.name: f.dataType for f in flagged.schema.fields}
    row_type = T.StructType([T.StructField(c, types[c]) for c in cols])
    schema = T.StructType(
        [T.StructField(key, types[key]) for key in keys] + [T.StructField(f"step{j}", row_type) for j in range(k)]
    )

    def step(tail, row):
        window = tail + [row]
        out = []
        if len(window) == k and all(r[h] for r, h in zip(window, hits)):
            if within is None or window[-1][ts] - window[0][ts] < within:
                out.append({**{key: row[key] for key in keys},
                            **{f"step{j}": {c: r[c] for c in cols} for j, r in enumerate(window)}})
        return window[-(k - 1):] if k > 1 else [], out

    return event_time_fold_stream(flagged, keys, ts, order, lambda: [], step, schema)
