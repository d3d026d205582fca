"""Exact top-k search by distributed histogram selection.

Every query is scored against every vector, in blocks, and no score is ever stored. Each pass
counts the scores of a query in equal bins of a range that holds its k-th largest score; the
bin with that score is the next pass's range, until a bin is one value wide. The last pass
keeps the scores from that value up, and ties go to the smaller id.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.common import stored

BINS = 1024
# Vectors and queries that meet in one group: 4 million scores are in memory at once.
VECTOR_BLOCK = 8192
QUERY_BLOCK = 4096
SCORED_AT_ONCE = 1 << 22
# Scores must fit a 64-bit integer, and a score is at most the product of two lengths.
LONGEST = 2.0**30

RESULT = "query_id bigint, rank int, vec_id bigint, score bigint"


def quantised(embedding: str, steps: int) -> str:
    """SQL of ``floor(steps * x)`` for each component, in double precision."""
    return f"transform({embedding}, x -> CAST(floor({float(steps)}D * CAST(x AS double)) AS double))"


def top_scores(vectors: DataFrame, queries: str, k: int, steps: int = 256, bins: int = BINS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` largest inner products of each query.

    ``vectors`` has ``vec_id`` and ``embedding``, whose components become ``floor(steps * x)``;
    ``queries`` is a condition on ``vec_id``. A query is not its own candidate.

    Rows without an id, null vectors and those with null or non-finite components take no part,
    nor do vectors of a length from 2**30, as their scores fit no integer. Of rows that share an
    id, the one with the smallest vector counts. A shorter vector reads as if zeros followed.
    Other columns are ignored. An empty table gives an empty result.
    """
    usable = "vec_id IS NOT NULL AND embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    rows = vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.expr(quantised("embedding", steps)).alias("v"))
    rows = rows.groupBy("vec_id").agg(F.min("v").alias("v")).withColumn("length", F.expr("sqrt(aggregate(v, 0D, (a, x) -> a + x * x))"))
    rows = stored(rows.where(F.col("length") < LONGEST), "vectors")
    count, asked, longest = rows.agg(F.count("*"), F.count_if(F.expr(queries)), F.max("length")).first()
    if not asked:
        return vectors.sparkSession.createDataFrame([], RESULT)

    parts, blocks = -(-count // VECTOR_BLOCK), -(-asked // QUERY_BLOCK)
    held = rows.select(F.expr(f"pmod(xxhash64(vec_id), {parts})").alias("part"), "vec_id", "v", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asking = rows.where(queries).select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"), F.expr(f"CAST(pmod(xxhash64(vec_id), {blocks}) AS int)").alias("block"))

    # A range [low, low + bins * width) holds the k-th largest score; `above` scores lie over it.
    span = 2 * math.ceil(longest * longest) + 3
    widths = [1]
    while widths[0] * bins < span:
        widths.insert(0, widths[0] * bins)
    ranges = asking.select("query_id", F.lit(-(span // 2)).cast("long").alias("low"), F.lit(0).cast("long").alias("above"))
    for width in widths:
        counts = scored(asking, ranges, held, parts, histograms(k, width, bins), "query_id bigint, low bigint, above bigint, bin bigint, n bigint")
        counts = counts.groupBy("query_id", "low", "above", "bin").agg(F.sum("n").alias("n"))
        down = counts.withColumn("reached", F.col("above") + F.sum("n").over(Window.partitionBy("query_id").orderBy(F.desc("bin"))))
        # With fewer than k candidates in all, the lowest bin in use is the last one needed.
        found = F.max_by(F.struct("bin", (F.col("reached") - F.col("n")).alias("above")), F.struct(F.col("reached") >= k, F.when(F.col("reached") >= k, F.col("bin")).otherwise(-F.col("bin"))))
        ranges = down.groupBy("query_id", "low").agg(found.alias("f")).select("query_id", (F.col("low") + F.col("f.bin") * width).alias("low"), F.col("f.above").alias("above"))
    best = scored(asking, ranges, held, parts, selection(k), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scored(asking: DataFrame, ranges: DataFrame, held: DataFrame, parts: int, use, schema: str) -> DataFrame:
    """``use`` applied to the scores of each block of queries with each part of the vectors."""
    sent = asking.join(ranges, "query_id").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))

    def score(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and vectors.num_rows:
            q, v = components(queries["q"]), components(vectors["v"])
            width = max(q.shape[1], v.shape[1])
            q, v = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (q, v))
            exact = exact_type(q, v)
            q, v = q.astype(exact), v.astype(exact)
            own, ids = queries["query_id"].to_numpy(), vectors["vec_id"].to_numpy()
            low, above = queries["low"].to_numpy(), queries["above"].to_numpy()
            step = max(1, SCORED_AT_ONCE // len(v))
            for i in range(0, len(q), step):
                part = slice(i, i + step)
                found += use(own[part], low[part], above[part], ids, (q[part] @ v.T).astype(np.int64))
        names = [f.split()[0] for f in schema.split(", ")]
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[] for _ in names]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names)

    return sent.groupBy("part", "block").cogroup(held.groupBy("part", "block")).applyInArrow(score, schema)


def components(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of a list column as a matrix; shorter ones end in zeros."""
    sizes = column.combine_chunks().value_lengths().to_numpy()
    flat = column.combine_chunks().flatten().to_numpy()
    out = np.zeros((len(sizes), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    return out


def exact_type(q: np.ndarray, v: np.ndarray) -> type:
    """The fastest type that holds every partial sum of the inner products exactly."""
    largest = np.sqrt((q * q).sum(axis=1).max() * (v * v).sum(axis=1).max())
    return np.float32 if largest < 2**23 else np.float64 if largest < 2**52 else np.int64


def histograms(k: int, width: int, bins: int):
    """Counts of scores by bin, from the top down to the bin that holds the block's own k-th
    score: the k-th of all scores is never lower."""

    def use(own, low, above, ids, scores):
        at = (scores - low[:, None]) // width
        at[(own[:, None] == ids) | (at < 0) | (at >= bins)] = -1
        flat = at + (np.arange(len(own)) * (bins + 1) + 1)[:, None]
        counts = np.bincount(flat.ravel(), minlength=len(own) * (bins + 1)).reshape(len(own), bins + 1)[:, 1:]
        over = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
        who, bin_ = np.nonzero((counts > 0) & (over + above[:, None] < k))
        return [(own[who], low[who], above[who], bin_, counts[who, bin_])]

    return use


def selection(k: int):
    """Scores from ``low`` up; of scores equal to it, the ``k`` smallest ids suffice."""

    def use(own, low, above, ids, scores):
        order = np.argsort(ids)
        ids, scores = ids[order], scores[:, order]
        other = own[:, None] != ids
        tied = (scores == low[:, None]) & other
        kept = ((scores > low[:, None]) & other) | (tied & (np.cumsum(tied, axis=1) <= k))
        who, which = np.nonzero(kept)
        return [(own[who], ids[which], scores[who, which])]

    return use
