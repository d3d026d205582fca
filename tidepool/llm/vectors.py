"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree halves the vectors again and again by the plane between two random ones. A query
goes down all trees through one priority queue that opens the most promising branch of any
tree next, until the leaves reached hold enough candidates. Those are ranked exactly.

The planes are fitted on a bounded sample; every vector is indexed. Equal vectors are one
point that keeps its smallest ids, as no more of them can be among a query's neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.common import stored

SAMPLE = 50_000
TREES = 12
LEAF = 256
# Candidates that a query looks at, as a share of all points; one found in several trees counts
# as often. Vectors without clusters, whose neighbours are hardly nearer than the rest, need this
# many for a recall over 0.9, above all if their lengths differ.
SEARCH = 1.5


class Forest:
    """Planes of all trees, level by level: node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    def __init__(self, sample: np.ndarray, depth: int, trees: int, seed: int = 0):
        random = np.random.default_rng(seed)
        self.depth, self.inner = depth, (1 << depth) - 1
        self.normals = np.zeros((trees, self.inner, sample.shape[1]), dtype=np.float32)
        self.offsets = np.zeros((trees, self.inner), dtype=np.float32)
        for t in range(trees):
            held = {0: np.arange(len(sample))}
            for node in range(self.inner):
                own = held.pop(node)
                if len(own) > 1:
                    a, b = sample[random.choice(own, 2, replace=False)]
                    normal = a - b
                    length = np.linalg.norm(normal)
                    self.normals[t, node] = normal / length if length else 0
                    side = sample[own] @ self.normals[t, node]
                    self.offsets[t, node] = np.median(side)
                    right = side > self.offsets[t, node]
                else:
                    right = np.zeros(len(own), dtype=bool)
                held[2 * node + 1], held[2 * node + 2] = own[~right], own[right]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered over all trees."""
        out = np.zeros((len(vectors), len(self.normals)), dtype=np.int64)
        for t in range(len(self.normals)):
            node = np.zeros(len(vectors), dtype=np.int64)
            for _ in range(self.depth):
                side = np.einsum("ij,ij->i", vectors, self.normals[t, node]) > self.offsets[t, node]
                node = 2 * node + 1 + side
            out[:, t] = node - self.inner + (t << self.depth)
        return out

    def search(self, vector: np.ndarray, sizes: np.ndarray, enough: int) -> list[int]:
        """Leaves in the order of the shared queue until their ``sizes`` reach ``enough``."""
        margins = self.normals @ vector - self.offsets
        queue = [(-np.inf, t, 0) for t in range(len(margins))]
        found, total = [], 0
        while queue and total < enough:
            far, t, node = heapq.heappop(queue)
            while node < self.inner:
                margin = float(margins[t, node])
                near, other = (2 * node + 2, 2 * node + 1) if margin > 0 else (2 * node + 1, 2 * node + 2)
                heapq.heappush(queue, (max(far, abs(margin)), t, other))
                node = near
            leaf = node - self.inner + (t << self.depth)
            if sizes[leaf]:
                found.append(leaf)
                total += int(sizes[leaf])
        return found

    def part_size(self, most: int) -> int:
        """Leaves for each of at most ``most`` parts: whole subtrees, as a query that opens a leaf often opens those beside it."""
        size = 1
        while (len(self.normals) << self.depth) > size * most:
            size *= 2
        return size


def nearest(vectors: DataFrame, queries: str, k: int, trees: int = TREES, search: float = SEARCH) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` largest inner products of each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` is a condition on ``vec_id``. Vectors that
    are null, zero or hold null or non-finite components take no part. A query is not its own neighbour.
    Ties go to the smaller id. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    usable = "embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')) AND exists(embedding, x -> x <> 0)"
    rows = vectors.where("vec_id IS NOT NULL").where(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v")
    ).withColumn("point", F.expr("xxhash64(transform(v, x -> x + 0.0D))")).distinct()
    rows = stored(rows, "vectors")
    numbered = rows.select("point", "vec_id", F.row_number().over(Window.partitionBy("point").orderBy("vec_id")).alias("n")).where(F.col("n") <= k + 1)
    members = numbered.groupBy("point").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    points = stored(rows.join(numbered.where("n = 1").select("point", "vec_id"), ["point", "vec_id"]).select("point", "v"), "points")
    count = points.count()
    empty = "query_id bigint, rank int, vec_id bigint, score double"
    if not count:
        return spark.createDataFrame([], empty)
    sample = points.orderBy(F.xxhash64("point"), "point").limit(SAMPLE).toPandas()["v"]
    depth = max(0, int(np.ceil(np.log2(min(count, SAMPLE) / LEAF))))
    planes = Forest(np.stack(sample.to_list()).astype(np.float32), depth, trees)
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    forest, size = spark.sparkContext.broadcast(planes), planes.part_size(groups)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = forest.value.leaves(np.stack(batch.column(1).to_pylist()).astype(np.float32))
            for t in range(trees):
                leaf = found[:, t]
                yield pa.RecordBatch.from_arrays([pa.array(leaf // size), pa.array(leaf), *batch.columns], ["part", "leaf", "point", "v"])

    placed = points.mapInArrow(place, "part bigint, leaf bigint, point bigint, v array<double>")
    sizes = np.zeros(trees << depth, dtype=np.int64)  # bounded with the sample
    for leaf, n in placed.groupBy("leaf").count().collect():
        sizes[leaf] = n

    enough = int(search * count)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for point, v in zip(*[c.to_pylist() for c in batch.columns]):
                to = np.array(forest.value.search(np.array(v, dtype=np.float32), sizes, enough))
                rows += [(part, point, v, to[to // size == part]) for part in np.unique(to // size)]
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.float64()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)], ["part", "query", "q", "leaves"])

    asked = rows.where(queries).select("point", "vec_id")
    wanted = points.join(asked.select("point").distinct(), "point", "left_semi").repartition(groups, "point")
    routed = wanted.mapInArrow(route, "part bigint, query bigint, q array<double>, leaves array<bigint>")

    def rank(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        """The best points of this part's leaves for each query that reaches them."""
        best: dict[int, dict[int, float]] = {}
        if len(asking) and len(held):
            q, names = np.stack(asking["q"].to_list()), asking["query"].to_numpy()
            to = np.concatenate(asking["leaves"].to_list())
            who = np.repeat(np.arange(len(q)), asking["leaves"].map(len))
            order = np.argsort(to, kind="stable")
            to, who = to[order], who[order]
            for leaf, own in held.groupby("leaf"):
                here = who[np.searchsorted(to, leaf) : np.searchsorted(to, leaf, side="right")]
                if len(here):
                    scores, ids = q[here] @ np.stack(own["v"].to_list()).T, own["point"].to_numpy()
                    # Equal scores at the edge all stay: the final ranking breaks ties by id.
                    edge = np.partition(scores, -min(k + 1, len(ids)), axis=1)[:, -min(k + 1, len(ids))]
                    for i, found in enumerate(scores >= edge[:, None]):
                        kept = best.setdefault(int(names[here[i]]), {})
                        kept.update(zip(ids[found].tolist(), scores[i, found].tolist()))
                        if len(kept) > 20 * k:
                            least = sorted(kept.values())[-k - 1]
                            best[int(names[here[i]])] = {p: s for p, s in kept.items() if s >= least}
        rows = [(n, p, s) for n, kept in best.items() for least in [sorted(kept.values())[-min(k + 1, len(kept))]] for p, s in kept.items() if s >= least]
        return pd.DataFrame(rows, columns=["query", "point", "score"]).astype({"query": "int64", "point": "int64", "score": "float64"})

    scored = routed.groupBy("part").cogroup(placed.groupBy("part")).applyInPandas(rank, "query bigint, point bigint, score double")
    best = scored.groupBy("query", "point").agg(F.max("score").alias("score"))
    # Each part sends its own best points; only the best of all, ties included, need their ids.
    by_score = Window.partitionBy("query").orderBy(F.desc("score"))
    best = best.withColumn("n", F.rank().over(by_score)).where(F.col("n") <= k + 1).join(members, "point")
    by_point = Window.partitionBy("query").orderBy(F.desc("score"), F.expr("ids[0]"))
    best = best.withColumn("n", F.row_number().over(by_point)).where(F.col("n") <= k + 1)
    pairs = best.join(asked.select(F.col("point").alias("query"), F.col("vec_id").alias("query_id")), "query")
    pairs = pairs.select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id <> query_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
