"""Exact top-k search against a brute-force ranking."""

import os
import random

import numpy as np
import pytest

from tests.helpers import assert_same
from tidepool.llm import queries, topk

SCHEMA = "vec_id long, embedding array<float>, score string, rank int, v int"


def brute_force(rows, asked, k):
    """All finite vectors, one a shared id, scored against each other in Python integers."""
    held = {}
    for name, v, *_ in rows:
        if name is not None and v is not None and all(x is not None and np.isfinite(x) for x in v):
            q = [int(np.floor(256 * float(np.float32(x)))) for x in v]
            held[name] = min(held.get(name, q), q)
    held = {n: q for n, q in held.items() if sum(x * x for x in q) < 2**60}
    out = []
    for name in filter(asked, held):
        near = sorted((-sum(a * b for a, b in zip(held[name], v)), other) for other, v in held.items() if other != name)
        out += [(name, i + 1, other, -score) for i, (score, other) in enumerate(near[:k])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: many copies, null, zero, short, long, huge and non-finite ones, repeated ids."""
    pick = random.Random(1)
    vectors = [[pick.gauss(0, 1) for _ in range(6)] for _ in range(120)]
    vectors += [vectors[3]] * 70 + [None, [0.0] * 6, [], [1.0], [1.0, None], [float("nan")] * 6, [float("inf")] * 6, [5e4] * 6, [-2e5, 1.0], [3e37] * 6]
    out = [(i, v, "extra", 7, None) for i, v in enumerate(vectors)]
    return [*out, out[0], out[10], (10, [9.0, -9.0], "same id", 1, 1), (None, [1.0] * 6, None, None, None)]


@pytest.mark.parametrize("k", [1, 5, 400])
def test_scores_equal_brute_force(spark, rows, k, monkeypatch):
    monkeypatch.setattr(topk, "VECTOR_BLOCK", 50)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 30)
    got = topk.top_scores(spark.createDataFrame(rows, SCHEMA), "vec_id % 3 = 0", k)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, lambda i: i % 3 == 0, k)


def test_nothing_to_search(spark, rows):
    for own in ([], rows[1:3], [(0, [1.0], None, None, None)]):
        got = topk.top_scores(spark.createDataFrame(own, SCHEMA), "vec_id = 0", 5)
        assert got.columns == ["query_id", "rank", "vec_id", "score"] and got.count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_highest_scores_equal_sql(spark, data_root, name):
    base = os.path.join(data_root, name)
    assert_same(queries.highest_scores(spark, base), base, queries.HIGHEST_SCORES_SQL)
