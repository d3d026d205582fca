"""Spelling variants against a comparison of all pairs."""

import random
from collections import Counter

import pytest

from tidepool.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(counts: dict[str, int], ratio: int = 5) -> list[tuple]:
    forms, out = {}, []
    around = {w: [v for v in counts if near(w, v)] for w in counts}
    for w, n in counts.items():
        best = min(around[w], key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best is not None and counts[best] >= ratio * n else None
    for w, n in counts.items():
        root = w
        while forms[root] is not None:
            root = forms[root]
        out.append((w, forms[w], root, n, len(around[w]), counts.get(forms[w])))
    return sorted(out)


@pytest.fixture(scope="module")
def counts():
    """Made-up words: few letters, so that many are near; anagrams, chains of forms, ties, long words."""
    pick = random.Random(4)
    words = {"".join(pick.choice(pick.choice(["enti", "abcdeé", "ñÉ÷Ø"])) for _ in range(pick.randrange(1, 9))) for _ in range(700)}
    words |= {"x" * n for n in (5000, 5001, 5003)} | {"x" * 2500 + "y" + "x" * 2499, "", "日本", "日本語"}
    out = {w: pick.choice([5, 7, 30, 200, 10_000]) for w in words}
    return out | {"chainaaa": 1, "chainaab": 5, "chainabb": 25, "chainbbb": 125, "chabbbb": 625, "chabbb": 3125}


def test_variants_equal_brute_force(spark, counts, monkeypatch):
    monkeypatch.setattr(spelling, "CELL", 40)
    monkeypatch.setattr(spelling, "LEAF", 5)
    rows = [(w, n - 1, "extra") for w, n in counts.items()] + [(w, 1, None) for w in counts] + [(None, 9, None)]
    got = spelling.group_variants(spark.createDataFrame(rows, "word string, n long, form string").repartition(3))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect())) == brute_force(counts)


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0
    assert spelling.count_words(spark.createDataFrame([], "text string")).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    texts = [None, "", "12 34", "Garden, gardeN;GARDEN7garden_garden", "ÉÉÉÉÉé " * 6, "short " * 9, "x" * 300_000 + " " + "longer-words " * 5]
    got = spelling.count_words(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int"))
    assert dict(map(tuple, got.collect())) == dict(Counter({"garden": 5, "ÉÉÉÉÉé": 6, "longer": 5}))
