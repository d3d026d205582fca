"""Token alignment against a slow version that cuts each text byte by byte."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidepool.llm import alignment, queries


def byte_of_character() -> dict[str, int]:
    """The byte-level alphabet: printable bytes stand for themselves, the others follow from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def slow_groups(text, a, b, alphabet):
    """Groups of (A ids, B ids), or none if a tokenizer changes the text."""
    ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
    ids_b = b.encode(text) if text else []
    bytes_a = [bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids_a]
    bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return []
    out, i, j = [], 0, 0
    while i < len(ids_a):
        x, y, at, to = [ids_a[i]], [ids_b[j]], len(bytes_a[i]), len(bytes_b[j])
        i, j = i + 1, j + 1
        while at != to:
            if at < to:
                x, at, i = [*x, ids_a[i]], at + len(bytes_a[i]), i + 1
            else:
                y, to, j = [*y, ids_b[j]], to + len(bytes_b[j]), j + 1
        out.append((x, y))
    return out


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: null, empty, white space, special tokens as text, several scripts, copies, a long one."""
    pick = random.Random(2)
    words = "the river unbelievably 12,000 straße naïve 日本語 \n\n  \t don't ▁ <s> <|endoftext|> \x00 🙂 кот aaaaaaaa".split(" ")
    out = [None, "", " ", "\n", "▁", "a", "the river", "the river", "x" * 3000, " " * 3000, "日本語" * 400]
    out += ["".join(pick.choice(words) + pick.choice(["", " ", " "]) for _ in range(pick.randrange(1, 80))) for _ in range(40)]
    return [*out, "the unbelievably long river " * 3000]


@pytest.mark.parametrize("large, common", [(1024, 200_000), (4, 7)])
def test_alignment_equals_slow_version(spark, texts, monkeypatch, large, common):
    monkeypatch.setattr(alignment, "COMMON_LINKS", common)
    monkeypatch.setattr(alignment, "LARGE_GROUP", large)
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    alphabet = byte_of_character()
    groups = [slow_groups(t, a, b, alphabet) for t in texts]
    links = [Counter((x, y) for g in own for x in g[0] for y in g[1]) for own in groups]
    counts = Counter(pair for own in links for pair in own)
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(n, best.get(x, 0))
    want = []
    for i, (own, held) in enumerate(zip(groups, links)):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in own)
        want.append((
            i, sum(len(x) for x, _ in own), sum(len(y) for _, y in own), len(own), sum(held.values()),
            sum(n for p, n in held.items() if counts[p] == best[p[0]]), sum(n * counts[p] for p, n in held.items()),
            hashlib.sha256(text.encode()).hexdigest() if own else "",
        ))
    docs = spark.createDataFrame([(i, t, "links", 3) for i, t in enumerate(texts)], "doc_id long, text string, links string, row int")
    monkeypatch.setattr(queries, "corpus_table", lambda *_: docs.repartition(3))
    got = queries.aligned_tokens(spark, "")
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, got.collect())) == want


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "one two")], "doc_id long, text string")
    found = alignment.weigh_links(alignment.align(docs, *alignment.default_tokenizers()))
    assert [(r.n_groups, r.n_overlaps, r.n_links, r.count_sum) for r in found.collect()] == [(2, 2, 2, 6)] * 3
    assert alignment.weigh_links(alignment.align(docs.where(F.lit(False)), *alignment.default_tokenizers())).count() == 0


def test_large_groups_link_the_same_ids(texts, monkeypatch):
    both = alignment.tokenizers(*alignment.default_tokenizers())
    want = alignment.align_texts(texts, both)
    monkeypatch.setattr(alignment, "LARGE_GROUP", 4)
    assert alignment.align_texts(texts, both) == want
