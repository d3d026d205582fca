"""Each corpus operator against a brute-force version on small rows, odd ones included."""

import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tidepool.llm import bpe, common, fingerprints, html, language, licenses, packing, pii, queries, simhash, substrings, vectors

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the river runs over old stones while birds sing near a quiet mill and children walk home after rain".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(30)) * (pick.random() < 0.3) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: null, empty and long texts, ties, copies, near copies and shared passages."""
    shared = prose(99, 40)
    texts = [None, "", " \n\t", "one", "one two", "ÄÖ ß İΣΑΣ é 日本語 \x1c\x85 12!!'ll", prose(1, 60), prose(1, 60), prose(1, 60) + " end", prose(2, 9000)]
    texts += [f"{prose(i, 30)} {shared} {prose(i + 50, 20)}" for i in range(3, 12)] + ["x" * 5000, "ab" * 3000 + "é" * 40]
    out = [(i, t, "en", "a", len(t or "")) for i, t in enumerate(texts)]
    return [*out, out[6], out[0], (None, "no id here at all", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(bpe.default_tokenizer())


def test_encoding_equals_the_tokenizer_and_decodes(docs, rows, tokenizer):
    got = sorted((r.doc_id or -1, bytes(r.ids), r.decoded) for r in bpe.encode_documents(docs, bpe.default_tokenizer(), decode=True).collect())
    want = []
    for row in rows:
        ids = tokenizer.encode(row[1] or "", add_special_tokens=False).ids
        want.append((row[0] or -1, np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False)))
    assert got == sorted(want)


@pytest.mark.parametrize("seed", range(7))
def test_joined_halves_equal_the_whole(seed, tokenizer):
    pick = random.Random(seed)
    alphabet = ["abcdefghijklmnopqrstuvwxyz'", "aab", "a1!' <|", "éàéñ漢字x\x1c ", "thein ", "THE.'ll're ", "aİΣ\u0301½._!\x1c  "][seed]
    own = bpe.TreeEncoder(bpe.default_tokenizer(), leaf_chars=40, run_chars=24)
    for _ in range(60):
        text = "".join(pick.choice([*alphabet, "<|endoftext|>" if seed == 2 else "e"]) for _ in range(pick.randrange(1, 600)))
        assert own.encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_packing_places_every_token_once(docs, rows):
    packed = queries.pack_documents(docs).toPandas()
    assert packed.groupby("doc_id", dropna=False).size().sum() >= len(rows)
    for _, own in packed.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert list(own["offset"]) == [0, *np.cumsum(own["length"])[:-1]]
        assert own["length"].sum() <= 4096


def test_packing_plan_uses_all_pieces_and_few_sequences():
    pick = random.Random(5)
    counts = {pick.randrange(1, 101): pick.randrange(1, 400) for _ in range(60)}
    plan = packing.plan_sequences(counts, 100)
    used: dict[int, int] = {}
    for sizes, times in plan:
        assert sum(sizes) <= 100
        for n in sizes:
            used[n] = used.get(n, 0) + times
    assert used == counts
    assert sum(t for _, t in plan) <= 1.02 * -(-sum(n * c for n, c in counts.items()) // 100) + sum(c for n, c in counts.items() if n > 50) * 0.5
    assert packing.plan_sequences({}, 100) == []


def test_simhash_groups_equal_brute_force(docs, rows):
    def slow(text):
        words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        found = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in found) > len(found))

    marks = [slow(r[1]) for r in rows]
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(marks):
            for j, b in enumerate(marks):
                if (a ^ b).bit_count() <= 3:
                    root[i] = min(root[i], root[j])
    least = {k: min(rows[i][0] for i in range(len(rows)) if root[i] == k and rows[i][0] is not None) if any(root[i] == k and rows[i][0] is not None for i in range(len(rows))) else None for k in set(root)}
    want = sorted((r[0] or -1, f"{m:016x}", least[k]) for r, m, k in zip(rows, marks, root) if least[k] is not None)
    got = sorted((r[0] or -1, r[1], r[2]) for r in simhash.near_duplicates(docs, 3, 3).collect() if r[2] is not None)
    assert got == want


def test_links_reach_all_close_fingerprints(spark):
    pick = random.Random(3)
    points = [pick.getrandbits(64) for _ in range(150)]
    for p in list(points):
        for _ in range(3):
            p ^= sum(1 << b for b in pick.sample(range(64), pick.randrange(1, 6)))
            points.append(p)
    points = sorted(set(points))
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in points]
    from tidepool.llm.components import connected_components

    roots = {r[0] % (1 << 64): r[1] for r in connected_components(simhash.link_fingerprints(spark.createDataFrame(signed, "fp long"), 3)).collect()}
    for a in points:
        for b in points:
            if a != b and (a ^ b).bit_count() <= 3:
                assert roots[a] == roots[b]
    assert len(set(roots.values())) > 20


def test_repeats_equal_brute_force(docs, rows):
    first: dict[bytes, int] = {}
    for doc_id, text, *_ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first.setdefault(data[i : i + 50], doc_id)
    want = []
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 2, dtype=bool)
        for i in range(len(data) - 49):
            if doc_id is not None and first[data[i : i + 50]] < doc_id:
                gone[i + 1 : i + 51] = True
        want.append((doc_id or -1, len(data), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), bytes(b for b, g in zip(data, gone[1:]) if not g)))
    got = substrings.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    assert sorted((r[0] or -1, *r[1:4], bytes(r[4])) for r in got) == sorted(want)


@pytest.mark.parametrize("renamed", [False, True])
def test_texts_are_shuffled_once_to_remove_repeats(spark, docs, tmp_path, renamed):
    docs.write.parquet(str(tmp_path / "docs"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        read = spark.read.parquet(str(tmp_path / "docs"))
        found = substrings.remove_repeats(read.toDF("doc_id", "text", "lang", "a", "b") if renamed else read)
        found.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"ReusedExchange \[doc_id#\d+L, text#", plan)) == 1


def test_suffix_order_is_lexicographic():
    text = np.frombuffer("".join(random.Random(1).choice("ab") for _ in range(200)).encode() * 3, np.uint8)
    starts = np.arange(len(text) - 50)
    order, same = substrings.suffix_sort(text, starts, 50)
    windows = [text[s : s + 50].tobytes() for s in starts[order]]
    assert windows == sorted(windows)
    assert list(same) == [False, *(a == b for a, b in zip(windows, windows[1:]))]


def test_long_repetitive_passages_take_little_memory(monkeypatch):
    monkeypatch.setattr(substrings, "BLOCK_BYTES", 1 << 14)
    pick = random.Random(4)
    pieces = [b"%d %s end %d" % (i % 7, b"so it goes. " * pick.randrange(100, 400), i) for i in range(150)]
    first = np.array([pick.randrange(100) for _ in pieces])
    tracemalloc.start()
    found = substrings.seen_earlier(pieces, first, 50)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    least = {}
    for p, f in zip(pieces, first):
        for at in range(len(p) - 49):
            least[p[at : at + 50]] = min(f, least.get(p[at : at + 50], f))
    for p, f, got in zip(pieces, first, found):
        assert got.tolist() == [least[p[at : at + 50]] < f for at in range(len(p) - 49)]
    assert most < 80 * sum(map(len, pieces))


def test_seeds_travel_in_few_bytes():
    pick = np.random.default_rng(5)
    owner = np.repeat(np.arange(1000, 6000), 20)
    sent = substrings.seeds_by_bucket(owner, pick.integers(0, 1 << 63, len(owner), dtype=np.uint64), 48)
    assert sum(len(x) for c in ("docs", "keys") for x in sent.column(c).to_pylist()) < 6 * len(owner)


def test_fingerprints_and_edits(docs, rows):
    got = fingerprints.compare_with_next(docs).collect()
    ordered = sorted(((r[0] if r[0] is not None else -1), r[1] or "") for r in rows)
    ordered.sort(key=lambda r: -r[0])
    want = [(i, len(t), fingerprints.edit_with_next(t, ordered[(k + 1) % len(ordered)][1])) for k, (i, t) in enumerate(ordered)]
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.n_chars, r.edited) for r in got) == sorted(want)
    texts = {r.fingerprint: r for r in got}
    assert len(texts) == len({r[1] or "" for r in rows})
    assert all(r.near_edited > 0.5 for r in got if r.n_chars > 300)


def test_likeness_counts_what_stands_between_the_ends():
    for n in (300, 3000, 30000):
        middle, mark = prose(1, n), fingerprints.fingerprint
        near = fingerprints.likeness(mark(f"one {middle} two"), mark(f"other {middle} end"))
        assert 0.85 < near <= 1
        moved = fingerprints.likeness(mark(f"{prose(2, n)} {middle} {prose(3, n // 2)}"), mark(f"{prose(4, n // 2)} {middle} {prose(5, n)}"))
        assert 0.3 < moved < 0.45
        assert fingerprints.likeness(mark(middle), mark(prose(6, n))) < 0.05


def test_common_extension_by_binary_search():
    a, b = np.frombuffer(b"xxabcabcabd", np.uint8), np.frombuffer(b"abcabcabc", np.uint8)
    at = lambda *x: np.array(x, dtype=np.int64)
    assert list(fingerprints.common_start(fingerprints.PrefixHashes(a), at(2, 0), fingerprints.PrefixHashes(b), at(0, 0), at(9, 9))) == [8, 0]


def test_license_statements(spark):
    text = f"{prose(1, 50)}. Released under the\n MIT  license! {prose(2, 50)}"
    more = f"{prose(3, 7)} This work is licensed under the GNU General Public License, version 3. {prose(4, 900)}"
    data = [(1, text), (1, text), (2, more), (3, None), (4, ""), (5, prose(5, 100)), (6, "under the license released"), (7, "Released under the MIT License.")]
    got = licenses.scan(spark.createDataFrame(data, "doc_id long, text string"), licenses.statements(spark)).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(1, "MIT"), (2, "GPL-3.0"), (7, "MIT")]
    assert licenses.scan(spark.createDataFrame([], "doc_id long, text string"), licenses.statements(spark)).count() == 0


def test_license_statements_at_the_start_of_a_text(spark):
    data = [(i, f"{text} {prose(i, 60)}") for i, text in enumerate(licenses.STATEMENTS.values())]
    docs = spark.createDataFrame(data, "doc_id long, text string")
    for parts in (1, 3, 8):
        got = licenses.scan(docs.repartition(parts), licenses.statements(spark)).collect()
        assert sorted((r.doc_id, r.license, r.containment) for r in got) == [(i, name, 1.0) for i, name in enumerate(licenses.STATEMENTS)]


def test_license_texts_and_notices(spark):
    known = [tuple(r) for r in licenses.statements(spark).collect()]
    data = [(i, f"{prose(i, 70)}\n{text}\n{prose(i + 99, 80)}") for i, (_, text) in enumerate(known)]
    found = licenses.scan(spark.createDataFrame(data, "doc_id long, text string").repartition(8), licenses.statements(spark)).collect()
    got = {i: {r.license for r in found if r.doc_id == i} for i, _ in data}
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "Apache-2.0"} <= {name for name, _ in known}
    for i, (name, text) in enumerate(known):
        assert name in got[i]
        assert len(text) > 9000 or got[i] == {name}, (name, text[:60], got[i])


def test_personal_data(spark):
    # Invented entities, made up for this test.
    data = [(i, f"write to user{i}@mail.example.com or call Anna at +1 (555) 555-01{i:02d} today") for i in range(12)]
    data += [(50, "or call Anna at 555-0177 today"), (51, None), (52, ""), (53, "1.2.3.4 300.1.1.1 or 4111 1111 1111 1111 or 4111111111111112 a@b @c.d x@y.z..")]
    got = {r.doc_id: r for r in pii.find(spark.createDataFrame(data, "doc_id long, text string")).collect()}
    assert [x.kind for x in got[3].base] == ["email", "phone"]
    assert [(x.kind, data[12][1][x.start : x.end]) for x in got[50].entities] == [("phone", "555-0177")] and not got[50].base
    assert not got[51].entities and not got[52].entities
    assert [(x.kind, data[15][1][x.start : x.end]) for x in got[53].base] == [("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("email", "x@y.z")]


def test_patterns_do_not_vouch_for_their_own_candidates(spark):
    # Invented phone numbers, made up for this test.
    phone = lambda i: f"+1 (555) 555-{i:04d}"
    texts = [f"{words} {x}" for words in ("reach us since", "known here from") for x in [*map(phone, range(6)), *(f"2021-03-0{i}" for i in range(1, 5))]]
    texts += [f"or call Anna at {x}" for x in [*map(phone, range(12)), "555-0177"]]
    texts += [f"please ring Bob on {x}" for x in [*map(phone, range(12)), "555-0177", "555-0188"]]
    got = pii.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("size(entities) > size(base)").collect()
    assert sorted(r.text for r in got) == ["or call Anna at 555-0177", "please ring Bob on 555-0177", "please ring Bob on 555-0188"]


def test_local_numbers_are_marked_whole(spark):
    # Invented phone numbers, made up for this test.
    numbers = ["(020) 7946 0958", "555 0177", "020-7946 0958", "0 (20) 7946.0958"]
    data = [(i, f"or call Anna at +1 (555) 555-{i:04d} today") for i in range(60)]
    data += [(100 + i, f"or call Anna at {x}{after}") for i, x in enumerate(numbers) for after in (" today", ". 12 more", ", 3rd floor", " 15:30")]
    got = pii.find(spark.createDataFrame(data, "doc_id long, text string")).where("doc_id >= 100").collect()
    assert len(got) == 16
    for r in got:
        assert [(x.kind, r.text[x.start : x.end]) for x in r.entities] == [("phone", numbers[r.doc_id - 100])]


@pytest.mark.parametrize("seed", range(4))
def test_known_forms_equal_plain_patterns(seed):
    pick = random.Random(seed)
    for _ in range(800):
        text = "".join(pick.choice(["1234567890.", "ab.@@-c_", "12 -+()4", "@a.1+ 0-é"][seed]) for _ in range(pick.randrange(40)))
        mail = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        ips = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
        found = pii.known_forms(text)
        assert [x[1:] for x in found if x[0] == "email"] == mail
        assert [x[1:] for x in found if x[0] == "ip"] == ips


def test_languages_of_held_out_documents(spark, sf001):
    found = queries.document_languages(spark, sf001)
    truth = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    checked = found.where("held_out").join(truth, "doc_id").toPandas()
    assert (checked["lang_pred"] == checked["lang"]).mean() > 0.97
    assert found.count() == truth.count()


def test_language_of_odd_texts(docs):
    got = queries.predict_languages(docs).toPandas()
    assert set(got[got["text"].isna() | (got["text"].str.strip() == "")]["lang_pred"]) == {"und"}
    assert got["score"].between(0, 1).all()
    assert set(queries.predict_languages(docs.where("false")).columns) >= {"lang_pred", "score"}
    assert language.identify(docs, [], np.zeros((language.FEATURES, 0), np.float32)).where("lang_pred <> 'und'").count() == 0


PAGE = """<html><head><title>no</title><script>var a = "</p>";</script></head><body><nav><a href=x>Menu</a></nav>
<div class="content post-{0}"><h1>Title {0}</h1><p>First &amp; <b>bo</b>ld   text that is long enough to count.<br>Next line<p>More text here, too.
<div class="ad-box">Buy!</div></div><div id="comments"><p>{1}</p></div><footer>End</footer></body></html>"""


def test_main_text(spark):
    pages = [(i, f"http://a.example/{i}", PAGE.format(i, "noise " * 50 * i)) for i in range(4)] + [(8, None, None), (9, "http://a.example/x", ""), (10, "junk", "plain < text")]
    got = {r.page_id: r.main_text for r in html.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i in range(4):
        assert got[i] == f"Title {i} First & bold text that is long enough to count. Next line More text here, too."
    assert got[8] == got[9] == "" and got[10] == "plain < text"


LONG = "A sentence of running text that says something about the river. " * 9


@pytest.mark.parametrize("page", [
    "<article><h1>Title</h1><p>Lead</p><div class=body>{0}</div><section><p>More</p></section></article>",
    "<div class='site has-sidebar'><article><h1>Title</h1><p>Lead</p>{0}<p>More</p></article><div class=sidebar>Side</div></div>",
    "<div class=header-layout><div><h1>Title</h1><p>Lead</p><div class=text>{0}</div><p>More</p></div></div>",
    "<main class=page><h1>Title</h1><div>Lead</div><div class=body><div>{0}</div></div><div>More</div></main><div class=comments-area>{0}{0}{0}</div>",
    "<article><header class=entry-header><h1>Title</h1><p>Lead</p></header><div class=body>{0}</div><p>More</p></article>",
    "<article><div class=article-header><h1>Title</h1></div><p>Lead</p><div class=body>{0}</div><p>More</p></article>",
    "<main><header><h1>Title</h1></header><p>Lead</p><div>{0}</div><p>More</p></main>",
    "<form id=f action=/><div class=x><h1>Title</h1><p>Lead</p><div>{0}</div><p>More</p></div></form>",
    "<article><h1>Title</h1><section class=related-work>Lead</section>{0}<section class=social-impact>More</section>"
    "<div class=related-posts>Other</div><div class=share-buttons>Share</div><form class=signup>Mail</form></article>",
    "<div id=top><a href=/>Home</a> <a href=/all>All pages</a></div><div class=post><h2>Title</h2><p>Lead</p><div class=body>{0}</div><p>More</p></div>",
])
def test_main_text_is_the_whole_article(page):
    page = f"<html><body><nav>Menu</nav>{page.format(LONG)}<footer>End</footer></body></html>"
    points = html.score_containers(page)
    assert html.text_at(page, max(points, key=points.get)) == f"Title Lead {LONG}More"


def uneven_vectors() -> pd.DataFrame:
    """10,000 vectors around 50 centres; their lengths differ by up to four times."""
    random = np.random.default_rng(4)
    x = random.normal(size=(50, 48))[random.integers(0, 50, 10_000)] + random.normal(size=(10_000, 48))
    x *= random.uniform(0.5, 2, (10_000, 1)) / np.linalg.norm(x, axis=1, keepdims=True)
    return pd.DataFrame({"vec_id": np.arange(10_000), "embedding": x.tolist()})


@pytest.mark.parametrize("source", ["table", "uneven"])
def test_nearest_vectors_reach_recall(spark, data_root, source):
    if source == "table":
        table = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
        data = table.toPandas().sort_values("vec_id")
    else:
        data = uneven_vectors()
        table = spark.createDataFrame(data)
    x = np.stack(data["embedding"].to_list()).astype(float)
    got = dict(list(vectors.nearest(table, "vec_id % 20 = 0", 20).toPandas().groupby("query_id")))
    ids, hits, total = data["vec_id"].to_numpy(), 0, 0
    for i in np.flatnonzero(ids % 20 == 0):
        scores = x @ x[i]
        scores[i] = -np.inf
        want = ids[np.lexsort((ids, -scores))[:20]]
        own = got[ids[i]].sort_values("rank")
        assert list(own["rank"]) == list(range(1, 21)) and own["score"].is_monotonic_decreasing
        hits, total = hits + len(set(want) & set(own["vec_id"])), total + 20
    assert hits / total >= 0.9


def test_leaves_of_a_query_meet_in_few_parts():
    pick = np.random.default_rng(3)
    forest = vectors.Forest(pick.normal(size=(4000, 16)).astype(np.float32), depth=6, trees=12)
    size = forest.part_size(211)
    assert size * 211 >= 12 << 6
    opened = [np.array(forest.search(v, np.full(12 << 6, 62), 6000)) for v in pick.normal(size=(50, 16)).astype(np.float32)]
    assert sum(len(np.unique(to // size)) for to in opened) < 0.75 * sum(len(np.unique(to % 211)) for to in opened)


def test_nearest_of_odd_vectors(spark):
    data = [(i, [1.0, 0.0]) for i in range(45)] + [(100, [0.0, 0.0]), (101, None), (102, [1.0, float("nan")]), (103, [1.0, None]), (120, [-1.0, 0.5])]
    table = spark.createDataFrame(data, "vec_id long, embedding array<float>")
    got = vectors.nearest(table, "vec_id % 20 = 0", 20).orderBy("query_id", "rank").collect()
    assert {r.query_id for r in got} == {0, 20, 40, 120}
    assert [r.vec_id for r in got if r.query_id == 0] == list(range(1, 21))
    assert vectors.nearest(table.where("false"), "true", 3).count() == 0


def test_empty_tables(docs):
    none = docs.where("false")
    for made in (simhash.near_duplicates(none, 3, 3), substrings.remove_repeats(none), pii.find(none), queries.pack_documents(none), fingerprints.compare_with_next(none)):
        assert made.count() == 0


def test_pipeline_keeps_clean_documents_whole(spark, docs, rows):
    import corpus_pipeline

    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        assert kept.columns == docs.columns
    left = {r.doc_id: r.text for r in kept.collect()}
    assert left[3] == "one" and left[6] == rows[6][1] and left[9] == rows[9][1]
    assert not {0, 1, 2, 7} & set(left)
    assert hashlib.sha256(left[3].encode()).digest()


def test_pipeline_keeps_unlabelled_documents(spark, docs, rows):
    import corpus_pipeline

    kept = corpus_pipeline.keep_known_languages(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert sorted(r.text for r in kept.collect()) == sorted(r[1] for r in rows if any(map(str.isalpha, r[1] or "")))


def test_pipeline_keeps_extra_columns_and_fills_languages(spark, docs):
    """Columns named like those that the operators add come through each stage unchanged."""
    import corpus_pipeline

    clashing = "lang_pred score held_out base entities kept n_bytes n_removed n_spans _row _text fp component_id".split()
    extra = docs.select("*", *[F.concat(F.lit(f"{c} "), F.col("doc_id")).alias(c) for c in clashing])
    kept = extra.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, F.col("lang")))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        assert kept.columns == extra.columns
    rows = kept.where("doc_id IS NOT NULL").collect()
    assert rows and all(r[c] == f"{c} {r.doc_id}" for r in rows for c in clashing)
    assert {r.lang for r in rows} == {"en"}
    assert corpus_pipeline.pack_sequences(spark, kept, "").count() >= len(rows)


def test_long_identifiers_count_as_seeds(spark):
    """Made-up addresses of over 100 characters teach the words before them."""
    texts = [f"please write to {c * 120}@mail.example.org today" for c in "abcdefghijkl"] + ["please write to nobody@home today"]
    found = pii.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [len(r.entities) for r in found.orderBy("doc_id").collect()] == [1] * 13


def test_workers_hold_few_rows_and_give_memory_back(spark, monkeypatch):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([batch.num_rows] * batch.num_rows)], ["id", "n"])

    found = common.map_rows(spark.range(0, 1200, 1, 1), sizes, "id bigint, n bigint").collect()
    assert [r.id for r in found] == list(range(1200))
    assert max(r.n for r in found) <= common.ROWS_AT_ONCE

    class Table:
        def mapInArrow(self, run, schema):
            return run(iter([pa.RecordBatch.from_pydict({"id": list(range(n))}) for n in (1200, 0, 7)]))

    released = []
    pool = type("Pool", (), {"release_unused": lambda self: released.append(1)})()
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    assert sum(b.num_rows for b in common.map_rows(Table(), sizes, "")) == 1207
    assert len(released) == 3
