"""Alignment of two tokenizers' tokens over the same texts.

Both token sequences of a text cover the same bytes. An as-of merge finds for each token start
the token of the other side that covers it; both directions together are all overlaps. Where
two tokens start together, the tokens before them ended together, and a new group begins.

How many documents link two token ids is counted over the whole corpus. Only the most common
links are broadcast, a fixed number; the others meet their counts in a join.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.common import stored

# How the byte-level vocabulary splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BYTES_AT_ONCE = 1_000_000
COMMON_LINKS = 200_000
# Groups with more token pairs than this are paired by distinct ids.
LARGE_GROUP = 1024

ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, n_overlaps bigint, n_links bigint, groups string, links array<bigint>, times array<bigint>"


class Tokenizers:
    """The byte-level tokenizer (A) and the piece tokenizer (B), with the bytes of every token."""

    def __init__(self, ranks: str, pieces: str):
        import sentencepiece
        import tiktoken

        with open(ranks, "rb") as lines:
            own = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.a = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=own, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_a = pa.array([t for t, _ in sorted(own.items(), key=lambda x: x[1])], pa.binary())
        self.bytes_b = pa.array([bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)], pa.binary())
        # Each id as text, followed by what may separate it from the next one.
        self.text_a, self.text_b = (pa.array([f"{i}{mark}" for mark in f",{end}" for i in range(n)]) for end, n in (("|", len(own)), (";", len(names))))

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        a = [self.a.encode_to_numpy(f" {t}", disallowed_special=()) for t in texts]
        return a, [np.array(ids, np.int64) for ids in self.b.encode(texts, num_threads=1)]


@functools.cache
def tokenizers(ranks: str, pieces: str) -> Tokenizers:
    return Tokenizers(ranks, pieces)


def default_tokenizers() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")


def align(docs: DataFrame, ranks: str, pieces: str) -> DataFrame:
    """``doc_id`` with the alignment of each text's tokens.

    ``groups`` lists the ids of each group as ``a1,a2|b1;a3|b2``. ``links`` are the distinct pairs of an A
    and a B id in one group, as ``a << 32 | b``, and ``times`` says how often each occurs; ``n_links`` is
    their sum. Null and empty texts, and texts that a tokenizer does not give back byte for byte, have
    no tokens: counts of zero, an empty string and empty lists. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            sizes = np.cumsum([len(t or "") for t in texts])
            cuts = np.flatnonzero(np.diff(sizes // BYTES_AT_ONCE, prepend=0)) if len(texts) else []
            for start, end in zip([0, *cuts], [*cuts, len(texts)]):
                if end > start:
                    found = align_texts(texts[start:end], tokenizers(ranks, pieces))
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), *found], ["doc_id", *[c.split()[0] for c in ALIGNED.split(", ")]])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {ALIGNED}")


def align_texts(texts: list[str | None], both: Tokenizers) -> list[pa.Array]:
    """Columns of ``ALIGNED`` for some texts."""
    kept = np.flatnonzero([bool(t) for t in texts])
    a, b = both.encode([texts[i] for i in kept])
    whole = [f" {texts[i]}".encode() == joined(both.bytes_a, x) == joined(both.bytes_b, y) for i, x, y in zip(kept, a, b)]
    kept, a, b = kept[whole] if len(kept) else kept, *([ids for ids, ok in zip(side, whole) if ok] for side in (a, b))
    n = len(texts)
    if not a:
        return [pa.array(np.zeros(n, np.int64))] * 5 + [pa.array([""] * n), *[pa.array([[]] * n, pa.list_(pa.int64()))] * 2]

    left, right = tokens(kept, a, both.bytes_a), tokens(kept, b, both.bytes_b)
    over, under = covering(left, right), covering(right, left)
    left["group"], right["group"] = np.cumsum(over["met"]) - 1, np.cumsum(under["met"]) - 1
    groups = pd.DataFrame({"a": np.bincount(left["group"]), "b": np.bincount(right["group"])})
    groups["doc"] = left["doc"].to_numpy()[over["met"]]
    # Tokens that start together overlap in both directions; that pair counts once.
    later = np.flatnonzero(~under["met"])
    overlaps = np.concatenate([over.index, under["token"].to_numpy()[later]]), np.concatenate([over["token"], later])

    links, times = linked(left, right, groups, overlaps)
    per_doc = lambda docs, weights=None: np.bincount(docs, weights, minlength=n).astype(np.int64)
    doc = links[0]
    ends = np.concatenate([[0], np.cumsum(per_doc(doc))])
    lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values)) for values in (links[1] << 32 | links[2], times)]
    counts = [per_doc(left["doc"]), per_doc(right["doc"]), per_doc(groups["doc"]), per_doc(left["doc"].to_numpy()[overlaps[0]]), per_doc(doc, times)]
    return [*map(pa.array, counts), pa.array(written(left, right, groups, counts[0] + counts[1], both)), *lists]


def joined(table: pa.Array, ids: np.ndarray) -> bytes:
    own = table.take(pa.array(ids))
    return own.buffers()[2].to_pybytes() if len(ids) else b""


def tokens(docs: np.ndarray, ids: list[np.ndarray], table: pa.Array) -> pd.DataFrame:
    """Tokens of all texts with the byte they start at, counted over all texts."""
    own = np.concatenate(ids).astype(np.int64)
    sizes = np.diff(np.frombuffer(table.buffers()[1], np.int32)[: len(table) + 1])[own]
    return pd.DataFrame({"doc": np.repeat(docs, [len(i) for i in ids]), "start": np.cumsum(sizes, dtype=np.int64) - sizes, "id": own})


def covering(own: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
    """For each token the other side's ``token`` over its first byte, and whether both start there."""
    held = pd.DataFrame({"doc": other["doc"], "start": other["start"], "token": np.arange(len(other)), "from": other["start"]})
    found = pd.merge_asof(own[["doc", "start"]], held, on="start", by="doc")
    return pd.DataFrame({"token": found["token"], "met": found["from"] == found["start"]})


def linked(left: pd.DataFrame, right: pd.DataFrame, groups: pd.DataFrame, overlaps: tuple) -> tuple:
    """Distinct ``(doc, a, b)`` of all token pairs that share a group, in order, and their numbers.

    With one token on a side, a group's pairs are its overlaps. Others are paired in full, the largest by
    distinct ids.
    """
    a, b = groups["a"].to_numpy(), groups["b"].to_numpy()
    first_a, first_b = np.cumsum(a) - a, np.cumsum(b) - b
    single = np.minimum(a, b)[left["group"].to_numpy()[overlaps[0]]] == 1
    ids_a, ids_b, docs = left["id"].to_numpy(), right["id"].to_numpy(), groups["doc"].to_numpy()
    pairs = [(left["doc"].to_numpy()[overlaps[0][single]], ids_a[overlaps[0][single]], ids_b[overlaps[1][single]])]
    many = (np.minimum(a, b) > 1) & (a * b <= LARGE_GROUP)
    of = np.repeat(np.flatnonzero(many), (a * b)[many])
    at = np.arange(len(of)) - np.repeat(np.cumsum((a * b)[many]) - (a * b)[many], (a * b)[many])
    pairs.append((docs[of], ids_a[first_a[of] + at // b[of]], ids_b[first_b[of] + at % b[of]]))
    times = [np.ones(len(p[0]), np.int64) for p in pairs]
    for g in np.flatnonzero((np.minimum(a, b) > 1) & (a * b > LARGE_GROUP)):
        x, n_x = np.unique(ids_a[first_a[g] : first_a[g] + a[g]], return_counts=True)
        y, n_y = np.unique(ids_b[first_b[g] : first_b[g] + b[g]], return_counts=True)
        pairs.append((np.full(len(x) * len(y), docs[g]), np.repeat(x, len(y)), np.tile(y, len(x))))
        times.append(np.outer(n_x, n_y).ravel())
    doc, x, y = map(np.concatenate, zip(*pairs))
    times = np.concatenate(times)
    # Texts and ids fit one integer, which sorts fastest.
    size_a, size_b = int(x.max()) + 1, int(y.max()) + 1
    keys = (doc * size_a + x) * size_b + y
    if len(pairs) == 2:
        keys, times = np.unique(keys, return_counts=True)
    else:
        keys, where = np.unique(keys, return_inverse=True)
        times = np.bincount(where, times).astype(np.int64)
    return (keys // size_b // size_a, keys // size_b % size_a, keys % size_b), times


def written(left: pd.DataFrame, right: pd.DataFrame, groups: pd.DataFrame, sizes: np.ndarray, both: Tokenizers) -> list[str]:
    """The groups of each text as ``a1,a2|b1;a3|b2``."""
    ends_a, ends_b = np.cumsum(groups["a"].to_numpy()), np.cumsum(groups["b"].to_numpy())
    codes = np.empty(len(left) + len(right), np.int64)
    place_a = np.arange(len(left)) + (ends_b - groups["b"].to_numpy())[left["group"]]
    place_b = np.arange(len(right)) + ends_a[right["group"]]
    last_a, last_b = np.zeros(len(left), np.int64), np.zeros(len(right), np.int64)
    last_a[ends_a - 1], last_b[ends_b - 1] = 1, 1
    codes[place_a] = left["id"] + last_a * len(both.bytes_a)
    codes[place_b] = right["id"] + last_b * len(both.bytes_b) + len(both.text_a)
    text = pa.concat_arrays([both.text_a, both.text_b]).take(pa.array(codes))
    starts, data = np.frombuffer(text.buffers()[1], np.int32), memoryview(text.buffers()[2])
    ends = np.cumsum(sizes)
    return [str(data[starts[e - n] : starts[e] - 1], "ascii") if n else "" for e, n in zip(ends, sizes)]


def weigh_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of its ``links`` and ``times``.

    The count of a link is the number of rows that hold it. ``count_sum`` adds up the counts of a row's
    links; ``n_best`` is how many of them have the highest count of their A id, ties included.
    """
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = stored(rows.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n")), "links")
    highest = counts.groupBy(F.expr("link >> 32").alias("a")).agg(F.max("n").alias("highest"))  # a row for each id of the vocabulary
    counts = counts.withColumn("a", F.expr("link >> 32")).join(F.broadcast(highest), "a").select("link", "n", (F.col("n") == F.col("highest")).alias("best"))
    counts = stored(counts, "counts")
    common = counts.where(F.col("n") >= least_common(counts))

    held = rows.select("row", F.explode(F.arrays_zip("links", "times")).alias("l")).select("row", F.col("l.links").alias("link"), F.col("l.times").alias("times"))
    near = held.join(F.broadcast(common), "link")
    far = held.join(F.broadcast(common.select("link")), "link", "left_anti").join(counts.join(F.broadcast(common.select("link")), "link", "left_anti"), "link")
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")]
    found = near.unionByName(far).groupBy("row").agg(*sums)
    return rows.drop("links", "times").join(found, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])


def least_common(counts: DataFrame) -> int:
    """The lowest power of two that at most ``COMMON_LINKS`` links reach with their count."""
    power = F.expr("length(bin(n)) - 1")
    least, reached = 62, 0
    for level, links in sorted(map(tuple, counts.groupBy(power.alias("power")).count().collect()), reverse=True):  # 63 rows at most
        reached += links
        if reached > COMMON_LINKS:
            break
        least = level
    return 1 << least
