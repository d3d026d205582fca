"""Spelling variants: words one edit apart, found with k-d trees over letter counts.

One inserted, deleted or replaced letter changes the letter counts of a word by at most one
up and one down. A tree over the counts skips every box that lies farther away. What it
finds is compared letter by letter.

Words are dealt to the cells of a first tree, fitted on a bounded sample; each is sent to all
cells that can hold a word near it. In a cell, every length has a tree of its own, searched
with the words of that length and of the next one.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.common import stored

SAMPLE = 100_000
CELL = 16_384  # words that a task holds at once, about
LEAF = 48
TEXTS_AT_ONCE = 3000
ASKED_AT_ONCE = 50_000
# ASCII letters have a slot each; others share 32, which can only bring words closer.
SLOTS = 64
MOST = np.int16(16_000)


def count_words(docs: DataFrame, letters: int = 6, least: int = 5) -> DataFrame:
    """``word``, ``n``: runs of Latin letters in ``text``, A-Z in lower case, with their number.

    Words of fewer than ``letters`` letters or ``least`` occurrences are left out. Null texts hold none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text in (b.column(0).slice(i, TEXTS_AT_ONCE) for b in batches for i in range(0, len(b), TEXTS_AT_ONCE)):
            runs = pc.list_flatten(pc.split_pattern_regex(pc.ascii_lower(text), "[^a-zÀ-ÿ]+"))
            found = runs.filter(pc.greater_equal(pc.utf8_length(runs), letters)).value_counts()
            yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "n"])

    counted = docs.where("text IS NOT NULL").select("text").mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n`` for each word of ``words`` (``word``, ``n``).

    Two words are near if one edit turns one into the other. The form of a word is its most frequent
    near word, the first in code-point order among equals, if that is at least ``ratio`` times as
    frequent. The root is where forms lead in the end, or the word itself.

    Null words are left out; rows of one word are added up. Other columns are ignored.
    """
    words = stored(words.where("word IS NOT NULL").groupBy("word").agg(F.sum("n").cast("long").alias("n")), "words")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    formed = F.expr(f"-best.n >= {ratio} * n")
    found = stored(
        words.join(near, "word", "left").select(
            "word", F.when(formed, F.col("best.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(formed, -F.col("best.n")).alias("form_n"),
        ), "forms",
    )
    return found.join(roots(found, ratio), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def roots(found: DataFrame, ratio: int) -> DataFrame:
    """``word``, ``root`` for words with a form. Each pass doubles the steps taken; a step multiplies
    the frequency by ``ratio``, so the passes depend on the range of frequencies alone."""
    links = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    least, most = found.agg(F.min("n"), F.max("n")).first()
    steps = int(math.log(most / max(least, 1), ratio)) + 1 if most and ratio > 1 else 1
    for _ in range((steps - 1).bit_length()):
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return links


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near``, ``near_n``: every ordered pair of words one edit apart."""
    spark = words.sparkSession

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = letter_counts(Letters(batch.column(0)))
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary())], ["counts"])

    # A hash picks about SAMPLE words where there are more, so that no more of them reach the driver.
    count = words.count()
    picked = words.where(F.expr(f"pmod(xxhash64(word), {max(count, 1)})") < SAMPLE).select("word")
    sample = picked.mapInArrow(sampled, "counts binary").toPandas()["counts"]
    points = np.frombuffer(b"".join(sample), np.int16).reshape(-1, SLOTS)
    first = LetterTree(points, max(16, CELL * len(points) // max(count, 1)), tight=False)
    tree = spark.sparkContext.broadcast(first)

    def deal(reach: int, shares: np.ndarray):
        """Words to their own cell or, with a ``reach`` of 1, to all shares of the cells near them."""

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for cell, rows in tree.value.reach(letter_counts(Letters(batch.column(0))), reach, reach):
                    own = batch.take(pa.array(rows))
                    if reach or shares[cell] == 1:
                        for share in range(shares[cell]):
                            yield labelled(own, cell, np.full(len(rows), share))
                    else:
                        yield labelled(own, cell, np.array([zlib.crc32(w.encode()) % shares[cell] for w in own.column(0).to_pylist()]))

        return send

    # A cell grows where the sample was thin, or where many words have the same letters.
    schema = "cell bigint, share bigint, word string, n bigint"
    shares = np.ones(len(first.boxes), dtype=np.int64)
    for cell, n in words.mapInArrow(deal(0, shares), schema).groupBy("cell").count().collect():
        shares[cell] = -(-n // (4 * CELL))
    held = words.mapInArrow(deal(0, shares), schema)
    asking = words.mapInArrow(deal(1, shares), schema)
    pairs = asking.groupBy("cell", "share").cogroup(held.groupBy("cell", "share")).applyInArrow(search_cell, "word string, n bigint, near string, near_n bigint, longer boolean")
    # A longer word finds its shorter one; the shorter one's row follows from that.
    back = F.when(F.col("longer"), F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return pairs.select(F.explode(F.coalesce(back, F.array(F.struct("word", "near", "near_n")))).alias("p")).select("p.*")


def labelled(rows: pa.RecordBatch, cell: int, share: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), cell)), pa.array(share), rows.column(0), rows.column(1)], ["cell", "share", "word", "n"])


class Letters:
    """Code points of many words in one array."""

    def __init__(self, words: pa.Array):
        self.codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
        self.lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def of(self, rows: np.ndarray, length: int) -> np.ndarray:
        return self.codes[self.starts[rows][:, None] + np.arange(length)]


def letter_counts(words: Letters) -> np.ndarray:
    slots = np.where(words.codes < 128, words.codes & 31, 32 + (words.codes & 31)).astype(np.int64)
    rows = np.repeat(np.arange(len(words.lengths)), words.lengths)
    counts = np.bincount(rows * SLOTS + slots, minlength=len(words.lengths) * SLOTS)
    return np.minimum(counts, MOST).astype(np.int16).reshape(-1, SLOTS)


class LetterTree:
    """K-d tree over letter counts. Boxes are ``tight`` around their points, or share out all space."""

    def __init__(self, points: np.ndarray, leaf: int, tight: bool = True):
        self.boxes, self.children = [None], [None]
        self.members: dict[int, np.ndarray] = {}
        open_ = [(0, np.arange(len(points)), np.zeros(SLOTS, np.int16), np.full(SLOTS, MOST))]
        while open_:
            node, own, low, high = open_.pop()
            held = points[own]
            self.boxes[node] = (held.min(axis=0), held.max(axis=0)) if tight else (low, high)
            slot = int(np.argmax(held.var(axis=0, dtype=np.float32))) if len(own) > leaf else 0
            values = held[:, slot]
            if len(own) <= leaf or values.min() == values.max():
                self.members[node] = own
                continue
            cut = min(int(np.median(values)), int(values.max()) - 1)
            left_high, right_low = high.copy(), low.copy()
            left_high[slot], right_low[slot] = cut, cut + 1
            left = len(self.boxes)
            self.children[node] = (left, left + 1)
            self.boxes += [None, None]
            self.children += [None, None]
            open_ += [(left, own[values <= cut], low, left_high), (left + 1, own[values > cut], right_low, high)]

    def reach(self, asking: np.ndarray, up: int, down: int) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves with the rows of ``asking`` that come into their box by at most ``up`` more letters
        and ``down`` fewer."""
        open_ = [(0, np.arange(len(asking)))]
        while open_:
            node, rows = open_.pop()
            counts, (low, high) = asking[rows], self.boxes[node]
            more = np.maximum(low - counts, 0).sum(axis=1)
            fewer = np.maximum(counts - high, 0).sum(axis=1)
            rows = rows[(more <= up) & (fewer <= down)]
            if not len(rows):
                continue
            if self.children[node] is None:
                yield node, rows
            else:
                open_ += [(child, rows) for child in self.children[node]]


def search_cell(asking: pa.Table, held: pa.Table) -> pa.Table:
    """Pairs of an asking and a held word one edit apart, the asking one as long or one letter longer."""
    found = []
    if held.num_rows:
        words = Letters(held["word"].combine_chunks())
        counts = letter_counts(words)
        trees = {}
        for length in np.unique(words.lengths):
            own = np.flatnonzero(words.lengths == length)
            trees[int(length)] = own, LetterTree(counts[own], LEAF)
        for start in range(0, asking.num_rows, ASKED_AT_ONCE):
            part = asking.slice(start, ASKED_AT_ONCE)
            letters = Letters(part["word"].combine_chunks())
            asked = letter_counts(letters)
            for length, (own, tree) in trees.items():
                for longer in (0, 1):
                    rows = np.flatnonzero(letters.lengths == length + longer)
                    pairs = [one_edit(letters, rows[r], asked, words, own[tree.members[leaf]], counts, length) for leaf, r in tree.reach(asked[rows], 1 - longer, 1)]
                    if pairs:
                        a, b = (pa.array(np.concatenate(side)) for side in zip(*pairs))
                        near = held.take(b)
                        found.append(pa.table([*part.take(a).select(["word", "n"]).columns, near["word"], near["n"], pa.array(np.full(len(a), bool(longer)))], NAMES))
    return pa.concat_tables(found) if found else pa.table([pa.array([], t) for t in (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_())], NAMES)


NAMES = ["word", "n", "near", "near_n", "longer"]


def one_edit(letters: Letters, rows: np.ndarray, asked: np.ndarray, words: Letters, own: np.ndarray, counts: np.ndarray, length: int):
    """Of all pairs of asking ``rows`` and held ``own`` words, those one edit apart."""
    exact = np.float32 if length < 4000 else np.float64
    a, b = asked[rows].astype(exact), counts[own].astype(exact)
    apart = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    who, which = np.nonzero(apart <= 2.5)
    who, which = rows[who], own[which]
    longer = int(letters.lengths[rows[0]]) - length
    kept = []
    step = max(1, 4_000_000 // (length + 1))
    for i in range(0, len(who), step):
        x, y = letters.of(who[i : i + step], length + longer), words.of(which[i : i + step], length)
        if longer:
            head = np.logical_and.accumulate(x[:, :-1] == y, axis=1).sum(axis=1)
            tail = np.logical_and.accumulate((x[:, 1:] == y)[:, ::-1], axis=1).sum(axis=1)
            kept.append(head + tail >= length)
        else:
            kept.append((x != y).sum(axis=1) == 1)
    kept = np.concatenate(kept) if kept else np.zeros(0, bool)
    return who[kept], which[kept]
