"""Document fingerprints from prefix polynomial hashes.

The hashes of all prefixes of a text (modular arithmetic, one cumulative sum) give the hash
of any span by a subtraction. Equal spans have equal hashes, and the longest common start
of two positions is found by binary search over span lengths.

A fingerprint keeps, for lengths that grow by a quarter octave, the hash of the text's start
and of its end. Two fingerprints then tell, by binary search and without the texts, how much
the texts share at either end. It also keeps the hashes of spans that cover the whole text and
are cut where its content says, so that equal passages between the ends are found wherever they stand.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIME = np.uint64((1 << 31) - 1)
BASES = (np.uint64(1_000_003 * 643 % ((1 << 31) - 1)), np.uint64(1_500_450_271))

CUT_CHARS = 16  # a cut depends on so many characters after it
REACH = 32  # and is the only one within so many characters


@functools.lru_cache(maxsize=4)
def powers(base: int, upto: int) -> np.ndarray:
    """``base`` to the power 0 .. ``upto`` - 1, by doubling."""
    out = np.ones(1, dtype=np.uint64)
    while len(out) < upto:
        step = out[-1] * np.uint64(base) % PRIME
        out = np.concatenate([out, out * step % PRIME])
    return out[:upto]


class PrefixHashes:
    """Answers span equality within and between texts hashed with the same ``room``."""

    def __init__(self, codes: np.ndarray, room: int | None = None):
        size = 1 << max(10, (room or len(codes)).bit_length())
        self.size, self.length = size, len(codes)
        codes = codes.astype(np.uint64) + np.uint64(1)
        self.tables = []
        for base in BASES:
            power = powers(int(base), size + 1)
            sums = np.cumsum(codes * power[: len(codes)] % PRIME, dtype=np.uint64) % PRIME
            self.tables.append((np.concatenate([np.zeros(1, np.uint64), sums]), power))

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """62-bit hashes of spans ``[start, end)``; equal spans have equal hashes wherever they stand."""
        parts = [(sums[end] + PRIME - sums[start]) % PRIME * power[self.size - start] % PRIME for sums, power in self.tables]
        return (parts[0] << np.uint64(31)) | parts[1]


def common_start(a: PrefixHashes, i: np.ndarray, b: PrefixHashes, j: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Longest common extension from each ``i`` in ``a`` and ``j`` in ``b``, at most ``most``."""
    low, high = np.zeros_like(most), most.copy()
    while (low < high).any():
        mid = (low + high + 1) // 2
        same = a.spans(i, i + mid) == b.spans(j, j + mid)
        low, high = np.where(same, mid, low), np.where(same, high, mid - 1)
    return low


@functools.lru_cache(maxsize=1)
def grid() -> np.ndarray:
    return np.unique(np.floor(2.0 ** (np.arange(0, 4 * 40) / 4)).astype(np.int64))


def fingerprint(text: str) -> str:
    """Length and hash of the whole text, eight hex digits for each grid length, start before end,
    then length and eight hex digits for each span between cuts."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    n = len(codes)
    hashes = PrefixHashes(codes, room=1 << 14 if n < 1 << 14 else None)
    steps = grid()[grid() <= n]
    zero = np.zeros(1, np.int64)
    # The power table's size differs for long texts, so spans are scaled to start at its end.
    norm = lambda start, end: _rescaled(hashes, start, end)
    marks = np.stack([norm(np.zeros_like(steps), steps), norm(n - steps, np.full_like(steps, n))], axis=1)
    short = (marks & np.uint64(0xFFFFFFFF)).astype(">u4").tobytes().hex()
    edges = np.concatenate([zero, cuts(hashes), zero + n])
    parts = norm(edges[:-1], edges[1:]) & np.uint64(0xFFFFFFFF)
    spans = ".".join(f"{size:x}{mark:08x}" for size, mark in zip(np.diff(edges).tolist(), parts.tolist()))
    return f"{n:x}-{int(norm(zero, zero + n)[0]):016x}-{short}-{spans}"


def cuts(hashes: PrefixHashes) -> np.ndarray:
    """Where the hash of the next characters is smaller than at all places within reach."""
    count = hashes.length - CUT_CHARS + 1
    if count <= 2 * REACH:
        return np.zeros(0, np.int64)
    sums = hashes.tables[0][0]
    inverse = powers(pow(int(BASES[0]), int(PRIME) - 2, int(PRIME)), hashes.size + 1)
    marks = ((sums[CUT_CHARS:] + PRIME - sums[:count]) % PRIME * inverse[:count] % PRIME).astype(np.uint32)
    least, width = marks, 1
    while width < REACH:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    inner = marks[REACH : count - REACH]
    return np.flatnonzero((inner < least[: len(inner)]) & (inner < least[REACH + 1 : REACH + 1 + len(inner)])) + REACH


def _rescaled(hashes: PrefixHashes, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Span hashes that do not depend on the table size: divided by the power at the span's start."""
    parts = []
    for (sums, _), base in zip(hashes.tables, BASES):
        inverse = powers(pow(int(base), int(PRIME) - 2, int(PRIME)), hashes.size + 1)
        parts.append((sums[end] + PRIME - sums[start]) % PRIME * inverse[start] % PRIME)
    return (parts[0] << np.uint64(31)) | parts[1]


def likeness(a: str, b: str) -> float:
    """Share of the longer text, 0 to 1, that both have in common: start, end and spans between them.

    Common ends are right to within a quarter octave, passages between them to within the spans
    at their edges; equal texts give 1.
    """
    (n, whole_a, marks_a, spans_a), (m, whole_b, marks_b, spans_b) = a.split("-"), b.split("-")
    if (n, whole_a) == (m, whole_b):
        return 1.0
    ends = []
    longest = max(int(n, 16), int(m, 16))
    steps = min(len(marks_a), len(marks_b)) // 16
    for side in (0, 8):
        low, high = 0, steps
        while low < high:
            mid = (low + high + 1) // 2
            at = slice((mid - 1) * 16 + side, (mid - 1) * 16 + side + 8)
            low, high = (mid, high) if marks_a[at] == marks_b[at] else (low, mid - 1)
        ends.append(int(grid()[low - 1]) if low else 0)
    shared = spans_between(spans_a, ends[0], int(n, 16) - ends[1]) & spans_between(spans_b, ends[0], int(m, 16) - ends[1])
    total = sum(ends) + sum(int(span[:-8], 16) * times for span, times in shared.items())
    return min(1.0, total / longest) if longest else 0.0


def spans_between(spans: str, start: int, end: int) -> Counter[str]:
    """How often each span stands wholly between ``start`` and ``end``."""
    found: Counter[str] = Counter()
    at = 0
    for span in spans.split("."):
        after = at + int(span[:-8], 16)
        if start <= at and after <= end:
            found[span] += 1
        at = after
    return found


def edit_with_next(text: str, following: str) -> str:
    """The last third of ``text`` replaced by as much of the start of ``following``."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def with_next(docs: DataFrame, slices: int) -> DataFrame:
    """``docs`` as ``doc_id``, ``text``, dealt into ``slices`` ranges of ids, each ordered by descending id.

    The first document of a range also closes the range before it (``closing``), so every
    range can be read alone. Only one id for each range reaches the driver. The last document
    is followed by the first.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    edges = docs.select(key.cast("double").alias("k")).approxQuantile("k", [i / slices for i in range(1, slices)], 0.2 / slices) if slices > 1 else []
    edges = sorted({int(e) for e in edges}, reverse=True)
    inner = F.aggregate(F.array(*[F.lit(e) for e in edges]), F.lit(0), lambda n, e: n + (key < e).cast("int")) if edges else F.lit(0)
    placed = docs.withColumn("slice", inner)
    firsts = {r[0]: r[1] for r in placed.groupBy("slice").agg(F.max(key)).collect()}
    filled = sorted(firsts)
    closes = {firsts[s]: filled[i - 1] for i, s in enumerate(filled)}
    before = F.element_at(F.create_map(*[F.lit(x) for pair in closes.items() for x in pair]), key) if closes else F.lit(None).cast("int")
    rows = placed.withColumn("_to", F.array_compact(F.array(F.struct("slice", F.lit(False).alias("closing")), F.when(before.isNotNull(), F.struct(before.alias("slice"), F.lit(True).alias("closing"))))))
    rows = rows.select("doc_id", "text", F.explode("_to").alias("_t")).select("_t.slice", "_t.closing", "doc_id", "text")
    return rows.repartition(slices, "slice").sortWithinPartitions("slice", "closing", F.desc("doc_id"), "text")


def compare_with_next(docs: DataFrame) -> DataFrame:
    """For every document its text's and edited text's fingerprints and their likeness.

    Columns: ``doc_id``, ``n_chars``, ``edited`` (the edited text), ``fingerprint``,
    ``edited_fingerprint``, ``near_edited``, ``near_next``. Null text is empty text. Rows with
    equal ids follow each other in the order of their texts; a null id comes last.
    """
    slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the document that waits for the next one
        for batch in batches:
            rows = []
            for place, closing, doc_id, text in zip(*[c.to_pylist() for c in batch.columns]):
                if held and held[0] != place:
                    held = None
                if closing and not held:
                    continue
                own = fingerprint(text)
                if held:
                    edited = edit_with_next(held[2], text)
                    marks = fingerprint(edited)
                    rows.append((held[1], len(held[2]), edited, held[3], marks, likeness(held[3], marks), likeness(held[3], own)))
                held = None if closing else (place, doc_id, text, own)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), TYPES)], NAMES)

    return with_next(docs, slices).mapInArrow(run, SCHEMA)


NAMES = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
TYPES = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
SCHEMA = "doc_id bigint, n_chars bigint, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
