"""SimHash near-duplicates by segment bit counts.

A 64-bit fingerprint is cut into 32 segments of two bits, and the number of ones in each
segment is a point on a grid. Points of two fingerprints are never farther apart (Manhattan
distance) than the fingerprints' bits differ, so points more than ``max_bits`` apart cannot
link. The range join on the grid uses that at most ``max_bits`` coordinates can differ:
with the coordinates in ``max_bits + 3`` blocks, some three blocks agree in full. Each
choice of three blocks is a cell key, and only points of one cell are compared, first by
grid distance and then bit by bit.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.common import map_rows, stored
from tidepool.llm.components import connected_components

LOW_BITS = 0x5555555555555555


def fingerprint(text: str | None, shingle: int) -> int:
    """Bits set in more than half of the shingles' XXH64 hashes (seed 42); 0 without words."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        grams = [b" ".join(words)]
    else:
        grams = map(b" ".join, zip(*[words[i:] for i in range(shingle)]))
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(g, 42) for g in grams]), dtype=np.uint8).reshape(-1, 8)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 16384):
        ones += np.unpackbits(hashes[at : at + 16384], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and signed 64-bit ``fp`` of every row; null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return map_rows(docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text"), run, "doc_id bigint, fp bigint")


def counts_grid(bits: np.ndarray) -> np.ndarray:
    """Each segment's bit count in unary, so that grid distance is the number of differing bits."""
    low = np.uint64(LOW_BITS)
    shifted = bits >> np.uint64(1)
    return ((bits | shifted) & low) | ((bits & shifted & low) << np.uint64(1))


def cell_masks(max_bits: int) -> list[int]:
    blocks = max_bits + 3
    masks = [sum(3 << (2 * s) for s in range(b, 32, blocks)) for b in range(blocks)]
    return [sum(three) for three in itertools.combinations(masks, 3)]


def links_in_cell(points: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that span the groups of one cell: fewer than its points, never all pairs."""
    rest, grid = points, counts_grid(points)
    while len(rest):
        reached, rest, grid = [rest[0]], rest[1:], grid[1:]
        while reached and len(rest):
            own = reached.pop()
            near = np.bitwise_count(grid ^ counts_grid(own)) <= max_bits
            near[near] = np.bitwise_count(rest[near] ^ own) <= max_bits
            if near.any():
                for other in rest[near]:
                    yield own, other
                    reached.append(other)
                rest, grid = rest[~near], grid[~near]


def link_fingerprints(points: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fp`` within ``max_bits`` of each other."""
    masks = np.array(cell_masks(max_bits), dtype=np.uint64)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column(0).to_numpy(zero_copy_only=False)
            grid = counts_grid(fp.view(np.uint64))
            for k, mask in enumerate(masks):
                key = (grid & mask) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(fp)], ["cell", "fp"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_key, held = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held_key = np.concatenate([held_key, batch.column(0).to_numpy(zero_copy_only=False)])
                held = np.concatenate([held, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
            if not len(held):
                continue
            starts = np.flatnonzero(np.r_[True, held_key[1:] != held_key[:-1]])
            ends = np.r_[starts[1:], len(held)]
            if batch is not None:  # the last cell may go on in the next batch
                starts, ends, last = starts[:-1], ends[:-1], starts[-1]
            else:
                last = len(held)
            several = np.flatnonzero(ends - starts > 1)
            found = [x for i in several for x in links_in_cell(held[starts[i] : ends[i]], max_bits)]
            held_key, held = held_key[last:], held[last:]
            if found:
                pairs = np.array(found, dtype=np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    keyed = points.select("fp").mapInArrow(cells, "cell bigint, fp bigint")
    return keyed.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    The component holds all documents that links of at most ``max_bits`` reach; its id is its
    smallest ``doc_id``. Equal fingerprints are one point, so thousands of copies cost one row
    in the search. Texts without words have fingerprint zero and link like any other.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    points = marked.groupBy("fp").agg(F.min("doc_id").alias("_first"))
    groups = connected_components(link_fingerprints(points, max_bits))
    joined = points.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn("_root", F.coalesce("root", "fp"))
    joined = stored(joined.select("fp", "_first", "_root"), "points")
    firsts = joined.groupBy("_root").agg(F.min("_first").alias("component_id"))
    named = joined.join(firsts, "_root").select("fp", "component_id")
    return marked.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
