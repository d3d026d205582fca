"""Exact removal of byte strings that an earlier document already holds.

A window is ``width`` bytes of a text. Each window goes to the bucket named by the smallest
hash of the 16-byte strings in it, so equal windows meet, and neighbouring windows with the
same smallest hash travel as one piece. The hashes go first, alone: text travels only where
another document has the same smallest hash, and of equal texts only the one with the smallest
id travels: the others go whole. In a bucket, pieces that are the same throughout
count once. The windows of the other pieces are suffix-sorted: first by their leading bytes,
then by merges that compare two suffixes through prefix polynomial hashes and a binary search
for their longest common extension. Neighbours that share a whole window are compared byte
by byte before they count as equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.common import map_rows, stored
from tidepool.llm.fingerprints import common_start

SEED_BYTES = 16
BLOCK_BYTES = 1 << 19
SEEDS_HELD = 1 << 20
WINDOWS_COMPARED = 1 << 15


def leading_words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position as one number."""
    x = data.astype(np.uint64)
    x = (x[:-1] << np.uint64(8)) | x[1:]
    x = (x[:-2] << np.uint64(16)) | x[2:]
    return (x[:-4] << np.uint64(32)) | x[4:]


def smallest_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """For every window start, the smallest hash of the 16-byte strings in the window."""
    x = leading_words(data)
    x = (x[:-8] * np.uint64(0x9E3779B97F4A7C15)) ^ ((x[8:] ^ (x[8:] >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(31)
    count, have = width - SEED_BYTES + 1, 1
    while have * 2 <= count:
        x = np.minimum(x[:-have], x[have:])
        have *= 2
    return np.minimum(x[: len(x) - (count - have)], x[count - have :]) if count > have else x


def blocks(rows: Iterator[tuple], width: int) -> Iterator[list[tuple]]:
    """Rows that end in a text, as lists of about BLOCK_BYTES; each row ends in its offset and bytes. Long texts are split."""
    block, size = [], 0
    for *columns, text in rows:
        data = text.encode()
        for at in range(0, max(0, len(data) - width + 1), BLOCK_BYTES):
            block.append((*columns, at, data[at : at + BLOCK_BYTES + width - 1]))
            size += len(block[-1][-1])
            if size >= BLOCK_BYTES:
                yield block
                block, size = [], 0
    if block:
        yield block


def seed_runs(texts: list[bytes], width: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with the same smallest hash in the concatenated texts.

    For each run: the text's number, the first window, the end of its windows, and the hash.
    """
    ends = np.cumsum([len(t) for t in texts])
    low = smallest_hashes(np.frombuffer(b"".join(texts), np.uint8), width)
    valid = np.ones(len(low) + 1, dtype=bool)
    valid[-1] = False
    for e in ends[:-1]:
        valid[e - width + 1 : e] = False
    new = valid[:-1].copy()
    new[1:] &= (low[1:] != low[:-1]) | ~valid[:-2]
    starts = np.flatnonzero(new)
    stops = np.flatnonzero(valid[:-1] & (np.r_[new[1:], True] | ~valid[1:])) + 1
    return np.searchsorted(ends, starts, side="right"), starts, stops, low[starts]


def by_bucket(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the hashes by bucket, the bounds of each bucket in that order, and the buckets."""
    place = (hashes % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(place, kind="stable")
    place = place[order]
    cuts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    return order, np.r_[cuts, len(place)], place[cuts]


def seed_keys(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32)


def seeds_by_bucket(owner: np.ndarray, hashes: np.ndarray, buckets: int) -> pa.RecordBatch:
    """``bucket``, ``docs`` (compressed: neighbours mostly have the same document or the next) and ``keys``."""
    import zstandard

    order, bounds, place = by_bucket(hashes, buckets)
    owner, keys, packer = owner[order], seed_keys(hashes)[order], zstandard.ZstdCompressor(level=1)
    parts = [slice(a, b) for a, b in zip(bounds[:-1], bounds[1:])]
    docs = pa.array([packer.compress(packed((owner[p],))) for p in parts], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(place), docs, pa.array([keys[p].tobytes() for p in parts], pa.binary())], ["bucket", "docs", "keys"])


def shared_seeds(docs: DataFrame, width: int, buckets: int) -> DataFrame:
    """``doc_id`` and ``_seeds``: the smallest hashes of its windows that another document has too.

    Windows without such a hash occur in one document only, so their text need not travel.
    """

    import zstandard

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for block in blocks((row for b in batches for row in zip(*[c.to_pylist() for c in b.columns])), width):
            part, _, _, hashes = seed_runs([b[-1] for b in block], width)
            held.append((np.array([b[0] for b in block], dtype=np.int64)[part], hashes))
            size += len(hashes)
            if size >= SEEDS_HELD:
                yield seeds_by_bucket(*map(np.concatenate, zip(*held)), buckets)
                held, size = [], 0
        if held:
            yield seeds_by_bucket(*map(np.concatenate, zip(*held)), buckets)

    def shared(table: pa.Table) -> pa.Table:
        sent = list(zip(table.column("docs").to_pylist(), table.column("keys").to_pylist()))
        owner = np.concatenate([unpacked(zstandard.decompress(d), 1, len(k) // 4)[0] for d, k in sent])
        keys = np.frombuffer(b"".join(k for _, k in sent), np.int32)
        order = np.argsort(keys, kind="stable")
        owner, keys = owner[order], keys[order]
        group = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        several = np.minimum.reduceat(owner, group) < np.maximum.reduceat(owner, group)
        several = np.repeat(several, np.diff(np.r_[group, len(keys)]))
        return pa.table({"doc_id": owner[several], "seed": keys[several]})

    sent = map_rows(docs.select("doc_id", "_text"), send, "bucket int, docs binary, keys binary")
    found = sent.groupBy("bucket").applyInArrow(shared, "doc_id bigint, seed int")
    return found.groupBy("doc_id").agg(F.collect_list("seed").alias("_seeds"))


def packed(columns: tuple[np.ndarray, ...]) -> bytes:
    """Document, mark and further numbers of pieces in text order, laid out so that they compress well."""
    table = np.stack(columns).astype(np.int64)
    table[:2] = np.diff(table[:2], axis=1, prepend=0)
    return table.view(np.uint8).reshape(len(table), -1, 8).transpose(0, 2, 1).tobytes()


def unpacked(data: bytes, rows: int, count: int) -> np.ndarray:
    table = np.frombuffer(data, np.uint8, rows * 8 * count).reshape(rows, 8, count).transpose(0, 2, 1)
    table = table.copy(order="C").view(np.int64).reshape(rows, count)
    table[:2] = np.cumsum(table[:2], axis=1)
    return table


def whole_text() -> Column:
    return F.coalesce("text", F.lit("")).alias("_text")


def with_id(docs: DataFrame, found: DataFrame, how: str = "inner") -> DataFrame:
    """``docs`` joined to what was found for their ids, which is then named ``_doc``."""
    return docs.join(found.withColumnRenamed("doc_id", "_doc"), F.col("doc_id").cast("bigint") == F.col("_doc"), how)


def copied_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``mark``, ``end`` (length in bytes) and ``first``, the smallest id with the very same text."""
    named = stored(docs.select("doc_id", F.col("_mark").alias("mark"), F.octet_length("_text").cast("long").alias("end"),
                               F.unhex(F.sha2("_text", 256)).alias("name")), "text-names")
    return named.join(named.groupBy("name").agg(F.min("doc_id").alias("first")), "name").drop("name")


def to_buckets(docs: DataFrame, seeds: DataFrame, width: int, buckets: int) -> DataFrame:
    """Rows of ``bucket`` and ``pieces``: the compressed pieces of one block of texts that hold a shared seed."""
    import zstandard

    def emit(block: list[tuple]) -> pa.RecordBatch:
        doc, mark, base = (np.array([b[i] for b in block], dtype=np.int64) for i in (0, 1, 3))
        texts = [b[-1] for b in block]
        text, begins = b"".join(texts), np.cumsum([0, *map(len, texts[:-1])])
        part, starts, stops, hashes = seed_runs(texts, width)
        wanted = np.concatenate([np.uint64(i << 32) | b[2].view(np.uint32).astype(np.uint64) for i, b in enumerate(block)])
        kept = np.isin((part.astype(np.uint64) << np.uint64(32)) | seed_keys(hashes), wanted)
        part, starts, stops, hashes = part[kept], starts[kept], stops[kept], hashes[kept]
        if not len(part):
            return pa.RecordBatch.from_arrays([pa.array([], pa.int32()), pa.array([], pa.binary())], ["bucket", "pieces"])
        order, bounds, place = by_bucket(hashes, buckets)
        part, starts, stops, key = part[order], starts[order], stops[order], seed_keys(hashes)[order].astype(np.int64)
        packer, blobs = zstandard.ZstdCompressor(level=1), []
        for a, b in zip(bounds[:-1], bounds[1:]):
            p = part[a:b]
            pieces = [text[s:e] for s, e in zip(starts[a:b].tolist(), (stops[a:b] + width - 1).tolist())]
            arrays = (doc[p], mark[p], starts[a:b] - begins[p] + base[p], stops[a:b] - starts[a:b], key[a:b])
            blobs.append(packer.compress(np.array([b - a], np.int64).tobytes() + packed(arrays) + b"".join(pieces)))
        return pa.RecordBatch.from_arrays([pa.array(place), pa.array(blobs, pa.binary())], ["bucket", "pieces"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            doc, mark, seeds, text = batch.columns[:4]
            ends, values = seeds.offsets.to_numpy(), seeds.values.to_numpy()
            for i, (d, m, t) in enumerate(zip(doc.to_pylist(), mark.to_pylist(), text.to_pylist())):
                yield d, m, values[ends[i] : ends[i + 1]], t

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(rows(batches), width):
            yield emit(block)

    # All columns come along: only then are these the very rows that are joined to their spans later, and shuffled once.
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text", "_mark")]
    found = with_id(docs, seeds).select(F.col("_doc").alias("doc_id"), "_mark", "_seeds", whole_text(), *others)
    return map_rows(found, run, "bucket int, pieces binary")


class ByteHashes:
    """Prefix polynomial hashes modulo 2 ** 64 of random codes for the bytes."""

    def __init__(self, data: np.ndarray):
        codes = np.random.default_rng(0).integers(1, 1 << 63, 256, dtype=np.uint64)
        self.power = np.cumprod(np.full(len(data) + 1, 0x9E3779B97F4A7C15, dtype=np.uint64))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes[data] * self.power[:-1])])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.power[len(self.power) - 1 - start]


def suffix_sort(text: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes at ``starts`` by their first ``width`` bytes, and whether each equals the one before it.

    Suffixes that meet an equal one in a merge leave the sort and follow it from then on, so many
    copies of few texts cost little more than the texts.
    """
    padded = np.concatenate([text, np.zeros(16, np.uint8)])
    words = leading_words(padded)
    head, tail = words[starts], words[starts + 8]
    order = np.lexsort((tail, head))
    head, tail = head[order], tail[order]
    first = np.flatnonzero(np.r_[True, (head[1:] != head[:-1]) | (tail[1:] != tail[:-1])])
    size = np.diff(np.r_[first, len(order)])
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    tied = np.repeat(size > 1, size)
    item, group = order[tied], np.repeat(first, size)[tied]
    run = np.flatnonzero(tied) - group
    leader = np.arange(len(order))
    hashes = ByteHashes(text)

    def precedes(a: np.ndarray, b: np.ndarray, or_same: np.ndarray) -> np.ndarray:
        a, b = starts[a], starts[b]
        out = or_same.copy()
        differ = np.flatnonzero(hashes.spans(a, a + width) != hashes.spans(b, b + width))
        a, b = a[differ], b[differ]
        shared = common_start(hashes, a, hashes, b, np.full(len(a), width - 1, dtype=np.int64))
        out[differ] = text[a + shared] < text[b + shared]
        return out

    while len(item):
        edge = np.flatnonzero(np.r_[True, (group[1:] != group[:-1]) | (run[1:] != run[:-1])])
        length = np.diff(np.r_[edge, len(item)])
        left = np.flatnonzero((group[edge[1:]] == group[edge[:-1]]) & (run[edge[:-1]] % 2 == 0))
        if not len(left):
            break
        other, count = edge.copy(), np.zeros_like(length)
        other[left], count[left] = edge[left + 1], length[left + 1]
        other[left + 1], count[left + 1] = edge[left], length[left]
        own = np.repeat(np.arange(len(edge)), length)
        low, high = other[own], (other + count)[own]
        while len(k := np.flatnonzero(low < high)):
            mid = (low[k] + high[k]) // 2
            before = precedes(item[mid], item[k], run[k] % 2 == 1)
            low[k], high[k] = np.where(before, mid + 1, low[k]), np.where(before, high[k], mid)
        to = np.minimum(edge, other)[own] + np.arange(len(item)) - edge[own] + low - other[own]
        merged, came = np.empty_like(item), np.empty_like(run)
        merged[to], came[to] = item, run
        item, run = merged, came // 2
        met = np.flatnonzero((group[1:] == group[:-1]) & (run[1:] == run[:-1]) & (came[1:] != came[:-1])) + 1
        a, b = starts[item[met - 1]], starts[item[met]]
        equal = hashes.spans(a, a + width) == hashes.spans(b, b + width)
        met, a, b = met[equal], a[equal], b[equal]
        window = np.arange(width)
        for i in range(0, len(met), 100_000):  # hashes can collide, bytes cannot
            part = slice(i, i + 100_000)
            equal = (text[a[part, None] + window] == text[b[part, None] + window]).all(axis=1)
            leader[item[met[part][equal]]] = item[met[part][equal] - 1]
        kept = leader[item] == item
        item, group, run = item[kept], group[kept], run[kept]
    if len(item):
        begin = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        rank[item] = group + np.arange(len(item)) - np.repeat(begin, np.diff(np.r_[begin, len(item)]))
    while (leader != (above := leader[leader])).any():
        leader = above
    rank = rank[leader]
    order = np.argsort(rank, kind="stable")
    return order, np.r_[False, rank[order[1:]] == rank[order[:-1]]]


def equal_windows(text: np.ndarray, starts: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """The class of equal windows that each window at ``starts`` is in; a start and the smallest ``first`` of each class."""
    order, same = suffix_sort(text, starts, width)
    heads = np.flatnonzero(~same)
    kind = np.empty(len(starts), dtype=np.int32)
    kind[order] = np.cumsum(~same) - 1
    return kind, starts[order[heads]], np.minimum.reduceat(first[order], heads)


def window_names(text: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """A hash of each whole window, to deal them out."""
    strings = smallest_hashes(text, SEED_BYTES)
    names = strings[starts + width - SEED_BYTES]
    for at in range(0, width - SEED_BYTES, SEED_BYTES):
        names = names * np.uint64(0x9E3779B97F4A7C15) + strings[starts + at]
    return names ^ (names >> np.uint64(32))


def seen_earlier(pieces: list[bytes], first: np.ndarray, width: int) -> list[np.ndarray]:
    """For each piece, which of its windows a piece with a smaller ``first`` document holds.

    Only a block of pieces is sorted at once. One window of each class then stands for its block, and
    those of all blocks are compared in parts, dealt out by hash. So a passage that very many texts
    share, or one that repeats itself at length, needs little more memory than its text.
    """
    sizes = np.array([len(p) for p in pieces])
    ends = np.cumsum(sizes)
    block = (ends - 1) // BLOCK_BYTES if ends[-1] > 2 * BLOCK_BYTES else np.zeros_like(ends)
    kinds, heads, least, names = [], [], [], []
    for own in np.split(np.arange(len(pieces)), np.flatnonzero(np.diff(block)) + 1):
        text = np.frombuffer(b"".join(pieces[own[0] : own[-1] + 1]), np.uint8)
        windows = sizes[own] - width + 1
        skipped = np.arange(len(own)) * (width - 1)  # the last bytes of a piece start no window
        starts = np.arange(windows.sum()) + np.repeat(skipped, windows)
        kind, head, low = equal_windows(text, starts, np.repeat(first[own], windows), width)
        kinds.append(kind + sum(map(len, heads)))
        names.append(window_names(text, head, width) if block[-1] else head)
        heads.append(head + ends[own[0]] - sizes[own[0]])
        least.append(low)
    head, low, name = map(np.concatenate, (heads, least, names))
    if len(heads) > 1:
        text = np.frombuffer(b"".join(pieces), np.uint8)
        part = name % np.uint64(len(head) // WINDOWS_COMPARED + 1)
        order = np.argsort(part, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
            data = text[head[own][:, None] + np.arange(width)].ravel()
            kind, _, lowest = equal_windows(data, np.arange(len(own)) * width, low[own], width)
            low[own] = lowest[kind]
    windows = sizes - width + 1
    found = np.concatenate([low[kind] for kind in kinds]) < np.repeat(first, windows)
    return np.split(found, np.cumsum(windows)[:-1])


def repeated_spans(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``mark``, ``start``, ``end`` of runs of windows that an earlier document holds."""
    import zstandard

    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = ["doc_id", "mark", "start", "end"]

    def run(table: pa.Table) -> pa.Table:
        columns, pieces = [[] for _ in range(5)], []
        for blob in table.column("pieces"):
            data = zstandard.decompress(blob.as_buffer())
            n = int(np.frombuffer(data, np.int64, 1)[0])
            arrays = unpacked(data[8 : 8 + 40 * n], 5, n)
            for kept, x in zip(columns, arrays):
                kept.append(x)
            ends = 8 + 40 * n + np.cumsum(arrays[3] + width - 1)
            pieces += [data[s:e] for s, e in zip(np.r_[8 + 40 * n, ends[:-1]].tolist(), ends.tolist())]
        doc, mark, start, count, key = map(np.concatenate, columns)
        known: dict[bytes, int] = {}
        code = np.array([known.setdefault(p, len(known)) for p in pieces])
        del pieces
        distinct = list(known)
        known.clear()
        first = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(first, code, doc)
        whole = doc > first[code]
        out = [np.stack([doc[whole], mark[whole], start[whole], (start + count + width - 1)[whole]])]
        keys = np.zeros(len(distinct), np.int64)
        keys[code] = key
        order = np.argsort(keys, kind="stable")
        sizes = np.array([len(p) for p in distinct])[order]
        cuts = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]])
        groups = [g for g in np.split(order, cuts[1:]) if len(g) > 1]
        flagged: dict[int, np.ndarray] = {}
        held, size = [], 0
        for i, g in enumerate(groups):
            held.append(g)
            size += sum(len(distinct[j]) for j in g)
            if size >= BLOCK_BYTES or i == len(groups) - 1:
                own = np.concatenate(held)
                for j, found in zip(own.tolist(), seen_earlier([distinct[j] for j in own], first[own], width)):
                    if found.any():
                        flagged[j] = found
                held, size = [], 0
        partly = np.zeros(len(distinct), dtype=bool)
        partly[list(flagged)] = True
        rows = []
        for e in np.flatnonzero(~whole & partly[code]).tolist():
            edge = np.flatnonzero(np.diff(np.r_[False, flagged[int(code[e])], False].astype(np.int8)))
            rows += [(doc[e], mark[e], start[e] + a, start[e] + b + width - 1) for a, b in zip(edge[::2], edge[1::2])]
        if rows:
            out.append(np.array(rows, dtype=np.int64).T)
        return pa.table([pa.array(c) for c in np.concatenate(out, axis=1)], names=names)

    named = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "_mark", whole_text())
    texts = stored(copied_texts(named), "copies")
    copies = texts.where((F.col("doc_id") > F.col("first")) & (F.col("end") >= width))
    seeds = shared_seeds(named, width, buckets).join(texts.where("doc_id = first"), "doc_id", "left_semi")
    found = to_buckets(docs, seeds, width, buckets).groupBy("bucket")
    return found.applyInArrow(run, "doc_id bigint, mark bigint, start bigint, end bigint").unionByName(
        copies.select("doc_id", "mark", F.lit(0).cast("long").alias("start"), "end")
    )


def remove_repeats(docs: DataFrame, width: int = 50) -> DataFrame:
    """Every row of ``docs`` with ``kept`` (its remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte goes if a ``width``-byte string over it also starts in a document with a smaller
    ``doc_id``. Rows with the same id never remove each other's bytes. Null text counts as empty; a
    row without an id keeps its text and removes nothing. Every action on the result searches anew,
    so store it if it is read more than once.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    own = docs.where("doc_id IS NOT NULL").withColumn("_mark", F.crc32(F.coalesce("text", F.lit(""))))
    spans = repeated_spans(own, width).groupBy("doc_id").agg(F.collect_list(F.struct("mark", "start", "end")).alias("_spans"))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    joined = with_id(own, spans, "left").select(*columns, whole_text(), F.expr("filter(_spans, x -> x.mark = _mark)").alias("_spans"))
    nameless = docs.where("doc_id IS NULL").select(*columns, whole_text(), F.lit(None).cast(joined.schema["_spans"].dataType))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, found = batch.column(batch.num_columns - 2).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()
            rows = []
            for t, spans in zip(text, found):
                data, at, kept, removed, runs, last = t.encode(), 0, [], 0, 0, -1
                for s, e in sorted((x["start"], x["end"]) for x in spans or []):
                    runs += s > last
                    if s > at:
                        kept.append(data[at:s])
                    removed += max(0, e - max(s, at))
                    at = last = max(at, e)
                rows.append((b"".join([*kept, data[at:]]), len(data), removed, runs))
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
            made = [pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *made], [*batch.schema.names[:-2], "kept", "n_bytes", "n_removed", "n_spans"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    # In this order: Spark keeps needless aliases in the first part of a union, and with them would shuffle the texts again.
    return map_rows(nameless.union(joined), cut, f"{schema}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
