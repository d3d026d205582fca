"""Language identification with string kernels.

Two texts are as alike as the sets of character n-grams (one to four characters) that
they hold: the blended-spectrum presence kernel, normalised. A kernel ridge regression,
one against the rest for each language, is fitted on Nystrom landmarks. The kernel is an
inner product of presence vectors, so landmarks and weights fold into one matrix and a
batch of texts is scored by one product with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.common import map_rows

FEATURES = 1 << 13
BLOCK_CHARS = 1 << 20


def presence(texts: list[str | None]) -> np.ndarray:
    """One row for each text: which hashed n-grams it holds (letters and their gaps, lower case)."""
    out = np.zeros((len(texts), FEATURES), dtype=bool)
    for row, text in zip(out, texts):
        for at in range(0, len(text or ""), BLOCK_CHARS):
            part = text[max(0, at - 3) : at + BLOCK_CHARS].lower()
            codes = np.frombuffer(part.encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint64)
            codes = np.where(codes < 65, np.uint64(32), codes)
            gram = np.zeros(len(codes), dtype=np.uint64)
            for n in range(1, min(4, len(codes)) + 1):
                gram = gram[: len(codes) - n + 1] * np.uint64(0x100000001B3) + codes[n - 1 :] + np.uint64(n == 1)
                row[((gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(51)).astype(np.int64)] = True
    return out


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def fit(labelled: DataFrame, per_language: int = 400, landmarks: int = 300, ridge: float = 0.1) -> tuple[list[str], np.ndarray]:
    """Languages and the matrix that scores presence vectors.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``. At most ``per_language`` texts of each
    language are used, those with the smallest hashes of their id, so hot languages do not
    crowd out rare ones. Only their presence bits (one kilobyte each) reach the driver.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    usable = labelled.where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
    chosen = usable.select("doc_id", "lang").withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_language)
    sample = usable.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi").select("lang", "text")

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = np.packbits(presence(batch.column(1).to_pylist()), axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x.tobytes() for x in packed], pa.binary())], ["lang", "bits"])

    rows = sorted((r[0], bytes(r[1])) for r in map_rows(sample, bits, "lang string, bits binary").collect())
    names = sorted({r[0] for r in rows})
    if not rows:
        return [], np.zeros((FEATURES, 0), dtype=np.float32)
    x = unit(np.unpackbits(np.frombuffer(b"".join(r[1] for r in rows), np.uint8).reshape(len(rows), -1), axis=1))
    y = np.array([[1.0 if r[0] == n else -1.0 for n in names] for r in rows])
    marks = x[np.random.default_rng(0).permutation(len(x))[:landmarks]]
    k = (x @ marks.T).astype(np.float64)
    inner = (marks @ marks.T).astype(np.float64)
    weights = np.linalg.lstsq(k.T @ k + ridge * inner + 1e-6 * np.eye(len(marks)), k.T @ y, rcond=None)[0]
    return names, (marks.T @ weights).astype(np.float32)


def identify(docs: DataFrame, names: list[str], matrix: np.ndarray) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) for every whole text.

    Null text and text without a letter give ``und`` and 0; so does a model without languages.
    The model is bounded (features times languages) and goes to the workers with the task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
            scores = unit(presence(texts)) @ matrix
            lettered = [bool(names) and any(map(str.isalpha, t or "")) for t in texts]
            best = scores.argmax(axis=1) if names else np.zeros(len(texts), int)
            share = np.clip((scores.max(axis=1) + 1) / 2, 0, 1) if names else np.zeros(len(texts))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([names[b] if ok else "und" for b, ok in zip(best, lettered)], pa.string()),
                 pa.array([float(s) if ok else 0.0 for s, ok in zip(share, lettered)], pa.float64())],
                [*batch.schema.names, "lang_pred", "score"],
            )

    docs = docs.drop("lang_pred", "score")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return map_rows(docs, run, f"{schema}, lang_pred string, score double")
