"""BPE encoding by tree concatenation, and decoding.

A long text is encoded in halves, down to leaves, and the halves are concatenated. A cut
can fall inside an unsplit run (text without white space), so the tokens around each join
are encoded again in a growing window until the window's outer tokens equal those of
both sides. A token sequence in which every adjacent pair is as BPE would leave it is the
BPE encoding, so agreement on both sides makes the joined sequence exact.

Leaves look up each white-space separated piece in a bounded cache; the tokenizer itself
runs only for pieces that are not in it.
"""

from __future__ import annotations

import functools
import os
import re
import string
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidepool.llm.common import map_rows

LEAF_CHARS = 4096
RUN_CHARS = 256
CACHE_PIECES = 1_000_000
# Unicode white space; Python's own split() also takes U+001C to U+001F, which are ordinary text here.
SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")
SEPARATORS = re.compile("[\x1c-\x1f]")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class TreeEncoder:
    """Encodes and decodes with one tokenizer file; ids are little-endian unsigned 32-bit."""

    def __init__(self, path: str, leaf_chars: int = LEAF_CHARS, run_chars: int = RUN_CHARS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.leaf_chars, self.run_chars = leaf_chars, run_chars
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.longest_special = max(map(len, self.special), default=1)
        size = self.tokenizer.get_vocab_size()
        self.tokens = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        self.closing = np.array([t.endswith("</w>") for t in self.tokens])
        self.cache: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if len(text) <= self.leaf_chars:
            return self._leaf(text)
        mid = len(text) // 2
        left, right = self.encode(text[:mid]), self.encode(text[mid:])
        start, end = self._run_around(text, mid)
        if start == mid or end == mid:
            return left + right
        head, tail = self._piece(text[start:mid]), self._piece(text[mid:end])
        return left[: len(left) - len(head)] + self._piece(text[start:end]) + right[len(tail):]

    def decode(self, ids: bytes) -> str:
        table = self.tokens
        return " ".join([table[i] for i in np.frombuffer(ids, "<u4").tolist()])

    def _leaf(self, text: str) -> bytes:
        pieces = SPACE.split(text) if SEPARATORS.search(text) else text.split()
        known = self.cache.__getitem__
        try:
            return b"".join(map(known, pieces))
        except KeyError:
            self._learn({p for p in pieces if p not in self.cache})
            return b"".join([self.cache.get(p) or self._piece(p) for p in pieces])

    def _learn(self, pieces: set[str]) -> None:
        """Adds short pieces to the cache, with one call for all words and one for the rest.

        Marks after a word never share a token with it, so the word is encoded once for all of them.
        """
        short = [p for p in pieces if p and len(p) <= self.run_chars]
        if len(self.cache) + 2 * len(short) > CACHE_PIECES:
            self.cache.clear()
        words = {p: p.rstrip(string.punctuation) for p in short}
        letters = {w for w in words.values() if w.lower().isalpha()}  # some lower-case forms hold marks
        self._learn_words([w for w in letters if w not in self.cache])
        rest = []
        for piece, word in words.items():
            ids = self.cache.get(word) if word in letters else None
            if ids is None:
                rest.append(piece)
            elif piece != word:
                self.cache[piece] = ids + self._piece(piece[len(word):])
        for piece, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.cache[piece] = array("I", found.ids).tobytes()

    def _learn_words(self, words: list[str]) -> None:
        """Encodes words as one text and cuts its ids after the tokens that end a word."""
        if words:
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, dtype="<u4")
            ends = (np.flatnonzero(self.closing[ids]) + 1) * 4
            if len(ends) == len(words):  # else each goes through the tokenizer alone
                data, ends = ids.tobytes(), ends.tolist()
                self.cache.update(zip(words, map(data.__getitem__, map(slice, [0, *ends], ends))))

    def _piece(self, run: str) -> bytes:
        if not run:
            return b""
        ids = self.cache.get(run)
        if ids is None:
            ids = self._run(run)[0].astype("<u4").tobytes()
            if len(run) <= self.run_chars:
                if len(self.cache) >= CACHE_PIECES:
                    self.cache.clear()
                self.cache[run] = ids
        return ids

    @staticmethod
    def _run_around(text: str, mid: int) -> tuple[int, int]:
        """Bounds of the text without white space that holds the cut."""
        width, after = 64, SPACE.search(text, mid)
        end = after.start() if after else len(text)
        while True:
            low = max(0, mid - width)
            ends = [m.end() for m in SPACE.finditer(text, low, mid)]
            if ends or not low:
                return (ends[-1] if ends else 0), end
            width *= 4

    def _direct(self, run: str) -> tuple[np.ndarray, np.ndarray]:
        found = self.tokenizer.encode(run, add_special_tokens=False)
        return np.array(found.ids, dtype=np.int64), np.array(found.offsets, dtype=np.int64).reshape(-1, 2)

    def _run(self, run: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids and character bounds of text without white space, by halves and windows."""
        if len(run) <= self.run_chars:
            return self._direct(run)
        mid = len(run) // 2
        (left, at), (right, to) = self._run(run[:mid]), self._run(run[mid:])
        to = to + mid
        width = max(16, 2 * self.longest_special)
        while True:
            i = max(0, int(np.searchsorted(at[:, 0], mid - width, side="right")) - 1)
            j = min(len(right) - 1, int(np.searchsorted(to[:, 1], mid + width)))
            start, end = (0 if i == 0 else int(at[i, 0])), (len(run) if j == len(right) - 1 else int(to[j, 1]))
            ids, bounds = self._direct(run[start:end])
            bounds = bounds + start
            same = lambda a, b, x, y: len(a) == len(x) and (a == x).all() and (b == y).all()
            if (i == 0 or same(ids[:2], bounds[:2], left[i : i + 2], at[i : i + 2])) and (
                j == len(right) - 1 or same(ids[-2:], bounds[-2:], right[max(0, j - 1) : j + 1], to[max(0, j - 1) : j + 1])
            ):
                return np.concatenate([left[:i], ids, right[j + 1 :]]), np.concatenate([at[:i], bounds, to[j + 1 :]])
            width *= 2


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TreeEncoder:
    """One encoder for each Python worker and file."""
    return TreeEncoder(path)


def encode_documents(docs: DataFrame, tokenizer: str, decode: bool = False) -> DataFrame:
    """``doc_id``, ``ids`` (binary, four bytes an id) and, if asked, ``decoded`` for every row.

    Null text is encoded as empty text. Repeated rows and ids stay. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        for batch in batches:
            ids = [own.encode(t or "") for t in batch.column(1).to_pylist()]
            columns = [batch.column(0), pa.array(ids, pa.binary())]
            if decode:
                columns.append(pa.array([own.decode(x) for x in ids], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"][: len(columns)])

    schema = "doc_id bigint, ids binary" + ", decoded string" * decode
    return map_rows(docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text"), run, schema)
