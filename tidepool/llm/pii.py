"""Personal data: fixed patterns, then contextual patterns bootstrapped from what those find.

E-mail addresses, IP addresses, card numbers and phone numbers found by their form are seeds.
The words before a seed are a lexical pattern. Spark scores the graph of patterns and
instances in rounds: a pattern is as good as the instances it precedes, an unseen identifier as
good as the best pattern accepted before. Patterns of high confidence then mark identifiers that have no
standard form, such as a local phone number after words that elsewhere precede phone numbers.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.common import map_rows, stored

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IDENTIFIER = re.compile(r"[0-9@]")
GROUP = re.compile(r"[ ./-]?(?:\([0-9]++\)|[0-9]++)(?![\w@%]|[:,]\w)")
MOST_DIGITS = 19  # of a card number, the longest kind
ROUNDS = 3
CONFIDENCE = 0.9
MENTIONS = "array<struct<kind: string, start: int, end: int, surface: string, before: string, form: string>>"


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of a local part, ``@`` and a dotted domain; every ``@`` is looked at once."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and (text[start - 1] in "._%+-" or text[start - 1].isascii() and text[start - 1].isalnum()):
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
            free = found.end()
        at = text.find("@", max(at + 1, free))


def known_forms(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of everything with a standard form, ordered by start, then kind."""
    if not IDENTIFIER.search(text):
        return []
    out = [("email", *x) for x in emails(text)]
    small = lambda part: len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
    out += [("ip", *m.span()) for m in ADDRESS.finditer(text) if all(map(small, m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    if "+" in text:
        out += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(out, key=lambda x: (x[1], KINDS.index(x[0])))


def whole_number(text: str, start: int, end: int, stop: int) -> tuple[int, int]:
    """The span with the digit groups that continue its number, as in ``(020) 7946 0958``."""
    for first in range(start - (text[start - 1 : start] == "("), start + 1):
        last, digits = first + (text[first] == "+"), 0
        while (m := GROUP.match(text, last, stop)) and (digits := digits + sum(map(str.isdigit, m[0]))) <= MOST_DIGITS:
            last = m.end()
        if last > end + 1:
            return first, last
    return start, end


def mentions(text: str) -> list[tuple]:
    """Known entities, and other tokens with a digit or ``@`` as candidates (kind null), with their context."""
    found = known_forms(text)
    spans, taken = [(k, s, e) for k, s, e in found], sorted((s, e) for _, s, e in found)
    at, i = 0, 0
    while m := IDENTIFIER.search(text, at):
        start = end = m.start()
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if i < len(taken) and taken[i][0] <= start:
            at = taken[i][1]
            continue
        while start > at and not text[start - 1].isspace():
            start -= 1
        stop = taken[i][0] if i < len(taken) else len(text)
        while end < stop and not text[end].isspace():
            end += 1
        at = end
        token = text[start:end]
        start += len(token) - len(token.lstrip("\"'([{<,;:=*"))
        end -= len(token) - len(token.rstrip("\"')]}>,;:.!?*"))
        if start <= m.start() < end:
            start, end = whole_number(text, start, end, stop)
            at = max(at, end)
            spans.append((None, start, end))
    out = []
    for kind, start, end in spans:
        before = " ".join(re.findall(r"\w+", text[max(0, start - 80) : start].lower())[-3:])
        surface = text[start:end]
        out.append((kind, start, end, surface if len(surface) <= 100 else hashlib.sha256(surface.encode()).hexdigest(), before, "address" if "@" in surface else "number"))
    return out


def confident_patterns(found: DataFrame) -> DataFrame:
    """``before``, ``form``, ``as_kind`` of the patterns that identify a kind with high confidence.

    ``found`` has one row for each mention. A pattern needs three different instances, and counts the
    candidates that it also precedes against itself until other patterns vouch for them. Only patterns
    accepted in an earlier round vouch, and their worth stays as it was then, so no pattern raises its
    own worth, neither directly nor through others.
    """
    edges = stored(found.where("before <> ''").groupBy("surface", "before", "form").agg(F.max("kind").alias("kind")), "mentions")
    seeds = edges.where("kind IS NOT NULL").select("before", "form", F.col("kind").alias("as_kind")).distinct()
    graph = edges.join(seeds, ["before", "form"]).withColumn("sure", (F.coalesce(F.col("kind"), F.lit("")) == F.col("as_kind")).cast("double"))
    accepted = []
    for _ in range(ROUNDS):
        patterns = graph.groupBy("before", "form", "as_kind").agg((F.sum("sure") / (F.count("*") + 0.2)).alias("worth"), F.count("*").alias("n"))
        patterns = stored(patterns.where((F.col("n") >= 3) & (F.col("worth") >= CONFIDENCE)), "patterns")
        accepted.append(patterns)
        if len(accepted) < ROUNDS:
            vouched = graph.where("kind IS NULL").join(patterns, ["before", "form", "as_kind"]).groupBy("surface", "as_kind").agg(F.max("worth").alias("worth"))
            graph = graph.join(patterns, ["before", "form", "as_kind"], "left_anti").join(vouched, ["surface", "as_kind"], "left").withColumn(
                "sure", F.when(F.col("kind").isNull(), F.greatest("sure", "worth")).otherwise(F.col("sure"))
            )
            graph = stored(graph.drop("worth"), "graph")
    return functools.reduce(DataFrame.union, accepted).groupBy("before", "form").agg(F.max_by("as_kind", F.struct("worth", "as_kind")).alias("as_kind"))


def find(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with ``base`` and ``entities``: arrays of ``start``, ``kind``, ``end``.

    Offsets count code points; ``base`` holds the standard forms, ``entities`` also what the learned
    patterns add. Null and empty texts have empty arrays.
    """
    docs = docs.drop("base", "entities", "_row", "_found")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[dict(zip(("kind", "start", "end", "surface", "before", "form"), x)) for x in mentions(t or "")] for t in batch.column(batch.schema.get_field_index("text")).to_pylist()]
            kind = pa.list_(pa.struct([(n, pa.int32() if n in ("start", "end") else pa.string()) for n in ("kind", "start", "end", "surface", "before", "form")]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, kind)], [*batch.schema.names, "_found"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    scanned = stored(map_rows(docs, run, f"{schema}, _found {MENTIONS}").withColumn("_row", F.monotonically_increasing_id()), "scanned")
    each = scanned.where("size(_found) > 0").select("_row", F.inline("_found"))
    more = each.where("kind IS NULL").join(confident_patterns(each), ["before", "form"])
    more = more.groupBy(F.col("_row").alias("_r")).agg(F.collect_list(F.struct("start", F.col("as_kind").alias("kind"), "end")).alias("_more"))
    base = F.expr("transform(filter(_found, x -> x.kind IS NOT NULL), x -> struct(x.start AS start, x.kind AS kind, x.end AS end))")
    order = "CASE {0}.kind " + " ".join(f"WHEN '{k}' THEN {i}" for i, k in enumerate(KINDS)) + " END"
    compare = f"(a, b) -> CASE WHEN a.start <> b.start THEN a.start - b.start ELSE {order.format('a')} - {order.format('b')} END"
    return scanned.join(more, scanned["_row"] == F.col("_r"), "left").withColumn("base", base).withColumn(
        "entities", F.expr(f"array_sort(concat(base, coalesce(_more, array())), {compare})")
    ).select(*[F.col(f"`{c}`") for c in docs.columns], "base", "entities")


def joined_spans(column: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.expr(f"array_join(transform({column}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')")


def masked(text: str, entities: str) -> Column:
    """``text`` with each entity replaced by its kind in angle brackets; overlapping ones become one."""
    step = (
        f"aggregate({entities}, struct(CAST('' AS string) AS done, 0 AS at), (s, x) -> struct("
        f"CASE WHEN x.start >= s.at THEN concat(s.done, substring({text}, s.at + 1, x.start - s.at), '<', x.kind, '>') ELSE s.done END AS done,"
        f" greatest(s.at, x.end) AS at), s -> concat(s.done, substring({text}, s.at + 1)))"
    )
    return F.expr(f"CASE WHEN size({entities}) = 0 THEN {text} ELSE {step} END")
