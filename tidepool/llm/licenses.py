"""License statements found by MinHash over overlapping text windows.

Windows as long as a template slide over each text by a quarter of their length. MinHash
bands of a window retrieve templates, and the share of the template's word shingles that
stands in and beside the window decides. With 16 bands of two hashes, a window that holds
0.8 of a template is retrieved with a probability over 0.999. Everything runs as DataFrame
expressions.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BANDS = 16
CONTAINMENT = 0.8

# Full texts, named by their SPDX identifier.
TEXTS = Path(__file__).with_name("license_texts")

# Short statements by which texts declare their license.
STATEMENTS = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}

GNU = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by"
    " the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
COMMONS = "This work is licensed under a Creative Commons Attribution-{} 4.0 International License."

# Other common statements, and the notices that licenses ask for in each file.
NOTICES = [
    ("AGPL-3.0", "This program " + GNU.format("Affero General Public License", "3")),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", COMMONS.format("NonCommercial")),
    ("CC-BY-NC-ND-4.0", COMMONS.format("NonCommercial-NoDerivatives")),
    ("CC-BY-NC-SA-4.0", COMMONS.format("NonCommercial-ShareAlike")),
    ("CC-BY-ND-4.0", COMMONS.format("NoDerivatives")),
    ("CC-BY-SA-4.0", COMMONS.format("ShareAlike")),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("GPL-2.0", "This program " + GNU.format("General Public License", "2")),
    ("GPL-3.0", "This program " + GNU.format("General Public License", "3")),
    ("LGPL-2.1", "This library " + GNU.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", "This library " + GNU.format("Lesser General Public License", "3")),
    ("MIT", "Licensed under the MIT License."),
]


def statements(spark: SparkSession) -> DataFrame:
    """``license`` and ``text`` of short statements, notices and full license texts."""
    full = [(path.stem, path.read_text("utf-8")) for path in TEXTS.glob("*.txt")]
    return spark.createDataFrame(sorted([*STATEMENTS.items(), *NOTICES, *full]), "license string, text string")


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def shingles(tokens: str, make: str) -> Column:
    """``make`` (an SQL function) of every five words of the array column ``tokens``."""
    parts = ", ".join(f"{tokens}[i + {k}]" for k in range(SHINGLE_WORDS))
    return F.expr(
        f"CASE WHEN size({tokens}) >= {SHINGLE_WORDS} THEN transform(sequence(0, size({tokens}) - {SHINGLE_WORDS}), i -> {make}({parts})) END"
    )


def once(value: Column) -> Column:
    """``value`` computed once a row: a generated column is not copied into the lambdas that use it."""
    return F.explode(F.array(value))


def bands(hashes: str) -> Column:
    """One key for each band of the MinHash signature of the array column ``hashes``."""
    least = lambda k: f"array_min(transform({hashes}, x -> xxhash64(x, {k})))"
    return F.expr(f"array({', '.join(f'xxhash64({b}, {least(2 * b)}, {least(2 * b + 1)})' for b in range(BANDS))})")


def differences(known: list[tuple[str, set[int]]]) -> list[list[list[int]]]:
    """For each template, what sets it apart from each similar one of another license.

    A notice of one version holds nearly all of another version's; only these shingles tell which it is.
    """
    return [
        [sorted(own - other) for name, other in known if name != license and own - other and 2 * len(own & other) >= len(own)]
        for license, own in known
    ]


def scan(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """``doc_id``, ``license``, ``word`` (of the first match) and ``containment`` (0.8 to 1).

    One row for each document and license that its text states. ``templates`` (``license``,
    ``text`` of five words or more; a license can have several) is small reference data: its rows
    reach the driver and are broadcast. Null, empty and shorter texts match nothing; repeated rows
    count once.
    """
    spark = docs.sparkSession
    rows = templates.select("license", once(words(F.col("text"))).alias("t")).where(f"size(t) >= {SHINGLE_WORDS}").select("license", shingles("t", "xxhash64")).collect()
    apart = differences([(r[0], set(r[1])) for r in rows])
    known = spark.createDataFrame([(i, r[0], r[1], a) for i, (r, a) in enumerate(zip(rows, apart))], "template int, license string, own array<bigint>, apart array<array<bigint>>")
    vocabulary = ", ".join(f"{h}L" for h in sorted({h for r in rows for h in r[1]})) or "NULL"
    lengths = ", ".join(map(str, sorted({len(r[1]) for r in rows})))
    hashed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), once(words(F.col("text"))).alias("w"))
    hashed = hashed.select("doc_id", once(shingles("w", "xxhash64")).alias("h")).where("h IS NOT NULL")
    hashed = hashed.select("doc_id", "h", once(F.expr(f"transform(h, x -> coalesce(x IN ({vocabulary}), false))")).alias("hit"))
    # A window with less than a quarter of its shingles from templates holds no template of its length.
    hashed = hashed.select("doc_id", "h", "hit", F.expr("size(filter(hit, x -> x))").alias("hits")).where("hits > 0")
    spans = F.expr(
        f"filter(flatten(transform(filter(CAST(array({lengths}) AS array<int>), n -> n <= 4 * hits), n -> transform("
        "sequence(0, greatest(0, size(h) - n + greatest(1, n DIV 4) - 1), greatest(1, n DIV 4)), s -> struct(CAST(s AS int) AS at, n AS n)))),"
        " s -> 4 * size(filter(slice(hit, s.at + 1, s.n), x -> x)) >= s.n)"
    )
    windows = hashed.select("doc_id", "h", F.explode(spans).alias("s"))
    windows = windows.select("doc_id", F.expr("greatest(0, s.at - s.n)").alias("word"), "h", "s", once(F.expr("slice(h, s.at + 1, s.n)")).alias("part"))
    near = windows.select("doc_id", "word", once(F.expr("slice(h, word + 1, 3 * s.n)")).alias("v"), F.explode(bands("part")).alias("band"))
    keys = F.broadcast(known.select("template", F.explode(bands("own")).alias("band")))
    # Windows of several lengths start at one word; each excerpt counts, however many bands it shares.
    found = near.join(keys, "band").withColumn("excerpt", F.xxhash64("v")).dropDuplicates(["doc_id", "template", "word", "excerpt"])
    found = found.join(F.broadcast(known), "template").where("forall(apart, x -> 2 * size(array_intersect(x, v)) >= size(x))")
    share = F.size(F.array_intersect("own", "v")) / F.size(F.array_distinct("own"))
    return found.withColumn("containment", share).where(F.col("containment") >= CONTAINMENT).groupBy("doc_id", "license").agg(
        F.min("word").alias("word"), F.max("containment").alias("containment")
    )
