"""Inline tables and generated rows.

``from_rows`` is for small fixed inputs such as rule or label tables; it adds
nothing that grows with data. ``generate_sequence`` and ``generate_table`` build
rows from ``spark.range`` so they are produced in parallel by the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def from_rows(spark: SparkSession, rows: list[tuple], schema: str, seq: bool = False) -> DataFrame:
    """An inline table; with ``seq`` a ``seq`` column numbers rows in the order given."""
    if seq:
        rows = [tuple(r) + (i,) for i, r in enumerate(rows, 1)]
        schema = f"{schema}, seq BIGINT"
    return spark.createDataFrame(rows, schema)


def generate_sequence(spark: SparkSession, n: int, rate_per_second: int | None = None, partitions: int | None = None) -> DataFrame:
    """Rows ``id = 0 .. n-1`` (batch), or a rate source emitting ``rate_per_second`` (stream)."""
    if rate_per_second is not None:
        return (
            spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", rate_per_second)
            .load()
            .withColumnRenamed("value", "id")
        )
    return spark.range(0, n, 1, partitions)


def generate_table(spark: SparkSession, n: int, fields: dict[str, dict], seed: int = 0) -> DataFrame:
    """Deterministic pseudo-random rows.

    Each field is ``{"kind": "sequence", "start": a}``, ``{"kind": "int", "min": a, "max": b}``
    or ``{"kind": "string", "length": k}``; random values derive from an ``xxhash64`` of
    the seed, field name and row id, so a rerun gives the same rows.
    """
    base = spark.range(0, n)
    cols = []
    for name, spec in fields.items():
        h = F.xxhash64(F.lit(seed), F.lit(name), F.col("id"))
        kind = spec["kind"]
        if kind == "sequence":
            cols.append((F.col("id") + F.lit(spec.get("start", 1))).alias(name))
        elif kind == "int":
            lo, hi = spec["min"], spec["max"]
            cols.append((F.lit(lo) + F.pmod(h, F.lit(hi - lo + 1))).cast("int").alias(name))
        elif kind == "string":
            length = spec["length"]
            text = F.concat(*[F.hex(F.xxhash64(F.lit(seed), F.lit(name), F.col("id"), F.lit(i))) for i in range(length // 16 + 1)])
            cols.append(F.lower(F.substring(text, 1, length)).alias(name))
        else:
            raise ValueError(kind)
    return base.select(*cols)
