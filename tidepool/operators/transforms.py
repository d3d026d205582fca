"""Row-level operators: projection, filters, routing, alerts, deduplication, placement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def project(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select columns or expressions (SQL text allowed)."""
    return df.select(*[F.expr(c) if isinstance(c, str) and not c.isidentifier() else c for c in columns])


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep rows where the predicate is true (null counts as false); pushed to the scan."""
    return df.where(F.expr(predicate) if isinstance(predicate, str) else predicate)


def filter_text(df: DataFrame, col: str, contains: str | None = None, prefix: str | None = None) -> DataFrame:
    """Case-sensitive substring and prefix tests on a text column."""
    cond = F.lit(True)
    if contains is not None:
        cond = cond & F.col(col).contains(contains)
    if prefix is not None:
        cond = cond & F.col(col).startswith(prefix)
    return df.where(cond)


def first_per_key(df: DataFrame, key: str, order: str, unique_order: bool = True) -> DataFrame:
    """One row per ``key``: the one with the smallest ``order`` (e.g. a redelivery filter).

    With a unique ``order`` (the default), the smallest order per key is a fixed-width
    hash aggregate and the rows are kept by a semi-join on ``(key, order)``; filters
    applied afterwards still see the first copy, because the minimum is taken over all
    rows. Otherwise a ``min_by`` of the whole row is used.
    """
    if unique_order:
        firsts = df.groupBy(key).agg(F.min(order).alias("_first")).withColumnRenamed(key, "_key")
        cond = df[key].eqNullSafe(firsts["_key"]) & (df[order] == firsts["_first"])
        return df.join(firsts, cond, "left_semi")
    picked = df.groupBy(key).agg(F.min_by(F.struct(*df.columns), F.col(order)).alias("_row"))
    return picked.select("_row.*")


def route(df: DataFrame, routes: dict[str, Column], first_match: bool = False, name: str = "route") -> DataFrame:
    """Tag rows with the routes whose predicate holds.

    Independent routes give one row per matching route; with ``first_match`` the
    first matching route wins and other rows get none. Rows matching nothing
    are not returned; the main output is ``df`` itself.
    """
    if first_match:
        chain = None
        for r, cond in routes.items():
            chain = F.when(cond, F.lit(r)) if chain is None else chain.when(cond, F.lit(r))
        return df.withColumn(name, chain).where(F.col(name).isNotNull())
    tags = F.filter(
        F.array(*[F.when(cond, F.lit(r)) for r, cond in routes.items()]), lambda x: x.isNotNull()
    )
    return df.withColumn(name, F.explode(tags))


def split_routes(df: DataFrame, routes: dict[str, Column]) -> dict[str, DataFrame]:
    """A frame per route plus ``main`` with every row (a side-output split)."""
    out = {"main": df}
    for r, cond in routes.items():
        out[r] = df.where(cond)
    return out


def threshold_alerts(df: DataFrame, value: str, limit: float, columns: list[str]) -> DataFrame:
    """Rows whose ``value`` exceeds ``limit`` (nulls never alert)."""
    return df.where(F.col(value) > F.lit(limit)).select(*columns)


def tap_alerts(df: DataFrame, predicate: Column, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Pass every row on unchanged, and return the warnings as a second frame."""
    return df, df.where(predicate).select(*columns)


def partition_by_rule(df: DataFrame, rules: list[tuple[Column, int]], default: int, name: str = "partition_no") -> DataFrame:
    """Physically place rows by rule: the first matching rule names the partition.

    ``repartitionById`` sends each row to exactly the partition its id names, so
    every row of a device lands together.
    """
    chain = None
    for cond, part in rules:
        chain = F.when(cond, F.lit(part)) if chain is None else chain.when(cond, F.lit(part))
    pid = (chain.otherwise(F.lit(default)) if chain is not None else F.lit(default)).cast("int")
    n = max([p for _, p in rules] + [default]) + 1
    return df.withColumn(name, pid).repartitionById(n, F.col(name))


def sql_over(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run Spark SQL over frames bound by name (``{name}`` placeholders in the text)."""
    return spark.sql(query, **frames)


def stamp_arrival(df: DataFrame, source_col: str | None = None, name: str = "arrival_time") -> DataFrame:
    """Add an ingestion timestamp: the source's own record time when it has one (so a replay
    gets the same value), else the query's current time (one value per micro-batch)."""
    return df.withColumn(name, F.col(source_col) if source_col else F.current_timestamp())


def with_event_time(df: DataFrame, ts: str, delay: str, ms: bool = False, name: str = "event_ts") -> DataFrame:
    """Declare event time: ``ts`` (epoch ms when ``ms``) as a timestamp column ``name`` with a
    watermark ``delay`` behind the largest time seen. A zone-free timestamp is cast to an
    instant first, since watermarks need one."""
    col = F.timestamp_millis(F.col(ts)) if ms else F.col(ts).cast("timestamp")
    return df.withColumn(name, col).withWatermark(name, delay)


def explode_tagged_json(df: DataFrame, column: str, tag_field: str, records: dict[str, dict[str, tuple[str, str]]],
                        keep: list[str]) -> dict[str, DataFrame]:
    """Split JSON arrays of tagged records into typed rows.

    ``records`` maps a tag to ``{output column: (JSON field, kind)}`` with kind
    ``string``, ``number``, ``integer`` or ``int``. Returns ``rows`` (one row per known
    element with ``position``, ``record_type`` and the fields of its type, others
    null) and ``rejects`` (messages that are not arrays, with a null position, and
    elements with an unknown tag).
    """
    from tidepool.functions import codecs as C

    v = C.parse_variant(column)
    arrays = df.select(*keep, v.alias("_v"), F.col(column).alias("_raw"))
    broken = arrays.where(~C.is_array(F.col("_v"))).select(
        *keep, F.lit(None).cast("int").alias("position"), F.col("_raw").alias("raw")
    )
    elements = arrays.where(C.is_array(F.col("_v"))).select(
        *keep, F.posexplode(F.try_variant_get(F.col("_v"), "$", "array<variant>")).alias("position", "_e")
    )
    e = F.col("_e")
    elements = elements.withColumn("record_type", F.when(C.is_object(e), C.json_string(e, tag_field))).withColumn(
        "position", F.col("position").cast("int")
    )
    known = F.coalesce(F.col("record_type").isin(*records), F.lit(False))
    pickers = {
        "string": C.json_string,
        "number": C.json_number,
        "integer": lambda x, f: C.json_integer(x, f, "bigint"),
        "int": lambda x, f: C.json_integer(x, f, "int"),
    }
    out_cols = []
    for tag, fields in records.items():
        for name, (field, kind) in fields.items():
            out_cols.append(F.when(F.col("record_type") == tag, pickers[kind](e, field)).alias(name))
    rows = elements.where(known).select(*keep, "position", "record_type", *out_cols)
    unknown = elements.where(~known).select(*keep, "position", F.to_json(e).alias("raw"))
    return {"rows": rows, "rejects": broken.unionByName(unknown)}
