"""Appending to catalog tables with checked casts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_table(spark: SparkSession, df: DataFrame, database: str, table: str, schema: str,
                 location: str | None = None) -> None:
    """Create the database and table if absent, then append ``df``.

    Every value is cast to the table's column type with ``try_cast``; if any
    non-null value does not fit, the run fails before writing anything.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{table} ({schema}) USING parquet{loc}")
    target = spark.table(f"{database}.{table}").schema
    cast = df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in target.fields])
    lost = F.lit(False)
    for f in target.fields:
        lost = lost | (F.col(f.name).isNotNull() & F.col(f"_c_{f.name}").isNull())
    check = df.select(*[F.col(f.name) for f in target.fields], *[
        F.col(f.name).try_cast(f.dataType).alias(f"_c_{f.name}") for f in target.fields
    ])
    if check.where(lost).limit(1).count():
        raise ValueError(f"values do not fit the types of {database}.{table}")
    cast.write.insertInto(f"{database}.{table}")
