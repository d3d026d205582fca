"""File sources with declared schemas (never inferred), batch or stream.

``declare_columns`` adds computed columns and connector metadata (file name,
path, modification time) as projections over a file scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _reader(spark: SparkSession, stream: bool):
    return spark.readStream if stream else spark.read


def read_lines(spark: SparkSession, path: str, stream: bool = False, column: str = "line") -> DataFrame:
    """One row per text line: lines end at ``\\n``; a carriage return before it is removed,
    and any other character (a lone ``\\r`` included) is kept."""
    df = _reader(spark, stream).schema(f"{column} STRING").option("lineSep", "\n").text(path)
    return df.select(F.regexp_replace(F.col(column), r"\r\z", "").alias(column))


def read_csv(spark: SparkSession, path: str, schema: str, stream: bool = False, **options) -> DataFrame:
    """Headerless CSV with a declared schema; an empty unquoted field is null and a quoted
    empty string stays an empty string; spaces and quoted line breaks are kept. Files are not split, so
    large tables should come as many files."""
    opts = {
        "header": "false",
        "mode": "PERMISSIVE",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": "\u0001",
        "emptyValue": "",
        "multiLine": "true",
    }
    opts.update(options)
    reader = _reader(spark, stream).schema(schema)
    for k, v in opts.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def read_json(spark: SparkSession, path: str, schema: str, stream: bool = False, **options) -> DataFrame:
    """JSON lines with a declared schema; missing fields are null and decimals keep scale."""
    reader = _reader(spark, stream).schema(schema).option("mode", "PERMISSIVE")
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.json(path)


def declare_columns(df: DataFrame, computed: dict[str, Column] | None = None,
                    metadata: dict[str, str] | None = None) -> DataFrame:
    """Add computed columns (``{name: expression}``) and file metadata columns
    (``{name: field}`` with field ``file_name``, ``file_path``, ``file_size`` or
    ``file_modification_time``) to a file-based frame."""
    out = df
    for name, field in (metadata or {}).items():
        out = out.withColumn(name, F.col(f"_metadata.{field}"))
    for name, expr in (computed or {}).items():
        out = out.withColumn(name, expr)
    return out
