"""Table access and lineage cuts shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidepool.session import work_path

ROWS_AT_ONCE = 500


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, so that a lost executor
    costs a re-read and not a recomputation."""
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_rows(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow`` with batches of at most ROWS_AT_ONCE rows, after which spare memory is given back.

    Spark keeps Python workers for later tasks, and Arrow keeps the memory that it has freed. An
    executor would otherwise hold the largest batches of all its workers, idle ones too.
    """

    def small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                yield batch.slice(at, ROWS_AT_ONCE)
            del batch
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(lambda batches: run(small(batches)), schema)
