"""Shared inputs of the platform jobs.

``first_deliveries`` is the clean transaction table: the message bus redelivers
some payments, and a redelivered copy carries the same ``tx_id`` with a later
offset. Jobs that count money count each transaction once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.transforms import first_per_key
from tidepool.session import use_utc
from tidepool.tables import load


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw table of ``base_dir`` with its declared schema (the session is pinned to UTC)."""
    use_utc(spark)
    return load(spark, base_dir, name)


def first_deliveries(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Transactions with redelivered copies removed (the copy with the smallest offset stays).

    Naming the ``columns`` a job needs prunes the scan to them (plus ``tx_id`` and
    ``offset``); without names every column is kept.
    """
    txns = table(spark, base_dir, "txn_events")
    if columns:
        txns = txns.select(*dict.fromkeys(["tx_id", "offset", *columns]))
    return first_per_key(txns, "tx_id", "offset")


def txn_chunk_rows(spark: SparkSession, base_dir: str) -> int:
    """The ordered-scan chunk size for transaction jobs, sized from the raw log's row count
    (a metadata-only count), so cleaned inputs need no counting pass of their own."""
    from tidepool.operators.scan import default_chunk_rows

    return default_chunk_rows(spark, table(spark, base_dir, "txn_events").count())


def arrival_order() -> list:
    """Arrival order of the transaction log: ingestion time, ties by offset."""
    return [F.col("arrival_time"), F.col("offset")]


# DuckDB fragments for the reference SQL of the jobs: the clean transaction table.
FIRST_TXNS_SQL = """
first_txns AS (
    SELECT * FROM txn_events
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY "offset") = 1
)"""
