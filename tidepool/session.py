"""Session set-up and the shared work folder.

Jobs that write intermediate tables (archives, upsert targets, cut lineage)
put them under the folder the cluster names in ``spark.checkpoint.dir``. That
folder must be shared storage on a cluster; only a local-mode session without
the setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROWS_PER_TASK = 500_000

UTC_SESSION = {
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A session with the settings the operators assume (UTC, AQE, Arrow, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName("tidepool")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: window bounds and timestamps are reported in UTC."""
    for key, value in UTC_SESSION.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


@contextmanager
def shuffles_for(rows: int, *sessions: SparkSession) -> Iterator[None]:
    """Within this block, shuffles have at least one partition per ``ROWS_PER_TASK`` of ``rows``.

    What one task sorts or groups then stays the same however many rows there are. More
    partitions than that are left alone, and the setting is put back at the end.
    """
    name = "spark.sql.shuffle.partitions"
    before = [(session, session.conf.get(name)) for session in sessions]
    try:
        for session, partitions in before:
            session.conf.set(name, max(int(partitions), -(-rows // ROWS_PER_TASK)))
        yield
    finally:
        for session, partitions in before:
            session.conf.set(name, partitions)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local-mode session without one gets a new private folder, which is then
    registered so later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage before running this job"
        )
    root = tempfile.mkdtemp(prefix="tidepool-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
