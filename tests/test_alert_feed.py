"""The alert feed over several micro-batches, restarts and replays."""

import os
import shutil

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same
from tidepool.plans import alerts


def split(src, name, order, parts, folder):
    """A table as ``parts`` files in the given order."""
    con = duckdb.connect()
    os.makedirs(folder)
    n = con.execute(f"SELECT count(*) FROM '{src}/{name}.parquet'").fetchone()[0]
    size = n // parts + 1
    for i in range(parts):
        con.execute(
            f"COPY (SELECT * FROM '{src}/{name}.parquet' ORDER BY {order} LIMIT {size} OFFSET {i * size}) "
            f"TO '{folder}/{name}_{i:03d}.parquet' (FORMAT parquet)"
        )
    return sorted(os.listdir(folder))


@pytest.fixture(scope="module")
def feed(spark, data_root, tmp_path_factory):
    """The feed after three runs: half the input, the rest, and a replay of each last micro-batch."""
    src, root = os.path.join(data_root, "sf0.01"), tmp_path_factory.mktemp("feed")
    inbox = root / "inbox"
    inbox.mkdir()
    files = {t: split(src, t, '"offset"', 3, str(root / t)) for t in ("txn_events", "login_events")}
    for part in (slice(0, 2), slice(2, 3), slice(3, 3)):
        for table, names in files.items():
            for name in names[part]:
                shutil.copy(root / table / name, inbox / name)
        alerts.alert_feed_run(spark, str(inbox), src, str(root / "out"), max_files=1)
        if part == slice(2, 3):
            for source in ("payments", "logins"):
                # Without its commit a micro-batch counts as unfinished and runs again.
                for commit in ("2", ".2.crc"):
                    os.remove(root / "out" / f"checkpoint-{source}" / "commits" / commit)
    return src, str(root / "out")


def test_feed_equals_all_input_at_once(spark, feed):
    src, root = feed
    assert_same(alerts.read_alert_feed(spark, root), src, alerts.USER_ALERT_FEED_SQL)


def test_each_alert_is_written_once(spark, feed):
    """An alert is only written again after a late row had withdrawn it."""
    _, root = feed
    written = spark.read.parquet(f"{root}/feed-payments").unionByName(spark.read.parquet(f"{root}/feed-logins"))
    sums = written.groupBy(*[f.split()[0] for f in alerts.ALERT.split(", ")]).agg(F.sum("change").alias("stands"), F.count("*").alias("rows"))
    assert sums.where("stands NOT IN (0, 1)").count() == 0
    assert sums.where("rows = 1").count() > 0.99 * sums.count()
    assert written.select("batch_id").distinct().count() > 2
