"""Joins of two streams over several micro-batches."""

import os
import random

import pytest

from tidepool.plans import orders
from tidepool.streaming.matching import match_streams, read_pairs
from tidepool.streaming.runner import run_available

HOUR = 3_600_000


def test_very_late_rows_still_match(spark, tmp_path):
    """Made-up orders and payments, delivered in any order over five runs; repeated, null and far-off ones."""
    pick = random.Random(7)
    placed = [(f"o{i}", i * 5 * HOUR) for i in range(40)] + [(None, 0), ("late", None), ("o3", 15 * HOUR + 1)]
    paid = [(f"o{i % 45}", i % 45 * 5 * HOUR + pick.randrange(-4, 14) * HOUR) for i in range(90)] + [(None, 0), ("o1", None), ("o2", 10**15)]
    paid += paid[:10]
    want = sorted((o, t, p) for o, t in placed for q, p in set(paid) if o and o == q and t is not None and p is not None and -2 * HOUR <= p - t <= 10 * HOUR)
    pick.shuffle(placed)
    pick.shuffle(paid)
    for run in range(5):
        spark.createDataFrame(placed[run::5], "order_id string, order_time long").coalesce(1).write.mode("append").parquet(str(tmp_path / "orders"))
        spark.createDataFrame(paid[run::5], "order_id string, pay_time long").coalesce(1).write.mode("append").parquet(str(tmp_path / "paid"))
        left = spark.readStream.schema("order_id string, order_time long").parquet(str(tmp_path / "orders"))
        right = spark.readStream.schema("order_id string, pay_time long").parquet(str(tmp_path / "paid"))
        run_available(match_streams(left, right, ["order_id"], "order_time", "pay_time", -2 * HOUR, 10 * HOUR, str(tmp_path / "out"), ["order_id", "pay_time"]))
    assert sorted(map(tuple, read_pairs(left, right, ["order_id"], str(tmp_path / "out")).collect())) == want


@pytest.mark.parametrize("other", ["shipments"])
def test_no_pairs_yet(spark, data_root, tmp_path, other):
    for table in ("order_placed", other):
        spark.read.parquet(os.path.join(data_root, "odd", f"{table}.parquet")).limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert orders.match_run(spark, str(tmp_path), str(tmp_path / "out"), other).count() == 0
