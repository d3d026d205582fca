"""True folds checked against plain Python over the same rows, in the stated order."""

import os
import random
from collections import defaultdict, deque

import duckdb
import pytest
from pyspark.sql import functions as F

from tidepool.operators import custom, detectors
from tidepool.plans import orders, sensors


def _rows(base, sql):
    con = duckdb.connect()
    return con.execute(sql.format(base=base)).fetchall()


def _reserve_reference(base):
    updates = _rows(base, "SELECT product_id, update_time, stock FROM '{base}/stock_updates.parquet' WHERE stock IS NOT NULL")
    orders_ = _rows(base, "SELECT product_id, order_time, order_id, quantity FROM '{base}/product_orders.parquet'")
    events = defaultdict(list)
    for p, t, s in updates:
        events[p].append((t, 0, s, "", None))
    for p, t, oid, q in orders_:
        events[p].append((t, 1, 0, oid, q))
    out = {}
    for p, evs in events.items():
        level = None
        for t, kind, s, oid, q in sorted(evs, key=lambda e: (e[0], e[1], e[2], e[3])):
            if kind == 0:
                level = s
            elif level is None:
                out[oid] = (p, "not_ready", None)
            elif q is None:
                out[oid] = (p, "invalid", level)
            elif level >= q:
                level -= q
                out[oid] = (p, "confirmed", level)
            else:
                out[oid] = (p, "refused", level)
    return out


def test_reserve_stock(spark, data_root):
    for ds in ["sf0.01", "odd"]:
        base = os.path.join(data_root, ds)
        got = {r.order_id: (r.product_id, r.outcome, r.stock_after) for r in orders.reserve_stock(spark, base).collect()}
        assert got == _reserve_reference(base)


def test_quantity_overflow_alerts(spark, data_root):
    for ds in ["sf0.01", "odd"]:
        base = os.path.join(data_root, ds)
        rows = _rows(base, "SELECT product_id, order_time, order_id, quantity FROM '{base}/product_orders.parquet' "
                           "WHERE product_id IS NOT NULL ORDER BY product_id, order_time, order_id")
        want, total, current = [], 0, None
        for p, _t, oid, q in rows:
            if p != current:
                current, total = p, 0
            if q is None:
                continue
            total += q
            if total > 100:
                want.append((p, oid, total))
                total = 0
        got = [tuple(r) for r in orders.quantity_overflow_alerts(spark, base).collect()]
        assert sorted(got) == sorted(want)


def test_sensor_streak_alerts(spark, data_root):
    for ds in ["sf0.01", "odd"]:
        base = os.path.join(data_root, ds)
        rows = _rows(base, "SELECT device_id, reading_time, value FROM '{base}/sensor_readings.parquet' "
                           "WHERE kind = 'temperature' AND value IS NOT NULL ORDER BY device_id, reading_time, value")
        want, current = [], None
        for d, t, v in rows:
            if d != current:
                current, count, pending = d, 0, deque()
            fired = False
            while pending and pending[0] <= t:
                pending.popleft()
                fired = True
            if fired:
                count = 0
            if v > 50:
                count += 1
                pending.append(t + 3_600_000)
                if count == 3:
                    want.append((d, t, v))
                    count = 0
            else:
                count = 0
        got = [tuple(r) for r in sensors.sensor_streak_alerts(spark, base).collect()]
        assert sorted(got) == sorted(want)


@pytest.mark.parametrize("chunk_rows", [3, 1000])
def test_streaks_of_one_device_with_scheduled_resets(spark, chunk_rows):
    rnd = random.Random(5)
    rows = sorted((rnd.randint(0, 300), i, rnd.random() < 0.8) for i in range(400))
    want, count, pending = [], 0, deque()
    for t, i, hot in rows:
        while pending and pending[0] <= t:
            pending.popleft()
            count = 0
        count = count + 1 if hot else 0
        if hot:
            pending.append(t + 20)
        if count == 3:
            want.append(i)
            count = 0
    df = spark.createDataFrame([("d", *r) for r in rows], "k STRING, t BIGINT, i BIGINT, hot BOOLEAN")
    got = detectors.streak_alerts(df, ["k"], ["t", "i"], "t", "hot", 3, 20, ["i"], chunk_rows)
    assert sorted(r.i for r in got.collect()) == sorted(want) and want


def test_a_fold_that_starts_afresh_is_spread_over_tasks(spark):
    # one key; every tenth row sets the level, the others report and raise it
    df = spark.range(2000).select(F.lit("hot").alias("k"), F.col("id").alias("t"))

    def step(level, row):
        level = 0 if row["t"] % 10 == 0 else level + 1
        return level, [{"t": row["t"], "level": level}]

    folded = custom.keyed_fold(df, ["k"], ["t"], lambda: None, step, "t bigint, level bigint", fresh=F.col("t") % 10 == 0)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as if partitions were large
    rows = folded.select("*", F.spark_partition_id().alias("task")).collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(rows) == 2000 and all(r.level == r.t % 10 for r in rows)
    assert len({r.task for r in rows}) > 1


def test_window_apply_calls_the_function_with_whole_windows(spark):
    hour = 3_600_000
    rows = [("a", 0, 1.0), ("a", hour - 1, None), ("a", hour, 3.0), (None, 5, 4.0), (None, 6, 5.0), ("b", None, 6.0)]
    df = spark.createDataFrame(rows, "user string, t long, amount double")

    def describe(key, start, end, rows):
        hours = (end - start).total_seconds() / 3600
        return [{"user": key[0], "start": start, "hours": hours, "t": t, "amount": a} for t, a in zip(rows["t"], rows["amount"])]

    got = custom.window_apply(
        df, ["user"], F.timestamp_millis("t"), "1 hour", describe, "user string, start timestamp, hours double, t long, amount double"
    ).select("user", F.unix_millis("start"), "hours", "t", "amount")
    want = [("a", 0, 1.0, 0, 1.0), ("a", 0, 1.0, hour - 1, None), ("a", hour, 1.0, hour, 3.0), (None, 0, 1.0, 5, 4.0), (None, 0, 1.0, 6, 5.0)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_window_apply_serves_many_windows_at_a_time(spark):
    """Far more windows than Arrow batches: the function must not cost a data frame for each."""
    df = spark.range(200_000).select((F.col("id") % 1000).alias("user"), F.timestamp_seconds(F.col("id") * 60).alias("t"))
    out = custom.window_apply(
        df, ["user"], F.col("t"), "1 minute", lambda key, start, end, rows: [{"user": key[0], "n": len(rows["t"])}], "user long, n long"
    )
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "FlatMapGroups" not in plan
    assert out.agg(F.count("*"), F.sum("n")).first()[:] == (200_000, 200_000)
