"""Streaming forms equal their batch forms when the input arrives in several micro-batches."""

import os
import tempfile

import duckdb
from pyspark.sql import functions as F

from tidepool.operators import detectors as D
from tidepool.operators import running as R
from tidepool.streaming.runner import run_available
from tidepool.tables import SCHEMAS, stream_table


def _split(spark, src_dir, name, order, parts):
    """Copy a table into ``parts`` files in ``order`` so a stream reads it in order."""
    inbox = tempfile.mkdtemp(prefix=f"{name}-inbox-")
    con = duckdb.connect()
    n = con.execute(f"SELECT count(*) FROM '{src_dir}/{name}.parquet'").fetchone()[0]
    size = n // parts + 1
    for i in range(parts):
        con.execute(
            f"COPY (SELECT * FROM '{src_dir}/{name}.parquet' ORDER BY {order} LIMIT {size} OFFSET {i * size}) "
            f"TO '{inbox}/{name}_{i:03d}.parquet' (FORMAT parquet)"
        )
    return inbox


def _collect_stream(df, name):
    ckpt = tempfile.mkdtemp(prefix="stream-ckpt-")
    out = []
    writer = df.writeStream.option("checkpointLocation", ckpt).foreachBatch(
        lambda b, _i: out.extend(tuple(r) for r in b.collect())
    )
    run_available(writer, 300)
    return out


def test_overflow_alerts_stream_equals_batch(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    inbox = _split(spark, src, "product_orders", "order_time, order_id", 3)
    stream = stream_table(spark, inbox, "product_orders", max_files=1).where(F.col("product_id").isNotNull())
    batch = spark.read.schema(SCHEMAS["product_orders"]).parquet(f"{src}/product_orders.parquet").where(
        F.col("product_id").isNotNull()
    )
    args = (["product_id"], ["order_time", "order_id"], "quantity", 100, "order_id")
    got = _collect_stream(D.overflow_alerts(stream, *args), "overflow")
    want = [tuple(r) for r in D.overflow_alerts(batch, *args).collect()]
    assert sorted(got) == sorted(want)


def test_running_sum_stream_equals_batch(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    inbox = _split(spark, src, "txn_events", "arrival_time, \"offset\"", 3)
    cols = ["offset", "user_id", "arrival_time", "amount", "tx_id"]
    stream = stream_table(spark, inbox, "txn_events", max_files=1).select(*cols)
    batch = spark.read.schema(SCHEMAS["txn_events"]).parquet(f"{src}/txn_events.parquet").select(*cols)
    args = (["user_id"], ["arrival_time", "offset"], "amount")
    got = {r[0]: r[5:] for r in _collect_stream(R.running_sum(stream, *args, first_of="tx_id"), "sum")}
    want = {r.offset: (r.running_total, r.first_tx_id) for r in R.running_sum(batch, *args, first_of="tx_id").collect()}
    assert got.keys() == want.keys()
    for k, (total, first) in want.items():
        assert abs(got[k][0] - total) < 1e-6 and got[k][1] == first


def test_top_n_upserts_stream_equals_batch(spark, data_root):
    from tidepool.operators.ranking import top_n, top_n_upserts
    from tidepool.operators.streams import latest_per_key

    src = os.path.join(data_root, "sf0.01")
    inbox = _split(spark, src, "txn_events", "arrival_time, \"offset\"", 3)
    stream = stream_table(spark, inbox, "txn_events", max_files=1)
    upserts = _collect_stream(
        top_n_upserts(stream, ["location"], "amount", "tx_id", 3, [], ["arrival_time", "offset"]), "top"
    )
    log = spark.createDataFrame(
        [(u[0], u[1], u[2], u[3], i) for i, u in enumerate(upserts)],
        "location STRING, rank INT, amount DOUBLE, tx_id STRING, seq BIGINT",
    )
    final = latest_per_key(log, ["location", "rank"], ["seq"], ["amount", "tx_id"])
    batch = spark.read.schema(SCHEMAS["txn_events"]).parquet(f"{src}/txn_events.parquet").where(F.col("amount").isNotNull())
    want = top_n(batch, ["location"], [F.col("amount").desc(), F.col("tx_id").asc()], 3)
    got = sorted(((r.location or ""), r.rank, r.amount, r.tx_id) for r in final.collect())
    exp = sorted(((r.location or ""), r.rank, r.amount, r.tx_id) for r in want.collect())
    assert got == exp


def test_event_time_tumble_on_stream(spark, data_root):
    """A windowed count on a stream with a watermark emits each closed window once, equal
    to the batch count of those windows when rows arrive in event-time order."""
    from tidepool.operators import windows as W
    from tidepool.operators.transforms import with_event_time

    src = os.path.join(data_root, "sf0.01")
    inbox = _split(spark, src, "order_placed", "order_time", 3)
    stream = with_event_time(stream_table(spark, inbox, "order_placed", max_files=1), "order_time", "1 minute", ms=True)
    windows = W.tumble(stream, [], "event_ts", "1 hour", {"orders": ("rows", None)})
    ckpt = tempfile.mkdtemp(prefix="tumble-ckpt-")
    out = []
    run_available(
        windows.writeStream.outputMode("append").option("checkpointLocation", ckpt)
        .foreachBatch(lambda b, _i: out.extend((r.window_start, r.orders) for r in b.collect())), 300
    )
    got = dict(out)
    assert len(got) == len(out)  # each window once
    con = duckdb.connect()
    top = con.execute(f"SELECT max(order_time) FROM '{src}/order_placed.parquet'").fetchone()[0]
    want = con.execute(
        f"""SELECT order_time // 3600000 AS w, count(*) FROM '{src}/order_placed.parquet'
            GROUP BY 1 HAVING (w + 1) * 3600000 <= {top} - 60000"""
    ).fetchall()
    got_by_hour = {int(k.timestamp() * 1000) // 3600000: v for k, v in got.items()}
    for w, n in want:
        assert got_by_hour[w] == n


def test_interval_join_on_streams(spark, data_root):
    from tidepool.operators.joins import interval_join
    from tidepool.operators.transforms import with_event_time

    src = os.path.join(data_root, "sf0.01")
    orders_in = _split(spark, src, "order_placed", "order_time", 2)
    ships_in = _split(spark, src, "shipments", "shipping_time", 2)
    orders = with_event_time(stream_table(spark, orders_in, "order_placed"), "order_time", "1 day", ms=True, name="o_ts")
    ships = with_event_time(stream_table(spark, ships_in, "shipments"), "shipping_time", "1 day", ms=True, name="s_ts")
    ships = ships.select(F.col("order_id"), "shipping_time", "status", "s_ts")
    pairs = interval_join(orders.select("order_id", "order_time", "o_ts"), ships, ["order_id"], "order_time",
                          "shipping_time", -7_200_000, 36_000_000)
    # event-time bounds on both sides let the join drop old state
    pairs = pairs.where((F.col("s_ts") >= F.col("o_ts") - F.expr("INTERVAL 2 HOURS"))
                        & (F.col("s_ts") <= F.col("o_ts") + F.expr("INTERVAL 10 HOURS")))
    got = sorted(_collect_stream(pairs.select("order_id", "shipping_time"), "join"))
    want = sorted(duckdb.connect().execute(
        f"""SELECT o.order_id, s.shipping_time FROM '{src}/order_placed.parquet' o JOIN '{src}/shipments.parquet' s
            ON o.order_id = s.order_id WHERE s.shipping_time - o.order_time BETWEEN -7200000 AND 36000000"""
    ).fetchall())
    assert got == want


def test_pv_uv_on_stream(spark, data_root):
    from tidepool.functions.time import local_day
    from tidepool.operators.aggregates import pv_uv
    from tidepool.operators.streams import latest_per_key

    src = os.path.join(data_root, "sf0.01")
    inbox = _split(spark, src, "page_views", "view_id", 3)
    stream = stream_table(spark, inbox, "page_views", max_files=1)
    rows = _collect_stream(pv_uv(stream, ["page", local_day("view_time").alias("day")], "user_id"), "pvuv")
    log = spark.createDataFrame([(r[0], r[1], r[2], r[3], i) for i, r in enumerate(rows)],
                                "page STRING, day DATE, pv BIGINT, uv BIGINT, seq BIGINT")
    got = sorted(tuple(r) for r in latest_per_key(log, ["page", "day"], ["seq"], ["pv", "uv"]).collect())
    batch = spark.read.schema(SCHEMAS["page_views"]).parquet(f"{src}/page_views.parquet")
    want = sorted(tuple(r) for r in pv_uv(batch, ["page", local_day("view_time").alias("day")], "user_id").collect())
    assert got == want


def test_login_bursts_on_stream(spark, data_root):
    """On a stream, matches are emitted once the watermark passes their last login; with
    the input in event-time order they equal the batch matches up to the final watermark."""
    from tidepool.operators.patterns import match_sequence
    from tidepool.operators.transforms import with_event_time

    src = os.path.join(data_root, "sf0.01")
    inbox = _split(spark, src, "login_events", "event_time, \"offset\"", 3)
    stream = with_event_time(stream_table(spark, inbox, "login_events", max_files=1), "event_time", "2 seconds", ms=True)
    failed = F.col("status") == F.lit("fail")
    args = (["user_id"], ["event_time", "offset"], [failed, failed, failed], ["offset"])
    got = _collect_stream(match_sequence(stream, *args, ts="event_time", within=10_000), "bursts")
    got_first = sorted(r[1]["offset"] for r in got)
    batch = spark.read.schema(SCHEMAS["login_events"]).parquet(f"{src}/login_events.parquet")
    top = batch.agg(F.max("event_time")).first()[0]
    want = match_sequence(batch, *args, ts="event_time", within=10_000).where(
        F.col("step2.event_time") <= F.lit(top - 2001)
    )
    assert got_first == sorted(r.step0.offset for r in want.collect())


def test_rule_alerts_with_changing_rules(spark, data_root):
    """Rules re-read per micro-batch: facts see the rule versions present when their batch runs."""
    from tidepool.operators.joins import match_rules, versioned_ranges
    from tidepool.streaming.jobs import join_current_versions

    src = os.path.join(data_root, "sf0.01")
    inbox = _split(spark, src, "txn_events", "arrival_time, \"offset\"", 2)
    rules_dir = tempfile.mkdtemp(prefix="rules-")
    rules = spark.read.schema(SCHEMAS["fraud_rules"]).parquet(f"{src}/fraud_rules.parquet")
    rules.write.mode("overwrite").parquet(rules_dir)

    def read_rules():
        r = spark.read.schema(SCHEMAS["fraud_rules"]).parquet(rules_dir)
        return versioned_ranges(r.select("rule_id", "max_amount", "valid_from"), "rule_id", "valid_from", F.col("max_amount"))

    def apply(batch, versions):
        return match_rules(batch.select("tx_id", "amount", "event_time"), versions, "event_time",
                           F.col("amount") > F.col("max_amount")).select("tx_id", "rule_id")

    out, ckpt = tempfile.mkdtemp(prefix="alerts-"), tempfile.mkdtemp(prefix="alerts-ckpt-")
    stream = stream_table(spark, inbox, "txn_events", max_files=1)
    run_available(join_current_versions(stream, read_rules, apply, out, ckpt), 300)
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("tx_id", "rule_id").collect())
    batch = spark.read.schema(SCHEMAS["txn_events"]).parquet(f"{src}/txn_events.parquet")
    want = sorted(tuple(r) for r in apply(batch, read_rules()).collect())
    assert got == want


def test_archive_stream_restart(spark, data_root):
    """The archive stream stopped after part of the input and restarted holds every row once."""
    import shutil

    from tidepool.sinks.files import archive_stream, read_time_buckets

    src = os.path.join(data_root, "sf0.01")
    staged = _split(spark, src, "txn_events", "\"offset\"", 4)
    inbox = tempfile.mkdtemp(prefix="archive-inbox-")
    path, ckpt = tempfile.mkdtemp(prefix="archive-") + "/out", tempfile.mkdtemp(prefix="archive-ckpt-")
    files = sorted(os.listdir(staged))
    for i, f in enumerate(files):
        shutil.copy(os.path.join(staged, f), os.path.join(inbox, f))
        if i in (1, 3):
            stream = stream_table(spark, inbox, "txn_events", max_files=1)
            query = archive_stream(stream, path, "event_time", ckpt, roll=None)
            query.awaitTermination(300)
    back = read_time_buckets(spark, path, SCHEMAS["txn_events"])
    n, distinct = back.count(), back.select("offset").distinct().count()
    total = duckdb.connect().execute(f"SELECT count(*) FROM '{src}/txn_events.parquet'").fetchone()[0]
    assert n == distinct == total


def test_arrival_order_operators_on_stream(spark, data_root):
    """Count windows, paths, TTL counts and resetting totals give the batch results when the
    input arrives in three micro-batches in arrival order."""
    from tidepool.operators import count_windows as CW
    from tidepool.operators import detectors as D

    src = os.path.join(data_root, "sf0.01")
    inbox = _split(spark, src, "txn_events", "arrival_time, \"offset\"", 3)
    cols = ["offset", "user_id", "arrival_time", "amount"]
    stream = stream_table(spark, inbox, "txn_events", max_files=1).select(*cols)
    batch = spark.read.schema(SCHEMAS["txn_events"]).parquet(f"{src}/txn_events.parquet").select(*cols)
    order = ["arrival_time", "offset"]
    cases = [
        lambda d: CW.count_tumble(d, ["user_id"], order, 2, {"total": ("sum", "amount"), "last_offset": ("last", "offset")}),
        lambda d: CW.count_slide(d, ["user_id"], order, 4, 2, {"total": ("sum", "amount"), "rows": ("rows", None)}),
        lambda d: D.path_chunks(d, ["user_id"], order, "offset", 3, "offset"),
        lambda d: D.count_reached_ttl(d.withColumn("clock", F.unix_millis("arrival_time")), ["user_id"], order,
                                      "clock", 5, 3_600_000, "n").select("offset", "n"),
        lambda d: R.running_sum_ttl(d, ["user_id"], order, F.unix_micros("arrival_time"), "amount",
                                    86_400_000_000).select("offset", "running_total", "segment_start_us"),
    ]

    def norm(rows):
        def cell(x):
            if isinstance(x, float):
                return (1, round(x, 6))
            if isinstance(x, list):
                return (1, tuple(x))
            return (0, "") if x is None else (1, x)
        return sorted(tuple(cell(x) for x in r) for r in rows)
    for i, case in enumerate(cases):
        got = _collect_stream(case(stream), f"case{i}")
        want = [tuple(r) for r in case(batch).collect()]
        assert norm(got) == norm(want), f"case {i}"


def test_window_top_list_and_early_results_on_stream(spark, data_root):
    from tidepool.functions.time import ms_to_ts
    from tidepool.operators.lateness import window_early_results
    from tidepool.operators.ranking import window_top_list
    from tidepool.operators.transforms import with_event_time

    src = os.path.join(data_root, "sf0.01")
    inbox = _split(spark, src, "txn_events", "arrival_time, \"offset\"", 3)
    batch = spark.read.schema(SCHEMAS["txn_events"]).parquet(f"{src}/txn_events.parquet")
    stream = stream_table(spark, inbox, "txn_events", max_files=1)

    early = lambda d: window_early_results(d, ["location"], ms_to_ts("event_time"), ["arrival_time", "offset"],
                                           "1 minute", 3, "amount")
    got = sorted(((r[0] or ""), r[1], r[3], round(r[4] or 0, 6)) for r in _collect_stream(early(stream), "early"))
    want = sorted(((r[0] or ""), r[1], r[3], round(r[4] or 0, 6)) for r in early(batch).collect())
    assert got == want

    timed = with_event_time(stream, "event_time", "365 days", ms=True)
    top = lambda d, ts: window_top_list(d, ["user_id"], ts, "1 hour", "amount", ["arrival_time", "offset"], ["tx_id"], 3)
    ckpt = tempfile.mkdtemp(prefix="toplist-ckpt-")
    rows = []
    run_available(top(timed, "event_ts").writeStream.outputMode("update").option("checkpointLocation", ckpt)
                  .foreachBatch(lambda b, _i: rows.extend(tuple(r) for r in b.collect())), 300)
    latest = {}
    for r in rows:
        latest[(r[0], r[1])] = (r[3], r[4])
    want = {(r[0], r[1]): (r[3], r[4]) for r in top(batch, ms_to_ts("event_time")).collect()}
    assert latest == want


def test_cumulate_on_stream(spark, data_root):
    from tidepool.operators import windows as W
    from tidepool.operators.streams import latest_per_key

    src = os.path.join(data_root, "sf0.01")
    inbox = _split(spark, src, "txn_events", "arrival_time, \"offset\"", 3)
    aggs = {"txn_count": ("rows", None), "total_amount": ("sum", "amount")}
    stream = stream_table(spark, inbox, "txn_events", max_files=1)
    rows = _collect_stream(W.cumulate(stream, ["location"], "event_time", 3_600_000, 86_400_000, aggs), "cum")
    log = spark.createDataFrame([r + (i,) for i, r in enumerate(rows)],
                                "location STRING, window_start TIMESTAMP, window_end TIMESTAMP, txn_count BIGINT, "
                                "total_amount DOUBLE, seq BIGINT")
    got = latest_per_key(log, ["location", "window_start", "window_end"], ["seq"], ["txn_count", "total_amount"])
    batch = spark.read.schema(SCHEMAS["txn_events"]).parquet(f"{src}/txn_events.parquet")
    want = W.cumulate(batch, ["location"], "event_time", 3_600_000, 86_400_000, aggs)

    def norm(df):
        return sorted(((r[0] or ""), r[1], r[2], r[3], round(r[4] or 0, 4)) for r in df.collect())
    assert norm(got) == norm(want)


def test_exact_window_revisions_on_stream(spark, data_root):
    """Revisions and expired rows from a stream in three micro-batches equal the exact
    per-row audit of the whole log."""
    from tidepool.operators import lateness as L
    from tidepool.streaming.lateness import read_revisions, window_revisions_stream

    for ds in ["sf0.01", "odd"]:
        src = os.path.join(data_root, ds)
        inbox = _split(spark, src, "txn_events", "arrival_time, \"offset\"", 3)
        path, ckpt = tempfile.mkdtemp(prefix="revisions-"), tempfile.mkdtemp(prefix="revisions-ckpt-")
        stream = stream_table(spark, inbox, "txn_events", max_files=1)
        order = ["arrival_time", "offset"]
        run_available(window_revisions_stream(stream, path, ckpt, "user_id", "event_time", order, 10_000, 2000,
                                              5000, "amount"), 600)
        got = read_revisions(spark, path, "user_id").drop("batch_id")
        batch = spark.read.schema(SCHEMAS["txn_events"]).parquet(f"{src}/txn_events.parquet")
        want = L.window_revisions(batch, ["user_id"], "event_time", order, 10_000, 2000, 5000, "amount")

        def norm(df):
            return sorted(((r[0] or ""), r[1], r[3], r[4], round(r[5] or 0, 4)) for r in df.collect())
        assert norm(got) == norm(want), ds
        expired = spark.read.parquet(f"{path}/expired").select("offset").collect()
        want_expired = L.late_rows(batch, "event_time", order, 10_000, 2000, 5000).select("offset").collect()
        assert sorted(r[0] for r in expired) == sorted(r[0] for r in want_expired), ds


def test_range_mean_on_stream(spark, data_root):
    from tidepool.operators.scan import range_frame, range_mean_stream
    from tidepool.operators.transforms import with_event_time

    src = os.path.join(data_root, "sf0.01")
    inbox = _split(spark, src, "txn_events", "event_time, \"offset\"", 3)
    cols = ["offset", "user_id", "amount", "event_time"]
    stream = with_event_time(stream_table(spark, inbox, "txn_events", max_files=1).select(*cols), "event_time",
                             "1 second", ms=True, name="event_ts")
    got = {r[0]: r[-1] for r in _collect_stream(range_mean_stream(stream, ["user_id"], "event_time", "offset", 10_000,
                                                                  "amount", "moving_avg"), "range")}
    batch = spark.read.schema(SCHEMAS["txn_events"]).parquet(f"{src}/txn_events.parquet").select(*cols)
    top = batch.agg(F.max("event_time")).first()[0]
    want = {r.offset: r.moving_avg for r in range_frame(batch, ["user_id"], "event_time", 10_000,
                                                        {"moving_avg": F.avg("amount")}).where(
        F.col("event_time") <= top - 1001).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert (v is None and got[k] is None) or abs(got[k] - v) < 1e-6
