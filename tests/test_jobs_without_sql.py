"""Jobs whose results are checked by round trips, tolerances or plain Python references."""

import json
import math
import os
import shutil
import tempfile

import duckdb
from pyspark.sql import functions as F

from tidepool.plans import clicks, extensions, payments, streams, topics


def _duck(sql):
    return duckdb.connect().execute(sql).fetchall()


def test_approx_page_uv_within_tolerance(spark, sf001):
    exact = {(p, d): uv for p, d, uv in _duck(
        f"SELECT page, CAST(make_timestamp((view_time + 28800000) * 1000) AS DATE), count(DISTINCT user_id) "
        f"FROM '{sf001}/page_views.parquet' GROUP BY 1, 2")}
    got = clicks.approx_page_uv(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        want = exact[(r.page, r.day)]
        assert abs(r.uv_approx - want) <= (2 if want < 40 else 0.05 * want)


def test_txn_topic_export_round_trip(spark, odd):
    rows = {r.record_key: json.loads(r.record_value) for r in payments.txn_topic_export(spark, odd).collect()}
    src = _duck(f"""SELECT tx_id, user_id, amount, status, event_time, ts, location FROM '{odd}/txn_events.parquet'
                    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY "offset") = 1""")
    assert len(rows) == len(src)
    names = ["txId", "userId", "amount", "status", "eventTime", "ts", "location"]
    for rec in src:
        want = {n: v for n, v in zip(names, rec) if v is not None}
        got = rows[rec[0]]
        assert list(got) == [n for n in names if n in want]
        assert got == want


def test_txn_topic_export_text_is_compact(spark, sf001):
    import re

    for r in payments.txn_topic_export(spark, sf001).limit(200).collect():
        outside_strings = re.sub(r'"(?:[^"\\]|\\.)*"', '""', r.record_value)
        assert not re.search(r"\s", outside_strings)
        assert "\\u" not in r.record_value  # non-ASCII text is written as is
        assert r.record_value.startswith('{"txId":')


def test_rollup_report_order(spark, sf001):
    rows = payments.txn_rollup_report(spark, sf001).collect()

    def key(r):
        return (-r.level, r.day is not None, r.day or 0, r.location is not None, r.location or "",
                r.status is not None, r.status or "")
    assert [key(r) for r in rows] == sorted(key(r) for r in rows)
    assert rows[0].level == 3


def _explode_reference(base):
    out = []
    for part, off, value in _duck(f"SELECT kafka_partition, kafka_offset, msg_value FROM '{base}/topic_messages.parquet' "
                                  f"WHERE topic = 'user-events'"):
        try:
            arr = json.loads(value) if value is not None else None
        except ValueError:
            continue
        if not isinstance(arr, list):
            continue
        for i, e in enumerate(arr):
            if not isinstance(e, dict) or e.get("type") not in ("user", "event"):
                continue

            def typed(name, kinds):
                v = e.get(name)
                return v if isinstance(v, kinds) and not isinstance(v, bool) else None
            if e["type"] == "user":
                bal = typed("balance", (int, float))
                out.append((part, off, i, "user", typed("userId", str), typed("name", str),
                            float(bal) if bal is not None else None, typed("age", int), None, None))
            else:
                out.append((part, off, i, "event", None, None, None, None, typed("eventId", int), typed("eventName", str)))
    return sorted(out)


def test_explode_user_event_arrays(spark, data_root):
    for ds in ["sf0.01", "odd"]:
        base = os.path.join(data_root, ds)
        got = sorted(tuple(r) for r in topics.explode_user_event_arrays(spark, base).collect())
        want = _explode_reference(base)
        assert len(got) == len(want)
        for a, b in zip(got, want):
            assert a[:6] == b[:6] and a[7:] == b[7:]
            assert (a[6] is None and b[6] is None) or math.isclose(a[6], b[6])


def test_user_defined_aggregate_matches_builtins(spark, sf001):
    got = {r.user_id: r for r in extensions.user_defined_aggregate(spark, sf001).collect()}
    want = payments.first_deliveries(spark, sf001).groupBy("user_id").agg(
        F.count("amount").alias("n"), F.avg("amount").alias("m"), F.stddev_pop("amount").alias("s")
    ).collect()
    assert len(got) == len(want)
    for r in want:
        g = got[r.user_id]
        assert g.amounts == r.n
        assert (g.mean_amount is None and r.m is None) or math.isclose(g.mean_amount, r.m, rel_tol=1e-9)
        assert (g.std_amount is None and r.s is None) or math.isclose(g.std_amount, r.s, rel_tol=1e-6, abs_tol=1e-6)


def test_user_defined_window_apply_median(spark, sf001):
    got = extensions.user_defined_window_apply(spark, sf001)
    want = _duck(f"""SELECT count(*), count(DISTINCT user_id) FROM (SELECT DISTINCT user_id,
                     event_time // 3600000 FROM '{sf001}/txn_events.parquet')""")
    assert got.count() == want[0][0]
    med = {(r.user_id, r.window_start): r.median_amount for r in got.collect()}
    ref = _duck(f"""SELECT user_id, make_timestamp((event_time // 3600000) * 3600000000), median(amount)
                    FROM '{sf001}/txn_events.parquet' GROUP BY 1, 2""")
    for u, ws, m in ref:
        g = med[(u, ws)]
        assert (g is None and m is None) or math.isclose(g, m)


def test_row_map_and_flat_map(spark, sf001):
    bands = {r.band for r in extensions.user_defined_row_map(spark, sf001).collect()}
    assert bands <= {"refund", "small", "medium", "large", "very_large", None}
    lines = extensions.user_defined_flat_map(spark, sf001)
    n_lines = _duck(f"""SELECT sum(len(string_split(msg_value, chr(10)))) FROM '{sf001}/topic_messages.parquet'
                        WHERE topic = 'app-log' AND msg_value IS NOT NULL""")[0][0]
    assert lines.count() == n_lines


def test_keyed_state_fold_bursts(spark, sf001):
    bursts = extensions.keyed_state_fold(spark, sf001)
    total = bursts.agg(F.sum("txn_count")).first()[0]
    want = _duck(f"""SELECT count(*) FROM (SELECT * FROM '{sf001}/txn_events.parquet'
                     QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY "offset") = 1) WHERE user_id IS NOT NULL""")[0][0]
    assert total == want
    # consecutive bursts of a user are at least the quiet period apart
    rows = sorted((r.user_id, r.burst_start, r.burst_end) for r in bursts.collect())
    for (u1, _s1, e1), (u2, s2, _e2) in zip(rows, rows[1:]):
        if u1 == u2:
            assert s2 - e1 >= extensions.QUIET_MS


def test_resumable_totals_survive_restarts(spark, data_root):
    """Input arrives as four files; the stream is stopped and restarted between them and
    must end with the totals of one uninterrupted batch run."""
    src = os.path.join(data_root, "odd", "txn_events.parquet")
    inbox = tempfile.mkdtemp(prefix="totals-inbox-")
    sink, ckpt = tempfile.mkdtemp(prefix="totals-sink-"), tempfile.mkdtemp(prefix="totals-ckpt-")
    parts = spark.read.parquet(src).orderBy("offset").repartitionByRange(4, "offset")
    staged = tempfile.mkdtemp(prefix="totals-parts-")
    parts.write.mode("overwrite").parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    for i, f in enumerate(files):
        shutil.copy(os.path.join(staged, f), os.path.join(inbox, f"txn_events_{i:03d}.parquet"))
        streams.resumable_totals_run(spark, inbox, sink, ckpt, max_files=1)
        if i == 1:  # a replay of the same run changes nothing
            streams.resumable_totals_run(spark, inbox, sink, ckpt, max_files=1)
    got = {r.user_id: (r.total_amount, r.txn_count) for r in streams.read_user_totals(spark, sink).collect()}
    want = {u: (s, n) for u, s, n in _duck(f"""SELECT user_id, sum(amount), count(*) FROM (SELECT * FROM '{src}'
            QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY "offset") = 1) WHERE user_id IS NOT NULL GROUP BY 1""")}
    assert got.keys() == want.keys()
    for u, (s, n) in want.items():
        assert got[u][1] == n
        assert (got[u][0] is None and s is None) or math.isclose(got[u][0], s, rel_tol=1e-9)
