"""The chunked scan equals a single ordered pass, also when every key is cut into many chunks."""

import random

from pyspark.sql import functions as F

from tidepool.operators import count_windows as CW
from tidepool.operators import lateness as L
from tidepool.operators import running as R
from tidepool.operators import scan
from tidepool.operators.scan import Agg


def _frame(spark, n=600, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", None])
        value = None if rnd.random() < 0.1 else round(rnd.uniform(-50, 500), 2)
        rows.append((key, rnd.randint(0, 200), i, value))  # repeated times, ties broken by seq
    return rows, spark.createDataFrame(rows, "k STRING, t BIGINT, seq BIGINT, v DOUBLE")


def _reference(rows, keyed=True):
    groups = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2])):
        groups.setdefault(r[0] if keyed else None, []).append(r)
    out = {}
    for g in groups.values():
        total, n, lo, hi, first, prev_max = None, 0, None, None, g[0][2], None
        for k, t, seq, v in g:
            n += 1
            if v is not None:
                total = v if total is None else total + v
                lo = v if lo is None else min(lo, v)
                hi = v if hi is None else max(hi, v)
            out[seq] = (n, total, lo, hi, first, prev_max)
            prev_max = t if prev_max is None else max(prev_max, t)
    return out


def test_running_matches_sequential(spark):
    rows, df = _frame(spark)
    for chunk_rows in [1, 7, 50, 10_000]:
        for keyed in [True, False]:
            keys = ["k"] if keyed else []
            got = scan.running(df, keys, ["t", "seq"], {
                "n": Agg("count", F.lit(1)), "s": Agg("sum", F.col("v")), "lo": Agg("min", F.col("v")),
                "hi": Agg("max", F.col("v")), "first": Agg("first", F.col("seq")),
                "prev_max": Agg("max", F.col("t"), exclusive=True),
            }, chunk_rows=chunk_rows).collect()
            want = _reference(rows, keyed)
            assert len(got) == len(rows)
            for r in got:
                n, s, lo, hi, first, prev_max = want[r.seq]
                assert (r.n, r.lo, r.hi, r.first, r.prev_max) == (n, lo, hi, first, prev_max), (chunk_rows, keyed)
                assert (r.s is None and s is None) or abs(r.s - s) < 1e-6


def test_shift_and_count_windows(spark):
    rows, df = _frame(spark, 300)
    got = CW.count_slide(df, ["k"], ["t", "seq"], 4, 2, {"total": ("sum", "v"), "rows": ("rows", None)}, chunk_rows=5)
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2])):
        by_key.setdefault(r[0], []).append(r[3])
    want = {}
    for k, vals in by_key.items():
        for n in range(2, len(vals) + 1, 2):
            window = vals[max(0, n - 4):n]
            nums = [v for v in window if v is not None]
            want[(k, n)] = (len(window), sum(nums) if nums else None)
    got_map = {(r.k, r.at_row): (r.rows, r.total) for r in got.collect()}
    assert got_map.keys() == want.keys()
    for key, (n, s) in want.items():
        gn, gs = got_map[key]
        assert gn == n and ((gs is None and s is None) or abs(gs - s) < 1e-6)


def test_range_frame_with_halo(spark):
    rows, df = _frame(spark, 400)
    got = scan.range_frame(df, ["k"], "t", 15, {"avg": F.avg("v"), "n": F.count(F.lit(1))}, chunk_rows=9).collect()
    for r in got:
        frame = [x for x in rows if x[0] == r.k and r.t - 15 <= x[1] <= r.t]
        vals = [x[3] for x in frame if x[3] is not None]
        assert r.n == len(frame)
        assert (r.avg is None and not vals) or abs(r.avg - sum(vals) / len(vals)) < 1e-6


def test_session_islands_gap_edges(spark):
    # gap exactly equal to the limit continues the session; one more starts a new one
    df = spark.createDataFrame([("u", 0, 1), ("u", 3, 2), ("u", 7, 3), ("u", 10, 4), (None, 0, 5)],
                               "k STRING, t BIGINT, seq BIGINT")
    from tidepool.operators.windows import session_islands
    out = session_islands(df, ["k"], "t", "seq", 3, {"n": ("rows", None)}, chunk_rows=1).collect()
    got = sorted((r.k or "", r.n) for r in out)
    assert got == [("", 1), ("u", 2), ("u", 2)]


def test_extreme_row_earliest_wins_ties(spark):
    # (user, amount) pairs of a keyed aggregation example
    df = spark.createDataFrame([("1", 199.0, 1), ("2", 299.0, 2), ("1", 599.0, 3), ("2", 99.0, 4), ("2", 899.0, 5),
                                ("2", 899.0, 6)], "u STRING, v DOUBLE, seq BIGINT")
    out = {r.seq: r for r in R.running_extreme_row(df, ["u"], ["seq"], "v", "seq", chunk_rows=1).collect()}
    assert [out[i].max_seq for i in range(1, 7)] == [1, 2, 3, 2, 5, 5]
    assert [out[i].min_seq for i in range(1, 7)] == [1, 2, 1, 4, 4, 4]
    sums = {r.seq: r.running_total for r in R.running_sum(df, ["u"], ["seq"], "v").collect()}
    assert [sums[i] for i in range(1, 6)] == [199, 299, 798, 398, 1297]


def test_watermark_and_lateness_fixture(spark):
    # seconds 0, 13, 9, 15, 9, 18, 9 in arrival order; 10 s windows, 2 s delay, 5 s lateness
    times = [0, 13, 9, 15, 9, 18, 9]
    df = spark.createDataFrame([(i, t * 1000, "k", 100.0) for i, t in enumerate(times)],
                               "seq BIGINT, ts BIGINT, k STRING, v DOUBLE")
    revs = L.window_revisions(df, ["k"], "ts", ["seq"], 10_000, 2000, 5000, "v", chunk_rows=2)
    first = sorted((r.revision, r.rows) for r in revs.collect() if r.window_start.timestamp() == 0)
    assert first == [(0, 1), (1, 2), (2, 3)]
    expired = L.late_rows(df, "ts", ["seq"], 10_000, 2000, 5000, chunk_rows=2).collect()
    assert [r.seq for r in expired] == [6]


def test_hot_key_holding_a_third_is_split_evenly(spark):
    # one key holds a third of 30,000 rows; the rest spread over 2,000 keys
    rows = [("hot" if i % 3 == 0 else f"k{i % 2000}", i) for i in range(30_000)]
    df = spark.createDataFrame(rows, "k STRING, t BIGINT")
    chunked, hot, chunk_rows = scan.with_chunks(df, ["k"], ["t"], chunk_rows=500)
    assert [r.k for r in hot.collect()] == ["hot"]
    sizes = [r["count"] for r in chunked.where(F.col("k") == "hot").groupBy("_chunk").count().collect()]
    assert len(sizes) == 20 and max(sizes) <= 2 * chunk_rows
    assert chunked.where(F.col("k") != "hot").agg(F.max("_chunk")).first()[0] == 0


def test_far_off_values_leave_chunks_even(spark):
    # 20,000 rows within a second and a few with tiny or huge times, with and without keys
    rows = [("hot", 1_700_000_000_000 + i % 1000, i) for i in range(20_000)]
    rows += [("hot", 5, -1), ("hot", None, -2), ("hot", 9_000_000_000_000_000, -3), ("b", 7, -4)]
    df = spark.createDataFrame(rows, "k STRING, t BIGINT, seq BIGINT")
    for keys in [["k"], []]:
        chunked, _, chunk_rows = scan.with_chunks(df, keys, ["t", "seq"], chunk_rows=1000)
        sizes = [r["count"] for r in chunked.groupBy("_chunk").count().collect()]
        assert sum(sizes) == len(rows) and len(sizes) >= 15 and max(sizes) <= 2 * chunk_rows
        # a null time sorts first
        assert scan.row_numbers(df, keys, ["t", "seq"], "rn", 1000).where("seq = -2").first().rn == 1


def test_dense_rows_are_copied_at_most_twice(spark):
    df = spark.range(5000).select((F.col("id") % 50).alias("t"), F.lit("a").alias("k"))
    chunked, _, _ = scan.with_chunks(df, ["k"], ["t"], chunk_rows=100, reach=20)
    assert chunked.count() <= 3 * 5000
