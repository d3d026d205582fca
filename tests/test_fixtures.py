"""Small worked cases of the jobs' behaviour, built in the test."""

import datetime as dt

from pyspark.sql import functions as F

from tidepool.functions.time import format_event_time, parse_event_time
from tidepool.operators import aggregates as A
from tidepool.operators import joins as J
from tidepool.operators import patterns as P
from tidepool.operators import windows as W
from tidepool.operators.streams import apply_changelog


def test_word_count_drops_empty_tokens(spark):
    df = spark.createDataFrame([(" hello world  hello",), ("beautiful world\tworld",), (None,)], "line STRING")
    got = {r.word: r["count"] for r in A.word_count(df, "line", r"[ \t\n\r]+").collect()}
    assert got == {"hello": 2, "world": 3, "beautiful": 1}


def test_time_text_round_trip(spark):
    df = spark.createDataFrame([("2025-05-20 14:30:00",), ("2025-05-20T14:30:00.250+08:00",), ("",), (None,), ("x",)],
                               "ts STRING")
    got = [r[0] for r in df.select(parse_event_time("ts")).collect()]
    assert got == [1747722600000, 1747722600250, None, None, None]
    text = spark.range(1).select(format_event_time(F.lit(1747722600000)).alias("t")).first().t
    assert text == "2025-05-20 14:30:00"


def test_sessions_and_hops(spark):
    df = spark.createDataFrame([(s,) for s in [0, 6, 20]], "s BIGINT").withColumn("ts", F.timestamp_seconds("s"))
    sess = W.session(df, [], "ts", "3 seconds", {"n": ("rows", None)}).orderBy("session_start").collect()
    assert [(r.session_start.second, r.session_end.second) for r in sess] == [(0, 3), (6, 9), (20, 23)]
    hop_df = spark.createDataFrame([(s,) for s in [0, 6, 14, 18]], "s BIGINT").withColumn("ts", F.timestamp_seconds("s"))
    hops = W.hop(hop_df, [], "ts", "10 seconds", "5 seconds", {"n": ("rows", None)}).collect()
    counts = sorted((int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()), r.n) for r in hops)
    assert counts == [(-5, 1), (0, 2), (5, 2), (10, 2), (15, 1)]


def test_cumulate(spark):
    df = spark.createDataFrame([(t,) for t in [0, 6000, 13000]], "t BIGINT")
    out = W.cumulate(df, [], "t", 5000, 20000, {"n": ("rows", None)}).collect()
    got = sorted((int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp()), r.n) for r in out)
    assert got == [(5, 1), (10, 2), (15, 3), (20, 3)]


def test_interval_join_bounds(spark):
    clicks = spark.createDataFrame([("u", 0)], "user STRING, click BIGINT")
    buys = spark.createDataFrame([("u", 1_800_000), ("u", 3_600_000), (None, 10)], "user STRING, buy BIGINT")
    excl = J.interval_join(clicks, buys, ["user"], "click", "buy", 0, 3_600_000, upper_inclusive=False).count()
    incl = J.interval_join(clicks, buys, ["user"], "click", "buy", 0, 3_600_000, upper_inclusive=True).count()
    assert (excl, incl) == (1, 2)


def test_sequence_matches(spark):
    # user 1 fails at 0, 2, 5 s; user 2 succeeds between failures; user 3 fails four times in a row
    rows = [("1", 0, "fail"), ("1", 2000, "fail"), ("1", 5000, "fail"),
            ("2", 0, "fail"), ("2", 1000, "success"), ("2", 2000, "fail"), ("2", 3000, "fail"),
            ("3", 0, "fail"), ("3", 1000, "fail"), ("3", 2000, "fail"), ("3", 3000, "fail"),
            ("4", 0, "fail"), ("4", 5000, "fail"), ("4", 10000, "fail")]
    df = spark.createDataFrame([(u, t, s, i) for i, (u, t, s) in enumerate(rows)], "user STRING, t BIGINT, s STRING, seq BIGINT")
    failed = F.col("s") == "fail"
    got = P.match_sequence(df, ["user"], ["t", "seq"], [failed] * 3, ["t"], ts="t", within=10_000, chunk_rows=2)
    assert sorted(r.user for r in got.collect()) == ["1", "3", "3"]


def test_changelog_rows(spark):
    df = spark.createDataFrame([("+I", "Alice", 12), ("+I", "Bob", 5), ("-U", "Alice", 12), ("+U", "Alice", 100)],
                               "op STRING, name STRING, score INT")
    got = sorted(tuple(r) for r in apply_changelog(df, "op", ["name", "score"]).collect())
    assert got == [("Alice", 100, 1), ("Bob", 5, 1)]


def test_grouping_sets_counts(spark):
    # eleven population rows in four provinces
    rows = [("p1", "c1", "x1", 100), ("p1", "c1", "x2", 101), ("p1", "c2", "x3", 102),
            ("p2", "c3", "x4", 103), ("p2", "c3", "x5", 104), ("p2", "c4", "x6", 105),
            ("p3", "c5", "x7", 106), ("p3", "c5", "x8", 107), ("p3", "c6", "x9", 108),
            ("p4", "c7", "x10", 109), ("p4", "c8", "x11", 110)]
    df = spark.createDataFrame(rows, "pid STRING, cid STRING, xid STRING, num INT")
    aggs = {"total": F.sum("num")}
    totals = {r.pid: r.total for r in A.group_having(df, ["pid"], aggs).collect()}
    assert totals == {"p1": 303, "p2": 312, "p3": 321, "p4": 219}
    assert A.group_having(df, ["pid"], aggs, F.col("total") > 300).count() == 3
    assert A.rollup(df, ["pid", "cid", "xid"], aggs).count() == 1 + 4 + 8 + 11
    assert A.cube(df, ["pid", "cid", "xid"], aggs).count() > 24
