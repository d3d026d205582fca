"""Messages that cannot be read, and histories from changes in any order."""

import json
import os
import random

from pyspark.sql import functions as F

from tests.helpers import assert_same
from tidepool.functions.codecs import parse_variant
from tidepool.operators.streams import unbroken_periods
from tidepool.plans import topics


def test_each_message_lands_in_one_output_over_restarts(spark, data_root, tmp_path):
    src = os.path.join(data_root, "odd")
    messages = spark.read.parquet(f"{src}/topic_messages.parquet")
    parts = messages.randomSplit([1.0, 1.0, 1.0], seed=3)
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(str(tmp_path / "inbox" / f"topic_messages_{i}.parquet"))
        topics.sort_messages_run(spark, str(tmp_path / "inbox"), str(tmp_path / "out"), max_files=1)
    topics.sort_messages_run(spark, str(tmp_path / "inbox"), str(tmp_path / "out"))
    rejected, accepted = (topics.read_messages(spark, str(tmp_path / "out"), o) for o in ("rejected", "accepted"))
    assert_same(rejected, src, topics.DEAD_LETTER_MESSAGES_SQL)
    assert_same(rejected.unionByName(accepted), src, "SELECT * FROM topic_messages")


def test_text_after_a_json_value_is_rejected(spark):
    """Made-up texts; one imitates the end of an array."""
    texts = ['{"a":1}', ' [1, 2] ', '{"a":1},"end"] junk', '{"a":1} {}', '{"a":1', "", None, "1,2"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(F.to_json(parse_variant("t")).alias("v")).collect()
    assert [json.loads(r.v) if r.v else None for r in rows] == [{"a": 1}, [1, 2], None, None, None, None, None, None]


def test_periods_equal_a_slow_version(spark):
    """Made-up changes: unordered, replayed, two at one time, deletes, values that come back."""
    pick = random.Random(5)
    rows = [(pick.choice("ab"), pick.randrange(60), i, pick.choice(["+I", "+U", "+U", "-D"]), pick.choice([None, "x", "y"])) for i in range(120)]
    want = []
    for user in "ab":
        own, last = [r for r in rows if r[0] == user], None
        for t in range(61):
            now = max((r for r in own if r[1] <= t), key=lambda r: r[2], default=None)
            state = (now[4],) if now and now[3] != "-D" else None
            if state != last:
                if last is not None:
                    want[-1][2] = t
                if state is not None:
                    want.append([user, t, None, state[0]])
                last = state
    changes = spark.createDataFrame([*rows, rows[0]], "u string, at long, id long, op string, v string").repartition(3)
    got = unbroken_periods(changes, ["u"], "at", "id", F.col("op") != "-D", ["v"]).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)
