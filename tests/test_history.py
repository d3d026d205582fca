"""What a micro-batch reads again of the rows that a stream brought before."""

from pyspark.sql import functions as F

from tidepool.functions.time import local_day
from tidepool.session import shuffles_for
from tidepool.streaming.history import DayHistory, new_rows, revise, standing

ROW = "id LONG, user STRING, t LONG"


def test_a_first_load_is_read_as_stored_and_later_ones_by_user(spark, tmp_path):
    history, results = DayHistory(spark, f"{tmp_path}/rows", ROW), DayHistory(spark, f"{tmp_path}/out", "user STRING, n LONG, change INT")
    read = []

    def detect(rows):
        read.append(("Join" in rows._jdf.queryExecution().optimizedPlan().toString(), {r.user for r in rows.collect()}))
        return rows.groupBy("user", local_day("t").alias("day")).agg(F.count("*").alias("n"))

    for batch_id, rows in enumerate([[(1, "a", 5), (2, "b", 6), (3, None, 7)], [(4, "a", 8), (1, "a", 5)]]):
        days = new_rows(spark.createDataFrame(rows, ROW), batch_id, history, "t", ["id"], "t")
        revise(detect, "user", "t", 1000, history, results, days, batch_id)
    assert read == [(False, {"a", "b", None}), (True, {"a"})]
    assert {(r.user, r.n) for r in standing(results).collect()} == {("a", 2), ("b", 1), (None, 1)}


def test_a_batch_is_not_read_again_to_count_it(spark, tmp_path):
    """A stream's source is read anew for each use of a batch: for its days, its first copies and its rows."""
    read = spark.sparkContext.accumulator(0)

    def row(values):
        read.add(1)
        return values

    history = DayHistory(spark, f"{tmp_path}/rows", ROW)
    rows = spark.sparkContext.parallelize([(1, "a", 5), (1, "a", 5), (2, None, 86_400_000), (3, "b", None)], 1).map(row)
    assert new_rows(spark.createDataFrame(rows, ROW), 0, history, "t", ["id"], "t") == ["1970-01-01", "1970-01-02"]
    assert read.value == 3 * 4
    assert {(r.id, r.user) for r in history.all().collect()} == {(1, "a"), (2, None)}


def test_shuffles_grow_with_the_rows_and_the_setting_comes_back(spark):
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    with shuffles_for(10, spark):
        assert spark.conf.get(name) == before
    with shuffles_for(100_000_001, spark):
        assert spark.conf.get(name) == "201"
    assert spark.conf.get(name) == before
