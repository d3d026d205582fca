"""Sources, codecs and small column helpers on rows built in the test."""

import datetime as dt

from pyspark.sql import functions as F

from tidepool.functions.codecs import render_message, strict_int, transcode
from tidepool.operators.transforms import partition_by_rule, route, stamp_arrival
from tidepool.sources.generators import from_rows, generate_sequence, generate_table
from tidepool.sources.topics import as_text_records, decode_values


def test_generate_table_is_deterministic_and_bounded(spark):
    fields = {"id": {"kind": "sequence", "start": 1}, "n": {"kind": "int", "min": 1, "max": 1000},
              "s": {"kind": "string", "length": 10}}
    a = generate_table(spark, 1000, fields, seed=7).collect()
    b = generate_table(spark, 1000, fields, seed=7).collect()
    assert a == b and len(a) == 1000
    assert [r.id for r in a] == list(range(1, 1001))
    assert all(1 <= r.n <= 1000 and len(r.s) == 10 for r in a)
    assert generate_sequence(spark, 5).count() == 5


def test_from_rows_numbers_rows(spark):
    rows = from_rows(spark, [("a",), ("b",)], "x STRING", seq=True).collect()
    assert [(r.x, r.seq) for r in rows] == [("a", 1), ("b", 2)]


def test_transcode_and_render(spark):
    df = spark.createDataFrame([("O1,u1,12,1000",)], "line STRING")
    out = df.select(
        transcode("line", "csv", "json", "orderId STRING, userId STRING, amount INT, ts BIGINT").alias("j"),
        render_message("order %s of %s: %.2f", F.lit("O1"), F.lit("u1"), F.lit(12.345)).alias("m"),
    ).first()
    assert out.j == '{"orderId":"O1","userId":"u1","amount":12,"ts":1000}'
    assert out.m == "order O1 of u1: 12.35"


def test_strict_int_rejects_padding_and_decimals(spark):
    df = spark.createDataFrame([("40",), (" 40",), ("40.5",), ("-7",), ("hot",), ("99999999999",), (None,)], "t STRING")
    got = [r[0] for r in df.select(strict_int(F.col("t"), "int")).collect()]
    assert got == [40, None, None, -7, None, None, None]


def test_topic_records_decode(spark):
    # made-up Kafka records for the test
    raw = spark.createDataFrame(
        [(b"k1", b'{"deptno":10,"salenum":3}', "t", 0, 5, dt.datetime(2025, 5, 20)),
         (None, b"not json", "t", 1, 6, dt.datetime(2025, 5, 20))],
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP",
    )
    recs = decode_values(as_text_records(raw), "json", "deptno INT, salenum INT").orderBy("kafka_offset").collect()
    assert (recs[0].msg_key, recs[0].deptno, recs[0].salenum) == ("k1", 10, 3)
    assert (recs[1].deptno, recs[1].salenum) == (None, None)


def test_routes_and_placement(spark):
    # made-up log lines for the test
    logs = spark.createDataFrame([("INFO a",), ("ERROR b",), ("INFO ERROR c",), ("WARNING d",)], "line STRING")
    routed = route(logs, {"info": F.col("line").contains("INFO"), "error": F.col("line").contains("ERROR")})
    assert sorted((r.line, r.route) for r in routed.collect()) == [
        ("ERROR b", "error"), ("INFO ERROR c", "error"), ("INFO ERROR c", "info"), ("INFO a", "info")]
    first = route(logs, {"info": F.col("line").contains("INFO"), "error": F.col("line").contains("ERROR")}, True)
    assert sorted(r.route for r in first.collect()) == ["error", "info", "info"]
    devices = spark.createDataFrame([("IND-1",), ("MED-2",), ("LAB-3",)], "device_id STRING")
    placed = partition_by_rule(devices, [(F.col("device_id").startswith("IND"), 0),
                                         (F.col("device_id").startswith("MED"), 1)], 2)
    got = {r.device_id: r.p for r in placed.select("device_id", F.spark_partition_id().alias("p")).collect()}
    assert got == {"IND-1": 0, "MED-2": 1, "LAB-3": 2}
    stamped = stamp_arrival(devices).select("arrival_time").first()[0]
    assert stamped is not None
