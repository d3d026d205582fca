"""Jobs over raw message-topic records: decoding, transcoding, routing, log text and
keyed upsert topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import codecs as C
from tidepool.operators import aggregates as A
from tidepool.operators import transforms as X
from tidepool.operators.streams import latest_per_key
from tidepool.plans.common import table
from tidepool.session import use_utc, work_path
from tidepool.streaming.jobs import write_table_stream
from tidepool.streaming.runner import run_available
from tidepool.tables import SCHEMAS, stream_table


def _topic(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    return table(spark, base_dir, "topic_messages").where(F.col("topic") == F.lit(topic))


def decode_sensor_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """JSON sensor messages decoded into typed readings; malformed messages are flagged.

    A field is taken only when it has the expected JSON type (string id, number
    temperature, integer timestamp); otherwise that column alone is null.
    """
    msgs = _topic(spark, base_dir, "sensor-json").select("kafka_partition", "kafka_offset", C.parse_variant("msg_value").alias("_v"))
    ok = C.is_object(F.col("_v"))
    v = F.col("_v")
    return msgs.select(
        "kafka_partition",
        "kafka_offset",
        F.when(ok, C.json_string(v, "deviceId")).alias("device_id"),
        F.when(ok, C.json_number(v, "temperature")).alias("temperature"),
        F.when(ok, C.json_integer(v, "timestamp")).alias("reading_time"),
        (~ok).alias("malformed"),
    )


DECODE_SENSOR_JSON_SQL = """
WITH v AS (SELECT kafka_partition, kafka_offset,
                  CASE WHEN json_valid(msg_value) THEN CAST(msg_value AS JSON) END AS j
           FROM topic_messages WHERE topic = 'sensor-json'),
m AS (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS ok FROM v)
SELECT kafka_partition, kafka_offset,
       CASE WHEN ok AND json_type(j, '$.deviceId') = 'VARCHAR' THEN j ->> '$.deviceId' END AS device_id,
       CASE WHEN ok AND json_type(j, '$.temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(j ->> '$.temperature' AS DOUBLE) END AS temperature,
       CASE WHEN ok AND json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(j ->> '$.timestamp' AS BIGINT) END AS reading_time,
       NOT ok AS malformed
FROM m
"""


def _order_line(line: str) -> tuple[list[Column], Column]:
    """The typed fields of a comma-separated order, and whether it is valid."""
    parts = C.split_exact(line, ",")
    f = [F.get(parts, i) for i in range(4)]
    amount, ts = C.strict_int(f[2], "int"), C.strict_int(f[3], "bigint")
    valid = (F.size(parts) == 4) & (f[0] != "") & (f[1] != "") & amount.isNotNull() & ts.isNotNull()
    return [f[0], f[1], amount, ts], F.coalesce(valid, F.lit(False))


def _order_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    fields, valid = _order_line("msg_value")
    return _topic(spark, base_dir, "order-csv").select(
        "kafka_partition", "kafka_offset", valid.alias("valid"),
        *[f.alias(name) for f, name in zip(fields, ["_id", "_user", "_amount", "_ts"])],
    )


def decode_order_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comma-separated order messages parsed into typed orders; malformed lines are marked."""
    fields = _order_fields(spark, base_dir)
    v = F.col("valid")
    return fields.select(
        "kafka_partition", "kafka_offset",
        F.when(v, F.col("_id")).alias("order_id"), F.when(v, F.col("_user")).alias("user_id"),
        F.when(v, F.col("_amount")).alias("amount"), F.when(v, F.col("_ts")).alias("order_ts"), "valid",
    )


_ORDER_CSV_PARSE = """
p AS (SELECT kafka_partition, kafka_offset, string_split(msg_value, ',') AS f
      FROM topic_messages WHERE topic = 'order-csv'),
c AS (SELECT *, coalesce(len(f) = 4 AND f[1] <> '' AND f[2] <> ''
                         AND regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
                         AND regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL, false) AS valid
      FROM p)"""

DECODE_ORDER_CSV_SQL = f"""
WITH {_ORDER_CSV_PARSE}
SELECT kafka_partition, kafka_offset, CASE WHEN valid THEN f[1] END AS order_id, CASE WHEN valid THEN f[2] END AS user_id,
       CASE WHEN valid THEN CAST(f[3] AS INTEGER) END AS amount, CASE WHEN valid THEN CAST(f[4] AS BIGINT) END AS order_ts,
       valid
FROM c
"""


def order_csv_to_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid comma-separated orders re-encoded as compact JSON records."""
    fields = _order_fields(spark, base_dir).where(F.col("valid"))
    return fields.select(
        "kafka_partition", "kafka_offset",
        C.encode_json({"orderId": F.col("_id"), "userId": F.col("_user"), "amount": F.col("_amount"), "ts": F.col("_ts")})
        .alias("json_value"),
    )


ORDER_CSV_TO_JSON_SQL = f"""
WITH {_ORDER_CSV_PARSE}
SELECT kafka_partition, kafka_offset,
       CAST(json_object('orderId', f[1], 'userId', f[2], 'amount', CAST(f[3] AS INTEGER), 'ts', CAST(f[4] AS BIGINT))
            AS VARCHAR) AS json_value
FROM c WHERE valid
"""


USER_EVENT_RECORDS = {
    "user": {"user_id": ("userId", "string"), "name": ("name", "string"), "balance": ("balance", "number"),
             "age": ("age", "int")},
    "event": {"event_id": ("eventId", "int"), "event_name": ("eventName", "string")},
}


def _user_event_split(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    msgs = _topic(spark, base_dir, "user-events")
    return X.explode_tagged_json(msgs, "msg_value", "type", USER_EVENT_RECORDS, ["kafka_partition", "kafka_offset"])


def explode_user_event_arrays(spark: SparkSession, base_dir: str) -> DataFrame:
    """JSON arrays of mixed user and event records split into typed rows; other elements
    and broken messages go to the rejects output (``explode_rejects``)."""
    return _user_event_split(spark, base_dir)["rows"]


def explode_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The set-aside output: whole messages that are not JSON arrays (position null) and
    array elements of unknown type."""
    return _user_event_split(spark, base_dir)["rejects"]


def _app_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return _topic(spark, base_dir, "app-log").select("kafka_partition", "kafka_offset", "msg_value")


def route_log_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log lines routed to 'info' and 'error' by case-sensitive substring; a line may take
    both routes, and the main output (not returned) keeps every line."""
    routed = X.route(
        _app_log(spark, base_dir),
        {"info": F.col("msg_value").contains("INFO"), "error": F.col("msg_value").contains("ERROR")},
    )
    return routed.select("kafka_partition", "kafka_offset", "route")


ROUTE_LOG_LEVELS_SQL = """
SELECT kafka_partition, kafka_offset, 'info' AS route FROM topic_messages
WHERE topic = 'app-log' AND contains(msg_value, 'INFO')
UNION ALL
SELECT kafka_partition, kafka_offset, 'error' FROM topic_messages WHERE topic = 'app-log' AND contains(msg_value, 'ERROR')
"""


def error_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log messages mentioning ERROR anywhere, continuation lines included."""
    return X.filter_text(_app_log(spark, base_dir), "msg_value", contains="ERROR")


ERROR_LOG_LINES_SQL = """
SELECT kafka_partition, kafka_offset, msg_value FROM topic_messages WHERE topic = 'app-log' AND contains(msg_value, 'ERROR')
"""


def log_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each white-space separated token over all log messages."""
    return A.word_count(_app_log(spark, base_dir), "msg_value", r"[ \t\n\r\f\u000B]+")


LOG_WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (
    SELECT unnest(regexp_split_to_array(msg_value, '[ \\t\\n\\r\\f\\v]+')) AS word
    FROM topic_messages WHERE topic = 'app-log' AND msg_value IS NOT NULL)
WHERE word <> '' GROUP BY word
"""


def current_dept_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The department sales upsert topic read as a table: last value per key, null deletes."""
    msgs = _topic(spark, base_dir, "dept-sales-upsert")
    latest = latest_per_key(msgs, ["msg_key"], ["kafka_offset"], ["msg_value"])
    live = latest.where(F.col("msg_value").isNotNull())
    body = F.from_json(F.col("msg_value"), "deptno INT, salenum INT, ts STRING")
    return live.select(
        F.col("msg_key").alias("dept_key"), body["deptno"].alias("deptno"), body["salenum"].alias("salenum"),
        body["ts"].alias("ts"),
    )


CURRENT_DEPT_SALES_SQL = """
SELECT msg_key AS dept_key, CAST(msg_value ->> '$.deptno' AS INTEGER) AS deptno,
       CAST(msg_value ->> '$.salenum' AS INTEGER) AS salenum, msg_value ->> '$.ts' AS ts
FROM (SELECT * FROM topic_messages WHERE topic = 'dept-sales-upsert'
      QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY kafka_offset DESC) = 1)
WHERE msg_value IS NOT NULL
"""


def dead_letter_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages that their reader cannot use, unchanged, from the quarantine that the message
    stream writes."""
    root = work_path(spark, "messages")
    sort_messages_run(spark, base_dir, root)
    return read_messages(spark, root, "rejected")


def unusable(topic: Column, value: str) -> Column:
    """Whether the reader of ``topic`` has to reject the whole message. Topics without a strict
    reader reject none."""
    parsed = C.parse_variant(value)
    return F.coalesce(
        F.when(topic == "sensor-json", ~C.is_object(parsed))
        .when(topic == "order-csv", ~_order_line(value)[1])
        .when(topic == "user-events", ~C.is_array(parsed))
        .when(topic == "threshold-updates", C.strict_int(F.col(value)).isNull()),
        F.lit(False),
    )


def sort_messages_run(spark: SparkSession, inbox: str, root: str, max_files: int | None = None) -> None:
    """One run of the message stream: one pass over new messages writes the usable ones and the
    rejected ones to a folder each. Both commit together, so a restart repeats and loses none."""
    use_utc(spark)
    messages = stream_table(spark, inbox, "topic_messages", max_files)
    outcome = F.when(unusable(F.col("topic"), "msg_value"), "rejected").otherwise("accepted")
    run_available(write_table_stream(messages.withColumn("outcome", outcome), f"{root}/sorted", f"{root}/checkpoint", ["outcome"]))


def read_messages(spark: SparkSession, root: str, outcome: str) -> DataFrame:
    """The ``accepted`` or the ``rejected`` messages so far."""
    kept = spark.read.schema(f"{SCHEMAS['topic_messages']}, outcome STRING").parquet(f"{root}/sorted")
    return kept.where(F.col("outcome") == outcome).drop("outcome")


DEAD_LETTER_MESSAGES_SQL = """
SELECT * FROM topic_messages WHERE CASE topic
    WHEN 'sensor-json' THEN NOT coalesce(json_valid(msg_value) AND json_type(TRY_CAST(msg_value AS JSON)) = 'OBJECT', false)
    WHEN 'user-events' THEN NOT coalesce(json_valid(msg_value) AND json_type(TRY_CAST(msg_value AS JSON)) = 'ARRAY', false)
    WHEN 'order-csv' THEN NOT coalesce(
        regexp_full_match(msg_value, '[^,]+,[^,]+,-?[0-9]+,-?[0-9]+', 's')
        AND TRY_CAST(split_part(msg_value, ',', 3) AS INTEGER) IS NOT NULL
        AND TRY_CAST(split_part(msg_value, ',', 4) AS BIGINT) IS NOT NULL, false)
    WHEN 'threshold-updates' THEN NOT coalesce(
        regexp_full_match(msg_value, '-?[0-9]+') AND TRY_CAST(msg_value AS BIGINT) IS NOT NULL, false)
    ELSE false END
"""
