"""Device reading jobs: alerts, side warnings, streaks, dynamic thresholds, placement and
merged feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.codecs import strict_int
from tidepool.functions.time import ms_to_ts
from tidepool.operators import detectors as D
from tidepool.operators import scan
from tidepool.operators import transforms as X
from tidepool.operators.scan import Agg
from tidepool.plans.common import table
from tidepool.plans.topics import decode_sensor_json

def _is_temperature():
    return F.col("kind") == F.lit("temperature")


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "sensor_readings")


def overheat_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """An alert for every temperature reading above 100 degrees."""
    temps = _readings(spark, base_dir).where(_is_temperature())
    return X.threshold_alerts(temps, "value", 100, ["device_id", "value", "reading_time"])


OVERHEAT_ALERTS_SQL = """
SELECT device_id, value, reading_time FROM sensor_readings WHERE kind = 'temperature' AND value > 100
"""


def temperature_side_warnings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The warning output of a pass-through that sends temperatures above 34 aside."""
    readings = _readings(spark, base_dir)
    _main, warnings = X.tap_alerts(readings, _is_temperature() & (F.col("value") > 34), ["device_id", "value", "reading_time"])
    return warnings


TEMPERATURE_SIDE_WARNINGS_SQL = """
SELECT device_id, value, reading_time FROM sensor_readings WHERE kind = 'temperature' AND value > 34
"""


def sensor_streak_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three hot readings (> 50) in a row per device; normal readings and hour-old pending
    resets break the streak."""
    temps = _readings(spark, base_dir).where(_is_temperature() & F.col("value").isNotNull())
    temps = temps.withColumn("_hot", F.col("value") > 50)
    return D.streak_alerts(
        temps, ["device_id"], ["reading_time", "value"], "reading_time", "_hot", 3, 3_600_000, ["reading_time", "value"]
    )


def dynamic_threshold_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperatures compared with a threshold that a config topic keeps updating; reports
    alerts, accepted updates (notices) and rejected updates (errors)."""
    updates = table(spark, base_dir, "topic_messages").where(F.col("topic") == "threshold-updates").select(
        F.unix_millis("msg_time").alias("event_time"), F.unix_micros("msg_time").alias("_us"), "kafka_offset",
        "msg_value",
        strict_int(F.col("msg_value")).alias("threshold"),
    )
    temps = _readings(spark, base_dir).where(_is_temperature() & F.col("value").isNotNull()).select(
        "device_id", "reading_time", "value"
    )
    valid = updates.where(F.col("threshold").isNotNull())
    # readings and valid updates merged in time order (updates first at equal times);
    # the threshold in force is the latest update so far, a running maximum by
    # (time, offset) over the whole stream, computed in parallel chunks
    merged = valid.select(
        F.col("event_time").alias("_t"), F.lit(0).alias("_kind"), F.col("kafka_offset").alias("_o"),
        F.lit(None).cast("string").alias("device_id"), F.lit(None).cast("double").alias("value"),
        F.struct(F.col("_us").alias("t"), F.col("kafka_offset").alias("o"), F.col("threshold").alias("v")).alias("_upd"),
    ).unionByName(
        temps.select(
            F.col("reading_time").alias("_t"), F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("_o"),
            "device_id", "value",
            F.lit(None).cast("struct<t:bigint,o:bigint,v:bigint>").alias("_upd"),
        )
    )
    scanned = scan.running(merged, [], ["_t", "_kind", "_o"], {"_cur": Agg("max", F.col("_upd"))})
    readings = scanned.where(F.col("_kind") == 1).select(
        "device_id", F.col("_t").alias("event_time"), "value",
        F.coalesce(F.col("_cur.v"), F.lit(0)).cast("long").alias("threshold"),
    )
    alerts = readings.where(F.col("value") > F.col("threshold")).select(
        F.lit("alert").alias("kind"), "device_id", "event_time", "value", "threshold", F.lit(None).cast("string").alias("raw")
    )
    notices = valid.select(
        F.lit("notice").alias("kind"), F.lit(None).cast("string").alias("device_id"), "event_time",
        F.lit(None).cast("double").alias("value"), "threshold", F.lit(None).cast("string").alias("raw"),
    )
    errors = updates.where(F.col("threshold").isNull()).select(
        F.lit("error").alias("kind"), F.lit(None).cast("string").alias("device_id"), "event_time",
        F.lit(None).cast("double").alias("value"), F.lit(None).cast("long").alias("threshold"),
        F.col("msg_value").alias("raw"),
    )
    return alerts.unionByName(notices).unionByName(errors)


DYNAMIC_THRESHOLD_ALERTS_SQL = """
WITH u AS (
    SELECT epoch_ms(msg_time) AS t, kafka_offset, msg_value,
           CASE WHEN regexp_full_match(msg_value, '-?[0-9]+') THEN TRY_CAST(msg_value AS BIGINT) END AS threshold
    FROM topic_messages WHERE topic = 'threshold-updates'
),
r AS (SELECT device_id, reading_time, value FROM sensor_readings WHERE kind = 'temperature' AND value IS NOT NULL),
a AS (
    SELECT r.*, coalesce((SELECT arg_max(threshold, (t, kafka_offset)) FROM u
                          WHERE threshold IS NOT NULL AND u.t <= r.reading_time), 0) AS threshold
    FROM r
)
SELECT 'alert' AS kind, device_id, reading_time AS event_time, value, threshold, NULL AS raw FROM a WHERE value > threshold
UNION ALL
SELECT 'notice', NULL, t, NULL, threshold, NULL FROM u WHERE threshold IS NOT NULL
UNION ALL
SELECT 'error', NULL, t, NULL, NULL, msg_value FROM u WHERE threshold IS NULL
"""


def partition_devices_by_prefix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings placed by device family (IND to 0, MED to 1, others to 2); per device the
    partition it landed in and its number of readings."""
    placed = X.partition_by_rule(
        _readings(spark, base_dir).select("device_id"),
        [(F.col("device_id").startswith("IND"), 0), (F.col("device_id").startswith("MED"), 1)],
        2,
    )
    landed = placed.select("device_id", F.spark_partition_id().alias("partition_no"))
    return landed.groupBy("device_id").agg(
        F.min("partition_no").cast("int").alias("partition_no"), F.count(F.lit(1)).alias("readings")
    )


PARTITION_DEVICES_BY_PREFIX_SQL = """
SELECT device_id,
       CAST(CASE WHEN starts_with(device_id, 'IND') THEN 0 WHEN starts_with(device_id, 'MED') THEN 1 ELSE 2 END AS INTEGER)
         AS partition_no,
       count(*) AS readings
FROM sensor_readings GROUP BY device_id
"""


def union_sensor_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Table readings and decoded topic temperatures as one tagged reading stream."""
    from tidepool.operators.streams import unify_streams

    decoded = decode_sensor_json(spark, base_dir).where(
        ~F.col("malformed") & F.col("device_id").isNotNull() & F.col("reading_time").isNotNull()
    )
    return unify_streams(
        {
            "table": (_readings(spark, base_dir), {
                "device_id": F.col("device_id"), "kind": F.col("kind"), "value": F.col("value"),
                "reading_time": F.col("reading_time"),
            }),
            "topic": (decoded, {
                "device_id": F.col("device_id"), "kind": F.lit("temperature"), "value": F.col("temperature"),
                "reading_time": F.col("reading_time"),
            }),
        },
        tag="source",
    )


UNION_SENSOR_FEEDS_SQL = """
WITH v AS (SELECT CASE WHEN json_valid(msg_value) THEN CAST(msg_value AS JSON) END AS j
           FROM topic_messages WHERE topic = 'sensor-json'),
d AS (SELECT CASE WHEN json_type(j, '$.deviceId') = 'VARCHAR' THEN j ->> '$.deviceId' END AS device_id,
             CASE WHEN json_type(j, '$.temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  THEN CAST(j ->> '$.temperature' AS DOUBLE) END AS temperature,
             CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                  THEN TRY_CAST(j ->> '$.timestamp' AS BIGINT) END AS reading_time
      FROM v WHERE json_type(j) = 'OBJECT')
SELECT device_id, kind, value, reading_time, 'table' AS source FROM sensor_readings
UNION ALL
SELECT device_id, 'temperature', temperature, reading_time, 'topic' FROM d
WHERE device_id IS NOT NULL AND reading_time IS NOT NULL
"""


def device_hourly_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device and hour: number, range and mean of the temperatures, and the share above 50."""
    temps = _readings(spark, base_dir).where(_is_temperature() & F.col("value").isNotNull())
    hour = ms_to_ts(F.expr("reading_time - pmod(reading_time, 3600000)"))
    return temps.groupBy("device_id", hour.alias("hour_start")).agg(
        F.count("value").alias("readings"),
        F.min("value").alias("min_temperature"),
        F.max("value").alias("max_temperature"),
        F.avg("value").alias("avg_temperature"),
        F.avg((F.col("value") > 50).cast("double")).alias("hot_share"),
    )


DEVICE_HOURLY_HEALTH_SQL = """
SELECT device_id, make_timestamp((reading_time - ((reading_time % 3600000) + 3600000) % 3600000) * 1000) AS hour_start,
       count(*) AS readings, min(value) AS min_temperature, max(value) AS max_temperature, avg(value) AS avg_temperature,
       count(*) FILTER (value > 50) / count(*) AS hot_share
FROM sensor_readings WHERE kind = 'temperature' AND value IS NOT NULL GROUP BY 1, 2
"""
