"""Payment jobs: fraud patterns, rule alerts, spend reports and record formats.

Jobs that count money use the clean transaction table (one row per ``tx_id``,
the first delivery); jobs about the log itself use every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import epoch_to_second, format_event_time, local_day, ms_to_ts, parse_event_time
from tidepool.operators import aggregates as A
from tidepool.operators import scan
from tidepool.operators.joins import match_rules, versioned_ranges
from tidepool.operators.patterns import match_sequence
from tidepool.plans.common import FIRST_TXNS_SQL, first_deliveries, table, txn_chunk_rows
from tidepool.sources.generators import from_rows


# ---------------------------------------------------------------- fraud patterns
def _fraud_matches(txns: DataFrame, chunk_rows: int | None = None) -> DataFrame:
    ok = F.col("status") == F.lit("success")
    return match_sequence(
        txns.where(F.col("user_id").isNotNull()),
        ["user_id"],
        ["event_time", "offset"],
        [ok & (F.col("amount") < 100), ok & (F.col("amount") > 3000)],
        ["tx_id", "amount"],
        ts="event_time",
        within=300_000,
        chunk_rows=chunk_rows,
    )


def fraud_small_then_large(spark: SparkSession, base_dir: str) -> DataFrame:
    """A successful payment under 100 directly followed (same user, event-time order) by a
    successful one over 3000 less than five minutes later."""
    txns = first_deliveries(spark, base_dir, "user_id", "amount", "status", "event_time")
    return small_then_large(txns, txn_chunk_rows(spark, base_dir)).drop("small_time", "large_time")


def small_then_large(txns: DataFrame, chunk_rows: int | None = None) -> DataFrame:
    """The matches among clean transactions, with the event times of both payments."""
    return _fraud_matches(txns, chunk_rows).select(
        "user_id",
        F.col("step0.tx_id").alias("small_tx_id"),
        F.col("step0.amount").alias("small_amount"),
        F.col("step1.tx_id").alias("large_tx_id"),
        F.col("step1.amount").alias("large_amount"),
        ((F.col("step1.event_time") - F.col("step0.event_time")) / F.lit(1000)).cast("long").alias("seconds"),
        F.col("step0.event_time").alias("small_time"),
        F.col("step1.event_time").alias("large_time"),
    )


FRAUD_MATCHES_SQL = f"""
{FIRST_TXNS_SQL},
seq AS (
    SELECT user_id, tx_id, amount, status, event_time,
           lead(tx_id) OVER w AS n_tx, lead(amount) OVER w AS n_amount, lead(status) OVER w AS n_status,
           lead(event_time) OVER w AS n_time
    FROM first_txns WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY event_time, "offset")
),
fraud AS (
    SELECT user_id, tx_id AS small_tx_id, amount AS small_amount, n_tx AS large_tx_id, n_amount AS large_amount,
           CAST(trunc((n_time - event_time) / 1000) AS BIGINT) AS seconds, n_time AS large_time
    FROM seq
    WHERE status = 'success' AND amount < 100 AND n_status = 'success' AND n_amount > 3000
      AND n_time - event_time < 300000
)"""

FRAUD_SMALL_THEN_LARGE_SQL = f"""
WITH {FRAUD_MATCHES_SQL}
SELECT user_id, small_tx_id, small_amount, large_tx_id, large_amount, seconds FROM fraud
"""


# ---------------------------------------------------------------- rule alerts
def _rule_alerts(spark: SparkSession, base_dir: str, txns: DataFrame | None = None) -> DataFrame:
    if txns is None:
        txns = first_deliveries(spark, base_dir, "user_id", "amount", "event_time")
    return amount_alerts(txns, table(spark, base_dir, "fraud_rules"))


def amount_alerts(txns: DataFrame, rules: DataFrame) -> DataFrame:
    """Clean transactions over the amount that a rule in force allows."""
    ranges = versioned_ranges(rules.select("rule_id", "max_amount", "valid_from"), "rule_id", "valid_from", F.col("max_amount"))
    txns = txns.select("tx_id", "user_id", "amount", "event_time")
    return match_rules(txns, ranges, "event_time", F.col("amount") > F.col("max_amount"))


def fraud_rule_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every transaction checked against the amount rule versions in force at its time;
    one alert per broken rule."""
    return _rule_alerts(spark, base_dir).select("tx_id", "user_id", "rule_id", "amount", "max_amount", "event_time")


RULE_ALERTS_SQL = f"""
{FIRST_TXNS_SQL},
rule_versions AS (
    SELECT rule_id, max_amount, valid_from,
           lead(valid_from) OVER (PARTITION BY rule_id ORDER BY valid_from) AS valid_to
    FROM (SELECT * FROM fraud_rules
          QUALIFY row_number() OVER (PARTITION BY rule_id, valid_from ORDER BY max_amount DESC) = 1)
),
rule_alerts AS (
    SELECT t.tx_id, t.user_id, r.rule_id, t.amount, r.max_amount, t.event_time
    FROM first_txns t JOIN rule_versions r
      ON r.valid_from <= t.event_time AND (r.valid_to IS NULL OR t.event_time < r.valid_to)
    WHERE t.amount > r.max_amount
)"""

FRAUD_RULE_ALERTS_SQL = f"""
WITH {RULE_ALERTS_SQL}
SELECT * FROM rule_alerts
"""


def location_frequency_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users who pay from more distinct locations in a day than a rule in force allows: per
    rule, the first moment of the day at which that holds."""
    txns = scan.materialize(first_deliveries(spark, base_dir, "user_id", "location", "event_time").select("user_id", "location", "event_time"))
    return location_alerts(txns, table(spark, base_dir, "fraud_rules"), txn_chunk_rows(spark, base_dir))


def location_alerts(txns: DataFrame, rules: DataFrame, chunk_rows: int | None = None) -> DataFrame:
    """The alerts among clean transactions, which are read three times.

    Only days on which a user pays from more locations than the strictest rule allows can hold
    one. There, a user's first payment at each location raises the day's count. These few rows
    and the distinct payment times go through one ordered scan, firsts before times, so every
    time sees the count up to and including itself.
    """
    txns = txns.where("user_id IS NOT NULL AND location IS NOT NULL AND event_time IS NOT NULL").withColumn("day", local_day("event_time"))
    txns = txns.join(_many_places(txns, rules), ["user_id", "day"], "left_semi")
    firsts = txns.groupBy("user_id", "day", "location").agg(F.min("event_time").alias("event_time"))
    times = txns.select("user_id", "day", "event_time").distinct()
    steps = scan.materialize(
        firsts.select("user_id", "day", "event_time", F.lit(1).alias("new")).unionByName(times.withColumn("new", F.lit(0)))
    )
    counted = scan.running(
        steps, ["user_id", "day"], ["event_time", -F.col("new")], {"location_count": scan.Agg("sum", F.col("new"))},
        chunk_rows,
    ).where("new = 0")
    ranges = versioned_ranges(rules, "rule_id", "valid_from", F.struct("max_amount", "max_location_frequency"))
    broken = match_rules(counted, ranges, "event_time", F.col("location_count") > F.col("max_location_frequency"))
    first = F.min(F.struct("event_time", "location_count", "max_location_frequency")).alias("first")
    return broken.groupBy("user_id", "day", "rule_id").agg(first).select(
        "user_id", "day", "rule_id", F.col("first.event_time").alias("alert_time"),
        F.col("first.location_count").alias("location_count"), F.col("first.max_location_frequency").alias("max_location_frequency"),
    )


def _many_places(txns: DataFrame, rules: DataFrame) -> DataFrame:
    """Each ``user_id`` and ``day`` with more distinct locations than the strictest rule version allows.

    Written out, so that Spark knows its size and sends it to the payments only if it is small.
    """
    strictest = rules.agg(F.min("max_location_frequency").alias("strictest"))
    places = txns.groupBy("user_id", "day").agg(F.countDistinct("location").alias("places"))
    # one row, however many rules there are
    return scan.materialize(places.join(F.broadcast(strictest), F.col("places") > F.col("strictest")).select("user_id", "day"))


LOCATION_FREQUENCY_ALERTS_SQL = f"""
WITH {FIRST_TXNS_SQL},
paid AS (
    SELECT user_id, location, event_time, CAST(make_timestamp((event_time + 28800000) * 1000) AS DATE) AS day
    FROM first_txns WHERE user_id IS NOT NULL AND location IS NOT NULL AND event_time IS NOT NULL
),
visits AS (SELECT user_id, day, location, min(event_time) AS seen FROM paid GROUP BY ALL),
counted AS (
    SELECT p.user_id, p.day, p.event_time, count(DISTINCT v.location) AS location_count
    FROM paid p JOIN visits v ON v.user_id = p.user_id AND v.day = p.day AND v.seen <= p.event_time GROUP BY ALL
),
versions AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY rule_id ORDER BY valid_from) AS valid_to
    FROM (SELECT * FROM fraud_rules QUALIFY row_number() OVER (
        PARTITION BY rule_id, valid_from ORDER BY max_amount DESC, max_location_frequency DESC) = 1)
)
SELECT user_id, day, rule_id, event_time AS alert_time, location_count, max_location_frequency
FROM counted JOIN versions ON valid_from <= event_time AND (valid_to IS NULL OR event_time < valid_to)
WHERE location_count > max_location_frequency
QUALIFY row_number() OVER (PARTITION BY user_id, day, rule_id ORDER BY event_time) = 1
"""


# ---------------------------------------------------------------- spend reports
def big_spender_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users whose successful spend exceeds 300."""
    paid = first_deliveries(spark, base_dir, "user_id", "status", "amount").where(
        (F.col("status") == "success") & F.col("amount").isNotNull() & F.col("user_id").isNotNull()
    )
    return A.group_having(
        paid, ["user_id"],
        {"total_amount": F.sum("amount"), "txn_count": F.count(F.lit(1))},
        F.col("total_amount") > 300,
    )


BIG_SPENDER_USERS_SQL = f"""
WITH {FIRST_TXNS_SQL}
SELECT user_id, sum(amount) AS total_amount, count(*) AS txn_count
FROM first_txns WHERE status = 'success' AND amount IS NOT NULL AND user_id IS NOT NULL
GROUP BY user_id HAVING sum(amount) > 300
"""


def _by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_deliveries(spark, base_dir, "location", "status", "amount", "event_time").withColumn(
        "day", local_day("event_time")
    )


def _txn_aggs() -> dict:
    return {"txn_count": F.count(F.lit(1)), "total_amount": F.sum("amount")}


def txn_grouping_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and totals for the grouping sets (location, status), (location) and ()."""
    out = A.grouping_sets(
        _by_day(spark, base_dir), [["location", "status"], ["location"], []], ["location", "status"], _txn_aggs()
    )
    return out.select("location", "status", "g_location", "g_status", "txn_count", "total_amount")


TXN_GROUPING_SETS_SQL = f"""
WITH {FIRST_TXNS_SQL}
SELECT location, status, CAST(grouping(location) AS INTEGER) AS g_location,
       CAST(grouping(status) AS INTEGER) AS g_status, count(*) AS txn_count, sum(amount) AS total_amount
FROM first_txns GROUP BY GROUPING SETS ((location, status), (location), ())
"""


def txn_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and totals for every combination of location and status."""
    out = A.cube(_by_day(spark, base_dir), ["location", "status"], _txn_aggs())
    return out.select("location", "status", "g_location", "g_status", "txn_count", "total_amount")


TXN_CUBE_SQL = f"""
WITH {FIRST_TXNS_SQL}
SELECT location, status, CAST(grouping(location) AS INTEGER) AS g_location,
       CAST(grouping(status) AS INTEGER) AS g_status, count(*) AS txn_count, sum(amount) AS total_amount
FROM first_txns GROUP BY CUBE (location, status)
"""


def txn_rollup_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals rolled up from (day, location, status) to the grand total, sorted with the
    most rolled-up levels first."""
    out = A.rollup(_by_day(spark, base_dir), ["day", "location", "status"], _txn_aggs())
    out = out.withColumn("level", (F.col("g_day") + F.col("g_location") + F.col("g_status")).cast("int"))
    return A.sort_report(
        out.select("day", "location", "status", "level", "txn_count", "total_amount"),
        [F.col("level").desc(), F.col("day").asc_nulls_first(), F.col("location").asc_nulls_first(),
         F.col("status").asc_nulls_first()],
    )


TXN_ROLLUP_REPORT_SQL = f"""
WITH {FIRST_TXNS_SQL},
d AS (SELECT *, CAST(make_timestamp((event_time + 28800000) * 1000) AS DATE) AS day FROM first_txns)
SELECT day, location, status,
       CAST(grouping(day) + grouping(location) + grouping(status) AS INTEGER) AS level,
       count(*) AS txn_count, sum(amount) AS total_amount
FROM d GROUP BY ROLLUP (day, location, status)
ORDER BY level DESC, day NULLS FIRST, location NULLS FIRST, status NULLS FIRST
"""


def status_label_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions per status label, through a small inline lookup table."""
    # status to label, matched exactly; anything else is 'other'
    labels = from_rows(spark, [("success", "ok"), ("fail", "failed")], "status STRING, label STRING")
    txns = table(spark, base_dir, "txn_events").select("status")
    # the lookup table is two inline rows
    labelled = txns.join(F.broadcast(labels), "status", "left")
    return labelled.groupBy(F.coalesce(F.col("label"), F.lit("other")).alias("label")).agg(
        F.count(F.lit(1)).alias("txn_count")
    )


STATUS_LABEL_LOOKUP_SQL = """
SELECT coalesce(l.label, 'other') AS label, count(*) AS txn_count
FROM txn_events t LEFT JOIN (VALUES ('success', 'ok'), ('fail', 'failed')) AS l(status, label) ON t.status = l.status
GROUP BY 1
"""


def large_success_txns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Large successful transactions selected with SQL over the transaction view."""
    return spark.sql(
        """
        SELECT `offset`, tx_id, user_id, amount, CAST(round(amount * 100) AS BIGINT) AS amount_cents
        FROM {txns}
        WHERE status = 'success' AND amount >= 10000
        """,
        txns=table(spark, base_dir, "txn_events"),
    )


LARGE_SUCCESS_TXNS_SQL = """
SELECT "offset", tx_id, user_id, amount, CAST(round(amount * 100) AS BIGINT) AS amount_cents
FROM txn_events WHERE status = 'success' AND amount >= 10000
"""


def txn_computed_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions with declared computed columns and the source file as metadata."""
    from tidepool.sources.files import declare_columns

    txns = table(spark, base_dir, "txn_events")
    out = declare_columns(
        txns,
        computed={
            "event_ts": ms_to_ts("event_time"),
            "amount_cents": F.round(F.col("amount") * 100).cast("long"),
        },
        metadata={"source_file": "file_name"},
    )
    return out.select("offset", "event_ts", "amount_cents", "source_file")


TXN_COMPUTED_COLUMNS_SQL = """
SELECT "offset", make_timestamp(event_time * 1000) AS event_ts, CAST(round(amount * 100) AS BIGINT) AS amount_cents,
       'txn_events.parquet' AS source_file
FROM txn_events
"""


def txn_time_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event times as local text and whole seconds, and text times parsed back to epoch ms."""
    txns = table(spark, base_dir, "txn_events")
    return txns.select(
        "offset",
        format_event_time("event_time").alias("event_text"),
        epoch_to_second("event_time").alias("event_second"),
        parse_event_time("ts").alias("parsed_ms"),
    )


TXN_TIME_TEXT_SQL = """
SELECT "offset",
       strftime(make_timestamp((event_time + 28800000) * 1000), '%Y-%m-%d %H:%M:%S') AS event_text,
       make_timestamp((event_time - (((event_time % 1000) + 1000) % 1000)) * 1000) AS event_second,
       CASE
         WHEN regexp_full_match(ts, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
           THEN epoch_ms(try_strptime(ts, '%Y-%m-%d %H:%M:%S')) - 28800000
         WHEN regexp_full_match(ts, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}\\.\\d{3}\\+08:00')
           THEN epoch_ms(try_strptime(substr(ts, 1, 23), '%Y-%m-%dT%H:%M:%S.%g')) - 28800000
       END AS parsed_ms
FROM txn_events
"""


def deduplicate_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean transaction table: one row per tx_id, its first delivery, all columns."""
    return first_deliveries(spark, base_dir)


DEDUPLICATE_TRANSACTIONS_SQL = f"""
WITH {FIRST_TXNS_SQL}
SELECT "offset", tx_id, user_id, amount, status, event_time, ts, location, arrival_time FROM first_txns
"""


def txn_topic_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions encoded as keyed JSON records; the key is the tx_id, stable across
    redeliveries, so readers can drop duplicates."""
    from tidepool.functions.codecs import encode_json

    txns = first_deliveries(spark, base_dir, "user_id", "amount", "status", "event_time", "ts", "location")
    return txns.select(
        F.col("tx_id").alias("record_key"),
        encode_json(
            {
                "txId": F.col("tx_id"), "userId": F.col("user_id"), "amount": F.col("amount"),
                "status": F.col("status"), "eventTime": F.col("event_time"), "ts": F.col("ts"),
                "location": F.col("location"),
            }
        ).alias("record_value"),
    )


# ---------------------------------------------------------------- daily risk
def user_risk_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and local day: transactions, successful spend, fraud pattern matches,
    rule alerts and login failure bursts."""
    from tidepool.plans.logins import login_failure_bursts

    txns = first_deliveries(spark, base_dir, "user_id", "event_time", "status", "amount").where(
        F.col("user_id").isNotNull()
    )
    spend = txns.groupBy("user_id", local_day("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.coalesce(
            F.sum(F.when(F.col("status") == "success", F.col("amount"))), F.lit(0.0)
        ).alias("success_amount"),
    )
    fraud = _fraud_matches(txns, txn_chunk_rows(spark, base_dir)).groupBy(
        "user_id", local_day("step1.event_time").alias("day")
    ).agg(F.count(F.lit(1)).alias("fraud_matches"))
    rules = _rule_alerts(spark, base_dir, txns).groupBy("user_id", local_day("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rule_alerts")
    )
    bursts = login_failure_bursts(spark, base_dir).groupBy(
        "user_id", local_day("first_time").alias("day")
    ).agg(F.count(F.lit(1)).alias("failure_bursts"))
    out = (
        spend.join(bursts, ["user_id", "day"], "full")
        .join(fraud, ["user_id", "day"], "left")
        .join(rules, ["user_id", "day"], "left")
    )
    return out.select(
        "user_id",
        "day",
        F.coalesce("txn_count", F.lit(0)).cast("long").alias("txn_count"),
        F.coalesce("success_amount", F.lit(0.0)).alias("success_amount"),
        F.coalesce("fraud_matches", F.lit(0)).cast("long").alias("fraud_matches"),
        F.coalesce("rule_alerts", F.lit(0)).cast("long").alias("rule_alerts"),
        F.coalesce("failure_bursts", F.lit(0)).cast("long").alias("failure_bursts"),
    )


_DAY = "CAST(make_timestamp(({t} + 28800000) * 1000) AS DATE)"

USER_RISK_DAILY_SQL = f"""
WITH {FIRST_TXNS_SQL},
seq AS (
    SELECT user_id, tx_id, amount, status, event_time,
           lead(tx_id) OVER w AS n_tx, lead(amount) OVER w AS n_amount, lead(status) OVER w AS n_status,
           lead(event_time) OVER w AS n_time
    FROM first_txns WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY event_time, "offset")
),
fraud AS (
    SELECT user_id, {_DAY.format(t="n_time")} AS day, count(*) AS fraud_matches FROM seq
    WHERE status = 'success' AND amount < 100 AND n_status = 'success' AND n_amount > 3000
      AND n_time - event_time < 300000
    GROUP BY 1, 2
),
rule_versions AS (
    SELECT rule_id, max_amount, valid_from,
           lead(valid_from) OVER (PARTITION BY rule_id ORDER BY valid_from) AS valid_to
    FROM (SELECT * FROM fraud_rules
          QUALIFY row_number() OVER (PARTITION BY rule_id, valid_from ORDER BY max_amount DESC) = 1)
),
rules AS (
    SELECT t.user_id, {_DAY.format(t="t.event_time")} AS day, count(*) AS rule_alerts
    FROM first_txns t JOIN rule_versions r
      ON r.valid_from <= t.event_time AND (r.valid_to IS NULL OR t.event_time < r.valid_to)
    WHERE t.amount > r.max_amount AND t.user_id IS NOT NULL
    GROUP BY 1, 2
),
login_seq AS (
    SELECT user_id, status, event_time, lead(status, 1) OVER w AS s1, lead(status, 2) OVER w AS s2,
           lead(event_time, 2) OVER w AS t2
    FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY event_time, "offset")
),
bursts AS (
    SELECT user_id, {_DAY.format(t="event_time")} AS day, count(*) AS failure_bursts FROM login_seq
    WHERE status = 'fail' AND s1 = 'fail' AND s2 = 'fail' AND t2 - event_time < 10000 AND user_id IS NOT NULL
    GROUP BY 1, 2
),
spend AS (
    SELECT user_id, {_DAY.format(t="event_time")} AS day, count(*) AS txn_count,
           coalesce(sum(CASE WHEN status = 'success' THEN amount END), 0) AS success_amount
    FROM first_txns WHERE user_id IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(s.user_id, b.user_id) AS user_id, coalesce(s.day, b.day) AS day,
       coalesce(s.txn_count, 0) AS txn_count, coalesce(s.success_amount, 0) AS success_amount,
       coalesce(f.fraud_matches, 0) AS fraud_matches, coalesce(r.rule_alerts, 0) AS rule_alerts,
       coalesce(b.failure_bursts, 0) AS failure_bursts
FROM spend s FULL JOIN bursts b ON s.user_id = b.user_id AND s.day = b.day
LEFT JOIN fraud f ON f.user_id = coalesce(s.user_id, b.user_id) AND f.day = coalesce(s.day, b.day)
LEFT JOIN rules r ON r.user_id = coalesce(s.user_id, b.user_id) AND r.day = coalesce(s.day, b.day)
"""
