"""Jobs built on caller-supplied functions: keyed folds with timers, row maps, flat maps,
custom aggregates and whole-window functions, plus the socket line stream and console
preview."""

from __future__ import annotations

import math
from statistics import median

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import ms_to_ts
from tidepool.operators import custom as U
from tidepool.plans.common import first_deliveries, table

QUIET_MS = 10 * 60 * 1000  # a burst ends after ten minutes without a payment


def _burst_step(state, row):
    """One payment of a user: close the open burst when its quiet timer has fired."""
    t, amount = row["event_time"], row["amount"]
    out = []
    if state is not None and t >= state["deadline"]:
        out.append(_burst_row(state))
        state = None
    if state is None:
        state = {"user_id": row["user_id"], "start": t, "end": t, "n": 0, "total": None}
    state["end"] = t
    state["n"] += 1
    if amount is not None:
        state["total"] = amount if state["total"] is None else state["total"] + amount
    state["deadline"] = t + QUIET_MS
    return state, out


def _burst_row(state) -> dict:
    return {
        "user_id": state["user_id"], "burst_start": state["start"], "burst_end": state["end"],
        "txn_count": state["n"], "total_amount": state["total"],
    }


def keyed_state_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment bursts per user: a keyed fold whose timer closes a burst after ten quiet
    minutes (event time); at the end of input every pending timer fires."""
    txns = first_deliveries(spark, base_dir, "user_id", "event_time", "amount").where(F.col("user_id").isNotNull()).select(
        "user_id", "event_time", "offset", "amount"
    )
    return U.keyed_fold(
        txns, ["user_id"], ["event_time", "offset"], lambda: None, _burst_step,
        "user_id string, burst_start bigint, burst_end bigint, txn_count bigint, total_amount double",
        on_end=lambda state, key: [_burst_row(state)] if state is not None else [],
    )


AMOUNT_BANDS = [0.0, 100.0, 1000.0, 5000.0]  # lower edges of the bands small, medium, large, very large
BAND_NAMES = ["refund", "small", "medium", "large", "very_large"]


def _amount_band(amount: pd.Series) -> pd.Series:
    idx = np.digitize(amount.fillna(np.nan).to_numpy(dtype="float64"), AMOUNT_BANDS)
    out = pd.Series(np.array(BAND_NAMES, dtype=object)[idx])
    out[amount.isna().to_numpy()] = None
    return out


def user_defined_row_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """A vectorised caller function applied to every amount: its band name."""
    band = U.map_custom(_amount_band, "string")
    txns = table(spark, base_dir, "txn_events")
    return txns.select("offset", "amount", band(F.col("amount")).alias("band"))


def _log_lines(pdf: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for part, off, text in zip(pdf["kafka_partition"], pdf["kafka_offset"], pdf["msg_value"]):
        if text is None:
            continue
        for n, line in enumerate(text.split("\n")):
            words = line.split()
            level = words[2] if len(words) > 2 and words[2].isupper() else None
            rows.append({"kafka_partition": part, "kafka_offset": off, "line_no": n, "level": level, "line": line})
    return pd.DataFrame(rows, columns=["kafka_partition", "kafka_offset", "line_no", "level", "line"])


def user_defined_flat_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """A caller function turning each log message into one row per line with its level."""
    logs = table(spark, base_dir, "topic_messages").where(F.col("topic") == "app-log").select(
        "kafka_partition", "kafka_offset", "msg_value"
    )
    return U.flat_map_custom(
        logs, _log_lines, "kafka_partition int, kafka_offset bigint, line_no int, level string, line string"
    )


def _moments_create():
    return [0, 0.0, 0.0]


def _moments_add(acc, row):
    v = row["amount"]
    if v is not None:
        acc[0] += 1
        acc[1] += v
        acc[2] += v * v
    return acc


def _moments_merge(a, b):
    return [a[0] + b[0], a[1] + b[1], a[2] + b[2]]


def _moments_result(acc):
    n, s, q = acc
    if n == 0:
        return {"amounts": 0, "mean_amount": None, "std_amount": None}
    mean = s / n
    return {"amounts": n, "mean_amount": mean, "std_amount": max(q / n - mean * mean, 0.0) ** 0.5}


def user_defined_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user mean and population standard deviation of amounts, from caller-supplied
    create/add/merge/result accumulators (map-side partial, then merge)."""
    txns = first_deliveries(spark, base_dir, "user_id", "amount").select("user_id", "amount")
    return U.aggregate_custom(
        txns, ["user_id"], _moments_create, _moments_add, _moments_merge, _moments_result,
        "user_id string, amounts bigint, mean_amount double, std_amount double",
    )


def _window_spread(key, start, end, rows: dict[str, list]) -> list[dict]:
    amounts = [a for a in rows["amount"] if a is not None and not math.isnan(a)]
    return [{
        "user_id": key[0], "window_start": start, "window_end": end, "txn_count": len(rows["amount"]),
        "median_amount": median(amounts) if amounts else None,
        "spread": max(amounts) - min(amounts) if amounts else None,
    }]


def user_defined_window_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """A caller function over each user's full hourly window: median amount and spread."""
    txns = table(spark, base_dir, "txn_events").select("user_id", "event_time", "amount")
    return U.window_apply(
        txns, ["user_id"], ms_to_ts("event_time"), "1 hour", _window_spread,
        "user_id string, window_start timestamp, window_end timestamp, txn_count bigint, median_amount double, "
        "spread double",
    )


def socket_line_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The line stream a text socket delivers (one ``value`` row per line), here fed with
    the application log messages so the line splitting runs on the real log text."""
    from tidepool.sources.socket import split_lines

    logs = table(spark, base_dir, "topic_messages").where(F.col("topic") == "app-log").select("msg_value")
    return split_lines(logs, "msg_value")


def console_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prints the 20 earliest-arriving transactions and returns them."""
    from tidepool.sinks.files import write_console

    preview = table(spark, base_dir, "txn_events").orderBy("arrival_time", "offset").limit(20)
    write_console(preview)
    return preview
