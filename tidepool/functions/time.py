"""Event-time conversions.

Event times are epoch milliseconds. Local text and calendar days are at a fixed
UTC offset (the platform's is +08:00), computed arithmetically so the result
does not depend on the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET_MS = 8 * 3600 * 1000  # UTC+08:00, the platform's local time
DAY_MS = 86_400_000


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ms_to_ts(ms: str | Column) -> Column:
    """Epoch milliseconds to a timestamp instant (milliseconds kept)."""
    return F.timestamp_millis(col_of(ms))


def ts_to_ms(ts: str | Column) -> Column:
    """A timestamp instant to epoch milliseconds (sub-millisecond part dropped)."""
    return F.unix_millis(col_of(ts))


def local_day(ms: str | Column, offset_ms: int = LOCAL_OFFSET_MS) -> Column:
    """Calendar date of an epoch-ms instant at a fixed UTC offset."""
    return F.date_from_unix_date(
        F.floor((col_of(ms) + F.lit(offset_ms)) / F.lit(DAY_MS)).cast("int")
    )


def local_wall_clock(ms: str | Column, offset_ms: int = LOCAL_OFFSET_MS) -> Column:
    """The local wall-clock time of an epoch-ms instant, as a zone-free timestamp."""
    return F.timestamp_add("MILLISECOND", col_of(ms) + F.lit(offset_ms), _epoch_ntz())


def format_event_time(
    ms: str | Column, pattern: str = "yyyy-MM-dd HH:mm:ss", offset_ms: int = LOCAL_OFFSET_MS
) -> Column:
    """Epoch ms to local text, e.g. ``2025-05-20 14:30:00`` at +08:00."""
    return F.date_format(local_wall_clock(ms, offset_ms), pattern)


def local_hour_text(ms: str | Column, offset_ms: int = LOCAL_OFFSET_MS) -> Column:
    """Two-digit local hour (00-23) of an epoch-ms instant."""
    return F.lpad(
        F.floor(F.pmod(col_of(ms) + F.lit(offset_ms), F.lit(DAY_MS)) / F.lit(3_600_000))
        .cast("string"),
        2,
        "0",
    )


def parse_event_time(text: str | Column, offset: str = "+08:00") -> Column:
    """Local text to epoch ms.

    Accepts ``yyyy-MM-dd HH:mm:ss`` (taken at the local offset) and ISO-8601 text
    ``yyyy-MM-ddTHH:mm:ss.SSS`` carrying that same offset. Null, empty or any
    other text gives null. The offset is appended before parsing, so the session
    time zone plays no part.
    """
    t = col_of(text)
    plain = F.try_to_timestamp(F.concat(t, F.lit(offset)), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    iso = F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX"))
    iso_pattern = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}" + re.escape(offset) + "$"
    return (
        F.when(t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), F.unix_millis(plain))
        .when(t.rlike(iso_pattern), F.unix_millis(iso))
    )


def epoch_to_second(ms: str | Column) -> Column:
    """Epoch ms truncated to whole seconds, as a timestamp."""
    return F.timestamp_seconds(F.floor(col_of(ms) / F.lit(1000)))
