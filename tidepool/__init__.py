"""tidepool: event-stream analytics as composable Spark DataFrame operators.

Operators are plain functions ``DataFrame -> DataFrame`` (or a few frames in, a
dict of frames out) built from Spark SQL expressions, so the same operator can
serve a batch backfill and, where noted, a Structured Streaming query.
"""

__version__ = "0.1.0"
