"""Running streaming queries to completion over the input available now."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery


def run_available(writer, timeout_s: float | None = None) -> StreamingQuery:
    """Start a ``DataStreamWriter`` with the available-now trigger and wait for it.

    The query processes everything present at start (in as many micro-batches as
    the source's rate limits give) and stops; its checkpoint lets the next run
    continue where this one ended. ``timeout_s`` stops a run that takes longer; there is none by default.
    """
    query = writer.trigger(availableNow=True).start()
    finished = query.awaitTermination(timeout_s)
    if timeout_s is not None and not finished:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()
    return query
