"""The movie-by-month fact maintained from rating and tag event streams.

Every micro-batch reduces its own events to exact sums per movie and month and
appends them to a log of sums (``sources.sums_log``). The fact is what the log
adds up to, so it equals the batch fact over the same events.

Why this shape:
  * No streaming state store: late events (months late) are sums like any
    others, so nothing is dropped, no watermark is needed, and an event costs the
    same whichever month it belongs to.
  * Exactly once: sums are written under the micro-batch's number. The stream's
    checkpoint replays an unfinished batch with the same number and the same
    events, which replaces what it had written, so a restart neither loses nor
    double-counts events.
  * Readers see completed runs only, and so never half a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelhouse.operators.monthly_sums import fact_of_sums, marked_events, sums_of_events
from reelhouse.sources import sums_log


def start_fact_stream(
    ratings_stream: DataFrame,
    tags_stream: DataFrame,
    table_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start maintaining the fact table at ``table_path`` from two event streams.

    ``checkpoint_path`` keeps the stream's progress; restarting with the same
    path resumes where the stopped query left off.
    """
    table = table_path.rstrip("/")
    writer = (
        marked_events(ratings_stream, tags_stream)
        .writeStream.foreachBatch(lambda batch, number: sums_log.append(sums_of_events(batch), table, number))
        .option("checkpointLocation", checkpoint_path)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_fact(spark: SparkSession, table_path: str) -> DataFrame:
    """The current maintained fact, one row per movie and month."""
    return fact_of_sums(sums_log.current(spark, table_path.rstrip("/")))


def compact_fact(spark: SparkSession, table_path: str, new_path: str) -> None:
    """Copy the current sums into a new table as a single run.

    Stop the stream first. Restarted with the same checkpoint and the new
    path, it goes on from there.
    """
    table = table_path.rstrip("/")
    sums_log.rewrite(sums_log.current(spark, table), new_path.rstrip("/"), sums_log.live_runs(spark, table)[-1].last)
