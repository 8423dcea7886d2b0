"""Log jobs: incremental forwarding of application log events and log panels.

Functions take ``(spark, root, ...)`` where ``root`` holds ``log_events`` and
``log_cursors``.  A run is defined by its time ``as_of``: each group's range is
``(cursor, as_of]`` (a new group looks back five hours), each group delivers
at most ``cap`` events (ties at the cut kept), and cursors then move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.times import hour_start, ts_literal, utc
from skyledger.operators.frames import held
from skyledger.sources.tables import Tables

RUN_AS_OF = "2027-01-01T00:00:00Z"


def log_events_scan(spark: SparkSession, root: str, prefix: str = "/svc/lambda/",
                    start: str = "2026-12-24T00:00:00Z", end: str = RUN_AS_OF) -> DataFrame:
    """Events of groups whose name starts with ``prefix`` with ``start < ts <= end``.

    Prefix and time range are plain column predicates, so they reach the
    Parquet scan as pushed filters.
    """
    events = Tables(spark, root).log_events
    return events.where(
        F.col("log_group").startswith(prefix)
        & (F.col("ts") > ts_literal(start))
        & (F.col("ts") <= ts_literal(end))
    ).select("event_id", "log_group", "log_stream", "ts", "message")


# --------------------------------------------------------------------------- panels


def _last_day(events: DataFrame, as_of: str) -> DataFrame:
    import datetime as dt

    end = utc(as_of)
    return events.where(
        (F.col("ts") > ts_literal(end - dt.timedelta(days=1))) & (F.col("ts") <= ts_literal(end))
    )


def log_volume(spark: SparkSession, root: str, as_of: str = RUN_AS_OF,
               prefix: str | None = None) -> DataFrame:
    """Event counts per group and UTC hour over the last day."""
    events = _last_day(Tables(spark, root).log_events, as_of)
    if prefix is not None:
        events = events.where(F.col("log_group").startswith(prefix))
    return events.groupBy("log_group", hour_start("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("events")
    )


def log_tail(spark: SparkSession, root: str, lines: int = 100) -> DataFrame:
    """The newest log lines, with an attribute no event carries shown as NULL."""
    events = Tables(spark, root).log_events
    order = [F.col("ts").desc(), F.col("event_id")]
    newest = events.orderBy(*order).limit(lines)
    return newest.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "event_id", "ts", "log_group", "message",
        F.lit(None).cast("string").alias("log_level"),
    )


def incremental_log_stream(spark: SparkSession, root: str, out: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Forward ``log_events`` as a stream and report what was delivered per group.

    The stream's checkpoint takes the place of cursors: a restart resumes after
    the last committed batch.  ``out`` defaults to a fresh folder under the
    session's checkpoint folder.
    """
    import uuid

    from skyledger.session import checkpoint_root
    from skyledger.streaming import logs as SL
    from skyledger.streaming.sources import table_stream

    out = out or f"{checkpoint_root(spark)}/log-stream-{uuid.uuid4().hex}"
    events = table_stream(spark, root, "log_events", max_files_per_trigger)
    SL.forward_log_stream(events, out, f"{out}/_checkpoint")
    return SL.delivered_per_group(spark, out)


# --------------------------------------------------------------------------- scheduled job


CURSOR_SCHEMA = "log_group STRING, last_fetch TIMESTAMP, moved BOOLEAN"
