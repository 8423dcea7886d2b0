"""Database health jobs over the snapshot history tables of a Postgres fleet.

Functions take ``(spark, root, ...)`` where ``root`` holds ``db_server_stats``,
``db_sessions``, ``db_table_stats`` and ``db_statement_stats``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.times import utc_date
from skyledger.operators import database as D
from skyledger.operators import incremental as I
from skyledger.operators.frames import union_all
from skyledger.session import checkpoint_root
from skyledger.sources.tables import Tables

SNAPSHOT = D.SNAPSHOT


def db_connection_states(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of the current database per state, and their total, per snapshot."""
    return D.connection_states(Tables(spark, root).db_sessions)


def db_size_points(spark: SparkSession, root: str) -> DataFrame:
    """Database size per instance and snapshot as gauge points."""
    server = D.server_snapshots(Tables(spark, root).db_server_stats)
    return D.size_points(server)


def db_table_points(spark: SparkSession, root: str) -> DataFrame:
    """Per-table gauges and lifetime counters as points."""
    return D.table_points(Tables(spark, root).db_table_stats).select(
        "instance", "ts", "schema", "table_name", "name", "type", "interval_ms", "value"
    )


def db_bgwriter_points(spark: SparkSession, root: str) -> DataFrame:
    """Checkpoint and buffer counters as count points."""
    server = D.server_snapshots(Tables(spark, root).db_server_stats)
    return D.bgwriter_points(server).select("instance", "ts", "name", "type", "interval_ms", "value")


def slow_statements(spark: SparkSession, root: str) -> DataFrame:
    """The twenty slowest statements per instance and snapshot."""
    return D.slow_statements(Tables(spark, root).db_statement_stats)


def db_statement_points(spark: SparkSession, root: str) -> DataFrame:
    """Slow statement statistics as points keyed by a shortened statement text."""
    slow = D.slow_statements(Tables(spark, root).db_statement_stats)
    return D.statement_points(slow).select("instance", "ts", "rank", "query", "name", "type", "value")


def db_counter_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Per-interval increases of lifetime table counters, resets handled."""
    return D.counter_deltas(Tables(spark, root).db_table_stats)


def bgwriter_restarts(spark: SparkSession, root: str) -> DataFrame:
    """Server restarts seen as background writer allocations going backwards."""
    return D.restarts(D.server_snapshots(Tables(spark, root).db_server_stats))


def db_stats_history(spark: SparkSession, root: str) -> DataFrame:
    """Rows each history table holds per snapshot, and which tables have none."""
    t = Tables(spark, root)
    counts = {
        "server": t.db_server_stats.dropDuplicates(),
        "sessions": t.db_sessions.dropDuplicates(),
        "statements": t.db_statement_stats.dropDuplicates(),
        "tables": t.db_table_stats.dropDuplicates(),
    }
    per_table = None
    for name, frame in counts.items():
        c = frame.groupBy(*SNAPSHOT).agg(F.count(F.lit(1)).alias(name))
        per_table = c if per_table is None else per_table.join(c, SNAPSHOT, "full")
    names = sorted(counts)
    missing = F.concat_ws(
        ",", *[F.when(F.col(n).isNull(), F.lit(n)) for n in names]
    )
    return per_table.select(
        *SNAPSHOT,
        *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("server", "sessions", "tables", "statements")],
        missing.alias("missing"),
    )


# --------------------------------------------------------------------------- panels


def latest_value(spark: SparkSession, root: str) -> DataFrame:
    """Newest database size over all series; the larger value on a time tie."""
    points = db_size_points(spark, root)
    best = points.agg(F.max_by(F.struct("ts", "value"), F.struct("ts", "value")).alias("b"))
    return best.select("b.ts", "b.value")


def latest_by_facet(spark: SparkSession, root: str) -> DataFrame:
    """Newest database size per instance."""
    points = db_size_points(spark, root).where(F.col("instance").isNotNull())
    best = points.groupBy("instance").agg(
        F.max_by(F.struct("ts", "value"), F.struct("ts", "value")).alias("b")
    )
    return best.select("instance", "b.ts", "b.value")


def latest_top_facets(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Largest tables by newest live row count, faceted by instance and table name."""
    points = db_table_points(spark, root).where(F.col("name") == D.DB_PREFIX + "table.live_rows")
    latest = points.groupBy("instance", "table_name").agg(
        F.max_by("value", F.struct("ts", "value")).alias("value")
    )
    order = [F.col("value").desc(), "instance", "table_name"]
    best = latest.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "instance", "table_name", "value",
    )


def latest_timeseries(spark: SparkSession, root: str) -> DataFrame:
    """Connection total of each day's last snapshot per instance."""
    totals = db_connection_states(spark, root).where(F.col("state") == "total")
    best = totals.groupBy("instance", utc_date("snapshot_ts").alias("day")).agg(
        F.max_by("sessions", "snapshot_ts").alias("sessions")
    )
    return best


def statement_leaderboard(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Statements by newest mean time, with calls and rows summed over snapshots."""
    points = db_statement_points(spark, root)
    p = D.DB_PREFIX + "statements."
    name = F.col("name")
    mean_key = F.when(name == p + "mean_exec_time_ms", F.struct("ts", "value"))
    per_query = points.groupBy("query").agg(
        F.max_by(F.when(name == p + "mean_exec_time_ms", F.col("value")), mean_key).alias("mean_ms"),
        F.sum(F.when(name == p + "calls", F.col("value"))).alias("calls"),
        F.sum(F.when(name == p + "rows", F.col("value"))).alias("rows"),
    )
    order = [F.col("mean_ms").desc(), "query"]
    best = per_query.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "query", "mean_ms", "calls", "rows",
    )


def statement_slowdowns(spark: SparkSession, root: str, since: str = "2026-12-25T00:00:00Z") -> DataFrame:
    """Time per call of every statement in the snapshots after ``since``, against all before."""
    return D.statement_slowdowns(Tables(spark, root).db_statement_stats, since)
