"""Database health: statistics snapshots of a fleet of Postgres instances turned
into metric points, counter deltas, restart detection and change gating.

Each statistics view is a history table keyed by ``(instance, snapshot_ts)``.
Per-snapshot work (rankings, state labels) is partitioned by that key, which
holds one collection's rows; per-table and per-instance orderings run over the
snapshot history of one table or instance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import HOUR_MS, ts_literal

DB_PREFIX = "supabase."

# Connection state labels; NULL is unknown and any other text is other.
CONNECTION_STATES = {
    "active": "active",
    "idle": "idle",
    "idle in transaction": "idle_in_transaction",
    "idle in transaction (aborted)": "idle_in_transaction_aborted",
}

# Per-table gauges, then lifetime counters (with their source columns).
TABLE_GAUGES = ("live_rows", "dead_rows", "total_size_bytes")
TABLE_COUNTERS = (
    ("rows_inserted", "rows_inserted"),
    ("rows_updated", "rows_updated"),
    ("rows_deleted", "rows_deleted"),
    ("seq_scans", "seq_scan"),
    ("idx_scans", "idx_scan"),
)
BGWRITER_COUNTERS = (
    "checkpoints_timed", "checkpoints_req", "buffers_checkpoint",
    "buffers_clean", "buffers_backend", "buffers_alloc",
)
STATEMENT_COUNTERS = (
    ("calls", "calls"), ("rows", "rows"), ("blks_hit", "shared_blks_hit"),
    ("blks_read", "shared_blks_read"),
)
SLOW_STATEMENTS = 20
QUERY_LABEL_CHARS = 200
SNAPSHOT = ["instance", "snapshot_ts"]


def _entry(name: str, kind: str, value: Column, interval: int | None) -> Column:
    return F.struct(
        F.lit(name).alias("name"),
        F.lit(kind).alias("type"),
        value.cast("double").alias("value"),
        F.lit(interval).cast("bigint").alias("interval_ms"),
    )


def _explode(df: DataFrame, entries: list[Column], keep: list[str]) -> DataFrame:
    return df.select(*keep, F.explode(F.array(*entries)).alias("p")).select(
        *keep, "p.name", "p.type", "p.value", "p.interval_ms"
    )


def server_snapshots(server_stats: DataFrame) -> DataFrame:
    """One row per (instance, snapshot_ts); repeated collections count once."""
    return server_stats.dropDuplicates(SNAPSHOT)


def size_points(server: DataFrame, prefix: str = DB_PREFIX) -> DataFrame:
    return server.select(
        "instance",
        F.col("snapshot_ts").alias("ts"),
        F.lit(prefix + "db.size_bytes").alias("name"),
        F.lit("gauge").alias("type"),
        "db_name",
        F.col("size_bytes").cast("double").alias("value"),
    )


def bgwriter_points(server: DataFrame, prefix: str = DB_PREFIX) -> DataFrame:
    entries = [
        _entry(prefix + "bgwriter." + c, "count", F.col(c), HOUR_MS) for c in BGWRITER_COUNTERS
    ]
    return _explode(server.withColumnRenamed("snapshot_ts", "ts"), entries, ["instance", "ts"])


def table_points(tables: DataFrame, prefix: str = DB_PREFIX) -> DataFrame:
    p = prefix + "table."
    entries = [_entry(p + g, "gauge", F.col(g), None) for g in TABLE_GAUGES]
    entries += [
        _entry(p + name, "count", F.coalesce(F.col(src), F.lit(0)), HOUR_MS)
        for name, src in TABLE_COUNTERS
    ]
    renamed = tables.select(
        "instance", F.col("snapshot_ts").alias("ts"), F.col("schemaname").alias("schema"),
        "table_name", *TABLE_GAUGES, *[src for _, src in TABLE_COUNTERS],
    )
    return _explode(renamed, entries, ["instance", "ts", "schema", "table_name"])


def connection_label() -> Column:
    state = F.col("state")
    chain = None
    for raw, label in CONNECTION_STATES.items():
        cond = state == raw
        chain = F.when(cond, label) if chain is None else chain.when(cond, label)
    return chain.when(state.isNull(), "unknown").otherwise("other")


def connection_states(sessions: DataFrame, database: str = "postgres") -> DataFrame:
    """Sessions of the current database per snapshot and state, plus a total row.

    A snapshot whose sessions all belong to other databases has a total of 0.
    """
    current = F.coalesce(F.col("datname") == database, F.lit(False))
    by_state = sessions.where(current).groupBy(*SNAPSHOT, connection_label().alias("state")).agg(
        F.count(F.lit(1)).alias("sessions")
    )
    totals = sessions.groupBy(*SNAPSHOT).agg(F.count_if(current).alias("sessions")).select(
        *SNAPSHOT, F.lit("total").alias("state"), "sessions"
    )
    return by_state.unionByName(totals).select(
        *SNAPSHOT, "state", F.col("sessions").cast("bigint").alias("sessions")
    )


def connection_points(states: DataFrame, prefix: str = DB_PREFIX) -> DataFrame:
    total = F.col("state") == "total"
    return states.select(
        "instance",
        F.col("snapshot_ts").alias("ts"),
        F.when(total, F.lit(prefix + "connections.total"))
        .otherwise(F.lit(prefix + "connections.by_state")).alias("name"),
        F.lit("gauge").alias("type"),
        F.col("sessions").cast("double").alias("value"),
        F.lit(None).cast("bigint").alias("interval_ms"),
        F.when(~total, F.col("state")).alias("state"),
    )


def slow_statements(statements: DataFrame, top: int = SLOW_STATEMENTS) -> DataFrame:
    """The ``top`` statements by mean time per snapshot, monitoring queries excluded.

    Ties fall to the query text, then to the remaining statistics, so ranks are
    fully determined.  The rank filter runs as a window group limit.
    """
    kept = statements.dropDuplicates().where(~F.col("query").contains("pg_stat"))
    w = Window.partitionBy(*SNAPSHOT).orderBy(
        F.col("mean_exec_time").desc(), "query", F.col("calls").desc(),
        F.col("total_exec_time").desc(), F.col("rows").desc(),
        F.col("shared_blks_hit").desc(), F.col("shared_blks_read").desc(),
    )
    ranked = kept.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select(
        *SNAPSHOT, "rank", "query", "calls", "total_exec_time", "mean_exec_time", "rows",
        "shared_blks_hit", "shared_blks_read",
    )


def statement_slowdowns(statements: DataFrame, since: str) -> DataFrame:
    """Mean time per call of each statement after ``since`` and before.

    Statistics are lifetime values, so calls and time are the increases between
    a statement's snapshots.  Where either fell, the counters had been reset
    and the new values are the increase.  Rows of one snapshot and text (one
    per database user, say) are added up first; exact copies count once.
    """
    kept = statements.dropDuplicates().where(~F.col("query").contains("pg_stat"))
    totals = kept.groupBy("instance", "query", "snapshot_ts").agg(
        F.sum("calls").alias("calls"), F.sum("total_exec_time").alias("ms"))
    w = Window.partitionBy("instance", "query").orderBy("snapshot_ts")
    steps = totals.withColumns({"_calls": F.lag("calls").over(w), "_ms": F.lag("ms").over(w)})
    reset = (F.col("calls") < F.col("_calls")) | (F.col("ms") < F.col("_ms"))
    recent, known = F.col("snapshot_ts") > ts_literal(since), F.col("_calls").isNotNull()

    def increase(column: str, when: Column) -> Column:
        grown = F.when(reset, F.col(column)).otherwise(F.col(column) - F.col("_" + column))
        return F.coalesce(F.sum(F.when(when & known, grown)), F.lit(0))

    sums = steps.groupBy("instance", "query").agg(
        increase("calls", recent).alias("recent_calls"), increase("calls", ~recent).alias("earlier_calls"),
        increase("ms", recent).alias("_recent"), increase("ms", ~recent).alias("_earlier"))
    mean = lambda part: F.when(F.col(f"{part}_calls") != 0, F.col(f"_{part}") / F.col(f"{part}_calls")).alias(f"{part}_ms")
    return sums.select("instance", "query", "recent_calls", "earlier_calls", mean("recent"), mean("earlier")).withColumn(
        "slowdown", F.when(F.col("earlier_ms") != 0, F.col("recent_ms") / F.col("earlier_ms")))


def query_label(query: Column) -> Column:
    """First 200 characters of a statement with newlines as spaces."""
    return F.translate(F.substring(query, 1, QUERY_LABEL_CHARS), "\n", " ")


def statement_points(slow: DataFrame, prefix: str = DB_PREFIX) -> DataFrame:
    p = prefix + "statements."
    entries = [_entry(p + "mean_exec_time_ms", "gauge", F.col("mean_exec_time"), None)]
    entries += [_entry(p + name, "count", F.col(src), HOUR_MS) for name, src in STATEMENT_COUNTERS]
    labelled = slow.select(
        "instance", F.col("snapshot_ts").alias("ts"), "rank",
        query_label(F.coalesce(F.col("query"), F.lit(""))).alias("query"),
        "mean_exec_time", *[src for _, src in STATEMENT_COUNTERS],
    )
    return _explode(labelled, entries, ["instance", "ts", "rank", "query"])


def counter_deltas(tables: DataFrame) -> DataFrame:
    """Per-interval increases of lifetime table counters; a drop is a reset, so the
    delta is the new value; the first snapshot and NULLs give NULL."""
    w = Window.partitionBy("instance", "schemaname", "table_name").orderBy("snapshot_ts")
    out = {"inserted": "rows_inserted", "updated": "rows_updated", "deleted": "rows_deleted",
           "seq_scans": "seq_scan", "idx_scans": "idx_scan"}

    def delta(c: str) -> Column:
        prev = F.lag(c).over(w)
        return F.when(F.col(c) < prev, F.col(c)).otherwise(F.col(c) - prev)

    return tables.select(
        "instance", "schemaname", "table_name", "snapshot_ts",
        *[delta(src).cast("bigint").alias(name) for name, src in out.items()],
    )


def restarts(server: DataFrame) -> DataFrame:
    """Snapshots whose ``buffers_alloc`` is below the instance's previous snapshot."""
    w = Window.partitionBy("instance").orderBy("snapshot_ts")
    prev = server.select(
        "instance", "snapshot_ts", F.col("buffers_alloc").alias("value"),
        F.lag("snapshot_ts").over(w).alias("previous_ts"),
        F.lag("buffers_alloc").over(w).alias("previous_value"),
    )
    return prev.where(F.col("value") < F.col("previous_value")).select(
        "instance", "snapshot_ts", "previous_ts", "previous_value", "value"
    )


def point_fingerprint(name: Column, attributes: Column, value: Column) -> Column:
    """Hash of a point's name, sorted attributes and value; its time plays no part."""
    return F.xxhash64(name, F.array_sort(F.map_entries(attributes)), value)


def snapshot_digests(points: DataFrame) -> DataFrame:
    """Order-free digest of each snapshot's set of points: the count of distinct
    point fingerprints and two sums of independent hashes of them."""
    distinct = points.select(*SNAPSHOT, "fingerprint").distinct()
    return distinct.groupBy(*SNAPSHOT).agg(
        F.count(F.lit(1)).alias("distinct_points"),
        F.sum(F.col("fingerprint").cast("decimal(38,0)")).alias("digest_a"),
        F.sum(F.hash("fingerprint").cast("decimal(38,0)")).alias("digest_b"),
    )


def changed_snapshots(digests: DataFrame) -> DataFrame:
    """True for an instance's first snapshot and for each snapshot whose digest
    differs from the previous one in time (a window over one row per snapshot)."""
    w = Window.partitionBy("instance").orderBy("snapshot_ts")
    d = F.struct("distinct_points", "digest_a", "digest_b")
    prev = F.lag(d).over(w)
    return digests.select(*SNAPSHOT, F.coalesce(prev != d, F.lit(True)).alias("changed"))
