"""Declared schemas of the landed input tables and a reader for them.

Every table is read with its schema declared, never inferred, so a column
that drifts in type fails loudly instead of silently changing results.
Tables live as ``<root>/<name>.parquet``; ``root`` is always an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import configure

SCHEMAS: dict[str, str] = {
    "billing_rows": (
        "line_item_id STRING, export_id STRING, report_key STRING, exported_at TIMESTAMP, "
        "period_start STRING, period_end STRING, line_item_type STRING, usage_start STRING, "
        "usage_end STRING, usage_account STRING, payer_account STRING, product_code STRING, "
        "service_code STRING, product_name STRING, service_name STRING, usage_type STRING, "
        "operation STRING, region_code STRING, region_name STRING, resource_id STRING, "
        "unblended_cost STRING, blended_cost STRING, usage_amount STRING, "
        "tags ARRAY<STRUCT<key: STRING, value: STRING>>"
    ),
    "access_lines": "file_name STRING, line_no BIGINT, line STRING",
    "log_events": (
        "event_id BIGINT, log_group STRING, log_stream STRING, ts TIMESTAMP, "
        "ingest_ts TIMESTAMP, message STRING"
    ),
    "log_bursts": (
        "event_id BIGINT, log_group STRING, log_stream STRING, ts TIMESTAMP, "
        "ingest_ts TIMESTAMP, message STRING"
    ),
    "log_cursors": "log_group STRING, last_fetch TIMESTAMP, updated_at TIMESTAMP",
    "cloud_resources": (
        "resource_id STRING, service STRING, name STRING, version STRING, region STRING, "
        "created_at TIMESTAMP, item_count BIGINT, size_bytes BIGINT"
    ),
    "metric_samples": (
        "service STRING, dimension STRING, metric STRING, unit STRING, ts TIMESTAMP, value DOUBLE"
    ),
    "metric_arrivals": (
        "sample_id BIGINT, service STRING, dimension STRING, metric STRING, unit STRING, "
        "ts TIMESTAMP, value DOUBLE, arrived_at TIMESTAMP"
    ),
    "bucket_objects": "bucket STRING, key STRING, size BIGINT, modified TIMESTAMP",
    "db_server_stats": (
        "instance STRING, snapshot_ts TIMESTAMP, db_name STRING, size_bytes BIGINT, "
        "checkpoints_timed BIGINT, checkpoints_req BIGINT, buffers_checkpoint BIGINT, "
        "buffers_clean BIGINT, buffers_backend BIGINT, buffers_alloc BIGINT"
    ),
    "db_sessions": (
        "instance STRING, snapshot_ts TIMESTAMP, datname STRING, pid BIGINT, state STRING"
    ),
    "db_table_stats": (
        "instance STRING, snapshot_ts TIMESTAMP, schemaname STRING, table_name STRING, "
        "live_rows BIGINT, dead_rows BIGINT, rows_inserted BIGINT, rows_updated BIGINT, "
        "rows_deleted BIGINT, seq_scan BIGINT, idx_scan BIGINT, total_size_bytes BIGINT"
    ),
    "db_statement_stats": (
        "instance STRING, snapshot_ts TIMESTAMP, query STRING, calls BIGINT, "
        "total_exec_time DOUBLE, mean_exec_time DOUBLE, rows BIGINT, shared_blks_hit BIGINT, "
        "shared_blks_read BIGINT"
    ),
    "lookup_rules": (
        "kind STRING, priority INT, service STRING, pattern STRING, value STRING, unit STRING"
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    configure(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """The landed tables under one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
