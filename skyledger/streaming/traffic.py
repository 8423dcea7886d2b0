"""Daily traffic counts and distinct client IPs kept current as log lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import traffic as T
from skyledger.streaming.sources import land_epoch, run_available

RECORD_SCHEMA = "file_name STRING, line_no BIGINT, ip STRING, epoch BIGINT, date DATE"


def rolling_traffic_stream(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Parse each micro-batch of lines and land its dated records by date.

    The landed records form a daily IP table; copies of a line that arrive in
    different batches share (file, line) and are counted once when read.
    """

    def on_batch(batch: DataFrame, epoch: int) -> None:
        records = T.parse_access_lines(batch).where(F.col("date").isNotNull()).select(
            "file_name", "line_no", "ip", F.lit(epoch).cast("bigint").alias("epoch"), "date"
        )
        land_epoch(records, f"{out}/records", epoch, partition_by=["date"])

    run_available(lines, on_batch, checkpoint)


def daily_counts(spark: SparkSession, out: str, dates: list | None = None) -> DataFrame:
    """Requests and exact distinct non-empty IPs per date from the landed records."""
    records = spark.read.schema(RECORD_SCHEMA).parquet(f"{out}/records")
    if dates is not None:
        records = records.where(F.col("date").isin(*dates))
    distinct = records.dropDuplicates(["file_name", "line_no"])
    return distinct.groupBy("date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct(F.nullif("ip", F.lit(""))).alias("unique_ips"),
    )
