"""Five-minute resource statistics delivered once a day, and again when late samples complete them.

Two times matter: a sample belongs to the window that holds its own time, and
is taken up by the first daily run after it arrived.  A stream adds each batch's
samples up per window and run and lands only those sums, so no batch reads
samples of earlier ones.  A run delivers the windows that it takes samples up
for, computed from everything taken up until then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import ts_literal, utc, window_start
from skyledger.operators.delivery import checking_transport, deliver
from skyledger.operators.incremental import VersionedTable
from skyledger.operators.points import as_metric_points, metric_payloads
from skyledger.operators.resources import PERIOD_SECONDS, matched_samples, metric_points
from skyledger.streaming.sources import land_epoch, run_available

DAY = dt.timedelta(days=1)
WINDOW = ["service", "resource_id", "metric", "stat", "window_start"]
PART_SCHEMA = (
    "service STRING, resource_id STRING, metric STRING, stat STRING, window_start TIMESTAMP, run TIMESTAMP, "
    "total DOUBLE, most DOUBLE, samples BIGINT, epoch BIGINT"
)


def daily_run(arrived: str) -> Column:
    """The first midnight (UTC) at or after a sample arrived."""
    return F.timestamp_seconds(F.ceil(F.unix_micros(arrived) / 86_400_000_000) * 86_400)


def land_window_parts(samples: DataFrame, series: DataFrame, out: str, checkpoint: str) -> None:
    """Add each batch's samples up by window and daily run; a batch that runs again replaces its sums."""

    def on_batch(batch: DataFrame, epoch: int) -> None:
        parts = matched_samples(batch, series).groupBy(
            "service", "resource_id", "metric", "stat", window_start("ts", PERIOD_SECONDS).alias("window_start"),
            daily_run("arrived_at").alias("run"),
        ).agg(F.sum("value").alias("total"), F.max("value").alias("most"), F.count(F.lit(1)).alias("samples"))
        land_epoch(parts, f"{out}/parts", epoch)

    run_available(samples, on_batch, checkpoint)


def window_parts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(PART_SCHEMA).parquet(f"{out}/parts")


def taken_up(parts: DataFrame, failed: list[str]) -> DataFrame:
    """Parts with the run that took them up: after a failed run, the next one that did not fail."""
    run = F.col("run")
    for at in sorted(map(utc, failed)):
        run = F.when(run == ts_literal(at), ts_literal(at + DAY)).otherwise(run)
    return parts.withColumn("run", run)


def statistic(total: Column, most: Column, samples: Column) -> Column:
    """The value that the window's catalog statistic asks for."""
    stat = F.col("stat")
    return F.when(stat == "Sum", total).when(stat == "Average", total / samples).when(stat == "Maximum", most)


def restatements(parts: DataFrame) -> DataFrame:
    """How often and when each window was delivered, with its first and its last value."""
    runs = parts.groupBy(*WINDOW, "run").agg(
        F.sum("total").alias("total"), F.max("most").alias("most"), F.sum("samples").alias("samples"))
    first = F.min_by(F.struct("total", "most", "samples"), "run")
    windows = runs.groupBy(*WINDOW).agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("run").alias("first_run"), F.max("run").alias("last_run"),
        first.alias("first"), F.sum("total").alias("total"), F.max("most").alias("most"),
        F.sum("samples").alias("samples"))
    return windows.select(
        "resource_id", "metric", "stat", "window_start", "deliveries", "first_run", "last_run",
        statistic(F.col("first.total"), F.col("first.most"), F.col("first.samples")).alias("first_value"),
        statistic(F.col("total"), F.col("most"), F.col("samples")).alias("value"), "samples")


def deliver_run(spark: SparkSession, out: str, inventory: DataFrame, run_at: str,
                transport_factory=checking_transport) -> DataFrame:
    """One daily run over landed parts: send every window with samples new since the last good run.

    Returns the receipts.  Progress moves only when all payloads were accepted,
    so the next run takes up what a failed one could not send.
    """
    progress = VersionedTable(spark, f"{out}/progress", "run TIMESTAMP")
    parts = window_parts(spark, out).where(F.col("run") <= ts_literal(run_at))
    done = progress.read().agg(F.max("run").alias("done")).first()["done"]
    new = parts if done is None else parts.where(F.col("run") > F.lit(done))
    whole = parts.join(new.select(*WINDOW).distinct(), WINDOW, "left_semi").groupBy(*WINDOW).agg(
        F.sum("total").alias("total"), F.max("most").alias("most"), F.sum("samples").alias("samples"))
    stats = whole.withColumn("value", statistic(F.col("total"), F.col("most"), F.col("samples")))
    points = as_metric_points(metric_points(stats, inventory), ["resource_id", "resource", "region"])
    receipts = deliver(metric_payloads(points, run_at, "resources", {"source": "resources"}),
                       transport_factory).checkpoint()
    if not receipts.where(~F.col("ok")).limit(1).count():
        progress.write(spark.range(1).select(ts_literal(run_at).alias("run")))
    return receipts
