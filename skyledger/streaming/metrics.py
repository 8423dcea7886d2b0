"""Five-minute resource statistics kept current as samples stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import window_start
from skyledger.operators.resources import PERIOD_SECONDS, matched_samples, period_stats
from skyledger.streaming.sources import land_epoch, run_available

UPDATE_SCHEMA = (
    "resource_id STRING, metric STRING, stat STRING, window_start TIMESTAMP, value DOUBLE, "
    "samples BIGINT, epoch BIGINT"
)
SAMPLE_COLUMNS = ["service", "resource_id", "metric", "dimension", "unit", "stat", "ts", "value"]
SAMPLE_SCHEMA = (
    "service STRING, resource_id STRING, metric STRING, dimension STRING, unit STRING, stat STRING, "
    "ts TIMESTAMP, value DOUBLE, epoch BIGINT, day DATE"
)


def period_stats_stream(samples: DataFrame, series: DataFrame, out: str, checkpoint: str) -> None:
    """Tumbling five-minute windows per series, with repeated samples counted once.

    Every batch first lands its samples, by day, and then lands the windows it
    touched, counted anew from all samples landed so far.  A sample counts
    however late it comes, and a batch that runs again replaces what it wrote.
    """
    window = window_start("ts", PERIOD_SECONDS)

    def on_batch(batch: DataFrame, epoch: int) -> None:
        new = matched_samples(batch, series).select(*SAMPLE_COLUMNS, F.to_date("ts").alias("day"))
        land_epoch(new, f"{out}/samples", epoch, ["day"])
        landed = batch.sparkSession.read.schema(SAMPLE_SCHEMA).parquet(f"{out}/samples")
        touched = landed.where(F.col("epoch") == epoch).select(
            F.col("day").alias("_day"), F.col("resource_id").alias("_id"), F.col("metric").alias("_metric"),
            window.alias("_window"),
        ).distinct()
        same_window = (
            F.col("day").eqNullSafe(F.col("_day")) & (F.col("resource_id") == F.col("_id"))
            & (F.col("metric") == F.col("_metric")) & window.eqNullSafe(F.col("_window"))
        )
        counted = landed.join(touched, same_window, "left_semi").select(*SAMPLE_COLUMNS).distinct()
        stats = period_stats(counted).select("resource_id", "metric", "stat", "window_start", "value", "samples")
        land_epoch(stats, f"{out}/updates", epoch)

    run_available(samples, on_batch, checkpoint)


def current_windows(spark: SparkSession, out: str) -> DataFrame:
    """The latest landed value of every window."""
    updates = spark.read.schema(UPDATE_SCHEMA).parquet(f"{out}/updates")
    latest = updates.groupBy("resource_id", "metric", "window_start").agg(
        F.max_by(F.struct("stat", "value", "samples"), "epoch").alias("u")
    )
    return latest.select("resource_id", "metric", "u.stat", "window_start", "u.value", "u.samples")

