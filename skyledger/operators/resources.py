"""Monitored resources: one inventory, the metric series each resource has,
five-minute statistics from raw samples, storage totals and resource points.

The metric catalog (metric, statistic and unit per service) is a small rule
table; it is joined to the resource listing to form the series, and the series
table is joined to the samples.  Both joins have a small side that the
adaptive planner broadcasts once its size is known.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import ts_literal, utc, window_start

PERIOD_SECONDS = 300
PERIOD_MS = PERIOD_SECONDS * 1000

# Resource kind of each monitored service.
KIND_OF_SERVICE = {
    "s3": "bucket",
    "dynamodb": "table",
    "lambda": "function",
    "apigateway": "api",
    "stepfunctions": "state_machine",
}

# Samples more than this far before the run time miss the store's ingest window,
# and more than FUTURE_LIMIT after it are refused as future points.
LATE_LIMIT = dt.timedelta(hours=48)
FUTURE_LIMIT = dt.timedelta(hours=24)


def _map(values: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in values.items() for x in kv])


def inventory(resources: DataFrame) -> DataFrame:
    """All resources in one shape, with the key their metric samples use:
    the API name for version 1 APIs, the resource id otherwise."""
    v1_api = (F.col("service") == "apigateway") & (F.col("version") == "v1")
    return resources.select(
        "resource_id",
        "service",
        F.try_element_at(_map(KIND_OF_SERVICE), F.col("service")).alias("kind"),
        "name",
        "version",
        "region",
        F.when(v1_api, F.col("name")).otherwise(F.col("resource_id")).alias("metric_key"),
    )


def catalog(lookup_rules: DataFrame) -> DataFrame:
    """Catalog entries: service, metric, statistic and unit."""
    return (
        lookup_rules.where(F.col("kind") == "metric_catalog")
        .select("service", F.col("pattern").alias("metric"), F.col("value").alias("stat"), "unit")
        .dropDuplicates(["service", "metric"])
    )


def series(inventory_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Every resource paired with each catalog metric of its service."""
    return inventory_df.join(catalog_df, "service").select(
        "resource_id", "service", "metric", "stat", "unit", "metric_key", "name", "region"
    )


def matched_samples(samples: DataFrame, series_df: DataFrame) -> DataFrame:
    """Distinct samples that belong to a series: same service and metric, the
    series key as dimension and the catalog unit.  Unlisted dimensions and
    wrong units fall out in the join."""
    keys = series_df.select(
        "service", "metric", F.col("metric_key").alias("dimension"), "unit", "resource_id", "stat"
    )
    return samples.dropDuplicates().join(keys, ["service", "metric", "dimension", "unit"])


def period_stats(matched: DataFrame, period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Sum, mean or maximum per series and epoch-aligned window, by the catalog statistic."""
    stat = F.col("stat")
    grouped = matched.groupBy(
        "service", "resource_id", "metric", "stat",
        window_start("ts", period_seconds).alias("window_start"),
    ).agg(
        F.sum("value").alias("_sum"),
        F.avg("value").alias("_avg"),
        F.max("value").alias("_max"),
        F.count(F.lit(1)).alias("samples"),
    )
    value = (
        F.when(stat == "Sum", F.col("_sum"))
        .when(stat == "Average", F.col("_avg"))
        .when(stat == "Maximum", F.col("_max"))
    )
    return grouped.select(
        "service", "resource_id", "metric", "stat", "window_start", value.alias("value"), "samples"
    )


def within(samples: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Samples with ``start <= ts < end``."""
    return samples.where((F.col("ts") >= ts_literal(start)) & (F.col("ts") < ts_literal(end)))


def last_day(samples: DataFrame, as_of: str) -> DataFrame:
    end = utc(as_of)
    return within(samples, end - dt.timedelta(hours=24), end)


def metric_points(stats: DataFrame, inventory_df: DataFrame,
                  period_ms: int = PERIOD_MS) -> DataFrame:
    """Window statistics as points named ``aws.<service>.<metric>.<stat>``; sums are
    counts, the rest gauges; the interval is the real period."""
    name = F.concat_ws(".", F.lit("aws"), "service", "metric", "stat")
    named = stats.join(
        inventory_df.select("resource_id", F.col("name").alias("resource"), "region"),
        "resource_id",
    )
    return named.select(
        name.alias("name"),
        F.when(name.endswith(".Sum"), "count").otherwise("gauge").alias("type"),
        "value",
        F.col("window_start").alias("ts"),
        F.lit(period_ms).cast("bigint").alias("interval_ms"),
        "resource_id",
        "resource",
        "region",
    )


def table_inventory_points(resources: DataFrame, as_of: str) -> DataFrame:
    """Item count and size of each key-value table as gauges at ``as_of``."""
    tables = resources.where(F.col("service") == "dynamodb")
    metrics = F.array(
        F.struct(F.lit("aws.dynamodb.ItemCount.describe").alias("name"),
                 F.coalesce("item_count", F.lit(0)).cast("double").alias("value")),
        F.struct(F.lit("aws.dynamodb.TableSizeBytes.describe").alias("name"),
                 F.coalesce("size_bytes", F.lit(0)).cast("double").alias("value")),
    )
    return tables.select(F.col("name").alias("table"), F.explode(metrics).alias("m")).select(
        "m.name",
        F.lit("gauge").alias("type"),
        "m.value",
        ts_literal(as_of).alias("ts"),
        "table",
    )


def bucket_totals(resources: DataFrame, objects: DataFrame) -> DataFrame:
    """Bytes and object count of every listed bucket; empty buckets give 0.

    Objects are summed per bucket first (a partial aggregate, so the two hot
    buckets cost one row per task each), then joined to the bucket list.
    """
    buckets = resources.where(F.col("service") == "s3").select(F.col("resource_id").alias("bucket"))
    per_bucket = objects.groupBy("bucket").agg(
        F.sum("size").alias("size_bytes"), F.count(F.lit(1)).alias("objects")
    )
    return buckets.join(per_bucket, "bucket", "left").select(
        "bucket",
        F.coalesce("size_bytes", F.lit(0)).cast("bigint").alias("size_bytes"),
        F.coalesce("objects", F.lit(0)).cast("bigint").alias("objects"),
    )


def bucket_points(totals: DataFrame, as_of: str) -> DataFrame:
    """Daily gauges ``aws.s3.BucketSizeBytes.Direct`` and ``aws.s3.NumberOfObjects.Direct``."""
    metrics = F.array(
        F.struct(F.lit("aws.s3.BucketSizeBytes.Direct").alias("name"),
                 F.col("size_bytes").cast("double").alias("value")),
        F.struct(F.lit("aws.s3.NumberOfObjects.Direct").alias("name"),
                 F.col("objects").cast("double").alias("value")),
    )
    return totals.select("bucket", F.explode(metrics).alias("m")).select(
        "m.name", F.lit("gauge").alias("type"), "m.value", ts_literal(as_of).alias("ts"),
        F.lit(86_400_000).cast("bigint").alias("interval_ms"), "bucket",
    )


def ingest_label(as_of: str) -> Column:
    """``late``, ``future`` or ``accepted`` against the store's ingest window."""
    at = utc(as_of)
    return (
        F.when(F.col("ts") < ts_literal(at - LATE_LIMIT), "late")
        .when(F.col("ts") > ts_literal(at + FUTURE_LIMIT), "future")
        .otherwise("accepted")
    )
