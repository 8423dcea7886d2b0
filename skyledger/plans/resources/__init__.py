"""Resource metric jobs: inventory, series, five-minute statistics, storage
totals and the dashboard panels over them.

Functions take ``(spark, root, ...)`` where ``root`` holds ``cloud_resources``,
``metric_samples``, ``bucket_objects`` and ``lookup_rules``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import utc_date
from skyledger.operators import resources as RS
from skyledger.sources.tables import Tables

RUN_AS_OF = "2027-01-01T00:00:00Z"
INGEST_AS_OF = "2026-12-31T00:00:00Z"


class ResourceInputs:
    def __init__(self, spark: SparkSession, root: str):
        t = Tables(spark, root)
        self.tables = t
        self.inventory = RS.inventory(t.cloud_resources)
        self.series = RS.series(self.inventory, RS.catalog(t.lookup_rules))

    def stats(self, samples: DataFrame | None = None) -> DataFrame:
        samples = self.tables.metric_samples if samples is None else samples
        return RS.period_stats(RS.matched_samples(samples, self.series))


def resource_inventory(spark: SparkSession, root: str) -> DataFrame:
    """All monitored resources in one shape with the key their metrics use."""
    return RS.inventory(Tables(spark, root).cloud_resources)


def resource_metric_series(spark: SparkSession, root: str) -> DataFrame:
    """Every resource with each catalog metric of its service and its sample count."""
    r = ResourceInputs(spark, root)
    counts = (
        RS.matched_samples(r.tables.metric_samples, r.series)
        .groupBy("resource_id", "metric")
        .agg(F.count(F.lit(1)).alias("samples"))
    )
    return r.series.join(counts, ["resource_id", "metric"], "left").select(
        "resource_id", "service", "metric", "stat", "unit",
        F.coalesce("samples", F.lit(0)).cast("bigint").alias("samples"),
    )


def metric_period_stats(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute statistics of every series over the whole sample history."""
    return ResourceInputs(spark, root).stats().select(
        "resource_id", "metric", "stat", "window_start", "value", "samples"
    )


def resource_metrics_job(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Five-minute statistics of the last 24 hours before ``as_of``."""
    r = ResourceInputs(spark, root)
    return r.stats(RS.last_day(r.tables.metric_samples, as_of))


def resource_metric_points(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """The last day's five-minute statistics as named metric points."""
    r = ResourceInputs(spark, root)
    stats = r.stats(RS.last_day(r.tables.metric_samples, as_of))
    return RS.metric_points(stats, r.inventory)


def table_inventory_points(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Item count and size of each key-value table as gauges."""
    return RS.table_inventory_points(Tables(spark, root).cloud_resources, as_of)


def bucket_storage_totals(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and object count of every listed bucket, empty buckets included."""
    t = Tables(spark, root)
    return RS.bucket_totals(t.cloud_resources, t.bucket_objects)


def ingest_window_split(spark: SparkSession, root: str, as_of: str = INGEST_AS_OF) -> DataFrame:
    """Samples counted as accepted, late or future against the ingest window."""
    samples = Tables(spark, root).metric_samples
    return samples.groupBy(RS.ingest_label(as_of).alias("label")).agg(
        F.count(F.lit(1)).alias("samples")
    )


# --------------------------------------------------------------------------- panels


def _daily(spark: SparkSession, root: str, service: str, metric: str) -> DataFrame:
    stats = ResourceInputs(spark, root).stats()
    return stats.where((F.col("service") == service) & (F.col("metric") == metric)).withColumn(
        "day", utc_date("window_start")
    )


def sum_timeseries_by_facet(spark: SparkSession, root: str) -> DataFrame:
    """Daily function invocations per function."""
    return _daily(spark, root, "lambda", "Invocations").groupBy("resource_id", "day").agg(
        F.sum("value").alias("value")
    )


def avg_timeseries_by_facet(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean function duration: the plain mean of the day's five-minute means."""
    return _daily(spark, root, "lambda", "Duration").groupBy("resource_id", "day").agg(
        F.avg("value").alias("value")
    )


def max_timeseries_by_facet(spark: SparkSession, root: str) -> DataFrame:
    """Daily peak concurrent executions per function."""
    return _daily(spark, root, "lambda", "ConcurrentExecutions").groupBy("resource_id", "day").agg(
        F.max("value").alias("value")
    )


def multi_metric_timeseries(spark: SparkSession, root: str) -> DataFrame:
    """Provisioned (mean) and consumed (sum) read capacity per table and day."""
    stats = ResourceInputs(spark, root).stats().where(
        (F.col("service") == "dynamodb")
        & F.col("metric").isin("ProvisionedReadCapacityUnits", "ConsumedReadCapacityUnits")
    )
    return stats.groupBy("resource_id", utc_date("window_start").alias("day")).agg(
        F.avg(F.when(F.col("metric") == "ProvisionedReadCapacityUnits", F.col("value"))).alias(
            "provisioned"
        ),
        F.sum(F.when(F.col("metric") == "ConsumedReadCapacityUnits", F.col("value"))).alias(
            "consumed"
        ),
    )


# Workflow execution outcomes shown side by side, with their output columns.
EXECUTION_OUTCOMES = (
    ("ExecutionsStarted", "started"),
    ("ExecutionsSucceeded", "succeeded"),
    ("ExecutionsFailed", "failed"),
    ("ExecutionsAborted", "aborted"),
    ("ExecutionsTimedOut", "timed_out"),
)


def multi_metric_totals(spark: SparkSession, root: str) -> DataFrame:
    """Execution outcomes summed per state machine, 0 where an outcome has no windows."""
    stats = ResourceInputs(spark, root).stats().where(F.col("service") == "stepfunctions")
    return stats.groupBy("resource_id").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("metric") == m, F.col("value"))), F.lit(0.0)).alias(c)
            for m, c in EXECUTION_OUTCOMES
        ]
    )


def ratio_of_sums(spark: SparkSession, root: str) -> DataFrame:
    """Error percent per function from summed errors and invocations."""
    stats = ResourceInputs(spark, root).stats().where(
        (F.col("service") == "lambda") & F.col("metric").isin("Errors", "Invocations")
    )
    sums = stats.groupBy("resource_id").agg(
        F.sum(F.when(F.col("metric") == "Errors", F.col("value"))).alias("errors"),
        F.sum(F.when(F.col("metric") == "Invocations", F.col("value"))).alias("invocations"),
    )
    return sums.select(
        "resource_id", "errors", "invocations",
        F.when(F.col("invocations") != 0, F.col("errors") / F.col("invocations") * 100).alias(
            "error_pct"
        ),
    )


def metric_period_stream(spark: SparkSession, root: str, out: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Five-minute statistics computed by a stream over ``metric_samples``; the result
    holds the latest complete value of every window."""
    import uuid

    from skyledger.session import checkpoint_root
    from skyledger.streaming import metrics as SM
    from skyledger.streaming.sources import table_stream

    out = out or f"{checkpoint_root(spark)}/metric-stream-{uuid.uuid4().hex}"
    r = ResourceInputs(spark, root)
    samples = table_stream(spark, root, "metric_samples", max_files_per_trigger)
    SM.period_stats_stream(samples, r.series, out, f"{out}/_checkpoint")
    return SM.current_windows(spark, out)


def resource_metrics_restatement(spark: SparkSession, root: str, failed: tuple[str, ...] = ("2026-12-15T00:00:00Z",),
                                 out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily deliveries of five-minute statistics while samples arrive, some of them days late.

    ``metric_arrivals`` is read as a stream.  One row per window: how often it
    was delivered, its first and its last value.  Runs listed in ``failed``
    deliver nothing, and the next run takes their samples up.
    """
    import uuid

    from skyledger.session import checkpoint_root
    from skyledger.streaming import arrivals
    from skyledger.streaming.sources import table_stream

    out = out or f"{checkpoint_root(spark)}/metric-arrivals-{uuid.uuid4().hex}"
    stream = table_stream(spark, root, "metric_arrivals", max_files_per_trigger)
    arrivals.land_window_parts(stream, ResourceInputs(spark, root).series, out, f"{out}/_checkpoint")
    return arrivals.restatements(arrivals.taken_up(arrivals.window_parts(spark, out), list(failed)))
