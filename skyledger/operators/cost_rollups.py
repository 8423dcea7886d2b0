"""Cost rollups over cost lines.

Money is summed as exact decimals and rounded half-even to 6 places once,
after summing.  :func:`cost_lines` adds the records up once, at the finest
grain that any rollup needs; all levels and rankings are computed from those
lines.  Every rollup takes keys to group ``by`` besides its own, so several
exports are rolled up in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import round_money
from skyledger.functions.text import blank_to_null

UNCATEGORIZED = "uncategorized"


def _zero_money() -> F.Column:
    return F.lit(0).cast("decimal(28,10)")


LINE_KEYS = ("billing_period", "date", "service", "region", "usage_group", "application", "tag_source")


def cost_lines(records: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Cost records added up by all their rollup keys, with the number of ``records``.

    Unreadable blended cost or usage count as 0.  The least names that the
    export gives a service are carried along.
    """
    return records.groupBy(*by, *LINE_KEYS).agg(
        F.sum(F.coalesce("cost", _zero_money())).alias("cost"),
        F.sum(F.coalesce("blended_cost", _zero_money())).alias("blended_cost"),
        F.sum(F.coalesce("usage_amount", _zero_money())).alias("usage_amount"),
        F.count(F.lit(1)).alias("records"),
        F.min(blank_to_null("product_name")).alias("product_name"),
        F.min(blank_to_null("service_name_text")).alias("service_name_text"),
    )


def by_day_service_region(lines: DataFrame, names: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Cost, blended cost, usage and count by period, date, service and region.

    ``names`` maps service to its display name and carries the keys of ``by`` too.
    """
    agg = lines.groupBy(*by, "billing_period", "date", "service", "region").agg(
        F.sum("cost").alias("cost"),
        F.sum("blended_cost").alias("blended_cost"),
        F.sum("usage_amount").alias("usage_amount"),
        F.sum("records").alias("records"),
    )
    return agg.join(names.select(*by, "service", "service_name"), [*by, "service"], "left").select(
        *by,
        "billing_period",
        "date",
        "service",
        "region",
        "service_name",
        round_money("cost").alias("cost"),
        round_money("blended_cost").alias("blended_cost"),
        round_money("usage_amount").alias("usage_amount"),
        "records",
    )


def by_usage_group(lines: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Cost, usage and count by period, date, service and usage group; the region is
    carried (smallest in binary order) and groups are ranked within each day."""
    agg = lines.groupBy(*by, "billing_period", "date", "service", "usage_group").agg(
        F.sum("cost").alias("cost"),
        F.sum("usage_amount").alias("usage_amount"),
        F.sum("records").alias("records"),
        F.min("region").alias("region"),
    )
    w = Window.partitionBy(*by, "billing_period", "date").orderBy(
        round_money("cost").desc(), "service", "usage_group"
    )
    return agg.select(
        *by,
        "billing_period",
        "date",
        "service",
        "usage_group",
        "region",
        round_money("cost").alias("cost"),
        round_money("usage_amount").alias("usage_amount"),
        "records",
        F.row_number().over(w).alias("rank"),
    )


def daily(lines: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Three levels: day_service, day and month.  Each level sums the exact values
    of its records and rounds once; undated records reach only the month level.  Rankings
    order by the rounded cost shown, then by name."""
    fine = lines.groupBy(*by, "billing_period", "date", "service").agg(F.sum("cost").alias("cost"))
    dated = fine.where(F.col("date").isNotNull())
    w = Window.partitionBy(*by, "billing_period", "date").orderBy(round_money("cost").desc(), "service")
    day_service = dated.select(
        *by,
        F.lit("day_service").alias("level"),
        "billing_period",
        "date",
        "service",
        round_money("cost").alias("cost"),
        F.row_number().over(w).alias("rank"),
    )
    day = dated.groupBy(*by, "billing_period", "date").agg(F.sum("cost").alias("cost")).select(
        *by,
        F.lit("day").alias("level"),
        "billing_period",
        "date",
        F.lit(None).cast("string").alias("service"),
        round_money("cost").alias("cost"),
        F.lit(None).cast("int").alias("rank"),
    )
    month = fine.groupBy(*by, "billing_period").agg(F.sum("cost").alias("cost")).select(
        *by,
        F.lit("month").alias("level"),
        "billing_period",
        F.lit(None).cast("date").alias("date"),
        F.lit(None).cast("string").alias("service"),
        round_money("cost").alias("cost"),
        F.lit(None).cast("int").alias("rank"),
    )
    return day_service.unionByName(day).unionByName(month)


def by_application(lines: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Cost per application and per (application, service), ranked; records without
    an application form ``uncategorized``, which every period reports, at 0 if empty."""
    app = F.coalesce(F.col("application"), F.lit(UNCATEGORIZED))
    fine = (
        lines.withColumn("application", app)
        .groupBy(*by, "billing_period", "application", "service")
        .agg(F.sum("cost").alias("cost"), F.sum("records").alias("records"))
    )
    w_svc = Window.partitionBy(*by, "billing_period", "application").orderBy(
        round_money("cost").desc(), "service"
    )
    app_service = fine.select(
        *by,
        F.lit("app_service").alias("level"),
        "billing_period",
        "application",
        "service",
        "cost",
        "records",
        F.row_number().over(w_svc).alias("rank"),
    )
    periods = fine.select(*by, "billing_period").distinct()
    zero = periods.select(
        *by,
        "billing_period",
        F.lit(UNCATEGORIZED).alias("application"),
        _zero_money().alias("cost"),
        F.lit(0).cast("bigint").alias("records"),
    )
    apps = (
        fine.groupBy(*by, "billing_period", "application")
        .agg(F.sum("cost").alias("cost"), F.sum("records").alias("records"))
        .unionByName(zero)
        .groupBy(*by, "billing_period", "application")
        .agg(F.sum("cost").alias("cost"), F.sum("records").alias("records"))
    )
    w_app = Window.partitionBy(*by, "billing_period").orderBy(
        round_money("cost").desc(), "application"
    )
    app_rows = apps.select(
        *by,
        F.lit("app").alias("level"),
        "billing_period",
        "application",
        F.lit(None).cast("string").alias("service"),
        "cost",
        "records",
        F.row_number().over(w_app).alias("rank"),
    )
    return app_rows.unionByName(app_service).select(
        *by,
        "level",
        "billing_period",
        "application",
        "service",
        (F.col("application") != UNCATEGORIZED).alias("tagged"),
        round_money("cost").alias("cost"),
        F.col("records").cast("bigint").alias("records"),
        F.col("rank").cast("int").alias("rank"),
    )


def monthly_summary(lines: DataFrame, names: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Period total (service NULL) and each service's cost, ranked within the period."""
    fine = lines.groupBy(*by, "billing_period", "service").agg(
        F.sum("cost").alias("cost"), F.sum("records").alias("records")
    )
    w = Window.partitionBy(*by, "billing_period").orderBy(round_money("cost").desc(), "service")
    services = fine.join(names.select(*by, "service", "service_name"), [*by, "service"], "left").select(
        *by,
        "billing_period",
        "service",
        "service_name",
        "cost",
        "records",
        F.row_number().over(w).alias("rank"),
    )
    totals = fine.groupBy(*by, "billing_period").agg(
        F.sum("cost").alias("cost"), F.sum("records").alias("records")
    ).select(
        *by,
        "billing_period",
        F.lit(None).cast("string").alias("service"),
        F.lit(None).cast("string").alias("service_name"),
        "cost",
        "records",
        F.lit(None).cast("int").alias("rank"),
    )
    return services.unionByName(totals).select(
        *by,
        "billing_period",
        "service",
        "service_name",
        round_money("cost").alias("cost"),
        F.col("records").cast("bigint").alias("records"),
        F.col("rank").cast("int").alias("rank"),
    )


def attribution_coverage(lines: DataFrame) -> DataFrame:
    """Record counts and cost per attribution source, and per application for the
    tag and resource_id sources (grouping sets over one partial aggregate)."""
    fine = lines.groupBy("billing_period", "tag_source", "application").agg(
        F.sum("records").alias("records"), F.sum("cost").alias("cost")
    )
    by_source = fine.groupBy("billing_period", "tag_source").agg(
        F.sum("records").alias("records"), F.sum("cost").alias("cost")
    ).withColumn("application", F.lit(None).cast("string"))
    by_app = fine.where(F.col("tag_source").isin("tag", "resource_id"))
    return by_source.unionByName(by_app).select(
        "billing_period",
        "tag_source",
        "application",
        F.col("records").cast("bigint").alias("records"),
        round_money("cost").alias("cost"),
    )
