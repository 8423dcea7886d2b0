"""Dashboard panels as data, all filled from the metric points in one pass.

A panel names its metrics, how their values are put together, the attributes
it is split by and the time it looks back.  The panels are joined to the points
by metric name, so one read and two aggregates fill every panel, however many
there are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import ts_literal

HOUR, DAY = 3600, 86_400  # seconds
MAX_TOP = 100  # rows that any ranked panel shows


@dataclass(frozen=True)
class Panel:
    """``metrics`` maps a value's label to the metric it comes from.

    ``how`` is sum, mean, max, latest or count; the last one counts the values
    of ``by``.  ``step`` cuts the time into spans of so many seconds.  ``only``
    names an attribute and the value it must have.  ``top`` keeps the rows with
    the greatest first value, or with the ``last`` splits.  A ``percent`` panel shows its first metric as a
    share of its second.
    """

    dashboard: str
    title: str
    metrics: dict[str, str]
    how: str = "sum"
    by: tuple[str, ...] = ()
    hours: int = 24
    step: int | None = None
    only: tuple[str, str] | None = None
    top: int | None = None
    last: bool = False
    percent: bool = False


def _definitions(points: DataFrame, panels: list[Panel]) -> DataFrame:
    """One row per panel and metric; a fixed table of a few hundred rows at most."""
    rows = [(p.dashboard, p.title, metric, place, list(p.metrics), p.how, list(p.by), p.hours, p.step, *(p.only or (None, None)), p.top, p.last, p.percent)
            for p in panels for place, metric in enumerate(p.metrics.values())]
    return F.broadcast(points.sparkSession.createDataFrame(
        rows, "dashboard string, panel string, name string, place int, labels array<string>, how string, by array<string>, hours int, "
              "step int, only_key string, only_value string, top int, last boolean, percent boolean"))


def fill(points: DataFrame, panels: list[Panel], as_of: str) -> DataFrame:
    """Rows of every panel at ``as_of``: its split (``facet``), time span and labelled values.

    A panel without any point in its time keeps one row without values.
    """
    if top := [p.title for p in panels if p.top and p.top > MAX_TOP]:
        raise ValueError(f"at most {MAX_TOP} ranked rows: {top}")
    defined, at = _definitions(points, panels), F.unix_seconds("ts")
    shown = points.join(defined, "name").where(
        (F.col("ts") <= ts_literal(as_of)) & (at > F.unix_seconds(ts_literal(as_of)) - F.col("hours") * HOUR)
        & (F.col("only_key").isNull() | (F.try_element_at("attributes", F.col("only_key")) == F.col("only_value"))))
    panel = ["dashboard", "panel", "labels", "how", "top", "last", "percent"]
    how, value = F.col("how"), F.col("value")
    each = shown.groupBy(
        *panel, "place", F.transform("by", lambda k: F.try_element_at("attributes", k)).alias("facet"),
        F.timestamp_seconds(at - F.pmod(at, F.col("step"))).alias("span"),
    ).agg(F.sum(value).alias("sum"), F.avg(value).alias("mean"), F.max(value).alias("max"),
          F.max(F.struct("ts", "value"))["value"].alias("latest"))
    counted = how == "count"
    one = F.when(counted, 1.0)
    for kind in ("sum", "mean", "max", "latest"):
        one = one.when(how == kind, F.col(kind))
    places = range(max(len(p.metrics) for p in panels))
    rows = each.groupBy(*panel, F.when(counted, F.array().cast("array<string>")).otherwise(F.col("facet")).alias("facet"), "span").agg(
        *[F.sum(F.when(F.col("place") == k, one)).alias(f"_{k}") for k in places])
    labelled = F.map_from_arrays("labels", F.slice(F.array(*[F.col(f"_{k}") for k in places]), 1, F.size("labels")))
    values = F.when(~F.col("percent"), labelled)
    if len(places) > 1:
        share = F.when(F.col("_1") != 0, F.coalesce("_0", F.lit(0.0)) / F.col("_1") * 100)
        values = values.otherwise(F.create_map(F.lit("percent"), share))
    filled = rows.withColumn("values", values)
    order = Window.partitionBy("dashboard", "panel").orderBy(
        F.when(F.col("last"), F.col("facet")).desc_nulls_last(), F.desc_nulls_last("_0"), "facet", "span")
    best = filled.where("top IS NOT NULL").withColumn("rank", F.row_number().over(order)).where(
        (F.col("rank") <= MAX_TOP) & (F.col("rank") <= F.col("top")))
    columns = ["dashboard", "panel", "facet", "span", "values"]
    full = filled.where("top IS NULL").select(*columns).unionByName(best.select(*columns))
    return defined.select("dashboard", "panel").distinct().join(full, ["dashboard", "panel"], "left")


def named(prefix: str, *metrics: str) -> dict[str, str]:
    """Metrics of one prefix, labelled by their own names."""
    return {m: prefix + m for m in metrics}
