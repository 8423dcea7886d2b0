"""Payload batches: consecutive runs of at most N rows in a total order.

The global position of a row is computed in two levels so no window ever
spans the whole table: rows are counted per *coarse* key (a small aggregate),
running offsets are taken over those counts, and each row's rank within its
coarse group is added.  Groups are as large as the product of the remaining
order keys' values (for cost points, services times regions), which does not
grow with the number of days or periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_index(df: DataFrame, coarse: list[str], fine: list[str]) -> DataFrame:
    """Add ``position`` (from 0) in the order ``coarse + fine``."""
    counts = df.groupBy(*coarse).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(*coarse).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*coarse, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*coarse).orderBy(*fine)
    ranked = df.withColumn("_rank", F.row_number().over(within) - 1)
    renamed = offsets.withColumnsRenamed({c: f"_o_{c}" for c in coarse})
    joined = ranked.join(renamed, [ranked[c].eqNullSafe(renamed[f"_o_{c}"]) for c in coarse])
    return joined.withColumn("position", (F.col("_offset") + F.col("_rank")).cast("bigint")).drop(
        "_offset", "_rank", *[f"_o_{c}" for c in coarse]
    )


def cut_batches(df: DataFrame, coarse: list[str], fine: list[str], size: int) -> DataFrame:
    """Add ``batch``: position div ``size``, numbered from 0."""
    return global_index(df, coarse, fine).withColumn(
        "batch", F.floor(F.col("position") / size).cast("int")
    )


def batch_bounds(batched: DataFrame, order: list[str], keep: list[str]) -> DataFrame:
    """Per batch: its size and the ``keep`` columns of its first and last rows."""
    first = F.min_by(F.struct(*keep), F.struct(*order))
    last = F.max_by(F.struct(*keep), F.struct(*order))
    return batched.groupBy("batch").agg(
        F.count(F.lit(1)).alias("points"), first.alias("_first"), last.alias("_last")
    )


def payloads(batched: DataFrame, group: list[str], metric: Column, common: Column) -> DataFrame:
    """One JSON payload per batch: the common attributes once and the batch's
    metrics (at most the batch size) as a list."""
    return batched.groupBy(*group).agg(
        F.count(F.lit(1)).alias("records"),
        F.to_json(
            F.array(F.struct(F.struct(common.alias("attributes")).alias("common"),
                             F.collect_list(metric).alias("metrics")))
        ).alias("payload"),
    )
