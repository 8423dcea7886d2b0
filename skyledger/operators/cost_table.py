"""The current cost table: successive billing exports merged by period and line item.

Each billing period is a versioned table of its own, so a merge rewrites only
the periods that got a new export, and readers see a period before or after a
merge, never in between.  A row keeps its item's history: how many exports held
it and between which cost texts it moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.billing import with_period
from skyledger.operators.frames import union_all
from skyledger.operators.incremental import VersionedTable

COST_TABLE_SCHEMA = (
    "billing_period STRING, line_item_id STRING, versions BIGINT, least STRING, most STRING, "
    "last STRUCT<exported_at: TIMESTAMP, export_id: STRING, unblended_cost: STRING>"
)
ITEM = ["billing_period", "line_item_id"]


def _period_table(spark: SparkSession, folder: str, period: str) -> VersionedTable:
    return VersionedTable(spark, f"{folder}/{period}", COST_TABLE_SCHEMA)


def merge_exports(spark: SparkSession, folder: str, rows: DataFrame) -> list[str]:
    """Merge the billing rows of one or more exports; returns the periods that changed.

    Only exports newer than the last one merged count.  An export that is
    merged already, or that arrives after a newer one, changes nothing.  When
    two writers merge into one period at once, the later one fails with
    ``ConcurrentWrite`` and can be repeated.
    """
    labelled = with_period(rows)
    changed = []
    for period in sorted(r[0] for r in labelled.select("billing_period").distinct().collect()):
        table = _period_table(spark, folder, period)
        version = max(table.committed_versions(), default=0)
        known = table.read()
        of_period = labelled.where(F.col("billing_period") == period)
        newest = known.agg(F.max(F.struct("last.exported_at", "last.export_id")).alias("e")).select(
            F.unix_micros("e.exported_at").alias("at"), "e.export_id").first()
        if newest["at"] is not None:
            at = F.unix_micros("exported_at")
            of_period = of_period.where(
                (at > newest["at"]) | ((at == newest["at"]) & (F.col("export_id") > newest["export_id"])))
        if of_period.isEmpty():
            continue
        text = F.coalesce(F.col("unblended_cost"), F.lit("\u0000"))
        order = F.struct("exported_at", "export_id")
        new = of_period.groupBy(*ITEM).agg(
            F.count_distinct("export_id").alias("versions"), F.min(text).alias("least"), F.max(text).alias("most"),
            F.max_by(F.struct("exported_at", "export_id", "unblended_cost"), order).alias("last"))
        merged = known.unionByName(new).groupBy(*ITEM).agg(
            F.sum("versions").alias("versions"), F.min("least").alias("least"), F.max("most").alias("most"),
            F.max_by("last", F.struct("last.exported_at", "last.export_id")).alias("last"))
        table.write(merged, after=version)
        changed.append(period)
    return changed


def current_items(spark: SparkSession, folder: str, periods: list[str]) -> DataFrame:
    """The items of each period's newest export, with whether their cost was revised.

    Items that the newest export no longer has are kept as history and left out here.
    """
    tables = [_period_table(spark, folder, period).read() for period in periods]
    rows = union_all(tables or [spark.createDataFrame([], COST_TABLE_SCHEMA)])
    newest = rows.groupBy("billing_period").agg(F.max(F.struct("last.exported_at", "last.export_id")).alias("newest"))
    return rows.join(F.broadcast(newest), "billing_period").where(
        F.col("last.export_id") == F.col("newest.export_id")).select(
        *ITEM, "last.export_id", "last.unblended_cost", (F.col("least") != F.col("most")).alias("revised"), "versions")
