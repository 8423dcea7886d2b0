"""Cost jobs: billing exports to cost records, rollups and cost metric points.

Every function here takes ``(spark, root, ...)`` where ``root`` holds the
landed ``billing_rows`` and ``lookup_rules`` tables, and returns a DataFrame.
Line items of the chosen exports are filtered where they are read, attributed
with expressions built from the rule tables, and added up once to cost lines,
which are saved.  All rollups and points of a run come from those lines.
"""

from __future__ import annotations

import uuid
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import round_money
from skyledger.functions.times import utc_date
from skyledger.operators import batching as BT
from skyledger.operators import billing as B
from skyledger.operators import incremental as I
from skyledger.operators import cost_rollups as R
from skyledger.operators import cost_table as CT
from skyledger.operators import resources as RS
from skyledger.operators.delivery import checking_transport, deliver
from skyledger.operators.frames import held
from skyledger.session import checkpoint_root
from skyledger.sources.tables import Tables

RUN_AS_OF = "2027-01-01T00:00:00Z"


class CostInputs:
    """Billing rows and rules of one root, with the derived frames most queries share."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = Tables(spark, root)
        self.rows = self.tables.billing_rows

    @cached_property
    def rules(self) -> B.BillingRules:
        return B.BillingRules(self.tables.lookup_rules)

    @cached_property
    def exports(self) -> DataFrame:
        """All exports with their recency in their period, 1 for the newest."""
        return held(B.ranked_exports(self.rows))

    def latest(self) -> DataFrame:
        return B.latest_rows(self.rows)

    def records(self) -> DataFrame:
        return B.cost_records(self.latest(), self.rules)

    def lines(self, exports: DataFrame | None = None, by: tuple[str, ...] = ()) -> DataFrame:
        """Saved cost lines of the newest exports, or of the given ones kept apart ``by`` their columns."""
        chosen = self.exports.where("recency = 1") if exports is None else exports
        kept = B.kept_rows(B.with_period(self.rows)).drop("exported_at")
        once = kept.join(chosen, ["billing_period", "export_id"]).dropDuplicates(["export_id", "line_item_id"])
        records = B.cost_records(once, self.rules, extra=("product_name", "service_name_text", *by))
        checkpoint_root(self.spark)
        return R.cost_lines(records, by).checkpoint()

    def names(self, lines: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
        return B.service_names(lines, self.rules, by)


# --------------------------------------------------------------------------- exports


def latest_billing_export(spark: SparkSession, root: str) -> DataFrame:
    """Newest export of each billing period with its line item and file counts."""
    rows = Tables(spark, root).billing_rows
    latest = B.latest_exports(rows)
    counts = (
        B.with_period(rows)
        .join(latest.select("billing_period", "export_id"), ["billing_period", "export_id"],
              "left_semi")
        .groupBy("billing_period", "export_id")
        .agg(
            F.count_distinct("line_item_id").alias("line_items"),
            F.count_distinct("report_key").alias("files"),
        )
    )
    return latest.join(counts, ["billing_period", "export_id"]).select(
        "billing_period", "export_id", "exported_at", "line_items", "files"
    )


def latest_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Newest billing manifest (key ending in manifest.json, any case) per bucket."""
    objects = Tables(spark, root).bucket_objects
    manifests = objects.where(F.lower("key").endswith("manifest.json"))
    best = F.max_by(F.struct("key", "modified", "size"), F.struct("modified", "key"))
    return manifests.groupBy("bucket").agg(best.alias("m"), F.count(F.lit(1)).alias("manifests")).select(
        "bucket", "m.key", "m.modified", "m.size", "manifests"
    )


def billing_usage_filter(spark: SparkSession, root: str) -> DataFrame:
    """Line items of the newest exports that survive the type and cost filter, and why
    the others drop: ``kept``, ``wrong_type`` or ``zero_cost``."""
    c = CostInputs(spark, root)
    return (
        B.with_cost_outcome(c.latest())
        .groupBy("billing_period", "outcome")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def billing_row_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Usage-type rows that cannot be costed (unreadable cost text) or dated."""
    c = CostInputs(spark, root)
    rows = B.with_cost_outcome(c.latest()).where(
        F.col("line_item_type").isin(*B.KEPT_LINE_ITEM_TYPES)
    )
    unreadable = F.col("cost").isNull() & (F.coalesce(F.col("unblended_cost"), F.lit("")) != "")
    undated = (F.col("outcome") == "kept") & B.usage_date().isNull()
    reason = F.when(unreadable, F.lit("unreadable_cost")).when(undated, F.lit("undated"))
    return rows.select(
        "billing_period", "line_item_id", reason.alias("reason"),
        F.col("unblended_cost").alias("raw_cost"),
    ).where(F.col("reason").isNotNull())


# --------------------------------------------------------------------------- records


def billing_export_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Dated, attributed cost records of each period's newest export."""
    return CostInputs(spark, root).records().select(*B.COST_RECORD_COLUMNS)


def billing_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Service, display name, date, account and region of every kept line item."""
    c = CostInputs(spark, root)
    return B.normalize(B.kept_rows(c.latest()), c.rules.service_names).select(
        "billing_period", "line_item_id", "service", "service_name", "date", "account", "region"
    )


def usage_group_classify(spark: SparkSession, root: str) -> DataFrame:
    """Usage group of each distinct (service, usage type) of kept line items."""
    c = CostInputs(spark, root)
    pairs = (
        B.kept_rows(c.latest())
        .select(B.service_code().alias("service"), "usage_type")
        .distinct()
    )
    return pairs.withColumn("usage_group", B.usage_group(c.rules.usage_groups))


def cost_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Application and attribution source of every kept line item."""
    c = CostInputs(spark, root)
    kept = B.kept_rows(c.latest())
    return B.attribute(kept, c.rules.app_aliases, c.rules.resource_apps).select(
        "billing_period", "line_item_id", "application", "tag_source"
    )


def service_name_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Display name and kept line item count of every billed service."""
    c = CostInputs(spark, root)
    return c.names(c.lines())


# --------------------------------------------------------------------------- rollups


def _lines_and_names(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    c = CostInputs(spark, root)
    lines = c.lines()
    return lines, c.names(lines)


def cost_by_day_service_region(spark: SparkSession, root: str) -> DataFrame:
    """Cost, blended cost, usage and count by period, date, service and region."""
    lines, names = _lines_and_names(spark, root)
    return R.by_day_service_region(lines, names)


def cost_by_usage_group(spark: SparkSession, root: str) -> DataFrame:
    """Cost, usage and count by period, date, service and usage group, ranked per day."""
    return R.by_usage_group(CostInputs(spark, root).lines())


def cost_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals, per-service daily costs and the month total of each period."""
    return R.daily(CostInputs(spark, root).lines())


def cost_by_application(spark: SparkSession, root: str) -> DataFrame:
    """Cost per application and per application and service, uncategorized always present."""
    return R.by_application(CostInputs(spark, root).lines())


def cost_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Billing period total and each service's cost, ranked."""
    lines, names = _lines_and_names(spark, root)
    return R.monthly_summary(lines, names)


def stored_monthly_summary(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The monthly summary report written as JSON files, one folder per billing
    period, and read back as the report files' readers see it.

    Rewriting replaces only the periods present; an empty summary writes
    nothing.  Without ``folder`` the reports go to a fresh folder below the
    shared checkpoint folder.
    """
    from skyledger.sources import files

    summary = cost_monthly_summary(spark, root)
    folder = folder or f"{checkpoint_root(spark)}/reports-{uuid.uuid4().hex}"
    files.write_reports(summary, folder, partition="billing_period")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in summary.schema.fields
                       if f.name != "billing_period")
    return files.read_reports(spark, folder, schema)


def attribution_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many records (and how much cost) each attribution source resolved."""
    return R.attribution_coverage(CostInputs(spark, root).lines())


# --------------------------------------------------------------------------- points


# --------------------------------------------------------------------------- dashboards


def sum_timeseries(spark: SparkSession, root: str, service: str = "ComputeCloud") -> DataFrame:
    """Daily cost of one service, summed over regions and periods."""
    rollup = cost_by_day_service_region(spark, root)
    return (
        rollup.where((F.col("service") == service) & F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.sum("cost").cast("decimal(28,6)").alias("cost"))
    )


def sum_by_facet(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The costliest (service, region) pairs over all billing periods."""
    rollup = cost_by_day_service_region(spark, root)
    pairs = rollup.groupBy("service", "region").agg(
        F.sum("cost").cast("decimal(28,6)").alias("cost")
    )
    w = Window.orderBy(F.col("cost").desc(), "service", "region")
    return (
        pairs.orderBy(F.col("cost").desc(), "service", "region")
        .limit(top)
        .select(F.row_number().over(w).cast("int").alias("rank"), "service", "region", "cost")
    )


def latest_attribute(spark: SparkSession, root: str) -> DataFrame:
    """Billing period of the newest export (greater period text on a tie)."""
    latest = B.latest_exports(Tables(spark, root).billing_rows)
    return latest.agg(
        F.max_by("billing_period", F.struct("exported_at", "billing_period")).alias(
            "billing_period"
        )
    )


# --------------------------------------------------------------------------- incremental


POINT_IDENTITY = ["name", "ts", "service", "service_name", "region", "billing_period", "date"]


def _summary_digests(c: CostInputs) -> DataFrame:
    """Every export with its monthly summary's size, total and digest; NULLs without kept items."""
    by = ("export_id",)
    lines = c.lines(c.exports.select("billing_period", *by), by)
    summary = R.monthly_summary(lines, c.names(lines, by), by)
    keys = ["billing_period", "export_id"]
    sizes = summary.groupBy(*keys).agg(
        F.count("service").alias("services"), F.max(F.when(F.col("service").isNull(), F.col("cost"))).alias("total"))
    digests = I.digest(summary, keys, [I.point_key(["service", "cost"])])
    return c.exports.join(sizes, keys, "left").join(digests, keys, "left")


def cost_snapshot_gate(spark: SparkSession, root: str) -> DataFrame:
    """For every export of every period: its monthly summary's size and total, and
    whether the summary differs from that of the last export that had one."""
    exports = _summary_digests(CostInputs(spark, root))
    with_summary = I.changed_in_sequence(
        exports.where(F.col("digest").isNotNull()), ["billing_period"], ["exported_at", "export_id"])
    nothing = exports.where(F.col("digest").isNull()).withColumn("changed", F.lit(False))
    return with_summary.unionByName(nothing).select(
        "billing_period", "export_id", "exported_at",
        F.coalesce("services", F.lit(0)).cast("bigint").alias("services"),
        F.coalesce("total", F.lit(0)).cast("decimal(28,6)").alias("total"), "changed",
    )


def cost_records_upsert(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The current cost table after all exports were merged into it.

    ``folder`` is the shared folder that holds the table; exports merged there
    before are not merged again.  By default a new table is made.
    """
    folder = folder or f"{checkpoint_root(spark)}/cost-table-{uuid.uuid4().hex}"
    rows = Tables(spark, root).billing_rows
    CT.merge_exports(spark, folder, rows)
    periods = [r[0] for r in B.with_period(rows).select("billing_period").distinct().collect()]
    return CT.current_items(spark, folder, periods)


POINT_STATE_SCHEMA = "source STRING, point_key STRING, value DECIMAL(38,6)"
SNAPSHOT_STATE_SCHEMA = "source STRING, digest STRING, last_push TIMESTAMP"


def snapshot_heartbeat(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Which monthly summaries a run at ``as_of`` sends after each period's earlier exports were sent.

    The state it starts from is the last summary before the newest export's,
    pushed at its export time.  A summary is sent when it is new, when any
    service's cost changed, or unchanged but last pushed over 24 hours before.
    """
    summaries = _summary_digests(CostInputs(spark, root)).where(F.col("digest").isNotNull())
    newest_first = Window.partitionBy("billing_period").orderBy("recency")
    place = summaries.withColumn("source", F.col("billing_period")).withColumn("place", F.row_number().over(newest_first))
    current = place.where("place = 1")
    pushed = place.where("place = 2").select("source", "digest", F.col("exported_at").alias("last_push"))
    return I.gate_snapshots(current, pushed, as_of).join(current.select("source", "export_id"), "source").select(
        F.col("source").alias("billing_period"), "export_id", "last_push", "reason", "send")


def distinct_attribute_count(spark: SparkSession, root: str) -> DataFrame:
    """How many services were billed and how many log groups produced events."""
    from skyledger.operators.frames import side_by_side

    services = billing_export_ingest(spark, root).agg(F.count_distinct("service").alias("services"))
    groups = Tables(spark, root).log_events.agg(F.count_distinct("log_group").alias("log_groups"))
    return side_by_side(services, groups)


# --------------------------------------------------------------------------- scheduled job


def write_cost_records(records: DataFrame, folder: str) -> None:
    """Write cost records partitioned by billing period; rewriting a period replaces
    that period only (dynamic partition overwrite)."""
    (records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("billing_period").parquet(folder))


def run_cost_job(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """The scheduled cost job: land the newest exports' cost records and quarantined
    rows once, then derive the five rollups from the written records.

    Returns the outcome counts (kept, wrong_type, zero_cost) of this run.
    """
    c = CostInputs(spark, root)
    latest = c.latest()
    write_cost_records(
        B.cost_records(latest, c.rules, extra=("product_name", "service_name_text")),
        f"{out}/cost_records",
    )
    write_cost_records(billing_row_quarantine(spark, root), f"{out}/quarantine")
    counts = {r.outcome: r.rows for r in billing_usage_filter(spark, root).groupBy("outcome").agg(
        F.sum("rows").alias("rows")).collect()}
    lines = R.cost_lines(spark.read.parquet(f"{out}/cost_records")).checkpoint()
    names = c.names(lines)
    for name, frame in {
        "by_day_service_region": R.by_day_service_region(lines, names),
        "by_usage_group": R.by_usage_group(lines),
        "daily": R.daily(lines),
        "by_application": R.by_application(lines),
        "monthly_summary": R.monthly_summary(lines, names),
    }.items():
        frame.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "billing_period").parquet(f"{out}/{name}")
    return counts
