"""Billing export line items: export selection, filtering, normalisation,
usage grouping and application attribution.

The raw rows are an all-text export: the empty string stands for missing.
Line items repeat across the exports of one billing period; the newest export
of a period holds every item, so cost jobs read only that one.  Choosing it is
an aggregate over (period, export) followed by a semi-join on the tiny result,
which keeps rows of superseded exports out of every later shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import lenient_decimal
from skyledger.functions.text import blank_to_null, first_filled, slug, strip_whitespace
from skyledger.operators.frames import held
from skyledger.sources.rules import Rule

# Line item types that carry usage cost; every other type (tax, credits, fees,
# refunds, negations) is left out.  Matching is exact and case-sensitive.
KEPT_LINE_ITEM_TYPES = (
    "Usage",
    "SavingsPlanCoveredUsage",
    "DiscountedUsage",
    "RIFee",
    "SavingsPlanRecurringFee",
)

# Cost tag keys that name an application, in the order they are consulted.
APPLICATION_TAG_KEYS = (
    "user:Application",
    "user:application",
    "user:App",
    "user:app",
    "user:Project",
    "user:project",
    "user:Team",
    "user:team",
    "user:Service",
    "user:service",
    "user:Environment",
)

DECIMAL_TEXT = r"^\s*[+-]?((?:[0-9]+\.?[0-9]*|\.[0-9]+))(?:[eE][+-]?[0-9]+)?\s*$"
PERIOD_BOUNDS = r"([0-9]{8})-([0-9]{8})"


# --------------------------------------------------------------------------- periods


def with_period(rows: DataFrame) -> DataFrame:
    """Label rows with the billing period named by the bounds in their report key.

    ``billing_period`` is ``YYYY-MM`` of the period start, ``unknown`` when the
    key has no ``YYYYMMDD-YYYYMMDD`` segment.
    """
    start = F.regexp_extract("report_key", PERIOD_BOUNDS, 1)
    period = F.when(start == "", F.lit("unknown")).otherwise(
        F.concat(F.substring(start, 1, 4), F.lit("-"), F.substring(start, 5, 2))
    )
    return rows.withColumn("billing_period", period)


def export_versions(rows: DataFrame) -> DataFrame:
    """One row per (billing_period, export_id) with its export time.

    A map-side partial aggregate: the shuffle carries one row per export and
    task, not the line items.
    """
    return with_period(rows).groupBy("billing_period", "export_id").agg(
        F.max("exported_at").alias("exported_at")
    )


def ranked_exports(rows: DataFrame) -> DataFrame:
    """Exports of each period numbered from the newest (1) by export time, then id.

    The window runs over the per-export aggregate, one row per export.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("billing_period").orderBy(
        F.col("exported_at").desc(), F.col("export_id").desc()
    )
    return export_versions(rows).withColumn("recency", F.row_number().over(w))


def latest_exports(rows: DataFrame) -> DataFrame:
    """The newest export of each period: greatest export time, larger id on a tie."""
    best = F.max_by(F.struct("export_id", "exported_at"), F.struct("exported_at", "export_id"))
    return (
        export_versions(rows)
        .groupBy("billing_period")
        .agg(best.alias("e"))
        .select("billing_period", "e.export_id", "e.exported_at")
    )


def rows_of_exports(rows: DataFrame, exports: DataFrame) -> DataFrame:
    """Rows of the chosen exports, with repeated (export_id, line_item_id) rows once."""
    return (
        with_period(rows)
        .join(held(exports), ["billing_period", "export_id"], "left_semi")
        .dropDuplicates(["export_id", "line_item_id"])
    )


def latest_rows(rows: DataFrame) -> DataFrame:
    """Rows of each period's newest export, repeats once."""
    return rows_of_exports(rows, latest_exports(rows))


# --------------------------------------------------------------------------- filtering


def with_cost_outcome(rows: DataFrame) -> DataFrame:
    """Classify rows as ``kept``, ``wrong_type`` or ``zero_cost``.

    A row is kept when its type is one of the usage types and its unblended
    cost reads as a finite, non-zero decimal, however small or large.
    Unreadable cost counts as 0; negative costs are kept.
    """
    type_ok = F.coalesce(F.col("line_item_type").isin(*KEPT_LINE_ITEM_TYPES), F.lit(False))
    # The digits before an exponent decide: the sum's decimal type may round a tiny cost to 0.
    digits = F.regexp_extract("unblended_cost", DECIMAL_TEXT, 1)
    outcome = (
        F.when(~type_ok, F.lit("wrong_type"))
        .when(F.coalesce(digits.rlike("[1-9]"), F.lit(False)), F.lit("kept"))
        .otherwise(F.lit("zero_cost"))
    )
    return rows.withColumn("cost", lenient_decimal("unblended_cost")).withColumn("outcome", outcome)


def kept_rows(rows: DataFrame) -> DataFrame:
    return with_cost_outcome(rows).where(F.col("outcome") == "kept")


# --------------------------------------------------------------------------- normalising


def service_code() -> Column:
    return F.coalesce(first_filled("product_code", "service_code"), F.lit("Unknown"))


def region() -> Column:
    """Region code, else region name; a zone letter after a digit is dropped; else global."""
    raw = first_filled("region_code", "region_name")
    return F.coalesce(F.regexp_replace(raw, "([0-9])[a-z]$", "$1"), F.lit("global"))


def usage_date() -> Column:
    """Date of the usage start, else of the period start: the text before ``T``,
    read as a date.  NULL when neither is filled and readable."""
    def day(c: str) -> Column:
        return F.substring_index(blank_to_null(c), "T", 1).try_cast("date")

    return F.coalesce(day("usage_start"), day("period_start"))


def service_display_map(service_names: list[Rule]) -> Column:
    """Display names by product code as a literal map; the earliest rule wins."""
    names: dict[str, str] = {}
    for rule in service_names:
        names.setdefault(rule.pattern, rule.value)
    if not names:
        return F.create_map().cast("map<string,string>")
    return F.map_from_arrays(
        F.array(*[F.lit(k) for k in names]), F.array(*[F.lit(v) for v in names.values()])
    )


def normalize(kept: DataFrame, service_names: list[Rule]) -> DataFrame:
    """Service, display name, date, account and region by first non-empty choice."""
    display = F.try_element_at(service_display_map(service_names), F.col("service"))
    return (
        kept.withColumn("service", service_code())
        .withColumn(
            "service_name",
            F.coalesce(display, first_filled("product_name", "service_name"), F.col("service")),
        )
        .withColumn("date", usage_date())
        .withColumn("account", first_filled("usage_account", "payer_account"))
        .withColumn("region", region())
    )


# --------------------------------------------------------------------------- usage groups


def usage_group(usage_rules: list[Rule]) -> Column:
    """First usage rule whose service fits and whose pattern is found in the usage type;
    otherwise the usage type without its leading ``[A-Z0-9]+-`` part, as a slug."""
    usage_type = F.col("usage_type")
    fallback = F.coalesce(
        blank_to_null(slug(F.regexp_replace(F.coalesce(usage_type, F.lit("")), "^[A-Z0-9]+-", ""))),
        F.lit("other"),
    )
    if not usage_rules:
        return fallback
    chain = None
    for rule in usage_rules:
        cond = F.coalesce(usage_type, F.lit("")).rlike(rule.pattern)
        if rule.service is not None:
            cond = (F.col("service") == rule.service) & cond
        chain = F.when(cond, F.lit(rule.value)) if chain is None else chain.when(cond, rule.value)
    return chain.otherwise(fallback)


# --------------------------------------------------------------------------- attribution


def application_tag() -> Column:
    """First application tag key whose (first) value is non-empty after trimming.

    Keys are looked up with ``array_position`` on the tag keys, which finds the
    first entry of a repeated key and stays inside generated code.
    """
    keys = F.col("tags.key")
    values = F.col("tags.value")

    def first_value(key: str) -> Column:
        return F.get(values, F.array_position(keys, key) - 1)

    return F.coalesce(
        *[blank_to_null(strip_whitespace(first_value(k))) for k in APPLICATION_TAG_KEYS]
    )


def application_from_tag(tag: Column, aliases: list[Rule]) -> Column:
    """Resolve a lowercased tag: exact alias, else longest contained alias (earlier
    rule on a tie), else the tag's slug; NULL when that is empty."""
    lower = F.lower(tag)
    resolved = None
    exact_seen: set[str] = set()
    for rule in aliases:
        alias = rule.pattern.lower()
        if alias in exact_seen:
            continue
        exact_seen.add(alias)
        cond = lower == F.lit(alias)
        resolved = F.when(cond, rule.value) if resolved is None else resolved.when(cond, rule.value)
    by_length = sorted(aliases, key=lambda r: (-len(r.pattern), r.priority))
    for rule in by_length:
        cond = lower.contains(rule.pattern.lower())
        resolved = F.when(cond, rule.value) if resolved is None else resolved.when(cond, rule.value)
    fallback = blank_to_null(slug(lower))
    return fallback if resolved is None else resolved.otherwise(fallback)


def resource_name() -> Column:
    """Name part of a resource id: after the last ':' of an ARN, then after the
    last '/' ignoring trailing slashes.  NULL for empty ids and '-'."""
    rid = F.col("resource_id")
    usable = F.when(rid.isNotNull() & (rid != "") & (rid != "-"), rid)
    after_arn = F.when(usable.startswith("arn:"), F.substring_index(usable, ":", -1)).otherwise(
        usable
    )
    return F.substring_index(F.regexp_replace(after_arn, "/+$", ""), "/", -1)


def application_from_resource(name: Column, resource_rules: list[Rule]) -> Column:
    """First resource rule (priority order) whose pattern is found in the name."""
    chain = None
    for rule in resource_rules:
        cond = name.rlike(rule.pattern)
        chain = F.when(cond, F.lit(rule.value)) if chain is None else chain.when(cond, rule.value)
    return F.lit(None).cast("string") if chain is None else chain


def attribute(kept: DataFrame, aliases: list[Rule], resource_rules: list[Rule]) -> DataFrame:
    """Add ``application`` and ``tag_source`` (tag, resource_id or none).

    The tag text and the resource name are computed once as columns, and the
    rule chains test those columns, so each rule adds one comparison to the
    generated code rather than a copy of the extraction.
    """
    return (
        kept.withColumn("_tag", F.lower(application_tag()))
        .withColumn("_rname", resource_name())
        .withColumn("_by_tag", application_from_tag(F.col("_tag"), aliases))
        .withColumn(
            "application",
            F.coalesce(F.col("_by_tag"), application_from_resource(F.col("_rname"), resource_rules)),
        )
        .withColumn(
            "tag_source",
            F.when(F.col("_by_tag").isNotNull(), F.lit("tag"))
            .when(F.col("application").isNotNull(), F.lit("resource_id"))
            .otherwise(F.lit("none")),
        )
        .drop("_tag", "_rname", "_by_tag")
    )


# --------------------------------------------------------------------------- cost records

COST_RECORD_COLUMNS = (
    "billing_period",
    "line_item_id",
    "date",
    "service",
    "region",
    "usage_group",
    "application",
    "tag_source",
    "cost",
    "blended_cost",
    "usage_amount",
)


def cost_records(rows: DataFrame, rules: "BillingRules", extra: tuple[str, ...] = ()) -> DataFrame:
    """Dated, attributed cost records of the given (already chosen) export rows."""
    kept = kept_rows(rows).withColumn("service_name_text", F.col("service_name"))
    normalized = normalize(kept, rules.service_names)
    enriched = attribute(
        normalized.withColumn("usage_group", usage_group(rules.usage_groups)),
        rules.app_aliases,
        rules.resource_apps,
    )
    return enriched.select(
        *COST_RECORD_COLUMNS[:8],
        F.col("cost"),
        lenient_decimal("blended_cost").alias("blended_cost"),
        lenient_decimal("usage_amount").alias("usage_amount"),
        *extra,
    )


class BillingRules:
    """The rule tables the cost job folds into expressions, read once per job."""

    def __init__(self, lookup_rules: DataFrame):
        from skyledger.sources.rules import rules_of

        self.service_names = rules_of(lookup_rules, "service_name")
        self.usage_groups = rules_of(lookup_rules, "usage_group")
        self.app_aliases = rules_of(lookup_rules, "app_alias")
        self.resource_apps = rules_of(lookup_rules, "resource_app")


def service_names(lines: DataFrame, rules: BillingRules,
                  by: tuple[str, ...] = ()) -> DataFrame:
    """Display name per service: the lookup's, else the smallest non-empty product
    name among its items, else the smallest service name column, else the code.

    ``lines`` are cost lines.  ``by`` adds keys (one name per service and key).
    """
    display = F.try_element_at(service_display_map(rules.service_names), F.col("service"))
    return (
        lines.groupBy(*by, "service")
        .agg(
            F.min(blank_to_null("product_name")).alias("_product"),
            F.min(blank_to_null("service_name_text")).alias("_named"),
            F.sum("records").alias("items"),
        )
        .select(
            *by,
            "service",
            F.coalesce(display, "_product", "_named", "service").alias("service_name"),
            "items",
        )
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
