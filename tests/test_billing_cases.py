"""Hand-worked billing cases: filtering, attribution, rollups and their laws."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from skyledger.operators import billing as B
from skyledger.operators import cost_rollups as R
from skyledger.sources.tables import SCHEMAS

# Rule rows and line items below are made up for the tests.
RULES = [
    ("app_alias", 1, None, "shop", "storefront", None),
    ("app_alias", 2, None, "ops", "platform", None),
    ("app_alias", 3, None, "data-ops", "analytics", None),
    ("resource_app", 1, None, "(?i)shop[-_]", "storefront", None),
    ("usage_group", 1, None, "(?i)TimedStorage", "storage", None),
    ("service_name", 1, "Compute", "Compute", "Compute Service", None),
]

BASE = dict(
    export_id="e1", report_key="bills/20240101-20240201/e1/part-0.csv.gz",
    exported_at=dt.datetime(2024, 2, 1, 5, 0), period_start="2024-01-01T00:00:00Z",
    period_end="2024-02-01T00:00:00Z", usage_end="", usage_account="000000000001",
    payer_account="000000000001", service_code="", product_name="", service_name="",
    usage_type="USE1-Box:t3.micro", operation="Run", region_name="", blended_cost="",
    usage_amount="1", resource_id="", tags=[],
)


def row(item, kind, day, service, region, cost, tags=(), resource=""):
    values = dict(BASE, line_item_id=item, line_item_type=kind,
                  usage_start=f"2024-01-{day:02d}T10:00:00Z", product_code=service,
                  region_code=region, unblended_cost=cost, blended_cost=cost,
                  resource_id=resource, tags=[{"key": k, "value": v} for k, v in tags])
    return values


ROWS = [
    row("1", "Usage", 5, "Compute", "us-east-1a", "1.25", [("user:App", "SHOP")]),
    row("2", "Usage", 5, "Compute", "us-east-1", "0.75", resource="arn:x:fn:r:1:function:shop-pay"),
    row("3", "RIFee", 5, "Storage", "", "3.00", [("user:team", "my-data-ops")]),
    row("4", "Usage", 6, "Storage", "", "-0.50", resource="-"),
    row("5", "Usage", 6, "Compute", "eu-west-1", "2.00", [("user:Environment", "Prod EU")],
        resource="/fn/shop-pay"),
    row("6", "Tax", 6, "Compute", "", "9.00"),
    row("7", "Usage", 6, "Compute", "", "n/a"),
]


@pytest.fixture(scope="module")
def records(spark):
    cols = list(ROWS[0])
    rows = spark.createDataFrame([tuple(r[c] for c in cols) for r in ROWS + [ROWS[0]]],
                                 _schema_of(cols))
    rules = B.BillingRules(spark.createDataFrame(RULES, SCHEMAS["lookup_rules"]))
    return B.cost_records(B.latest_rows(rows), rules, extra=("product_name", "service_name_text"))


@pytest.fixture(scope="module")
def lines(records):
    return R.cost_lines(records)


def _schema_of(cols):
    full = dict(
        (part.split(" ", 1)[0], part.split(" ", 1)[1])
        for part in SCHEMAS["billing_rows"].replace(
            "ARRAY<STRUCT<key: STRING, value: STRING>>", "ARRAY<STRUCT<key:STRING,value:STRING>>"
        ).split(", ")
    )
    return ", ".join(f"{c} {full[c]}" for c in cols)


def test_attribution_by_tag_resource_and_none(records):
    got = {r.line_item_id: (r.application, r.tag_source) for r in records.collect()}
    assert got == {
        "1": ("storefront", "tag"),
        "2": ("storefront", "resource_id"),
        "3": ("analytics", "tag"),
        "4": (None, "none"),
        "5": ("prod-eu", "tag"),
    }


def test_regions_and_usage_group_fallback(records):
    got = {r.line_item_id: (r.region, r.usage_group) for r in records.collect()}
    assert got["1"] == ("us-east-1", "box-t3-micro")
    assert got["3"][0] == "global"


def test_day_service_region_rollup(spark, lines):
    names = B.service_names(lines, B.BillingRules(spark.createDataFrame(RULES, SCHEMAS["lookup_rules"])))
    rows = R.by_day_service_region(lines, names).collect()
    got = {(r.date.day, r.service, r.region): (r.cost, r.records) for r in rows}
    assert got == {
        (5, "Compute", "us-east-1"): (Decimal("2.000000"), 2),
        (5, "Storage", "global"): (Decimal("3.000000"), 1),
        (6, "Storage", "global"): (Decimal("-0.500000"), 1),
        (6, "Compute", "eu-west-1"): (Decimal("2.000000"), 1),
    }


def test_daily_monthly_and_application_rollups_agree(spark, lines):
    daily = {(r.level, r.date.day if r.date else None, r.service): r.cost
             for r in R.daily(lines).collect()}
    assert daily[("day", 5, None)] == Decimal("5.000000")
    assert daily[("day", 6, None)] == Decimal("1.500000")
    assert daily[("month", None, None)] == Decimal("6.500000")
    apps = {r.application: r.cost for r in R.by_application(lines).where("level = 'app'").collect()}
    assert apps == {"analytics": Decimal("3.000000"), "prod-eu": Decimal("2.000000"),
                    "storefront": Decimal("2.000000"), "uncategorized": Decimal("-0.500000")}
    ranks = [r.application for r in
             R.by_application(lines).where("level = 'app'").orderBy("rank").collect()]
    assert ranks == ["analytics", "prod-eu", "storefront", "uncategorized"]
    coverage = {r.tag_source: r.records for r in
                R.attribution_coverage(lines).where(F.col("application").isNull()).collect()}
    assert coverage == {"tag": 3, "resource_id": 1, "none": 1}


def test_outcomes_of_dropped_rows(spark):
    cols = [c for c in ROWS[0]]
    rows = spark.createDataFrame([tuple(r[c] for c in cols) for r in ROWS], _schema_of(cols))
    got = {r.line_item_id: r.outcome for r in B.with_cost_outcome(B.latest_rows(rows)).collect()}
    assert got["6"] == "wrong_type" and got["7"] == "zero_cost" and got["4"] == "kept"


@pytest.mark.parametrize("text, outcome", [
    ("1e-11", "kept"), ("1e19", "kept"), ("-2.5E3", "kept"), (".5", "kept"), ("0", "zero_cost"), ("0.00e9", "zero_cost"),
    ("NaN", "zero_cost"), ("Infinity", "zero_cost"), ("1d", "zero_cost"), ("", "zero_cost"), (None, "zero_cost")])
def test_any_finite_amount_but_zero_is_a_cost(spark, text, outcome):
    rows = spark.createDataFrame([("Usage", text)], "line_item_type string, unblended_cost string")
    assert B.with_cost_outcome(rows).first().outcome == outcome


def test_slug_and_alias_edge_cases(spark):
    df = spark.createDataFrame(
        [("!!!",), ("  Shop  ",), ("Café Web",), ("my-data-ops",), ("ops-shop",)], "t string"
    )
    aliases = [B.Rule(1, None, "shop", "storefront"), B.Rule(2, None, "ops", "platform"),
               B.Rule(3, None, "data-ops", "analytics")]
    out = df.select(B.application_from_tag(B.strip_whitespace("t"), aliases).alias("a")).collect()
    assert [r.a for r in out] == [None, "storefront", "caf--web", "analytics", "storefront"]
