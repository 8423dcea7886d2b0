"""Runs that fail, repeat or arrive late: what is sent, and what state remains.

All rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import json
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from skyledger.operators import cost_table, delivery, incremental
from skyledger.plans import cost
from skyledger.session import checkpoint_root
from skyledger.sources.files import append_snapshots
from skyledger.sources.tables import SCHEMAS
from skyledger.streaming import arrivals

PERIOD = "20240101-20240201"


def line(item, export, day, cost_text, service="Compute", region="eu-1", tags=()):
    at = dt.datetime(2024, 1, 10 + int(export[1:]), 5)
    return dict(
        line_item_id=item, export_id=export, report_key=f"bills/{PERIOD}/{export}/a.csv.gz", exported_at=at,
        period_start="2024-01-01T00:00:00Z", period_end="", line_item_type="Usage",
        usage_start=f"2024-01-{day:02d}T01:00:00Z", usage_end="", usage_account="1", payer_account="1",
        product_code=service, service_code="", product_name="", service_name="", usage_type="Hours", operation="",
        region_code=region, region_name="", resource_id="", unblended_cost=cost_text, blended_cost=cost_text,
        usage_amount="1", tags=[{"key": k, "value": v} for k, v in tags])


# e1: two services on one day.  e2: both costs swapped, so the total stays.  e3: nothing that costs anything.
# e4, a day and more after e2: as e2, but for the region of one item.
BILLING = [
    line("a", "e1", 5, "2"), line("b", "e1", 5, "3", "Storage"),
    line("a", "e2", 5, "3"), line("b", "e2", 5, "2", "Storage"), line("b", "e2", 5, "2", "Storage"),
    line("a", "e3", 5, "0"), line("b", "e3", 5, "", "Storage"),
    line("a", "e4", 5, "3", region="us-1"), line("b", "e4", 5, "2", "Storage"),
]


@pytest.fixture(scope="module")
def root(spark):
    folder = f"{checkpoint_root(spark)}/{uuid4().hex}"
    columns = [c.split()[0] for c in SCHEMAS["billing_rows"].replace("STRUCT<key: STRING, value: STRING>", "").split(", ")]
    rows = spark.createDataFrame([tuple(r[c] for c in columns) for r in BILLING], SCHEMAS["billing_rows"])
    rows.write.parquet(f"{folder}/billing_rows.parquet")
    spark.createDataFrame([], SCHEMAS["lookup_rules"]).write.parquet(f"{folder}/lookup_rules.parquet")
    return folder


def folder(spark):
    return f"{checkpoint_root(spark)}/{uuid4().hex}"


def test_snapshot_gate_skips_exports_without_costs(spark, root):
    rows = cost.cost_snapshot_gate(spark, root).orderBy("export_id").collect()
    assert [(r.services, float(r.total), r.changed) for r in rows] == [(2, 5, True), (2, 5, True), (0, 0, False), (2, 5, False)]


def test_scheduled_cost_job_lands_records_and_rollups(spark, root):
    out = folder(spark)
    # The newest export has two items with a cost.
    assert cost.run_cost_job(spark, root, out) == {"kept": 2}
    totals = {(r.level, r.service): float(r.cost) for r in spark.read.parquet(f"{out}/daily").collect()}
    assert totals == {("day_service", "Compute"): 3, ("day_service", "Storage"): 2, ("day", None): 5, ("month", None): 5}


def test_cost_table_takes_each_export_once_and_none_late(spark, root):
    rows, step = spark.read.schema(SCHEMAS["billing_rows"]).parquet(f"{root}/billing_rows.parquet"), folder(spark)
    for export, changes in (("e1", True), ("e1", False), ("e4", True), ("e2", False), ("e4", False)):
        assert bool(cost_table.merge_exports(spark, step, rows.where(F.col("export_id") == export))) == changes
    got = sorted(map(tuple, cost_table.current_items(spark, step, ["2024-01"]).collect()))
    assert got == [("2024-01", "a", "e4", "3", True, 2), ("2024-01", "b", "e4", "2", True, 2)]
    whole = sorted(map(tuple, cost.cost_records_upsert(spark, root).collect()))
    assert whole == [("2024-01", "a", "e4", "3", True, 4), ("2024-01", "b", "e4", "2", True, 4)]


def test_writers_cannot_replace_each_others_version(spark):
    table = incremental.VersionedTable(spark, folder(spark), "k int")
    table.write(spark.createDataFrame([(1,)], "k int"), after=0)
    with pytest.raises(incremental.ConcurrentWrite):
        table.write(spark.createDataFrame([(2,)], "k int"), after=0)
    assert [r.k for r in table.read().collect()] == [1]


def test_receipts_are_stored_and_repeats_send_only_failures(spark):
    sent, receipts = folder(spark), folder(spark)
    local = checkpoint_root(spark).removeprefix("file:") + "/" + sent.rsplit("/", 1)[1] + ".log"

    class Store(delivery.Transport):
        fails = "b"

        def send(self, source, payload):
            with open(local, "a") as log:
                log.write(payload + "\n")
            return 400 if payload == self.fails else 202

    class Recovered(Store):
        fails = None

    payloads = spark.createDataFrame([("r", "s", k, 5, k) for k in "abc"], delivery.PAYLOAD_SCHEMA)
    first = delivery.deliver_once(payloads, receipts, Store)
    assert first.count() == first.count() == 3 and first.where("ok").count() == 2
    assert sorted(open(local).read().split()) == ["a", "b", "c"]
    again = delivery.deliver_once(payloads, receipts, Recovered)
    assert again.where("ok").count() == 3 and sorted(open(local).read().split()) == ["a", "b", "b", "c"]


def test_snapshots_are_appended_once(spark):
    table = folder(spark)
    rows = spark.createDataFrame([("i", dt.datetime(2024, 1, 1), 5)], "instance string, snapshot_ts timestamp, size long")
    assert (append_snapshots(spark, rows, table), append_snapshots(spark, rows, table)) == (1, 0)


def test_late_samples_restate_their_window(spark):
    """One window gets samples on two days; the first run fails once and is made up for."""
    out, day = folder(spark), dt.datetime(2024, 1, 2)
    window = ("lambda", "fn", "Errors", "Sum", dt.datetime(2024, 1, 1, 10))
    parts = [(*window, day, 5.0, 5.0, 1, 0), (*window, day + dt.timedelta(days=1), 2.0, 2.0, 1, 1)]
    spark.createDataFrame(parts, arrivals.PART_SCHEMA).write.parquet(f"{out}/parts")
    inventory = spark.createDataFrame([("fn", "fn", "eu-1")], "resource_id string, name string, region string")

    class Refusing(delivery.Transport):
        def send(self, source, payload):
            return 400

    def sent(run, transport=delivery.checking_transport):
        return [r.records for r in arrivals.deliver_run(spark, out, inventory, run, transport).collect()]

    assert sent("2024-01-02T00:00:00Z", Refusing) == [1] and sent("2024-01-02T00:00:00Z") == [1]
    assert sent("2024-01-02T00:00:00Z") == [] and sent("2024-01-03T00:00:00Z") == [1]
    row = arrivals.restatements(arrivals.window_parts(spark, out)).first()
    assert (row.deliveries, row.first_value, row.value, row.samples) == (2, 5.0, 7.0, 2)
    merged = arrivals.restatements(arrivals.taken_up(arrivals.window_parts(spark, out), ["2024-01-02T00:00:00Z"])).first()
    assert (merged.deliveries, merged.first_value, merged.value) == (1, 7.0, 7.0)
