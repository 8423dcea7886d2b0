"""Incremental state: changed points, snapshot heartbeat, versioned state,
payload batching and delivery with retries."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from skyledger.operators import batching as BT
from skyledger.operators import delivery as DL
from skyledger.operators import incremental as I


def _points(spark, value):
    return spark.createDataFrame([("cost", "k1", value)], "source string, point_key string, value double")


def test_point_revisions_emit_skip_emit_emit(spark):
    state = spark.createDataFrame([], "source string, point_key string, value decimal(38,6)")
    emitted = []
    for value in (1.0, 1.0000001, 2.0, 1.0):
        current = _points(spark, value)
        sent = I.changed_points(current, state.withColumn("value", F.col("value").cast("double")),
                                ["source", "point_key"])
        rows = sent.collect()
        emitted.append(len(rows))
        advanced = I.advance_point_state(state, sent.select("source", "point_key", "value"))
        state = spark.createDataFrame(advanced.collect(), advanced.schema)
    assert emitted == [1, 0, 1, 1]


def test_replaying_the_same_points_emits_nothing(spark):
    current = spark.createDataFrame([("a", 1.5), ("b", None)], "name string, value double")
    assert I.changed_points(current, current, ["name"]).count() == 0


def test_heartbeat_after_more_than_a_day(spark):
    pushed = dt.datetime(2024, 1, 1, 0, 0)
    state = spark.createDataFrame([("cost", "d1", pushed)], "source string, digest string, last_push timestamp")
    digests = spark.createDataFrame([("cost", "d1")], "source string, digest string")
    reasons = []
    for hours in (23, 24, 25):
        as_of = (pushed + dt.timedelta(hours=hours)).isoformat() + "Z"
        reasons.append(I.gate_snapshots(digests, state, as_of).first().reason)
    assert reasons == ["unchanged", "unchanged", "stale"]
    changed = spark.createDataFrame([("cost", "d2")], "source string, digest string")
    assert I.gate_snapshots(changed, state, "2024-01-01T01:00:00Z").first().reason == "changed"
    missing = spark.createDataFrame([("cost", "d1", None)], "source string, digest string, last_push timestamp")
    assert I.gate_snapshots(digests, missing, "2024-01-01T01:00:00Z").first().reason == "stale"


def test_digest_ignores_row_order_and_time(spark):
    a = spark.createDataFrame([("s", "x", 1.0), ("s", "y", 2.0)], "source string, name string, value double")
    b = spark.createDataFrame([("s", "y", 2.0), ("s", "x", 1.0)], "source string, name string, value double")
    assert I.digest(a, ["source"], ["name", "value"]).first().digest == \
        I.digest(b, ["source"], ["name", "value"]).first().digest


def test_versioned_state_keeps_last_committed_version(spark):
    folder = tempfile.mkdtemp(prefix="skyledger-state-test-")
    table = I.VersionedTable(spark, folder, "k string, v int")
    assert table.read().count() == 0
    table.write(spark.createDataFrame([("a", 1)], "k string, v int"))
    table.write(spark.createDataFrame([("a", 2)], "k string, v int"))
    assert [r.v for r in table.read().collect()] == [2]


def test_global_index_matches_a_full_sort(spark):
    rows = [(f"n{i % 3}", i % 5, f"s{(i * 7) % 11}") for i in range(200)]
    df = spark.createDataFrame(rows, "name string, day int, series string")
    got = BT.global_index(df, ["name", "day"], ["series"]).orderBy("position").collect()
    want = sorted(rows)
    assert [(r.name, r.day, r.series) for r in got] == want
    assert [r.position for r in got] == list(range(200))
    batches = BT.cut_batches(df, ["name", "day"], ["series"], 64).groupBy("batch").count().collect()
    assert sorted(r["count"] for r in batches) == [8, 64, 64, 64]


class ScriptedTransport(DL.Transport):
    """Answers from a script keyed by batch id; made up for the tests."""

    def __init__(self, script):
        self.script = {k: list(v) for k, v in script.items()}

    def send(self, source, payload):
        codes = self.script[source]
        return codes.pop(0) if len(codes) > 1 else codes[0]


def test_delivery_retries_throttling_and_records_receipts(spark):
    script = {"ok": [202], "flaky": [429, 503, 200], "down": [500], "bad": [400]}

    def factory():
        return ScriptedTransport(script)

    payloads = spark.createDataFrame(
        [("r1", s, f"{s}-0", 10, "[]") for s in script], DL.PAYLOAD_SCHEMA
    ).repartition(1)
    receipts = {r.source: (r.attempts, r.ok) for r in
                DL.deliver(payloads, factory, sleep=lambda s: None).collect()}
    assert receipts == {"ok": (1, True), "flaky": (3, True), "down": (4, False), "bad": (1, False)}
    summary = DL.run_summary(DL.deliver(payloads, factory, sleep=lambda s: None)).collect()
    assert sum(r.sent for r in summary) == 20 and sum(r.failed for r in summary) == 20
