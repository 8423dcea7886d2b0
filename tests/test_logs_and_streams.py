"""Log runs (ranges, cap, cursors) and streams that restart without loss or repeats."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from skyledger.plans import resources as P
from skyledger.sources.tables import SCHEMAS
from skyledger.streaming import logs as SL
from skyledger.streaming import traffic as ST
from skyledger.streaming.sources import table_stream
from tests.conftest import assert_same_rows

AS_OF = "2024-01-02T00:00:00Z"
T0 = dt.datetime(2024, 1, 1, 0, 0)


def events(spark, rows):
    return spark.createDataFrame(
        [(i, g, None, T0 + dt.timedelta(minutes=m), T0 + dt.timedelta(minutes=m), msg)
         for i, (g, m, msg) in enumerate(rows)],
        SCHEMAS["log_events"],
    )


def _land(spark, df, folder, name, part):
    target = os.path.join(folder, f"{name}.parquet")
    df.coalesce(1).write.mode("append").parquet(target)
    return target


def test_log_stream_restart_delivers_each_event_once(spark):
    root = tempfile.mkdtemp(prefix="skyledger-stream-test-")
    out = tempfile.mkdtemp(prefix="skyledger-stream-out-")
    first = events(spark, [("/g", m, "a") for m in range(0, 50, 5)])
    late = events(spark, [("/g", m, "late") for m in range(1, 20, 5)]).withColumn(
        "event_id", F.col("event_id") + 100)
    _land(spark, first, root, "log_events", 0)
    SL.forward_log_stream(table_stream(spark, root, "log_events", 1), out, f"{out}/_cp")
    _land(spark, late, root, "log_events", 1)
    SL.forward_log_stream(table_stream(spark, root, "log_events", 1), out, f"{out}/_cp")
    SL.forward_log_stream(table_stream(spark, root, "log_events", 1), out, f"{out}/_cp")
    (row,) = SL.delivered_per_group(spark, out).collect()
    assert row.events == 14 and row.first_ts == T0


def test_traffic_stream_counts_copies_in_later_batches_once(spark):
    root = tempfile.mkdtemp(prefix="skyledger-traffic-test-")
    out = tempfile.mkdtemp(prefix="skyledger-traffic-out-")
    schema = SCHEMAS["access_lines"]
    name = "DIST.2024-01-29-04.abcd.gz"
    a = spark.createDataFrame([(name, 1, '{"c-ip": "1.1.1.1"}'), (name, 2, '{"c-ip": "2.2.2.2"}')], schema)
    b = spark.createDataFrame([(name, 2, '{"c-ip": "2.2.2.2"}'), (name, 3, '{"c-ip": ""}')], schema)
    _land(spark, a, root, "access_lines", 0)
    ST.rolling_traffic_stream(table_stream(spark, root, "access_lines", 1), out, f"{out}/_cp")
    _land(spark, b, root, "access_lines", 1)
    ST.rolling_traffic_stream(table_stream(spark, root, "access_lines", 1), out, f"{out}/_cp")
    (row,) = ST.daily_counts(spark, out).collect()
    assert (row.requests, row.unique_ips) == (3, 2)


def test_metric_stream_counts_samples_that_arrive_days_late(spark, sf0001):
    """Samples land newest first, with a restart after each file; the windows equal the batch result."""
    root = tempfile.mkdtemp(prefix="skyledger-metrics-test-")
    out = tempfile.mkdtemp(prefix="skyledger-metrics-out-")
    for name in ("cloud_resources", "lookup_rules"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    samples = spark.read.parquet(f"{sf0001}/metric_samples.parquet")
    first, last = samples.select(F.min(F.unix_timestamp("ts")), F.max(F.unix_timestamp("ts"))).first()
    part = F.floor((F.unix_timestamp("ts") - first) * 4 / (last - first + 1))
    for k in (3, 2, 1, 0):
        # The windows at each cut, and some repeated samples, are spread over two files.
        again = samples.where((part == k + 1) & (F.minute("ts") % 7 == 0))
        _land(spark, samples.where(part == k).union(again), root, "metric_samples", k)
        stream = P.metric_period_stream(spark, root, out, 1)
    columns = ["resource_id", "metric", "stat", "window_start", "value", "samples"]
    assert_same_rows(stream.select(columns), P.metric_period_stats(spark, root).select(columns).collect())
