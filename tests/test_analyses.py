"""Hand-worked cases of the analyses over finished cost lines, visits, statements and error lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from skyledger.operators.database import statement_slowdowns
from skyledger.plans import cost

DAY = dt.date(2026, 12, 1)


def cost_lines(spark, rows):
    return spark.createDataFrame(rows, "billing_period string, date date, service string, application string, cost decimal(28,10)")


def test_slowdown_of_increases_with_a_reset(spark):
    at = lambda day: dt.datetime(2026, 12, day, tzinfo=dt.timezone.utc)
    row = lambda query, day, calls, ms: ("db", at(day), query, calls, float(ms), 0.0, 0, 0, 0)
    rows = [row("q", 1, 10, 100), row("q", 2, 20, 200), row("q", 2, 20, 200), row("q", 26, 5, 100), row("q", 27, 15, 300),
            row("once", 3, 9, 9), row("from pg_stat_x", 3, 9, 9)]
    table = spark.createDataFrame(rows, "instance string, snapshot_ts timestamp, query string, calls long, total_exec_time double, "
                                        "mean_exec_time double, rows long, shared_blks_hit long, shared_blks_read long")
    got = {r.query: tuple(r)[2:] for r in statement_slowdowns(table, "2026-12-25T00:00:00Z").collect()}
    assert got == {"q": (15, 10, 20.0, 10.0, 2.0), "once": (0, 0, None, None, None)}
