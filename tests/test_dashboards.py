"""Panels filled from metric points: hand-worked values, and every panel of the full refresh."""

from __future__ import annotations

import datetime as dt

import pytest

from skyledger.operators.dashboards import HOUR, Panel, fill

NOW = "2026-12-31T12:00:00Z"


@pytest.fixture(scope="module")
def points(spark):
    at = lambda hour, minute=0: dt.datetime(2026, 12, 31, hour, minute, tzinfo=dt.timezone.utc)
    rows = [("calls", 4.0, at(9, 5), {"f": "a"}), ("calls", 6.0, at(9, 50), {"f": "a"}), ("calls", 5.0, at(11), {"f": "b"}),
            ("errors", 1.0, at(9), {"f": "a"}), ("calls", 100.0, at(13), {"f": "a"}), ("calls", 7.0, at(12), {}),
            ("calls", 100.0, dt.datetime(2026, 12, 30, 12, tzinfo=dt.timezone.utc), {"f": "a"})]
    return spark.createDataFrame(rows, "name string, value double, ts timestamp, attributes map<string,string>")


@pytest.mark.parametrize("options, expected", [
    ({}, {((), None): {"x": 22.0}}),
    ({"by": ("f",)}, {(("a",), None): {"x": 10.0}, (("b",), None): {"x": 5.0}, ((None,), None): {"x": 7.0}}),
    ({"by": ("f",), "top": 1}, {(("a",), None): {"x": 10.0}}),
    ({"by": ("f",), "top": 1, "last": True}, {(("b",), None): {"x": 5.0}}),
    ({"how": "latest", "only": ("f", "a")}, {((), None): {"x": 6.0}}),
    ({"how": "mean", "step": HOUR, "only": ("f", "a")}, {((), 9): {"x": 5.0}}),
    ({"how": "count", "by": ("f",)}, {((), None): {"x": 3.0}}),
    ({"how": "max", "hours": 1}, {((), None): {"x": 7.0}}),
    ({"only": ("f", "none")}, {(None, None): None}),
])
def test_panel_values(points, options, expected):
    panels = [Panel("d", "asked", {"x": "calls"}, **options), Panel("d", "other", {"a": "errors", "b": "calls"})]
    rows = fill(points, panels, NOW).where("panel = 'asked'").collect()
    assert {(None if r.facet is None else tuple(r.facet), r.span and r.span.hour): r["values"] for r in rows} == expected


def test_percent_of_two_metrics(points):
    rows = fill(points, [Panel("d", "p", {"e": "errors", "c": "calls"}, by=("f",), percent=True)], NOW).collect()
    assert {r.facet[0]: r["values"]["percent"] for r in rows} == {"a": 10.0, "b": 0.0, None: 0.0}
