"""Hand-worked access log cases: aliases, lenient numbers, time, enrichment, sections."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from skyledger.operators import traffic as T
from skyledger.sources.rules import Rule

FILE = "DIST.2024-01-29-04.abcd.gz"
EDGES = [Rule(1, None, "LHR", "UK")]


def parse(spark, lines, file_name=FILE):
    df = spark.createDataFrame([(file_name, i + 1, line) for i, line in enumerate(lines)],
                               "file_name string, line_no bigint, line string")
    return T.enrich(T.parse_access_lines(df), EDGES).orderBy("line_no").collect()


def test_empty_object_takes_defaults_and_file_time(spark):
    (r,) = parse(spark, ["{}"])
    assert (r.date, r.hour, r.uri, r.method, r.device, r.country) == (
        dt.date(2024, 1, 29), 4, "/", "GET", "Desktop", "Unknown")


def test_first_present_alias_wins_even_when_empty(spark):
    (r,) = parse(spark, ['{"sc-status": "", "status": 200}'])
    assert r.status == 0


def test_null_alias_counts_as_present_and_empty(spark):
    rows = parse(spark, ['{"sc-status": null, "status": 200}', '{"status": 200, "cs-referer": "null"}'])
    assert [(r.status, r.referer) for r in rows] == [(0, ""), (200, "null")]


def test_only_whole_lines_of_strict_json_are_records(spark, tmp_path):
    from skyledger.plans import traffic

    # Made-up lines: only the first is one JSON object.
    lines = ['{"c-ip": "1"}', "{'c-ip': '2'}", '{"c-ip": "3"} trailing', '{"c-ip": "4"}, {"c-ip": "5"}', "[1]", "7", "null"]
    df = spark.createDataFrame([(FILE, i, l) for i, l in enumerate(lines)], "file_name string, line_no bigint, line string")
    assert [r.ip for r in T.parse_access_lines(df).collect()] == ["1"]
    df.write.parquet(str(tmp_path / "access_lines.parquet"))
    skipped = {r.reason: r["lines"] for r in traffic.access_line_quarantine(spark, str(tmp_path)).collect()}
    assert skipped == {"bad_json": 3, "not_object": 3}


def test_exponents_are_no_epoch_text(spark):
    (r,) = parse(spark, ['{"timestamp": "1.70649e9"}'])
    assert r.ts == dt.datetime(2024, 1, 29, 4, 0)


def test_paths_bytes_and_edges(spark):
    rows = parse(spark, [
        '{"cs-uri-stem": "/a?x=1", "sc-bytes": "-", "x-edge-location": "lhr50-C1"}',
        '{"cs-uri-stem": "?x=1", "sc-bytes": "-5", "x-edge-location": "zzz1"}',
        '{"sc-bytes": "1.5", "time-taken": "1.2.3"}',
        '{"sc-bytes": 1500, "time-taken": "-0.5", "cs-method": "post", "cs-protocol": "https"}',
    ])
    assert [r.uri for r in rows] == ["/a", "/", "/", "/"]
    assert [r.sc_bytes for r in rows] == [0, 0, 0, 1500]
    assert [r.country for r in rows[:2]] == ["UK", "Other (ZZZ)"]
    assert [r.time_taken for r in rows[2:]] == [0.0, 0.0]
    assert (rows[3].method, rows[3].protocol) == ("POST", "HTTPS")


def test_event_time_forms(spark):
    rows = parse(spark, [
        '{"timestamp": 1706500800}',
        '{"timestamp": "1706500800"}',
        '{"date": "2024-01-29T10:00:00+02:00"}',
        '{"dateTime": "2024-01-27"}',
        '{"timestamp": 1706500800000}',
        '{"timestamp": "soon"}',
    ])
    assert [r.ts for r in rows] == [
        dt.datetime(2024, 1, 29, 4, 0), dt.datetime(2024, 1, 29, 4, 0),
        dt.datetime(2024, 1, 29, 8, 0), dt.datetime(2024, 1, 27, 0, 0),
        dt.datetime(2024, 1, 29, 4, 0), dt.datetime(2024, 1, 29, 4, 0),
    ]


def test_skipped_lines_and_repeats(spark):
    lines = ["", "  ", "#Version: 1.0", '{"cs-uri-stem": "/x"', "[1]", '{"cs-uri-stem": "/ok"}']
    df = spark.createDataFrame([(FILE, i, l) for i, l in enumerate(lines)] + [(FILE, 5, lines[5])],
                               "file_name string, line_no bigint, line string")
    rows = T.parse_access_lines(df).collect()
    assert [r.uri for r in rows] == ["/ok"]
    tmp = spark.createDataFrame([("DIST.2024-01-29-04.abcd.gz.tmp", 1, "{}")],
                                "file_name string, line_no bigint, line string")
    assert T.parse_access_lines(tmp).count() == 0


@pytest.mark.parametrize("ua,expected", [
    ("iPhone; like Mac OS X Mobile/15 Safari/604", ("Mobile", "Safari", "macOS")),
    ("Linux; Android 14 Chrome/120 Safari/537", ("Mobile", "Chrome", "Android")),
    ("Windows NT Chrome/120 Safari/537 Edg/120", ("Desktop", "Edge", "Windows")),
    ("X11; Linux Chrome/120 OPR/105", ("Desktop", "Chrome", "Linux")),
    ("iPad Safari/604", ("Tablet", "Safari", "iOS")),
])
def test_user_agent_rules(spark, ua, expected):
    (r,) = parse(spark, ['{"cs-user-agent": "%s"}' % ua])
    assert (r.device, r.browser, r.os) == expected


def test_report_sections_on_eight_requests(spark):
    statuses = [200, 304, 404, 0, 200, 200, 200, 200]
    results = ["Hit", "Hit", "Miss", "Error", "", "", "", ""]
    lines = []
    for i, (s, res) in enumerate(zip(statuses, results)):
        ua = "Android Mobile" if i == 0 else "Windows"
        lines.append('{"sc-status": %d, "x-edge-result-type": "%s", "cs-user-agent": "%s"}' % (s, res, ua))
    df = spark.createDataFrame([(FILE, i + 1, l) for i, l in enumerate(lines)],
                               "file_name string, line_no bigint, line string")
    window = T.enrich(T.parse_access_lines(df), EDGES)
    devices = {r.device: r.pct for r in T.share(window, "device", 0, None).collect()}
    assert devices == {"Mobile": 12, "Desktop": 88}
    assert T.totals(window, 7).first().avg_daily == 1
    status = {r.status_class: (r["count"], r.pct, r.error_rate) for r in T.status_classes(window).collect()}
    assert status["2xx"] == (5, 62.5, 12.5)
    assert status["4xx"][1] == 12.5 and status["5xx"] == (0, 0.0, 12.5)
    assert T.cache_ratio(window).first().hit_pct == 66.7
    assert T.audience(spark, window).first().warm_audience_size == 2


def test_half_even_percent_ties(spark):
    from skyledger.functions.numbers import half_even_percent

    df = spark.createDataFrame([(1, 8), (3, 2000), (1, 16), (7, 2000), (0, 0)], "a bigint, b bigint")
    out = df.select(half_even_percent("a", "b", 0).alias("p0"),
                    half_even_percent("a", "b", 1).alias("p1")).collect()
    assert [r.p0 for r in out] == [12, 0, 6, 0, None]
    assert [r.p1 for r in out] == [12.5, 0.2, 6.2, 0.4, None]


def test_distinct_ip_estimate_is_exact_when_small_and_close_when_large(spark, tmp_path):
    from pyspark.sql import functions as F

    from skyledger.plans import traffic

    # Made-up lines: one day with 40,000 distinct IPs (beyond the sketch's exact
    # range), each sent twice, plus one day with three IPs and a blank one.
    big = spark.range(80_000).select(
        F.lit("DIST.2026-12-30-10.big.gz").alias("file_name"),
        (F.col("id") + 1).alias("line_no"),
        F.format_string('{"c-ip": "10.%d.%d.1", "timestamp": "2026-12-30T10:00:00Z"}',
                        F.floor((F.col("id") % 40_000) / 256), F.col("id") % 40_000 % 256).alias("line"),
    )
    small = spark.createDataFrame(
        [("DIST.2026-12-31-10.small.gz", i + 1, f'{{"c-ip": "{ip}"}}')
         for i, ip in enumerate(["1.1.1.1", "1.1.1.1", "2.2.2.2", "", "3.3.3.3"])],
        "file_name string, line_no bigint, line string")
    root = tmp_path / "tables"
    big.unionByName(small).write.parquet(str(root / "access_lines.parquet"))
    rows = {r.date: r for r in traffic.unique_ips_approx(spark, str(root)).collect()}
    assert (rows[dt.date(2026, 12, 31)].requests, rows[dt.date(2026, 12, 31)].unique_ips) == (5, 3)
    large = rows[dt.date(2026, 12, 30)]
    assert large.requests == 80_000
    assert abs(large.unique_ips - 40_000) <= 0.05 * 40_000


def test_reports_of_a_history_count_each_client_once(spark):
    # Made-up requests: client, landing day and own day in January, hour and country.
    seen = [("a", 1, 1, 5, "UK"), ("a", 1, 1, 5, "UK"), ("a", 2, 2, 6, "DE"), ("a", 9, 9, 6, "DE"), ("b", 3, 1, 7, "DE"),
            ("b", 9, 2, 7, "DE"), ("b", 4, 6, 5, "UK"), ("", 3, 3, 5, "UK"), ("c", 5, 5, 1, "DE"), ("c", 5, 3, 2, "DE")]
    day, days = (lambda n: dt.date(2024, 1, n)), 3
    records = spark.createDataFrame(
        [(f"DIST.2024-01-{landed:02d}-00.x.gz", day(own), hour, country, ip, "Desktop", 200, "HTTPS", "Hit")
         for ip, landed, own, hour, country in seen],
        "file_name string, date date, hour int, country string, ip string, device string, status bigint, "
        "protocol string, result_type string")
    history = T.report_history(records, days)
    got = {(r.report_date, r.total_requests, r.unique_ips) for r in history.collect()}
    expected = set()
    for n in {own for _, _, own, *_ in seen}:
        ips = [ip for ip, landed, own, *_ in seen if landed <= n <= own + days]
        if ips:
            expected.add((day(n), len(ips), len({*ips} - {""})))
    assert got == expected
    # No copy of a client for every report travels between tasks.
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(ip#" in plan and not re.search(r"hashpartitioning\(report_date#\d+, ip#", plan)
