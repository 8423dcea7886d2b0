"""Traffic jobs: CDN access log lines to access records and the rolling report.

Functions take ``(spark, root, ...)`` where ``root`` holds ``access_lines``
(and ``lookup_rules`` for edge codes).  The window is the dates on or after
``as_of - days`` with no upper bound.  Sections are aggregates over window
records; ``web_traffic_report`` is the whole job's summary row and also reads
only the files a run must read (names stamped on or after the cutoff, or with
no readable stamp).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import half_even_percent
from skyledger.functions.times import date_literal, utc
from skyledger.operators import traffic as T
from skyledger.operators.frames import side_by_side
from skyledger.session import checkpoint_root
from skyledger.sources.rules import rules_of
from skyledger.sources.tables import Tables

AS_OF = "2026-12-31T23:59:59Z"
WINDOW_DAYS = 7


class TrafficInputs:
    def __init__(self, spark: SparkSession, root: str, as_of: str = AS_OF,
                 days: int = WINDOW_DAYS):
        self.spark = spark
        self.tables = Tables(spark, root)
        self.as_of = as_of
        self.days = days
        self.cutoff = T.window_cutoff(as_of, days)
        self._edges = None

    @property
    def edge_codes(self):
        if self._edges is None:
            self._edges = rules_of(self.tables.lookup_rules, "edge_country")
        return self._edges

    def records(self, prune: bool = False, cutoff: dt.date | None = None) -> DataFrame:
        lines = self.tables.access_lines
        if prune:
            lines = T.prune_files(lines, self.cutoff)
        return T.parse_access_lines(lines, cutoff)

    def window(self, prune: bool = False, enrich: bool = False) -> DataFrame:
        w = self.records(prune, self.cutoff)
        return T.enrich(w, self.edge_codes) if enrich else w


# --------------------------------------------------------------------------- records


def access_log_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed access records of every usable line of ``.gz`` files."""
    return TrafficInputs(spark, root).records().select(*T.ACCESS_RECORD_COLUMNS)


def access_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Event time, UTC date and hour of every access record."""
    return TrafficInputs(spark, root).records().select("file_name", "line_no", "ts", "date", "hour")


def access_log_file_prune(spark: SparkSession, root: str, cutoff: str = "2026-12-24") -> DataFrame:
    """Files a run must read for ``cutoff``, with stamp date and distinct line count."""
    lines = T.prune_files(Tables(spark, root).access_lines, cutoff)
    return lines.groupBy("file_name").agg(F.count_distinct("line_no").alias("lines")).select(
        "file_name", T.file_stamp_date(F.col("file_name")).alias("file_date"), "lines"
    )


def access_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Access log lines the traffic job skips, counted per file and reason."""
    lines = Tables(spark, root).access_lines
    gz = F.col("file_name").endswith(".gz")
    skipped = lines.where(~gz).groupBy("file_name").agg(F.count(F.lit(1)).alias("lines")).select(
        "file_name", F.lit("file_skipped").alias("reason"), "lines"
    )
    copies = lines.where(gz).groupBy("file_name", "line_no").agg(
        F.first("line").alias("line"), F.count(F.lit(1)).alias("n")
    )
    repeats = copies.where(F.col("n") > 1).groupBy("file_name").agg(
        F.sum(F.col("n") - 1).alias("lines")
    ).select("file_name", F.lit("repeat").alias("reason"), "lines")
    text = T.strip_whitespace("line")
    is_json = F.size(T.json_values(text, "array<string>")) == 1
    reason = (
        F.when(text == "", "blank")
        .when(text.startswith("#"), "header")
        .when(is_json & text.startswith("{"), None)
        .when(is_json, "not_object")
        .otherwise("bad_json")
    )
    first_copies = (
        copies.select("file_name", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("file_name", "reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return skipped.unionByName(repeats).unionByName(first_copies).select(
        "file_name", "reason", F.col("lines").cast("bigint").alias("lines")
    )


def user_agent_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Device, browser and operating system of each distinct user agent."""
    counts = TrafficInputs(spark, root).records().groupBy("ua").agg(
        F.count(F.lit(1)).alias("requests")
    )
    return counts.select(
        "ua", T.device().alias("device"), T.browser().alias("browser"),
        T.operating_system().alias("os"), "requests",
    )


def edge_country_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Country of each distinct edge location."""
    c = TrafficInputs(spark, root)
    counts = c.records().groupBy("loc").agg(F.count(F.lit(1)).alias("requests"))
    return counts.select("loc", T.country(c.edge_codes).alias("country"), "requests")


def unique_ips_approx(spark: SparkSession, root: str, lg_nominal_entries: int = 14) -> DataFrame:
    """Distinct client IPs per date, estimated with mergeable theta sketches.

    One pass: each task builds a sketch per date and the sketches merge after
    the shuffle, so a date never gathers its IPs in one place.  A theta sketch
    keeps every hash until it holds ``2 ** lg_nominal_entries`` of them, so
    days with fewer distinct IPs are counted exactly; larger days carry a
    relative standard error of about ``1 / sqrt(2 ** lg_nominal_entries)``
    (0.8% at the default).  Sketch size is bounded by the same figure.
    """
    dated = TrafficInputs(spark, root).records().where(F.col("date").isNotNull())
    ip = F.nullif("ip", F.lit(""))
    return dated.groupBy("date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.theta_sketch_estimate(F.theta_sketch_agg(ip, lg_nominal_entries)).cast("bigint")
        .alias("unique_ips"),
    )


# --------------------------------------------------------------------------- window sections


def traffic_totals(spark: SparkSession, root: str) -> DataFrame:
    """Requests, distinct client IPs and mean daily requests of the window."""
    c = TrafficInputs(spark, root)
    return T.totals(c.window(), c.days).select("total_requests", "unique_ips", "avg_daily")


def traffic_daily(spark: SparkSession, root: str) -> DataFrame:
    """Requests for each date of the window, zero-filled."""
    c = TrafficInputs(spark, root)
    return T.daily_counts(spark, c.window(), c.cutoff, utc(c.as_of).date())


def traffic_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Requests per UTC hour of day across the window, zero-filled."""
    return T.hourly_counts(spark, TrafficInputs(spark, root).window())


def peak_hour(spark: SparkSession, root: str) -> DataFrame:
    """Busiest hour of day in the window, as ``HH:00``."""
    return T.peak(traffic_hourly(spark, root))


def status_classes(spark: SparkSession, root: str) -> DataFrame:
    """Count and percent of 2xx to 5xx responses, and the error rate."""
    return T.status_classes(TrafficInputs(spark, root).window())


def cache_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Cache hit and miss percentages of the window."""
    return T.cache_ratio(TrafficInputs(spark, root).window())


def https_share(spark: SparkSession, root: str) -> DataFrame:
    """Percent of window requests made over HTTPS, HTTP/2 or HTTP/3."""
    return T.https_share(TrafficInputs(spark, root).window())


def response_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean response and request sizes, mean response time and total bytes."""
    return T.response_stats(TrafficInputs(spark, root).window())


def device_split(spark: SparkSession, root: str) -> DataFrame:
    """Whole percent of window requests per device type."""
    out = T.share(TrafficInputs(spark, root).window(enrich=True), "device", 0, None)
    return out.select("device", "requests", "pct")


def geo_distribution(spark: SparkSession, root: str, top: int = 8) -> DataFrame:
    """Top countries of the window by requests, with whole percent of all requests."""
    out = T.share(TrafficInputs(spark, root).window(enrich=True), "country", 0, top)
    return out.select("rank", "country", "requests", "pct")


def browser_share(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """Top browsers of the window with percent of all requests."""
    out = T.share(TrafficInputs(spark, root).window(enrich=True), "browser", 1, top)
    return out.select("rank", "browser", "requests", "pct")


def os_share(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """Top operating systems of the window with percent of all requests."""
    out = T.share(TrafficInputs(spark, root).window(enrich=True), "os", 1, top)
    return out.select("rank", "os", "requests", "pct")


def method_share(spark: SparkSession, root: str) -> DataFrame:
    """Every HTTP method of the window with its count and percent."""
    out = T.share(TrafficInputs(spark, root).window(), "method", 1, None)
    return out.select("method", "requests", "pct", "rank")


def top_pages(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Most visited paths of the window."""
    return T.top_visits(TrafficInputs(spark, root).window(), "uri", top).select(
        "rank", F.col("uri").alias("page"), "visits"
    )


def top_referrers(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ten most common referrers, then without the blank one, renumbered."""
    return T.top_visits(TrafficInputs(spark, root).window(), "referer", top, drop_blank=True)


def audience_insights(spark: SparkSession, root: str) -> DataFrame:
    """High-intent visits, warm audience size, top three countries and the busiest
    three-hour slot of the window."""
    return T.audience(spark, TrafficInputs(spark, root).window(enrich=True))


def web_traffic_report(spark: SparkSession, root: str) -> DataFrame:
    """The rolling seven-day summary row; no row when the window is empty.

    Reads only the files a run must read for the window's cutoff.
    """
    c = TrafficInputs(spark, root)
    checkpoint_root(spark)
    window = c.window(prune=True, enrich=True).withColumn("report_date", date_literal(utc(c.as_of).date()))
    return T.reports(*T.report_parts(window, "report_date"), c.days).drop("report_date")


def traffic_report_history(spark: SparkSession, root: str, days: int = WINDOW_DAYS) -> DataFrame:
    """The rolling report of every day of the logs, each from the lines landed by then.

    Reports overlap, and a date's count grows while late files land.  Dashboards
    may add up only the counts marked ``newest``.
    """
    checkpoint_root(spark)
    c = TrafficInputs(spark, root)
    return T.report_history(T.enrich(c.records(), c.edge_codes), days)


TRAFFIC_PREFIX = "aws.webtraffic."


def rolling_traffic_stream(spark: SparkSession, root: str, out: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily requests and distinct client IPs kept by a stream over ``access_lines``."""
    import uuid

    from skyledger.session import checkpoint_root
    from skyledger.streaming import traffic as ST
    from skyledger.streaming.sources import table_stream

    out = out or f"{checkpoint_root(spark)}/traffic-stream-{uuid.uuid4().hex}"
    lines = table_stream(spark, root, "access_lines", max_files_per_trigger)
    ST.rolling_traffic_stream(lines, out, f"{out}/_checkpoint")
    return ST.daily_counts(spark, out)
