"""CDN access logs: parsing, event time, enrichment and the rolling traffic report.

Lines are JSON objects whose field names come in several spellings.  A line is
parsed once into a string map (``from_json``), which keeps key presence, so
the first alias *present* wins even when its value is empty.  All numbers are
lenient: a value that does not read becomes 0.  Every section of the report is
an aggregate of the window records; rankings run over the aggregated counts,
never over raw rows, and every ranking has a full tie-break.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from skyledger.functions.numbers import (
    half_even_decimal_ratio,
    half_even_mean,
    half_even_percent,
    lenient_double,
    whole_digits_or_zero,
)
from skyledger.functions.text import strip_whitespace
from skyledger.functions.times import date_literal, utc_date
from skyledger.operators.frames import held, with_one_row
from skyledger.sources.rules import Rule

# Accepted keys of each access record field, in priority order.
FIELD_ALIASES: dict[str, tuple[str, ...]] = {
    "time": ("timestamp", "date", "dateTime"),
    "uri": ("cs-uri-stem", "csUriStem", "uri-stem", "uriStem"),
    "ua": ("cs-user-agent", "csUserAgent", "userAgent"),
    "ip": ("c-ip", "cIp", "clientIp"),
    "loc": ("x-edge-location", "xEdgeLocation", "edgeLocation"),
    "status": ("sc-status", "status", "statusCode"),
    "sc_bytes": ("sc-bytes", "responseSize", "bytes"),
    "cs_bytes": ("cs-bytes", "requestSize"),
    "method": ("cs-method", "method", "httpMethod"),
    "referer": ("cs-referer", "referer", "referrer"),
    "result_type": ("x-edge-result-type", "resultType"),
    "time_taken": ("time-taken", "timeTaken", "responseTime"),
    "protocol": ("cs-protocol", "protocol"),
}

# Epoch seconds at 10000-01-01: larger numbers are taken to be milliseconds.
EPOCH_SECONDS_LIMIT = 253402300800

# Cache result types counted as hits, and the one counted as a miss.
CACHE_HIT_TYPES = ("Hit", "HitFromCloudFront")
CACHE_MISS_TYPE = "Miss"

# Protocols counted as secure.
SECURE_PROTOCOLS = ("HTTPS", "HTTP/2", "HTTP/3")

# Substrings of a path that mark a high-intent visit (case-sensitive).
HIGH_INTENT_MARKERS = ("contact", "product", "quote")

STRICT_JSON = {"allowSingleQuotes": "false"}


# --------------------------------------------------------------------------- parsing


def usable_lines(lines: DataFrame) -> DataFrame:
    """Lines of ``.gz`` files, trimmed, without blank and ``#`` header lines."""
    text = strip_whitespace("line")
    return (
        lines.where(F.col("file_name").endswith(".gz"))
        .withColumn("line", text)
        .where((F.col("line") != "") & ~F.col("line").startswith("#"))
    )


def first_present(fields: Column, keys: tuple[str, ...]) -> Column:
    """Value of the first key present in the map, even when empty; NULL if none is."""
    chain = None
    for key in keys:
        cond = F.map_contains_key(fields, key)
        value = F.coalesce(fields[key], F.lit(""))
        chain = F.when(cond, value) if chain is None else chain.when(cond, value)
    return chain


def file_hour(file_name: Column) -> Column:
    """The ``YYYY-MM-DD-HH`` stamp of a ``DIST.YYYY-MM-DD-HH.hash.gz`` name, as a time."""
    stamp = F.split(file_name, r"\.").getItem(1)
    return F.when(
        stamp.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}$"),
        F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd-HH")),
    )


def event_time(raw: Column, seconds: Column, file_name: Column) -> Column:
    """Epoch seconds (``seconds``: the number read from a numeric time text, below the
    millisecond range), else ISO 8601 text (offsets converted to UTC; a bare date is
    midnight), else the file's hour."""
    from_epoch = F.when(
        seconds < EPOCH_SECONDS_LIMIT,
        F.timestamp_micros(F.round(seconds * 1_000_000).cast("bigint")),
    )
    from_iso = F.when(
        raw.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), raw.try_cast("timestamp")
    )
    return F.coalesce(F.when(seconds.isNotNull(), from_epoch).otherwise(from_iso), file_hour(file_name))


def line_schema() -> StructType:
    """Every accepted key as a text field."""
    keys = list(dict.fromkeys(k for aliases in FIELD_ALIASES.values() for k in aliases))
    return StructType([StructField(k, StringType()) for k in keys])


def json_values(line: Column, schema: ArrayType | str) -> Column:
    """The JSON values on a line, read strictly; NULL if any text on it is not JSON.

    Brackets around the line make text behind a value an error.
    """
    return F.from_json(F.concat(F.lit("["), line, F.lit("]")), schema, STRICT_JSON)


def parse_access_lines(lines: DataFrame, cutoff: dt.date | None = None) -> DataFrame:
    """Typed access records, one per usable line; repeated (file, line) rows once.

    Each line is parsed once into a struct of all accepted keys (unknown keys
    are skipped by the parser; lines that are not one JSON object are left
    out).  Then three projections: the raw text of every field (first alias
    present, a JSON null being empty), typed values with the numeric reading of
    the time, and the event time.  Each step reads the columns of the one
    before, which keeps the generated code small.

    With ``cutoff``, only records dated on or after it are returned.  Repeats
    are identical, so they go last: only wanted columns of wanted records are
    shuffled, not whole lines.
    """
    # Only lines with a null somewhere need a map, which tells null from absent.
    keyed = F.when(F.col("line").contains("null"), F.get(json_values(F.col("line"), "array<map<string,string>>"), F.lit(0)))
    parsed = usable_lines(lines).select(
        "file_name", "line_no", json_values(F.col("line"), ArrayType(line_schema())).alias("v"), keyed.alias("m"),
    ).where((F.size("v") == 1) & F.get("v", F.lit(0)).isNotNull())
    raw = parsed.select(
        "file_name", "line_no",
        *[F.when(F.col("m").isNotNull(), first_present(F.col("m"), keys))
          .otherwise(F.coalesce(*[F.get("v", F.lit(0)).getField(k) for k in keys])).alias(f"_{name}")
          for name, keys in FIELD_ALIASES.items()],
    )

    def text(name: str) -> Column:
        return F.coalesce(F.col(f"_{name}"), F.lit(""))

    uri = F.substring_index(text("uri"), "?", 1)
    method = F.upper(text("method"))
    taken = lenient_double(F.col("_time_taken"))
    time_text = F.col("_time")
    typed = raw.select(
        "file_name",
        "line_no",
        F.when(uri == "", F.lit("/")).otherwise(uri).alias("uri"),
        text("ua").alias("ua"),
        text("ip").alias("ip"),
        text("loc").alias("loc"),
        whole_digits_or_zero(F.col("_status")).alias("status"),
        whole_digits_or_zero(F.col("_sc_bytes")).alias("sc_bytes"),
        whole_digits_or_zero(F.col("_cs_bytes")).alias("cs_bytes"),
        F.when(method == "", F.lit("GET")).otherwise(method).alias("method"),
        text("referer").alias("referer"),
        text("result_type").alias("result_type"),
        F.coalesce(F.when(taken >= 0, taken), F.lit(0.0)).alias("time_taken"),
        F.upper(text("protocol")).alias("protocol"),
        time_text.alias("_time"),
        F.when(time_text.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"),
               lenient_double(time_text)).alias("_seconds"),
    )
    records = typed.select(
        *ACCESS_RECORD_COLUMNS,
        event_time(F.col("_time"), F.col("_seconds"), F.col("file_name")).alias("ts"),
    )
    dated = records.select("*", utc_date("ts").alias("date"), F.hour("ts").alias("hour"))
    wanted = dated if cutoff is None else window_records(dated, cutoff)
    return wanted.dropDuplicates(["file_name", "line_no"])


ACCESS_RECORD_COLUMNS = (
    "file_name", "line_no", "uri", "ua", "ip", "loc", "status", "sc_bytes", "cs_bytes",
    "method", "referer", "result_type", "time_taken", "protocol",
)


# --------------------------------------------------------------------------- file pruning


def file_stamp_date(file_name: Column) -> Column:
    """Date of a file name's stamp, NULL when the name has no readable stamp."""
    return utc_date(file_hour(file_name))


def prune_files(lines: DataFrame, cutoff: str | dt.date) -> DataFrame:
    """Keep lines of ``.gz`` files stamped on or after ``cutoff``, or with no readable stamp."""
    stamp = file_stamp_date(F.col("file_name"))
    return lines.where(
        F.col("file_name").endswith(".gz") & (stamp.isNull() | (stamp >= date_literal(str(cutoff))))
    )


# --------------------------------------------------------------------------- enrichment


def device() -> Column:
    ua = F.lower("ua")
    return (
        F.when(ua.contains("mobile") | ua.contains("android") | ua.contains("iphone"), "Mobile")
        .when(ua.contains("tablet") | ua.contains("ipad"), "Tablet")
        .otherwise("Desktop")
    )


def browser() -> Column:
    ua = F.lower("ua")
    return (
        F.when(ua.contains("edg/") | ua.contains("edge/"), "Edge")
        .when(ua.contains("chrome/") & ~ua.contains("chromium/"), "Chrome")
        .when(ua.contains("safari/") & ~ua.contains("chrome/"), "Safari")
        .when(ua.contains("firefox/"), "Firefox")
        .when(ua.contains("opera/") | ua.contains("opr/"), "Opera")
        .when(ua.contains("msie/") | ua.contains("trident/"), "IE")
        .otherwise("Other")
    )


def operating_system() -> Column:
    ua = F.lower("ua")
    return (
        F.when(ua.contains("windows"), "Windows")
        .when(ua.contains("mac os x") | ua.contains("macintosh"), "macOS")
        .when(ua.contains("linux") & ~ua.contains("android"), "Linux")
        .when(ua.contains("android"), "Android")
        .when(ua.contains("iphone") | ua.contains("ipad") | ua.contains("ios"), "iOS")
        .when(ua.contains("chrome os") | ua.contains("cros"), "Chrome OS")
        .otherwise("Other")
    )


def country(edge_codes: list[Rule]) -> Column:
    """Country of an edge location by its three-letter code."""
    codes: dict[str, str] = {}
    for rule in edge_codes:
        codes.setdefault(rule.pattern, rule.value)
    code = F.upper(F.substring("loc", 1, 3))
    lookup = (
        F.try_element_at(
            F.map_from_arrays(F.array(*[F.lit(k) for k in codes]), F.array(*[F.lit(v) for v in codes.values()])),
            code,
        )
        if codes
        else F.lit(None).cast("string")
    )
    return (
        F.when(F.col("loc") == "", F.lit("Unknown"))
        .otherwise(F.coalesce(lookup, F.concat(F.lit("Other ("), code, F.lit(")"))))
    )


def enrich(records: DataFrame, edge_codes: list[Rule]) -> DataFrame:
    return records.withColumns(
        {"device": device(), "browser": browser(), "os": operating_system(),
         "country": country(edge_codes)}
    )


# --------------------------------------------------------------------------- window


def window_cutoff(as_of: str, days: int) -> dt.date:
    from skyledger.functions.times import utc

    return (utc(as_of) - dt.timedelta(days=days)).date()


def window_records(records: DataFrame, cutoff: dt.date) -> DataFrame:
    """Dated records on or after the cutoff date (no upper bound)."""
    return records.where(F.col("date") >= date_literal(cutoff))


# --------------------------------------------------------------------------- sections


def totals(window: DataFrame, days: int) -> DataFrame:
    return window.agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_distinct(F.nullif("ip", F.lit(""))).alias("unique_ips"),
    ).withColumn("avg_daily", F.expr(f"total_requests div {days}"))


def daily_counts(spark: SparkSession, window: DataFrame, cutoff: dt.date, last: dt.date) -> DataFrame:
    """Requests per date from cutoff to last inclusive, zero-filled."""
    dates = spark.range(1).select(
        F.explode(F.sequence(date_literal(cutoff), date_literal(last))).alias("date")
    )
    counts = window.groupBy("date").agg(F.count(F.lit(1)).alias("requests"))
    return dates.join(counts, "date", "left").select(
        "date", F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests")
    )


def hourly_counts(spark: SparkSession, window: DataFrame) -> DataFrame:
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    counts = window.groupBy("hour").agg(F.count(F.lit(1)).alias("requests"))
    return hours.join(counts, "hour", "left").select(
        "hour", F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests")
    )


def peak(hourly: DataFrame) -> DataFrame:
    """Busiest hour, earliest on a tie, as ``HH:00``."""
    best = hourly.agg(F.max_by(F.struct("hour", "requests"), F.struct("requests", -F.col("hour"))).alias("p"))
    return best.select(
        F.col("p.hour").alias("hour"),
        F.format_string("%02d:00", F.col("p.hour")).alias("label"),
        F.col("p.requests").alias("requests"),
    )


STATUS_CLASSES = (("2xx", 200, 299), ("3xx", 300, 399), ("4xx", 400, 499), ("5xx", 500, 599))


def status_classes(window: DataFrame) -> DataFrame:
    counts = window.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("status").between(lo, hi)).alias(name) for name, lo, hi in STATUS_CLASSES],
    )
    rows = F.array(
        *[F.struct(F.lit(name).alias("status_class"), F.col(name).alias("count")) for name, _, _ in STATUS_CLASSES]
    )
    zero = F.lit(0.0)
    return counts.select(
        F.explode(rows).alias("c"),
        F.coalesce(half_even_percent(F.col("4xx") + F.col("5xx"), "total", 1), zero).alias("error_rate"),
        "total",
    ).select(
        "c.status_class",
        F.col("c.count").alias("count"),
        F.coalesce(half_even_percent(F.col("c.count"), "total", 1), zero).alias("pct"),
        "error_rate",
    )


def cache_ratio(window: DataFrame) -> DataFrame:
    counts = window.agg(
        F.count_if(F.col("result_type").isin(*CACHE_HIT_TYPES)).alias("hits"),
        F.count_if(F.col("result_type") == CACHE_MISS_TYPE).alias("misses"),
    )
    hit_pct = F.coalesce(half_even_percent("hits", F.col("hits") + F.col("misses"), 1), F.lit(0.0))
    return counts.select("hits", "misses", hit_pct.alias("hit_pct")).withColumn(
        "miss_pct", F.round(F.lit(100.0) - F.col("hit_pct"), 1)
    )


def https_share(window: DataFrame) -> DataFrame:
    counts = window.agg(
        F.count_if(F.upper("protocol").isin(*SECURE_PROTOCOLS)).alias("secure"),
        F.count(F.lit(1)).alias("total"),
    )
    return counts.select(
        "secure", F.coalesce(half_even_percent("secure", "total", 1), F.lit(0.0)).alias("https_pct")
    )


def response_stats(window: DataFrame) -> DataFrame:
    """Mean sizes (whole), mean seconds (3 places) and total bytes; means are exact
    decimal means rounded half-even."""
    agg = window.agg(
        F.sum("sc_bytes").alias("sc"),
        F.sum("cs_bytes").alias("cs"),
        F.sum(F.col("time_taken").cast("decimal(30,9)")).alias("tt"),
        F.count(F.lit(1)).alias("n"),
    )
    mean_time = half_even_decimal_ratio("tt", "n", 3)
    return agg.select(
        F.coalesce(half_even_mean("sc", "n", 0), F.lit(0)).cast("bigint").alias("avg_size_bytes"),
        F.coalesce(half_even_mean("cs", "n", 0), F.lit(0)).cast("bigint").alias("avg_request_bytes"),
        F.coalesce(F.when(F.col("n") > 0, mean_time), F.lit(0.0)).alias("avg_time_seconds"),
        F.coalesce("sc", F.lit(0)).cast("bigint").alias("total_bytes"),
    )


def with_window_total(df: DataFrame, window: DataFrame) -> DataFrame:
    """Attach the window's record count to every row of ``df``.

    The count is a one-row aggregate, broadcast to every task; its size is
    fixed at one row whatever the data.
    """
    return with_one_row(df, window.agg(F.count(F.lit(1)).alias("total")))


def share(window: DataFrame, column: str, places: int, top: int | None) -> DataFrame:
    """Requests per value of ``column`` with percent of all window records, ranked by
    requests descending then value ascending.

    With ``top`` the ranking is a distributed top-k (per-partition candidates,
    then a merge of at most ``top`` rows each); without it, every distinct
    value is ranked, which suits small vocabularies such as methods or devices.
    """
    counts = window.groupBy(column).agg(F.count(F.lit(1)).alias("requests"))
    order = [F.col("requests").desc(), F.col(column)]
    if top is not None:
        counts = counts.orderBy(*order).limit(top)
    ranked = counts.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    pct = half_even_percent("requests", "total", places)
    if places == 0:
        pct = pct.cast("bigint")
    return with_window_total(ranked, window).select(column, "requests", pct.alias("pct"), "rank")


def top_visits(window: DataFrame, column: str, top: int, drop_blank: bool = False) -> DataFrame:
    """The ``top`` values of ``column`` by visits (ties by value, binary order), ranked
    from 1; with ``drop_blank`` the empty value is removed *after* taking the top."""
    counts = window.groupBy(column).agg(F.count(F.lit(1)).alias("visits"))
    order = [F.col("visits").desc(), F.col(column)]
    best = counts.orderBy(*order).limit(top)
    if drop_blank:
        best = best.where(F.col(column) != "")
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), column, "visits"
    )


def audience(spark: SparkSession, window: DataFrame) -> DataFrame:
    """High-intent visits, warm audience (30% of requests, rounded down), the top
    three countries, the three-hour slot from the peak hour and the audience label."""
    from skyledger.operators.frames import side_by_side

    intent = None
    for marker in HIGH_INTENT_MARKERS:
        cond = F.col("uri").contains(marker)
        intent = cond if intent is None else intent | cond
    base = window.agg(
        F.count_if(intent).alias("high_intent_visits"),
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("device") == "Mobile").alias("mobile"),
    )
    countries = share(window, "country", 0, 3).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "country"))),
                    lambda x: x["country"]).alias("top_countries")
    )
    slot = peak(hourly_counts(spark, window)).select(F.col("hour").alias("slot_start"))
    mobile_pct = F.coalesce(half_even_percent("mobile", "total", 0), F.lit(0))
    return side_by_side(base, countries, slot).select(
        "high_intent_visits",
        F.expr("(total * 3) div 10").alias("warm_audience_size"),
        F.coalesce("top_countries", F.array().cast("array<string>")).alias("top_countries"),
        F.col("slot_start").cast("int").alias("slot_start"),
        F.pmod(F.col("slot_start") + 3, F.lit(24)).cast("int").alias("slot_end"),
        F.when(mobile_pct > 60, "mobile-first").otherwise("desktop-first").alias("audience_label"),
    )


# --------------------------------------------------------------------------- reports


def report_parts(records: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    """What reports are added up from: request counts, and the distinct clients.

    Both are kept apart by ``keys``.  Every record is counted once by hour and once
    by country; the column that a count does not belong to is NULL.  The records are read
    once for all of these groups, and only the groups are saved.
    """
    secure = F.upper("protocol").isin(*SECURE_PROTOCOLS)
    flags = {"mobile": F.col("device") == "Mobile", "errors": F.col("status").between(400, 599), "secure": secure,
             "hits": F.col("result_type").isin(*CACHE_HIT_TYPES), "misses": F.col("result_type") == CACHE_MISS_TYPE}
    groups = ["hour", "country", "ip"]
    saved = records.groupingSets([[*keys, g] for g in groups], *keys, *groups).agg(
        F.count(F.lit(1)).alias("requests"), *[F.count_if(c).alias(name) for name, c in flags.items()]).checkpoint()
    clients = saved.where("ip != ''").select(*keys, "ip", F.lit(1).alias("clients"))
    return saved.where("ip IS NULL").drop("ip"), clients


def reports(counts: DataFrame, clients: DataFrame, days: int) -> DataFrame:
    """One summary row for each ``report_date`` of the counts and numbers of distinct ``clients``."""
    key = "report_date"
    by_hour = counts.where("hour IS NOT NULL")
    base = by_hour.groupBy(key).agg(
        *[F.sum(c).alias(c) for c in ("requests", "mobile", "errors", "secure", "hits", "misses")])
    # The greatest count wins; among equals the earliest hour and the first country.
    hours = by_hour.groupBy(key, "hour").agg((-F.sum("requests")).alias("n")).groupBy(key).agg(
        F.min(F.struct("n", "hour")).alias("peak"))
    countries = counts.where("country IS NOT NULL").groupBy(key, "country").agg((-F.sum("requests")).alias("n")).groupBy(key).agg(
        F.min(F.struct("n", "country")).alias("top"))
    ips = clients.groupBy(key).agg(F.sum("clients").alias("ips"))
    total = "requests"
    mobile = F.coalesce(half_even_percent("mobile", total, 0), F.lit(0)).cast("bigint")
    looked_up = F.col("hits") + F.col("misses")
    return base.join(hours, key).join(countries, key).join(ips, key, "left").select(
        key, F.col(total).alias("total_requests"), F.coalesce("ips", F.lit(0)).cast("bigint").alias("unique_ips"),
        F.expr(f"{total} div {days}").alias("avg_daily"), mobile.alias("mobile_pct"),
        (F.lit(100) - mobile).cast("bigint").alias("desktop_pct"),
        F.format_string("%02d:00", F.col("peak.hour")).alias("peak_hour"),
        F.coalesce(half_even_percent("errors", total, 1), F.lit(0.0)).alias("error_rate"),
        F.coalesce(half_even_percent("hits", looked_up, 1), F.lit(0.0)).alias("cache_hit_pct"),
        F.coalesce(half_even_percent("secure", total, 1), F.lit(0.0)).alias("https_pct"),
        F.col("top.country").alias("top_country"))


def clients_of_reports(clients: DataFrame, dates: DataFrame, days: int) -> DataFrame:
    """Number of distinct ``clients`` in the report of each of the ``dates``.

    A client is in all reports from a landing until ``days`` after the record's
    date.  Each such span leaves out the days that the client's earlier ones cover, so no
    report meets a client twice and equal spans are added up before they meet the reports.
    """
    earlier = Window.partitionBy("ip").orderBy("landed").rowsBetween(Window.unboundedPreceding, -1)
    until = F.date_add("date", days)
    spans = clients.select(F.greatest("landed", F.date_add(F.max(until).over(earlier), 1)).alias("since"), until.alias("until"))
    return spans.where("since <= until").groupBy("since", "until").agg(F.count(F.lit(1)).alias("clients")).join(
        dates, F.col("report_date").between(F.col("since"), F.col("until"))).select("report_date", "clients")


def report_history(records: DataFrame, days: int) -> DataFrame:
    """The report of every date in the records, from what had landed by then.

    A record lands on the date in its file's name, else on its own date.  It
    counts in all reports from its landing until ``days`` after its own date, so
    records are added up once per landing and record date and those sums are
    shared.  One row per report and date of its range; ``newest`` marks the
    last report that counts a date.
    """
    landed = F.coalesce(file_stamp_date(F.col("file_name")), F.col("date"))
    dated = records.where(F.col("date").isNotNull()).withColumn("landed", landed)
    counts, clients = report_parts(dated, "landed", "date")
    dates = held(counts.select(F.col("date").alias("report_date")).distinct())
    counts_in = (F.col("landed") <= F.col("report_date")) & (F.col("date") >= F.date_sub("report_date", days))
    per_report = counts.join(dates, counts_in)
    rows = reports(per_report, clients_of_reports(clients, dates, days), days)
    daily = per_report.where("hour IS NOT NULL").groupBy("report_date", "date").agg(F.sum("requests").alias("requests"))
    every = rows.withColumn("date", F.explode(F.sequence(F.date_sub("report_date", days), "report_date")))
    last = F.max("report_date").over(Window.partitionBy("date"))
    return every.join(daily, ["report_date", "date"], "left").select(
        "report_date", "date", F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
        (F.col("report_date") == last).alias("newest"), *[c for c in rows.columns if c != "report_date"])
