"""Readers and writers for raw files: billing CSV exports and their manifests,
gzipped CDN access logs, stored JSON reports, and database statistics over JDBC.

Raw inputs are landed into the table shapes of :mod:`skyledger.sources.tables`
so every job downstream reads one declared schema.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.session import configure

# Billing CSV header names of the fields the cost jobs read.
BILLING_CSV_COLUMNS = {
    "line_item_type": "lineItem/LineItemType",
    "unblended_cost": "lineItem/UnblendedCost",
    "blended_cost": "lineItem/BlendedCost",
    "usage_amount": "lineItem/UsageAmount",
    "product_code": "lineItem/ProductCode",
    "service_code": "product/servicecode",
    "product_name": "product/ProductName",
    "service_name": "product/servicename",
    "usage_type": "lineItem/UsageType",
    "operation": "lineItem/Operation",
    "usage_start": "lineItem/UsageStartDate",
    "usage_end": "lineItem/UsageEndDate",
    "period_start": "bill/BillingPeriodStartDate",
    "period_end": "bill/BillingPeriodEndDate",
    "region_code": "product/regionCode",
    "region_name": "product/region",
    "resource_id": "lineItem/ResourceId",
    "usage_account": "lineItem/UsageAccountId",
    "payer_account": "bill/PayerAccountId",
    "line_item_id": "identity/LineItemId",
}
TAG_PREFIX = "resourceTags/"
# Most report parts one call reads; the part list is a manifest's, so it stays small.
MAX_REPORT_PARTS = 20000


# ``scheme:///path`` and ``scheme:/path`` name the same file with no authority;
# paths are compared in the second form.
EMPTY_AUTHORITY = r"^([A-Za-z][A-Za-z0-9+.-]*):///"


def qualified_path(spark: SparkSession, path: str) -> str:
    """A file's full path in the form compared with ``_metadata.file_path``."""
    import re

    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return re.sub(EMPTY_AUTHORITY, r"\1:/", str(fs.makeQualified(p).toUri().toString()))


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of one file, decompressed by its extension.

    Only the first bytes are read, on the driver; used for CSV headers, whose
    exact text (case, repeats) decides how columns are named.
    """
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    stream = p.getFileSystem(conf).open(p)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(p)
    if codec is not None:
        stream = codec.createInputStream(stream)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    try:
        line = reader.readLine()
    finally:
        reader.close()
    if line is not None and line.startswith("\ufeff"):
        line = line[1:]
    return line


def parse_header(line: str | None) -> list[str]:
    """Header names of one CSV header line (doubled quotes are escapes)."""
    import csv

    if not line:
        return []
    return next(csv.reader([line]))


def _parts_scan(spark: SparkSession, header: list[str], paths: list[str]) -> DataFrame:
    """One scan of every part sharing ``header``, with positional column names, so
    tag headers that differ only in case (``user:App``, ``user:app``) or repeat
    stay apart.  Rows with the wrong number of fields keep their text in ``_corrupt``."""
    schema = ", ".join(f"c{i} STRING" for i in range(len(header))) + ", _corrupt STRING"
    return (
        spark.read.option("header", True).option("escape", '"').option("mode", "PERMISSIVE")
        .option("multiLine", True)
        .option("columnNameOfCorruptRecord", "_corrupt").option("enforceSchema", True)
        .schema(schema).csv(paths)
        .withColumn("_file", F.regexp_replace(F.col("_metadata.file_path"), EMPTY_AUTHORITY, "$1:/"))
        # Spark refuses a scan that reads the corrupt-record column alone (as a
        # count would); a predicate on the first field that always holds keeps
        # that field in every plan.
        .where(F.coalesce(F.length("c0"), F.lit(0)) >= 0)
    )


def _landed(raw: DataFrame, header: list[str], part_of: Column) -> DataFrame:
    position = {name: i for i, name in reversed(list(enumerate(header)))}

    def text(field: str) -> Column:
        i = position.get(BILLING_CSV_COLUMNS[field])
        return F.coalesce(F.col(f"c{i}"), F.lit("")) if i is not None else F.lit("")

    tags = [
        F.struct(F.lit(name[len(TAG_PREFIX):]).alias("key"), F.col(f"c{i}").alias("value"))
        for i, name in enumerate(header) if name.startswith(TAG_PREFIX)
    ]
    return raw.where(F.col("_corrupt").isNull()).select(
        *[text(f).alias(f) for f in BILLING_CSV_COLUMNS],
        part_of["export_id"].alias("export_id"),
        part_of["report_key"].alias("report_key"),
        part_of["exported_at"].alias("exported_at"),
        (F.filter(F.array(*tags), lambda t: t["value"].isNotNull()) if tags
         else F.array().cast("array<struct<key:string,value:string>>")).alias("tags"),
    )


def read_billing_exports(spark: SparkSession, parts: DataFrame,
                         max_parts: int = MAX_REPORT_PARTS) -> tuple[DataFrame, DataFrame]:
    """Billing export parts in the ``billing_rows`` shape, and the rows set aside.

    ``parts`` has one row per report part: ``export_id``, ``exported_at``,
    ``report_key`` (as the export names it) and ``report_path`` (where it lies),
    as :func:`read_manifests` returns.  Parts may be gzipped and may differ in
    their columns.  Each header is read once on the driver, and all parts
    that share a header are read by one multi-file scan; a part's export and
    key come from a small literal map over the file path, so the scan needs no
    join.  Rows with the wrong number of fields go to the second frame with
    their part's key.
    """
    from skyledger.operators.frames import union_all

    configure(spark)
    rows = (parts.select("export_id", "exported_at", "report_key", "report_path").distinct()
            .limit(max_parts + 1).collect())
    if len(rows) > max_parts:
        raise ValueError(f"more than {max_parts} report parts in one read")
    by_header: dict[tuple[str, ...], list] = {}
    for r in rows:
        header = tuple(parse_header(first_line(spark, r.report_path)))
        if header:
            by_header.setdefault(header, []).append(r)
    landed, rejected = [], []
    for header, group in by_header.items():
        entries = []
        for r in group:
            entries += [F.lit(qualified_path(spark, r.report_path)),
                        F.struct(F.lit(r.export_id).alias("export_id"),
                                 F.lit(r.report_key).alias("report_key"),
                                 F.lit(r.exported_at).cast("timestamp").alias("exported_at"))]
        raw = _parts_scan(spark, list(header), [r.report_path for r in group])
        part_of = F.try_element_at(F.create_map(*entries), F.col("_file"))
        landed.append(_landed(raw, list(header), part_of))
        rejected.append(raw.where(F.col("_corrupt").isNotNull()).select(
            part_of["report_key"].alias("report_key"), F.col("_corrupt").alias("raw")))
    if not landed:
        empty = spark.createDataFrame([], "report_key STRING, raw STRING")
        shape = ", ".join(f"{f} STRING" for f in BILLING_CSV_COLUMNS) + (
            ", export_id STRING, report_key STRING, exported_at TIMESTAMP,"
            " tags ARRAY<STRUCT<key: STRING, value: STRING>>")
        return spark.createDataFrame([], shape), empty
    return union_all(landed), union_all(rejected)


MANIFEST_SCHEMA = (
    "reportId STRING, billingPeriod STRUCT<start: STRING, end: STRING>, reportKeys ARRAY<STRING>"
)


def read_manifests(spark: SparkSession, paths: str | list[str], bucket_root: str) -> DataFrame:
    """One row per report part named by the manifests, with its period bounds.

    A manifest names its parts by key within the bucket; ``bucket_root`` is
    where the bucket's keys lie.  An export's time is when its manifest was
    written.  Unreadable manifests are left out.
    """
    manifests = (
        spark.read.schema(MANIFEST_SCHEMA + ", _corrupt STRING")
        .option("columnNameOfCorruptRecord", "_corrupt").option("multiLine", True).json(paths)
        .select("*", F.col("_metadata.file_modification_time").alias("exported_at"))
        .where(F.col("_corrupt").isNull() & F.col("reportId").isNotNull())
    )
    return manifests.select(
        F.col("reportId").alias("export_id"),
        "exported_at",
        F.col("billingPeriod.start").alias("period_start"),
        F.col("billingPeriod.end").alias("period_end"),
        F.explode("reportKeys").alias("report_key"),
    ).withColumn("report_path", F.concat(F.lit(bucket_root.rstrip("/") + "/"), "report_key"))


def _number_lines(batches):
    """Line numbers within each file, for rows in file order.

    A gzip file is never split, so its lines reach one task contiguously and
    in order; a file may continue from one Arrow batch into the next.
    """
    import pandas as pd

    current, count = None, 0
    for pdf in batches:
        if pdf.empty:
            continue
        names = pdf["file_name"]
        run = names.ne(names.shift()).cumsum()
        pos = pdf.groupby(run).cumcount() + 1
        if names.iloc[0] == current:
            pos = pos.where(run != run.iloc[0], pos + count)
        current, count = names.iloc[-1], int(pos.iloc[-1])
        yield pd.DataFrame({"file_name": names, "line_no": pos.astype("int64"), "line": pdf["line"]})


def read_access_logs(spark: SparkSession, folder: str, cutoff: str | dt.date | None = None) -> DataFrame:
    """Gzipped JSON-lines access logs as ``access_lines`` rows.

    Only ``.gz`` files are listed, unreadable files are skipped, and with a
    ``cutoff`` files stamped before it are left unopened (the file name filter
    reaches the file listing).  A gzip file is read whole by one task, so line
    numbers are counted within each task as the lines stream by; the logs are
    never shuffled.
    """
    from skyledger.operators.traffic import file_stamp_date
    from skyledger.functions.times import date_literal

    configure(spark)
    text = (
        spark.read.option("pathGlobFilter", "*.gz").option("recursiveFileLookup", True)
        .option("ignoreCorruptFiles", True).text(folder)
        .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))
    )
    if cutoff is not None:
        stamp = file_stamp_date(F.col("file_name"))
        text = text.where(stamp.isNull() | (stamp >= date_literal(str(cutoff))))
    return text.mapInPandas(_number_lines, "file_name STRING, line_no BIGINT, line STRING")


def write_reports(reports: DataFrame, folder: str, partition: str = "period") -> None:
    """Write report rows as JSON, one folder per period; a rewrite replaces only the
    periods present.  An empty input writes nothing."""
    if reports.limit(1).count() == 0:
        return
    (reports.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).json(folder))


def read_reports(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Stored reports read with their declared schema; unreadable or missing ones
    are dropped."""
    first = spark.createDataFrame([], schema).columns[0]
    return (
        spark.read.schema(schema + ", _corrupt STRING")
        .option("columnNameOfCorruptRecord", "_corrupt").option("ignoreMissingFiles", True)
        .json(folder)
        # A scan may not read the corrupt-record column alone (as a count would);
        # an always-true predicate on the first field keeps that field read.
        .where(F.col("_corrupt").isNull() & (F.coalesce(F.length(F.col(first).cast("string")), F.lit(0)) >= 0))
        .drop("_corrupt")
    )


# Statistics views of one Postgres database, as read by the database job.
DB_VIEWS = {
    "db_server_stats": (
        "SELECT current_database() AS db_name, pg_database_size(current_database()) AS size_bytes, "
        "checkpoints_timed, checkpoints_req, buffers_checkpoint, buffers_clean, buffers_backend, "
        "buffers_alloc FROM pg_stat_bgwriter"
    ),
    "db_sessions": "SELECT datname, pid, state FROM pg_stat_activity",
    "db_table_stats": (
        "SELECT schemaname, relname AS table_name, n_live_tup AS live_rows, n_dead_tup AS dead_rows, "
        "n_tup_ins AS rows_inserted, n_tup_upd AS rows_updated, n_tup_del AS rows_deleted, "
        "seq_scan, idx_scan, pg_total_relation_size(relid) AS total_size_bytes FROM pg_stat_user_tables"
    ),
    "db_statement_stats": (
        "SELECT query, calls, total_exec_time, mean_exec_time, rows, shared_blks_hit, shared_blks_read "
        "FROM pg_stat_statements"
    ),
}


def read_db_snapshots(spark: SparkSession, instances: dict[str, dict], snapshot_ts: dt.datetime,
                      views: dict[str, str] = DB_VIEWS) -> tuple[dict[str, DataFrame], list[str]]:
    """Read every view of every instance over JDBC as one snapshot.

    ``instances`` maps an instance name to JDBC options (``url``, ``user``,
    ``password``, ``driver``).  A view that fails to read is listed and left
    out; the others are still returned.
    """
    frames: dict[str, list[DataFrame]] = {name: [] for name in views}
    failures: list[str] = []
    for instance, options in instances.items():
        for name, sql in views.items():
            try:
                df = (spark.read.format("jdbc").options(**options).option("query", sql).load()
                      .select(F.lit(instance).alias("instance"),
                              F.lit(snapshot_ts).cast("timestamp").alias("snapshot_ts"), "*"))
                df.schema  # resolves the query, so a missing view fails here
                frames[name].append(df)
            except Exception as exc:  # one view failing leaves the others
                failures.append(f"{instance}/{name}: {type(exc).__name__}")
    from skyledger.operators.frames import union_all

    return {k: union_all(v) for k, v in frames.items() if v}, failures


def append_snapshots(spark: SparkSession, snapshots: DataFrame, folder: str) -> int:
    """Append snapshots to a history table partitioned by snapshot date; snapshots
    (instance, snapshot_ts) already stored are left out, so re-appending adds nothing.
    Returns the number of rows appended."""
    from skyledger.functions.times import utc_date

    from skyledger.session import checkpoint_root

    checkpoint_root(spark)
    fresh = snapshots.dropDuplicates().withColumn("snapshot_date", utc_date("snapshot_ts"))
    if _exists(spark, folder):
        stored = spark.read.parquet(folder).select("instance", "snapshot_ts").distinct()
        fresh = fresh.join(stored, ["instance", "snapshot_ts"], "left_anti")
    # Cut lineage before writing, so the rows to append no longer depend on the
    # folder they are appended to.
    fresh = fresh.checkpoint(eager=True)
    n = fresh.count()
    if n:
        fresh.write.mode("append").partitionBy("snapshot_date").parquet(folder)
    return n


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)
