"""Incremental delivery: send only what changed since the last successful send.

* :func:`changed_points` compares points with the last sent value of the same
  identity (an anti-join in effect: a left join on the identity and a filter).
* :func:`digest` gives an order-free fingerprint of a set of rows per key, so a
  whole snapshot can be compared with the last delivered one without
  collecting it anywhere.
* :func:`points_due` and :func:`snapshots_due` do both over a whole series of runs,
  some of which failed, and remember only what was delivered.
* :func:`gate_snapshots` decides which snapshots to send: new, changed, or
  unchanged but stale (last push missing or older than the heartbeat).
* :class:`VersionedTable` keeps state as numbered Parquet versions in a shared
  folder; a version counts once its file exists, so a failed run leaves the
  previous state in force.
"""

from __future__ import annotations

import datetime as dt
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.text import col_
from skyledger.functions.times import ts_literal, utc

HEARTBEAT = dt.timedelta(hours=24)


def rounded(c: Column | str, places: int = 6) -> Column:
    """A value as it is compared with the one sent before."""
    return F.bround(col_(c).cast("decimal(38,10)"), places)


def changed_points(current: DataFrame, sent: DataFrame, identity: list[str],
                   value: str = "value", places: int = 6) -> DataFrame:
    """Current points whose identity was never sent, or whose value differs from
    the sent one at ``places`` decimals.  Adds ``previous`` and ``change``."""
    s = sent.select(*[F.col(c).alias(f"_sent_{c}") for c in identity],
                    F.col(value).alias("previous"), F.lit(True).alias("_found"))
    cond = [current[c].eqNullSafe(s[f"_sent_{c}"]) for c in identity]
    joined = current.join(s, cond, "left")
    found = F.coalesce(F.col("_found"), F.lit(False))
    differs = rounded(F.col(value), places) != rounded(F.col("previous"), places)
    return (
        joined.where(~found | differs)
        .withColumn("change", F.when(found, F.lit("revised")).otherwise(F.lit("new")))
        .drop("_found", *[f"_sent_{c}" for c in identity])
    )


def point_key(identity: list[str]) -> Column:
    """Text key of a point identity, for state tables (missing parts are empty)."""
    return F.sha2(F.to_json(F.struct(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                                       for c in identity])), 256)


def point_key_of_map(name: str, ts: str, attributes: str) -> Column:
    """Identity of a ``metric_points`` row: name, time and sorted attributes."""
    return F.sha2(
        F.to_json(F.struct(F.col(name), F.unix_micros(ts), F.array_sort(F.map_entries(attributes)))),
        256,
    )


def advance_point_state(state: DataFrame, delivered: DataFrame, places: int = 6) -> DataFrame:
    """State after a successful delivery: the delivered value replaces the old one.

    Both frames hold ``source, point_key, value``; the result has one row per
    (source, point_key).
    """
    new = delivered.select("source", "point_key", rounded(F.col("value"), places).alias("value"),
                           F.lit(1).alias("_newer"))
    old = state.select("source", "point_key", F.col("value").cast("decimal(38,6)").alias("value"),
                       F.lit(0).alias("_newer"))
    both = old.unionByName(new)
    return both.groupBy("source", "point_key").agg(
        F.max_by("value", "_newer").alias("value")
    )


def digest(rows: DataFrame, keys: list[str], content: list[str | Column]) -> DataFrame:
    """Order-free digest of the rows of each key: row count and two sums of
    independent 64-bit row hashes, so equal multisets give equal digests."""
    h = F.xxhash64(*content)
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(h.cast("decimal(38,0)")).alias("digest_a"),
        F.sum(F.hash(h, F.lit("salt")).cast("decimal(38,0)")).alias("digest_b"),
    ).select(*keys, F.to_json(F.struct("rows", "digest_a", "digest_b")).alias("digest"))


def changed_in_sequence(digests: DataFrame, partition: list[str], order: list[str]) -> DataFrame:
    """``changed`` for each digest row against the previous row of its partition
    in ``order``; the first row of a partition is changed."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return digests.withColumn(
        "changed", F.coalesce(F.lag("digest").over(w) != F.col("digest"), F.lit(True))
    )


def last_delivered(value: Column, by: list[str], order: list[str]) -> Column:
    """What the runs before this one had delivered of a value; NULL where nothing was.

    ``delivered`` says whether a run's delivery succeeds.  Such a run leaves its
    own value behind, sent now or equal to the one sent before.
    """
    earlier = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.last(F.when(F.col("delivered"), value), ignorenulls=True).over(earlier)


def points_due(points: DataFrame, identity: list[str], order: list[str], places: int = 6) -> DataFrame:
    """Mark the points that each run of a series has to send as ``due``.

    A row is a point in a run.  It is due when its ``value`` differs, at
    ``places`` decimals, from the last delivered one of the same identity, or
    none was delivered.
    """
    value = rounded("value", places)
    last = last_delivered(value, identity, order)
    return points.withColumn("due", last.isNull() | (last != value))


def snapshots_due(runs: DataFrame, source: list[str], order: list[str],
                  heartbeat: dt.timedelta = HEARTBEAT) -> DataFrame:
    """Mark the runs of a series that have to send their whole snapshot as ``due``.

    ``runs`` holds ``digest`` (NULL where there is nothing to send), the run time
    ``as_of`` and ``delivered``.  A snapshot is due when it differs from the last
    delivered one, or that delivery is older than the heartbeat.  The series of
    one source is folded in order; it has one entry per run.
    """
    types = {f.name: f.dataType.simpleString() for f in runs.schema.fields}
    entry = ", ".join(f"{c}: {types[c]}" for c in order)
    start = F.struct(F.lit(None).cast("string").alias("digest"), F.lit(None).cast("timestamp").alias("pushed"),
                     F.array().cast(f"array<struct<{entry}, due: boolean>>").alias("runs"))

    def step(state: Column, run: Column) -> Column:
        stale = state.pushed < run.as_of - F.lit(heartbeat)
        due = run.digest.isNotNull() & (state.digest.isNull() | (state.digest != run.digest) | stale)
        due = F.coalesce(due, F.lit(False))
        sent = due & run.delivered
        done = F.struct(*[run[c].alias(c) for c in order], due.alias("due"))
        return F.struct(F.when(sent, run.digest).otherwise(state.digest).alias("digest"),
                        F.when(sent, run.as_of).otherwise(state.pushed).alias("pushed"),
                        F.concat(state.runs, F.array(done)).alias("runs"))

    others = [c for c in ("as_of", "delivered", "digest") if c not in order]
    in_order = F.array_sort(F.collect_list(F.struct(*order, *others)))
    folded = runs.groupBy(*source).agg(F.aggregate(in_order, start, step).alias("state"))
    return folded.select(*source, F.inline("state.runs"))


def gate_snapshots(digests: DataFrame, state: DataFrame, as_of: str,
                   heartbeat: dt.timedelta = HEARTBEAT) -> DataFrame:
    """Decide per source whether its snapshot is sent.

    ``digests`` holds ``source, digest``; ``state`` holds ``source, digest,
    last_push`` of the last delivered snapshot.  ``reason`` is ``new``,
    ``changed``, ``stale`` (unchanged, but the last push is missing or strictly
    older than the heartbeat) or ``unchanged``; ``send`` is true for all but
    the last.
    """
    now = ts_literal(as_of)
    old = state.select("source", F.col("digest").alias("_old"), F.col("last_push"))
    j = digests.join(old, "source", "left")
    stale = F.col("last_push").isNull() | (
        F.col("last_push") < ts_literal(utc(as_of) - heartbeat)
    )
    reason = (
        F.when(F.col("_old").isNull(), "new")
        .when(F.col("_old") != F.col("digest"), "changed")
        .when(stale, "stale")
        .otherwise("unchanged")
    )
    return j.select("source", "digest", "last_push", reason.alias("reason")).withColumn(
        "send", F.col("reason") != "unchanged"
    ).withColumn("as_of", now)


def next_snapshot_state(state: DataFrame, decisions: DataFrame, delivered_ok: bool) -> DataFrame:
    """Snapshot state after delivery: sent sources take the new digest and time;
    nothing moves when delivery failed."""
    old = state.select("source", "digest", "last_push")
    if not delivered_ok:
        return old
    sent = decisions.where("send").select("source", "digest", F.col("as_of").alias("last_push"))
    return old.join(sent.select("source"), "source", "left_anti").unionByName(sent)


class ConcurrentWrite(RuntimeError):
    """Another writer committed the version that this one started from."""


class VersionedTable:
    """A table kept as numbered versions under one shared folder.

    ``write`` stores its rows in a folder of their own and then creates the next
    version's file, which names that folder.  A version file is never replaced:
    of two writers that start from one version, the later one fails.  ``read``
    returns the highest version, or an empty frame of ``schema``.  Uses the
    cluster file system, so the folder may be on any Hadoop path.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _file(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def committed_versions(self) -> list[int]:
        root, fs = self._file("versions")
        if not fs.exists(root):
            return []
        return sorted(int(status.getPath().getName()) for status in fs.listStatus(root))

    def read(self, version: int | None = None) -> DataFrame:
        versions = self.committed_versions()
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        path, fs = self._file(f"versions/{version or versions[-1]}")
        stream = fs.open(path)
        folder = stream.readUTF()
        stream.close()
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{folder}")

    def write(self, df: DataFrame, after: int | None = None) -> int:
        """Commit ``df`` as the version behind ``after`` (default: the newest)."""
        versions = self.committed_versions()
        number = (after if after is not None else max(versions, default=0)) + 1
        folder = f"rows-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{folder}")
        path, fs = self._file(f"versions/{number}")
        try:
            stream = fs.create(path, False)
        except Py4JJavaError as error:
            if fs.exists(path):
                raise ConcurrentWrite(f"version {number} of {self.path} exists") from error
            raise
        stream.writeUTF(folder)
        stream.close()
        return number
