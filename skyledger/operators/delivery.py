"""Delivery of payload batches to an outside metric or log store.

Payloads are sent from the executors with ``mapInPandas``: each task opens one
transport (built from a picklable factory) and sends its batches one by one,
retrying throttling and server errors with exponential backoff.  Every batch
yields one receipt row, so a run's outcome is itself a DataFrame that can be
summarised, written once, and checked before any state moves.

Delivery is at least once: a task that is retried after an executor loss sends
its batches again, so the receiving store should accept repeats.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OK_STATUSES = (200, 202)
RETRY_STATUSES = (429, 500, 502, 503, 504)
MAX_RETRIES = 3
BACKOFF_FACTOR = 1.5

PAYLOAD_SCHEMA = "run_id STRING, source STRING, batch_id STRING, records BIGINT, payload STRING"
RECEIPT_SCHEMA = (
    "run_id STRING, source STRING, batch_id STRING, records BIGINT, attempts INT, "
    "ok BOOLEAN, status INT"
)


class Transport:
    """Sends one payload and returns the store's HTTP status code."""

    def send(self, source: str, payload: str) -> int:
        raise NotImplementedError

    def close(self) -> None:
        return None


class CheckingTransport(Transport):
    """A store stand-in that accepts every well-formed JSON payload (202) and
    refuses malformed ones (400); nothing leaves the task."""

    def send(self, source: str, payload: str) -> int:
        try:
            json.loads(payload)
        except ValueError:
            return 400
        return 202


def checking_transport() -> Transport:
    return CheckingTransport()


def send_with_retries(transport: Transport, source: str, payload: str, retries: int,
                      backoff: float, sleep: Callable[[float], None]) -> tuple[int, int]:
    """Send once, then retry throttling and server errors; (attempts, last status)."""
    attempts = 0
    status = 0
    while True:
        attempts += 1
        try:
            status = int(transport.send(source, payload))
        except OSError:
            status = 503
        if status in OK_STATUSES or status not in RETRY_STATUSES or attempts > retries:
            return attempts, status
        sleep(backoff * (2 ** (attempts - 1)))


def deliver(payloads: DataFrame, transport_factory: Callable[[], Transport] = checking_transport,
            retries: int = MAX_RETRIES, backoff: float = BACKOFF_FACTOR,
            sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Send every payload row and return one receipt per batch."""

    def send_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        try:
            for frame in frames:
                out = []
                for row in frame.itertuples(index=False):
                    attempts, status = send_with_retries(
                        transport, row.source, row.payload, retries, backoff, sleep
                    )
                    out.append((row.run_id, row.source, row.batch_id, int(row.records), attempts,
                                status in OK_STATUSES, status))
                yield pd.DataFrame(out, columns=["run_id", "source", "batch_id", "records",
                                                 "attempts", "ok", "status"])
        finally:
            transport.close()

    return payloads.select("run_id", "source", "batch_id", "records", "payload").mapInPandas(
        send_partition, RECEIPT_SCHEMA
    )


def deliver_once(payloads: DataFrame, folder: str, transport_factory: Callable[[], Transport] = checking_transport,
                 **options) -> DataFrame:
    """Send payloads, store their receipts in ``folder`` and return the stored receipts.

    Reading the result sends nothing again.  Another call with the same payloads
    sends only those without a receipt of success, so a failed run is finished
    by repeating it.
    """
    spark = payloads.sparkSession
    batch = ["run_id", "source", "batch_id"]
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        accepted = spark.read.schema(RECEIPT_SCHEMA).parquet(folder).where("ok").select(*batch)
        payloads = payloads.join(accepted, batch, "left_anti")
    deliver(payloads, transport_factory, **options).write.mode("append").parquet(folder)
    stored = spark.read.schema(RECEIPT_SCHEMA).parquet(folder)
    last = F.max_by(F.struct("records", "attempts", "ok", "status"), F.struct("ok", "attempts"))
    return stored.groupBy(*batch).agg(last.alias("r")).select(*batch, "r.*")


def run_summary(receipts: DataFrame) -> DataFrame:
    """Sent and failed records and batches per run and source."""
    return receipts.groupBy("run_id", "source").agg(
        F.sum(F.when(F.col("ok"), F.col("records")).otherwise(0)).cast("bigint").alias("sent"),
        F.sum(F.when(~F.col("ok"), F.col("records")).otherwise(0)).cast("bigint").alias("failed"),
        F.count(F.lit(1)).alias("batches"),
        F.count_if(~F.col("ok")).alias("failed_batches"),
        F.sum("attempts").cast("bigint").alias("attempts"),
    )


def summary_log_events(summary: DataFrame, as_of_ms: int) -> DataFrame:
    """A run summary as log events for the log store (one per run and source)."""
    return summary.select(
        F.lit(as_of_ms).cast("bigint").alias("timestamp"),
        F.to_json(F.struct("run_id", "source", "sent", "failed", "batches", "failed_batches")).alias(
            "message"
        ),
        F.create_map(F.lit("logtype"), F.lit("run_summary"), F.lit("source"), F.col("source")).alias(
            "attributes"
        ),
    )
