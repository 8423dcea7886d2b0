"""Continuous log forwarding in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.operators import delivery as DL
from skyledger.operators import logs as L
from skyledger.streaming.sources import land_epoch, run_available

DELIVERED_SCHEMA = (
    "event_id BIGINT, log_group STRING, log_stream STRING, service STRING, timestamp_ms BIGINT, "
    "message STRING, ts TIMESTAMP, ingest_ts TIMESTAMP, epoch BIGINT"
)


def forward_log_stream(events: DataFrame, out: str, checkpoint: str,
                       transport_factory=DL.checking_transport, size: int = L.BATCH_SIZE) -> None:
    """Deliver each micro-batch of log events in arrival order, then land it.

    A batch whose payloads are not all accepted raises, so the stream stops
    before its checkpoint commits and a restart delivers the batch again.
    Events that arrive after later-stamped ones are delivered when they arrive.
    """

    def on_batch(batch: DataFrame, epoch: int) -> None:
        shaped = L.normalize(batch, extra=("ingest_ts",))
        w = Window.partitionBy("log_group").orderBy("ingest_ts", "ts", "event_id")
        numbered = shaped.withColumn("batch", F.floor((F.row_number().over(w) - 1) / size))
        entry = F.struct(F.col("timestamp_ms").alias("timestamp"), "message")
        payloads = numbered.groupBy("log_group", "batch").agg(
            F.count(F.lit(1)).alias("records"),
            F.to_json(F.struct(F.first("log_group").alias("logGroup"),
                               F.collect_list(entry).alias("logs"))).alias("payload"),
        ).select(
            F.lit(f"epoch-{epoch}").alias("run_id"), F.lit("logs").alias("source"),
            F.concat_ws("-", "log_group", F.col("batch").cast("string")).alias("batch_id"),
            F.col("records").cast("bigint").alias("records"), "payload",
        )
        receipts = DL.deliver(payloads, transport_factory)
        if receipts.where(~F.col("ok")).limit(1).count():
            raise RuntimeError(f"log delivery failed in batch {epoch}; it is retried on restart")
        land_epoch(shaped.withColumn("epoch", F.lit(epoch).cast("bigint")), f"{out}/delivered", epoch)

    run_available(events, on_batch, checkpoint)


def delivered_per_group(spark: SparkSession, out: str) -> DataFrame:
    """Events delivered per group with their first and last event times."""
    delivered = spark.read.schema(DELIVERED_SCHEMA).parquet(f"{out}/delivered")
    return delivered.groupBy("log_group").agg(
        F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
