"""Stream sources over landed tables and a runner for finite (available-now) runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.session import configure
from skyledger.sources.tables import SCHEMAS, table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the landed table ``name`` under ``root``.

    A table stored as a folder of files is streamed file by file; a table that
    is one file is picked out of ``root`` by name.
    """
    configure(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def run_available(stream: DataFrame, on_batch: Callable[[DataFrame, int], None],
                  checkpoint: str, output_mode: str = "append") -> StreamingQuery:
    """Process everything available now in micro-batches, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def land_epoch(batch: DataFrame, folder: str, epoch: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch under ``folder/epoch=N``; a replay overwrites it."""
    writer = batch.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{folder}/epoch={epoch}")
