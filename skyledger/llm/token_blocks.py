"""Token-ID files: documents in id order as compressed, checksummed blocks."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.id_coder import decode_block, encode_block
from skyledger.llm.tokenizing import token_ids, tokenizer_path
from skyledger.llm.words import slices
from skyledger.session import checkpoint_root

BLOCK_IDS = 2_000_000


def _blocks(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    part, number, before = TaskContext.get().partitionId(), 0, 0
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def close() -> pa.RecordBatch:
        nonlocal number, before
        docs, lengths, ids = (np.concatenate(x) for x in zip(*held))
        held.clear()
        row = {"part": part, "block": number, "before": before, "n_ids": len(ids), "data": encode_block(docs, lengths, ids)}
        number, before = number + 1, before + len(ids)
        return pa.RecordBatch.from_pylist([row])

    for batch in slices(batches, size=4 << 20):
        ids, first = token_ids(batch.column("text"), path)
        ids = np.insert(ids, first[1:], end_id)
        held.append((batch.column("doc_id").to_numpy(zero_copy_only=False), np.diff(first) + 1, ids))
        if sum(len(x[2]) for x in held) >= BLOCK_IDS:
            yield close()
    if held:
        yield close()


def write_token_blocks(docs: DataFrame, target: str, tokenizer: str, end_id: int = 0) -> None:
    """Write (doc_id, text) to the new folder ``target``, ascending by ``doc_id``.

    The files are Parquet; each row is one block that can be decoded alone and
    holds whole documents.  Every document ends with ``end_id``; a null text has
    only that.  Rows with a null id are refused by the coder; repeated ids stay
    separate documents, ordered by text.
    """
    rows = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (rows.mapInArrow(partial(_blocks, path=tokenizer, end_id=end_id),
                     "part long, block long, before long, n_ids long, data binary").write.parquet(target))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            docs, lengths, ids = decode_block(row["data"])
            ends = np.cumsum(lengths)
            raw = ids.astype("<u4").tobytes()
            sums = [zlib.crc32(raw[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(docs), row["part"])), pa.array(docs), pa.array(row["before"] + ends - lengths),
                 pa.array(lengths), pa.array(sums, pa.int64())], names=["part", "doc_id", "within", "n_tokens", "ids_crc32"])


def read_token_index(spark: SparkSession, target: str) -> DataFrame:
    """Decode the files: place, length and checksum of each document's ids."""
    blocks = spark.read.parquet(target)
    # One row per written partition; offsets of blocks inside it are in the files.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        F.col("part").alias("of"), (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("skip"))
    found = blocks.mapInArrow(_documents, "part long, doc_id long, within long, n_tokens long, ids_crc32 long")
    return found.join(F.broadcast(parts), F.col("part") == F.col("of")).select(
        "doc_id", (F.col("within") + F.col("skip")).alias("start"), "n_tokens", "ids_crc32")


def tokenized_documents(docs: DataFrame) -> DataFrame:
    """Write all documents as token blocks in the shared folder and read them back."""
    spark = docs.sparkSession
    target = f"{checkpoint_root(spark)}/token-blocks-{uuid4().hex}"
    write_token_blocks(docs, target, tokenizer_path())
    return read_token_index(spark, target)


def corpus_token_index(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's ids lie in the corpus's token files."""
    return tokenized_documents(spark.read.parquet(f"{root}/documents.parquet"))
