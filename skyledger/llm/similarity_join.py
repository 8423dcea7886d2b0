"""Exact Jaccard join of documents on word shingles with adaptive multi-match prefixes.

Each document's shingles are put in one global (hash) order.  Two sets of
similarity t differ in at most d = size * (1 / t - 1) shingles, so the first
g * (d + 1) shingles of both hold a run of g shared neighbours: a prefix g times
as long asks for g shared shingles at once.  Size classes with many documents,
which would meet many candidates, take a larger g.

Groups of near copies are joined in two rounds, so that a group of n documents
does not cost n * n comparisons.  The first compares documents that share a long
run with one of them only, the run's hub.  The second is exact: it compares all
documents that share a run in their prefixes and are not in one group yet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.words import Words, mix, slices, split_words
from skyledger.session import checkpoint_root

SKETCH = 8  # 64-bit words that hold the parity of shingles per bit
HUB_RUN = 8  # shared neighbours that bring documents to a hub; passages that many texts quote rarely hold so many
HUB_RUNS = 16  # such runs per document, about
HUBS = 3  # hubs that a document is compared with before the exact round
CELLS = 512  # cells of the histogram that rules out pairs of long texts, where parities say little


def _sets(text: pa.Array, size: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles in order per text, their text, each text's first, and a hash of each set."""
    w = split_words(text)
    value, doc = w.windows(w.hashes(), size, short=True)
    order = np.lexsort((value, doc))
    value, doc = value[order], doc[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (doc[1:] != doc[:-1])
    value, doc = value[new], doc[new]
    first = np.searchsorted(doc, np.arange(w.n_docs + 1))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(value + np.uint64(1)))])
    return value, doc, first, mix(sums[first[1:]] - sums[first[:-1]]).view(np.int64)


def _band(n: np.ndarray, similarity: float) -> np.ndarray:
    """Size class; similar sets are in the same or in neighbouring classes."""
    return (np.log(np.maximum(n, 1)) / -math.log(similarity * 0.99)).astype(np.int64)


def _describe(batches: Iterator[pa.RecordBatch], size: int, similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        value, doc, first, node = _sets(batch.column("text"), size)
        bit = (value >> np.uint64(20)).astype(np.int64) % (64 * SKETCH)
        odd = (np.bincount(doc * 64 * SKETCH + bit, minlength=len(node) * 64 * SKETCH) & 1).astype(np.uint8)
        sketch = np.packbits(odd.reshape(-1, 8), axis=1).reshape(len(node), SKETCH, 8).copy().view(np.int64)[:, :, 0]
        n = np.diff(first)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n), pa.array(node), pa.array(_band(n, similarity)), pa.array(sketch.tolist(), pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "node", "band", "sketch"])


def _keys(batches: Iterator[pa.RecordBatch], size: int, similarity: float, runs: dict[int, int]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        value, doc, first, node = _sets(batch.column("text"), size)
        n = np.diff(first)
        band = _band(n, similarity)
        place = np.arange(len(value)) - first[doc]
        prefix = np.floor(n * (1 / similarity - 1) + 1e-9).astype(np.int64) + 1
        levels = np.array([[runs.get(b + k, 0) for k in (-1, 0, 1)] for b in band.tolist()]).reshape(-1, 3)
        for g in np.unique(levels[levels > 0]).tolist():
            use = (levels == g).any(axis=1) & (prefix > 1)
            at = np.flatnonzero(use[doc] & (place + g <= np.minimum(prefix * g, n)[doc]))
            key = np.full(len(at), g, np.uint64)
            for k in range(g):
                key = mix(key + value[at + k])
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(node[doc[at]]), pa.array(np.zeros(len(at), bool))],
                                             names=["key", "node", "long_run"])
        # Long runs start at shingles picked by their own hash, so copies with a few changes pick the same ones.
        picked = (mix(value + np.uint64(1)) >> np.uint64(11)) * 2.0 ** -53 * n[doc] < HUB_RUNS
        at = np.flatnonzero(picked & (place + HUB_RUN <= n[doc]) & (prefix > 1)[doc])
        key = np.zeros(len(at), np.uint64)
        for k in range(HUB_RUN):
            key = mix(key + value[at + k])
        yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(node[doc[at]]), pa.array(np.ones(len(at), bool))],
                                         names=["key", "node", "long_run"])


def _run_length(band: int, documents: int, similarity: float) -> int:
    """Shared neighbours to ask for in a size class; sets must be long enough to hold the longer prefix."""
    shortest = (similarity * 0.99) ** (1 - band)
    return 3 if documents > 1_000_000 and shortest * (4 - 3 / similarity) >= 3 else 2


def _shingles(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        value, doc, first, node = _sets(batch.column("text"), size)
        cell = doc * CELLS + (value >> np.uint64(20)).astype(np.int64) % CELLS
        cells = np.minimum(np.bincount(cell, minlength=len(node) * CELLS), 32767).astype(np.int16)
        lists = lambda at, of: pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(of))
        yield pa.RecordBatch.from_arrays(
            [pa.array(node), lists(first, value.view(np.int64)), lists(np.arange(len(node) + 1) * CELLS, cells)],
            names=["node", "shingles", "cells"])


def connected(links: DataFrame, work: str) -> DataFrame:
    """Smallest reachable label of each node of (a, b) links; every step is saved below ``work``."""
    spark = links.sparkSession
    links.select("a", "b").union(links.select("b", "a")).distinct().write.parquet(f"{work}/links")
    links = spark.read.parquet(f"{work}/links")
    labels, step = links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")), 0
    while True:
        labels.write.parquet(f"{work}/labels-{step}")
        labels = spark.read.parquet(f"{work}/labels-{step}")
        near = links.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        far = labels.select(F.col("node").alias("of"), F.col("label").alias("far"))
        new = (labels.join(near, F.col("node") == F.col("a")).join(far, F.col("label") == F.col("of"))
               .select("node", F.least("label", "near", "far").alias("label"), F.col("label").alias("old")))
        if new.where("label < old").isEmpty():
            return labels
        labels, step = new.select("node", "label"), step + 1


def _links(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, work: str, size: int, similarity: float) -> DataFrame:
    """The (a, b) pairs of nodes that are similar, as pairs of their groups; saved below ``work``."""
    spark = docs.sparkSession
    pairs.write.parquet(f"{work}/pairs")
    pairs = spark.read.parquet(f"{work}/pairs")
    wanted = pairs.select("a").union(pairs.select("b")).distinct().join(nodes, F.col("a") == F.col("node")).select("doc_id")
    docs.join(wanted, "doc_id", "left_semi").mapInArrow(partial(_shingles, size=size), "node long, shingles array<long>, cells array<short>") \
        .dropDuplicates(["node"]).write.parquet(f"{work}/shingles")
    shingles = spark.read.parquet(f"{work}/shingles")
    # Sets differ in at least as many shingles as their histograms do; only pairs that pass fetch their sets.
    cells = shingles.select("node", "cells", F.size("shingles").alias("n"))
    differ = F.aggregate(F.zip_with("cells_a", "cells_b", lambda x, y: F.abs(x.cast("int") - y)), F.lit(0), lambda x, y: x + y)
    (pairs.join(cells.toDF("a", "cells_a", "n_a"), "a").join(cells.toDF("b", "cells_b", "n_b"), "b")
     .where(differ <= (F.col("n_a") + F.col("n_b")) * ((1 - similarity) / (1 + similarity)) + 1e-6)
     .select("a", "b").write.parquet(f"{work}/close"))
    pairs = spark.read.parquet(f"{work}/close")
    full = shingles.select("node", "shingles").join(nodes.select("node", "group"), "node")
    both = F.size(F.array_intersect("sh_a", "sh_b"))
    alike = both >= similarity * (F.size("sh_a") + F.size("sh_b") - both) - 1e-6
    return (pairs.join(full.toDF("a", "sh_a", "group_a"), "a").join(full.toDF("b", "sh_b", "group_b"), "b")
            .where(alike).select(F.col("group_a").alias("a"), F.col("group_b").alias("b")))


def _grouped(nodes: DataFrame, links: DataFrame, work: str) -> DataFrame:
    """``nodes`` with linked groups made one, named by its smallest document id; saved below ``work``."""
    labels = connected(links, work).toDF("old", "label")
    nodes.join(labels, F.col("group") == F.col("old"), "left").withColumn("group", F.coalesce("label", "group")) \
        .drop("old", "label").write.parquet(f"{work}/nodes")
    return nodes.sparkSession.read.parquet(f"{work}/nodes")


def similar_documents(docs: DataFrame, work: str, size: int = 3, similarity: float = 0.9) -> DataFrame:
    """``n_shingles`` and ``component_id`` of every (doc_id, text) row.

    Documents link when their shingle sets' Jaccard similarity is at least
    ``similarity``; equal sets are one node throughout.  A text with fewer words
    than ``size`` is one shingle; null and wordless texts link with nothing.
    ``work`` is a new folder that all executors share.
    """
    spark, docs = docs.sparkSession, docs.select("doc_id", "text")
    docs.mapInArrow(partial(_describe, size=size, similarity=similarity),
                    "doc_id long, n_shingles long, node long, band long, sketch array<long>").write.parquet(f"{work}/sets")
    sets = spark.read.parquet(f"{work}/sets")
    # A few hundred size classes at most: they grow with the logarithm of the longest text.
    lengths = {r["band"]: _run_length(r["band"], r["count"], similarity) for r in sets.groupBy("band").count().collect()}
    found = docs.mapInArrow(partial(_keys, size=size, similarity=similarity, runs=lengths), "key long, node long, long_run boolean")
    # Most keys occur in one set only and link nothing; they are never saved.  The upper bits of
    # keys and nodes tell them apart well enough and make the shuffle smaller.
    part, node = F.shiftright("key", 24), F.shiftright("node", 16)
    found.groupBy(part.alias("part")).agg(F.min(node).alias("one"), F.max(node).alias("other")).where("one < other") \
        .select("part").write.parquet(f"{work}/shared-keys")
    found.join(spark.read.parquet(f"{work}/shared-keys"), part == F.col("part"), "left_semi").distinct().write.parquet(f"{work}/keys")
    keys = spark.read.parquet(f"{work}/keys")
    sets.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.min("doc_id").alias("group"), F.first("n_shingles").alias("n"),
        F.first("sketch").alias("sketch")).write.parquet(f"{work}/nodes")
    nodes = spark.read.parquet(f"{work}/nodes")

    # Sets differ in at least as many shingles as their parity sketches differ in bits.
    apart = sum((F.bit_count(F.col("x.sketch")[k].bitwiseXOR(F.col("y.sketch")[k])) for k in range(SKETCH)), F.lit(0))
    near = apart <= (F.col("x.n") + F.col("y.n")) * ((1 - similarity) / (1 + similarity)) + 1e-6
    pair = [F.col("x.node").alias("a"), F.col("y.node").alias("b")]

    runs = keys.where("long_run")
    # Each run has a hub of its own choice, so a document far from one hub still meets others.
    hubs = runs.groupBy("key").agg(F.min_by("node", F.xxhash64("key", "node")).alias("hub"), F.count("*").alias("members")).where("members > 1")
    to_hub = runs.join(hubs, "key").where("node != hub").select(F.col("node").alias("member"), "hub").distinct()
    to_hub = (to_hub.join(nodes.alias("x"), F.col("member") == F.col("x.node"))
              .join(nodes.alias("y"), (F.col("hub") == F.col("y.node")) & near).select(pair))
    # Members of a group share most runs, so they agree on the hubs of least hash.
    least = F.slice(F.array_sort(F.collect_list(F.struct(F.xxhash64("b").alias("order"), "b"))), 1, HUBS)
    to_hub = to_hub.groupBy("a").agg(least.alias("hubs")).select("a", F.explode("hubs.b").alias("b"))
    nodes = _grouped(nodes, _links(to_hub, nodes, docs, f"{work}/hubs", size, similarity), f"{work}/hubs")

    keys = keys.where("not long_run")
    keys.join(nodes, "node").select("key", "node", "group", "n", "sketch").write.parquet(f"{work}/shared")
    keys = spark.read.parquet(f"{work}/shared")
    mixed = keys.groupBy("key").agg(F.min("group").alias("one"), F.max("group").alias("other")).where("one < other")
    keys = keys.join(mixed, "key", "left_semi")
    apart_yet = (F.col("x.key") == F.col("y.key")) & (F.col("x.group") < F.col("y.group")) & near
    rest = keys.alias("x").join(keys.alias("y"), apart_yet).select(pair).distinct()
    nodes = _grouped(nodes, _links(rest, nodes, docs, f"{work}/rest", size, similarity), f"{work}/rest")
    return sets.join(nodes.select("node", "group"), "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("group", "doc_id").alias("component_id"))


def shingle_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"), f"{checkpoint_root(spark)}/similar-{uuid4().hex}")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest id of each group alike in 0.8 of its five-word shingles."""
    work = f"{checkpoint_root(docs.sparkSession)}/similar-{uuid4().hex}"
    first = similar_documents(docs, work, 5, 0.8).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")
