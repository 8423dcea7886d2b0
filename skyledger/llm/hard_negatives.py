"""Hard negatives of anchor vectors: rows of other labels that score just below a positive.

Vectors are ordered along a Hilbert curve and saved as Parquet blocks of
neighbours.  A zone map holds the least and greatest value of each dimension in
each block.  From these, interval arithmetic bounds the scores that a block can
hold for an anchor, and only the blocks that may reach one of the anchor's score
windows are read for it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.session import checkpoint_root

SCALE = 256             # vectors are scored as whole numbers: floor(SCALE * component)
POSITIVES, NEGATIVES = 5, 3
BLOCK_ROWS = 16_384     # rows of a block, more where there would be more than MAX_BLOCKS
MAX_BLOCKS = 16_384     # so that the zone map of any table is small
GROUP_ANCHORS = 65_536  # anchors, about, that one task compares with a block
CURVE_DIMENSIONS, CURVE_BITS = 10, 6
COMPARED = 4 << 20      # scores worked on at once
VECTOR = "block long, vec_id long, label int, vector binary, anchor boolean, floor double"
RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
          "negative_score long")


def usable_vectors(batch: pa.RecordBatch, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Rows that take part, and their whole-number vectors, filled up with zeros to ``width``.

    A null id, label or vector, or a component that is null or not finite, rules a row out.
    """
    lists = batch.column("embedding")
    size = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(size)), size)
    good = np.bincount(row[~np.isfinite(flat)], minlength=len(size)) == 0
    for name in ("vec_id", "label", "embedding"):
        good &= batch.column(name).is_valid().to_numpy(zero_copy_only=False)
    width = int(size.max(initial=0)) if width is None else width
    out = np.zeros((len(size), width))
    use = good[row]
    place = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    out[row[use], place[use]] = np.floor(SCALE * flat[use])
    return np.flatnonzero(good), out[good]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, v = usable_vectors(batch)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(v.shape[1])), pa.array(np.full(v.shape[1], len(rows))), pa.array(v.sum(0)),
             pa.array((v * v).sum(0)), pa.array(np.abs(v).max(0, initial=0))], ["dimension", "n", "s", "ss", "most"])


def hilbert_order(levels: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of small whole numbers on the Hilbert curve (Skilling's transform)."""
    x = levels.T.astype(np.int64)
    for q in (1 << k for k in range(bits - 1, 0, -1)):
        for axis in x:
            high = (axis & q) > 0
            swap = np.where(high, 0, (x[0] ^ axis) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            axis ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    flip = np.zeros(x.shape[1], np.int64)
    for q in (1 << k for k in range(bits - 1, 0, -1)):
        flip ^= np.where(x[-1] & q, q - 1, 0)
    order = np.zeros(x.shape[1], np.int64)
    for k in range(bits - 1, -1, -1):
        for axis in x:
            order = order << 1 | ((axis ^ flip) >> k & 1)
    return order


def _place(batches: Iterator[pa.RecordBatch], width: int, axes: np.ndarray, low: np.ndarray, step: np.ndarray,
           kind: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, v = usable_vectors(batch, width)
        levels = np.clip((v[:, axes] - low) / step, 0, (1 << CURVE_BITS) - 1)
        kept = batch.take(pa.array(rows))
        yield pa.RecordBatch.from_arrays(
            [pa.array(hilbert_order(levels, CURVE_BITS)), kept.column("vec_id"), kept.column("label"),
             pa.array([r.tobytes() for r in v.astype(kind)], pa.binary()), kept.column("anchor")],
            ["place", "vec_id", "label", "vector", "anchor"])


def matrix(vectors: pa.Array, kind: str, width: int) -> np.ndarray:
    """Vectors as rows of numbers that hold every inner product of two of them exactly."""
    v = np.frombuffer(b"".join(vectors.to_pylist()), kind).reshape(len(vectors), width)
    return v.astype(np.float32 if kind == "<i2" else np.float64)


def best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and rank from 0 of each row's ``k`` greatest finite scores; ties by column."""
    least = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), -np.inf)
    row, column = np.nonzero((scores >= least[:, None]) & np.isfinite(scores))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < k], column[rank < k], rank[rank < k]


def _block(batches: Iterator[pa.RecordBatch], size: int, kind: str, width: int) -> Iterator[pa.RecordBatch]:
    """Number the blocks, and find a score that each anchor's last positive reaches at least."""
    before = TaskContext.get().partitionId() << 32
    n = 0
    for batch in batches:
        block = before + (n + np.arange(batch.num_rows)) // size
        n += batch.num_rows
        v, label, vec_id = (matrix(batch.column("vector"), kind, width), batch.column("label").to_numpy(),
                            batch.column("vec_id").to_numpy())
        floor = np.full(batch.num_rows, -np.inf)
        anchors = np.flatnonzero(batch.column("anchor").to_numpy(zero_copy_only=False))
        for part in np.array_split(anchors, 1 + len(anchors) * len(v) // COMPARED):
            scores = v[part] @ v.T
            scores[(label[part, None] != label) | (vec_id[part, None] == vec_id)] = -np.inf
            if len(v) >= POSITIVES:
                floor[part] = np.partition(scores, -POSITIVES, axis=1)[:, -POSITIVES]
        yield pa.RecordBatch.from_arrays(
            [pa.array(block), *(batch.column(c) for c in ("vec_id", "label", "vector", "anchor")), pa.array(floor)],
            ["block", "vec_id", "label", "vector", "anchor", "floor"])


def _zones(batches: Iterator[pa.RecordBatch], kind: str, width: int) -> Iterator[pa.RecordBatch]:
    """Least and greatest value of each dimension for each block, or part of one, of this task."""
    zones: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        v, block = matrix(batch.column("vector"), kind, width), batch.column("block").to_numpy()
        for b in np.unique(block).tolist():
            low, high = v[block == b].min(0), v[block == b].max(0)
            old = zones.get(b, (low, high))
            zones[b] = np.minimum(low, old[0]), np.maximum(high, old[1])
    raw = [pa.array([z[k].astype(kind).tobytes() for z in zones.values()], pa.binary()) for k in (0, 1)]
    yield pa.RecordBatch.from_arrays([pa.array(list(zones), pa.int64()), *raw], ["block", "low", "high"])


class Blocks:
    """Saved blocks of one table of vectors, with their zone map."""

    def __init__(self, vectors: DataFrame):
        spark = vectors.sparkSession
        rows = vectors.select("vec_id", "label", "embedding", "anchor")
        stats = rows.mapInArrow(_measure, "dimension long, n long, s double, ss double, most double").groupBy(
            "dimension").agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("ss").alias("ss"),
                             F.max("most").alias("most")).orderBy("dimension").collect()
        n, s, ss, most = (np.array([r[c] for r in stats], float) for c in ("n", "s", "ss", "most"))
        self.width, self.n = max(len(stats), 1), int(n.max(initial=0))
        if self.width * most.max(initial=0) ** 2 >= 2.0 ** 53:
            raise ValueError("vectors are too long for exact scores; scale them down first")
        # Single precision holds sums below 2**24 exactly.
        self.kind = "<i2" if self.width * most.max(initial=0) ** 2 < 2 ** 24 else "<i4"
        self.path = f"{checkpoint_root(spark)}/vector-blocks-{uuid4().hex}"
        mean = s / np.maximum(n, 1)
        spread = np.sqrt(np.maximum(ss / np.maximum(n, 1) - mean ** 2, 0)) if len(n) else np.zeros(1)
        mean = mean if len(n) else np.zeros(1)
        axes = np.argsort(-spread)[:CURVE_DIMENSIONS]
        step = np.maximum(4 * spread[axes] / (1 << CURVE_BITS), 1e-9)
        placed = rows.mapInArrow(
            partial(_place, width=self.width, axes=axes, low=mean[axes] - 2 * spread[axes], step=step, kind=self.kind),
            "place long, vec_id long, label int, vector binary, anchor boolean")
        size = max(BLOCK_ROWS, -(-self.n // MAX_BLOCKS))
        in_order = placed.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id")
        in_order.mapInArrow(partial(_block, size=size, kind=self.kind, width=self.width), VECTOR).write.parquet(self.path)
        self.rows = spark.read.schema(VECTOR).parquet(self.path)
        zones = self.rows.select("block", "vector").mapInArrow(
            partial(_zones, kind=self.kind, width=self.width), "block long, low binary, high binary").collect()
        self.block = np.array([z["block"] for z in zones], np.int64)
        self.low, self.high = (
            np.frombuffer(b"".join(z[c] for z in zones), self.kind).reshape(-1, self.width).astype(float)
            for c in ("low", "high"))


def _choose(batches: Iterator[pa.RecordBatch], kind: str, width: int, groups: int, block: np.ndarray, low: np.ndarray,
            high: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each anchor and block that may hold scores inside one of its windows."""
    for batch in batches:
        windows = [np.array(batch.column(c).to_pylist(), float).reshape(batch.num_rows, -1) for c in ("least", "most")]
        v = matrix(batch.column("vector"), kind, width).astype(float)
        for begin in range(0, batch.num_rows, 256):
            part = slice(begin, begin + 256)
            up, down = np.maximum(v[part], 0), np.minimum(v[part], 0)
            upper, lower = up @ high.T + down @ low.T, up @ low.T + down @ high.T
            reached = np.zeros(upper.shape, bool)
            for least, most in zip(windows[0][part].T, windows[1][part].T):
                reached |= (upper >= least[:, None]) & (lower <= most[:, None])
            row, zone = np.nonzero(reached)
            # A block may have several zones, one for each task that read a part of it.
            pairs = np.unique(np.stack([row + begin, block[zone]]), axis=1)
            chosen = batch.take(pa.array(pairs[0]))
            group = chosen.column("anchor_id").to_numpy() % groups
            yield pa.RecordBatch.from_arrays([pa.array(pairs[1]), pa.array(group), *chosen.columns],
                                             ["block", "group", *chosen.schema.names])


def _compare(anchors: pa.Table, rows: pa.Table, kind: str, width: int, same_label: bool, k: int) -> pa.Table:
    """The ``k`` best rows of one block in each window of each anchor."""
    rows = rows.sort_by("vec_id").combine_chunks()
    found = [pa.table({c: pa.array([], pa.int64()) for c in ("anchor_id", "slot", "vec_id", "score")})]
    step = max(1, COMPARED // max(len(rows), 1))
    if len(anchors) and len(rows):
        v, label = matrix(rows["vector"], kind, width), rows["label"].to_numpy()
        vec_id = rows["vec_id"].to_numpy()
        for begin in range(0, len(anchors), step):
            a = anchors.slice(begin, step)
            anchor_id = a["anchor_id"].to_numpy()
            scores = matrix(a["vector"], kind, width) @ v.T
            same = a["label"].to_numpy()[:, None] == label
            scores[(same != same_label) | (anchor_id[:, None] == vec_id)] = -np.inf
            least, most = (np.array(a[c].to_pylist(), scores.dtype).reshape(len(a), -1) for c in ("least", "most"))
            for slot in range(least.shape[1]):
                inside = (scores >= least[:, slot, None]) & (scores <= most[:, slot, None])
                row, column, _ = best(np.where(inside, scores, -np.inf), k)
                found.append(pa.table({
                    "anchor_id": anchor_id[row], "slot": np.full(len(row), slot), "vec_id": vec_id[column],
                    "score": scores[row, column].astype(np.int64)}))
    return pa.concat_tables(found)


def search(blocks: Blocks, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows of the same or of other labels in each score window of each anchor.

    ``anchors`` holds ``anchor_id``, ``label``, ``vector`` and the windows' bounds
    as arrays ``least`` and ``most``.  The result has ``slot`` (the window, from
    0) and ``place`` (from 1); ties go to the smaller id.
    """
    shape = {"kind": blocks.kind, "width": blocks.width}
    groups = -(-blocks.n // GROUP_ANCHORS)
    chosen = anchors.select("anchor_id", "label", "vector", "least", "most").mapInArrow(
        partial(_choose, groups=groups, block=blocks.block, low=blocks.low, high=blocks.high, **shape),
        "block long, group long, anchor_id long, label int, vector binary, least array<double>, most array<double>")
    needed = chosen.select(F.col("block").alias("of_block"), F.col("group").alias("of_group")).distinct()
    read = blocks.rows.select("block", "vec_id", "label", "vector").join(needed, F.col("block") == F.col("of_block"))
    found = chosen.groupBy("block", "group").cogroup(read.groupBy("of_block", "of_group")).applyInArrow(
        lambda a, r: _compare(a, r, same_label=same_label, k=k, **shape),
        "anchor_id long, slot long, vec_id long, score long")
    in_order = "row_number() over (partition by anchor_id, slot order by score desc, vec_id)"
    return found.withColumn("place", F.expr(in_order)).where(F.col("place") <= k)


def hard_negatives(vectors: DataFrame, anchor: Column, least: int = 50, most: int = 95) -> DataFrame:
    """For each anchor and each of its five best positives, three hard negatives.

    ``vectors`` holds ``vec_id``, ``label`` and ``embedding``; other columns are
    ignored.  ``anchor`` says which rows are anchors.  A positive has the
    anchor's label; a hard negative has another one and scores ``least`` to
    ``most`` percent of the positive.  Scores are inner products of whole
    numbers.  Rows with a null id or label, or an unusable vector, take no part;
    shorter vectors are filled up with zeros; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    blocks = Blocks(vectors.withColumn("anchor", F.coalesce(anchor, F.lit(False))))
    if not blocks.n:
        return spark.createDataFrame([], RESULT)
    anchors = blocks.rows.where("anchor").select(F.col("vec_id").alias("anchor_id"), "label", "vector", "floor")
    nearest = anchors.withColumn("least", F.array("floor")).withColumn("most", F.array(F.lit(math.inf)))
    saved = f"{blocks.path}-positives"
    search(blocks, nearest, True, POSITIVES).write.parquet(saved)
    positives = spark.read.parquet(saved).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), "place")
    windows = positives.groupBy("anchor_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "positive_score"))).alias("p")).select(
        "anchor_id", *(_padded(F.col("p.positive_score"), percent, up).alias(name)
                       for name, percent, up in (("least", least, True), ("most", most, False))))
    found = search(blocks, anchors.join(windows, "anchor_id"), False, NEGATIVES).select(
        "anchor_id", (F.col("slot") + 1).alias("slot"), F.col("place").cast("int").alias("rank"),
        F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(positives.withColumnRenamed("place", "slot"), ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _padded(scores: Column, percent: int, up: bool) -> Column:
    """Whole-number bounds of an anchor's windows; windows that an anchor lacks are empty."""
    bound = F.transform(scores, lambda s: (F.ceil if up else F.floor)(s * percent / 100).cast("double"))
    return F.slice(F.concat(bound, F.array_repeat(F.lit(math.inf if up else -math.inf), POSITIVES)), 1, POSITIVES)
