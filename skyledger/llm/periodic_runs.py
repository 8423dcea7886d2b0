"""Passages that repeat one stretch of words over and over, and texts without the repeats.

A run of period p is a stretch in which every word equals the one p words on.
Documents are cut into overlapping tiles for each octave of periods, each as
wide as its periods need.  Every tile is solved alone: from boundaries that lie
one octave apart it finds, for all periods of the octave, how far the words on
both sides agree with those one period later.  The pieces are then shuffled by
document and period and joined where tiles cut them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.words import mix, slices, split_words

TILE_WORDS = 4096       # width of the smallest tiles, which serve all octaves of short periods
REPEATS = 4             # a run is at least this many periods long
SHORTEST = 6            # and at least this many words
_ODD = np.uint64(0x9E3779B97F4A7C15)
PIECE_SCHEMA = "doc_id long, text_key long, period long, start long, stop long"
RUN_TYPE = "array<struct<start: long, length: long, period: long>>"


def tiles(first: np.ndarray, width: int, overlap: int, at_least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and text of overlapping tiles of all texts with ``at_least`` words."""
    size = np.diff(first)
    count = np.where(size >= at_least, -(-size // width), 0)
    doc = np.repeat(np.arange(len(size)), count)
    number = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
    start = first[doc] + number * width
    return start, np.minimum(start + width + overlap, first[doc + 1]), doc


class Stretches:
    """Hashes of all stretches of 1, 2, 4, ... words, and how far two places agree."""

    def __init__(self, words: np.ndarray):
        self.by_octave = [words]

    def of(self, octave: int) -> np.ndarray:
        while len(self.by_octave) <= octave:
            h, step = self.by_octave[-1], 1 << (len(self.by_octave) - 1)
            longer = h * _ODD
            longer[:max(len(h) - step, 0)] += h[step:]
            self.by_octave.append(mix(longer))
        return self.by_octave[octave]

    def agree_after(self, a: np.ndarray, b: np.ndarray, stop: np.ndarray, octave: int) -> np.ndarray:
        """Number of equal words from ``a`` and ``b`` on, below 2**octave; ``b`` stays before ``stop``."""
        n = np.zeros(len(a), np.int64)
        for k in reversed(range(octave)):
            inside = b + n + (1 << k) <= stop
            h, i = self.of(k), np.where(inside, n, 0)
            n[inside & (h[np.minimum(a + i, len(h) - 1)] == h[np.minimum(b + i, len(h) - 1)])] += 1 << k
        return n

    def agree_before(self, a: np.ndarray, b: np.ndarray, start: np.ndarray, octave: int) -> np.ndarray:
        """Number of equal words up to ``a`` and ``b``, below 2**octave; ``a`` stays behind ``start``."""
        n = np.zeros(len(a), np.int64)
        for k in reversed(range(octave)):
            back = n + (1 << k)
            inside = a - back >= start
            h, i = self.of(k), np.where(inside, back, 0)
            n[inside & (h[np.minimum(a - i, len(h) - 1)] == h[np.minimum(b - i, len(h) - 1)])] += 1 << k
        return n


def solve(stretches: Stretches, start: np.ndarray, stop: np.ndarray, octave: int, first: np.ndarray,
          doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tile, period, start and stop of all places of the tiles where words equal those a period later.

    Boundaries lie every 2**octave words.  A run holds a whole step between two
    of them, so equal steps find it.  Pieces that end inside their tile and are
    too short for a run are left out.
    """
    step, size = 1 << octave, stop - start
    tile = np.repeat(np.arange(len(start)), size)
    inside = np.arange(len(tile)) - np.repeat(np.cumsum(size) - size, size)
    later = start[tile] + inside
    h = stretches.of(octave)
    boundary = later - (inside & (step - 1)) - step
    found = np.flatnonzero((inside >= step) & (later + step <= stop[tile]) & (h[later] == h[np.maximum(boundary, 0)]))
    tile, boundary, later = tile[found], boundary[found], later[found]
    period = later - boundary
    begin = boundary - stretches.agree_before(boundary, later, start[tile], octave)
    end = boundary + step + stretches.agree_after(boundary + step, later + step, stop[tile], octave)
    order = np.lexsort((begin, period, tile))
    tile, period, begin, end = tile[order], period[order], begin[order], end[order]
    new = np.ones(len(tile), bool)
    new[1:] = (tile[1:] != tile[:-1]) | (period[1:] != period[:-1]) | (begin[1:] > end[:-1])
    last = np.roll(new, -1)
    tile, period, begin, end = tile[new], period[new], begin[new], end[last]
    open_left = (begin == start[tile]) & (begin > first[doc[tile]])
    open_right = (end + period == stop[tile]) & (stop[tile] < first[doc[tile] + 1])
    long_enough = end - begin + period >= np.maximum(SHORTEST, REPEATS * period)
    keep = open_left | open_right | long_enough
    return tile[keep], period[keep], begin[keep], end[keep]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = split_words(batch.column("text"))
        first, longest = words.first, int(words.counts.max(initial=0))
        stretches, octave, width = Stretches(words.hashes(lower=False)), 0, TILE_WORDS
        while REPEATS << octave <= max(longest, SHORTEST - 1):
            width = max(TILE_WORDS, 16 << octave)
            start, stop, doc = tiles(first, width, 4 << octave, max(SHORTEST, REPEATS << octave))
            tile, period, begin, end = solve(stretches, start, stop, octave, first, doc)
            doc = doc[tile]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(doc)) for c in ("doc_id", "text_key")), pa.array(period),
                 pa.array(begin - first[doc]), pa.array(end - first[doc])],
                ["doc_id", "text_key", "period", "start", "stop"])
            octave += 1


def with_text_key(docs: DataFrame) -> DataFrame:
    """Rows are known by id and text, so a null or repeated id mixes no texts."""
    return docs.select("doc_id", "text").withColumn("text_key", F.xxhash64("text"))


def join_pieces(pieces: DataFrame) -> DataFrame:
    """Whole runs from the pieces that tiles found, which touch or overlap where a tile ended."""
    row, series = ["doc_id", "text_key"], ["doc_id", "text_key", "period"]
    in_order = Window.partitionBy(*series).orderBy("start", "stop")
    before = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    joined = (
        pieces.withColumn("new", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*series, "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .withColumn("length", F.col("stop") - F.col("start") + F.col("period"))
        .where(F.col("length") >= F.greatest(F.lit(SHORTEST), REPEATS * F.col("period")))
    )
    # The same stretch also repeats with every multiple of its period.
    return joined.groupBy(*row, "start", "length").agg(F.min("period").alias("period"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """All runs of each document: ``doc_id``, ``text_key``, ``start``, ``length`` and smallest ``period``.

    Words are separated by white space and numbered from 0.  A run is at least
    six words and four periods long, and no neighbouring word continues it.
    Null, empty and shorter texts have none; repeated rows count once.
    """
    return join_pieces(with_text_key(docs).mapInArrow(_pieces, PIECE_SCHEMA))


def _collapse(batches: Iterator[pa.RecordBatch], words_column: str) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words, runs = split_words(batch.column("text")), batch.column("runs")
        doc = np.repeat(np.arange(batch.num_rows), runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        start, length, period = (runs.flatten().field(c).to_numpy() for c in ("start", "length", "period"))
        n = len(words.start)
        repeated = np.zeros(n + 1, np.int64)
        np.add.at(repeated, words.first[doc] + start + period, 1)
        np.add.at(repeated, words.first[doc] + start + length, -1)
        kept = np.flatnonzero(np.cumsum(repeated[:n]) == 0)
        # Each kept word stays with the one space behind it, but for the last word of a text.
        more = np.zeros(len(kept), bool)
        more[:-1] = words.doc[kept[1:]] == words.doc[kept[:-1]]
        data = np.append(words.data, np.uint8(0))
        data[words.end[kept[more]]] = ord(" ")
        size = words.end[kept] - words.start[kept] + more
        ends = np.concatenate([[0], np.cumsum(size)])
        data = data[np.repeat(words.start[kept] - ends[:-1], size) + np.arange(ends[-1])]
        offsets = ends[np.searchsorted(kept, words.first)]
        text = pa.LargeStringArray.from_buffers(batch.num_rows, pa.py_buffer(offsets), pa.py_buffer(data))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(words.counts), runs, text.cast(pa.string())],
            ["doc_id", words_column, "runs", "text"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each row's ``doc_id``, ``n_words``, ``runs`` by start and period, and ``text`` without repeats.

    Of each run the first period stays.  Words are joined by single spaces; a
    null text is empty.  Other columns are not returned.
    """
    runs = periodic_runs(docs).groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))
    runs = runs.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "runs")
    rows = with_text_key(docs)
    joined = rows.join(runs, rows.doc_id.eqNullSafe(runs._id) & (F.col("text_key") == F.col("_key")), "left")
    return joined.select("doc_id", "text", F.coalesce("runs", F.array().cast(RUN_TYPE)).alias("runs")).mapInArrow(
        partial(_collapse, words_column="n_words"), f"doc_id long, n_words long, runs {RUN_TYPE}, text string")
