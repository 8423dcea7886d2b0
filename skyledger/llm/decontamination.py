"""Find benchmark questions in documents, also with other numbers, names and units."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.words import LETTER_OR_DIGIT, slices, split_words

WINDOW = 5
UNITS = ["mm", "cm", "m", "km", "g", "kg", "ml", "l", "s", "min", "h", "inches", "feet", "miles", "pounds",
         "meters", "litres", "grams", "seconds", "minutes", "hours", "days", "dollars", "euros", "percent"]
NUMBER, UNIT, NAME = 1, 2, 3
# Texts are read three times: as plain words, without numbers and units, and without names as well.
LEVELS = (0, UNIT, NAME)
PART_CHARS = 8_000_000  # benchmark text whose windows are sent to every task; more is matched in several passes
MAX_PAIRS = 4_000_000   # pairs of a document's and an item's window held at once, unless one document has more


def _lower(text: pa.Array) -> pa.Array:
    """Lower-cased text in any alphabet, with invalid bytes left as they are."""
    try:
        return pc.utf8_lower(text)
    except pa.ArrowInvalid:
        return pa.array([b and b.decode("utf-8", "surrogateescape").lower().encode("utf-8", "surrogateescape")
                         for b in text.cast(pa.binary()).to_pylist()], pa.binary())


class Reading:
    """The words of some texts, their kinds, and their windows at each level."""

    def __init__(self, text: pa.Array):
        w = self.words = split_words(text, LETTER_OR_DIGIT)
        self.raw = split_words(_lower(text), LETTER_OR_DIGIT).hashes(lower=False)
        units = split_words(pa.array([" ".join(UNITS)]), LETTER_OR_DIGIT).hashes()
        digits = np.concatenate([[0], np.cumsum((w.data >= 48) & (w.data <= 57))])
        number = digits[w.end] > digits[w.start]
        # A capital inside a sentence starts a name: the word before ends one space earlier.
        capital = (w.data[w.start] >= 65) & (w.data[w.start] <= 90)
        inside = np.zeros(len(self.raw), bool)
        inside[1:] = (w.start[1:] == w.end[:-1] + 1) & (w.doc[1:] == w.doc[:-1])
        after = np.zeros(len(self.raw), bool)
        after[1:] = number[:-1] & (w.doc[1:] == w.doc[:-1])
        self.kind = np.where(number, NUMBER, np.where(np.isin(self.raw, units) & after, UNIT, np.where(capital & inside, NAME, 0)))
        # Runs such as 1,200 or Mary Ann are one value.
        same = np.zeros(len(self.raw), bool)
        same[1:] = inside[1:] & (self.kind[1:] == self.kind[:-1])
        point = np.isin(w.data[w.start - 1], [ord("."), ord(",")])
        self.more = same & ((self.kind == NAME) | (self.kind == NUMBER) & point)
        self.token = np.cumsum(~(self.more & (self.kind == NUMBER)))
        head = np.flatnonzero(~self.more)
        run = np.cumsum(~self.more) - 1
        weight = (2 * (np.arange(len(run)) - head[run]) + 1).astype(np.uint64)
        self.value = np.add.reduceat(self.raw * weight, head)[run] if len(run) else self.raw

    def windows(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of every window, with kinds up to ``level`` as placeholders."""
        replaced = (self.kind > 0) & (self.kind <= level)
        head = np.flatnonzero(~(self.more & replaced))
        doc = self.words.doc[head]
        value, _ = replace(self.words, doc=doc).windows(np.where(replaced, self.kind.astype(np.uint64), self.raw)[head], WINDOW)
        return value, head[:max(0, len(doc) - WINDOW + 1)][doc[:max(0, len(doc) - WINDOW + 1)] == doc[WINDOW - 1:]]


@dataclass
class Index:
    """Windows of benchmark items, sorted by hash."""

    ids: pa.Array
    sizes: np.ndarray   # windows of each item
    value: np.ndarray
    item: np.ndarray
    place: np.ndarray   # where the window starts
    token: np.ndarray   # the same, with runs of numbers as one word
    kind: np.ndarray    # kind of its first word
    slot: np.ndarray    # and the hash of that word's run
    maybe: np.ndarray   # whether any window has these low bits


def _index(items: pa.Table) -> Index:
    text = items.column("text").combine_chunks()
    r = Reading(text)
    found = [r.windows(level) for level in LEVELS]
    # An item's windows start where they do with all placeholders, or with fewer if it is too short for that.
    starts, sized = np.zeros(len(r.raw), bool), np.zeros(len(text), bool)
    for _, at in reversed(found):
        at = at[~sized[r.words.doc[at]]]
        starts[at] = sized[r.words.doc[at]] = True
    found = [(value[starts[at]], at[starts[at]]) for value, at in found]
    # Windows without placeholders are the same at every level.
    value, place = np.unique(np.stack([np.concatenate([v for v, _ in found]), np.concatenate([p for _, p in found]).astype(np.uint64)]), axis=1)
    place = place.astype(np.int64)
    maybe = np.zeros(1 << 24, bool)
    maybe[value & np.uint64(len(maybe) - 1)] = True
    return Index(items.column("item_id").combine_chunks(), np.bincount(r.words.doc[starts], minlength=len(text)),
                 value, r.words.doc[place], place, r.token[place], r.kind[place], r.value[place], maybe)


def _agree(slot: np.ndarray, value: np.ndarray) -> bool:
    """Whether at least half of the benchmark's values were always replaced by the same value."""
    pairs = np.unique(np.stack([slot, value]), axis=1)
    return np.mean(np.unique(pairs[0], return_counts=True)[1] > 1) <= 0.5


def _holds(at: np.ndarray, place: np.ndarray, slot: np.ndarray, value: np.ndarray, least: float, size: int) -> bool:
    """Whether windows that cover an item belong together.

    They do if all of them agree, if enough of them hold the item's own values,
    or if one passage has enough that agree: a document may hold an item in
    several variants, each with values of its own.
    """
    if _agree(slot, value) or len(np.unique(place[slot == value])) >= least:
        return True
    shift = at - place
    order = np.argsort(shift, kind="stable")
    shift, place, slot, value = shift[order], place[order], slot[order], value[order]
    # Inserted words move the rest of a passage, by less than the next variant is away.
    starts = np.unique(shift)
    for low, high in zip(np.searchsorted(shift, starts), np.searchsorted(shift, starts + size // 2, "right")):
        if high - low >= least:
            places, first = np.unique(place[low:high], return_index=True)
            if len(places) >= least and _agree(slot[low:high][first], value[low:high][first]):
                return True
    return False


def _leaks(batch: pa.RecordBatch, index: Index, coverage: float) -> Iterator[pa.RecordBatch]:
    r, hits = Reading(batch.column("text")), []
    for level in LEVELS:
        value, at = r.windows(level)
        known = np.flatnonzero(index.maybe[value & np.uint64(len(index.maybe) - 1)])
        value, at = value[known], at[known]
        low = np.searchsorted(index.value, value)
        hits.append((at, low, np.searchsorted(index.value, value, "right") - low, np.full(len(at), level)))
    at, low, n, level = map(np.concatenate, zip(*hits))
    if n.sum() > MAX_PAIRS and batch.num_rows > 1:
        half = batch.num_rows // 2
        yield from _leaks(batch.slice(0, half), index, coverage)
        yield from _leaks(batch.slice(half), index, coverage)
        return
    row = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
    at, level = np.repeat(at, n), np.repeat(level, n)
    doc, item, place = r.words.doc[at], index.item[row], index.place[row]
    order = np.lexsort((level, at, place, item, doc))
    row, at, level, doc, item, place = (x[order] for x in (row, at, level, doc, item, place))
    # A window found at several levels counts once, at the plainest.
    new = np.ones(len(row), bool)
    new[1:] = (at[1:] != at[:-1]) | (place[1:] != place[:-1])
    row, at, level, doc, item, place = (x[new] for x in (row, at, level, doc, item, place))
    kind = index.kind[row]
    slot = np.where(kind > 0, index.slot[row], np.uint64(0))
    value = np.where((kind > 0) & (kind <= level), r.value[at], slot)
    pair, other = np.ones((2, len(row)), bool)
    pair[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1])
    other[1:] = pair[1:] | (place[1:] != place[:-1])
    start = np.flatnonzero(pair)
    share = np.add.reduceat(other, start, dtype=np.int64) / index.sizes[item[start]] if len(start) else np.zeros(0)
    kept = []
    for k in np.flatnonzero(share >= coverage).tolist():
        own, size = slice(start[k], start[k + 1] if k + 1 < len(start) else None), index.sizes[item[start[k]]]
        if _holds(r.token[at[own]], index.token[row[own]], slot[own], value[own], coverage * size - 1e-9, size):
            kept.append(k)
    yield pa.RecordBatch.from_arrays(
        [batch.column("doc_id").take(pa.array(doc[start[kept]], pa.int64())), index.ids.take(pa.array(item[start[kept]], pa.int64())),
         pa.array(share[kept], pa.float64())], names=["doc_id", "item_id", "coverage"])


def _match(batches: Iterator[pa.RecordBatch], index: Index, coverage: float) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        yield from _leaks(batch, index, coverage)


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8) -> DataFrame:
    """(doc_id, item_id, coverage) where a document holds ``coverage`` of an item's windows.

    A window is found by its plain lower-cased words or with placeholders for
    runs of numbers, units and runs of names.  Within a passage a benchmark value must always
    have been replaced by the same value; half of the replaced ones may disagree
    before the match is dropped.  Items of fewer than five words, and null texts, match nothing.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    parts = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARS
    found = [docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_match, index=_index(items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == k).toArrow()), coverage=coverage),
        "doc_id long, item_id long, coverage double") for k in range(parts)]
    return reduce(DataFrame.union, found)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the share of it that was found."""
    return contaminated(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    return docs.join(contaminated(docs, benchmark).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
