"""Words, word hashes and word windows of whole Arrow columns of text.

The helpers work on the UTF-8 bytes of many documents at once, so a task spends
its time in numpy and not in a Python loop over words.  Words are runs of bytes
that a 256-entry table marks as word bytes; bytes of multi-byte characters are
always word bytes, so no character is ever cut.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Text bytes worked on at once; temporaries take about forty times as much.
SLICE_BYTES = 2 << 20

# Words end at the ASCII white space characters.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

# Words of letters and digits: every other ASCII character separates.
LETTER_OR_DIGIT = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
_powers = {"base": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base or of its inverse, modulo 2**64."""
    if len(_powers[kind]) < n:
        steps = np.full(max(n, SLICE_BYTES), _BASE if kind == "base" else _BASE_INVERSE)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


@dataclass
class Words:
    """The words of ``n_docs`` texts, in order; ``doc`` holds each word's text."""

    data: np.ndarray      # bytes of all texts
    offsets: np.ndarray   # where each text starts in data, and the end
    start: np.ndarray     # first byte of each word
    end: np.ndarray       # byte after each word
    doc: np.ndarray       # index of the text a word belongs to
    first: np.ndarray     # index of each text's first word, and the number of words

    @property
    def n_docs(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, lower: bool = True) -> np.ndarray:
        """A 64-bit hash of each word's bytes, with A-Z lower-cased on request."""
        data = LOWER[self.data] if lower else self.data
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _power("base", len(data)), out=sums[1:])
        return mix((sums[self.end] - sums[self.start]) * _power("inverse", len(data) + 1)[self.start])

    def windows(self, hashes: np.ndarray, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hash and text of every run of ``size`` words of one text.

        With ``short``, a text with fewer words counts as one run of all of them.
        """
        n = len(hashes) - size + 1
        if n > 0:
            value = np.zeros(n, np.uint64)
            for k in range(size):
                value = (value + hashes[k:n + k]) * _BASE
            inside = self.doc[:n] == self.doc[size - 1:]
            value, doc = mix(value[inside]), self.doc[:n][inside]
        else:
            value, doc = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        if not short:
            return value, doc
        few = np.flatnonzero((self.counts > 0) & (self.counts < size))
        whole = np.zeros(len(few), np.uint64)
        for k in range(size - 1):
            more = self.counts[few] > k
            whole[more] = (whole[more] + hashes[self.first[few[more]] + k]) * _BASE
        value = np.concatenate([value, mix(whole + self.counts[few].astype(np.uint64))])
        doc = np.concatenate([doc, few])
        order = np.argsort(doc, kind="stable")
        return value[order], doc[order]


def text_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and each row's offset in them; null is empty."""
    array = text.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[array.offset:array.offset + len(array) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_hashes(text: pa.Array) -> np.ndarray:
    """A 64-bit hash of each whole text's bytes."""
    data, offsets = text_bytes(text)
    every = np.arange(len(offsets))
    return Words(data, offsets, offsets[:-1], offsets[1:], every[:-1], every).hashes(lower=False)


def split_words(text: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """Find the words of every text; a word never spans two texts."""
    data, offsets = text_bytes(text)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word_bytes[data]
    new_text = np.zeros(len(data) + 1, bool)
    new_text[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    start = np.flatnonzero(inside & (new_text | ~before))
    end = np.flatnonzero(before & (new_text | ~inside))
    first = np.searchsorted(start, offsets)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(data, offsets, start, end, doc, first)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, one row at least."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to
