"""Adaptive context-mixing range coder for token ids.

A block is cut into lanes that are coded side by side, one id of every lane per
step, with one model that all lanes share.  The model mixes an order-2 and an
order-1 prediction of the next id with order-0 frequencies; the share of each
follows how often predictions of the same confidence came true.  It starts
empty in every block, so any block can be read alone.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TID2"
_HEAD = struct.Struct("<4sIIQI")  # magic, lanes, documents, ids, vocabulary
_BITS = 20                        # order-0 frequencies add up to 2**20
_SHARES = 256
_CONTEXTS = 1 << 18
_U = np.uint64
_WORD = _U(32)


class _Model:
    """What all lanes have seen.  A context's slot holds the id it predicts, times 8, and how far that is trusted."""

    def __init__(self, vocabulary: int, lanes: int):
        self.vocabulary = vocabulary
        self.counts = np.zeros(vocabulary, np.int64)
        self.uncounted: list[np.ndarray] = []
        self.renewal = 0
        self.slots = [np.zeros(vocabulary, np.int32), np.zeros(_CONTEXTS, np.int32)]
        self.right = np.full((2, 8), 0.2)
        self.tried = np.ones((2, 8))
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.step = 0

    def predict(self, n: int) -> None:
        """Predictions for the next id of the first ``n`` lanes."""
        # Frequencies change ever more slowly, so they are renewed after each quarter more.
        if self.step >= self.renewal:
            if self.uncounted:
                self.counts += np.bincount(np.concatenate(self.uncounted), minlength=self.vocabulary)
                self.uncounted.clear()
            self.renewal = self.step + 1 + self.step // 4
            total = max(1, self.counts.sum())
            sums = np.concatenate([[0], np.cumsum(self.counts)])
            ends = sums * ((1 << _BITS) - self.vocabulary) // total + np.arange(self.vocabulary + 1)
            ends[-1] = 1 << _BITS
            self.cumulative, self.frequency = ends[:-1].astype(np.int32), np.diff(ends).astype(np.int32)
        if self._samples() or self.step == 0:
            # For each pair of trusts: the parts of the range that order 2, and both orders, take.
            share = (self.right / self.tried * 120).astype(np.int32) + 1
            self.second_of = np.repeat(share[1], 8)
            self.both_of = self.second_of + np.tile(share[0], 8)
        last = self.last[:n]
        self.at = [last, (last * 40503 + self.before[:n]) & (_CONTEXTS - 1)]
        self.found = [slots.take(at) for slots, at in zip(self.slots, self.at)]
        self.said = [found >> 3 for found in self.found]
        self.level = [found & 7 for found in self.found]
        pair = (self.level[1] * 8 + self.level[0]).astype(np.int64)
        both = self.both_of.take(pair)
        self.second, self.both, self.rest = self.second_of.take(pair) << _BITS, both << _BITS, _SHARES - both

    def _samples(self) -> bool:
        return self.step < 16 or self.step % 4 == 1

    def learn(self, ids: np.ndarray, hits: list[np.ndarray]) -> None:
        """Take in the ids that came; ``hits`` marks where order 1 and order 2 had said so."""
        n, fresh = len(ids), ids.astype(np.int32) << 3
        self.step += 1
        for k, (hit, found, level) in enumerate(zip(hits, self.found, self.level)):
            if self._samples():
                self.right[k] += np.bincount(level[hit], minlength=8)
                self.tried[k] += np.bincount(level, minlength=8)
            self.slots[k][self.at[k]] = np.where(hit, found + (level < 7), np.where(level > 0, found - 1, fresh))
        self.uncounted.append(ids)
        self.before[:n], self.last[:n] = self.last[:n] * 30011, ids


def _renew(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Lanes whose range got narrow: settle their upper word and return them."""
    at = np.flatnonzero(width < _U(1 << 32))
    lo, w = low[at], width[at]
    apart = ((lo ^ (lo + w - _U(1))) >> _WORD) != 0
    width[at] = np.where(apart, _U(1 << 32) - (lo & _U(0xFFFFFFFF)), w) << _WORD
    return at


def _lane_lengths(n: int, lanes: int) -> np.ndarray:
    """Ids per lane, longest first."""
    return n // lanes + (np.arange(lanes) < n % lanes)


def encode_block(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One block: document ids (int64), ids per document, and the ids of all of them."""
    n, vocabulary = len(ids), int(ids.max(initial=0)) + 1
    if vocabulary >= 1 << (_BITS - 1):
        raise ValueError("ids must be below 2**19")
    lanes = max(1, min(16384, n // 128))
    count = _lane_lengths(n, lanes)
    # Ids and words have a row per step, so what the lanes touch in one step lies together.
    steps = np.zeros((lanes, count[0]), np.uint32)
    steps[np.arange(count[0]) < count[:, None]] = ids
    steps = np.ascontiguousarray(steps.T)
    model = _Model(vocabulary, lanes)
    low, width = np.zeros(lanes, _U), np.full(lanes, _U(2**64 - 1))
    words, used = np.zeros((count[0] + 2, lanes), np.uint32), np.zeros(lanes, np.int64)
    for step in range(count[0]):
        m = int((count > step).sum())
        now = steps[step, :m].astype(np.int64)
        model.predict(m)
        one, two = hits = [said == now for said in model.said]
        start = np.where(one, model.second, model.both + model.cumulative.take(now) * model.rest)
        size = np.where(one, model.both - model.second, model.frequency.take(now) * model.rest)
        start, size = np.where(two, 0, start), np.where(two, model.second, size)
        unit = width[:m] >> _U(_BITS + 8)
        low[:m] += unit * start.astype(_U)
        width[:m] = unit * size.astype(_U)
        at = _renew(low[:m], width[:m])
        words[used[at], at] = low[at] >> _WORD
        used[at] += 1
        low[at] <<= _WORD
        model.learn(now, hits)
    # One more word names a value inside the last range.
    words[used, np.arange(lanes)] = (low + _U(0xFFFFFFFF)) >> _WORD
    used += 1
    body = (_HEAD.pack(MAGIC, lanes, len(doc_ids), n, vocabulary) + doc_ids.astype("<i8").tobytes()
            + lengths.astype("<i8").tobytes() + used.astype("<u4").tobytes()
            + words.T[np.arange(len(words)) < used[:, None]].astype("<u4").tobytes())
    return body + struct.pack("<I", zlib.crc32(body))


def decode_block(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, ids per document and all ids; a damaged block is an error."""
    if block[:4] != MAGIC or zlib.crc32(block[:-4]) != struct.unpack("<I", block[-4:])[0]:
        raise ValueError("damaged token block")
    _, lanes, docs, n, vocabulary = _HEAD.unpack_from(block)
    at = _HEAD.size
    doc_ids, lengths = np.frombuffer(block, "<i8", 2 * docs, at).reshape(2, docs)
    at += 16 * docs
    used = np.frombuffer(block, "<u4", lanes, at).astype(np.int64)
    # A row per word, so what the lanes read in one step lies together; zeros follow each lane's last word.
    words = np.zeros((lanes, used.max() + 2), np.uint32)
    words[np.arange(words.shape[1]) < used[:, None]] = np.frombuffer(block[at + 4 * lanes:-4], "<u4")
    words = np.ascontiguousarray(words.T)
    read, every = np.zeros(lanes, np.int64), np.arange(lanes)
    take = lambda k: words[read[k], k].astype(_U)
    code = take(every) << _WORD
    read += 1
    code |= take(every)
    read += 1
    count = _lane_lengths(n, lanes)
    model, steps = _Model(vocabulary, lanes), np.zeros((count[0], lanes), np.uint32)
    low, width = np.zeros(lanes, _U), np.full(lanes, _U(2**64 - 1))
    c = None
    for step in range(count[0]):
        m = int((count > step).sum())
        model.predict(m)
        if c is not model.cumulative:
            c = model.cumulative
            id_at = np.repeat(np.arange(vocabulary, dtype=np.int32), model.frequency)
        unit = width[:m] >> _U(_BITS + 8)
        value = ((code[:m] - low[:m]) // unit).astype(np.int32)
        two, one = value < model.second, value < model.both
        now = id_at.take(((value - model.both) / model.rest).astype(np.int64), mode="clip")
        now = np.where(two, model.said[1], np.where(one, model.said[0], now)).astype(np.int64)
        start = np.where(one, model.second, model.both + c.take(now) * model.rest)
        size = np.where(one, model.both - model.second, model.frequency.take(now) * model.rest)
        start, size = np.where(two, 0, start), np.where(two, model.second, size)
        low[:m] += unit * start.astype(_U)
        width[:m] = unit * size.astype(_U)
        at = _renew(low[:m], width[:m])
        low[at] <<= _WORD
        code[at] = (code[at] << _WORD) | take(at)
        read[at] += 1
        steps[step, :m] = now
        model.learn(now, [said == now for said in model.said])
    return doc_ids, lengths, steps.T[np.arange(len(steps)) < count[:, None]]
