"""Token ids of whole text columns, encoding each distinct piece of a batch once."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from skyledger.llm.words import text_bytes, text_hashes

# A cut before a space is safe unless the space has white space on both sides.
# Texts with such spaces, or with what may be a special token, stay whole.
_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
_WHOLE = rf"{_SPACE} (?:{_SPACE}|$)|<\|"
_JOINS = r"^ [^<]*[^<\s\x0b\x1c-\x1f\x{85}\p{Z}]$"
_RUN = 100  # pieces encoded as one text, or texts at once: the library takes some 500 bytes a token meanwhile
_KNOWN_BYTES = 224 << 20  # what a process remembers of pieces before it drops the oldest
_PART = 750_000  # pieces remembered in one part at most


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> np.ndarray:
    """Bytes of text that each id of a byte-level tokenizer stands for."""
    tokenizer = load_tokenizer(path)
    size = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, k in tokenizer.get_vocab(with_added_tokens=False).items():
        size[k] = len(token)
    for k, token in tokenizer.get_added_tokens_decoder().items():
        size[k] = len(token.content.encode())
    return size


def text_pieces(text: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct pieces, the pieces of all texts in order, and each text's first piece.

    Byte-level tokenizers never merge across these cuts, so the texts' tokens
    are the tokens of their pieces.  Null is empty.
    """
    text = text.cast(pa.large_string()).fill_null("")
    # A private-use character that no text holds marks the cuts.
    mark = next(c for c in map(chr, range(0xE000, 0x110000)) if not pc.any(pc.match_substring(text, c)).as_py())
    cut = pc.replace_substring(text, " ", mark + " ")
    parts = pc.split_pattern(pc.if_else(pc.match_substring_regex(text, _WHOLE), text, cut), mark)
    coded = parts.flatten().dictionary_encode()
    first = np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False))])
    return coded.dictionary, coded.indices.to_numpy(), first.astype(np.int64)


def _piece_ids(pieces: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all pieces, and where each piece's ids begin and how many they are.

    Pieces that start with a space and end in anything but white space can
    stand behind each other without merging, so they are encoded in long runs;
    the bytes that each id stands for tell where a piece ends.
    """
    joins = pc.match_substring_regex(pieces, _JOINS).to_numpy(zero_copy_only=False)
    order = np.concatenate([np.flatnonzero(joins), np.flatnonzero(~joins)])
    tokenizer, found, joined = load_tokenizer(path), [np.zeros(0, np.uint32)], int(joins.sum())
    data, offsets = text_bytes(pieces.take(pa.array(order)))
    for k in range(0, joined, _RUN):
        run = data[offsets[k]:offsets[min(k + _RUN, joined)]].tobytes().decode()
        found += [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast([run], add_special_tokens=False)]
    for k in range(joined, len(order), _RUN):
        texts = pieces.take(pa.array(order[k:k + _RUN])).to_pylist()
        found += [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    ids = np.concatenate(found)
    last = np.searchsorted(np.cumsum(_token_bytes(path)[ids]), offsets[1:], "right")
    # Back to the order of the pieces.
    size = np.empty(len(order), np.int64)
    size[order] = np.diff(last, prepend=0)
    begin = np.empty(len(order), np.int64)
    begin[order] = last - size[order]
    return ids, begin, size


def _spans(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Every position of the given spans, one span after the other."""
    ends = np.cumsum(length)
    return np.repeat(begin - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)


@dataclass
class _Known:
    """Encoded pieces in the order of their hashes."""

    hashes: np.ndarray
    pieces: pa.Array
    ids: np.ndarray    # of all pieces, in their order
    first: np.ndarray  # where each piece's ids begin, and the end

    @classmethod
    def of(cls, hashes: np.ndarray, pieces: pa.Array, ids: np.ndarray, begin: np.ndarray, length: np.ndarray) -> _Known:
        order = np.argsort(hashes, kind="stable")
        length = length[order]
        return cls(hashes[order], pieces.take(pa.array(order)), ids[_spans(begin[order], length)],
                   np.concatenate([[0], np.cumsum(length)]))

    def joined(self, other: _Known) -> _Known:
        first = np.concatenate([self.first, self.first[-1] + other.first[1:]])
        return _Known.of(np.concatenate([self.hashes, other.hashes]), pa.concat_arrays([self.pieces, other.pieces]),
                         np.concatenate([self.ids, other.ids]), first[:-1], np.diff(first))

    @property
    def nbytes(self) -> int:
        return self.hashes.nbytes + self.pieces.nbytes + self.ids.nbytes + self.first.nbytes


# Pieces that this process has encoded, so words common to many batches are encoded once.
_known: dict[str, list[_Known]] = {}


def _remember(known: list[_Known], new: _Known) -> None:
    """Add pieces; only small parts of similar size are joined, so what is known is seldom copied."""
    while known and len(known[-1].hashes) < min(4 * len(new.hashes), _PART - len(new.hashes)):
        new = known.pop().joined(new)
    known.append(new)


def _remembered(pieces: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``_piece_ids``, for distinct pieces of which many may be known."""
    known = _known.setdefault(path, [])
    while sum(part.nbytes for part in known) > _KNOWN_BYTES:
        known.pop(0)
    hashes = text_hashes(pieces)
    begin, length = np.zeros((2, len(pieces)), np.int64)
    left, found, size = np.argsort(hashes), [np.zeros(0, np.uint32)], 0

    def take(which: np.ndarray, ids: np.ndarray, start: np.ndarray, n: np.ndarray) -> None:
        nonlocal size
        found.append(ids[_spans(start, n)])
        begin[which], length[which] = size + np.cumsum(n) - n, n
        size += len(found[-1])

    for part in known:
        at = np.searchsorted(part.hashes, hashes[left])
        at[at == len(part.hashes)] = 0
        same = part.hashes[at] == hashes[left]
        # Equal hashes are checked by their text.
        same[same] = pc.equal(pieces.take(pa.array(left[same])), part.pieces.take(pa.array(at[same])))
        at = at[same]
        take(left[same], part.ids, part.first[at], part.first[at + 1] - part.first[at])
        left = left[~same]
    if len(left):
        fresh = pieces.take(pa.array(left))
        encoded = _piece_ids(fresh, path)
        take(left, *encoded)
        _remember(known, _Known.of(hashes[left], fresh, *encoded))
    return np.concatenate(found), begin, length


def token_ids(text: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and where each text's ids begin (and the end)."""
    distinct, pieces, first = text_pieces(text)
    ids, begin, length = _remembered(distinct, path)
    sizes = length[pieces]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return ids[_spans(begin[pieces], sizes)], ends[first]
