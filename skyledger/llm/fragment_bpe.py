"""Byte-level BPE ids of whole texts and back, through cuts that no token can cross.

Two neighbouring bytes that stand together inside no token of the vocabulary
can never be merged, so the text may be cut between them.  The fragments are
encoded one by one, each distinct fragment once a batch, and their ids are put
together again.  Decoding joins the bytes that the ids stand for.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.tokenizing import load_tokenizer, tokenizer_path
from skyledger.llm.words import slices, text_bytes

# Endings that the tokenizer splits off a word before it merges anything.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
BATCH_BYTES = 8 << 20


def _byte_of_character() -> dict[str, int]:
    """Vocabularies write printable bytes as themselves and the others as U+0100 and up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=2)
def token_bytes(path: str) -> list[bytes]:
    """The bytes that each id stands for."""
    tokenizer, byte_of = load_tokenizer(path), _byte_of_character()
    added = {k: t.content.encode() for k, t in tokenizer.get_added_tokens_decoder().items()}
    plain = {k: bytes(byte_of[c] for c in t) for t, k in tokenizer.get_vocab(with_added_tokens=False).items()}
    table = plain | added
    return [table.get(k, b"") for k in range(max(table) + 1)]


@lru_cache(maxsize=2)
def certain_cuts(path: str) -> np.ndarray:
    """For each pair of bytes, at 256 * first + second, whether a text may be cut between them.

    Besides pairs inside tokens this spares white space before a cut and an
    apostrophe after it, because the tokenizer looks past those when it finds
    words, and the middle of a character.
    """
    cut = np.ones((256, 256), bool)
    for token in [*token_bytes(path), *(c.encode() for c in CONTRACTIONS)]:
        if len(token) > 1:
            b = np.frombuffer(token, np.uint8)
            cut[b[:-1], b[1:]] = False
    cut[:0x21] = False
    cut[:, ord("'")] = False
    cut[:, 0x80:0xC0] = False
    return cut.ravel()


def fragments(text: pa.Array, path: str) -> tuple[pa.Array, np.ndarray]:
    """All fragments in order, and the index of each text's first one (and the end)."""
    data, offsets = text_bytes(text)
    pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
    at = np.flatnonzero(certain_cuts(path)[pairs]) + 1
    # White space outside ASCII has two bytes, the first C2, or three, the first E1 to E3.
    wide = data[at - 1] >= 0x80
    wide &= (data[np.maximum(at - 2, 0)] == 0xC2) | (data[np.maximum(at - 3, 0)] - np.uint8(0xE1) < 3)
    begins = np.zeros(len(data) + 1, bool)
    begins[at[~wide]] = True
    begins[offsets] = True
    start = np.flatnonzero(begins[:-1])
    bounds = np.append(start, len(data)).astype(np.int64)
    parts = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(bounds), pa.py_buffer(data))
    return parts, np.searchsorted(start, offsets)


def _gather(flat: np.ndarray, begin: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of ``flat`` behind each other, and where each begins (and the end)."""
    ends = np.concatenate([[0], np.cumsum(length)])
    return flat[np.repeat(begin - ends[:-1], length) + np.arange(ends[-1])], ends


def encode(text: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts behind each other, and where each text's ids begin (and the end)."""
    parts, first = fragments(text, path)
    coded = parts.dictionary_encode()
    found = load_tokenizer(path).encode_batch_fast(coded.dictionary.to_pylist(), add_special_tokens=False)
    ids = [e.ids for e in found]
    length = np.fromiter(map(len, ids), np.int64, len(ids))
    flat = np.fromiter((k for e in ids for k in e), np.uint32, length.sum())
    place = coded.indices.to_numpy()
    out, ends = _gather(flat, (np.cumsum(length) - length)[place], length[place])
    return out, ends[first]


@lru_cache(maxsize=2)
def _decoding_table(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    table = [*token_bytes(path), b""]
    length = np.array([len(t) for t in table], np.int64)
    return np.frombuffer(b"".join(table), np.uint8), np.cumsum(length) - length, length


def decode(ids: np.ndarray, offsets: np.ndarray, path: str) -> pa.Array:
    """Texts of the ids; unknown ids are left out, and bytes that are no UTF-8 become U+FFFD."""
    flat, begin, length = _decoding_table(path)
    known = np.minimum(ids, len(length) - 1)
    data, ends = _gather(flat, begin[known], length[known])
    raw = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(ends[offsets].astype(np.int64)), pa.py_buffer(data)])
    try:
        return raw.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array([b.decode("utf-8", "replace") for b in raw.to_pylist()], pa.large_string())


def _encode_batches(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, size=BATCH_BYTES):
        ids, offsets = encode(batch.column("text"), path)
        raw = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), batch.num_rows, [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids.astype("<u4"))])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(offsets)), raw.cast(pa.binary())], ["doc_id", "n_tokens", "ids"])


def _decode_batches(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "ids", BATCH_BYTES):
        data, offsets = text_bytes(batch.column("ids"))
        text = decode(np.frombuffer(data.tobytes(), "<u4"), offsets // 4, path)
        yield pa.RecordBatch.from_arrays([*batch.columns, text.cast(pa.string())], [*batch.schema.names, "text"])


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian 32-bit) of each row's whole text.

    Null and empty texts have no ids.  Repeated rows and null ids of documents
    stay as they are; other columns are not returned.
    """
    return docs.select("doc_id", "text").mapInArrow(
        partial(_encode_batches, path=tokenizer), "doc_id long, n_tokens long, ids binary")


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """The rows of :func:`encode_texts` with their ``text`` put together from the ids."""
    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(
        partial(_decode_batches, path=tokenizer), "doc_id long, n_tokens long, ids binary, text string")


def document_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again, with digests of its ids and of the decoded text."""
    docs, path = spark.read.parquet(f"{root}/documents.parquet"), tokenizer_path()
    return decode_ids(encode_texts(docs, path), path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
