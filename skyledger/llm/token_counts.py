"""Exact token counts at every prefix of a text, by dynamic programming."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.tokenizing import load_tokenizer, text_pieces, tokenizer_path
from skyledger.llm.words import slices, text_bytes

MARKS = ".,;:!?()"  # marks that never start a contraction


class PrefixCounter:
    """Token counts of all byte prefixes of a piece of text.

    The last token of a prefix is the one vocabulary entry ending there that
    the tokenizer would keep apart from the last token before it, so the count
    of each prefix follows from a shorter one.
    """

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.model, self.vocabulary = self.tokenizer.model, set(self.tokenizer.get_vocab(with_added_tokens=False))
        self.longest = max(map(len, self.vocabulary))
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.alone = lru_cache(200_000)(lambda token: [t.value for t in self.model.tokenize(token)] == [token])
        self.apart = lru_cache(500_000)(lambda a, b: [t.value for t in self.model.tokenize(a + b)] == [a, b])
        self.seen, self.last, self.count = "", [""], [0]
        self.word = lru_cache(400_000)(self._word)

    def _word(self, word: str) -> list[int]:
        # Counts of the prefix shared with the word before still hold.
        shared = len(commonprefix((self.seen, word)))
        last, count = self.last[:shared + 1], self.count[:shared + 1]
        vocabulary, apart, longest = self.vocabulary, self.apart, self.longest
        for end in range(shared + 1, len(word) + 1):
            for begin in range(end - longest if end > longest else 0, end):
                token = word[begin:end]
                if token in vocabulary and (apart(last[begin], token) if begin else self.alone(token)):
                    break
            last.append(token)
            count.append(count[begin] + 1)
        self.seen, self.last, self.count = word, last, count
        return count[1:]

    def piece(self, text: str) -> list[int]:
        """Counts after each byte; an added special token counts once, from its first byte."""
        if not any(token in text for token in self.special):
            return self.plain(text)
        out: list[int] = []
        for part in re.split("(" + "|".join(map(re.escape, self.special)) + ")", text):
            n = out[-1] if out else 0
            out += [n + 1] * len(part.encode()) if part in self.special else [n + k for k in self.plain(part)]
        return out

    def plain(self, text: str) -> list[int]:
        """Counts after each byte of a text without special tokens."""
        # The byte alphabet writes a space as U+0120.  A word and the marks behind it are split.
        if text[:1] == " " and text.isascii():
            word = text.rstrip(MARKS)
            if word[1:].isalpha():
                out = self.word("\u0120" + word[1:])
                return out if len(word) == len(text) else out + [out[-1] + k for k in self.word(text[len(word):])]
        out: list[int] = []
        for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text) if text else []:
            n = out[-1] if out else 0
            out += [n + k for k in self.word(word)] if n else self.word(word)
        return out


_counter = lru_cache(maxsize=1)(PrefixCounter)


def _count(batches: Iterator[pa.RecordBatch], path: str, limit: int) -> Iterator[pa.RecordBatch]:
    counter = _counter(path)
    for batch in slices(batches, size=16 << 20):
        text = batch.column("text")
        distinct, pieces, first = text_pieces(text)
        # In sorted order, neighbouring words share their first counts.
        counts = {p: counter.piece(p) for p in sorted(distinct.to_pylist())}
        profiles = [counts[p] for p in distinct.to_pylist()]
        total = np.array([p[-1] if p else 0 for p in profiles], np.int64)
        size = np.array([len(p) for p in profiles], np.int64)
        tokens = np.concatenate([[0], np.cumsum(total[pieces])])
        where = np.concatenate([[0], np.cumsum(size[pieces])])
        n_tokens, n_bytes = np.diff(tokens[first]), np.diff(text_bytes(text)[1])
        fits = n_bytes.copy()
        for k in np.flatnonzero(n_tokens > limit):
            most = tokens[first[k]] + limit
            at = int(np.searchsorted(tokens, most, "right")) - 1
            inside = np.searchsorted(profiles[pieces[at]], most - tokens[at], "right")
            fits[k] = where[at] - where[first[k]] + inside
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_bytes), pa.array(n_tokens), pa.array(n_tokens > limit), pa.array(fits)],
            names=["doc_id", "n_bytes", "n_tokens", "over_limit", "bytes_within_limit"])


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each text, and the longest prefix of at most ``limit`` tokens.

    Null is empty: no bytes, no tokens.  Other columns are not returned.
    """
    return docs.select("doc_id", "text").mapInArrow(
        partial(_count, path=tokenizer, limit=limit),
        "doc_id long, n_bytes long, n_tokens long, over_limit boolean, bytes_within_limit long")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document and where to cut it for a 1,024-token budget."""
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_path())
