"""License phrases, and license templates contained in text blocks.

Templates and blocks meet in an exact set-similarity join.  A block is a run of
words a quarter longer than its template, on one line or several.  The words of
a template are put in order of their frequency in all documents, rarest first.
A block that holds enough of them must hold one of the first few, so only blocks
around those are looked at (prefix filter); texts shorter than the least overlap
are passed over (length filter); and a block is dropped as soon as the words
still to come in that order cannot make up what it lacks (positional filter).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.words import LETTER_OR_DIGIT, slices, split_words

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Notices of common licenses: label, words that tell it from its relatives, text.
TEMPLATES = [
    ("mit-notice", "", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-notice", "", "licensed under the apache license version 2 0"),
    ("apache-notice", "", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl-notice", "", "this work is licensed under the gnu general public license version 3"),
    ("gpl-notice", "gnu general", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
     "public license as published by the free software foundation either version 3 of the license or at your option any later version"),
    ("lgpl-notice", "lesser general", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser "
     "general public license as published by the free software foundation either version 2 1 of the license or at your option any later version"),
    ("lgpl-notice", "lesser general", "licensed under the gnu lesser general public license"),
    ("mpl-notice", "mozilla", "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not "
     "distributed with this file you can obtain one at"),
    ("isc-notice", "with or without fee", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
     "hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("bsd-notice", "", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc", "nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc", "noncommercial", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by", "by 4", "licensed under cc by 4 0"),
    ("cc-by", "attribution 4", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa", "by sa", "licensed under cc by sa 4 0"),
    ("cc-by-sa", "sharealike", "licensed under a creative commons attribution sharealike 4 0 international license"),
]
CONTAINMENT = 0.8


def _phrase(h: np.ndarray, doc: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the words of a phrase follow each other in one text."""
    n = max(0, len(h) - len(phrase) + 1)
    hit = doc[:n] == doc[len(phrase) - 1:][:n]
    for k, x in enumerate(phrase):
        hit &= h[k:n + k] == x
    return np.flatnonzero(hit)


def _hashes(words: str) -> np.ndarray:
    return split_words(pa.array([words]), LETTER_OR_DIGIT).hashes()


def _frequencies(batches: Iterator[pa.RecordBatch], words: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often each of the sorted ``words`` (hashes) occurs in a task's texts."""
    total = np.zeros(len(words), np.int64)
    for batch in slices(batches):
        h = split_words(batch.column("text"), LETTER_OR_DIGIT).hashes()
        at = np.minimum(np.searchsorted(words, h), len(words) - 1)
        total += np.bincount(at[words[at] == h], minlength=len(words))
    yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(total)], names=["word", "times"])


def _inside(places: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which blocks [start, end) hold one of the sorted ``places``."""
    return np.searchsorted(places, start) < np.searchsorted(places, end)


def _blocks(places: list[np.ndarray], length: int, least: int, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words of all blocks that hold ``least`` of a template's words, and how many they hold.

    ``places`` has the sorted places of each word, rarest word first; ``first``
    and ``last`` bound the text that a place lies in.
    """
    rare = np.concatenate(places[:len(places) - least + 1])
    rare = np.unique(rare[last[rare] - first[rare] >= least])
    low = np.maximum(rare - length + 1, first[rare])
    low[1:] = np.maximum(low[1:], rare[:-1] + 1)
    count = rare - low + 1
    start = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
    end, held = np.minimum(start + length, last[start]), np.zeros(len(start), np.int64)
    for left, word in zip(range(len(places) - 1, -1, -1), places):
        held += _inside(word, start, end)
        keep = held + left >= least
        start, end, held = start[keep], end[keep], held[keep]
    return start, held


def _scan(batches: Iterator[pa.RecordBatch], templates: list[tuple[str, str, str]], times: dict[int, int]) -> Iterator[pa.RecordBatch]:
    known = []
    for label, key, text in templates:
        words = _hashes(text)
        in_order = sorted(set(words.tolist()), key=lambda w: (times.get(w, 0), w))
        known.append((label, _hashes(key), len(words) + -(-len(words) // 4), np.array(in_order, np.uint64)))
    wanted = np.unique(np.concatenate([words for *_, words in known]))
    phrases = [(_hashes(p), label) for p, label in PHRASES.items()]
    for batch in slices(batches):
        text = batch.column("text")
        w = split_words(text, LETTER_OR_DIGIT)
        h = w.hashes()
        labels: list[set[str]] = [set() for _ in range(w.n_docs)]
        base: list[set[str]] = [set() for _ in range(w.n_docs)]
        starts = []
        for phrase, label in phrases:
            starts.append(_phrase(h, w.doc, phrase))
            for d in w.doc[starts[-1]].tolist():
                base[d].add(label)
        at = np.sort(np.concatenate(starts))
        n_base = np.bincount(w.doc[at], minlength=w.n_docs)
        score, first, last = np.zeros(w.n_docs), w.first[w.doc], w.first[w.doc + 1]
        spots = np.flatnonzero(np.isin(h, wanted))
        order = np.argsort(h[spots], kind="stable")
        spots, spot_hash = spots[order], h[spots][order]
        for label, key, length, words in known:
            places = [spots[a:b] for a, b in zip(np.searchsorted(spot_hash, words), np.searchsorted(spot_hash, words, "right"))]
            found, held = _blocks(places, length, int(np.ceil(CONTAINMENT * len(words) - 1e-9)), first, last)
            if len(key):
                told = _inside(_phrase(h, w.doc, key), found, np.minimum(found + length, last[found]))
                found, held = found[told], held[told]
            np.maximum.at(score, w.doc[found], held / len(words))
            for d in np.unique(w.doc[found]).tolist():
                labels[d].add(label)
        score[n_base > 0] = 1.0
        any_base, place = n_base > 0, at - w.first[w.doc[at]]
        edge = np.searchsorted(w.doc[at], np.arange(w.n_docs + 1))
        first, last = np.zeros((2, w.n_docs), np.int64)
        first[any_base], last[any_base] = place[edge[:-1][any_base]], place[edge[1:][any_base] - 1]
        join = lambda sets: pa.array([",".join(sorted(s)) for s in sets], pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(w.counts), pa.array(n_base), pa.array(first, mask=~any_base), pa.array(last, mask=~any_base),
             join(base), join([a | b for a, b in zip(base, labels)]), pa.array(score)],
            names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])


def find_licenses(docs: DataFrame, templates: list[tuple[str, str, str]] = TEMPLATES) -> DataFrame:
    """License phrases and contained templates of each (doc_id, text) row.

    ``templates`` has a label, words that must stand in the block too (or none)
    and the text of each notice; every task gets all of them.  A text matches
    where a block holds ``CONTAINMENT`` of a notice's distinct words.  Null or
    empty texts have no words and no labels.
    """
    docs = docs.select("doc_id", "text")
    words = np.unique(np.concatenate([_hashes(text) for *_, text in templates]))
    counts = docs.mapInArrow(partial(_frequencies, words=words), "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))
    # One row per word of the templates, however many documents there are.
    times = {r["word"] % (1 << 64): r["times"] for r in counts.collect()}
    return docs.mapInArrow(
        partial(_scan, templates=templates, times=times),
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that each document names or quotes."""
    return find_licenses(spark.read.parquet(f"{root}/documents.parquet"))
