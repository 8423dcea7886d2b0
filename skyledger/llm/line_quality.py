"""Document quality from a linear-chain conditional random field over lines."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.labelled_sample import labelled_sample, text_key
from skyledger.llm.words import slices, split_words

TRAINING_ROWS = 4000  # labelled documents fitted on, chosen by hash
NEWLINE_ENDS = np.arange(256) != 10
UPPER = np.isin(np.arange(256), np.arange(65, 91))
MARKS = np.isin(np.arange(256), list(b"!#$%&*<>@[]^_{|}~"))


def line_features(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each line and its neighbours, line lengths, and each text's first line."""
    lines, w = split_words(text, NEWLINE_ENDS), split_words(text)
    n = len(lines.start)
    size = (lines.end - lines.start).astype(float)
    share = lambda table: np.diff(np.concatenate([[0], np.cumsum(table[lines.data])])[np.stack([lines.start, lines.end])], axis=0)[0] / size
    h, line = w.hashes(), np.searchsorted(lines.start, w.start, "right") - 1
    same = np.zeros(len(h))
    same[1:] = (h[1:] == h[:-1]) & (line[1:] == line[:-1])
    words = np.maximum(np.bincount(line, minlength=n), 1)
    value = lines.hashes()
    order = np.lexsort((value, lines.doc))
    again = np.zeros(n)
    again[order[1:]] = (value[order][1:] == value[order][:-1]) & (lines.doc[order][1:] == lines.doc[order][:-1])
    own = np.stack([np.minimum(1, 5 * share(UPPER)), np.minimum(1, 10 * share(MARKS)), np.bincount(line, same, n) / words, again], axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    joined = (lines.doc[1:] == lines.doc[:-1])[:, None]
    before[1:], after[:-1] = own[:-1] * joined, own[1:] * joined
    return np.concatenate([own, before, after, np.ones((n, 1))], axis=1), size, lines.first


def marginals(score: np.ndarray, move: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Probability of each label of each line by forward and backward passes over all texts at once."""
    count = np.diff(first)
    order = np.argsort(-count, kind="stable")
    begin, count = first[:-1][order], count[order]
    ahead, back = score.copy(), np.zeros_like(score)
    for k in range(1, count.max(initial=0)):
        at = begin[:np.searchsorted(-count, -k, "left")] + k
        ahead[at] += np.logaddexp.reduce(ahead[at - 1][:, :, None] + move, axis=1)
    for k in range(count.max(initial=0) - 2, -1, -1):
        at = begin[:np.searchsorted(-count, -(k + 1), "left")] + k
        back[at] = np.logaddexp.reduce(move + (score[at + 1] + back[at + 1])[:, None, :], axis=2)
    total = ahead + back
    return np.exp(total - np.logaddexp.reduce(total, axis=1, keepdims=True))


def train(texts: list[str], labels: list[int], steps: int = 300) -> dict:
    """Fit the field by gradient ascent.

    Lines of good documents are good.  In bad documents, lines without any sign
    that is rare in good ones are good too.
    """
    x, size, first = line_features(pa.array(texts, pa.string()))
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    y = np.asarray(labels)[doc]
    usual = np.quantile(x[y == 1][:, :4], 0.98, axis=0) if (y == 1).any() else np.zeros(4)
    y = np.where((y == 0) & (x[:, :4] > usual + 0.02).any(axis=1), 0, 1)
    weights, move = np.zeros((x.shape[1], 2)), np.zeros((2, 2))
    truth = np.eye(2)[y]
    follows = np.flatnonzero(doc[1:] == doc[:-1])
    pairs = truth[follows].T @ truth[follows + 1]
    for _ in range(steps):
        p = marginals(x @ weights, move, first)
        weights += 2.0 * (x.T @ (truth - p)) / max(1, len(x))
        move += 0.5 * (pairs - p[follows].T @ p[follows + 1]) / max(1, len(x))
    model = {"weights": weights, "move": move, "cut": 0.5}
    good, labels = document_scores(pa.array(texts, pa.string()), model), np.asarray(labels)
    cuts = np.linspace(0.3, 0.98, 35)
    model["cut"] = float(max(cuts, key=lambda c: ((good >= c) == labels).mean())) if len(labels) else 0.5
    return model


def document_scores(text: pa.Array, model: dict) -> np.ndarray:
    """Length-weighted share of good lines; a text without lines has 0."""
    x, size, first = line_features(text)
    good = marginals(x @ model["weights"], model["move"], first)[:, 1] if len(x) else np.zeros(0)
    sums, sizes = np.concatenate([[0], np.cumsum(good * size)]), np.concatenate([[0], np.cumsum(size)])
    return np.clip((sums[first[1:]] - sums[first[:-1]]) / np.maximum(sizes[first[1:]] - sizes[first[:-1]], 1), 0, 1)


def _score(batches: Iterator[pa.RecordBatch], model: dict) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        good, cut = document_scores(batch.column("text"), model), model["cut"]
        # The cut that fits the labels best becomes 0.5.
        score = np.where(good < cut, 0.5 * good / cut, 0.5 + 0.5 * (good - cut) / (1 - cut))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], names=["doc_id", "score"])


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``score`` (0 to 1) and ``predicted`` of each (doc_id, text) row.

    Fitted on up to ``TRAINING_ROWS`` distinct texts whose ids have a ``quality``
    in ``labels``; null or empty texts score 0.
    """
    keys = docs.where("text is not null").select("doc_id", text_key())
    known = keys.join(labels.select("doc_id", F.col("quality").cast("int").alias("label")), "doc_id")
    model = train(*labelled_sample(docs, known.select("text_key", "label"), TRAINING_ROWS))
    return docs.select("doc_id", "text").mapInArrow(partial(_score, model=model), "doc_id long, score double").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a third of them, by id, is held out of training."""
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return score_quality(docs, labels.where(~held_out)).select("doc_id", held_out.alias("held_out"), "score", "predicted")
