"""Language identification: averaged hashed subword embeddings and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.labelled_sample import labelled_sample, text_key
from skyledger.llm.words import LOWER, slices, text_bytes

BUCKETS = 1 << 14
TRAINING_ROWS = 4000  # labelled documents fitted on, chosen by hash


def subwords(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each run of up to four bytes of one text, and each text's first run."""
    data, offsets = text_bytes(text)
    x = np.concatenate([LOWER[data], np.zeros(3, np.uint8)]).astype(np.uint32)
    runs = x[:-3] | x[1:-2] << 8 | x[2:-1] << 16 | x[3:] << 24
    # The last runs of a text hold nothing of the next one.
    for size in (1, 2, 3):
        at = offsets[1:] - size
        runs[at[at >= offsets[:-1]]] &= np.uint32((1 << 8 * size) - 1)
    return runs * np.uint32(2654435761) >> np.uint32(32 - 14), offsets


def _mean(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean of each text's rows, added up text by text; zeros for an empty text."""
    count, sums = np.diff(offsets), np.zeros((len(offsets) - 1, values.shape[1]))
    if len(values):
        sums[count > 0] = np.add.reduceat(values.astype(float), offsets[:-1][count > 0], axis=0)
    return sums / np.maximum(count, 1)[:, None]


def train(texts: list[str], labels: list[str], dimensions: int = 16, epochs: int = 8) -> dict:
    """Fit by stochastic gradient descent; a fifth of the rows sets temperature and rejection level."""
    names, y = np.unique(labels, return_inverse=True)
    buckets, offsets = subwords(pa.array(texts, pa.string()))
    rng = np.random.default_rng(5)
    embed, out = rng.normal(0, 0.1, (BUCKETS, dimensions)), np.zeros((dimensions, len(names)))
    order = rng.permutation(len(texts))
    fit, held = order[len(order) // 5:], order[:len(order) // 5]
    bags = [np.unique(buckets[a:b], return_counts=True) for a, b in zip(offsets[:-1], offsets[1:])]
    for _ in range(epochs):
        for i in rng.permutation(fit):
            ids, n = bags[i]
            if len(ids) == 0:
                continue
            part = n / n.sum()
            hidden = part @ embed[ids]
            logit = hidden @ out
            p = np.exp(logit - logit.max())
            p /= p.sum()
            p[y[i]] -= 1
            back = out @ p
            out -= 0.5 * np.outer(hidden, p)
            embed[ids] -= 20 * part[:, None] * back
    table = (embed @ out).astype(np.float32)
    logits, truth = np.array([b[1] / max(1, b[1].sum()) @ table[b[0]] for b in (bags[i] for i in held)]).reshape(-1, len(names)), y[held]
    loss = {t: -np.log(softmax(logits * t)[np.arange(len(truth)), truth] + 1e-12).mean() if len(truth) else 0.0 for t in (0.25, 0.5, 1, 2, 4)}
    scale = min(loss, key=loss.get)
    best = softmax(logits * scale).max(axis=1) if len(truth) else np.ones(1)
    return {"names": names.tolist(), "table": table * scale, "reject": float(np.quantile(best, 0.01))}


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _predict(batches: Iterator[pa.RecordBatch], model: dict) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        buckets, offsets = subwords(batch.column("text"))
        p = softmax(_mean(model["table"][buckets], offsets))
        best = p.argmax(axis=1)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("letters"), pa.array([model["names"][k] for k in best], pa.string()),
             pa.array(p.max(axis=1)), pa.array(p.max(axis=1) >= model["reject"])], names=["doc_id", "letters", "lang", "p", "sure"])


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``lang_pred``, ``score`` and ``accepted`` of each (doc_id, text) row.

    The model is fitted on up to ``TRAINING_ROWS`` distinct texts of ``labelled`` (text, lang).  Texts
    that are null or have no letter are ``und`` with score 0.  Without any
    labelled row all texts are.  ``accepted`` is false for scores below those
    of 99 in 100 held-back rows.
    """
    texts, names = labelled_sample(labelled, labelled.where("text is not null").select(text_key(), F.col("lang").alias("label")),
                                   TRAINING_ROWS)
    model = train(texts, names) if texts else {"names": ["und"], "table": np.zeros((BUCKETS, 1), np.float32), "reject": 2.0}
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    found = docs.select("doc_id", "text", letters).mapInArrow(partial(_predict, model=model), "doc_id long, letters boolean, lang string, p double, sure boolean")
    return found.select("doc_id", F.when(F.col("letters"), F.col("lang")).otherwise("und").alias("lang_pred"),
                        F.when(F.col("letters"), F.col("p")).otherwise(0.0).alias("score"), (F.col("letters") & F.col("sure")).alias("accepted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by id, is held out of training."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held = lambda: F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return identify_languages(docs, docs.where(~held())).select("doc_id", held().alias("held_out"), "lang_pred", "score", "accepted")
