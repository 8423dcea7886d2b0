"""Quality rules: fixed text rules and robust multivariate outliers per language and source."""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.words import slices, split_words, text_bytes
from skyledger.session import checkpoint_root

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
NEWLINE_ENDS = np.arange(256) != 10
DIMENSIONS = 4
MIN_GROUP = 500     # smaller groups are judged by the fit of their language, or of all documents
EVERY = "*"
MAX_DISTANCE = 200.0  # squared Mahalanobis distance


def text_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word, character, symbol, repeated line and repeated window counts of each text."""
    for batch in slices(batches):
        text = batch.column("text")
        w = split_words(text)
        chars = np.concatenate([[0], np.cumsum((w.data & 0xC0) != 0x80)])
        symbols = np.concatenate([[0], np.cumsum(SYMBOL[w.data])])
        word_chars = np.bincount(w.doc, chars[w.end] - chars[w.start], w.n_docs)
        # A window found twice marks all of its words.
        h = w.hashes(lower=False)
        value, doc = w.windows(h, 3)
        at = np.flatnonzero(w.doc[:len(h) - 2] == w.doc[2:]) if len(h) > 2 else np.zeros(0, int)
        order = np.lexsort((value, doc))
        same = (value[order][1:] == value[order][:-1]) & (doc[order][1:] == doc[order][:-1])
        twice = np.zeros(len(value), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        marked = np.zeros(len(h), bool)
        for k in range(3):
            marked[at[twice] + k] = True
        # Lines are the "words" between newlines; those without a word don't count.
        lines = split_words(text, NEWLINE_ENDS)
        value, doc = lines.hashes(lower=False), lines.doc
        full = np.searchsorted(w.start, lines.end) > np.searchsorted(w.start, lines.start)
        value, doc = value[full], doc[full]
        order = np.lexsort((value, doc))
        again = (value[order][1:] == value[order][:-1]) & (doc[order][1:] == doc[order][:-1])
        n_lines = np.bincount(doc, minlength=w.n_docs)
        found = [w.counts, word_chars, symbols[w.offsets[1:]] - symbols[w.offsets[:-1]],
                 np.bincount(doc[order][1:][again], minlength=w.n_docs), np.bincount(w.doc, marked, w.n_docs), n_lines]
        keep = [n for n in batch.schema.names if n != "text"]
        yield pa.RecordBatch.from_arrays([batch.column(n) for n in keep] + [pa.array(x.astype(np.int64)) for x in found],
                                         names=[*keep, *COUNTS, "n_lines"])


def _inverse(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse covariance from each group's sums.

    The floor keeps columns usable that are flat in the fitted rows: a least
    spread, and a share of the spread that the whole group has.
    """
    for part in rows:
        out = []
        for group, n, s, ss, spread in part.itertuples(index=False):
            mean = np.array(s) / n
            cov = np.array(ss).reshape(DIMENSIONS, -1) / n - np.outer(mean, mean)
            out.append((group, mean.tolist(), np.linalg.inv(cov + np.diag(0.01 + 0.02 * np.array(spread))).ravel().tolist()))
        yield pd.DataFrame(out, columns=["fit_group", "mean", "inverse"])


def _distances(stats: DataFrame, rows: DataFrame, chosen: Column, folder: str) -> DataFrame:
    """Distance of all rows from the centre of the chosen ``rows`` of their group.

    The fits are saved in the new ``folder``, so that later steps don't plan and run earlier ones again.
    """
    d, x = range(DIMENSIONS), F.col("x")
    total = lambda value: F.sum(F.when(chosen, value))
    sums = rows.groupBy("fit_group").agg(
        F.count_if(chosen).cast("double").alias("n"), F.array(*[total(x[i]) for i in d]).alias("s"),
        F.array(*[total(x[i] * x[j]) for i in d for j in d]).alias("ss"),
        F.array(*[F.var_pop(F.when(~F.col("base_failed"), x[i])) for i in d]).alias("spread")).where("n > 0")
    sums.mapInPandas(_inverse, "fit_group string, mean array<double>, inverse array<double>").write.parquet(folder)
    fits = stats.sparkSession.read.parquet(folder)
    diff = [x[i] - F.col("mean")[i] for i in d]
    square = sum((diff[i] * diff[j] * F.col("inverse")[i * DIMENSIONS + j] for i in d for j in d), F.lit(0.0))
    return stats.join(F.broadcast(fits), "fit_group", "left").withColumn("distance", square).drop("mean", "inverse")


def judge_quality(docs: DataFrame, work: str, steps: int = 2) -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` of every (doc_id, text, lang, source) row.

    Statistics are fitted per language and source, per language, and over all
    rows, by concentration steps: each step refits centre and covariance on the half of the group nearest to the
    last fit, which approaches the minimum covariance determinant.  All rows
    take part; only sums and a quantile sketch leave a task.  ``work`` is a new
    folder, shared by all executors, for counts and fits.  Null or empty texts have
    zero words and fail the fixed rules.
    """
    kinds = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in [*COUNTS, "n_lines"])
    docs.select("doc_id", "lang", "source", "text").mapInArrow(text_counts, kinds).write.parquet(f"{work}/counts")
    stats = counts = docs.sparkSession.read.parquet(f"{work}/counts")
    n = F.greatest("n_words", F.lit(1))
    x = F.array(F.col("word_chars") / n, F.log1p(100 * F.col("n_symbols") / n),
                F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), 4 * F.col("n_repeat_words") / n)
    stats = stats.withColumn("x", x).withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    lang = F.coalesce("lang", F.lit("?"))
    for name, key in ("own", F.concat_ws("/", lang, F.coalesce("source", F.lit("?")))), ("wider", lang):
        large = counts.groupBy(key.alias(name)).count().where(F.col("count") >= MIN_GROUP).select(name)
        stats = stats.join(F.broadcast(large), key == F.col(name), "left")
    # A row takes part in the fits of all its groups and is judged by the narrowest.
    stats = stats.withColumn("judge", F.coalesce("own", "wider", F.lit(EVERY))).withColumn(
        "fit_group", F.explode(F.array_compact(F.array("own", "wider", F.lit(EVERY))))).drop("own", "wider")
    near = _distances(stats, stats, ~F.col("base_failed"), f"{work}/fit-0")
    for k in range(steps):
        half = near.groupBy("fit_group").agg(F.percentile_approx("distance", F.lit(0.5), F.lit(1000)).alias("half"))
        near = _distances(stats, near.join(F.broadcast(half), "fit_group"), F.col("distance") <= F.col("half"), f"{work}/fit-{k + 1}")
    near = near.where("fit_group = judge").drop("judge")
    return near.withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return judge_quality(docs, f"{checkpoint_root(spark)}/quality-{uuid4().hex}").select("doc_id", *COUNTS, "base_failed", "kept")


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that the quality rules keep."""
    judged = judge_quality(docs, f"{checkpoint_root(docs.sparkSession)}/quality-{uuid4().hex}")
    return docs.join(judged.where("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
