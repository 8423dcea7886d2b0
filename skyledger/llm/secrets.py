"""Secrets in text, told apart from examples by how many owners share them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.session import checkpoint_root

# Kind, pattern, group that holds the value, and the least length of the value.
KINDS = [
    ("assign", r"""(?=[pPsStTaA])(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    # Long mixed strings count unless they are copied examples.
    ("mixed", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{32,}", 0, 32),
]
# A digit within a long run, as every "mixed" value has.  Texts without one are passed over much faster.
DIGIT_IN_RUN = r"[0-9](?:[A-Za-z0-9+/_-]{15}|(?<=[A-Za-z0-9+/_-]{17}))"


def _labelled(kind: str, rank: int):
    return lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"),
                              F.lit(kind).alias("kind"), F.xxhash64(s["value"]).alias("value"))


def candidates(docs: DataFrame) -> DataFrame:
    """One row per candidate: doc_id, source, kind, rank, start and end in code points, value hash."""
    found = []
    for rank, (kind, pattern, group, least) in enumerate(KINDS):
        p = F.lit(pattern)
        # Texts between the matches and the matches themselves give the places.
        spans = F.arrays_zip(F.split("text", pattern, -1).alias("gap"), F.regexp_extract_all("text", p, F.lit(0)).alias("hit"),
                             F.regexp_extract_all("text", p, F.lit(group)).alias("value"))
        moved = F.aggregate(
            spans, F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("out")),
            lambda a, s: F.struct(
                (a["at"] + F.length(s["gap"]) + F.coalesce(F.length(s["hit"]), F.lit(0))).alias("at"),
                F.when(F.length(s["value"]) >= least, F.concat(a["out"], F.array(F.struct(
                    (a["at"] + F.length(s["gap"])).alias("start"), (a["at"] + F.length(s["gap"]) + F.length(s["hit"])).alias("end"),
                    s["value"].alias("value"))))).otherwise(a["out"]).alias("out")), lambda a: a["out"])
        likely = F.col("text").rlike(DIGIT_IN_RUN) if kind == "mixed" else F.lit(True)
        found.append(F.when(likely & F.col("text").rlike(pattern), F.transform(moved, _labelled(kind, rank))))
    spans = F.flatten(F.array_compact(F.array(*found)))
    return docs.select("doc_id", "source", F.explode(spans).alias("s")).select("doc_id", "source", "s.*")


def find_secrets(docs: DataFrame, example_owners: int = 3) -> DataFrame:
    """Spans of secrets in each (doc_id, text, source) row, and how many look live.

    A value that ``example_owners`` or more sources hold is a copied example;
    one that a single source holds looks live.  ``owners`` has the number of
    sources that hold each span's value.  Null texts have no secrets.

    The candidates are saved, as both their owners and the spans come from them;
    texts are searched once.
    """
    checkpoint_root(docs.sparkSession)
    spans = candidates(docs).checkpoint()
    owners = spans.groupBy("value", "source").agg(F.count("*").alias("n")).groupBy("value").agg(
        F.count("*").alias("owners")).withColumnRenamed("value", "of")
    spans = spans.join(owners, F.col("value") == F.col("of")).where(
        (F.col("kind") != "mixed") | (F.col("owners") < example_owners))
    base, text = F.col("kind") != "mixed", F.concat_ws(":", "kind", "start", "end")
    joined = lambda x: F.array_join(F.transform(F.array_sort(F.collect_list(x)), lambda s: s["text"]), ",")
    item = F.struct("start", "rank", text.alias("text"))
    per_doc = spans.groupBy(F.col("doc_id").alias("in_doc")).agg(
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k, *_ in KINDS[:3]],
        joined(F.when(base, item)).alias("base"), joined(item).alias("spans"),
        joined(F.struct("start", "rank", F.col("owners").cast("string").alias("text"))).alias("owners"),
        F.count_if(F.col("owners") == 1).alias("n_live"), F.count_if(F.col("owners") >= example_owners).alias("n_examples"))
    every = docs.select("doc_id").join(per_doc, F.col("doc_id") == F.col("in_doc"), "left")
    zero = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_assign", "n_access", "n_hex")]
    return every.select("doc_id", *zero, F.sha2(F.coalesce("base", F.lit("")).cast("binary"), 256).alias("base_sha256"),
                        *[F.coalesce(c, F.lit("")).alias(c) for c in ("spans", "owners")],
                        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_live", "n_examples")])


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document, with live-looking and widely copied ones counted apart."""
    return find_secrets(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source"))
