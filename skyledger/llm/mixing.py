"""Mix sources to target weights: capped water-filling and seeded repetitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 4096


def source_targets(sizes: DataFrame, weight: Column, max_epochs: float) -> DataFrame:
    """Target of each source: its weight's share of all words, at most ``max_epochs`` times its size.

    Excess goes to the other sources by weight.  One row per source is sorted
    in one task; documents never are.
    """
    order = Window.orderBy(F.col("mix_source").asc_nulls_last())
    w = (sizes.groupBy("mix_source").agg(F.sum("size").alias("source_size"))
         .withColumn("position", F.row_number().over(order)).withColumn("weight", weight)
         .withColumn("cap", F.col("source_size") * max_epochs).withColumn("full_at", F.col("cap") / F.col("weight")))
    up, every = Window.orderBy("full_at", "position"), Window.partitionBy()
    level = ((F.sum("source_size").over(every) - F.sum("cap").over(up) + F.col("cap"))
             / (F.sum("weight").over(every) - F.sum("weight").over(up) + F.col("weight")))
    w = w.withColumn("level", level)
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "position", "level"))).over(every)
    return w.select("mix_source", "source_size",
                    F.least("cap", F.coalesce(level["level"] * F.col("weight"), "cap")).alias("target"))


def mix_sources(docs: DataFrame, weight: Column | None = None, max_epochs: float = 3.0, seed: int = 7) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to every document.

    Each document is taken ``floor(target / source_size)`` times; seeded hash
    order picks those taken once more, until the source's target is met to
    within half a document.  Null texts have size 0; null is a source of its
    own, the last.  ``weight`` is an expression over ``position``, the source's
    place by code point (default 1, 2, 3, repeating).  Columns of ``docs`` with
    the names of added ones are replaced.  No rows give no rows.
    """
    weight = (F.col("position") - 1) % 3 + 1 if weight is None else weight
    sized = (docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
             .withColumn("mix_source", F.col("source"))
             .withColumn("mix_hash", F.xxhash64("doc_id", F.lit(seed)))
             .withColumn("mix_bucket", F.pmod("mix_hash", F.lit(BUCKETS))))
    by_bucket = sized.groupBy("mix_source", "mix_bucket").agg(F.sum("size").alias("size"))
    before = F.sum("size").over(Window.partitionBy("mix_source").orderBy("mix_bucket")) - F.col("size")
    plan = (by_bucket.withColumn("mix_before", before).drop("size").alias("b")
            .join(source_targets(by_bucket, weight, max_epochs).alias("t"),
                  F.col("b.mix_source").eqNullSafe(F.col("t.mix_source")))
            .select(F.col("b.mix_source").alias("plan_source"), F.col("mix_bucket").alias("plan_bucket"),
                    "mix_before", F.col("source_size").alias("plan_size"), F.col("target").alias("plan_target")))
    ratio = F.coalesce(F.try_divide("plan_target", "plan_size"), F.lit(0.0))
    within = Window.partitionBy("mix_source", "mix_bucket").orderBy("mix_hash", "doc_id").rowsBetween(
        Window.unboundedPreceding, 0)
    middle = F.col("mix_before") + F.sum("size").over(within) - F.col("size") / 2
    more = middle <= (ratio - F.floor(ratio)) * F.col("plan_size")
    return (sized.join(plan, F.col("mix_source").eqNullSafe(F.col("plan_source")) & (F.col("mix_bucket") == F.col("plan_bucket")))
            .withColumn("copies", F.floor(ratio) + more.cast("long"))
            .withColumn("source_size", F.col("plan_size")).withColumn("target", F.col("plan_target"))
            .drop("mix_source", "mix_hash", "mix_bucket", "mix_before", "plan_source", "plan_bucket", "plan_size", "plan_target"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken."""
    taken = mix_sources(docs).where("copies > 0").withColumn("copies", F.explode(F.expr("sequence(1L, copies)")))
    return taken.select(*docs.columns)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from each document when all sources are mixed 1 : 2 : 3."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
