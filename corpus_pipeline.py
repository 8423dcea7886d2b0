"""From raw documents to training tokens: each stage works on what the one before kept."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.decontamination import without_benchmark
from skyledger.llm.mixing import mixed_documents
from skyledger.llm.quality_rules import good_documents
from skyledger.llm.similarity_join import one_of_each_group
from skyledger.llm.token_blocks import tokenized_documents
from skyledger.session import checkpoint_root

STAGES = [
    ("quality rules", lambda spark, docs, sf_dir: good_documents(docs)),
    ("near duplicates", lambda spark, docs, sf_dir: one_of_each_group(docs)),
    ("benchmark decontamination",
     lambda spark, docs, sf_dir: without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))),
    ("source mix", lambda spark, docs, sf_dir: mixed_documents(docs)),
    ("token blocks", lambda spark, docs, sf_dir: tokenized_documents(docs)),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; each result is saved in the shared folder."""
    docs, work = spark.read.parquet(f"{sf_dir}/documents.parquet"), f"{checkpoint_root(spark)}/pipeline-{uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{k}")
        docs = spark.read.parquet(f"{work}/{k}")
    return docs
