"""A bounded sample of labelled texts to fit a model on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.frames import held


def text_key() -> F.Column:
    return F.xxhash64("text").alias("text_key")


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> tuple[list[str], list]:
    """Up to ``rows`` distinct texts of ``docs`` with their labels, in a fixed order.

    ``labels`` holds ``text_key`` and ``label``.  Texts are chosen by their hash
    alone, as many for each label as there are, so neither copies nor a common
    label fill the sample.  Only the chosen texts leave the tasks.
    """
    place = F.row_number().over(Window.partitionBy("label").orderBy("text_key"))
    ranked = labels.where("label is not null").distinct().withColumn("place", place).where(F.col("place") <= rows)
    chosen = held(ranked.orderBy("place", "label").limit(rows))
    texts = docs.where("text is not null").select("text", text_key()).join(chosen, "text_key")
    found = texts.dropDuplicates(["text_key", "label"]).orderBy("place", "label").select("text", "label").collect()
    return [r[0] for r in found], [r[1] for r in found]
