"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Rows of a small table that are held in memory; a longer table is joined as it is.
MAX_HELD_ROWS = 20_000


def held(df: DataFrame) -> DataFrame:
    """A small table read once and sent to every task, so that the rows it is joined to stay in place.

    A table of over ``MAX_HELD_ROWS`` rows is returned as it was.
    """
    times = [f.name for f in df.schema.fields if f.dataType.simpleString() == "timestamp"]
    plain = df.withColumns({c: F.unix_micros(c) for c in times})
    rows = plain.limit(MAX_HELD_ROWS + 1).collect()
    if len(rows) > MAX_HELD_ROWS:
        return df
    kept = df.sparkSession.createDataFrame(rows, plain.schema)
    return F.broadcast(kept.withColumns({c: F.timestamp_micros(c) for c in times}))


def side_by_side(*one_row_frames: DataFrame) -> DataFrame:
    """Place the columns of single-row aggregates next to each other in one row.

    Each input is a global aggregate (exactly one row, or none), so the join is
    on a constant key with every side broadcast; no side can grow with data.
    """
    keyed = [f.withColumn("_one", F.lit(1)) for f in one_row_frames]
    joined = reduce(lambda a, b: a.join(F.broadcast(b), "_one"), keyed)
    return joined.drop("_one")


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a single-row aggregate to every row of ``df``."""
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one"
    ).drop("_one")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
