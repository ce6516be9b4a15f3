"""Joins whose tables are broadcast only after their rows were counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A table of at most so many narrow rows (tens of MB) is broadcast; a larger one is shuffled.
SMALL_ROWS = 500_000


def sized(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcasting if it has at most :data:`SMALL_ROWS` rows.

    Counting runs its plan, so ``df`` should be stored or cheap.
    """
    return F.broadcast(df) if df.count() <= SMALL_ROWS else df


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size_col: str, hot: int = 100_000) -> DataFrame:
    """Left join of ``rows`` to the one row that ``groups`` has per key, without gathering a large group.

    ``size_col`` of ``groups`` says how many rows each key has. Keys with more than
    ``hot`` rows are broadcast: a table of N rows has at most N / ``hot`` of them. Only
    rows of smaller keys are shuffled. Keys must not be null.
    """
    large = F.broadcast(groups.where(F.col(size_col) > hot).withColumn("_large", F.lit(True)))
    marked = rows.join(large, keys, "left")
    added = [c for c in groups.columns if c not in keys]
    done = marked.where("_large").drop("_large")
    rest = marked.where("_large is null").drop("_large", *added)
    return done.unionByName(rest.join(groups.where(F.col(size_col) <= hot), keys, "left"))
