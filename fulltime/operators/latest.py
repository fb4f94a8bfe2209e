"""Keep one row per key: the greatest by an ordering.

Written as an aggregate with ``max_by`` over a struct of the whole row, so a key repeated
millions of times (one heavily scraped pairing, a replayed load) is reduced in each task before
the shuffle. Spark keeps structs in sorted aggregates: each task sorts its rows by key, and what
is left of a key meets in one task as one row per task. Pass only the columns that are needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_greatest(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple (compared left to right)."""
    value_cols = [c for c in df.columns]
    row = F.struct(*[F.col(c) for c in value_cols])
    rank = F.struct(*order)
    picked = df.groupBy(*keys).agg(F.max_by(row, rank).alias("__row"))
    return picked.select(*[F.col("__row")[c].alias(c) for c in value_cols])


def keep_least(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple."""
    value_cols = [c for c in df.columns]
    row = F.struct(*[F.col(c) for c in value_cols])
    rank = F.struct(*order)
    picked = df.groupBy(*keys).agg(F.min_by(row, rank).alias("__row"))
    return picked.select(*[F.col("__row")[c].alias(c) for c in value_cols])
