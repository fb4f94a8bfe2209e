"""Splits that depend on keys alone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_fraction(key: Column, seed: int, buckets: int = 1_000_000) -> Column:
    """A uniform value in [0, 1) fixed by ``key`` and ``seed`` only, so a split made from it
    does not depend on row order or partitioning."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(buckets)) / F.lit(float(buckets))
