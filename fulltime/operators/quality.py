"""Row validation with reasons, for quarantine tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_reject_reason(df: DataFrame, required: list[str], extra: dict[str, Column] | None = None) -> DataFrame:
    """Add ``reject_reason``: null for a good row, else the failed rules joined by '; '.

    ``required`` columns must be non-null; ``extra`` maps a reason text to a condition that
    marks a row as failing.
    """
    checks = [F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in required]
    for reason, failing in (extra or {}).items():
        checks.append(F.when(failing, F.lit(reason)))
    reason = F.concat_ws("; ", *checks)
    return df.withColumn("reject_reason", F.when(reason != "", reason))


def split_valid(df: DataFrame, required: list[str], extra: dict[str, Column] | None = None) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with ``reject_reason``) from one lazily shared plan."""
    marked = with_reject_reason(df, required, extra)
    good = marked.where(F.col("reject_reason").isNull()).drop("reject_reason")
    bad = marked.where(F.col("reject_reason").isNotNull())
    return good, bad
