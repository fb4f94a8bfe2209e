"""Shared definitions of words and readers of the corpus tables.

A word is a run of characters other than the six ASCII white-space characters (space and
U+0009 to U+000D), the same set ``bytes.split()`` splits at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table of a data folder: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def n_words(text: Column) -> Column:
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
