"""The corpus pipeline: from raw documents to token ids of a cleaned, mixed corpus.

Each stage takes what the one before it kept. Its result is written to the shared work folder
and read back, so a stage runs once and a failure later costs none before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fulltime.llm.byte_bpe import tokenized_documents
from fulltime.llm.line_dedup import without_shared_lines
from fulltime.llm.mixing import mixed_documents
from fulltime.llm.quality import keep_good_documents
from fulltime.llm.simhash import keep_one_per_component
from fulltime.llm.text import documents
from fulltime.session import stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality policy rejects."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document has too."""
    return without_shared_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_per_component(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until sources have their target shares."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts and check that the ids decode to them."""
    return tokenized_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
