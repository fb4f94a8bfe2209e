"""Readers for the landed tables of one data folder.

A data folder holds one parquet dataset per table (``<root>/<name>.parquet``). Every read
uses the explicit schema of :mod:`fulltime.sources.schemas`, so column pruning and filter
pushdown reach the parquet scan and a drifting file cannot change the types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fulltime.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def match_results(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "match_results")


def team_aliases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "team_aliases")


def odds_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "odds_snapshots")


def fixtures(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fixtures")


def odds_page_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "odds_page_lines")


def competitions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "competitions")


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of table ``name`` landed under ``root``, as single files whose names start
    with the table's or as dataset folders with such names.

    One landing folder can serve several tables; each file is read once, tracked in the query's
    checkpoint.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{root.rstrip('/')}/{name}*.parquet")
