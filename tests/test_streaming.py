"""Streaming loads end in the same tables as the batch queries over the whole input, however
the files land: split into several files, out of order, some landed twice, and with the
query stopped and restarted half way."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fulltime.functions.names import canonicalise
from fulltime.plans import odds
from fulltime.sinks import writers
from fulltime.sinks.writers import in_partitions_of, read_current, write_version
from fulltime.sources import tables
from tests.compare import diff, rows_of, spark_pandas
from tests.conftest import data_dir

ROOT = data_dir("odd")


def land(folder: str, table: str, parts: list[int], order_by: list[tuple[str, str]], pieces: int = 4) -> None:
    """Write rows of ``table`` into ``folder`` as ``pieces`` files in ``order_by`` order and
    keep the pieces numbered in ``parts``."""
    rows = pq.read_table(f"{ROOT}/{table}.parquet").sort_by(order_by)
    size = -(-rows.num_rows // pieces)
    for i in parts:
        pq.write_table(rows.slice(i * size, size), f"{folder}/{table}-{i:03d}.parquet")


def landing(scratch: str) -> str:
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    shutil.copy(f"{ROOT}/team_aliases.parquet", f"{folder}/team_aliases.parquet")
    return folder


def same_rows(got, expected, columns):
    problem = diff(rows_of(spark_pandas(got), columns), rows_of(spark_pandas(expected), columns))
    assert problem is None, problem


def brute_force_odds_table(spark):
    snaps = tables.odds_snapshots(spark, ROOT).select(*odds.SNAPSHOT_COLUMNS)
    named = canonicalise(snaps, tables.team_aliases(spark, ROOT), ["home_team", "away_team"])
    same = F.coalesce(F.col("home_team") == F.col("away_team"), F.lit(False))
    return named.where(~same & F.col("game_date").isNotNull()).distinct()


def latest_with_means(spark, as_of):
    return odds.latest_odds(spark, ROOT, as_of).join(odds.mean_odds(spark, ROOT, as_of), odds.PAIRING)


def test_rows_appended_by_many_tasks_make_few_files(spark, scratch):
    rows = spark.range(0, 800, 1, 8).withColumn("month", F.col("id") % 4)
    writers.append(rows, f"{scratch}/table", ["month"])
    stored = spark.read.parquet(f"{scratch}/table")
    assert len(stored.inputFiles()) == 4 and stored.count() == 800


def test_merges_read_only_the_partitions_of_the_batch(spark, scratch):
    path = os.path.join(scratch, "parts")
    spark.range(100).selectExpr("id", "id % 10 AS part").write.partitionBy("part").parquet(path)
    batch = spark.createDataFrame([(1, 3), (2, None)], "id long, part long")
    read = spark.read.parquet(path).where(in_partitions_of(batch, ["part"]))
    assert {r.part for r in read.collect()} == {3} and len(read.inputFiles()) >= 1
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "part#" in plan.split("PartitionFilters: [")[1].split("]")[0] and "3" in plan.split("PartitionFilters: [")[1]


def partition_filters(df) -> str:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("PartitionFilters: [")[1].split("]")[0]


def test_a_version_is_read_from_its_log_entry_on(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "versioned")
    rows = spark.range(40).selectExpr("id", "id % 4 AS part")
    write_version(rows, path, ["part"], rows, 0)
    write_version(rows.where("part < 2 and id > 10"), path, ["part"], rows.where("part < 3"), 1)

    def current():
        return read_current(spark, path, rows.schema, ["part"])

    want = {r.id for r in rows.where("part = 3 or part < 2 and id > 10").collect()}
    assert {r.id for r in current().collect()} == want

    def stop(*args):
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(writers, "append", stop)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        write_version(rows.limit(1), path, ["part"], rows, 2)
    assert {r.id for r in current().collect()} == want
    monkeypatch.undo()
    write_version(rows, path, ["part"], rows, 2)
    assert current().count() == 40 and "table_version" in partition_filters(current()) and "2" in partition_filters(current())
    assert read_current(spark, path, rows.schema, ["part"], before=2).count() == len(want)
