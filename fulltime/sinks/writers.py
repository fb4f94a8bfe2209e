"""Table writers that make repeated runs harmless.

Tables are parquet datasets at a path. A writer replaces whole partitions, appends only rows
that are not stored yet, or writes new versions of partitions. Merges read only the partitions
that a batch touches: the batch's own partition values go into the read as plain filters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fulltime.operators.latest import keep_greatest
from fulltime.session import stored

VERSION = "table_version"


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table at ``path``, or None if there is nothing at that path."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows. Those of one partition are brought together first, so the number of files
    follows the partitions and the amount of data, not the number of tasks."""
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("append").parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in ``df``.

    One rebalancing shuffle groups each partition's rows into few files; unlike a plain
    repartition by the same columns, AQE splits a partition value that holds a large share of
    the rows (a run writes one report or prediction date) over several tasks and files."""
    (df.hint("rebalance", *partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))


def in_partitions_of(batch: DataFrame, columns: list[str]) -> Column:
    """Condition on a table's partition columns that holds for every partition ``batch`` has
    rows in. The values are literals, so the files of other partitions are skipped; a batch brings
    its partition values to the driver, not its rows."""
    values = [tuple(r) for r in batch.select(*columns).distinct().collect()]
    conditions = []
    for i, column in enumerate(columns):
        own = {v[i] for v in values}
        known = F.col(column).isin([v for v in own if v is not None])
        conditions.append(known | F.col(column).isNull() if None in own else known)
    return reduce(Column.__and__, conditions)


def _null_safe_match(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    return reduce(Column.__and__, [left[c].eqNullSafe(right[c]) for c in columns])


def rows_not_in(rows: DataFrame, table: DataFrame | None) -> DataFrame:
    """The rows that ``table`` does not hold, compared on every column, nulls equal to nulls."""
    return rows if table is None else rows.join(table, _null_safe_match(rows, table, rows.columns), "left_anti")


def append_distinct_rows(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append the distinct rows of ``df`` that the table at ``path`` does not hold yet.

    An exact repeat is stored once whenever it arrives; writing the same input again adds
    nothing, which makes a retried micro-batch harmless.
    """
    existing = read_if_exists(spark, path, df.schema)
    if existing is None:
        if not df.isEmpty():
            append(df.distinct(), path, partition_by)
        return
    if partition_by:
        existing = existing.where(in_partitions_of(df, partition_by))
    new = stored(rows_not_in(df.distinct(), existing), "new-rows")
    if not new.isEmpty():
        append(new, path, partition_by)


def version_log(spark: SparkSession, path: str, only: Column | None = None, before: int | None = None) -> DataFrame | None:
    """The versioned table's log: a row with partition values and version for every partition
    that a version wrote; None if there is no table. It tells both what is current and what changed."""
    log = read_if_exists(spark, f"{path}_versions")
    if log is None:
        return None
    log = log if only is None else log.where(only)
    return log if before is None else log.where(F.col(VERSION) < before)


def last_version(spark: SparkSession, path: str) -> int | None:
    """The latest version of a versioned table."""
    log = version_log(spark, path)
    return None if log is None else log.agg(F.max(VERSION)).first()[0]


def write_version(df: DataFrame, path: str, partition_by: list[str], partitions: DataFrame, version: int) -> None:
    """Write ``partitions`` with the rows of ``df`` as a new version beside the old ones.

    A version is one folder. Its files are sorted by partition, so a reader skips what it does not
    ask for, and their number follows the amount of data, not the number of partitions: thousands
    of small seasons need no file each.

    Readers follow the version log, which gets the new version last and as one file, so they see
    all of it or none. One of the ``partitions`` without rows becomes empty. Writing a version
    again replaces it whole. Old versions are left to the store's own clean-up."""
    rows = df.withColumn(VERSION, F.lit(version).cast("long")).hint("rebalance", *partition_by)
    (rows.sortWithinPartitions(VERSION, *partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(VERSION).parquet(path))
    entries = partitions.select(*partition_by, F.lit(version).cast("long").alias(VERSION)).distinct()
    append(entries.coalesce(1), f"{path}_versions")


def read_current(spark: SparkSession, path: str, schema: StructType, partition_by: list[str], only: Column | None = None,
                 before: int | None = None) -> DataFrame | None:
    """The latest version of every partition, or the latest below ``before``; None without a
    table. ``only`` limits the partitions read.

    The numbers of the versions in use go into the read as a plain filter, so files of replaced
    versions are not scanned."""
    log = version_log(spark, path, only, before)
    if log is None:
        return None
    latest = log.groupBy(*partition_by).agg(F.max(VERSION).alias(VERSION))
    numbers = [r[0] for r in latest.select(VERSION).distinct().collect()]
    table = spark.read.schema(StructType([*schema.fields, StructField(VERSION, LongType())])).parquet(path)
    table = table.where(F.col(VERSION).isin(numbers))
    table = table if only is None else table.where(only)
    return table.join(latest, _null_safe_match(table, latest, [*partition_by, VERSION]), "left_semi").drop(VERSION)


def upsert_latest(spark: SparkSession, batch: DataFrame, path: str, keys: list[str], order: list[Column],
                  partition_by: list[str], version: int) -> DataFrame:
    """Merge ``batch`` into the table at ``path``: per key the greatest row by ``order`` wins.

    Partitions that change are written as ``version``; their values are returned. A batch that
    changes nothing writes nothing. The merge starts from the versions before it, so a merge
    that was stopped half way can simply run again; it then writes every partition that the log
    already has under ``version``.
    """
    log = version_log(spark, path)
    current = None if log is None else read_current(
        spark, path, batch.schema, partition_by, in_partitions_of(batch, partition_by), version)
    merged = batch if current is None else current.unionByName(batch)
    merged = stored(keep_greatest(merged, keys, order), "merged-rows")
    changed = rows_not_in(merged, current).select(*partition_by)
    if log is not None:
        changed = changed.unionByName(log.where(F.col(VERSION) == version).select(*partition_by))
    changed = stored(changed.distinct(), "changed-partitions")
    if not changed.isEmpty():
        write_version(merged.join(changed, _null_safe_match(merged, changed, partition_by), "left_semi"), path,
                      partition_by, changed, version)
    return changed
