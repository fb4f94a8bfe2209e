"""Sharding of documents by jump consistent hashing.

The shard follows from the key and the number of shards alone, without a table of ring
positions. When a shard is appended, the documents that move all move into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fulltime.llm.text import documents

N_SHARDS = 16
# Jumps needed grow with the logarithm of the shard count (about 21 for a billion shards).
MAX_JUMPS = 128
# Parts that each shard is numbered in.
PARTS = 1024


def jump_shard(key: Column, n_shards: int) -> Column:
    """Shard 0 to ``n_shards`` - 1 of a key.

    From shard b the key jumps to floor((b + 1) / r), r being its next random number in (0, 1];
    the last shard below ``n_shards`` is its own. The numbers are seeded hashes of key and
    jump, so more shards only lengthen the same path. Null is a key like any other.
    """
    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))

    def jump(state: Column, step: Column) -> Column:
        r = (F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1) / F.lit(float(1 << 31))
        onward = F.floor((state["next"] + 1) / r).cast("long")
        return F.when(state["next"] < n_shards, F.struct(state["next"].alias("shard"), onward.alias("next"))) \
            .otherwise(state)

    steps = F.sequence(F.lit(1), F.lit(min(n_shards, MAX_JUMPS)))
    return F.aggregate(steps, start, jump, lambda state: state["shard"]).cast("int")


def number_in_shards(rows: DataFrame, shard: str, order: list[str], key: str) -> DataFrame:
    """Add ``slot``, numbering the rows of each shard from 0 without gaps.

    A shard is numbered in parts by a hash of the key; a table of at most ``PARTS`` rows a
    shard adds up the parts before each. No task sorts a whole shard.
    """
    parted = rows.withColumn("_part", F.pmod(F.xxhash64(F.lit("part"), F.col(key)), F.lit(PARTS)).cast("int"))
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parted.groupBy(shard, "_part").agg(F.count("*").alias("_n"))
               .select(shard, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    within = Window.partitionBy(shard, "_part").orderBy(*order)
    return (parted.join(offsets, [shard, "_part"])
            .withColumn("slot", F.col("_offset") + F.row_number().over(within) - 1).drop("_part", "_offset"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and place in it of every document, and the shard it has once one more is added.

    The size is the text's UTF-8 bytes and one for its end; a null text has no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, root).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        jump_shard(F.col("doc_id"), N_SHARDS).alias("shard"),
        jump_shard(F.col("doc_id"), N_SHARDS + 1).alias("grown_shard"))
    numbered = number_in_shards(rows, "shard", ["doc_id", "text_crc32", "size"], "doc_id")
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
