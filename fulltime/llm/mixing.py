"""Mixing of document sources to target weights by repeating documents.

Words are summed per source; a source's target over its size is the rate at which its
documents repeat. Each document is emitted floor(rate) times, and once more with a probability
equal to the fraction, decided by a seeded hash of its key, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fulltime.llm.text import documents, n_words
from fulltime.session import stored

SOURCE_WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_RATE = 2.0
SEED = 20260715


def weighted_by_place(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """``weight`` of each source: ``weights`` over and over, in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1))


def source_targets(sizes: DataFrame, share: float = SHARE, max_rate: float = MAX_RATE) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight).

    Targets add up to ``share`` of all sizes and follow the weights, but none passes
    ``max_rate`` times its source's size; what a full source leaves goes to the others by
    weight. That is min(limit, level * weight) at the one level that uses up the total. With
    sources ordered by limit / weight, the level is the largest of the levels found by taking
    each prefix as full. The window holds one row a source, not documents.
    """
    limit = F.col("source_size") * F.lit(max_rate)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = (Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, -1))
    full = F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    level = (F.sum("source_size").over(everything) * F.lit(share) - full) / weight_left
    return (sizes.withColumn("_level", level).withColumn("_level", F.max("_level").over(everything))
            .withColumn("target", F.least(limit, F.col("_level") * F.col("weight"))).drop("_level"))


def uniform(key: Column, seed: int = SEED) -> Column:
    """A number in [0, 1) that depends on the key and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / F.lit(float(1 << 53))


def plan_mix(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """``_doc``, the whole row of each document, with its ``size`` in words, ``source_size``,
    ``target`` and ``copies``.

    A null text has size 0; null is a source like any other. Rows that share a key share the
    chance of the extra copy. A source of size 0 has nothing to take, and its rate is 0.
    """
    sized = docs.select(F.struct("*").alias("_doc"), F.col(source).alias("_source"), F.col(key).alias("_key"),
                        n_words(F.col(text)).alias("size"))
    sizes = sized.groupBy(F.col("_source").alias("source")).agg(F.sum("size").alias("source_size"))
    # Stored, the table's real size decides whether the join broadcasts it.
    targets = stored(source_targets(weighted_by_place(sizes)), "source-targets")
    joined = sized.join(targets, F.col("_source").eqNullSafe(F.col("source")))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    extra = (uniform(F.col("_key")) < rate - F.floor(rate)).cast("int")
    return joined.select("_doc", "size", "source_size", "target", (F.floor(rate) + extra).cast("int").alias("copies"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """What the mix takes of every document."""
    planned = plan_mix(documents(spark, root).select("doc_id", "source", "text"))
    return planned.select("_doc.doc_id", "size", "source_size", "target",
                          (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken."""
    return plan_mix(docs).select("_doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("_doc.*")
