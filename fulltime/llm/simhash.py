"""Near-duplicate documents by SimHash fingerprints of 64 bits.

Fingerprints link when at most ``MAX_DISTANCE`` bits differ, and documents of one connected
component are near-duplicates of each other. Work is done on distinct fingerprints, so a text
copied a million times counts once.

Candidates come from a pigeonhole argument: cut 64 bits into four blocks, and two linked
fingerprints agree on at least two of them. A group that is still too large is cut again in the
same way by the bits its members may differ in, which leaves at most 8 such bits after three
cuts. Within a group, tables of precomputed Hamming distances to reference fingerprints (pivots)
discard pairs: a distance to any pivot cannot differ by more than the two fingerprints do. Only
what the tables leave is compared bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fulltime.llm.components import connected_components
from fulltime.llm.text import documents
from fulltime.session import stored

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_DISTANCE = 2
N_PIVOTS = 16
# Fingerprints that tables are compared for at once. Groups that differ in 8 bits cannot be larger.
TABLE_SIZE = 256
# Hashes whose bits are counted at once, which bounds the memory a very long text needs.
HASHES_AT_ONCE = 1 << 16


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


PIVOTS = [_signed(xxhash.xxh64_intdigest(b"pivot %d" % i)) for i in range(N_PIVOTS)]


def finer_masks(mask: int) -> list[int]:
    """``mask`` with each choice of two of the four blocks that the bits outside it are cut into."""
    free = [i for i in range(64) if not mask >> i & 1]
    quarter = len(free) // 4
    blocks = [sum(1 << i for i in free[at:at + quarter]) for at in range(0, len(free), quarter)]
    return [mask | a | b for a, b in combinations(blocks, 2)]


def simhash(text: str | None) -> int:
    """The fingerprint as a signed 64-bit number: a bit is set if more than half of the shingle
    hashes have it. Without words it is zero; fewer words than a shingle form one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    last = ends[min(SHINGLE_WORDS, len(words)) - 1:] - 1
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for at in range(0, len(last), HASHES_AT_ONCE):
        spans = zip(starts[at:at + HASHES_AT_ONCE].tolist(), last[at:at + HASHES_AT_ONCE].tolist())
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(last), bitorder="little").view("<i8")[0])


def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([simhash(t.as_py()) for t in texts], pa.int64())


def fingerprint(text: Column) -> Column:
    """SimHash of a text column; lower case is taken of A to Z only."""
    return F.arrow_udf(_fingerprints, "bigint")(text)


def _links_in_groups(groups: pa.Array) -> pa.Array:
    """Per group of (fingerprint, pivot distances): links of members to the smallest
    fingerprint of the part of the group they are connected with."""
    out = []
    for group in groups:
        members = group.values
        prints = members.field("fp").to_numpy()
        table = members.field("pivots").flatten().to_numpy().reshape(len(prints), N_PIVOTS)
        order = np.argsort(prints)
        prints, table = prints[order], table[order]
        close = np.ones((len(prints), len(prints)), bool)
        for column in table.T:
            close &= np.abs(column[:, None] - column[None, :]) <= MAX_DISTANCE
        a, b = np.nonzero(np.triu(close, 1))
        near = np.bitwise_count((prints[a] ^ prints[b]).view(np.uint64)) <= MAX_DISTANCE
        a, b = a[near], b[near]
        root = np.arange(len(prints))
        while (root[a] != root[b]).any():
            least = np.minimum(root[a], root[b])
            np.minimum.at(root, a, least)
            np.minimum.at(root, b, least)
        out.append([{"a": int(prints[i]), "b": int(prints[r])} for i, r in enumerate(root) if i != r])
    return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) between the distinct fingerprints in column ``fp``.

    The links connect exactly what the links of all pairs within ``MAX_DISTANCE`` bits connect,
    but there is at most one per fingerprint and group, never one per pair.
    """
    spark, fp = prints.sparkSession, F.col("fp")
    distances = F.array(*[F.bit_count(fp.bitwiseXOR(F.lit(p))).cast("smallint") for p in PIVOTS])
    linked = F.arrow_udf(_links_in_groups, "array<struct<a:bigint,b:bigint>>")
    # Each turn cuts by masks that contain those of the turn before: 6, then 36, then 216 steps.
    masks, rows, links = [0], prints.select("fp", F.lit(0).cast("long").alias("mask")), None
    while links is None or not rows.isEmpty():
        steps = [(m, f) for m in masks for f in finer_masks(m)]
        masks = sorted({f for _, f in steps})
        finer = spark.createDataFrame([(_signed(m), _signed(f)) for m, f in steps], "mask long, finer long")
        keyed = rows.join(F.broadcast(finer), "mask").select("fp", F.col("finer").alias("mask"))
        keyed = (keyed if links is None else keyed.distinct()).withColumn("bits", fp.bitwiseAND(F.col("mask")))
        sizes = keyed.groupBy("mask", "bits").agg(F.count("*").alias("n")).where("n > 1")
        grouped = keyed.join(sizes, ["mask", "bits"])
        groups = (grouped.where(F.col("n") <= TABLE_SIZE).groupBy("mask", "bits")
                  .agg(F.collect_list(F.struct(fp, distances.alias("pivots"))).alias("members")))
        near = groups.select(F.inline(linked("members")))
        links = near if links is None else links.unionByName(near)
        rows = stored(grouped.where(F.col("n") > TABLE_SIZE).select("fp", "mask"), "dense-fingerprints")
    return links.distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``fp`` and ``component_id``, the smallest key that can be
    reached from it over links.

    Null texts count as empty ones, and all texts without words share fingerprint zero. Rows
    without a key are linked too but never name a component; a component of such rows alone has
    a null id. Repeated rows stay repeated.
    """
    prints = stored(docs.select(F.col(key).alias("id"), fingerprint(F.col(text)).alias("fp")), "fingerprints")
    first = prints.groupBy("fp").agg(F.min("id").alias("first_id"))
    roots = connected_components(fingerprint_links(first.select("fp")))
    linked = first.join(roots.withColumnRenamed("node", "fp"), "fp")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = linked.join(smallest, "root").select("fp", "component_id")
    labels = (first.join(components, "fp", "left")
              .select("fp", F.coalesce("component_id", "first_id").alias("component_id")))
    # Both sides of the last join are tables, so Spark can split a fingerprint with many copies.
    labels = stored(labels, "fingerprint-labels")
    return prints.join(labels, "fp").select(F.col("id").alias(key), "fp", "component_id")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(documents(spark, root))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_component(docs: DataFrame) -> DataFrame:
    """The documents without their near-duplicates: one row of each component stays.

    It is the one with the smallest doc_id; rows without a doc_id come last. Different texts
    under one doc_id are documents of their own, and of a repeated row one stays.
    """
    row = F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    found = near_duplicates(docs.select(row.alias("row"), "text"), "row")
    first = found.where(F.col("row") == F.col("component_id")).select("row").distinct()
    whole = docs.select(F.struct("*").alias("doc"), row.alias("row"))
    return whole.join(first, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")
