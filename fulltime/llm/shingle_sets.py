"""Near-duplicate documents by the share of word shingles they have in common.

Two documents are linked when their sets of three-word shingles overlap by at least
``MIN_PERCENT`` of their union, and near-duplicates are what links connect. Work is done on
distinct sets, so a text copied a million times counts once.

Candidates come from a forest of sorted signature orders. A signature holds ``TREES * DEPTH``
MinHash values of a set; tree t orders all sets by its own ``DEPTH`` values, so sets with a long
common prefix there are likely to be alike. A region of a tree is a prefix that several sets share:
``MIN_DEPTH`` values, and one more wherever a region would hold more than ``REGION`` sets. Inside a
region whole signatures are compared. What this connects is a cluster, and in a cluster all pairs
are checked on their full sets, in tasks of bounded size.

Two sets at exactly 85% miss each other in all 16 trees about once in 100,000 times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulltime.llm.batches import Words, slices
from fulltime.llm.components import connected_components
from fulltime.llm.text import documents
from fulltime.session import stored

SHINGLE_WORDS = 3
MIN_PERCENT = 85
TREES, DEPTH, MIN_DEPTH = 16, 8, 4
VALUE_BYTES = 2
REGION = 1024
# Equal values that make two signatures worth a check: 15 points, about 4.7 deviations, below the limit.
LIKELY_VALUES = TREES * DEPTH * (MIN_PERCENT - 15) // 100
# Sets of a cluster that one side of a checking task holds.
BLOCK = 512
COLUMNS_AT_ONCE = 1 << 12
# Rows of the table that tells which texts a check may need; each row answers for 64 hashes.
FILTER_ROWS = 1 << 18
SHINGLES_AT_ONCE = 1 << 12

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# One odd factor for each value of a signature.
_FACTORS = np.random.default_rng(42).integers(1, 1 << 63, TREES * DEPTH, np.uint64) * np.uint64(2) + np.uint64(1)
_SIGNED = "struct<n_shingles:bigint,set_key:binary,signature:binary>"
_LINKS = pa.list_(pa.struct([("a", pa.binary()), ("b", pa.binary())]))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * _MULTIPLIER
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text. Fewer words than a shingle form one; no
    words, none. A to Z count as lower case."""
    words = Words.of(pc.ascii_lower(texts))
    names = np.array([xxhash.xxh3_64_intdigest(w) for w in words.distinct.cast(pa.binary()).to_pylist()], np.uint64)
    hashes = names[words.codes]
    n = np.bincount(words.owners, minlength=len(texts))
    begins = np.cumsum(n) - n
    shingles = _mixed(hashes)
    for ahead in range(1, SHINGLE_WORDS):
        following = np.zeros(len(hashes), np.uint64)
        same = words.owners[ahead:] == words.owners[:-ahead]
        following[:len(same)][same] = hashes[ahead:][same]
        shingles = _mixed(shingles + following)
    for begin, count in zip(begins.tolist(), n.tolist()):
        yield np.unique(shingles[begin:begin + (max(1, count - SHINGLE_WORDS + 1) if count else 0)])


def signature(shingles: np.ndarray) -> bytes:
    """For each factor the least product with any shingle, cut to ``VALUE_BYTES``."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), SHINGLES_AT_ONCE):
        np.minimum(least, (shingles[at:at + SHINGLES_AT_ONCE, None] * _FACTORS).min(axis=0), out=least)
    return (_mixed(least) & np.uint64((1 << 8 * VALUE_BYTES) - 1)).astype("<u2").tobytes()


def _set_key(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _signed(texts: pa.Array) -> pa.Array:
    rows = [(len(s), _set_key(s), signature(s)) if len(s) else (0, None, None)
            for part in slices(texts) for s in shingle_sets(texts[part])]
    columns = zip(*rows) if rows else ([], [], [])
    types = (pa.int64(), pa.binary(), pa.binary())
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["n_shingles", "set_key", "signature"])


def _joined(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes the least one that links (a, b) connect it with."""
    root = np.arange(n)
    while (root[a] != root[b]).any():
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
    return root


def _likely_links(regions: pa.Array) -> pa.Array:
    """Per region, every set linked to the first of those that its signature connects it with."""
    out = []
    for region in regions:
        keys = region.values.field("set_key").to_pylist()
        values = np.frombuffer(b"".join(region.values.field("signature").to_pylist()), "<u2").reshape(len(keys), -1)
        near = [np.flatnonzero((values[i + 1:] == own).sum(axis=1) >= LIKELY_VALUES) + i + 1 for i, own in enumerate(values)]
        root = _joined(len(keys), np.repeat(np.arange(len(keys)), [len(x) for x in near]), np.concatenate(near))
        out.append([{"a": keys[i], "b": keys[r]} for i, r in enumerate(root.tolist()) if i != r])
    return pa.array(out, _LINKS)


def _in_regions(rows: DataFrame, depth: int) -> DataFrame:
    """The tree rows that share their first ``depth`` values with others: ``region`` and ``n``, its size."""
    named = rows.withColumn("region", F.struct("tree", F.substring("label", 1, VALUE_BYTES * depth).alias("prefix")))
    sizes = named.groupBy("region").agg(F.count("*").alias("n")).where("n > 1")
    return stored(named.join(sizes, "region"), "forest-regions")


def forest_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) between the ``set_key`` of likely near-duplicates, at most one for each set
    and region. A region still too large at full depth is linked without comparing."""
    trees = F.array(*[F.struct(F.lit(t).alias("tree"), F.substring("signature", t * DEPTH * VALUE_BYTES + 1, DEPTH * VALUE_BYTES)
                               .alias("label")) for t in range(TREES)])
    rows = sets.select("set_key", F.inline(trees))
    signatures = sets.select("set_key", "signature")
    likely = F.arrow_udf(_likely_links, "array<struct<a:binary,b:binary>>")
    links = None
    for depth in range(MIN_DEPTH, DEPTH + 1):
        regions = _in_regions(rows.select("set_key", "tree", "label"), depth)
        groups = (regions.where(F.col("n") <= REGION).join(signatures, "set_key").groupBy("region")
                  .agg(F.collect_list(F.struct("set_key", "signature")).alias("members")))
        found = groups.select(F.inline(likely("members")))
        links = found if links is None else links.unionByName(found)
        rows = regions.where(F.col("n") > REGION)
        if rows.isEmpty():
            return links.distinct()
    first = rows.groupBy("region").agg(F.min("set_key").alias("b"))
    return links.unionByName(rows.join(first, "region").select(F.col("set_key").alias("a"), "b")).distinct()


def shared_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of each set of ``left`` with each of ``right``, as products of
    membership matrices over the shingles that both sides have."""
    both = np.intersect1d(np.concatenate(left), np.concatenate(right))
    counts = np.zeros((len(left), len(right)), np.int64)
    for at in range(0, len(both), COLUMNS_AT_ONCE):
        columns = both[at:at + COLUMNS_AT_ONCE]
        members = [np.stack([np.isin(columns, s, assume_unique=True) for s in side]).astype(np.float32) for side in (left, right)]
        counts += (members[0] @ members[1].T).astype(np.int64)
    return counts


def _checked_links(table: pa.Table) -> pa.Table:
    """Links of one pair of blocks of a cluster that hold on the full sets."""
    texts, keys = table["text"].combine_chunks(), table["set_key"].to_pylist()
    sets = [s for part in slices(texts) for s in shingle_sets(texts[part])]
    # Rows were found by a hash: the set tells whether it is the right text.
    right_text = np.array([_set_key(s) == k for s, k in zip(sets, keys)])
    on_left = table["block"].to_numpy() == table["low"].to_numpy()
    left = np.flatnonzero(right_text & on_left)
    right = np.flatnonzero(right_text & ~on_left) if table["low"][0] != table["high"][0] else left
    a = b = np.zeros(0, np.int64)
    if len(left) and len(right):
        shared = shared_shingles([sets[i] for i in left], [sets[i] for i in right])
        sizes = np.array([len(s) for s in sets])
        union = sizes[left][:, None] + sizes[right] - shared
        x, y = np.nonzero(100 * shared >= MIN_PERCENT * union)
        a, b = left[x], right[y]
    root = _joined(len(keys), a, b)
    linked = np.flatnonzero(root != np.arange(len(keys)))
    return pa.table({"a": pa.array([keys[i] for i in linked], pa.binary()),
                     "b": pa.array([keys[root[i]] for i in linked], pa.binary())})


def _possibly_wanted(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``texts`` but for most of those whose hash ``row`` is not in ``wanted``, told by a
    table of fixed size, so that other texts are not shuffled."""
    slot = F.pmod("row", F.lit(FILTER_ROWS)).alias("slot")
    bit = F.expr(f"shiftleft(1L, cast(pmod(shiftright(row, {FILTER_ROWS.bit_length()}), 64) as int))")
    bits = wanted.groupBy(slot).agg(F.bit_or(bit).alias("bits"))
    return texts.select("*", slot).join(F.broadcast(bits), "slot").where(F.col("bits").bitwiseAND(bit) != 0).select(*texts.columns)


def checked_links(clusters: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between sets of one cluster that share enough shingles.

    ``clusters``: set_key, cluster and ``row``, the hash of a row with such a text; ``texts``: row
    and text. A cluster is cut into blocks, and each pair of blocks is one task.
    """
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = clusters.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("set_key"), F.col("blocks")))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    members = placed.join(_possibly_wanted(texts, clusters), "row").select("cluster", "set_key", "text", "block", others.alias("other"))
    pairs = members.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    return pairs.groupBy("cluster", "low", "high").applyInArrow(_checked_links, "a binary, b binary")


def near_duplicate_sets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` and ``component_id``, the smallest key that can
    be reached from it over links.

    A document without words is linked with nothing. Rows without a key are linked but never name
    a component; a component of such rows alone has a null id. Repeated rows stay repeated.
    """
    named = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    row = F.xxhash64("id", "text").alias("row")
    signed = stored(named.select("id", row, F.arrow_udf(_signed, _SIGNED)(F.col("text")).alias("_s"))
                    .select("id", "row", "_s.*"), "set-signatures")
    sets = stored(signed.where("set_key is not null").groupBy("set_key").agg(
        F.min("id").alias("first_id"), F.min("row").alias("row"), F.first("signature").alias("signature")), "shingle-sets")

    clusters = connected_components(forest_links(sets)).toDF("set_key", "cluster")
    clusters = stored(clusters.join(sets.select("set_key", "row"), "set_key"), "set-clusters")
    roots = connected_components(checked_links(clusters, named.select(row, "text"))).toDF("set_key", "root")

    linked = sets.select("set_key", "first_id").join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    least = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # Both sides of the last join are tables, so Spark can split a set with many copies.
    labels = stored(linked.join(least, "root").select("set_key", "component_id"), "set-labels")
    alone = F.when(F.col("n_shingles") == 0, F.col("id"))
    return signed.join(labels, "set_key", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce(alone, F.col("component_id")).alias("component_id"))


def document_shingle_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Size, near-duplicate component and whether it is the one to keep, of every document."""
    found = near_duplicate_sets(documents(spark, root))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
