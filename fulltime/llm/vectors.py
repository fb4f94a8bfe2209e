"""Nearest neighbours by largest inner product, searched through one-bit codes.

A seeded random rotation spreads every vector evenly over its coordinates; the signs of the
rotated coordinates are its code, a thirty-second of the vector's size. The inner product of a
query with the code, corrected by two stored numbers, estimates the real one without bias, and
its error has a known bound. The best estimates are computed exactly, which gives a score to
beat; after them only vectors whose estimate plus error bound reaches that score are.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fulltime.session import stored

NEIGHBOURS = 20
QUERY_EVERY = 20
SEED = 7
# Width of the error bound in standard deviations: one error in 30,000 is further off to one side.
ERROR_WIDTH = 4.0
# A task compares one block of vectors with one block of queries.
VECTORS_PER_BLOCK = 1 << 13
QUERIES_PER_BLOCK = 1 << 12
# Queries whose estimates a task holds at once.
QUERIES_AT_ONCE = 1 << 8


@lru_cache(maxsize=4)
def rotation(dimension: int) -> np.ndarray:
    """A random rotation, the same in every process."""
    q, r = np.linalg.qr(np.random.default_rng(SEED).standard_normal((dimension, dimension)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, norms, and the inner product of each unit vector with its code's unit vector."""
    norms = np.linalg.norm(vectors, axis=1)
    rotated = (vectors / norms[:, None]) @ rotation(vectors.shape[1])
    return np.packbits(rotated > 0, axis=1), norms, np.abs(rotated).sum(axis=1) / np.sqrt(vectors.shape[1])


def _encode(vectors: pa.Array) -> pa.Array:
    out: list[dict | None] = [None] * len(vectors)
    lengths = np.diff(vectors.offsets.to_numpy())
    for dimension in np.unique(lengths[lengths > 0]):
        rows = np.nonzero(lengths == dimension)[0]
        codes, norms, fits = encode(vectors.take(pa.array(rows)).flatten().to_numpy().reshape(-1, dimension))
        for row, code, norm, fit in zip(rows, codes, norms, fits):
            out[row] = {"code": code.tobytes(), "norm": norm, "fit": fit}
    return pa.array(out, pa.struct([("code", pa.binary()), ("norm", pa.float64()), ("fit", pa.float64())]))


def build_index(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id``, ``vector`` in double precision, ``code`` and its two correction numbers.

    Vectors that are null, zero, or hold a null or non-finite component are left out.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.where(finite & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull())
    coded = F.arrow_udf(_encode, "struct<code:binary,norm:double,fit:double>")(F.col("vector"))
    return rows.select("id", "vector", coded.alias("_c")).select("id", "vector", "_c.*")


def _matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def estimates(queries: np.ndarray, codes: np.ndarray, norms: np.ndarray, fits: np.ndarray):
    """Estimated inner products of queries (rows) with coded vectors (columns), and the error
    bounds of a query of length one."""
    dimension = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dimension).astype(np.float32) * 2 - 1
    scale = norms / fits
    with_codes = (queries @ rotation(dimension)).astype(np.float32) @ signs.T
    spread = np.sqrt(np.maximum(0, 1 - fits**2) / max(1, dimension - 1))
    return with_codes * (scale / np.sqrt(dimension)), ERROR_WIDTH * scale * spread


def _exact(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products in double precision; equal vectors get equal scores wherever they stand."""
    return (vectors * query).sum(axis=1)


def _best(query: np.ndarray, guesses: np.ndarray, errors: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
          k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact scores of the k nearest; a guess of minus infinity takes a row out."""
    rows = np.argpartition(-guesses, min(2 * k, len(ids) - 1))[:2 * k]
    rows = rows[np.isfinite(guesses[rows])]
    scores = _exact(query, vectors[rows])
    if len(rows) > k:
        reach = guesses + errors * np.linalg.norm(query) >= np.partition(scores, -k)[-k]
        reach[rows] = True
        rows = np.nonzero(reach & np.isfinite(guesses))[0]
        scores = _exact(query, vectors[rows])
    best = np.lexsort((ids[rows], -scores))[:k]
    return ids[rows][best], scores[best]


def _search_block(k: int):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(vectors) and len(queries):
            ids, matrix = vectors["id"].to_numpy(), _matrix(vectors)
            codes = np.frombuffer(b"".join(vectors["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
            query_ids, wanted = queries["id"].to_numpy(), _matrix(queries)
            for at in range(0, len(wanted), QUERIES_AT_ONCE):
                part = wanted[at:at + QUERIES_AT_ONCE]
                guesses, errors = estimates(part, codes, vectors["norm"].to_numpy(), vectors["fit"].to_numpy())
                for query_id, query, own in zip(query_ids[at:], part, guesses):
                    own[ids == query_id] = -np.inf
                    near, scores = _best(query, own, errors, ids, matrix, k)
                    found.append((np.full(len(near), query_id), near, scores))
        return pa.table([np.concatenate(c) for c in zip(*found)], ["query_id", "vec_id", "score"])

    return search


def nearest(index: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's k nearest index rows.

    ``queries`` are rows of an index. Every block of queries meets every block of vectors in a
    task of its own with bounded memory, and passes on k rows a query. Ties go to the smaller
    id. Only vectors of the query's length compare. Rows with the query's id are its own.
    """
    index, queries = stored(index, "vector-index"), stored(queries, "vector-queries")
    blocks = index.count() // VECTORS_PER_BLOCK + 1
    query_blocks = queries.count() // QUERIES_PER_BLOCK + 1

    def spread(rows: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        return (rows.withColumn("length", F.size("vector")).withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))))

    cell = ["length", "block", "query_block"]
    vectors = spread(index, "block", blocks, "query_block", query_blocks).groupBy(*cell)
    asked = spread(queries.select("id", "vector"), "query_block", query_blocks, "block", blocks).groupBy(*cell)
    found = vectors.cogroup(asked).applyInArrow(_search_block(k), "query_id bigint, vec_id bigint, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding among all others."""
    table = spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet")
    index = build_index(table, "vec_id", "embedding")
    return nearest(index, index.where(F.col("id") % QUERY_EVERY == 0))
