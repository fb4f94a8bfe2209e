"""Removal of lines that several documents share, such as navigation and licence lines.

A line's key is the line without white space at its ends, A to Z in lower case. All distinct keys
go into shards, each holding a minimal perfect hash with arrays of fingerprints, document counts
and first holders. Documents send only their lines' hashes to the
shards, never a text, and get back the hashes of the lines they lose.

A shard takes a bounded number of lines whatever the corpus; one that a very common line makes
larger is copied, and its documents spread over the copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fulltime.llm.perfect_hash import PerfectHash
from fulltime.llm.text import WHITE_SPACE, documents
from fulltime.session import stored

MIN_CHARS = 10
MIN_DOCUMENTS = 2
# Lines that one shard, or one copy of it, answers for.
LINES_PER_SHARD = 1 << 14

_INDEX_TYPE = ("shard bigint, sizes array<bigint>, owned binary, fingerprints binary, counts binary, "
               "first_holders binary")


def line_hash(line: str) -> bytes | None:
    """128-bit hash of a line's key; None for keys too short to count."""
    key = line.strip(WHITE_SPACE)
    return xxhash.xxh3_128_digest(key.encode().lower()) if len(key) >= MIN_CHARS else None


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct line hashes of each document, as two numbers each."""
    for batch in batches:
        ids, hashes = [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            own = {h for line in (text.as_py() or "").split("\n") if (h := line_hash(line))}
            ids += [doc_id] * len(own)
            hashes += own
        halves = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(halves[:, 0]), pa.array(halves[:, 1])], ["id", "hash", "check"])


def _keys(table: pa.Table) -> np.ndarray:
    return np.stack([table[c].to_numpy() for c in ("hash", "check")], axis=1).view(np.uint64)


def _build_shard(table: pa.Table) -> pa.Table:
    """One row with the arrays of a shard."""
    keys = _keys(table)
    hashed = PerfectHash.build(keys)
    place = np.argsort(hashed.index(keys))
    return pa.table({
        "shard": pa.array([table["shard"][0].as_py()], pa.int64()),
        "sizes": pa.array([hashed.sizes], pa.list_(pa.int64())),
        "owned": [hashed.to_bytes()],
        "fingerprints": [keys[place, 1].tobytes()],
        "counts": [table["n_docs"].to_numpy()[place].astype(np.int64).tobytes()],
        "first_holders": [table["first_holder"].to_numpy()[place].astype(np.int64).tobytes()],
    })


def _probe_shard(shard: pa.Table, lines: pa.Table) -> pa.Table:
    """The lines that their documents lose: shared ones whose first holder is another."""
    lost = np.zeros(len(lines), bool)
    keys = _keys(lines)
    if len(shard) and len(lines):
        arrays = shard.to_pylist()[0]
        at = PerfectHash.from_bytes(arrays["owned"], arrays["sizes"]).index(keys)
        known = at >= 0
        known &= np.frombuffer(arrays["fingerprints"], np.uint64)[at] == keys[:, 1]
        shared = np.frombuffer(arrays["counts"], np.int64)[at] >= MIN_DOCUMENTS
        lost = known & shared & (np.frombuffer(arrays["first_holders"], np.int64)[at] < lines["id"].to_numpy())
    return pa.table({"id": lines["id"].filter(pa.array(lost)),
                     "line": pa.array([k.tobytes() for k in keys[lost]], pa.binary())})


def lost_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, line): the hash of every line that a document loses to an earlier document."""
    named = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    lines = stored(named.mapInArrow(_hash_lines, "id bigint, hash bigint, check bigint"), "line-hashes")
    n_shards = lines.count() // LINES_PER_SHARD + 1
    lines = lines.withColumn("shard", F.pmod("hash", F.lit(n_shards)))

    distinct = lines.groupBy("shard", "hash", "check").agg(F.count("*").alias("n_docs"), F.min("id").alias("first_holder"))
    index = distinct.groupBy("shard").applyInArrow(_build_shard, _INDEX_TYPE)

    copies = stored(lines.groupBy("shard").agg(F.ceil(F.count("*") / (2 * LINES_PER_SHARD)).alias("copies")),
                    "shard-copies")
    copied = index.join(copies, "shard").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    sent = lines.join(copies, "shard").withColumn("copy", F.pmod(F.xxhash64("id"), F.col("copies")))
    return (copied.drop("copies").groupBy("shard", "copy").cogroup(sent.groupBy("shard", "copy"))
            .applyInArrow(_probe_shard, "id bigint, line binary"))


def _drop_lines(texts: pa.Array, lost: pa.Array) -> pa.Array:
    kept, n_lines, n_dropped = [], [], []
    for text, gone in zip(texts, lost):
        lines = (text.as_py() or "").split("\n")
        gone = set(gone.as_py() or ())
        stay = [line for line in lines if line_hash(line) not in gone] if gone else lines
        kept.append("\n".join(stay))
        n_lines.append(len(lines))
        n_dropped.append(len(lines) - len(stay))
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
        ["text", "n_lines", "n_dropped"])


def _cut(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``_doc``, the whole row, and ``_lines``, what is left of its text."""
    lost = (lost_lines(docs, key, text).groupBy(F.col("id").alias("_id"))
            .agg(F.collect_set("line").alias("_lost")))
    cut = F.arrow_udf(_drop_lines, "struct<text:string,n_lines:bigint,n_dropped:bigint>")
    rows = docs.select(F.struct("*").alias("_doc"), F.col(key).cast("long").alias("_id"), F.col(text).alias("_text"))
    return rows.join(lost, "_id", "left").select("_doc", cut(F.col("_text"), F.col("_lost")).alias("_lines"))


def drop_shared_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the struct ``_lines``: the ``text`` that is left, ``n_lines`` before and
    ``n_dropped``.

    A line found in several documents stays only in the one with the smallest key, there every
    time it occurs. Lines of fewer than ``MIN_CHARS`` characters always stay. A null text is one
    empty line. A document without a key keeps all lines and takes none from others; rows that
    share a key count as one document.
    """
    return _cut(docs, key, text).select("_doc.*", "_lines")


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines before and after de-duplication of every document, with the kept text's SHA-256."""
    cut = drop_shared_lines(documents(spark, root).select("doc_id", "text"))
    return cut.select("doc_id", "_lines.n_lines", "_lines.n_dropped",
                      F.sha2("_lines.text", 256).alias("kept_sha256"))


def without_shared_lines(docs: DataFrame) -> DataFrame:
    """The documents with their shared lines removed and ``n_chars`` counted anew. A document
    that loses every line stays with an empty text."""
    new: dict[str, Column] = {"text": F.col("_lines.text"), "n_chars": F.length("_lines.text").cast("long")}
    cut = _cut(docs, "doc_id", "text")
    return cut.select(*[new.get(c, F.col(f"_doc.`{c}`")).alias(c) for c in docs.columns])
