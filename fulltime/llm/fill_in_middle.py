"""Fill-in-the-middle training texts.

A document is cut at two places into prefix, middle and suffix, which are put in another order
behind marks, so that a model learns to write what is missing between two given parts. Cuts fall
between units (a word with the white space before it), drawn by a hash of the document's key, so
the same document is always cut the same way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fulltime.llm.batches import as_lists, slices
from fulltime.llm.text import documents

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARK = f"{PREFIX}|{SUFFIX}|{MIDDLE}"
SEED = 42
# Percentage of documents that are cut, and of those the percentage that starts with the suffix.
CUT_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80

# A byte that UTF-8 never uses, put behind every unit before texts are split there.
_END = b"\xff"
_UNIT = r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"
_CUT_TYPE = "struct<n:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,output:string>"


def _units(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The units of all texts one after another, as bytes, and the text each belongs to."""
    marked = pc.replace_substring_regex(texts.cast(pa.binary()), _UNIT, b"\\1" + _END)
    lists = pc.split_pattern(marked, _END)
    units, owners = pc.list_flatten(lists), pc.list_parent_indices(lists)
    real = pc.greater(pc.binary_length(units), 0)
    return units.filter(real), owners.filter(real).to_numpy()


def _cut_slice(texts: pa.Array, draws: list[np.ndarray]) -> pa.Array:
    texts = pc.fill_null(texts, "")
    units, owners = _units(texts)
    n = np.bincount(owners, minlength=len(texts))
    ordinals = np.arange(len(owners)) - (np.cumsum(n) - n)[owners]
    first, second = draws[0] % (n + 1), draws[1] % (n + 1)
    role = (ordinals >= np.minimum(first, second)[owners]).astype(np.int8) + (ordinals >= np.maximum(first, second)[owners])

    def part(which: int) -> pa.Array:
        own = role == which
        return pc.binary_join(as_lists(units.filter(pa.array(own)), owners[own], len(texts)), b"").cast(pa.string())

    prefix, middle, suffix = map(part, range(3))
    marked = pc.match_substring_regex(texts, MARK).to_numpy(zero_copy_only=False)
    plain = pa.array((n == 0) | marked | (draws[2] % 100 >= CUT_PERCENT))
    suffix_first = pa.array(draws[3] % 100 < SUFFIX_FIRST_PERCENT)

    def joined(*parts: pa.Array | str) -> pa.Array:
        return pc.binary_join_element_wise(*parts, "")

    changed = pc.if_else(suffix_first, joined(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle),
                         joined(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))
    none = pa.scalar(None, pa.int64())
    return pa.StructArray.from_arrays([
        pa.array(n, pa.int64()), pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm")),
        *[pc.if_else(plain, none, pc.utf8_length(p).cast(pa.int64())) for p in (prefix, middle)],
        pc.if_else(plain, texts, changed)], ["n", "form", "prefix_chars", "middle_chars", "output"])


def _cut(texts: pa.Array, *draws: pa.Array) -> pa.Array:
    numbers = [d.to_numpy() for d in draws]
    return pa.concat_arrays([_cut_slice(texts[s], [d[s] for d in numbers]) for s in slices(texts)])


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = SEED) -> DataFrame:
    """``docs`` with the struct ``_fim``: the number of units ``n``, the ``form`` ('plain', 'psm'
    for prefix, suffix, middle, or 'spm' with the suffix first), the characters of prefix and
    middle, and the ``output``.

    Half of the documents stay plain, and so do empty texts and those that hold a mark already.
    A null text counts as an empty one; rows without a key are all cut by one draw, and rows
    that share a key by the same.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    return docs.select("*", F.arrow_udf(_cut, _CUT_TYPE)(F.col(text), *draws).alias("_fim"))


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from. Marks lie between all parts and texts with marks
    stay plain, so the split is the one the output was joined at."""
    parts = F.split(output, MARK, -1)
    in_order = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
    return F.when(form == "plain", output).otherwise(in_order)


def document_fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """How every document is cut, with digests of the output and of the text restored from it."""
    cut = fill_in_middle(documents(spark, root).select("doc_id", "text"))
    return cut.select("doc_id", "_fim.n", "_fim.form", "_fim.prefix_chars", "_fim.middle_chars",
                      F.sha2("_fim.output", 256).alias("output_sha256"),
                      F.sha2(restored(F.col("_fim.output"), F.col("_fim.form")), 256).alias("restored_sha256"))
