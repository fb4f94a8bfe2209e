"""Quality rules as a ledger of failure bits.

Every document is measured once and every rule is evaluated once; the ledger row keeps the
measurements and one bit per failed rule. A policy is a named set of rules: applying it, or
comparing what each of its rules removes, is bit arithmetic on the stored ledger and never
reads a text again.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fulltime.llm.text import WHITE_SPACE, documents

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stuttered"]
_MEASURE_TYPE = "struct<" + ",".join(f"{m}:bigint" for m in MEASURES) + ">"


def _rules() -> dict[str, Column]:
    """The failing condition of each rule over the measurements. A rule's bit is its place
    here, so new rules go to the end and stored ledgers stay readable."""
    m = {name: F.col(name) for name in MEASURES}
    return {
        "too_few_words": m["n_words"] < 20,
        "repeated_passages": 100 * m["n_repeat_words"] > 30 * m["n_words"],
        "too_many_symbols": 10 * m["n_symbols"] > m["n_words"],
        "repeated_lines": (m["n_dup_lines"] > 3) & (100 * m["n_dup_lines"] > 30 * m["n_lines"]),
        "very_short_words": m["word_chars"] < 2 * m["n_words"],
        "very_long_words": m["word_chars"] > 20 * m["n_words"],
        "stuttered_words": 100 * m["n_stuttered"] > 30 * m["n_words"],
    }


RULE_NAMES = ["too_few_words", "repeated_passages", "too_many_symbols", "repeated_lines", "very_short_words",
              "very_long_words", "stuttered_words"]


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a document that fails any of them is rejected."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << RULE_NAMES.index(r) for r in self.rules)


BASE_POLICY = Policy("base-1", ("too_few_words", "repeated_passages"))
DEFAULT_POLICY = Policy("default-1", tuple(RULE_NAMES))


def words_in_repeats(words: list[bytes], width: int = WINDOW) -> int:
    """Words that lie in a window of ``width`` words found at least twice in the list.

    Windows are compared exactly: equal windows of a span get equal ranks, and the rank of a
    longer span is the rank of the pair of shorter ones that cover it.
    """
    n = len(words) - width + 1
    if n < 2:
        return 0
    places: dict[bytes, int] = {}
    ranks = np.fromiter((places.setdefault(w, len(places)) for w in words), np.int64, len(words))
    span = 1
    while span < width:
        step = min(span, width - span)
        pairs = ranks[:-step] * len(words) + ranks[step:]
        distinct, ranks = np.unique(pairs, return_inverse=True)
        if len(distinct) == len(pairs):
            return 0
        span += step
    repeated = np.bincount(ranks)[ranks] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += repeated
    edges[width:] -= repeated
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def measure(text: str) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        words_in_repeats(words),
        len(lines),
        sum(map(bytes.__eq__, words, words[1:])),
    )


def _measures(texts: pa.Array) -> pa.Array:
    rows = [measure(t.as_py() or "") for t in texts]
    columns = np.array(rows, np.int64).reshape(len(rows), len(MEASURES)).T
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], MEASURES)


def quality_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measurements and ``failed_rules``, one bit per failed rule.

    A null text counts as an empty one. Columns of ``docs`` that carry the name of a ledger
    column are replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in {*MEASURES, "failed_rules"}]
    measured = docs.select(*kept, F.arrow_udf(_measures, _MEASURE_TYPE)(F.col(text)).alias("_m")).select(*kept, "_m.*")
    bits = [F.when(fails, F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(_rules().values())]
    return measured.withColumn("failed_rules", reduce(Column.bitwiseOR, bits).cast("long"))


def passes(policy: Policy) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy.mask)) == 0


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of the policy: documents that fail it, and documents that only it rejects.

    The ledger shrinks to one count per combination of failed rules before anything else.
    """
    combos = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(policy.mask)).alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << RULE_NAMES.index(r)).alias("bit"))
                                for r in policy.rules])).alias("r")
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (combos.select("bits", "count", rules).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0)).alias("n_failed"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count"))), F.lit(0))
                 .alias("n_only_this"))
            .withColumn("policy", F.lit(policy.version)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measurements and verdict of every document: ``base_failed`` by the base policy and
    ``kept`` by the default policy, which contains the base rules."""
    return quality_ledger(documents(spark, root).select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE_POLICY)).alias("base_failed"), passes(DEFAULT_POLICY).alias("kept"), "failed_rules")


def keep_good_documents(docs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The documents that pass the policy, with their own columns only."""
    ledger = quality_ledger(docs.select(F.struct("*").alias("_doc"), F.col("text")))
    return ledger.where(passes(policy)).select("_doc.*")
