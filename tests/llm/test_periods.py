"""Runs of repeated words against a direct search, and the collapsed texts."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from fulltime.llm.periods import find_runs, repeated_runs, run_digests
from fulltime.llm.recompression import Grammar
from tests.llm.rows import SCHEMA, words


def plain_runs(ws: list) -> list[tuple[int, int, int]]:
    """(start, length, period) by walking along every period."""
    smallest: dict = {}
    for p in range(1, len(ws) // 2 + 1):
        equal = [a == b for a, b in zip(ws, ws[p:])] + [False]
        start = 0
        for i, same in enumerate(equal):
            if not same:
                if i - start + p >= max(12, 2 * p):
                    smallest.setdefault((start, i - start + p), p)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in smallest.items())


def random_text(rnd: random.Random) -> list[int]:
    ws = [rnd.randrange(rnd.choice([1, 2, 3, 40])) for _ in range(rnd.choice([0, 1, 11, 12, 40, 150]))]
    if ws and rnd.random() < 0.7:
        at, period = rnd.randrange(len(ws)), rnd.randint(1, 1 + len(ws) // 3)
        ws = [w if i < at else ws[min(at + (i - at) % period, len(ws) - 1)] for i, w in enumerate(ws)]
    return ws


def test_runs_match_a_direct_search():
    rnd = random.Random(3)
    for _ in range(150):
        texts = [random_text(rnd) for _ in range(rnd.randint(1, 6))]
        n = np.array([len(t) for t in texts])
        got = [tuple(r) for r in find_runs(np.array([w for t in texts for w in t], np.int64), n).tolist()]
        begins = np.cumsum(n) - n
        assert got == [(b + s, b + s + k, p) for b, t in zip(begins, texts) for s, k, p in plain_runs(t)]


def test_agreement_of_any_two_places():
    rnd = random.Random(4)
    for _ in range(60):
        inner = [rnd.randrange(2, 2 + rnd.choice([1, 2, 5])) for _ in range(rnd.randint(2, 60))]
        sequence = [0, *inner, 1]
        a, b = np.triu_indices(len(inner), 1)
        a, b = a + 1, b + 1
        grammar = Grammar(np.array(sequence), 2)
        ahead, back = grammar.agreement(a, b, 1), grammar.agreement(a, b, -1)
        for x, y, f, r in zip(a.tolist(), b.tolist(), ahead.tolist(), back.tolist()):
            assert sequence[x:x + f] == sequence[y:y + f] and sequence[x + f] != sequence[y + f]
            assert sequence[x - r + 1:x + 1] == sequence[y - r + 1:y + 1] and sequence[x - r] != sequence[y - r]


def test_runs_and_collapsed_texts_of_documents(spark, docs, no_docs):
    said_again = "before " + "say it again and " * 9 + "after a a a a a a a a a a a a a a"
    own = spark.createDataFrame([(900, said_again), (901, " ".join(["x"] * 3000))], "doc_id long, text string")
    every = docs.select("doc_id", "text").unionByName(own)
    for r in every.select("text", repeated_runs(F.col("text")).alias("found")).collect():
        ws = words(r.text)
        runs = [tuple(x) for x in r.found.runs]
        if len(ws) < 5000:
            assert runs == plain_runs(ws)
        repeats = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert r.found.collapsed == " ".join(w for i, w in enumerate(ws) if i not in repeats)
    longest = {r.doc_id: r for r in run_digests(every).collect()}
    assert (longest[900].start, longest[900].length, longest[900].period, longest[900].exponent_milli) == (1, 36, 4, 9000)
    assert longest[900].n_runs == 2 and longest[901].exponent_milli == 3_000_000
    assert longest[4].n_runs == 0 and longest[4].start is None and longest[4].runs_sha256 is not None
    assert run_digests(no_docs).count() == 0


def test_no_texts_have_no_runs(spark):
    assert spark.createDataFrame([], SCHEMA).select(repeated_runs(F.col("text"))).count() == 0
