"""Components of documents that share shingles, against comparing every pair of sets."""

from __future__ import annotations

import random

import pytest

from fulltime.llm import shingle_sets
from tests.llm.rows import LOWER, document_rows, words


def plain_set(text: str | None) -> frozenset:
    ws = words((text or "").translate(LOWER))
    return frozenset(tuple(ws[i:i + 3]) for i in range(max(1, len(ws) - 2))) if ws else frozenset()


def plain_components(rows: list[tuple]) -> list[tuple]:
    """(key, set size, smallest key reachable) of each row."""
    sets = [plain_set(text) for _, text in rows]
    names = [key for key, _ in rows]

    def linked(a: frozenset, b: frozenset) -> bool:
        return bool(a) and 100 * len(a & b) >= 85 * len(a | b)

    near = [[j for j, b in enumerate(sets) if linked(a, b)] for a in sets]
    changed = True
    while changed:
        changed = False
        for i, others in enumerate(near):
            known = [names[j] for j in others if names[j] is not None]
            if known and names[i] != min(known) and (names[i] is None or min(known) < names[i]):
                names[i], changed = min(known), True
    return [(key, len(s), name) for (key, _), s, name in zip(rows, sets, names)]


def near_copies() -> list[tuple]:
    """Made-up texts with copies changed in some places, from hardly to too much."""
    rnd, rows = random.Random(8), []
    for _ in range(12):
        text = [f"w{rnd.randrange(500)}" for _ in range(rnd.choice([3, 40, 200]))]
        for changes in (0, 0, 1, 2, 3, 5, 8):
            copy = list(text)
            for _ in range(changes):
                copy[rnd.randrange(len(copy))] = f"x{rnd.randrange(10**6)}"
            rows.append(" ".join(copy))
    rnd.shuffle(rows)
    return list(enumerate(rows, 1000))


@pytest.mark.parametrize("region, block", [(shingle_sets.REGION, shingle_sets.BLOCK), (2, 3)])
def test_components_match_comparing_all_pairs(spark, docs, monkeypatch, region, block):
    monkeypatch.setattr(shingle_sets, "REGION", region)
    monkeypatch.setattr(shingle_sets, "BLOCK", block)
    more = spark.createDataFrame(near_copies(), "doc_id long, text string")
    every = docs.select("doc_id", "text", "id").unionByName(more, allowMissingColumns=True)
    got = [tuple(r) for r in shingle_sets.near_duplicate_sets(every).collect()]
    want = plain_components([(key, text) for key, text, *_ in document_rows()] + near_copies())
    order = lambda r: [(x is None, x) for x in r]
    assert sorted(got, key=order) == sorted(want, key=order)


def test_no_documents(no_docs):
    assert shingle_sets.near_duplicate_sets(no_docs).count() == 0
