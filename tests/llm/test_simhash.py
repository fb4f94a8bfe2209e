"""Fingerprints, links and components against direct computation."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from fulltime.llm import simhash
from fulltime.llm.components import connected_components
from tests.llm.rows import LOWER, PROSE, document_rows, words


def plain_fingerprint(text: str | None) -> int:
    ws = words((text or "").translate(LOWER))
    shingles = [" ".join(ws[i:i + 3]) for i in range(max(1, len(ws) - 2))] if ws else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def plain_roots(prints: list[int]) -> dict[int, int]:
    values = np.array(sorted(set(prints)))
    near = [np.nonzero(np.bitwise_count((values ^ v).view(np.uint64)) <= 2)[0] for v in values]
    root = values.copy()
    while (least := np.array([root[n].min() for n in near])).tolist() != root.tolist():
        root = least
    return dict(zip(values.tolist(), root.tolist()))


def test_fingerprints_match_the_definition():
    for _, text, *_ in document_rows():
        assert simhash.simhash(text) == plain_fingerprint(text)


def test_cuts_keep_pairs_of_two_bits_together_and_end_at_eight_bits():
    masks, rnd = [0], random.Random(2)
    for free in (32, 16, 8):
        masks = sorted({f for m in masks for f in simhash.finer_masks(m)})
        assert {64 - m.bit_count() for m in masks} == {free}
        for _ in range(200):
            a, b = rnd.sample(range(64), 2)
            assert any(not m >> a & 1 and not m >> b & 1 for m in masks)


@pytest.mark.parametrize("table_size", [simhash.TABLE_SIZE, 1 << 6])
def test_links_connect_what_two_bits_connect_in_small_and_large_groups(spark, monkeypatch, table_size):
    monkeypatch.setattr(simhash, "TABLE_SIZE", table_size)
    rnd = random.Random(5)
    prints = {rnd.getrandbits(63) for _ in range(100)}
    center = rnd.getrandbits(63)
    while len(prints) < 900:
        flips = rnd.sample(range(18), rnd.randint(0, 5))
        prints.add(center ^ sum(1 << b for b in flips))
    table = spark.createDataFrame([(p,) for p in prints], "fp long")
    got = {r.node: r.root for r in connected_components(simhash.fingerprint_links(table)).collect()}
    want = plain_roots(list(prints))
    sizes = np.unique(list(want.values()), return_counts=True)
    assert got == {p: r for p, r in want.items() if dict(zip(*sizes))[r] > 1}


def test_components_of_a_long_chain_in_any_order(spark):
    nodes = random.Random(1).sample(range(1000), 300)
    links = spark.createDataFrame(list(zip(nodes, nodes[1:])), "a long, b long")
    got = connected_components(links).collect()
    assert {r.node for r in got} == set(nodes) and {r.root for r in got} == {min(nodes)} and len(got) == 300


def test_documents_get_the_smallest_key_of_their_component(docs, no_docs):
    rows = document_rows()
    roots = plain_roots([plain_fingerprint(r[1]) for r in rows])
    least: dict[int, int] = {}
    for doc_id, text, *_ in rows:
        root = roots[plain_fingerprint(text)]
        least[root] = min(least.get(root, doc_id), doc_id) if doc_id is not None and root in least else \
            least.get(root, doc_id)
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert all(r.component_id == least[roots[r.fp]] for r in got)
    assert simhash.near_duplicates(no_docs).count() == 0


def test_one_document_of_each_component_stays(spark, docs):
    # A copy of document 3 under the doc_id of another text, and a text that only a row without a doc_id has.
    more = spark.createDataFrame([(11, PROSE), (None, "text of a row without a key")], "doc_id long, text string")
    every = docs.unionByName(more, allowMissingColumns=True)
    kept = simhash.keep_one_per_component(every)
    assert kept.columns == docs.columns
    rows = kept.collect()
    roots = plain_roots([simhash.simhash(r.text) for r in every.collect()])
    assert sorted(roots[simhash.simhash(r.text)] for r in rows) == sorted(set(roots.values()))
    assert [r.doc_id for r in rows if r.text == PROSE] == [3]
    assert [r.text for r in rows if r.doc_id is None] == ["text of a row without a key"]
