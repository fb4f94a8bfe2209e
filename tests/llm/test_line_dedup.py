"""Line de-duplication against a direct pass over all documents, and the perfect hash."""

from __future__ import annotations

import numpy as np

from fulltime.llm import line_dedup
from fulltime.llm.perfect_hash import PerfectHash
from fulltime.llm.text import WHITE_SPACE
from tests.llm.rows import LOWER, document_rows


def kept_lines(rows: list[tuple]) -> dict:
    def key(line: str) -> str:
        return line.strip(WHITE_SPACE).translate(LOWER)

    first: dict[str, int] = {}
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None:
                first[key(line)] = min(doc_id, first.get(key(line), doc_id))
    return {(doc_id, text): [x for x in (text or "").split("\n")
                             if doc_id is None or len(key(x)) < 10 or first[key(x)] == doc_id]
            for doc_id, text, *_ in rows}


def test_lines_stay_in_their_first_document_only(docs):
    want = kept_lines(document_rows())
    got = line_dedup.drop_shared_lines(docs).collect()
    assert len(got) == len(document_rows())
    for r in got:
        lines = want[r.doc_id, r.text]
        assert r["_lines"].text == "\n".join(lines)
        assert r["_lines"].n_lines - r["_lines"].n_dropped == len(lines)


def test_a_line_of_most_documents_spreads_over_copies_of_its_shard(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "LINES_PER_SHARD", 8)
    rows = [(i, f"the line that all share\nonly line number {i}\nline of group {i % 5}") for i in range(200)]
    got = line_dedup.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = kept_lines(rows)
    assert all(r["_lines"].text == "\n".join(want[r.doc_id, r.text]) for r in got) and len(got) == 200


def test_the_stage_counts_characters_anew(docs, no_docs):
    cut = line_dedup.without_shared_lines(docs)
    assert cut.columns == docs.columns
    assert all(r.n_chars == len(r.text) for r in cut.collect())
    assert line_dedup.without_shared_lines(no_docs).count() == 0


def test_perfect_hash_fills_its_range_and_survives_storage():
    keys = np.random.default_rng(2).integers(0, 1 << 63, (5000, 2), dtype=np.uint64)
    keys[1:50, 0] = keys[0, 0]
    hashed = PerfectHash.build(keys)
    assert sorted(hashed.index(keys)) == list(range(5000))
    again = PerfectHash.from_bytes(hashed.to_bytes(), hashed.sizes)
    assert (again.index(keys) == hashed.index(keys)).all()
    assert len(PerfectHash.build(keys[:0]).index(keys)) == 5000
