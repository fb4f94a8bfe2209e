"""The corpus pipeline end to end on small documents."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import PROSE


def test_stages_follow_each_other(spark, docs, no_docs):
    kept = docs
    for name, stage in corpus_pipeline.STAGES:
        before, kept = kept, stage(spark, kept, "")
        assert stage(spark, no_docs, "").count() == 0
        if name != corpus_pipeline.STAGES[-1][0]:
            assert kept.columns == before.columns
        if name == "near_dedup":
            assert [r.doc_id for r in kept.collect() if r.text == PROSE and r.doc_id is not None] == [3]
    assert all(r.round_trip for r in kept.collect())


def test_run_reads_the_documents_of_a_folder(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    result = corpus_pipeline.run(spark, scratch)
    assert result.columns == ["doc_id", "source", "ids", "n_tokens", "round_trip"] and result.count() > 0
