"""Measurements against a direct count, and policies on the ledger."""

from __future__ import annotations

from collections import Counter

from fulltime.llm import quality
from tests.llm.rows import document_rows, words


def repeated_words(ws: list[str], width: int = 8) -> int:
    windows = [tuple(ws[i:i + width]) for i in range(len(ws) - width + 1)]
    seen = Counter(windows)
    return len({i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(width)})


def test_measurements_match_a_direct_count(docs):
    got = {(r.doc_id, r.text): r for r in quality.quality_ledger(docs).collect()}
    for doc_id, text, *_ in document_rows():
        row, ws = got[doc_id, text], words(text)
        lines = [line for line in (text or "").split("\n") if words(line)]
        assert (row.n_words, row.word_chars) == (len(ws), sum(map(len, ws)))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == repeated_words(ws)


def test_windows_that_overlap_count_their_words_once():
    ws = [w.encode() for w in "a b a b a b a b a b x".split()]
    assert quality.words_in_repeats(ws) == repeated_words([w.decode() for w in ws]) == 10
    assert quality.words_in_repeats(ws[:8]) == 0


def test_a_policy_rejects_by_its_own_rules_only(docs):
    ledger = quality.quality_ledger(docs)
    lenient = quality.Policy("symbols-1", ("too_many_symbols",))
    rejected = {r.text for r in ledger.where(~quality.passes(lenient)).collect()}
    assert "#$%& " * 40 in rejected and "short text" not in rejected and None not in rejected


def test_ablations_count_what_only_one_rule_rejects(docs):
    ledger = quality.quality_ledger(docs)
    bits = [r.failed_rules & quality.DEFAULT_POLICY.mask for r in ledger.collect()]
    for r in quality.ablations(ledger, quality.DEFAULT_POLICY).collect():
        bit = 1 << quality.RULE_NAMES.index(r.rule)
        assert (r.n_failed, r.n_only_this) == (sum(b & bit != 0 for b in bits), sum(b == bit for b in bits))


def test_the_stage_keeps_prose_and_its_columns(docs, no_docs):
    kept = quality.keep_good_documents(docs)
    assert kept.schema == docs.schema
    texts = [r.text for r in kept.collect()]
    assert texts.count(document_rows()[0][1]) == 4
    assert not {None, "", "short text", "#$%& " * 40, "a b c d e f g h " * 30} & set(texts)
    assert quality.keep_good_documents(no_docs).count() == 0
