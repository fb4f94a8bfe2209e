"""Token counts and byte-level BPE against the tokenizer libraries themselves."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from fulltime.llm import byte_bpe, token_counts
from tests.llm.rows import TEXTS, document_rows

FOLDER = Path(os.environ["TOKENIZER_DIR"])
ALPHABET = [" ", "  ", "a", "ab", "\n", "\t", "▁", "é", "<s>", "日本", "😀", "　", "\x85", "\x1c", "'s", "12", " b", "\0"]


def random_texts(n: int) -> list[str]:
    rnd = random.Random(4)
    return ["".join(rnd.choices(ALPHABET, k=rnd.randint(0, 60))) for _ in range(n)]


@pytest.mark.parametrize("part_chars", [5, 1 << 16])
def test_counts_of_cut_texts_match_the_whole(monkeypatch, part_chars):
    monkeypatch.setattr(token_counts, "PART_CHARS", part_chars)
    model = (FOLDER / token_counts.MODEL_FILE).read_bytes()
    plain = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = random_texts(500) + [t or "" for t in TEXTS]
    got = token_counts.TokenCounter(model).count(iter(texts), len(texts))
    assert got.tolist() == [len(plain.encode(t)) for t in texts]


def test_batches_are_balanced_by_bytes(monkeypatch):
    monkeypatch.setattr(token_counts, "BATCH_BYTES", 600)
    counter = token_counts.TokenCounter((FOLDER / token_counts.MODEL_FILE).read_bytes())
    model, sizes = counter.model, []

    class Recorder:
        def encode(self, batch, **options):
            sizes.append(sum(len(t.encode()) for t in batch))
            return model.encode(batch, **options)

    counter.model = Recorder()
    texts = ["a" * 100, "日" * 100] * 30 + ["b" * 2000]
    got = counter.count(iter(texts), len(texts))
    assert got.tolist() == [len(model.encode(t)) for t in texts]
    assert sizes == [500] + [400] * 28 + [300, 2000]  # only a text that is too long alone is over the limit


@pytest.mark.parametrize("file", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_ids_match_the_rank_library_and_decode_to_the_text(monkeypatch, file):
    monkeypatch.setattr(byte_bpe, "PART_CHARS", 9)
    ranks = (FOLDER / file).read_bytes()
    vocabulary = {t: i for i, t in enumerate(byte_bpe.read_ranks(ranks))}
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={})
    codec = byte_bpe.ByteBpe(ranks)
    for text in random_texts(500) + [t or "" for t in TEXTS]:
        ids = codec.encode(text)
        assert ids.tolist() == plain.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_both_run_over_documents(docs, no_docs):
    tokenized = byte_bpe.tokenized_documents(docs)
    rows = tokenized.collect()
    assert len(rows) == len(document_rows()) and all(r.round_trip for r in rows)
    ranks = str(FOLDER / byte_bpe.RANK_FILE)
    ids = docs.select("text", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    assert all(bytes(r.b) == (r.text or "").encode() for r in ids.select("text", byte_bpe.decode(F.col("ids"), ranks).alias("b")).collect())
    model = str(FOLDER / token_counts.MODEL_FILE)
    counted = docs.select("text", token_counts.count_tokens(F.col("text"), model).alias("n")).collect()
    assert all((r.n == 0) == (not r.text) for r in counted)
    assert byte_bpe.tokenized_documents(no_docs).count() == 0
