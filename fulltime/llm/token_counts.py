"""Token counts of whole texts, without keeping the tokens.

Texts go to the tokenizer in batches of about equally many bytes. A long text is cut where no token can
reach across, so its parts' counts add up to the count of the whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fulltime.llm.text import documents

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
# UTF-8 bytes in one call of the tokenizer, and characters in one part of a long text.
BATCH_BYTES = 1 << 19
PART_CHARS = 1 << 16

SPACE_MARK = "▁"
_CUT = re.compile(rf"(?<=[^ {SPACE_MARK}]) (?=.)", re.DOTALL)


class TokenCounter:
    """Counts the tokens of a sentencepiece model.

    Such models write a space as a mark and put one before the text. Where marks only lead the
    vocabulary's pieces, no token spans a character and the space after it, and the space
    dropped at a cut comes back as the mark before the next part. Models that rewrite texts or
    have other pieces get long texts whole.
    """

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        sample = "  ﬁ ①  a "
        self.cuts = (self.model.normalize(sample) == SPACE_MARK + sample.replace(" ", SPACE_MARK)
                     and not any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces))

    def parts(self, text: str) -> Iterator[str]:
        at = 0
        while self.cuts and len(text) - at > PART_CHARS and (cut := _CUT.search(text, at + PART_CHARS)):
            yield text[at:cut.start()]
            at = cut.end()
        yield text[at:]

    def count(self, texts: Iterator[str], n: int) -> np.ndarray:
        """Token counts of ``n`` texts."""
        counts = np.zeros(n, np.int64)
        batch, owners, size = [], [], 0

        def flush() -> None:
            for owner, ids in zip(owners, self.model.encode(batch, num_threads=1)):
                counts[owner] += len(ids)

        for i, text in enumerate(texts):
            for part in self.parts(text):
                n_bytes = len(part.encode())
                if batch and size + n_bytes > BATCH_BYTES:
                    flush()
                    batch, owners, size = [], [], 0
                batch.append(part)
                owners.append(i)
                size += n_bytes
        flush()
        return counts


@lru_cache(maxsize=2)
def _counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def count_tokens(text: Column, model_path: str) -> Column:
    """Tokens of each text, without begin, end or other added tokens; null counts as empty.

    The model file is read here, once, and travels with the job.
    """
    model = Path(model_path).read_bytes()

    def count(texts: pa.Array) -> pa.Array:
        return pa.array(_counter(model).count((t.as_py() or "" for t in texts), len(texts)))

    return F.arrow_udf(count, "bigint")(text)


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the token limit. The model
    lies in ``tokenizer_dir``, by default the folder in the environment's TOKENIZER_DIR."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    counted = documents(spark, root).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens(F.col("text"), model).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
