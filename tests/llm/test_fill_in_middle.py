"""Cut documents against a computation with Python strings, and their exact restoration."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from fulltime.llm import batches, fill_in_middle as fim
from tests.llm.rows import SCHEMA, document_rows

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
MARKED = "quotes <P> and <M> itself"  # made up for the test


def plain_cut(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    first, last = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ["".join(p) for p in (units[:first], units[first:last], units[last:])]
    if not text or re.search("<[PSM]>", text) or c % 100 >= 50:
        return len(units), "plain", None, None, text
    if d % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_match_the_definition_and_can_be_undone(spark):
    texts = [t for _, t, *_ in document_rows()] + [MARKED, " x", "x ", "a<P b", "<", "\x1c\x85  y", "é\n\n日本 "]
    rows = [(i, t) for i in range(20) for t in texts] + [(None, "no key here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit("own column"))
    got = fim.fill_in_middle(docs).withColumn("again", fim.restored(F.col("_fim.output"), F.col("_fim.form"))).collect()
    assert len(got) == len(rows)
    assert {r._fim.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert tuple(r._fim) == plain_cut(r.doc_id, r.text)
        assert r.again == (r.text or "") and r.n == "own column"


def test_no_documents(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0


def test_slices_cover_every_text_once():
    import pyarrow as pa

    texts = pa.array(["x" * 5, None, "", "y" * 100, "z", "é" * 4])
    for most in (1, 7, 50, 1000):
        parts = list(batches.slices(texts, most))
        assert [i for p in parts for i in range(len(texts))[p]] == list(range(len(texts)))
    assert list(batches.slices(pa.array([], pa.string()))) == [slice(0, 1)]
