"""Stretches of a text that repeat themselves, such as a phrase said again and again.

A run is a stretch of words in which every word equals the one a period later, with at least two
full periods and ``MIN_WORDS`` words, taken as long as it goes. A run of period p holds a place of
every grid that is fine enough for p, so for each period only the places of its grid are looked
at; all grids together have about n log n places. A grammar of the text then tells how far two
places a period apart agree in both directions, which gives the run's exact ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulltime.llm.batches import Words, as_lists, slices
from fulltime.llm.recompression import Grammar

MIN_WORDS = 12
# Grid places that are looked at together.
PLACES_AT_ONCE = 1 << 20

_RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_TYPE = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def _candidates(sequence: np.ndarray, begins: np.ndarray, n: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) where the word of a grid place equals the one a period later, for texts
    that begin at ``begins`` and have ``n`` words."""
    periods = np.where(n >= MIN_WORDS, n // 2, 0)
    text = np.repeat(np.arange(len(n)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    grid = np.maximum(period, MIN_WORDS - period)
    places = -(-(n[text] - period) // grid)
    upto = np.cumsum(places)
    at = 0
    while at < len(text):
        to = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + PLACES_AT_ONCE, side="right")))
        own = places[at:to]
        ordinal = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
        place = np.repeat(begins[text[at:to]], own) + ordinal * np.repeat(grid[at:to], own)
        ahead = np.repeat(period[at:to], own)
        equal = sequence[place] == sequence[place + ahead]
        yield place[equal], ahead[equal]
        at = to


def find_runs(codes: np.ndarray, n: np.ndarray) -> np.ndarray:
    """(start, end, period) of every run in several texts, ordered by start and period.

    ``codes`` has the texts' words one after another, ``n`` the number of words of each text;
    starts and ends count words from the first text's first.
    """
    # Before, between and after the texts stand marks, which nothing equals.
    n_marks = len(n) + 1
    sequence = np.insert(codes + n_marks, np.append(0, np.cumsum(n)), np.arange(n_marks))
    begins = np.cumsum(n) - n + np.arange(len(n)) + 1

    grammar = None
    found = [np.zeros((0, 3), np.int64)]
    for place, period in _candidates(sequence, begins, n):
        if grammar is None and len(place):
            grammar = Grammar(sequence, n_marks)
        if not len(place):
            continue
        end = place + period + grammar.agreement(place, place + period, 1)
        start = place - grammar.agreement(place - 1, place + period - 1, -1)
        long = end - start >= np.maximum(MIN_WORDS, 2 * period)
        found.append(np.stack([start[long], end[long], period[long]], axis=1))
    runs = np.concatenate(found)
    # A run is found at several places, and with multiples of its period: the smallest one counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    smallest = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]
    runs = runs[smallest]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    skipped = np.searchsorted(begins, runs[:, 0], side="right")
    runs[:, :2] -= skipped[:, None]
    return runs


def _runs_of_slice(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    n = np.bincount(words.owners, minlength=len(texts))
    runs = find_runs(words.codes.astype(np.int64), n)

    # All words of a run but those of its first period are repeats.
    edges = np.zeros(len(words.codes) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 1], -1)
    kept = np.cumsum(edges[:-1]) == 0
    left = words.distinct.take(pa.array(words.codes[kept]))
    collapsed = pc.binary_join(as_lists(left, words.owners[kept], len(texts)), " ")

    begins = np.cumsum(n) - n
    owners = words.owners[runs[:, 0]]
    rows = pa.StructArray.from_arrays(
        [pa.array(c) for c in (runs[:, 0] - begins[owners], runs[:, 1] - runs[:, 0], runs[:, 2])], fields=list(_RUN_TYPE))
    return pa.StructArray.from_arrays([as_lists(rows, owners, len(texts)), collapsed], ["runs", "collapsed"])


def _runs(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays([_runs_of_slice(texts[s]) for s in slices(texts)])


def repeated_runs(text: Column) -> Column:
    """A struct of ``runs``, ordered by start and then period, and ``collapsed``: the text's words
    without those that only repeat a run's first period, one space between them.

    Runs have ``start`` (number of the first word, from 0), ``length`` and ``period`` in words. A
    null text has no runs and is empty when collapsed.
    """
    return F.arrow_udf(_runs, _TYPE)(text)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of its runs, its longest run (of equally long ones the first, then
    the one of smaller period), and digests of all runs and of the collapsed text."""
    found = docs.select("doc_id", repeated_runs(F.col("text")).alias("_r")).select("doc_id", "_r.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("finer"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    start, period = -F.col("_best.before"), -F.col("_best.finer")
    return found.withColumn("_best", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), F.col("_best.length").alias("length"),
        period.alias("period"), F.floor(F.lit(1000) * F.col("_best.length") / period).alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
