"""Source targets against step-by-step sharing; shards under growth."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from fulltime.llm import mixing, sharding
from tests.llm.rows import document_rows, words


def shared_out(sizes: dict) -> dict:
    """Targets found by sharing the excess again until no source is above its limit."""
    order = sorted(s for s in sizes if s is not None) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target: dict = {}
    while True:
        left = 1.5 * sum(sizes.values()) - sum(target.values())
        free = [s for s in sizes if s not in target]
        level = left / sum(weight[s] for s in free)
        above = [s for s in free if level * weight[s] > 2 * sizes[s]]
        if not above:
            return target | {s: level * weight[s] for s in free}
        target |= {s: 2.0 * sizes[s] for s in above}


def test_targets_and_copies(docs, no_docs):
    sizes: dict = defaultdict(int)
    for _, text, _, source, *_ in document_rows():
        sizes[source] += len(words(text))
    want = shared_out(sizes)
    for r in mixing.plan_mix(docs).collect():
        source = r["_doc"].source
        assert r.size == len(words(r["_doc"].text)) and r.source_size == sizes[source]
        assert abs(r.target - want[source]) < 1e-6 * sum(sizes.values())
        assert r.copies in (int(r.target / r.source_size + 1e-9), int(r.target / r.source_size + 1e-9) + 1)
    assert mixing.mixed_documents(no_docs).count() == 0


def test_a_source_without_words_has_target_zero(spark):
    rows = [(1, None, "a"), (2, "", "a"), (3, "some words here", "b")]
    got = mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {(r["_doc"].doc_id, r.target, r.copies) for r in got if r.size == 0} == {(1, 0.0, 0), (2, 0.0, 0)}


def test_taken_words_come_near_the_target_and_reruns_agree(spark):
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("five words are in here").alias("text"),
                                     F.when(F.col("id") % 3 == 0, "rare").otherwise("common").alias("source"))
    mixed = mixing.mixed_documents(docs)
    taken = {r.source: 5 * r["count"] for r in mixed.groupBy("source").count().collect()}
    want = shared_out({"rare": 5 * 6667, "common": 5 * 13333})
    assert all(abs(taken[s] / want[s] - 1) < 0.02 for s in want)
    assert Counter(r.doc_id for r in mixed.collect()) == Counter(r.doc_id for r in mixed.repartition(7).collect())


def test_an_added_shard_takes_rows_only_into_itself(spark):
    key = F.col("id")
    shards = spark.range(30000).select(*[sharding.jump_shard(key, n).alias(str(n)) for n in (1, 16, 17)]).collect()
    moved = [r for r in shards if r["16"] != r["17"]]
    assert {r["17"] for r in moved} == {16} and {r["1"] for r in shards} == {0}
    assert abs(len(moved) / 30000 * 17 - 1) < 0.1
    assert all(abs(n / 30000 * 16 - 1) < 0.1 for n in Counter(r["16"] for r in shards).values())


def test_slots_have_no_gaps_with_null_and_repeated_keys(docs):
    rows = docs.select("doc_id", sharding.jump_shard(F.col("doc_id"), 3).alias("shard"))
    by_shard = defaultdict(list)
    for r in sharding.number_in_shards(rows, "shard", ["doc_id"], "doc_id").collect():
        by_shard[r.shard].append(r.slot)
    assert sum(map(len, by_shard.values())) == len(document_rows())
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
