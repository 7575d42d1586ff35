"""Copies stay in one shard, and shards stay equal in bytes and rows."""

import collections

import pytest

from catalog_docs.llm import sharding

DOCUMENTS = "doc_id long, text string, shard string"


def _shards(spark, texts):
    rows = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], DOCUMENTS)
    placed = sharding.sharded(sharding._measured(rows)).collect()
    assert sorted(r.doc_id for r in placed) == list(range(len(texts)))
    slots = collections.defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return placed


def _spread(placed, value):
    sums = collections.Counter({shard: 0 for shard in range(sharding.SHARDS)})
    for r in placed:
        sums[r.shard] += value(r)
    return max(sums.values()) / (sum(sums.values()) / sharding.SHARDS)


def test_groups_are_divided_only_if_they_fill_much_of_a_shard(spark):
    # One group takes a fifth of a shard, one takes several shards, and the rest differ.
    texts = [f"word {i} " * 20 for i in range(4000)] + ["copy of a text " * 10] * 100 + ["found everywhere " * 10] * 2000
    placed = _shards(spark, texts)
    shards = collections.defaultdict(set)
    for r in placed:
        shards[texts[r.doc_id]].add(r.shard)
    assert {t for t, s in shards.items() if len(s) > 1} == {texts[-1]}
    assert _spread(placed, lambda r: r.size) < 1.01 and _spread(placed, lambda r: 1) < 1.02


@pytest.mark.parametrize("empty", ["", None])
def test_rows_stay_equal_with_many_empty_texts(spark, empty):
    placed = _shards(spark, [empty] * 3000 + [f"a long text {i} " * 50 for i in range(1000)])
    assert _spread(placed, lambda r: r.size) < 1.02 and _spread(placed, lambda r: 1) < 1.02


def test_no_documents_need_no_shard(spark):
    assert _shards(spark, []) == []
