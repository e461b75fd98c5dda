from collections import Counter

import pytest
from corpora import odd_documents

from tessera.llm.sharding import assign_shards, fill_table, lookup_table


def test_shards_share_the_slots_evenly_and_few_rows_move():
    names = [f"s{i}" for i in range(20)]
    full, less = fill_table(names, 1009), fill_table(names[:-1], 1009)
    counts = Counter(full)
    assert set(counts) == set(range(20)) and max(counts.values()) - min(counts.values()) <= 1
    moved = sum(a != b for a, b in zip(full, less) if a != 19)
    assert moved < 0.1 * 1009


def test_same_shard_for_same_key_and_no_row_lost(spark):
    shards = ["a", "b", "c"]
    docs = odd_documents(spark).withColumnRenamed("lang", "Shard")
    placed = assign_shards(docs, ["doc_id"], shards, 101)
    rows = placed.collect()
    assert len(rows) == docs.count()
    assert placed.columns == ["doc_id", "text", "source", "n_chars", "slot", "shard"]
    table = {r["slot"]: r["shard"] for r in lookup_table(spark, shards, 101).collect()}
    assert len(table) == 101 and all(table[r["slot"]] == r["shard"] for r in rows)
    by_id = {}
    for r in rows:
        if r["doc_id"] is not None:
            assert by_id.setdefault(r["doc_id"], r["shard"]) == r["shard"]
    assert assign_shards(docs.limit(0), ["doc_id"], shards, 101).count() == 0


def test_rows_without_key_are_spread(spark):
    rows = spark.range(3000).selectExpr("cast(null as string) as key", "id")
    counts = [r["count"] for r in assign_shards(rows, ["key"], ["a", "b", "c"], 101).groupBy("shard").count().collect()]
    assert len(counts) == 3 and min(counts) > 800


def test_bad_tables_are_refused():
    for shards, size in (([], 7), (["a", "a"], 7), (["a"], 8), (["a", "b", "c"], 2)):
        with pytest.raises(ValueError):
            fill_table(shards, size)
