import numpy as np
from pyspark.sql import functions as F

from tessera.operators import dense_search as ds
from tessera.sources.corpus import VECTOR_DIM


def clustered(spark, monkeypatch):
    """Made-up vectors near a few directions, some documents and a query without one, and copies."""
    monkeypatch.setattr(ds, "PIVOTS", 16)
    monkeypatch.setattr(ds, "GROUP_DOCS", 30)
    monkeypatch.setattr(ds, "BLOCK_DOCS", 40)
    rng = np.random.default_rng(3)
    topics = rng.normal(size=(8, VECTOR_DIM))
    near = lambda i: (lambda v: (v / np.linalg.norm(v)).astype(np.float32).tolist())(
        topics[i % 8] + rng.normal(scale=0.05, size=VECTOR_DIM))
    docs = {f"d{i:03d}": near(i) if i % 11 else None for i in range(600)}
    docs |= {f"e{i:02d}": docs["d001"] for i in range(30)}
    queries = {f"q{i}": near(i) if i else None for i in range(6)}
    rows = [("c", kind, key, v) for kind, items in (("doc", docs), ("query", queries)) for key, v in items.items() if v]
    vectors = spark.createDataFrame(rows, "corpus string, item_kind string, item_key string, vec array<float>")
    blocks = ds.vector_blocks(spark.createDataFrame([("c", k) for k in docs], "corpus string, doc_key string"), vectors)
    asked = ds.query_vectors(spark.createDataFrame([("c", k) for k in queries], "corpus string, query_key string"), vectors)
    order = {}
    for q, u in queries.items():
        scores = {d: round(float(np.dot(u, np.array(v, float))), 9) if u and v else 0.0 for d, v in docs.items()}
        order[q] = sorted(docs, key=lambda d: (-scores[d], d))
    return asked, blocks, order


def test_top_lists_skip_blocks_and_equal_a_full_sort(spark, monkeypatch):
    asked, blocks, order = clustered(spark, monkeypatch)
    scored = []
    scan = ds._scan
    monkeypatch.setattr(ds, "_scan", lambda visits, *rest: scored.append(visits) or scan(visits, *rest))
    found = {}
    for r in ds.dense_top(asked, blocks, 10).orderBy("rank").collect():
        found.setdefault(r["query_key"], []).append(r["doc_key"])
    assert found == {q: docs[:10] for q, docs in order.items()}
    visited = sum(v.where("query_key != 'q0'").agg(F.sum("size")).first()[0] or 0 for v in scored)
    assert visited < 0.3 * 5 * 630
    assert all(len(v) == 630 for v in ds.dense_top(asked, blocks, 700).groupBy("query_key").agg(
        F.collect_set("doc_key")).toPandas().iloc[:, 1])


def test_ranks_equal_a_full_sort(spark, monkeypatch):
    asked, blocks, order = clustered(spark, monkeypatch)
    every = ds.dense_top(asked, blocks, 700)
    probes = every.where(F.xxhash64("query_key", "doc_key") % 9 == 0).select(
        "query_key", "doc_key", F.col("score").alias("dense"))
    rows = ds.dense_ranks(asked, blocks, probes).collect()
    assert len(rows) == probes.count() > 100
    assert all(order[r["query_key"]][r["rank"] - 1] == r["doc_key"] for r in rows)
