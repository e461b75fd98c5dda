"""The jobs over stored tables, compared with plain Python over the same made-up rows."""

import hashlib
import zlib
from collections import Counter

import pytest
from corpora import documents, odd_documents, prose

import corpus_pipeline
from tessera.llm import jobs


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder with small tables; all texts, pages and the credential in them are invented."""
    path = str(tmp_path_factory.mktemp("tables"))
    docs = odd_documents(spark).union(documents(spark, ["password=made4up1 and more"]).selectExpr("200L", "text", "lang", "source", "n_chars"))
    docs.write.parquet(f"{path}/documents.parquet")
    passage = " ".join(prose(60, 2).split()[5:25])
    spark.createDataFrame([("b1", passage), ("b2", "nowhere to be found at all in any of these documents, never"), ("b3", None)],
                          "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(16)], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    pages = [(i, f"https://www.example.com/en/{i}", "<p>" + "same page " * 20 if i < 3 else None) for i in range(5)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def rows(spark, folder, table):
    return spark.read.parquet(f"{folder}/{table}.parquet").collect()


def test_contaminated_documents(spark, folder):
    found = jobs.contaminated_documents(spark, folder).collect()
    assert len(found) == len(rows(spark, folder, "documents"))
    hit = [r for r in found if r["contaminated"]]
    assert hit and {(r["n_items"], r["items_sha256"]) for r in hit} == {(1, hashlib.sha256(b"b1").hexdigest())}
    assert {r["doc_id"] for r in hit} >= {14, 15} and all(r["n_hit"] == 0 for r in found if not r["contaminated"])


def test_documents_without_id_are_spread_over_shards(spark, folder, tmp_path):
    spark.createDataFrame([(None, f"text {i}") for i in range(2000)], "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    counts = Counter(r["shard"] for r in jobs.shard_placement(spark, str(tmp_path)).collect())
    assert len(counts) > 200 and sum(counts.values()) == 2000


def test_held_out_documents(spark, folder):
    for r in jobs.document_scores(spark, folder).collect():
        assert r["doc_id"] is None or r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 7 == 2)
        assert r["score"] < 0 and r["n_known"] <= r["n_tokens"]


def test_archived_pages(spark, folder):
    found = {r["page_id"]: r for r in jobs.archived_pages(spark, folder).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items()} == {
        0: ("response", None), 1: ("revisit", 0), 2: ("revisit", 0), 3: ("response", None), 4: ("response", None)}
    assert all(r["payload_bytes"] == (203 if i < 3 else 0) for i, r in found.items())


def test_pipeline_keeps_clean_documents_and_packs_them(spark, tmp_path):
    long = lambda seed: " ".join(f"{w}{seed * 1000 + i}" for i, w in enumerate(prose(120, seed).split()))
    texts = [long(1), long(1), long(2), "too short", long(3) + " " + long(4), long(5) + "\npassword=made4up1", None]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b1", " ".join(long(4).split()[:30]))], "item_id string, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == {0, 2, 5}
    assert all(sum(r["length"] for r in packed if r["sequence_id"] == s) <= 2048 for s in {r["sequence_id"] for r in packed})
