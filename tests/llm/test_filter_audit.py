import re
from itertools import permutations
from urllib.parse import urlparse

from corpora import odd_documents, prose
from pyarrow import parquet
from pyspark.sql import functions as F

from tessera.llm.filter_audit import audit_filters, failed_filters
from tessera.llm.term_matrix import document_term_matrix, row_measures


def failed(text, doc_id, docs):
    text, words = text or "", [w for w in re.split("[\x20\x09-\x0d]+", text or "") if w]
    copy = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t in docs)
    return {f for f, fails in zip("ABCDE", (
        len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
        any(c in "#$%&*|" for c in text), copy)) if fails}


def corpus(spark):
    docs = odd_documents(spark)
    extra = [(100, "CAPITALS " * 60, None, "site0", 1), (101, " ".join(f"w{i}" for i in range(60)), "en", "site0", 1),
             (102, " ".join(f"w{i}" for i in range(60)), "en", "site1", 1), (103, prose(60, 8) + " a|b", "en", "", 1)]
    return docs.union(spark.createDataFrame(extra, docs.schema))


def test_matrix_counts_every_word(spark):
    docs = corpus(spark)
    matrix = document_term_matrix(docs, keep=["doc_id", "n_chars"])
    words = {r["word_id"]: bytes(r["word"]) for r in matrix.words.collect()}
    texts = [r["text"] or "" for r in docs.collect()]
    assert len(words) == matrix.words.count() == len({w for t in texts for w in t.encode().split()})
    found = []
    for shard in matrix.shards.collect():
        starts = shard["row_starts"]
        assert len(starts) == len(shard["rows"]) + 1
        for a, b in zip(starts, starts[1:]):
            found.append(sorted((words[i], n) for i, n in zip(shard["word_ids"][a:b], shard["counts"][a:b])))
    want = [sorted((w, t.encode().split().count(w)) for w in set(t.encode().split())) for t in texts if len(t) < 5000]
    assert all(w in found for w in want) and len(found) == len(texts)
    assert row_measures(document_term_matrix(docs.limit(0))).count() == 0


def test_audit_equals_running_the_filters(spark):
    docs = corpus(spark)
    rows = [(r["doc_id"], r["text"], r["source"] or "") for r in docs.collect()]
    fails = [(part, doc_id or 0, failed(text, doc_id, [(i, t) for i, t, _ in rows])) for doc_id, text, part in rows]
    got = failed_filters(docs, keep=["doc_id", "source"])
    assert got.columns == ["doc_id", "source", "failed"]
    audit = audit_filters(got, F.coalesce("source", F.lit("")), F.col("doc_id") % 2 == 1, F.col("doc_id") % 3 == 1)
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in audit.collect()}
    parts = {part for part, _, _ in fails}
    assert len(found) == 600 * len(parts) == audit.count()
    removed_by, want = {}, {}
    for part in parts:
        mine = [(i, f) for p, i, f in fails if p == part]
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, own in enumerate(order, 1):
                gone = [d for d in left if own in d[1]]
                left = [d for d in left if own not in d[1]]
                removed_by[part, own] = removed_by.get((part, own), 0) + len(gone)
                want[part, order, step] = (
                    len(left), len(gone), sum(own in f for _, f in mine) - len(gone), sum(f == {own} for _, f in mine),
                    sum(i % 2 == 1 for i, _ in gone), sum(i % 3 == 1 for i, _ in gone))
    assert found == {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_shards_are_read_one_at_a_time(spark):
    docs = spark.range(0, 25_000, 1, 1).selectExpr("id", "concat('word ', id) AS text")
    files = [parquet.ParquetFile(urlparse(f).path) for f in document_term_matrix(docs).shards.inputFiles()]
    shards = sum(f.metadata.num_rows for f in files)
    assert shards > len(files) and sum(f.num_row_groups for f in files) == shards
