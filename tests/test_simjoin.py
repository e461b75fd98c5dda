import datetime
import itertools
import math

import pytest
from oracle import assert_same
from pyspark.sql import functions as F
from tessera.operators import simjoin as sj
from tessera.operators import tfidf
from tessera.plans import simjoin_jobs as jobs
from tessera.plans import simjoin_sql as sql
from tessera.plans.common import documents
from tessera.plans.text_jobs import corpus_index
from tessera.sources.corpus import CORPUS_SCHEMA

JOBS = [
    (jobs.sparse_dot, sql.SPARSE_DOT),
    (jobs.exact_pairs, sql.EXACT_PAIRS),
    (jobs.prefix_pairs_lex, sql.PREFIX_PAIRS_LEX),
    (jobs.prefix_pairs_len, sql.PREFIX_PAIRS_LEN),
    (jobs.doc_terms_pairs, sql.DOC_TERMS_PAIRS),
    (jobs.pair_max_common_term, sql.PAIR_MAX_COMMON_TERM),
    (jobs.related_documents, sql.RELATED_DOCUMENTS),
    (jobs.common_terms, sql.COMMON_TERMS),
    (jobs.pair_content, sql.PAIR_CONTENT),
    (jobs.jl_dim, sql.JL_DIM),
    (jobs.jaccard_score, sql.JACCARD_SCORE),
    (jobs.pairs_summary, sql.PAIRS_SUMMARY),
    (jobs.method_comparison_job, sql.METHOD_COMPARISON_JOB),
    (jobs.pairwise_similarity_job, sql.PAIRWISE_SIMILARITY_JOB),
]
IDS = [j.__name__ for j, _ in JOBS]


@pytest.mark.parametrize("job,query", JOBS, ids=IDS)
def test_simjoin_jobs_match_sql(spark, small_dir, job, query):
    assert_same(job(spark, small_dir), small_dir, query)


@pytest.mark.parametrize("job,query", JOBS[:9], ids=IDS[:9])
def test_simjoin_jobs_on_odd_rows(spark, odd_dir, job, query):
    assert_same(job(spark, odd_dir), odd_dir, query)


@pytest.fixture(scope="module")
def index(spark, data_root):
    idx = corpus_index(documents(spark, f"{data_root}/sf0.01"))
    return idx, tfidf.idf_permutation(idx.idf), tfidf.lexical_order(idx.idf)


def _set(df):
    return {(r["corpus"], r["doc_a"], r["doc_b"]): r["similarity"] for r in df.collect()}


@pytest.mark.parametrize("t", [0.0, 0.1, 0.3, 0.5, 0.8, 0.99])
def test_prefix_join_equals_brute_force(index, t):
    idx, by_idf, by_term = index
    brute = _set(sj.brute_pairs(idx.weights, t))
    for order in (by_idf, by_term):
        found = _set(sj.prefix_pairs(idx.weights, order, t))
        near = {k for k, v in brute.items() if abs(v - t) < 1e-9}
        assert set(found) - near == set(brute) - near
        assert all(abs(found[k] - brute[k]) < 1e-9 for k in found if k in brute)


def test_length_filter_is_a_subset(index):
    idx, by_idf, _ = index
    exact = set(_set(sj.brute_pairs(idx.weights, 0.3)))
    lengths = sj.weighted_term_counts(idx.weights)
    kept = set(_set(sj.prefix_pairs(idx.weights, by_idf, 0.3, lengths, 1.2)))
    everything = set(_set(sj.prefix_pairs(idx.weights, by_idf, 0.3, lengths, 1e9)))
    assert kept <= exact and everything == exact


def _docs(spark, bodies):
    rows = [("c", f"d{i}", None, b, "en", None) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "corpus string, doc_key string, title string, body string, "
                                       "lang string, loaded_at timestamp")


def test_single_term_twins_found_at_every_threshold(spark):
    idx = corpus_index(_docs(spark, ["apple apple", "apple apple", "pear", "a b", "123 !!!"]))
    order = tfidf.idf_permutation(idx.idf)
    for t in (0.0, 0.5, 0.9, 0.99):
        pairs = set(_set(sj.prefix_pairs(idx.weights, order, t)))
        assert pairs == {("c", "d0", "d1")}


def test_jaccard_fixture(spark):
    pairs = "corpus string, doc_a string, doc_b string"
    a = spark.createDataFrame([("c", "1", "2"), ("c", "1", "3")], pairs)
    b = spark.createDataFrame([("c", "1", "2"), ("c", "2", "3")], pairs)
    corpora = spark.createDataFrame([("c",), ("empty",)], "corpus string")
    got = {r["corpus"]: (r["both"], r["either"], r["jaccard"]) for r in sj.jaccard(a, b, corpora).collect()}
    assert got["c"] == (1, 3, pytest.approx(1 / 3))
    assert got["empty"] == (0, 0, None)


def test_argument_checks():
    with pytest.raises(ValueError):
        sj.check_ratio(0.5)
    with pytest.raises(ValueError):
        sj.check_eps(1.0)
    with pytest.raises(ValueError):
        tfidf.check_threshold(2)


def test_random_projection_keeps_distances(spark, index):
    idx, _, _ = index
    dims = sj.jl_dim(tfidf.fit_sizes(idx.tok), 0.3)
    vecs = {(r["corpus"], r["doc_key"]): r["vec"]
            for r in sj.random_projection(idx.weights, dims, seed=11).collect()}
    dim = {r["corpus"]: r["dim"] for r in dims.collect()}
    assert all(len(v) == dim[c] for (c, _), v in vecs.items())
    weights = {}
    for r in idx.weights.collect():
        weights.setdefault((r["corpus"], r["doc_key"]), {})[r["term"]] = r["weight"]
    ok = total = 0
    for corpus in dim:
        keys = sorted(k for k in vecs if k[0] == corpus)[:60]
        for x, y in itertools.combinations(keys, 2):
            wx, wy = weights[x], weights[y]
            d = sum((wx.get(t, 0) - wy.get(t, 0)) ** 2 for t in set(wx) | set(wy))
            p = sum((a - b) ** 2 for a, b in zip(vecs[x], vecs[y]))
            total += 1
            ok += (1 - 0.3) * d <= p <= (1 + 0.3) * d
    assert total and ok / total >= 0.95


def test_projected_pairs_close_to_exact(spark, index):
    idx, _, _ = index
    dims = sj.jl_dim(tfidf.fit_sizes(idx.tok), 0.3)
    vecs = sj.random_projection(idx.weights, dims, seed=5)
    exact = _set(sj.sparse_dot(idx.weights).select(*sj.PAIR_KEYS, F.col("dot").alias("similarity")))
    for blocks in (1, 3):
        approx = _set(sj.projected_pairs(vecs, 0.5, blocks))
        assert approx
        close = sum(abs(v - exact.get(k, 0.0)) <= 0.6 for k, v in approx.items())
        assert close / len(approx) >= 0.95
    assert math.isclose(len(_set(sj.projected_pairs(vecs, 0.5, 1))),
                        len(_set(sj.projected_pairs(vecs, 0.5, 4))))


def test_projection_of_a_single_document(spark):
    weights = spark.createDataFrame([("one", "a", "x", 1.0), ("two", "b", "x", 1.0), ("two", "c", "x", 1.0)],
                                    "corpus string, doc_key string, term string, weight double")
    dims = sj.jl_dim(spark.createDataFrame([("one", 1), ("two", 2)], "corpus string, n long"), 0.5)
    vecs = sj.random_projection(weights, dims)
    assert {r["doc_key"]: len(r["vec"]) > 0 for r in vecs.collect()} == {"a": False, "b": True, "c": True}
    assert set(_set(sj.projected_pairs(vecs, 0.5, 1))) == {("two", "b", "c")}


def test_projection_reads_the_weights_once_and_adds_up_terms(spark):
    # Made-up weights: "c" holds the terms of "a" and "b".
    rows = [("two", "a", "x", 1.0), ("two", "b", "y", 1.0), ("two", "c", "x", 0.6), ("two", "c", "y", 0.8)]
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    weights = spark.createDataFrame(rows, "corpus string, doc_key string, term string, weight double")
    dims = spark.createDataFrame([("two", 50)], "corpus string, dim long")
    vecs = {r["doc_key"]: r["vec"] for r in sj.random_projection(weights.mapInArrow(counted, weights.schema), dims, seed=3).collect()}
    assert reads.value == len(rows)
    assert any(vecs["a"]) and vecs["a"] != vecs["b"]
    assert vecs["c"] == pytest.approx([0.6 * x + 0.8 * y for x, y in zip(vecs["a"], vecs["b"])])


def test_similarity_job_notices_a_changed_corpus(spark, tmp_path):
    def write(name, texts):
        rows = [("c", k, "", t, "en", datetime.datetime(2020, 1, 1)) for k, t in texts]
        spark.createDataFrame(rows, CORPUS_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/corpus_docs.parquet", mode=name)

    write("append", [("a", "amber river stone"), ("b", "amber river stone"), ("d", "quiet maple")])
    assert jobs.pairwise_similarity_job(spark, str(tmp_path)).count() == 1
    write("append", [("e", "amber river stone")])
    assert jobs.pairwise_similarity_job(spark, str(tmp_path)).count() == 3
    write("overwrite", [("a", "amber river stone"), ("b", "violet ocean"), ("d", "quiet maple")])
    assert jobs.pairwise_similarity_job(spark, str(tmp_path)).count() == 0


def test_frequent_terms_are_split_without_losing_pairs(spark, monkeypatch):
    rows = [("c", f"d{i:03}", term, w) for i in range(60) for term, w in (("all", 0.8), (f"t{i % 4}", 0.6))]
    weights = spark.createDataFrame(rows, "corpus string, doc_key string, term string, weight double")
    order = spark.createDataFrame([("c", t, i) for i, t in enumerate(["all", "t0", "t1", "t2", "t3"])],
                                  "corpus string, term string, pos long")
    monkeypatch.setattr(sj, "PART_DOCS", 7)
    dots = {(r["doc_a"], r["doc_b"]): (round(r["dot"], 6), r["shared"]) for r in sj.sparse_dot(weights).collect()}
    want = {(f"d{i:03}", f"d{j:03}"): (1.0, 2) if (j - i) % 4 == 0 else (0.64, 1) for j in range(60) for i in range(j)}
    assert dots == want
    for t in (0.5, 0.9):
        found = [(r["doc_a"], r["doc_b"]) for r in sj.prefix_pairs(weights, order, t).collect()]
        assert sorted(found) == sorted(p for p, (dot, _) in want.items() if dot > t)


def test_blocks_hold_each_document_a_few_times_and_lose_no_pair(spark, monkeypatch):
    # Made-up weights: all documents share two terms that no filter can skip, and come in pairs that are alike.
    rows = [("c", f"d{i:03}", term, w) for i in range(120) for term, w in (("x", 0.6), ("y", 0.48), (f"own{i // 2}", 0.64))]
    weights = spark.createDataFrame(rows, "corpus string, doc_key string, term string, weight double")
    order = weights.select("corpus", "term").distinct().withColumn(
        "pos", F.when(F.col("term") == "x", 998).when(F.col("term") == "y", 999).otherwise(F.substring("term", 4, 3).cast("int")))
    monkeypatch.setattr(sj, "SMALL_BLOCK", 10)
    docs = sj._pack(weights.join(order, ["corpus", "term"]), F.min("pos"))
    for block_docs, blocks in ((1000, 4), (20, 6)):
        monkeypatch.setattr(sj, "BLOCK_DOCS", block_docs)
        assert sj._block_pairs(docs, block_docs).count() == 120 * blocks
        found = [(r["doc_a"], r["doc_b"]) for r in sj.prefix_pairs(weights, order, 0.9).collect()]
        assert sorted(found) == [(f"d{i:03}", f"d{i + 1:03}") for i in range(0, 120, 2)]
    last = sj.prefix_pairs_detail(weights, order, 0.9).select("last_shared.term", "last_shared.pos").distinct().collect()
    assert [tuple(r) for r in last] == [("y", 999)]
    assert sj.sparse_dot(weights).count() == 120 * 119 // 2


def test_join_neither_reads_weights_twice_nor_skips_a_late_match(spark):
    # Made-up weights: "late" is the last term of the order, and only there do the first two documents reach 0.9.
    rows = [("c", d, term, w) for d, own in (("a", "p"), ("b", "q"), ("d", "late"))
            for term, w in (((own, 0.28), ("late", 0.96)) if own != "late" else (("r", 1.0),))]
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    weights = spark.createDataFrame(rows, "corpus string, doc_key string, term string, weight double")
    order = spark.createDataFrame([("c", t, i) for i, t in enumerate(["p", "q", "r", "late"])], "corpus string, term string, pos long")
    found = sj.prefix_pairs(weights.mapInArrow(counted, weights.schema), order, 0.9).collect()
    assert [(r["doc_a"], r["doc_b"], round(r["similarity"], 6)) for r in found] == [("a", "b", 0.9216)]
    assert reads.value == len(rows)
