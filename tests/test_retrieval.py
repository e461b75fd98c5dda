import random

import pytest
from oracle import assert_same
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.functions.ranking import probe_ranks
from tessera.plans import retrieval_jobs as jobs
from tessera.plans import retrieval_sql as sql

JOBS = [
    (jobs.sparse_scores, sql.SPARSE_SCORES),
    (jobs.dense_scores, sql.DENSE_SCORES),
    (jobs.full_scores, sql.FULL_SCORES),
    (jobs.topk_sparse, sql.TOPK_SPARSE),
    (jobs.topk_dense, sql.TOPK_DENSE),
    (jobs.ground_truth, sql.GROUND_TRUTH),
    (jobs.candidate_union, sql.CANDIDATE_UNION),
    (jobs.reranked_topk, sql.RERANKED_TOPK),
    (jobs.new_candidates, sql.NEW_CANDIDATES),
    (jobs.recall_curve, sql.RECALL_CURVE),
    (jobs.recall_mean, sql.RECALL_MEAN),
    (jobs.recall_sweep_report, sql.RECALL_SWEEP_REPORT),
    (jobs.kprime_at_90, sql.KPRIME_AT_90),
    (jobs.kprime_by_recall, sql.KPRIME_BY_RECALL),
    (jobs.retrieval_evaluation_job, sql.RETRIEVAL_EVALUATION_JOB),
]
IDS = [j.__name__ for j, _ in JOBS]


@pytest.mark.parametrize("job,query", JOBS, ids=IDS)
def test_retrieval_jobs_match_sql(spark, small_dir, job, query):
    assert_same(job(spark, small_dir), small_dir, query)


@pytest.mark.parametrize("job,query", JOBS[:10], ids=IDS[:10])
def test_retrieval_jobs_on_odd_rows(spark, odd_dir, job, query):
    assert_same(job(spark, odd_dir), odd_dir, query)


def _scores(spark, rows):
    return spark.createDataFrame(
        [("c", q, d, s, de, f) for q, d, s, de, f in rows],
        "corpus string, query_key string, doc_key string, sparse double, dense double, full double")


def test_probe_ranks_equal_full_sort(spark):
    rng = random.Random(7)
    rows = [(f"q{q}", f"d{d:03d}", float(rng.choice([0, 0, 0.5, 0.25, rng.random()])))
            for q in range(4) for d in range(150)]
    df = spark.createDataFrame(rows, "query_key string, doc_key string, s double")
    probes = df.sample(fraction=0.2, seed=3).select("query_key", "doc_key")
    got = {(r["query_key"], r["doc_key"]): r["rank"]
           for r in probe_ranks(df, probes, "query_key", "doc_key", "s").collect()}
    w = Window.partitionBy("query_key").orderBy(F.round("s", 9).desc(), "doc_key")
    full = {(r["query_key"], r["doc_key"]): r["r"]
            for r in df.withColumn("r", F.row_number().over(w)).collect()}
    assert got and all(full[key] == rank for key, rank in got.items())


def test_new_candidates_gain_one_or_two_per_budget(spark, small_dir):
    rows = jobs.new_candidates(spark, small_dir, 20).groupBy("query_key", "k_prime").count().collect()
    assert rows and all(r["count"] in (1, 2) for r in rows)


def test_wide_recall_tables_hold_a_column_per_budget(spark, small_dir, tmp_path):
    report = jobs.recall_sweep_report(spark, small_dir, [3, 10], str(tmp_path)).collect()
    for corpus in {r["corpus"] for r in report}:
        expected = {(r["k"], r["query_key"]): r["recalls"] for r in report if r["corpus"] == corpus}
        width = len(next(iter(expected.values())))
        table, = tmp_path.glob(f"run=*/wide/{corpus}")
        wide = spark.read.parquet(str(table))
        assert wide.columns == ["corpus", "k", "query_key", *(str(i + 1) for i in range(width))]
        assert {(r["k"], r["query_key"]): list(r[3:]) for r in wide.collect()} == expected
