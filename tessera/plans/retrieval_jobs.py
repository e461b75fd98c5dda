"""Retrieval evaluation jobs: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import json
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.ranking import top_k
from tessera.operators import dense_search, hybrid_search, tfidf
from tessera.operators import retrieval as rt
from tessera.plans.common import documents, queries, vectors
from tessera.plans.text_jobs import corpus_index
from tessera.sources import tables


def query_weights(q: DataFrame, idf: DataFrame) -> DataFrame:
    """Query tf-idf vectors in a corpus vocabulary."""
    qtok = tfidf.tokenize(q.withColumn("lang", F.lit(None).cast("string")), key="query_key")
    return tfidf.tfidf_weights(tfidf.term_frequency(qtok, key="query_key"), idf, key="query_key")


def _term_weights(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Weights of the queries and of the documents, with the idf fitted on all documents of a corpus (empty ones included)."""
    idx = corpus_index(documents(spark, data_dir), nonempty_fit=False)
    return query_weights(queries(spark, data_dir), idx.idf), idx.weights


@dataclass
class Search:
    """Queries with their words and vectors, and the blocks of documents that they are scored in."""

    asked: DataFrame
    blocks: DataFrame

    def best(self, by: str, k: int) -> DataFrame:
        return hybrid_search.best_documents(self.asked, self.blocks, by, k)

    def ranked(self, listed: DataFrame) -> DataFrame:
        """``listed`` documents with their places among all by sparse and by dense score, and ``k_first``,
        the first budget that lets a document in."""
        listed = listed.checkpoint()
        ranks = hybrid_search.score_ranks(self.asked, self.blocks, listed)
        return listed.join(ranks, ["query_key", "doc_key"]).withColumn("k_first", F.least("rank_sparse", "rank_dense"))

    def first_budgets(self, ks: list[int] | None = None) -> DataFrame:
        """Truth documents of each k with the first budget that finds them."""
        ks = rt.check_ks(ks)
        return rt.for_each_k(self.ranked(self.best("full", max(ks))), ks)


def _search(spark: SparkSession, data_dir: str, words: bool = True, dense: bool = True) -> Search:
    """A search by words, by vectors or by both."""
    of_queries, of_docs = _term_weights(spark, data_dir) if words else (None, None)
    vecs = vectors(spark, data_dir) if dense else None
    return Search(hybrid_search.asked_queries(queries(spark, data_dir), of_queries, vecs).checkpoint(),
                  hybrid_search.document_blocks(documents(spark, data_dir), of_docs, vecs))


def _all_scores(spark: SparkSession, data_dir: str, words: bool = True, dense: bool = True) -> DataFrame:
    s = _search(spark, data_dir, words, dense)
    return hybrid_search.all_scores(s.asked, s.blocks)


def sparse_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dot product of query and document tf-idf vectors, pairs sharing a term."""
    return _all_scores(spark, data_dir, dense=False).where("sparse > 0").select("corpus", "query_key", "doc_key", "sparse")


def dense_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dot product of encoder vectors, pairs where both vectors are valid."""
    return _all_scores(spark, data_dir, words=False).where("has_dense").select("corpus", "query_key", "doc_key", "dense")


def full_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every query-document pair of a corpus with sparse, dense and full scores."""
    return _all_scores(spark, data_dir).drop("has_dense")


def topk_sparse(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k best documents of each query by sparse score."""
    return _search(spark, data_dir, dense=False).best("sparse", k).select(
        "query_key", F.col("rank").cast("int"), "doc_key", F.col("sparse").alias("score"))


def topk_dense(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k best documents of each query by dense score."""
    vecs = vectors(spark, data_dir)
    return dense_search.dense_top(dense_search.query_vectors(queries(spark, data_dir), vecs),
                                  dense_search.vector_blocks(documents(spark, data_dir), vecs), k)


def ground_truth(spark: SparkSession, data_dir: str, ks: list[int] | None = None) -> DataFrame:
    """Top-k documents of each query by full score, for each k."""
    ks = rt.check_ks(ks)
    return rt.ground_truth(_search(spark, data_dir).best("full", max(ks)), ks)


def _candidates(s: Search, k_prime: int) -> DataFrame:
    """Scores of the documents on a query's list of the k' best by sparse or by dense score."""
    both = s.best("sparse", k_prime).unionByName(s.best("dense", k_prime))
    return both.groupBy("query_key", "doc_key").agg(*[F.first(c).alias(c) for c in hybrid_search.SCORES])


def candidate_union(spark: SparkSession, data_dir: str, k_prime: int = 10) -> DataFrame:
    """Union of the top-k' sparse and dense lists, with full ranks."""
    s = _search(spark, data_dir)
    return s.ranked(_candidates(s, k_prime)).select("query_key", "doc_key", "rank_sparse", "rank_dense", "k_first")


def reranked_topk(spark: SparkSession, data_dir: str, k: int = 10, k_prime: int = 10) -> DataFrame:
    """Candidate union at k' re-ranked by full score, best k."""
    best = top_k(_candidates(_search(spark, data_dir), k_prime), ["query_key"], rt.order_by("full"), k)
    return best.select("query_key", F.col("rank").cast("int"), "doc_key", "full")


def recall_curve(spark: SparkSession, data_dir: str, ks: list[int] | None = None) -> DataFrame:
    """Recall of the re-ranked candidate union per query, k and budget k'."""
    s = _search(spark, data_dir)
    return rt.curve_of(s.first_budgets(ks).checkpoint(), s.asked)


def _mean_recall_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _search(spark, data_dir)
    return rt.mean_recall_steps(s.first_budgets().checkpoint(), s.asked)


def recall_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean recall over a corpus's queries per k and k'."""
    return rt.every_budget(_mean_recall_steps(spark, data_dir))


def kprime_at_90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest k' with mean recall above 0.9, per corpus and k."""
    return rt.kprime_at_90(_mean_recall_steps(spark, data_dir))


def kprime_by_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """k' needed for each recall level 0.1 .. 1.0, per corpus and k."""
    return rt.kprime_by_recall(_mean_recall_steps(spark, data_dir))


def recall_sweep_report(spark: SparkSession, data_dir: str, ks: list[int] | None = None,
                        out_root: str | None = None) -> DataFrame:
    """Recall of every query at every budget, as one row per k and query.

    Writes one table per corpus to ``<run>/wide/<corpus>`` (its name percent-encoded), with a column for each
    budget, named by it.  Returns the same rows with the budgets' recalls as an array.
    """
    s = _search(spark, data_dir)
    run = tables.new_run(out_root or tables.job_root(spark, "recall_sweep_report"))
    tables.write_table(rt.recall_sweep(s.first_budgets(ks).checkpoint(), s.asked), f"{run}/rows")
    rows = spark.read.parquet(f"{run}/rows")
    for corpus, width in rows.groupBy("corpus").agg(F.max(F.size("recalls"))).collect():
        budgets = [f"recalls[{i}] AS `{i + 1}`" for i in range(width)]
        tables.write_table(rows.where(F.col("corpus") == corpus).selectExpr("corpus", "k", "query_key", *budgets),
                           f"{run}/wide/{quote(corpus, safe='')}")
    tables.commit_run(spark, run)
    return rows


def new_candidates(spark: SparkSession, data_dir: str, max_k_prime: int = 100) -> DataFrame:
    """Documents entering each query's candidate union, at the budget where they enter."""
    return rt.new_candidates(topk_sparse(spark, data_dir, max_k_prime), topk_dense(spark, data_dir, max_k_prime))


def retrieval_evaluation_job(spark: SparkSession, data_dir: str, ks: list[int] | None = None,
                             out_root: str | None = None) -> DataFrame:
    """Whole retrieval evaluation.

    Writes the sparse, dense and full score tables; the recall curves as one
    table partitioned by k; reads the curves back for all k and writes the
    budget summary (k' per recall level, plus the strict 0.9 answer).
    """
    ks = list(ks or rt.DEFAULT_KS)
    run = tables.new_run(out_root or tables.job_root(spark, "retrieval_evaluation"))
    s = _search(spark, data_dir)
    tables.write_table(hybrid_search.all_scores(s.asked, s.blocks), f"{run}/full_scores")
    scores = spark.read.parquet(f"{run}/full_scores")
    tables.write_table(scores.select("corpus", "query_key", "doc_key", "sparse")
                       .where(F.col("sparse") != 0), f"{run}/sparse_scores")
    tables.write_table(scores.where("has_dense").select("corpus", "query_key", "doc_key", "dense"), f"{run}/dense_scores")
    curves = rt.curve_of(s.first_budgets(ks).checkpoint(), s.asked)
    tables.write_table(curves, f"{run}/recall", partition_by=["k"])
    curves = spark.read.schema(curves.schema).parquet(f"{run}/recall")
    mean = rt.recall_mean(curves)
    summary = (rt.kprime_by_recall(mean)
               .join(rt.kprime_at_90(mean).withColumnRenamed("k_prime", "k_prime_90"),
                     ["corpus", "k"])
               .select("corpus", F.col("k").cast("int"), "level", "k_prime", "k_prime_90"))
    tables.write_table(summary, f"{run}/budget_summary")
    tables.write_text(spark, f"{run}/settings.json", json.dumps({"ks": ks}))
    tables.commit_run(spark, run)
    return spark.read.parquet(f"{run}/budget_summary")
