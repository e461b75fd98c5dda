"""Similarity-join jobs: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import json
import math
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import related
from tessera.operators import simjoin as sj
from tessera.operators import tfidf
from tessera.plans.common import documents
from tessera.plans.text_jobs import CorpusIndex, build_tfidf_index, corpus_index, index_inputs, index_root
from tessera.sources import tables

THRESHOLDS = [0.8, 0.85, 0.9]
LENGTH_RATIO = 1.2


def _index(spark: SparkSession, data_dir: str) -> CorpusIndex:
    return corpus_index(documents(spark, data_dir))


def _pairs(idx: CorpusIndex, t: float, lexical: bool = False, lengths=None, k_ratio=None,
           order: DataFrame | None = None):
    if order is None:
        order = tfidf.lexical_order(idx.idf) if lexical else tfidf.idf_permutation(idx.idf)
    return sj.prefix_pairs(idx.weights, order, t, lengths, k_ratio)


def _token_lengths(idx: CorpusIndex) -> DataFrame:
    return tfidf.distinct_terms(idx.tok).withColumnRenamed("n_distinct", "n")


def exact_pairs(spark: SparkSession, data_dir: str, t: float = 0.9) -> DataFrame:
    """Every pair of documents with tf-idf cosine above t."""
    return _pairs(_index(spark, data_dir), t).select(*sj.PAIR_KEYS, "similarity")


def prefix_pairs_lex(spark: SparkSession, data_dir: str, t: float = 0.9) -> DataFrame:
    """Exact pairs with the prefix filter walking terms in alphabetical order."""
    return _pairs(_index(spark, data_dir), t, lexical=True).select(*sj.PAIR_KEYS, "similarity")


def prefix_pairs_len(spark: SparkSession, data_dir: str, t: float = 0.9,
                     k_ratio: float = LENGTH_RATIO) -> DataFrame:
    """Pairs above t whose weighted-term counts differ by at most a factor K."""
    idx = _index(spark, data_dir)
    return _pairs(idx, t, lengths=sj.weighted_term_counts(idx.tf), k_ratio=k_ratio).select(
        *sj.PAIR_KEYS, "similarity")


def doc_terms_pairs(spark: SparkSession, data_dir: str, t: float = 0.8,
                    k_ratio: float = LENGTH_RATIO) -> DataFrame:
    """Pairs above t whose distinct-token counts differ by at most a factor K."""
    idx = _index(spark, data_dir)
    return _pairs(idx, t, lengths=_token_lengths(idx), k_ratio=k_ratio).select(
        *sj.PAIR_KEYS, "similarity")


def pair_max_common_term(spark: SparkSession, data_dir: str, t: float = 0.9) -> DataFrame:
    """For each pair above t, the shared term latest in idf order."""
    idx = _index(spark, data_dir)
    return sj.prefix_pairs_detail(idx.weights, tfidf.idf_permutation(idx.idf), t).select(
        *sj.PAIR_KEYS, F.col("last_shared.term").alias("term"), F.col("last_shared.pos").alias("pos"))


def sparse_dot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dot product and shared-term count of every pair sharing a term."""
    return sj.sparse_dot(_index(spark, data_dir).weights)


def related_documents(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k documents most similar to each document of a corpus."""
    return related.related_documents(_index(spark, data_dir).weights, k)


def common_terms(spark: SparkSession, data_dir: str, t: float = 0.9) -> DataFrame:
    """Terms shared by the two documents of each pair above t."""
    idx = _index(spark, data_dir)
    return sj.common_terms(_pairs(idx, t), idx.weights)


def pair_content(spark: SparkSession, data_dir: str, t: float = 0.9) -> DataFrame:
    """Bodies of both documents of each pair above t, for review."""
    idx = _index(spark, data_dir)
    pairs = _pairs(idx, t).select(*sj.PAIR_KEYS, "similarity")
    a = idx.docs.select("corpus", F.col("doc_key").alias("doc_a"), F.col("body").alias("body_a"))
    b = idx.docs.select("corpus", F.col("doc_key").alias("doc_b"), F.col("body").alias("body_b"))
    return pairs.join(a, ["corpus", "doc_a"]).join(b, ["corpus", "doc_b"]).select(
        *sj.PAIR_KEYS, "similarity", "body_a", "body_b")


def jl_dim(spark: SparkSession, data_dir: str, eps: float = 0.3) -> DataFrame:
    """Johnson-Lindenstrauss target dimension per corpus."""
    return sj.jl_dim(_index(spark, data_dir).sizes, eps)


def random_projection(spark: SparkSession, data_dir: str, eps: float = 0.3,
                      seed: int = 0) -> DataFrame:
    """Each document's tf-idf vector projected to its corpus's JL dimension."""
    idx = _index(spark, data_dir)
    return sj.random_projection(idx.weights, sj.jl_dim(idx.sizes, eps), seed)


def _blocks_for(idx: CorpusIndex, target: int = 8192) -> int:
    """Blocks so that one block holds about ``target`` documents of the largest corpus."""
    largest = idx.weights.select("corpus", "doc_key").distinct().groupBy("corpus").count() \
        .agg(F.max("count")).first()[0] or 0
    return max(1, math.ceil(largest / target))


def projected_pairs(spark: SparkSession, data_dir: str, t: float = 0.9, eps: float = 0.3,
                    seed: int = 0) -> DataFrame:
    """Approximate pairs: cosine above t between randomly projected vectors."""
    idx = _index(spark, data_dir)
    vecs = sj.random_projection(idx.weights, sj.jl_dim(idx.sizes, eps), seed)
    return sj.projected_pairs(vecs, t, _blocks_for(idx))


def jaccard_score(spark: SparkSession, data_dir: str, t: float = 0.8,
                  k_ratio: float = LENGTH_RATIO) -> DataFrame:
    """Jaccard index of the length-filtered join against the exact join."""
    idx = _index(spark, data_dir)
    heuristic = _pairs(idx, t, lengths=_token_lengths(idx), k_ratio=k_ratio)
    exact = _pairs(idx, t)
    return sj.jaccard(heuristic, exact, idx.docs.select("corpus").distinct())


def _stored_index(idx: CorpusIndex, weights: DataFrame, tok: DataFrame) -> CorpusIndex:
    """The same index with its weights and tokens read from materialised tables."""
    return CorpusIndex(idx.docs, tok, idx.tf, idx.idf, weights, idx.sizes)


def _method_pairs(idx: CorpusIndex, method: str, t: float, k_ratio: float,
                  order: DataFrame) -> DataFrame:
    """Pairs above t by one exact-answer method.

    ``exact`` and ``prefix`` both run the prefix-filtered join without a length
    filter (it returns every pair above t); the two ``length_*`` methods add
    the length-ratio condition measured in distinct tokens or weighted terms.
    """
    if method in ("exact", "prefix"):
        return _pairs(idx, t, order=order)
    if method == "length_tokens":
        return _pairs(idx, t, lengths=_token_lengths(idx), k_ratio=k_ratio, order=order)
    if method == "length_terms":
        return _pairs(idx, t, lengths=sj.weighted_term_counts(idx.weights), k_ratio=k_ratio,
                      order=order)
    raise ValueError(f"unknown method {method}")


METHODS = ["exact", "prefix", "length_tokens", "length_terms"]


def _checked(thresholds, k_ratio) -> list[float]:
    thresholds = sorted(set(float(t) for t in (thresholds or THRESHOLDS)))
    for t in thresholds:
        tfidf.check_threshold(t)
    sj.check_ratio(k_ratio)
    return thresholds


def pairs_summary(spark: SparkSession, data_dir: str,
                  thresholds: list[float] | None = None, k_ratio: float = LENGTH_RATIO) -> DataFrame:
    """Pairs found by each exact-answer method at each threshold, per corpus.

    All methods find pairs by the same join; the length methods keep those of similar length.  So the join
    runs once, at the lowest threshold, and its pairs are counted for every method and threshold they meet.
    """
    thresholds = _checked(thresholds, k_ratio)
    idx = _index(spark, data_dir)
    corpora = idx.docs.select("corpus").distinct()
    # Every counted term has a weight.
    lengths = _token_lengths(idx).join(sj.weighted_term_counts(idx.tf).withColumnRenamed("n", "n_terms"),
                                       ["corpus", "doc_key"])
    pairs = _pairs(idx, thresholds[0])
    for side in "ab":
        pairs = pairs.join(lengths.select("corpus", F.col("doc_key").alias(f"doc_{side}"), F.col("n").alias(f"tokens_{side}"),
                                          F.col("n_terms").alias(f"terms_{side}")), ["corpus", f"doc_{side}"])
    alike = lambda n: F.greatest(f"{n}_a", f"{n}_b") <= F.lit(float(k_ratio)) * F.least(f"{n}_a", f"{n}_b")
    methods = F.array_compact(F.array(F.lit("exact"), F.lit("prefix"), F.when(alike("tokens"), F.lit("length_tokens")),
                                      F.when(alike("terms"), F.lit("length_terms"))))
    found = pairs.select("corpus", "similarity", F.explode(methods).alias("method"))
    levels = F.array(*[F.lit(t) for t in thresholds])
    counts = (found.select("corpus", "method", F.explode(
                  F.filter(levels, lambda t: F.col("similarity") > t)).alias("threshold"))
              .groupBy("corpus", "method", "threshold").agg(F.count("*").alias("pairs")))
    cells = F.array(*[F.struct(F.lit(m).alias("method"), F.lit(t).alias("threshold"))
                      for m in METHODS for t in thresholds])
    grid = corpora.select("corpus", F.inline(cells))
    return grid.join(counts, ["corpus", "method", "threshold"], "left").select(
        "corpus", "method", "threshold", F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"))


def method_comparison_job(spark: SparkSession, data_dir: str,
                          thresholds: list[float] | None = None, k_ratio: float = LENGTH_RATIO,
                          eps: float = 0.3, seed: int = 0, out_root: str | None = None) -> DataFrame:
    """Whole comparison run.

    Validates thresholds, K and eps; writes the tf-idf index of the corpus
    once into the run folder; runs every method at every threshold on it,
    stores its pairs (partitioned by method and threshold) and records each
    run's elapsed seconds; returns pair counts and the Jaccard index against
    the exact pairs.  The projection method is run and stored but not part of
    the returned rows.
    """
    thresholds = _checked(thresholds, k_ratio)
    sj.check_eps(eps)
    run = tables.new_run(out_root or tables.job_root(spark, "method_comparison"))
    idx = _index(spark, data_dir)
    tables.write_table(idx.weights, f"{run}/index/weights")
    tables.write_table(idx.tok, f"{run}/index/tokens")
    idx = _stored_index(idx, spark.read.parquet(f"{run}/index/weights"),
                        spark.read.parquet(f"{run}/index/tokens"))
    # Every run below reads these, so they are derived once.
    corpora = idx.docs.select("corpus").distinct().checkpoint()
    order = tfidf.idf_permutation(idx.idf).checkpoint()
    timings = []
    start = time.perf_counter()
    tables.write_table(sj.random_projection(idx.weights, sj.jl_dim(idx.sizes, eps),
                                            seed), f"{run}/projected_vectors")
    projection_seconds = time.perf_counter() - start
    vecs = spark.read.parquet(f"{run}/projected_vectors")
    blocks = _blocks_for(idx)
    for t in thresholds:
        for method in METHODS:
            start = time.perf_counter()
            path = f"{run}/pairs/method={method}/threshold={t}"
            tables.write_table(_method_pairs(idx, method, t, k_ratio, order)
                               .select(*sj.PAIR_KEYS, "similarity"), path)
            timings.append({"method": method, "threshold": t,
                            "seconds": time.perf_counter() - start})
        start = time.perf_counter()
        tables.write_table(sj.projected_pairs(vecs, t, blocks),
                           f"{run}/pairs/method=projection/threshold={t}")
        timings.append({"method": "projection", "threshold": t,
                        "seconds": time.perf_counter() - start,
                        "projection_seconds": projection_seconds})
    tables.write_text(spark, f"{run}/timings.json", json.dumps(timings))
    stored = spark.read.parquet(f"{run}/pairs")
    parts = []
    for t in thresholds:
        exact = stored.where((F.col("method") == "exact") & (F.col("threshold") == t))
        for method in METHODS:
            mine = stored.where((F.col("method") == method) & (F.col("threshold") == t))
            counts = mine.groupBy("corpus").agg(F.count("*").alias("pairs"))
            parts.append(sj.jaccard(mine, exact, corpora).join(counts, "corpus", "left").select(
                "corpus", F.lit(method).alias("method"), F.lit(float(t)).alias("threshold"),
                F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"), "jaccard"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    tables.write_table(out, f"{run}/summary")
    tables.commit_run(spark, run)
    return spark.read.parquet(f"{run}/summary")


def pairwise_similarity_job(spark: SparkSession, data_dir: str, t: float = 0.9,
                            out_root: str | None = None) -> DataFrame:
    """Whole distributed similarity join over the stored tf-idf index.

    Reads the stored index, building it first when there is none or when the corpus
    has changed since;
    finds every pair above t with the idf-order prefix filter, and writes the
    pairs with threshold and method plus the elapsed time of the join.
    """
    tfidf.check_threshold(t)
    index = tables.run_for_inputs(spark, index_root(spark, data_dir), index_inputs(spark, data_dir))
    if index is None:
        build_tfidf_index(spark, data_dir)
        index = tables.latest_run(spark, index_root(spark, data_dir))
    postings = spark.read.parquet(f"{index}/postings")
    weights = postings.select("corpus", "doc_key", "term", "weight")
    order = postings.select("corpus", "term", F.col("term_pos").alias("pos")).distinct()
    run = tables.new_run(out_root or tables.job_root(spark, "pairwise_similarity"))
    start = time.perf_counter()
    pairs = sj.prefix_pairs(weights, order, t)
    tables.write_table(pairs.withColumn("threshold", F.lit(float(t)))
                       .withColumn("method", F.lit("prefix")), f"{run}/pairs")
    elapsed = time.perf_counter() - start
    tables.write_text(spark, f"{run}/run.json",
                      json.dumps({"threshold": t, "method": "prefix", "index": index,
                                  "execution_time": elapsed}))
    tables.commit_run(spark, run)
    return spark.read.parquet(f"{run}/pairs").select(*sj.PAIR_KEYS, "similarity")
