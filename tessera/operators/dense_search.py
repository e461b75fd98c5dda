"""Exact search over dense vectors that leaves out whole blocks of documents.

Documents are grouped around pivot vectors and stored in blocks, each with its centre and radius.
No document's score can be farther from that of its block's centre than the radius times the
query's length.  So a query only scores the documents of blocks whose range of possible
scores matters to it: for a top list those that reach its k-th best score so far, for a
document's rank those that may hold documents on both sides of it.  Scores are products of
whole blocks and are never stored; a task returns a few rows per query and block.

Vectors without structure, all about equally far from each other, have wide ranges, and then every
block is scored.
"""

from __future__ import annotations

import sys
from bisect import bisect_left
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.ranking import dot, top_k
from tessera.session import ensure_checkpoint_dir
from tessera.sources.corpus import VECTOR_DIM

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Vectors that groups form around, at most; documents of a group, at least on average, and of a block, at most.
PIVOTS = 256
GROUP_DOCS = 2048
BLOCK_DOCS = 8192
#: Queries that one task compares with a block at a time, about.
QUERY_GROUP = 1000
#: More than rounding can move a score.
SLACK = 1e-8

BLOCK = ["corpus", "pivot", "part"]


def vector_blocks(docs: DataFrame, vectors: DataFrame) -> DataFrame:
    """``(corpus, pivot, part, size, centre, radius, keys, matrix)``, written once to the shared folder.

    Every document is in one block, in order of its key; without a vector it has only zeros, as it
    scores 0.  At most ``PIVOTS`` vectors, chosen by the hash of their key, serve as pivots; how well they are
    chosen changes how much is scored, never a result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    own = vectors.where(F.col("item_kind") == "doc").select("corpus", F.col("item_key").alias("doc_key"), "vec")
    n_pivots = max(1, min(PIVOTS, own.count() // GROUP_DOCS))
    chosen = own.orderBy(F.xxhash64("doc_key"), "doc_key").limit(n_pivots).select("vec").collect()
    pivots = np.array([r["vec"] for r in chosen] or np.zeros((1, VECTOR_DIM)), float)

    @F.pandas_udf("int")
    def nearest(vec: pd.Series) -> pd.Series:
        return pd.Series((np.stack(vec) @ pivots.T - (pivots ** 2).sum(axis=1) / 2).argmax(axis=1))

    zeros = F.array_repeat(F.lit(0.0).cast("float"), VECTOR_DIM)
    rows = (docs.select("corpus", "doc_key").join(own, ["corpus", "doc_key"], "left")
            .select("corpus", "doc_key", F.coalesce("vec", zeros).alias("vec"), F.col("vec").isNull().alias("_none"))
            .withColumn("pivot", F.when(F.col("_none"), -1).otherwise(nearest("vec"))))
    parts = rows.groupBy("corpus", "pivot").agg(F.ceil(F.count("*") / BLOCK_DOCS).alias("_parts"))
    rows = rows.join(parts, ["corpus", "pivot"]).select(
        "corpus", "pivot", F.pmod(F.xxhash64("doc_key"), F.col("_parts")).alias("part"), "doc_key", "vec")
    return rows.groupBy(*BLOCK).applyInArrow(
        _pack_block, "corpus string, pivot int, part long, size long, centre array<double>, radius double, "
        "keys array<string>, matrix binary").checkpoint()


def _pack_block(rows: pa.Table) -> pa.Table:
    keys = rows.column("doc_key").to_pylist()
    order = sorted(range(len(keys)), key=keys.__getitem__)
    matrix = np.array(rows.column("vec").to_pylist(), "<f4")[order]
    centre = matrix.mean(axis=0, dtype=float)
    radius = float(np.linalg.norm(matrix - centre, axis=1).max())
    first = {c: rows.column(c)[:1].combine_chunks() for c in BLOCK}
    return pa.table({**first, "size": [len(keys)], "centre": pa.array([centre.tolist()]), "radius": [radius],
                     "keys": pa.array([[keys[i] for i in order]], pa.list_(pa.string())),
                     "matrix": pa.array([matrix.tobytes()], pa.binary())})


def query_vectors(queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """``(corpus, query_key, vq)``; a query without a vector scores 0 everywhere, so it has only zeros."""
    own = vectors.where(F.col("item_kind") == "query").select("corpus", F.col("item_key").alias("query_key"), "vec")
    return queries.select("corpus", "query_key").join(own, ["corpus", "query_key"], "left").select(
        "corpus", "query_key", F.coalesce("vec", F.array_repeat(F.lit(0.0).cast("float"), VECTOR_DIM)).alias("vq"))


def block_ranges(queries: DataFrame, blocks: DataFrame) -> DataFrame:
    """Lowest and highest score that each query can have in each block of its corpus."""
    reach = F.sqrt(dot("vq", "vq")) * F.col("radius")
    middle = dot("vq", "centre")
    return queries.join(blocks.select(*BLOCK, "size", "centre", "radius"), "corpus").select(
        *BLOCK, "query_key", "vq", "size", (middle - reach - SLACK).alias("low"), (middle + reach + SLACK).alias("high"))


def _scan(visits: DataFrame, blocks: DataFrame, extra: list[str], schema: str,
          value_of: Callable[[np.ndarray, list[str], dict], list[tuple]]) -> DataFrame:
    """Score the queries of ``visits`` in their blocks; ``value_of`` makes rows from the scores of a query."""
    groups = max(1, -(-visits.select("query_key").distinct().count() // QUERY_GROUP))
    asked = (visits.groupBy(*BLOCK, F.pmod(F.xxhash64("query_key"), F.lit(groups)).alias("_group"))
             .agg(F.collect_list(F.struct("query_key", "vq", *extra)).alias("asked")))

    def task(batches):
        for batch in batches:
            for keys, matrix, asked in zip(*(c.to_pylist() for c in batch.columns)):
                vectors = np.frombuffer(matrix, "<f4").reshape(len(keys), -1).astype(float)
                scores = vectors @ np.array([q["vq"] for q in asked], float).T
                rows = [(q["query_key"], *row) for i, q in enumerate(asked) for row in value_of(scores[:, i], keys, q)]
                yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=names), pa_schema, preserve_index=False)

    out = visits.sparkSession.createDataFrame([], "query_key string, " + schema)
    names = out.columns
    from pyspark.sql.pandas.types import to_arrow_schema
    pa_schema = to_arrow_schema(out.schema)
    return asked.join(blocks, BLOCK).select("keys", "matrix", "asked").mapInArrow(task, out.schema)


def _best_first(scores: np.ndarray) -> np.ndarray:
    """Places in order of the score at 9 decimals, then of the key, as keys are sorted."""
    return np.lexsort((np.arange(len(scores)), -np.round(scores, 9)))


def dense_top(queries: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """``(query_key, rank, doc_key, score)``: the k best documents of each query by dense score.

    The blocks that look best and hold k documents are scored first; then only those
    that can reach the k-th score found there.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def best(scores, keys, query):
        floor = np.partition(scores, -k)[-k] - SLACK if len(scores) > k else -np.inf
        some = np.flatnonzero(scores >= floor)
        return [(keys[some[i]], float(scores[some[i]])) for i in _best_first(scores[some])[:k]]

    ranges = block_ranges(queries, blocks)
    by_middle = Window.partitionBy("query_key").orderBy((F.col("low") + F.col("high")).desc(), *BLOCK)
    before = F.coalesce(F.sum("size").over(by_middle.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranges.withColumn("_first", before < k).checkpoint()
    scan = lambda visits: _scan(visits, blocks, [], "doc_key string, score double", best)
    order = [F.round("score", 9).desc(), F.col("doc_key")]
    found = top_k(scan(ranges.where("_first")), ["query_key"], order, k).checkpoint()
    floor = found.where(F.col("rank") == k).select("query_key", F.col("score").alias("_floor"))
    rest = ranges.where(~F.col("_first")).join(floor, "query_key").where(F.col("high") >= F.col("_floor"))
    both = found.drop("rank").unionByName(scan(rest))
    return top_k(both, ["query_key"], order, k).select("query_key", F.col("rank").cast("int"), "doc_key", "score")


def dense_ranks(queries: DataFrame, blocks: DataFrame, probes: DataFrame) -> DataFrame:
    """``(query_key, doc_key, rank)``: place of the documents in ``probes`` among all of the corpus.

    ``probes`` holds ``(query_key, doc_key, dense)``.  Blocks that lie wholly above all of a query's probes are
    counted by their size.
    """
    def before(scores, keys, query):
        order = _best_first(scores)
        falling, wanted = -np.round(scores[order], 9), -np.round(query["_scores"], 9)
        start, end = np.searchsorted(falling, wanted, "left"), np.searchsorted(falling, wanted, "right")
        for i in np.flatnonzero(end > start):  # among equal scores the key decides
            start[i] = bisect_left(order, query["_keys"][i], start[i], end[i], key=keys.__getitem__)
        return zip(query["_keys"], start.tolist())

    asked = probes.groupBy("query_key").agg(F.collect_list(F.struct("doc_key", "dense")).alias("_p"),
                                            F.min("dense").alias("_min"), F.max("dense").alias("_max"))
    asked = asked.select("query_key", F.col("_p.doc_key").alias("_keys"), F.col("_p.dense").alias("_scores"), "_min", "_max")
    ranges = (block_ranges(queries, blocks).join(asked, "query_key").where(F.col("high") >= F.col("_min"))
              .withColumn("_above", F.col("low") > F.col("_max") + SLACK).checkpoint())
    whole = ranges.where("_above").groupBy("query_key").agg(F.sum("size").alias("_whole"))
    counted = (_scan(ranges.where(~F.col("_above")), blocks, ["_keys", "_scores"], "doc_key string, n long", before)
               .groupBy("query_key", "doc_key").agg(F.sum("n").alias("_n")))
    return (probes.join(counted, ["query_key", "doc_key"], "left").join(whole, "query_key", "left")
            .select("query_key", "doc_key", (1 + F.coalesce("_n", F.lit(0)) + F.coalesce("_whole", F.lit(0)))
                    .cast("int").alias("rank")))
