"""Streaming graph maintenance: a distinct undirected edge table and live
triangle counts, updated micro-batch by micro-batch.

Triangle counts are maintained incrementally: a batch's new edges (those not
in earlier batches) form new triangles only with the current graph, and a
triangle with c new edges is found once from each of them, so the increase is
sum over (new edge, common neighbour) of 1/c.  Common neighbours of a new edge
are found from its lower-degree end, which bounds the work per edge by the
smaller degree rather than by a hub's.

The neighbours of every node are stored in buckets by node.  All that a batch needs to know
are the neighbours of its own edges' ends, so it reads their buckets and leaves the rest
of the graph alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.edges import EDGE_SCHEMA
from tessera.streaming.state import BATCH_BYTES, BatchLog, run_to_end, stream_root, table_stream

EDGE_STATE = "graph string, node_a long, node_b long, first_added_at timestamp"
NEIGHBOURS = "graph string, node long, other long, bucket int"
DELTA = "graph string, delta long"
GRAPHS = "graph string"
COUNTS = "graph string, triangles long"

#: Folders that the neighbours of a batch are spread over.
BUCKETS = 128


def _simple(batch: DataFrame) -> DataFrame:
    return (batch.where(F.col("src") != F.col("dst"))
            .select("graph", F.least("src", "dst").alias("node_a"),
                    F.greatest("src", "dst").alias("node_b"), "added_at"))


def _earliest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("graph", "node_a", "node_b").agg(F.min("first_added_at").alias("first_added_at"))


def edge_upsert_batch(log: BatchLog, batch: DataFrame, batch_id: int) -> None:
    """Record the batch's edges with their earliest time in the batch."""
    log.write("edges", batch_id, _earliest(_simple(batch).withColumnRenamed("added_at", "first_added_at")))


def current_edges(log: BatchLog) -> DataFrame:
    """The edge table, brought up to date: distinct undirected edges with their earliest time."""
    return log.merge("edge_table", "edges", EDGE_STATE, _earliest)


def _bucket(node: str) -> Column:
    return F.pmod(F.xxhash64("graph", node), F.lit(BUCKETS)).cast("int")


def _both_ways(edges: DataFrame) -> DataFrame:
    """``(graph, node, other)``: every edge from both of its ends."""
    ends = F.array(F.struct(F.col("node_a").alias("node"), F.col("node_b").alias("other")),
                   F.struct(F.col("node_b").alias("node"), F.col("node_a").alias("other")))
    return edges.select("graph", F.inline(ends))


def known_neighbours(log: BatchLog, edges: DataFrame, before: int) -> DataFrame:
    """``(graph, node, other)`` from earlier batches, read only in the buckets that the ends of ``edges`` fall in."""
    touched = [r[0] for r in _both_ways(edges).select(_bucket("node")).distinct().collect()]
    return log.read("neighbours", NEIGHBOURS, before=before).where(F.col("bucket").isin(touched)).drop("bucket")


def new_triangles(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(graph, delta)``: triangles of old + new edges that use at least one new edge.

    Both hold ``(graph, node, other)`` for distinct edges and from both ends; ``old`` only needs the
    neighbours of the nodes in ``new``.
    """
    touched = new.select("graph", "node").distinct()
    near = (old.join(touched, ["graph", "node"], "left_semi").withColumn("fresh", F.lit(0))
            .unionByName(new.withColumn("fresh", F.lit(1))))
    degree = near.groupBy("graph", "node").agg(F.count("*").alias("d"))
    edges = (new.where("node < other").join(degree, ["graph", "node"])
             .join(degree.select("graph", F.col("node").alias("other"), F.col("d").alias("d_other")), ["graph", "other"]))
    low_first = F.col("d") <= F.col("d_other")
    edges = edges.select("graph", F.when(low_first, F.col("node")).otherwise(F.col("other")).alias("node"),
                         F.when(low_first, F.col("other")).otherwise(F.col("node")).alias("far"))
    wedges = edges.join(near, ["graph", "node"]).where("other <> far").select("graph", "far", "other", "fresh")
    closing = near.select("graph", F.col("node").alias("far"), "other", F.col("fresh").alias("fresh_far"))
    n_new = 1 + F.col("fresh") + F.col("fresh_far")
    found = wedges.join(closing, ["graph", "far", "other"]).groupBy("graph").agg(
        *[F.count_if(n_new == c).alias(f"c{c}") for c in (1, 2, 3)])
    return found.select("graph", F.expr("c1 + c2 div 2 + c3 div 3").cast("long").alias("delta"))


def triangle_batch(log: BatchLog, batch: DataFrame, batch_id: int) -> None:
    """Add the batch's new edges and the triangles they close."""
    edges = _simple(batch).select("graph", "node_a", "node_b")
    old = known_neighbours(log, edges, batch_id)
    known = old.select("graph", F.col("node").alias("node_a"), F.col("other").alias("node_b"))
    fresh = _both_ways(edges.distinct().join(known, ["graph", "node_a", "node_b"], "left_anti"))
    log.write("neighbours", batch_id, fresh.withColumn("bucket", _bucket("node")).hint("rebalance", "bucket"),
              partition_by=["bucket"])
    log.write("graphs", batch_id, batch.select("graph").distinct())
    log.write("deltas", batch_id, new_triangles(old, log.read("neighbours", NEIGHBOURS, only=batch_id).drop("bucket")))


def current_triangles(log: BatchLog) -> DataFrame:
    """The table of triangle counts, brought up to date; graphs without triangles have 0."""
    def build(_: int | None) -> DataFrame:
        none = log.read("graphs", GRAPHS).withColumn("delta", F.lit(0).cast("long"))
        return (log.read("deltas", DELTA).unionByName(none).groupBy("graph")
                .agg(F.sum("delta").alias("triangles")))

    return log.derive("counts", "deltas", COUNTS, build)


def streaming_edge_upsert(spark: SparkSession, data_dir: str,
                          batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream ``graph_edges`` into a distinct undirected edge table with first-seen times."""
    root = stream_root(spark, "streaming_edge_upsert", data_dir, "graph_edges")
    log = BatchLog(spark, f"{root}/state")
    stream = table_stream(spark, data_dir, "graph_edges", EDGE_SCHEMA, batch_bytes)
    run_to_end(stream, lambda df, bid: edge_upsert_batch(log, df, bid), f"{root}/checkpoint",
               "edge_upsert")
    return current_edges(log)


def streaming_triangle_count(spark: SparkSession, data_dir: str,
                             batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream ``graph_edges`` and keep each graph's triangle count current."""
    root = stream_root(spark, "streaming_triangle_count", data_dir, "graph_edges", {"buckets": str(BUCKETS)})
    log = BatchLog(spark, f"{root}/state")
    stream = table_stream(spark, data_dir, "graph_edges", EDGE_SCHEMA, batch_bytes)
    run_to_end(stream, lambda df, bid: triangle_batch(log, df, bid), f"{root}/checkpoint",
               "triangle_count")
    return current_triangles(log)
