"""Graph jobs over the edge tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph as g
from tessera.operators import graph_growth as growth
from tessera.operators import timing
from tessera.plans.common import edge_lines, graph_edges, graph_info, run_times
from tessera.sources import edges as edge_src
from tessera.sources import tables


def clean_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple undirected edge set of each graph."""
    return g.simple_edges(graph_edges(spark, data_dir))


def graph_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted neighbour list and degree of every node."""
    return g.adjacency(g.simple_edges(graph_edges(spark, data_dir)))


def common_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common-neighbour count of every simple edge."""
    return g.common_neighbors(g.simple_edges(graph_edges(spark, data_dir)))


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles of each graph read as a simple undirected graph."""
    edges = graph_edges(spark, data_dir)
    return g.triangle_count(g.simple_edges(edges), edges.select("graph").distinct())


def triangle_count_edge_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common neighbours summed over raw edge rows, integer-divided by three."""
    return g.triangle_count_edge_rows(graph_edges(spark, data_dir))


def triangle_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computed triangle counts against the declared ones."""
    return g.triangle_check(triangle_count(spark, data_dir), graph_info(spark, data_dir))


def clustering_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles through every node and the share of its neighbour pairs that are joined."""
    return g.clustering_coefficients(g.simple_edges(graph_edges(spark, data_dir)))


def graph_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes, edges, triangles and closure of each graph at the end of every month."""
    return growth.graph_growth(graph_edges(spark, data_dir))


def graph_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density from declared node and edge counts."""
    return g.graph_density(graph_info(spark, data_dir))


def graph_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes, edges, triangles and density computed from the edge rows."""
    return g.graph_stats(graph_edges(spark, data_dir))


def speedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speedup of each recorded run over its one-thread run (first ten thread counts)."""
    return timing.speedup_report(run_times(spark, data_dir))


def ingest_edge_file(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Parse raw edge-list lines; write parsed edges, rejected lines and reject counts.

    Returns the parsed edge table as written.
    """
    lines = edge_lines(spark, data_dir)
    run = tables.new_run(out_root or tables.job_root(spark, "ingest_edge_file"))
    tagged = edge_src.classify_edge_lines(lines)
    tables.write_table(tagged.where(F.col("status") == "edge")
                       .select("graph", "line_no", "src", "dst"), f"{run}/edges")
    tables.write_table(tagged.where(F.col("status") == "reject")
                       .select("graph", "line_no", "line"), f"{run}/rejected")
    report = (lines.select("graph").distinct()
              .join(tagged.where(F.col("status") == "reject").groupBy("graph")
                    .agg(F.count("*").alias("rejected_lines")), "graph", "left")
              .select("graph", F.coalesce("rejected_lines", F.lit(0)).cast("long")
                      .alias("rejected_lines")))
    tables.write_table(report, f"{run}/reject_report")
    tables.commit_run(spark, run)
    return spark.read.parquet(f"{run}/edges").select("graph", "line_no", "src", "dst")


def graph_folder_job(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Count and check the triangles of every graph folder ``<folder>/graph=<name>/``.

    A folder holds an edge text file, a JSON file with the declared numbers, or both; what
    the missing one would tell is null.  Rejected lines are written with their graph, the
    report as JSON.
    """
    run = tables.new_run(out_root or tables.job_root(spark, "graph_folders"))
    tagged = edge_src.classify_edge_lines(edge_src.read_edge_folders(spark, folder))
    tables.write_table(tagged, f"{run}/lines", partition_by=["status"])
    lines = spark.read.schema(tagged.schema).parquet(f"{run}/lines")
    tables.write_table(lines.where("status = 'reject'").select("graph", "line_no", "line"), f"{run}/rejected")
    counts = lines.groupBy("graph").agg(F.count_if(F.col("status") == "edge").alias("valid_lines"),
                                        F.count_if(F.col("status") == "reject").alias("rejected_lines"))
    edges = lines.where("status = 'edge'").select("graph", "src", "dst")
    found = g.triangle_count(g.simple_edges(edges), counts.select("graph")).withColumnRenamed("triangles", "found")
    report = (edge_src.read_info_folders(spark, folder).join(counts.join(found, "graph"), "graph", "full")
              .select("graph", "nodes", "edges", g.density("nodes", "edges").alias("density"), "valid_lines",
                      "rejected_lines", F.col("found").alias("triangles"),
                      (F.col("found") == F.col("triangles")).alias("correct")))
    report.write.json(f"{run}/report")
    tables.commit_run(spark, run)
    return spark.read.schema(report.schema).json(f"{run}/report")


def timing_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Speedups from the timing files of recorded runs, in ``<folder>/solver=<name>/``."""
    return timing.speedup_of_files(edge_src.read_timing_folders(spark, folder))


def truss_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest truss that each edge belongs to."""
    return g.truss_decomposition(g.simple_edges(graph_edges(spark, data_dir)))


def triangle_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Whole triangle job on uploaded edge files.

    Parse lines, write the parsed edges and rejected lines, build each simple
    graph from the written edges, count triangles, check them against the
    declared counts and write the per-graph report.
    """
    lines = edge_lines(spark, data_dir)
    run = tables.new_run(out_root or tables.job_root(spark, "triangle_job"))
    tagged = edge_src.classify_edge_lines(lines)
    tables.write_table(tagged.where(F.col("status") != "skip")
                       .select("graph", "line_no", "line", "src", "dst", "status"),
                       f"{run}/lines", partition_by=["status"])
    written = spark.read.schema(tagged.schema).parquet(f"{run}/lines")  # may hold no line
    parsed = written.where(F.col("status") == "edge")
    rejected = written.where(F.col("status") == "reject")
    counts = (lines.select("graph").distinct()
              .join(parsed.groupBy("graph").agg(F.count("*").alias("valid_lines")), "graph", "left")
              .join(rejected.groupBy("graph").agg(F.count("*").alias("rejected_lines")),
                    "graph", "left"))
    stats = g.graph_stats(parsed.select("graph", "src", "dst"))
    declared = graph_info(spark, data_dir).select("graph", F.col("triangles").alias("expected"))
    report = (counts.join(stats, "graph", "left").join(declared, "graph", "left")
              .select("graph",
                      F.coalesce("valid_lines", F.lit(0)).cast("long").alias("valid_lines"),
                      F.coalesce("rejected_lines", F.lit(0)).cast("long").alias("rejected_lines"),
                      F.coalesce("nodes", F.lit(0)).cast("long").alias("nodes"),
                      F.coalesce("edges", F.lit(0)).cast("long").alias("edges"),
                      F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles"),
                      F.col("expected").cast("long"),
                      (F.coalesce("triangles", F.lit(0)) == F.col("expected")).alias("correct")))
    tables.write_table(report, f"{run}/report")
    tables.commit_run(spark, run)
    return spark.read.parquet(f"{run}/report")
