"""Graph inputs: edge rows, raw edge-list text lines, declared graph sizes, run timings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_SCHEMA = "graph string, src long, dst long, added_at timestamp"
EDGE_LINE_SCHEMA = "line_no long, graph string, line string"
GRAPH_INFO_SCHEMA = "graph string, nodes long, edges long, triangles long"
RUN_TIMES_SCHEMA = "dataset string, solver string, n_threads int, seconds double, run_at timestamp"
TIMING_FIELDS = "nodes: long, edges: long, density: double, time: map<string, double>"
LEXICON_SCHEMA = "lang string, term string, base string, kind string"

# A valid edge line: two fields of decimal digits separated by blanks or tabs.
# ``$`` would also match before a line break at the end.
EDGE_LINE_PATTERN = "^[0-9]+[ \\t]+[0-9]+\\z"


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EDGE_SCHEMA).parquet(path)


def read_edge_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EDGE_LINE_SCHEMA).parquet(path)


def read_edge_text(spark: SparkSession, path: str, graph: str) -> DataFrame:
    """Edge-list text files as (line_no, graph, line) rows; lines end only at line feeds.

    ``line_no`` is unique and rises within a piece of a file that one task reads; it
    says nothing about the order of files or of their pieces.
    """
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.monotonically_increasing_id().alias("line_no"),
                    F.lit(graph).alias("graph"), F.col("value").alias("line")))


def read_edge_folders(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the edge text files ``<root>/graph=<name>/*.txt``, as ``read_edge_text`` gives them."""
    files = spark.read.option("lineSep", "\n").option("pathGlobFilter", "*.txt")
    return (files.schema("value string, graph string").text(root)
            .select(F.monotonically_increasing_id().alias("line_no"), "graph", F.col("value").alias("line")))


def read_info_folders(spark: SparkSession, root: str) -> DataFrame:
    """The declared sizes in ``<root>/graph=<name>/*.json``, one row per graph with such a file."""
    files = spark.read.option("multiLine", True).option("pathGlobFilter", "*.json")
    return files.schema(GRAPH_INFO_SCHEMA).json(root).select("graph", "nodes", "edges", "triangles")


def read_timing_folders(spark: SparkSession, root: str) -> DataFrame:
    """Recorded run times in the files of ``<root>/solver=<name>/``: one row per solver, dataset and thread count.

    A file is a JSON object with a member per dataset: ``{"nodes", "edges", "density", "time": {"1": 2.5}}``,
    where ``time`` gives seconds by thread count.  Fields left out are null; ``one_thread`` is the time of one
    thread in the same file.  A file that is no such object stops the job.
    """
    text = spark.read.schema("value string, solver string").text(root, wholetext=True)
    runs = F.from_json("value", f"map<string, struct<{TIMING_FIELDS}>>", {"mode": "FAILFAST"})
    sets = text.select("solver", F.explode(runs).alias("dataset", "run")).select("solver", "dataset", "run.*")
    return sets.select("solver", "dataset", "nodes", "edges", "density",
                       F.try_element_at("time", F.lit("1")).alias("one_thread"),
                       F.explode("time").alias("n_threads", "seconds")).withColumn(
        "n_threads", F.col("n_threads").cast("int"))


def read_graph_info(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(GRAPH_INFO_SCHEMA).parquet(path)


def read_graph_info_json(spark: SparkSession, path: str, graph: str) -> DataFrame:
    """A graph's published ``{"nodes", "edges", "triangles"}`` JSON document."""
    info = (spark.read.option("multiLine", True)
            .schema("nodes long, edges long, triangles long").json(path))
    return info.select(F.lit(graph).alias("graph"), "nodes", "edges", "triangles")


def read_run_times(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RUN_TIMES_SCHEMA).parquet(path)


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LEXICON_SCHEMA).parquet(path)


def classify_edge_lines(lines: DataFrame) -> DataFrame:
    """Edge lines tagged with ``status`` (edge, skip, reject) and parsed ends.

    A line is trimmed of blanks and tabs; empty lines and ``#`` comments are
    skipped; otherwise it must be two digit-only fields separated by blanks or
    tabs, each fitting a signed 64-bit integer.
    """
    text = F.regexp_replace("line", "^[ \\t]+|[ \\t]+\\z", "")
    fields = F.split(text, "[ \\t]+")
    src = F.try_element_at(fields, F.lit(1)).try_cast("long")
    dst = F.try_element_at(fields, F.lit(2)).try_cast("long")
    tagged = lines.select("graph", "line_no", "line", text.alias("_text"),
                          src.alias("src"), dst.alias("dst"))
    skip = (F.col("_text") == "") | F.col("_text").startswith("#")
    valid = (F.col("_text").rlike(EDGE_LINE_PATTERN)
             & F.col("src").isNotNull() & F.col("dst").isNotNull())
    status = F.when(skip, "skip").when(valid, "edge").otherwise("reject")
    return tagged.withColumn("status", status).drop("_text")


def parsed_edges(lines: DataFrame) -> DataFrame:
    """One (graph, line_no, src, dst) row per valid edge line."""
    return (classify_edge_lines(lines).where(F.col("status") == "edge")
            .select("graph", "line_no", "src", "dst"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither edges, blank nor comments, with their text."""
    return (classify_edge_lines(lines).where(F.col("status") == "reject")
            .select("graph", "line_no", "line"))
