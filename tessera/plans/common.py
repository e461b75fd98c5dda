"""Shared pieces of the table-level jobs: locating input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources import corpus as corpus_src
from tessera.sources import edges as edge_src


def table_path(data_dir: str, name: str) -> str:
    """Input tables are ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_src.read_corpus(spark, table_path(data_dir, "corpus_docs"))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned document table: latest usable version of every key."""
    return corpus_src.latest_documents(corpus_lines(spark, data_dir))


def queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_src.distinct_queries(
        corpus_src.read_queries(spark, table_path(data_dir, "query_set")))


def vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_src.valid_vectors(
        corpus_src.read_vectors(spark, table_path(data_dir, "dense_vectors")))


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return edge_src.read_edges(spark, table_path(data_dir, "graph_edges"))


def graph_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return edge_src.read_graph_info(spark, table_path(data_dir, "graph_info"))


def edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return edge_src.read_edge_lines(spark, table_path(data_dir, "edge_lines"))


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return edge_src.read_lexicon(spark, table_path(data_dir, "lexicon"))


def run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return edge_src.read_run_times(spark, table_path(data_dir, "run_times"))
