"""Answer queries arriving as a stream with their top-k documents by full score.

The corpus side (blocks of the documents' vectors and tf-idf weights, with idf fitted on
all documents, and the vectors of queries) is fixed and written once, so each
micro-batch only tokenizes its own queries and searches it.
Answers are logged per batch; a query already answered in an earlier batch
(a repeated line) is skipped, so every query is answered once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tessera.plans.common import documents, table_path, vectors
from tessera.plans.retrieval_jobs import Search, query_weights
from tessera.plans.text_jobs import corpus_index
from tessera.sources import tables
from tessera.sources.corpus import QUERY_SCHEMA
from tessera.sources.tables import job_root, source_key

ANSWER_SCHEMA = "query_key string, rank int, doc_key string, full double"


def corpus_inputs(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """The files that answers depend on, besides the queries."""
    return (tables.input_files(spark, table_path(data_dir, "corpus_docs"))
            | tables.input_files(spark, table_path(data_dir, "dense_vectors")))
