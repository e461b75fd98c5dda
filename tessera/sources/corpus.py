"""Corpus, query and encoder-vector sources, and their cleaning.

Readers use explicit schemas (ids are always text: an all-digit key such as
``0000000000042`` must not become a number).  Cleaning splits a raw frame into
the usable rows and a quarantine frame that carries a ``reason`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import is_blank

CORPUS_SCHEMA = ("corpus string, doc_key string, title string, body string, "
                 "lang string, loaded_at timestamp")
QUERY_SCHEMA = "corpus string, query_key string, body string, loaded_at timestamp"
VECTOR_SCHEMA = ("corpus string, item_kind string, item_key string, model string, "
                 "vec array<float>")

# Corpus lines as JSON objects: the fields kept from each line.
JSONL_SCHEMA = "_id string, title string, text string"

VECTOR_DIM = 32


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Corpus lines from Parquet, typed by ``CORPUS_SCHEMA``."""
    return spark.read.schema(CORPUS_SCHEMA).parquet(path)


def read_item_files(spark: SparkSession, root: str, item_kind: str) -> DataFrame:
    """Lines of the JSON Lines files ``<root>/corpus=<name>/*.json``, judged and taken apart.

    ``reason`` tells why a line can't be used: it isn't a JSON object or lacks ``_id``
    or ``text``; a document's ``_id`` must not be blank either.  ``place`` orders the
    lines of a corpus by file name and position.
    """
    lines = (spark.read.option("lineSep", "\n").schema("value string, corpus string").text(root)
             .select("corpus", F.col("value").alias("line"), F.col("_metadata.file_name").alias("file"),
                     F.struct("_metadata.file_name", "_metadata.file_block_start",
                              F.monotonically_increasing_id().alias("line")).alias("place")))
    # A parser stops at the end of an object and ignores what follows it in the line.  So the line is read
    # as a field with another one after it, which is only reached where nothing else comes between.
    field = F.from_json(F.concat(F.lit('{"item":'), "line", F.lit(',"end":true}')),
                        f"item struct<{JSONL_SCHEMA}>, end boolean, _corrupt string", {"columnNameOfCorruptRecord": "_corrupt"})
    bad_key = is_blank("item_key") if item_kind == "doc" else F.lit(False)
    reason = (F.when(~F.col("line").rlike(r"^\s*\{") | F.col("field._corrupt").isNotNull() | F.col("field.end").isNull(),
                     "not a JSON object")
              .when(F.col("item_key").isNull(), "no _id")
              .when(bad_key, "blank _id")
              .when(F.col("body").isNull(), "no text"))
    return (lines.withColumn("field", field).withColumn("item", F.col("field.item"))
            .select("corpus", F.lit(item_kind).alias("item_kind"), F.col("item._id").alias("item_key"), "item.title",
                    F.col("item.text").alias("body"), "line", "file", "place", "field")
            .withColumn("reason", reason).drop("field"))


def last_items(lines: DataFrame) -> DataFrame:
    """The last usable line of every item in ``read_item_files`` rows."""
    return (lines.where(F.col("reason").isNull()).groupBy("corpus", "item_kind", "item_key")
            .agg(F.max_by(F.struct("title", "body"), "place").alias("v"))
            .select("corpus", "item_kind", "item_key", "v.title", "v.body"))


def read_queries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(QUERY_SCHEMA).parquet(path)


def read_vectors(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(VECTOR_SCHEMA).parquet(path)


def read_encoder_pieces(spark: SparkSession, path: str) -> DataFrame:
    """Vocabulary and weights of a sentence encoder."""
    return spark.read.schema("piece string, vec array<float>").parquet(path)


def corpus_rejects_reason(lines: DataFrame) -> DataFrame:
    """Raw corpus lines with a ``reason`` column: null for usable lines."""
    reason = (F.when(F.col("doc_key").isNull(), F.lit("null key"))
              .when(is_blank("doc_key"), F.lit("blank key"))
              .when(F.col("body").isNull(), F.lit("null body")))
    return lines.withColumn("reason", reason)


def split_corpus(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable lines, quarantined lines with reason)."""
    tagged = corpus_rejects_reason(lines)
    return (tagged.where(F.col("reason").isNull()).drop("reason"),
            tagged.where(F.col("reason").isNotNull()))


def latest_documents(lines: DataFrame) -> DataFrame:
    """One row per (corpus, doc_key): the usable line with the latest ``loaded_at``.

    A grouped maximum of ``struct(loaded_at, ...)`` rather than a window: the
    partial aggregate collapses repeated keys inside each map task before the
    shuffle, so a key sent many times costs one row per task, not all its copies
    in one task.  Lines equal in (corpus, doc_key, loaded_at) are copies, so
    any of them may win a tie.
    """
    usable, _ = split_corpus(lines)
    latest = (usable.groupBy("corpus", "doc_key")
              .agg(F.max(F.struct("loaded_at", "title", "body", "lang")).alias("v")))
    return latest.select("corpus", "doc_key", "v.title", "v.body", "v.lang", "v.loaded_at")


def distinct_queries(queries: DataFrame) -> DataFrame:
    """One row per query_key (rows sharing a key are copies)."""
    return (queries.groupBy("query_key")
            .agg(F.first("corpus").alias("corpus"), F.first("body").alias("body"),
                 F.first("loaded_at").alias("loaded_at"))
            .select("corpus", "query_key", "body", "loaded_at"))


def vector_rejects_reason(vectors: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Encoder rows with a ``reason`` column: null for valid vectors."""
    v = F.col("vec")
    bad_value = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    reason = (F.when(v.isNull(), F.lit("null vector"))
              .when(F.size(v) != dim, F.lit("wrong length"))
              .when(bad_value, F.lit("nan or infinite value"))
              .when(~F.exists(v, lambda x: x != 0), F.lit("zero vector")))
    return vectors.withColumn("reason", reason)


def valid_vectors(vectors: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """One row per (item_kind, item_key) that has a valid vector, values unchanged."""
    tagged = vector_rejects_reason(vectors, dim)
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    return (good.groupBy("item_kind", "item_key")
            .agg(F.first("corpus").alias("corpus"), F.first("model").alias("model"),
                 F.first("vec").alias("vec"))
            .select("corpus", "item_kind", "item_key", "model", "vec"))


def rejected_vectors(vectors: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    tagged = vector_rejects_reason(vectors, dim)
    return tagged.where(F.col("reason").isNotNull())
