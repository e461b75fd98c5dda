"""Clean a document corpus and pack it into training sequences, stage by stage.

Each stage takes the documents that the one before has kept and returns the same
columns, but for the last, which returns the packed pieces.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import near_dedup, packing, quality, secrets
from tessera.llm.decontaminate import find_test_passages
from tessera.llm.jobs import TOKEN_RANKS, TOKENIZER
from tessera.session import shared_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove junk lines and the documents that fail the quality rules."""
    return quality.clean_documents(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def remove_test_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the documents that hold a passage of a test set."""
    tests = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    whole = F.struct(*[f"`{c}`" for c in docs.columns]).alias("doc")
    found = find_test_passages(docs.select(whole, "text"), tests, keep=["doc"])
    return found.filter(F.size("hit_spans") == 0).select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials that look live by a mark."""
    return secrets.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place their pieces in sequences of 2048 tokens."""
    ranks = packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], TOKEN_RANKS))
    special_tokens = packing.read_special_tokens(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return packing.pack_documents(docs, ranks, special_tokens, keep=["doc_id"])


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("test-set decontamination", remove_test_passages),
    ("secret redaction", redact_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = f"{shared_dir(spark)}/corpus_pipeline/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
