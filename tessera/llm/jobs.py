"""Whole jobs over the tables of a data folder: ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import language_model, near_dedup, packing, quality, secrets, sharding, token_counts, toxicity
from tessera.llm import url_filter, vector_codes, warc
from tessera.llm.decontaminate import find_test_passages
from tessera.llm.filter_audit import audit_filters, failed_filters
from tessera.session import shared_dir

N_SHARDS = 256
HELD_OUT_FOLD, FOLDS = 2, 7
TOKEN_RANKS, TOKENIZER = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
TOKEN_LIMIT = 512

#: Host, path prefix and verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is text of a test set, and of which items."""
    found = find_test_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"),
                               keep=["doc_id"])
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
                        (F.size("hit_spans") > 0).alias("contaminated"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of low quality and toxic, learnt from the labelled ones."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    chain = toxicity.train_toxicity(docs, labels, ["low_quality", "toxic"])
    return (toxicity.predict_toxicity(docs, chain, keep=["doc_id"])
            .withColumn("toxic", F.col("p_toxic") > 0.5))


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard that each document belongs to."""
    shards = [f"shard-{i:04d}" for i in range(N_SHARDS)]
    # The other columns spread documents without an id.
    return sharding.assign_shards(_table(spark, data_dir, "documents"), ["doc_id"], shards).select("doc_id", "slot", "shard")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and the smallest id among its near duplicates."""
    groups = near_dedup.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document under a model of six sevenths of the corpus."""
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(FOLDS))
    return language_model.score_texts(_table(spark, data_dir, "documents"), fold != HELD_OUT_FOLD)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the packed sequences."""
    docs = _table(spark, data_dir, "documents")
    ranks = packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], TOKEN_RANKS))
    special_tokens = packing.read_special_tokens(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    pieces = packing.tokenize(docs, ranks, special_tokens, keep=["doc_id"])
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), packing.group_count(docs))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document: counts of the named kinds, all spans, and those that look live."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents"), keep=["doc_id"])
    kinds = [k[0] for k in secrets.NAMED_KINDS]
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select("doc_id", *map(count, kinds),
                        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(kinds))), 256).alias("base_sha256"),
                        listed("secrets").alias("spans"),
                        listed(F.filter("secrets", lambda s: s["live"])).alias("live_spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document and whether it stays."""
    return quality.judge_quality(_table(spark, data_dir, "documents"), keep=["doc_id"], with_text=False)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives in the shared folder, then list what the archives hold."""
    folder = f"{shared_dir(spark)}/archives/{uuid.uuid4().hex}"
    warc.write_archives(warc.plan_records(_table(spark, data_dir, "pages")), folder)
    page_id = lambda c: F.nullif(F.regexp_extract(c, r"^urn:page:(.*)$", 1), F.lit("")).cast("long")
    return warc.read_archives(spark, folder, with_payload=False).select(
        page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_id("refers_to").alias("refers_to"), "target_uri", "error")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its own rule or by those of its aliases."""
    pages = _table(spark, data_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.filter_urls(pages, rules, url_filter.page_links(pages))


def vector_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of eight entry numbers for each vector, with its squared error and that of its label."""
    coded, codebooks = vector_codes.compress_vectors(_table(spark, data_dir, "embeddings"), "vec_id", "embedding",
                                                     keep=["vec_id", "label"])
    entries = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(entries).alias("codebooks_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than ``TOKEN_LIMIT``."""
    vocabulary = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return (token_counts.count_tokens(_table(spark, data_dir, "documents"), vocabulary, keep=["doc_id"])
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove from each source, in every order of the filters."""
    labels = _table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    failed = failed_filters(_table(spark, data_dir, "documents"), keep=["doc_id", "source"]).join(labels, "doc_id", "left")
    return audit_filters(failed, F.coalesce("source", F.lit("")), F.col("good"), F.col("toxic"))
