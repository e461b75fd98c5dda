"""Corpus cleaning, text and tf-idf jobs: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import text
from tessera.operators import tfidf
from tessera.operators.encoder import encode_texts
from tessera.plans.common import corpus_lines, documents, lexicon, queries, table_path
from tessera.sources import corpus as corpus_src
from tessera.session import ensure_checkpoint_dir
from tessera.sources import tables


@dataclass
class CorpusIndex:
    """The lazily planned pieces of one corpus table's tf-idf index."""

    docs: DataFrame
    tok: DataFrame
    tf: DataFrame
    idf: DataFrame
    weights: DataFrame
    #: ``(corpus, n)``: how many documents the idf is fitted on.
    sizes: DataFrame


def corpus_index(docs: DataFrame, nonempty_fit: bool = True) -> CorpusIndex:
    """Tokenize, count, fit idf (on non-empty documents, or on all) and weight.

    The term counts are stored: frequencies, fit sizes and weights all read them,
    and the texts are taken apart only once.  The fit sizes and the idf table are stored too, so their size is
    known before they are joined: a small vocabulary goes to the counts, which then stay where they are.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    tok = tfidf.tokenize(docs)
    tf, sizes = tfidf.split_marked(tables.stored(tfidf.term_frequency_marked(tok, nonempty_only=nonempty_fit), "term_counts"))
    sizes = tables.stored(sizes, "fit_sizes")
    idf = tables.stored(tfidf.idf_fit(tf, sizes), "idf")
    return CorpusIndex(docs, tok, tf, idf, tfidf.tfidf_weights(tf, idf), sizes)


def _index(spark: SparkSession, data_dir: str) -> CorpusIndex:
    return corpus_index(documents(spark, data_dir))


# -- cleaning ---------------------------------------------------------------

def ingest_corpus(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Load corpus lines, quarantine unusable ones, keep the latest version of
    each key and write the document table (a new run replaces what readers see)."""
    lines = corpus_src.read_corpus(spark, table_path(data_dir, "corpus_docs"))
    run = tables.new_run(out_root or tables.job_root(spark, "ingest_corpus"))
    _, rejected = corpus_src.split_corpus(lines)
    tables.write_table(rejected, f"{run}/quarantine")
    tables.write_table(corpus_src.latest_documents(lines), f"{run}/documents")
    tables.commit_run(spark, run)
    return spark.read.parquet(f"{run}/documents")


def ingest_queries(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Load the query set, drop repeated lines and write the query table."""
    run = tables.new_run(out_root or tables.job_root(spark, "ingest_queries"))
    tables.write_table(queries(spark, data_dir), f"{run}/queries")
    tables.commit_run(spark, run)
    return spark.read.parquet(f"{run}/queries")


def collection_files_job(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Load a whole collection from JSON Lines files and write its document and query tables.

    Reads ``<folder>/corpus/corpus=<name>/`` and ``<folder>/queries/corpus=<name>/``.  Of lines
    with the same id the last one counts.  Rejected lines are written with file and reason.
    """
    run = tables.new_run(out_root or tables.job_root(spark, "collection_files"))
    for kind, name in (("doc", "corpus"), ("query", "queries")):
        lines = corpus_src.read_item_files(spark, f"{folder}/{name}", kind)
        tables.write_table(lines.where(F.col("reason").isNotNull()).select("corpus", "file", "reason", "line"),
                           f"{run}/rejected/item_kind={kind}")
        tables.write_table(corpus_src.last_items(lines), f"{run}/{name}")
    tables.commit_run(spark, run)
    return spark.read.parquet(f"{run}/corpus", f"{run}/queries")


def ingest_dense_vectors(spark: SparkSession, data_dir: str,
                         out_root: str | None = None) -> DataFrame:
    """Load encoder vectors, quarantine invalid ones and write one vector per item."""
    raw = corpus_src.read_vectors(spark, table_path(data_dir, "dense_vectors"))
    run = tables.new_run(out_root or tables.job_root(spark, "ingest_dense_vectors"))
    tables.write_table(corpus_src.rejected_vectors(raw), f"{run}/quarantine")
    tables.write_table(corpus_src.valid_vectors(raw), f"{run}/vectors")
    tables.commit_run(spark, run)
    return spark.read.parquet(f"{run}/vectors")


def dense_encode(spark: SparkSession, data_dir: str, model: str = "pieces") -> DataFrame:
    """Encoder vectors of all documents and queries, in the form of the ``dense_vectors`` table.

    Items without a word that the encoder knows have a null vector, which
    ``ingest_dense_vectors`` sets aside.
    """
    items = lambda df, kind, key: df.select("corpus", F.lit(kind).alias("item_kind"), F.col(key).alias("item_key"),
                                            F.lit(model).alias("model"), "body")
    texts = (items(documents(spark, data_dir), "doc", "doc_key")
             .unionByName(items(queries(spark, data_dir), "query", "query_key")))
    pieces = corpus_src.read_encoder_pieces(spark, table_path(data_dir, "encoder_pieces"))
    return encode_texts(texts, pieces).drop("body")


def doc_lookup(spark: SparkSession, data_dir: str, corpus: str = "bio_abstracts",
               doc_key: str | None = None, strict: bool = False) -> DataFrame:
    """One document by corpus and exact key (no row when absent).

    Without a key, the corpus's first key in code-point order is fetched.
    ``strict`` raises when the key is absent (this runs an action).
    """
    docs = documents(spark, data_dir)
    if doc_key is None:
        first = (docs.where(F.col("corpus") == corpus)
                 .agg(F.min("doc_key").alias("doc_key")).withColumn("corpus", F.lit(corpus)))
        found = docs.join(first, ["corpus", "doc_key"])
    else:
        found = docs.where((F.col("corpus") == corpus) & (F.col("doc_key") == doc_key))
    found = found.select("corpus", "doc_key", "title", "body", "lang", "loaded_at")
    if strict and found.isEmpty():
        raise KeyError(f"no document {doc_key!r} in corpus {corpus!r}")
    return found


# -- text ------------------------------------------------------------------

def text_strip_punct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document bodies with ASCII punctuation and bullets deleted."""
    return documents(spark, data_dir).select(
        "corpus", "doc_key", text.strip_punct("body").alias("stripped"))


def text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered token list of each document."""
    return tfidf.tokenize(documents(spark, data_dir)).select("corpus", "doc_key", "tokens")


def text_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered terms (word runs of two or more characters) of each document."""
    return tfidf.tokenize(documents(spark, data_dir)).select("corpus", "doc_key", "terms")


def text_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document joined by single blanks."""
    tok = tfidf.tokenize(documents(spark, data_dir))
    return tok.select("corpus", "doc_key", text.joined("tokens").alias("content"))


def text_empty_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without tokens, left out of vectorisation."""
    return tfidf.empty_documents(tfidf.tokenize(documents(spark, data_dir)))


def text_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token lists without the stop words of the document's language."""
    tok = tfidf.tokenize(documents(spark, data_dir))
    return tfidf.remove_stopwords(tok, lexicon(spark, data_dir))


def text_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token lists with words replaced by their base form in the document's language."""
    tok = tfidf.tokenize(documents(spark, data_dir))
    return tfidf.normalise_tokens(tok, lexicon(spark, data_dir))


def text_stem_lemmatise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token lists reduced to stems and then to lexicon lemmas, per language."""
    tok = tfidf.tokenize(documents(spark, data_dir))
    return tfidf.stem_and_lemmatise(tok, lexicon(spark, data_dir))


# -- counts and weights -----------------------------------------------------

def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each term in each document."""
    return _index(spark, data_dir).tf.select("corpus", "doc_key", "term", "tf")


def distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tokens per document."""
    return tfidf.distinct_terms(tfidf.tokenize(documents(spark, data_dir)))


def idf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary, document frequency and smoothed idf per corpus."""
    return _index(spark, data_dir).idf.select("corpus", "term", "df", "idf")


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalised tf-idf weight of every term in every document."""
    return _index(spark, data_dir).weights.select("corpus", "doc_key", "term", "weight")


def query_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query tf-idf vectors in their corpus's vocabulary (idf fitted on all documents)."""
    idx = corpus_index(documents(spark, data_dir), nonempty_fit=False)
    q = queries(spark, data_dir)
    qtok = tfidf.tokenize(q.withColumn("lang", F.lit(None).cast("string")), key="query_key")
    qtf = tfidf.term_frequency(qtok, key="query_key")
    return (tfidf.tfidf_weights(qtf, idx.idf, key="query_key")
            .select("corpus", "query_key", "term", "weight"))


def term_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest weight of each term in its corpus."""
    return tfidf.term_max(_index(spark, data_dir).weights)


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read, documents kept, non-empty documents, vocabulary and postings per corpus."""
    lines = corpus_lines(spark, data_dir)
    idx = _index(spark, data_dir)
    read = lines.groupBy("corpus").agg(F.count("*").alias("rows_read"))
    docs = idx.tok.groupBy("corpus").agg(
        F.count("*").alias("documents"),
        F.count(F.when(F.size("tokens") > 0, 1)).alias("nonempty"))
    vocab = idx.idf.groupBy("corpus").agg(F.count("*").alias("vocabulary"))
    posts = idx.tf.groupBy("corpus").agg(F.count("*").alias("postings"))
    out = read.join(docs, "corpus", "left").join(vocab, "corpus", "left").join(posts, "corpus", "left")
    return out.select("corpus", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                                  ["rows_read", "documents", "nonempty", "vocabulary", "postings"]])


# -- orders and thresholds --------------------------------------------------

def row_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty documents numbered by distinct-token count, longest first."""
    return tfidf.row_mapping(tfidf.tokenize(documents(spark, data_dir)))


def idf_permutation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms of each corpus numbered by increasing idf."""
    return tfidf.idf_permutation(_index(spark, data_dir).idf)


def chunk_split(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Numbered documents split into n nearly equal consecutive chunks."""
    return tfidf.chunk_split(row_mapping(spark, data_dir), n)


def _ordered(idx: CorpusIndex, lexical: bool = False) -> DataFrame:
    order = tfidf.lexical_order(idx.idf) if lexical else tfidf.idf_permutation(idx.idf)
    return tfidf.ordered_postings(idx.weights, order, tfidf.term_max(idx.weights))


def term_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First idf-order term at which each document's prefix bound exceeds each level."""
    return tfidf.term_thresholds(_ordered(_index(spark, data_dir)))


def term_thresholds_lex(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same thresholds with terms walked in alphabetical order."""
    return tfidf.term_thresholds(_ordered(_index(spark, data_dir), lexical=True))


def documents_info(spark: SparkSession, data_dir: str, t: float = 0.9) -> DataFrame:
    """Per document its idf-ordered vector and the prefix-filter start for threshold t."""
    tfidf.check_threshold(t)
    return tfidf.documents_info(_ordered(_index(spark, data_dir)), t)


def build_tfidf_index(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Whole vectorisation job.

    Writes, in one run folder: ``postings`` (corpus, doc_key, term, tf, idf,
    weight, term_pos), ``idf`` (with pos), ``row_mapping`` and
    ``term_thresholds``.  Returns the postings table as written.
    """
    run = tables.new_run(out_root or index_root(spark, data_dir))
    inputs = index_inputs(spark, data_dir)
    idx = _index(spark, data_dir)
    perm = tfidf.idf_permutation(idx.idf)
    tables.write_table(perm.join(idx.idf.select("corpus", "term", "df"), ["corpus", "term"])
                       .select("corpus", "term", "df", "idf", "pos"), f"{run}/idf")
    idf = spark.read.parquet(f"{run}/idf")
    postings = (idx.weights.join(idf.select("corpus", "term", F.col("pos").alias("term_pos")),
                                 ["corpus", "term"])
                .select("corpus", "doc_key", "term", "tf", "idf", "weight", "term_pos"))
    tables.write_table(postings, f"{run}/postings")
    written = spark.read.parquet(f"{run}/postings")
    tables.write_table(tfidf.row_mapping(idx.tok), f"{run}/row_mapping")
    ordered = tfidf.ordered_postings(written.select("corpus", "doc_key", "term", "weight"),
                                     idf, tfidf.term_max(written))
    tables.write_table(tfidf.term_thresholds(ordered), f"{run}/term_thresholds")
    tables.note_inputs(spark, run, inputs)
    tables.commit_run(spark, run)
    return spark.read.parquet(f"{run}/postings")


def index_inputs(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """The files that an index is built from; one that differs makes the index stale."""
    return tables.input_files(spark, table_path(data_dir, "corpus_docs"))


def index_root(spark: SparkSession, data_dir: str) -> str:
    """Where the index built from ``data_dir`` keeps its runs (one folder per input)."""
    return tables.job_root(spark, "tfidf_index", tables.source_key(data_dir))
