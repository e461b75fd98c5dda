"""Text to weighted postings: tokens, terms, tf, idf, L2-normalised tf-idf, term
orders, prefix-filter thresholds.

Postings are a long table ``(corpus, doc_key, term, ...)``; everything is per
corpus.  Per-document windows (running sums in term order) are partitioned by
document, so a group never exceeds one document's vocabulary.  Terms are counted
document by document where the text is, without a shuffle or a table of counts in
memory; the idf table joins by term (broadcast by adaptive execution when its
measured size is small, a shuffle join with skew splitting otherwise).
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import text
from tessera.functions.numbering import dense_index
from tessera.functions.ranking import with_group_facts
from tessera.session import ensure_checkpoint_dir

# Terms are counted inside tasks; see ``tessera.operators.simjoin``.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Similarity levels for which thresholds are stored: 0.00 to 0.95 in steps of
# 0.05, then 0.97, 0.98, 0.99.
THRESHOLD_LEVELS = [round(i * 0.05, 2) for i in range(20)] + [0.97, 0.98, 0.99]
# i.e. 0.0, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.5, 0.55, 0.6,
# 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95, 0.97, 0.98, 0.99

DOC_KEYS = ["corpus", "doc_key"]

# Rows of counts returned together.
COUNTED_ROWS = 1 << 16


def tokenize(docs: DataFrame, key: str = "doc_key", body: str = "body") -> DataFrame:
    """``(corpus, <key>, lang, tokens, terms)`` for every document."""
    toks = docs.select("corpus", key, "lang", text.tokens(body).alias("tokens"))
    return toks.withColumn("terms", text.terms("tokens"))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the terms of each document; columns: corpus, key, terms."""
    for batch in batches:
        terms = batch.column(2)
        counts = (pa.table({"row": pc.list_parent_indices(terms), "term": pc.list_flatten(terms)})
                  .group_by(["row", "term"]).aggregate([([], "count_all")]).combine_chunks())
        rows = pa.array(counts["row"].to_numpy())
        for first in range(0, len(counts), COUNTED_ROWS):
            part, own = counts.slice(first, COUNTED_ROWS), rows.slice(first, COUNTED_ROWS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(own), batch.column(1).take(own),
                 part["term"].combine_chunks(), part["count_all"].combine_chunks()],
                names=[*batch.schema.names[:2], "term", "tf"])


def term_frequency(tok: DataFrame, key: str = "doc_key") -> DataFrame:
    """``(corpus, <key>, term, tf)``: occurrences of each term in each document.

    ``tok`` has one row per document.
    """
    docs = tok.select("corpus", key, "terms")
    return docs.mapInArrow(_count_terms, T.StructType(docs.schema.fields[:2]).add("term", "string").add("tf", "long"))


def term_frequency_marked(tok: DataFrame, nonempty_only: bool = True,
                          key: str = "doc_key") -> DataFrame:
    """Term frequencies plus one row with a null term for each document in the
    idf fit set (non-empty documents, or all).

    Term counts, document frequencies and fit-set sizes all come from this one
    table, so the corpus is read and tokenized once for all three.
    """
    in_fit = (F.size("tokens") > 0) if nonempty_only else F.lit(True)
    marker = F.when(in_fit, F.array(F.lit(None).cast("string"))).otherwise(
        F.array().cast("array<string>"))
    return term_frequency(tok.select("corpus", key, F.concat("terms", marker).alias("terms")), key)


def split_marked(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(term frequencies, fit-set sizes ``(corpus, n)``) of a marked frequency table."""
    tf = marked.where(F.col("term").isNotNull())
    sizes = marked.where(F.col("term").isNull()).groupBy("corpus").agg(F.count("*").alias("n"))
    return tf, sizes


def distinct_terms(tok: DataFrame) -> DataFrame:
    """Distinct tokens per document (0 for documents without tokens)."""
    return tok.select("corpus", "doc_key",
                      F.size(F.array_distinct("tokens")).cast("long").alias("n_distinct"))


def empty_documents(tok: DataFrame) -> DataFrame:
    """Documents without tokens; they are left out of the idf fit."""
    return tok.where(F.size("tokens") == 0).select("corpus", "doc_key")


def fit_sizes(tok: DataFrame, nonempty_only: bool = True) -> DataFrame:
    """``(corpus, n)``: documents in the idf fit set of each corpus."""
    docs = tok.where(F.size("tokens") > 0) if nonempty_only else tok
    return docs.groupBy("corpus").agg(F.count("*").alias("n"))


def idf_fit(tf: DataFrame, sizes: DataFrame) -> DataFrame:
    """Smoothed idf ``ln((1 + n) / (1 + df)) + 1`` of every term of every corpus.

    ``tf`` has one row per (document, term), so df is a plain count.
    """
    df = tf.groupBy("corpus", "term").agg(F.count("*").alias("df"))
    return (with_group_facts(df, sizes, ["corpus"], "term")
            .select("corpus", "term", "df",
                    (F.log((1 + F.col("n")) / (1 + F.col("df"))) + 1).alias("idf")))


def tfidf_weights(tf: DataFrame, idf: DataFrame, key: str = "doc_key") -> DataFrame:
    """``(corpus, <key>, term, tf, idf, weight)``, weights L2-normalised per document.

    Terms missing from ``idf`` are dropped before normalising (queries in a
    corpus vocabulary).
    """
    x = (tf.join(idf.select("corpus", "term", "idf"), ["corpus", "term"])
         .withColumn("_x", F.col("tf") * F.col("idf")))
    norm = F.sqrt(F.sum(F.col("_x") * F.col("_x")).over(Window.partitionBy("corpus", key)))
    return x.select("corpus", key, "term", "tf", "idf", (F.col("_x") / norm).alias("weight"))


def term_max(weights: DataFrame) -> DataFrame:
    """Largest weight of each term over the documents of its corpus."""
    return weights.groupBy("corpus", "term").agg(F.max("weight").alias("max_weight"))


def idf_permutation(idf: DataFrame) -> DataFrame:
    """Terms numbered by increasing idf, ties by term: ``(corpus, term, idf, pos)``."""
    return dense_index(idf.select("corpus", "term", "idf"), ["idf", "term"], ["corpus"], "pos")


def lexical_order(idf: DataFrame) -> DataFrame:
    """Terms numbered in code-point order: ``(corpus, term, pos)``."""
    return dense_index(idf.select("corpus", "term"), ["term"], ["corpus"], "pos")


def row_mapping(tok: DataFrame) -> DataFrame:
    """Non-empty documents numbered by distinct-token count descending, ties by key.

    The counts are written first: the numbering reads its rows twice, and so would the filter the tokens.
    """
    ensure_checkpoint_dir(tok.sparkSession)
    docs = distinct_terms(tok).withColumnRenamed("n_distinct", "n_terms").checkpoint().where("n_terms > 0")
    numbered = dense_index(docs, [F.col("n_terms").desc(), F.col("doc_key")], ["corpus"], "row")
    return numbered.select("corpus", "row", "doc_key", "n_terms")


def chunk_split(mapping: DataFrame, n: int = 8) -> DataFrame:
    """Consecutive rows into n nearly equal chunks; the first m mod n get one more row."""
    if n < 1:
        raise ValueError("n must be at least 1")
    sizes = mapping.groupBy("corpus").agg(F.count("*").alias("_m"))
    q = F.floor(F.col("_m") / n)
    rem = F.col("_m") - q * n
    big = (q + 1) * rem
    chunk = F.when(F.col("row") < big, F.floor(F.col("row") / (q + 1))).otherwise(
        rem + F.floor((F.col("row") - big) / q))
    return (with_group_facts(mapping, sizes, ["corpus"], "doc_key")
            .select("corpus", "doc_key", "row", chunk.cast("int").alias("chunk")))


def ordered_postings(weights: DataFrame, order: DataFrame, maxw: DataFrame) -> DataFrame:
    """Postings with term position and the running prefix bounds in that order.

    Adds ``pos``, ``max_weight``, ``cum`` (running sum of weight * max_weight,
    inclusive), ``cum_prev`` (the sum before this posting), ``sq`` (running sum
    of squared weights, inclusive) and ``sq_prev``.  The window is per document.
    """
    p = (weights.join(order.select("corpus", "term", "pos"), ["corpus", "term"])
         .join(maxw, ["corpus", "term"]))
    w = Window.partitionBy(*DOC_KEYS).orderBy("pos")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    p = (p.withColumn("cum", F.sum(F.col("weight") * F.col("max_weight")).over(run))
         .withColumn("sq", F.sum(F.col("weight") * F.col("weight")).over(run)))
    return (p.withColumn("cum_prev", F.coalesce(F.lag("cum").over(w), F.lit(0.0)))
            .withColumn("sq_prev", F.coalesce(F.lag("sq").over(w), F.lit(0.0))))


def term_thresholds(ordered: DataFrame, levels: list[float] | None = None) -> DataFrame:
    """Per document and level, the first term where the running bound exceeds the level.

    A posting is the first crossing of level L when ``cum_prev <= L < cum``;
    exploding only those levels keeps the output at most one row per level.
    """
    lv = F.array(*[F.lit(float(x)) for x in (levels or THRESHOLD_LEVELS)])
    crossed = F.filter(lv, lambda x: (F.col("cum_prev") <= x) & (F.col("cum") > x))
    return (ordered.select("corpus", "doc_key", "term", "pos", "cum",
                           F.explode(crossed).alias("level"))
            .select("corpus", "doc_key", "level", "term", "pos", F.col("cum").alias("bound")))


def documents_info(ordered: DataFrame, t: float) -> DataFrame:
    """Per document: its vector in term order and where its prefix filter starts at t."""
    check_threshold(t)
    start = F.struct(F.col("pos"), F.col("term"))
    return (ordered.groupBy(*DOC_KEYS)
            .agg(F.min(F.when(F.col("cum") > t, start)).alias("_start"),
                 F.array_sort(F.collect_list(F.struct("pos", "term", "weight"))).alias("_v"))
            .select("corpus", "doc_key", F.col("_start.term").alias("start_term"),
                    F.col("_start.pos").alias("start_pos"),
                    F.col("_v.term").alias("terms"), F.col("_v.weight").alias("weights")))


def check_threshold(t: float) -> None:
    if t is None or not (0.0 <= t <= 1.0) or math.isnan(t):
        raise ValueError(f"similarity threshold must lie in [0, 1], got {t}")


def _rebuild_tokens(tok: DataFrame, lexicon: DataFrame, kind: str) -> DataFrame:
    """Explode tokens with their position, look each up in the language's
    lexicon rows of ``kind`` and collect them back in order.

    The lexicon side is one row per (lang, term); the exploded tokens stay in
    their document's partition, so re-collecting needs no extra shuffle when
    documents are partitioned by key.
    """
    lex = (lexicon.where(F.col("kind") == kind)
           .select(F.col("lang").alias("_lang"), F.col("term").alias("_tok"), "base",
                   F.lit(True).alias("_hit"))
           .dropDuplicates(["_lang", "_tok"]))
    exploded = tok.select("corpus", "doc_key", F.lower("lang").alias("_lang"),
                          F.posexplode_outer("tokens").alias("_i", "_tok"))
    return exploded.join(lex, ["_lang", "_tok"], "left")


def remove_stopwords(tok: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Token lists without the stop words of each document's language."""
    looked = _rebuild_tokens(tok, lexicon, "stop")
    keep = F.when(F.col("_tok").isNotNull() & F.col("_hit").isNull(), F.struct("_i", "_tok"))
    return (looked.groupBy("corpus", "doc_key")
            .agg(F.array_sort(F.collect_list(keep)).alias("_t"))
            .select("corpus", "doc_key", F.col("_t._tok").alias("tokens")))


def normalise_tokens(tok: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Token lists with each word replaced by its base form in the document's language."""
    looked = _rebuild_tokens(tok, lexicon, "base")
    item = F.when(F.col("_tok").isNotNull(), F.struct("_i", F.coalesce("base", "_tok").alias("_w")))
    return (looked.groupBy("corpus", "doc_key")
            .agg(F.array_sort(F.collect_list(item)).alias("_t"))
            .select("corpus", "doc_key", F.col("_t._w").alias("tokens")))


# Light suffix stemmer per language: one anchored alternation of common
# inflectional endings, removed only when at least three characters remain.
STEM_SUFFIXES = {
    "en": ["ations", "ation", "ingly", "ings", "ing", "edly", "ed", "ies", "es", "s", "ly"],
    "es": ["aciones", "ación", "amientos", "amiento", "mente", "ando", "iendo", "ados", "idos",
           "ado", "ido", "es", "as", "os", "a", "o", "s"],
    "de": ["ungen", "ung", "heiten", "heit", "keiten", "keit", "ern", "em", "en", "er", "es",
           "e", "s"],
    "fr": ["ations", "ation", "ements", "ement", "ments", "ment", "euses", "euse", "es", "er",
           "ez", "e", "s"],
}


def stem_column(token, lang):
    """Token with the longest listed ending of its language removed."""
    out = token
    for code, suffixes in STEM_SUFFIXES.items():
        endings = "|".join(sorted(suffixes, key=len, reverse=True))
        stemmed = F.regexp_replace(token, f"^(.{{3,}}?)({endings})$", "$1")
        out = F.when(lang == code, stemmed).otherwise(out)
    return out


def stem_and_lemmatise(tok: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Token lists reduced to a stem, then mapped to the lexicon's base form of
    that stem (or of the token itself) in the document's language."""
    lex = (lexicon.where(F.col("kind") == "base")
           .select(F.col("lang").alias("_lang"), F.col("term").alias("_key"), "base")
           .dropDuplicates(["_lang", "_key"]))
    exploded = tok.select("corpus", "doc_key", F.lower("lang").alias("_lang"),
                          F.posexplode_outer("tokens").alias("_i", "_tok"))
    exploded = exploded.withColumn("_stem", stem_column(F.col("_tok"), F.col("_lang")))
    by_token = lex.select("_lang", F.col("_key").alias("_tok"), F.col("base").alias("_b1"))
    by_stem = lex.select("_lang", F.col("_key").alias("_stem"), F.col("base").alias("_b2"))
    looked = exploded.join(by_token, ["_lang", "_tok"], "left").join(by_stem, ["_lang", "_stem"], "left")
    word = F.coalesce("_b1", "_b2", "_stem")
    item = F.when(F.col("_tok").isNotNull(), F.struct("_i", word.alias("_w")))
    return (looked.groupBy("corpus", "doc_key")
            .agg(F.array_sort(F.collect_list(item)).alias("_t"))
            .select("corpus", "doc_key", F.col("_t._w").alias("tokens")))
