import pytest
from oracle import assert_same
from pyspark.sql import functions as F

from tessera.functions import text
from tessera.operators import tfidf
from tessera.plans import text_jobs as jobs
from tessera.plans import text_sql as sql

JOBS = [
    (jobs.ingest_corpus, sql.INGEST_CORPUS),
    (jobs.ingest_queries, sql.INGEST_QUERIES),
    (jobs.ingest_dense_vectors, sql.INGEST_DENSE_VECTORS),
    (jobs.doc_lookup, sql.DOC_LOOKUP),
    (jobs.text_strip_punct, sql.TEXT_STRIP_PUNCT),
    (jobs.text_tokens, sql.TEXT_TOKENS),
    (jobs.text_terms, sql.TEXT_TERMS),
    (jobs.text_joined, sql.TEXT_JOINED),
    (jobs.text_empty_docs, sql.TEXT_EMPTY_DOCS),
    (jobs.text_stopwords, sql.TEXT_STOPWORDS),
    (jobs.text_normalise, sql.TEXT_NORMALISE),
    (jobs.term_frequency, sql.TERM_FREQUENCY),
    (jobs.distinct_terms, sql.DISTINCT_TERMS),
    (jobs.idf_fit, sql.IDF_FIT),
    (jobs.tfidf_vectors, sql.TFIDF_VECTORS),
    (jobs.query_vectors, sql.QUERY_VECTORS),
    (jobs.term_max, sql.TERM_MAX),
    (jobs.corpus_stats, sql.CORPUS_STATS),
    (jobs.row_mapping, sql.ROW_MAPPING),
    (jobs.idf_permutation, sql.IDF_PERMUTATION),
    (jobs.chunk_split, sql.CHUNK_SPLIT),
    (jobs.term_thresholds, sql.TERM_THRESHOLDS),
    (jobs.term_thresholds_lex, sql.TERM_THRESHOLDS_LEX),
    (jobs.documents_info, sql.DOCUMENTS_INFO),
    (jobs.build_tfidf_index, sql.BUILD_TFIDF_INDEX),
]
IDS = [j.__name__ for j, _ in JOBS]


@pytest.mark.parametrize("job,query", JOBS, ids=IDS)
def test_text_jobs_match_sql(spark, small_dir, job, query):
    assert_same(job(spark, small_dir), small_dir, query)


@pytest.mark.parametrize("job,query", JOBS, ids=IDS)
def test_text_jobs_on_odd_rows(spark, odd_dir, job, query):
    assert_same(job(spark, odd_dir), odd_dir, query)


def _docs(spark, bodies):
    rows = [("c", f"d{i}", None, b, "en", None) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "corpus string, doc_key string, title string, body string, "
                                       "lang string, loaded_at timestamp")


def test_tokenizer_fixture(spark):
    tok = tfidf.tokenize(_docs(spark, ["Hello, wor-ld! abc1 的 I", "a b", "123 !!!",
                                       "x²y covid19 Straße café"]))
    got = {r["doc_key"]: (r["tokens"], r["terms"]) for r in tok.collect()}
    assert got["d0"] == (["hello", "world", "i"], ["hello", "world"])
    assert got["d1"] == (["a", "b"], [])
    assert got["d2"] == ([], [])
    assert got["d3"] == (["straße", "café"], ["straße", "café"])


def test_strip_is_idempotent(spark):
    df = _docs(spark, ["a-b. 'c' • d_e — f"]).select(text.strip_punct("body").alias("s"))
    once = df.collect()[0]["s"]
    twice = df.select(text.strip_punct("s")).collect()[0][0]
    assert once == twice == "ab c  de — f"


def test_weights_are_unit_length(spark):
    idx = jobs.corpus_index(_docs(spark, ["apple apple pear", "pear plum", "plum kiwi kiwi"]))
    norms = idx.weights.groupBy("doc_key").agg(F.sum(F.col("weight") ** 2).alias("n")).collect()
    assert all(abs(r["n"] - 1) < 1e-12 for r in norms)


def test_idf_is_fitted_once_for_all_its_readers(spark):
    idx = jobs.corpus_index(_docs(spark, ["apple apple pear", "pear plum", "plum kiwi kiwi"]))
    assert idx.idf.inputFiles() and not [f for f in idx.idf.inputFiles() if "/term_counts/" in f]


def test_chunk_sizes(spark):
    mapping = spark.createDataFrame([("c", f"d{i}", i) for i in range(10)],
                                    "corpus string, doc_key string, row long")
    sizes = {r["chunk"]: r["count"] for r in tfidf.chunk_split(mapping, 4).groupBy("chunk").count().collect()}
    assert sizes == {0: 3, 1: 3, 2: 2, 3: 2}
    few = tfidf.chunk_split(mapping.where("row < 3"), 5).collect()
    assert sorted(r["chunk"] for r in few) == [0, 1, 2]


def test_threshold_must_be_in_range():
    with pytest.raises(ValueError):
        tfidf.check_threshold(1.5)
    with pytest.raises(ValueError):
        tfidf.check_threshold(-0.1)


# Brute-force tokenizer, character by character, for hand-built texts.
_ASCII_PUNCT = set("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~") | {"•"}
_BLANKS = set("\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0     　"
              + "".join(chr(c) for c in range(0x2000, 0x200B)))


def _digit_or_cjk(ch):
    import unicodedata
    c = ord(ch)
    return (unicodedata.category(ch) == "Nd" or ch in "²³¹"
            or 0x2070 <= c <= 0x2089 or 0x4E00 <= c <= 0x9FFF)


def _brute_tokens(body):
    if body is None:
        return None
    kept = "".join(ch for ch in body if ch not in _ASCII_PUNCT)
    pieces, cur = [], ""
    for ch in kept:
        if ch in _BLANKS:
            pieces.append(cur)
            cur = ""
        else:
            cur += ch
    pieces.append(cur)
    return [p.lower() for p in pieces if p and not any(_digit_or_cjk(ch) for ch in p)]


def _brute_terms(tokens):
    import re
    return None if tokens is None else [
        m for t in tokens for m in re.findall(r"[^\W]{2,}", t)]


ODD_TEXTS = [
    "covid19 Vaccine 19covid co19vid plain",
    "x² value ¹st H₂O water",
    "日本語 text mixed中word end",
    "wor-ld a_b c.d •bullet• (x)",
    "  leading\ttabs\nand nbsp em　ideo  ",
    "Straße ÉCOLE café naïve",
    "1 2 3 ... !!!",
    "a b c d",
    "",
    "   \t ",
    None,
    "long" * 5000 + " " + "x" * 3000 + "7" + "y" * 3000 + " tail",
    "١٢ arabic-indic digits १ devanagari",
]


def test_tokenizer_matches_brute_force(spark):
    rows = [(str(i), t) for i, t in enumerate(ODD_TEXTS)]
    df = spark.createDataFrame(rows, "doc_key string, body string")
    got = {r["doc_key"]: (r["tokens"], r["terms"]) for r in df.select(
        "doc_key", text.tokens("body").alias("tokens"),
        text.terms(text.tokens("body")).alias("terms")).collect()}
    for key, body in rows:
        want = _brute_tokens(body)
        toks, terms = got[key]
        assert toks == want, (key, toks, want)
        assert terms == _brute_terms(want), (key, terms)


def test_collection_files(spark, tmp_path):
    texts = {"corpus/corpus=a/1.json": ['{"_id": "007", "title": "t", "text": "old"}', '{"_id": " ", "text": "x"}', "[1]",
                                        '{"_id": "b", "text": "cut', '{"_id": "c"}', '{"_id": "d", "text": "t"} more',
                                        '{"_id": "d", "text": "t"} {"_id": "e", "text": "t"}', '{"_id": "d", "text": "t"},', '{"text": "no id"}', ""],
             "corpus/corpus=a/2.json": ['{"_id": "007", "text": "new\\n \\u2028é"}'],
             "queries/corpus=a/1.json": ['{"_id": " ", "text": ""}', '{"_id": "007", "text": "q"}']}
    for name, lines in texts.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines))
    items = jobs.collection_files_job(spark, str(tmp_path), f"{tmp_path}/out")
    assert {tuple(r) for r in items.collect()} == {
        ("a", "doc", "007", None, "new\n \u2028é"), ("a", "query", " ", None, ""), ("a", "query", "007", None, "q")}
    rejected = spark.read.parquet(*map(str, tmp_path.glob("out/run=*/rejected"))).collect()
    assert sorted(r["reason"] for r in rejected) == ["blank _id", "no _id", "no text"] + ["not a JSON object"] * 5


def test_terms_are_counted_without_a_table_of_counts_in_memory(spark):
    tok = tfidf.tokenize(_docs(spark, ["pear apple pear", "123", "apple"]))
    tf = tfidf.term_frequency_marked(tok)
    assert "Aggregate" not in tf._jdf.queryExecution().optimizedPlan().toString()
    assert {(r["doc_key"], r["term"], r["tf"]) for r in tf.collect()} == {
        ("d0", "pear", 2), ("d0", "apple", 1), ("d0", None, 1), ("d2", "apple", 1), ("d2", None, 1)}


def test_texts_are_taken_apart_once_for_the_row_numbers(spark):
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    tok = tfidf.tokenize(_docs(spark, ["b a", "a", "123", "c b a"])).drop("terms")
    rows = tfidf.row_mapping(tok.mapInArrow(counted, tok.schema)).collect()
    assert sorted((r["row"], r["doc_key"], r["n_terms"]) for r in rows) == [(0, "d3", 3), (1, "d0", 2), (2, "d1", 1)]
    assert reads.value == 4
