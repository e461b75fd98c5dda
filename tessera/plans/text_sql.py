"""Reference SQL (DuckDB dialect) for the cleaning, text and tf-idf jobs.

Built from shared common-table-expression pieces so that every statement
spells out the whole chain from ``corpus_docs``.  The regular expressions are
the tokenizer's own, which RE2 reads the same way as Java's engine.
"""

from tessera.functions.text import DIGIT_OR_CJK, PUNCTUATION, WHITESPACE, WORD_RUN
from tessera.operators.tfidf import THRESHOLD_LEVELS

DOCS = f"""docs AS (
  SELECT corpus, doc_key, title, body, lang, loaded_at FROM corpus_docs
  WHERE doc_key IS NOT NULL AND regexp_replace(doc_key, '{WHITESPACE}', '', 'g') <> ''
    AND body IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY corpus, doc_key ORDER BY loaded_at DESC) = 1)"""

TOK = f"""tok AS (
  SELECT corpus, doc_key, lang, body,
    list_filter(
      list_transform(
        list_filter(string_split_regex(regexp_replace(body, '{PUNCTUATION}', '', 'g'),
                                       '{WHITESPACE}'), lambda p: p <> ''),
        lambda p: lower(p)),
      lambda p: NOT regexp_matches(p, '{DIGIT_OR_CJK}')) AS tokens
  FROM docs),
trm AS (
  SELECT *, flatten(list_transform(tokens, lambda t: regexp_extract_all(t, '{WORD_RUN}')))
    AS terms
  FROM tok)"""

TF = """tf AS (
  SELECT corpus, doc_key, term, count(*)::BIGINT AS tf
  FROM (SELECT corpus, doc_key, unnest(terms) AS term FROM trm) GROUP BY ALL)"""

# idf fit set: documents with at least one token.
IDF = """nfit AS (SELECT corpus, count(*) AS n FROM trm WHERE len(tokens) > 0 GROUP BY corpus),
idf AS (
  SELECT tf.corpus, tf.term, count(*)::BIGINT AS df,
         ln((1 + any_value(n)) / (1 + count(*))) + 1 AS idf
  FROM tf JOIN nfit USING (corpus) GROUP BY tf.corpus, tf.term)"""

W = """w AS (
  SELECT corpus, doc_key, term, tf, idf,
         tf * idf / sqrt(sum((tf * idf) * (tf * idf)) OVER (PARTITION BY corpus, doc_key))
           AS weight
  FROM tf JOIN idf USING (corpus, term))"""

PERM = """perm AS (
  SELECT corpus, term, idf, (row_number() OVER (PARTITION BY corpus ORDER BY idf, term) - 1)::BIGINT
    AS pos
  FROM idf)"""

LEX = """lex AS (
  SELECT corpus, term, (row_number() OVER (PARTITION BY corpus ORDER BY term) - 1)::BIGINT AS pos
  FROM idf)"""

MAXW = "maxw AS (SELECT corpus, term, max(weight) AS max_weight FROM w GROUP BY ALL)"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_BASE = (DOCS, TOK)
_WEIGHTS = (DOCS, TOK, TF, IDF, W)

INGEST_CORPUS = _with(DOCS) + "SELECT * FROM docs"

INGEST_QUERIES = """
SELECT corpus, query_key, body, loaded_at FROM query_set
QUALIFY row_number() OVER (PARTITION BY query_key) = 1"""

INGEST_DENSE_VECTORS = """
SELECT corpus, item_kind, item_key, model, vec FROM dense_vectors
WHERE vec IS NOT NULL AND len(vec) = 32
  AND len(list_filter(vec, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
  AND len(list_filter(vec, lambda x: x <> 0)) > 0
QUALIFY row_number() OVER (PARTITION BY item_kind, item_key) = 1"""

DOC_LOOKUP = _with(DOCS) + """
SELECT * FROM docs
WHERE corpus = 'bio_abstracts'
  AND doc_key = (SELECT min(doc_key) FROM docs WHERE corpus = 'bio_abstracts')"""

TEXT_STRIP_PUNCT = _with(DOCS) + f"""
SELECT corpus, doc_key, regexp_replace(body, '{PUNCTUATION}', '', 'g') AS stripped FROM docs"""

TEXT_TOKENS = _with(*_BASE) + "SELECT corpus, doc_key, tokens FROM tok"

TEXT_TERMS = _with(*_BASE) + "SELECT corpus, doc_key, terms FROM trm"

TEXT_JOINED = _with(*_BASE) + "SELECT corpus, doc_key, array_to_string(tokens, ' ') AS content FROM tok"

TEXT_EMPTY_DOCS = _with(*_BASE) + "SELECT corpus, doc_key FROM tok WHERE len(tokens) = 0"

TEXT_STOPWORDS = _with(*_BASE) + """
, stop AS (SELECT DISTINCT lang, term FROM lexicon WHERE kind = 'stop')
SELECT corpus, doc_key,
  coalesce(list(tk ORDER BY i) FILTER (WHERE tk IS NOT NULL AND s.term IS NULL), []) AS tokens
FROM (SELECT corpus, doc_key, lower(lang) AS lg, unnest(tokens) AS tk,
             generate_subscripts(tokens, 1) AS i FROM tok
      UNION ALL SELECT corpus, doc_key, NULL, NULL, NULL FROM tok WHERE len(tokens) = 0) x
LEFT JOIN stop s ON s.lang = x.lg AND s.term = x.tk
GROUP BY corpus, doc_key"""

TEXT_NORMALISE = _with(*_BASE) + """
, base AS (SELECT lang, term, any_value(base) AS base FROM lexicon WHERE kind = 'base' GROUP BY ALL)
SELECT corpus, doc_key,
  coalesce(list(coalesce(b.base, tk) ORDER BY i) FILTER (WHERE tk IS NOT NULL), []) AS tokens
FROM (SELECT corpus, doc_key, lower(lang) AS lg, unnest(tokens) AS tk,
             generate_subscripts(tokens, 1) AS i FROM tok
      UNION ALL SELECT corpus, doc_key, NULL, NULL, NULL FROM tok WHERE len(tokens) = 0) x
LEFT JOIN base b ON b.lang = x.lg AND b.term = x.tk
GROUP BY corpus, doc_key"""

TERM_FREQUENCY = _with(DOCS, TOK, TF) + "SELECT corpus, doc_key, term, tf FROM tf"

DISTINCT_TERMS = _with(*_BASE) + """
SELECT corpus, doc_key, len(list_distinct(tokens))::BIGINT AS n_distinct FROM tok"""

IDF_FIT = _with(DOCS, TOK, TF, IDF) + "SELECT corpus, term, df, idf FROM idf"

TFIDF_VECTORS = _with(*_WEIGHTS) + "SELECT corpus, doc_key, term, weight FROM w"

TERM_MAX = _with(*_WEIGHTS, MAXW) + "SELECT corpus, term, max_weight FROM maxw"

# Queries: idf fitted on all documents of the corpus (empty ones included).
QUERY_VECTORS = _with(DOCS, TOK, TF) + f""",
nall AS (SELECT corpus, count(*) AS n FROM docs GROUP BY corpus),
idf AS (SELECT tf.corpus, tf.term, ln((1 + any_value(n)) / (1 + count(*))) + 1 AS idf
        FROM tf JOIN nall USING (corpus) GROUP BY tf.corpus, tf.term),
q AS (SELECT corpus, query_key, body FROM query_set
      QUALIFY row_number() OVER (PARTITION BY query_key) = 1),
qt AS (SELECT corpus, query_key,
    flatten(list_transform(list_filter(
      list_transform(
        list_filter(string_split_regex(regexp_replace(body, '{PUNCTUATION}', '', 'g'),
                                       '{WHITESPACE}'), lambda p: p <> ''),
        lambda p: lower(p)),
      lambda p: NOT regexp_matches(p, '{DIGIT_OR_CJK}')),
      lambda t: regexp_extract_all(t, '{WORD_RUN}'))) AS terms FROM q),
qtf AS (SELECT corpus, query_key, term, count(*) AS tf
        FROM (SELECT corpus, query_key, unnest(terms) AS term FROM qt) GROUP BY ALL)
SELECT corpus, query_key, term,
       tf * idf / sqrt(sum((tf * idf) * (tf * idf)) OVER (PARTITION BY corpus, query_key)) AS weight
FROM qtf JOIN idf USING (corpus, term)"""

CORPUS_STATS = _with(DOCS, TOK, TF, IDF) + """
SELECT r.corpus, r.rows_read::BIGINT AS rows_read, coalesce(d.documents, 0)::BIGINT AS documents,
       coalesce(d.nonempty, 0)::BIGINT AS nonempty, coalesce(v.vocabulary, 0)::BIGINT AS vocabulary,
       coalesce(p.postings, 0)::BIGINT AS postings
FROM (SELECT corpus, count(*) AS rows_read FROM corpus_docs GROUP BY corpus) r
LEFT JOIN (SELECT corpus, count(*) AS documents, count(*) FILTER (WHERE len(tokens) > 0) AS nonempty
           FROM tok GROUP BY corpus) d USING (corpus)
LEFT JOIN (SELECT corpus, count(*) AS vocabulary FROM idf GROUP BY corpus) v USING (corpus)
LEFT JOIN (SELECT corpus, count(*) AS postings FROM tf GROUP BY corpus) p USING (corpus)"""

ROW_MAPPING = _with(*_BASE) + """
SELECT corpus,
       (row_number() OVER (PARTITION BY corpus ORDER BY n_terms DESC, doc_key) - 1)::BIGINT AS row,
       doc_key, n_terms
FROM (SELECT corpus, doc_key, len(list_distinct(tokens))::BIGINT AS n_terms
      FROM tok WHERE len(tokens) > 0)"""

IDF_PERMUTATION = _with(DOCS, TOK, TF, IDF, PERM) + "SELECT corpus, term, idf, pos FROM perm"

CHUNK_SPLIT = f"""
WITH rm AS ({ROW_MAPPING}),
sized AS (SELECT *, count(*) OVER (PARTITION BY corpus) AS m FROM rm),
p AS (SELECT *, m // 8 AS q, m % 8 AS rem FROM sized)
SELECT corpus, doc_key, row,
       (CASE WHEN row < (q + 1) * rem THEN row // (q + 1)
             ELSE rem + (row - (q + 1) * rem) // q END)::INTEGER AS chunk
FROM p"""

_LEVELS = "[" + ", ".join(repr(float(x)) for x in THRESHOLD_LEVELS) + "]::DOUBLE[]"


def _thresholds(order_cte: str, order_name: str) -> str:
    return _with(*_WEIGHTS, MAXW, order_cte) + f""",
op AS (
  SELECT w.corpus, w.doc_key, w.term, o.pos,
         sum(w.weight * m.max_weight) OVER (PARTITION BY w.corpus, w.doc_key ORDER BY o.pos
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM w JOIN {order_name} o USING (corpus, term) JOIN maxw m USING (corpus, term)),
lv AS (SELECT unnest({_LEVELS}) AS level)
SELECT corpus, doc_key, level, arg_min(term, pos) AS term, min(pos) AS pos,
       arg_min(cum, pos) AS bound
FROM op JOIN lv ON op.cum > lv.level
GROUP BY corpus, doc_key, level"""


TERM_THRESHOLDS = _thresholds(PERM, "perm")

TERM_THRESHOLDS_LEX = _thresholds(LEX, "lex")

DOCUMENTS_INFO = _with(*_WEIGHTS, MAXW, PERM) + """,
op AS (
  SELECT w.corpus, w.doc_key, w.term, w.weight, o.pos,
         sum(w.weight * m.max_weight) OVER (PARTITION BY w.corpus, w.doc_key ORDER BY o.pos
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM w JOIN perm o USING (corpus, term) JOIN maxw m USING (corpus, term))
SELECT corpus, doc_key,
       arg_min(term, pos) FILTER (WHERE cum > 0.9) AS start_term,
       min(pos) FILTER (WHERE cum > 0.9) AS start_pos,
       list(term ORDER BY pos) AS terms, list(weight ORDER BY pos) AS weights
FROM op GROUP BY corpus, doc_key"""

BUILD_TFIDF_INDEX = _with(*_WEIGHTS, PERM) + """
SELECT w.corpus, w.doc_key, w.term, w.tf, w.idf, w.weight, p.pos AS term_pos
FROM w JOIN perm p USING (corpus, term)"""
