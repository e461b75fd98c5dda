"""Reference SQL (DuckDB dialect) for the retrieval jobs.

Ranks come from plain window functions over the whole score table and recall
from re-ranking the candidates at every budget - the brute-force definitions
that the jobs compute in closed form.
"""

from tessera.functions.text import DIGIT_OR_CJK, PUNCTUATION, WHITESPACE, WORD_RUN
from tessera.plans.text_sql import DOCS, TF, TOK, _with

_QTERMS = f"""flatten(list_transform(list_filter(
      list_transform(
        list_filter(string_split_regex(regexp_replace(body, '{PUNCTUATION}', '', 'g'),
                                       '{WHITESPACE}'), lambda p: p <> ''),
        lambda p: lower(p)),
      lambda p: NOT regexp_matches(p, '{DIGIT_OR_CJK}')),
      lambda t: regexp_extract_all(t, '{WORD_RUN}')))"""

SCORES = _with(DOCS, TOK, TF) + f""",
nall AS (SELECT corpus, count(*) AS n FROM docs GROUP BY corpus),
idf AS (SELECT tf.corpus, tf.term, ln((1 + any_value(n)) / (1 + count(*))) + 1 AS idf
        FROM tf JOIN nall USING (corpus) GROUP BY tf.corpus, tf.term),
w AS (SELECT corpus, doc_key, term,
             tf * idf / sqrt(sum((tf * idf) * (tf * idf)) OVER (PARTITION BY corpus, doc_key)) AS weight
      FROM tf JOIN idf USING (corpus, term)),
q AS (SELECT corpus, query_key, body FROM query_set
      QUALIFY row_number() OVER (PARTITION BY query_key) = 1),
qtf AS (SELECT corpus, query_key, term, count(*) AS tf
        FROM (SELECT corpus, query_key, unnest({_QTERMS}) AS term FROM q) GROUP BY ALL),
qw AS (SELECT corpus, query_key, term,
              tf * idf / sqrt(sum((tf * idf) * (tf * idf)) OVER (PARTITION BY corpus, query_key))
                AS weight
       FROM qtf JOIN idf USING (corpus, term)),
sp AS (SELECT qw.corpus, qw.query_key, w.doc_key, sum(qw.weight * w.weight) AS sparse
       FROM qw JOIN w USING (corpus, term) GROUP BY ALL),
vec AS (SELECT corpus, item_kind, item_key, vec FROM dense_vectors
        WHERE vec IS NOT NULL AND len(vec) = 32
          AND len(list_filter(vec, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
          AND len(list_filter(vec, lambda x: x <> 0)) > 0
        QUALIFY row_number() OVER (PARTITION BY item_kind, item_key) = 1),
fs AS (
  SELECT q.corpus, q.query_key, d.doc_key, coalesce(sp.sparse, 0.0) AS sparse,
         list_dot_product(vq.vec::DOUBLE[], vd.vec::DOUBLE[]) AS dense_raw
  FROM q JOIN docs d USING (corpus)
  LEFT JOIN vec vq ON vq.item_kind = 'query' AND vq.item_key = q.query_key AND vq.corpus = q.corpus
  LEFT JOIN vec vd ON vd.item_kind = 'doc' AND vd.item_key = d.doc_key AND vd.corpus = d.corpus
  LEFT JOIN sp ON sp.query_key = q.query_key AND sp.doc_key = d.doc_key),
scores AS (SELECT corpus, query_key, doc_key, sparse, coalesce(dense_raw, 0.0) AS dense,
                  sparse + coalesce(dense_raw, 0.0) AS "full", dense_raw IS NOT NULL AS has_dense
           FROM fs),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY query_key ORDER BY round(sparse, 9) DESC, doc_key) AS rs,
    row_number() OVER (PARTITION BY query_key ORDER BY round(dense, 9) DESC, doc_key) AS rd,
    row_number() OVER (PARTITION BY query_key ORDER BY round("full", 9) DESC, doc_key) AS rf
  FROM scores)
"""

SPARSE_SCORES = SCORES + "SELECT corpus, query_key, doc_key, sparse FROM sp"

DENSE_SCORES = SCORES + "SELECT corpus, query_key, doc_key, dense FROM scores WHERE has_dense"

FULL_SCORES = SCORES + 'SELECT corpus, query_key, doc_key, sparse, dense, "full" FROM scores'

TOPK_SPARSE = SCORES + """
SELECT query_key, rs::INTEGER AS rank, doc_key, sparse AS score FROM ranked WHERE rs <= 10"""

TOPK_DENSE = SCORES + """
SELECT query_key, rd::INTEGER AS rank, doc_key, dense AS score FROM ranked WHERE rd <= 10"""

_KS = "(SELECT unnest([3, 10, 50, 100, 500, 1000]) AS k)"

GROUND_TRUTH = SCORES + f"""
SELECT ks.k::INTEGER AS k, query_key, rf::INTEGER AS rank, doc_key, "full"
FROM ranked JOIN {_KS} ks ON rf <= ks.k"""

CANDIDATE_UNION = SCORES + """
SELECT query_key, doc_key, rs::INTEGER AS rank_sparse, rd::INTEGER AS rank_dense,
       least(rs, rd)::INTEGER AS k_first
FROM ranked WHERE least(rs, rd) <= 10"""

RERANKED_TOPK = SCORES + """
SELECT query_key, rank::INTEGER AS rank, doc_key, "full" FROM (
  SELECT query_key, doc_key, "full",
         row_number() OVER (PARTITION BY query_key ORDER BY round("full", 9) DESC, doc_key) AS rank
  FROM ranked WHERE least(rs, rd) <= 10)
WHERE rank <= 10"""

NEW_CANDIDATES = SCORES + """
SELECT query_key, least(rs, rd)::INTEGER AS k_prime, doc_key FROM ranked WHERE least(rs, rd) <= 100"""

RECALL_CURVE = SCORES + f""",
last AS (SELECT corpus, ks.k, max(least(rs, rd)) AS last
         FROM ranked JOIN {_KS} ks ON rf <= ks.k GROUP BY corpus, ks.k),
grid AS (SELECT l.corpus, l.k, q.query_key, unnest(range(1, l.last + 1)) AS k_prime
         FROM last l JOIN q USING (corpus)),
cand AS (
  SELECT g.corpus, g.k, g.query_key, g.k_prime, r.rf,
         row_number() OVER (PARTITION BY g.query_key, g.k, g.k_prime
                            ORDER BY round(r."full", 9) DESC, r.doc_key) AS rr
  FROM grid g LEFT JOIN ranked r ON r.query_key = g.query_key AND least(r.rs, r.rd) <= g.k_prime)
SELECT corpus, k::INTEGER AS k, query_key, k_prime::INTEGER AS k_prime,
       count(*) FILTER (WHERE rr <= k AND rf <= k) / k AS recall
FROM cand GROUP BY corpus, k, query_key, k_prime"""

RECALL_MEAN = f"""
SELECT corpus, k, k_prime, avg(recall) AS mean_recall FROM ({RECALL_CURVE}) GROUP BY ALL"""

RECALL_SWEEP_REPORT = f"""
WITH curve AS ({RECALL_CURVE}),
width AS (SELECT corpus, max(k_prime) AS width FROM curve GROUP BY corpus)
SELECT corpus, k, query_key,
       list_resize(list(recall ORDER BY k_prime), any_value(width), max(recall)) AS recalls
FROM curve JOIN width USING (corpus) GROUP BY corpus, k, query_key"""

KPRIME_AT_90 = f"""
SELECT corpus, k, (min(k_prime) FILTER (WHERE mean_recall > 0.9))::INTEGER AS k_prime
FROM ({RECALL_MEAN}) GROUP BY corpus, k"""

_LEVELS = "(SELECT unnest(range(1, 11)) / 10 AS level)"

KPRIME_BY_RECALL = f"""
SELECT corpus, k, level,
       (min(k_prime) FILTER (WHERE mean_recall >= level - 1e-9))::INTEGER AS k_prime
FROM ({RECALL_MEAN}) JOIN {_LEVELS} lv ON TRUE GROUP BY corpus, k, level"""

RETRIEVAL_EVALUATION_JOB = f"""
SELECT b.corpus, b.k, b.level, b.k_prime, a.k_prime AS k_prime_90
FROM ({KPRIME_BY_RECALL}) b JOIN ({KPRIME_AT_90}) a USING (corpus, k)"""

STREAMING_QUERY_TOPK = SCORES + """
SELECT query_key, rf::INTEGER AS rank, doc_key, "full" FROM ranked WHERE rf <= 10"""
