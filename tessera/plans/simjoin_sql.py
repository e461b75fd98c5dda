"""Reference SQL (DuckDB dialect) for the similarity-join jobs.

Every pair set is computed by brute force - the postings self-joined on term
and summed - which the prefix-filtered jobs must reproduce exactly.
"""

from tessera.plans.text_sql import DOCS, IDF, PERM, TF, TOK, W, _with

_BASE = (DOCS, TOK, TF, IDF, W)

DOT = """dot AS (
  SELECT a.corpus, a.doc_key AS doc_a, b.doc_key AS doc_b,
         sum(a.weight * b.weight) AS dot, count(*)::BIGINT AS shared
  FROM w a JOIN w b ON a.corpus = b.corpus AND a.term = b.term AND a.doc_key < b.doc_key
  GROUP BY ALL)"""

TERMS_N = "wn AS (SELECT corpus, doc_key, count(*) AS n FROM w GROUP BY ALL)"
TOKENS_N = "tn AS (SELECT corpus, doc_key, len(list_distinct(tokens)) AS n FROM tok)"


def _pairs_above(t: float) -> str:
    return f"SELECT corpus, doc_a, doc_b, dot AS similarity FROM dot WHERE dot > {t}"


def _length_filtered(t: float, k: float, lengths: str) -> str:
    return f"""
SELECT d.corpus, d.doc_a, d.doc_b, d.dot AS similarity
FROM dot d JOIN {lengths} la ON la.corpus = d.corpus AND la.doc_key = d.doc_a
           JOIN {lengths} lb ON lb.corpus = d.corpus AND lb.doc_key = d.doc_b
WHERE d.dot > {t} AND greatest(la.n, lb.n) <= {k} * least(la.n, lb.n)"""


SPARSE_DOT = _with(*_BASE, DOT) + "SELECT corpus, doc_a, doc_b, dot, shared FROM dot"

EXACT_PAIRS = _with(*_BASE, DOT) + _pairs_above(0.9)

PREFIX_PAIRS_LEX = EXACT_PAIRS

PAIRWISE_SIMILARITY_JOB = EXACT_PAIRS

PREFIX_PAIRS_LEN = _with(*_BASE, DOT, TERMS_N) + _length_filtered(0.9, 1.2, "wn")

DOC_TERMS_PAIRS = _with(*_BASE, DOT, TOKENS_N) + _length_filtered(0.8, 1.2, "tn")

PAIR_MAX_COMMON_TERM = _with(*_BASE, DOT, PERM) + """
SELECT d.corpus, d.doc_a, d.doc_b, arg_max(p.term, p.pos) AS term, max(p.pos) AS pos
FROM dot d
JOIN w a ON a.corpus = d.corpus AND a.doc_key = d.doc_a
JOIN w b ON b.corpus = d.corpus AND b.doc_key = d.doc_b AND b.term = a.term
JOIN perm p ON p.corpus = d.corpus AND p.term = a.term
WHERE d.dot > 0.9
GROUP BY d.corpus, d.doc_a, d.doc_b"""

RELATED_DOCUMENTS = _with(*_BASE, DOT) + """
SELECT corpus, doc_key, rank::INTEGER AS rank, related_key, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY corpus, doc_key ORDER BY round(similarity, 9) DESC, related_key) AS rank
  FROM (SELECT corpus, doc_a AS doc_key, doc_b AS related_key, dot AS similarity FROM dot
        UNION ALL SELECT corpus, doc_b, doc_a, dot FROM dot))
WHERE rank <= 10"""

COMMON_TERMS = _with(*_BASE, DOT) + """
SELECT d.corpus, d.doc_a, d.doc_b, list_sort(list(a.term)) AS terms
FROM dot d
JOIN w a ON a.corpus = d.corpus AND a.doc_key = d.doc_a
JOIN w b ON b.corpus = d.corpus AND b.doc_key = d.doc_b AND b.term = a.term
WHERE d.dot > 0.9
GROUP BY d.corpus, d.doc_a, d.doc_b"""

PAIR_CONTENT = _with(*_BASE, DOT) + """
SELECT d.corpus, d.doc_a, d.doc_b, d.dot AS similarity, a.body AS body_a, b.body AS body_b
FROM dot d JOIN docs a ON a.corpus = d.corpus AND a.doc_key = d.doc_a
           JOIN docs b ON b.corpus = d.corpus AND b.doc_key = d.doc_b
WHERE d.dot > 0.9"""

JL_DIM = _with(DOCS, TOK) + """
SELECT corpus, count(*)::BIGINT AS n, 0.3::DOUBLE AS eps,
       floor(4 * ln(count(*)) / (0.3 ^ 2 / 2 - 0.3 ^ 3 / 3))::BIGINT AS dim
FROM tok WHERE len(tokens) > 0 GROUP BY corpus"""

JACCARD_SCORE = _with(*_BASE, DOT, TOKENS_N) + f""",
h AS ({_length_filtered(0.8, 1.2, "tn")}),
e AS ({_pairs_above(0.8)}),
u AS (SELECT coalesce(h.corpus, e.corpus) AS corpus, h.doc_a IS NOT NULL AS in_h,
             e.doc_a IS NOT NULL AS in_e
      FROM h FULL OUTER JOIN e USING (corpus, doc_a, doc_b))
SELECT c.corpus, coalesce(count(u.corpus) FILTER (WHERE in_h AND in_e), 0)::BIGINT AS both,
       count(u.corpus)::BIGINT AS either,
       CASE WHEN count(u.corpus) > 0
            THEN (count(u.corpus) FILTER (WHERE in_h AND in_e)) / count(u.corpus) END AS jaccard
FROM (SELECT DISTINCT corpus FROM docs) c LEFT JOIN u USING (corpus)
GROUP BY c.corpus"""


def _summary(with_jaccard: bool) -> str:
    sets = []
    for t in (0.8, 0.85, 0.9):
        methods = {
            "exact": _pairs_above(t),
            "prefix": _pairs_above(t),
            "length_tokens": _length_filtered(t, 1.2, "tn"),
            "length_terms": _length_filtered(t, 1.2, "wn"),
        }
        for name, sql in methods.items():
            sets.append(f"SELECT '{name}' AS method, {t}::DOUBLE AS threshold, corpus, doc_a, doc_b "
                        f"FROM ({sql})")
    keys = """keys AS (
  SELECT c.corpus, m.method, t.threshold
  FROM (SELECT DISTINCT corpus FROM docs) c,
       (SELECT unnest(['exact', 'prefix', 'length_tokens', 'length_terms']) AS method) m,
       (SELECT unnest([0.8, 0.85, 0.9]::DOUBLE[]) AS threshold) t)"""
    body = _with(*_BASE, DOT, TERMS_N, TOKENS_N, "ps AS (" + "\nUNION ALL\n".join(sets) + ")", keys)
    body += """,
ex AS (SELECT k.method, p.threshold, p.corpus, p.doc_a, p.doc_b
       FROM ps p JOIN (SELECT DISTINCT method FROM keys) k ON TRUE WHERE p.method = 'exact'),
u AS (SELECT coalesce(m.corpus, x.corpus) AS corpus, coalesce(m.method, x.method) AS method,
             coalesce(m.threshold, x.threshold) AS threshold,
             m.doc_a IS NOT NULL AS in_m, x.doc_a IS NOT NULL AS in_x
      FROM ps m FULL OUTER JOIN ex x
        ON m.corpus = x.corpus AND m.method = x.method AND m.threshold = x.threshold
       AND m.doc_a = x.doc_a AND m.doc_b = x.doc_b)
SELECT k.corpus, k.method, k.threshold,
       (count(u.corpus) FILTER (WHERE in_m))::BIGINT AS pairs"""
    if with_jaccard:
        body += """,
       CASE WHEN count(u.corpus) > 0
            THEN (count(u.corpus) FILTER (WHERE in_m AND in_x)) / count(u.corpus) END AS jaccard"""
    body += """
FROM keys k LEFT JOIN u USING (corpus, method, threshold)
GROUP BY k.corpus, k.method, k.threshold"""
    return body


PAIRS_SUMMARY = _summary(False)

METHOD_COMPARISON_JOB = _summary(True)
