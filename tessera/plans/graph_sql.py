"""Reference SQL (DuckDB dialect) for the graph jobs, over views named like the tables.

Each constant states by brute force what the matching job returns; the tests
run both and compare.
"""

SIMPLE_EDGES = """
    SELECT DISTINCT graph, least(src, dst) AS node_a, greatest(src, dst) AS node_b
    FROM graph_edges WHERE src <> dst"""

CLEAN_GRAPH_EDGES = f"SELECT graph, node_a, node_b FROM ({SIMPLE_EDGES})"

GRAPH_ADJACENCY = f"""
WITH e AS ({SIMPLE_EDGES}),
ends AS (SELECT graph, node_a AS node, node_b AS other FROM e
         UNION ALL SELECT graph, node_b, node_a FROM e)
SELECT graph, node, list_sort(list(other)) AS neighbors, count(*)::BIGINT AS degree
FROM ends GROUP BY graph, node"""

# Triangles a < b < c found by joining three edges.
_TRIANGLES = f"""
WITH e AS ({SIMPLE_EDGES})
SELECT e1.graph, e1.node_a AS a, e1.node_b AS b, e2.node_b AS c
FROM e e1 JOIN e e2 ON e1.graph = e2.graph AND e1.node_b = e2.node_a
JOIN e e3 ON e3.graph = e1.graph AND e3.node_a = e1.node_a AND e3.node_b = e2.node_b"""

TRIANGLE_COUNT = f"""
WITH t AS ({_TRIANGLES})
SELECT g.graph, coalesce(n, 0)::BIGINT AS triangles
FROM (SELECT DISTINCT graph FROM graph_edges) g
LEFT JOIN (SELECT graph, count(*) AS n FROM t GROUP BY graph) c USING (graph)"""

COMMON_NEIGHBORS = f"""
WITH e AS ({SIMPLE_EDGES}), t AS ({_TRIANGLES}),
hits AS (SELECT graph, a AS node_a, b AS node_b FROM t
         UNION ALL SELECT graph, a, c FROM t
         UNION ALL SELECT graph, b, c FROM t)
SELECT e.graph, e.node_a, e.node_b, count(h.graph)::BIGINT AS common
FROM e LEFT JOIN hits h USING (graph, node_a, node_b)
GROUP BY e.graph, e.node_a, e.node_b"""

# Raw-row figure: for every row, |N(src) & N(dst)| where N includes self-loops.
TRIANGLE_COUNT_EDGE_ROWS = """
WITH nb AS (SELECT DISTINCT graph, src AS x, dst AS y FROM graph_edges
            UNION SELECT DISTINCT graph, dst, src FROM graph_edges),
rows AS (SELECT graph, src, dst, count(*) AS r FROM graph_edges GROUP BY ALL),
hits AS (SELECT r.graph, r.r FROM rows r
         JOIN nb n1 ON n1.graph = r.graph AND n1.x = r.src
         JOIN nb n2 ON n2.graph = r.graph AND n2.x = r.dst AND n2.y = n1.y)
SELECT g.graph, coalesce(sum(h.r) // 3, 0)::BIGINT AS triangles
FROM (SELECT DISTINCT graph FROM graph_edges) g LEFT JOIN hits h USING (graph)
GROUP BY g.graph"""

TRIANGLE_CHECK = f"""
WITH found AS ({TRIANGLE_COUNT})
SELECT coalesce(f.graph, i.graph) AS graph, f.triangles AS found, i.triangles AS expected,
       f.triangles = i.triangles AS correct
FROM found f FULL OUTER JOIN graph_info i ON f.graph = i.graph"""

CLUSTERING_COEFFICIENTS = f"""
WITH e AS ({SIMPLE_EDGES}), t AS ({_TRIANGLES}),
ends AS (SELECT graph, node_a AS node FROM e UNION ALL SELECT graph, node_b FROM e),
corners AS (SELECT graph, a AS node FROM t UNION ALL SELECT graph, b FROM t UNION ALL SELECT graph, c FROM t),
d AS (SELECT graph, node, count(*) AS degree FROM ends GROUP BY graph, node),
n AS (SELECT graph, node, count(*) AS triangles FROM corners GROUP BY graph, node)
SELECT graph, node, degree::BIGINT AS degree, coalesce(triangles, 0)::BIGINT AS triangles,
       CASE WHEN degree > 1 THEN 2.0::DOUBLE * coalesce(triangles, 0) / (degree * (degree - 1)) END AS clustering
FROM d LEFT JOIN n USING (graph, node)"""

GRAPH_DENSITY = """
SELECT graph, nodes, edges,
       CASE WHEN nodes >= 2 THEN 2.0 * edges / (nodes::DOUBLE * (nodes - 1)) END AS density
FROM graph_info"""

GRAPH_STATS = f"""
WITH e AS ({SIMPLE_EDGES}), tc AS ({TRIANGLE_COUNT}),
ends AS (SELECT graph, node_a AS node FROM e UNION SELECT graph, node_b FROM e),
n AS (SELECT graph, count(*) AS nodes FROM ends GROUP BY graph),
m AS (SELECT graph, count(*) AS edges FROM e GROUP BY graph)
SELECT tc.graph, coalesce(nodes, 0)::BIGINT AS nodes, coalesce(edges, 0)::BIGINT AS edges,
       tc.triangles,
       CASE WHEN coalesce(nodes, 0) >= 2 THEN 2.0 * edges / (nodes::DOUBLE * (nodes - 1)) END
         AS density
FROM tc LEFT JOIN n USING (graph) LEFT JOIN m USING (graph)"""

SPEEDUP_REPORT = """
WITH latest AS (
  SELECT dataset, solver, n_threads, arg_max(seconds, run_at) AS seconds
  FROM run_times WHERE seconds IS NOT NULL GROUP BY ALL),
base AS (SELECT dataset, solver, seconds AS baseline FROM latest WHERE n_threads = 1)
SELECT l.dataset, l.solver, l.n_threads::INTEGER AS n_threads, l.seconds, b.baseline,
       b.baseline / l.seconds AS speedup
FROM latest l LEFT JOIN base b USING (dataset, solver)
WHERE l.n_threads BETWEEN 1 AND 10"""

_PARSED = """
WITH t AS (SELECT graph, line_no, line, trim(line, chr(32) || chr(9)) AS x FROM edge_lines),
c AS (SELECT *, CASE
        WHEN x = '' OR starts_with(x, '#') THEN 'skip'
        WHEN regexp_matches(x, '^[0-9]+[ \\t]+[0-9]+$')
             AND TRY_CAST(string_split_regex(x, '[ \\t]+')[1] AS BIGINT) IS NOT NULL
             AND TRY_CAST(string_split_regex(x, '[ \\t]+')[2] AS BIGINT) IS NOT NULL
          THEN 'edge'
        ELSE 'reject' END AS status,
      TRY_CAST(string_split_regex(x, '[ \\t]+')[1] AS BIGINT) AS src,
      TRY_CAST(string_split_regex(x, '[ \\t]+')[2] AS BIGINT) AS dst
    FROM t)"""

INGEST_EDGE_FILE = _PARSED + """
SELECT graph, line_no, src, dst FROM c WHERE status = 'edge'"""

TRIANGLE_JOB = _PARSED + """,
e AS (SELECT DISTINCT graph, least(src, dst) AS node_a, greatest(src, dst) AS node_b
      FROM c WHERE status = 'edge' AND src <> dst),
tri AS (SELECT e1.graph, count(*) AS n
        FROM e e1 JOIN e e2 ON e1.graph = e2.graph AND e1.node_b = e2.node_a
        JOIN e e3 ON e3.graph = e1.graph AND e3.node_a = e1.node_a AND e3.node_b = e2.node_b
        GROUP BY e1.graph),
ends AS (SELECT graph, node_a AS node FROM e UNION SELECT graph, node_b FROM e),
g AS (SELECT graph, count(*) FILTER (WHERE status = 'edge') AS valid_lines,
             count(*) FILTER (WHERE status = 'reject') AS rejected_lines
      FROM c GROUP BY graph)
SELECT g.graph, g.valid_lines::BIGINT AS valid_lines, g.rejected_lines::BIGINT AS rejected_lines,
       (SELECT count(*) FROM ends WHERE ends.graph = g.graph)::BIGINT AS nodes,
       (SELECT count(*) FROM e WHERE e.graph = g.graph)::BIGINT AS edges,
       coalesce(tri.n, 0)::BIGINT AS triangles, i.triangles AS expected,
       coalesce(tri.n, 0) = i.triangles AS correct
FROM g LEFT JOIN tri USING (graph) LEFT JOIN graph_info i USING (graph)"""

STREAMING_EDGE_UPSERT = """
SELECT graph, least(src, dst) AS node_a, greatest(src, dst) AS node_b,
       min(added_at) AS first_added_at
FROM graph_edges WHERE src <> dst GROUP BY ALL"""

GRAPH_GROWTH = """
WITH e AS (
  SELECT graph, least(src, dst) AS a, greatest(src, dst) AS b,
         date_trunc('month', make_timestamp(epoch_us(min(added_at))))::DATE AS m
  FROM graph_edges WHERE src <> dst AND added_at IS NOT NULL GROUP BY ALL),
months AS (SELECT graph, unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS month FROM e GROUP BY graph),
t AS (SELECT x.graph, greatest(x.m, y.m, z.m) AS m
      FROM e x JOIN e y ON y.graph = x.graph AND y.a = x.b
      JOIN e z ON z.graph = x.graph AND z.a = x.a AND z.b = y.b),
degrees AS (
  SELECT graph, month, node, count(*) AS d
  FROM (SELECT graph, m, unnest([a, b]) AS node FROM e) JOIN months USING (graph) WHERE m <= month GROUP BY ALL),
sizes AS (SELECT graph, month, count(*) AS nodes, sum(d) // 2 AS edges, sum(d * (d - 1)) // 2 AS triples
          FROM degrees GROUP BY ALL),
closed AS (SELECT graph, month, count(*) AS triangles FROM t JOIN months USING (graph) WHERE m <= month GROUP BY ALL)
SELECT graph, month, nodes, edges::BIGINT AS edges, coalesce(triangles, 0) AS triangles,
       CASE WHEN triples > 0 THEN 3 * coalesce(triangles, 0) / triples::DOUBLE END AS closure
FROM sizes LEFT JOIN closed USING (graph, month)"""
