import json
import random

import pytest
from oracle import assert_same
from tessera.operators.graph_growth import graph_growth
from tessera.plans import graph_jobs as jobs
from tessera.plans import graph_sql as sql
from tessera.sources import edges as edge_src

JOBS = [
    (jobs.clean_graph_edges, sql.CLEAN_GRAPH_EDGES),
    (jobs.graph_adjacency, sql.GRAPH_ADJACENCY),
    (jobs.common_neighbors, sql.COMMON_NEIGHBORS),
    (jobs.triangle_count, sql.TRIANGLE_COUNT),
    (jobs.triangle_count_edge_rows, sql.TRIANGLE_COUNT_EDGE_ROWS),
    (jobs.triangle_check, sql.TRIANGLE_CHECK),
    (jobs.clustering_coefficients, sql.CLUSTERING_COEFFICIENTS),
    (jobs.graph_density, sql.GRAPH_DENSITY),
    (jobs.graph_stats, sql.GRAPH_STATS),
    (jobs.graph_growth, sql.GRAPH_GROWTH),
    (jobs.speedup_report, sql.SPEEDUP_REPORT),
    (jobs.ingest_edge_file, sql.INGEST_EDGE_FILE),
    (jobs.triangle_job, sql.TRIANGLE_JOB),
]


@pytest.mark.parametrize("job,query", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_graph_jobs_match_sql(spark, small_dir, job, query):
    assert_same(job(spark, small_dir), small_dir, query)


@pytest.mark.parametrize("job,query", JOBS[:11], ids=[j.__name__ for j, _ in JOBS[:11]])
def test_graph_jobs_on_odd_rows(spark, odd_dir, job, query):
    assert_same(job(spark, odd_dir), odd_dir, query)


def _edges(spark, rows, graph="t"):
    return spark.createDataFrame([(graph, a, b) for a, b in rows], "graph string, src long, dst long")


def _count(df):
    return {r["graph"]: r["triangles"] for r in df.collect()}


def test_edge_line_parsing(spark):
    lines = spark.createDataFrame(
        [(1, "t", "0 1"), (2, "t", "x"), (3, "t", "1\t2"), (4, "t", "  # note"), (5, "t", "   "),
         (6, "t", "-1 2"), (7, "t", "99999999999999999999 1"), (8, "t", "1 2 3"), (9, "t", "007  08")],
        "line_no long, graph string, line string")
    edges = {r["line_no"]: (r["src"], r["dst"]) for r in edge_src.parsed_edges(lines).collect()}
    assert edges == {1: (0, 1), 3: (1, 2), 9: (7, 8)}
    rejected = sorted(r["line_no"] for r in edge_src.rejected_lines(lines).collect())
    assert rejected == [2, 6, 7, 8]


def test_line_breaks_inside_edge_lines_are_rejected(spark):
    lines = spark.createDataFrame([(1, "t", "1 2\r"), (2, "t", "3 4\n"), (3, "t", "5 6 \n"), (4, "t", "7 8 ")],
                                  "line_no long, graph string, line string")
    assert [r["line_no"] for r in edge_src.parsed_edges(lines).collect()] == [4]


def test_triangle_job_without_any_edge(spark, tmp_path):
    lines = spark.createDataFrame([(1, "t", "# only a comment")], "line_no long, graph string, line string")
    lines.write.parquet(f"{tmp_path}/edge_lines.parquet")
    spark.createDataFrame([("t", 3, 3, 1)], edge_src.GRAPH_INFO_SCHEMA).write.parquet(f"{tmp_path}/graph_info.parquet")
    row, = jobs.triangle_job(spark, str(tmp_path)).collect()
    assert (row["valid_lines"], row["triangles"], row["correct"]) == (0, 0, False)


def _truss(edges: set) -> dict:
    """Truss of every edge by taking weak edges away, for one k after another."""
    left, found, k = set(edges), {}, 2
    while left:
        near = lambda x: {b if a == x else a for a, b in left if x in (a, b)}
        weak = {e for e in left if len(near(e[0]) & near(e[1])) < k - 1}
        found |= dict.fromkeys(weak, k)
        left -= weak
        k += not weak
    return found


def test_graph_folders_with_missing_files(spark, tmp_path):
    for name, edges, info in (("007", b"0 1\n1 2\r\n1 2\n0 2\n# made up\n", '{"nodes": 3, "edges": 3, "triangles": 1}'),
                              ("b", b"1 1\n", None), ("c", None, '{"nodes": 1, "edges": 0}')):
        folder = tmp_path / "in" / f"graph={name}"
        folder.mkdir(parents=True)
        if edges:
            (folder / "edges.txt").write_bytes(edges)
        if info:
            (folder / "info.json").write_text(info)
    report = jobs.graph_folder_job(spark, f"{tmp_path}/in", f"{tmp_path}/out").orderBy("graph").collect()
    assert [tuple(r) for r in report] == [("007", 3, 3, 1.0, 3, 1, 1, True), ("b", None, None, None, 1, 0, 0, None),
                                          ("c", 1, 0, None, None, None, None, None)]


def test_timing_files_keep_names_and_left_out_fields(spark, tmp_path):
    folder = tmp_path / "solver=threads"
    folder.mkdir()
    (folder / "times.json").write_text(json.dumps({
        'Mail "v1.0" ': {"nodes": 3, "edges": 3, "density": 1.0, "time": {"1": 8.0, "2": 4.0, "16": 0.0}},
        "mail": {"time": {"4": 1.5}}, "idle": {"nodes": 2, "time": {}}}, indent=2))
    found = {(r["dataset"], r["n_threads"]): r for r in jobs.timing_files_job(spark, str(tmp_path)).collect()}
    assert {key: r["speedup"] for key, r in found.items()} == {
        ('Mail "v1.0" ', 1): 1.0, ('Mail "v1.0" ', 2): 2.0, ('Mail "v1.0" ', 16): None, ("mail", 4): None}
    assert found["mail", 4][:6] == ("threads", "mail", None, None, None, 4)


def test_a_broken_timing_file_stops_the_job(spark, tmp_path):
    (tmp_path / "solver=threads").mkdir()
    (tmp_path / "solver=threads" / "times.json").write_text('{"mail": {"time": {"1": 8.0')
    with pytest.raises(Exception, match="(?i)malformed"):
        jobs.timing_files_job(spark, str(tmp_path)).collect()


def test_growth_fills_quiet_months_and_dates_triangles_by_their_last_edge(spark):
    rows = [(1, 2, "2024-01-31 23:59:59"), (2, 1, "2024-02-01 00:00:00"), (2, 3, "2024-01-05 00:00:00"),
            (3, 1, "2024-04-01 00:00:00"), (4, 4, "2025-01-01 00:00:00")]
    edges = spark.createDataFrame([("g", *r) for r in rows], "graph string, src long, dst long, at string").selectExpr(
        "graph", "src", "dst", "to_timestamp(at || ' UTC', 'yyyy-MM-dd HH:mm:ss z') AS added_at")
    expected = [("2024-01-01", 3, 2, 0, 0.0), ("2024-02-01", 3, 2, 0, 0.0), ("2024-03-01", 3, 2, 0, 0.0),
                ("2024-04-01", 3, 3, 1, 1.0)]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Lima"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            grown = graph_growth(edges).orderBy("month").collect()
            assert [(str(r["month"]), *r[2:]) for r in grown] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
