import glob
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from oracle import assert_same

from tessera.plans import graph_sql
from tessera.sources.edges import EDGE_SCHEMA
from tessera.sources.tables import source_key
from tessera.streaming import graph_stream


def _split(src_dir, table, parts, dest, reverse=False, only=None):
    """Copy ``table`` of ``src_dir`` into ``dest`` as ``parts`` files (rows in file
    order, or reversed so that late rows arrive first)."""
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    n = data.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    chunks = [data.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    if reverse:
        chunks = chunks[::-1]
    folder = os.path.join(dest, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(chunks):
        if only is None or i in only:
            pq.write_table(chunk, os.path.join(folder, f"part-{i:03d}.parquet"))
    for name in ("graph_info", "lexicon", "dense_vectors", "query_set", "corpus_docs", "graph_edges"):
        target = os.path.join(dest, f"{name}.parquet")
        if name != table and not os.path.exists(target):
            shutil.copy(os.path.join(src_dir, f"{name}.parquet"), target)


@pytest.fixture()
def work_dir():
    return tempfile.mkdtemp(prefix="tessera-stream-")


@pytest.mark.parametrize("reverse", [False, True])
def test_triangles_independent_of_batches(spark, small_dir, work_dir, reverse):
    _split(small_dir, "graph_edges", 4, work_dir, reverse=reverse)
    assert_same(graph_stream.streaming_triangle_count(spark, work_dir, batch_bytes=1), small_dir,
                graph_sql.TRIANGLE_COUNT)
    assert_same(graph_stream.streaming_edge_upsert(spark, work_dir, batch_bytes=1), small_dir,
                graph_sql.STREAMING_EDGE_UPSERT)


def _as_folders(src_dir, dest):
    """Every table as a folder of part files, the usual layout of a table that Spark wrote."""
    for name in os.listdir(src_dir):
        data, folder = pq.read_table(os.path.join(src_dir, name)), os.path.join(dest, name)
        os.mkdir(folder)
        half = data.num_rows // 2
        pq.write_table(data.slice(0, half), os.path.join(folder, "part-00000.parquet"))
        pq.write_table(data.slice(half), os.path.join(folder, "part-00001.parquet"))


def test_a_replaced_file_starts_anew(spark, work_dir):
    def write(name, edges):
        rows = [("g", a, b, None) for a, b in edges]
        data = spark.createDataFrame(rows, EDGE_SCHEMA).toArrow()
        folder = os.path.join(work_dir, "graph_edges.parquet")
        os.makedirs(folder, exist_ok=True)
        pq.write_table(data, os.path.join(folder, f"part-{name}.parquet"))

    def found():
        return ({(r["node_a"], r["node_b"]) for r in graph_stream.streaming_edge_upsert(spark, work_dir).collect()},
                [r["triangles"] for r in graph_stream.streaming_triangle_count(spark, work_dir).collect()])

    write("1", [(1, 2), (2, 3)])
    assert found() == ({(1, 2), (2, 3)}, [0])
    write("2", [(3, 1)])
    assert found() == ({(1, 2), (2, 3), (1, 3)}, [1])
    write("1", [(1, 2), (2, 4), (4, 5)])
    assert found() == ({(1, 2), (2, 4), (4, 5), (1, 3)}, [0])


def test_tables_with_a_similar_name_are_not_read(spark, work_dir):
    for name, edge in (("graph_edges", ("g", 1, 2, None)), ("graph_edges_2019", ("g", 3, 4, None))):
        pq.write_table(spark.createDataFrame([edge], EDGE_SCHEMA).toArrow(), os.path.join(work_dir, f"{name}.parquet"))
    assert [(r["node_a"], r["node_b"]) for r in graph_stream.streaming_edge_upsert(spark, work_dir).collect()] == [(1, 2)]
