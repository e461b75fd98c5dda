"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["corpus_docs", "query_set", "dense_vectors", "graph_edges", "edge_lines",
          "graph_info", "run_times", "lexicon"]


def duck_connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) if not isinstance(x, tuple)
                 else (False, "t", str(x)) for x in row)


def duck_rows(data_dir: str, sql: str, digits: int = 6):
    con = duck_connect(data_dir)
    rel = con.sql(sql)
    cols = rel.columns
    rows = [tuple(_norm(v, digits) for v in r) for r in rel.fetchall()]
    return cols, sorted(rows, key=_key)


def spark_rows(df, digits: int = 6):
    cols = df.columns
    rows = [tuple(_norm(v, digits) for v in r) for r in df.collect()]
    return cols, sorted(rows, key=_key)


def assert_same(df, data_dir: str, sql: str, digits: int = 6, columns: list[str] | None = None):
    """Spark rows equal DuckDB rows (as multisets, doubles rounded to ``digits``)."""
    if columns:
        df = df.select(*columns)
    s_cols, s_rows = spark_rows(df, digits)
    d_cols, d_rows = duck_rows(data_dir, sql, digits)
    assert list(s_cols) == list(d_cols), (s_cols, d_cols)
    if s_rows != d_rows:
        s_set, d_set = set(s_rows), set(d_rows)
        only_s = sorted(s_set - d_set, key=_key)[:5]
        only_d = sorted(d_set - s_set, key=_key)[:5]
        raise AssertionError(
            f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows; "
            f"only spark: {only_s}; only duckdb: {only_d}")
