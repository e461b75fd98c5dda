"""How graphs grew: their size, triangles and closure at the end of every month.

Everything is counted in the month in which it came to be and summed up over the months, so no
month's graph is built on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.graph import forward_wedges
from tessera.session import ensure_checkpoint_dir

COUNTS = ["nodes", "edges", "triangles", "triples"]


def utc_month(time: Column) -> Column:
    """First day of the month in UTC, whatever the session's time zone."""
    days = F.floor(F.unix_seconds(time) / 86400).cast("int")
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), days), "month")


def dated_edges(edges: DataFrame) -> DataFrame:
    """``(graph, node_a, node_b, month)``: simple undirected edges with the month of their earliest row.

    Rows without a time don't date an edge, and edges with no other rows are left out.
    """
    return (edges.where("src <> dst AND added_at IS NOT NULL")
            .groupBy("graph", F.least("src", "dst").alias("node_a"), F.greatest("src", "dst").alias("node_b"))
            .agg(utc_month(F.min("added_at")).alias("month")))


def _new_triangles(edges: DataFrame) -> DataFrame:
    """``(graph, month, triangles)``: a triangle is as old as its latest edge."""
    corners = F.array_sort(F.array("u", "v", "w"))
    found = (forward_wedges(edges).select("graph", "u", "v", F.explode("common").alias("w"))
             .select("graph", *[corners[i].alias(c) for i, c in enumerate("abc")]))
    for x, y in ("ab", "ac", "bc"):
        side = edges.select("graph", F.col("node_a").alias(x), F.col("node_b").alias(y), F.col("month").alias(x + y))
        found = found.join(side, ["graph", x, y])
    return found.groupBy("graph", F.greatest("ab", "ac", "bc").alias("month")).agg(F.count("*").alias("triangles"))


def _new_triples(edges: DataFrame) -> DataFrame:
    """``(graph, month, nodes, triples)``: new nodes, and new pairs of edges that meet in a node.

    A node has one row per month in which it gained edges, so a hub is as small as any other.
    """
    gained = (edges.select("graph", "month", F.explode(F.array("node_a", "node_b")).alias("node"))
              .groupBy("graph", "node", "month").agg(F.count("*").alias("gained")))
    degree = F.sum("gained").over(Window.partitionBy("graph", "node").orderBy("month"))
    before = F.col("degree") - F.col("gained")
    return gained.withColumn("degree", degree).groupBy("graph", "month").agg(
        F.count_if(before == 0).alias("nodes"),
        F.sum(F.expr("degree * (degree - 1) div 2") - F.expr("(degree - gained) * (degree - gained - 1) div 2"))
        .alias("triples"))


def graph_growth(edges: DataFrame) -> DataFrame:
    """``(graph, month, nodes, edges, triangles, closure)`` from a graph's first month to its last.

    ``closure`` is the share of the pairs of edges meeting in a node that belong to a triangle,
    null while no edges meet.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    dated = dated_edges(edges).checkpoint()
    new_edges = dated.groupBy("graph", "month").agg(F.count("*").alias("edges"))
    span = F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))
    months = new_edges.groupBy("graph").agg(span.alias("months")).select("graph", F.explode("months").alias("month"))
    for part in (new_edges, _new_triples(dated), _new_triangles(dated)):
        months = months.join(part, ["graph", "month"], "left")
    so_far = Window.partitionBy("graph").orderBy("month")
    totals = months.select("graph", "month", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in COUNTS])
    return totals.select("graph", "month", "nodes", "edges", "triangles",
                         F.when(F.col("triples") > 0, 3 * F.col("triangles") / F.col("triples")).alias("closure"))
