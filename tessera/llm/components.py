"""Connected components of an undirected graph by alternating star contraction.

Each round points every node at the smallest node of its neighbourhood, first
for its larger neighbours, then for the smaller ones, until all edges of a
component end at its smallest node.  The number of rounds grows with the
logarithm of the longest chain.  A node's neighbours are never gathered in one
row or task: minima are aggregated before the shuffle, and joining them back is
an ordinary join that adaptive execution splits where one node holds many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row ``(node, root)`` per node that has an edge to another node.

    ``root`` is the smallest node of the component.  Edges with a null end and
    self-loops link nothing and are ignored; direction and repeats don't matter.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = (edges.filter(F.col(a) != F.col(b))
               .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
               .distinct().checkpoint())
    state = _state(current)
    while state[0]:
        current = _small_star(_large_star(current)).checkpoint()
        state, before = _state(current), state
        if state == before:
            break
    return (current.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
            .unionByName(current.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct()))


def _state(edges: DataFrame) -> tuple:
    """Edge count and an order-free checksum; equal when a round changed nothing."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbourhood."""
    ends = edges.select(F.col("lo").alias("node"), F.col("lo").alias("near")).unionByName(
        edges.select(F.col("hi").alias("node"), F.col("lo").alias("near")))
    smallest = ends.groupBy("node").agg(F.min("near").alias("least"))
    return (edges.join(smallest, edges["lo"] == smallest["node"])
            .select("hi", F.col("least").alias("lo")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = (edges.join(smallest, "hi").filter(F.col("lo") != F.col("least"))
             .select(F.col("lo").alias("hi"), F.col("least").alias("lo")))
    return moved.unionByName(smallest.select("hi", F.col("least").alias("lo"))).distinct()
