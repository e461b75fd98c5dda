"""Ranking fragments: distributed top-k, ranks of chosen rows in a full order,
and a blocked product for all-pairs scoring inside a group.

Top-k uses ``row_number() <= k``; Spark plans it with a partial per-task limit
before the shuffle (WindowGroupLimit), so only k rows per group and task move.

Full ranks of a few chosen ("probe") rows - say the k truth documents of a
query among millions - do not need a sort of the whole group in one task.  The
probes' sort keys form a small sorted array per group; every row of the group
finds, by binary search, how many probes sort before it, and a partial
aggregate counts rows per gap.  A probe's rank is one plus the rows in the gaps
before it.  Work is spread over all tasks; no group is gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int,
          rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group (ties broken by ``order`` itself)."""
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def score_key(score: str, key: str) -> Column:
    """Sort key 'better first': rounded score descending, then key ascending."""
    return F.struct((-F.round(F.col(score), 9)).alias("s"), F.col(key).alias("k"))


def _upper_bound(arr: str, key: str) -> Column:
    """Number of elements of the sorted array ``arr`` that are <= ``key`` (binary search)."""
    return F.expr(f"""
        aggregate(sequence(0, cast(ceil(log2(size({arr}) + 1)) AS INT)),
                  named_struct('lo', 0L, 'hi', CAST(size({arr}) AS BIGINT)),
                  (st, i) -> IF(st.lo < st.hi,
                                IF(element_at({arr}, CAST((st.lo + st.hi) div 2 + 1 AS INT)) <= {key},
                                   named_struct('lo', (st.lo + st.hi) div 2 + 1, 'hi', st.hi),
                                   named_struct('lo', st.lo, 'hi', (st.lo + st.hi) div 2)),
                                st),
                  st -> st.lo)""")


def probe_ranks(rows: DataFrame, probes: DataFrame, group: str, key: str, score: str,
                rank: str = "rank") -> DataFrame:
    """1-based rank of every probe row within its group's full order.

    ``rows`` holds every row of every group with ``score``; the order is
    rounded score descending, then ``key``.  ``probes`` holds (group, key) pairs
    that appear in ``rows``.  Returns (group, key, rank).
    """
    keyed = rows.select(group, key, score_key(score, key).alias("_k"))
    probe_keys = keyed.join(probes.select(group, key).distinct(), [group, key])
    arrays = probe_keys.groupBy(group).agg(F.array_sort(F.collect_list("_k")).alias("_p"))
    gaps = (keyed.join(arrays, group)
            .select(group, _upper_bound("_p", "_k").alias("_gap"))
            .groupBy(group, "_gap").agg(F.count("*").alias("_n")))
    # Probe i (1-based) sorts after gaps 0..i-1.  Interleave gaps and probes by
    # position (gap j sits at j + 0.5) and take a running sum per group; a
    # group has at most 2 * probes + 1 such rows.
    positioned = arrays.select(group, F.posexplode("_p").alias("_i", "_k")).select(
        group, (F.col("_i") + 1).cast("double").alias("_at"), F.col("_k.k").alias(key),
        F.lit(0).cast("long").alias("_n"))
    gap_rows = gaps.select(group, (F.col("_gap") + 0.5).alias("_at"),
                           F.lit(None).cast(positioned.schema[key].dataType).alias(key), "_n")
    w = (Window.partitionBy(group).orderBy("_at")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = positioned.unionByName(gap_rows).withColumn("_before", F.sum("_n").over(w))
    return (both.where(F.col(key).isNotNull())
            .select(group, key, (F.col("_before") + 1).cast("int").alias(rank)))


def with_group_facts(rows: DataFrame, facts: DataFrame, on: list[str], key: str) -> DataFrame:
    """``rows`` with the columns of ``facts``, which has one row per group of ``on``.

    Groups may be few and one may hold most rows, so a shuffle must not be keyed by them
    alone: rows are split further by a hash of ``key``.
    """
    return blocked_pairs(facts, rows, on, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def blocked_pairs(left: DataFrame, right: DataFrame, on: list[str], blocks: int,
                  right_key: str) -> DataFrame:
    """Every pair of a left row and a right row agreeing on ``on``.

    The right (larger) side is split into ``blocks`` by a hash of
    ``right_key``; each left row is copied once per block.  A group that holds
    most rows is thus spread over ``blocks`` join keys instead of one, and when
    the left side is small adaptive execution broadcasts it (no copy shuffled).
    """
    blocks = max(1, int(blocks))
    r = right.withColumn("_blk", F.pmod(F.xxhash64(right_key), F.lit(blocks)))
    lft = left.withColumn("_blk", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    lft = lft.withColumn("_blk", F.col("_blk").cast("long"))
    return lft.join(r, [*on, "_blk"]).drop("_blk")


def dot(a: str, b: str) -> Column:
    """Dot product of two float arrays, summed in double precision."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0), lambda acc, x: acc + x)
