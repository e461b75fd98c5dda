"""Dense 0-based numbering in sort order without a one-task window.

``row_number() over (order by ...)`` (or over a coarse partition such as a
corpus) sends every row to one task.  Here the rows are range-partitioned on
the full sort key instead, so partitions stay balanced even when one group
holds most rows; each partition is numbered locally, and the count of rows in
earlier partitions is added.  The per-partition counts table has one row per
partition - a size bound known before the job - so it is broadcast.

The sorted frame is checkpointed (written to the shared checkpoint folder)
before its partition ids are used twice, so a recomputation after a lost
executor cannot reshuffle rows between partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.ranking import with_group_facts
from tessera.session import ensure_checkpoint_dir

_ID_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def dense_index(df: DataFrame, order: list[Column | str], group: list[str] | None = None,
                name: str = "pos", partitions: int | None = None) -> DataFrame:
    """``df`` with column ``name``: position 0, 1, ... in ``order`` within each ``group``.

    ``order`` must make rows unique within a group for the numbering to be
    deterministic.
    """
    group = list(group or [])
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group] + [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    pid = F.shiftright("_mid", _ID_BITS)
    local = F.col("_mid") - F.shiftleft(pid, _ID_BITS)
    counts = ranged.groupBy(pid.alias("_pid")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    indexed = (ranged.withColumn("_pid", pid)
               .join(F.broadcast(offsets), "_pid")
               .withColumn("_g", F.col("_off") + local))
    if group:
        starts = indexed.groupBy(*group).agg(F.min("_g").alias("_start"))
        indexed = with_group_facts(indexed, starts, group, "_g").select(*indexed.columns, "_start")
        value = F.col("_g") - F.col("_start")
    else:
        value = F.col("_g")
    return indexed.withColumn(name, value.cast("long")).drop("_mid", "_pid", "_off", "_g", "_start")
