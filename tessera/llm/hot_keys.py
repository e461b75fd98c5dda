"""Join rows with facts about their key where a single key may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

#: Keys with more than one row in so many are joined apart; there can't be more of them than this.
HOT_KEYS = 1000


def join_facts(rows: DataFrame, facts: DataFrame, key: str, count: str, total: int, spread: str) -> DataFrame:
    """``rows`` left-joined with ``facts``, which has one row per ``key``.

    ``count`` is the column of ``facts`` that tells how many rows have the key; it isn't returned.
    ``total`` is the number of rows.  The facts of frequent keys are broadcast, at most ``HOT_KEYS`` rows, and
    their rows are dealt out by the column ``spread``; all other keys are few enough rows for a shuffle by key.
    """
    ensure_checkpoint_dir(facts.sparkSession)
    facts = facts.checkpoint()  # read twice below
    names = [c for c in facts.columns if c not in (key, count)]
    hot = F.col(count) > total / HOT_KEYS
    packed = lambda some, name: some.select(F.col(key).alias(f"{name}_key"), F.struct(*names).alias(name))
    marked = rows.join(F.broadcast(packed(facts.filter(hot), "hot_facts")), F.col(key) == F.col("hot_facts_key"), "left")
    own = F.struct(F.col(key).alias("key"), F.when(F.col("hot_facts_key").isNotNull(), F.xxhash64(spread)).otherwise(0).alias("part"))
    rest = facts.filter(~hot).select(F.struct(F.col(key).alias("key"), F.lit(0).cast("long").alias("part")).alias("facts_key"),
                                     F.struct(*names).alias("facts"))
    joined = marked.withColumn("own_key", own).join(rest, F.col("own_key") == F.col("facts_key"), "left")
    return joined.select(*[rows[c] for c in rows.columns],
                         *[F.coalesce(f"hot_facts.{c}", f"facts.{c}").alias(c) for c in names])
