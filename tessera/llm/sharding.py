"""Place rows on shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size.  Taking turns, each shard claims the first slot of its order that is
still free, until the table is full.  Shards so get equal shares to within one
slot, and when a shard is added or removed few rows move between the others.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLE_SIZE = 65_537


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The number of the shard that owns each slot; ``size`` must be prime."""
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError("shard names must be distinct, at least one, and no more than the slots")
    if size < 2 or any(size % d == 0 for d in range(2, int(size ** 0.5) + 1)):
        raise ValueError("the table size must be prime")
    prefer = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        prefer.append([int.from_bytes(digest[:8]) % size, int.from_bytes(digest[8:16]) % (size - 1) + 1])
    owners, free = [-1] * size, size
    while free:
        for shard, order in enumerate(prefer[:free]):
            while owners[order[0]] >= 0:
                order[0] = (order[0] + order[1]) % size
            owners[order[0]] = shard
            free -= 1
    return owners


def lookup_table(spark: SparkSession, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """``(slot, shard)``: one row per slot, ``size`` rows whatever the data."""
    owners = F.split(F.lit(",".join(map(str, fill_table(shards, size)))), ",")
    names = F.array(*map(F.lit, shards))
    return (spark.range(1).select(F.posexplode(owners).alias("slot", "owner"))
            .select("slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard")))


def assign_shards(df: DataFrame, keys: list[str], shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """``df`` with ``slot`` and ``shard``; equal keys share a shard.

    Rows without any key value are spread by their other columns, so that missing
    keys don't fill one shard; repeated rows stay together.  The lookup table has a
    fixed number of rows and is broadcast, so placing a row moves no data.
    """
    df = df.drop("slot", "shard")
    others = [f"`{f.name}`" for f in df.schema
              if f.name not in keys and isinstance(f.dataType, (T.AtomicType, T.NullType))]
    key = F.xxhash64(*[f"`{k}`" for k in keys])
    if others:
        has_key = reduce(or_, [F.col(f"`{k}`").isNotNull() for k in keys])
        key = F.when(has_key, key).otherwise(F.xxhash64(*others))
    placed = df.withColumn("slot", F.pmod(key, F.lit(size)).cast("int"))
    return (placed.join(F.broadcast(lookup_table(df.sparkSession, shards, size)), "slot")
            .select(*[f"`{c}`" for c in df.columns], "slot", "shard"))
