"""Near-duplicate groups from 64-bit SimHash fingerprints.

Fingerprints that differ in at most two bits are linked.  The search never forms
pairs.  A fingerprint is embedded as the number of set bits in each of its
sixteen 4-bit segments; the Manhattan distance of two embeddings is at most the
number of differing bits.  So two linked fingerprints lie within distance two of
each other in that grid and share a grid cell at distance one or less from both:
each fingerprint visits its own cell and the neighbouring ones, and cells that
only one fingerprint visits are dropped.  In the cells that remain, links are
verified exactly: fingerprints differ in at most two bits if and only if they
agree after changing at most one bit in each.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.arrow_map import annotate
from tessera.llm.components import connected_components
from tessera.llm.hot_keys import join_facts
from tessera.session import ensure_checkpoint_dir

HASH_SEED = 42
_SEGMENT_BITS = 4
_STARTS = range(0, 64, _SEGMENT_BITS)
_CHUNK = 1 << 16


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash: a bit is set where over half the shingle hashes set it.

    Words are split at ASCII white space after lower-casing A-Z; a text with
    fewer words than a shingle is one shingle, one without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([tuple(words)])
    else:
        shingles = zip(*(words[i:] for i in range(shingle_words)))
    ones, total = np.zeros(64, np.int64), 0
    while hashes := [xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in islice(shingles, _CHUNK)]:
        raw = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(raw, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, text_col: str = "text", shingle_words: int = 3,
                     keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the SimHash of each text as ``fingerprint`` (bigint; null text: 0)."""
    return annotate(docs, text_col, "fingerprint long",
                    lambda: lambda text: (simhash(text, shingle_words),), keep=keep)


def _grid_cell(fp: Column) -> Column:
    """The sixteen segment counts, each (0 to 4) in the place of its segment."""
    lows = F.lit(0x1111111111111111)
    cell = fp.bitwiseAND(lows)
    for shift in range(1, _SEGMENT_BITS):
        cell = cell + F.shiftrightunsigned(fp, shift).bitwiseAND(lows)
    return cell


def _cells_within_one(fp: Column) -> Column:
    """``(cell, segment)`` for the own cell (segment null) and each reachable neighbour."""
    cell = _grid_cell(fp)
    cells = [F.struct(cell.alias("cell"), F.lit(None).cast("int").alias("segment"))]
    for start in _STARTS:
        count = F.shiftright(cell, start).bitwiseAND(F.lit(7))
        one = F.lit(1 << start)
        cells += [F.when(count < 4, F.struct((cell + one).alias("cell"), F.lit(start).alias("segment"))),
                  F.when(count > 0, F.struct((cell - one).alias("cell"), F.lit(start).alias("segment")))]
    return F.filter(F.array(*cells), lambda c: c.isNotNull())


def fingerprint_links(fps: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all ``fingerprint`` values within ``max_bits`` (0 to 2).

    ``fps`` holds distinct fingerprints.  Fingerprints that agree on a value at
    most one bit away are all linked to the smallest of them, so the links
    grow with the fingerprints, not with their pairs.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    visits = (fps.select("fingerprint", F.explode(_cells_within_one(F.col("fingerprint"))).alias("c"))
              .select("fingerprint", "c.cell", "c.segment"))
    shared = (visits.withColumn("visitors", F.count("*").over(Window.partitionBy("cell")))
              .filter("visitors > 1"))
    fp = F.col("fingerprint")
    changed = F.transform(F.sequence(F.lit(0), F.lit(_SEGMENT_BITS - 1)),
                          lambda i: fp.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"),
                                                                  F.col("segment") + i)))
    meeting = F.when(F.col("segment").isNull(), F.array(fp)).otherwise(
        F.filter(changed, lambda m: _grid_cell(m) == F.col("cell")))
    met = shared.select("cell", "fingerprint", F.explode(meeting).alias("value"))
    group = Window.partitionBy("cell", "value")
    hub = F.min("fingerprint") if max_bits == 2 else F.max(F.when(fp == F.col("value"), fp))
    return (met.withColumn("hub", hub.over(group))
            .filter((fp != F.col("hub")) & (F.bit_count(fp.bitwiseXOR(F.col("hub"))) <= max_bits))
            .select(fp.alias("a"), F.col("hub").alias("b")).distinct())


def _roots(fps: DataFrame, max_bits: int) -> DataFrame:
    """``(fingerprint, root)`` of every fingerprint that is linked to another one."""
    links = fingerprint_links(fps.select("fingerprint").distinct(), max_bits)
    return connected_components(links).withColumnRenamed("node", "fingerprint")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(id_col, fingerprint, component_id)``, one row per row of ``docs``.

    ``component_id`` is the smallest id that is reachable over links between
    fingerprints, the row's own included.  Rows with a null id belong to groups
    but never name them; a group of such rows only has a null ``component_id``.
    Wordless and null texts share the fingerprint zero and so are one group.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = add_fingerprints(docs, text_col, shingle_words, keep=[id_col]).checkpoint()
    first = rows.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"), F.count("*").alias("copies"))
    roots = _roots(first, max_bits)
    linked = roots.join(first, "fingerprint")
    named = (linked.groupBy("root").agg(F.min("first_id").alias("group_id"))
             .join(roots, "root").select("fingerprint", "group_id"))
    groups = (first.join(named, "fingerprint", "left")
              .select("fingerprint", "copies", F.coalesce("group_id", "first_id").alias("component_id")))
    return join_facts(rows, groups, "fingerprint", "copies", rows.count(), id_col).select(
        id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the smallest id stays.

    Of repeated rows one stays; rows with a null id stay only where their group has no other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    whole = F.struct(*[f"`{c}`" for c in docs.columns]).alias("doc")
    rows = (add_fingerprints(docs.select(whole, F.col(text_col).alias("text")), "text", shingle_words, keep=["doc"])
            .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    narrow = rows.select("row", "fingerprint", F.col(f"doc.{id_col}").alias("id"))
    best = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("best")
    per_print = narrow.groupBy("fingerprint").agg(best)
    stay = (per_print.join(_roots(per_print, max_bits), "fingerprint", "left")
            .groupBy(F.coalesce("root", "fingerprint").alias("root")).agg(F.min("best").alias("best"))
            .select("best.row"))
    return rows.join(stay, "row", "left_semi").select("doc.*")
