"""What each document filter removes, and what it would if it ran at another place.

A document's fate under any order of the filters depends only on which of them it
fails.  Documents are therefore counted once by that set, and the counts of every
order are sums over the sets.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.hot_keys import join_facts
from tessera.llm.term_matrix import document_term_matrix, row_measures

FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
MARKS = "[#$%&*|]"


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``failed``: the sum of 1, 2, 4, 8 and 16 for each failed filter.

    A: under 50 words.  B: under 65 % of the words are distinct.  C: over 5 % of the
    characters are capitals A to Z.  D: the text holds one of ``#$%&*|``.  E: the text equals that of a
    document with a smaller id.  Null texts count as empty, so they equal each other; a document without
    id is no copy and has none.  The text itself is not returned, and a column named ``failed`` is replaced.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c not in (text_col, "failed")]
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    described = docs.select(
        F.struct(*[f"`{c}`" for c in kept]).alias("doc"), F.col(f"`{id_col}`").alias("id"), F.sha2(text, 256).alias("digest"),
        (100 * capitals.cast("long") > MAX_CAPITALS_PERCENT * F.length(text)).alias("c"), text.rlike(MARKS).alias("d"),
        text.alias("text"))
    rows = row_measures(document_term_matrix(described, "text"))
    # Only texts that occur more than once need to be looked up.
    first = (described.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
             .filter("copies > 1"))
    flags = [F.col("n_words") < MIN_WORDS, 100 * F.col("n_distinct") < MIN_DISTINCT_PERCENT * F.col("n_words"),
             F.col("c"), F.col("d"), F.coalesce(F.col("id") > F.col("first"), F.lit(False))]
    failed = reduce(add, [F.when(flag, 2 ** i).otherwise(0) for i, flag in enumerate(flags)])
    return join_facts(rows, first, "digest", "copies", docs.count(), "id").select("doc.*", failed.alias("failed"))


def audit_filters(failed: DataFrame, part: Column, good: Column, toxic: Column) -> DataFrame:
    """One row per part, order of the filters and step, with document counts.

    ``kept``: left after the step; ``removed``: by the step; ``redundant``: would fail its filter but
    are removed already; ``unique_fails``: fail no other filter; ``good_lost`` and ``toxic_lost``: of
    the removed; ``shapley``: removed by the step's filter at any place, summed over all orders.
    """
    sets = (failed.groupBy(part.alias("part"), "failed")
            .agg(F.count("*").alias("n"), F.count_if(good).alias("n_good"), F.count_if(toxic).alias("n_toxic")))
    steps = []
    for order in permutations(range(len(FILTERS))):
        for step, own in enumerate(order):
            steps.append(("".join(FILTERS[i] for i in order), step + 1, 1 << own, sum(1 << i for i in order[:step])))
    # Every set of failed filters meets every step of every order: a table of fixed size.
    steps = failed.sparkSession.createDataFrame(steps, "filter_order string, step int, own int, earlier int").select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(FILTERS) - 1))).alias("failed"))
    fails, gone = F.col("failed").bitwiseAND(F.col("own")) > 0, F.col("failed").bitwiseAND(F.col("earlier")) > 0
    total = lambda n, when: F.sum(F.when(when, n).otherwise(0)).cast("long")
    n = F.col("n")
    # Of a document's failed filters, each comes first in an equal share of the orders.
    orders = reduce(lambda x, y: x * y, range(1, len(FILTERS) + 1))
    return (sets.join(F.broadcast(steps), "failed").groupBy("part", "filter_order", "step").agg(
        total(n, ~fails & ~gone).alias("kept"), total(n, fails & ~gone).alias("removed"),
        total(n, fails & gone).alias("redundant"), total(n, F.col("failed") == F.col("own")).alias("unique_fails"),
        total(F.col("n_good"), fails & ~gone).alias("good_lost"), total(F.col("n_toxic"), fails & ~gone).alias("toxic_lost"),
        total(n * F.floor(orders / F.greatest(F.bit_count("failed"), F.lit(1))), fails).alias("shapley")))
