"""All-pairs document similarity joins on L2-normalised tf-idf postings.

Cosine of two documents = sum over shared terms of the product of weights.
Pairs are canonical: ``doc_a < doc_b`` (code-point order), per corpus.

Methods
-------
* ``sparse_dot``     - every pair sharing a term; its output is quadratic.
* ``prefix_pairs``   - exact pairs above t with a prefix filter.  Terms of a
                       document are walked in a global order (rare terms last
                       when ordered by idf).  Each posting has the bound
                       ``least(sum w * max_w, sqrt(sum w^2))`` of everything up to
                       and including it, ``max_w`` being the term's largest weight in
                       the documents compared with; a document's cut is the first posting
                       whose bound exceeds t, and a pair above t must share a term at or
                       after both cuts.  Optional length filter
                       ``greatest(na, nb) <= K * least(na, nb)``.
* ``random_projection`` / ``projected_pairs`` - approximate join in a
                       Johnson-Lindenstrauss space, scored block pair by block
                       pair with a vectorised matrix product.

Comparisons grow with the square of a corpus, so they must not become rows.  Both
joins deal documents into blocks and compare two blocks in one task, which
returns only the pairs found.  What is shuffled is each document once per block.
Before any words are compared, a product of short dense vectors rules out most
pairs: terms are dealt into groups, and by Cauchy-Schwarz the product of two
documents' weights within a group is at most that of the group's norms.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbering import dense_index
from tessera.functions.ranking import with_group_facts
from tessera.operators.tfidf import check_threshold
from tessera.session import ensure_checkpoint_dir

# The block product and the projection run inside tasks; pickling this module's
# functions by value ships them with each task, so executors need no installed
# copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Float slack so that the bound filters never drop a pair on rounding error.
SLACK = 1e-9

PAIR_KEYS = ["corpus", "doc_a", "doc_b"]

# Documents and postings of a block, at most about; two blocks are in a task's memory at once.
BLOCK_DOCS = 65_536
BLOCK_POSTINGS = 1 << 23
# Smaller corpora are cut into blocks of about this many documents, but not more than MIN_BLOCKS.
SMALL_BLOCK = 2048
MIN_BLOCKS = 4

# Groups of terms whose norms bound a similarity, and the slack for their single precision.
TERM_GROUPS = 256
BOUND_SLACK = 1e-4

# Documents whose bounds are computed together, and pairs returned together.
COMPARED_ROWS = 512
BATCH_PAIRS = 1 << 18

# Documents of a term that one join key compares with as many others, about.
PART_DOCS = 1000


def term_sides(postings: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Both sides of a self-join on the term, their columns starting with ``a_`` and ``b_``.

    Joined on ``SIDE_KEYS``, every two documents of a term meet exactly once in each order.
    Only terms with over ``PART_DOCS`` documents are split.
    """
    frequent = (postings.groupBy("corpus", "term").agg(F.count("*").alias("_n")).where(F.col("_n") > PART_DOCS)
                .select("corpus", "term", F.ceil(F.col("_n") / PART_DOCS).alias("_parts")))
    split = (postings.join(frequent, ["corpus", "term"], "left")
             .withColumn("_parts", F.coalesce("_parts", F.lit(1)).cast("long")))
    own = F.pmod(F.xxhash64("doc_key"), F.col("_parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))

    def side(name: str, first, second) -> DataFrame:
        return split.select("corpus", "term", first.alias("_i"), second.alias("_j"), F.col("doc_key").alias(f"doc_{name}"),
                            *[F.col(c).alias(f"{name}_{c}") for c in columns])

    return side("a", own, other), side("b", other, own)


SIDE_KEYS = ["corpus", "term", "_i", "_j"]


def _pack(postings: DataFrame, cut: Column, lengths: DataFrame | None = None) -> DataFrame:
    """``(corpus, doc_key, n, cut, terms, weights)``: one row per document, its terms by position."""
    docs = (postings.groupBy("corpus", "doc_key")
            .agg(cut.cast("int").alias("cut"), 
                 F.array_sort(F.collect_list(F.struct(F.col("pos").cast("int").alias("pos"), "weight"))).alias("_v")))
    n = F.lit(0)
    if lengths is not None:
        docs, n = docs.join(lengths.select("corpus", "doc_key", F.col("n").alias("_n")), ["corpus", "doc_key"]), F.col("_n")
    return docs.select("corpus", "doc_key", n.cast("long").alias("n"), "cut",
                       F.col("_v.pos").alias("terms"), F.col("_v.weight").alias("weights"))


def _block_pairs(docs: DataFrame, block_docs: int) -> DataFrame:
    """``docs`` dealt into blocks of at most about ``block_docs``, with a copy for every pair ``_i <= _j`` of blocks.

    A corpus that fills less than ``MIN_BLOCKS`` blocks gets smaller ones, so that several tasks share it.
    """
    size = docs.groupBy("corpus").agg(F.count("*").alias("_d"), F.sum(F.size("terms")).alias("_p"))
    blocks = F.greatest(F.ceil(F.col("_d") / block_docs), F.ceil(F.col("_p") / BLOCK_POSTINGS),
                        F.least(F.lit(MIN_BLOCKS), F.ceil(F.col("_d") / SMALL_BLOCK)))
    dealt = (with_group_facts(docs, size.select("corpus", blocks.cast("long").alias("_blocks")), ["corpus"], "doc_key")
             .withColumn("_b", F.pmod(F.xxhash64("doc_key"), F.col("_blocks"))))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))
    return dealt.withColumn("_o", other).select(
        "corpus", F.least("_b", "_o").alias("_i"), F.greatest("_b", "_o").alias("_j"), "_b",
        "doc_key", "n", "cut", "terms", "weights")


class _Block:
    """Documents of one block as a sparse matrix: where each row starts and ends, term positions and weights."""

    def __init__(self, docs: pa.Table):
        self.rank, self.n, self.cut = (docs[c].to_numpy() for c in ("rank", "n", "cut"))
        lists = docs["terms"].combine_chunks()
        self.ends = np.cumsum(pc.list_value_length(lists).to_numpy(), dtype=np.int64)
        self.starts = np.concatenate([[0], self.ends[:-1]]).astype(np.int64)[:len(self.ends)]
        self.terms = lists.flatten().to_numpy()
        self.weights = docs["weights"].combine_chunks().flatten().to_numpy()
        before = self.terms < np.repeat(self.cut, self.ends - self.starts)
        #: Where the postings from the cut on begin.
        self.kept = self.starts + (np.add.reduceat(before, self.starts, dtype=np.int64) if len(self.starts) else 0)

    def chunks(self) -> Iterator[tuple[int, int, slice]]:
        """``COMPARED_ROWS`` rows at a time, as first, last + 1 and the place of their postings."""
        for first in range(0, len(self.rank), COMPARED_ROWS):
            last = min(first + COMPARED_ROWS, len(self.rank))
            yield first, last, slice(self.starts[first], self.ends[last - 1])

    def raise_cuts(self, other: _Block, t: float) -> None:
        """Leave out postings up to which no document of the ``other`` block can have reached t."""
        most = np.zeros(max(self.terms.max(), other.terms.max()) + 1)
        np.maximum.at(most, other.terms, other.weights)
        for first, last, own in self.chunks():
            starts, weights = self.starts[first:last] - own.start, self.weights[own]

            def running(part):
                total = np.cumsum(part)
                return total - np.repeat(total[starts] - part[starts], self.ends[first:last] - self.starts[first:last])

            bound = np.minimum(running(weights * most[self.terms[own]]), np.sqrt(np.maximum(running(weights ** 2), 0)))
            skipped = np.add.reduceat(bound <= t - SLACK, starts, dtype=np.int64)
            self.kept[first:last] = np.maximum(self.kept[first:last], self.starts[first:last] + skipped)

    def norms(self, first: int, last: int, own: slice) -> np.ndarray:
        """Per document of a chunk, the norm of its weights in each group of terms."""
        rows = np.repeat(np.arange(last - first), self.ends[first:last] - self.starts[first:last])
        squares = np.bincount(rows * TERM_GROUPS + self.terms[own] % TERM_GROUPS, self.weights[own] ** 2, (last - first) * TERM_GROUPS)
        return np.sqrt(squares).astype(np.float32).reshape(-1, TERM_GROUPS)

    def places(self, rows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray | slice, np.ndarray]:
        """Where the rows' postings from ``starts`` on lie, and where each row's begin among these."""
        first, sizes = starts[rows], self.ends[rows] - starts[rows]
        begin = np.cumsum(sizes) - sizes
        if first[-1] - first[0] == begin[-1]:  # nothing lies between them
            return slice(first[0], self.ends[rows[-1]]), begin
        return np.arange(sizes.sum()) + np.repeat(first - begin, sizes), begin


def _compare(left: _Block, right: _Block, same: bool, t: float | None, k_ratio: float | None):
    """Per document of ``left``: its row, the rows of its matches in ``right``, dot, shared terms and the last of them.

    Without ``t`` every document that shares a term is a match.
    """
    if not len(left.rank) or not len(right.rank):
        return
    weight_of = np.zeros(max(left.terms.max(), right.terms.max()) + 1)
    everyone = np.arange(len(right.rank))
    if t is not None:
        left.raise_cuts(right, t)
        if not same:
            right.raise_cuts(left, t)
        right_norms = np.concatenate([right.norms(*chunk) for chunk in right.chunks()]).T
        open_rows = right.kept < right.ends
    for first, last, postings in left.chunks():
        if t is not None:
            above = (left.norms(first, last, postings) @ right_norms > t - BOUND_SLACK) & open_rows
        for i in range(first, last):
            if left.kept[i] == left.ends[i]:
                continue
            rows = everyone if t is None else np.flatnonzero(above[i - first])
            if same:
                rows = rows[rows > i]
            if k_ratio is not None:
                rows = rows[np.maximum(left.n[i], right.n[rows]) <= k_ratio * np.minimum(left.n[i], right.n[rows])]
            if not len(rows):
                continue
            kept, own = slice(left.kept[i], left.ends[i]), slice(left.starts[i], left.ends[i])
            weight_of[left.terms[kept]] = left.weights[kept]
            if t is not None:
                # The prefix filter: only pairs with a common term at or after both cuts are computed.
                places, begin = right.places(rows, right.kept)
                rows = rows[np.logical_or.reduceat(weight_of[right.terms[places]] != 0, begin)]
            weight_of[left.terms[own]] = left.weights[own]
            if len(rows):
                places, begin = right.places(rows, right.starts)
                terms = right.terms[places]
                weights = weight_of[terms]
                shared = weights != 0
                dot = np.add.reduceat(weights * right.weights[places], begin)
                count = np.add.reduceat(shared, begin, dtype=np.int64)
                last = np.maximum.reduceat(np.where(shared, terms, -1), begin)
                passed = count > 0 if t is None else dot > t
                if passed.any():
                    yield i, rows[passed], dot[passed], count[passed], last[passed]
            weight_of[left.terms[own]] = 0


def _matches(t: float | None, k_ratio: float | None):
    """Compare the two blocks of a group."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = pa.Table.from_batches(batches)
        # Numbers in the order of the keys tell which document of a pair comes first.
        docs = docs.take(pc.sort_indices(docs["doc_key"])).append_column("rank", pa.array(np.arange(len(docs))))
        corpus, same = docs["corpus"][0], docs["_i"][0] == docs["_j"][0]
        keys = docs["doc_key"].combine_chunks()
        left = _Block(docs.filter(pc.equal(docs["_b"], docs["_i"])))
        right = left if same else _Block(docs.filter(pc.equal(docs["_b"], docs["_j"])))
        del docs
        found, size = [], 0

        def batch():
            a = np.concatenate([np.full(len(rows), left.rank[i]) for i, rows, *_ in found])
            b = right.rank[np.concatenate([rows for _, rows, *_ in found])]
            facts = [np.concatenate([f[c] for f in found]) for c in (2, 3, 4)]
            return pa.RecordBatch.from_arrays(
                [pa.array([corpus.as_py()] * len(a), pa.string()), keys.take(pa.array(np.minimum(a, b))), keys.take(pa.array(np.maximum(a, b))),
                 pa.array(facts[0]), pa.array(facts[1]), pa.array(facts[2].astype(np.int64))],
                names=["corpus", "doc_a", "doc_b", "dot", "shared", "last_pos"])

        for match in _compare(left, right, same, t, k_ratio):
            found.append(match)
            size += len(match[1])
            if size >= BATCH_PAIRS:
                yield batch()
                found, size = [], 0
        if found:
            yield batch()

    return task


def _compare_blocks(docs: DataFrame, t: float | None, k_ratio: float | None, block_docs: int) -> DataFrame:
    return _block_pairs(docs, block_docs).groupBy("corpus", "_i", "_j").applyInArrow(
        _matches(t, k_ratio), "corpus string, doc_a string, doc_b string, dot double, shared long, last_pos long")


def sparse_dot(weights: DataFrame) -> DataFrame:
    """``(corpus, doc_a, doc_b, dot, shared)`` for every pair sharing a term."""
    ensure_checkpoint_dir(weights.sparkSession)
    order = dense_index(weights.select("corpus", "term").distinct(), ["term"], ["corpus"], "pos")
    docs = _pack(weights.join(order, ["corpus", "term"]), F.lit(0)).checkpoint()
    return _compare_blocks(docs, None, None, SMALL_BLOCK).select(*PAIR_KEYS, "dot", "shared")


def brute_pairs(weights: DataFrame, t: float) -> DataFrame:
    """Exact pairs above t by comparing all documents (reference method)."""
    check_threshold(t)
    return (sparse_dot(weights).where(F.col("dot") > t)
            .select(*PAIR_KEYS, F.col("dot").alias("similarity")))


def _prefix_matches(weights: DataFrame, order: DataFrame, t: float,
                    lengths: DataFrame | None, k_ratio: float | None) -> DataFrame:
    check_threshold(t)
    if lengths is not None:
        check_ratio(k_ratio)
    # Block sizes and blocks both read the packed documents, so they are written once.
    ensure_checkpoint_dir(weights.sparkSession)
    ordered = weights.select("corpus", "doc_key", "term", "weight").join(order.select("corpus", "term", "pos"), ["corpus", "term"])
    docs = _pack(ordered, F.min("pos"), lengths).checkpoint()
    return (_compare_blocks(docs, t, None if lengths is None else float(k_ratio), BLOCK_DOCS)
            .withColumnRenamed("dot", "similarity"))


def prefix_pairs_detail(weights: DataFrame, order: DataFrame, t: float,
                        lengths: DataFrame | None = None, k_ratio: float | None = None) -> DataFrame:
    """Exact pairs above t with ``similarity`` and ``last_shared`` (struct pos, term):
    the shared term latest in the order."""
    names = order.select("corpus", F.col("pos").cast("long").alias("last_pos"), "term")
    return (_prefix_matches(weights, order, t, lengths, k_ratio).join(names, ["corpus", "last_pos"])
            .select(*PAIR_KEYS, "similarity", F.struct(F.col("last_pos").alias("pos"), "term").alias("last_shared")))


def prefix_pairs(weights: DataFrame, order: DataFrame, t: float,
                 lengths: DataFrame | None = None, k_ratio: float | None = None) -> DataFrame:
    """``(corpus, doc_a, doc_b, similarity)``: every pair with cosine above t."""
    return _prefix_matches(weights, order, t, lengths, k_ratio).select(*PAIR_KEYS, "similarity")


def weighted_term_counts(weights: DataFrame) -> DataFrame:
    """``(corpus, doc_key, n)``: number of weighted terms per document."""
    return weights.groupBy("corpus", "doc_key").agg(F.count("*").alias("n"))


def check_ratio(k_ratio) -> None:
    if k_ratio is None or not (k_ratio >= 1):
        raise ValueError(f"length ratio K must be at least 1, got {k_ratio}")


def common_terms(pairs: DataFrame, weights: DataFrame) -> DataFrame:
    """Terms weighted in both documents of each pair, in code-point order."""
    a = weights.select("corpus", F.col("doc_key").alias("doc_a"), "term")
    b = weights.select("corpus", F.col("doc_key").alias("doc_b"), "term")
    shared = pairs.select(*PAIR_KEYS).join(a, ["corpus", "doc_a"]).join(b, ["corpus", "doc_b", "term"])
    return (shared.groupBy(*PAIR_KEYS).agg(F.array_sort(F.collect_list("term")).alias("terms")))


def jaccard(left: DataFrame, right: DataFrame, corpora: DataFrame) -> DataFrame:
    """``(corpus, both, either, jaccard)`` of two pair sets (similarity ignored)."""
    lft = left.select(*PAIR_KEYS).distinct().withColumn("_l", F.lit(1))
    rgt = right.select(*PAIR_KEYS).distinct().withColumn("_r", F.lit(1))
    both = lft.join(rgt, PAIR_KEYS, "full")
    counts = both.groupBy("corpus").agg(
        F.count(F.when(F.col("_l").isNotNull() & F.col("_r").isNotNull(), 1)).alias("both"),
        F.count("*").alias("either"))
    out = corpora.join(counts, "corpus", "left").select(
        "corpus", F.coalesce("both", F.lit(0)).cast("long").alias("both"),
        F.coalesce("either", F.lit(0)).cast("long").alias("either"))
    return out.withColumn("jaccard", F.when(F.col("either") > 0, F.col("both") / F.col("either")))


# -- random projection ------------------------------------------------------

def check_eps(eps: float) -> None:
    if eps is None or not (0.0 < eps < 1.0):
        raise ValueError(f"eps must lie in (0, 1), got {eps}")


def jl_dim(sizes: DataFrame, eps: float) -> DataFrame:
    """``(corpus, n, eps, dim)``: floor(4 ln n / (eps^2 / 2 - eps^3 / 3))."""
    check_eps(eps)
    denom = eps ** 2 / 2 - eps ** 3 / 3
    return sizes.select("corpus", F.col("n").cast("long"), F.lit(float(eps)).alias("eps"),
                        F.floor(4 * F.log(F.col("n")) / denom).cast("long").alias("dim"))


def projection_entries(seed: int, per_term: int) -> Column:
    """Where column ``term`` has its entries in a sparse random matrix of ``dim`` components.

    Each term gets ``per_term`` entries at components and signs drawn from a
    seeded hash of (term, i, seed), each worth +-1/sqrt(per_term), so every
    column has unit length and the projection preserves squared lengths in
    expectation.  A negative entry at component c is given as -1 - c.
    """
    def entry(i: int) -> Column:
        comp = F.pmod(F.xxhash64("term", F.lit(i), F.lit(seed)), F.col("dim")).cast("int")
        return F.when(F.xxhash64("term", F.lit(i), F.lit(seed + 1)) % 2 == 0, comp).otherwise(-1 - comp)

    return F.when(F.col("dim") > 0, F.array(*[entry(i) for i in range(per_term)])).otherwise(F.array().cast("array<int>"))


def _add_entries(scale: float):
    """Sum the weighted entries of each document's terms; columns: corpus, doc_key, dim, weights, entries."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), COMPARED_ROWS):
                docs = batch.slice(first, COMPARED_ROWS)
                dims, weights, terms = docs.column(2).to_numpy(), docs.column(3), pc.list_flatten(docs.column(4))
                ends = np.concatenate([[0], np.cumsum(dims)])
                per_term = pc.list_value_length(terms).to_numpy()
                starts = np.repeat(np.repeat(ends[:-1], pc.list_value_length(weights).to_numpy()), per_term)
                values = np.repeat(pc.list_flatten(weights).to_numpy() * scale, per_term)
                entries = pc.list_flatten(terms).to_numpy()
                negative = entries < 0
                sums = np.bincount(starts + np.where(negative, -1 - entries, entries), np.where(negative, -values, values), ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [docs.column(0), docs.column(1), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(sums, pa.float64()))],
                    names=["corpus", "doc_key", "vec"])

    return task


def random_projection(weights: DataFrame, dims: DataFrame, seed: int = 0,
                      per_term: int = 8) -> DataFrame:
    """``(corpus, doc_key, vec)``: each document's vector projected to its corpus's dim.

    The entries of a term follow from the term alone, so they are added up document by document,
    without a row for each.  A corpus of one document has dimension 0, so its vector is empty.
    """
    postings = with_group_facts(weights.select("corpus", "doc_key", "term", "weight"), dims.select("corpus", "dim"), ["corpus"], "doc_key")
    docs = (postings.select("corpus", "doc_key", "dim", F.struct("weight", projection_entries(seed, per_term).alias("entries")).alias("_t"))
            .groupBy("corpus", "doc_key").agg(F.first("dim").alias("dim"), F.collect_list("_t").alias("_t")))
    return (docs.select("corpus", "doc_key", "dim", F.col("_t.weight").alias("weights"), F.col("_t.entries").alias("entries"))
            .mapInArrow(_add_entries(1.0 / math.sqrt(per_term)), "corpus string, doc_key string, vec array<double>"))


def _block_pair_scores(t: float):
    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        left = pdf[pdf["_side"] == 0]
        right = pdf[pdf["_side"] == 1]
        if left.empty or right.empty:
            return pd.DataFrame({"corpus": [], "doc_a": [], "doc_b": [], "similarity": []})
        lm = np.vstack(left["vec"].to_numpy())
        rm = np.vstack(right["vec"].to_numpy())
        lm = lm / np.maximum(np.linalg.norm(lm, axis=1, keepdims=True), 1e-300)
        rm = rm / np.maximum(np.linalg.norm(rm, axis=1, keepdims=True), 1e-300)
        lk, rk = left["doc_key"].to_numpy(), right["doc_key"].to_numpy()
        same = pdf["_bi"].iloc[0] == pdf["_bj"].iloc[0]
        found = []
        for first in range(0, len(lm), COMPARED_ROWS):
            sims = lm[first:first + COMPARED_ROWS] @ rm.T
            li, ri = np.nonzero(sims > t)
            a, b, s = lk[first + li], rk[ri], sims[li, ri]
            # Within a block every pair comes up in both orders.
            keep = a < b if same else a != b
            found.append((a[keep], b[keep], s[keep]))
        a, b, s = (np.concatenate(c) for c in zip(*found))
        return pd.DataFrame({"corpus": pdf["corpus"].iloc[0], "doc_a": np.where(a < b, a, b),
                             "doc_b": np.where(a < b, b, a), "similarity": s})
    return score


def projected_pairs(vectors: DataFrame, t: float, blocks: int) -> DataFrame:
    """Pairs whose cosine between projected vectors exceeds t.

    Documents are hashed into ``blocks`` blocks; block pair (i, j), i <= j, is
    one group holding the vectors of both blocks, scored with one matrix
    product.  Each vector is copied blocks + 1 times and no group holds more
    than two blocks, so the quadratic work is spread evenly.
    """
    check_threshold(t)
    blocks = max(1, int(blocks))
    v = vectors.withColumn("_b", F.pmod(F.xxhash64("doc_key"), F.lit(blocks)).cast("int"))
    left = v.select("corpus", "doc_key", "vec", F.col("_b").alias("_bi"),
                    F.explode(F.sequence(F.col("_b"), F.lit(blocks - 1))).alias("_bj"),
                    F.lit(0).alias("_side"))
    right = v.select("corpus", "doc_key", "vec",
                     F.explode(F.sequence(F.lit(0), F.col("_b"))).alias("_bi"),
                     F.col("_b").alias("_bj"), F.lit(1).alias("_side"))
    both = left.unionByName(right)
    return both.groupBy("corpus", "_bi", "_bj").applyInPandas(
        _block_pair_scores(t), "corpus string, doc_a string, doc_b string, similarity double")
