"""Toxicity categories by a classifier chain.

Categories are predicted one after the other by linear models over the words of
a text.  Each model also sees the probabilities of the categories before it.  In
training those come from models that never saw the row (out-of-fold
predictions), so a later model learns from probabilities as uncertain as those
it meets in use.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrow_map import annotate
from tessera.session import ensure_checkpoint_dir

#: Labelled rows that a chain is fitted on, at most, and the words it looks at.
SAMPLE_ROWS = 10_000
N_WORDS = 256
FOLDS = 4
MIN_ROWS_WITH_WORD = 3
#: How many standard errors a word's share must differ between a category's classes.
MIN_DEVIATION = 5.0
RIDGE = 1.0

_PUNCTUATION = b".,;:!?\"'()[]"


def distinct_words(text: bytes) -> set[bytes]:
    """Lower-cased words split at white space, without punctuation marks."""
    return set(text.lower().translate(None, _PUNCTUATION).split())


@dataclass
class Chain:
    """``weights[k]``: bias, one weight per word, one per category before ``k``."""

    categories: list[str]
    words: list[bytes]
    weights: list[np.ndarray]

    def predict(self, seen: np.ndarray) -> np.ndarray:
        """Probabilities, a column per category, from rows of 0/1 word columns."""
        known = np.hstack([np.ones((len(seen), 1)), seen])
        for weights in self.weights:
            known = np.hstack([known, _sigmoid(known @ weights)[:, None]])
        return known[:, 1 + seen.shape[1]:]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_linear(x: np.ndarray, y: np.ndarray, ridge: float = RIDGE, steps: int = 12) -> np.ndarray:
    """Logistic regression with an L2 penalty by Newton steps; column 0 is the unpenalised bias."""
    weights = np.zeros(x.shape[1])
    weights[0] = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    if len(set(y)) < 2:
        return weights
    penalty = np.full(x.shape[1], ridge)
    penalty[0] = 1e-6
    for _ in range(steps):
        p = _sigmoid(x @ weights)
        slope = x.T @ (p - y) + penalty * weights
        curve = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def fit_chain(categories: list[str], words: list[bytes], seen: np.ndarray, labels: np.ndarray,
              fold: np.ndarray) -> Chain:
    """Fit the models in order; ``fold`` says which rows are predicted together."""
    known, weights = np.hstack([np.ones((len(seen), 1)), seen]), []
    for k in range(len(categories)):
        y = labels[:, k].astype(float)
        out_of_fold = np.zeros(len(y))
        for f in set(fold.tolist()):
            held = fold == f
            out_of_fold[held] = _sigmoid(known[held] @ fit_linear(known[~held], y[~held]))
        weights.append(fit_linear(known, y))
        known = np.hstack([known, out_of_fold[:, None]])
    return Chain(categories, words, weights)


def train_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str], id_col: str = "doc_id",
                   text_col: str = "text", sample_rows: int = SAMPLE_ROWS, n_words: int = N_WORDS) -> Chain:
    """Fit a chain on at most ``sample_rows`` labelled rows, chosen by the hash of their id.

    ``labels`` has ``id_col`` and a 0/1 column per category, in the order of the
    chain; rows with a null in any of them are left out.  Of documents that share an id, one is
    learnt from, so the sample is bounded.  Equal texts share a fold.
    The words are those whose share of rows differs most clearly between a
    category's two classes; words that differ by chance would drown the telling ones
    in long texts.  A category with a single class gets a constant model.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    chosen = (labels.select(id_col, *[F.col(c).cast("int").alias(f"y{i}") for i, c in enumerate(categories)])
              .dropna().dropDuplicates([id_col]).orderBy(F.xxhash64(id_col), id_col).limit(sample_rows))
    ys = [f"y{i}" for i in range(len(categories))]
    rows = (docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col)
            .groupBy(id_col, *ys).agg(F.min("text").alias("text")))
    rows = annotate(rows.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(FOLDS))), "text",
                    "words array<binary>", lambda: lambda text: (sorted(distinct_words(text)),),
                    keep=["fold", *ys]).checkpoint()
    sums = rows.agg(F.count("*"), *[F.sum(y) for y in ys]).first()
    total, positives = sums[0], [s or 0 for s in sums[1:]]
    n, share = F.count("*"), F.count("*") / max(1, total)
    gaps = [F.abs(F.sum(y) / max(1, p) - (n - F.sum(y)) / max(1, total - p))
            / F.sqrt(share * (1 - share) * (1 / max(1, p) + 1 / max(1, total - p)) + 1e-12)
            for y, p in zip(ys, positives)]
    telling = (rows.select(F.explode("words").alias("word"), *ys).groupBy("word")
               .agg(n.alias("n"), F.array_max(F.array(*gaps)).alias("gap"))
               .filter((F.col("n") >= MIN_ROWS_WITH_WORD) & (F.col("gap") >= MIN_DEVIATION))
               .orderBy(F.desc("gap"), "word").limit(n_words))
    words = [bytes(r["word"]) for r in telling.collect()]
    place = {w: i for i, w in enumerate(words)}
    # The driver gets the places of the chosen words only: a few numbers per sampled row.
    found = annotate(rows.withColumn("text", F.array_join(F.transform("words", lambda w: w.cast("string")), " ")),
                     "text", "places array<int>",
                     lambda: lambda text: ([place[w] for w in text.split() if w in place],), keep=["fold", *ys])
    sample = found.collect()
    seen = np.zeros((len(sample), len(words)))
    for i, row in enumerate(sample):
        seen[i, row["places"]] = 1
    return fit_chain(categories, words, seen, np.array([[r[y] for y in ys] for r in sample]).reshape(-1, len(ys)),
                     np.array([r["fold"] for r in sample]))


def predict_toxicity(docs: DataFrame, chain: Chain, text_col: str = "text",
                     keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a probability ``p_<category>`` per category; a null text has no words."""
    def compute():
        place = {w: i for i, w in enumerate(chain.words)}

        def value_of(text: bytes) -> tuple:
            seen = np.zeros((1, len(place)))
            seen[0, [place[w] for w in distinct_words(text) if w in place]] = 1
            return tuple(chain.predict(seen)[0].tolist())

        return value_of

    return annotate(docs, text_col, ", ".join(f"`p_{c}` double" for c in chain.categories), compute, keep=keep)
