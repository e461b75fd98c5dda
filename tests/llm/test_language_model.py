import math
from collections import Counter

import numpy as np
import pytest
from corpora import documents, odd_documents, prose
from pyspark.sql import functions as F

from tessera.llm.language_model import CONTEXT_WEIGHT, BackoffAutomaton, Ngrams, score_texts


def tokens_of(text):
    return (text or "").encode().lower().split() + [None]


def brute_force(rows, order):
    """Scores by the recursive definition, from plain counts of all n-grams."""
    train = [tokens_of(t) for t, trained in rows if trained]
    grams = Counter(tuple(t[i:i + n]) for t in train for n in range(1, order + 1) for i in range(len(t) - n + 1))
    total, types = sum(map(len, train)), len({w for t in train for w in t})
    base = lambda w: (grams[(w,)] + 1) / (total + types + 1)

    def probability(context, word):
        if not context:
            return base(word)
        shorter = probability(context[1:], word)
        if not grams[context]:
            return shorter
        return CONTEXT_WEIGHT * grams[(*context, word)] / grams[context] + (1 - CONTEXT_WEIGHT) * shorter

    for text, trained in rows:
        words = tokens_of(text)
        yield (not trained, len(words), sum(grams[(w,)] > 0 for w in words), total, sum(math.log10(base(w)) for w in words),
               sum(math.log10(probability(tuple(words[max(0, i - order + 1):i]), w)) for i, w in enumerate(words)))


@pytest.mark.parametrize("order,batch_tokens", [(1, 1 << 20), (2, 1 << 20), (2, 700), (3, 700)])
def test_equals_recursive_definition(spark, order, batch_tokens):
    docs = odd_documents(spark).withColumn("text", F.substring("text", 1, 9000))
    docs = docs.withColumn("place", F.monotonically_increasing_id()).repartition(3, "text")
    found = score_texts(docs, F.col("place") % 5 != 2, "place", order=order, batch_tokens=batch_tokens).collect()
    rows = docs.select("place", "text").collect()
    want = dict(zip([r["place"] for r in rows], brute_force([(r["text"], r["place"] % 5 != 2) for r in rows], order)))
    assert len(found) == len(rows)
    for r in found:
        assert tuple(r)[1:5] == want[r["place"]][:4]
        assert tuple(r)[5:] == pytest.approx(want[r["place"]][4:])


def test_context_helps_on_held_out_texts(spark):
    phrases = [prose(12, s) for s in range(40)]
    texts = [" ".join(phrases[(i * k) % 40] for k in range(1, 20)) for i in range(1, 60)]
    scores = score_texts(documents(spark, texts), F.col("doc_id") % 4 != 0).filter("held_out")
    model, base = scores.agg(F.sum("score"), F.sum("base_score")).first()
    assert model > 0.95 * base


def test_empty_corpora(spark):
    docs = documents(spark, ["a b", None])
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
    rows = score_texts(docs, F.lit(None).cast("boolean")).collect()
    assert [(r["held_out"], r["n_known"], r["train_tokens"], r["score"]) for r in rows] == [(True, 0, 0, 0.0)] * 2


def test_two_words_of_context_count(spark):
    # After "b" alone, "c" and "d" are equally likely; the word before tells which one comes.
    texts = ["a b c", "x b d"] * 20 + ["a b c", "a b d"]
    rows = {r["doc_id"]: r["score"] for r in score_texts(documents(spark, texts), F.col("doc_id") < 40).collect()}
    assert rows[40] > rows[41] + 0.1


def test_small_automata_give_the_same_scores(spark):
    docs = documents(spark, [prose(300, s % 7) for s in range(30)]).coalesce(1)
    scores = [{r["doc_id"]: tuple(r) for r in score_texts(docs, F.col("doc_id") % 4 != 0, automaton_tokens=n).collect()}
              for n in (1, 1000, 1 << 20)]
    assert len(scores[0]) == 30 and scores[0] == scores[1] == scores[2]


def test_automaton_has_only_arcs_that_a_text_takes():
    ids = np.array([1, 2, 3, 1, 2, 3, 0], "<u4")
    grams = Ngrams(ids, np.arange(1, 5, dtype="<u8") << np.uint64(40), [{"length": 7, "skip": 0, "train": True}], 3)
    automaton = BackoffAutomaton(grams, [grams.trained(n).astype(float) for n in (1, 2, 3)], ids, 4, 7, 4, CONTEXT_WEIGHT)
    # One word and one pair begin the text; the other places have a triple each, of which one comes twice.
    assert len(automaton.arcs) == 1 + 1 + 4
