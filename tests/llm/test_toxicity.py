import random

import numpy as np
from corpora import documents, odd_documents, prose

from tessera.llm.toxicity import fit_chain, predict_toxicity, train_toxicity

# Mild words stand in for insults.
INSULTS = ["nincompoop", "scoundrel", "blockhead", "rascal"]


def labelled(spark, n=600):
    rng, texts, labels = random.Random(5), [], []
    for i in range(n):
        rude = i % 6 == 0
        words = prose(rng.randrange(20, 120), i).split()
        for _ in range(2 * rude):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        threat = rude and i % 12 == 0
        texts.append(" ".join(words) + (" Beware!" if threat else ""))
        labels.append((i, int(rude), int(threat)))
    return documents(spark, texts), spark.createDataFrame(labels, "doc_id long, insult int, threat int")


def test_held_out_accuracy(spark):
    docs, labels = labelled(spark)
    chain = train_toxicity(docs, labels.filter("doc_id % 5 != 0"), ["insult", "threat"])
    held = predict_toxicity(docs, chain).join(labels, "doc_id").filter("doc_id % 5 = 0").collect()
    assert np.mean([(r["p_insult"] > 0.5) == r["insult"] for r in held]) > 0.97
    assert np.mean([(r["p_threat"] > 0.5) == r["threat"] for r in held]) > 0.95


def test_later_models_see_earlier_categories():
    rng = np.random.default_rng(0)
    seen = rng.integers(0, 2, (400, 2)).astype(float)
    labels = np.column_stack([seen[:, 0], seen[:, 0]])
    chain = fit_chain(["a", "b"], [b"x", b"y"], seen, labels, np.arange(400) % 4)
    assert [len(w) for w in chain.weights] == [3, 4] and chain.weights[1][3] > 1


def test_odd_rows_and_labels(spark):
    docs, labels = odd_documents(spark), spark.createDataFrame(
        [(14, 1, 0), (15, None, 1), (None, 1, 1), (3, 0, 0), (3, 0, 0)], "doc_id long, insult int, threat int")
    for chosen in (labels, labels.limit(0)):
        found = predict_toxicity(docs, train_toxicity(docs, chosen, ["insult", "threat"])).collect()
        assert len(found) == docs.count() and all(0 <= r["p_threat"] <= 1 for r in found)
