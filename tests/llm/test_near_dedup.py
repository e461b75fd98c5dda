import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from corpora import documents, odd_documents, odd_texts, prose

from tessera.llm.components import connected_components
from tessera.llm.near_dedup import drop_near_duplicates, fingerprint_links, near_duplicate_groups, simhash


def slow_simhash(text, size=3):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(nodes, linked):
    """Smallest member of each node's group, by repeated search."""
    root = {}
    for start in sorted(nodes):
        queue = [] if start in root else [start]
        while queue:
            node = queue.pop()
            if node not in root:
                root[node] = start
                queue += [other for other in nodes if other not in root and linked(node, other)]
    return root


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_simhash_equals_its_definition():
    for text in odd_texts()[:-2]:
        if len(text or "") < 5000:
            assert simhash((text or "").encode()) == signed(slow_simhash(text))


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_links_lose_no_group(spark, max_bits):
    rng = random.Random(3)
    values = {0, (1 << 64) - 1, 1 << 63, 3 << 62}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(14):  # chains and dense balls around a value
            values.add(value)
            for _ in range(rng.choice([1, 1, 2, 3])):
                value ^= 1 << rng.randrange(64)
    fps = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    roots = connected_components(fingerprint_links(fps, max_bits)).collect()
    found = {signed(v): signed(v) for v in values} | {r["node"]: r["root"] for r in roots}
    mask = (1 << 64) - 1
    want = slow_groups([signed(v) for v in values], lambda a, b: ((a ^ b) & mask).bit_count() <= max_bits)
    assert found == want


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(5, 5), (None, 3), (41, 40), (40, 41)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 40)}, 40: 40, 41: 40}


def variants():
    """Copies and near copies of invented texts: one word in 3,000 differs."""
    texts = []
    for seed in range(6):
        words = prose(3000, seed + 50).split()
        texts += [" ".join(words), " ".join(words)]
        for place in (10, 700, 2500):
            words[place] = "changed"
            texts.append(" ".join(words))
    return texts


def test_groups_equal_brute_force(spark):
    docs = odd_documents(spark).union(documents(spark, variants()).selectExpr("doc_id + 100", "text", "lang", "source", "n_chars"))
    rows = near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    prints = {r["fingerprint"] for r in rows}
    roots = slow_groups(prints, lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2)
    ids = defaultdict(list)
    for r in rows:
        ids[roots[r["fingerprint"]]].append(r["doc_id"])
    for r in rows:
        known = [i for i in ids[roots[r["fingerprint"]]] if i is not None]
        assert r["component_id"] == min(known, default=None)
    assert len(ids) < len(prints)


def test_one_row_of_each_group_stays(spark):
    docs = odd_documents(spark)
    prints = {r["fingerprint"] for r in near_duplicate_groups(docs).collect()}
    groups = len(set(slow_groups(prints, lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2).values()))
    stay = drop_near_duplicates(docs)
    assert stay.columns == docs.columns
    assert stay.count() == groups
    assert drop_near_duplicates(docs.limit(0)).count() == 0
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_counts_of_bits_bound_the_distance():
    rng = np.random.default_rng(1)
    a, b = (rng.integers(0, 2, (100, 16, 4)) for _ in range(2))
    assert (np.abs(a.sum(2) - b.sum(2)).sum(1) <= (a != b).sum((1, 2))).all()
