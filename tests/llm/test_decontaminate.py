import re

import pytest
from corpora import DOCUMENT_SCHEMA, odd_documents, odd_texts, prose
from pyspark.sql import functions as F

from tessera.llm.decontaminate import PassageSearch, find_test_passages, words_of

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def brute_force(text, items, window=10):
    words, hit, names = WORD.findall(lowered(text)), set(), set()
    for name, item in items:
        item_words = WORD.findall(lowered(item))
        size = min(window, len(item_words))
        windows = {tuple(item_words[i:i + size]) for i in range(len(item_words) - size + 1)} if size else ()
        for i in range(len(words)):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                names.add(name)
    return len(words), len(hit), sorted(n for n in names if n is not None)


def test_words_match_the_definition():
    for text in [*odd_texts(), "".join(map(chr, range(256))), "a_b-C9`{x}~\x7fé"]:
        assert [w.decode() for w in words_of((text or "").encode())] == WORD.findall(lowered(text))


@pytest.mark.parametrize("chars_per_pass", [10**6, 150])
def test_equals_brute_force(spark, chars_per_pass):
    passages = [prose(30, s) for s in range(5)]
    items = [("7", passages[0]), ("10", passages[1]), ("10", passages[1]), ("3", "ñandú STONE"), ("4", "maple"),
             (None, passages[2]), ("5", None), ("6", " .,"), ("8", passages[0] + " more")]
    inside = " ".join(passages[0].split()[4:19])
    docs = odd_documents(spark).union(spark.createDataFrame(
        [(100, f"Before {inside.upper()}, after", "en", "s", 1), (101, passages[1] + passages[2], "en", "s", 1),
         (102, " ".join(passages[3].split()[:9]), "en", "s", 1), (103, f"{inside} {inside}", "en", "s", 1)], DOCUMENT_SCHEMA))
    tests = spark.createDataFrame(items, "item_id string, text string")
    found = find_test_passages(docs, tests, chars_per_pass=chars_per_pass).collect()
    assert len(found) == docs.count()
    for row in found:
        n_hit = sum(s["end"] - s["start"] for s in row["hit_spans"])
        assert (row["n_words"], n_hit, row["hit_items"]) == brute_force(row["text"], items)


def test_without_tests_or_documents(spark):
    docs = odd_documents(spark)
    none = spark.createDataFrame([], "item_id string, text string")
    assert find_test_passages(docs, none).filter(F.size("hit_spans") > 0).count() == 0
    assert find_test_passages(docs.limit(0), none).count() == 0


def test_clashing_columns_are_replaced(spark):
    docs = spark.createDataFrame([(1, "a b", "mine")], "doc_id long, text string, N_Words string")
    tests = spark.createDataFrame([("1", "b")], "item_id string, text string")
    assert find_test_passages(docs, tests).columns == ["doc_id", "text", "n_words", "hit_spans", "hit_items"]


def test_unknown_blocks_are_jumped_over():
    search = PassageSearch([("1", prose(40, 1).encode())])
    (size, width, shifts, _), = search.tables
    assert (size, width) == (10, 3) and set(shifts.values()) <= set(range(8))
