"""Small inputs made up for the tests; passages, credentials and pages in them are invented."""

from __future__ import annotations

import random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone amber quiet lantern meadow copper violet thunder maple ocean cradle über straße ñandú 東京".split()


def prose(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + ("." if i % 9 == 8 else "") for i in range(n)) + "."


def odd_texts() -> list[str | None]:
    """Null, empty, blank and very long texts, repeats, and texts of a few words."""
    long = prose(20_000, 1)
    return [None, "", " \t\n\x0b\x0c\r ", "one", "two words", "Three Small WORDS", "Three Small WORDS", long, long,
            "é", "a b c", "🙂 🙂 🙂 🙂 🙂", "x\x00y z", "line one\n\nline one\nline one\r\n", prose(60, 2), prose(60, 2)]


def documents(spark, texts, sources=None):
    rows = [(i, t, "en", sources[i] if sources else f"site{i % 3}", None if t is None else len(t))
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)


def odd_documents(spark):
    """``odd_texts`` with, on top, null columns, a repeated row and a repeated id."""
    texts = odd_texts()
    extra = [(None, prose(70, 3), None, None, None), (None, None, None, None, None),
             (14, texts[14], "en", "site2", len(texts[14])), (3, prose(80, 4), "de", "site0", 5)]
    return documents(spark, texts).union(spark.createDataFrame(extra, DOCUMENT_SCHEMA))
