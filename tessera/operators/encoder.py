"""Dense vectors of texts from a table of word pieces and their weights.

A word is taken apart from left to right into the longest pieces of the
vocabulary; pieces that continue a word start with ``##``.  A text's vector is the
sum of its pieces' weights, scaled to unit length, so that the dot product of two
vectors is their cosine.  Every text is encoded where it lies: no row is shuffled.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks carry the code of this module, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The vocabulary is sent to every task, so its size is checked.
MAX_PIECES = 1_000_000
#: Words whose vectors a task remembers.
CACHED_WORDS = 100_000
_CONTINUES = "##"
_WORD = re.compile(r"[^\W_]+")


class TextEncoder:
    """Encodes texts with the given pieces; row i of ``weights`` belongs to ``pieces[i]``."""

    def __init__(self, pieces: list[str], weights: np.ndarray):
        self.row = {piece: i for i, piece in enumerate(pieces)}
        self.weights = weights.astype(np.float64)
        self.longest = max((len(p.removeprefix(_CONTINUES)) for p in pieces), default=0)
        self.known: dict[str, np.ndarray | None] = {}

    def split(self, word: str) -> list[str] | None:
        """The pieces of a word, or None where the vocabulary can't make it up."""
        found, start = [], 0
        while start < len(word):
            mark = _CONTINUES if start else ""
            for end in range(min(len(word), start + self.longest), start, -1):
                if mark + word[start:end] in self.row:
                    break
            else:
                return None
            found.append(mark + word[start:end])
            start = end
        return found

    def word_vector(self, word: str) -> np.ndarray | None:
        if word not in self.known:
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            pieces = self.split(word)
            self.known[word] = None if pieces is None else self.weights[[self.row[p] for p in pieces]].sum(axis=0)
        return self.known[word]

    def encode(self, text: str) -> np.ndarray | None:
        """The unit vector of a text, or None where it has no word that can be encoded."""
        total = np.zeros(self.weights.shape[1])
        for word in _WORD.finditer(unicodedata.normalize("NFC", text).lower()):
            vector = self.word_vector(word.group())
            if vector is not None:
                total += vector
        length = np.linalg.norm(total)
        return (total / length).astype(np.float32) if length else None


def encode_texts(items: DataFrame, pieces: DataFrame, body: str = "body", out: str = "vec") -> DataFrame:
    """``items`` with the vector of each text as ``out`` (array<float>).

    ``pieces`` is a table ``(piece, vec)`` of at most ``MAX_PIECES`` rows.  Words that it
    can't make up are left out; texts without any other word get a null vector.
    """
    rows = pieces.select("piece", "vec").limit(MAX_PIECES + 1).toPandas()
    if not 0 < len(rows) <= MAX_PIECES:
        raise ValueError(f"the encoder needs between 1 and {MAX_PIECES} pieces")
    names, weights = rows["piece"].tolist(), np.array(rows["vec"].tolist(), np.float32)

    @F.pandas_udf("array<float>")
    def vectors(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = TextEncoder(names, weights)
        for texts in batches:
            yield pd.Series([encoder.encode(text) for text in texts.fillna("")], dtype=object)

    return items.withColumn(out, vectors(body))
