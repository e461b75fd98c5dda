"""Count the tokens of texts under a byte-level BPE vocabulary.

The words of many texts are laid end to end in one array of symbols, with the
number of the word that each symbol belongs to.  In every round each word merges its
pair of lowest rank, all words at once; words without a mergeable pair leave.
What is left of a word are its tokens.  No token is ever built, only counted.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.packing import read_special_tokens

#: Characters of text whose words are merged together, and words whose counts a task remembers, about.
BATCH_CHARS = 4_000_000
KNOWN_WORDS = 500_000
_NO_RANK = np.iinfo(np.int32).max


@dataclass
class Vocabulary:
    """What counting needs of a tokenizer file.

    ``pairs`` (left id * 2**32 + right id) is sorted; ``ranks`` and ``results`` go with it.
    ``joins[x, y]`` tells whether any merge crosses from byte x to byte y.
    """

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray
    joins: np.ndarray
    unknown_characters: frozenset[str]
    special_tokens: list[str]


def _byte_characters() -> list[str]:
    """The character that stands for each byte in the file: itself where printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def _unknown_characters(tokenizer) -> frozenset[str]:
    """Letters and digits of ``regex``, whose Unicode tables are newer, that the tokenizer takes for other signs."""
    every, unknown = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)])), set()
    for kind, neighbour in (("L", "a"), ("N", "1")):
        found = regex.findall(rf"\p{{{kind}}}", every)
        words = tokenizer.pre_tokenizer.pre_tokenize_str("".join(neighbour + c for c in found))
        starts = {start for _, (start, _) in words}
        unknown |= {c for i, c in enumerate(found) if 2 * i + 1 in starts}
    return frozenset(unknown)


def _word_pattern(letter: str = r"\p{L}", digit: str = r"\p{N}") -> regex.Pattern:
    """How texts are cut into words before merging."""
    return regex.compile(rf" ?{letter}+| ?{digit}+|'(?:[stmd]|re|ve|ll)| ?[^\s{letter}{digit}]+|\s+(?!\S)|\s+", regex.V1)


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE tokenizer from its JSON file."""
    from tokenizers import Tokenizer
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    ids, characters = model["vocab"], _byte_characters()
    byte_of = {c: b for b, c in enumerate(characters)}
    merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    pairs = np.array([(ids[a] << 32) + ids[b] for a, b in merges], np.int64)
    order = np.argsort(pairs)
    joins = np.zeros((256, 256), bool)
    joins[[byte_of[a[-1]] for a, _ in merges], [byte_of[b[0]] for _, b in merges]] = True
    return Vocabulary(np.array([ids[c] for c in characters], np.int64), pairs[order], order.astype(np.int32),
                      np.array([ids[a + b] for a, b in merges], np.int64)[order], joins,
                      _unknown_characters(Tokenizer.from_file(path)),
                      sorted(read_special_tokens(path), key=len, reverse=True))


def merged_lengths(words: list[bytes], vocabulary: Vocabulary) -> np.ndarray:
    """How many tokens each non-empty word consists of."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    text = np.frombuffer(b"".join(words), np.uint8)
    # A new sequence starts with each word, and wherever no merge can cross two bytes: long
    # words so fall into short parts.
    first = np.ones(len(text), bool)
    first[1:] = ~vocabulary.joins[text[:-1], text[1:]]
    first[np.cumsum(sizes)[:-1]] = True
    word_of = np.repeat(np.arange(len(words)), sizes)[first]
    part = np.cumsum(first) - 1
    symbols = vocabulary.byte_ids[text]
    tokens = np.zeros(len(words), np.int64)
    while len(symbols):
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        pair = (symbols[:-1] << 32) + symbols[1:]
        at = np.minimum(np.searchsorted(vocabulary.pairs, pair), len(vocabulary.pairs) - 1)
        rank = np.full(len(symbols), _NO_RANK, np.int32)
        rank[:-1] = np.where((vocabulary.pairs[at] == pair) & (part[:-1] == part[1:]), vocabulary.ranks[at], _NO_RANK)
        lowest = np.minimum.reduceat(rank, starts)
        lengths = np.diff(starts, append=len(symbols))
        done = lowest == _NO_RANK
        tokens += np.bincount(word_of[part[starts[done]]], lengths[done], len(words)).astype(np.int64)
        merge = (rank == np.repeat(lowest, lengths)) & (rank != _NO_RANK)
        if (merge[1:] & merge[:-1]).any():
            # Equal symbols in a row pair up from the left.
            place = np.arange(len(merge))
            merge &= (place - np.maximum.accumulate(np.where(merge, -1, place))) % 2 == 1
        left = np.flatnonzero(merge)
        symbols[left] = vocabulary.results[at[left]]
        stay = np.repeat(~done, lengths)
        stay[left + 1] = False
        symbols, part = symbols[stay], part[stay]
    return tokens


def _blocks(text: str) -> Iterator[str]:
    """The text in blocks of about ``BATCH_CHARS``, cut where a word ends anyway: before white space."""
    at = 0
    while len(text) - at > BATCH_CHARS and (end := regex.compile(r"\S(?=\s)").search(text, at + BATCH_CHARS)):
        yield text[at:end.end()]
        at = end.end()
    yield text[at:]


class TokenCounter:
    """Counts tokens of texts and remembers the counts of words seen before."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words = _word_pattern()
        unknown = "".join(map(regex.escape, sorted(vocabulary.unknown_characters)))
        self.words_beside_unknown = _word_pattern(rf"[\p{{L}}--[{unknown}]]", rf"[\p{{N}}--[{unknown}]]") if unknown else self.words
        names = "|".join(map(regex.escape, vocabulary.special_tokens))
        self.special = regex.compile(names) if names else None
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        totals, waiting, size = [0] * len(texts), [], 0
        for i, text in enumerate(texts):
            spans = self.special.split(text) if self.special else [text]
            totals[i] += len(spans) - 1  # each special token between the spans is one token
            for span in spans:
                for block in _blocks(span):
                    usual = self.vocabulary.unknown_characters.isdisjoint(block)
                    waiting.append((i, (self.words if usual else self.words_beside_unknown).findall(block)))
                    size += len(block)
                    if size > BATCH_CHARS:
                        self._add(totals, waiting)
                        waiting, size = [], 0
        self._add(totals, waiting)
        return totals

    def _add(self, totals: list[int], waiting: list[tuple[int, list[str]]]) -> None:
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        new = list(set().union(*(words for _, words in waiting)) - self.known.keys())
        if new:
            self.known.update(zip(new, merged_lengths([w.encode() for w in new], self.vocabulary).tolist()))
        for i, words in waiting:
            totals[i] += sum(map(self.known.__getitem__, words))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text.

    Null and empty texts have 0 of both.  Each special token of the vocabulary is one
    token wherever its string occurs.  ``keep`` names the columns to return, all by
    default; columns named like a new one are replaced.
    """
    new = T.StructType.fromDDL("n_bytes long, n_tokens long")
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in ("n_bytes", "n_tokens")]
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    source = docs.select(*[f"`{c}`" for c in kept], F.octet_length(text).cast("long").alias("n_bytes"),
                         text.cast("binary").alias("text_to_count"))

    def task(batches):
        counter = TokenCounter(vocabulary)
        for batch in batches:
            texts = [t.as_py().decode("utf-8", "replace") for t in batch.column(len(kept) + 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(counter.count(texts), pa.int64())],
                                             names=[*batch.schema.names[:-1], "n_tokens"])

    return source.mapInArrow(task, T.StructType([*source.schema.fields[:-2], *new.fields]))
