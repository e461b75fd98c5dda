"""Pack token sequences of fixed length by sum-of-squares placement.

The pieces of a group are placed longest first.  Of the open sequences that have
room, a piece goes to one whose choice leaves the sum, over all residual gaps, of
the squared number of open sequences with that gap smallest; so gaps stay varied
and later pieces find a fit.  A new sequence is opened only where none has room.
"""

from __future__ import annotations

import base64
import json
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.arrow_map import annotate

CAPACITY = 2048
END_ID = 0
#: Pieces packed together in one task; each group leaves about one sequence unfilled.
GROUP_PIECES = 20_000
#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Longer white-space runs are encoded apart: the pattern would go back over them step by step
#: and run out of stack.
LONG_BLANK = 100_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks from a file of ``base64-token rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def read_special_tokens(path: str) -> dict[str, int]:
    """Ids of the tokens that a tokenizer's JSON file adds to its vocabulary, such as an end-of-text mark."""
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def split_long_blanks(text: str) -> list[str]:
    """The text cut around white-space runs over ``LONG_BLANK``, only where tokens end anyway.

    Before another character, the last one of a run belongs to what follows.
    """
    if len(text) <= LONG_BLANK:
        return [text]
    parts, at = [], 0
    for run in regex.finditer(rf"\p{{White_Space}}{{{LONG_BLANK},}}+", text):
        end = run.end() - (run.end() < len(text))
        parts += [text[at:run.start()], text[run.start():end]]
        at = end
    return [*parts, text[at:]]


def tokenize(docs: DataFrame, ranks: dict[bytes, int], special_tokens: dict[str, int], text_col: str = "text", capacity: int = CAPACITY,
             keep: list[str] | None = None) -> DataFrame:
    """One row per piece of each text: ``piece``, ``start``, ``length`` and ``ids``.

    A text is its token ids and one closing id 0; a null text is the closing id
    alone.  Texts over ``capacity`` are cut so that only the first piece is shorter.
    ``ids`` holds little-endian unsigned 32-bit integers.  Each of ``special_tokens``
    is one token wherever its string occurs; the text on either side is encoded apart.
    """
    def compute():
        import tiktoken
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

        # Of special tokens that start at the same place, the longest counts.
        names = "|".join(map(regex.escape, sorted(special_tokens, key=len, reverse=True)))
        special = regex.compile(f"({names})") if names else None

        def ids_of(text: str) -> Iterator[int]:
            # Special tokens are every second span, long runs every second part.
            for k, span in enumerate(special.split(text) if special else [text]):
                if k % 2:
                    yield special_tokens[span]
                    continue
                for i, part in enumerate(split_long_blanks(span)):
                    yield from (blanks if i % 2 else encoding).encode_ordinary(part)

        def value_of(text: bytes) -> tuple:
            ids = np.array([*ids_of(text.decode("utf-8", "replace")), END_ID], "<u4")
            cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
            return ([{"piece": i, "start": a, "length": b - a, "ids": ids[a:b].tobytes()}
                     for i, (a, b) in enumerate(zip(cuts, cuts[1:]))],)

        return value_of

    kept = [c for c in (docs.columns if keep is None else keep)
            if c.lower() not in ("piece", "start", "length", "ids")]
    pieces = annotate(docs, text_col, "pieces_of_text array<struct<piece:int,start:long,length:long,ids:binary>>",
                      compute, keep=kept)
    return pieces.select(*[f"`{c}`" for c in kept], F.inline("pieces_of_text"))


def place(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, by sum of squares, longest first."""
    open_with = np.zeros(capacity + 1, np.int64)
    by_gap: dict[int, list[int]] = defaultdict(list)
    sequence, offset, opened = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for item in np.argsort(-lengths, kind="stable"):
        size = int(lengths[item])
        before, after = open_with[size:capacity], open_with[:capacity - size]
        gap = capacity
        if before.any():
            growth = 2 * (after - before) + 2
            growth[0] = 1 - 2 * before[0]  # a full sequence is no longer open
            growth[before == 0] = np.iinfo(np.int64).max
            gap = size + int(growth.argmin())
        if gap < capacity:
            chosen = by_gap[gap].pop()
            open_with[gap] -= 1
        else:
            chosen, opened = opened, opened + 1
        sequence[item], offset[item] = chosen, capacity - gap
        if gap > size:
            by_gap[gap - size].append(chosen)
            open_with[gap - size] += 1
    return sequence, offset


def pack(pieces: DataFrame, groups: int, length_col: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; each sequence is gapless from 0.

    Rows are dealt evenly to ``groups`` groups, which are packed apart.  Lengths lie
    between 1 and ``capacity``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    fields = pieces.schema.fields
    schema = T.StructType([*fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    length_at = pieces.columns.index(length_col)

    def task(key, table):
        lengths = table.column(length_at + 1).to_numpy()
        sequence, offset = place(lengths, capacity)
        return pa.table([*table.columns[1:], pa.array((key[0].as_py() << 32) + sequence), pa.array(offset)],
                        names=[*table.column_names[1:], "sequence_id", "offset"])

    group = F.pmod(F.monotonically_increasing_id(), F.lit(groups)).alias("packing_group")
    return (pieces.select(group, *[f"`{c}`" for c in pieces.columns])
            .groupBy("packing_group").applyInArrow(task, schema))


def group_count(docs: DataFrame, text_col: str = "text", capacity: int = CAPACITY) -> int:
    """Groups needed so that none holds much over ``GROUP_PIECES`` pieces; a token has at least one byte."""
    rows, size = docs.agg(F.count("*"), F.sum(F.octet_length(text_col))).first()
    return max(1, math.ceil((rows + (size or 0) / capacity) / GROUP_PIECES))


def pack_documents(docs: DataFrame, ranks: dict[bytes, int], special_tokens: dict[str, int], text_col: str = "text",
                   capacity: int = CAPACITY, keep: list[str] | None = None) -> DataFrame:
    """Tokenized pieces of all texts with their ids and their places in full-length sequences."""
    return pack(tokenize(docs, ranks, special_tokens, text_col, capacity, keep),
                group_count(docs, text_col, capacity), capacity=capacity)
