"""Find passages of test sets in documents by Wu-Manber search over words.

A test text is cut into windows of consecutive words.  For the windows of one
length, a shift table tells for the block of words at the current end position
how far the search may jump without missing a window: blocks that no window
holds allow the longest jump, so most of a clean document is never looked at.
A block that ends a window selects a bucket by that suffix and the window's
first words, and the windows in it are compared word by word.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrow_map import annotate
from tessera.session import ensure_checkpoint_dir

WINDOW_WORDS = 10
BLOCK_WORDS = 3
#: Characters of test texts held by one search; more are searched in several passes.
TEST_CHARS_PER_PASS = 4_000_000

_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters (lower-cased), digits and non-ASCII characters."""
    return text.translate(_FOLD).split()


class PassageSearch:
    """Shift and bucket tables for the windows of ``(item, text)`` pairs."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int = WINDOW_WORDS,
                 block: int = BLOCK_WORDS):
        windows: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            words = words_of(text)
            size = min(window, len(words))
            for start in range(len(words) - size + 1 if size else 0):
                windows[size][tuple(words[start:start + size])].add(item)
        self.tables = []
        for size, found in windows.items():
            width = min(block, size)
            shifts: dict[tuple, int] = {}
            buckets: dict[tuple, list] = defaultdict(list)
            for words, names in found.items():
                for end in range(width, size + 1):
                    part = words[end - width:end]
                    shifts[part] = min(size - end, shifts.get(part, size))
                buckets[words[:width] + words[-width:]].append((list(words), names))
            self.tables.append((size, width, shifts, dict(buckets)))

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Merged word ranges inside any occurrence, and the items whose windows occur."""
        spans, names = [], set()
        for size, width, shifts, buckets in self.tables:
            farthest, end, last = size - width + 1, size, len(words)
            while end <= last:
                suffix = tuple(words[end - width:end])
                shift = shifts.get(suffix, farthest)
                if shift:
                    end += shift
                    continue
                start = end - size
                for window, items in buckets.get(tuple(words[start:start + width]) + suffix, ()):
                    if words[start:end] == window:
                        spans.append((start, end))
                        names |= items
                end += 1
        return merge_spans(spans), names


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def find_test_passages(docs: DataFrame, tests: DataFrame, text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text",
                       window: int = WINDOW_WORDS, keep: list[str] | None = None,
                       chars_per_pass: int = TEST_CHARS_PER_PASS) -> DataFrame:
    """``docs`` with the test passages that each text holds.

    Added columns: ``n_words``; ``hit_spans``, the word ranges (from 0, end
    exclusive) inside an occurrence of a window, merged and in order; and
    ``hit_items``, the sorted ids of the items with occurring windows.  An item
    with fewer words than ``window`` is one window of all its words.

    Null and wordless texts hold nothing, on either side.  An item without an id
    still marks its words but isn't named.  Items that repeat an id count as one.
    The tests are sent to every task in passes of about ``chars_per_pass``
    characters each; between passes the annotated documents are checkpointed.
    """
    tests = tests.select(F.col(item_col).cast("string").alias("item"),
                         F.col(item_text_col).alias("words")).filter(F.length("words") > 0)
    chars = tests.agg(F.sum(F.length("words"))).first()[0] or 0
    passes = max(1, math.ceil(chars / chars_per_pass))
    part = F.pmod(F.xxhash64("words"), F.lit(passes))
    kept = [c for c in (docs.columns if keep is None else keep)
            if c.lower() not in ("n_words", "hit_spans", "hit_items")]
    result = docs
    if passes > 1:
        ensure_checkpoint_dir(docs.sparkSession)
    for k in range(passes):
        items = [(r["item"], r["words"].encode()) for r in tests.filter(part == k).collect()]
        found = annotate(result, text_col,
                         "n_words long, spans_found array<struct<start:long,end:long>>, items_found array<string>",
                         _searcher(items, window),
                         keep=list(dict.fromkeys([*kept, *([text_col] if k < passes - 1 else []),
                                                  *(["hit_spans", "hit_items"] if k else [])])))
        if k:
            found = (found.withColumn("items_found", F.array_union("hit_items", "items_found"))
                     .withColumn("spans_found", _merged(F.concat("hit_spans", "spans_found"))))
        result = (found.withColumn("hit_spans", F.col("spans_found"))
                  .withColumn("hit_items", F.array_sort("items_found"))
                  .drop("spans_found", "items_found"))
        if k < passes - 1:
            result = result.checkpoint()
    return result.select(*[f"`{c}`" for c in kept], "n_words", "hit_spans", "hit_items")


def _searcher(items: list[tuple[str | None, bytes]], window: int):
    def compute():
        search = PassageSearch(items, window)

        def value_of(text: bytes) -> tuple:
            words = words_of(text)
            spans, names = search.find(words)
            return len(words), [{"start": s, "end": e} for s, e in spans], sorted(names - {None})

        return value_of

    return compute


def _merged(spans: Column) -> Column:
    """Overlapping and touching ranges of an array joined into one each."""
    def add(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(span["start"] <= last["end"],
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))
                      ).otherwise(F.concat(done, F.array(span)))

    empty = F.array().cast("array<struct<start:bigint,end:bigint>>")
    return F.aggregate(F.array_sort(spans), empty, add)
