"""A sparse matrix of documents and words, in shards.

Each shard holds the rows of some documents in compressed sparse row form: where each
row starts, the numbers of its words, and how often each occurs.  A shard first
numbers its own words.  The word lists of all shards, far shorter than the texts, are then cut
into buckets by the hash of a word, each bucket is numbered by itself, and the shards
take over these numbers.
"""

from __future__ import annotations

import math
import uuid
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.row_lists import list_type, to_columns, to_list
from tessera.session import shared_dir

#: Bytes of text in a shard, about; one longer text makes a larger shard.
SHARD_BYTES = 8_000_000
#: Bytes of the word lists that are numbered together, about.
BUCKET_BYTES = 16_000_000

_CSR = "row_starts array<int>, word_ids array<{}>, counts array<int>"


@dataclass
class TermMatrix:
    """``shards``: ``(shard, rows, row_starts, word_ids, counts)``; ``words``: ``(word, word_id)``.

    ``rows`` lists the kept columns of a shard's documents.  The words of row ``i`` are those from
    ``row_starts[i]`` up to ``row_starts[i + 1]``.
    """

    shards: DataFrame
    words: DataFrame


def _groups(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Runs of texts of about ``SHARD_BYTES`` together."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text.as_buffer() or b"") if text.is_valid else 0
        if size >= SHARD_BYTES:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def count_words(texts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of the texts, and their matrix: row starts, word numbers and counts.

    Words are numbered in order of their hash.
    """
    found: dict[bytes, int] = {}
    starts, ids, counts = [0], [], []
    for text in texts:
        row = Counter(text.split())
        ids += [found.setdefault(word, len(found)) for word in row]
        counts += row.values()
        starts.append(len(ids))
    words = list(found)
    order = np.argsort(_hashes(words), kind="stable")
    number = np.empty(len(words), np.int32)
    number[order] = np.arange(len(words))
    return [words[i] for i in order], np.array(starts, np.int32), number[np.array(ids, np.int64)], np.array(counts, np.int32)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words))


def _one_list(values: np.ndarray | pa.Array) -> pa.ListArray:
    values = pa.array(values)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def document_term_matrix(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> TermMatrix:
    """Count the words of every whole text.

    Words are split at ASCII white space, and case counts.  Null and empty texts have an empty row;
    repeated rows have a row each.  ``keep`` names the columns that describe a row, all but the text by default.
    The shards are written to the shared folder once, as both the dictionary and the
    matrix are made from them.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c != text_col] if keep is None else keep
    source = docs.select(*[f"`{c}`" for c in kept], F.col(f"`{text_col}`").cast("string").cast("binary").alias("text"))
    schema = T.StructType([T.StructField("rows", list_type(source.schema.fields[:-1])),
                           *T.StructType.fromDDL("shard long, words binary, " + _CSR.format("int"))])

    def task(batches):
        for batch in batches:
            texts = batch.column(len(kept))
            for start, end in _groups(texts):
                words, *matrix = count_words([t.as_py() or b"" for t in texts[start:end]])
                rows = to_list([c[start:end] for c in batch.columns[:-1]], kept)
                yield pa.RecordBatch.from_arrays(
                    [rows, pa.array([uuid.uuid4().int >> 65]), pa.array([b" ".join(words)], pa.binary()), *map(_one_list, matrix)],
                    names=[f.name for f in schema])

    folder = f"{shared_dir(spark)}/term_matrix/{uuid.uuid4().hex}"
    # Spark reads a Parquet row group's rows together, and these are large: one shard each.
    (source.mapInArrow(task, schema).write.option("compression", "zstd").option("parquet.block.row.count.limit", 1)
     .parquet(folder))
    local = spark.read.schema(schema).parquet(folder)
    list_bytes = local.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    lists = _cut_lists(local.select("shard", "words"), math.ceil((list_bytes + 1) / BUCKET_BYTES)).groupBy("bucket")
    numbers = (lists.applyInArrow(_number_lists, "shard long, bucket int, numbers binary").groupBy("shard")
               .agg(F.array_sort(F.collect_list(F.struct("bucket", "numbers"))).alias("numbers")))
    return TermMatrix(_take_over(local.drop("words").join(numbers, "shard", "left")),
                      lists.applyInArrow(_dictionary, "word binary, word_id long"))


def _cut_lists(lists: DataFrame, buckets: int) -> DataFrame:
    """``(bucket, shard, words)``: the word list of each shard in one piece per bucket it has words of."""
    def task(batches):
        for batch in batches:
            for shard, words in zip(*batch.columns):
                words = words.as_py().split()
                bucket = _hashes(words) * buckets >> 32
                starts = np.flatnonzero(np.diff(bucket, prepend=-1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket[starts].astype(np.int32)), pa.array([shard.as_py()] * len(starts), pa.int64()),
                     pa.array([b" ".join(words[a:b]) for a, b in zip(starts, [*starts[1:], len(words)])], pa.binary())],
                    names=["bucket", "shard", "words"])

    return lists.mapInArrow(task, "bucket int, shard long, words binary")


def _numbers(lists: pa.Table) -> dict[bytes, int]:
    """Numbers of a bucket's distinct words in their order, so that a repeated task gives the same ones."""
    words = set()
    for some in lists.column("words"):
        words.update(some.as_py().split())
    return {word: i for i, word in enumerate(sorted(words))}


def _number_lists(lists: pa.Table) -> pa.Table:
    number = _numbers(lists)
    numbers = [np.array([number[w] for w in some.as_py().split()], "<u4").tobytes() for some in lists.column("words")]
    return pa.table([lists.column("shard"), lists.column("bucket"), pa.array(numbers, pa.binary())],
                    names=["shard", "bucket", "numbers"])


def _dictionary(lists: pa.Table) -> pa.Table:
    number, bucket = _numbers(lists), lists.column("bucket")[0].as_py()
    return pa.table([pa.array(list(number), pa.binary()), pa.array([_word_id(bucket, n) for n in number.values()], pa.int64())],
                    names=["word", "word_id"])


def _word_id(bucket: int, number):
    return (bucket << 32) + number


def _take_over(local: DataFrame) -> DataFrame:
    """Shards with the dictionary's word numbers in place of their own."""
    schema = T.StructType([local.schema["shard"], local.schema["rows"], *T.StructType.fromDDL(_CSR.format("long"))])

    def task(batches):
        for batch in batches:
            for shard, rows, starts, own, counts, numbers in zip(*batch.columns):
                # A shard's words are in the order of the buckets.
                ids = [_word_id(piece["bucket"], np.frombuffer(piece["numbers"], "<u4").astype(np.int64))
                       for piece in numbers.as_py() or []]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard.as_py()]), _one_list(rows.values), _one_list(starts.values),
                     _one_list(np.concatenate([np.zeros(0, np.int64), *ids])[own.values.to_numpy()]), _one_list(counts.values)],
                    names=[f.name for f in schema])

    return local.select("shard", "rows", "row_starts", "word_ids", "counts", "numbers").mapInArrow(task, schema)


def row_measures(matrix: TermMatrix) -> DataFrame:
    """The described rows with ``n_words`` (sum of a matrix row) and ``n_distinct`` (its non-zero places).

    Columns of the rows that are named like these are replaced.
    """
    new = T.StructType.fromDDL("n_words long, n_distinct long")
    fields = matrix.shards.schema["rows"].dataType.elementType.fields
    kept = [i for i, f in enumerate(fields) if f.name.lower() not in new.names]
    schema = T.StructType([*(fields[i] for i in kept), *new])

    def task(batches):
        for batch in batches:
            for rows, starts, counts in zip(*batch.columns):
                starts = starts.values.to_numpy()
                sums = np.concatenate([[0], np.cumsum(counts.values.to_numpy(), dtype=np.int64)])
                columns = to_columns(rows)
                yield pa.RecordBatch.from_arrays(
                    [*(columns[i] for i in kept), pa.array(np.diff(sums[starts])), pa.array(np.diff(starts).astype(np.int64))],
                    names=[f.name for f in schema])

    return matrix.shards.select("rows", "row_starts", "counts").mapInArrow(task, schema)
