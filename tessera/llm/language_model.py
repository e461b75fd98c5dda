"""Score texts with an n-gram language model as a weighted backoff automaton.

The automaton's states are the contexts seen in training.  A state has an arc for
each word that followed it, weighted by the smoothed probability, and a failure arc
to the state of the next shorter context.  A text is scored in one pass from left
to right: the state is carried along, failure arcs are taken until a state knows
the word, and the weights add up to the log-probability.

The model grows with the corpus, so no task holds all of it.  Texts are encoded in
batches.  Each batch sends the hashes of its distinct n-grams to be counted over
all batches, gets the totals back, and builds the part of the automaton that its
own texts can reach, for some of them at a time.  A frequent n-gram is sent once per batch, however often it
occurs.  Each order is counted by itself, so that only its n-grams lie on disk at a time.
Words are identified by 64-bit hashes, longer n-grams by 56 bits.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

ORDER = 3
#: Share of a word's probability that comes from the longest context that has been seen.
CONTEXT_WEIGHT = 0.3
BATCH_TOKENS = 1 << 20
BUCKET_TOKENS = 1 << 20
#: Tokens of the texts that one automaton is built for; a longer text has one to itself.
AUTOMATON_TOKENS = 1 << 18
#: Words of context repeated at the head of a continued text, so orders up to 5 can be used.
CONTEXT_WORDS = 4
_END = b"\n"  # can't be a word
_MIX = np.uint64(0x9E3779B97F4A7C15)
_NGRAM_BITS = np.uint64(0xFFFFFFFFFFFFFF00)


def pack_ints(values: np.ndarray) -> bytes:
    """Integers as compressed byte planes: small numbers cost little."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack_ints(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(planes.reshape(width, -1).T).view(kind).reshape(-1)


def _encode(id_type: pa.DataType, batch_tokens: int):
    """Rows ``(id, text, train)`` to one row per batch of about ``batch_tokens`` tokens.

    A longer text goes on in further pieces; ``skip`` tokens at the head of a piece
    repeat the end of the one before, as context.
    """
    def task(batches):
        first, made = TaskContext.get().partitionId() << 33, 0
        vocabulary, tokens, docs, row = {_END: 0}, [], [], -1

        def flush():
            hashes = np.array([xxhash.xxh64_intdigest(w) for w in vocabulary], "<u8")
            ids = np.array(tokens, "<u4")
            trained = sum(d["length"] - d["skip"] for d in docs if d["train"])
            return pa.RecordBatch.from_arrays(
                [pa.array([first + made]), pa.array([len(ids)]), pa.array([trained]),
                 pa.array([pack_ints(hashes)], pa.binary()), pa.array([pack_ints(ids)], pa.binary()),
                 pa.array([docs], pa.list_(pa.struct([("row", pa.int64()), ("id", id_type), ("train", pa.bool_()),
                                                      ("length", pa.int64()), ("skip", pa.int64())])))],
                names=["batch", "tokens", "train_tokens", "vocabulary", "ids", "docs"])

        for batch in batches:
            for doc_id, text, train in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                words = (text.as_py() or b"").lower().split()
                words.append(_END)
                row, start = row + 1, 0
                while start < len(words):
                    skip = min(start, CONTEXT_WORDS)
                    end = min(len(words), start + batch_tokens)
                    piece = words[start - skip:end]
                    tokens += [vocabulary.setdefault(w, len(vocabulary)) for w in piece]
                    docs.append({"row": first + row, "id": doc_id, "train": bool(train),
                                 "length": len(piece), "skip": skip})
                    start = end
                    if len(tokens) >= batch_tokens:
                        yield flush()
                        vocabulary, tokens, docs, made = {_END: 0}, [], [], made + 1
        if docs:
            yield flush()

    return task


class Ngrams:
    """Distinct n-grams of one batch, for each order from ``least``; lower ones are left empty."""

    def __init__(self, ids: np.ndarray, vocabulary: np.ndarray, docs: list[dict], order: int, least: int = 1):
        lengths = np.array([d["length"] for d in docs])
        skips = np.array([d["skip"] for d in docs])
        starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.at = np.arange(len(ids)) - starts  # place in its piece
        self.scored = self.at >= np.repeat(skips, lengths)
        self.train = self.scored & np.repeat([d["train"] for d in docs], lengths)
        self.keys, self.first, self.index = [], [], []
        key = words = vocabulary[ids]
        for n in range(1, order + 1):
            if n > 1:
                key = np.concatenate([key[:1], (key[:-1] ^ (key[:-1] >> np.uint64(31))) * _MIX + words[1:]])
            if n < least:
                for column in (self.keys, self.first, self.index):
                    column.append(None)
                continue
            usable = np.flatnonzero(self.at >= n - 1)
            keys, first, inverse = np.unique(
                key[usable] if n == 1 else key[usable] & _NGRAM_BITS, return_index=True, return_inverse=True)
            index = np.full(len(ids), -1)
            index[usable] = inverse
            self.keys.append(keys)
            self.first.append(usable[first])
            self.index.append(index)

    def trained(self, n: int) -> np.ndarray:
        """Occurrences of each n-gram in training texts, those in repeated context left out."""
        index = self.index[n - 1][self.train]
        return np.bincount(index[index >= 0], minlength=len(self.keys[n - 1]))


def _batch_ngrams(row: dict, order: int, least: int = 1) -> Ngrams:
    return Ngrams(unpack_ints(row["ids"], "<u4"), unpack_ints(row["vocabulary"], "<u8"), row["docs"], order, least)


def _send(n: int, bits: int):
    """Each batch's distinct n-grams of order ``n``, cut into hash ranges: ``(n, bucket, batch, keys, counts)``."""
    def task(batches):
        for batch in batches:
            for row in batch.to_pylist():
                grams = _batch_ngrams(row, n, n)
                keys, counts = grams.keys[n - 1], grams.trained(n).astype("<u4")
                bucket = (keys >> np.uint64(63 - bits)) >> np.uint64(1)
                cuts = np.flatnonzero(np.diff(bucket, prepend=np.uint64(1 << 63), append=np.uint64(1 << 63)))
                rows = [(n, int(bucket[a]), row["batch"],
                         pack_ints(np.diff(keys[a:b], prepend=np.uint64(0))), pack_ints(counts[a:b]))
                        for a, b in zip(cuts, cuts[1:])]
                types = pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                    names=["n", "bucket", "batch", "keys", "counts"])

    return task


def _count(table: pa.Table) -> pa.Table:
    """Add up one hash range of n-grams and answer every batch in its own order."""
    keys = [np.cumsum(unpack_ints(k.as_py(), "<u8"), dtype=np.uint64) for k in table["keys"]]
    counts = np.concatenate([unpack_ints(c.as_py(), "<u4") for c in table["counts"]])
    ends = np.cumsum([len(k) for k in keys])
    _, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(inverse, weights=counts)
    answers = np.split(totals[inverse].astype("<u8"), ends[:-1])
    types = [int((totals > 0).sum())] + [0] * (len(keys) - 1)
    return pa.table([table["n"], table["bucket"], table["batch"],
                     pa.array([pack_ints(a) for a in answers], pa.binary()), pa.array(types)],
                    names=["n", "bucket", "batch", "totals", "types"])


class BackoffAutomaton:
    """The part of the model that the n-grams of some texts can reach.

    State 0 has no context and an arc for every word.  Each longer context seen in
    training is a state of its own.  With weight ``w``, the probability of a word
    after a context is ``w * count(context, word) / count(context)`` plus ``1 - w``
    times its probability after the next shorter context.
    """

    def __init__(self, grams: Ngrams, totals: list[np.ndarray], ids: np.ndarray, n_words: int,
                 train_tokens: int, train_types: int, weight: float):
        self.n_words = n_words
        self.failure_cost, self.failure_to = [0.0], [0]
        arcs, costs, targets = [], [], []
        order, n_states = len(totals), 1
        probability, state_after = np.ones(0), np.zeros(0, np.int64)
        for n, seen in enumerate(totals, 1):
            at, last = grams.first[n - 1], ids[grams.first[n - 1]].astype(np.int64)
            if n == 1:
                here = (seen + 1) / (train_tokens + train_types + 1)
                source, shorter, has_arc = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64), np.ones(len(at), bool)
            else:
                suffix, context = grams.index[n - 2][at], grams.index[n - 2][at - 1]
                uses = np.maximum(totals[n - 2][context], 1)
                here = weight * seen / uses + (1 - weight) * probability[suffix]
                source, shorter, has_arc = own_state[context], state_after[suffix], seen > 0
            own_state, after = np.full(len(at), -1), shorter.copy()
            if n < order:
                states = np.flatnonzero(seen > 0)
                own_state[states] = after[states] = n_states + np.arange(len(states))
                n_states += len(states)
                self.failure_cost += [math.log10(1 - weight)] * len(states)
                self.failure_to += shorter[states].tolist()
            # A text takes the arc of the longest n-gram that has one, so shorter ones are needed only elsewhere.
            left = grams.index[n - 1]
            if n < order:
                longer = grams.index[n]
                unseen = longer < 0
                unseen[~unseen] = totals[n][longer[~unseen]] == 0
                left = left[unseen]
            taken = np.zeros(len(at), bool)
            taken[left[left >= 0]] = True
            taken &= has_arc
            arcs.append(source[taken] * n_words + last[taken])
            costs.append(np.log10(here[taken]))
            targets.append(after[taken])
            probability, state_after = here, after
        self.cost, self.target = array("d", np.concatenate(costs)), array("q", np.concatenate(targets))
        self.arcs = dict(zip(np.concatenate(arcs).tolist(), range(len(self.cost))))

    def score(self, words: list[int], skip: int = 0) -> float:
        """Log10 probability of the words after the first ``skip``, which only set the state."""
        arcs, cost, target, n_words = self.arcs, self.cost, self.target, self.n_words
        state, total = 0, 0.0
        for place, word in enumerate(words):
            if place == skip:
                total = 0.0
            arc = arcs.get(state * n_words + word)
            while arc is None:
                total += self.failure_cost[state]
                state = self.failure_to[state]
                arc = arcs.get(state * n_words + word)
            total += cost[arc]
            state = target[arc]
        return total


def _runs(docs: list[dict], tokens: int) -> Iterator[list[dict]]:
    """The pieces in order, cut after each that brings a run to ``tokens``."""
    run, size = [], 0
    for doc in docs:
        run.append(doc)
        size += doc["length"]
        if size >= tokens:
            yield run
            run, size = [], 0
    if run:
        yield run


def _score(order: int, train_tokens: int, train_types: int, weight: float, id_type: pa.DataType, automaton_tokens: int):
    """Score the texts of one batch from its encoded form and the totals of its n-grams."""
    def task(batch: pa.Table, answers: pa.Table) -> pa.Table:
        rows = []
        for row in batch.to_pylist():
            ids, grams = unpack_ints(row["ids"], "<u4"), _batch_ngrams(row, order)
            parts = sorted(answers.to_pylist(), key=lambda a: (a["n"], a["bucket"]))
            totals = [np.concatenate([unpack_ints(a["totals"], "<u8") for a in parts if a["n"] == n]
                                     or [np.zeros(0, "<u8")]).astype(float) for n in range(1, order + 1)]
            seen = totals[0][grams.index[0]]
            base = np.log10((seen + 1) / (train_tokens + train_types + 1))
            keys, vocabulary = grams.keys, unpack_ints(row["vocabulary"], "<u8")
            del grams, parts
            end = 0
            for docs in _runs(row["docs"], automaton_tokens):
                first, length = end, sum(d["length"] for d in docs)
                own_ids = ids[first:first + length]
                own = Ngrams(own_ids, vocabulary, docs, order)
                own_totals = [t[np.searchsorted(k, o)] for t, k, o in zip(totals, keys, own.keys)]
                automaton = BackoffAutomaton(own, own_totals, own_ids, len(vocabulary), train_tokens, train_types, weight)
                del own, own_totals
                for doc in docs:
                    start, end = end, end + doc["length"]
                    new = start + doc["skip"]
                    rows.append((doc["row"], doc["id"], not doc["train"], end - new, int((seen[new:end] > 0).sum()),
                                 float(base[new:end].sum()), automaton.score(ids[start:end].tolist(), doc["skip"])))
                del automaton  # before the next one is built
        kinds = (pa.int64(), id_type, pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
        columns = zip(*rows) if rows else [[] for _ in kinds]
        return pa.table([pa.array(list(c), t) for c, t in zip(columns, kinds)],
                        names=["row", "id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    return task


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text",
                order: int = ORDER, weight: float = CONTEXT_WEIGHT, batch_tokens: int = BATCH_TOKENS,
                automaton_tokens: int = AUTOMATON_TOKENS) -> DataFrame:
    """Train on the rows where ``train`` holds and score every row.

    Texts are lower-cased (A-Z), split at ASCII white space and closed by an end
    token, which counts as a token; a null text is the end token alone.  Returned,
    one row per row of ``docs``: ``id_col``, ``held_out`` (``train`` is false or null),
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (all of them),
    ``base_score`` (add-one unigram model) and ``score`` (the automaton), both log10.
    """
    if not 1 <= order <= CONTEXT_WORDS + 1:
        raise ValueError(f"order must lie between 1 and {CONTEXT_WORDS + 1}")
    ensure_checkpoint_dir(docs.sparkSession)
    from pyspark.sql.pandas.types import to_arrow_type
    id_field = docs.select(id_col).schema[0]
    id_type, id_ddl = to_arrow_type(id_field.dataType), id_field.dataType.simpleString()
    batches = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"), train.alias("train"))
               .mapInArrow(_encode(id_type, batch_tokens),
                           "batch long, tokens long, train_tokens long, vocabulary binary, ids binary, docs array<"
                           f"struct<row:long,id:{id_ddl},train:boolean,length:long,skip:long>>").checkpoint())
    tokens, train_tokens = (x or 0 for x in batches.agg(F.sum("tokens"), F.sum("train_tokens")).first())
    bits = max(0, math.ceil(math.log2(max(1, tokens / BUCKET_TOKENS))))

    def count_order(n: int) -> DataFrame:
        counted = (batches.mapInArrow(_send(n, bits), "n int, bucket long, batch long, keys binary, counts binary")
                   .groupBy("n", "bucket")
                   .applyInArrow(_count, "n int, bucket long, batch long, totals binary, types long").checkpoint())
        # Spark deletes the files of a finished shuffle once the JVM has collected its handle.
        docs.sparkSession.sparkContext._jvm.System.gc()
        return counted

    answers = reduce(DataFrame.union, [count_order(n) for n in range(1, order + 1)])
    types = answers.filter("n = 1").agg(F.sum("types")).first()[0] or 0
    pieces = (batches.groupBy("batch").cogroup(answers.groupBy("batch"))
              .applyInArrow(_score(order, train_tokens, types, weight, id_type, automaton_tokens),
                            f"row long, id {id_ddl}, held_out boolean, n_tokens long, n_known long, "
                            "base_score double, score double"))
    sums = [F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]
    return (pieces.groupBy("row").agg(F.first("id").alias(id_col), F.first("held_out").alias("held_out"), *sums)
            .select(id_col, "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
                    "base_score", "score"))
