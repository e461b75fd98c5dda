import math
import os
from collections import defaultdict

import numpy as np
from corpora import documents, odd_documents, prose
from tokenizers import Tokenizer

from tessera.llm.packing import LONG_BLANK, pack_documents, place, read_ranks, read_special_tokens, tokenize

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
SPECIAL = read_special_tokens(os.path.join(FOLDER, "byte_bpe_50k.json"))


def test_pieces_hold_each_text_and_fill_sequences(spark):
    docs = odd_documents(spark).union(documents(spark, ["<|endoftext|> is text", "a  b\n\n c's 12", *[prose(n, n) for n in range(40, 900, 9)]])
                                      .selectExpr("doc_id + 1000", "text", "lang", "source", "n_chars"))
    packed = pack_documents(docs, RANKS, SPECIAL).collect()
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    want = defaultdict(int)
    for row in docs.collect():
        want[row["doc_id"], tuple([*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0])] += 1
    by_text, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] <= 2048 and (r["piece"] == 0 or r["length"] == 2048)
        by_text[r["doc_id"], r["text"], r["piece"], r["start"]].append(ids)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for (doc_id, ids), n in want.items():
        texts = {k[1] for k in by_text if k[0] == doc_id}
        built = [[i for k in sorted(k for k in by_text if k[:2] == (doc_id, t)) for i in by_text[k][0]] for t in texts]
        assert list(ids) in built
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    total = sum(r["length"] for r in packed)
    assert total == sum(len(ids) * n for (_, ids), n in want.items())
    assert len(sequences) <= math.ceil(total / 2048) + 1
    assert pack_documents(docs.limit(0), RANKS, SPECIAL).count() == 0


def test_piece_goes_where_squares_stay_smallest():
    # The first three leave gaps 3, 4 and 4.  A piece of 3 could fill the gap of 3, which leaves
    # two equal gaps (2 * 2 = 4), or go to a gap of 4, which leaves three different ones (1 + 1 + 1 = 3).
    sequence, offset = place(np.array([6, 6, 7, 3]), 10)
    assert offset.tolist() == [0, 0, 0, 6] and sequence[3] in sequence[:2]
    assert place(np.array([], np.int64))[0].size == 0


def test_very_long_white_space_has_the_same_tokens(spark):
    texts = ["a" + " " * 1_200_000 + "b  c", "\n" * 1_200_000, "\u2003" * (LONG_BLANK + 5) + " ,", " " * LONG_BLANK + "x",
             " " * (LONG_BLANK + 5) + "<|endoftext|> b"]
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    pieces = tokenize(documents(spark, texts), RANKS, SPECIAL, keep=["doc_id", "text"]).orderBy("doc_id", "piece").collect()
    for text in texts:
        ids = np.frombuffer(b"".join(p["ids"] for p in pieces if p["text"] == text), "<u4")
        assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_special_tokens_are_one_id(spark):
    texts = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>", "x  <|endoftext|>\n", "<|endoftext>"]
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    found = {r["text"]: np.frombuffer(r["ids"], "<u4").tolist() for r in tokenize(documents(spark, texts), RANKS, SPECIAL).collect()}
    assert found == {t: [*tokenizer.encode(t, add_special_tokens=False).ids, 0] for t in texts}
    assert found[texts[0]].count(SPECIAL["<|endoftext|>"]) == 1 and len(found[texts[0]]) == 5
