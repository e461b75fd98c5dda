import os

import pytest
from corpora import odd_documents
from tokenizers import Tokenizer

from tessera.llm.token_counts import TokenCounter, count_tokens, merged_lengths, read_vocabulary


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary(path):
    return read_vocabulary(path)


def library_counts(path, texts):
    return [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def test_odd_documents_equal_library(spark, path, vocabulary):
    docs = odd_documents(spark).withColumnRenamed("n_chars", "N_Tokens")
    counted = count_tokens(docs, vocabulary)
    rows = counted.collect()
    assert counted.columns == ["doc_id", "text", "lang", "source", "n_bytes", "n_tokens"] and len(rows) == docs.count()
    assert [r["n_tokens"] for r in rows] == library_counts(path, [r["text"] or "" for r in rows])
    assert all(r["n_bytes"] == len((r["text"] or "").encode()) for r in rows)
    assert count_tokens(docs.limit(0), vocabulary).count() == 0


def test_every_character_and_long_words_equal_library(path, vocabulary):
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    texts = [every[i:i + 5000] for i in range(0, len(every), 5000)]
    texts += ["".join(f"a{c} 1{c}" for c in every[i:i + 500]) for i in range(0, 0x3000, 500)]
    texts += ["a <|endoftext|><|endoftext|> b", "<|endoftext", "x" * 99_999 + " y", "aaab" * 5000, "ACGT" * 20_000, " " * 70_000 + "é",
              "it's WE'LL you're'd ''s '", "\n\n \t x\r\n", "天地玄黄宇宙洪荒日月盈昃辰宿列张" * 3000]
    assert TokenCounter(vocabulary).count(texts) == library_counts(path, texts)


def test_blocks_of_long_texts_and_forgotten_words(monkeypatch, path, vocabulary):
    from tessera.llm import token_counts
    text = "The  quick\n\nbrown fox, 12 jumps \t over 'it's lazy dog. " * 40
    monkeypatch.setattr(token_counts, "BATCH_CHARS", 17)
    monkeypatch.setattr(token_counts, "KNOWN_WORDS", 3)
    assert TokenCounter(vocabulary).count([text, "", text[5:]]) == library_counts(path, [text, "", text[5:]])


def test_words_merge_apart_from_each_other(vocabulary):
    words = [b" the", b"t", b"he", b" the", b"zzzzzz"]
    assert merged_lengths(words, vocabulary).tolist() == [merged_lengths([w], vocabulary)[0] for w in words]
