"""Trie encoding equals the tokenizers library."""

import hashlib
import json
import os
from functools import lru_cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flotaspark.llm.tokens import tokenizer_file
from flotaspark.llm.trie_bpe import (
    MergeTable, document_round_trips, encoded_texts, trie_tokenizer)

WORDS = "word_bpe_49k.json"
TEXTS = ["", "One two  three\n\n four.", "don't  stop, 'TIS 1234 \n now", "é é ﬁ \t\n ΣΑΣ İx", "a" * 3000,
         "non breaking and　wide   alone", "<|endoftext|> said<|startoftext|>x <|x|>",
         " \n ", "word " * 900, "a\x1cb \x85 ​", "日本語 テスト 🎉🎉", "ha" * 40 + " " + "-" * 99]


@lru_cache
def library(name):
    return Tokenizer.from_file(tokenizer_file(name))


def direct(texts):
    tokenizer = library(WORDS)
    for text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield ids, tokenizer.decode(ids, skip_special_tokens=False)


def own(texts):
    for ids, text in trie_tokenizer(tokenizer_file(WORDS)).encode(texts):
        yield np.frombuffer(ids, dtype="<u4").tolist(), text


def test_texts_equal_the_library():
    assert list(own([*TEXTS, None])) == list(direct([*TEXTS, ""]))


@settings(max_examples=150, deadline=None, derandomize=True)
@given(st.lists(st.text(alphabet="aBeinst'1. \n ́é!<|>", max_size=30), max_size=4))
def test_random_texts_equal_the_library(texts):
    assert list(own(texts)) == list(direct(texts))


@pytest.mark.parametrize("name", [WORDS, "byte_bpe_50k.json"])
def test_random_words_equal_the_library(name):
    with open(tokenizer_file(name), encoding="utf-8") as file:
        table = MergeTable(json.load(file)["model"])
    rng = np.random.default_rng(1)
    words = {"".join(rng.choice(list("aaeinorst'-h"), size)) for size in rng.integers(1, 20, 20_000)}
    model = library(name).model
    assert table.encode(words) == {w: [t.id for t in model.tokenize(w)] for w in words}


def test_rows_keep_their_ids(documents):
    rows = [(1, "Two words"), (1, "Two words"), (2, None), (None, "x")]
    got = encoded_texts(documents(rows), "doc_id", "text", tokenizer_file(WORDS)).collect()
    want = [text for _, text in direct([t for _, t in rows])]
    assert [(r.doc_id, r.decoded) for r in got] == [(i, t) for (i, _), t in zip(rows, want)]
    assert encoded_texts(documents([]), "doc_id", "text", tokenizer_file(WORDS)).count() == 0


def test_digests_of_documents(spark, small):
    got = {r.doc_id: tuple(r)[1:] for r in document_round_trips(spark, small).collect()}
    docs = spark.read.parquet(os.path.join(small, "documents.parquet")).collect()
    assert len(docs) == len(got)
    for doc, (ids, text) in zip(docs, direct([d.text for d in docs])):
        data = np.array(ids, dtype="<u4").tobytes()
        assert got[doc.doc_id] == (len(ids), hashlib.sha256(data).hexdigest(),
                                   hashlib.sha256(text.encode()).hexdigest())
