"""Token operators against direct encoding of whole texts."""

import os
import tempfile
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flotaspark.llm import packing, token_store
from flotaspark.llm.tokens import encoder, tokenizer_file

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
TEXTS = ["", "One two  three\n\n four.", "don't  stop \n now", "é é ﬁ \t\n x", "a" * 3000,
         "tab\t b  c", "<|endoftext|> said", "x  <|endoftext|>\n<|startoftext|>b <|endoftext|>",
         " \n ", "word " * 900]


def direct(name, text):
    return Tokenizer.from_file(tokenizer_file(name)).encode(text, add_special_tokens=False).ids


def ids_of(data):
    return np.frombuffer(data, dtype="<u4").tolist()


@pytest.mark.parametrize("name", FILES)
def test_cut_texts_give_the_same_ids(name):
    got = encoder(tokenizer_file(name)).encode([*TEXTS, None])
    assert [ids_of(x) for x in got] == [direct(name, t) for t in [*TEXTS, ""]]


@settings(max_examples=60, deadline=None, derandomize=True)
@given(st.text(alphabet="aB'st1. \n\t ́é!", max_size=40))
def test_random_texts_give_the_same_ids(text):
    for name in FILES:
        (got,) = encoder(tokenizer_file(name)).encode([text])
        assert ids_of(got) == direct(name, text)


def pack(df, **limits):
    return packing.pack_examples(df, "doc_id", "text", tokenizer_file(FILES[0]), end_id=1, **limits)


def check_packing(rows, texts, tokens):
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
        assert len(r.ids) == 4 * r.length > 0
    assert set(by_doc) == set(texts)
    for key, text in texts.items():
        pieces = sorted(by_doc[key], key=lambda r: r.start)
        assert ids_of(b"".join(r.ids for r in pieces)) == [*direct(FILES[0], text or ""), 1]
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= tokens
    return by_sequence


def test_packing_keeps_every_id_once_without_padding(documents):
    texts = dict(enumerate([*TEXTS, None])) | {50 + i: "word " * (7 * i) for i in range(60)}
    rows = pack(documents(texts.items()).repartition(2), tokens=256).collect()
    for pieces in check_packing(rows, texts, 256).values():
        size = sum(r.length for r in pieces)
        assert size == 256 or size & (size - 1) == 0


def test_packing_holds_all_limits(documents):
    texts = {i: "word " * (i % 13 + 1) for i in range(300)}
    rows = pack(documents(texts.items()).coalesce(1), tokens=64, segments=6, loss_tokens=40).collect()
    for pieces in check_packing(rows, texts, 64).values():
        assert len(pieces) <= 6
        assert sum(r.loss_tokens for r in pieces) <= 40


def test_prompts_bear_no_loss(spark):
    df = spark.createDataFrame([(1, "a question about words", "one answer")],
                               "doc_id long, prompt string, text string")
    rows = pack(df, prompt_col="prompt").collect()
    assert sum(r.loss_tokens for r in rows) == len(direct(FILES[0], "one answer")) + 1


def test_empty_tables(spark, documents):
    assert pack(documents([])).count() == 0
    path = tempfile.mkdtemp() + "/tokens"
    token_store.write_tokens(documents([]), "doc_id", "text", tokenizer_file(FILES[1]), 2, path)
    assert token_store.read_tokens(spark, path).count() == 0


def test_stored_tokens_come_back_in_order(spark, documents):
    path = tempfile.mkdtemp() + "/tokens"
    rows = [*enumerate(TEXTS), (3, "again"), (99, None)]
    token_store.write_tokens(documents(rows[::-1]), "doc_id", "text", tokenizer_file(FILES[1]), 2,
                             path)
    got = token_store.read_tokens(spark, path).orderBy("file", "number").collect()
    assert [r.key for r in got] == sorted(i for i, _ in rows)
    want = sorted((i, [*direct(FILES[1], t or ""), 2]) for i, t in rows)
    assert sorted((r.key, ids_of(r.ids)) for r in got) == want
    assert all(r.n_tokens == len(r.ids) // 4 for r in got)


def test_single_tokens_are_read_without_decoding():
    rng = np.random.default_rng(3)
    ids = [rng.integers(0, high, n).astype("<u4") for high, n in
           [(200, 700), (50_000, 1500), (2**32, 900), (5, 0)]]
    data = token_store.encode_segment([4, 5, 6, 7], [x.tobytes() for x in ids]) + b"\n"
    (segment,) = token_store.segments(data)
    whole = np.concatenate(ids).tolist()
    assert segment.all_tokens().tolist() == whole
    assert [segment.token(i) for i in range(0, len(whole), 7)] == whole[::7]


def test_checksums_of_stored_documents(spark, small):
    got = {r.doc_id: r for r in token_store.stored_tokens(spark, small).collect()}
    docs = spark.read.parquet(os.path.join(small, "documents.parquet")).collect()
    start = 0
    for doc in sorted(docs, key=lambda d: d.doc_id):
        ids = np.array([*direct(FILES[1], doc.text or ""), 2], dtype="<u4")
        assert tuple(got[doc.doc_id])[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
