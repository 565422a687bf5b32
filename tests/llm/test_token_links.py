"""Linked tokens equal a comparison of all tokens of each whole text."""

import hashlib
import os
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from flotaspark.llm import token_links as L
from flotaspark.llm.tokens import tokenizer_file

A, B = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
TEXTS = ["One two  three\n\n four.", "don't  stop \n\t now \n \nx\r\ny", "é é ﬁ \t\n x", "a" * 500,
         "<|endoftext|> <s> <0x41>", " \n ", "\n", "日本語 🎉🎉 non breaking", "▁x and more", "\x00 \x1c y",
         "same words same words", "same words"]


@pytest.fixture(scope="module")
def tokens():
    a, b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    byte = L.byte_characters()

    def spans(text):
        """(id, start, end) of each token, or None if bytes differ."""
        out = []
        ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        sizes = (lambda i: bytes(byte[c] for c in a.id_to_token(i)),
                 lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                 else b.id_to_piece(i).replace("▁", " ").encode())
        for own, of in zip(ids, sizes):
            at, found, data = 0, [], b""
            for i in own:
                data += of(i)
                found.append((i, at, len(data)))
                at = len(data)
            if data != (" " + text).encode():
                return None
            out.append(found)
        return out
    return spans


def digest(groups):
    return hashlib.sha256(groups.encode()).hexdigest() if groups else ""


def exhaustive(spans, texts):
    """Results of each text, by comparing all pairs of tokens."""
    links, out = [], []
    for text in texts:
        found = spans(text) if text else None
        links.append([(a, b) for a, s, e in found[0] for b, t, f in found[1] if s < f and t < e]
                     if found else [])
    count = Counter(pair for own in links for pair in set(own))
    most = {}
    for (a, _), n in count.items():
        most[a] = max(most.get(a, 0), n)
    for text, own in zip(texts, links):
        if not own:
            out.append((0, 0, 0, 0, 0, 0, ""))
            continue
        a, b = spans(text)
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups, start = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, s, e in own if start <= s and e <= cut)
                                   for own in (a, b)))
            start = cut
        out.append((len(a), len(b), len(groups), len(own), sum(count[p] == most[p[0]] for p in own),
                    sum(count[p] for p in own), ";".join(groups)))
    return out


def test_texts_equal_exhaustive_comparison(documents, tokens, monkeypatch):
    monkeypatch.setattr(L, "BLOCK_CHARS", 300)
    rows = [*enumerate([*TEXTS, "", None, TEXTS[0]]), (0, "again"), (None, "no id")]
    got = L.linked_tokens(documents(rows).repartition(2), "doc_id", "text", A, B).collect()
    want = exhaustive(tokens, [t for _, t in rows])
    assert sorted(map(repr, map(tuple, got))) == sorted(
        repr((i, *found[:6], digest(found[6]))) for (i, _), found in zip(rows, want))
    groups = L.aligned_groups(documents(rows), "doc_id", "text", A, B).collect()
    assert [r.groups for r in groups] == [found[6] for found in want]
    assert L.linked_tokens(documents([]), "doc_id", "text", A, B).count() == 0
    assert L.linked_tokens(documents([(1, None)]), "doc_id", "text", A, B).first().groups_sha256 == ""


@settings(max_examples=150, deadline=None, derandomize=True)
@given(text=st.text(alphabet="aB'st1. \n\t\r\xa0 ́é!\x1c", min_size=1, max_size=40))
def test_random_texts_are_cut_safely(tokens, text):
    words = L._WORD.findall(" " + text)
    assert "".join(words) == " " + text
    groups, sizes, _ = L.aligner(A, B).align(words)
    (want,) = exhaustive(tokens, [text])
    if want[0]:
        assert (*sizes.sum(axis=0).tolist(), ";".join(groups)) == (*want[:4], want[6])
    else:
        assert None in groups


def test_digests_of_documents(spark, small, tokens):
    got = {r.doc_id: tuple(r)[1:] for r in L.document_token_links(spark, small).collect()}
    docs = spark.read.parquet(os.path.join(small, "documents.parquet")).collect()
    short = [d for d in docs if len(d.text or "") < 3000]
    for doc, want in zip(short, exhaustive(tokens, [d.text for d in short])):
        assert got[doc.doc_id][:4] == want[:4] and got[doc.doc_id][6] == digest(want[6])
    assert len(got) == len(docs)
