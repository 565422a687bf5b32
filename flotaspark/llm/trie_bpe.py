"""Byte-pair encoding of distinct words along a trie, and decoding.

The last token of a word's encoding follows from shorter prefixes: it is the one token
that ends the word and that no merge would join to what the prefix before it ends in.
Distinct words are therefore put into a trie (kept as a sorted list, of which
neighbours share a path) and walked depth first. Each node keeps the last token of its
prefix, so that what words have in common is encoded once, and the tokens of a word are
read back from its end.

Texts are cut at white space into chunks. Only chunks that were not seen before are
encoded, and ids equal those of the tokenizers library.
"""

from __future__ import annotations

import json
import math
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flotaspark.llm.tokens import tokenizer_file

_CHUNK = re.compile(
    # Letters with nothing but marks between them and the next space, or anything else.
    "[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[!-/:-@\\[-`{-~]*(?:[ \t\r\n]|\\Z))|[^ \t\r\n]+")
# Texts are encoded in groups of about this many characters; chunks of the last groups are kept.
GROUP_CHARS = 5_000_000
KEPT_CHUNKS = 200_000
MAX_KEPT_CHARS = 64
# Chunks whose words are found in one call.
RUN_CHUNKS = 2_000


class MergeTable:
    """The vocabulary and merges of a byte-pair tokenizer file."""

    def __init__(self, model: dict):
        self.vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self.rank: dict[tuple[int, int], int] = {}
        # What a token was merged from, and when.
        parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b = self.vocab[left], self.vocab[right]
            self.rank[a, b] = rank
            parts.setdefault(self.vocab[left + right], (a, b, rank))
        # A token's edges over time: what stood at its left and right end, and until which merge.
        self.left_edge: dict[int, list[tuple[int, float]]] = {}
        self.right_edge: dict[int, list[tuple[int, float]]] = {}
        self._valid: dict[tuple[int, int], bool] = {}
        own = set()  # tokens that their own text is encoded to
        for token in sorted(self.vocab.values(), key=lambda t: parts.get(t, (0, 0, -1))[2]):
            if token not in parts:
                self.left_edge[token] = self.right_edge[token] = [(token, math.inf)]
                own.add(token)
                continue
            a, b, rank = parts[token]
            self.left_edge[token] = [*self.left_edge[a][:-1], (a, rank), (token, math.inf)]
            self.right_edge[token] = [*self.right_edge[b][:-1], (b, rank), (token, math.inf)]
            if a in own and b in own and self._apart(a, b, rank):
                own.add(token)
        inner = {text: t for text, t in self.vocab.items() if t in own}
        # Tokens within a word, and tokens that end one.
        self.inside = {text: t for text, t in inner.items() if not suffix or not text.endswith(suffix)}
        self.final = {text[:len(text) - len(suffix)]: t for text, t in inner.items()
                      if text.endswith(suffix)}
        self.longest = max(map(len, (*self.inside, *self.final)), default=1)

    def _apart(self, a: int, b: int, until: float = math.inf) -> bool:
        """Whether no merge before ``until`` joins the end of ``a`` to the start of ``b``."""
        rights, lefts = self.right_edge[a], self.left_edge[b]
        i = j = 0
        while True:
            (right, right_until), (left, left_until) = rights[i], lefts[j]
            # Of two merges by the same rule, the one further left comes first.
            rank = self.rank.get((right, left), math.inf)
            if rank < min(until, right_until) and rank <= left_until:
                return False
            if right_until == left_until == math.inf:
                return True
            if right_until <= left_until:
                i += 1
            if left_until <= right_until:
                j += 1

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Tokens of each distinct word, given in the vocabulary's characters."""
        inside, final, longest, known = self.inside, self.final, self.longest, self._valid
        out: dict[str, list[int]] = {}
        path = ""
        # For each prefix of ``path``: its last token and where that starts.
        last: list[int] = []
        start: list[int] = []

        def end(word: str, size: int, tokens: dict[str, int]) -> tuple[int, int]:
            first = max(0, size - longest)
            # Mostly the last token grows, or a new one starts; only one place is right.
            likely = (start[size - 2], size - 1) if size > 1 else ()
            for at in (*likely, *range(first, size)):
                token = tokens.get(word[at:size])
                if token is None:
                    continue
                if not at:
                    return token, 0
                pair = last[at - 1], token
                valid = known.get(pair)
                if valid is None:
                    valid = known[pair] = self._apart(*pair)
                if valid:
                    return token, at
            raise ValueError(f"no tokens for {word[:size]!r}")

        for word in sorted(words):
            shared, most = 0, min(len(last), len(word) - 1)
            while shared < most and path[shared] == word[shared]:
                shared += 1
            del last[shared:], start[shared:]
            for size in range(shared + 1, len(word)):
                token, at = end(word, size, inside)
                last.append(token)
                start.append(at)
            path = word
            token, at = end(word, len(word), final)
            tokens = [token]
            while at:
                tokens.append(last[at - 1])
                at = start[at - 1]
            out[word] = tokens[::-1]
        return out


class TrieTokenizer:
    """Encodes and decodes texts by a tokenizer file that drops the white space between words."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.table = MergeTable(spec["model"])
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._cut = re.compile("(" + "|".join(map(re.escape, self._special)) + ")")
        self._texts = {i: t for t, i in (self.table.vocab | self._special).items()}
        self._kept: dict[str, tuple[bytes, str]] = {}
        self._older: dict[str, tuple[bytes, str]] = {}

    def _words(self, parts: list[str]) -> list[list[str]]:
        """The words of each part, in the vocabulary's characters."""
        text = " ".join(parts)
        if self._tokenizer.normalizer:
            text = self._tokenizer.normalizer.normalize_str(text)
        spaces = [m.start() for m in re.finditer(" ", text)]
        if len(parts) > 1 and len(spaces) != len(parts) - 1:
            # A part holds white space of its own.
            half = len(parts) // 2
            return self._words(parts[:half]) + self._words(parts[half:])
        out: list[list[str]] = [[] for _ in parts]
        part = 0
        for word, (start, _) in self._tokenizer.pre_tokenizer.pre_tokenize_str(text):
            while part < len(parts) - 1 and start > spaces[part]:
                part += 1
            out[part].append(word)
        return out

    def _new_chunks(self, chunks: list[str]) -> None:
        """Encode chunks and keep their ids and decoded texts."""
        # Special tokens stand for themselves, and what is around them is encoded apart.
        parts = {c: [p for p in self._cut.split(c) if p] for c in chunks if self._cut.search(c)}
        plain = [c for c in chunks if c not in parts]
        plain += {p for found in parts.values() for p in found}.difference(self._special, plain)
        words: dict[str, list[str]] = {}
        for i in range(0, len(plain), RUN_CHUNKS):
            run = plain[i:i + RUN_CHUNKS]
            words.update(zip(run, self._words(run), strict=True))
        ids = self.table.encode({w for found in words.values() for w in found})
        tokens = {p: [t for w in found for t in ids[w]] for p, found in words.items()}
        tokens |= {p: [i] for p, i in self._special.items()}
        for chunk in chunks:
            found = [t for p in parts[chunk] for t in tokens[p]] if chunk in parts else tokens[chunk]
            self._kept[chunk] = array("I", found).tobytes(), self.decode(found)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids, special ones included."""
        texts = [self._texts[i] for i in ids]
        decoder = self._tokenizer.decoder
        return decoder.decode(texts) if decoder else " ".join(texts)

    def encode(self, texts: Iterable[str | None]) -> Iterator[tuple[bytes, str]]:
        """For each text its ids, as unsigned 32-bit integers, and the text they decode to.

        Chunks are decoded one by one, so this is only for tokenizers without a decoder.
        A null text is empty.
        """
        group: list[str] = []
        size = 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= GROUP_CHARS:
                yield from self._group(group)
                group, size = [], 0
        yield from self._group(group)

    def _group(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        chunks = [_CHUNK.findall(text) for text in texts]
        if len(self._kept) > KEPT_CHUNKS:
            self._older, self._kept = self._kept, {}
        missing = set().union(*chunks).difference(self._kept)
        again = missing.intersection(self._older)
        self._kept.update((chunk, self._older[chunk]) for chunk in again)
        missing -= again
        self._new_chunks(list(missing))
        for own in chunks:
            found = [self._kept[chunk] for chunk in own]
            yield (b"".join([ids for ids, _ in found]),
                   " ".join([text for ids, text in found if ids]))
        for chunk in missing:
            if len(chunk) > MAX_KEPT_CHARS:
                del self._kept[chunk]


@lru_cache(maxsize=4)
def trie_tokenizer(path: str) -> TrieTokenizer:
    """One tokenizer per file and Python worker."""
    return TrieTokenizer(path)


def encoded_texts(docs: DataFrame, id_column: str, text_column: str, path: str) -> DataFrame:
    """Token ids of every whole text, and the text that they decode to.

    ``path`` is the tokenizer file. Returns ``id_column``, ``ids`` (little-endian unsigned
    32-bit integers) and ``decoded``, a row for each row of ``docs``. Null and empty texts
    have no ids and decode to an empty text.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = list(trie_tokenizer(path).encode(batch["text"]))
            yield pd.DataFrame({"key": batch["key"], "ids": [ids for ids, _ in found],
                                "decoded": [text for _, text in found]})

    rows = docs.select(F.col(id_column).alias("key"), F.col(text_column).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return (rows.mapInPandas(encode, f"key {kind}, ids binary, decoded string")
            .withColumnRenamed("key", id_column))


def document_round_trips(spark: SparkSession, base: str,
                         tokenizer_dir: str | None = None) -> DataFrame:
    """For each document the number and digest of its token ids, and the digest of the text
    that they decode to."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    found = encoded_texts(docs, "doc_id", "text", tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    return found.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
