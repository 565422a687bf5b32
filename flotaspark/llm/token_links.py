"""Which tokens of two tokenizers cover the same text, and how often they meet.

Both tokenizers cut a text into tokens without gaps. Sorted by their first byte, tokens
of both form groups that end where a token starts at or behind the largest end so far:
there both tokenizers end a token. Tokens of a group whose bytes overlap are linked.

No token of either tokenizer goes from a word into the white space behind it. Texts are
therefore cut there, and each distinct word of a block of texts is aligned once, many in a
run. Each block counts in how many of its texts a pair of ids is linked. Spark adds the
counts up over all blocks and hands each block back those of its own pairs.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flotaspark.llm.store import stored
from flotaspark.llm.tokens import tokenizer_file

# White space as the tokenizers see it. A word starts with a space or a line break and what
# follows; before other white space no text is cut.
_OTHER_SPACE = "\\t\\x0b-\\r\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_SPACE = f" \\n{_OTHER_SPACE}"
_WORD = re.compile(f"[ \\n][{_SPACE}]*[^{_SPACE}]*(?:[{_OTHER_SPACE}][{_SPACE}]*[^{_SPACE}]*)*")
_ENDS_IN_SPACE = re.compile(f"[{_SPACE}]\\Z")
# Stands in front of each run of words, as one tokenizer adds a space to a text's start.
_LEAD = " x"
# Words in a run, and characters of the texts in a block.
RUN_WORDS = 2_000
BLOCK_CHARS = 5_000_000


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones
    for themselves, those from 256 on for the others in order."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def coalesce(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """Where groups start, for two runs of tokens that cover the same bytes without gaps."""
    ends = np.concatenate([ends_a, ends_b])
    starts = np.concatenate([[0], ends_a[:-1], [0], ends_b[:-1]])
    order = np.lexsort((ends, starts))
    starts, reached = starts[order], np.maximum.accumulate(ends[order])
    return starts[np.append(True, starts[1:] >= reached[:-1])]


def _spread(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... (size[0] numbers), then those from first[1], and so on."""
    before = np.cumsum(size) - size
    return np.arange(size.sum()) + np.repeat(first - before, size)


class Aligner:
    """Aligns words of a byte-level tokenizer file (A) with those of a piece model (B)."""

    def __init__(self, path_a: str, path_b: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer
        self._a = Tokenizer.from_file(path_a)
        self._a.encode_special_tokens = True  # their strings in a text are plain text
        self._b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        byte = byte_characters()
        tokens = {i: bytes(byte[c] for c in t)
                  for t, i in self._a.get_vocab(with_added_tokens=False).items()}
        self._bytes_a = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        pieces = [self._b.id_to_piece(i) for i in range(len(self._b))]
        self._bytes_b = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i)
                         else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self._size_a, self._size_b = (np.array(list(map(len, x)))
                                      for x in (self._bytes_a, self._bytes_b))

    def align(self, words: list[str]) -> tuple[list[str | None], np.ndarray, np.ndarray]:
        """For each word its groups and the numbers of its A tokens, B tokens, groups and
        links; and the links of all words in order, as A id * 2**32 + B id.

        The groups of a word are None if a tokenizer doesn't give its bytes back.
        """
        groups: list[str | None] = [None] * len(words)
        sizes = np.zeros((len(words), 4), dtype=np.int64)
        done: list[int] = []
        links = [np.zeros(0, dtype=np.int64)]
        # What ends in white space can't have another word behind it.
        alone = [i for i, w in enumerate(words) if _ENDS_IN_SPACE.search(w)]
        others = sorted(set(range(len(words))).difference(alone))
        runs = [[i] for i in alone] + [others[i:i + RUN_WORDS]
                                       for i in range(0, len(others), RUN_WORDS)]
        while runs:
            texts = [_LEAD + "".join([words[i] for i in run]) for run in runs]
            found_a = [x.ids for x in self._a.encode_batch_fast(texts, add_special_tokens=False)]
            found_b = self._b.encode([t[1:] for t in texts], num_threads=1)
            again = []
            for run, text, a, b in zip(runs, texts, found_a, found_b):
                data = text.encode()
                if (b"".join([self._bytes_a[i] for i in a]) == data
                        and b"".join([self._bytes_b[i] for i in b]) == data):
                    links.append(self._run(run, words, a, b, groups, sizes))
                    done += run
                elif len(run) > 1:  # look for the word
                    again += [run[:len(run) // 2], run[len(run) // 2:]]
            runs = again
        count = sizes[:, 3]
        first = np.zeros(len(words), dtype=np.int64)
        first[done] = count[done].cumsum() - count[done]
        return groups, sizes, np.concatenate(links)[_spread(first, count)]

    def _run(self, run, words, a, b, groups, sizes) -> np.ndarray:
        """Fill in the groups and sizes of the words in ``run``, whose tokens are ``a`` and
        ``b``, and return their links."""
        ids_a, ids_b = np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)
        ends_a, ends_b = self._size_a[ids_a].cumsum(), self._size_b[ids_b].cumsum()
        starts_a, starts_b = ends_a - self._size_a[ids_a], ends_b - self._size_b[ids_b]
        group = coalesce(ends_a, ends_b)
        word = len(_LEAD) + np.cumsum([0, *(len(words[i].encode()) for i in run)])
        # Each A token is linked with the B tokens from the first that ends behind its start
        # to the last that starts before its end.
        first = np.searchsorted(ends_b, starts_a, "right")
        count = np.searchsorted(starts_b, ends_a) - first
        pairs = (np.repeat(ids_a, count) << 32) + ids_b[_spread(first, count)]
        link_at = np.append(0, count.cumsum())
        # Numbers of tokens and groups before each word, and tokens before each group.
        word_a, word_b, word_group = (np.searchsorted(x, word) for x in (starts_a, starts_b, group))
        word_link = link_at[word_a]
        sizes[run] = np.diff([word_a, word_b, word_group, word_link]).T
        text_a, text_b = list(map(str, a)), list(map(str, b))
        group_a = [*np.searchsorted(starts_a, group).tolist(), len(a)]
        group_b = [*np.searchsorted(starts_b, group).tolist(), len(b)]
        texts = [",".join(text_a[i:j]) + "|" + ",".join(text_b[k:n]) for i, j, k, n in
                 zip(group_a, group_a[1:], group_b, group_b[1:])]
        bounds = word_group.tolist()
        for n, i in enumerate(run):
            groups[i] = ";".join(texts[bounds[n]:bounds[n + 1]])
        return pairs[word_link[0]:]


@lru_cache(maxsize=2)
def aligner(path_a: str, path_b: str) -> Aligner:
    """One aligner per pair of files and Python worker."""
    return Aligner(path_a, path_b)


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers below 2**31, compressed by their first bytes, then their second ones, and so on."""
    return zlib.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), dtype=np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def _block(own: Aligner, keys: list, texts: list[str]) -> dict:
    """The aligned texts of a block, and its pairs of ids with the texts that hold each."""
    number: dict[str, int] = {}
    found = [np.array([number.setdefault(w, len(number)) for w in _WORD.findall(" " + text)]
                      if text else [], dtype=np.int64) for text in texts]
    groups, sizes, links = own.align(list(number))
    lost = np.array([g is None for g in groups], dtype=bool)
    found = [x[:0] if lost[x].any() else x for x in found]
    size = sizes[:, 3]
    at = size.cumsum() - size
    pairs, linked = np.unique(links, return_inverse=True)
    texts_with = np.zeros(len(pairs), dtype=np.int64)
    digests = []
    for x in found:
        once = np.unique(x)
        texts_with[np.unique(linked[_spread(at[once], size[once])])] += 1
        line = ";".join([groups[i] for i in x.tolist()])
        digests.append(hashlib.sha256(line.encode()).hexdigest() if line else "")
    return {"keys": keys, "digests": digests,
            "sums": [sizes[x].sum(axis=0).tolist() for x in found],
            "lengths": _pack(np.array([len(x) for x in found])), "words": _pack(np.concatenate(found)),
            "sizes": _pack(size), "linked": _pack(linked),
            "a": pairs >> 32, "b": pairs & 0xFFFFFFFF, "n": texts_with}


def linked_tokens(docs: DataFrame, id_column: str, text_column: str, path_a: str,
                  path_b: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer (A) and a piece model (B) line up in each text.

    Returns a row for each row of ``docs``: ``id_column``; ``n_a``, ``n_b``, ``n_groups`` and
    ``n_links``; ``n_best``, the links whose pair of ids is linked in as many texts as any pair
    of that A id; ``count_sum``, those numbers of texts added up over the links; and
    ``groups_sha256``, a digest of the groups as ``aligned_groups`` writes them, empty without
    tokens. Both tokenizers see the text behind a space. A text that is null or empty, or that
    a tokenizer doesn't give back byte for byte, has no tokens. Rows with the same id or text
    each count.
    """
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = aligner(path_a, path_b)
        keys: list = []
        texts: list[str] = []
        size = 0
        for batch in batches:
            for key, text in zip(batch["key"].astype(object).where(batch["key"].notna(), None),
                                 batch["text"]):
                keys.append(key)
                texts.append(text or "")
                size += len(texts[-1])
                if size >= BLOCK_CHARS:
                    yield pd.DataFrame([_block(own, keys, texts)])
                    keys, texts, size = [], [], 0
        if keys:
            yield pd.DataFrame([_block(own, keys, texts)])

    rows = docs.select(F.col(id_column).alias("key"), F.col(text_column).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    blocks = stored(rows.mapInPandas(align, (
        f"keys array<{kind}>, digests array<string>, sums array<array<long>>, lengths binary, "
        "words binary, sizes binary, linked binary, a array<long>, b array<long>, n array<long>"))
        .withColumn("block", F.monotonically_increasing_id()), "aligned_words")

    # Each block's pairs in order, with the number of all texts that hold them.
    pairs = blocks.select("block", F.posexplode(F.arrays_zip("a", "b", "n"))).select(
        "block", "pos", "col.a", "col.b", "col.n")
    total = stored(pairs.groupBy("a", "b").agg(F.sum("n").alias("texts")), "linked_pairs")
    best = total.groupBy("a").agg(F.max("texts").alias("most"))
    known = (pairs.drop("n").join(total.join(best, "a"), ["a", "b"])
             .groupBy("block").agg(F.sort_array(F.collect_list(
                 F.struct("pos", "texts", (F.col("texts") == F.col("most")).alias("best")))).alias("p"))
             .select("block", F.col("p.texts").alias("texts"), F.col("p.best").alias("best")))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                texts = np.append(0, np.cumsum(_unpack(row.lengths)))
                words, ends = _unpack(row.words), np.append(0, np.cumsum(_unpack(row.sizes)))
                linked = _unpack(row.linked)
                out = {"key": row.keys, "digest": row.digests}
                out |= dict(zip(("n_a", "n_b", "n_groups", "n_links"), np.vstack(row.sums).T))
                for name, values in (("n_best", row.best), ("count_sum", row.texts)):
                    # Summed up over the links of each word, then over the words of each text.
                    values = np.asarray([] if values is None else values, dtype=np.int64)
                    of_word = np.diff(np.append(0, np.cumsum(values[linked]))[ends])
                    out[name] = np.diff(np.append(0, np.cumsum(of_word[words]))[texts])
                yield pd.DataFrame(out)

    heavy = ["keys", "digests", "sums", "lengths", "words", "sizes", "linked"]
    # A block without pairs has only texts without tokens.
    return (blocks.select("block", *heavy).join(known, "block", "left").drop("block")
            .mapInPandas(count, f"key {kind}, n_a long, n_b long, n_groups long, n_links long, "
                                "n_best long, count_sum long, digest string")
            .withColumnsRenamed({"key": id_column, "digest": "groups_sha256"}))


def aligned_groups(docs: DataFrame, id_column: str, text_column: str, path_a: str,
                   path_b: str) -> DataFrame:
    """The groups of each text, like ``a1,a2|b1;a3|b2,b3``: ids of A, then of B, in order.

    Texts have tokens as for ``linked_tokens``; without any, ``groups`` is empty.
    """
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lines = []
            for text in batch["text"]:
                groups = aligner(path_a, path_b).align(_WORD.findall(" " + text) if text else [])[0]
                lines.append("" if None in groups else ";".join(groups))
            yield pd.DataFrame({"key": batch["key"], "groups": lines})

    rows = docs.select(F.col(id_column).alias("key"), F.col(text_column).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return (rows.mapInPandas(align, f"key {kind}, groups string")
            .withColumnRenamed("key", id_column))


def document_token_links(spark: SparkSession, base: str,
                         tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in each document."""
    return linked_tokens(spark.read.parquet(f"{base}/documents.parquet"), "doc_id", "text",
                         tokenizer_file("byte_bpe_50k.json", tokenizer_dir),
                         tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
