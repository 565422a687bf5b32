"""Removal of byte strings of a given length that occur more than once.

Repeated windows are found by grouping, not by sorting suffixes. A group of one leaves
after each pass:

1. Windows are grouped by the hash of their anchor: of all their strings of
   ``ANCHOR`` bytes, the one with the smallest hash. Neighbouring windows mostly
   share their anchor, so they are one row.
2. These rows are grouped by a 128-bit digest of all the bytes that their windows
   cover. Where two rows agree, all their windows are repeated. This settles copies
   of documents.
3. Only rows that share an anchor but not the rest are compared window by window, at
   full depth: hashes find equal windows, and their bytes confirm them.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flotaspark.llm.near_dup import _POWERS, _mix
from flotaspark.llm.store import stored, whole_groups

ANCHOR = 128
# Groups of more rows than this compare digests of their windows in a shuffle, not in one task.
GROUP_ROWS = 20_000
# Bits of a sort value that hold the place in the text.
_PLACE = 30
_VALUE = np.random.default_rng(29).integers(1, 2**63, 256, dtype=np.uint64)


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


class Hashes:
    """Hashes of any part of some bytes, from running sums."""

    def __init__(self, data: np.ndarray):
        up, self.down = _POWERS.get(len(data) + 1)
        self.total = np.concatenate([[np.uint64(0)],
                                     np.cumsum(_VALUE[data] * up[:len(data)])])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mix((self.total[ends] - self.total[starts]) * self.down[starts])


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n - width + 1], ahead[width - 1:n])


def digest(data: memoryview | bytes) -> bytes:
    return hashlib.blake2b(data, digest_size=16).digest()


def anchor_rows(data: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with a common anchor: first and last start, anchor hash, digest of all.

    The leftmost of equal anchors counts, so the same window has the same anchor
    at the same place wherever it stands.
    """
    if len(data) < length:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none.astype(object)
    hashes = Hashes(data)
    at = np.arange(len(data) - anchor + 1)
    grams = hashes.of(at, at + anchor)
    place = np.uint64((1 << _PLACE) - 1)
    least = sliding_least((grams & ~place) | at.astype(np.uint64), length - anchor + 1)
    chosen = (least & place).astype(np.int64)
    first = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
    last = np.append(first[1:], len(chosen)) - 1
    view = memoryview(data)
    whole = np.empty(len(first), dtype=object)
    whole[:] = [digest(view[a:b]) for a, b in zip(first.tolist(), (last + length).tolist())]
    return first, last, grams[chosen[first]].astype(np.int64), whole


def windows_of(contexts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The context of each window of all contexts, its start there, and in all of them joined."""
    sizes = np.array([len(c) for c in contexts])
    begin = np.cumsum(sizes) - sizes
    count = sizes - length + 1
    owner = np.repeat(np.arange(len(sizes)), count)
    start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return owner, start, begin[owner] + start


def occurs_again(data: bytes, at: np.ndarray, length: int) -> np.ndarray:
    """Whether each string of ``length`` bytes, starting at ``at``, equals another of them."""
    hashes = Hashes(np.frombuffer(data, dtype=np.uint8)).of(at, at + length)
    _, one, which, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    again = count[which] > 1
    mine, other = at[again], at[one[which]][again]
    # Neighbours that equal neighbours are compared in one piece.
    first = np.flatnonzero(np.append(True, (np.diff(mine) != 1) | (np.diff(other) != 1))[:len(mine)])
    last = np.append(first[1:], len(mine))[:len(first)] - 1
    if all(data[a:b + length] == data[c:d + length] for a, b, c, d in zip(
            mine[first].tolist(), mine[last].tolist(), other[first].tolist(), other[last].tolist())):
        return again
    # Two different strings have one hash.
    counts = Counter(digests := [digest(data[a:a + length]) for a in at.tolist()])
    return np.array([counts[d] > 1 for d in digests])


def repeated_spans(df: DataFrame, key_col: str, text_col: str, length: int) -> DataFrame:
    """Runs of repeated windows (``key``, ``first`` and ``last`` start), some of them overlapping."""
    anchor = max(1, min(ANCHOR, length // 2))
    texts = df.select(F.col(key_col).alias("key"), F.col(text_col).alias("text"))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [anchor_rows(_bytes(t), length, anchor) for t in batch["text"]]
            columns = [np.concatenate(c) for c in zip(*rows)]
            yield pd.DataFrame({"key": np.repeat(batch["key"].to_numpy(), [len(r[0]) for r in rows]),
                                **dict(zip(["first", "last", "anchor", "whole"], columns))})

    rows = stored(texts.mapInPandas(find, "key long, first long, last long, anchor long, "
                                          "whole binary"), "anchors")
    kinds = stored(rows.groupBy("anchor", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "first", "last")).alias("one")), "kinds")
    copies = (rows.join(kinds.where("n > 1").select("anchor", "whole"), ["anchor", "whole"],
                        "left_semi").select("key", "first", "last"))
    groups = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    open_rows = kinds.join(groups, "anchor").select("anchor", "kinds", "one.*")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, text, places in zip(batch["key"], batch["text"], batch["places"]):
                data = _bytes(text).tobytes()
                out += [(key, p["anchor"], p["kinds"], p["first"],
                         data[p["first"]:p["last"] + length]) for p in places]
            yield pd.DataFrame(out, columns=["key", "anchor", "kinds", "first", "context"])

    # A text's places are fewer than its bytes.
    places = open_rows.groupBy("key").agg(
        F.collect_list(F.struct("anchor", "kinds", "first", "last")).alias("places"))
    contexts = stored(texts.join(places, "key").mapInPandas(
        cut, "key long, anchor long, kinds long, first long, context binary"), "contexts")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, ["anchor"]):
            contexts = frame["context"].tolist()
            owner, start, at = windows_of(contexts, length)
            again = occurs_again(b"".join(contexts), at, length)
            owner, start = owner[again], start[again]
            new = np.append(True, (owner[1:] != owner[:-1]) | (start[1:] != start[:-1] + 1))
            a = np.flatnonzero(new[:len(owner)])
            b = np.append(a[1:], len(owner))[:len(a)] - 1
            first = frame["first"].to_numpy()
            yield pd.DataFrame({"key": frame["key"].to_numpy()[owner[a]],
                                "first": first[owner[a]] + start[a],
                                "last": first[owner[a]] + start[b]})

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.iloc[i:i + 1000]
                owner, start, at = windows_of(part["context"].tolist(), length)
                data = memoryview(b"".join(part["context"]))
                first = part["first"].to_numpy()[owner] + start
                yield pd.DataFrame({"window": [digest(data[a:a + length]) for a in at.tolist()],
                                    "key": part["key"].to_numpy()[owner], "first": first, "last": first})

    small = (contexts.where(F.col("kinds") <= GROUP_ROWS).repartition("anchor")
             .sortWithinPartitions("anchor").mapInPandas(compare, "key long, first long, last long"))
    windows = contexts.where(F.col("kinds") > GROUP_ROWS).mapInPandas(
        spread, "window binary, key long, first long, last long")
    again = windows.groupBy("window").count().where("count > 1").select("window")
    large = windows.join(again, "window", "left_semi").select("key", "first", "last")
    return copies.union(small).union(large)


def remove_repeats(df: DataFrame, id_col: str, text_col: str, length: int = 400) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere.

    Texts are taken as UTF-8, null as empty. All occurrences go, in the same text
    too, and strings are judged as the texts were before. Returns one row per
    row of ``df``: its id, ``kept`` (binary, as a cut may split a character),
    ``n_bytes``, ``n_removed`` and ``n_spans``, the number of removed runs.
    Repeated rows are elsewhere to each other.
    """
    if length < 2:
        raise ValueError("a repeated string needs at least two bytes")
    key_type = df.schema[id_col].dataType.simpleString()
    # Rows with the same id and text may share a key: what is repeated in one is so in both.
    texts = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn(
        "key", F.xxhash64("id", "text"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row, text, runs in zip(batch["id"], batch["text"], batch["runs"]):
                data = _bytes(text)
                edge = np.zeros(len(data) + 1, dtype=np.int64)
                for run in runs if runs is not None else ():
                    edge[run["first"]] += 1
                    edge[run["last"] + length] -= 1
                gone = np.cumsum(edge[:-1]) > 0
                starts = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((row, data[~gone].tobytes(), len(data), int(gone.sum()), starts))
            yield pd.DataFrame(out, columns=["id", "kept", "n_bytes", "n_removed", "n_spans"])

    runs = (repeated_spans(texts, "key", "text", length).groupBy("key", "first")
            .agg(F.max("last").alias("last"))
            .groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("runs")))
    return (texts.join(runs, "key", "left").select("id", "text", "runs")
            .mapInPandas(cut, f"id {key_type}, kept binary, n_bytes long, n_removed long, "
                              "n_spans long")
            .withColumnRenamed("id", id_col))


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without its repeated strings of 400 bytes."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return remove_repeats(docs, "doc_id", "text").select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
