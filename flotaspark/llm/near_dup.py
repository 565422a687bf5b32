"""Near-duplicate documents by bottom-k sketches.

A document is the set of its word shingles, hashed by one function. Its sketch
holds the smallest hashes of the set.

1. Documents with equal sets are one class from here on.
2. Each class is entered in the inverted lists of its ``POSTED`` smallest hashes.
   Two sets of Jaccard similarity s miss each other there with a probability of
   (1 - s) ** POSTED.
3. Within a list, pairs of like size are compared by the sketch of their union,
   which estimates their similarity. Pairs well below the threshold go.
4. The other pairs join classes into loose groups. Inside a loose group the full
   sets are compared, and only pairs that reach the threshold are links.

Lists and groups too large for a task are dealt to pairs of blocks. No step
writes down all pairs of a group: a search through a group only compares what is
not connected yet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flotaspark.llm.store import components, group_bounds, in_block_pairs, stored, whole_groups

SKETCH = 32
POSTED = 8
# How far an estimate may lie under the threshold: six standard deviations at 0.8.
SLACK = 0.42
# Rows of an inverted list, and shingles of a loose group, that one block holds.
LIST_BLOCK = 4096
GROUP_BLOCK = 1_000_000
# Lists up to this length are compared pair by pair.
SHORT_LIST = 32
_EMPTY = np.uint32(0xFFFFFFFF)

# Hash value of each byte, with A-Z as a-z, and the bytes that separate words.
_VALUE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_VALUE[65:91] = _VALUE[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


class _Powers:
    """Powers of the base and of its inverse, for as long as the longest text so far."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            n = max(n, 2 * len(self.up))
            inverse = pow(_BASE, -1, 2**64)
            self.up = np.cumprod(np.append(np.uint64(1), np.full(n, _BASE, dtype=np.uint64)))
            self.down = np.cumprod(np.append(np.uint64(1), np.full(n, inverse, dtype=np.uint64)))
        return self.up, self.down


_POWERS = _Powers()


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread hashes evenly over 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """A hash per word of the text: runs of anything but ASCII white space, A-Z lower-cased."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    if not len(data):
        return np.zeros(0, dtype=np.uint64)
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _POWERS.get(len(data))
    total = np.concatenate([[np.uint64(0)], np.cumsum(_VALUE[data] * up[:len(data)])])
    return _mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles of so many words.

    A shorter text is one shingle; a null text or one without words has none.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    n = min(words, len(hashes))
    total = np.full(len(hashes) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        total = _mix(total + hashes[i:len(hashes) - n + 1 + i])
    return np.unique(total)


def _sketches(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype="<u4").reshape(-1, SKETCH)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity per row of two arrays of sketches, from the smallest hashes of the union."""
    both = np.sort(np.hstack([a, b]), axis=1)
    real = both != _EMPTY
    again = np.zeros_like(real)
    again[:, 1:] = (both[:, 1:] == both[:, :-1]) & real[:, 1:]
    rank = np.cumsum(real & ~again, axis=1)
    shared = (again & (rank <= SKETCH)).sum(axis=1)
    return shared / np.maximum(1, np.minimum(rank[:, -1], SKETCH))


class Search:
    """Joins the sets of a group into components and keeps only the links it needs.

    Starts at one set, finds all sets not yet reached that ``accept`` takes, and
    goes on from those. Sets that were reached leave the index, so a group of
    copies costs little more than reading it.
    """

    def __init__(self, values: np.ndarray, owner: np.ndarray, count: int):
        self.bounds = np.searchsorted(owner, np.arange(count + 1))
        self.codes = np.unique(values, return_inverse=True)[1]
        self.owner = owner
        self.waiting = np.ones(count, dtype=bool)
        self.index()

    def index(self) -> None:
        keep = self.waiting[self.owner]
        codes, owner = self.codes[keep], self.owner[keep]
        order = np.argsort(codes, kind="stable")
        self.posted = owner[order]
        self.starts = np.searchsorted(codes[order], np.arange(self.codes.max(initial=0) + 2))
        self.indexed = int(self.waiting.sum())

    def shared(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Sets not reached yet that share values with set i, and how many."""
        codes = self.codes[self.bounds[i]:self.bounds[i + 1]]
        a, n = self.starts[codes], self.starts[codes + 1] - self.starts[codes]
        at = np.repeat(a - np.cumsum(n) + n, n) + np.arange(n.sum())
        counts = np.bincount(self.posted[at], minlength=len(self.waiting))
        found = np.flatnonzero((counts > 0) & self.waiting)
        return found, counts[found]

    def links(self, accept) -> Iterator[tuple[int, int]]:
        for first in range(len(self.waiting)):
            if not self.waiting[first]:
                continue
            self.waiting[first] = False
            queue = [first]
            while queue:
                i = queue.pop()
                found, counts = self.shared(i)
                if len(found):
                    found = found[accept(i, found, counts)]
                    self.waiting[found] = False
                    queue += found.tolist()
                    yield from ((i, j) for j in found.tolist())
                    left = int(self.waiting.sum())
                    if not left:
                        return
                    if self.indexed > 64 and left < self.indexed / 2:
                        self.index()


def _frame(pairs: list) -> pd.DataFrame:
    return pd.DataFrame(np.array(pairs, dtype=np.int64).reshape(-1, 2), columns=["a", "b"])


def loose_links(classes: DataFrame, threshold: float) -> DataFrame:
    """Pairs of classes (a, b) that meet in an inverted list and may reach the threshold."""
    posts = classes.select("id", "n", "sketch", F.explode("posted").alias("value"))
    long = (posts.groupBy("value").count().where(F.col("count") > LIST_BLOCK)
            .select("value", F.ceil(F.col("count") / LIST_BLOCK).cast("long").alias("blocks")))
    dealt = in_block_pairs(posts.join(long, "value", "left")
                           .withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long"))),
                           "blocks", "id")
    keys = ["value", "first", "second"]
    least = threshold - SLACK

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, keys):
            bounds = group_bounds(frame, keys)
            sizes = np.diff(bounds)
            ids, n = frame["id"].to_numpy(), frame["n"].to_numpy()
            sketches = _sketches(frame["sketch"])
            # Short lists: each row with those before it in its list.
            start = np.repeat(bounds[:-1], sizes)
            row = np.arange(len(frame))
            back = np.where(np.repeat(sizes, sizes) <= SHORT_LIST, row - start, 0)
            a = np.repeat(row, back)
            b = np.arange(len(a)) - np.repeat(np.cumsum(back) - back, back) + start[a]
            alike = np.minimum(n[a], n[b]) >= threshold * np.maximum(n[a], n[b])
            a, b = a[alike], b[alike]
            for i in range(0, len(a), 50_000):
                x, y = a[i:i + 50_000], b[i:i + 50_000]
                good = estimate(sketches[x], sketches[y]) >= least
                yield pd.DataFrame({"a": ids[x[good]], "b": ids[y[good]]})
            for at in np.flatnonzero(sizes > SHORT_LIST):
                part = slice(bounds[at], bounds[at + 1])
                own, size = sketches[part], n[part]
                real = own != _EMPTY
                search = Search(own[real], np.repeat(np.arange(len(own)), real.sum(axis=1)),
                                len(own))

                def accept(i, found, counts):
                    good = (np.minimum(size[i], size[found])
                            >= threshold * np.maximum(size[i], size[found]))
                    good[good] = estimate(np.broadcast_to(own[i], (good.sum(), SKETCH)),
                                          own[found[good]]) >= least
                    return good

                yield _frame([(ids[part][i], ids[part][j]) for i, j in search.links(accept)])

    return (dealt.repartition(*keys).sortWithinPartitions(*keys)
            .mapInPandas(compare, "a long, b long").distinct())


def exact_links(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between the ``texts`` (id, text, n, component) of each component.

    Compares full shingle sets: 100 * intersection >= percent * union.
    """
    blocks = texts.groupBy("component").agg(
        F.ceil(F.sum("n") / GROUP_BLOCK).cast("long").alias("blocks"))
    keys = ["component", "first", "second"]

    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["shingles"] = [shingle_set(t, words).tobytes() for t in batch.pop("text")]
            yield batch

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, keys):
            bounds = group_bounds(frame, keys)
            for start, end in zip(bounds[:-1], bounds[1:]):
                group = frame.iloc[start:end]
                ids, n = group["id"].to_numpy(), group["n"].to_numpy()
                search = Search(np.frombuffer(b"".join(group["shingles"]), dtype="<u8"),
                                np.repeat(np.arange(len(n)), n), len(n))

                def accept(i, found, counts):
                    return 100 * counts >= percent * (n[i] + n[found] - counts)

                yield _frame([(ids[i], ids[j]) for i, j in search.links(accept)])

    sets = texts.join(blocks, "component").select("component", "id", "n", "blocks", "text")
    sets = sets.mapInPandas(shingle, "component long, id long, n long, blocks long, "
                                     "shingles binary")
    return (in_block_pairs(sets, "blocks", "id").repartition(*keys).sortWithinPartitions(*keys)
            .mapInPandas(compare, "a long, b long").distinct())


def near_duplicates(df: DataFrame, id_col: str, text_col: str, words: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per row of ``df``: its id, ``n_shingles`` and ``component_id``.

    Documents are linked if their sets of shingles of ``words`` words have a
    Jaccard similarity of at least ``percent``; ``component_id`` is the smallest
    id reachable over links, the own id included. Texts that are null or without
    words are linked with nothing. Ids are whole numbers; rows with the same id
    count as one document for links if their texts are equal too, and rows
    without an id keep a null component.
    """
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, words) for t in batch["text"]]
            cells = np.full((len(sets), SKETCH), _EMPTY, dtype="<u4")
            for row, own in zip(cells, sets):
                row[:len(own)] = own[:SKETCH] >> np.uint64(32)
            yield pd.DataFrame({
                "id": batch["id"], "n": [len(s) for s in sets],
                "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                "sketch": [row.tobytes() for row in cells],
                "posted": [s[:POSTED].astype(np.int64) for s in sets]})

    texts = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = stored(texts.mapInPandas(sketch, "id long, n long, digest binary, sketch binary, "
                                            "posted array<long>"), "sketches")
    full = rows.where("n > 0 AND id IS NOT NULL")
    first = stored(full.groupBy("digest").agg(F.min("id").alias("id")), "classes")
    classes = full.join(first, ["digest", "id"], "left_semi").dropDuplicates(["digest"])
    groups = components(loose_links(classes, percent / 100))
    members = (classes.select("id", "n").join(groups.withColumnRenamed("node", "id"), "id")
               .join(texts, "id"))
    linked = components(exact_links(members, words, percent))
    of_class = (first.join(linked.withColumnRenamed("node", "id"), "id", "left")
                .select("digest", F.coalesce("component", "id").alias("component")))
    lone = rows.where("n = 0 OR id IS NULL").select("id", "n", F.col("id").alias("component"))
    return (full.join(of_class, "digest").select("id", "n", "component").union(lone)
            .toDF(id_col, "n_shingles", "component_id"))


def document_components(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all documents (shingles of three words, 85 %), and which to keep."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return near_duplicates(docs, "doc_id", "text", words=3, percent=85).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
