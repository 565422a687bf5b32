"""Short codes for vectors: k-means over parts of them, with trees on both sides.

Vectors become whole numbers and are cut into parts, each with a codebook of its own.
In every round each part takes its nearest entry, and each entry moves to the mean of
its parts. Parts and entries both lie in trees whose nodes know their box. A pair of
nodes is dropped once the boxes are farther apart than another entry can be from any of
the node's parts. If a node is left with one entry, all its parts take it at once and
their stored sum is added; only leaves that stay uncertain measure distances. All
arithmetic is on integers, so results don't depend on how the rows are dealt.

Rows are stored as blocks with their trees once, and each round reads these. Only the
sums for each entry go to the driver.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flotaspark.llm.store import stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Rows in a block, and parts in a leaf of its trees.
BLOCK_ROWS = 8_192
LEAF_PARTS = 32
# Scaled components must be smaller, so that distances fit 64 bits.
LARGEST = 2 ** 27


class Tree:
    """Boxes around integer points. The points of a node lie next to each other in ``order``."""

    FIELDS = ("points", "order", "first", "end", "left", "right", "low", "high", "total")

    def __init__(self, points: np.ndarray, leaf: int):
        order = np.arange(len(points))
        nodes: list[tuple[int, int]] = [(0, len(points))]
        left: list[int] = []
        right: list[int] = []
        for first, end in nodes:  # grows meanwhile
            own = points[order[first:end]]
            spread = own.max(axis=0) - own.min(axis=0)
            if end - first > leaf and spread.any():
                middle = (end - first) // 2
                by = np.argpartition(own[:, spread.argmax()], middle)
                order[first:end] = order[first:end][by]
                left.append(len(nodes))
                right.append(len(nodes) + 1)
                nodes += [(first, first + middle), (first + middle, end)]
            else:
                left.append(-1)
                right.append(-1)
        self.points, self.order = points[order], order
        self.first, self.end = np.array(nodes).T
        self.left, self.right = np.array(left), np.array(right)
        # Nodes cover the points between two bounds, each child a part of its parent's.
        self.low = np.array([self.points[a:b].min(axis=0) for a, b in nodes])
        self.high = np.array([self.points[a:b].max(axis=0) for a, b in nodes])
        self.total = np.array([self.points[a:b].sum(axis=0) for a, b in nodes])

    @classmethod
    def load(cls, fields: dict[str, np.ndarray]) -> Tree:
        tree = cls.__new__(cls)
        tree.__dict__.update(fields)
        return tree


def _children(tree: Tree, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two children of each node, or a leaf itself and -1."""
    leaf = tree.left[nodes] < 0
    return np.where(leaf, nodes, tree.left[nodes]), np.where(leaf, -1, tree.right[nodes])


def nearest_entries(tree: Tree, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each point in the tree's order, and each entry's count and sum.

    Of entries at the same distance the first one counts.
    """
    count = np.zeros(len(codebook), dtype=np.int64)
    total = np.zeros_like(codebook)
    nearest = np.empty(len(tree.points), dtype=np.int64)
    # An entry that equals an earlier one never wins.
    _, own = np.unique(codebook, axis=0, return_index=True)
    own.sort()
    entries = Tree(codebook[own], 1)
    index = own[entries.order]
    p, e = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)
    while len(p):
        # Pairs of nodes, sorted by the points' node.
        gap = np.maximum(0, np.maximum(tree.low[p] - entries.high[e], entries.low[e] - tree.high[p]))
        reach = np.maximum(tree.high[p] - entries.low[e], entries.high[e] - tree.low[p])
        starts = np.flatnonzero(np.diff(p, prepend=-1))
        size = np.diff(starts, append=len(p))
        bound = np.repeat(np.minimum.reduceat((reach * reach).sum(axis=1), starts), size)
        kept = (gap * gap).sum(axis=1) <= bound
        p, e = p[kept], e[kept]
        starts = np.flatnonzero(np.diff(p, prepend=-1))
        size = np.diff(starts, append=len(p))
        settled = (size == 1) & (entries.left[e[starts]] < 0)
        for node, entry in zip(p[starts[settled]], index[entries.first[e[starts[settled]]]]):
            nearest[tree.first[node]:tree.end[node]] = entry
            count[entry] += tree.end[node] - tree.first[node]
            total[entry] += tree.total[node]
        # Leaves whose pairs are all leaves can't be split any more.
        leaves = np.logical_and.reduceat((tree.left[p] < 0) & (entries.left[e] < 0), starts)
        for at, n in zip(starts[leaves & ~settled], size[leaves & ~settled]):
            part = slice(tree.first[p[at]], tree.end[p[at]])
            among = np.sort(index[entries.first[e[at:at + n]]])
            points, options = tree.points[part], codebook[among]
            distance = (options * options).sum(axis=1) - 2 * (points @ options.T)
            nearest[part] = among[distance.argmin(axis=1)]
            np.add.at(count, nearest[part], 1)
            np.add.at(total, nearest[part], points)
        open_pairs = np.repeat(~(settled | leaves), size)
        p, e = p[open_pairs], e[open_pairs]
        points, options = _children(tree, p), _children(entries, e)
        p, e = (np.concatenate(x) for x in zip(*[(a, b) for a in points for b in options]))
        real = (p >= 0) & (e >= 0)
        p, e = p[real], e[real]
        order = np.argsort(p, kind="stable")
        p, e = p[order], e[order]
    return nearest, count, total


def _pack(trees: list[Tree]) -> bytes:
    out = io.BytesIO()
    np.savez(out, **{f"{name}{i}": getattr(tree, name) for i, tree in enumerate(trees)
                     for name in Tree.FIELDS})
    return out.getvalue()


def _unpack(data: bytes, parts: int) -> list[Tree]:
    with np.load(io.BytesIO(data)) as found:
        return [Tree.load({name: found[f"{name}{i}"] for name in Tree.FIELDS})
                for i in range(parts)]


def _scaled(vectors: list[np.ndarray], scale: int) -> np.ndarray:
    whole = np.floor(np.vstack(vectors).astype(np.float64) * scale)
    if np.abs(whole).max(initial=0) >= LARGEST:
        raise ValueError(f"a component is beyond {LARGEST / scale:g}")
    return whole.astype(np.int64)


def vector_codes(df: DataFrame, id_column: str, vector_column: str, parts: int = PARTS,
                 entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
                 keep: list[str] | None = None) -> tuple[DataFrame, np.ndarray]:
    """A code for every vector, and the codebooks that it refers to.

    Returns ``id_column``, the columns in ``keep``, ``code`` (the entry of each part, two
    hexadecimal digits each) and ``error`` (the squared distance to the entries in scaled
    units), and an array of parts x entries x positions. Codebooks start as the vectors with
    the smallest ids; with fewer rows than entries, each row starts one.

    Vectors that are null or hold null or infinite components or NaN are left out, and an
    empty table has no codes. Rows with the same id each count, as do equal vectors. All
    vectors must have the same length, a multiple of ``parts``.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has room for 1 to 256 entries")
    keep = keep or []
    value = F.col("vector")
    rows = df.select(F.col(id_column).alias("key"), F.struct(*keep).alias("kept") if keep else
                     F.lit(0).alias("kept"), F.col(vector_column).alias("vector"))
    rows = rows.where(value.isNotNull() & F.forall(value, lambda x: (
        x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))))
    first = rows.orderBy(F.asc_nulls_last("key"), "vector").limit(entries).collect()
    if not first:
        codes = rows.select(F.col("key").alias(id_column), *([] if not keep else ["kept.*"]),
                            F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
        return codes, np.zeros((parts, 0, 0), dtype=np.int64)
    width = len(first[0].vector)
    if not width or width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} parts")
    if any(len(r.vector) != width for r in first):
        raise ValueError(f"a vector doesn't have {width} components")
    part = width // parts
    books = np.stack(np.split(_scaled([np.array(r.vector) for r in first], scale), parts, axis=1))
    rows = rows.withColumn("vector", F.when(F.size("vector") == width, value).otherwise(
        F.raise_error(f"a vector doesn't have {width} components")))

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _blocks(batches):
            whole = _scaled(block["vector"].to_list(), scale)
            trees = [Tree(x, LEAF_PARTS) for x in np.split(whole, parts, axis=1)]
            yield pd.DataFrame({"rows": [block[["key", "kept"]].to_dict("records")],
                                "trees": [_pack(trees)]})

    kinds = rows.schema
    row = f"struct<key:{kinds['key'].dataType.simpleString()},kept:{kinds['kept'].dataType.simpleString()}>"
    blocks = stored(rows.mapInPandas(build, f"rows array<{row}>, trees binary"), "vector_blocks")

    for _ in range(rounds):
        def add_up(batches: Iterator[pd.DataFrame], books=books) -> Iterator[pd.DataFrame]:
            count, total = np.zeros(books.shape[:2], dtype=np.int64), np.zeros_like(books)
            for batch in batches:
                for data in batch["trees"]:
                    for i, tree in enumerate(_unpack(data, parts)):
                        _, n, s = nearest_entries(tree, books[i])
                        count[i] += n
                        total[i] += s
            part_of, entry = np.nonzero(count)
            if len(part_of):
                yield pd.DataFrame({"part": part_of, "entry": entry, "n": count[part_of, entry],
                                    "total": total[part_of, entry].tolist()})

        sums = (blocks.select("trees")
                .mapInPandas(add_up, "part int, entry int, n long, total array<long>")
                .groupBy("part", "entry")
                .agg(F.sum("n").alias("n"), *[F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(part)]))
        books = books.copy()
        for i, entry, n, *total in sums.collect():  # a row for each entry at most
            books[i, entry] = np.array(total) // n

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for own, data in zip(batch["rows"], batch["trees"]):
                codes = np.zeros((len(own), parts), dtype=np.uint8)
                error = np.zeros(len(own), dtype=np.int64)
                for i, tree in enumerate(_unpack(data, parts)):
                    found = nearest_entries(tree, books[i])[0]
                    codes[tree.order, i] = found
                    error[tree.order] += ((tree.points - books[i][found]) ** 2).sum(axis=1)
                yield pd.DataFrame({"row": list(own), "code": [c.tobytes().hex() for c in codes],
                                    "error": error})

    codes = blocks.mapInPandas(assign, f"row {row}, code string, error long")
    return codes.select(F.col("row.key").alias(id_column), *(["row.kept.*"] if keep else []),
                        "code", "error"), books


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= BLOCK_ROWS:
            yield pd.concat(waiting, ignore_index=True)
            waiting = []
    if sum(map(len, waiting)):
        yield pd.concat(waiting, ignore_index=True)


def embedding_codes(spark: SparkSession, base: str) -> DataFrame:
    """The code of every embedding, the summed error of its label and a digest of the codebooks."""
    table = spark.read.parquet(f"{base}/embeddings.parquet")
    codes, books = vector_codes(table, "vec_id", "embedding", keep=["label"])
    codes = stored(codes, "vector_codes")
    errors = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return (codes.join(errors, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
