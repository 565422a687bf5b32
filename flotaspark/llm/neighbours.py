"""Approximate nearest neighbours by projections to a few dimensions.

Every unit vector is projected on a few random Gaussian directions. The Gaussian
distribution is stable: the squared projected distance of two vectors, divided
by their true one, follows a chi-square distribution. A kd-tree over the
projections gives candidates in the order of their projected distance, and their
true cosine is taken. The search stops once a vector nearer than the k-th found
would, with the wanted confidence, have had a smaller projected distance than
what comes next.

The upper part of the tree deals the table to cells; its splits come from a
bounded sample, but every row is indexed. A query first looks through its own
cell, then only through those that the stopping test doesn't exclude.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flotaspark.llm.store import stored

DIMENSIONS = 10
CONFIDENCE = 0.98
# Rows whose projections set the splits between cells, and rows that a cell should have.
SAMPLE_ROWS = 16_384
CELL_ROWS = 8_192
LEAF_ROWS = 128
# Projections of equal vectors may differ in their last bits, by less than this squared gap.
ROUNDING = 1e-20


def directions(size: int, dimensions: int) -> np.ndarray:
    return np.random.default_rng(5).standard_normal((size, dimensions))


def chi_square(x: np.ndarray, degrees: int) -> np.ndarray:
    """Distribution function of chi-square for an even number of degrees of freedom."""
    half = np.minimum(np.asarray(x) / 2, 700.0)
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(degrees // 2))


def build_cells(points: np.ndarray, rows: int) -> tuple[list, np.ndarray, np.ndarray]:
    """A kd-tree with leaves of at most ``rows`` points: splits, and lower and upper corners.

    A split is (dimension, limit, left, right), where left and right are splits
    or numbers of leaves. Equal points share a leaf.
    """
    low_corners, high_corners = [], []

    def split(part: np.ndarray, low: np.ndarray, high: np.ndarray):
        if len(part) > rows:
            spread = part.max(axis=0) - part.min(axis=0)
            d = int(spread.argmax())
            limit = float(np.partition(part[:, d], (len(part) - 1) // 2)[(len(part) - 1) // 2])
            left = part[:, d] <= limit
            if spread[d] > 0 and not left.all():
                cut_high, cut_low = high.copy(), low.copy()
                cut_high[d] = cut_low[d] = limit
                return d, limit, split(part[left], low, cut_high), split(part[~left], cut_low, high)
        low_corners.append(low)
        high_corners.append(high)
        return len(low_corners) - 1

    edge = np.full(points.shape[1], np.inf)
    tree = split(points, -edge, edge)
    return tree, np.array(low_corners), np.array(high_corners)


def cell_of(tree, points: np.ndarray) -> np.ndarray:
    """The leaf that each point falls into."""
    out = np.zeros(len(points), dtype=np.int64)
    todo = [(tree, np.arange(len(points)))]
    while todo:
        node, rows = todo.pop()
        if isinstance(node, tuple):
            d, limit, left, right = node
            low = points[rows, d] <= limit
            todo += [(left, rows[low]), (right, rows[~low])]
        else:
            out[rows] = node
    return out


def squared_gap(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from a point to each box."""
    gap = np.maximum(0, np.maximum(low - point, point - high))
    return (gap * gap).sum(axis=1)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.vstack(column.to_list()).astype(np.float64) if len(column) else np.zeros((0, 1))


class Index:
    """The vectors of one part of a cell."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, axes: np.ndarray):
        length = np.sqrt((vectors * vectors).sum(axis=1))
        points = (vectors / length[:, None]) @ axes
        tree, self.low, self.high = build_cells(points, LEAF_ROWS)
        leaf = cell_of(tree, points)
        order = np.lexsort((ids, leaf))
        self.ids, self.vectors, self.length = ids[order], vectors[order], length[order]
        self.bounds = np.searchsorted(leaf[order], np.arange(len(self.low) + 1))

    def search(self, own: int, vector: np.ndarray, axes: np.ndarray, k: int, best: float,
               confidence: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the nearest here, best first, at most k.

        ``best`` is the k-th cosine known from elsewhere.
        """
        length = np.sqrt((vector * vector).sum())
        gaps = squared_gap((vector / length) @ axes, self.low, self.high)
        order = np.argsort(gaps, kind="stable")
        ids, scores = np.zeros(0, dtype=np.int64), np.zeros(0)
        for leaf in order:
            distance = max(0.0, 2 - 2 * best)
            # No leaf at a distance of nothing is left out, so that equal vectors all count.
            if gaps[leaf] > ROUNDING and (distance <= 1e-14 or chi_square(
                    gaps[leaf] / distance, axes.shape[1]) >= confidence):
                break
            part = slice(self.bounds[leaf], self.bounds[leaf + 1])
            found = (self.vectors[part] * vector).sum(axis=1) / (self.length[part] * length)
            others = self.ids[part] != own
            ids = np.concatenate([ids, self.ids[part][others]])
            scores = np.concatenate([scores, found[others]])
            top = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top], scores[top]
            if len(scores) == k:
                best = max(best, float(scores[-1]))
        return ids, scores


def nearest_neighbours(df: DataFrame, id_col: str, vector_col: str, query: Column, k: int = 5,
                       dimensions: int = DIMENSIONS,
                       confidence: float = CONFIDENCE) -> DataFrame:
    """The k rows with the largest cosine for each row that ``query`` selects, itself left out.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, the
    cosine in double precision; ties go to the smaller id. Vectors that are
    null, zero, hold null or non-finite numbers, or differ in length from most,
    take no part, nor do rows without an id. Rows with a query's id are the
    query itself. ``dimensions`` must be even.
    """
    if dimensions % 2 or not 0 < confidence < 1:
        raise ValueError("dimensions must be even and the confidence between 0 and 1")
    vector = F.col("vector")
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (df.select(F.col(id_col).cast("long").alias("id"),
                      F.col(vector_col).cast("array<double>").alias("vector"),
                      F.coalesce(query, F.lit(False)).alias("asks"))
            .where(F.col("id").isNotNull() & vector.isNotNull() & whole
                   & F.exists(vector, lambda x: x != 0)))
    sizes = (rows.groupBy(F.size("vector").alias("size")).count()
             .orderBy(F.desc("count"), "size").limit(1).collect())
    if not sizes:
        return df.sparkSession.createDataFrame(
            [], f"query_id long, rank int, {id_col} long, score double")
    size, count = sizes[0]
    rows = rows.where(F.size("vector") == size)
    axes = directions(size, dimensions)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toPandas()
    points = _matrix(sample["vector"])
    points = (points / np.sqrt((points * points).sum(axis=1))[:, None]) @ axes
    tree, low, high = build_cells(points, max(32, len(points) * CELL_ROWS // count))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = _matrix(batch["vector"])
            if len(batch):
                unit = vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]
                yield batch.assign(cell=cell_of(tree, unit @ axes))

    placed = stored(rows.mapInPandas(place, "id long, vector array<double>, asks boolean, "
                                            "cell long"), "cells")
    # At most as many cells as the sample has rows.
    parts = {r["cell"]: -(-r["count"] // (2 * CELL_ROWS))
             for r in placed.groupBy("cell").count().collect()}
    part_count = np.array([parts.get(c, 0) for c in range(len(low))])
    own_parts = F.get(F.lit([int(p) for p in part_count]), F.col("cell").cast("int"))
    placed = placed.withColumn("part", F.pmod(F.xxhash64("id"), own_parts))
    keys = ["cell", "part"]
    indexed = placed.select(*keys, F.lit(0).alias("turn"), "id", "vector",
                            F.lit(-1.0).alias("best"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come by part, its vectors first and then the queries against them."""
        here, waiting, index = None, [], None
        for batch in batches:
            for key, group in batch.groupby([*keys, "turn"], sort=True):
                if key[:2] != here:
                    here, waiting, index = key[:2], [], None
                if key[2] == 0:
                    waiting.append(group)
                    continue
                if not waiting and index is None:
                    continue
                if index is None:
                    own = pd.concat(waiting)
                    index, waiting = Index(own["id"].to_numpy(), _matrix(own["vector"]), axes), []
                out = []
                for own, vector, best in zip(group["id"], _matrix(group["vector"]), group["best"]):
                    ids, scores = index.search(own, vector, axes, k, best, confidence)
                    out.append(pd.DataFrame({"query_id": own, "id": ids, "score": scores}))
                yield pd.concat(out)

    def run(queries: DataFrame) -> DataFrame:
        found = (indexed.union(queries.select(*keys, F.lit(1), "id", "vector", "best"))
                 .repartition(*keys).sortWithinPartitions(*keys, "turn")
                 .mapInPandas(search, "query_id long, id long, score double"))
        return stored(found, "neighbours")

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The other parts that each query has to look through."""
        for batch in batches:
            for own, vector, cell, part, best in batch.itertuples(index=False):
                vector = np.asarray(vector, dtype=np.float64)
                gaps = squared_gap((vector / np.sqrt((vector * vector).sum())) @ axes, low, high)
                distance = max(2 - 2 * best, 1e-300)
                near = np.flatnonzero((gaps <= ROUNDING) | (chi_square(gaps / distance, dimensions)
                                                            < confidence))
                cells = np.repeat(near, part_count[near])
                numbers = np.concatenate([np.arange(part_count[c]) for c in near])
                other = (cells != cell) | (numbers != part)
                if other.any():
                    yield pd.DataFrame({"id": own, "vector": [vector] * int(other.sum()),
                                        "cell": cells[other], "part": numbers[other],
                                        "best": best})

    asking = placed.where("asks").select("id", "vector", *keys).dropDuplicates(["id"])
    home = run(asking.withColumn("best", F.lit(-1.0)))
    known = home.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count("*") >= k, F.min("score")).otherwise(-1.0).alias("best"))
    away = run(asking.join(known, "id", "left")
               .select("id", "vector", *keys, F.coalesce("best", F.lit(-1.0)).alias("best"))
               .mapInPandas(visits, "id long, vector array<double>, cell long, part long, "
                                    "best double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (home.union(away).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    rows = spark.read.parquet(f"{base}/embeddings.parquet")
    return nearest_neighbours(rows, "vec_id", "embedding", F.col("vec_id") % 50 == 0)
