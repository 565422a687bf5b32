"""Helpers for jobs of several steps: stored steps, sorted groups and components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flotaspark.session import work_root
from flotaspark.sources.sinks import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    What follows starts from files that every executor can read, so a lost
    executor costs no earlier step, and the planner knows the table's true size.
    """
    spark = df.sparkSession
    path = new_run_dir(work_root(spark), name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Cut batches of rows sorted by ``keys`` anew, so that no group is split between two."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = np.ones(len(batch), dtype=bool)
        for key in keys:
            last &= batch[key].to_numpy() == batch[key].iloc[-1]
        cut = int(np.argmax(last))  # where the last group of the batch starts
        if cut or waiting and any(waiting[-1][k].iloc[-1] != batch[k].iloc[0] for k in keys):
            if not cut:
                yield pd.concat(waiting, ignore_index=True)
                waiting = [batch]
                continue
            yield pd.concat([*waiting, batch.iloc[:cut]], ignore_index=True)
            waiting = [batch.iloc[cut:]]
        else:
            waiting.append(batch)
    if waiting:
        yield pd.concat(waiting, ignore_index=True)


def group_bounds(frame: pd.DataFrame, keys: list[str]) -> np.ndarray:
    """Where each group of a sorted frame starts, and the number of rows."""
    new = np.zeros(len(frame), dtype=bool)
    new[:1] = True
    for key in keys:
        values = frame[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(new), len(frame))


def in_block_pairs(df: DataFrame, blocks: str, by: str) -> DataFrame:
    """Deal the rows of large groups to pairs of blocks: columns ``first`` and ``second``.

    A group with ``blocks`` = n is cut into n parts by a hash of ``by``. Each row
    goes to the n pairs that hold its part, so any two rows of the group meet in
    one pair, and no task needs more than two parts at a time.
    """
    own = F.pmod(F.xxhash64(by), F.col(blocks))
    return (df.withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)))
            .withColumns({"first": F.least("own", "other"), "second": F.greatest("own", "other")})
            .drop("own", "other", blocks))


def components(links: DataFrame) -> DataFrame:
    """Connected components of the pairs (a, b): ``node`` and the smallest node it reaches.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node it knows. Chains
    shrink fast and no node's neighbours are ever gathered. Pairs of a node
    with itself are ignored, and no pairs give no rows.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b <> m")
                 .select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))).distinct())
        edges = stored(small, "links")
        now = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
