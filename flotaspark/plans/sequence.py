"""Previous and next value within a key, in a given order, without sending a
whole key to one task.

A window partitioned by the key alone puts every row of a hot key (a route
with a third of all requests, say) into one task. Here rows are windowed
within (key, bucket of the order column); the first (or last) row of each
bucket then takes its neighbour from a small table with one row per
(key, bucket), itself windowed by key. The result equals ``lag``/``lead``
over the whole key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Width of the order-column buckets: a task holds at most this many rows of a key.
DEFAULT_SPAN = 1 << 16


def _bucketed(df: DataFrame, order: str, span: int) -> DataFrame:
    return df.withColumn("_bucket", F.floor(F.col(order) / F.lit(span)).cast("bigint"))


def previous_in_key(df: DataFrame, key: str, order: str, value: str, out: str,
                    span: int = DEFAULT_SPAN, tiebreak: str | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the row before, by ``order`` then ``tiebreak``.

    ``order`` is numeric (it is bucketed); (``order``, ``tiebreak``) must be
    unique within ``key``.
    """
    d = _bucketed(df, order, span)
    sort = [order] + ([tiebreak] if tiebreak else [])
    w = Window.partitionBy(key, "_bucket").orderBy(*sort)
    d = (d.withColumn(out, F.lag(value).over(w))
         .withColumn("_edge", F.row_number().over(w) == 1))
    ends = (d.groupBy(key, "_bucket").agg(F.max_by(value, F.struct(*sort)).alias("_end"))
            .withColumn("_carry", F.lag("_end").over(Window.partitionBy(key).orderBy("_bucket")))
            .select(key, "_bucket", "_carry"))
    return (d.join(ends, [key, "_bucket"], "left")
            .withColumn(out, F.when(F.col("_edge"), F.col("_carry")).otherwise(F.col(out)))
            .drop("_bucket", "_edge", "_carry"))


def next_in_key(df: DataFrame, key: str, order: str, value: str, out: str,
                span: int = DEFAULT_SPAN) -> DataFrame:
    """Add ``out``: ``value`` of the row after, by ``order`` (unique within ``key``)."""
    d = _bucketed(df, order, span)
    w = Window.partitionBy(key, "_bucket").orderBy(F.desc(order))
    d = (d.withColumn(out, F.lag(value).over(w))
         .withColumn("_edge", F.row_number().over(w) == 1))
    starts = (d.groupBy(key, "_bucket").agg(F.min_by(value, order).alias("_start"))
              .withColumn("_carry", F.lag("_start").over(
                  Window.partitionBy(key).orderBy(F.desc("_bucket"))))
              .select(key, "_bucket", "_carry"))
    return (d.join(starts, [key, "_bucket"], "left")
            .withColumn(out, F.when(F.col("_edge"), F.col("_carry")).otherwise(F.col(out)))
            .drop("_bucket", "_edge", "_carry"))


def number_in_key(df: DataFrame, keys: list[str], by: str, out: str, buckets: int = 256) -> DataFrame:
    """Add ``out``: rows of each key numbered from 1, in some fixed order.

    ``by`` is unique within a key. Rows are numbered within hash buckets, which then
    continue each other, so that a hot key is spread; without ``keys`` the table is one key.
    """
    return _numbered(df.withColumn("_bucket", F.pmod(F.xxhash64(by), F.lit(buckets))), keys, by, out)


def position_in_key(df: DataFrame, key: str, order: str, out: str, span: int = DEFAULT_SPAN) -> DataFrame:
    """Add ``out``: rows of each key numbered from 1 by ``order`` (unique within ``key``)."""
    return _numbered(_bucketed(df, order, span), [key], order, out)


def _numbered(d: DataFrame, keys: list[str], by: str, out: str) -> DataFrame:
    """Number the rows of each key by ``_bucket``, then ``by``, as a bigint."""
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (d.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    number = F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(by))
    return (d.withColumn("_number", number).join(sizes, [*keys, "_bucket"])
            .withColumn(out, F.col("_number") + F.col("_before")).drop("_bucket", "_number", "_before"))
