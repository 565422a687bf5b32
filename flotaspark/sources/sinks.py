"""Writes: versioned table folders, idempotent appends and JSON exports.

Parquet folders cannot be updated in place, so a change never overwrites an
input: new table versions are written to new folders, and a folder of several parts
counts only once a marker file in it says that all are written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flotaspark.sources.schemas import SCHEMAS


def new_run_dir(root: str, job: str) -> str:
    """A fresh folder for one run of ``job`` under ``root``."""
    return f"{root.rstrip('/')}/{job}/run-{uuid.uuid4().hex[:12]}"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Columns of table ``name`` in declared order and types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def write_table(df: DataFrame, path: str, name: str | None = None,
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` (conformed to table ``name`` when given) as a new Parquet folder."""
    out = conform(df, name) if name else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def file_system(spark: SparkSession, path: str):
    """The file system that ``path`` lies in, and ``path`` as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath)


def mark_finished(spark: SparkSession, folder: str, marker: str, text: str = "") -> None:
    """Add the file ``marker`` to ``folder``, for readers to see that it is complete."""
    fs, hpath = file_system(spark, f"{folder}/{marker}")
    out = fs.create(hpath, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def finished_folders(spark: SparkSession, root: str, marker: str) -> list[str]:
    """Names of the folders in ``root`` that hold the file ``marker``."""
    fs, pattern = file_system(spark, f"{root.rstrip('/')}/*/{marker}")
    return [found.getPath().getParent().getName() for found in fs.globStatus(pattern) or []]


def partitions_of(df: DataFrame, column: str) -> list:
    """Distinct values of a partition column (such as a day): a short, calendar-bounded list."""
    return [row[0] for row in df.select(column).distinct().collect()]


def unseen_rows(spark: SparkSession, df: DataFrame, path: str, keys: list[str],
                partition_column: str) -> DataFrame:
    """Rows of ``df`` whose (partition, keys) are not yet in the folder ``path``.

    Only the partitions the new rows fall in are read: their values are
    listed first and become a partition filter on the existing folder.
    """
    if not path_exists(spark, path):
        return df
    days = partitions_of(df, partition_column)
    if not days:
        return df
    # An earlier write without rows leaves a folder without files to take a schema from.
    columns = df.select(partition_column, *keys)
    seen = spark.read.schema(columns.schema).parquet(path).where(F.col(partition_column).isin(days))
    return df.join(seen, [partition_column, *keys], "left_anti")


def append_new_keys(spark: SparkSession, df: DataFrame, path: str, keys: list[str],
                    partition_by: list[str]) -> None:
    """Append the rows of ``df`` whose keys are not yet in the folder ``path``.

    ``partition_by[0]`` is the partition column the existence check prunes on
    (rows repeating a key fall in the same partition). The folder's file list
    is fixed when the job is planned, so the check never sees the files this
    append writes.
    """
    fresh = unseen_rows(spark, df, path, keys, partition_by[0])
    # Rows of a day go to few tasks, as many as their size asks for.
    (fresh.hint("rebalance", *partition_by)
     .write.mode("append").partitionBy(*partition_by).parquet(path))


def export_json(df: DataFrame, path: str) -> str:
    """Write records as a folder of JSON-lines files, NULL fields kept as null."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path
