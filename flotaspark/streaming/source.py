"""The request log as a stream of Parquet files, and per-batch changelog sinks."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flotaspark.sources.schemas import SCHEMAS
from flotaspark.sources.sinks import file_system, finished_folders, mark_finished

# State store that keeps per-key state on local disk instead of executor memory.
ROCKSDB_PROVIDER = ("org.apache.spark.sql.execution.streaming.state."
                    "RocksDBStateStoreProvider")
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def stream_partitions(spark: SparkSession, partitions: int | None):
    """Start a stream with ``partitions`` shuffle (and state) partitions.

    A stream fixes this number in its checkpoint when it first starts, and
    every state partition is a state store, so it is chosen here rather than
    inherited from whatever the session uses for batch jobs. The default is
    the cluster's default parallelism. The session setting is restored once
    the query has started (the query keeps its own copy).
    """
    n = partitions or spark.sparkContext.defaultParallelism
    old = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(n))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, old)


def use_disk_state(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session already names a provider."""
    if not spark.conf.get(STATE_PROVIDER_CONF, None):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def read_log_stream(spark: SparkSession, path: str, name: str = "solicitudes",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` at ``path`` with its fixed schema.

    ``path`` may be a folder of Parquet files or one Parquet file; for a single
    file the stream watches its folder for files of that name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    fs, hpath = file_system(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    folder, file_name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", file_name).parquet(folder)


# A changelog is summed up after every so many micro-batches.
SUM_UP_AFTER = 20
SUMMED = "SUMMED"


def _summaries(spark: SparkSession, changelog: str) -> list[str]:
    """Complete summaries, oldest first, named by the last batch that each covers."""
    return sorted(finished_folders(spark, f"{changelog}/summaries", SUMMED))


def write_batch(df: DataFrame, changelog: str, batch_id: int, key: str) -> None:
    """Append one micro-batch's rows under its batch number, and sum up when it is time.

    A retried batch recomputes the same rows from the same state and offsets,
    so a second copy changes no "latest per key" answer and nothing needs to
    be removed. A summary holds the latest row per ``key`` of all batches so far;
    readers start from the newest complete one.
    """
    spark = df.sparkSession
    df.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(
        f"{changelog}/batches/batch={batch_id}")
    if (batch_id + 1) % SUM_UP_AFTER == 0:
        folder = f"{changelog}/summaries/{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        _latest(spark, changelog, key, df.schema).write.parquet(f"{folder}/rows")
        mark_finished(spark, folder, SUMMED)


def _latest(spark: SparkSession, changelog: str, key: str, schema) -> DataFrame:
    """Latest row per key with its batch, from the newest summary and the batches after it."""
    done = _summaries(spark, changelog)
    last = int(done[-1][:12]) if done else -1
    fs, root = file_system(spark, f"{changelog}/batches")
    names = [f.getPath().getName() for f in fs.listStatus(root)] if fs.exists(root) else []
    paths = [f"{changelog}/batches/{n}" for n in names if int(n.partition("=")[2]) > last]
    paths += [f"{changelog}/summaries/{done[-1]}/rows"] if done else []
    fields = spark.createDataFrame([], schema).withColumn("batch", F.lit(0).cast("bigint"))
    rows = spark.read.schema(fields.schema).parquet(*paths) if paths else fields
    cols = [c for c in fields.columns if c not in (key, "batch")]
    return (rows.groupBy(key).agg(F.max(F.struct("batch", *cols)).alias("_l"))
            .select(key, "_l.batch", *[F.col(f"_l.{c}").alias(c) for c in cols]))


def latest_by_key(spark: SparkSession, changelog: str, key: str, schema: str) -> DataFrame:
    """Latest row per key across all written micro-batches (empty before the first)."""
    return _latest(spark, changelog, key, schema).drop("batch")
