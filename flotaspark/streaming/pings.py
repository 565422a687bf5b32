"""Continuous ping ingestion (stream_gps_pings) and live positions (stream_last_position)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flotaspark.plans.requests import GPS_PING, parse_gps
from flotaspark.plans.route_changes import keep
from flotaspark.sources.sinks import file_system, unseen_rows
from flotaspark.streaming.source import (
    latest_by_key, read_log_stream, stream_partitions, use_disk_state, write_batch)

INGEST_SCHEMA = ("seq bigint, valido boolean, id_ruta bigint, lat double, lon double, "
                 "hora timestamp, registrado_en timestamp")
INGEST_COLUMNS = ["seq", "valido", "id_ruta", "lat", "lon", "hora", "registrado_en"]


def _append_unseen(sink: str):
    """foreachBatch writer: append parsed messages whose seq the sink does not hold yet.

    A redelivered row has the same received_at, hence the same day partition,
    so the existence check reads only the day partitions the batch touches
    (listed first, then used as a partition filter). A retried micro-batch
    finds its rows already written and adds nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = keep(batch.dropDuplicates(["seq"]).withColumn("dia", F.to_date("received_at")))
        fresh = unseen_rows(spark, rows, sink, ["seq"], "dia")
        (fresh.select(*INGEST_COLUMNS, "cuerpo", "motivo", "dia")
         .hint("rebalance", "valido", "dia")
         .write.mode("append").partitionBy("valido", "dia").parquet(sink))
        rows.unpersist()
    return write


def stream_gps_pings(spark: SparkSession, source: str, sink: str, checkpoint: str,
                     available_now: bool = True, max_files_per_trigger: int | None = None,
                     partitions: int | None = None) -> StreamingQuery:
    """Start the ingestion stream: parse tracker messages, append valid pings and rejects
    (with raw body and reason) to ``sink`` partitioned by validity and UTC day."""
    log = read_log_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    parsed = parse_gps(log.where(F.col("endpoint") == GPS_PING))
    writer = (parsed.writeStream.foreachBatch(_append_unseen(sink))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    with stream_partitions(spark, partitions):
        return writer.start()


def ingested_pings(spark: SparkSession, sink: str) -> DataFrame:
    """What the ingestion stream has written, one row per message seq."""
    return spark.read.schema(INGEST_SCHEMA).parquet(sink).select(*INGEST_COLUMNS)


POSITION_SCHEMA = "id_ruta bigint, lat double, lon double, ultima_llegada timestamp, pings bigint"


def stream_last_position(spark: SparkSession, sink: str, changelog: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None,
                         partitions: int | None = None) -> StreamingQuery:
    """Start the live-position stream: one state row per route, updated as pings arrive.

    Reads what ``stream_gps_pings`` appends to ``sink``, where each message stands once, so
    the state is just each route's latest ping by arrival (ties to the larger seq) and its
    count. Updated routes are written per micro-batch to ``changelog``.
    """
    use_disk_state(spark)
    valid = f"{sink}/valido=true"
    fs, folder = file_system(spark, valid)
    fs.mkdirs(folder)  # no ping may have arrived yet
    reader = spark.readStream.schema(INGEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    state = (reader.parquet(valid).groupBy("id_ruta")
             .agg(F.max(F.struct("registrado_en", "seq", "lat", "lon")).alias("l"),
                  F.count(F.lit(1)).alias("pings"))
             .select("id_ruta", F.col("l.lat").alias("lat"), F.col("l.lon").alias("lon"),
                     F.col("l.registrado_en").alias("ultima_llegada"), "pings"))
    writer = (state.writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: write_batch(df, changelog, bid, "id_ruta"))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    with stream_partitions(spark, partitions):
        return writer.start()


def current_positions(spark: SparkSession, changelog: str) -> DataFrame:
    """Each route's latest position as of the last completed micro-batch."""
    return latest_by_key(spark, changelog, "id_ruta", POSITION_SCHEMA)
