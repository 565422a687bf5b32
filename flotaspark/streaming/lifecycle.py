"""Route lifecycle from the request log (stream_route_lifecycle).

Dispatch, departure and finish events are folded per route into the last
event of each kind. The single fleet-wide dispatch slot couples all routes,
yet needs no global state: a route whose last status event is a dispatch
holds the slot only if that dispatch is the latest one of any route, which
is resolved when the state is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flotaspark.functions.payloads import whole_number, with_fields
from flotaspark.plans.requests import DISPATCH, FINISH, GPS_ORIGIN, parse_gps
from flotaspark.plans.route_changes import DISPATCH_STATUS, FINISHED_STATUS, STARTED_STATUS
from flotaspark.streaming.source import (
    latest_by_key, read_log_stream, stream_partitions, use_disk_state, write_batch)

STATE_SCHEMA = ("id_ruta bigint, ultimo_estado struct<seq:bigint,tipo:string>, "
                "ultimo_despacho bigint, salida struct<seq:bigint,lat:double,lon:double,hora:timestamp>, "
                "llegada struct<seq:bigint,received_at:timestamp>")


def lifecycle_events(log: DataFrame) -> DataFrame:
    """Lifecycle events: seq, id_ruta, tipo ('dispatch', 'depart', 'finish'), lat, lon,
    hora (departures) and received_at; id_ruta is NULL for an invalid event. Works
    on batch and streaming input."""
    rows = log.where(F.col("endpoint").isin(DISPATCH, FINISH, GPS_ORIGIN))
    gps = parse_gps(rows)
    tipo = (F.when(F.col("endpoint") == DISPATCH, F.lit("dispatch"))
            .when(F.col("endpoint") == FINISH, F.lit("finish")).otherwise(F.lit("depart")))
    # Dispatch and finish bodies name the route as a whole JSON number or digit text.
    keep = ["seq", "endpoint", "received_at", "tipo", "id_ruta", "lat", "lon", "hora", "valido"]
    staged = with_fields(gps.withColumn("tipo", tipo), "cuerpo", ["id_ruta"], keep)
    staged = staged.select(*keep, whole_number("id_ruta").alias("_rid"))
    ev = staged.select("seq", "endpoint", "received_at", "tipo",
                       F.when(F.col("tipo") == "depart", F.col("id_ruta")).otherwise(F.col("_rid"))
                       .alias("id_ruta"), "lat", "lon", "hora", "valido")
    ok = (F.when(F.col("tipo") == "depart", F.col("valido"))
          .otherwise(F.col("id_ruta").isNotNull() & (F.col("id_ruta") != 0)))
    # Invalid events keep a NULL route rather than being filtered here: a
    # filter would be pushed down into the parsing and inline it repeatedly.
    return ev.select("seq", F.when(ok, F.col("id_ruta")).alias("id_ruta"), "tipo", "lat", "lon",
                     "hora", "received_at")


def fold_events(events: DataFrame) -> DataFrame:
    """Per route: last status event, last dispatch seq, last departure, last finish.

    Every column is a maximum over (seq, …) structs, so repeated log rows and
    the order of micro-batches do not change the result. Invalid events fall
    in the NULL route group, which readers drop.
    """
    tipo = F.col("tipo")
    return events.groupBy("id_ruta").agg(
        F.max(F.struct("seq", "tipo")).alias("ultimo_estado"),
        F.max(F.when(tipo == "dispatch", F.col("seq"))).alias("ultimo_despacho"),
        F.max(F.when(tipo == "depart", F.struct("seq", "lat", "lon", "hora"))).alias("salida"),
        F.max(F.when(tipo == "finish", F.struct("seq", "received_at"))).alias("llegada"))


def stream_route_lifecycle(spark: SparkSession, source: str, changelog: str, checkpoint: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None,
                           partitions: int | None = None) -> StreamingQuery:
    """Start the lifecycle stream; each micro-batch writes the routes it updated."""
    use_disk_state(spark)
    log = read_log_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    folded = fold_events(lifecycle_events(log))
    writer = (folded.writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: write_batch(df, changelog, bid, "id_ruta"))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    with stream_partitions(spark, partitions):
        return writer.start()


def apply_lifecycle(state: DataFrame, rutas: DataFrame, arc: DataFrame) -> DataFrame:
    """Stored routes with the folded events applied: one row per route.

    estado_envio follows the route's last status event; a dispatch holds only
    while no later dispatch exists anywhere; a stored 'vehiculo_iniciar'
    is cleared by any dispatch. Routes without an assignment have NULL status.
    """
    last_dispatch = state.select(F.max("ultimo_despacho")).scalar()
    a = arc.select("id_ruta", F.col("estado_envio").alias("_stored"), F.lit(True).alias("_has"))
    r = rutas.select(F.col("id").alias("id_ruta"), "origen_lat", "origen_lon", "hora_salida",
                     "hora_llegada")
    last = F.col("ultimo_estado")
    status = (F.when(~F.coalesce(F.col("_has"), F.lit(False)), F.lit(None).cast("string"))
              .when(last["tipo"] == "dispatch",
                    F.when(last["seq"] == last_dispatch, F.lit(DISPATCH_STATUS)))
              .when(last["tipo"] == "depart", F.lit(STARTED_STATUS))
              .when(last["tipo"] == "finish", F.lit(FINISHED_STATUS))
              .when((F.col("_stored") == DISPATCH_STATUS) & last_dispatch.isNotNull(),
                    F.lit(None).cast("string"))
              .otherwise(F.col("_stored")))
    dep = F.col("salida")
    return (r.join(state, "id_ruta", "left").join(a, "id_ruta", "left")
            .select("id_ruta", status.alias("estado_envio"),
                    F.when(dep.isNotNull(), dep["lat"]).otherwise(F.col("origen_lat")).alias("origen_lat"),
                    F.when(dep.isNotNull(), dep["lon"]).otherwise(F.col("origen_lon")).alias("origen_lon"),
                    F.when(dep.isNotNull(), dep["hora"]).otherwise(F.col("hora_salida")).alias("hora_salida"),
                    F.coalesce(F.col("llegada")["received_at"], F.col("hora_llegada")).alias("hora_llegada")))


def lifecycle_state(spark: SparkSession, changelog: str) -> DataFrame:
    return latest_by_key(spark, changelog, "id_ruta", STATE_SCHEMA).where(
        F.col("id_ruta").isNotNull())
