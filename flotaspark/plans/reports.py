"""Page jobs: several reports computed from shared scans and written together.

Each section is written in display order as JSON lines under one run folder.
Order is carried by a ``monotonically_increasing_id`` taken after a global
sort: the sort is range-partitioned, so ids grow with the order without a
single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flotaspark.operators import people as P
from flotaspark.operators import routes as R
from flotaspark.operators import vehicles as V
from flotaspark.operators.telemetry import _first_by_device, _last_by_arrival
from flotaspark.plans.requests import DISPATCH, FINISH, GPS_ORIGIN, gps_messages, route_id_requests
from flotaspark.plans.route_changes import keep

REPORT_COLUMNS = ["seccion", "orden", "registro"]


def _records(name: str, df: DataFrame) -> DataFrame:
    """Rows of an already sorted section as (seccion, orden, registro JSON)."""
    return df.select(F.lit(name).alias("seccion"),
                     F.monotonically_increasing_id().alias("orden"),
                     F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
                     .alias("registro"))


def write_sections(spark: SparkSession, sections: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each section as JSON lines under ``folder``; return all records written."""
    for name, df in sections.items():
        _records(name, df).write.mode("errorifexists").parquet(f"{folder}/{name}")
    parts = [spark.read.parquet(f"{folder}/{name}") for name in sections]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*REPORT_COLUMNS)


def dashboard_sections(rutas: DataFrame, arc: DataFrame, personas: DataFrame,
                       vehiculos: DataFrame, as_of, k: int = 5) -> dict[str, DataFrame]:
    """Today's active routes, driver availability, assignments per plate, fleet totals,
    busiest days. The assignment-status filter reaches the Parquet scan."""
    active = arc.where(F.col("estado") == P.ACTIVE_ASSIGNMENT)
    return {
        "rutas_hoy": P.active_routes_today(rutas, active, personas, as_of),
        "conductores": P.driver_availability(personas, active),
        "vehiculos_en_ruta": V.vehicles_on_route(active, vehiculos).orderBy(
            F.desc("cantidad_asignada"), F.asc_nulls_last("placa")),
        "totales": V.fleet_totals(vehiculos),
        "dias_mas_rutas": P.busiest_days(rutas, k),
    }


def schedule_page_sections(rutas: DataFrame, arc: DataFrame, personas: DataFrame,
                           vehiculos: DataFrame, roles: DataFrame) -> dict[str, DataFrame]:
    """Board cards, cards grouped by driver, driver choices and vehicle choices.

    The board is joined once, for both sections that show it.
    """
    board = keep(R.board_rows(rutas, arc, personas, vehiculos))
    return {
        "tarjetas": R.board_cards(board),
        "por_conductor": R.board_by_driver(board),
        "conductores": R.drivers(personas, roles),
        "vehiculos": V.vehicle_options(vehiculos),
    }


def fleet_map_report(rutas: DataFrame, arc: DataFrame, personas: DataFrame, vehiculos: DataFrame,
                     pings: DataFrame, as_of) -> DataFrame:
    """The day's board routes with dispatch status and first and last ping positions.

    Pings are reduced to the day's routes before the per-route aggregate.
    """
    day_routes = R.routes_on_date(rutas, arc, personas, vehiculos, as_of)
    ids = day_routes.select("id_ruta")
    agg = (pings.join(ids, "id_ruta", "left_semi").groupBy("id_ruta")
           .agg(_first_by_device(pings).alias("f"), _last_by_arrival(pings).alias("l")))
    status = arc.select("id_ruta", "estado_envio")
    return (day_routes.join(status, "id_ruta", "left").join(agg, "id_ruta", "left")
            .select("id_ruta", "conductor", "destino", "destino_lat", "destino_lon", "origen_lat",
                    "origen_lon", "estado_envio", F.col("f.lat").alias("primera_lat"),
                    F.col("f.lon").alias("primera_lon"), F.col("l.lat").alias("ultima_lat"),
                    F.col("l.lon").alias("ultima_lon")))


FLEET_MAP_ON_BUSIEST_DATE_SQL = """
WITH day AS (SELECT fecha FROM rutas_programadas GROUP BY fecha ORDER BY count(*) DESC, fecha LIMIT 1),
s AS (SELECT id_ruta, arg_min(lat, (hora, seq)) AS primera_lat, arg_min(lon, (hora, seq)) AS primera_lon,
             arg_max(lat, (registrado_en, seq)) AS ultima_lat,
             arg_max(lon, (registrado_en, seq)) AS ultima_lon
      FROM ubicaciones_ruta GROUP BY id_ruta)
SELECT r.id AS id_ruta, coalesce(p.nombre, '') || ' ' || coalesce(p.apellido, '') AS conductor,
       r.destino, r.destino_lat, r.destino_lon, r.origen_lat, r.origen_lon, a.estado_envio,
       s.primera_lat, s.primera_lon, s.ultima_lat, s.ultima_lon
FROM rutas_programadas r
JOIN asignacion_ruta_conductor a ON a.id_ruta = r.id
JOIN personas p ON p.id = a.id_persona
JOIN vehiculos v ON v.id = a.id_vehiculo
LEFT JOIN s ON s.id_ruta = r.id
WHERE r.fecha = (SELECT fecha FROM day)
"""


def dispatch_latency(solicitudes: DataFrame) -> DataFrame:
    """Per route with a logged event: its last dispatch, departure and finish, and the waits.

    ``espera_seg`` runs from dispatch to departure and ``viaje_seg`` from
    departure to finish; each needs its events in that order in the log.
    """
    def event(df: DataFrame, ok: str, time: str, kind: str) -> DataFrame:
        return df.where(ok).select("id_ruta", F.lit(kind).alias("tipo"), "seq",
                                   F.col(time).alias("t"))

    events = (event(route_id_requests(solicitudes, DISPATCH), "valida", "received_at", "despacho")
              .unionByName(event(gps_messages(solicitudes, [GPS_ORIGIN]), "valido", "hora", "salida"))
              .unionByName(event(route_id_requests(solicitudes, FINISH), "valida", "received_at",
                                 "llegada")))
    last = events.groupBy("id_ruta").agg(*[
        F.max(F.when(F.col("tipo") == kind, F.struct("seq", "t"))).alias(kind)
        for kind in ("despacho", "salida", "llegada")])

    def wait(start: str, end: str) -> Column:
        micros = F.unix_micros(f"{end}.t") - F.unix_micros(f"{start}.t")
        return F.when(F.col(f"{end}.seq") > F.col(f"{start}.seq"),
                      (micros / 1_000_000).cast("bigint"))

    return last.select("id_ruta", F.col("despacho.t").alias("despacho_en"),
                       F.col("salida.t").alias("salida_en"), F.col("llegada.t").alias("llegada_en"),
                       wait("despacho", "salida").alias("espera_seg"),
                       wait("salida", "llegada").alias("viaje_seg"))
