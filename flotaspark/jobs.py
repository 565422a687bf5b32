"""Fleet jobs: each reads the tables of one folder and runs an operator.

Every job has the signature ``job(spark, base)`` where ``base`` is a folder of
Parquet tables named as in ``flotaspark.sources.schemas``. Jobs return lazy
DataFrames; the caller decides what action to run. Jobs that write (change
sets, ingestion, exports, streams) write under ``flotaspark.session.work_root``
and return what they wrote.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flotaspark import __version__
from flotaspark.operators import geocode as G
from flotaspark.operators import integrity as Q
from flotaspark.operators import people as P
from flotaspark.operators import permissions as A
from flotaspark.operators import routes as R
from flotaspark.operators import telemetry as TM
from flotaspark.operators import vehicles as V
from flotaspark.plans import fleet_changes as FC
from flotaspark.plans import ingest as IN
from flotaspark.plans import publish as PB
from flotaspark.plans import repairs as RE
from flotaspark.plans import replay as RPL
from flotaspark.plans import reports as RP
from flotaspark.plans import requests as RQ
from flotaspark.plans import route_changes as RC
from flotaspark.plans.route_changes import ChangeSet
from flotaspark.session import use_fleet_conf, work_root
from flotaspark.sources.sinks import export_json as write_json_records
from flotaspark.sources.sinks import new_run_dir, write_table
from flotaspark.sources.tables import FleetTables
from flotaspark.sources.tables import load_fleet_tables as load_tables_report
from flotaspark.streaming import lifecycle as SL
from flotaspark.streaming import pings as SP


def _tables(spark: SparkSession, base: str) -> FleetTables:
    """Tables of ``base``: a folder of Parquet tables, or a store's live version."""
    use_fleet_conf(spark)
    return PB.fleet_tables(spark, base)


def _board_inputs(t: FleetTables):
    return t.rutas_programadas, t.asignacion_ruta_conductor, t.personas, t.vehiculos


def busiest_date(t: FleetTables):
    """The date with most scheduled routes (earliest on ties), used as the default day."""
    row = (t.rutas_programadas.groupBy("fecha").count()
           .orderBy(F.desc("count"), F.asc_nulls_last("fecha")).select("fecha").first())
    return row["fecha"] if row else None


# Routes ---------------------------------------------------------------------------------

def route_board(spark: SparkSession, base: str) -> DataFrame:
    return R.route_board(*_board_inputs(_tables(spark, base)))


def route_board_with_status(spark: SparkSession, base: str) -> DataFrame:
    return R.route_board_with_status(*_board_inputs(_tables(spark, base)))


def trip_durations(spark: SparkSession, base: str) -> DataFrame:
    return R.trip_durations(_tables(spark, base).rutas_programadas)


def route_cards(spark: SparkSession, base: str) -> DataFrame:
    return R.route_cards(*_board_inputs(_tables(spark, base)))


def routes_on_date(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    t = _tables(spark, base)
    return R.routes_on_date(*_board_inputs(t), as_of or busiest_date(t))


# Default text searched by the registered search job: matches avenue addresses
# in any case, and its '.' must be taken literally.
DEFAULT_SEARCH = "AV."


def search_routes(spark: SparkSession, base: str, q: str = DEFAULT_SEARCH) -> DataFrame:
    return R.search_routes(*_board_inputs(_tables(spark, base)), q)


def destination_fields(spark: SparkSession, base: str) -> DataFrame:
    return R.destination_fields(_tables(spark, base).rutas_programadas)


def routes_by_driver(spark: SparkSession, base: str) -> DataFrame:
    return R.routes_by_driver(*_board_inputs(_tables(spark, base)))


def drivers(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return R.drivers(t.personas, t.roles)


def route_origins(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    probes = (t.asignacion_ruta_conductor.select("id_ruta")
              .unionByName(spark.range(1).select(F.lit(0).cast("bigint").alias("id_ruta"))))
    return R.route_origins(t.rutas_programadas, probes)


def route_status(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    probes = (t.rutas_programadas.select(F.col("id").alias("id_ruta"))
              .unionByName(spark.range(1).select(F.lit(0).cast("bigint").alias("id_ruta"))))
    return R.route_status(t.asignacion_ruta_conductor, probes)


def pending_dispatch(spark: SparkSession, base: str) -> DataFrame:
    return R.pending_dispatch(_tables(spark, base).asignacion_ruta_conductor)


def localize_times(spark: SparkSession, base: str) -> DataFrame:
    return R.localize_times(_tables(spark, base).rutas_programadas)


def _ids(spark: SparkSession, name: str, *extra: int) -> DataFrame:
    """One-column DataFrame of literal probe ids (such as the unknown id 0)."""
    return spark.createDataFrame([(int(x),) for x in extra], f"{name} bigint")


def reverse_geocode(spark: SparkSession, base: str, max_deg: float = G.DEFAULT_MAX_DEG) -> DataFrame:
    t = _tables(spark, base)
    points = (t.rutas_programadas
              .where(F.col("origen_lat").isNotNull() & F.col("origen_lon").isNotNull())
              .select(F.col("id").alias("id_ruta"), F.col("origen_lat").alias("lat"),
                      F.col("origen_lon").alias("lon")))
    return G.reverse_geocode(points, t.direcciones, max_deg)


# Vehicles -------------------------------------------------------------------------------

def vehicle_catalog(spark: SparkSession, base: str) -> DataFrame:
    return V.vehicle_catalog(_tables(spark, base).vehiculos)


def vehicle_options(spark: SparkSession, base: str) -> DataFrame:
    return V.vehicle_options(_tables(spark, base).vehiculos)


def vehicles_by_status(spark: SparkSession, base: str) -> DataFrame:
    return V.vehicles_by_status(_tables(spark, base).vehiculos)


def available_vehicles(spark: SparkSession, base: str, keep_id: int | None = None) -> DataFrame:
    return V.available_vehicles(_tables(spark, base).vehiculos, keep_id)


def fleet_count_by_status(spark: SparkSession, base: str) -> DataFrame:
    return V.fleet_count_by_status(_tables(spark, base).vehiculos)


def fleet_totals(spark: SparkSession, base: str) -> DataFrame:
    return V.fleet_totals(_tables(spark, base).vehiculos)


def vehicles_on_route(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return V.vehicles_on_route(t.asignacion_ruta_conductor, t.vehiculos)


def lookup_vehicles(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    probes = t.asignacion_ruta_conductor.select(F.col("id_vehiculo").alias("id"))
    return V.lookup_vehicles(t.vehiculos, probes)


# People and dashboard ----------------------------------------------------------------------

def active_roles(spark: SparkSession, base: str) -> DataFrame:
    return P.active_roles(_tables(spark, base).roles)


def user_profiles(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return P.user_profiles(t.usuarios, t.personas, t.roles, t.personas.select("dni"))


def active_users(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return P.active_users(t.usuarios, t.personas, t.roles)


def users_by_role(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return P.users_by_role(t.usuarios, t.personas, t.roles)


def user_details(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    probes = t.usuarios.select("id").unionByName(_ids(spark, "id", 0))
    return P.user_details(t.usuarios, t.personas, t.roles, probes)


def superuser_flags(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    probes = (t.personas.select(F.col("id").alias("id_persona"))
              .unionByName(t.asignacion_ruta_conductor.select("id_persona")))
    return P.superuser_flags(t.personas, probes)


def drivers_on_route(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return P.drivers_on_route(t.personas, t.asignacion_ruta_conductor)


def driver_availability(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return P.driver_availability(t.personas, t.asignacion_ruta_conductor)


def active_routes_today(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    t = _tables(spark, base)
    return P.active_routes_today(t.rutas_programadas, t.asignacion_ruta_conductor, t.personas,
                                 as_of or busiest_date(t))


def busiest_days(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    return P.busiest_days(_tables(spark, base).rutas_programadas, k)


# Permissions -----------------------------------------------------------------------------

def role_permissions(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return A.role_permissions(t.permisos_roles, t.modulos, t.opciones)


def check_permissions(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    probes = A.permission_probes(t.roles, t.modulos, t.opciones)
    return A.check_permissions(t.permisos_roles, probes)


def effective_permissions(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return A.effective_permissions(t.permisos_roles, t.modulos, t.opciones)


def module_tree(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return A.module_tree(t.modulos, t.opciones)


# Data quality ----------------------------------------------------------------------------

def orphan_references(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return Q.orphan_references(t)


def double_bookings(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return Q.double_bookings(t.rutas_programadas, t.asignacion_ruta_conductor)


def duplicate_pings(spark: SparkSession, base: str) -> DataFrame:
    return Q.duplicate_pings(_tables(spark, base).ubicaciones_ruta)


# Stored pings ----------------------------------------------------------------------------

def first_ping(spark: SparkSession, base: str) -> DataFrame:
    return TM.first_ping(_tables(spark, base).ubicaciones_ruta)


def last_ping(spark: SparkSession, base: str) -> DataFrame:
    return TM.last_ping(_tables(spark, base).ubicaciones_ruta)


def late_ping_routes(spark: SparkSession, base: str) -> DataFrame:
    return TM.late_ping_routes(_tables(spark, base).ubicaciones_ruta)


def route_ping_summary(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return TM.route_ping_summary(t.rutas_programadas, t.ubicaciones_ruta)


def route_ping_gaps(spark: SparkSession, base: str) -> DataFrame:
    return TM.route_ping_gaps(_tables(spark, base).ubicaciones_ruta)


def route_trip_history(spark: SparkSession, base: str) -> DataFrame:
    return TM.route_trip_history(_tables(spark, base).ubicaciones_ruta)


def identity_collisions(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return Q.identity_collisions(t.personas, t.vehiculos)


def dispatch_latency(spark: SparkSession, base: str) -> DataFrame:
    return RP.dispatch_latency(_tables(spark, base).solicitudes)


def reconcile_vehicle_status(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return apply_change_set(spark, "reconcile_vehicle_status", FC.reconcile_vehicle_status(
        t.vehiculos, t.rutas_programadas, t.asignacion_ruta_conductor))


def vehicle_utilization(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return V.vehicle_utilization(t.vehiculos, t.rutas_programadas, t.asignacion_ruta_conductor)


def clean_ping_history(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return apply_change_set(spark, "clean_ping_history", RE.clean_ping_history(t.ubicaciones_ruta))


def close_arrived_routes(spark: SparkSession, base: str,
                         radio_m: float = RE.DEFAULT_RADIUS_M) -> DataFrame:
    t = _tables(spark, base)
    return apply_change_set(spark, "close_arrived_routes", RE.close_arrived_routes(
        t.rutas_programadas, t.asignacion_ruta_conductor, t.ubicaciones_ruta, radio_m))


def reassign_double_booked_drivers(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return apply_change_set(spark, "reassign_double_booked_drivers", RE.reassign_double_booked_drivers(
        t.rutas_programadas, t.asignacion_ruta_conductor, t.personas, t.roles))


def driver_daily_load(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return TM.driver_daily_load(t.rutas_programadas, t.asignacion_ruta_conductor, t.personas)


def ping_delay_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return TM.ping_delay_quantiles(_tables(spark, base).ubicaciones_ruta)


def load_fleet_tables(spark: SparkSession, base: str) -> DataFrame:
    use_fleet_conf(spark)
    return load_tables_report(spark, base)


# Request log: validation, ingestion ------------------------------------------------------------

def validate_route_requests(spark: SparkSession, base: str) -> DataFrame:
    return RQ.validate_route_requests(_tables(spark, base).solicitudes).select(
        "seq", "modo", "valida", "id_persona", "id_vehiculo", "destino", "destino_lat",
        "destino_lon", "fecha", "aviso_fecha_pasada")


def validate_vehicle_requests(spark: SparkSession, base: str) -> DataFrame:
    return RQ.validate_vehicle_requests(_tables(spark, base).solicitudes).select(
        "seq", "modo", "valida", "placa", "modelo", "marca", "anio", "estado", "imagen",
        "aviso_anio")


def validate_user_requests(spark: SparkSession, base: str) -> DataFrame:
    return RQ.validate_user_requests(_tables(spark, base).solicitudes).select(
        "seq", "modo", "valida", "nombre", "apellido", "dni", "rol_id", "estado", "aviso")


def _stable_dir(spark: SparkSession, job: str, base: str) -> str:
    """Output folder that stays the same for the same input folder, so reruns are idempotent.

    The package version is part of the key: a stream's checkpoint only fits
    the query that wrote it, so another version starts its own folder.
    """
    ident = f"{base.rstrip('/')}|{__version__}"
    key = hashlib.sha1(ident.encode("utf-8")).hexdigest()[:12]
    return f"{work_root(spark)}/{job}/{key}"


def ingest_gps_pings(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    out = _stable_dir(spark, "ingest_gps_pings", base)
    return IN.ingest_gps_pings(spark, t.solicitudes, f"{out}/ubicaciones_ruta",
                               f"{out}/cuarentena")


def gps_ingest_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    return IN.gps_ingest_daily_counts(_tables(spark, base).solicitudes)


# Change sets ---------------------------------------------------------------------------------

def apply_change_set(spark: SparkSession, job: str, change: ChangeSet) -> DataFrame:
    """Write a change set's new tables, rejects and report to a fresh run folder.

    Inputs are never overwritten. Returns the report as written.
    """
    run = new_run_dir(work_root(spark), job)
    for name, df in change.tables.items():
        write_table(df, f"{run}/tables/{name}.parquet", name)
    if change.rejected is not None:
        change.rejected.write.parquet(f"{run}/rechazadas")
    change.report.write.parquet(f"{run}/reporte")
    change.release()
    return spark.read.parquet(f"{run}/reporte")


def schedule_conflicts(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return RC.schedule_conflicts(t.solicitudes, t.rutas_programadas, t.asignacion_ruta_conductor)


def schedule_routes(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return apply_change_set(spark, "schedule_routes", RC.schedule_routes(
        t.solicitudes, t.rutas_programadas, t.asignacion_ruta_conductor, t.vehiculos))


def edit_routes(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return apply_change_set(spark, "edit_routes", RC.edit_routes(
        t.solicitudes, t.rutas_programadas, t.asignacion_ruta_conductor, t.vehiculos))


def protected_route_changes(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return apply_change_set(spark, "protected_route_changes", RC.protected_route_changes(
        t.solicitudes, t.rutas_programadas, t.asignacion_ruta_conductor, t.vehiculos))


def delete_routes(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return apply_change_set(spark, "delete_routes", RC.delete_routes(
        t.solicitudes, t.rutas_programadas, t.asignacion_ruta_conductor, t.vehiculos))


def dispatch_routes(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return apply_change_set(spark, "dispatch_routes",
                            RC.dispatch_routes(t.solicitudes, t.asignacion_ruta_conductor))


def record_departures(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return apply_change_set(spark, "record_departures", RC.record_departures(
        t.solicitudes, t.rutas_programadas, t.asignacion_ruta_conductor, t.direcciones))


def record_arrivals(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return apply_change_set(spark, "record_arrivals", RC.record_arrivals(
        t.solicitudes, t.rutas_programadas, t.asignacion_ruta_conductor))


def insert_vehicles(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return apply_change_set(spark, "insert_vehicles", FC.insert_vehicles(t.solicitudes, t.vehiculos))


def update_vehicles(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return apply_change_set(spark, "update_vehicles", FC.update_vehicles(t.solicitudes, t.vehiculos))


def delete_vehicles(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return apply_change_set(spark, "delete_vehicles", FC.delete_vehicles(t.solicitudes, t.vehiculos))


def insert_users(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return apply_change_set(spark, "insert_users",
                            FC.insert_users(t.solicitudes, t.personas, t.usuarios))


def update_users(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return apply_change_set(spark, "update_users",
                            FC.update_users(t.solicitudes, t.personas, t.usuarios))


def delete_users(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return apply_change_set(spark, "delete_users", FC.delete_users(t.solicitudes, t.usuarios))


def set_user_status(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return apply_change_set(spark, "set_user_status",
                            FC.set_user_status(t.solicitudes, t.personas, t.usuarios))


def replace_role_permissions(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return apply_change_set(spark, "replace_role_permissions",
                            FC.replace_role_permissions(t.solicitudes, t.permisos_roles))


def upsert_permissions(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return apply_change_set(spark, "upsert_permissions",
                            FC.upsert_permissions(t.solicitudes, t.opciones, t.permisos_roles))


# Exports -------------------------------------------------------------------------------------

def export_json(spark: SparkSession, base: str) -> DataFrame:
    """Write the vehicle catalogue and the module tree as JSON lines; return the records written."""
    t = _tables(spark, base)
    run = new_run_dir(work_root(spark), "export_json")
    vehicles = t.vehiculos.select(*V.VEHICLE_COLUMNS)
    write_json_records(vehicles, f"{run}/vehiculos")
    write_json_records(A.module_tree(t.modulos, t.opciones), f"{run}/modulos")
    parts = []
    for name in ("vehiculos", "modulos"):
        lines = spark.read.text(f"{run}/{name}")
        parts.append(lines.select(F.lit(name).alias("conjunto"),
                                  F.get_json_object("value", "$.id").cast("bigint").alias("id"),
                                  F.col("value").alias("registro")))
    return parts[0].unionByName(parts[1])


# Streams -------------------------------------------------------------------------------------

def _run_stream(start, *args, **kwargs) -> None:
    query = start(*args, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_gps_pings(spark: SparkSession, base: str) -> DataFrame:
    """Run the ingestion stream over the log until caught up; return what it has written."""
    use_fleet_conf(spark)
    out = _stable_dir(spark, "stream_gps_pings", base)
    _run_stream(SP.stream_gps_pings, spark, _tables(spark, base).path("solicitudes"), f"{out}/sink",
                f"{out}/checkpoint")
    return SP.ingested_pings(spark, f"{out}/sink")


def stream_last_position(spark: SparkSession, base: str) -> DataFrame:
    """Run ingestion, then live positions over what it appended, until both are caught up."""
    stream_gps_pings(spark, base)
    sink = f"{_stable_dir(spark, 'stream_gps_pings', base)}/sink"
    out = _stable_dir(spark, "stream_last_position", base)
    _run_stream(SP.stream_last_position, spark, sink, f"{out}/changelog", f"{out}/checkpoint")
    return SP.current_positions(spark, f"{out}/changelog")


def stream_route_lifecycle(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    out = _stable_dir(spark, "stream_route_lifecycle", base)
    _run_stream(SL.stream_route_lifecycle, spark, _tables(spark, base).path("solicitudes"),
                f"{out}/changelog", f"{out}/checkpoint")
    state = SL.lifecycle_state(spark, f"{out}/changelog")
    return SL.apply_lifecycle(state, t.rutas_programadas, t.asignacion_ruta_conductor)


# Pages ---------------------------------------------------------------------------------------

def dashboard_report(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Dashboard sections for ``as_of`` (default: the busiest date), written for display."""
    t = _tables(spark, base)
    sections = RP.dashboard_sections(t.rutas_programadas, t.asignacion_ruta_conductor, t.personas,
                                     t.vehiculos, as_of or busiest_date(t))
    return RP.write_sections(spark, sections, new_run_dir(work_root(spark), "dashboard_report"))


def schedule_page_report(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    sections = RP.schedule_page_sections(t.rutas_programadas, t.asignacion_ruta_conductor,
                                         t.personas, t.vehiculos, t.roles)
    return RP.write_sections(spark, sections, new_run_dir(work_root(spark), "schedule_page_report"))


def fleet_map_report(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    t = _tables(spark, base)
    return RP.fleet_map_report(t.rutas_programadas, t.asignacion_ruta_conductor, t.personas,
                               t.vehiculos, t.ubicaciones_ruta, as_of or busiest_date(t))


# Whole-log replay and publication ----------------------------------------------------------------

ROUTE_TABLES = ["solicitudes", "rutas_programadas", "asignacion_ruta_conductor", "vehiculos",
                "ubicaciones_ruta", "direcciones"]


def _replayed(t: FleetTables) -> ChangeSet:
    names = [*ROUTE_TABLES, "personas", "usuarios", "permisos_roles"]
    return RPL.replay_request_log({n: t[n] for n in names})


def _published(spark: SparkSession, t: FleetTables, job: str,
               change: ChangeSet) -> PB.PublishedTables:
    """The tables of ``t`` with those of ``change`` instead, as published in a new store."""
    store = new_run_dir(work_root(spark), job)
    version = PB.publish_table_set(spark, store, t.base, change.tables)
    change.release()
    return PB.PublishedTables(spark, store, version)


def live_route_board(spark: SparkSession, base: str) -> DataFrame:
    """Apply the logged route and tracker requests, publish the changed tables as one
    version, and report every route's state and last position from that version."""
    t = _tables(spark, base)
    live = _published(spark, t, "live_route_board",
                      RPL.replay_route_requests({n: t[n] for n in ROUTE_TABLES}))
    return R.live_route_board(live.rutas_programadas, live.asignacion_ruta_conductor,
                              live.ubicaciones_ruta)


def route_plan_versions(spark: SparkSession, base: str) -> DataFrame:
    """Every plan that each route had over the request log, deleted routes included."""
    t = _tables(spark, base)
    return apply_change_set(spark, "route_plan_versions",
                            RPL.route_plan_versions({n: t[n] for n in ROUTE_TABLES}))


def replay_request_log(spark: SparkSession, base: str) -> DataFrame:
    """Replay the whole log onto the tables of ``base`` and publish the changed ones; one
    row per table that the log can change: tabla, filas_antes, filas_despues, ruta."""
    t = _tables(spark, base)
    change = _replayed(t)
    live = _published(spark, t, "replay_request_log", change)

    rows = F.count(F.lit(1))
    parts = [live[name].agg(rows.alias("filas_despues")).select(
        F.lit(name).alias("tabla"), t[name].select(rows).scalar().alias("filas_antes"),
        "filas_despues", F.lit(live.path(name)).alias("ruta")) for name in sorted(change.tables)]
    return reduce(DataFrame.unionByName, parts)


def publish_table_set(spark: SparkSession, base: str) -> DataFrame:
    """Publish the tables changed by the logged batch as a new version; return where each
    table of that version lies: tabla, ruta, version, cambiada."""
    t = _tables(spark, base)
    change = _replayed(t)
    live = _published(spark, t, "publish_table_set", change)
    version = live.base.rpartition("/")[2]
    rows = [(name, path, version, name in change.tables) for name, path in sorted(live.paths().items())]
    return spark.createDataFrame(rows, "tabla string, ruta string, version string, cambiada boolean")
