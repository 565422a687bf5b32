"""Replay of the whole request log, every endpoint interleaved in ``seq`` order.

The result equals handling the requests one by one, yet every step is a
set operation:

* Row existence at time ``s``: a row exists from its birth (0 for stored
  rows, the creating request's seq for new ones) until the first delete that
  targets it.
* Bookings: each route with an assignment, stored or created by the log, has a
  (driver, date) that is piecewise constant over seq intervals (first value,
  then each edit), ended by its deletion; interval ends come from
  ``next_in_key``, which stays spread over tasks even for a route with very
  many edits. ``accept_creations`` finds the creations whose driver has no
  booking on the date at that time.
* Every field is last-write-wins: the maximum of ``(seq, sub, value…)``
  structs over all writes to a key, whatever endpoint wrote it.
* The fleet-wide dispatch slot is held by the target of the last accepted
  dispatch, if its last status event is that dispatch.

Ids of new rows are the largest id that the stored tables hold plus the request's
seq, so later requests of the log may name them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flotaspark.functions.text import VEHICLE_IMAGE_FOLDER
from flotaspark.operators.geocode import DEFAULT_MAX_DEG, fallback_address, nearest_places
from flotaspark.plans import requests as RQ
from flotaspark.plans.route_changes import (
    ACTIVE_ASSIGNMENT, DISPATCH_STATUS, FINISHED_STATUS, STARTED_STATUS, ChangeSet, next_ids)
from flotaspark.plans.route_changes import keep as persist
from flotaspark.plans.sequence import next_in_key, position_in_key, previous_in_key
from flotaspark.streaming.lifecycle import fold_events, lifecycle_events


def after(seq):
    """A write applies to a row only if it comes after the row was created."""
    return seq > F.col("_born")


def _first_delete(solicitudes: DataFrame, endpoint: str, key: str, created: DataFrame) -> DataFrame:
    """The deletion that ends each row (``del_seq`` and when it came in, ``del_at``): the
    first one, or for a row of ``created`` (key, _born) the first after its creation."""
    return (RQ.distinct_requests(solicitudes, [endpoint], "DELETE")
            .where(F.col("id_objetivo").isNotNull())
            .select("seq", "received_at", F.col("id_objetivo").alias(key))
            .join(created, key, "left")
            .where(F.col("_born").isNull() | after(F.col("seq")))
            .groupBy(key).agg(F.min("seq").alias("del_seq"), F.min_by("received_at", "seq").alias("del_at")))


def _last(df: DataFrame, key: str, *cols: str, alias: str = "w") -> DataFrame:
    return df.groupBy(key).agg(F.max(F.struct("seq", *cols)).alias(alias))


def accept_creations(creates: DataFrame, edits: DataFrame, deletions: DataFrame, stored: DataFrame,
                     keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The ``creates`` whose driver is free on their date at the time they are handled.

    ``stored`` holds the stored bookings, ``deletions`` the end of each route.
    Whether a creation is accepted depends on earlier ones only. Each round
    accepts the creations that no undecided route precedes on their driver and
    date, then rejects those that fall into a booking of these, and so decides
    at least the earliest. One round is enough unless the log moves or deletes
    routes that it created.
    """
    first = (stored.select("id_ruta", F.lit(0).cast("bigint").alias("desde"), "id_persona", "fecha")
             .unionByName(creates.select("id_ruta", F.col("seq").alias("desde"), "id_persona", "fecha")))
    moved = (edits.join(first.select("id_ruta", F.col("desde").alias("_born")), "id_ruta")
             .where(after(F.col("seq")))
             .select("id_ruta", F.col("seq").alias("desde"), "id_persona", "fecha"))
    versions = (first.unionByName(moved).join(deletions, "id_ruta", "left")
                .where(F.col("del_seq").isNull() | (F.col("desde") < F.col("del_seq"))))
    bookings = keep(next_in_key(versions, "id_ruta", "desde", "desde", "_next").select(
        "id_ruta", "id_persona", "fecha", "desde",
        F.coalesce("_next", "del_seq").alias("hasta")))  # NULL: never ends

    def outside(df: DataFrame, taken: DataFrame) -> DataFrame:
        c, i = df.alias("c"), taken.alias("i")
        return c.join(i, (F.col("c.id_persona") == F.col("i.id_persona"))
                      & (F.col("c.fecha") == F.col("i.fecha"))
                      & (F.col("i.desde") <= F.col("c.seq"))
                      & (F.col("i.hasta").isNull() | (F.col("c.seq") < F.col("i.hasta"))), "left_anti")

    open_ = creates.select("seq", "id_ruta", "id_persona", "fecha")
    undecided = keep(outside(open_, bookings.join(creates, "id_ruta", "left_anti")))
    accepted = [undecided.limit(0)]
    while not undecided.isEmpty():
        earliest = (bookings.join(undecided, "id_ruta", "left_semi")
                    .groupBy("id_persona", "fecha").agg(F.min("desde").alias("seq")))
        free = keep(undecided.join(earliest, ["id_persona", "fecha", "seq"], "left_semi"))
        accepted.append(free)
        undecided = keep(outside(undecided.join(free, "seq", "left_anti"),
                                 bookings.join(free, "id_ruta", "left_semi")))
    return creates.join(reduce(DataFrame.unionByName, accepted), "seq", "left_semi")


def replay_request_log(tables, max_deg: float = DEFAULT_MAX_DEG) -> ChangeSet:
    """New versions of every table the log changes. ``tables`` maps names to DataFrames.

    The result's ``tables`` hold the new versions; release it after writing them.
    """
    parts = [replay_route_requests(tables, max_deg), _replay_people(tables), _replay_grants(tables)]
    new = {name: df for part in parts for name, df in part.tables.items()}
    summary = tables["solicitudes"].sparkSession.createDataFrame(
        [(name,) for name in new], "tabla string")
    return ChangeSet(report=summary, tables=new, kept=[df for part in parts for df in part.kept])


def _keeper() -> tuple[list[DataFrame], Callable[[DataFrame], DataFrame]]:
    """A list, and a function that materialises a table and notes it there."""
    kept: list[DataFrame] = []

    def keep(df: DataFrame) -> DataFrame:
        kept.append(persist(df))
        return kept[-1]

    return kept, keep


def decide_route_requests(tables, keep: Callable[[DataFrame], DataFrame],
                          ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The creations that the log's state at their time allows, all valid edits, and the
    deletion that ends each route; each names its route by ``id_ruta``."""
    log = tables["solicitudes"]
    rutas, arc = tables["rutas_programadas"], tables["asignacion_ruta_conductor"]
    valid = keep(RQ.validate_route_requests(log)).where("valida")
    top_route = F.greatest(next_ids(rutas), next_ids(arc, "id_ruta"),
                           next_ids(tables["ubicaciones_ruta"], "id_ruta"))
    creates = keep(valid.where(F.col("modo") == "crear").withColumn("id_ruta", top_route + F.col("seq")))
    edits = valid.where(F.col("modo") == "editar").withColumnRenamed("id_objetivo", "id_ruta")
    deletions = keep(_first_delete(log, RQ.ROUTE_ITEM, "id_ruta",
                                   creates.select("id_ruta", F.col("seq").alias("_born"))))
    stored_booking = (arc.select("id_ruta", "id_persona")
                      .join(rutas.select(F.col("id").alias("id_ruta"), "fecha"), "id_ruta"))
    accepted = keep(accept_creations(creates, edits, deletions, stored_booking, keep))
    return accepted, edits, deletions


def route_plan_versions(tables) -> ChangeSet:
    """Every plan that each route ever had: the stored one or its creation, then each edit.

    One row per route and version with the request that started it (NULL for the stored
    plan) and the one that ended it (NULL while it holds). Deleted routes keep their
    versions. Driver and vehicle are NULL for a route without an assignment, which an
    edit does not give it.
    """
    kept, keep = _keeper()
    accepted, edits, deletions = decide_route_requests(tables, keep)
    plan = ["destino", "destino_lat", "destino_lon", "fecha", "id_persona", "id_vehiculo"]
    assigned = tables["asignacion_ruta_conductor"].select(
        "id_ruta", "id_persona", "id_vehiculo", F.lit(True).alias("_assigned"))
    stored = (tables["rutas_programadas"].withColumnRenamed("id", "id_ruta")
              .join(assigned, "id_ruta", "left")
              .select("id_ruta", F.lit(0).cast("bigint").alias("seq"),
                      F.lit(None).cast("timestamp").alias("received_at"), *plan, "_assigned"))
    first = stored.unionByName(accepted.select("id_ruta", "seq", "received_at", *plan,
                                               F.lit(True).alias("_assigned")))
    changed = (edits.select("id_ruta", "seq", "received_at", *plan)
               .join(first.select("id_ruta", "_assigned", F.col("seq").alias("_born")), "id_ruta")
               .where(after(F.col("seq")))
               .withColumns({c: F.when(F.col("_assigned"), F.col(c)) for c in plan[-2:]}))
    versions = (first.drop("_assigned").unionByName(changed.drop("_assigned", "_born"))
                .join(deletions, "id_ruta", "left")
                .where(F.col("del_seq").isNull() | (F.col("seq") < F.col("del_seq")))
                .withColumn("_start", F.struct("seq", "received_at")))
    versions = position_in_key(next_in_key(versions, "id_ruta", "seq", "_start", "_next"),
                               "id_ruta", "seq", "version")
    return ChangeSet(tables={}, kept=kept, report=versions.select(
        "id_ruta", "version", F.when(F.col("seq") > 0, F.col("seq")).alias("desde_seq"),
        F.col("received_at").alias("desde"), F.coalesce("_next.seq", "del_seq").alias("hasta_seq"),
        F.coalesce("_next.received_at", "del_at").alias("hasta"), *plan))


def replay_route_requests(tables, max_deg: float = DEFAULT_MAX_DEG) -> ChangeSet:
    """New routes, assignments, vehicles and pings after the log; the report is the new routes."""
    kept, keep = _keeper()
    log = tables["solicitudes"]
    rutas, arc, veh = tables["rutas_programadas"], tables["asignacion_ruta_conductor"], tables["vehiculos"]
    pings = tables["ubicaciones_ruta"]
    accepted, edits, rdel = decide_route_requests(tables, keep)

    # Vehicle flag writes: (seq, sub, id, estado).
    has_arc = (arc.select("id_ruta", F.col("id_vehiculo").alias("_stored"),
                          F.lit(0).cast("bigint").alias("_born"))
               .unionByName(accepted.select("id_ruta", F.col("id_vehiculo").alias("_stored"),
                                            F.col("seq").alias("_born"))))
    chain = (edits.select("seq", "id_ruta", "id_vehiculo").join(has_arc, "id_ruta", "left")
             .join(rdel, "id_ruta", "left")
             .withColumn("_alive", F.coalesce(after(F.col("seq")), F.lit(False))
                         & (F.col("del_seq").isNull() | (F.col("seq") < F.col("del_seq"))))
             .withColumn("_alive_vehicle", F.when(F.col("_alive"), F.col("id_vehiculo"))))
    chain = (previous_in_key(chain, "id_ruta", "seq", "_alive_vehicle", "_prev")
             .withColumn("_old", F.coalesce("_prev", "_stored")))
    # The vehicle an assignment holds when its route is deleted.
    at_delete = (chain.where("_alive").groupBy("id_ruta")
                 .agg(F.max_by("id_vehiculo", "seq").alias("_last")))
    freed = (rdel.join(has_arc, "id_ruta").join(at_delete, "id_ruta", "left")
             .select(F.col("del_seq").alias("seq"), F.lit(0).alias("sub"),
                     F.coalesce("_last", "_stored").alias("id"), F.lit(True).alias("estado")))
    vreqs = keep(RQ.validate_vehicle_requests(log)).where("valida")
    vedits = vreqs.where(F.col("modo") == "editar").withColumnRenamed("id_objetivo", "id")
    flag_writes = (
        accepted.select("seq", F.lit(0).alias("sub"), F.col("id_vehiculo").alias("id"),
                        F.lit(False).alias("estado"))
        .unionByName(chain.where("_alive").select("seq", F.lit(0).alias("sub"),
                                                  F.col("_old").alias("id"), F.lit(True).alias("estado")))
        .unionByName(chain.select("seq", F.lit(1).alias("sub"), F.col("id_vehiculo").alias("id"),
                                  F.lit(False).alias("estado")))
        .unionByName(freed)
        .unionByName(vedits.select("seq", F.lit(0).alias("sub"), "id", "estado")))

    # Vehicles ---------------------------------------------------------------------------
    vnew = vreqs.where(F.col("modo") == "crear").select(
        (next_ids(veh) + F.col("seq")).alias("id"), "placa", "modelo", "marca", "anio",
        F.lit(True).alias("estado"),
        F.when(F.col("imagen").isNotNull(), F.concat(F.lit(VEHICLE_IMAGE_FOLDER), F.col("imagen")))
        .alias("imagen"), F.col("seq").alias("_born"))
    all_veh = veh.withColumn("_born", F.lit(0).cast("bigint")).unionByName(vnew)
    vdel = _first_delete(log, RQ.VEHICLE_ITEM, "id", vnew.select("id", "_born"))
    last_flag = (flag_writes.join(all_veh.select("id", "_born"), "id")
                 .where(F.col("seq") > F.col("_born"))
                 .groupBy("id").agg(F.max(F.struct("seq", "sub", "estado")).alias("f")))
    attrs = (vedits.select("id", "seq", "placa", "modelo", "marca", "anio",
                           F.when(F.col("imagen").isNotNull(),
                                  F.concat(F.lit(VEHICLE_IMAGE_FOLDER), F.col("imagen"))).alias("img"))
             .groupBy("id").agg(F.max(F.struct("seq", "placa", "modelo", "marca", "anio")).alias("a"),
                                F.max(F.when(F.col("img").isNotNull(), F.struct("seq", "img"))).alias("i")))
    new_veh = (all_veh.join(vdel, "id", "left_anti")
               .join(last_flag, "id", "left").join(attrs, "id", "left")
               .select("id", *[F.when(F.col("a").isNotNull() & (F.col("a.seq") > F.col("_born")),
                                      F.col(f"a.{c}")).otherwise(F.col(c)).alias(c)
                               for c in ("placa", "modelo", "marca", "anio")],
                       F.when(F.col("f").isNotNull(), F.col("f.estado")).otherwise(F.col("estado")).alias("estado"),
                       F.when(after(F.col("i.seq")), F.col("i.img")).otherwise(F.col("imagen")).alias("imagen")))

    # Routes ----------------------------------------------------------------------------
    new_routes = accepted.select(
        F.col("id_ruta").alias("id"), F.lit(None).cast("string").alias("origen"),
        F.lit(None).cast("double").alias("origen_lat"), F.lit(None).cast("double").alias("origen_lon"),
        "destino", "destino_lat", "destino_lon", "fecha",
        F.lit(None).cast("timestamp").alias("hora_salida"),
        F.lit(None).cast("timestamp").alias("hora_llegada"), F.col("received_at").alias("creado_en"),
        F.col("seq").alias("_born"))
    all_routes = (rutas.withColumn("_born", F.lit(0).cast("bigint")).unionByName(new_routes)
                  .join(rdel.withColumnRenamed("id_ruta", "id"), "id", "left_anti"))
    # Departures and arrivals of a route that does not exist leave its assignment alone.
    events = (keep(lifecycle_events(log)).where(F.col("id_ruta").isNotNull())
              .join(all_routes.select(F.col("id").alias("id_ruta"), F.lit(True).alias("_known")),
                    "id_ruta", "left")
              .where((F.col("tipo") == "dispatch") | F.col("_known")))
    departs = (events.where(F.col("tipo") == "depart")
               .groupBy("id_ruta").agg(F.max(F.struct("seq", "lat", "lon", "hora")).alias("d"))
               .select("id_ruta", F.col("d.seq").alias("dseq"), F.col("d.lat").alias("lat"),
                       F.col("d.lon").alias("lon"), F.col("d.hora").alias("hora")))
    places = nearest_places(departs, tables["direcciones"], max_deg)
    departs = (departs.join(places, ["lat", "lon"], "left")
               .withColumn("origen", F.coalesce("display_name", fallback_address())))
    folded = fold_events(events)
    redits = _last(edits, "id_ruta", "destino", "destino_lat", "destino_lon", "fecha",
                   "id_persona", "id_vehiculo", alias="e")
    dep = departs.select(F.col("id_ruta").alias("id"), "dseq", F.col("origen").alias("_o"),
                         F.col("lat").alias("_la"), F.col("lon").alias("_lo"), F.col("hora").alias("_h"))
    fin = folded.select(F.col("id_ruta").alias("id"), F.col("llegada").alias("_fin"))
    re_ = redits.select(F.col("id_ruta").alias("id"), "e")
    r = all_routes.join(re_, "id", "left").join(dep, "id", "left").join(fin, "id", "left")
    edited = F.col("e").isNotNull() & after(F.col("e.seq"))
    departed = F.col("dseq").isNotNull() & after(F.col("dseq"))
    finished = F.col("_fin").isNotNull() & after(F.col("_fin.seq"))
    new_rutas = r.select(
        "id",
        F.when(departed, F.col("_o")).otherwise(F.col("origen")).alias("origen"),
        F.when(departed, F.col("_la")).otherwise(F.col("origen_lat")).alias("origen_lat"),
        F.when(departed, F.col("_lo")).otherwise(F.col("origen_lon")).alias("origen_lon"),
        *[F.when(edited, F.col(f"e.{c}")).otherwise(F.col(c)).alias(c)
          for c in ("destino", "destino_lat", "destino_lon", "fecha")],
        F.when(departed, F.col("_h")).otherwise(F.col("hora_salida")).alias("hora_salida"),
        F.when(finished, F.col("_fin.received_at")).otherwise(F.col("hora_llegada")).alias("hora_llegada"),
        "creado_en")

    # Assignments -----------------------------------------------------------------------------
    new_arc_rows = accepted.select("id_ruta", "id_persona", "id_vehiculo",
                                   F.lit(ACTIVE_ASSIGNMENT).alias("estado"),
                                   F.lit(None).cast("string").alias("estado_envio"),
                                   F.col("received_at").alias("asignado_en"), F.col("seq").alias("_born"))
    all_arc = (arc.withColumn("_born", F.lit(0).cast("bigint")).unionByName(new_arc_rows)
               .join(rdel, "id_ruta", "left_anti"))
    last_dispatch = folded.select(F.max("ultimo_despacho")).scalar()
    a = all_arc.join(redits, "id_ruta", "left").join(folded, "id_ruta", "left")
    edited_a = F.col("e").isNotNull() & after(F.col("e.seq"))
    last = F.col("ultimo_estado")
    own = last.isNotNull() & after(last["seq"])
    status = (F.when(own & (last["tipo"] == "dispatch"),
                     F.when(last["seq"] == last_dispatch, F.lit(DISPATCH_STATUS)))
              .when(own & (last["tipo"] == "depart"), F.lit(STARTED_STATUS))
              .when(own & (last["tipo"] == "finish"), F.lit(FINISHED_STATUS))
              .when((F.col("estado_envio") == DISPATCH_STATUS) & last_dispatch.isNotNull(),
                    F.lit(None).cast("string"))
              .otherwise(F.col("estado_envio")))
    new_arc = a.select("id_ruta",
                       F.when(edited_a, F.col("e.id_persona")).otherwise(F.col("id_persona")).alias("id_persona"),
                       F.when(edited_a, F.col("e.id_vehiculo")).otherwise(F.col("id_vehiculo")).alias("id_vehiculo"),
                       "estado", status.alias("estado_envio"), "asignado_en")

    new_pings = pings.unionByName(
        keep(RQ.gps_messages(log, [RQ.GPS_PING])).where("valido").select(
            (next_ids(pings, "seq") + F.col("seq")).alias("seq"), "id_ruta", "lat", "lon", "hora",
            "registrado_en"))
    return ChangeSet(report=new_rutas, kept=kept, tables={
        "rutas_programadas": new_rutas, "asignacion_ruta_conductor": new_arc, "vehiculos": new_veh,
        "ubicaciones_ruta": new_pings})


def _replay_people(tables) -> ChangeSet:
    """New people and logins after the log."""
    kept, keep = _keeper()
    log, personas, usuarios = tables["solicitudes"], tables["personas"], tables["usuarios"]
    ureqs = keep(RQ.validate_user_requests(log)).where("valida")
    ucreates = ureqs.where(F.col("modo") == "crear")
    pnew = ucreates.select((next_ids(personas) + F.col("seq")).alias("id"), "nombre", "apellido", "dni",
                           F.col("rol_id").alias("id_rol"), "estado",
                           F.lit(None).cast("string").alias("imagen"), F.lit(False).alias("superusuario"),
                           F.col("seq").alias("_born"))
    lnew = ucreates.select((next_ids(usuarios) + F.col("seq")).alias("id"), F.col("dni").alias("nombre"),
                           "dni", (next_ids(personas) + F.col("seq")).alias("id_persona"),
                           F.col("seq").alias("_born"))
    udel = _first_delete(log, RQ.USER_ITEM, "id", lnew.select("id", "_born"))
    logins = (usuarios.withColumn("_born", F.lit(0).cast("bigint")).unionByName(lnew)
              .join(udel, "id", "left"))
    # A request reaches a person only through a login alive at its seq.
    reach = (ureqs.where(F.col("modo") != "crear")
             .join(logins.select(F.col("id").alias("id_objetivo"), "id_persona", "_born", "del_seq"),
                   "id_objetivo")
             .where((F.col("seq") > F.col("_born"))
                    & (F.col("del_seq").isNull() | (F.col("seq") < F.col("del_seq")))))
    pedit = _last(reach.where(F.col("modo") == "editar"), "id_persona", "nombre", "apellido", "dni",
                  "rol_id", alias="e")
    pstat = _last(reach, "id_persona", "estado", alias="s")
    people = personas.withColumn("_born", F.lit(0).cast("bigint")).unionByName(pnew)
    p = (people.join(pedit.withColumnRenamed("id_persona", "id"), "id", "left")
         .join(pstat.withColumnRenamed("id_persona", "id"), "id", "left"))
    pe = F.col("e").isNotNull() & after(F.col("e.seq"))
    ps = F.col("s").isNotNull() & after(F.col("s.seq"))
    new_personas = p.select(
        "id", *[F.when(pe, F.col(f"e.{c}")).otherwise(F.col(c)).alias(c) for c in ("nombre", "apellido", "dni")],
        F.when(pe, F.col("e.rol_id")).otherwise(F.col("id_rol")).alias("id_rol"),
        F.when(ps, F.col("s.estado")).otherwise(F.col("estado")).alias("estado"),
        "imagen", "superusuario")
    ldni = _last(reach.where(F.col("modo") == "editar"), "id_objetivo", "dni", alias="d")
    new_usuarios = (logins.where(F.col("del_seq").isNull())
                    .join(ldni.withColumnRenamed("id_objetivo", "id"), "id", "left")
                    .select("id", "nombre",
                            F.when(F.col("d").isNotNull() & after(F.col("d.seq")), F.col("d.dni"))
                            .otherwise(F.col("dni")).alias("dni"), "id_persona"))

    return ChangeSet(report=new_personas, kept=kept,
                     tables={"personas": new_personas, "usuarios": new_usuarios})


def _replay_grants(tables) -> ChangeSet:
    """New grants after the log: each role keeps what was saved for it last."""
    kept, keep = _keeper()
    saves = keep(RQ.permission_saves(tables["solicitudes"])).where("valida")
    last_save = saves.groupBy("id_rol").agg(F.max_by("permisos", "seq").alias("permisos"))
    items = last_save.select("id_rol", F.explode("permisos").alias("it")).where(
        F.col("it.tipo").isin("modulo", "opcion"))
    new_grants = (tables["permisos_roles"].join(last_save.select("id_rol"), "id_rol", "left_anti")
                  .unionByName(items.select(
                      "id_rol", F.when(F.col("it.tipo") == "modulo", F.col("it.id")).alias("id_modulo"),
                      F.when(F.col("it.tipo") == "opcion", F.col("it.id")).alias("id_opcion"),
                      F.lit(None).cast("bigint").alias("id_accion"), F.lit(True).alias("permiso"))))
    return ChangeSet(report=new_grants, kept=kept, tables={"permisos_roles": new_grants})
