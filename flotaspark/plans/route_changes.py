"""Change sets over routes, assignments and vehicle flags.

Each function takes the stored tables and the request log and returns the new
tables plus a per-request report, equal to applying the requests one by one
in ``seq`` order. The sequential effect is derived with set operations:
"first request per key" is a minimum over a group, "state after earlier
edits" is a ``lag`` within a key, and "last write wins" is a maximum of
``(seq, …)`` structs, all of which aggregate partially before the shuffle.

New ids are the stored maximum plus the request's ``seq``: unique because
``seq`` is, and found with one global aggregate instead of a global sort.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flotaspark.operators.geocode import DEFAULT_MAX_DEG, fallback_address, nearest_places
from flotaspark.plans.sequence import previous_in_key
from flotaspark.session import use_checkpoints
from flotaspark.plans.requests import (
    DISPATCH, FINISH, GPS_ORIGIN, ROUTE_FORMS_SQL, ROUTE_ITEM, route_id_requests_sql, distinct_requests, gps_messages,
    route_id_requests, validate_route_requests)

DISPATCH_STATUS = "vehiculo_iniciar"
STARTED_STATUS = "vehiculo_iniciado"
FINISHED_STATUS = "Finalizada"
ACTIVE_ASSIGNMENT = "Activa"


@dataclass
class ChangeSet:
    """Result of a change-set job: the report and every table it rewrote.

    ``kept`` lists the persisted intermediate request tables that the report
    and the new tables share; release them once everything is written.
    """
    report: DataFrame
    tables: dict[str, DataFrame]
    rejected: DataFrame | None = None
    kept: list[DataFrame] = field(default_factory=list)

    def release(self) -> None:
        for df in self.kept:
            df.unpersist()


def keep(df: DataFrame) -> DataFrame:
    """Persist parsed requests (or another intermediate several steps read).

    Parsing expressions are large; without a boundary, Catalyst pushes later
    filters (such as ``valida``) down through the parsing projections and
    inlines every parsed field into the predicate, re-parsing each body many
    times. A checkpoint is such a boundary: the table is computed once (persisted
    while its checkpoint is written), later plans start from a small leaf instead
    of the whole parsing plan, and a lost executor needs no recomputation.
    """
    use_checkpoints(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def next_ids(table: DataFrame, key: str = "id"):
    """Scalar subquery: the largest stored id (0 for an empty table)."""
    return table.select(F.coalesce(F.max(key), F.lit(0)).alias("m")).scalar()


def _rejects(reqs: DataFrame, ok: str = "valida") -> DataFrame:
    return reqs.where(~F.col(ok)).select("seq", "motivo")


def _set_vehicle_flags(vehiculos: DataFrame, flags: DataFrame) -> DataFrame:
    """Apply final (id, estado) flags to the stored vehicles; unknown ids are ignored."""
    f = flags.select(F.col("id"), F.col("estado").alias("_new"), F.lit(True).alias("_hit"))
    return (vehiculos.join(f, "id", "left")
            .withColumn("estado", F.when(F.col("_hit"), F.col("_new")).otherwise(F.col("estado")))
            .drop("_new", "_hit"))


def _bookings(rutas: DataFrame, arc: DataFrame) -> DataFrame:
    return arc.select("id_ruta", "id_persona", "id_vehiculo").join(
        rutas.select(F.col("id").alias("id_ruta"), "fecha"), "id_ruta")


# Scheduling ----------------------------------------------------------------------------------

def schedule_conflicts(solicitudes: DataFrame, rutas: DataFrame, arc: DataFrame) -> DataFrame:
    """Valid route requests whose driver or vehicle already has a stored route that date.

    An edit ignores its own route's booking. Two existence joins on
    (resource, fecha); the residual condition drops the edited route.
    """
    reqs = keep(validate_route_requests(solicitudes)).where("valida").select(
        "seq", "id_persona", "id_vehiculo", "fecha",
        F.when(F.col("modo") == "editar", F.col("id_objetivo")).alias("_own"))
    b = _bookings(rutas, arc)
    flags = []
    for name, col in (("conflicto_conductor", "id_persona"), ("conflicto_vehiculo", "id_vehiculo")):
        bk = b.select(F.col(col).alias("_r"), F.col("fecha").alias("_f"), F.col("id_ruta").alias("_b"))
        cond = ((reqs[col] == bk["_r"]) & (reqs["fecha"] == bk["_f"])
                & ~bk["_b"].eqNullSafe(reqs["_own"]))
        flags.append(reqs.join(bk, cond, "left_semi").select("seq", F.lit(True).alias(name)))
    out = reqs.select("seq")
    for flag in flags:
        out = out.join(flag, "seq", "left")
    return out.select("seq", F.coalesce("conflicto_conductor", F.lit(False)).alias("conflicto_conductor"),
                      F.coalesce("conflicto_vehiculo", F.lit(False)).alias("conflicto_vehiculo"))


SCHEDULE_CONFLICTS_SQL = ROUTE_FORMS_SQL + """,
b AS (SELECT a.id_ruta, a.id_persona, a.id_vehiculo, r.fecha
      FROM asignacion_ruta_conductor a JOIN rutas_programadas r ON r.id = a.id_ruta)
SELECT seq,
       EXISTS (SELECT 1 FROM b WHERE b.id_persona = v.pid AND b.fecha = v.dia
               AND (v.modo = 'crear' OR b.id_ruta IS DISTINCT FROM v.id_objetivo)) AS conflicto_conductor,
       EXISTS (SELECT 1 FROM b WHERE b.id_vehiculo = v.vid AND b.fecha = v.dia
               AND (v.modo = 'crear' OR b.id_ruta IS DISTINCT FROM v.id_objetivo)) AS conflicto_vehiculo
FROM v WHERE valida
"""


def schedule_routes(solicitudes: DataFrame, rutas: DataFrame, arc: DataFrame,
                    vehiculos: DataFrame) -> ChangeSet:
    """Apply route-creation requests.

    A valid request is accepted when its driver has no stored booking that
    date and it is the first valid request of that (driver, date); the rest
    are rejected, exactly as applying them one by one would.
    """
    reqs = keep(validate_route_requests(solicitudes).where(F.col("modo") == "crear"))
    valid = reqs.where("valida")
    first = valid.groupBy("id_persona", "fecha").agg(F.min("seq").alias("seq"))
    booked = _bookings(rutas, arc).select("id_persona", "fecha").distinct()
    winners = (first.join(booked, ["id_persona", "fecha"], "left_anti")
               .select("seq", F.lit(True).alias("aceptada")))
    decided = (reqs.join(winners, "seq", "left")
               .withColumn("aceptada", F.coalesce("aceptada", F.lit(False)))
               .withColumn("id_ruta", F.when(F.col("aceptada"), next_ids(rutas) + F.col("seq")))
               .withColumn("motivo", F.when(F.col("valida") & ~F.col("aceptada"),
                                            F.lit("driver already booked on that date"))
                           .otherwise(F.col("motivo"))))
    decided = keep(decided)
    accepted = decided.where("aceptada")
    report = decided.select(
        "seq", "aceptada", "id_ruta",
        *[F.when(F.col("aceptada"), F.col(c)).alias(c) for c in ("id_persona", "id_vehiculo", "fecha")])
    none = F.lit(None)
    new_routes = accepted.select(
        F.col("id_ruta").alias("id"), none.cast("string").alias("origen"),
        none.cast("double").alias("origen_lat"), none.cast("double").alias("origen_lon"),
        "destino", "destino_lat", "destino_lon", "fecha",
        none.cast("timestamp").alias("hora_salida"), none.cast("timestamp").alias("hora_llegada"),
        F.col("received_at").alias("creado_en"))
    new_arc = accepted.select("id_ruta", "id_persona", "id_vehiculo",
                              F.lit(ACTIVE_ASSIGNMENT).alias("estado"),
                              none.cast("string").alias("estado_envio"),
                              F.col("received_at").alias("asignado_en"))
    busy = accepted.select(F.col("id_vehiculo").alias("id"), F.lit(False).alias("estado")).distinct()
    return ChangeSet(
        report=report,
        tables={"rutas_programadas": rutas.unionByName(new_routes),
                "asignacion_ruta_conductor": arc.unionByName(new_arc),
                "vehiculos": _set_vehicle_flags(vehiculos, busy)},
        rejected=decided.where(~F.col("aceptada")).select("seq", "motivo"),
        kept=[reqs, decided])


SCHEDULE_ROUTES_SQL = ROUTE_FORMS_SQL + """,
c AS (SELECT * FROM v WHERE modo = 'crear'),
booked AS (SELECT DISTINCT a.id_persona, r.fecha
           FROM asignacion_ruta_conductor a JOIN rutas_programadas r ON r.id = a.id_ruta),
firsts AS (SELECT min(seq) AS seq FROM c WHERE valida GROUP BY pid, dia),
ok AS (SELECT c.seq FROM c JOIN firsts USING (seq)
       WHERE NOT EXISTS (SELECT 1 FROM booked b WHERE b.id_persona = c.pid AND b.fecha = c.dia))
SELECT c.seq, ok.seq IS NOT NULL AS aceptada,
       CASE WHEN ok.seq IS NOT NULL THEN (SELECT coalesce(max(id), 0) FROM rutas_programadas) + c.seq END
         AS id_ruta,
       CASE WHEN ok.seq IS NOT NULL THEN c.pid END AS id_persona,
       CASE WHEN ok.seq IS NOT NULL THEN c.vid END AS id_vehiculo,
       CASE WHEN ok.seq IS NOT NULL THEN c.dia END AS fecha
FROM c LEFT JOIN ok ON ok.seq = c.seq
"""


def _edit_flags(edits: DataFrame, arc: DataFrame) -> DataFrame:
    """Vehicle flags (seq, sub, id, estado) that edits write: free the old, occupy the new."""
    stored = arc.select("id_ruta", F.col("id_vehiculo").alias("_stored"), F.lit(True).alias("_has"))
    chain = previous_in_key(edits.join(stored, "id_ruta", "left"), "id_ruta", "seq",
                            "id_vehiculo", "_prev")
    chain = chain.withColumn("_old", F.when(F.col("_has"), F.coalesce("_prev", "_stored")))
    return (chain.where(F.col("_has")).select("seq", F.lit(0).alias("sub"),
                                              F.col("_old").alias("id"), F.lit(True).alias("estado"))
            .unionByName(chain.select("seq", F.lit(1).alias("sub"), F.col("id_vehiculo").alias("id"),
                                      F.lit(False).alias("estado"))))


def _last_flags(writes: DataFrame) -> DataFrame:
    """The last flag written to each vehicle."""
    return (writes.groupBy("id").agg(F.max(F.struct("seq", "sub", "estado")).alias("w"))
            .select("id", F.col("w.estado").alias("estado")))


def _edited(edits: DataFrame, rutas: DataFrame, arc: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Routes and assignments with the fields of each route's last edit."""
    latest = (edits.groupBy("id_ruta")
              .agg(F.max(F.struct("seq", "id_persona", "id_vehiculo", "destino", "destino_lat",
                                  "destino_lon", "fecha")).alias("e")))
    e = latest.select(F.col("id_ruta").alias("_rid"), "e.*")
    new_rutas = (rutas.join(e, rutas["id"] == e["_rid"], "left")
                 .select(*[F.coalesce(e[c], rutas[c]).alias(c) if c in
                           ("destino", "destino_lat", "destino_lon", "fecha") else rutas[c]
                           for c in rutas.columns]))
    hit = e["_rid"].isNotNull()
    new_arc = (arc.join(e, arc["id_ruta"] == e["_rid"], "left")
               .select(*[F.when(hit, e[c]).otherwise(arc[c]).alias(c)
                         if c in ("id_persona", "id_vehiculo") else arc[c] for c in arc.columns]))
    return new_rutas, new_arc


def edit_routes(solicitudes: DataFrame, rutas: DataFrame, arc: DataFrame,
                vehiculos: DataFrame) -> ChangeSet:
    """Apply route edits: new destination, date, driver and vehicle; free old, occupy new.

    For a route with an assignment, the vehicle an edit frees is the previous
    edit's vehicle (``previous_in_key`` over the route's edits, safe for a
    route with very many edits), else the stored one. The
    freed and the occupied vehicle become flag writes (seq, 0, old, true) and
    (seq, 1, new, false); each vehicle keeps its last write.
    """
    reqs = keep(validate_route_requests(solicitudes).where(F.col("modo") == "editar"))
    edits = reqs.where("valida").select(
        "seq", F.col("id_objetivo").alias("id_ruta"), "id_persona", "id_vehiculo", "destino",
        "destino_lat", "destino_lon", "fecha")
    final = _last_flags(_edit_flags(edits, arc))
    report = final.join(vehiculos.select("id"), "id", "left_semi")
    new_rutas, new_arc = _edited(edits, rutas, arc)
    return ChangeSet(report=report,
                     tables={"rutas_programadas": new_rutas, "asignacion_ruta_conductor": new_arc,
                             "vehiculos": _set_vehicle_flags(vehiculos, final)},
                     rejected=_rejects(reqs), kept=[reqs])


EDIT_ROUTES_SQL = ROUTE_FORMS_SQL + """,
e AS (SELECT seq, id_objetivo AS id_ruta, vid FROM v WHERE valida AND modo = 'editar'),
chain AS (SELECT e.*, a.id_vehiculo AS stored, a.id_ruta IS NOT NULL AS has,
                 lag(e.vid) OVER (PARTITION BY e.id_ruta ORDER BY e.seq) AS prev
          FROM e LEFT JOIN asignacion_ruta_conductor a ON a.id_ruta = e.id_ruta),
w AS (SELECT seq, 0 AS sub, coalesce(prev, stored) AS id, true AS estado FROM chain WHERE has
      UNION ALL SELECT seq, 1, vid, false FROM chain),
last_write AS (SELECT id, arg_max(estado, seq * 2 + sub) AS estado FROM w GROUP BY id)
SELECT l.id, l.estado FROM last_write l JOIN vehiculos x ON x.id = l.id
"""


def delete_routes(solicitudes: DataFrame, rutas: DataFrame, arc: DataFrame,
                  vehiculos: DataFrame) -> ChangeSet:
    """Apply route deletions: free the assigned vehicle, drop route and assignment."""
    targets = (distinct_requests(solicitudes, [ROUTE_ITEM], "DELETE")
               .where(F.col("id_objetivo").isNotNull())
               .select(F.col("id_objetivo").alias("id_ruta")).distinct())
    gone_arc = arc.join(targets, "id_ruta", "left_semi")
    freed = gone_arc.select(F.col("id_vehiculo").alias("id"), F.lit(True).alias("estado")).distinct()
    new_vehiculos = _set_vehicle_flags(vehiculos, freed)
    return ChangeSet(
        report=new_vehiculos.select("id", "estado"),
        tables={"rutas_programadas": rutas.join(
                    targets.select(F.col("id_ruta").alias("id")), "id", "left_anti"),
                "asignacion_ruta_conductor": arc.join(targets, "id_ruta", "left_anti"),
                "vehiculos": new_vehiculos})


def protected_route_changes(solicitudes: DataFrame, rutas: DataFrame, arc: DataFrame,
                            vehiculos: DataFrame) -> ChangeSet:
    """Apply edits and deletions, but none to a route that has departed.

    A route is locked if its stored departure time is set, or from its first valid
    departure message on; those messages are not applied themselves. The report has
    one row per request: 'invalida' (an edit with a bad form), 'desconocida' (no such
    route, or deleted before), 'bloqueada' or 'aplicada'.
    """
    forms = keep(validate_route_requests(solicitudes.where(F.col("metodo") == "PUT"))
                 .where(F.col("modo") == "editar"))
    deletions = distinct_requests(solicitudes, [ROUTE_ITEM], "DELETE").select(
        "seq", F.lit("eliminar").alias("accion"), F.col("id_objetivo").alias("id_ruta"),
        F.lit(True).alias("valida"))
    requests = deletions.unionByName(forms.select(
        "seq", F.lit("editar").alias("accion"), F.col("id_objetivo").alias("id_ruta"), "valida"))
    messages = keep(gps_messages(solicitudes, [GPS_ORIGIN]))
    departures = messages.where("valido").groupBy("id_ruta").agg(F.min("seq").alias("_left_at"))
    routes = rutas.groupBy(F.col("id").alias("id_ruta")).agg(
        F.max(F.col("hora_salida").isNotNull()).alias("_left"))
    state = (requests.join(routes, "id_ruta", "left").join(departures, "id_ruta", "left")
             .withColumn("_locked", F.col("_left") | F.coalesce(F.col("seq") > F.col("_left_at"), F.lit(False))))
    ends = (state.where((F.col("accion") == "eliminar") & ~F.col("_locked"))
            .groupBy("id_ruta").agg(F.min("seq").alias("_end")))
    decided = keep(state.join(ends, "id_ruta", "left").select(
        "seq", "accion", "id_ruta",
        F.when(~F.col("valida"), F.lit("invalida"))
        .when(F.col("_left").isNull() | (F.col("seq") > F.col("_end")), F.lit("desconocida"))
        .when(F.col("_locked"), F.lit("bloqueada")).otherwise(F.lit("aplicada")).alias("resultado")))
    applied = decided.where(F.col("resultado") == "aplicada")
    edits = forms.withColumnRenamed("id_objetivo", "id_ruta").join(
        applied.where(F.col("accion") == "editar").select("seq"), "seq", "left_semi")
    gone = applied.where(F.col("accion") == "eliminar").select("seq", "id_ruta")
    new_rutas, new_arc = _edited(edits, rutas, arc)
    # A deletion frees the vehicle that the route holds after its edits.
    freed = gone.join(new_arc.select("id_ruta", "id_vehiculo"), "id_ruta").select(
        "seq", F.lit(0).alias("sub"), F.col("id_vehiculo").alias("id"), F.lit(True).alias("estado"))
    flags = _last_flags(_edit_flags(edits, arc).unionByName(freed))
    return ChangeSet(
        report=decided,
        tables={"rutas_programadas": new_rutas.join(
                    gone.select(F.col("id_ruta").alias("id")), "id", "left_anti"),
                "asignacion_ruta_conductor": new_arc.join(gone, "id_ruta", "left_anti"),
                "vehiculos": _set_vehicle_flags(vehiculos, flags)},
        rejected=decided.where(F.col("resultado") != "aplicada").select(
            "seq", F.col("resultado").alias("motivo")),
        kept=[forms, messages, decided])


# Dispatch, departure, arrival ------------------------------------------------------------------

def dispatch_routes(solicitudes: DataFrame, arc: DataFrame) -> ChangeSet:
    """Apply dispatch requests to the single fleet-wide 'vehiculo_iniciar' slot.

    After a batch, the last accepted request's route holds the slot (if it
    has an assignment); every route that held it before or was targeted
    earlier ends NULL. Routes never involved keep their status.
    """
    reqs = keep(route_id_requests(solicitudes, DISPATCH))
    accepted = reqs.where("valida")
    targeted = accepted.select("id_ruta").distinct().select("id_ruta", F.lit(True).alias("_t"))
    last_target = accepted.select(F.max_by("id_ruta", "seq")).scalar()
    any_accepted = accepted.select(F.count(F.lit(1)) > 0).scalar()
    status = F.col("estado_envio")
    new_status = (F.when(~any_accepted, status)
                  .when(F.col("id_ruta") == last_target, F.lit(DISPATCH_STATUS))
                  .when(F.coalesce(F.col("_t"), F.lit(False)) | (status == DISPATCH_STATUS),
                        F.lit(None).cast("string"))
                  .otherwise(status))
    new_arc = (arc.join(targeted, "id_ruta", "left")
               .withColumn("estado_envio", new_status).drop("_t").select(*arc.columns))
    return ChangeSet(report=new_arc.select("id_ruta", "estado_envio"),
                     tables={"asignacion_ruta_conductor": new_arc}, rejected=_rejects(reqs),
                     kept=[reqs])


DELETE_ROUTES_SQL = """
WITH t AS (SELECT DISTINCT id_objetivo AS id_ruta FROM solicitudes
           WHERE metodo = 'DELETE' AND endpoint = '/api/ruta/<int:id_ruta>' AND id_objetivo IS NOT NULL),
freed AS (SELECT DISTINCT a.id_vehiculo FROM asignacion_ruta_conductor a JOIN t USING (id_ruta))
SELECT v.id, CASE WHEN f.id_vehiculo IS NOT NULL THEN true ELSE v.estado END AS estado
FROM vehiculos v LEFT JOIN freed f ON f.id_vehiculo = v.id
"""

DISPATCH_ROUTES_SQL = route_id_requests_sql(DISPATCH) + """,
last AS (SELECT arg_max(id_ruta, seq) AS target, count(*) AS n FROM q)
SELECT a.id_ruta,
       CASE WHEN (SELECT n FROM last) = 0 THEN a.estado_envio
            WHEN a.id_ruta = (SELECT target FROM last) THEN 'vehiculo_iniciar'
            WHEN a.id_ruta IN (SELECT id_ruta FROM q) OR a.estado_envio = 'vehiculo_iniciar' THEN NULL
            ELSE a.estado_envio END AS estado_envio
FROM asignacion_ruta_conductor a
"""

RECORD_ARRIVALS_SQL = route_id_requests_sql(FINISH) + """,
w AS (SELECT id_ruta, arg_max(received_at, seq) AS hora_llegada FROM q GROUP BY id_ruta)
SELECT w.id_ruta, w.hora_llegada,
       CASE WHEN a.id_ruta IS NOT NULL THEN 'Finalizada' END AS estado_envio
FROM w JOIN rutas_programadas r ON r.id = w.id_ruta
LEFT JOIN asignacion_ruta_conductor a ON a.id_ruta = w.id_ruta
"""


def _set_status(arc: DataFrame, routes: DataFrame, value: str) -> DataFrame:
    hit = routes.select("id_ruta", F.lit(True).alias("_hit")).distinct()
    return (arc.join(hit, "id_ruta", "left")
            .withColumn("estado_envio", F.when(F.col("_hit"), F.lit(value))
                        .otherwise(F.col("estado_envio")))
            .drop("_hit").select(*arc.columns))


def record_departures(solicitudes: DataFrame, rutas: DataFrame, arc: DataFrame,
                      direcciones: DataFrame, max_deg: float = DEFAULT_MAX_DEG) -> ChangeSet:
    """Apply tracker departure messages: origin address, coordinates, departure time."""
    msgs = keep(gps_messages(solicitudes, [GPS_ORIGIN]))
    latest = (msgs.where("valido").groupBy("id_ruta")
              .agg(F.max(F.struct("seq", "lat", "lon", "hora")).alias("m"))
              .select("id_ruta", "m.lat", "m.lon", "m.hora"))
    known = latest.join(rutas.select(F.col("id").alias("id_ruta")), "id_ruta", "left_semi")
    places = nearest_places(known, direcciones, max_deg)
    named = keep(known.join(places, ["lat", "lon"], "left")
                 .select("id_ruta", F.coalesce("display_name", fallback_address()).alias("origen"),
                         "lat", "lon", "hora"))
    upd = named.select(F.col("id_ruta").alias("_rid"), F.col("origen").alias("_o"),
                       F.col("lat").alias("_la"), F.col("lon").alias("_lo"), F.col("hora").alias("_h"))
    hit = upd["_rid"].isNotNull()
    replaced = {"origen": "_o", "origen_lat": "_la", "origen_lon": "_lo", "hora_salida": "_h"}
    new_rutas = (rutas.join(upd, rutas["id"] == upd["_rid"], "left")
                 .select(*[F.when(hit, upd[replaced[c]]).otherwise(rutas[c]).alias(c)
                           if c in replaced else rutas[c] for c in rutas.columns]))
    new_arc = _set_status(arc, known, STARTED_STATUS)
    has_arc = arc.select("id_ruta", F.lit(STARTED_STATUS).alias("estado_envio")).distinct()
    report = (named.join(has_arc, "id_ruta", "left")
              .select("id_ruta", "origen", F.col("lat").alias("origen_lat"),
                      F.col("lon").alias("origen_lon"), F.col("hora").alias("hora_salida"),
                      "estado_envio"))
    return ChangeSet(report=report,
                     tables={"rutas_programadas": new_rutas, "asignacion_ruta_conductor": new_arc},
                     rejected=msgs.where(~F.col("valido")).select("seq", "cuerpo", "motivo"),
                     kept=[msgs, named])


def record_arrivals(solicitudes: DataFrame, rutas: DataFrame, arc: DataFrame) -> ChangeSet:
    """Apply finish requests: arrival time = the request's arrival; status 'Finalizada'."""
    reqs = keep(route_id_requests(solicitudes, FINISH))
    latest = (reqs.where("valida").groupBy("id_ruta")
              .agg(F.max_by("received_at", "seq").alias("hora_llegada")))
    known = latest.join(rutas.select(F.col("id").alias("id_ruta")), "id_ruta", "left_semi")
    upd = known.select(F.col("id_ruta").alias("_rid"), F.col("hora_llegada").alias("_h"))
    new_rutas = (rutas.join(upd, rutas["id"] == upd["_rid"], "left")
                 .select(*[F.when(upd["_rid"].isNotNull(), upd["_h"]).otherwise(rutas[c]).alias(c)
                           if c == "hora_llegada" else rutas[c] for c in rutas.columns]))
    new_arc = _set_status(arc, known, FINISHED_STATUS)
    has_arc = arc.select("id_ruta", F.lit(FINISHED_STATUS).alias("estado_envio")).distinct()
    report = known.join(has_arc, "id_ruta", "left").select("id_ruta", "hora_llegada", "estado_envio")
    return ChangeSet(report=report,
                     tables={"rutas_programadas": new_rutas, "asignacion_ruta_conductor": new_arc},
                     rejected=_rejects(reqs), kept=[reqs])
