"""Route board, cards, durations, search and per-route lookups.

The board joins each route to its assignment, person and vehicle with inner
equi-joins. People and vehicles grow with the fleet, so no side is forced to
broadcast: the planner broadcasts a side only under
``spark.sql.autoBroadcastJoinThreshold`` (and AQE re-plans with runtime sizes),
otherwise it sort-merges, with AQE splitting skewed keys such as a driver
booked far more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flotaspark.functions.text import before_first_comma, float_text, join_blank, join_strict
from flotaspark.functions.timefmt import lima_clock, lima_iso, lima_local, trip_duration

ROUTE_COLUMNS = ["origen", "origen_lat", "origen_lon", "destino", "destino_lat",
                 "destino_lon", "fecha", "hora_salida", "hora_llegada", "creado_en"]

# Fallback texts of the route cards.
NO_ORIGIN_TEXT = "Por confirmar vía GPS"
NOT_DEPARTED_TEXT = "Aún no parte el vehículo"
NO_ARRIVAL_TEXT = "No registrada"
NO_DURATION_TEXT = "No disponible"


def trip_durations(rutas: DataFrame) -> DataFrame:
    """id_ruta and duracion for every route (see ``trip_duration``)."""
    return rutas.select(F.col("id").alias("id_ruta"),
                        trip_duration("hora_salida", "hora_llegada").alias("duracion"))


def board_rows(rutas: DataFrame, arc: DataFrame, personas: DataFrame, vehiculos: DataFrame,
           extra_arc: list[str] | None = None) -> DataFrame:
    extra_arc = extra_arc or []
    a = arc.select("id_ruta", "id_persona", "id_vehiculo", *extra_arc)
    p = personas.select(F.col("id").alias("id_persona"),
                        join_blank("nombre", " ", "apellido").alias("conductor"))
    v = vehiculos.select(F.col("id").alias("id_vehiculo"),
                         join_blank("modelo", " - ", "placa").alias("vehiculo"))
    r = rutas.select(F.col("id").alias("id_ruta"), *ROUTE_COLUMNS)
    return (r.join(a, "id_ruta").join(p, "id_persona").join(v, "id_vehiculo")
            .select("id_ruta", *ROUTE_COLUMNS, "id_persona", "id_vehiculo", "conductor",
                    "vehiculo", trip_duration("hora_salida", "hora_llegada").alias("duracion"),
                    *extra_arc))


def route_board(rutas: DataFrame, arc: DataFrame, personas: DataFrame,
                vehiculos: DataFrame) -> DataFrame:
    """Every assigned route with driver, vehicle and trip duration, by creation time."""
    return board_rows(rutas, arc, personas, vehiculos).orderBy(
        F.asc_nulls_last("creado_en"), F.asc("id_ruta"))


ROUTE_BOARD_SQL = """
SELECT r.id AS id_ruta, r.origen, r.origen_lat, r.origen_lon, r.destino, r.destino_lat,
       r.destino_lon, r.fecha, r.hora_salida, r.hora_llegada, r.creado_en,
       a.id_persona, a.id_vehiculo,
       coalesce(p.nombre, '') || ' ' || coalesce(p.apellido, '') AS conductor,
       coalesce(v.modelo, '') || ' - ' || coalesce(v.placa, '') AS vehiculo,
       CASE WHEN r.hora_llegada IS NULL THEN NULL
            WHEN r.hora_salida IS NULL THEN '-'
            ELSE (((floor(epoch(r.hora_llegada))::BIGINT - 18000) % 86400 + 86400) % 86400
                  - ((floor(epoch(r.hora_salida))::BIGINT - 18000) % 86400 + 86400) % 86400
                  + 86400) % 86400 // 3600 || 'h ' ||
                 ((((floor(epoch(r.hora_llegada))::BIGINT - 18000) % 86400 + 86400) % 86400
                  - ((floor(epoch(r.hora_salida))::BIGINT - 18000) % 86400 + 86400) % 86400
                  + 86400) % 86400 % 3600) // 60 || 'm' END AS duracion
FROM rutas_programadas r
JOIN asignacion_ruta_conductor a ON a.id_ruta = r.id
JOIN personas p ON p.id = a.id_persona
JOIN vehiculos v ON v.id = a.id_vehiculo
ORDER BY r.creado_en, r.id
"""

TRIP_DURATIONS_SQL = """
SELECT r.id AS id_ruta,
       CASE WHEN r.hora_llegada IS NULL THEN NULL
            WHEN r.hora_salida IS NULL THEN '-'
            ELSE (((floor(epoch(r.hora_llegada))::BIGINT - 18000) % 86400 + 86400) % 86400
                  - ((floor(epoch(r.hora_salida))::BIGINT - 18000) % 86400 + 86400) % 86400
                  + 86400) % 86400 // 3600 || 'h ' ||
                 ((((floor(epoch(r.hora_llegada))::BIGINT - 18000) % 86400 + 86400) % 86400
                  - ((floor(epoch(r.hora_salida))::BIGINT - 18000) % 86400 + 86400) % 86400
                  + 86400) % 86400 % 3600) // 60 || 'm' END AS duracion
FROM rutas_programadas r
"""


# Lima wall time of a UTC instant, in DuckDB.
_LIMA_SQL = "make_timestamp(epoch_us({c}) - 18000000000)"

# Trip duration text, in DuckDB.
_DURATION_SQL = """CASE WHEN r.hora_llegada IS NULL THEN NULL
            WHEN r.hora_salida IS NULL THEN '-'
            ELSE (((floor(epoch(r.hora_llegada))::BIGINT - 18000) % 86400 + 86400) % 86400
                  - ((floor(epoch(r.hora_salida))::BIGINT - 18000) % 86400 + 86400) % 86400
                  + 86400) % 86400 // 3600 || 'h ' ||
                 ((((floor(epoch(r.hora_llegada))::BIGINT - 18000) % 86400 + 86400) % 86400
                  - ((floor(epoch(r.hora_salida))::BIGINT - 18000) % 86400 + 86400) % 86400
                  + 86400) % 86400 % 3600) // 60 || 'm' END"""

_BOARD_FROM_SQL = """FROM rutas_programadas r
JOIN asignacion_ruta_conductor a ON a.id_ruta = r.id
JOIN personas p ON p.id = a.id_persona
JOIN vehiculos v ON v.id = a.id_vehiculo"""

_CONDUCTOR_SQL = "coalesce(p.nombre, '') || ' ' || coalesce(p.apellido, '')"
_VEHICULO_SQL = "coalesce(v.modelo, '') || ' - ' || coalesce(v.placa, '')"

# The date with most scheduled routes (earliest on ties), in DuckDB.
BUSIEST_DATE_SQL = ("(SELECT fecha FROM rutas_programadas GROUP BY fecha "
                    "ORDER BY count(*) DESC, fecha LIMIT 1)")


def route_board_with_status(rutas: DataFrame, arc: DataFrame, personas: DataFrame,
                            vehiculos: DataFrame) -> DataFrame:
    """The board plus each route's dispatch status, read from its assignment."""
    return (board_rows(rutas, arc, personas, vehiculos, ["estado_envio"])
            .select("id_ruta", "destino", "fecha", "hora_salida", "hora_llegada", "id_persona",
                    "id_vehiculo", "conductor", "vehiculo", "duracion", "estado_envio",
                    "creado_en")
            .orderBy(F.asc_nulls_last("creado_en"), F.asc("id_ruta"))
            .drop("creado_en"))


ROUTE_BOARD_WITH_STATUS_SQL = f"""
SELECT r.id AS id_ruta, r.destino, r.fecha, r.hora_salida, r.hora_llegada, a.id_persona,
       a.id_vehiculo, {_CONDUCTOR_SQL} AS conductor, {_VEHICULO_SQL} AS vehiculo,
       {_DURATION_SQL} AS duracion, a.estado_envio
{_BOARD_FROM_SQL}
ORDER BY r.creado_en, r.id
"""


def _cards_from_board(board: DataFrame) -> DataFrame:
    started = F.col("hora_salida").isNotNull()
    return board.select(
        "id_ruta", "conductor", "vehiculo", "destino", "fecha",
        F.when(F.coalesce(F.col("origen"), F.lit("")) == "", F.lit(NO_ORIGIN_TEXT))
        .otherwise(F.col("origen")).alias("origen_texto"),
        F.coalesce(lima_clock("hora_salida"), F.lit(NOT_DEPARTED_TEXT)).alias("salida_texto"),
        F.coalesce(lima_clock("hora_llegada"), F.lit(NO_ARRIVAL_TEXT)).alias("llegada_texto"),
        F.when(F.coalesce(F.col("duracion"), F.lit("")) == "", F.lit(NO_DURATION_TEXT))
        .otherwise(F.col("duracion")).alias("duracion_texto"),
        started.alias("iniciada"),
        (~started).alias("editable"),
        "creado_en",
    )


def route_cards(rutas: DataFrame, arc: DataFrame, personas: DataFrame,
                vehiculos: DataFrame) -> DataFrame:
    """Display fields of each board route, in board order."""
    return board_cards(board_rows(rutas, arc, personas, vehiculos))


def board_cards(board: DataFrame) -> DataFrame:
    cards = _cards_from_board(board)
    return cards.orderBy(F.asc_nulls_last("creado_en"), F.asc("id_ruta")).drop("creado_en")


_CARDS_SQL = f"""
SELECT r.id AS id_ruta, {_CONDUCTOR_SQL} AS conductor, {_VEHICULO_SQL} AS vehiculo, r.destino,
       r.fecha,
       CASE WHEN coalesce(r.origen, '') = '' THEN 'Por confirmar vía GPS' ELSE r.origen END
         AS origen_texto,
       coalesce(strftime({_LIMA_SQL.format(c="r.hora_salida")}, '%H:%M'), 'Aún no parte el vehículo')
         AS salida_texto,
       coalesce(strftime({_LIMA_SQL.format(c="r.hora_llegada")}, '%H:%M'), 'No registrada')
         AS llegada_texto,
       CASE WHEN coalesce({_DURATION_SQL}, '') = '' THEN 'No disponible' ELSE {_DURATION_SQL} END
         AS duracion_texto,
       r.hora_salida IS NOT NULL AS iniciada, r.hora_salida IS NULL AS editable, r.creado_en
{_BOARD_FROM_SQL}
"""

ROUTE_CARDS_SQL = f"""
SELECT id_ruta, conductor, vehiculo, destino, fecha, origen_texto, salida_texto, llegada_texto,
       duracion_texto, iniciada, editable
FROM ({_CARDS_SQL}) ORDER BY creado_en, id_ruta
"""


def routes_on_date(rutas: DataFrame, arc: DataFrame, personas: DataFrame,
                   vehiculos: DataFrame, as_of) -> DataFrame:
    """Board routes planned for ``as_of`` (a date or 'yyyy-MM-dd' text)."""
    day = F.to_date(F.lit(str(as_of)))
    # Filtering the route scan first lets the date predicate reach Parquet.
    board = board_rows(rutas.where(F.col("fecha") == day), arc, personas, vehiculos)
    return (board.orderBy(F.asc_nulls_last("creado_en"), F.asc("id_ruta"))
            .select("id_ruta", "origen", "origen_lat", "origen_lon", "destino", "destino_lat",
                    "destino_lon", "fecha", "hora_salida", "hora_llegada", "conductor",
                    "vehiculo", "duracion"))


ROUTES_ON_DATE_SQL = f"""
SELECT r.id AS id_ruta, r.origen, r.origen_lat, r.origen_lon, r.destino, r.destino_lat,
       r.destino_lon, r.fecha, r.hora_salida, r.hora_llegada, {_CONDUCTOR_SQL} AS conductor,
       {_VEHICULO_SQL} AS vehiculo, {_DURATION_SQL} AS duracion
{_BOARD_FROM_SQL}
WHERE r.fecha = {BUSIEST_DATE_SQL}
ORDER BY r.creado_en, r.id
"""


def card_search_text(cards: DataFrame) -> Column:
    """The searchable text of a card: its shown values joined by single spaces."""
    parts = [F.coalesce(F.col(c), F.lit("")) for c in ("conductor", "origen_texto", "destino")]
    parts.append(F.coalesce(F.date_format("fecha", "yyyy-MM-dd"), F.lit("")))
    parts += [F.coalesce(F.col(c), F.lit("")) for c in
              ("vehiculo", "salida_texto", "llegada_texto", "duracion_texto")]
    return F.concat_ws(" ", *parts)


def search_routes(rutas: DataFrame, arc: DataFrame, personas: DataFrame,
                  vehiculos: DataFrame, q: str) -> DataFrame:
    """id_ruta of cards whose lower-cased text contains lower-cased ``q`` literally."""
    cards = _cards_from_board(board_rows(rutas, arc, personas, vehiculos))
    needle = F.lower(F.lit(q or ""))
    return (cards.where(F.contains(F.lower(card_search_text(cards)), needle))
            .orderBy(F.asc_nulls_last("creado_en"), F.asc("id_ruta")).select("id_ruta"))


def search_routes_sql(q: str) -> str:
    """DuckDB reference of ``search_routes`` for the text ``q``."""
    literal = q.replace("'", "''")
    return f"""
SELECT id_ruta FROM ({_CARDS_SQL})
WHERE contains(lower(concat_ws(' ', coalesce(conductor, ''), coalesce(origen_texto, ''),
                             coalesce(destino, ''), coalesce(strftime(fecha, '%Y-%m-%d'), ''),
                             coalesce(vehiculo, ''), coalesce(salida_texto, ''),
                             coalesce(llegada_texto, ''), coalesce(duracion_texto, ''))),
               lower('{literal}'))
"""


def destination_fields(rutas: DataFrame) -> DataFrame:
    """Short destination label and 'lat,lon' text of every route."""
    return rutas.select(
        F.col("id").alias("id_ruta"),
        before_first_comma("destino").alias("destino_corto"),
        join_strict(float_text("destino_lat"), ",", float_text("destino_lon"))
        .alias("destino_coords"))


DESTINATION_FIELDS_SQL = """
SELECT id AS id_ruta, split_part(destino, ',', 1) AS destino_corto,
       destino_lat::VARCHAR || ',' || destino_lon::VARCHAR AS destino_coords
FROM rutas_programadas
"""


def routes_by_driver(rutas: DataFrame, arc: DataFrame, personas: DataFrame,
                     vehiculos: DataFrame) -> DataFrame:
    """Board routes grouped under each driver display name, in order of first appearance."""
    return board_by_driver(board_rows(rutas, arc, personas, vehiculos))


def board_by_driver(board: DataFrame) -> DataFrame:
    """The routes of ``board`` per driver.

    The aggregate keeps (creado_en, id_ruta) pairs and sorts them once per
    group; partial aggregation runs before the shuffle, so a driver with many
    routes sends one partial list per input partition, not one row per route.
    """
    grouped = board.select("conductor", "creado_en", "id_ruta").groupBy("conductor").agg(
        F.sort_array(F.collect_list(F.struct("creado_en", "id_ruta"))).alias("_r"))
    return (grouped.select(
        "conductor",
        F.col("_r")[0]["creado_en"].alias("primera"),
        F.col("_r")[0]["id_ruta"].alias("_first_id"),
        F.transform("_r", lambda x: x["id_ruta"]).alias("rutas"),
        F.size("_r").cast("bigint").alias("total"))
        .orderBy(F.asc_nulls_first("primera"), "_first_id")
        .drop("_first_id"))


ROUTES_BY_DRIVER_SQL = f"""
SELECT {_CONDUCTOR_SQL} AS conductor, min(r.creado_en) AS primera,
       list(r.id ORDER BY r.creado_en, r.id) AS rutas, count(*) AS total
{_BOARD_FROM_SQL}
GROUP BY {_CONDUCTOR_SQL}
ORDER BY min((r.creado_en, r.id))
"""


def drivers(personas: DataFrame, roles: DataFrame) -> DataFrame:
    """Everyone whose role is the single role named 'Conductor', by surname and name.

    Two roles with that name make the job fail, as a scalar subquery would.
    """
    conductor = roles.where(F.col("nombre") == "Conductor").select("id")
    role_id = conductor.select(
        F.when(F.count(F.lit(1)) > 1,
               F.raise_error(F.lit("more than one role is named Conductor")))
        .otherwise(F.max("id")).alias("id"))
    # A global aggregate has exactly one row, so broadcasting it is always safe.
    return (personas.join(F.broadcast(role_id), personas["id_rol"] == role_id["id"], "left_semi")
            .select("id", "nombre", "apellido")
            .orderBy(F.asc_nulls_last("apellido"), F.asc_nulls_last("nombre"), "id"))


DRIVERS_SQL = """
SELECT id, nombre, apellido FROM personas
WHERE id_rol = (SELECT id FROM roles WHERE nombre = 'Conductor')
ORDER BY apellido NULLS LAST, nombre NULLS LAST, id
"""


def route_origins(rutas: DataFrame, probes: DataFrame) -> DataFrame:
    """Stored origin coordinates for a table of route ids (column id_ruta), with a found flag."""
    r = rutas.select(F.col("id").alias("id_ruta"), F.lit(True).alias("_found"),
                     F.col("origen_lat").alias("lat"), F.col("origen_lon").alias("lon"))
    return (probes.select("id_ruta").distinct().join(r, "id_ruta", "left")
            .select("id_ruta", F.coalesce("_found", F.lit(False)).alias("encontrada"),
                    "lat", "lon"))


ROUTE_ORIGINS_SQL = """
SELECT k.id_ruta, r.id IS NOT NULL AS encontrada, r.origen_lat AS lat, r.origen_lon AS lon
FROM (SELECT id_ruta FROM asignacion_ruta_conductor UNION SELECT 0) k
LEFT JOIN rutas_programadas r ON r.id = k.id_ruta
"""


def route_status(arc: DataFrame, probes: DataFrame) -> DataFrame:
    """Dispatch status for a table of route ids (column id_ruta), NULL when unknown."""
    a = arc.select("id_ruta", "estado_envio")
    return probes.select("id_ruta").distinct().join(a, "id_ruta", "left")


ROUTE_STATUS_SQL = """
SELECT k.id_ruta, a.estado_envio
FROM (SELECT id AS id_ruta FROM rutas_programadas UNION SELECT 0) k
LEFT JOIN asignacion_ruta_conductor a ON a.id_ruta = k.id_ruta
"""


def pending_dispatch(arc: DataFrame) -> DataFrame:
    """The latest assignment waiting in 'vehiculo_iniciar': zero or one id_ruta.

    A NULL asignado_en counts as latest; ties go to the larger id_ruta. Planned
    as a top-1 (TakeOrderedAndProject), so each task keeps one candidate.
    """
    return (arc.where(F.col("estado_envio") == "vehiculo_iniciar")
            .orderBy(F.desc_nulls_first("asignado_en"), F.desc("id_ruta"))
            .limit(1).select("id_ruta"))


PENDING_DISPATCH_SQL = """
SELECT id_ruta FROM asignacion_ruta_conductor WHERE estado_envio = 'vehiculo_iniciar'
ORDER BY asignado_en DESC NULLS FIRST, id_ruta DESC LIMIT 1
"""


def localize_times(rutas: DataFrame) -> DataFrame:
    """Lima wall-clock and ISO-8601 text of each route's departure and arrival."""
    return rutas.select(
        F.col("id").alias("id_ruta"),
        lima_local("hora_salida").alias("salida_local"),
        lima_local("hora_llegada").alias("llegada_local"),
        lima_iso("hora_salida").alias("salida_iso"),
        lima_iso("hora_llegada").alias("llegada_iso"))


def _iso_sql(c: str) -> str:
    local = _LIMA_SQL.format(c=c)
    return (f"strftime({local}, '%Y-%m-%dT%H:%M:%S') || CASE WHEN epoch_us({c}) % 1000000 = 0 "
            f"THEN '' ELSE '.' || lpad((epoch_us({c}) % 1000000)::VARCHAR, 6, '0') END || '-05:00'")


LOCALIZE_TIMES_SQL = f"""
SELECT id AS id_ruta, {_LIMA_SQL.format(c="hora_salida")} AS salida_local,
       {_LIMA_SQL.format(c="hora_llegada")} AS llegada_local,
       {_iso_sql("hora_salida")} AS salida_iso, {_iso_sql("hora_llegada")} AS llegada_iso
FROM rutas_programadas
"""


def live_route_board(rutas: DataFrame, arc: DataFrame, pings: DataFrame) -> DataFrame:
    """Every route with its times, assignment and last received position.

    The last position is that of the ping that the server received last (the
    larger ``seq`` on ties); parts that a route does not have are NULL.
    """
    last = (pings.groupBy("id_ruta")
            .agg(F.max(F.struct("registrado_en", "seq", "lat", "lon")).alias("p"))
            .select("id_ruta", F.col("p.lat").alias("ultima_lat"), F.col("p.lon").alias("ultima_lon")))
    return (rutas.select(F.col("id").alias("id_ruta"), "fecha", "hora_salida", "hora_llegada")
            .join(arc.select("id_ruta", "id_persona", "id_vehiculo", "estado_envio"), "id_ruta", "left")
            .join(last, "id_ruta", "left")
            .select("id_ruta", "fecha", "id_persona", "id_vehiculo", "estado_envio", "hora_salida",
                    "hora_llegada", "ultima_lat", "ultima_lon"))
