"""The raw request log (``solicitudes``) as typed, validated requests.

Each endpoint's body is parsed with ``flotaspark.functions.payloads`` and
checked with the rules of the application's handlers. Every parser returns one
row per distinct ``seq`` with a validity flag, typed fields (NULL when
invalid) and ``motivo``, the reason of a rejection. Redelivered rows (the same
``seq`` logged twice) are copies, so one of each is kept.

All checks are column expressions in one projection; the only shuffle is the
de-duplication on ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flotaspark.functions.payloads import (
    as_text, decimal_like, decimal_value, device_time, digits_value, int_like, int_or_digits,
    is_object, json_type, strip_ws, text_of, whole_number, with_fields)
from flotaspark.functions.timefmt import lima_date

# Endpoint rules of the application, as logged.
GPS_PING = "/api/registrar_ubicacion_gps"
GPS_ORIGIN = "/api/registrar_origen_gps"
ROUTE_CREATE = "/api/asignar_ruta"
ROUTE_ITEM = "/api/ruta/<int:id_ruta>"
DISPATCH = "/api/marcar_ruta_activa"
FINISH = "/api/finalizar_ruta"
VEHICLE_CREATE = "/api/vehiculo/registrar"
VEHICLE_ITEM = "/api/vehiculo/<int:id_vehiculo>"
USER_CREATE = "/api/usuarios"
USER_ITEM = "/api/usuarios/<int:id_usuario>"
USER_STATUS = "/usuarios/<int:id_usuario>/estado"
PERMISSION_SAVE = "/api/guardar-permisos-rol"

# Picture file extensions a vehicle upload may have.
IMAGE_EXTENSIONS = ["png", "jpg", "jpeg", "gif"]
# Years outside this range only raise a form warning.
YEAR_MIN, YEAR_MAX = 1900, 2099
# Longest DNI the user form accepts without a warning.
DNI_MAX_LENGTH = 8


def distinct_requests(solicitudes: DataFrame, endpoints: list[str],
                      method: str | None = None) -> DataFrame:
    """Log rows of the given endpoints (and method), one per seq.

    The endpoint and method filters reach the Parquet scan. Rows repeating a
    seq are whole-row copies, so a row-level ``distinct`` removes them with a
    hash aggregate (map-side combined) instead of a sort.
    """
    cond = F.col("endpoint").isin(endpoints)
    if method:
        cond = cond & (F.col("metodo") == method)
    return solicitudes.where(cond).distinct()


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """Reason text of the first failing check (a check fails when its column is not true)."""
    out = F.lit(None).cast("string")
    for ok, reason in reversed(checks):
        out = F.when(~F.coalesce(ok, F.lit(False)), F.lit(reason)).otherwise(out)
    return out


def _typed(valid: Column, c: Column) -> Column:
    return F.when(valid, c)


# GPS messages ------------------------------------------------------------------------------

def parse_gps(messages: DataFrame) -> DataFrame:
    """Tracker messages -> seq, endpoint, valido, id_ruta, lat, lon, hora, registrado_en,
    motivo, cuerpo, received_at."""
    keep = ["seq", "endpoint", "received_at", "cuerpo"]
    fields = with_fields(messages, "cuerpo", ["id_ruta", "lat", "lon", "hora"], keep)
    typed = fields.select(
        *keep, is_object().alias("_obj"), int_like("id_ruta").alias("_id"),
        decimal_like("lat").alias("_lat"), decimal_like("lon").alias("_lon"),
        (json_type("hora") == "STRING").alias("_hora_text"), device_time("hora").alias("_hora"))
    checks = [
        (F.col("_obj"), "body is not a JSON object"),
        (F.col("_id").isNotNull(), "id_ruta is not an integer"),
        (F.col("_lat").isNotNull(), "lat is not a number"),
        (F.col("_lon").isNotNull(), "lon is not a number"),
        (F.col("_hora_text"), "hora is missing or not text"),
        (F.col("_hora").isNotNull(), "hora is not yyyyMMddHHmmss"),
    ]
    out = typed.select(*keep, "_id", "_lat", "_lon", "_hora",
                       _first_failure(checks).alias("motivo"))
    valid = F.col("motivo").isNull()
    return out.select(
        "seq", "endpoint", valid.alias("valido"),
        _typed(valid, F.col("_id")).alias("id_ruta"),
        _typed(valid, F.col("_lat")).alias("lat"),
        _typed(valid, F.col("_lon")).alias("lon"),
        _typed(valid, F.col("_hora")).alias("hora"),
        _typed(valid, F.col("received_at")).alias("registrado_en"),
        "motivo", "cuerpo", "received_at")


def gps_messages(solicitudes: DataFrame, endpoints: list[str] | None = None) -> DataFrame:
    return parse_gps(distinct_requests(solicitudes, endpoints or [GPS_PING]))


# Route forms -------------------------------------------------------------------------------

def validate_route_requests(solicitudes: DataFrame) -> DataFrame:
    """Route create and edit forms -> verdict, parsed fields and a past-date warning."""
    reqs = solicitudes.where(
        (F.col("endpoint") == ROUTE_CREATE)
        | ((F.col("endpoint") == ROUTE_ITEM) & (F.col("metodo") == "PUT"))
    ).distinct().withColumn(
        "modo", F.when(F.col("endpoint") == ROUTE_CREATE, F.lit("crear")).otherwise(F.lit("editar")))
    keep = ["seq", "received_at", "id_objetivo", "modo"]
    keys = ["conductor", "vehiculo", "destino", "destino_coords", "fecha"]
    fields = with_fields(reqs, "cuerpo", keys, keep)
    texts = fields.select(*keep, is_object().alias("_obj"), *[as_text(k).alias(f"_{k}") for k in keys])
    parts = F.split(F.col("_destino_coords"), ",", -1)
    fecha_txt = F.col("_fecha")
    typed = texts.select(
        *keep, "_obj", "_destino", "_destino_coords", "_fecha",
        digits_value(F.col("_conductor")).alias("_p"),
        digits_value(F.col("_vehiculo")).alias("_veh"),
        F.size(parts).alias("_nparts"),
        decimal_value(F.get(parts, 0)).alias("_lat"),
        decimal_value(F.get(parts, 1)).alias("_lon"),
        F.when(fecha_txt.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
               F.try_to_date(fecha_txt, "yyyy-MM-dd")).alias("_f"))
    lat, lon = F.col("_lat"), F.col("_lon")
    creating = F.col("modo") == "crear"
    checks = [
        (F.col("_obj"), "body is not a JSON object"),
        (F.col("_p").isNotNull(), "conductor is not an integer"),
        (F.col("_veh").isNotNull(), "vehiculo is not an integer"),
        ((F.col("_p") != 0) & (F.col("_veh") != 0), "conductor or vehiculo is zero"),
        (F.coalesce(F.col("_destino"), F.lit("")) != "", "destino is missing"),
        (F.coalesce(F.col("_destino_coords"), F.lit("")) != "", "destino_coords is missing"),
        (F.coalesce(fecha_txt, F.lit("")) != "", "fecha is missing"),
        ((F.col("_nparts") == 2) & lat.isNotNull() & lon.isNotNull(),
         "destino_coords is not two numbers"),
        (~creating | ((lat != 0) & (lon != 0)), "a destination coordinate is zero"),
        (F.col("_f").isNotNull(), "fecha is not yyyy-MM-dd"),
    ]
    out = typed.select(*keep, "_p", "_veh", "_destino", "_lat", "_lon", "_f",
                       _first_failure(checks).alias("motivo"))
    valid = F.col("motivo").isNull()
    return out.select(
        "seq", "modo", valid.alias("valida"),
        _typed(valid, F.col("_p")).alias("id_persona"),
        _typed(valid, F.col("_veh")).alias("id_vehiculo"),
        _typed(valid, F.col("_destino")).alias("destino"),
        _typed(valid, F.col("_lat")).alias("destino_lat"),
        _typed(valid, F.col("_lon")).alias("destino_lon"),
        _typed(valid, F.col("_f")).alias("fecha"),
        _typed(valid, F.col("_f") < lima_date("received_at")).alias("aviso_fecha_pasada"),
        "motivo", "id_objetivo", "received_at")


# Vehicle forms -----------------------------------------------------------------------------

def kept_image(name: Column) -> Column:
    """The file name when it has an allowed extension (any case), else NULL."""
    ext = F.lower(F.substring_index(name, ".", -1))
    return F.when(F.contains(name, F.lit(".")) & ext.isin(IMAGE_EXTENSIONS), name)


def validate_vehicle_requests(solicitudes: DataFrame) -> DataFrame:
    """Vehicle registration and edit forms -> verdict, parsed fields and a year warning."""
    reqs = solicitudes.where(
        (F.col("endpoint") == VEHICLE_CREATE)
        | ((F.col("endpoint") == VEHICLE_ITEM) & (F.col("metodo") == "PUT"))
    ).distinct().withColumn(
        "modo", F.when(F.col("endpoint") == VEHICLE_CREATE, F.lit("crear")).otherwise(F.lit("editar")))
    keep = ["seq", "received_at", "id_objetivo", "modo"]
    keys = ["placa", "modelo", "marca", "anio", "estado", "imagen"]
    fields = with_fields(reqs, "cuerpo", keys, keep)
    texts = fields.select(*keep, is_object().alias("_obj"), *[as_text(k).alias(f"_{k}") for k in keys])
    anio_txt, estado_txt = F.col("_anio"), F.col("_estado")
    typed = texts.select(
        *keep, "_obj", "_placa", "_modelo", "_marca", "_anio",
        F.when(anio_txt.rlike("^\\s*[+-]?[0-9]+\\s*$"), strip_ws(anio_txt).try_cast("int")).alias("_an"),
        F.coalesce((F.lower(estado_txt) == "true") | (estado_txt == "1"), F.lit(False)).alias("_es"),
        kept_image(F.col("_imagen")).alias("_im"))
    checks = [
        (F.col("_obj"), "body is not a JSON object"),
        (F.coalesce(F.col("_placa"), F.lit("")) != "", "placa is missing"),
        (F.coalesce(F.col("_modelo"), F.lit("")) != "", "modelo is missing"),
        (F.coalesce(F.col("_marca"), F.lit("")) != "", "marca is missing"),
        (F.coalesce(F.col("_anio"), F.lit("")) != "", "anio is missing"),
        (F.col("_an").isNotNull(), "anio is not an integer"),
    ]
    out = typed.select(*keep, "_placa", "_modelo", "_marca", "_an", "_es", "_im",
                       _first_failure(checks).alias("motivo"))
    valid = F.col("motivo").isNull()
    return out.select(
        "seq", "modo", valid.alias("valida"),
        _typed(valid, F.col("_placa")).alias("placa"),
        _typed(valid, F.col("_modelo")).alias("modelo"),
        _typed(valid, F.col("_marca")).alias("marca"),
        _typed(valid, F.col("_an")).alias("anio"),
        _typed(valid & (F.col("modo") == "editar"), F.col("_es")).alias("estado"),
        _typed(valid, F.col("_im")).alias("imagen"),
        _typed(valid, ~F.col("_an").between(YEAR_MIN, YEAR_MAX)).alias("aviso_anio"),
        "motivo", "id_objetivo", "received_at")


# User forms --------------------------------------------------------------------------------

def validate_user_requests(solicitudes: DataFrame) -> DataFrame:
    """User create, edit and status-change requests -> verdict, parsed fields and a warning."""
    ep, m = F.col("endpoint"), F.col("metodo")
    reqs = solicitudes.where(
        ((ep == USER_CREATE) & (m == "POST")) | ((ep == USER_ITEM) & (m == "PUT"))
        | ((ep == USER_STATUS) & (m == "PUT"))).distinct()
    reqs = reqs.withColumn("modo", F.when(F.col("endpoint") == USER_CREATE, F.lit("crear"))
                           .when(F.col("endpoint") == USER_ITEM, F.lit("editar"))
                           .otherwise(F.lit("estado")))
    keep = ["seq", "received_at", "id_objetivo", "modo"]
    fields = with_fields(reqs, "cuerpo", ["nombre", "apellido", "dni", "rol_id", "estado"], keep)
    texts = fields.select(*keep, is_object().alias("_obj"),
                          *[as_text(k).alias(f"_{k}") for k in ("nombre", "apellido", "dni")],
                          int_or_digits("rol_id").alias("_r"),
                          F.lower(text_of("estado")).alias("_et"),
                          F.coalesce(json_type("estado") == "STRING", F.lit(True)).alias("_ok"))

    def blank(c):
        return F.coalesce(F.length(strip_ws(F.col(c))), F.lit(0)) == 0

    is_status = F.col("modo") == "estado"
    estado_txt = F.col("_et")
    checks = [
        (F.col("_obj"), "body is not a JSON object"),
        (is_status | F.col("_r").isNotNull(), "rol_id is not an integer"),
        (F.col("_ok"), "estado is not text"),
        (~is_status | F.coalesce(estado_txt, F.lit("")).isin("activo", "inactivo"),
         "estado is not activo or inactivo"),
    ]
    warn = (blank("_nombre") | blank("_apellido") | blank("_dni")
            | (F.length("_dni") > DNI_MAX_LENGTH))
    out = texts.select(
        *keep, "_nombre", "_apellido", "_dni", "_r",
        F.when(is_status, estado_txt == "activo")
        .otherwise(F.coalesce(estado_txt, F.lit("activo")) == "activo").alias("_e"),
        warn.alias("_w"), _first_failure(checks).alias("motivo"))
    valid = F.col("motivo").isNull()
    form = valid & (F.col("modo") != "estado")
    return out.select(
        "seq", "modo", valid.alias("valida"),
        _typed(form, F.col("_nombre")).alias("nombre"),
        _typed(form, F.col("_apellido")).alias("apellido"),
        _typed(form, F.col("_dni")).alias("dni"),
        _typed(form, F.col("_r")).alias("rol_id"),
        _typed(valid, F.col("_e")).alias("estado"),
        _typed(form, F.coalesce(F.col("_w"), F.lit(True))).alias("aviso"),
        "motivo", "id_objetivo", "received_at")


# Route lifecycle and permission saves ----------------------------------------------------------

def route_id_requests(solicitudes: DataFrame, endpoint: str) -> DataFrame:
    """Requests whose body names a route (dispatch, finish) -> seq, valida, id_ruta, motivo.

    The id is a whole JSON number or digit text; missing, zero or unparsable ids
    are rejected.
    """
    reqs = distinct_requests(solicitudes, [endpoint])
    fields = with_fields(reqs, "cuerpo", ["id_ruta"], ["seq", "received_at"])
    base = fields.select("seq", "received_at", is_object().alias("_obj"),
                         whole_number("id_ruta").alias("_id"))
    rid = F.col("_id")
    checks = [(F.col("_obj"), "body is not a JSON object"),
              (rid.isNotNull(), "id_ruta is missing or not an integer"),
              (rid != 0, "id_ruta is zero")]
    out = base.select("seq", "received_at", "_id", _first_failure(checks).alias("motivo"))
    valid = F.col("motivo").isNull()
    return out.select("seq", valid.alias("valida"), _typed(valid, F.col("_id")).alias("id_ruta"),
                      "motivo", "received_at")


ITEM_SCHEMA = "array<struct<tipo:string,id:bigint>>"


def permission_saves(solicitudes: DataFrame) -> DataFrame:
    """Permission saves -> seq, valida, id_rol, permisos (array of tipo/id), motivo.

    A missing ``permisos`` is an empty list; a non-list one, or a missing or
    zero id_rol, rejects the request.
    """
    reqs = distinct_requests(solicitudes, [PERMISSION_SAVE])
    fields = with_fields(reqs, "cuerpo", ["id_rol", "permisos"], ["seq", "received_at"])
    ptype = json_type("permisos")
    base = fields.select(
        "seq", "received_at", is_object().alias("_obj"), int_or_digits("id_rol").alias("_r"),
        ptype.alias("_pt"),
        F.when(ptype.isNull(), F.array().cast(ITEM_SCHEMA)).otherwise(
            F.try_variant_get("_body", "$.permisos", ITEM_SCHEMA)).alias("_i"))
    rol = F.col("_r")
    checks = [(F.col("_obj"), "body is not a JSON object"),
              (rol.isNotNull() & (rol != 0), "id_rol is missing, zero or not an integer"),
              (F.col("_pt").isNull() | F.col("_pt").startswith("ARRAY"), "permisos is not a list"),
              (F.col("_i").isNotNull(), "permisos items are not objects")]
    out = base.select("seq", "received_at", "_r", "_i", _first_failure(checks).alias("motivo"))
    valid = F.col("motivo").isNull()
    return out.select("seq", valid.alias("valida"), _typed(valid, F.col("_r")).alias("id_rol"),
                      _typed(valid, F.col("_i")).alias("permisos"), "motivo", "received_at")


# DuckDB reference of the route-form rules, as a WITH clause ending in ``v``.
ROUTE_FORMS_SQL = r"""
WITH m AS (SELECT DISTINCT seq, received_at, endpoint, id_objetivo, cuerpo FROM solicitudes
           WHERE endpoint = '/api/asignar_ruta'
              OR (endpoint = '/api/ruta/<int:id_ruta>' AND metodo = 'PUT')),
j AS (SELECT seq, received_at, id_objetivo,
             CASE WHEN endpoint = '/api/asignar_ruta' THEN 'crear' ELSE 'editar' END AS modo,
             CASE WHEN json_valid(cuerpo) AND json_type(cuerpo::JSON) = 'OBJECT'
                  THEN cuerpo::JSON END AS j
      FROM m),
f AS (SELECT *, json_extract_string(j, '$.conductor') AS c, json_extract_string(j, '$.vehiculo') AS v,
             json_extract_string(j, '$.destino') AS d, json_extract_string(j, '$.destino_coords') AS dc,
             json_extract_string(j, '$.fecha') AS fe
      FROM j),
p AS (SELECT *,
        CASE WHEN regexp_full_match(c, '\s*[+-]?[0-9]+\s*')
             THEN TRY_CAST(regexp_replace(c, '^\s+|\s+$', '', 'g') AS BIGINT) END AS pid,
        CASE WHEN regexp_full_match(v, '\s*[+-]?[0-9]+\s*')
             THEN TRY_CAST(regexp_replace(v, '^\s+|\s+$', '', 'g') AS BIGINT) END AS vid,
        len(string_split(dc, ',')) AS nparts,
        string_split(dc, ',')[1] AS p1, string_split(dc, ',')[2] AS p2,
        CASE WHEN regexp_full_match(fe, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(fe, '%Y-%m-%d') AS DATE) END AS dia
      FROM f),
q AS (SELECT *,
        CASE WHEN regexp_full_match(lower(p1),
               '\s*[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)\s*')
             THEN TRY_CAST(regexp_replace(p1, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lat,
        CASE WHEN regexp_full_match(lower(p2),
               '\s*[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)\s*')
             THEN TRY_CAST(regexp_replace(p2, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lon
      FROM p),
v AS (SELECT *, coalesce(j IS NOT NULL AND pid IS NOT NULL AND vid IS NOT NULL AND pid <> 0
                         AND vid <> 0 AND coalesce(d, '') <> '' AND coalesce(dc, '') <> ''
                         AND coalesce(fe, '') <> '' AND nparts = 2 AND lat IS NOT NULL
                         AND lon IS NOT NULL AND (modo = 'editar' OR (lat <> 0 AND lon <> 0))
                         AND dia IS NOT NULL, false) AS valida
      FROM q)
"""

VALIDATE_ROUTE_REQUESTS_SQL = ROUTE_FORMS_SQL + """
SELECT seq, modo, valida, CASE WHEN valida THEN pid END AS id_persona,
       CASE WHEN valida THEN vid END AS id_vehiculo, CASE WHEN valida THEN d END AS destino,
       CASE WHEN valida THEN lat END AS destino_lat, CASE WHEN valida THEN lon END AS destino_lon,
       CASE WHEN valida THEN dia END AS fecha,
       CASE WHEN valida THEN dia < CAST(make_timestamp(epoch_us(received_at) - 18000000000) AS DATE)
            END AS aviso_fecha_pasada
FROM v
"""


def route_id_requests_sql(endpoint: str) -> str:
    """DuckDB reference of ``route_id_requests``: a WITH clause ending in ``q``
    (seq, received_at, id_ruta) holding the accepted requests."""
    return rf"""
WITH r AS (SELECT DISTINCT seq, received_at, cuerpo FROM solicitudes WHERE endpoint = '{endpoint}'),
p AS (SELECT seq, received_at,
             CASE WHEN json_valid(cuerpo) AND json_type(cuerpo::JSON) = 'OBJECT'
                  THEN cuerpo::JSON END AS j
      FROM r),
t AS (SELECT seq, received_at, json_type(j, '$.id_ruta') AS ty,
             json_extract_string(j, '$.id_ruta') AS tx
      FROM p),
q AS (SELECT seq, received_at, id_ruta FROM (
        SELECT seq, received_at,
               CASE WHEN ty IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(tx AS BIGINT)
                    WHEN ty = 'DOUBLE' AND TRY_CAST(tx AS DOUBLE) = trunc(TRY_CAST(tx AS DOUBLE))
                    THEN TRY_CAST(TRY_CAST(tx AS DOUBLE) AS BIGINT)
                    WHEN ty = 'VARCHAR' AND regexp_full_match(tx, '\s*[+-]?[0-9]+\s*')
                    THEN TRY_CAST(regexp_replace(tx, '^\s+|\s+$', '', 'g') AS BIGINT) END AS id_ruta
        FROM t)
      WHERE id_ruta IS NOT NULL AND id_ruta <> 0)
"""


# DuckDB reference of the vehicle-form rules, as a WITH clause ending in ``v``.
VEHICLE_FORMS_SQL = r"""
WITH m AS (SELECT DISTINCT seq, endpoint, id_objetivo, cuerpo FROM solicitudes
           WHERE endpoint = '/api/vehiculo/registrar'
              OR (endpoint = '/api/vehiculo/<int:id_vehiculo>' AND metodo = 'PUT')),
j AS (SELECT seq, id_objetivo,
             CASE WHEN endpoint = '/api/vehiculo/registrar' THEN 'crear' ELSE 'editar' END AS modo,
             CASE WHEN json_valid(cuerpo) AND json_type(cuerpo::JSON) = 'OBJECT'
                  THEN cuerpo::JSON END AS j
      FROM m),
f AS (SELECT seq, id_objetivo, modo, j, json_extract_string(j, '$.placa') AS pl,
             json_extract_string(j, '$.modelo') AS mo, json_extract_string(j, '$.marca') AS ma,
             json_extract_string(j, '$.anio') AS an, json_extract_string(j, '$.estado') AS es,
             json_extract_string(j, '$.imagen') AS im
      FROM j),
p AS (SELECT *,
        CASE WHEN regexp_full_match(an, '\s*[+-]?[0-9]+\s*')
             THEN TRY_CAST(regexp_replace(an, '^\s+|\s+$', '', 'g') AS INTEGER) END AS anio,
        coalesce(lower(es) = 'true' OR es = '1', false) AS flag,
        CASE WHEN contains(im, '.') AND lower(regexp_extract(im, '\.([^.]*)$', 1))
                  IN ('png', 'jpg', 'jpeg', 'gif') THEN im END AS img
      FROM f),
v AS (SELECT *, coalesce(j IS NOT NULL AND coalesce(pl, '') <> '' AND coalesce(mo, '') <> ''
                         AND coalesce(ma, '') <> '' AND coalesce(an, '') <> '' AND anio IS NOT NULL,
                         false) AS valida
      FROM p)
"""

VALIDATE_VEHICLE_REQUESTS_SQL = VEHICLE_FORMS_SQL + """
SELECT seq, modo, valida, CASE WHEN valida THEN pl END AS placa, CASE WHEN valida THEN mo END AS modelo,
       CASE WHEN valida THEN ma END AS marca, CASE WHEN valida THEN anio END AS anio,
       CASE WHEN valida AND modo = 'editar' THEN flag END AS estado,
       CASE WHEN valida THEN img END AS imagen,
       CASE WHEN valida THEN anio NOT BETWEEN 1900 AND 2099 END AS aviso_anio
FROM v
"""

# DuckDB reference of the user-request rules, as a WITH clause ending in ``v``.
USER_REQUESTS_SQL = r"""
WITH m AS (SELECT DISTINCT seq, endpoint, id_objetivo, cuerpo FROM solicitudes
           WHERE (endpoint = '/api/usuarios' AND metodo = 'POST')
              OR (endpoint = '/api/usuarios/<int:id_usuario>' AND metodo = 'PUT')
              OR (endpoint = '/usuarios/<int:id_usuario>/estado' AND metodo = 'PUT')),
j AS (SELECT seq, id_objetivo,
             CASE WHEN endpoint = '/api/usuarios' THEN 'crear'
                  WHEN endpoint = '/api/usuarios/<int:id_usuario>' THEN 'editar' ELSE 'estado' END AS modo,
             CASE WHEN json_valid(cuerpo) AND json_type(cuerpo::JSON) = 'OBJECT'
                  THEN cuerpo::JSON END AS j
      FROM m),
f AS (SELECT *, json_extract_string(j, '$.nombre') AS n, json_extract_string(j, '$.apellido') AS a,
             json_extract_string(j, '$.dni') AS d, lower(json_extract_string(j, '$.estado')) AS e,
             coalesce(json_type(j, '$.estado') = 'VARCHAR', true) AS e_text,
             json_type(j, '$.rol_id') AS rt, json_extract_string(j, '$.rol_id') AS rx
      FROM j),
p AS (SELECT *,
        CASE WHEN rt IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(rx AS BIGINT)
             WHEN rt = 'VARCHAR' AND regexp_full_match(rx, '\s*[+-]?[0-9]+\s*')
             THEN TRY_CAST(regexp_replace(rx, '^\s+|\s+$', '', 'g') AS BIGINT) END AS rol,
        coalesce(length(regexp_replace(n, '^\s+|\s+$', '', 'g')), 0) = 0
          OR coalesce(length(regexp_replace(a, '^\s+|\s+$', '', 'g')), 0) = 0
          OR coalesce(length(regexp_replace(d, '^\s+|\s+$', '', 'g')), 0) = 0
          OR coalesce(length(d) > 8, false) AS warn
      FROM f),
v AS (SELECT *,
        coalesce(j IS NOT NULL AND e_text AND (modo = 'estado' OR rol IS NOT NULL)
                 AND (modo <> 'estado' OR coalesce(e, '') IN ('activo', 'inactivo')), false) AS valida,
        CASE WHEN modo = 'estado' THEN e = 'activo' ELSE coalesce(e, 'activo') = 'activo' END AS flag
      FROM p)
"""

VALIDATE_USER_REQUESTS_SQL = USER_REQUESTS_SQL + """
SELECT seq, modo, valida,
       CASE WHEN valida AND modo <> 'estado' THEN n END AS nombre,
       CASE WHEN valida AND modo <> 'estado' THEN a END AS apellido,
       CASE WHEN valida AND modo <> 'estado' THEN d END AS dni,
       CASE WHEN valida AND modo <> 'estado' THEN rol END AS rol_id,
       CASE WHEN valida THEN flag END AS estado,
       CASE WHEN valida AND modo <> 'estado' THEN warn END AS aviso
FROM v
"""
