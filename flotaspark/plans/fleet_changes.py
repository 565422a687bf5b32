"""Change sets over vehicles, people, logins and grants.

As in ``route_changes``, "last write wins" is a maximum of ``(seq, …)``
structs per key and new ids are the stored maximum plus ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flotaspark.functions.text import VEHICLE_IMAGE_FOLDER
from flotaspark.plans.requests import (
    USER_REQUESTS_SQL, USER_ITEM, VALIDATE_VEHICLE_REQUESTS_SQL, VEHICLE_FORMS_SQL, VEHICLE_ITEM, distinct_requests, permission_saves, validate_user_requests,
    validate_vehicle_requests)
from flotaspark.plans.route_changes import FINISHED_STATUS, ChangeSet, _rejects, keep, next_ids


def _image_path(c):
    return F.when(F.col(c).isNotNull(), F.concat(F.lit(VEHICLE_IMAGE_FOLDER), F.col(c)))


# Vehicles ------------------------------------------------------------------------------------

def insert_vehicles(solicitudes: DataFrame, vehiculos: DataFrame) -> ChangeSet:
    """Add each valid registration as an available vehicle with its optional picture."""
    reqs = keep(validate_vehicle_requests(solicitudes).where(F.col("modo") == "crear"))
    added = reqs.where("valida").select(
        "seq", (next_ids(vehiculos) + F.col("seq")).alias("id"), "placa", "modelo", "marca", "anio",
        F.lit(True).alias("estado"), _image_path("imagen").alias("imagen"))
    return ChangeSet(report=added,
                     tables={"vehiculos": vehiculos.unionByName(added.drop("seq"))},
                     rejected=_rejects(reqs), kept=[reqs])


INSERT_VEHICLES_SQL = f"""
SELECT v.seq, (SELECT coalesce(max(id), 0) FROM vehiculos) + v.seq AS id, v.placa, v.modelo, v.marca,
       v.anio, true AS estado,
       CASE WHEN v.imagen IS NOT NULL THEN 'static/img/vehiculos/' || v.imagen END AS imagen
FROM ({VALIDATE_VEHICLE_REQUESTS_SQL}) v
WHERE v.valida AND v.modo = 'crear'
"""


def update_vehicles(solicitudes: DataFrame, vehiculos: DataFrame) -> ChangeSet:
    """Apply vehicle edits; a picture survives later edits that send none."""
    reqs = keep(validate_vehicle_requests(solicitudes).where(F.col("modo") == "editar"))
    edits = reqs.where("valida").select(F.col("id_objetivo").alias("id"), "seq", "placa", "modelo",
                                        "marca", "anio", "estado", _image_path("imagen").alias("img"))
    latest = edits.groupBy("id").agg(
        F.max(F.struct("seq", "placa", "modelo", "marca", "anio", "estado")).alias("e"),
        F.max(F.when(F.col("img").isNotNull(), F.struct("seq", "img"))).alias("i"))
    e = latest.select(F.col("id").alias("_id"), "e.placa", "e.modelo", "e.marca", "e.anio",
                      "e.estado", F.col("i.img").alias("img"))
    hit = e["_id"].isNotNull()
    new = (vehiculos.join(e, vehiculos["id"] == e["_id"], "left")
           .select(vehiculos["id"],
                   *[F.when(hit, e[c]).otherwise(vehiculos[c]).alias(c)
                     for c in ("placa", "modelo", "marca", "anio", "estado")],
                   F.coalesce(e["img"], vehiculos["imagen"]).alias("imagen"),
                   hit.alias("_changed")))
    return ChangeSet(report=new.where("_changed").drop("_changed"),
                     tables={"vehiculos": new.drop("_changed")}, rejected=_rejects(reqs), kept=[reqs])


UPDATE_VEHICLES_SQL = VEHICLE_FORMS_SQL + """,
e AS (SELECT id_objetivo AS id, seq, pl, mo, ma, anio, flag, img FROM v
      WHERE valida AND modo = 'editar'),
w AS (SELECT id, arg_max(pl, seq) AS placa, arg_max(mo, seq) AS modelo, arg_max(ma, seq) AS marca,
             arg_max(anio, seq) AS anio, arg_max(flag, seq) AS estado
      FROM e GROUP BY id),
i AS (SELECT id, arg_max(img, seq) AS img FROM e WHERE img IS NOT NULL GROUP BY id)
SELECT x.id, w.placa, w.modelo, w.marca, w.anio, w.estado,
       coalesce('static/img/vehiculos/' || i.img, x.imagen) AS imagen
FROM vehiculos x JOIN w ON w.id = x.id LEFT JOIN i ON i.id = x.id
"""


def delete_vehicles(solicitudes: DataFrame, vehiculos: DataFrame) -> ChangeSet:
    """Remove targeted vehicles; assignments that refer to them are left as they are."""
    targets = (distinct_requests(solicitudes, [VEHICLE_ITEM], "DELETE")
               .select(F.col("id_objetivo").alias("id")).where(F.col("id").isNotNull()))
    new = vehiculos.join(targets, "id", "left_anti")
    return ChangeSet(report=new, tables={"vehiculos": new})


DELETE_VEHICLES_SQL = """
SELECT * FROM vehiculos WHERE id NOT IN (
  SELECT id_objetivo FROM solicitudes WHERE metodo = 'DELETE'
    AND endpoint = '/api/vehiculo/<int:id_vehiculo>' AND id_objetivo IS NOT NULL)
"""


# People and logins -----------------------------------------------------------------------------

def insert_users(solicitudes: DataFrame, personas: DataFrame, usuarios: DataFrame) -> ChangeSet:
    """Add a person and a login named by the DNI for each valid creation."""
    reqs = keep(validate_user_requests(solicitudes).where(F.col("modo") == "crear"))
    ok = reqs.where("valida")
    people = ok.select("seq", (next_ids(personas) + F.col("seq")).alias("id_persona"), "nombre",
                       "apellido", "dni", F.col("rol_id").alias("id_rol"), "estado",
                       F.lit(False).alias("superusuario"))
    new_people = people.select(F.col("id_persona").alias("id"), "nombre", "apellido", "dni",
                               "id_rol", "estado", F.lit(None).cast("string").alias("imagen"),
                               "superusuario")
    logins = ok.select((next_ids(usuarios) + F.col("seq")).alias("id"), F.col("dni").alias("nombre"),
                       "dni", (next_ids(personas) + F.col("seq")).alias("id_persona"))
    return ChangeSet(report=people,
                     tables={"personas": personas.unionByName(new_people),
                             "usuarios": usuarios.unionByName(logins)},
                     rejected=_rejects(reqs), kept=[reqs])


INSERT_USERS_SQL = USER_REQUESTS_SQL + """
SELECT seq, (SELECT coalesce(max(id), 0) FROM personas) + seq AS id_persona, n AS nombre,
       a AS apellido, d AS dni, rol AS id_rol, flag AS estado, false AS superusuario
FROM v WHERE valida AND modo = 'crear'
"""


def _through_logins(reqs: DataFrame, usuarios: DataFrame) -> DataFrame:
    logins = usuarios.select(F.col("id").alias("id_objetivo"), "id_persona")
    return reqs.join(logins, "id_objetivo")


def update_users(solicitudes: DataFrame, personas: DataFrame, usuarios: DataFrame) -> ChangeSet:
    """Apply user edits to the person behind each login and to the login's DNI."""
    reqs = keep(validate_user_requests(solicitudes).where(F.col("modo") == "editar"))
    ok = reqs.where("valida")
    per_person = (_through_logins(ok, usuarios).groupBy("id_persona")
                  .agg(F.max(F.struct("seq", "nombre", "apellido", "dni", "rol_id", "estado"))
                       .alias("e"))
                  .select(F.col("id_persona").alias("_id"), "e.nombre", "e.apellido", "e.dni",
                          F.col("e.rol_id").alias("id_rol"), "e.estado"))
    hit = per_person["_id"].isNotNull()
    cols = ("nombre", "apellido", "dni", "id_rol", "estado")
    new_people = (personas.join(per_person, personas["id"] == per_person["_id"], "left")
                  .select(personas["id"],
                          *[F.when(hit, per_person[c]).otherwise(personas[c]).alias(c) for c in cols],
                          personas["imagen"], personas["superusuario"], hit.alias("_changed")))
    per_login = (ok.groupBy("id_objetivo").agg(F.max_by("dni", "seq").alias("_dni"))
                 .withColumnRenamed("id_objetivo", "_lid"))
    lhit = per_login["_lid"].isNotNull()
    new_logins = (usuarios.join(per_login, usuarios["id"] == per_login["_lid"], "left")
                  .select("id", "nombre", F.when(lhit, per_login["_dni"]).otherwise(usuarios["dni"])
                          .alias("dni"), "id_persona"))
    return ChangeSet(report=new_people.where("_changed").select("id", *cols),
                     tables={"personas": new_people.drop("_changed"), "usuarios": new_logins},
                     rejected=_rejects(reqs), kept=[reqs])


UPDATE_USERS_SQL = USER_REQUESTS_SQL + """,
e AS (SELECT v.seq, u.id_persona, v.n, v.a, v.d, v.rol, v.flag
      FROM v JOIN usuarios u ON u.id = v.id_objetivo WHERE v.valida AND v.modo = 'editar'),
r AS (SELECT *, row_number() OVER (PARTITION BY id_persona ORDER BY seq DESC) AS rn FROM e)
SELECT p.id, r.n AS nombre, r.a AS apellido, r.d AS dni, r.rol AS id_rol, r.flag AS estado
FROM personas p JOIN r ON r.id_persona = p.id AND r.rn = 1
"""


def delete_users(solicitudes: DataFrame, usuarios: DataFrame) -> ChangeSet:
    """Remove targeted logins; people stay."""
    targets = (distinct_requests(solicitudes, [USER_ITEM], "DELETE")
               .select(F.col("id_objetivo").alias("id")).where(F.col("id").isNotNull()))
    new = usuarios.join(targets, "id", "left_anti")
    return ChangeSet(report=new, tables={"usuarios": new})


DELETE_USERS_SQL = """
SELECT * FROM usuarios WHERE id NOT IN (
  SELECT id_objetivo FROM solicitudes WHERE metodo = 'DELETE'
    AND endpoint = '/api/usuarios/<int:id_usuario>' AND id_objetivo IS NOT NULL)
"""


def set_user_status(solicitudes: DataFrame, personas: DataFrame, usuarios: DataFrame) -> ChangeSet:
    """Set the active flag of the person behind each targeted login; latest request wins."""
    reqs = keep(validate_user_requests(solicitudes).where(F.col("modo") == "estado"))
    per_person = (_through_logins(reqs.where("valida"), usuarios).groupBy("id_persona")
                  .agg(F.max_by("estado", "seq").alias("_e"))
                  .withColumnRenamed("id_persona", "_id"))
    hit = per_person["_id"].isNotNull()
    new_people = (personas.join(per_person, personas["id"] == per_person["_id"], "left")
                  .select(*[F.when(hit, per_person["_e"]).otherwise(personas[c]).alias(c)
                            if c == "estado" else personas[c] for c in personas.columns],
                          hit.alias("_changed")))
    return ChangeSet(report=new_people.where("_changed").select("id", "estado"),
                     tables={"personas": new_people.drop("_changed")}, rejected=_rejects(reqs), kept=[reqs])


SET_USER_STATUS_SQL = USER_REQUESTS_SQL + """
SELECT p.id, arg_max(v.flag, v.seq) AS estado
FROM v JOIN usuarios u ON u.id = v.id_objetivo JOIN personas p ON p.id = u.id_persona
WHERE v.modo = 'estado' AND v.valida
GROUP BY p.id
"""


# Grants ----------------------------------------------------------------------------------------

GRANT_COLUMNS = ["id_rol", "id_modulo", "id_opcion", "id_accion", "permiso"]


def replace_role_permissions(solicitudes: DataFrame, permisos: DataFrame) -> ChangeSet:
    """Replace all grants of each saved role with the module and option items of its last save."""
    saves = keep(permission_saves(solicitudes))
    last = (saves.where("valida").groupBy("id_rol")
            .agg(F.max_by("permisos", "seq").alias("permisos")))
    items = last.select("id_rol", F.explode("permisos").alias("it")).where(
        F.col("it.tipo").isin("modulo", "opcion"))
    none = F.lit(None).cast("bigint")
    granted = items.select(
        "id_rol",
        F.when(F.col("it.tipo") == "modulo", F.col("it.id")).otherwise(none).alias("id_modulo"),
        F.when(F.col("it.tipo") == "opcion", F.col("it.id")).otherwise(none).alias("id_opcion"),
        none.alias("id_accion"), F.lit(True).alias("permiso"))
    kept = permisos.join(last.select("id_rol"), "id_rol", "left_anti")
    new = kept.select(*GRANT_COLUMNS).unionByName(granted)
    return ChangeSet(report=new, tables={"permisos_roles": new}, rejected=_rejects(saves),
                     kept=[saves])


REPLACE_ROLE_PERMISSIONS_SQL = r"""
WITH r AS (SELECT DISTINCT seq, cuerpo FROM solicitudes WHERE endpoint = '/api/guardar-permisos-rol'),
p AS (SELECT seq, CASE WHEN json_valid(cuerpo) AND json_type(cuerpo::JSON) = 'OBJECT'
                       THEN cuerpo::JSON END AS j FROM r),
t AS (SELECT seq, j, json_type(j, '$.id_rol') AS rt, json_extract_string(j, '$.id_rol') AS rx,
             json_type(j, '$.permisos') AS pt FROM p),
s AS (SELECT seq, j,
        CASE WHEN rt IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(rx AS BIGINT)
             WHEN rt = 'VARCHAR' AND regexp_full_match(rx, '\s*[+-]?[0-9]+\s*')
             THEN TRY_CAST(regexp_replace(rx, '^\s+|\s+$', '', 'g') AS BIGINT) END AS id_rol
      FROM t WHERE pt IS NULL OR pt = 'ARRAY'),
w AS (SELECT id_rol, arg_max(j, seq) AS j FROM s WHERE id_rol IS NOT NULL AND id_rol <> 0 GROUP BY id_rol),
items AS (SELECT id_rol, unnest(coalesce(json_extract(j, '$.permisos')::JSON[], [])) AS it FROM w)
SELECT id_rol, id_modulo, id_opcion, id_accion, permiso FROM permisos_roles
WHERE id_rol NOT IN (SELECT id_rol FROM w)
UNION ALL
SELECT id_rol,
       CASE WHEN json_extract_string(it, '$.tipo') = 'modulo' THEN TRY_CAST(json_extract_string(it, '$.id') AS BIGINT) END,
       CASE WHEN json_extract_string(it, '$.tipo') = 'opcion' THEN TRY_CAST(json_extract_string(it, '$.id') AS BIGINT) END,
       NULL::BIGINT, true
FROM items WHERE json_extract_string(it, '$.tipo') IN ('modulo', 'opcion')
"""


# DuckDB reference of the grant upserts; the save parsing matches replace_role_permissions.
UPSERT_PERMISSIONS_SQL = r"""
WITH r AS (SELECT DISTINCT seq, cuerpo FROM solicitudes WHERE endpoint = '/api/guardar-permisos-rol'),
p AS (SELECT seq, CASE WHEN json_valid(cuerpo) AND json_type(cuerpo::JSON) = 'OBJECT'
                       THEN cuerpo::JSON END AS j FROM r),
t AS (SELECT seq, j, json_type(j, '$.id_rol') AS rt, json_extract_string(j, '$.id_rol') AS rx,
             json_type(j, '$.permisos') AS pt FROM p),
s AS (SELECT seq, j,
        CASE WHEN rt IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(rx AS BIGINT)
             WHEN rt = 'VARCHAR' AND regexp_full_match(rx, '\s*[+-]?[0-9]+\s*')
             THEN TRY_CAST(regexp_replace(rx, '^\s+|\s+$', '', 'g') AS BIGINT) END AS id_rol
      FROM t WHERE pt IS NULL OR pt = 'ARRAY'),
acc AS (SELECT seq, id_rol, j FROM s WHERE id_rol IS NOT NULL AND id_rol <> 0),
items AS (SELECT id_rol, unnest(coalesce(json_extract(j, '$.permisos')::JSON[], [])) AS it FROM acc),
typed AS (SELECT id_rol, json_extract_string(it, '$.tipo') AS tipo,
                 TRY_CAST(json_extract_string(it, '$.id') AS BIGINT) AS item FROM items),
ups AS (SELECT t.id_rol,
               CASE WHEN t.tipo = 'modulo' THEN t.item ELSE o.id_modulo END AS id_modulo,
               CASE WHEN t.tipo = 'opcion' THEN t.item END AS id_opcion,
               CASE WHEN t.tipo = 'opcion' THEN 1 END::BIGINT AS id_accion
        FROM typed t LEFT JOIN opciones o ON t.tipo = 'opcion' AND o.id = t.item
        WHERE t.tipo IN ('modulo', 'opcion')),
complete AS (SELECT DISTINCT * FROM ups WHERE id_rol IS NOT NULL AND id_modulo IS NOT NULL
               AND id_opcion IS NOT NULL AND id_accion IS NOT NULL)
SELECT g.id_rol, g.id_modulo, g.id_opcion, g.id_accion,
       CASE WHEN c.id_rol IS NOT NULL THEN true ELSE g.permiso END AS permiso
FROM permisos_roles g LEFT JOIN complete c ON c.id_rol = g.id_rol AND c.id_modulo = g.id_modulo
     AND c.id_opcion = g.id_opcion AND c.id_accion = g.id_accion
UNION ALL
SELECT c.id_rol, c.id_modulo, c.id_opcion, c.id_accion, true FROM complete c
WHERE NOT EXISTS (SELECT 1 FROM permisos_roles g WHERE g.id_rol = c.id_rol AND g.id_modulo = c.id_modulo
                  AND g.id_opcion = c.id_opcion AND g.id_accion = c.id_accion)
UNION ALL
SELECT id_rol, id_modulo, id_opcion, id_accion, true FROM ups
WHERE id_rol IS NULL OR id_modulo IS NULL OR id_opcion IS NULL OR id_accion IS NULL
"""


def upsert_permissions(solicitudes: DataFrame, opciones: DataFrame, permisos: DataFrame) -> ChangeSet:
    """Upsert single grants on (id_rol, id_modulo, id_opcion, id_accion).

    Every upsert sets ``permiso`` true, so their order does not matter: a
    complete key sets matching stored rows true or adds one row; a key with a
    NULL part never matches and is appended once per request item.
    """
    saves = keep(permission_saves(solicitudes)).where("valida")
    items = saves.select("seq", "id_rol", F.explode("permisos").alias("it"))
    modules = items.where(F.col("it.tipo") == "modulo").select(
        "id_rol", F.col("it.id").alias("id_modulo"), F.lit(None).cast("bigint").alias("id_opcion"),
        F.lit(None).cast("bigint").alias("id_accion"))
    opts = opciones.select(F.col("id").alias("id_opcion"), F.col("id_modulo").alias("_m"))
    options = (items.where(F.col("it.tipo") == "opcion")
               .select("id_rol", F.col("it.id").alias("id_opcion"))
               .join(opts, "id_opcion", "left")
               .select("id_rol", F.col("_m").alias("id_modulo"), "id_opcion",
                       F.lit(1).cast("bigint").alias("id_accion")))
    upserts = modules.unionByName(options)
    keys = ["id_rol", "id_modulo", "id_opcion", "id_accion"]
    complete = F.col("id_rol").isNotNull() & F.col("id_modulo").isNotNull() \
        & F.col("id_opcion").isNotNull() & F.col("id_accion").isNotNull()
    full_keys = upserts.where(complete).select(*keys).distinct()
    appended = upserts.where(~complete).select(*keys, F.lit(True).alias("permiso"))
    matched = full_keys.select(*keys, F.lit(True).alias("_hit"))
    updated = (permisos.join(matched, keys, "left")
               .withColumn("permiso", F.when(F.col("_hit"), F.lit(True)).otherwise(F.col("permiso")))
               .select(*GRANT_COLUMNS))
    added = (full_keys.join(permisos.where(F.col("id_rol").isNotNull()).select(*keys), keys, "left_anti")
             .select(*keys, F.lit(True).alias("permiso")))
    new = updated.unionByName(added).unionByName(appended)
    return ChangeSet(report=new, tables={"permisos_roles": new})


def reconcile_vehicle_status(vehiculos: DataFrame, rutas: DataFrame, arc: DataFrame) -> ChangeSet:
    """Set each vehicle occupied exactly if an unfinished route is assigned to it."""
    routes = (arc.where(~F.col("estado_envio").eqNullSafe(FINISHED_STATUS))
              .join(rutas.select(F.col("id").alias("id_ruta")), "id_ruta", "left_semi")
              .select("id_ruta", "id_vehiculo").distinct()
              .groupBy(F.col("id_vehiculo").alias("id")).agg(F.count(F.lit(1)).alias("_open")))
    status = vehiculos.join(routes, "id", "left").withColumns(
        {"_open": F.coalesce("_open", F.lit(0)), "_right": F.col("_open").isNull()})
    report = status.where(~F.col("estado").eqNullSafe(F.col("_right"))).select(
        F.col("id").alias("id_vehiculo"), F.col("estado").alias("estado_anterior"),
        F.col("_right").alias("estado_nuevo"), F.col("_open").alias("rutas_abiertas"))
    fixed = status.withColumn("estado", F.col("_right")).select(*vehiculos.columns)
    return ChangeSet(report=report, tables={"vehiculos": fixed})
