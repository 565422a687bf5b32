"""People, logins, roles and the dashboard's driver lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flotaspark.functions.text import DEFAULT_PROFILE_IMAGE, join_blank, join_strict

# Role names the user page lists, and the label it shows for a user with a role.
LISTED_ROLES = ["Administrador", "Conductor"]
ACTIVE_LABEL = "Activo"
ASSIGNED_LABEL = "Asignado"
AVAILABLE_LABEL = "Disponible"
ACTIVE_ASSIGNMENT = "Activa"


def _roles(roles: DataFrame) -> DataFrame:
    # A small table; the planner broadcasts it from its measured size.
    return roles.select(F.col("id").alias("rol_id"), F.col("nombre").alias("rol_nombre"))


def _picture():
    return F.coalesce(F.col("imagen"), F.lit(DEFAULT_PROFILE_IMAGE))


def active_roles(roles: DataFrame) -> DataFrame:
    """Enabled roles by name."""
    return (roles.where(F.col("estado").eqNullSafe(True)).select("id", "nombre")
            .orderBy(F.asc_nulls_last("nombre"), "id"))


ACTIVE_ROLES_SQL = """
SELECT id, nombre FROM roles WHERE estado ORDER BY nombre NULLS LAST, id
"""


def _login_people(usuarios: DataFrame, personas: DataFrame, roles: DataFrame) -> DataFrame:
    u = usuarios.select(F.col("id").alias("usuario_id"), F.col("dni").alias("login_dni"),
                        F.col("id_persona").alias("persona_id"))
    p = personas.select(F.col("id").alias("persona_id"), "nombre", "apellido",
                        F.col("dni").alias("persona_dni"), "id_rol", "estado", "imagen",
                        "superusuario")
    return (u.join(p, "persona_id")
            .join(_roles(roles), F.col("id_rol") == F.col("rol_id"), "left"))


def user_profiles(usuarios: DataFrame, personas: DataFrame, roles: DataFrame,
                  probes: DataFrame) -> DataFrame:
    """Login profile for each probe DNI (column dni) matching a login's DNI exactly."""
    keys = probes.select("dni").where(F.col("dni").isNotNull()).distinct()
    logins = usuarios.join(keys, "dni", "left_semi")
    return (_login_people(logins, personas, roles)
            .select(F.col("login_dni").alias("dni"), "usuario_id",
                    join_blank("nombre", " ", "apellido").alias("nombre_completo"),
                    "rol_nombre", _picture().alias("imagen"), "rol_id", "persona_id",
                    "superusuario"))


USER_PROFILES_SQL = """
SELECT u.dni, u.id AS usuario_id,
       coalesce(p.nombre, '') || ' ' || coalesce(p.apellido, '') AS nombre_completo,
       r.nombre AS rol_nombre, coalesce(p.imagen, '/static/img/default-profile.png') AS imagen,
       r.id AS rol_id, p.id AS persona_id, p.superusuario
FROM (SELECT DISTINCT dni FROM personas WHERE dni IS NOT NULL) k
JOIN usuarios u ON u.dni = k.dni
JOIN personas p ON p.id = u.id_persona
LEFT JOIN roles r ON r.id = p.id_rol
"""


def active_users(usuarios: DataFrame, personas: DataFrame, roles: DataFrame) -> DataFrame:
    """Every login of an active person with role and picture, by name."""
    active = personas.where(F.col("estado").eqNullSafe(True))
    return (_login_people(usuarios, active, roles)
            .orderBy(F.asc_nulls_last("nombre"), F.asc_nulls_last("apellido"), "usuario_id")
            .select("usuario_id", F.col("login_dni").alias("dni"),
                    join_blank("nombre", " ", "apellido").alias("nombre_completo"),
                    "rol_nombre", _picture().alias("imagen"), "rol_id", "persona_id",
                    "superusuario"))


ACTIVE_USERS_SQL = """
SELECT u.id AS usuario_id, u.dni,
       coalesce(p.nombre, '') || ' ' || coalesce(p.apellido, '') AS nombre_completo,
       r.nombre AS rol_nombre, coalesce(p.imagen, '/static/img/default-profile.png') AS imagen,
       r.id AS rol_id, p.id AS persona_id, p.superusuario
FROM usuarios u JOIN personas p ON p.id = u.id_persona AND p.estado
LEFT JOIN roles r ON r.id = p.id_rol
ORDER BY p.nombre NULLS LAST, p.apellido NULLS LAST, u.id
"""


def users_by_role(usuarios: DataFrame, personas: DataFrame, roles: DataFrame) -> DataFrame:
    """Logins of administrators and drivers, by role then surname.

    The status label only tests that the person has a role, so every listed
    login reads 'Activo' whatever the person's own status.
    """
    listed = roles.where(F.col("nombre").isin(LISTED_ROLES))
    return (_login_people(usuarios, personas, listed)
            .where(F.col("rol_id").isNotNull())
            .orderBy(F.asc_nulls_last("rol_nombre"), F.asc_nulls_last("apellido"), "usuario_id")
            .select(F.col("usuario_id").alias("id"), F.col("login_dni").alias("dni"), "nombre",
                    "apellido", F.col("rol_nombre").alias("rol"),
                    F.when(F.col("rol_id").isNotNull(), F.lit(ACTIVE_LABEL)).alias("estado"),
                    _picture().alias("imagen")))


USERS_BY_ROLE_SQL = """
SELECT u.id, u.dni, p.nombre, p.apellido, r.nombre AS rol, 'Activo' AS estado,
       coalesce(p.imagen, '/static/img/default-profile.png') AS imagen
FROM usuarios u JOIN personas p ON p.id = u.id_persona
JOIN roles r ON r.id = p.id_rol
WHERE r.nombre IN ('Administrador', 'Conductor')
ORDER BY r.nombre, p.apellido NULLS LAST, u.id
"""


def user_details(usuarios: DataFrame, personas: DataFrame, roles: DataFrame,
                 probes: DataFrame) -> DataFrame:
    """Edit-form details for a table of login ids (column id); no row without person or role."""
    logins = usuarios.join(probes.select("id").distinct(), "id", "left_semi")
    return (_login_people(logins, personas, roles)
            .where(F.col("rol_id").isNotNull())
            .select(F.col("usuario_id").alias("id"), "nombre", "apellido",
                    F.col("persona_dni").alias("dni"), "estado", "rol_id"))


USER_DETAILS_SQL = """
SELECT u.id, p.nombre, p.apellido, p.dni, p.estado, r.id AS rol_id
FROM usuarios u JOIN personas p ON p.id = u.id_persona JOIN roles r ON r.id = p.id_rol
"""


def superuser_flags(personas: DataFrame, probes: DataFrame) -> DataFrame:
    """Per probe person id (column id_persona): true only for a stored true flag."""
    flags = personas.select(F.col("id").alias("id_persona"), "superusuario")
    return (probes.select("id_persona").distinct().join(flags, "id_persona", "left")
            .select("id_persona", F.col("superusuario").eqNullSafe(True).alias("es_superusuario")))


SUPERUSER_FLAGS_SQL = """
SELECT k.id_persona, coalesce(p.superusuario, false) AS es_superusuario
FROM (SELECT id AS id_persona FROM personas
      UNION SELECT id_persona FROM asignacion_ruta_conductor) k
LEFT JOIN personas p ON p.id = k.id_persona
"""


def _active_assignments(arc: DataFrame) -> DataFrame:
    return arc.where(F.col("estado") == ACTIVE_ASSIGNMENT)


def drivers_on_route(personas: DataFrame, arc: DataFrame) -> DataFrame:
    """People holding at least one active assignment, each once."""
    holders = _active_assignments(arc).select(F.col("id_persona").alias("id"))
    return (personas.join(holders, "id", "left_semi")
            .select("id", "nombre", "apellido", "dni"))


DRIVERS_ON_ROUTE_SQL = """
SELECT id, nombre, apellido, dni FROM personas p
WHERE EXISTS (SELECT 1 FROM asignacion_ruta_conductor a
              WHERE a.id_persona = p.id AND a.estado = 'Activa')
"""


def driver_availability(personas: DataFrame, arc: DataFrame) -> DataFrame:
    """Active people with an assigned/available mark, one row per active assignment."""
    active = personas.where(F.col("estado").eqNullSafe(True)).select(
        "id", "nombre", "apellido", "dni")
    held = _active_assignments(arc).select(F.col("id_persona").alias("id"),
                                           F.lit(True).alias("_held"))
    assigned = F.coalesce(F.col("_held"), F.lit(False))
    return (active.join(held, "id", "left")
            .select("id", "nombre", "apellido", "dni", assigned.alias("asignado"),
                    F.when(assigned, F.lit(ASSIGNED_LABEL)).otherwise(F.lit(AVAILABLE_LABEL))
                    .alias("etiqueta"))
            .orderBy(F.desc("asignado"), F.asc_nulls_last("nombre"), "id"))


DRIVER_AVAILABILITY_SQL = """
SELECT p.id, p.nombre, p.apellido, p.dni, a.id_persona IS NOT NULL AS asignado,
       CASE WHEN a.id_persona IS NOT NULL THEN 'Asignado' ELSE 'Disponible' END AS etiqueta
FROM personas p LEFT JOIN asignacion_ruta_conductor a
  ON a.id_persona = p.id AND a.estado = 'Activa'
WHERE p.estado
ORDER BY asignado DESC, p.nombre NULLS LAST, p.id
"""


def active_routes_today(rutas: DataFrame, arc: DataFrame, personas: DataFrame,
                        as_of) -> DataFrame:
    """Driver name and destination of active assignments on the Lima date ``as_of``."""
    day = F.to_date(F.lit(str(as_of)))
    r = rutas.where(F.col("fecha") == day).select(F.col("id").alias("id_ruta"), "destino")
    a = _active_assignments(arc).select("id_ruta", "id_persona")
    p = personas.select(F.col("id").alias("id_persona"), "nombre", "apellido")
    return (r.join(a, "id_ruta").join(p, "id_persona")
            .orderBy(F.asc_nulls_last("nombre"), "id_ruta")
            .select("id_ruta", join_strict("nombre", " ", "apellido").alias("conductor"),
                    "destino"))


def active_routes_today_sql(as_of) -> str:
    return f"""
SELECT r.id AS id_ruta, p.nombre || ' ' || p.apellido AS conductor, r.destino
FROM rutas_programadas r
JOIN asignacion_ruta_conductor a ON a.id_ruta = r.id AND a.estado = 'Activa'
JOIN personas p ON p.id = a.id_persona
WHERE r.fecha = DATE '{as_of}'
ORDER BY p.nombre NULLS LAST, r.id
"""


ACTIVE_ROUTES_ON_BUSIEST_DATE_SQL = """
SELECT r.id AS id_ruta, p.nombre || ' ' || p.apellido AS conductor, r.destino
FROM rutas_programadas r
JOIN asignacion_ruta_conductor a ON a.id_ruta = r.id AND a.estado = 'Activa'
JOIN personas p ON p.id = a.id_persona
WHERE r.fecha = (SELECT fecha FROM rutas_programadas GROUP BY fecha
                 ORDER BY count(*) DESC, fecha LIMIT 1)
ORDER BY p.nombre NULLS LAST, r.id
"""


def busiest_days(rutas: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` dates with most routes (earlier date on ties), with chart labels."""
    return (rutas.groupBy("fecha").agg(F.count(F.lit(1)).alias("total_rutas"))
            .orderBy(F.desc("total_rutas"), F.asc_nulls_last("fecha")).limit(int(k))
            .select("fecha", "total_rutas",
                    F.date_format("fecha", "dd MMM yyyy").alias("etiqueta"),
                    F.date_format("fecha", "dd MMM").alias("etiqueta_corta")))


BUSIEST_DAYS_SQL = """
SELECT fecha, count(*) AS total_rutas, strftime(fecha, '%d %b %Y') AS etiqueta,
       strftime(fecha, '%d %b') AS etiqueta_corta
FROM rutas_programadas GROUP BY fecha ORDER BY total_rutas DESC, fecha LIMIT 5
"""
