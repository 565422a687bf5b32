"""Role grants: listing, probing, effective ticks and the module tree.

Roles, modules, options and grants are small tables that do not grow with the
fleet. No join here forces a broadcast: the planner broadcasts a side when its
estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and AQE
re-checks with measured sizes, falling back to a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def role_permissions(permisos: DataFrame, modulos: DataFrame, opciones: DataFrame) -> DataFrame:
    """Every stored grant with its module and option names; denied and NULL keys kept."""
    m = modulos.select(F.col("id").alias("id_modulo"), F.col("nombre").alias("modulo_nombre"))
    o = opciones.select(F.col("id").alias("id_opcion"), F.col("nombre").alias("opcion_nombre"))
    return (permisos.join(m, "id_modulo", "left").join(o, "id_opcion", "left")
            .select("id_rol", "id_modulo", "modulo_nombre", "id_opcion", "opcion_nombre", "permiso")
            .orderBy("id_rol", F.asc_nulls_last("modulo_nombre"), F.asc_nulls_last("opcion_nombre")))


ROLE_PERMISSIONS_SQL = """
SELECT g.id_rol, g.id_modulo, m.nombre AS modulo_nombre, g.id_opcion, o.nombre AS opcion_nombre,
       g.permiso
FROM permisos_roles g LEFT JOIN modulos m ON m.id = g.id_modulo
LEFT JOIN opciones o ON o.id = g.id_opcion
ORDER BY g.id_rol, modulo_nombre NULLS LAST, opcion_nombre NULLS LAST
"""


def permission_probes(roles: DataFrame, modulos: DataFrame, opciones: DataFrame) -> DataFrame:
    """Every role with each probe shape: (NULL, NULL), (module, NULL), (module, option), (NULL, option).

    The shapes come from the fixed-size module and option tables; they are
    gathered once as a scalar subquery and exploded onto each role.
    """
    shape = "struct<id_modulo:bigint,id_opcion:bigint>"
    none = F.lit(None).cast("bigint")
    shapes = (modulos.select(F.col("id").alias("id_modulo"), none.alias("id_opcion"))
              .unionByName(opciones.select("id_modulo", F.col("id").alias("id_opcion")))
              .unionByName(opciones.select(none.alias("id_modulo"), F.col("id").alias("id_opcion"))))
    listed = shapes.select(
        F.collect_set(F.struct("id_modulo", "id_opcion").cast(shape)).alias("s")).scalar()
    base = roles.select(F.col("id").alias("id_rol"))
    empty = F.array(F.struct(none.alias("id_modulo"), none.alias("id_opcion")))
    return (base.select("id_rol", F.explode(F.array_union(empty, listed)).alias("p"))
            .select("id_rol", "p.id_modulo", "p.id_opcion"))


def check_permissions(permisos: DataFrame, probes: DataFrame) -> DataFrame:
    """Per probe (id_rol, id_modulo, id_opcion): does a granted row match it?

    A NULL probe part matches anything; a NULL grant part never equals a
    non-NULL probe part. Each grant is spread to the (at most four) probes of its
    role that it satisfies, so probes find theirs by equality.
    """
    none = F.lit(None).cast("bigint")
    satisfied = F.array(*[F.struct(m.alias("id_modulo"), o.alias("id_opcion"))
                          for m in (none, F.col("id_modulo")) for o in (none, F.col("id_opcion"))])
    granted = (permisos.where("permiso").select("id_rol", F.explode(satisfied).alias("p"))
               .select(F.col("id_rol").alias("g_rol"), F.col("p.id_modulo").alias("g_mod"),
                       F.col("p.id_opcion").alias("g_opc")).distinct())
    p = probes.select("id_rol", "id_modulo", "id_opcion").distinct()
    same = ((p["id_rol"] == granted["g_rol"]) & p["id_modulo"].eqNullSafe(granted["g_mod"])
            & p["id_opcion"].eqNullSafe(granted["g_opc"]))
    return p.join(granted, same, "left").select(
        "id_rol", "id_modulo", "id_opcion", F.col("g_rol").isNotNull().alias("permitido"))


CHECK_PERMISSIONS_SQL = """
WITH shapes AS (
  SELECT NULL::BIGINT AS id_modulo, NULL::BIGINT AS id_opcion
  UNION SELECT id, NULL FROM modulos
  UNION SELECT id_modulo, id FROM opciones
  UNION SELECT NULL, id FROM opciones),
probes AS (SELECT r.id AS id_rol, s.id_modulo, s.id_opcion FROM roles r, shapes s)
SELECT p.id_rol, p.id_modulo, p.id_opcion,
       EXISTS (SELECT 1 FROM permisos_roles g
               WHERE g.id_rol = p.id_rol AND g.permiso
                 AND (p.id_modulo IS NULL OR g.id_modulo = p.id_modulo)
                 AND (p.id_opcion IS NULL OR g.id_opcion = p.id_opcion)) AS permitido
FROM probes p
"""


def effective_permissions(permisos: DataFrame, modulos: DataFrame, opciones: DataFrame) -> DataFrame:
    """Distinct (id_rol, id_modulo, id_opcion) ticks a role really has.

    A granted module (no option) gives the module itself and each of its
    active options, if the module is active. A granted option gives itself
    with the module found through ``opciones``, if both are active.
    """
    granted = permisos.where(F.col("permiso").eqNullSafe(True))
    live_mod = modulos.where(F.col("estado").eqNullSafe(True)).select(F.col("id").alias("id_modulo"))
    live_opt = (opciones.where(F.col("estado").eqNullSafe(True))
                .select(F.col("id").alias("id_opcion"), "id_modulo"))
    module_grants = (granted.where(F.col("id_opcion").isNull())
                     .select("id_rol", "id_modulo").join(live_mod, "id_modulo"))
    whole_module = module_grants.select("id_rol", "id_modulo",
                                        F.lit(None).cast("bigint").alias("id_opcion"))
    module_options = module_grants.join(live_opt, "id_modulo").select(
        "id_rol", "id_modulo", "id_opcion")
    option_grants = (granted.where(F.col("id_opcion").isNotNull()).select("id_rol", "id_opcion")
                     .join(live_opt, "id_opcion").join(live_mod, "id_modulo")
                     .select("id_rol", "id_modulo", "id_opcion"))
    return whole_module.unionByName(module_options).unionByName(option_grants).distinct()


EFFECTIVE_PERMISSIONS_SQL = """
WITH g AS (SELECT * FROM permisos_roles WHERE permiso),
m AS (SELECT id FROM modulos WHERE estado),
o AS (SELECT id, id_modulo FROM opciones WHERE estado)
SELECT DISTINCT * FROM (
  SELECT g.id_rol, m.id AS id_modulo, NULL::BIGINT AS id_opcion
  FROM g JOIN m ON m.id = g.id_modulo WHERE g.id_opcion IS NULL
  UNION ALL
  SELECT g.id_rol, m.id, o.id FROM g JOIN m ON m.id = g.id_modulo JOIN o ON o.id_modulo = m.id
  WHERE g.id_opcion IS NULL
  UNION ALL
  SELECT g.id_rol, o.id_modulo, o.id FROM g JOIN o ON o.id = g.id_opcion JOIN m ON m.id = o.id_modulo)
"""


def module_tree(modulos: DataFrame, opciones: DataFrame) -> DataFrame:
    """Active modules by name, each with its active options (id, nombre) by name; [] if none."""
    opts = (opciones.where(F.col("estado").eqNullSafe(True))
            .groupBy("id_modulo")
            .agg(F.sort_array(F.collect_list(F.struct("nombre", "id"))).alias("_o")))
    return (modulos.where(F.col("estado").eqNullSafe(True)).select("id", "nombre")
            .join(opts, F.col("id") == F.col("id_modulo"), "left")
            .select("id", "nombre",
                    F.transform(F.coalesce("_o", F.array().cast("array<struct<nombre:string,id:bigint>>")),
                                lambda x: F.struct(x["id"].alias("id"), x["nombre"].alias("nombre")))
                    .alias("opciones"))
            .orderBy(F.asc_nulls_last("nombre"), "id"))


MODULE_TREE_SQL = """
SELECT m.id, m.nombre,
       coalesce((SELECT list({'id': o.id, 'nombre': o.nombre} ORDER BY o.nombre, o.id)
                 FROM opciones o WHERE o.id_modulo = m.id AND o.estado), []) AS opciones
FROM modulos m WHERE m.estado ORDER BY m.nombre, m.id
"""
