"""Data-quality reports over the stored tables: dangling references, double
bookings and repeated pings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flotaspark.functions.payloads import strip_ws

# Every link between fleet tables: (child table, column, parent table, column).
LINKS = [
    ("personas", "id_rol", "roles", "id"),
    ("usuarios", "id_persona", "personas", "id"),
    ("asignacion_ruta_conductor", "id_ruta", "rutas_programadas", "id"),
    ("asignacion_ruta_conductor", "id_persona", "personas", "id"),
    ("asignacion_ruta_conductor", "id_vehiculo", "vehiculos", "id"),
    ("ubicaciones_ruta", "id_ruta", "rutas_programadas", "id"),
    ("opciones", "id_modulo", "modulos", "id"),
    ("permisos_roles", "id_rol", "roles", "id"),
    ("permisos_roles", "id_modulo", "modulos", "id"),
    ("permisos_roles", "id_opcion", "opciones", "id"),
]


def orphan_references(tables) -> DataFrame:
    """Per link: child rows (repeats counted) and distinct values pointing to no parent row.

    ``tables`` maps a table name to its DataFrame. Each child is first counted
    per reference value, so a hot value (one route holding a large share of
    the pings) becomes a single row before the anti join.
    """
    parts = []
    for child, col, parent, pcol in LINKS:
        refs = (tables[child].where(F.col(col).isNotNull())
                .groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_n")))
        keys = tables[parent].select(F.col(pcol).alias("_v"))
        missing = refs.join(keys, "_v", "left_anti")
        parts.append(missing.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("huerfanas"),
            F.count(F.lit(1)).cast("bigint").alias("valores"))
            .select(F.lit(f"{child}.{col} -> {parent}.{pcol}").alias("enlace"),
                    "huerfanas", "valores"))
    return reduce(DataFrame.unionByName, parts)


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}.{col} -> {p}.{pc}' AS enlace, count(*) AS huerfanas,
       count(DISTINCT {col}) AS valores
FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"""
    for c, col, p, pc in LINKS)


def double_bookings(rutas: DataFrame, arc: DataFrame) -> DataFrame:
    """Drivers and vehicles with two or more routes on one date, any status."""
    bookings = arc.select("id_ruta", "id_persona", "id_vehiculo").join(
        rutas.select(F.col("id").alias("id_ruta"), "fecha"), "id_ruta")
    parts = []
    for recurso, col in (("conductor", "id_persona"), ("vehiculo", "id_vehiculo")):
        parts.append(
            bookings.groupBy(F.col(col).alias("id_recurso"), "fecha")
            .agg(F.count(F.lit(1)).alias("rutas"),
                 F.sort_array(F.collect_list("id_ruta")).alias("ids_ruta"))
            .where(F.col("rutas") >= 2)
            .select(F.lit(recurso).alias("recurso"), "id_recurso", "fecha", "rutas", "ids_ruta"))
    return parts[0].unionByName(parts[1])


DOUBLE_BOOKINGS_SQL = """
WITH b AS (SELECT a.id_ruta, a.id_persona, a.id_vehiculo, r.fecha
           FROM asignacion_ruta_conductor a JOIN rutas_programadas r ON r.id = a.id_ruta)
SELECT 'conductor' AS recurso, id_persona AS id_recurso, fecha, count(*) AS rutas,
       list(id_ruta ORDER BY id_ruta) AS ids_ruta
FROM b GROUP BY id_persona, fecha HAVING count(*) >= 2
UNION ALL
SELECT 'vehiculo', id_vehiculo, fecha, count(*), list(id_ruta ORDER BY id_ruta)
FROM b GROUP BY id_vehiculo, fecha HAVING count(*) >= 2
"""


def duplicate_pings(pings: DataFrame) -> DataFrame:
    """Pings stored more than once with the same route, position and device time.

    Grouping treats NaN as equal to NaN. The groups include the device time,
    so a route with very many pings still spreads over many groups.
    """
    return (pings.groupBy("id_ruta", "lat", "lon", "hora")
            .agg(F.count(F.lit(1)).alias("copias"), F.min("seq").alias("primer_seq"),
                 F.min("registrado_en").alias("primera_llegada"),
                 F.max("registrado_en").alias("ultima_llegada"))
            .where(F.col("copias") >= 2))


DUPLICATE_PINGS_SQL = """
SELECT id_ruta, lat, lon, hora, count(*) AS copias, min(seq) AS primer_seq,
       min(registrado_en) AS primera_llegada, max(registrado_en) AS ultima_llegada
FROM ubicaciones_ruta GROUP BY id_ruta, lat, lon, hora HAVING count(*) >= 2
"""


def identity_collisions(personas: DataFrame, vehiculos: DataFrame) -> DataFrame:
    """DNIs and plates that several rows share once spelling differences are removed.

    A DNI of digits is filled to eight with leading zeros; a plate loses case,
    white space and hyphens.
    """
    dni = strip_ws("dni")
    dni = F.when(dni.rlike("^[0-9]{1,7}$"), F.lpad(dni, 8, "0")).otherwise(dni)
    placa = F.regexp_replace(F.upper("placa"), "(?U)[\\s\\x1c-\\x1f-]+", "")
    rows = (personas.select(F.lit("dni").alias("tipo"), dni.alias("valor"), "id",
                            F.col("dni").alias("escrito"))
            .unionByName(vehiculos.select(F.lit("placa").alias("tipo"), placa.alias("valor"), "id",
                                          F.col("placa").alias("escrito"))))
    return (rows.where(F.length("valor") > 0).groupBy("tipo", "valor")
            .agg(F.count(F.lit(1)).alias("registros"),
                 F.array_sort(F.collect_list("id")).alias("ids"),
                 F.size(F.collect_set("escrito")).cast("bigint").alias("escrituras"))
            .where("registros > 1"))
