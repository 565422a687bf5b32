"""Vehicle lists, labels, counts and lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flotaspark.functions.text import DEFAULT_VEHICLE_IMAGE

VEHICLE_COLUMNS = ["id", "placa", "modelo", "marca", "anio", "estado", "imagen"]

# Label of a vehicle that is not available in the route form.
BUSY_SUFFIX = " (Ocupado)"
# How the route form renders a missing model or plate.
MISSING_TEXT = "None"


def _is_true(c):
    return F.col(c).eqNullSafe(True)


def vehicle_catalog(vehiculos: DataFrame) -> DataFrame:
    """Every vehicle by id, with a default picture and an 'Activo'/'Inactivo' label."""
    imagen = F.col("imagen")
    return vehiculos.select(
        *VEHICLE_COLUMNS,
        F.when(imagen.isNull() | (imagen == ""), F.lit(DEFAULT_VEHICLE_IMAGE))
        .otherwise(imagen).alias("imagen_mostrada"),
        F.when(_is_true("estado"), F.lit("Activo")).otherwise(F.lit("Inactivo")).alias("etiqueta"),
    ).orderBy("id")


VEHICLE_CATALOG_SQL = """
SELECT id, placa, modelo, marca, anio, estado, imagen,
       CASE WHEN imagen IS NULL OR imagen = '' THEN '/static/img/vehiculos/default.png'
            ELSE imagen END AS imagen_mostrada,
       CASE WHEN estado THEN 'Activo' ELSE 'Inactivo' END AS etiqueta
FROM vehiculos ORDER BY id
"""


def vehicle_options(vehiculos: DataFrame) -> DataFrame:
    """Route-form choices: 'modelo - placa', plus ' (Ocupado)' unless available."""
    free = _is_true("estado")
    label = F.concat(F.coalesce("modelo", F.lit(MISSING_TEXT)), F.lit(" - "),
                     F.coalesce("placa", F.lit(MISSING_TEXT)),
                     F.when(free, F.lit("")).otherwise(F.lit(BUSY_SUFFIX)))
    return (vehiculos.select("id", "modelo", "placa", "estado", free.alias("seleccionable"),
                             label.alias("etiqueta"))
            .orderBy(F.asc_nulls_last("modelo"), "id"))


VEHICLE_OPTIONS_SQL = """
SELECT id, modelo, placa, estado, coalesce(estado, false) AS seleccionable,
       coalesce(modelo, 'None') || ' - ' || coalesce(placa, 'None')
       || CASE WHEN estado THEN '' ELSE ' (Ocupado)' END AS etiqueta
FROM vehiculos ORDER BY modelo NULLS LAST, id
"""


def vehicles_by_status(vehiculos: DataFrame) -> DataFrame:
    """Vehicles with a known status, flagged available or not (one scan, both lists)."""
    return (vehiculos.where(F.col("estado").isNotNull())
            .select("id", "placa", "modelo", "marca", "anio", F.col("estado").alias("disponible")))


VEHICLES_BY_STATUS_SQL = """
SELECT id, placa, modelo, marca, anio, estado AS disponible FROM vehiculos WHERE estado IS NOT NULL
"""


def available_vehicles(vehiculos: DataFrame, keep_id: int | None = None) -> DataFrame:
    """Vehicles free to take a route, plus ``keep_id`` when given; by model."""
    cond = _is_true("estado")
    if keep_id is not None:
        cond = cond | (F.col("id") == F.lit(int(keep_id)))
    return (vehiculos.where(cond).select("id", "modelo", "placa")
            .orderBy(F.asc_nulls_last("modelo"), "id"))


AVAILABLE_VEHICLES_SQL = """
SELECT id, modelo, placa FROM vehiculos WHERE estado ORDER BY modelo NULLS LAST, id
"""


def fleet_count_by_status(vehiculos: DataFrame) -> DataFrame:
    """Vehicles per status value; NULL is its own group."""
    return vehiculos.groupBy("estado").agg(F.count(F.lit(1)).alias("cantidad"))


FLEET_COUNT_BY_STATUS_SQL = """
SELECT estado, count(*) AS cantidad FROM vehiculos GROUP BY estado
"""


def fleet_totals(vehiculos: DataFrame) -> DataFrame:
    """One row: available, unavailable and their total; NULL status not counted."""
    agg = vehiculos.agg(F.count_if(F.col("estado").eqNullSafe(True)).alias("disponibles"),
                        F.count_if(F.col("estado").eqNullSafe(False)).alias("no_disponibles"))
    return agg.select(F.col("disponibles").cast("bigint"), F.col("no_disponibles").cast("bigint"),
                      (F.col("disponibles") + F.col("no_disponibles")).cast("bigint").alias("total"))


FLEET_TOTALS_SQL = """
SELECT count(*) FILTER (WHERE estado) AS disponibles,
       count(*) FILTER (WHERE NOT estado) AS no_disponibles,
       count(*) FILTER (WHERE estado IS NOT NULL) AS total
FROM vehiculos
"""


def vehicles_on_route(arc: DataFrame, vehiculos: DataFrame) -> DataFrame:
    """Active assignments per plate over all dates.

    Assignments are first counted per vehicle id (partial aggregation absorbs
    heavily booked vehicles), then joined to plates and summed per plate.
    """
    per_vehicle = (arc.where(F.col("estado") == "Activa")
                   .groupBy("id_vehiculo").agg(F.count(F.lit(1)).alias("n")))
    plates = vehiculos.select(F.col("id").alias("id_vehiculo"), "placa")
    return (per_vehicle.join(plates, "id_vehiculo")
            .groupBy("placa").agg(F.sum("n").cast("bigint").alias("cantidad_asignada")))


VEHICLES_ON_ROUTE_SQL = """
SELECT v.placa, count(*) AS cantidad_asignada
FROM asignacion_ruta_conductor a JOIN vehiculos v ON v.id = a.id_vehiculo
WHERE a.estado = 'Activa' GROUP BY v.placa
"""


def lookup_vehicles(vehiculos: DataFrame, probes: DataFrame) -> DataFrame:
    """Vehicle rows for a table of ids (column id), with a found flag."""
    found = vehiculos.select(*VEHICLE_COLUMNS, F.lit(True).alias("_found"))
    return (probes.select("id").distinct().join(found, "id", "left")
            .select("id", F.coalesce("_found", F.lit(False)).alias("encontrado"),
                    "placa", "modelo", "marca", "anio", "estado", "imagen"))


LOOKUP_VEHICLES_SQL = """
SELECT p.id, v.id IS NOT NULL AS encontrado, v.placa, v.modelo, v.marca, v.anio, v.estado, v.imagen
FROM (SELECT DISTINCT id_vehiculo AS id FROM asignacion_ruta_conductor) p
LEFT JOIN vehiculos v ON v.id = p.id
"""


DAY_MICROS = 86_400_000_000
# Lima is five hours behind UTC all year.
LIMA_MICROS = 5 * 3_600_000_000


def vehicle_utilization(vehiculos: DataFrame, rutas: DataFrame, arc: DataFrame) -> DataFrame:
    """Per vehicle and Lima month: trips, seconds on the road, seconds on several trips at
    once, and the most at once. Idle vehicles have zeros.

    Trips are cut at midnight, and within a vehicle's day the number under way is a running
    sum over starts and ends. A busy vehicle is thus spread over as many tasks as it has days.
    """
    start, end = (F.unix_micros(c) - LIMA_MICROS for c in ("hora_salida", "hora_llegada"))
    trips = (rutas.where(F.col("hora_llegada") > F.col("hora_salida"))
             .select(F.col("id").alias("id_ruta"), start.alias("s"), end.alias("e"))
             .join(arc.select("id_ruta", F.col("id_vehiculo").alias("id")), "id_ruta")
             .join(vehiculos.select("id"), "id", "left_semi"))
    first = F.floor(F.col("s") / DAY_MICROS)
    days = (trips.select("id", "s", "e", first.alias("first"), F.explode(
                F.sequence(first, F.floor((F.col("e") - 1) / DAY_MICROS))).alias("day"))
            .withColumn("mes", F.trunc(F.date_from_unix_date(F.col("day").cast("int")), "month")))
    new_month = F.dayofmonth(F.date_from_unix_date(F.col("day").cast("int"))) == 1
    counted = days.groupBy("id", "mes").agg(
        F.count_if((F.col("day") == F.col("first")) | new_month).alias("viajes"))

    from_, to = (F.greatest("s", F.col("day") * DAY_MICROS),
                 F.least("e", (F.col("day") + 1) * DAY_MICROS))
    steps = (days.select("id", "mes", "day", F.explode(F.array(
                F.struct(from_.alias("t"), F.lit(1).alias("d")), F.struct(to.alias("t"), F.lit(-1).alias("d"))))
                .alias("x"))
             .groupBy("id", "mes", "day", "x.t").agg(F.sum("x.d").alias("d")))
    within = Window.partitionBy("id", "mes", "day").orderBy("t")
    levels = steps.select("id", "mes", F.sum("d").over(within).alias("n"),
                          (F.lead("t").over(within) - F.col("t")).alias("micros"))
    busy = levels.groupBy("id", "mes").agg(
        F.sum(F.when(F.col("n") > 0, F.col("micros"))).alias("road"),
        F.sum(F.when(F.col("n") > 1, F.col("micros"))).alias("several"), F.max("n").alias("most"))

    # The months of all trips: a short list, bounded by the calendar.
    months = days.select(F.collect_set("mes")).scalar()

    def number(c) -> Column:
        return F.coalesce(c, F.lit(0)).cast("bigint")

    return (vehiculos.select("id", F.explode(months).alias("mes"))
            .join(counted, ["id", "mes"], "left").join(busy, ["id", "mes"], "left")
            .select(F.col("id").alias("id_vehiculo"), "mes", number(F.col("viajes")).alias("viajes"),
                    number(F.floor(F.col("road") / 1_000_000)).alias("en_ruta_seg"),
                    number(F.floor(F.col("several") / 1_000_000)).alias("solapado_seg"),
                    number(F.col("most")).alias("max_simultaneos")))
