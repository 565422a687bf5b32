"""Repairs of the stored tables: unusable pings, routes nobody finished, drivers booked twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flotaspark.operators.telemetry import _distance_m
from flotaspark.plans.route_changes import FINISHED_STATUS, ChangeSet, keep
from flotaspark.plans.sequence import number_in_key

# Name of the role that drivers have.
DRIVER_ROLE = "Conductor"
DEFAULT_RADIUS_M = 500.0


def ping_fault() -> Column:
    """What is wrong with a ping by itself: 'posicion', 'reloj' or NULL."""
    lat, lon = F.col("lat"), F.col("lon")
    # NaN is larger than any number, so it is outside too.
    placed = lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))
    on_time = F.col("hora").between(F.col("registrado_en") - F.expr("INTERVAL 30 DAYS"),
                                    F.col("registrado_en") + F.expr("INTERVAL 5 MINUTES"))
    return (F.when(~F.coalesce(placed, F.lit(False)), "posicion")
            .when(~F.coalesce(on_time, F.lit(False)), "reloj"))


def clean_ping_history(pings: DataFrame) -> ChangeSet:
    """Tell usable pings from those with an impossible position, a wrong clock or a repeat.

    Of pings that share route, position and device time the first to arrive is usable. These
    firsts are found by an aggregate and joined back by seq, so a ping sent very often never
    gathers in one task.
    """
    judged = keep(pings.withColumn("motivo", ping_fault()))
    first = (judged.where("motivo IS NULL").groupBy("id_ruta", "lat", "lon", "hora")
             .agg(F.min(F.struct("registrado_en", "seq")).alias("f"))
             .select(F.col("f.seq").alias("seq"), F.lit(True).alias("_first")))
    judged = judged.join(first, "seq", "left").withColumn(
        "motivo", F.when(F.col("motivo").isNull() & F.col("_first").isNull(), "repetido")
        .otherwise(F.col("motivo"))).drop("_first")
    return ChangeSet(report=judged.select("seq", "id_ruta", "motivo"),
                     tables={"ubicaciones_ruta": judged.where("motivo IS NULL").drop("motivo")},
                     rejected=judged.where("motivo IS NOT NULL"))


def close_arrived_routes(rutas: DataFrame, arc: DataFrame, pings: DataFrame,
                         radius_m: float = DEFAULT_RADIUS_M) -> ChangeSet:
    """Finish departed routes whose pings reached their destination, at the first such ping.

    Repeated pings change neither the nearest nor the first one, so only pings with a fault
    of their own are left out.
    """
    open_routes = rutas.where(F.col("hora_salida").isNotNull() & F.col("hora_llegada").isNull())
    metres = _distance_m(F.col("lat"), F.col("lon"), F.col("destino_lat"), F.col("destino_lon"))
    near = (pings.where(ping_fault().isNull()).select("id_ruta", "lat", "lon", "hora")
            .join(open_routes.select(F.col("id").alias("id_ruta"), "destino_lat", "destino_lon",
                                     "hora_salida"), "id_ruta")
            .where(F.col("hora") >= F.col("hora_salida")).withColumn("metros", metres)
            .groupBy("id_ruta").agg(
                F.min("metros").alias("metros_min"),
                F.min(F.when(F.col("metros") <= radius_m, F.col("hora"))).alias("hora_llegada")))
    report = keep(open_routes.select(F.col("id").alias("id_ruta")).join(near, "id_ruta", "left"))
    found = report.where(F.col("hora_llegada").isNotNull()).select(
        "id_ruta", F.col("hora_llegada").alias("_found"))
    new_rutas = (rutas.join(found.withColumnRenamed("id_ruta", "id"), "id", "left")
                 .withColumn("hora_llegada", F.coalesce("hora_llegada", "_found")).drop("_found"))
    status = F.when(F.col("_found").isNotNull(), FINISHED_STATUS).otherwise(F.col("estado_envio"))
    new_arc = arc.join(found, "id_ruta", "left").withColumn("estado_envio", status).drop("_found")
    return ChangeSet(report=report, tables={"rutas_programadas": new_rutas,
                                            "asignacion_ruta_conductor": new_arc})


def reassign_double_booked_drivers(rutas: DataFrame, arc: DataFrame, personas: DataFrame,
                                   roles: DataFrame) -> ChangeSet:
    """Give routes of drivers with several on one date to drivers who have none that date.

    Routes that have begun stay, else the one assigned first; the others are surplus. With k
    surplus routes on a date and b bookings, the first k + b drivers hold k free ones, if there
    are that many, so no more are looked at. Surplus routes and free drivers of a date are
    numbered, and equal numbers meet. Routes for which no driver is left keep theirs.
    """
    begun = F.col("hora_salida").isNotNull() | F.col("hora_llegada").isNotNull()
    bookings = keep(arc.select("id_ruta", "id_persona", "asignado_en").join(
        rutas.select(F.col("id").alias("id_ruta"), "fecha", begun.alias("begun")), "id_ruta"))
    first = F.min(F.struct(~F.col("begun"), "asignado_en", "id_ruta"))
    kept = bookings.groupBy("id_persona", "fecha").agg(
        F.count(F.lit(1)).alias("n"), first["id_ruta"].alias("stays")).where("n > 1").drop("n")
    surplus = keep(number_in_key(
        bookings.join(kept, ["id_persona", "fecha"])
        .where(~F.col("begun") & (F.col("id_ruta") != F.col("stays")))
        .select("id_ruta", "fecha", "id_persona"), ["fecha"], "id_ruta", "place"))

    drivers = (personas.where("estado").join(roles.where(F.col("nombre") == DRIVER_ROLE).select(
        F.col("id").alias("id_rol")), "id_rol", "left_semi").select(F.col("id").alias("driver")))
    drivers = keep(number_in_key(drivers, [], "driver", "number"))
    count = drivers.select(F.count(F.lit(1))).scalar()
    wanted = surplus.groupBy("fecha").agg(F.count(F.lit(1)).alias("k")).join(
        bookings.groupBy("fecha").agg(F.count(F.lit(1)).alias("b")), "fecha")
    last = F.least(F.col("k") + F.col("b"), count)
    free = (wanted.where(last > 0).select("fecha", F.explode(F.sequence(F.lit(1).cast("long"), last))
                                          .alias("number"))
            .join(drivers, "number")
            .join(bookings.select("fecha", F.col("id_persona").alias("driver")),
                  ["fecha", "driver"], "left_anti"))
    free = number_in_key(free.select("fecha", "driver"), ["fecha"], "driver", "place")
    report = keep(surplus.join(free, ["fecha", "place"], "left").select(
        "id_ruta", "fecha", F.col("id_persona").alias("id_persona_anterior"),
        F.col("driver").alias("id_persona_nueva")))
    moved = report.select("id_ruta", "id_persona_nueva")
    new_arc = (arc.join(moved, "id_ruta", "left")
               .withColumn("id_persona", F.coalesce("id_persona_nueva", "id_persona"))
               .drop("id_persona_nueva"))
    return ChangeSet(report=report, tables={"asignacion_ruta_conductor": new_arc},
                     rejected=report.where("id_persona_nueva IS NULL"))
