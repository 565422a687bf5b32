"""Per-route views of the stored GPS pings: first and last positions, late
data, summaries and delay percentiles.

Pings are the largest table and one route may hold a large share of them.
Every per-route result here is an aggregate whose partial step runs before the
shuffle (struct minimum/maximum carry the chosen ping's fields), so a hot
route contributes one partial row per input partition, never all its pings
to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flotaspark.functions.timefmt import lima_clock
from flotaspark.plans.sequence import previous_in_key

# Accuracy of the delay percentiles: relative rank error about 1 / accuracy.
DELAY_PERCENTILE_ACCURACY = 10_000


def _first_by_device(pings):
    # Earliest device time, ties to the smaller seq.
    return F.min(F.struct("hora", "seq", "lat", "lon"))


def _last_by_arrival(pings):
    # Latest arrival, ties to the larger seq.
    return F.max(F.struct("registrado_en", "seq", "lat", "lon"))


def first_ping(pings: DataFrame) -> DataFrame:
    """Per route, the earliest ping by device time; hora_texto in Lima as yyyyMMddHHmmss."""
    agg = pings.groupBy("id_ruta").agg(_first_by_device(pings).alias("f"))
    return agg.select("id_ruta", "f.lat", "f.lon", "f.hora",
                      lima_clock("f.hora", "yyyyMMddHHmmss").alias("hora_texto"))


FIRST_PING_SQL = """
SELECT id_ruta, arg_min(lat, (hora, seq)) AS lat, arg_min(lon, (hora, seq)) AS lon,
       min(hora) AS hora,
       strftime(make_timestamp(epoch_us(min(hora)) - 18000000000), '%Y%m%d%H%M%S') AS hora_texto
FROM ubicaciones_ruta GROUP BY id_ruta
"""


def last_ping(pings: DataFrame) -> DataFrame:
    """Per route, the most recently received ping (device time ignored)."""
    agg = pings.groupBy("id_ruta").agg(_last_by_arrival(pings).alias("l"))
    return agg.select("id_ruta", "l.lat", "l.lon", "l.registrado_en")


LAST_PING_SQL = """
SELECT id_ruta, arg_max(lat, (registrado_en, seq)) AS lat, arg_max(lon, (registrado_en, seq)) AS lon,
       max(registrado_en) AS registrado_en
FROM ubicaciones_ruta GROUP BY id_ruta
"""


def _delay_seconds():
    return (F.unix_micros("registrado_en") - F.unix_micros("hora")) / F.lit(1_000_000.0)


def late_ping_routes(pings: DataFrame) -> DataFrame:
    """Routes whose last ping by arrival differs from their last ping by device time."""
    agg = pings.groupBy("id_ruta").agg(
        F.max(F.struct("registrado_en", "seq")).alias("a"),
        F.max(F.struct("hora", "seq")).alias("d"),
        F.max(F.unix_micros("registrado_en") - F.unix_micros("hora")).alias("_delay_us"))
    return (agg.where(F.col("a.seq") != F.col("d.seq"))
            .select("id_ruta", F.col("a.seq").alias("seq_llegada"),
                    F.col("d.seq").alias("seq_dispositivo"),
                    # Whole seconds, truncated toward zero.
                    (F.col("_delay_us") / 1_000_000).cast("bigint").alias("retraso_max_seg")))


LATE_PING_ROUTES_SQL = """
SELECT * FROM (
  SELECT id_ruta, arg_max(seq, (registrado_en, seq)) AS seq_llegada,
         arg_max(seq, (hora, seq)) AS seq_dispositivo,
         trunc(max(epoch_us(registrado_en) - epoch_us(hora)) / 1000000)::BIGINT AS retraso_max_seg
  FROM ubicaciones_ruta GROUP BY id_ruta)
WHERE seq_llegada <> seq_dispositivo
"""


def route_ping_summary(rutas: DataFrame, pings: DataFrame) -> DataFrame:
    """Per scheduled route: ping count, first position by device time, last by arrival.

    Pings are aggregated per route before joining the routes, so the join
    sees one row per route.
    """
    agg = pings.groupBy("id_ruta").agg(
        F.count(F.lit(1)).alias("pings"),
        _first_by_device(pings).alias("f"),
        _last_by_arrival(pings).alias("l"))
    r = rutas.select(F.col("id").alias("id_ruta"), "fecha")
    return (r.join(agg, "id_ruta", "left")
            .select("id_ruta", "fecha", F.coalesce("pings", F.lit(0)).cast("bigint").alias("pings"),
                    F.col("f.lat").alias("primera_lat"), F.col("f.lon").alias("primera_lon"),
                    F.col("l.lat").alias("ultima_lat"), F.col("l.lon").alias("ultima_lon")))


ROUTE_PING_SUMMARY_SQL = """
SELECT r.id AS id_ruta, r.fecha, coalesce(s.pings, 0) AS pings,
       s.primera_lat, s.primera_lon, s.ultima_lat, s.ultima_lon
FROM rutas_programadas r LEFT JOIN (
  SELECT id_ruta, count(*) AS pings,
         arg_min(lat, (hora, seq)) AS primera_lat, arg_min(lon, (hora, seq)) AS primera_lon,
         arg_max(lat, (registrado_en, seq)) AS ultima_lat, arg_max(lon, (registrado_en, seq)) AS ultima_lon
  FROM ubicaciones_ruta GROUP BY id_ruta) s ON s.id_ruta = r.id
"""


def ping_delay_quantiles(pings: DataFrame,
                         accuracy: int = DELAY_PERCENTILE_ACCURACY) -> DataFrame:
    """Per UTC arrival day: exact ping count and approximate p50/p95/p99 of the delay.

    ``percentile_approx`` merges mergeable sketches, so the work per day is
    spread over all input partitions.
    """
    q = F.percentile_approx(_delay_seconds(), [0.5, 0.95, 0.99], accuracy)
    agg = pings.groupBy(F.to_date("registrado_en").alias("dia")).agg(
        F.count(F.lit(1)).alias("pings"), q.alias("q"))
    return agg.select("dia", "pings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                      F.col("q")[2].alias("p99"))


# Width of the time buckets used to spread a route's pings over tasks.
DAY_MICROS = 86_400_000_000


def route_ping_gaps(pings: DataFrame) -> DataFrame:
    """Per route: ping count and the largest gap between consecutive pings by device time.

    Pings are ordered by (hora, seq); ``max_hueco_seg`` is the largest
    difference in seconds between a ping's device time and the previous one's,
    ``hueco_desde`` the device time where that gap starts (the earliest such
    gap on ties). Both are NULL for a route with one ping. Consecutive pings
    are paired within day buckets and across bucket edges, so a route holding
    a large share of all pings is not sent to one task.
    """
    p = pings.select("id_ruta", "seq", F.unix_micros("hora").alias("_t"))
    p = previous_in_key(p, "id_ruta", "_t", "_t", "_prev", span=DAY_MICROS, tiebreak="seq")
    gaps = p.select("id_ruta", (F.col("_t") - F.col("_prev")).alias("_gap"), "_prev")
    agg = gaps.groupBy("id_ruta").agg(
        F.count(F.lit(1)).alias("pings"),
        F.max(F.when(F.col("_gap").isNotNull(), F.struct("_gap", (-F.col("_prev")).alias("_neg"))))
        .alias("m"))
    return agg.select("id_ruta", "pings",
                      (F.col("m._gap") / 1_000_000.0).alias("max_hueco_seg"),
                      F.timestamp_micros(-F.col("m._neg")).alias("hueco_desde"))


ROUTE_PING_GAPS_SQL = """
WITH o AS (
  SELECT id_ruta, hora, epoch_us(hora) - lag(epoch_us(hora)) OVER (PARTITION BY id_ruta ORDER BY hora, seq) AS gap,
         lag(hora) OVER (PARTITION BY id_ruta ORDER BY hora, seq) AS prev
  FROM ubicaciones_ruta)
SELECT id_ruta, count(*) AS pings, max(gap) / 1000000.0 AS max_hueco_seg,
       arg_max(prev, (gap, -epoch_us(prev))) FILTER (WHERE gap IS NOT NULL) AS hueco_desde
FROM o GROUP BY id_ruta
"""


def driver_daily_load(rutas: DataFrame, arc: DataFrame, personas: DataFrame) -> DataFrame:
    """Per driver and planned date: routes, routes with an arrival, and trip seconds.

    Trip seconds add, over routes with both times, arrival minus departure by
    Lima time of day wrapping at midnight (as the board's durations do).
    Assignment status does not matter; routes of unknown people drop out.
    """
    r = rutas.select(F.col("id").alias("id_ruta"), "fecha", "hora_salida", "hora_llegada")
    a = arc.select("id_ruta", "id_persona")
    people = personas.select(F.col("id").alias("id_persona"),
                             F.concat(F.coalesce("nombre", F.lit("")), F.lit(" "),
                                      F.coalesce("apellido", F.lit(""))).alias("conductor"))
    secs = F.pmod(F.unix_seconds("hora_llegada") - F.unix_seconds("hora_salida"), F.lit(86400))
    per_day = (r.join(a, "id_ruta").groupBy("id_persona", "fecha")
               .agg(F.count(F.lit(1)).alias("rutas"),
                    F.count("hora_llegada").alias("con_llegada"),
                    F.coalesce(F.sum(secs), F.lit(0)).cast("bigint").alias("segundos_viaje")))
    return per_day.join(people, "id_persona").select(
        "id_persona", "conductor", "fecha", "rutas", "con_llegada", "segundos_viaje")


DRIVER_DAILY_LOAD_SQL = """
SELECT a.id_persona, coalesce(p.nombre, '') || ' ' || coalesce(p.apellido, '') AS conductor, r.fecha,
       count(*) AS rutas, count(r.hora_llegada) AS con_llegada,
       coalesce(sum((((floor(epoch(r.hora_llegada))::BIGINT - floor(epoch(r.hora_salida))::BIGINT)
                      % 86400) + 86400) % 86400), 0) AS segundos_viaje
FROM rutas_programadas r JOIN asignacion_ruta_conductor a ON a.id_ruta = r.id
JOIN personas p ON p.id = a.id_persona
GROUP BY a.id_persona, p.nombre, p.apellido, r.fecha
"""


EARTH_RADIUS_M = 6_371_000.0


def _distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres; NULL unless both positions can exist."""
    real = lat1.between(-90, 90) & lat2.between(-90, 90) & lon1.between(-180, 180) & lon2.between(-180, 180)
    a, b = F.radians(lat1), F.radians(lat2)
    h = (F.pow(F.sin((b - a) / 2), 2)
         + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2))
    return F.when(real, 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0)))))


def route_trip_history(pings: DataFrame) -> DataFrame:
    """Every ping with its place in its route by device time, and the step from the one before.

    Places are counted within days and continued from the days before, so a
    route with a large share of all pings is not sent to one task.
    """
    p = pings.select("seq", "id_ruta", "hora", "lat", "lon", F.unix_micros("hora").alias("_t"))
    p = previous_in_key(p.withColumn("_at", F.struct("_t", "lat", "lon")), "id_ruta", "_t", "_at",
                        "_prev", span=DAY_MICROS, tiebreak="seq")
    p = p.withColumn("_day", F.floor(F.col("_t") / DAY_MICROS))
    earlier = Window.partitionBy("id_ruta").orderBy("_day").rowsBetween(
        Window.unboundedPreceding, -1)
    days = (p.groupBy("id_ruta", "_day").agg(F.count(F.lit(1)).alias("_n"))
            .select("id_ruta", "_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    in_day = F.row_number().over(Window.partitionBy("id_ruta", "_day").orderBy("_t", "seq"))
    return (p.withColumn("_in_day", in_day).join(days, ["id_ruta", "_day"])
            .select("seq", "id_ruta", (F.col("_before") + F.col("_in_day")).alias("orden"), "hora",
                    "lat", "lon",
                    ((F.col("_t") - F.col("_prev._t")) / 1_000_000).cast("bigint").alias("salto_seg"),
                    _distance_m(F.col("_prev.lat"), F.col("_prev.lon"), F.col("lat"), F.col("lon"))
                    .alias("metros")))
