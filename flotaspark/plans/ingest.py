"""Batch ingestion of tracker messages from the request log.

Valid pings are appended to a ping history partitioned by the UTC day of
arrival; rejected messages go to a quarantine with their raw body and the
reason. Both appends skip seqs already present, so rerunning over the same
log adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flotaspark.functions.timefmt import lima_date
from flotaspark.plans.requests import (
    DISPATCH, FINISH, GPS_ORIGIN, GPS_PING, gps_messages, route_id_requests_sql)
from flotaspark.plans.route_changes import keep
from flotaspark.sources.sinks import append_new_keys

RESULT_COLUMNS = ["seq", "valido", "id_ruta", "lat", "lon", "hora", "registrado_en"]


def ingest_gps_pings(spark: SparkSession, solicitudes: DataFrame, history_path: str,
                     quarantine_path: str) -> DataFrame:
    """Parse, append and quarantine; returns one row per distinct message seq."""
    # Materialised once: the appends and the result read it, and filters on
    # its validity must not be pushed into the parsing.
    parsed = keep(gps_messages(solicitudes, [GPS_PING]))
    valid = parsed.where("valido").select(
        "seq", "id_ruta", "lat", "lon", "hora", "registrado_en",
        F.to_date("registrado_en").alias("dia"))
    append_new_keys(spark, valid, history_path, ["seq"], ["dia"])
    rejected = parsed.where(~F.col("valido")).select(
        "seq", "received_at", "cuerpo", "motivo", F.to_date("received_at").alias("dia"))
    append_new_keys(spark, rejected, quarantine_path, ["seq"], ["dia"])
    # A checkpointed parse is read back from its files; a merely persisted one
    # is released here and recomputed if the result is used.
    parsed.unpersist()
    return parsed.select(*RESULT_COLUMNS)


def gps_ingest_daily_counts(solicitudes: DataFrame) -> DataFrame:
    """Accepted and rejected tracker messages per endpoint and Lima day of arrival."""
    parsed = keep(gps_messages(solicitudes, [GPS_PING, GPS_ORIGIN]).select(
        "endpoint", "received_at", "valido"))
    return (parsed.groupBy("endpoint", lima_date("received_at").alias("dia"))
            .agg(F.count(F.lit(1)).alias("mensajes"),
                 F.count_if("valido").alias("aceptados"),
                 F.count_if(~F.col("valido")).alias("rechazados")))


def _gps_messages_sql(endpoints: list[str]) -> str:
    """DuckDB reference of the tracker-message rules, as a WITH clause ending in ``g``."""
    listed = ", ".join(f"'{e}'" for e in endpoints)
    number = "'BIGINT', 'UBIGINT', 'DOUBLE'"
    decimal = r"\s*[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)\s*"
    return rf"""
WITH m AS (SELECT DISTINCT seq, received_at, endpoint, cuerpo FROM solicitudes
           WHERE endpoint IN ({listed})),
b AS (SELECT seq, received_at, endpoint,
             regexp_replace(replace(cuerpo, chr(26), ''), '(:\s*)(-?Infinity|NaN)(\s*[,}}])',
                            '\1"\2"\3', 'g') AS t
      FROM m),
j AS (SELECT seq, received_at, endpoint,
             CASE WHEN json_valid(t) AND json_type(t::JSON) = 'OBJECT' THEN t::JSON END AS j FROM b),
f AS (SELECT seq, received_at, endpoint, j,
             json_type(j, '$.id_ruta') AS ti, json_extract_string(j, '$.id_ruta') AS si,
             json_type(j, '$.lat') AS tla, json_extract_string(j, '$.lat') AS sla,
             json_type(j, '$.lon') AS tlo, json_extract_string(j, '$.lon') AS slo,
             json_type(j, '$.hora') AS th,
             regexp_replace(json_extract_string(j, '$.hora'), '^\s+|\s+$', '', 'g') AS sh
      FROM j),
p AS (SELECT seq, received_at, endpoint, j,
        CASE WHEN ti IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(si AS BIGINT)
             WHEN ti = 'DOUBLE' AND TRY_CAST(si AS DOUBLE) >= -9.223372036854775807e18
                  AND TRY_CAST(si AS DOUBLE) < 9.223372036854775807e18
               THEN trunc(TRY_CAST(si AS DOUBLE))::BIGINT
             WHEN ti = 'VARCHAR' AND regexp_full_match(si, '\s*[+-]?[0-9]+\s*')
               THEN TRY_CAST(trim(si) AS BIGINT) END AS id_ruta,
        CASE WHEN tla IN ({number}) THEN TRY_CAST(sla AS DOUBLE)
             WHEN tla = 'VARCHAR' AND regexp_full_match(lower(sla), '{decimal}')
               THEN TRY_CAST(trim(sla) AS DOUBLE) END AS lat,
        CASE WHEN tlo IN ({number}) THEN TRY_CAST(slo AS DOUBLE)
             WHEN tlo = 'VARCHAR' AND regexp_full_match(lower(slo), '{decimal}')
               THEN TRY_CAST(trim(slo) AS DOUBLE) END AS lon,
        CASE WHEN th = 'VARCHAR' AND length(sh) >= 14
                  AND regexp_full_match(substr(sh, 1, 14), '[0-9]{{14}}')
               THEN to_timestamp(epoch(try_strptime(substr(sh, 1, 14), '%Y%m%d%H%M%S'))) END AS hora
      FROM f),
g AS (SELECT *, coalesce(j IS NOT NULL AND id_ruta IS NOT NULL AND lat IS NOT NULL
                         AND lon IS NOT NULL AND hora IS NOT NULL, false) AS valido FROM p)
"""


INGEST_GPS_PINGS_SQL = _gps_messages_sql([GPS_PING]) + """
SELECT seq, valido, CASE WHEN valido THEN id_ruta END AS id_ruta, CASE WHEN valido THEN lat END AS lat,
       CASE WHEN valido THEN lon END AS lon, CASE WHEN valido THEN hora END AS hora,
       CASE WHEN valido THEN received_at END AS registrado_en
FROM g
"""

GPS_INGEST_DAILY_COUNTS_SQL = _gps_messages_sql([GPS_PING, GPS_ORIGIN]) + """
SELECT endpoint, CAST(make_timestamp(epoch_us(received_at) - 18000000000) AS DATE) AS dia,
       count(*) AS mensajes, count(*) FILTER (WHERE valido) AS aceptados,
       count(*) FILTER (WHERE NOT valido) AS rechazados
FROM g GROUP BY ALL
"""

LAST_POSITIONS_SQL = _gps_messages_sql([GPS_PING]) + """
SELECT id_ruta, arg_max(lat, (received_at, seq)) AS lat, arg_max(lon, (received_at, seq)) AS lon,
       max(received_at) AS ultima_llegada, count(*) AS pings
FROM g WHERE valido GROUP BY id_ruta
"""

RECORD_DEPARTURES_SQL = _gps_messages_sql([GPS_ORIGIN]) + """,
w AS (SELECT id_ruta, max(seq) AS s FROM g WHERE valido GROUP BY id_ruta),
k AS (SELECT g.id_ruta, g.lat, g.lon, g.hora FROM g
      JOIN w ON w.id_ruta = g.id_ruta AND w.s = g.seq
      JOIN rutas_programadas r ON r.id = g.id_ruta),
c AS (SELECT k.id_ruta, d.display_name,
             row_number() OVER (PARTITION BY k.id_ruta ORDER BY
               (d.lat - k.lat) * (d.lat - k.lat) + (d.lon - k.lon) * (d.lon - k.lon), d.place_id) AS rn
      FROM k JOIN direcciones d ON abs(d.lat - k.lat) <= 0.01 AND abs(d.lon - k.lon) <= 0.01
      WHERE NOT isnan(k.lat) AND NOT isnan(k.lon))
SELECT k.id_ruta,
       coalesce(c.display_name, 'Lat: ' || k.lat::VARCHAR || ', Lon: ' || k.lon::VARCHAR) AS origen,
       k.lat AS origen_lat, k.lon AS origen_lon, k.hora AS hora_salida,
       CASE WHEN a.id_ruta IS NOT NULL THEN 'vehiculo_iniciado' END AS estado_envio
FROM k LEFT JOIN c ON c.id_ruta = k.id_ruta AND c.rn = 1
LEFT JOIN asignacion_ruta_conductor a ON a.id_ruta = k.id_ruta
"""


def _lifecycle_sql() -> str:
    dispatch = route_id_requests_sql(DISPATCH) + "SELECT seq, received_at, id_ruta FROM q"
    finish = route_id_requests_sql(FINISH) + "SELECT seq, received_at, id_ruta FROM q"
    depart = _gps_messages_sql([GPS_ORIGIN]) + "SELECT seq, received_at, id_ruta, lat, lon, hora FROM g WHERE valido"
    return f"""
WITH ev AS (
  SELECT seq, id_ruta, 'dispatch' AS tipo, NULL::DOUBLE AS lat, NULL::DOUBLE AS lon,
         NULL::TIMESTAMPTZ AS hora, received_at FROM ({dispatch})
  UNION ALL
  SELECT seq, id_ruta, 'finish', NULL, NULL, NULL, received_at FROM ({finish})
  UNION ALL
  SELECT seq, id_ruta, 'depart', lat, lon, hora, received_at FROM ({depart})),
last AS (SELECT id_ruta, arg_max(tipo, seq) AS tipo, max(seq) AS s FROM ev GROUP BY id_ruta),
ld AS (SELECT max(seq) AS s FROM ev WHERE tipo = 'dispatch'),
dep AS (SELECT id_ruta, arg_max(lat, seq) AS lat, arg_max(lon, seq) AS lon, arg_max(hora, seq) AS hora
        FROM ev WHERE tipo = 'depart' GROUP BY id_ruta),
fin AS (SELECT id_ruta, arg_max(received_at, seq) AS t FROM ev WHERE tipo = 'finish' GROUP BY id_ruta)
SELECT r.id AS id_ruta,
       CASE WHEN a.id_ruta IS NULL THEN NULL
            WHEN l.tipo = 'dispatch' THEN CASE WHEN l.s = (SELECT s FROM ld) THEN 'vehiculo_iniciar' END
            WHEN l.tipo = 'depart' THEN 'vehiculo_iniciado'
            WHEN l.tipo = 'finish' THEN 'Finalizada'
            WHEN a.estado_envio = 'vehiculo_iniciar' AND (SELECT s FROM ld) IS NOT NULL THEN NULL
            ELSE a.estado_envio END AS estado_envio,
       CASE WHEN dep.id_ruta IS NOT NULL THEN dep.lat ELSE r.origen_lat END AS origen_lat,
       CASE WHEN dep.id_ruta IS NOT NULL THEN dep.lon ELSE r.origen_lon END AS origen_lon,
       CASE WHEN dep.id_ruta IS NOT NULL THEN dep.hora ELSE r.hora_salida END AS hora_salida,
       coalesce(fin.t, r.hora_llegada) AS hora_llegada
FROM rutas_programadas r
LEFT JOIN asignacion_ruta_conductor a ON a.id_ruta = r.id
LEFT JOIN last l ON l.id_ruta = r.id
LEFT JOIN dep ON dep.id_ruta = r.id
LEFT JOIN fin ON fin.id_ruta = r.id
"""


ROUTE_LIFECYCLE_SQL = _lifecycle_sql()
