"""Fixed schemas of the fleet tables, the request log and the address list.

Tables are never read with an inferred schema. IDs are 64-bit, ``anio`` is a
32-bit integer, and all timestamps are UTC instants.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "BIGINT": T.LongType(), "INT": T.IntegerType(), "STRING": T.StringType(),
    "BOOLEAN": T.BooleanType(), "DOUBLE": T.DoubleType(), "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
}


def _schema(ddl: str) -> T.StructType:
    """StructType of 'name TYPE, …' text (flat columns of the types above only)."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "roles": _schema("id BIGINT, nombre STRING, estado BOOLEAN"),
    "personas": _schema(
        "id BIGINT, nombre STRING, apellido STRING, dni STRING, id_rol BIGINT, "
        "estado BOOLEAN, imagen STRING, superusuario BOOLEAN"),
    "usuarios": _schema("id BIGINT, nombre STRING, dni STRING, id_persona BIGINT"),
    "vehiculos": _schema(
        "id BIGINT, placa STRING, modelo STRING, marca STRING, anio INT, "
        "estado BOOLEAN, imagen STRING"),
    "rutas_programadas": _schema(
        "id BIGINT, origen STRING, origen_lat DOUBLE, origen_lon DOUBLE, destino STRING, "
        "destino_lat DOUBLE, destino_lon DOUBLE, fecha DATE, hora_salida TIMESTAMP, "
        "hora_llegada TIMESTAMP, creado_en TIMESTAMP"),
    "asignacion_ruta_conductor": _schema(
        "id_ruta BIGINT, id_persona BIGINT, id_vehiculo BIGINT, estado STRING, "
        "estado_envio STRING, asignado_en TIMESTAMP"),
    "ubicaciones_ruta": _schema(
        "seq BIGINT, id_ruta BIGINT, lat DOUBLE, lon DOUBLE, hora TIMESTAMP, "
        "registrado_en TIMESTAMP"),
    "modulos": _schema("id BIGINT, nombre STRING, estado BOOLEAN"),
    "opciones": _schema("id BIGINT, id_modulo BIGINT, nombre STRING, estado BOOLEAN"),
    "permisos_roles": _schema(
        "id_rol BIGINT, id_modulo BIGINT, id_opcion BIGINT, id_accion BIGINT, permiso BOOLEAN"),
    "solicitudes": _schema(
        "seq BIGINT, received_at TIMESTAMP, metodo STRING, endpoint STRING, "
        "id_objetivo BIGINT, cuerpo STRING"),
    "direcciones": _schema("place_id BIGINT, lat DOUBLE, lon DOUBLE, display_name STRING"),
}

# The ten stored tables of the application database, in dependency order.
STORED_TABLES = [
    "roles", "personas", "usuarios", "vehiculos", "rutas_programadas",
    "asignacion_ruta_conductor", "ubicaciones_ruta", "modulos", "opciones", "permisos_roles",
]

# Every table a fleet job may read.
FLEET_TABLES = STORED_TABLES + ["solicitudes", "direcciones"]
