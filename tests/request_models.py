"""Row-by-row Python models of the request rules, used to check the Spark jobs.

They read the same Parquet tables with pyarrow and apply the requests one by
one in seq order, the way the application handled them.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

DIGITS = re.compile(r"^\s*[+-]?\d+\s*$")
DECIMAL = re.compile(r"^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|nan|inf|infinity)\s*$", re.I)
UTC = dt.timezone.utc


def load(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def log(folder, endpoints, method=None):
    seen = {}
    for r in load(folder, "solicitudes"):
        if r["endpoint"] in endpoints and (method is None or r["metodo"] == method):
            seen.setdefault(r["seq"], r)
    return [seen[k] for k in sorted(seen)]


def route_forms(folder):
    """Route create and edit forms; deletions share the edit endpoint but are no forms."""
    return [r for r in log(folder, ["/api/asignar_ruta", "/api/ruta/<int:id_ruta>"])
            if r["metodo"] == "PUT" or r["endpoint"] == "/api/asignar_ruta"]


def either_way(body):
    """Bodies the rules leave open: duplicate keys or text after the object."""
    if body is None:
        return False
    text = body.replace("\x1a", "")
    try:
        _, end = json.JSONDecoder().raw_decode(text.lstrip())
    except ValueError:
        return False
    if text.lstrip()[end:].strip():
        return True
    dup = []

    def hook(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            dup.append(True)
        return dict(pairs)
    json.loads(text, object_pairs_hook=hook)
    return bool(dup)


def obj(body):
    if body is None:
        return None
    try:
        d = json.loads(body.replace("\x1a", ""))
    except ValueError:
        return None
    return d if isinstance(d, dict) else None


def fits_id(v):
    """Ids are 64-bit integers."""
    return v if v is not None and -2**63 <= v < 2**63 else None


def int_like(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, int):
        return fits_id(x)
    if isinstance(x, float):
        return None if (math.isnan(x) or math.isinf(x)) else fits_id(int(x))
    if isinstance(x, str) and DIGITS.match(x):
        return fits_id(int(x.strip()))
    return None


def int_or_digits(x):
    if isinstance(x, bool) or isinstance(x, float):
        return None
    return int_like(x)


def whole_number(x):
    return None if isinstance(x, float) and not x.is_integer() else int_like(x)


def dec_like(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, (int, float)):
        return float(x)
    if isinstance(x, str) and DECIMAL.match(x):
        return float(x.strip())
    return None


def device_time(x):
    if not isinstance(x, str):
        return None
    s = x.strip()
    if len(s) < 14 or not s[:14].isdigit():
        return None
    try:
        return dt.datetime.strptime(s[:14], "%Y%m%d%H%M%S").replace(tzinfo=UTC)
    except ValueError:
        return None


def gps(row):
    """(valido, id_ruta, lat, lon, hora) of one tracker message."""
    d = obj(row["cuerpo"])
    if d is None:
        return (False, None, None, None, None)
    vals = (int_like(d.get("id_ruta")), dec_like(d.get("lat")), dec_like(d.get("lon")),
            device_time(d.get("hora")))
    if any(v is None for v in vals):
        return (False, None, None, None, None)
    return (True,) + vals


def as_text(x):
    if x is None:
        return None
    if isinstance(x, bool):
        return "true" if x else "false"
    return x if isinstance(x, str) else json.dumps(x)


def route_request(row, lima_today):
    """(valida, id_persona, id_vehiculo, destino, lat, lon, fecha) of one route form."""
    d = obj(row["cuerpo"])
    bad = (False, None, None, None, None, None, None)
    if d is None:
        return bad
    c, v = as_text(d.get("conductor")), as_text(d.get("vehiculo"))
    dest, coords, fecha = as_text(d.get("destino")), as_text(d.get("destino_coords")), as_text(d.get("fecha"))
    if not (c and DIGITS.match(c) and v and DIGITS.match(v)):
        return bad
    p, veh = int(c.strip()), int(v.strip())
    if p == 0 or veh == 0 or not dest or not coords or not fecha:
        return bad
    parts = coords.split(",")
    if len(parts) != 2 or not all(DECIMAL.match(x) for x in parts):
        return bad
    lat, lon = float(parts[0].strip()), float(parts[1].strip())
    if row["endpoint"] == "/api/asignar_ruta" and (lat == 0 or lon == 0):
        return bad
    if not re.match(r"^\d{4}-\d{2}-\d{2}$", fecha):
        return bad
    try:
        day = dt.date.fromisoformat(fecha)
    except ValueError:
        return bad
    return (True, p, veh, dest, lat, lon, day)


def lima_date(ts):
    return (ts.astimezone(UTC) - dt.timedelta(hours=5)).date()


IMAGE_EXTENSIONS = {"png", "jpg", "jpeg", "gif"}


def vehicle_request(row):
    """(valida, placa, modelo, marca, anio, estado, imagen, aviso_anio) of one vehicle form."""
    d = obj(row["cuerpo"])
    bad = (False, None, None, None, None, None, None, None)
    if d is None:
        return bad
    placa, modelo, marca, anio = (as_text(d.get(k)) for k in ("placa", "modelo", "marca", "anio"))
    if not (placa and modelo and marca and anio):
        return bad
    if not re.match(r"^\s*[+-]?\d+\s*$", anio):
        return bad
    year = int(anio.strip())
    if not -2**31 <= year < 2**31:
        return bad
    estado_txt = as_text(d.get("estado"))
    editing = row["endpoint"] != "/api/vehiculo/registrar"
    estado = (estado_txt is not None and (estado_txt.lower() == "true" or estado_txt == "1")) \
        if editing else None
    img = as_text(d.get("imagen"))
    kept = img if img and "." in img and img.rsplit(".", 1)[1].lower() in IMAGE_EXTENSIONS else None
    return (True, placa, modelo, marca, year, estado, kept, not 1900 <= year <= 2099)


def user_request(row):
    """(valida, nombre, apellido, dni, rol_id, estado, aviso) of one user request."""
    d = obj(row["cuerpo"])
    bad = (False, None, None, None, None, None, None)
    if d is None:
        return bad
    status_only = row["endpoint"] == "/usuarios/<int:id_usuario>/estado"
    est = d.get("estado", None if status_only else "activo")
    if not isinstance(est, str):
        return bad
    if status_only:
        low = est.lower()
        if low not in ("activo", "inactivo"):
            return bad
        return (True, None, None, None, None, low == "activo", None)
    rol = int_or_digits(d.get("rol_id"))
    if rol is None:
        return bad
    nombre, apellido, dni = (as_text(d.get(k)) for k in ("nombre", "apellido", "dni"))
    blank = [x is None or not x.strip() for x in (nombre, apellido, dni)]
    aviso = any(blank) or (dni is not None and len(dni) > 8)
    return (True, nombre, apellido, dni, rol, est.lower() == "activo", aviso)
