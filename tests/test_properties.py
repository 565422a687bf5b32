"""Property tests: random request batches equal the same requests applied one by
one, and random tracker bodies parse as the row-by-row rules say. All tables
and messages here are generated for the tests."""

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flotaspark import jobs
from flotaspark.plans import requests as RQ
from flotaspark.sources.schemas import SCHEMAS
from tests import request_models as M
from tests.test_replay import model, rows_of, want_rows

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 6, 20, 8, 0, tzinfo=UTC)
DAYS = ["2025-07-01", "2025-07-02"]

_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(),
          "double": pa.float64(), "date": pa.date32(), "timestamp": pa.timestamp("us", tz="UTC")}


def write(folder, name, rows):
    fields = [(f.name, _ARROW[f.dataType.simpleString()]) for f in SCHEMAS[name].fields]
    cols = {n: [r[i] for r in rows] for i, (n, _) in enumerate(fields)}
    pq.write_table(pa.table({n: pa.array(cols[n], t) for n, t in fields}),
                   os.path.join(folder, f"{name}.parquet"))


def base_tables(folder):
    write(folder, "roles", [(1, "Administrador", True), (2, "Conductor", True)])
    write(folder, "personas", [(i, f"N{i}", None if i == 2 else f"A{i}", f"{i:08d}", 2, True, None, False)
                               for i in (1, 2, 3, 4)])
    write(folder, "usuarios", [(100 + i, f"{i:08d}", f"{i:08d}", i) for i in (1, 2, 3)])
    write(folder, "vehiculos", [(i, f"P-{i}", "M", "B", 2020, i % 2 == 0, None) for i in (1, 2, 3, 4)])
    day = dt.date(2025, 7, 1)
    write(folder, "rutas_programadas",
          [(r, None, None, None, f"D{r}", -8.0, -79.0, day, None, None, T0) for r in (1, 2, 3, 4)])
    write(folder, "asignacion_ruta_conductor",
          [(1, 1, 1, "Activa", "vehiculo_iniciar", T0), (2, 2, 2, "Activa", None, T0),
           (3, 3, 1, "Inactiva", "Finalizada", T0)])
    write(folder, "ubicaciones_ruta", [(1, 1, -8.0, -79.0, T0, T0)])
    write(folder, "permisos_roles", [(1, 1, None, None, True)])
    write(folder, "direcciones", [(1, -8.0, -79.0, "Plaza")])
    for name in ("modulos", "opciones"):
        write(folder, name, [])


def form(p, v, day):
    return json.dumps({"conductor": str(p), "vehiculo": str(v), "destino": "Av. X, Y",
                       "destino_coords": "-8.1,-79.1", "fecha": day})


REQUEST = st.one_of(
    st.tuples(st.just("create"), st.integers(1, 4), st.integers(1, 4), st.sampled_from(DAYS)),
    st.tuples(st.just("edit"), st.integers(1, 12), st.integers(1, 4), st.integers(1, 4),
              st.sampled_from(DAYS)),
    st.tuples(st.just("delete"), st.integers(1, 12)),
    st.tuples(st.just("dispatch"), st.integers(0, 12)),
    st.tuples(st.just("finish"), st.integers(1, 12)),
    st.tuples(st.just("depart"), st.integers(1, 12)),
    st.tuples(st.just("vehicle"), st.integers(1, 5), st.booleans()),
    st.tuples(st.just("status"), st.integers(100, 104), st.booleans()),
)


def log_rows(reqs):
    rows = []
    for seq, r in enumerate(reqs, start=1):
        at = T0 + dt.timedelta(minutes=seq)
        kind = r[0]
        if kind == "create":
            rows.append((seq, at, "POST", RQ.ROUTE_CREATE, None, form(r[1], r[2], r[3])))
        elif kind == "edit":
            rows.append((seq, at, "PUT", RQ.ROUTE_ITEM, r[1], form(r[2], r[3], r[4])))
        elif kind == "delete":
            rows.append((seq, at, "DELETE", RQ.ROUTE_ITEM, r[1], None))
        elif kind in ("dispatch", "finish"):
            ep = RQ.DISPATCH if kind == "dispatch" else RQ.FINISH
            rows.append((seq, at, "POST", ep, None, json.dumps({"id_ruta": r[1]})))
        elif kind == "depart":
            body = {"id_ruta": r[1], "lat": -8.001, "lon": -79.0, "hora": "20250620090000.000"}
            rows.append((seq, at, "POST", RQ.GPS_ORIGIN, None, json.dumps(body) + "\x1a"))
        elif kind == "vehicle":
            body = {"placa": "Z", "modelo": "M", "marca": "B", "anio": "2001",
                    "estado": "true" if r[2] else "0"}
            rows.append((seq, at, "PUT", RQ.VEHICLE_ITEM, r[1], json.dumps(body)))
        else:
            rows.append((seq, at, "PUT", RQ.USER_STATUS, r[1],
                         json.dumps({"estado": "Activo" if r[2] else "INACTIVO"})))
    return rows


# Stored routes have ids up to 4; the route created by request n has id 4 + n.
def test_creations_follow_routes_created_before(spark):
    day, other = DAYS[1], DAYS[0]
    reqs = [("create", 4, 1, day),      # 1: accepted as route 5
            ("create", 4, 2, day),      # 2: rejected
            ("delete", 5),
            ("create", 4, 3, day),      # 4: accepted as route 8
            ("edit", 8, 3, 4, day),     # 5: the booking moves to driver 3
            ("create", 3, 1, day),      # 6: rejected
            ("create", 4, 1, day),      # 7: accepted as route 11
            ("edit", 11, 4, 1, other),
            ("create", 4, 2, other),    # 9: rejected
            ("create", 4, 2, day),      # 10: accepted as route 14
            ("delete", 16),             # before that route exists
            ("create", 1, 1, day),      # 12: accepted as route 16
            ("finish", 16), ("depart", 9), ("dispatch", 14)]
    assert_replay_equals_model(spark, reqs, created={8, 11, 14, 16})


@settings(max_examples=6, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(st.lists(REQUEST, min_size=1, max_size=14))
def test_random_batches_equal_one_by_one(spark, reqs):
    assert_replay_equals_model(spark, reqs)


def assert_replay_equals_model(spark, reqs, created=None):
    folder = tempfile.mkdtemp(prefix="flotaspark-prop-")
    base_tables(folder)
    rows = log_rows(reqs)
    write(folder, "solicitudes", rows + rows[:2])
    change = jobs._replayed(jobs._tables(spark, folder))
    want = model(folder)
    for name in ("rutas_programadas", "asignacion_ruta_conductor", "vehiculos", "personas"):
        df = change.tables[name]
        assert rows_of(df) == want_rows(want[name].values(), df.columns), (name, reqs)
    if created is not None:
        assert {r for r in want["rutas_programadas"] if r > 4} == created
    change.release()


NUMBER = st.one_of(st.integers(-10**6, 10**6), st.floats(allow_nan=False, allow_infinity=False, width=32))
VALUE = st.one_of(NUMBER, NUMBER.map(str), st.sampled_from(["NaN", " 7 ", "+3", "7.9", "x", "", True, None]))
HORA = st.one_of(st.sampled_from(["20250601120000.000", " 20250601120000\r\n", "2025060112",
                                  "20250230120000", "20251301000000", 20250601120000, None, ""]),
                 st.text(alphabet="0123456789 .", min_size=0, max_size=18))


def body(parts):
    obj = {k: v for k, v in parts.items() if v != "<missing>"}
    text = json.dumps(obj)
    return text.replace('"NaN"', "NaN") if parts.get("_bare") else text


@settings(max_examples=5, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(st.lists(st.fixed_dictionaries({
    "id_ruta": st.one_of(VALUE, st.just("<missing>")), "lat": st.one_of(VALUE, st.just("<missing>")),
    "lon": VALUE, "hora": st.one_of(HORA, st.just("<missing>"))}), min_size=20, max_size=60))
def test_random_tracker_bodies_follow_the_rules(spark, parts):
    bodies = [body(p) + ("\x1a" if i % 2 else "") for i, p in enumerate(parts)]
    schema = "seq bigint, received_at timestamp, metodo string, endpoint string, id_objetivo bigint, cuerpo string"
    log = spark.createDataFrame([(i + 1, T0, "POST", RQ.GPS_PING, None, b) for i, b in enumerate(bodies)],
                                schema)
    got = {r["seq"]: r for r in RQ.gps_messages(log).collect()}
    for i, b in enumerate(bodies):
        ok, rid, lat, lon, hora = M.gps({"cuerpo": b})
        g = got[i + 1]
        assert g["valido"] == ok, b
        if ok:
            assert g["id_ruta"] == rid and g["hora"].replace(tzinfo=UTC) == hora, b
            for a, w in ((g["lat"], lat), (g["lon"], lon)):
                assert (a != a and w != w) or abs(a - w) <= 1e-6 * max(1.0, abs(w)), b
