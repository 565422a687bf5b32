"""Request-log jobs checked against row-by-row models (tests/request_models.py)."""

import datetime as dt
import os

import pytest

from flotaspark import jobs
from flotaspark.plans import route_changes as RC
from tests import request_models as M
from tests.conftest import DATA_ROOT, sf_dir

FOLDERS = [sf_dir("0.01"), os.path.join(DATA_ROOT, "odd")]
IDS = ["sf0.01", "odd"]


def utc(ts):
    if ts is None:
        return None
    return ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts.astimezone(dt.timezone.utc)


def same_float(a, b):
    if a is None or b is None:
        return a is b
    if a != a and b != b:
        return True
    return abs(a - b) < 1e-9


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_gps_parsing_matches_model(spark, folder):
    got = {r["seq"]: r for r in jobs.ingest_gps_pings(spark, folder).collect()}
    msgs = M.log(folder, ["/api/registrar_ubicacion_gps"])
    assert set(got) == {m["seq"] for m in msgs}
    for m in msgs:
        if M.either_way(m["cuerpo"]):
            continue
        ok, rid, lat, lon, hora = M.gps(m)
        g = got[m["seq"]]
        assert g["valido"] == ok, (m, g)
        if ok:
            assert g["id_ruta"] == rid and same_float(g["lat"], lat) and same_float(g["lon"], lon)
            assert utc(g["hora"]) == hora and utc(g["registrado_en"]) == utc(m["received_at"])


def test_ingest_rerun_adds_nothing(spark):
    folder = sf_dir("0.001")
    first = jobs.ingest_gps_pings(spark, folder)
    valid = first.where("valido").count()
    out = jobs._stable_dir(spark, "ingest_gps_pings", folder)
    stored = spark.read.parquet(f"{out}/ubicaciones_ruta")
    assert stored.count() == valid
    jobs.ingest_gps_pings(spark, folder).count()
    again = spark.read.parquet(f"{out}/ubicaciones_ruta")
    assert again.count() == valid
    assert again.select("seq").distinct().count() == valid
    assert spark.read.parquet(f"{out}/cuarentena").select("seq").distinct().count() == \
        first.where("not valido").count()


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_route_validation_matches_model(spark, folder):
    got = {r["seq"]: r for r in jobs.validate_route_requests(spark, folder).collect()}
    reqs = M.route_forms(folder)
    assert set(got) == {r["seq"] for r in reqs}
    for r in reqs:
        if M.either_way(r["cuerpo"]):
            continue
        ok, p, veh, dest, lat, lon, day = M.route_request(r, None)
        g = got[r["seq"]]
        assert g["valida"] == ok, (r, g)
        if ok:
            assert (g["id_persona"], g["id_vehiculo"], g["destino"], g["fecha"]) == (p, veh, dest, day)
            assert same_float(g["destino_lat"], lat) and same_float(g["destino_lon"], lon)
            assert g["aviso_fecha_pasada"] == (day < M.lima_date(utc(r["received_at"])))


def _bookings(folder):
    fecha = {r["id"]: r["fecha"] for r in M.load(folder, "rutas_programadas")}
    return [(a["id_ruta"], a["id_persona"], a["id_vehiculo"], fecha[a["id_ruta"]])
            for a in M.load(folder, "asignacion_ruta_conductor") if a["id_ruta"] in fecha]


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_schedule_routes_equals_one_by_one(spark, folder):
    got = {r["seq"]: r for r in jobs.schedule_routes(spark, folder).collect()}
    booked = {(p, f) for _, p, _, f in _bookings(folder)}
    max_id = max(r["id"] for r in M.load(folder, "rutas_programadas"))
    for r in M.log(folder, ["/api/asignar_ruta"]):
        if M.either_way(r["cuerpo"]):
            continue
        ok, p, veh, _, _, _, day = M.route_request(r, None)
        accept = ok and (p, day) not in booked
        if accept:
            booked.add((p, day))
        g = got[r["seq"]]
        assert g["aceptada"] == accept, (r, g)
        if accept:
            assert (g["id_persona"], g["id_vehiculo"], g["fecha"]) == (p, veh, day)
            assert g["id_ruta"] > max_id
    ids = [g["id_ruta"] for g in got.values() if g["aceptada"]]
    assert len(ids) == len(set(ids))


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_schedule_conflicts_matches_model(spark, folder):
    got = {r["seq"]: r for r in jobs.schedule_conflicts(spark, folder).collect()}
    book = _bookings(folder)
    for r in M.route_forms(folder):
        if M.either_way(r["cuerpo"]):
            continue
        ok, p, veh, _, _, _, day = M.route_request(r, None)
        if not ok:
            assert r["seq"] not in got
            continue
        own = r["id_objetivo"] if r["endpoint"] != "/api/asignar_ruta" else None
        cp = any(b[1] == p and b[3] == day and b[0] != own for b in book)
        cv = any(b[2] == veh and b[3] == day and b[0] != own for b in book)
        g = got[r["seq"]]
        assert (g["conflicto_conductor"], g["conflicto_vehiculo"]) == (cp, cv), (r, g)


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_edit_routes_vehicle_flags_equal_one_by_one(spark, folder):
    got = {r["id"]: r["estado"] for r in jobs.edit_routes(spark, folder).collect()}
    current = {a["id_ruta"]: a["id_vehiculo"] for a in M.load(folder, "asignacion_ruta_conductor")}
    flags = {}
    for r in M.log(folder, ["/api/ruta/<int:id_ruta>"], "PUT"):
        if M.either_way(r["cuerpo"]):
            continue
        ok, _, veh, _, _, _, _ = M.route_request(r, None)
        if not ok:
            continue
        route = r["id_objetivo"]
        if route in current:
            flags[current[route]] = True
            current[route] = veh
        flags[veh] = False
    stored = {v["id"] for v in M.load(folder, "vehiculos")}
    assert got == {k: v for k, v in flags.items() if k in stored}


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_dispatch_equals_one_by_one(spark, folder):
    got = {r["id_ruta"]: r["estado_envio"] for r in jobs.dispatch_routes(spark, folder).collect()}
    status = {a["id_ruta"]: a["estado_envio"] for a in M.load(folder, "asignacion_ruta_conductor")}
    for r in M.log(folder, ["/api/marcar_ruta_activa"]):
        d = M.obj(r["cuerpo"])
        rid = M.whole_number(d.get("id_ruta")) if d is not None else None
        if not rid:
            continue
        for k, v in status.items():
            if v == "vehiculo_iniciar":
                status[k] = None
        if rid in status:
            status[rid] = "vehiculo_iniciar"
    assert got == status
    assert sum(1 for v in got.values() if v == "vehiculo_iniciar") <= 1


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_record_arrivals_equals_one_by_one(spark, folder):
    got = {r["id_ruta"]: r for r in jobs.record_arrivals(spark, folder).collect()}
    routes = {r["id"] for r in M.load(folder, "rutas_programadas")}
    assigned = {a["id_ruta"] for a in M.load(folder, "asignacion_ruta_conductor")}
    want = {}
    for r in M.log(folder, ["/api/finalizar_ruta"]):
        d = M.obj(r["cuerpo"])
        rid = M.whole_number(d.get("id_ruta")) if d is not None else None
        if rid in routes:
            want[rid] = utc(r["received_at"])
    assert set(got) == set(want)
    for rid, at in want.items():
        assert utc(got[rid]["hora_llegada"]) == at
        assert got[rid]["estado_envio"] == ("Finalizada" if rid in assigned else None)


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_replace_role_permissions_equals_one_by_one(spark, folder):
    got = [tuple(r) for r in jobs.replace_role_permissions(spark, folder).collect()]
    grants = [tuple(g.values()) for g in M.load(folder, "permisos_roles")]
    for r in M.log(folder, ["/api/guardar-permisos-rol"]):
        d = M.obj(r["cuerpo"])
        if d is None:
            continue
        rol = M.int_or_digits(d.get("id_rol"))
        items = d.get("permisos", [])
        if not rol or not isinstance(items, list):
            continue
        grants = [g for g in grants if g[0] != rol]
        for it in items:
            if it.get("tipo") == "modulo":
                grants.append((rol, it.get("id"), None, None, True))
            elif it.get("tipo") == "opcion":
                grants.append((rol, None, it.get("id"), None, True))
    def key(g):
        return tuple((x is None, x if x is not None else 0) for x in g)
    assert sorted(got, key=key) == sorted(grants, key=key)


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_departed_routes_are_neither_edited_nor_deleted(spark, folder):
    t = jobs._tables(spark, folder)
    change = RC.protected_route_changes(t.solicitudes, t.rutas_programadas,
                                        t.asignacion_ruta_conductor, t.vehiculos)
    got = {r["seq"]: (r["accion"], r["id_ruta"], r["resultado"]) for r in change.report.collect()}
    routes = {r["id"]: r["hora_salida"] is not None for r in M.load(folder, "rutas_programadas")}
    holds = {a["id_ruta"]: a["id_vehiculo"] for a in M.load(folder, "asignacion_ruta_conductor")}
    flags = {v["id"]: v["estado"] for v in M.load(folder, "vehiculos")}
    stored, want = set(flags), {}
    for r in M.log(folder, {"/api/ruta/<int:id_ruta>", "/api/registrar_origen_gps"}):
        if r["endpoint"] == "/api/registrar_origen_gps":
            ok, rid, *_ = M.gps(r)
            if ok and rid in routes:
                routes[rid] = True
            continue
        rid, edit = r["id_objetivo"], r["metodo"] == "PUT"
        form = M.route_request(r, None)
        if edit and not form[0]:
            result = "invalida"
        elif rid not in routes:
            result = "desconocida"
        elif routes[rid]:
            result = "bloqueada"
        else:
            result = "aplicada"
            if rid in holds:
                flags[holds[rid]] = True
            if edit:
                flags[form[2]] = False
                if rid in holds:
                    holds[rid] = form[2]
            else:
                del routes[rid]
                holds.pop(rid, None)
        want[r["seq"]] = ("editar" if edit else "eliminar", rid, result)
    assert got == want
    assert {"aplicada", "bloqueada"} <= {w[2] for w in want.values()} or "odd" in folder
    assert {r["id"] for r in change.tables["rutas_programadas"].collect()} == set(routes)
    assert {r["id_ruta"]: r["id_vehiculo"]
            for r in change.tables["asignacion_ruta_conductor"].collect()} == holds
    assert {r["id"]: r["estado"] for r in change.tables["vehiculos"].collect()} == {
        k: v for k, v in flags.items() if k in stored}
