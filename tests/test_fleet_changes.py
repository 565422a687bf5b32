"""Vehicle, user and grant jobs checked against row-by-row models."""

import datetime as dt
import os

import pytest

from flotaspark import jobs
from tests import request_models as M
from tests.conftest import DATA_ROOT, sf_dir

FOLDERS = [sf_dir("0.01"), os.path.join(DATA_ROOT, "odd")]
IDS = ["sf0.01", "odd"]
VEHICLE_ENDPOINTS = ["/api/vehiculo/registrar", "/api/vehiculo/<int:id_vehiculo>"]
USER_ENDPOINTS = ["/api/usuarios", "/api/usuarios/<int:id_usuario>", "/usuarios/<int:id_usuario>/estado"]


def vehicle_log(folder):
    return [r for r in M.log(folder, VEHICLE_ENDPOINTS)
            if r["endpoint"] == "/api/vehiculo/registrar" or r["metodo"] == "PUT"]


def user_log(folder):
    allowed = {("/api/usuarios", "POST"), ("/api/usuarios/<int:id_usuario>", "PUT"),
               ("/usuarios/<int:id_usuario>/estado", "PUT")}
    return [r for r in M.log(folder, USER_ENDPOINTS) if (r["endpoint"], r["metodo"]) in allowed]


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_vehicle_validation_matches_model(spark, folder):
    got = {r["seq"]: r for r in jobs.validate_vehicle_requests(spark, folder).collect()}
    reqs = vehicle_log(folder)
    assert set(got) == {r["seq"] for r in reqs}
    for r in reqs:
        g = got[r["seq"]]
        want = M.vehicle_request(r)
        assert (g["valida"], g["placa"], g["modelo"], g["marca"], g["anio"], g["estado"],
                g["imagen"], g["aviso_anio"]) == want, (r, g)


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_user_validation_matches_model(spark, folder):
    got = {r["seq"]: r for r in jobs.validate_user_requests(spark, folder).collect()}
    reqs = user_log(folder)
    assert set(got) == {r["seq"] for r in reqs}
    for r in reqs:
        g = got[r["seq"]]
        assert (g["valida"], g["nombre"], g["apellido"], g["dni"], g["rol_id"], g["estado"],
                g["aviso"]) == M.user_request(r), (r, g)


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_vehicle_changes_equal_one_by_one(spark, folder):
    stored = {v["id"]: dict(v) for v in M.load(folder, "vehiculos")}
    top = max(stored)
    added, table = {}, {k: dict(v) for k, v in stored.items()}
    touched = set()
    for r in vehicle_log(folder):
        ok, placa, modelo, marca, anio, estado, img, _ = M.vehicle_request(r)
        if not ok:
            continue
        path = f"static/img/vehiculos/{img}" if img else None
        if r["endpoint"] == "/api/vehiculo/registrar":
            added[r["seq"]] = (top + r["seq"], placa, modelo, marca, anio, True, path)
        elif r["id_objetivo"] in table:
            row = table[r["id_objetivo"]]
            row.update(placa=placa, modelo=modelo, marca=marca, anio=anio, estado=estado)
            if path:
                row["imagen"] = path
            touched.add(r["id_objetivo"])
    got_added = {r["seq"]: tuple(r)[1:] for r in jobs.insert_vehicles(spark, folder).collect()}
    assert got_added == added
    got_upd = {r["id"]: r.asDict() for r in jobs.update_vehicles(spark, folder).collect()}
    assert got_upd == {k: table[k] for k in touched}
    deleted = {r["id_objetivo"] for r in M.log(folder, ["/api/vehiculo/<int:id_vehiculo>"], "DELETE")}
    remaining = {r["id"] for r in jobs.delete_vehicles(spark, folder).collect()}
    assert remaining == set(stored) - deleted


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_user_changes_equal_one_by_one(spark, folder):
    people = {p["id"]: dict(p) for p in M.load(folder, "personas")}
    logins = {u["id"]: dict(u) for u in M.load(folder, "usuarios")}
    top = max(people)
    added, edited, status = {}, set(), set()
    for r in user_log(folder):
        ok, nombre, apellido, dni, rol, estado, _ = M.user_request(r)
        if not ok:
            continue
        if r["endpoint"] == "/api/usuarios":
            added[r["seq"]] = (top + r["seq"], nombre, apellido, dni, rol, estado, False)
            continue
        login = logins.get(r["id_objetivo"])
        if login is None or login["id_persona"] not in people:
            continue
        person = people[login["id_persona"]]
        if r["endpoint"] == "/api/usuarios/<int:id_usuario>":
            person.update(nombre=nombre, apellido=apellido, dni=dni, id_rol=rol, estado=estado)
            edited.add(person["id"])
        else:
            status.add(person["id"])
    got = {r["seq"]: tuple(r)[1:] for r in jobs.insert_users(spark, folder).collect()}
    assert got == added
    # Edits alone (status requests applied separately below).
    fresh = {p["id"]: dict(p) for p in M.load(folder, "personas")}
    for r in user_log(folder):
        ok, nombre, apellido, dni, rol, estado, _ = M.user_request(r)
        login = logins.get(r["id_objetivo"])
        if ok and r["endpoint"] == "/api/usuarios/<int:id_usuario>" and login \
                and login["id_persona"] in fresh:
            fresh[login["id_persona"]].update(nombre=nombre, apellido=apellido, dni=dni,
                                              id_rol=rol, estado=estado)
    got_upd = {r["id"]: r.asDict() for r in jobs.update_users(spark, folder).collect()}
    want_upd = {k: {c: fresh[k][c] for c in ("id", "nombre", "apellido", "dni", "id_rol", "estado")}
                for k in edited}
    assert got_upd == want_upd
    flags = {}
    for r in user_log(folder):
        ok, *_, estado, _ = M.user_request(r)
        login = logins.get(r["id_objetivo"])
        if ok and r["endpoint"] == "/usuarios/<int:id_usuario>/estado" and login \
                and login["id_persona"] in people:
            flags[login["id_persona"]] = estado
    assert {r["id"]: r["estado"] for r in jobs.set_user_status(spark, folder).collect()} == flags
    deleted = {r["id_objetivo"] for r in M.log(folder, ["/api/usuarios/<int:id_usuario>"], "DELETE")}
    assert {r["id"] for r in jobs.delete_users(spark, folder).collect()} == set(logins) - deleted


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_upsert_permissions_equals_one_by_one(spark, folder):
    grants = [list(g.values()) for g in M.load(folder, "permisos_roles")]
    module_of = {o["id"]: o["id_modulo"] for o in M.load(folder, "opciones")}
    for r in M.log(folder, ["/api/guardar-permisos-rol"]):
        d = M.obj(r["cuerpo"])
        if d is None:
            continue
        rol = M.int_or_digits(d.get("id_rol"))
        items = d.get("permisos", [])
        if not rol or not isinstance(items, list):
            continue
        for it in items:
            if it.get("tipo") == "modulo":
                key = [rol, it.get("id"), None, None]
            elif it.get("tipo") == "opcion":
                key = [rol, module_of.get(it.get("id")), it.get("id"), 1]
            else:
                continue
            if any(k is None for k in key):
                grants.append(key + [True])
                continue
            hits = [g for g in grants if g[:4] == key]
            for g in hits:
                g[4] = True
            if not hits:
                grants.append(key + [True])
    got = [tuple(r) for r in jobs.upsert_permissions(spark, folder).collect()]

    def key(g):
        return tuple((x is None, x if x is not None else 0) for x in g)
    assert sorted(got, key=key) == sorted((tuple(g) for g in grants), key=key)


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_delete_routes_frees_vehicles(spark, folder):
    arc = {a["id_ruta"]: a["id_vehiculo"] for a in M.load(folder, "asignacion_ruta_conductor")}
    flags = {v["id"]: v["estado"] for v in M.load(folder, "vehiculos")}
    for r in M.log(folder, ["/api/ruta/<int:id_ruta>"], "DELETE"):
        vehicle = arc.pop(r["id_objetivo"], None)
        if vehicle is not None and vehicle in flags:
            flags[vehicle] = True
    assert {r["id"]: r["estado"] for r in jobs.delete_routes(spark, folder).collect()} == flags


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_record_departures_equals_one_by_one(spark, folder):
    routes = {r["id"] for r in M.load(folder, "rutas_programadas")}
    assigned = {a["id_ruta"] for a in M.load(folder, "asignacion_ruta_conductor")}
    places = M.load(folder, "direcciones")
    last = {}
    for r in M.log(folder, ["/api/registrar_origen_gps"]):
        ok, rid, lat, lon, hora = M.gps(r)
        if ok and rid in routes:
            last[rid] = (lat, lon, hora)
    got = {r["id_ruta"]: r for r in jobs.record_departures(spark, folder).collect()}
    assert set(got) == set(last)
    for rid, (lat, lon, hora) in last.items():
        g = got[rid]
        near = [p for p in places if abs(p["lat"] - lat) <= 0.01 and abs(p["lon"] - lon) <= 0.01]
        near.sort(key=lambda p: ((p["lat"] - lat) ** 2 + (p["lon"] - lon) ** 2, p["place_id"]))
        want = near[0]["display_name"] if near else f"Lat: {lat!r}, Lon: {lon!r}"
        assert g["origen"] == want, rid
        assert g["hora_salida"].replace(tzinfo=dt.timezone.utc) == hora
        assert g["estado_envio"] == ("vehiculo_iniciado" if rid in assigned else None)


def test_daily_ingest_counts_match_model(spark, medium):
    got = {(r["endpoint"], r["dia"]): (r["mensajes"], r["aceptados"], r["rechazados"])
           for r in jobs.gps_ingest_daily_counts(spark, medium).collect()}
    want = {}
    for m in M.log(medium, ["/api/registrar_ubicacion_gps", "/api/registrar_origen_gps"]):
        key = (m["endpoint"], M.lima_date(m["received_at"].replace(tzinfo=dt.timezone.utc)))
        n, a, r = want.get(key, (0, 0, 0))
        ok = M.gps(m)[0]
        want[key] = (n + 1, a + ok, r + (not ok))
    assert got == want
