"""The whole-log replay equals handling every logged request one by one."""

import datetime as dt
import os

import pytest

from flotaspark import jobs
from tests import request_models as M
from tests.conftest import DATA_ROOT, norm, sf_dir

UTC = dt.timezone.utc
FOLDERS = [sf_dir("0.01"), os.path.join(DATA_ROOT, "odd")]


def utc(ts):
    return None if ts is None else ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC)


def geocode(places, lat, lon):
    near = [p for p in places if abs(p["lat"] - lat) <= 0.01 and abs(p["lon"] - lon) <= 0.01]
    near.sort(key=lambda p: ((p["lat"] - lat) ** 2 + (p["lon"] - lon) ** 2, p["place_id"]))
    return near[0]["display_name"] if near else f"Lat: {lat!r}, Lon: {lon!r}"


def model(folder):
    routes = {r["id"]: dict(r) for r in M.load(folder, "rutas_programadas")}
    arc = {a["id_ruta"]: dict(a) for a in M.load(folder, "asignacion_ruta_conductor")}
    cars = {v["id"]: dict(v) for v in M.load(folder, "vehiculos")}
    people = {p["id"]: dict(p) for p in M.load(folder, "personas")}
    logins = {u["id"]: dict(u) for u in M.load(folder, "usuarios")}
    grants = [tuple(g.values()) for g in M.load(folder, "permisos_roles")]
    places = M.load(folder, "direcciones")
    stored_pings = M.load(folder, "ubicaciones_ruta")
    top_r = max([0, *routes, *arc, *(p["id_ruta"] or 0 for p in stored_pings)])
    top_v, top_p, top_l = max(cars), max(people), max(logins)
    pings = len(stored_pings)
    seen = {}
    for r in M.load(folder, "solicitudes"):
        seen.setdefault(r["seq"], r)
    for seq in sorted(seen):
        r = seen[seq]
        ep, method, target, at = r["endpoint"], r["metodo"], r["id_objetivo"], utc(r["received_at"])
        if ep == "/api/asignar_ruta":
            ok, p, v, dest, lat, lon, day = M.route_request(r, None)
            if not ok or any(a["id_persona"] == p and rid in routes and routes[rid]["fecha"] == day
                             for rid, a in arc.items()):
                continue
            rid = top_r + seq
            routes[rid] = dict(id=rid, origen=None, origen_lat=None, origen_lon=None, destino=dest,
                               destino_lat=lat, destino_lon=lon, fecha=day, hora_salida=None,
                               hora_llegada=None, creado_en=at)
            arc[rid] = dict(id_ruta=rid, id_persona=p, id_vehiculo=v, estado="Activa",
                            estado_envio=None, asignado_en=at)
            if v in cars:
                cars[v]["estado"] = False
        elif ep == "/api/ruta/<int:id_ruta>" and method == "DELETE":
            if target in arc:
                v = arc.pop(target)["id_vehiculo"]
                if v in cars:
                    cars[v]["estado"] = True
            routes.pop(target, None)
        elif ep == "/api/ruta/<int:id_ruta>":
            ok, p, v, dest, lat, lon, day = M.route_request(r, None)
            if not ok:
                continue
            if target in routes:
                routes[target].update(destino=dest, destino_lat=lat, destino_lon=lon, fecha=day)
            if target in arc:
                old = arc[target]["id_vehiculo"]
                if old in cars:
                    cars[old]["estado"] = True
                arc[target].update(id_persona=p, id_vehiculo=v)
            if v in cars:
                cars[v]["estado"] = False
        elif ep in ("/api/marcar_ruta_activa", "/api/finalizar_ruta"):
            d = M.obj(r["cuerpo"])
            rid = M.whole_number(d.get("id_ruta")) if d is not None else None
            if not rid:
                continue
            if ep == "/api/marcar_ruta_activa":
                for a in arc.values():
                    if a["estado_envio"] == "vehiculo_iniciar":
                        a["estado_envio"] = None
                if rid in arc:
                    arc[rid]["estado_envio"] = "vehiculo_iniciar"
            else:
                if rid in routes:
                    routes[rid]["hora_llegada"] = at
                if rid in routes and rid in arc:
                    arc[rid]["estado_envio"] = "Finalizada"
        elif ep == "/api/registrar_origen_gps":
            ok, rid, lat, lon, hora = M.gps(r)
            if not ok:
                continue
            if rid in routes:
                routes[rid].update(origen=geocode(places, lat, lon), origen_lat=lat, origen_lon=lon,
                                   hora_salida=hora)
            if rid in routes and rid in arc:
                arc[rid]["estado_envio"] = "vehiculo_iniciado"
        elif ep == "/api/registrar_ubicacion_gps":
            pings += M.gps(r)[0]
        elif ep == "/api/vehiculo/registrar" or (ep == "/api/vehiculo/<int:id_vehiculo>" and method == "PUT"):
            ok, placa, modelo, marca, anio, estado, img, _ = M.vehicle_request(r)
            if not ok:
                continue
            path = f"static/img/vehiculos/{img}" if img else None
            if ep == "/api/vehiculo/registrar":
                cars[top_v + seq] = dict(id=top_v + seq, placa=placa, modelo=modelo, marca=marca,
                                         anio=anio, estado=True, imagen=path)
            elif target in cars:
                cars[target].update(placa=placa, modelo=modelo, marca=marca, anio=anio, estado=estado)
                if path:
                    cars[target]["imagen"] = path
        elif ep == "/api/vehiculo/<int:id_vehiculo>" and method == "DELETE":
            cars.pop(target, None)
        elif (ep, method) in (("/api/usuarios", "POST"), ("/api/usuarios/<int:id_usuario>", "PUT"),
                              ("/usuarios/<int:id_usuario>/estado", "PUT")):
            ok, nombre, apellido, dni, rol, estado, _ = M.user_request(r)
            if not ok:
                continue
            if ep == "/api/usuarios":
                people[top_p + seq] = dict(id=top_p + seq, nombre=nombre, apellido=apellido, dni=dni,
                                           id_rol=rol, estado=estado, imagen=None, superusuario=False)
                logins[top_l + seq] = dict(id=top_l + seq, nombre=dni, dni=dni, id_persona=top_p + seq)
                continue
            login = logins.get(target)
            if login is None:
                continue
            person = people.get(login["id_persona"])
            if ep == "/api/usuarios/<int:id_usuario>":
                login["dni"] = dni
                if person:
                    person.update(nombre=nombre, apellido=apellido, dni=dni, id_rol=rol, estado=estado)
            elif person:
                person["estado"] = estado
        elif ep == "/api/usuarios/<int:id_usuario>" and method == "DELETE":
            logins.pop(target, None)
        elif ep == "/api/guardar-permisos-rol":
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
    return dict(rutas_programadas=routes, asignacion_ruta_conductor=arc, vehiculos=cars,
                personas=people, usuarios=logins, permisos_roles=grants, pings=pings)


def rows_of(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=str)


def want_rows(records, columns):
    return sorted((tuple(norm(utc(x) if isinstance(x, dt.datetime) else x) for x in
                         (rec[c] for c in columns)) for rec in records), key=str)


@pytest.mark.parametrize("folder", FOLDERS, ids=["sf0.01", "odd"])
def test_replay_equals_one_by_one(spark, folder):
    change = jobs._replayed(jobs._tables(spark, folder))
    got = change.tables
    want = model(folder)
    for name in ("rutas_programadas", "asignacion_ruta_conductor", "vehiculos", "personas", "usuarios"):
        df = got[name]
        assert rows_of(df) == want_rows(want[name].values(), df.columns), name
    assert rows_of(got["permisos_roles"]) == sorted((tuple(norm(x) for x in g)
                                                     for g in want["permisos_roles"]), key=str)
    assert got["ubicaciones_ruta"].count() == want["pings"]


@pytest.mark.parametrize("folder", FOLDERS, ids=["sf0.01", "odd"])
def test_live_board_shows_published_routes_and_pings(spark, folder):
    want = model(folder)
    last = {}
    pings = [(p["registrado_en"], 0, p["seq"], p["id_ruta"], p["lat"], p["lon"])
             for p in M.load(folder, "ubicaciones_ruta")]
    for r in M.log(folder, {"/api/registrar_ubicacion_gps"}):
        ok, rid, lat, lon, _ = M.gps(r)
        if ok:
            pings.append((r["received_at"], 1, r["seq"], rid, lat, lon))
    for at, new, seq, rid, lat, lon in pings:
        key = (at is not None, utc(at) or 0, new, seq)
        if rid not in last or key > last[rid][0]:
            last[rid] = (key, lat, lon)
    records = []
    for rid, route in want["rutas_programadas"].items():
        a = want["asignacion_ruta_conductor"].get(rid, {})
        _, lat, lon = last.get(rid, (None, None, None))
        records.append({"id_ruta": rid, "ultima_lat": lat, "ultima_lon": lon, **{
            c: route[c] for c in ("fecha", "hora_salida", "hora_llegada")}, **{
            c: a.get(c) for c in ("id_persona", "id_vehiculo", "estado_envio")}})
    df = jobs.live_route_board(spark, folder)
    assert rows_of(df) == want_rows(records, df.columns)


def plan_versions(folder):
    """Every plan of every route, by handling one request after another."""
    plan = ["destino", "destino_lat", "destino_lon", "fecha"]
    arc = {a["id_ruta"]: (a["id_persona"], a["id_vehiculo"]) for a in M.load(folder, "asignacion_ruta_conductor")}
    stored = {r["id"]: r for r in M.load(folder, "rutas_programadas")}
    top = max([0, *stored, *arc, *(p["id_ruta"] or 0 for p in M.load(folder, "ubicaciones_ruta"))])
    versions = {rid: [[None, None, None, None, *(r[c] for c in plan), *arc.get(rid, (None, None))]]
                for rid, r in stored.items()}
    live = set(versions)
    for r in M.log(folder, {"/api/asignar_ruta", "/api/ruta/<int:id_ruta>"}):
        start, rid = [r["seq"], r["received_at"]], r["id_objetivo"]
        if r["metodo"] == "DELETE":
            if rid in live:
                versions[rid][-1][2:4] = start
                live.remove(rid)
            continue
        ok, driver, car, *fields = M.route_request(r, None)
        if not ok:
            continue
        if r["endpoint"] == "/api/asignar_ruta":
            if not any(versions[x][-1][7:9] == [fields[-1], driver] for x in live):
                versions[top + r["seq"]] = [[*start, None, None, *fields, driver, car]]
                live.add(top + r["seq"])
        elif rid in live:
            versions[rid][-1][2:4] = start
            held = (driver, car) if rid in arc or rid > top else (None, None)
            versions[rid].append([*start, None, None, *fields, *held])
    return [(rid, i, *v) for rid, plans in versions.items() for i, v in enumerate(plans, 1)]


@pytest.mark.parametrize("folder", FOLDERS, ids=["sf0.01", "odd"])
def test_plan_versions_equal_one_by_one(spark, folder):
    df = jobs.route_plan_versions(spark, folder)
    columns = ["id_ruta", "version", "desde_seq", "desde", "hasta_seq", "hasta", "destino",
               "destino_lat", "destino_lon", "fecha", "id_persona", "id_vehiculo"]
    assert df.columns == columns
    want = [dict(zip(columns, row)) for row in plan_versions(folder)]
    assert any(row["version"] > 2 for row in want)
    assert rows_of(df) == want_rows(want, columns)
