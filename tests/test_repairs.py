"""Repaired tables and vehicle hours equal plain Python models, and need no second run."""

import datetime as dt
import math
import os

import pytest

from flotaspark import jobs
from flotaspark.operators.vehicles import vehicle_utilization
from flotaspark.plans import repairs
from tests import request_models as M
from tests.conftest import DATA_ROOT, sf_dir
from tests.test_reports_and_repairs import table

FOLDERS = [sf_dir("0.01"), os.path.join(DATA_ROOT, "odd")]
IDS = ["sf0.01", "odd"]
UTC = dt.timezone.utc


def fault(p):
    lat, lon = p["lat"], p["lon"]
    if not (-90 <= lat <= 90 and -180 <= lon <= 180) or lat == lon == 0:
        return "posicion"
    delay = p["registrado_en"] - p["hora"]
    return None if dt.timedelta(minutes=-5) <= delay <= dt.timedelta(days=30) else "reloj"


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_clean_pings_equal_model(spark, folder):
    got = {r.seq: r.motivo for r in jobs.clean_ping_history(spark, folder).collect()}
    pings = M.load(folder, "ubicaciones_ruta")
    want, seen = {}, set()
    for p in sorted(pings, key=lambda p: (p["registrado_en"], p["seq"])):
        want[p["seq"]] = fault(p)
        key = (p["id_ruta"], p["lat"], p["lon"], p["hora"])
        if want[p["seq"]] is None and key in seen:
            want[p["seq"]] = "repetido"
        seen |= {key} if want[p["seq"]] is None else set()
    assert got == want
    clean = repairs.clean_ping_history(jobs._tables(spark, folder).ubicaciones_ruta)
    again = repairs.clean_ping_history(clean.tables["ubicaciones_ruta"])
    assert again.rejected.count() == 0 and clean.rejected.count() == sum(map(bool, want.values()))


def metres(lat1, lon1, lat2, lon2):
    a, b = math.radians(lat1), math.radians(lat2)
    h = (math.sin((b - a) / 2) ** 2
         + math.cos(a) * math.cos(b) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_closed_routes_equal_model(spark, folder):
    t = jobs._tables(spark, folder)
    change = repairs.close_arrived_routes(t.rutas_programadas, t.asignacion_ruta_conductor,
                                          t.ubicaciones_ruta, 2000.0)
    got = {r.id_ruta: r for r in change.report.collect()}
    pings = {}
    for p in M.load(folder, "ubicaciones_ruta"):
        if fault(p) is None:
            pings.setdefault(p["id_ruta"], []).append(p)
    routes = {r["id"]: r for r in M.load(folder, "rutas_programadas")
              if r["hora_salida"] is not None and r["hora_llegada"] is None}
    assert set(got) == set(routes)
    closed = set()
    for i, r in routes.items():
        away = [(metres(p["lat"], p["lon"], r["destino_lat"], r["destino_lon"]), p["hora"])
                for p in pings.get(i, []) if p["hora"] >= r["hora_salida"]]
        there = [hora for d, hora in away if d <= 2000]
        assert (got[i].metros_min is None) == (not away)
        assert not away or abs(got[i].metros_min - min(away)[0]) < 1e-3
        found = got[i].hora_llegada and got[i].hora_llegada.replace(tzinfo=UTC)
        assert found == (min(there).astimezone(UTC) if there else None)
        closed |= {i} if there else set()
    new = change.tables["rutas_programadas"].join(t.rutas_programadas.where(
        "hora_llegada IS NULL").select("id"), "id", "left_semi").where("hora_llegada IS NOT NULL")
    assert {r.id for r in new.collect()} == closed
    status = change.tables["asignacion_ruta_conductor"].collect()
    assert all(a.estado_envio == "Finalizada" for a in status if a.id_ruta in closed)


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_no_driver_keeps_two_routes_while_others_are_free(spark, folder):
    t = jobs._tables(spark, folder)
    change = repairs.reassign_double_booked_drivers(
        t.rutas_programadas, t.asignacion_ruta_conductor, t.personas, t.roles)
    routes = {r["id"]: r for r in M.load(folder, "rutas_programadas")}
    role = {r["id"] for r in M.load(folder, "roles") if r["nombre"] == "Conductor"}
    drivers = {p["id"] for p in M.load(folder, "personas") if p["estado"] and p["id_rol"] in role}
    booked, own = {}, {}
    for a in M.load(folder, "asignacion_ruta_conductor"):
        if a["id_ruta"] in routes:
            r = routes[a["id_ruta"]]
            begun = r["hora_salida"] is not None or r["hora_llegada"] is not None
            own.setdefault((a["id_persona"], r["fecha"]), []).append(
                (not begun, a["asignado_en"], a["id_ruta"]))
            booked.setdefault(r["fecha"], set()).add(a["id_persona"])
    want = {i: key for key, found in own.items() for later, _, i in sorted(found)[1:] if later}
    got = {r.id_ruta: r for r in change.report.collect()}
    assert {i: (r.id_persona_anterior, r.fecha) for i, r in got.items()} == want
    given, left = {}, {}
    for r in got.values():
        (given if r.id_persona_nueva else left).setdefault(r.fecha, []).append(r.id_persona_nueva)
    for day, people in given.items():
        assert len(set(people)) == len(people) and set(people) <= drivers - booked[day]
    assert all(len(given.get(day, [])) == len(drivers - booked[day]) for day in left)
    again = repairs.reassign_double_booked_drivers(
        t.rutas_programadas, change.tables["asignacion_ruta_conductor"], t.personas, t.roles)
    assert {r.id_ruta for r in again.report.collect()} == {
        i for i, r in got.items() if r.id_persona_nueva is None}


def test_few_free_drivers(spark):
    day = dt.date(2025, 7, 1)
    at = dt.datetime(2025, 6, 1, tzinfo=UTC)
    routes = table(spark, "rutas_programadas", [{"id": i, "fecha": day} for i in range(1, 7)])
    arc = table(spark, "asignacion_ruta_conductor", [
        {"id_ruta": i, "id_persona": 1 if i < 6 else 2, "asignado_en": at} for i in range(1, 7)])
    people = table(spark, "personas", [{"id": i, "id_rol": 1, "estado": i != 5} for i in range(1, 6)])
    roles = table(spark, "roles", [{"id": 1, "nombre": "Conductor"}])
    report = repairs.reassign_double_booked_drivers(routes, arc, people, roles).report.collect()
    assert {r.id_ruta for r in report} == {2, 3, 4, 5}
    assert sorted(r.id_persona_nueva or 0 for r in report) == [0, 0, 3, 4]


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_vehicle_hours_equal_model(spark, folder):
    got = {(r.id_vehiculo, r.mes): tuple(r)[2:] for r in jobs.vehicle_utilization(spark, folder).collect()}
    cars = {v["id"] for v in M.load(folder, "vehiculos")}
    routes = {r["id"]: r for r in M.load(folder, "rutas_programadas")}
    lima, second = dt.timedelta(hours=5), dt.timedelta(seconds=1)
    parts = {}
    for a in M.load(folder, "asignacion_ruta_conductor"):
        r = routes.get(a["id_ruta"])
        if not r or a["id_vehiculo"] not in cars or not r["hora_salida"] or not r["hora_llegada"]:
            continue
        start, end = (r[c].astimezone(UTC).replace(tzinfo=None) - lima for c in ("hora_salida", "hora_llegada"))
        while start < end:
            month = start.date().replace(day=1)
            after = dt.datetime.combine((month + dt.timedelta(days=32)).replace(day=1), dt.time())
            parts.setdefault((a["id_vehiculo"], month), []).append((start, min(end, after)))
            start = after
    want = {(car, month): (0, 0, 0, 0) for car in cars for _, month in parts}
    for key, trips in parts.items():
        edges = sorted({x for trip in trips for x in trip})
        spans = [(sum(s <= a and b <= e for s, e in trips), b - a) for a, b in zip(edges, edges[1:])]
        road, several = (sum((d for n, d in spans if n >= least), dt.timedelta()) // second
                         for least in (1, 2))
        want[key] = (len(trips), road, several, max(n for n, _ in spans))
    assert got == want


def test_trips_that_touch_do_not_overlap(spark):
    at = dt.datetime(2025, 7, 1, 12, tzinfo=UTC)
    hour = dt.timedelta(hours=1)
    routes = table(spark, "rutas_programadas", [
        {"id": i, "hora_salida": at + a * hour, "hora_llegada": at + b * hour}
        for i, a, b in [(1, 0, 1), (2, 1, 2), (3, 5, 5), (4, 9, 8)]])
    arc = table(spark, "asignacion_ruta_conductor", [{"id_ruta": i, "id_vehiculo": 7} for i in (1, 2, 3, 4)])
    cars = table(spark, "vehiculos", [{"id": 7}, {"id": 8}])
    got = [tuple(r) for r in vehicle_utilization(cars, routes, arc).orderBy("id_vehiculo").collect()]
    assert got == [(7, dt.date(2025, 7, 1), 2, 7200, 0, 1), (8, dt.date(2025, 7, 1), 0, 0, 0, 0)]
