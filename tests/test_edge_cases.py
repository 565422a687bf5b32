"""Hand-built edge cases. All rows here are made up for the tests."""

import datetime as dt

import pytest

from flotaspark.operators import people as P
from flotaspark.operators import permissions as A
from flotaspark.operators import routes as R
from flotaspark.operators import telemetry as TM
from flotaspark.operators import vehicles as V
from flotaspark.plans import fleet_changes as FC
from flotaspark.plans import requests as RQ
from flotaspark.plans import route_changes as RC
from flotaspark.functions.timefmt import lima_iso
from flotaspark.streaming import lifecycle as SL

UTC = dt.timezone.utc
LOG = "seq bigint, received_at timestamp, metodo string, endpoint string, id_objetivo bigint, cuerpo string"
T0 = dt.datetime(2025, 6, 20, 12, 0, tzinfo=UTC)


def log(spark, rows):
    """Request-log rows (seq, metodo, endpoint, id_objetivo, cuerpo), one second apart."""
    return spark.createDataFrame(
        [(s, T0 + dt.timedelta(seconds=s), m, e, i, c) for s, m, e, i, c in rows], LOG)


def gps(spark, bodies):
    rows = [(i + 1, "POST", RQ.GPS_PING, None, b) for i, b in enumerate(bodies)]
    return {r["seq"]: r for r in RQ.gps_messages(log(spark, rows)).collect()}


SAMPLE = '{"id_ruta":7,"lat":-6.7714,"lon":-79.8409,"hora":"20250601030000.000"}'


def test_sample_message_with_trailer_is_valid_and_localised(spark):
    got = gps(spark, [SAMPLE + "\x1a"])[1]
    assert got["valido"] and got["id_ruta"] == 7 and got["lat"] == -6.7714
    iso = spark.createDataFrame([(got["hora"],)], "t timestamp").select(lima_iso("t")).first()[0]
    assert iso == "2025-05-31T22:00:00-05:00"


@pytest.mark.parametrize("body", [
    '{"id_ruta":7,"lat":1,"lon":2,"hora":"2025060112"}',
    '{"id_ruta":7,"lat":1,"lon":2,"hora":"20250230120000"}',
    '{"id_ruta":7,"lat":1,"lon":2}',
    '{"id_ruta":7,"lat":1,"lon":2,"hora":20250601120000}',
    '{"id_ruta":7,"lat":1,"lon":2,"ho',
    '{"id_ruta":7,"lon":2,"hora":"20250601120000"}',
    '{"id_ruta":"7.9","lat":1,"lon":2,"hora":"20250601120000"}',
    '{"id_ruta":true,"lat":1,"lon":2,"hora":"20250601120000"}',
    '[1, 2]',
    '',
    None,
])
def test_bad_messages_are_rejected_with_a_reason(spark, body):
    got = gps(spark, [body])[1]
    assert got["valido"] is False and got["motivo"] and got["id_ruta"] is None


def test_id_forms_range_and_duplicates(spark):
    bodies = ['{"id_ruta":"7","lat":999,"lon":2,"hora":" 20250601120000.000\\r\\n"}',
              '{"id_ruta":7.9,"lat":"1.5","lon":-2,"hora":"20250601120000"}',
              '{"id_ruta":" +7 ","lat":NaN,"lon":2,"hora":"20250601120000"}']
    got = gps(spark, bodies)
    assert [got[i]["id_ruta"] for i in (1, 2, 3)] == [7, 7, 7]
    assert got[1]["lat"] == 999.0 and got[2]["lat"] == 1.5 and got[3]["lat"] != got[3]["lat"]
    # The same logged row twice counts once.
    twice = log(spark, [(1, "POST", RQ.GPS_PING, None, SAMPLE)] * 2)
    assert RQ.gps_messages(twice).count() == 1


def test_route_ids_are_whole_numbers_or_digit_text(spark):
    bodies = ['{"id_ruta":7.0}', '{"id_ruta":7e0}', '{"id_ruta":" 7 "}', '{"id_ruta":7.5}',
              '{"id_ruta":"7.0"}', '{"id_ruta":0.0}', '{"id_ruta":1e30}', '{"id_ruta":true}', "{}"]
    rows = log(spark, [(i, "POST", RQ.DISPATCH, None, b) for i, b in enumerate(bodies)])
    got = {r["seq"]: r["id_ruta"] for r in RQ.route_id_requests(rows, RQ.DISPATCH).collect()}
    assert got == {0: 7, 1: 7, 2: 7} | dict.fromkeys(range(3, 9))
    events = {r["seq"]: r["id_ruta"] for r in SL.lifecycle_events(rows).collect()}
    assert events == got


def test_user_status_must_be_text_when_present(spark):
    form = '{"nombre":"Ana","apellido":"P","dni":"1","rol_id":"2"%s}'
    bodies = [form % "", form % ',"estado":null', form % ',"estado":true', form % ',"estado":"Activo"']
    rows = log(spark, [(i, "POST", RQ.USER_CREATE, None, b) for i, b in enumerate(bodies)]
               + [(9, "PUT", RQ.USER_STATUS, 1, '{"estado":null}')])
    got = {r["seq"]: (r["valida"], r["estado"]) for r in RQ.validate_user_requests(rows).collect()}
    assert got == {0: (True, True), 1: (False, None), 2: (False, None), 3: (True, True),
                   9: (False, None)}


def test_route_deletions_are_no_forms(spark):
    rows = log(spark, [(1, "DELETE", RQ.ROUTE_ITEM, 5, None), (2, "PUT", RQ.ROUTE_ITEM, 5, "{}")])
    assert [r["seq"] for r in RQ.validate_route_requests(rows).collect()] == [2]


def test_null_name_parts(spark):
    people = spark.createDataFrame([(1, "Ana", None, True)],
                                   "id bigint, nombre string, apellido string, estado boolean")
    routes = spark.createDataFrame(
        [(10, None, None, None, "Av. X, Y", 1.0, 2.0, dt.date(2025, 6, 1), None, None, T0)],
        "id bigint, origen string, origen_lat double, origen_lon double, destino string, "
        "destino_lat double, destino_lon double, fecha date, hora_salida timestamp, "
        "hora_llegada timestamp, creado_en timestamp")
    arc = spark.createDataFrame([(10, 1, 5, "Activa", None, T0)],
                                "id_ruta bigint, id_persona bigint, id_vehiculo bigint, estado string, "
                                "estado_envio string, asignado_en timestamp")
    cars = spark.createDataFrame([(5, None, "Van", None, None, True, None)],
                                 "id bigint, placa string, modelo string, marca string, anio int, "
                                 "estado boolean, imagen string")
    board = R.route_board(routes, arc, people, cars).first()
    assert board["conductor"] == "Ana " and board["vehiculo"] == "Van - "
    today = P.active_routes_today(routes, arc, people, "2025-06-01").first()
    assert today["conductor"] is None
    cards = R.route_cards(routes, arc, people, cars).first()
    assert (cards["origen_texto"], cards["salida_texto"], cards["llegada_texto"],
            cards["duracion_texto"], cards["editable"]) == (
        "Por confirmar vía GPS", "Aún no parte el vehículo", "No registrada", "No disponible", True)
    assert R.search_routes(routes, arc, people, cars, "VÍA gps").count() == 1
    assert R.search_routes(routes, arc, people, cars, "via").count() == 0
    assert R.search_routes(routes, arc, people, cars, "%").count() == 0
    label = V.vehicle_options(cars).first()["etiqueta"]
    assert label == "Van - None"


def test_driver_availability_repeats_and_status_groups(spark):
    people = spark.createDataFrame([(1, "Ana", "P", "1", True), (2, "Bo", "Q", "2", True)],
                                   "id bigint, nombre string, apellido string, dni string, estado boolean")
    arc = spark.createDataFrame([(1, 1, "Activa"), (2, 1, "Activa"), (3, 2, "activa")],
                                "id_ruta bigint, id_persona bigint, estado string")
    rows = [(r["id"], r["asignado"]) for r in P.driver_availability(people, arc).collect()]
    assert rows == [(1, True), (1, True), (2, False)]
    cars = spark.createDataFrame([(1, True), (2, False), (3, None)], "id bigint, estado boolean")
    assert V.fleet_count_by_status(cars).count() == 3
    assert tuple(V.fleet_totals(cars).first()) == (1, 1, 2)
    assert tuple(V.fleet_totals(cars.limit(0)).first()) == (0, 0, 0)


def test_module_without_active_options_has_empty_list(spark):
    mods = spark.createDataFrame([(1, "M", True)], "id bigint, nombre string, estado boolean")
    opts = spark.createDataFrame([(5, 1, "o", False), (6, 1, "p", None)],
                                 "id bigint, id_modulo bigint, nombre string, estado boolean")
    assert A.module_tree(mods, opts).first()["opciones"] == []


def test_first_and_last_ping_follow_device_and_arrival_time(spark):
    at = dt.datetime(2025, 6, 1, 10, 0, tzinfo=UTC)
    pings = spark.createDataFrame(
        [(1, 9, 1.0, 1.0, at + dt.timedelta(minutes=5), at + dt.timedelta(minutes=6)),
         (2, 9, 2.0, 2.0, at, at + dt.timedelta(minutes=7))],
        "seq bigint, id_ruta bigint, lat double, lon double, hora timestamp, registrado_en timestamp")
    assert TM.first_ping(pings).first()["lat"] == 2.0
    assert TM.last_ping(pings).first()["lat"] == 2.0
    late = TM.late_ping_routes(pings).first()
    assert (late["seq_llegada"], late["seq_dispositivo"], late["retraso_max_seg"]) == (2, 1, 420)


def _routes_log(spark, rows):
    return log(spark, [(s, m, e, i, c) for s, m, e, i, c in rows])


def form(p, v, coords, fecha="2025-07-01"):
    return (f'{{"conductor": "{p}", "vehiculo": "{v}", "destino": "Av. Uno, Lima", '
            f'"destino_coords": "{coords}", "fecha": "{fecha}"}}')


def test_route_forms_coordinates(spark):
    rows = [(1, "POST", RQ.ROUTE_CREATE, None, form(1, 1, "0,-79.8")),
            (2, "PUT", RQ.ROUTE_ITEM, 5, form(1, 1, "0,-79.8")),
            (3, "POST", RQ.ROUTE_CREATE, None, form(1, 1, "1,2,3")),
            (4, "PUT", RQ.ROUTE_ITEM, 5, form(1, 1, "1,2,3")),
            (5, "POST", RQ.ROUTE_CREATE, None, form(0, 1, "1,2")),
            (6, "POST", RQ.ROUTE_CREATE, None, form(1, 1, " -8.1 , -79.0 ", "01/07/2025"))]
    got = {r["seq"]: r["valida"] for r in RQ.validate_route_requests(_routes_log(spark, rows)).collect()}
    assert got == {1: False, 2: True, 3: False, 4: False, 5: False, 6: False}


def _tables(spark):
    rutas = spark.createDataFrame(
        [(100, None, None, None, "D", 1.0, 1.0, dt.date(2025, 7, 1), None, None, T0)],
        "id bigint, origen string, origen_lat double, origen_lon double, destino string, "
        "destino_lat double, destino_lon double, fecha date, hora_salida timestamp, "
        "hora_llegada timestamp, creado_en timestamp")
    arc = spark.createDataFrame([(100, 7, 1, "Activa", "Finalizada", T0)],
                                "id_ruta bigint, id_persona bigint, id_vehiculo bigint, estado string, "
                                "estado_envio string, asignado_en timestamp")
    cars = spark.createDataFrame([(i, f"P{i}", "m", "b", 2020, False, None) for i in (1, 2, 3)],
                                 "id bigint, placa string, modelo string, marca string, anio int, "
                                 "estado boolean, imagen string")
    return rutas, arc, cars


def test_schedule_same_driver_twice_and_same_vehicle(spark):
    rutas, arc, cars = _tables(spark)
    rows = [(1, "POST", RQ.ROUTE_CREATE, None, form(8, 2, "1,2")),
            (2, "POST", RQ.ROUTE_CREATE, None, form(8, 3, "1,2")),
            (3, "POST", RQ.ROUTE_CREATE, None, form(9, 2, "1,2")),
            (4, "POST", RQ.ROUTE_CREATE, None, form(7, 2, "1,2"))]
    out = RC.schedule_routes(_routes_log(spark, rows), rutas, arc, cars)
    got = {r["seq"]: r["aceptada"] for r in out.report.collect()}
    assert got == {1: True, 2: False, 3: True, 4: False}
    ids = [r["id_ruta"] for r in out.report.collect() if r["aceptada"]]
    assert all(i > 100 for i in ids)


def test_edit_chain_frees_old_vehicles(spark):
    rutas, arc, cars = _tables(spark)
    rows = [(1, "PUT", RQ.ROUTE_ITEM, 100, form(7, 2, "1,2")),
            (2, "PUT", RQ.ROUTE_ITEM, 100, form(7, 3, "1,2"))]
    out = RC.edit_routes(_routes_log(spark, rows), rutas, arc, cars)
    assert dict((r["id"], r["estado"]) for r in out.report.collect()) == {1: True, 2: True, 3: False}


def test_own_route_is_no_conflict(spark):
    rutas, arc, _ = _tables(spark)
    rows = [(1, "PUT", RQ.ROUTE_ITEM, 100, form(7, 1, "1,2")),
            (2, "POST", RQ.ROUTE_CREATE, None, form(7, 1, "1,2"))]
    got = {r["seq"]: (r["conflicto_conductor"], r["conflicto_vehiculo"])
           for r in RC.schedule_conflicts(_routes_log(spark, rows), rutas, arc).collect()}
    assert got == {1: (False, False), 2: (True, True)}


def test_dispatch_slot(spark):
    arc = spark.createDataFrame([(1, "Finalizada"), (2, None), (3, "vehiculo_iniciar")],
                                "id_ruta bigint, estado_envio string")
    rows = [(1, "POST", RQ.DISPATCH, None, '{"id_ruta": 1}'),
            (2, "POST", RQ.DISPATCH, None, '{"id_ruta": "2"}'),
            (3, "POST", RQ.DISPATCH, None, '{"id_ruta": 0}')]
    got = dict(RC.dispatch_routes(log(spark, rows), arc).report.collect())
    assert got == {1: None, 2: "vehiculo_iniciar", 3: None}


def test_vehicle_image_survives_a_later_edit(spark):
    _, _, cars = _tables(spark)
    body = '{{"placa": "X", "modelo": "m", "marca": "b", "anio": "2001", "estado": "TRUE"{img}}}'
    rows = [(1, "PUT", RQ.VEHICLE_ITEM, 1, body.format(img=', "imagen": "a.b.JPG"')),
            (2, "PUT", RQ.VEHICLE_ITEM, 1, body.format(img=', "imagen": "png"')),
            (3, "PUT", RQ.VEHICLE_ITEM, 2, body.format(img=', "imagen": "a.webp"'))]
    got = {r["id"]: r for r in FC.update_vehicles(log(spark, rows), cars).report.collect()}
    assert got[1]["imagen"] == "static/img/vehiculos/a.b.JPG" and got[1]["estado"] is True
    assert got[2]["imagen"] is None


def test_grant_saves_and_upserts(spark):
    grants = spark.createDataFrame([(1, 3, None, None, True), (2, 3, None, None, True)],
                                   "id_rol bigint, id_modulo bigint, id_opcion bigint, id_accion bigint, "
                                   "permiso boolean")
    opts = spark.createDataFrame([(5, 3)], "id bigint, id_modulo bigint")
    rows = [(1, "POST", RQ.PERMISSION_SAVE, None, '{"id_rol": 1, "permisos": []}'),
            (2, "POST", RQ.PERMISSION_SAVE, None,
             '{"id_rol": 2, "permisos": [{"tipo": "accion", "id": 9}]}'),
            (3, "POST", RQ.PERMISSION_SAVE, None, '{"id_rol": 4, "permisos": "x"}')]
    assert FC.replace_role_permissions(log(spark, rows), grants).report.count() == 0
    ups = [(1, "POST", RQ.PERMISSION_SAVE, None,
            '{"id_rol": 1, "permisos": [{"tipo": "opcion", "id": 5}, {"tipo": "opcion", "id": 5},'
            ' {"tipo": "modulo", "id": 3}]}')]
    got = sorted((tuple(r) for r in FC.upsert_permissions(log(spark, ups), opts, grants).report.collect()
                  if r["id_rol"] == 1), key=str)
    assert got == sorted([(1, 3, None, None, True), (1, 3, None, None, True), (1, 3, 5, 1, True)],
                         key=str)


def test_probe_wildcards(spark):
    grants = spark.createDataFrame([(1, None, 5, None, False), (1, None, 5, None, True)],
                                   "id_rol bigint, id_modulo bigint, id_opcion bigint, id_accion bigint, "
                                   "permiso boolean")
    probes = spark.createDataFrame([(1, None, 5), (1, 2, 5), (1, None, None), (2, None, None)],
                                   "id_rol bigint, id_modulo bigint, id_opcion bigint")
    got = {(r[0], r[1], r[2]): r[3] for r in A.check_permissions(grants, probes).collect()}
    assert got == {(1, None, 5): True, (1, 2, 5): False, (1, None, None): True, (2, None, None): False}
