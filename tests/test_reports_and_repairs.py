"""Trip history, latency, collisions, availability and repaired faults. All rows are made up."""

import datetime as dt
import math

import pytest

from flotaspark.functions.payloads import BODY, with_fields
from flotaspark.operators import geocode, integrity, telemetry
from flotaspark.plans import fleet_changes, ingest, reports
from flotaspark.plans import requests as RQ
from flotaspark.plans import route_changes as RC
from flotaspark.sources.schemas import SCHEMAS
from flotaspark.sources.tables import SchemaMismatch, check_table
from tests.test_edge_cases import SAMPLE, T0, log

PING = "seq long, id_ruta long, lat double, lon double, hora timestamp"


def test_trip_history(spark):
    day = dt.timedelta(days=1)
    rows = [(5, 1, 0.0, 0.0, T0), (3, 1, 0.0, 1.0, T0), (9, 1, 0.0, 1.0, T0 + 3 * day),
            (7, 1, 999.0, 1.0, T0 + day), (8, 1, math.nan, 1.0, T0 + day), (1, 2, 1.0, 1.0, T0)]
    got = {r.seq: (r.orden, r.salto_seg, r.metros and round(r.metros)) for r in
           telemetry.route_trip_history(spark.createDataFrame(rows, PING)).collect()}
    assert got == {3: (1, None, None), 5: (2, 0, 111195), 7: (3, 86400, None), 8: (4, 0, None),
                   9: (5, 172800, None), 1: (1, None, None)}


def test_identity_collisions(spark):
    people = spark.createDataFrame([(2, "1234567"), (1, " 01234567 "), (3, "x"), (4, None), (5, " ")],
                                   "id long, dni string")
    cars = spark.createDataFrame([(1, "AB1-234"), (2, "ab1 234"), (3, "AB1-234"), (4, "- "), (5, "-")],
                                 "id long, placa string")
    got = {tuple(r)[:3] + (tuple(r.ids), r.escrituras)
           for r in integrity.identity_collisions(people, cars).collect()}
    assert got == {("dni", "01234567", 2, (1, 2), 2), ("placa", "AB1234", 3, (1, 2, 3), 2)}


def test_dispatch_latency(spark):
    rows = [(1, "POST", RQ.DISPATCH, None, '{"id_ruta": 7}'), (2, "POST", RQ.GPS_ORIGIN, None, SAMPLE),
            (3, "POST", RQ.FINISH, None, '{"id_ruta": 7}'), (3, "POST", RQ.FINISH, None, '{"id_ruta": 7}'),
            (4, "POST", RQ.FINISH, None, '{"id_ruta": 8}'), (5, "POST", RQ.DISPATCH, None, '{"id_ruta": 8}')]
    got = {r.id_ruta: r for r in reports.dispatch_latency(log(spark, rows)).collect()}
    start = dt.datetime(2025, 6, 1, 3, tzinfo=dt.timezone.utc)
    assert got[7].espera_seg == (start - T0).total_seconds() - 1
    assert got[7].viaje_seg == (T0 - start).total_seconds() + 3
    assert got[8].espera_seg is None and got[8].viaje_seg is None and got[8].llegada_en is not None


def table(spark, name, rows):
    """Rows given as dicts, other columns NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def test_reconciled_vehicles_need_no_second_run(spark):
    cars = table(spark, "vehiculos", [{"id": i, "estado": s} for i, s in
                                      [(1, True), (2, False), (3, None), (4, False)]])
    routes = table(spark, "rutas_programadas", [{"id": i} for i in (1, 2, 3)])
    assigned = table(spark, "asignacion_ruta_conductor", [
        {"id_ruta": 1, "id_vehiculo": 1}, {"id_ruta": 2, "id_vehiculo": 1},
        {"id_ruta": 3, "id_vehiculo": 2, "estado_envio": "Finalizada"}, {"id_ruta": 9, "id_vehiculo": 4}])
    change = fleet_changes.reconcile_vehicle_status(cars, routes, assigned)
    assert {tuple(r) for r in change.report.collect()} == {
        (1, True, False, 2), (2, False, True, 0), (3, None, True, 0), (4, False, True, 0)}
    again = fleet_changes.reconcile_vehicle_status(change.tables["vehiculos"], routes, assigned)
    assert again.report.count() == 0


def test_assignments_without_a_route_keep_their_status(spark):
    assigned = table(spark, "asignacion_ruta_conductor", [{"id_ruta": 7}, {"id_ruta": 8}])
    routes = table(spark, "rutas_programadas", [{"id": 8}])
    finish = log(spark, [(i, "POST", RQ.FINISH, None, f'{{"id_ruta": {i}}}') for i in (7, 8)])
    change = RC.record_arrivals(finish, routes, assigned)
    new = {r.id_ruta: r.estado_envio for r in change.tables["asignacion_ruta_conductor"].collect()}
    assert new == {7: None, 8: "Finalizada"}


def test_ingestion_survives_a_first_log_without_rejects_or_pings(spark, tmp_path):
    for first, second in ((SAMPLE, "{"), ("{", SAMPLE)):
        out = tmp_path / str(len(first))
        for seq, body in ((1, first), (2, second)):
            rows = log(spark, [(seq, "POST", RQ.GPS_PING, None, body)])
            ingest.ingest_gps_pings(spark, rows, f"{out}/pings", f"{out}/rejects").collect()
        assert spark.read.parquet(f"{out}/pings").count() == 1
        assert spark.read.parquet(f"{out}/rejects").count() == 1


@pytest.mark.parametrize("body, lat, note", [
    ('{"lat": 1.5, "nota": "a: NaN, b"}', "1.5", "a: NaN, b"),
    ('{"lat": NaN, "nota": "a: NaN, \\\\\\"b"}', "NaN", 'a: NaN, \\"b'),
    ('{"lat":-Infinity}', "-Infinity", None),
    ('{"nota": "' + "x: y, " * 20_000 + '", "lat": NaN}', "NaN", "x: y, " * 20_000),
])
def test_bare_numbers_are_repaired_outside_text_only(spark, body, lat, note):
    df = spark.createDataFrame([(body,)], "cuerpo string")
    row = with_fields(df, "cuerpo", ["lat", "nota"], []).drop(BODY).first()
    assert row["_s_lat"] == lat and row["_s_nota"] == note


def test_files_of_different_types_are_refused(spark, tmp_path):
    path = f"{tmp_path}/roles.parquet"
    spark.createDataFrame([(1, "a", True)], SCHEMAS["roles"]).write.parquet(path)
    assert check_table(spark, str(tmp_path), "roles")
    spark.createDataFrame([("x", "a", True)], "id string, nombre string, estado boolean").write.mode(
        "append").parquet(path)
    with pytest.raises(SchemaMismatch):
        check_table(spark, str(tmp_path), "roles")


def test_places_of_any_coordinate(spark):
    places = spark.createDataFrame([(1, 3e15, 0.0, "far"), (2, -0.004, -0.004, "near")],
                                   "place_id long, lat double, lon double, display_name string")
    points = spark.createDataFrame([(3e15, 0.0), (0.001, 0.001), (math.nan, 0.0), (math.inf, 0.0)],
                                   "lat double, lon double")
    got = {r.display_name for r in geocode.nearest_places(points, places).collect()}
    assert got == {"far", "near"}
