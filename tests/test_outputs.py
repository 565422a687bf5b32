"""Loading, exports, percentiles, publication and page jobs."""

import json
import math
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flotaspark import jobs
from flotaspark.plans import publish as PB
from flotaspark.sources.schemas import FLEET_TABLES, SCHEMAS
from flotaspark.sources.tables import SchemaMismatch, load_fleet_tables
from tests import request_models as M



def test_load_fleet_tables_counts(spark, medium):
    got = {r["tabla"]: (r["filas"], r["columnas"]) for r in jobs.load_fleet_tables(spark, medium).collect()}
    assert set(got) == set(FLEET_TABLES)
    for name in FLEET_TABLES:
        assert got[name] == (pq.ParquetFile(os.path.join(medium, f"{name}.parquet")).metadata.num_rows,
                             len(SCHEMAS[name].fields))


def _copy_with(medium, folder, name, table):
    for other in FLEET_TABLES:
        src = os.path.join(medium, f"{other}.parquet")
        dst = os.path.join(folder, f"{other}.parquet")
        if other != name:
            os.symlink(src, dst)
    if table is not None:
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


@pytest.mark.parametrize("change", ["missing_table", "missing_column", "wrong_type"])
def test_load_fleet_tables_fails_on_bad_schema(spark, medium, change):
    folder = tempfile.mkdtemp(prefix="flotaspark-bad-")
    roles = pq.read_table(os.path.join(medium, "roles.parquet"))
    if change == "missing_table":
        bad = None
    elif change == "missing_column":
        bad = roles.drop(["estado"])
    else:
        bad = roles.set_column(1, "nombre", pa.array(range(roles.num_rows), pa.int64()))
    _copy_with(medium, folder, "roles", bad)
    with pytest.raises(Exception) as err:
        load_fleet_tables(spark, folder).collect()
    if change != "missing_table":
        assert isinstance(err.value, SchemaMismatch)


def test_export_json_round_trip(spark, medium):
    got = jobs.export_json(spark, medium).collect()
    records = {(r["conjunto"], r["id"]): json.loads(r["registro"]) for r in got}
    cars = M.load(medium, "vehiculos")
    assert len([k for k in records if k[0] == "vehiculos"]) == len(cars)
    for car in cars:
        rec = records[("vehiculos", car["id"])]
        assert set(rec) == {"id", "placa", "modelo", "marca", "anio", "estado", "imagen"}
        assert rec == car
    tree = {r["id"]: r for r in jobs.module_tree(spark, medium).collect()}
    for mid, row in tree.items():
        rec = records[("modulos", mid)]
        assert rec["opciones"] == [{"id": o["id"], "nombre": o["nombre"]} for o in row["opciones"]]


def test_delay_percentiles_within_one_percent_rank(spark, medium):
    got = {r["dia"]: r for r in jobs.ping_delay_quantiles(spark, medium).collect()}
    days = {}
    for p in M.load(medium, "ubicaciones_ruta"):
        delay = (p["registrado_en"] - p["hora"]).total_seconds()
        days.setdefault(p["registrado_en"].date(), []).append(delay)
    assert set(got) == set(days)
    for day, delays in days.items():
        delays.sort()
        n = len(delays)
        assert got[day]["pings"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            exact = max(1, math.ceil(q * n))
            value = got[day][col]
            ranks = [i + 1 for i, d in enumerate(delays) if abs(d - value) < 1e-6]
            assert ranks and min(abs(r - exact) for r in ranks) <= max(1, 0.01 * n), (day, col)


def test_publish_switches_only_after_every_table(spark, medium):
    store = tempfile.mkdtemp(prefix="flotaspark-store-")
    cars = jobs._tables(spark, medium).vehiculos
    first = PB.publish_table_set(spark, store, medium, {"vehiculos": cars.limit(5)})
    broken = cars.selectExpr("id", "raise_error('write failed') AS placa")
    with pytest.raises(Exception):
        PB.publish_table_set(spark, store, medium, {"vehiculos": cars, "personas": broken})
    assert PB.current_version(spark, store) == first
    assert PB.PublishedTables(spark, store).vehiculos.count() == 5


def test_version_builds_on_another(spark, medium):
    store = tempfile.mkdtemp(prefix="flotaspark-store-")
    t = jobs._tables(spark, medium)
    first = PB.publish_table_set(spark, store, medium, {"vehiculos": t.vehiculos.limit(3)})
    PB.publish_table_set(spark, store, f"{store}/{first}", {"personas": t.personas.limit(2)})
    live = PB.PublishedTables(spark, store)
    assert (live.vehiculos.count(), live.personas.count()) == (3, 2)
    assert live.path("roles") == os.path.join(medium, "roles.parquet")
    assert PB.PublishedTables(spark, store, first).personas.count() == t.personas.count()
    # Every job reads a store like a folder of tables.
    assert jobs.vehicle_catalog(spark, store).count() == 3


def test_page_jobs_write_every_section(spark, medium):
    dash = jobs.dashboard_report(spark, medium)
    sections = {r["seccion"]: r["n"] for r in dash.groupBy("seccion").count()
                .withColumnRenamed("count", "n").collect()}
    assert set(sections) == {"rutas_hoy", "conductores", "vehiculos_en_ruta", "totales", "dias_mas_rutas"}
    assert sections["totales"] == 1 and sections["dias_mas_rutas"] == 5
    assert sections["conductores"] == jobs.driver_availability(spark, medium).count()
    page = jobs.schedule_page_report(spark, medium)
    cards = [json.loads(r["registro"])["id_ruta"] for r in
             page.where("seccion = 'tarjetas'").orderBy("orden").collect()]
    assert cards == [r["id_ruta"] for r in jobs.route_cards(spark, medium).collect()]
