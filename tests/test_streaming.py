"""Streams equal their batch counterparts after restarts and arbitrary batching."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from flotaspark import jobs
from flotaspark.streaming import lifecycle as SL
from flotaspark.streaming import pings as SP
from flotaspark.streaming import source as ST
from tests import request_models as M
from tests.conftest import sf_dir, spark_rows

UTC = dt.timezone.utc


def utc(ts):
    return None if ts is None else ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC)


@pytest.fixture(scope="module")
def split_log():
    """The sf0.01 request log split into three files by seq, the last held back."""
    folder = tempfile.mkdtemp(prefix="flotaspark-stream-")
    table = pq.read_table(os.path.join(sf_dir("0.01"), "solicitudes.parquet")).sort_by("seq")
    n = table.num_rows
    parts = [table.slice(0, n // 3), table.slice(n // 3, n // 3), table.slice(2 * (n // 3))]
    src = os.path.join(folder, "log")
    os.makedirs(src)
    for i, part in enumerate(parts[:2]):
        pq.write_table(part, os.path.join(src, f"part-{i}.parquet"))
    return folder, src, parts[2]


def _restart_run(start, spark, src, held, *paths):
    """Run to the end of the first files (one file per micro-batch), stop, add the rest, rerun."""
    q = start(spark, src, *paths, max_files_per_trigger=1)
    q.awaitTermination()
    extra = os.path.join(src, "part-2.parquet")
    if not os.path.exists(extra):
        pq.write_table(held, extra)
    q = start(spark, src, *paths)
    q.awaitTermination()
    assert q.exception() is None


def test_stream_gps_pings_equals_batch_after_restart(spark, split_log):
    folder, src, held = split_log
    sink, ck = os.path.join(folder, "pings"), os.path.join(folder, "pings-ck")
    _restart_run(SP.stream_gps_pings, spark, src, held, sink, ck)
    got = sorted(spark_rows(SP.ingested_pings(spark, sink)), key=str)
    want = sorted(spark_rows(jobs.ingest_gps_pings(spark, sf_dir("0.01"))), key=str)
    assert got == want
    # Rerunning over the same files writes nothing new.
    SP.stream_gps_pings(spark, src, sink, ck).awaitTermination()
    assert SP.ingested_pings(spark, sink).count() == len(want)


def test_stream_last_position_equals_model(spark, split_log, monkeypatch):
    folder, src, held = split_log
    monkeypatch.setattr(ST, "SUM_UP_AFTER", 2)
    sink, log_dir = os.path.join(folder, "pos-pings"), os.path.join(folder, "pos")
    sink_ck, ck = os.path.join(folder, "pos-pings-ck"), os.path.join(folder, "pos-ck")
    for files in (1, None):  # stop both streams after the first files and start them again
        SP.stream_gps_pings(spark, src, sink, sink_ck, max_files_per_trigger=files).awaitTermination()
        query = SP.stream_last_position(spark, sink, log_dir, ck, max_files_per_trigger=2)
        query.awaitTermination()
        assert query.exception() is None
        if not os.path.exists(os.path.join(src, "part-2.parquet")):
            pq.write_table(held, os.path.join(src, "part-2.parquet"))
    # The state holds a row per route, none per message.
    state = spark.read.format("statestore").load(ck)
    assert state.count() == SP.ingested_pings(spark, sink).where("valido").select(
        "id_ruta").distinct().count()
    assert ST._summaries(spark, log_dir)
    got = {r["id_ruta"]: r for r in SP.current_positions(spark, log_dir).collect()}
    want, count = {}, {}
    for m in M.log(sf_dir("0.01"), ["/api/registrar_ubicacion_gps"]):
        ok, rid, lat, lon, _ = M.gps(m)
        if not ok:
            continue
        count[rid] = count.get(rid, 0) + 1
        key = (utc(m["received_at"]), m["seq"])
        if rid not in want or key > want[rid][0]:
            want[rid] = (key, lat, lon)
    assert set(got) == set(want)
    for rid, (key, lat, lon) in want.items():
        g = got[rid]
        assert utc(g["ultima_llegada"]) == key[0] and g["pings"] == count[rid]
        assert (g["lat"] == lat or (g["lat"] != g["lat"] and lat != lat))


def test_stream_route_lifecycle_equals_model(spark, split_log):
    folder, src, held = split_log
    log_dir, ck = os.path.join(folder, "life"), os.path.join(folder, "life-ck")
    _restart_run(SL.stream_route_lifecycle, spark, src, held, log_dir, ck)
    t = jobs._tables(spark, sf_dir("0.01"))
    result = SL.apply_lifecycle(SL.lifecycle_state(spark, log_dir), t.rutas_programadas,
                                t.asignacion_ruta_conductor)
    got = {r["id_ruta"]: r for r in result.collect()}
    base = sf_dir("0.01")
    routes = {r["id"]: dict(r) for r in M.load(base, "rutas_programadas")}
    status = {a["id_ruta"]: a["estado_envio"] for a in M.load(base, "asignacion_ruta_conductor")}
    ends = ["/api/marcar_ruta_activa", "/api/registrar_origen_gps", "/api/finalizar_ruta"]
    for r in M.log(base, ends):
        if r["endpoint"] == "/api/registrar_origen_gps":
            ok, rid, lat, lon, hora = M.gps(r)
            if not ok:
                continue
            if rid in routes:
                routes[rid].update(origen_lat=lat, origen_lon=lon, hora_salida=hora)
            if rid in status:
                status[rid] = "vehiculo_iniciado"
            continue
        d = M.obj(r["cuerpo"])
        rid = M.whole_number(d.get("id_ruta")) if d is not None else None
        if not rid:
            continue
        if r["endpoint"] == "/api/marcar_ruta_activa":
            for k, v in status.items():
                if v == "vehiculo_iniciar":
                    status[k] = None
            if rid in status:
                status[rid] = "vehiculo_iniciar"
        else:
            if rid in routes:
                routes[rid]["hora_llegada"] = utc(r["received_at"])
            if rid in status:
                status[rid] = "Finalizada"
    assert set(got) == set(routes)
    for rid, route in routes.items():
        g = got[rid]
        assert g["estado_envio"] == status.get(rid), rid
        assert utc(g["hora_salida"]) == utc(route["hora_salida"]), rid
        assert utc(g["hora_llegada"]) == utc(route["hora_llegada"]), rid
    assert sum(1 for g in got.values() if g["estado_envio"] == "vehiculo_iniciar") <= 1


def test_summaries_replace_older_batches(spark, monkeypatch):
    monkeypatch.setattr(ST, "SUM_UP_AFTER", 3)
    log = tempfile.mkdtemp(prefix="flotaspark-changelog-")
    assert ST.latest_by_key(spark, log, "k", "k bigint, v bigint").count() == 0
    for batch in range(8):
        rows = [(batch % 4, batch), (9, -batch)]
        ST.write_batch(spark.createDataFrame(rows, "k bigint, v bigint"), log, batch, "k")
    latest = ST.latest_by_key(spark, log, "k", "k bigint, v bigint")
    assert sorted(map(tuple, latest.collect())) == [(0, 4), (1, 5), (2, 6), (3, 7), (9, -7)]
    read = {f.partition(log)[2].split("/")[1] for f in latest.inputFiles()}
    assert read == {"summaries", "batches"} and len(latest.inputFiles()) < 16
    assert not any("batch=0" in f or "batch=5" in f for f in latest.inputFiles())
