"""Route board family: compared with DuckDB reference SQL, plus hand-built edge cases."""

import datetime as dt


from flotaspark import jobs
from flotaspark.operators import routes as R
from tests.conftest import duck, duck_rows, same_rows, spark_rows


def test_route_board_matches_sql_in_order(spark, medium):
    got = spark_rows(jobs.route_board(spark, medium))
    want = duck_rows(duck(medium), R.ROUTE_BOARD_SQL)
    assert len(got) > 0
    assert same_rows(got, want, ordered=True)


def test_trip_durations_matches_sql(spark, medium):
    got = spark_rows(jobs.trip_durations(spark, medium))
    want = duck_rows(duck(medium), R.TRIP_DURATIONS_SQL)
    assert same_rows(got, want)


def test_trip_duration_examples(spark):
    utc = dt.timezone.utc

    def at(h, m, s=0, day=1):
        # Lima 08:00 is 13:00 UTC.
        return dt.datetime(2025, 6, day, h, m, s, tzinfo=utc) + dt.timedelta(hours=5)

    rows = [
        (1, at(8, 0), at(9, 30, 59)),
        (2, at(23, 30), at(0, 30, day=2)),
        (3, at(10, 0), at(10, 0)),
        (4, None, at(10, 0)),
        (5, at(10, 0), None),
        (6, at(10, 0), at(11, 0, day=2)),
    ]
    df = spark.createDataFrame(rows, "id bigint, hora_salida timestamp, hora_llegada timestamp")
    got = dict(R.trip_durations(df).collect())
    assert got == {1: "1h 30m", 2: "1h 0m", 3: "0h 0m", 4: "-", 5: None, 6: "1h 0m"}


def test_drivers_matches_sql(spark, medium):
    got = spark_rows(jobs.drivers(spark, medium))
    assert same_rows(got, duck_rows(duck(medium), R.DRIVERS_SQL), ordered=True)


def test_drivers_fails_on_two_conductor_roles(spark):
    import pytest
    roles = spark.createDataFrame([(1, "Conductor", True), (2, "Conductor", True)],
                                  "id bigint, nombre string, estado boolean")
    people = spark.createDataFrame([(1, "Ana", "Paz", 1)],
                                   "id bigint, nombre string, apellido string, id_rol bigint")
    with pytest.raises(Exception):
        R.drivers(people, roles).collect()


def test_pending_dispatch_matches_sql(spark, medium):
    got = spark_rows(jobs.pending_dispatch(spark, medium))
    assert got == duck_rows(duck(medium), R.PENDING_DISPATCH_SQL)
    assert len(got) == 1
