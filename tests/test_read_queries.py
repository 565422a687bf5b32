"""Read-side jobs compared with DuckDB reference SQL on two data sets:
the regular tables and a small copy with NULLs, repeated rows and repeated keys."""

import os

import pytest

from flotaspark import jobs
from flotaspark.operators import geocode as G
from flotaspark.operators import integrity as Q
from flotaspark.operators import people as P
from flotaspark.operators import permissions as A
from flotaspark.operators import routes as R
from flotaspark.operators import telemetry as TM
from flotaspark.operators import vehicles as V
from flotaspark.plans import fleet_changes as FC
from flotaspark.plans import ingest as IN
from flotaspark.plans import reports as RP
from flotaspark.plans import requests as RQ
from flotaspark.plans import route_changes as RC
from flotaspark.sources import tables as TB
from tests.conftest import DATA_ROOT, duck, duck_rows, same_rows, sf_dir, spark_rows

CASES = [
    # (job, reference SQL, order matters)
    (jobs.route_board, R.ROUTE_BOARD_SQL, True),
    (jobs.trip_durations, R.TRIP_DURATIONS_SQL, False),
    (jobs.drivers, R.DRIVERS_SQL, True),
    (jobs.pending_dispatch, R.PENDING_DISPATCH_SQL, True),
    (jobs.vehicle_catalog, V.VEHICLE_CATALOG_SQL, True),
    (jobs.vehicle_options, V.VEHICLE_OPTIONS_SQL, True),
    (jobs.vehicles_by_status, V.VEHICLES_BY_STATUS_SQL, False),
    (jobs.available_vehicles, V.AVAILABLE_VEHICLES_SQL, True),
    (jobs.fleet_count_by_status, V.FLEET_COUNT_BY_STATUS_SQL, False),
    (jobs.fleet_totals, V.FLEET_TOTALS_SQL, False),
    (jobs.vehicles_on_route, V.VEHICLES_ON_ROUTE_SQL, False),
    (jobs.lookup_vehicles, V.LOOKUP_VEHICLES_SQL, False),
    (jobs.active_roles, P.ACTIVE_ROLES_SQL, True),
    (jobs.user_profiles, P.USER_PROFILES_SQL, False),
    (jobs.active_users, P.ACTIVE_USERS_SQL, True),
    (jobs.users_by_role, P.USERS_BY_ROLE_SQL, True),
    (jobs.user_details, P.USER_DETAILS_SQL, False),
    (jobs.superuser_flags, P.SUPERUSER_FLAGS_SQL, False),
    (jobs.drivers_on_route, P.DRIVERS_ON_ROUTE_SQL, False),
    (jobs.driver_availability, P.DRIVER_AVAILABILITY_SQL, False),
    (jobs.busiest_days, P.BUSIEST_DAYS_SQL, True),
    (jobs.role_permissions, A.ROLE_PERMISSIONS_SQL, False),
    (jobs.check_permissions, A.CHECK_PERMISSIONS_SQL, False),
    (jobs.effective_permissions, A.EFFECTIVE_PERMISSIONS_SQL, False),
    (jobs.module_tree, A.MODULE_TREE_SQL, True),
    (jobs.orphan_references, Q.ORPHAN_REFERENCES_SQL, False),
    (jobs.double_bookings, Q.DOUBLE_BOOKINGS_SQL, False),
    (jobs.duplicate_pings, Q.DUPLICATE_PINGS_SQL, False),
    (jobs.first_ping, TM.FIRST_PING_SQL, False),
    (jobs.last_ping, TM.LAST_PING_SQL, False),
    (jobs.late_ping_routes, TM.LATE_PING_ROUTES_SQL, False),
    (jobs.route_ping_summary, TM.ROUTE_PING_SUMMARY_SQL, False),
    (jobs.reverse_geocode, G.REVERSE_GEOCODE_SQL, False),
    (jobs.route_board_with_status, R.ROUTE_BOARD_WITH_STATUS_SQL, True),
    (jobs.route_cards, R.ROUTE_CARDS_SQL, True),
    (jobs.routes_on_date, R.ROUTES_ON_DATE_SQL, True),
    (jobs.search_routes, R.search_routes_sql(jobs.DEFAULT_SEARCH), False),
    (jobs.destination_fields, R.DESTINATION_FIELDS_SQL, False),
    (jobs.routes_by_driver, R.ROUTES_BY_DRIVER_SQL, True),
    (jobs.route_origins, R.ROUTE_ORIGINS_SQL, False),
    (jobs.route_status, R.ROUTE_STATUS_SQL, False),
    (jobs.localize_times, R.LOCALIZE_TIMES_SQL, False),
    (jobs.active_routes_today, P.ACTIVE_ROUTES_ON_BUSIEST_DATE_SQL, True),
    (jobs.fleet_map_report, RP.FLEET_MAP_ON_BUSIEST_DATE_SQL, False),
    (jobs.route_ping_gaps, TM.ROUTE_PING_GAPS_SQL, False),
    (jobs.driver_daily_load, TM.DRIVER_DAILY_LOAD_SQL, False),
    (jobs.ingest_gps_pings, IN.INGEST_GPS_PINGS_SQL, False),
    (jobs.stream_gps_pings, IN.INGEST_GPS_PINGS_SQL, False),
    (jobs.gps_ingest_daily_counts, IN.GPS_INGEST_DAILY_COUNTS_SQL, False),
    (jobs.validate_route_requests, RQ.VALIDATE_ROUTE_REQUESTS_SQL, False),
    (jobs.schedule_conflicts, RC.SCHEDULE_CONFLICTS_SQL, False),
    (jobs.delete_routes, RC.DELETE_ROUTES_SQL, False),
    (jobs.dispatch_routes, RC.DISPATCH_ROUTES_SQL, False),
    (jobs.record_arrivals, RC.RECORD_ARRIVALS_SQL, False),
    (jobs.delete_vehicles, FC.DELETE_VEHICLES_SQL, False),
    (jobs.delete_users, FC.DELETE_USERS_SQL, False),
    (jobs.validate_vehicle_requests, RQ.VALIDATE_VEHICLE_REQUESTS_SQL, False),
    (jobs.validate_user_requests, RQ.VALIDATE_USER_REQUESTS_SQL, False),
    (jobs.set_user_status, FC.SET_USER_STATUS_SQL, False),
    (jobs.replace_role_permissions, FC.REPLACE_ROLE_PERMISSIONS_SQL, False),
    (jobs.load_fleet_tables, TB.LOAD_FLEET_TABLES_SQL, False),
    (jobs.stream_last_position, IN.LAST_POSITIONS_SQL, False),
    (jobs.insert_vehicles, FC.INSERT_VEHICLES_SQL, False),
    (jobs.insert_users, FC.INSERT_USERS_SQL, False),
    (jobs.schedule_routes, RC.SCHEDULE_ROUTES_SQL, False),
    (jobs.update_vehicles, FC.UPDATE_VEHICLES_SQL, False),
    (jobs.update_users, FC.UPDATE_USERS_SQL, False),
    (jobs.edit_routes, RC.EDIT_ROUTES_SQL, False),
    (jobs.record_departures, IN.RECORD_DEPARTURES_SQL, False),
    (jobs.stream_route_lifecycle, IN.ROUTE_LIFECYCLE_SQL, False),
    (jobs.upsert_permissions, FC.UPSERT_PERMISSIONS_SQL, False),
]

FOLDERS = [sf_dir("0.01"), os.path.join(DATA_ROOT, "odd")]


@pytest.mark.parametrize("folder", FOLDERS, ids=["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql, ordered):
    got = spark_rows(job(spark, folder))
    want = duck_rows(duck(folder), sql)
    if not same_rows(got, want, ordered):
        extra = [r for r in got if r not in want][:5]
        missing = [r for r in want if r not in got][:5]
        pytest.fail(f"{len(got)} vs {len(want)} rows; extra {extra}; missing {missing}")


def test_active_routes_today_on_busiest_date(spark, medium):
    t = jobs._tables(spark, medium)
    day = jobs.busiest_date(t)
    got = spark_rows(jobs.active_routes_today(spark, medium, day))
    want = duck_rows(duck(medium), P.active_routes_today_sql(day))
    assert same_rows(got, want, ordered=True)
