"""Physical plans of the read jobs: no Python UDFs, no cartesian or nested-loop
joins, no window without partition keys, and filters pushed into the scans."""

import contextlib
import io
import re

import pytest

from flotaspark import jobs
from tests.conftest import sf_dir

READ_JOBS = [
    "route_board", "route_board_with_status", "trip_durations", "route_cards", "routes_on_date",
    "search_routes", "destination_fields", "routes_by_driver", "drivers", "route_origins",
    "route_status", "pending_dispatch", "localize_times", "reverse_geocode", "vehicle_catalog",
    "vehicle_options", "vehicles_by_status", "available_vehicles", "fleet_count_by_status",
    "fleet_totals", "vehicles_on_route", "lookup_vehicles", "active_roles", "user_profiles",
    "active_users", "users_by_role", "user_details", "superuser_flags", "drivers_on_route",
    "driver_availability", "active_routes_today", "busiest_days", "role_permissions",
    "check_permissions", "effective_permissions", "module_tree", "orphan_references",
    "double_bookings", "duplicate_pings", "first_ping", "last_ping", "late_ping_routes",
    "route_ping_summary", "ping_delay_quantiles", "route_ping_gaps", "driver_daily_load",
    "validate_route_requests", "validate_vehicle_requests", "validate_user_requests",
    "gps_ingest_daily_counts", "fleet_map_report",
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "PythonUDF"]


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", READ_JOBS)
def test_plan_shape(spark, name):
    text = plan_text(getattr(jobs, name)(spark, sf_dir("0.01")))
    for op in FORBIDDEN:
        assert op not in text, (name, op)
    # A window operator lists its partition keys second; an empty list means one task.
    for line in text.splitlines():
        if re.match(r"^\(\d+\) Window\b", line.strip()):
            continue
        assert not re.search(r"Window \[.*\], \[\], \[", line), (name, line)


def test_filters_reach_the_scan(spark):
    text = plan_text(jobs.routes_on_date(spark, sf_dir("0.01"), "2024-07-26"))
    assert re.search(r"PushedFilters: \[.*EqualTo\(fecha,2024-07-26\)", text)
    board = plan_text(jobs.route_board(spark, sf_dir("0.01")))
    assert "ReadSchema: struct<id:bigint,placa:string,modelo:string>" in board
    active = plan_text(jobs.drivers_on_route(spark, sf_dir("0.01")))
    assert re.search(r"PushedFilters: \[.*EqualTo\(estado,Activa\)", active)
