"""Nearest addresses in dense towns equal an exhaustive search. All positions are made up."""

import re

import numpy as np
import pytest

from flotaspark.operators.geocode import nearest_places
from tests.test_plans import plan_text

RANGE = 0.01


def exhaustive(points, places):
    found = {}
    for lat, lon in points:
        near = [((p_lat - lat) ** 2 + (p_lon - lon) ** 2, place) for place, p_lat, p_lon in places
                if abs(p_lat - lat) <= RANGE and abs(p_lon - lon) <= RANGE]
        if near:
            found[lat, lon] = min(near)[1]
    return found


@pytest.mark.parametrize("cell_places", [1, 8, 10_000])
def test_dense_towns_equal_exhaustive_search(spark, cell_places):
    rng = np.random.default_rng(3)
    # A depot full of points without addresses, next to a dense district, and a street in which
    # addresses share positions.
    district = rng.normal((-12.05, -77.04), 0.0008, (300, 2))
    street = np.round(rng.normal((-12.2, -77.1), 0.002, (80, 2)), 3)
    depot = rng.normal((-12.056, -77.046), 0.0005, (150, 2))
    around = rng.normal((-12.05, -77.04), 0.006, (150, 2))
    places = [(i, *p) for i, p in enumerate(np.vstack([district, street]).tolist())]
    points = [tuple(p) for p in np.vstack([depot, around, street[:20], [[40.0, 3.0]]]).tolist()]
    points += points[:30] + [(float("nan"), 1.0)]
    got = nearest_places(
        spark.createDataFrame(points, "lat double, lon double"),
        spark.createDataFrame([(i, a, b, f"place {i}") for i, a, b in places],
                              "place_id bigint, lat double, lon double, display_name string"),
        RANGE, cell_places)
    assert {(r.lat, r.lon): r.place_id for r in got.collect()} == exhaustive(points[:-1], places)


def test_no_places_or_no_points(spark):
    points = spark.createDataFrame([(1.0, 2.0)], "lat double, lon double")
    places = spark.createDataFrame([(1, 1.0, 2.0, "here")],
                                   "place_id bigint, lat double, lon double, display_name string")
    assert nearest_places(points, places.limit(0)).count() == 0
    assert nearest_places(points.limit(0), places).count() == 0


def test_pairs_of_points_and_places_are_not_sorted(spark):
    points = spark.createDataFrame([(1.0, 2.0)], "lat double, lon double")
    places = spark.createDataFrame([(1, 1.0, 2.0, "here")],
                                   "place_id bigint, lat double, lon double, display_name string")
    nodes = re.split(r"\n\s*\n", plan_text(nearest_places(points, places)))
    least = [node for node in nodes if re.search(r"partial_min\(.*d2", node)]
    assert least and all(") HashAggregate" in node for node in least)
