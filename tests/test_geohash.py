"""Geohash cells: fixed cases, cell edges and random points against literal bisection."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geoweave.functions.geohash import axis_bits, cell_x, cell_y, geohash, geohash_from_xy
from models import bisect_geohash

CASES = [
    (51.5215508, -0.0469238, "gcpv"),
    (16.0477, -77.5231, "d6bg"),
    (0.0, 0.0, "s000"),
    (-1e-20, -1e-20, "7zzz"),
    (90.0, 180.0, "zzzz"),
    (-90.0, -180.0, "0000"),
]


def _hash_all(spark, points, precision=4):
    df = spark.createDataFrame(points, "lat double, lng double")
    return [r.g for r in df.select(geohash("lat", "lng", precision).alias("g")).collect()]


def test_documented_cases(spark):
    assert _hash_all(spark, [(a, b) for a, b, _ in CASES]) == [g for _, _, g in CASES]


def test_out_of_range_and_missing_give_null(spark):
    pts = [(90.5, 0.0), (0.0, 180.01), (None, 1.0), (float("nan"), 1.0), (-91.0, 0.0)]
    assert _hash_all(spark, pts) == [None] * len(pts)


def test_edges_and_random_points_match_bisection(spark):
    rng = random.Random(7)
    pts = []
    for _ in range(3000):
        pts.append((rng.uniform(-90, 90), rng.uniform(-180, 180)))
    # Points exactly on, and one step either side of, cell edges at precision 4.
    for k in range(0, 1025, 7):
        x = -180 + k * 360 / 1024
        y = -90 + k * 180 / 1024
        for dx in (0.0, 1e-12, -1e-12):
            pts.append((max(-90.0, min(90.0, y + dx)), max(-180.0, min(180.0, x + dx))))
    got = _hash_all(spark, pts)
    want = [bisect_geohash(a, b) for a, b in pts]
    assert got == want


@pytest.mark.parametrize("precision", [1, 2, 3, 5, 7, 9, 12])
def test_other_precisions_match_bisection(spark, precision):
    rng = random.Random(precision)
    pts = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(300)] + [(0.0, 0.0), (90.0, 180.0)]
    assert _hash_all(spark, pts, precision) == [bisect_geohash(a, b, precision) for a, b in pts]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.floats(-90, 90), st.floats(-180, 180)), min_size=1, max_size=40))
def test_property_equals_bisection(spark, pts):
    assert _hash_all(spark, pts) == [bisect_geohash(a, b) for a, b in pts]


def test_xy_round_trip(spark):
    df = spark.createDataFrame([(51.5215508, -0.0469238)], "lat double, lng double")
    r = df.select(geohash_from_xy(cell_x("lng"), cell_y("lat")).alias("g"), cell_x("lng").alias("x")).first()
    assert r.g == "gcpv" and 0 <= r.x < 1024
    assert axis_bits(4) == (10, 10) and axis_bits(5) == (13, 12)


def test_no_python_in_plan(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "lat double, lng double").select(geohash("lat", "lng"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert F is not None
