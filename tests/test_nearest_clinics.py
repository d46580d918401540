"""The nearest clinics, found in cells, against distances to all clinics."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from careflow.operators.geo import clinic_distances, nearest_clinics
from careflow.plans import jobs
from tests.fixture import frame

CORNERS = [(0.0, 180.0), (0.0, -180.0), (10.0, 179.99), (10.0, -179.99), (90.0, 0.0), (90.0, 77.0), (-90.0, 5.0), (89.99, 100.0), (89.99, -80.0), (0.0, 0.0)]


def clinics_at(spark, places):
    return frame(spark, "clinics", [{"id": i, "name": "x", "address": "x", "lat": lat, "lng": lng, "phone": "x"} for i, (lat, lng) in enumerate(places)])


@pytest.mark.parametrize("k", [1, 3, 8])
def test_equals_distances_to_all_clinics(spark, k):
    draw = random.Random(k)
    city = [(10.78 + draw.gauss(0, 0.05), 106.7 + draw.gauss(0, 0.05)) for _ in range(150)]
    anywhere = [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(60)]
    places = city + city[:5] + anywhere + CORNERS
    asked = [*CORNERS, *city[:20], *((draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(60)), CORNERS[0]]
    points = spark.createDataFrame([(i, *p) for i, p in enumerate(asked)], "seq long, lat double, lng double")
    clinics = clinics_at(spark, places)
    want = clinic_distances(points, clinics).filter(F.col("position") <= k)
    assert sorted(nearest_clinics(points, clinics, k).collect()) == sorted(want.collect())


def test_fewer_clinics_than_asked_for(spark):
    points = spark.createDataFrame([(1, 10.0, 106.0)], "seq long, lat double, lng double")
    got = nearest_clinics(points, clinics_at(spark, [(10.0, 106.0), (-80.0, 3.0)])).collect()
    assert [(r.clinic_id, r.position) for r in sorted(got, key=lambda r: r.position)] == [(0, 1), (1, 2)]
    assert nearest_clinics(points, clinics_at(spark, [])).count() == 0


def test_no_plan_pairs_all_points_with_all_clinics(spark, sf0001):
    plan = jobs.nearest_clinics(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner\n" not in plan and "Join Cross" not in plan
