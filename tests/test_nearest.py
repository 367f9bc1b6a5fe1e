"""Nearest places against brute force, on positions that the tests make up."""

import math
import random

import pytest

from autoscope.operators.nearest import nearest_place


def km(a, b):
    (lat, lon), (lat2, lon2) = [[math.radians(v) for v in p] for p in (a, b)]
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def test_nearest_place_equals_brute_force(spark):
    rng = random.Random(1)
    town = [(31 + rng.gauss(0, 0.05), 121 + rng.gauss(0, 0.05)) for _ in range(150)]
    world = [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(60)]
    spots = town + world + [(90.0, 0.0), (-90.0, 10.0), (0.0, 180.0), (0.0, -180.0), (0.0, 0.0)]
    places = [(f"p{i % 180:03d}", *p) for i, p in enumerate(spots)] + [("a", *town[0]), ("none", None, None)]
    points = [(i, *p) for i, p in enumerate(spots[::7] + [(lat + 0.01, lon) for lat, lon in town[:40]] + [
        (-31.0, -59.0), (89.9, 77.0), (0.0, 179.999), (31.0, 121.0), (-5.0, 20.0)])]
    given = spark.createDataFrame(points + [(-1, None, None)], "k long, lat double, lon double")
    table = spark.createDataFrame(places, "id string, lat double, lon double")
    got = {r.k: r for r in nearest_place(given, table, "k").collect()}
    assert len(got) == len(points) + 1 and got[-1].place_id is None
    for k, *p in points:
        want = min((km(p, q), i) for i, *q in places if q[0] is not None)
        assert got[k].distance_km == pytest.approx(want[0], abs=1e-6)
        assert want[0] - 1e-6 <= min(km(p, q) for i, *q in places if i == got[k].place_id) <= want[0] + 1e-6
    assert got[0].place_id == "a"
    alone = nearest_place(given, table.limit(0), "k").collect()
    assert len(alone) == len(got) and all(r.place_id is None and r.distance_km is None for r in alone)
