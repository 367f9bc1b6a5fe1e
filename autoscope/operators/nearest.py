"""The nearest of many places for every point on the globe.

Places are put into cubes around the unit sphere that get smaller from level
to level. A point starts with the coarsest cubes and keeps those that can hold
its nearest place: a cube that begins further away than another one ends is
left out. What remains is looked at in the next finer cubes, and in the finest
ones every place is measured. A point thus meets a few cubes on each level,
however many places there are and however far away they lie, and no table of
all pairs exists.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autoscope.session import materialize

EARTH_RADIUS_KM = 6371.0
# Each cube is cut into 16 along every axis on the next level; the finest are 3 km wide.
CUT_BITS, LEVELS = 4, 3
AXES = ("x", "y", "z")
# Far above rounding errors of distances on the unit sphere, and 6 mm on the ground.
SLACK = 1e-9


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance between two positions in degrees (haversine formula)."""

    def half_chord(angle: Column) -> Column:
        return F.pow(F.sin(F.radians(angle) / 2), 2)

    h = half_chord(lat_b - lat_a) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half_chord(lon_b - lon_a)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _on_sphere(lat: Column, lon: Column) -> list[Column]:
    lat, lon = F.radians(lat), F.radians(lon)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def _cube(level: int) -> list[Column]:
    """The numbers of the cube on ``level`` that holds a cube of the finest level."""
    return [F.shiftright(a, CUT_BITS * (LEVELS - level)).alias(a) for a in AXES]


def _reach(level: int) -> tuple[Column, Column]:
    """Straight distance from the point ``px, py, pz`` to the nearest and the furthest spot of its cube."""
    width = 2.0 / (1 << (CUT_BITS * level))
    near, far = [], []
    for a in AXES:
        low = F.col(a) * width - 1 - F.col(f"p{a}")
        high = low + width
        near.append(F.pow(F.greatest(low, -high, F.lit(0.0)), 2))
        far.append(F.pow(F.greatest(-low, high), 2))
    return F.sqrt(reduce(Column.__add__, near)), F.sqrt(reduce(Column.__add__, far))


def nearest_place(points: DataFrame, places: DataFrame, key: str) -> DataFrame:
    """``points`` with ``place_id`` and ``distance_km`` of the nearest of ``places``.

    Both tables have ``lat`` and ``lon`` in degrees; ``key`` identifies a
    point and ``id`` a place, which may lie at several positions. At equal
    distance the smaller id wins. Both results are null if there is no place
    with a position, or the point has none.
    """
    finest = 1 << (CUT_BITS * LEVELS)
    numbers = [
        F.least(F.floor((c + 1) / 2 * finest), F.lit(finest - 1)) for c in _on_sphere(F.col("lat"), F.col("lon"))
    ]
    sited = (
        places.where("lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)")
        .groupBy("lat", "lon")
        .agg(F.min("id").alias("place_id"))
        .withColumns(dict(zip(AXES, numbers)))
    )
    # Read on every level.
    sited = materialize(sited, "places")
    at = [c.alias(f"p{a}") for a, c in zip(AXES, _on_sphere(F.col("lat"), F.col("lon")))]
    whole = [F.lit(0).cast("long").alias(a) for a in AXES]
    found = points.where("lat IS NOT NULL AND lon IS NOT NULL").select(key, *at, *whole)
    for level in range(1, LEVELS + 1):
        parents = [F.shiftright(a, CUT_BITS).alias(f"_{a}") for a in AXES]
        cubes = sited.select(*_cube(level)).distinct().select(*AXES, *parents)
        within = found.select(key, *[f"p{a}" for a in AXES], *[F.col(a).alias(f"_{a}") for a in AXES])
        near, far = _reach(level)
        found = (
            within.join(cubes, [f"_{a}" for a in AXES])
            .withColumns({"_near": near, "_far": far})
            .withColumn("_bound", F.min("_far").over(Window.partitionBy(key)))
            .where(F.col("_near") <= F.col("_bound") + SLACK)
            .select(key, *[f"p{a}" for a in AXES], *AXES)
        )
    held = sited.select(*AXES, "place_id", F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
    measured = found.select(key, *AXES).join(points.select(key, "lat", "lon"), key).join(held, list(AXES))
    away = distance_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon"))
    best = measured.groupBy(key).agg(F.min(F.struct(away.alias("distance_km"), "place_id")).alias("_best"))
    return points.join(best, key, "left").select(
        *points.columns, F.col("_best")["place_id"].alias("place_id"), F.col("_best")["distance_km"].alias("distance_km")
    )
