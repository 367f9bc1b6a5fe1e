"""Telemetry jobs against their reference SQL on DuckDB (sf0.01)."""

import pytest

from autoscope.plans import telemetry as P
from autoscope.plans.reference_sql import sql_text
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    ("trips_by_drive_flag", "flag_trips"),
    ("acceleration_samples", "acceleration"),
    ("vehicle_maxima", "vehicle_maxima"),
    ("gps_centroid", "gps_centroid"),
    ("daily_distance", "daily_distance"),
    ("speed_with_next_gear", "speed_with_next_gear"),
    ("distinct_hours", "distinct_hours"),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_job_matches_sql(spark, sf001, job, sql):
    got = getattr(P, job)(spark, sf001)
    want = duck(sf001).execute(sql_text(sql)).fetchall()
    assert_same(got, want)


@pytest.mark.parametrize("job,sql", CASES)
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    got = getattr(P, job)(spark, odd)
    want = duck(odd).execute(sql_text(sql)).fetchall()
    assert_same(got, want)
