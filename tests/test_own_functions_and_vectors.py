"""Functions that the caller supplies, statistics of vector columns, and ranks without a window over everything."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from autoscope.functions.registry import register_functions, register_time_functions, split_by_format, unsplit_records
from autoscope.operators.histogram import vector_moments
from autoscope.operators.recommend import popularity_places
from autoscope.operators.telemetry import acceleration


def test_registered_functions_are_called_from_sql(spark):
    names = register_functions(spark, {"letters": len, "first_number": lambda text: int(text.split()[0])})
    assert names == ["letters", "first_number"]
    texts = spark.createDataFrame([("7 days",), (None,), ("12 hours",), ("7 days",)], "t string")
    rows = spark.sql("SELECT t, letters(t) AS a, first_number(t) AS b FROM {texts}", texts=texts).collect()
    assert sorted(map(tuple, rows), key=str) == [("12 hours", 8, 12), ("7 days", 6, 7), ("7 days", 6, 7), (None, None, None)]
    register_functions(spark, {"letters": str.upper}, "string")
    assert spark.sql("SELECT letters('a')").first()[0] == "A"


def test_every_format_is_split_by_its_own_function(spark):
    rows = [("lines", "a\nb", 1), ("pairs", "x=1;y=2", 2), ("lines", None, 3), ("unknown", "z", 4), (None, "z", 5), ("lines", "", 6)]
    records = spark.createDataFrame(rows, "format string, record string, pos long").withColumn("id", F.col("pos"))
    splitters = {"lines": str.splitlines, "pairs": lambda text: (p.split("=")[1] for p in text.split(";"))}
    tokens = split_by_format(records, splitters)
    assert tokens.columns == ["id", "pos", "token"]
    assert sorted(map(tuple, tokens.collect())) == [(1, 0, "a"), (1, 1, "b"), (2, 0, "1"), (2, 1, "2")]
    assert sorted(r.id for r in unsplit_records(records, splitters).collect()) == [4, 5]
    assert split_by_format(records.limit(0), splitters).count() == 0


def test_first_acceleration_can_be_kept(spark):
    frames = spark.createDataFrame([("a", 1000, 3.6), ("a", 2000, 7.2), ("b", 0, 9.0)], "vin string, ts long, carSpeed double")
    kept = {(r.vin, r.ts): r.acc for r in acceleration(frames, keep_first=True).collect()}
    assert kept == pytest.approx({("a", 1000): 1.0, ("a", 2000): 1.0})
    assert [r.ts for r in acceleration(frames).collect()] == [2000]


def test_moments_of_wide_vectors_equal_numpy(spark):
    # A mean far from 0 would spoil plain sums of squares.
    vectors = np.random.default_rng(2).normal(size=(300, 500)) + 1e6
    rows = [(v.tolist(),) for v in vectors] + [(None,), ([1.0],), ([float("nan")] * 500,), ([None] * 500,)]
    found = vector_moments(spark.createDataFrame(rows, "v array<double>").repartition(7), "v", 500).toPandas()
    found = found.sort_values(["i", "j"])
    assert len(found) == 500 * 500 and set(found["n"]) == {300}
    assert np.allclose(found["cov"].to_numpy().reshape(500, 500), np.cov(vectors.T), atol=1e-6)
    assert np.allclose(found["mean_j"].to_numpy()[:500], vectors.mean(axis=0))


def test_moments_equal_the_covariance_of_columns(spark):
    table = spark.createDataFrame([(4.0, 2.0, 3.0), (5.0, 6.0, 1.0), (2.0, 4.0, 7.0), (3.0, 6.0, 5.0)], "a double, b double, c double")
    found = {(r.i, r.j): r.cov for r in vector_moments(table.select(F.array("a", "b", "c").alias("v")), "v", 3).collect()}
    for i, x in enumerate("abc"):
        for j, y in enumerate("abc"):
            assert found[i, j] == pytest.approx(table.agg(F.covar_samp(x, y)).first()[0])


@pytest.mark.parametrize("rows", [[], [([1.0, 2.0],)]])
def test_moments_of_too_few_vectors_are_null(spark, rows):
    found = vector_moments(spark.createDataFrame(rows, "v array<double>"), "v", 2).collect()
    assert len(found) == 4 and all(r.cov is None and r.n == len(rows) and (r.mean_i is None) == (not rows) for r in found)


def test_places_equal_a_global_rank(spark):
    items = [i * 40_000 for i in range(30) for _ in range(1 + i % 4)]
    found = popularity_places(spark.createDataFrame([(i,) for i in items], "item_id long"))
    ranked = sorted(set(items), key=lambda i: (-items.count(i), i))
    assert {r.item_id: r.place for r in found.collect()} == {i: n + 1 for n, i in enumerate(ranked)}


def test_time_functions_take_the_place_of_functions_with_their_names(spark):
    register_functions(spark, {"getYear": lambda text: -1})
    register_time_functions(spark)
    assert spark.sql("SELECT getYear('2026-05-01 10:00:00')").first()[0] == 2026
