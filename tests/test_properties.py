"""Properties of the random and model-based jobs, which have no exact expected output."""

import math

import pytest
from pyspark.sql import functions as F

from autoscope.operators import ratings as R
from autoscope.operators import recommend as M
from autoscope.plans import ratings as RT
from autoscope.sources.tables import read_table


def test_split_is_complete_disjoint_and_weighted(spark, sf001):
    split = RT.ratings_split(spark, sf001)
    ratings = read_table(spark, sf001, "ratings")
    assert split.drop("split").exceptAll(ratings).count() == 0
    assert ratings.exceptAll(split.drop("split")).count() == 0
    shares = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    total = sum(shares.values())
    for name, w in {"train": 0.6, "validation": 0.2, "test": 0.2}.items():
        assert abs(shares[name] / total - w) < 0.03
    again = RT.ratings_split(spark, sf001)
    assert split.exceptAll(again).count() == 0


def test_sample_rows_come_from_the_population(spark, sf001):
    pop = {tuple(r) for r in RT.top_rated_items(spark, sf001).collect()}
    kept = []
    for seed in range(8):
        rows = [tuple(r) for r in RT.popular_items_sample(spark, sf001, seed=seed).collect()]
        assert set(rows) <= pop and len(rows) == len(set(rows))
        kept.append(len(rows) / len(pop))
    assert abs(sum(kept) / len(kept) - 0.2) < 0.08


@pytest.fixture(scope="module")
def model(spark, sf001):
    return M.fit_als(read_table(spark, sf001, "ratings"), rank=10, max_iter=2, reg=0.01)


def test_item_factors_beat_the_mean_on_training_rows(spark, sf001, model):
    ratings = read_table(spark, sf001, "ratings")
    f = M.item_factors(model)
    assert f.count() == ratings.select("item_id").distinct().count()
    assert f.where(F.exists("features", lambda x: F.isnan(x) | (F.abs(x) == float("inf")))).count() == 0
    pred = M.predict(model, ratings)
    fit = pred.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2)))).first()[0]
    base = R.mean_baseline(ratings.withColumn("t", F.lit(True)), F.col("t"), F.col("t")).first()["baseline_rmse"]
    assert fit < base


def test_user_top_items_are_exact_dot_products(spark, model):
    top = M.user_top_items(model, 5).toPandas()
    users = {r.user_id: r.features for r in M.user_factors(model).collect()}
    items = {r.item_id: r.features for r in M.item_factors(model).collect()}
    for uid, g in list(top.groupby("user_id"))[:20]:
        g = g.sort_values("rank")
        assert len(set(g.item_id)) == len(g) == min(5, len(items))
        assert list(g.score) == sorted(g.score, reverse=True)
        for _, r in g.iterrows():
            assert r.score == pytest.approx(sum(a * b for a, b in zip(users[uid], items[r.item_id])), rel=1e-9)
        best = max(sum(a * b for a, b in zip(users[uid], v)) for v in items.values())
        assert g.score.iloc[0] == pytest.approx(best, rel=1e-9)


def test_holdout_report_shape(spark, sf001):
    rep = RT.als_holdout_report(spark, sf001).first()
    assert rep.n > 0 and rep.rmse >= rep.mae and not math.isnan(rep.rmse)
