"""Ratings and recommendation jobs over ``ratings``, ``raters``, ``movies`` and ``click_messages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autoscope.operators import clicks as C
from autoscope.operators import ratings as R
from autoscope.operators import recommend as M
from autoscope.session import job_dir, materialize, shared_dir
from autoscope.sources.files import read_separated_text
from autoscope.sources.tables import MOVIES, RATERS, RATINGS, read_table

# Model settings: the offline neighbour job and the accuracy study.
NEIGHBOUR_MODEL = dict(rank=10, max_iter=2, reg=0.01)
STUDY_MODEL = dict(rank=20, max_iter=10, reg=0.01)


def _ratings(spark, base):
    return read_table(spark, base, "ratings")


def ratings_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Validate ratings, quarantine the rejects, write clean typed tables.

    Writes ``quarantine`` (rows with their reason) and clean ``ratings``,
    ``raters`` and ``movies`` under ``out`` in overwrite mode, so a rerun on
    the same input writes the same tables. Returns the clean ratings.
    """
    out = out or job_dir(spark, "ratings_ingest")
    ratings, raters, movies = (read_table(spark, base, n) for n in ("ratings", "raters", "movies"))
    checked = R.validate(ratings, raters, movies)
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    R.clean_ratings(checked).write.mode("overwrite").parquet(f"{out}/ratings")
    raters.write.mode("overwrite").parquet(f"{out}/raters")
    R.movies_typed(movies).write.mode("overwrite").parquet(f"{out}/movies")
    return spark.read.parquet(f"{out}/ratings")


def table_counts(spark: SparkSession, base: str) -> DataFrame:
    return R.headline_counts(_ratings(spark, base), read_table(spark, base, "telemetry"))


def top_rated_items(spark: SparkSession, base: str) -> DataFrame:
    return R.top_items(_ratings(spark, base), read_table(spark, base, "movies"), 50)


def popular_items_sample(spark: SparkSession, base: str, fraction: float = 0.2, seed: int = 0) -> DataFrame:
    """A random sample without replacement of the 50 most-rated items."""
    return top_rated_items(spark, base).sample(withReplacement=False, fraction=fraction, seed=seed)


def top_users_by_distinct_items(spark: SparkSession, base: str) -> DataFrame:
    return R.top_users_by_distinct_items(_ratings(spark, base), 10)


def user_favourites(spark: SparkSession, base: str) -> DataFrame:
    return R.user_favourites(_ratings(spark, base), read_table(spark, base, "movies"))


def seen_items(spark: SparkSession, base: str) -> DataFrame:
    return R.seen_items(_ratings(spark, base))


def genre_rating_counts(spark: SparkSession, base: str) -> DataFrame:
    return R.genre_rating_counts(_ratings(spark, base), read_table(spark, base, "movies"))


def ratings_split(spark: SparkSession, base: str, seed: int = 0) -> DataFrame:
    return R.random_split(_ratings(spark, base), {"train": 0.6, "validation": 0.2, "test": 0.2}, seed)


def movies_typed(spark: SparkSession, base: str) -> DataFrame:
    return R.movies_typed(read_table(spark, base, "movies"))


def mean_baseline_report(spark: SparkSession, base: str) -> DataFrame:
    """Error of predicting the training mean on a key-hash hold-out (1 in 5 pairs).

    ``reference_baseline`` is the training variance (mean squared deviation,
    no square root), the figure the recommendation report compares against.
    """
    r = _ratings(spark, base).withColumn("_test", R.key_hash_bucket("user_id", "item_id", 5) == 0)
    return R.mean_baseline(r, train=~F.col("_test"), test=F.col("_test")).select(
        "n_train", "n_test", "mean", "baseline_rmse", "reference_baseline"
    )


# ---------------------------------------------------------------- models


def als_item_factors(spark: SparkSession, base: str) -> DataFrame:
    shared_dir(spark)
    return M.item_factors(M.fit_als(_ratings(spark, base), **NEIGHBOUR_MODEL))


def _split_80_20(spark, base):
    # Written once: both sides then come from the same draw, whatever is computed again.
    s = materialize(R.random_split(_ratings(spark, base), {"train": 0.8, "test": 0.2}, 0), "rating_split")
    return s.where(F.col("split") == "train").drop("split"), s.where(F.col("split") == "test").drop("split")


def als_predict_pairs(spark: SparkSession, base: str) -> DataFrame:
    shared_dir(spark)
    train, test = _split_80_20(spark, base)
    model = M.fit_als(train, **STUDY_MODEL)
    return M.predict(model, test).select("user_id", "item_id", "rating", "prediction")


def als_holdout_report(spark: SparkSession, base: str) -> DataFrame:
    return M.error_metrics(als_predict_pairs(spark, base))


def als_user_top5(spark: SparkSession, base: str) -> DataFrame:
    shared_dir(spark)
    model = M.fit_als(_ratings(spark, base), **STUDY_MODEL)
    top = M.user_top_items(model, 5)
    movies = read_table(spark, base, "movies").select("item_id", "title")
    return top.join(movies, "item_id", "left").select("user_id", "rank", "item_id", "score", "title")


def als_tuning_report(spark: SparkSession, base: str) -> DataFrame:
    """Grid search on a 60/20/20 split, winner scored on test, compared with the mean."""
    shared_dir(spark)
    s = materialize(
        R.random_split(_ratings(spark, base), {"train": 0.6, "validation": 0.2, "test": 0.2}, 0), "rating_split"
    )
    train = s.where(F.col("split") == "train").drop("split")
    valid = s.where(F.col("split") == "validation").drop("split")
    test = s.where(F.col("split") == "test").drop("split")
    model, rank, it, reg, v_rmse = M.grid_search(train, valid)
    t_rmse = M.rmse(model, test)
    # Training and validation are appended (duplicates kept) for the mean.
    seen = train.unionByName(valid).withColumn("_part", F.lit("seen"))
    both = seen.unionByName(test.withColumn("_part", F.lit("test")))
    b = R.mean_baseline(both, train=F.col("_part") == "seen", test=F.col("_part") == "test")
    return b.select(
        F.lit(rank).cast("int").alias("rank"),
        F.lit(it).cast("int").alias("max_iter"),
        F.lit(reg).cast("double").alias("reg"),
        F.lit(v_rmse).cast("double").alias("validation_rmse"),
        F.lit(t_rmse).cast("double").alias("test_rmse"),
        "baseline_rmse",
        F.col("reference_baseline"),
        (F.try_divide(F.col("reference_baseline") - F.lit(t_rmse), F.col("reference_baseline")) * 100).alias(
            "reference_gain_pct"
        ),
    )


def model_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """Five nearest items per item (sum-of-norms score) over trained item factors."""
    shared_dir(spark)
    factors = M.item_factors(M.fit_als(_ratings(spark, base), **NEIGHBOUR_MODEL))
    return M.item_neighbours(factors, 5, "sum_norm")


def click_message_parse(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Accepted clicks; rejected messages are written to ``quarantine`` with their offsets and reasons."""
    messages = read_table(spark, base, "click_messages")
    C.rejected_clicks(messages).write.mode("overwrite").parquet(quarantine or job_dir(spark, "rejected_clicks"))
    return C.parse_clicks(messages)


def neighbour_hit_report(spark: SparkSession, base: str) -> DataFrame:
    """Do model recommendations name items that users go on to rate, more often than popular items do?

    A fifth of the rated pairs, chosen by key, is held out. Every user with
    pairs on both sides is one trial: the neighbours of the item rated last are
    set against the five most-rated items, both without items already rated.
    """
    shared_dir(spark)
    r = _ratings(spark, base).withColumn("_test", R.key_hash_bucket("user_id", "item_id", 5) == 0)
    train = r.where(~F.col("_test")).drop("_test")
    neighbours = M.item_neighbours(M.item_factors(M.fit_als(train, **NEIGHBOUR_MODEL)), 5, "sum_norm")
    return M.hit_report(train, r.where("_test").drop("_test"), neighbours)


def import_rating_files(
    spark: SparkSession, ratings_path: str, raters_path: str, movies_path: str, out: str | None = None
) -> DataFrame:
    """Read ``::``-separated rating, user and movie files into typed tables under ``out``.

    Returns every rating with its rater and movie; their columns are null
    where the files don't know the user or item.
    """
    out = out or job_dir(spark, "rating_files")
    read_separated_text(spark, ratings_path, RATINGS).write.mode("overwrite").parquet(f"{out}/ratings")
    raters = read_separated_text(spark, raters_path, RATERS)
    raters = raters.withColumn("zip", F.when(F.col("zip") != "", F.col("zip")))
    raters.write.mode("overwrite").parquet(f"{out}/raters")
    R.movies_typed(read_separated_text(spark, movies_path, MOVIES)).write.mode("overwrite").parquet(f"{out}/movies")
    ratings, raters, movies = (spark.read.parquet(f"{out}/{t}") for t in ("ratings", "raters", "movies"))
    return ratings.join(raters, "user_id", "left").join(movies, "item_id", "left").select(
        *ratings.columns, "gender", "age", "occupation", "zip", "title", "genre_list"
    )


def click_recommend_with_model(spark: SparkSession, base: str) -> DataFrame:
    """Model neighbours, then every click's unseen neighbours."""
    clicks = C.parse_clicks(read_table(spark, base, "click_messages"))
    return M.recommend_unseen(clicks, model_neighbours(spark, base), _ratings(spark, base).select("user_id", "item_id"))
