"""Ratings: validation, headline counts, rankings, genres and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALID_STARS = [1.0, 2.0, 3.0, 4.0, 5.0]


def validate(ratings: DataFrame, raters: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings with a ``reason`` column: null when valid, else the first failed check.

    Checks, in order: ``unknown_user`` (not in raters), ``unknown_item`` (not in
    movies), ``bad_rating`` (not a whole star 1–5).
    """
    users = raters.select("user_id", F.lit(True).alias("_known_user")).dropDuplicates(["user_id"])
    items = movies.select("item_id", F.lit(True).alias("_known_item")).dropDuplicates(["item_id"])
    r = ratings.join(users, "user_id", "left").join(items, "item_id", "left")
    reason = (
        F.when(F.col("_known_user").isNull(), F.lit("unknown_user"))
        .when(F.col("_known_item").isNull(), F.lit("unknown_item"))
        .when(~F.col("rating").isin(VALID_STARS) | F.col("rating").isNull(), F.lit("bad_rating"))
    )
    return r.select("user_id", "item_id", "rating", "rated_at", reason.alias("reason"))


def clean_ratings(checked: DataFrame) -> DataFrame:
    """Valid rows only, exact repeats collapsed (re-ratings at other times kept)."""
    return checked.where(F.col("reason").isNull()).drop("reason").dropDuplicates()


def headline_counts(ratings: DataFrame, frames: DataFrame) -> DataFrame:
    """Rating rows, distinct users and items, and vehicles with a position, in one row.

    Both inputs go through one union and one aggregation, so no join of
    one-row results is needed.
    """
    r = ratings.select(F.lit(1).alias("one"), "user_id", "item_id", F.lit(None).cast("string").alias("vin"))
    t = frames.where(F.col("lat").isNotNull()).select(
        F.lit(None).cast("int").alias("one"),
        F.lit(None).cast("bigint").alias("user_id"),
        F.lit(None).cast("bigint").alias("item_id"),
        "vin",
    ).distinct()  # one row per vehicle, before the distinct counts multiply the rows
    return r.unionByName(t).agg(
        F.count("one").alias("ratings"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("item_id").alias("items"),
        F.count_distinct("vin").alias("located_vehicles"),
    )


def top_items(ratings: DataFrame, movies: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most-rated items (ties to the smaller id) with titles: ``rank, item_id, n, title``."""
    counts = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc("item_id")).limit(n)
    # At most n rows: the window without partitioning ranks a bounded set.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("item_id"))))
    return ranked.join(movies.select("item_id", "title"), "item_id", "left").select(
        F.col("rank").cast("int"), "item_id", "n", "title"
    )


def top_users_by_distinct_items(ratings: DataFrame, n: int = 10) -> DataFrame:
    """Users with the most distinct rated items (ties to the smaller id): ``rank, user_id, n``."""
    counts = ratings.select("user_id", "item_id").distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc("user_id")).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("n"), F.asc("user_id"))).cast("int").alias("rank"), "user_id", "n"
    )


def user_favourites(ratings: DataFrame, movies: DataFrame, min_rating: float = 4.0) -> DataFrame:
    """Items the most active user rated above ``min_rating``, with title and raw genres."""
    top1 = top_users_by_distinct_items(ratings, 1).select("user_id")
    liked = (
        ratings.join(F.broadcast(top1), "user_id", "left_semi")  # one row
        .where(F.col("rating") > min_rating)
        .select("user_id", "item_id")
        .distinct()
    )
    return liked.join(movies.select("item_id", "title", "genres"), "item_id", "left").select(
        "user_id", "item_id", "title", "genres"
    )


def seen_items(ratings: DataFrame) -> DataFrame:
    """Every user's rated item ids, repeats kept, ascending: ``user_id, items``."""
    return ratings.groupBy("user_id").agg(F.sort_array(F.collect_list("item_id")).alias("items"))


def genre_list(genres) -> F.Column:
    """Non-empty tokens of a pipe-separated genre field, in order."""
    g = F.col(genres) if isinstance(genres, str) else genres
    return F.filter(F.split(g, r"\|"), lambda t: t != "")


def movies_typed(movies: DataFrame) -> DataFrame:
    return movies.select("item_id", "title", genre_list("genres").alias("genre_list"))


def genre_rating_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: catalogue items, rating rows and mean rating.

    Ratings are reduced to one row per item (count and sum) before they
    meet the catalogue, so the join and the genre fan-out see items, not
    rating rows.
    """
    per_item = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("cnt"), F.sum("rating").alias("total"))
    g = movies.select("item_id", F.explode(F.array_distinct(genre_list("genres"))).alias("genre"))
    j = g.join(per_item, "item_id", "left")
    return j.groupBy("genre").agg(
        F.count(F.lit(1)).alias("items"),
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("ratings"),
        F.try_divide(F.sum("total"), F.sum("cnt")).alias("mean_rating"),
    )


def random_split(df: DataFrame, weights: dict[str, float], seed: int = 0, col: str = "split") -> DataFrame:
    """Label each row with a split drawn at random by ``weights`` (one pass, no sort).

    The same seed on the same input and partitioning gives the same labels.
    """
    total = float(sum(weights.values()))
    # Draw once per row: every branch below must compare the same number.
    df = df.withColumn("_u", F.rand(seed))
    r = F.col("_u")
    acc = 0.0
    expr = None
    names = list(weights)
    for i, name in enumerate(names):
        acc += weights[name] / total
        cond = r < F.lit(acc) if i < len(names) - 1 else F.lit(True)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return df.withColumn(col, expr).drop("_u")


def key_hash_bucket(user, item, buckets: int = 5) -> F.Column:
    """Repeatable split key: first 8 hex digits of md5('<user>_<item>') mod ``buckets``.

    Rows with the same user and item always land together, and SQL engines
    with ``md5`` reproduce it.
    """
    u = F.col(user) if isinstance(user, str) else user
    i = F.col(item) if isinstance(item, str) else item
    h = F.conv(F.substring(F.md5(F.concat_ws("_", u.cast("string"), i.cast("string"))), 1, 8), 16, 10).cast("bigint")
    return F.pmod(h, F.lit(buckets))


def mean_baseline(df: DataFrame, train, test, rating: str = "rating") -> DataFrame:
    """Mean-predictor errors in one aggregation pass, no join.

    ``mean`` is the training mean; ``reference_baseline`` the training
    variance (mean squared deviation, no root); ``baseline_rmse`` the RMSE of
    predicting ``mean`` on the test rows, from the test sums of r and r^2.
    """
    r = F.col(rating)
    agg = df.agg(
        F.count_if(train).alias("n_train"),
        F.count_if(test).alias("n_test"),
        F.avg(F.when(train, r)).alias("mean"),
        F.var_pop(F.when(train, r)).alias("reference_baseline"),
        F.avg(F.when(test, r)).alias("_t1"),
        F.avg(F.when(test, r * r)).alias("_t2"),
    )
    m = F.col("mean")
    mse = F.col("_t2") - 2 * m * F.col("_t1") + m * m
    return agg.withColumn("baseline_rmse", F.sqrt(F.greatest(mse, F.lit(0.0)))).drop("_t1", "_t2")
