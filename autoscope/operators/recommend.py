"""Recommendation: matrix factorisation, evaluation, neighbour lists, unseen items.

Training uses Spark ML's ALS (blocked, distributed; its checkpoints go to
the session's shared checkpoint folder). Neighbour and top-item searches use
the exact top-k of :mod:`autoscope.operators.neighbours`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autoscope.operators.neighbours import top_k_partners
from autoscope.session import shared_dir

# Ids that are ranked together.
ITEMS_PER_CELL = 1 << 16


def fit_als(
    ratings: DataFrame,
    rank: int = 10,
    max_iter: int = 2,
    reg: float = 0.01,
    seed: int = 0,
    checkpoint_interval: int = 5,
) -> ALSModel:
    """Explicit-feedback ALS on ``user_id, item_id, rating``.

    ``regParam`` is passed explicitly (the DataFrame API's default is 0.1).
    Unknown users or items at scoring time are dropped, never scored NaN.
    Iterations checkpoint to the session's shared checkpoint folder, so a
    long fit does not rebuild its whole lineage after a lost executor.
    """
    shared_dir(ratings.sparkSession)
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        seed=seed,
        userCol="user_id",
        itemCol="item_id",
        ratingCol="rating",
        coldStartStrategy="drop",
        checkpointInterval=checkpoint_interval,
    )
    return als.fit(ratings.select("user_id", "item_id", "rating"))


def item_factors(model: ALSModel) -> DataFrame:
    return model.itemFactors.select(
        F.col("id").cast("bigint").alias("item_id"), F.transform("features", lambda x: x.cast("double")).alias("features")
    )


def user_factors(model: ALSModel) -> DataFrame:
    return model.userFactors.select(
        F.col("id").cast("bigint").alias("user_id"), F.transform("features", lambda x: x.cast("double")).alias("features")
    )


def predict(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Model scores for pairs whose user and item were both trained; others dropped."""
    return model.transform(pairs).withColumn("prediction", F.col("prediction").cast("double"))


def error_metrics(scored: DataFrame, prediction: str = "prediction", actual: str = "rating") -> DataFrame:
    """``n, rmse, mae, false_positives, false_negatives`` in one aggregation.

    False positive: predicted >= 4 but rated <= 1; false negative: predicted
    <= 1 but rated >= 4.
    """
    p, r = F.col(prediction), F.col(actual)
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.pow(p - r, 2))).alias("rmse"),
        F.avg(F.abs(p - r)).alias("mae"),
        F.count_if((p >= 4) & (r <= 1)).alias("false_positives"),
        F.count_if((p <= 1) & (r >= 4)).alias("false_negatives"),
    )


def rmse(model: ALSModel, pairs: DataFrame) -> float:
    row = predict(model, pairs).agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2))).alias("r")).first()
    return float("nan") if row["r"] is None else float(row["r"])


def grid_search(
    train: DataFrame,
    validation: DataFrame,
    ranks: Sequence[int] = (6, 10),
    iterations: Sequence[int] = (4, 8),
    regs: Sequence[float] = (0.01, 0.02),
    seed: int = 0,
):
    """Fit every (rank, iterations, reg) in nesting order; lowest validation RMSE wins, earliest on ties.

    Returns ``(best_model, rank, iterations, reg, validation_rmse)``. Each fit is
    a distributed job on the same cached split.
    """
    best = None
    for rank in ranks:
        for it in iterations:
            for reg in regs:
                m = fit_als(train, rank, it, reg, seed)
                e = rmse(m, validation)
                if best is None or e < best[4]:
                    best = (m, rank, it, reg, e)
    return best


def user_top_items(model: ALSModel, k: int = 5) -> DataFrame:
    """Each user's k best items by predicted score (seen items not excluded).

    Exact top-k by dot product with norm pruning: ``user_id, rank, item_id, score``.
    """
    top = top_k_partners(
        user_factors(model), item_factors(model), k=k, metric="dot", id_col="user_id", right_id_col="item_id"
    )
    return top.select(F.col("id").alias("user_id"), "rank", F.col("partner_id").alias("item_id"), "score")


def item_neighbours(vectors: DataFrame, k: int = 5, metric: str = "sum_norm", include_self: bool = True) -> DataFrame:
    """``item_id, rank, neighbour_id, score``: the k most similar items per item."""
    top = top_k_partners(vectors, k=k, metric=metric, id_col="item_id", vec_col="features", include_self=include_self)
    return top.select(F.col("id").alias("item_id"), "rank", F.col("partner_id").alias("neighbour_id"), "score")


def neighbour_lists(neighbours: DataFrame) -> DataFrame:
    """``item_id, neighbours``: the neighbour ids of each item in rank order (at most k)."""
    return neighbours.groupBy("item_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "neighbour_id"))), lambda s: s["neighbour_id"]).alias(
            "neighbours"
        )
    )


def popularity_places(ratings: DataFrame) -> DataFrame:
    """``item_id, place``: 1 for the most-rated item, ties to the smaller id.

    Items are ranked within cells of equal rating count and neighbouring ids;
    the cells' sizes say how many items come before each.
    """
    items = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    items = items.withColumn("cell", F.floor(F.col("item_id") / ITEMS_PER_CELL))
    cells = items.groupBy("n", "cell").agg(F.count(F.lit(1)).alias("size")).toPandas()
    cells = cells.sort_values(["n", "cell"], ascending=[False, True])
    cells["before"] = cells["size"].cumsum() - cells["size"]
    before = ratings.sparkSession.createDataFrame(cells[["n", "cell", "before"]], "n long, cell long, before long")
    own = F.row_number().over(Window.partitionBy("n", "cell").orderBy("item_id"))
    return items.withColumn("own", own).join(before, ["n", "cell"]).select("item_id", (F.col("before") + F.col("own")).alias("place"))


def hit_report(train: DataFrame, test: DataFrame, neighbours: DataFrame, k: int = 5) -> DataFrame:
    """``users, model_hits, popular_hits``: users whose recommendation list holds an item they rate later.

    Users count if they have rows in ``train`` and ``test``, which share no
    (user, item) pair. The model list is the neighbours of the item a user
    rated last; the popular list is the ``k`` most-rated items. Items that the
    user has rated in ``train`` are left out of both.
    """
    pair = ["user_id", "item_id"]
    later = test.select(*pair).distinct()
    trials = train.groupBy("user_id").agg(F.max(F.struct("rated_at", "item_id"))["item_id"].alias("clicked"))
    trials = trials.join(later.select("user_id").distinct(), "user_id", "left_semi")
    near = neighbours.select(F.col("item_id").alias("clicked"), F.col("neighbour_id").alias("item_id"))
    # A pair of the test rows is never one of the training rows, so a match is an unseen item.
    model = trials.join(near, "clicked").join(later, pair, "left_semi").select("user_id").distinct()

    places = popularity_places(train)
    seen = train.select(*pair).distinct().withColumn("seen", F.lit(1)).unionByName(later.withColumn("seen", F.lit(0)))
    # An item is on the popular list if fewer than k unseen ones stand above it.
    above = F.sum("seen").over(Window.partitionBy("user_id").orderBy("place"))
    placed = seen.join(places, "item_id").withColumn("unseen_above", F.col("place") - 1 - above)
    popular = placed.where((F.col("seen") == 0) & (F.col("unseen_above") < k)).select("user_id").distinct()

    marks = trials.select("user_id").join(model.withColumn("m", F.lit(1)), "user_id", "left")
    marks = marks.join(popular.withColumn("p", F.lit(1)), "user_id", "left")
    return marks.agg(
        F.count("user_id").alias("users"), F.count("m").alias("model_hits"), F.count("p").alias("popular_hits")
    )


def recommend_unseen(clicks: DataFrame, neighbours: DataFrame, rated: DataFrame) -> DataFrame:
    """For each click, the clicked item's neighbours the user has not rated, in rank order.

    ``clicks`` has ``topic, partition, offset, user_id, item_id``;
    ``neighbours`` has ``item_id, rank, neighbour_id``; ``rated`` has
    ``user_id, item_id`` rows. Each click fans out to at most k neighbour
    rows (one null row when the item has none), which are matched with the
    rated pairs on ``(user, item)`` — a key that spreads a heavy user over
    many tasks, unlike shipping whole seen lists. Seen neighbours are nulled
    and skipped when the at most k survivors are gathered back per click, so
    every click keeps its row; an unknown user has seen nothing and an item
    without neighbours gets ``[]``. The clicks are read once.
    """
    key = ["topic", "partition", "offset"]
    fan = clicks.select(*key, "user_id", "item_id").join(
        neighbours.select("item_id", "rank", "neighbour_id"), "item_id", "left"
    )
    seen = rated.select("user_id", F.col("item_id").alias("neighbour_id")).distinct().withColumn("_seen", F.lit(True))
    marked = fan.join(seen, ["user_id", "neighbour_id"], "left")
    keep = F.when(F.col("neighbour_id").isNotNull() & F.col("_seen").isNull(), F.struct("rank", "neighbour_id"))
    gathered = marked.groupBy(*key, "user_id", "item_id").agg(F.collect_list(keep).alias("_r"))
    return gathered.select(
        *key,
        "user_id",
        "item_id",
        F.transform(F.array_sort("_r"), lambda s: s["neighbour_id"]).cast("array<bigint>").alias("recs"),
    )
