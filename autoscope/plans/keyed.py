"""Key-value publishing and versioned-store jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autoscope.functions.columns import id_list_text
from autoscope.functions.registry import expand_by_version
from autoscope.operators import keyed as K
from autoscope.operators import ratings as R
from autoscope.operators import recommend as M
from autoscope.plans.ratings import NEIGHBOUR_MODEL
from autoscope.session import job_dir, shared_dir
from autoscope.sources.tables import read_table

# Record splitters by firmware version prefix: a regular-expression delimiter each.
VERSION_SPLITTERS = {"1.": r"[,{}]", "2.": r"[,:{}]", "3.": r"[\s,{}:\"]+"}
# For cells of other versions, or without one.
DEFAULT_SPLITTER = r"[\s,{}:\"]+"


def seen_list_entries(ratings: DataFrame) -> DataFrame:
    """``UI-<user>`` keys with the user's rated item ids, ascending, repeats kept."""
    s = R.seen_items(ratings)
    return s.select(F.concat(F.lit("UI-"), F.col("user_id").cast("string")).alias("key"), id_list_text("items").alias("value"))


def neighbour_list_entries(neighbours: DataFrame) -> DataFrame:
    """``UU-<item>`` keys with the item's neighbour ids in rank order."""
    lists = M.neighbour_lists(neighbours)
    return lists.select(
        F.concat(F.lit("UU-"), F.col("item_id").cast("string")).alias("key"), id_list_text("neighbours").alias("value")
    )


def publish_snapshot(spark: SparkSession, updates: DataFrame, new_path: str, old_path: str | None = None) -> DataFrame:
    """Upsert ``updates`` into the snapshot at ``old_path`` and write it to ``new_path``.

    The old snapshot is only read; the result is a new version, so readers of
    the old one are never disturbed.
    """
    if old_path is not None and old_path.rstrip("/") == new_path.rstrip("/"):
        raise ValueError("a new snapshot must not overwrite the one it reads")
    merged = updates if old_path is None else K.upsert(spark.read.parquet(old_path), updates)
    merged.write.mode("errorifexists").parquet(new_path)
    return spark.read.parquet(new_path)


def offline_neighbour_publish(spark: SparkSession, base: str, old_snapshot: str | None = None) -> DataFrame:
    """Factorise ratings, rank five neighbours per item, publish seen and neighbour lists."""
    shared_dir(spark)
    ratings = read_table(spark, base, "ratings")
    factors = M.item_factors(M.fit_als(ratings, **NEIGHBOUR_MODEL))
    neighbours = M.item_neighbours(factors, 5, "sum_norm")
    updates = seen_list_entries(ratings).unionByName(neighbour_list_entries(neighbours))
    return publish_snapshot(spark, updates, job_dir(spark, "kv_snapshot"), old_snapshot)


def versioned_latest_scan(
    spark: SparkSession, base: str, start: str = "20260320", end: str = "20260410", partitions: int = 12
) -> DataFrame:
    """Newest cell of each (DATE, VIN, CARTYPE) with ``start <= DATE < end``, spread over ``partitions``."""
    cells = read_table(spark, base, "vehicle_cells").where((F.col("DATE") >= start) & (F.col("DATE") < end))
    latest = K.latest_versions(cells, ["DATE", "VIN", "CARTYPE"])
    return latest.repartition(partitions).select("DATE", "VIN", "CARTYPE", "DATA", "version")


def split_records_by_version(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of each stored cell, split by the rule of its firmware version.

    The version is the ``fw`` field of the cell's JSON; deleted cells (null
    DATA) yield no tokens, and cells of other or no version are split by the
    default rule.
    """
    cells = read_table(spark, base, "vehicle_cells").where(F.col("DATA").isNotNull())
    cells = cells.withColumn("fw", F.get_json_object("DATA", "$.fw"))
    out = expand_by_version(cells, "fw", "DATA", VERSION_SPLITTERS, DEFAULT_SPLITTER)
    return out.select("DATE", "VIN", "CARTYPE", "version", "fw", "pos", "token")
