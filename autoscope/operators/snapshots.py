"""Versions of a key-value table in hash buckets; an update rewrites only the buckets that it touches.

A store is a folder. ``data`` holds the rows, a folder for each run and bucket.
``versions/<name>`` is a small table that says where each bucket's rows are, so
versions share the buckets between which nothing changed. It is written last:
a run that fails leaves no version, and readers of older ones aren't disturbed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from autoscope.operators.keyed import upsert
from autoscope.session import materialize

BUCKET = "bucket_"
PLACES = "bucket int, folder string, schema string"


def _places(spark: SparkSession, store: str, version: str) -> list:
    """One row for each bucket, in order; ``folder`` is null for an empty one."""
    return spark.read.schema(PLACES).parquet(f"{store}/versions/{version}").orderBy("bucket").collect()


def _rows(spark: SparkSession, store: str, places: list) -> DataFrame:
    schema = T.StructType.fromJson(json.loads(places[0].schema))
    folders = [f"{store}/{p.folder}" for p in places if p.folder]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_version(spark: SparkSession, store: str, version: str) -> DataFrame:
    """All rows of one version."""
    return _rows(spark, store, _places(spark, store, version))


def write_version(
    updates: DataFrame, store: str, version: str, before: str | None = None, keys: Sequence[str] = ("key",), buckets: int = 256
) -> DataFrame:
    """Write the version ``before`` with the rows of ``updates`` in place of those with equal ``keys``; returns it.

    Without ``before`` the version holds the updates alone. The number of
    buckets is that of the store's first version; choose it so that a bucket
    is worth a file. Rows with a null key are added and replace nothing.
    An existing version is never overwritten.
    """
    spark = updates.sparkSession
    old = _places(spark, store, before) if before else []
    buckets = len(old) or buckets
    rows = materialize(updates.withColumn(BUCKET, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")), "updates")
    touched = {r[0] for r in rows.select(BUCKET).distinct().collect()}
    merged = rows
    replaced = [p for p in old if p.bucket in touched]
    if replaced:
        stored = _rows(spark, store, replaced)
        merged = upsert(stored.withColumn(BUCKET, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")), rows, keys)
    run = f"data/{uuid.uuid4().hex}"
    merged.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(f"{store}/{run}")
    unchanged = {p.bucket: p.folder for p in old}
    schema = old[0].schema if old else updates.schema.json()
    places = [(b, f"{run}/{BUCKET}={b}" if b in touched else unchanged.get(b), schema) for b in range(buckets)]
    spark.createDataFrame(places, PLACES).coalesce(1).write.mode("errorifexists").parquet(f"{store}/versions/{version}")
    return read_version(spark, store, version)
