"""Declared schemas and readers for the raw input tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a base
folder. Schemas are declared rather than inferred so that a drifting file
fails loudly instead of silently changing types, and so that column pruning
and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TELEMETRY = T.StructType([
    T.StructField("vin", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("carSpeed", T.DoubleType()),
    T.StructField("intakeTemperatureSize", T.DoubleType()),
    T.StructField("meterInstantaneousFuelConsumption", T.DoubleType()),
    T.StructField("drivingCycleMileage", T.DoubleType()),
    T.StructField("drivingCycleFlag", T.IntegerType()),
    T.StructField("engineSpeed", T.DoubleType()),
    T.StructField("gearBox", T.IntegerType()),
    T.StructField("coolWaterTemp", T.DoubleType()),
])

VEHICLE_CELLS = T.StructType([
    T.StructField("DATE", T.StringType()),
    T.StructField("VIN", T.StringType()),
    T.StructField("CARTYPE", T.StringType()),
    T.StructField("DATA", T.StringType()),
    T.StructField("version", T.LongType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.LongType()),
])

RATERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("occupation", T.IntegerType()),
    T.StructField("zip", T.StringType()),
])

MOVIES = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

CLICK_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])

POI_PAGES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("adcode", T.StringType()),
    T.StructField("query_kind", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

SHOPS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("is4S", T.BooleanType()),
    T.StructField("address", T.StringType()),
    T.StructField("tel", T.StringType()),
])

AREA_CODES = T.StructType([T.StructField("adcode", T.StringType())])

GEO_RESPONSES = T.StructType([
    T.StructField("service", T.StringType()),
    T.StructField("request", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS = {
    "telemetry": TELEMETRY,
    "vehicle_cells": VEHICLE_CELLS,
    "ratings": RATINGS,
    "raters": RATERS,
    "movies": MOVIES,
    "click_messages": CLICK_MESSAGES,
    "poi_pages": POI_PAGES,
    "shops": SHOPS,
    "area_codes": AREA_CODES,
    "geo_responses": GEO_RESPONSES,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
