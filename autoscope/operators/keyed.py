"""Key-value and hash tables as DataFrames.

A key-value snapshot is ``key string, value string``; a hash store is
``key string, field string, value binary``. Updates produce a *new*
snapshot (anti-join + union), so a snapshot being read is never
overwritten; an external store can be fed from the result with
``foreachPartition``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def upsert(old: DataFrame, new: DataFrame, keys: Sequence[str] = ("key",)) -> DataFrame:
    """Rows of ``new`` plus rows of ``old`` whose keys ``new`` does not set."""
    keys = list(keys)
    return old.join(new.select(*keys).distinct(), keys, "left_anti").unionByName(new)


def lookup(requested: DataFrame, store: DataFrame, key: str = "key") -> DataFrame:
    """Requested keys with their stored value, null where absent."""
    return requested.select(key).join(store, key, "left")


def hash_store(df: DataFrame, key: Column, fields: dict[str, Column]) -> DataFrame:
    """Rows to ``key, field, value`` entries; a null field value means no entry.

    Values are the UTF-8 bytes of the column's text.
    """
    entries = F.array(*[F.struct(F.lit(name).alias("field"), c.cast("string").alias("text")) for name, c in fields.items()])
    e = df.select(key.alias("key"), F.explode(entries).alias("e"))
    return e.where(F.col("e.text").isNotNull()).select(
        "key", F.col("e.field").alias("field"), F.encode(F.col("e.text"), "UTF-8").alias("value")
    )


def hash_upsert(store: DataFrame, updates: DataFrame) -> DataFrame:
    """Set the given ``(key, field)`` values; every other field keeps its value."""
    return upsert(store, updates, ("key", "field"))


def hash_fields(store: DataFrame, fields: Sequence[str] | None = None, alias: str = "fields") -> DataFrame:
    """Per stored key, a map of the requested fields present (all fields when empty)."""
    s = store if not fields else store.where(F.col("field").isin(list(fields)))
    return s.groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias(alias))


def hash_lookup(requested: DataFrame, store: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """``key, fields, all_fields``: requested fields present, and every field.

    Absent fields are left out; a missing key gives empty maps.
    """
    empty = F.create_map().cast(T.MapType(T.StringType(), T.BinaryType()))
    keys = requested.select("key").distinct()
    out = keys.join(hash_fields(store, fields, "fields"), "key", "left").join(
        hash_fields(store, None, "all_fields"), "key", "left"
    )
    return out.select("key", F.coalesce("fields", empty).alias("fields"), F.coalesce("all_fields", empty).alias("all_fields"))


def latest_versions(cells: DataFrame, keys: Sequence[str], version: str = "version", value: str = "DATA") -> DataFrame:
    """The newest value of each key: ``keys…, value, version``.

    ``max_by`` aggregates partially before the shuffle, so a key with many
    versions never gathers them in one place.
    """
    keys = list(keys)
    return cells.groupBy(*keys).agg(F.max_by(F.struct(F.col(value), F.col(version)), F.col(version)).alias("_n")).select(
        *keys, F.col(f"_n.{value}").alias(value), F.col(f"_n.{version}").alias(version)
    )
