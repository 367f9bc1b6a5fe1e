"""Loose-JSON access through Spark's VARIANT type.

Crawled and stored responses spell numbers as strings, use ``[]`` for empty
fields and are sometimes truncated. ``try_parse_json`` turns unreadable text
into null, and these helpers read a path only when it holds the expected
kind of value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text) -> Column:
    """VARIANT of a JSON text; null when the text is null or not valid JSON."""
    return F.try_parse_json(F.col(text) if isinstance(text, str) else text)


def kind(v: Column, path: str) -> Column:
    """The variant type name at ``path`` (``STRING``, ``BIGINT``, ``ARRAY<…>``, …)."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_object(v: Column) -> Column:
    return F.schema_of_variant(v).startswith("OBJECT")


def string_at(v: Column, path: str) -> Column:
    """The value at ``path`` if it is a JSON string, else null."""
    return F.when(kind(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def scalar_text_at(v: Column, path: str) -> Column:
    """A string or number at ``path`` as text; null for arrays, objects and absence."""
    k = kind(v, path)
    return F.when(
        (k == "STRING") | k.startswith("BIGINT") | k.startswith("INT") | k.startswith("DECIMAL")
        | (k == "DOUBLE") | (k == "FLOAT") | (k == "SMALLINT") | (k == "TINYINT"),
        F.try_variant_get(v, path, "string"),
    )


def int_at(v: Column, path: str) -> Column:
    """An integer written as a JSON number or a digit string at ``path``."""
    t = F.trim(scalar_text_at(v, path))
    return F.when(t.rlike(r"^[-+]?\d+$"), t.try_cast("bigint"))
