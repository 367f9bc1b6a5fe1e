"""Versions of a key-value table."""

import pytest

from autoscope.operators.keyed import upsert
from autoscope.operators.snapshots import _places, read_version, write_version


def test_an_update_rewrites_only_its_buckets(spark, tmp_path):
    store = str(tmp_path / "store")
    first = spark.createDataFrame([(f"k{i}", str(i)) for i in range(500)] + [(None, "none")], "key string, value string")
    changes = spark.createDataFrame([("k7", "new"), ("k8", None), ("added", "1")], "key string, value string")
    write_version(first, store, "monday", buckets=16)
    second = write_version(changes, store, "tuesday", "monday")
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(second) == rows(upsert(first, changes))
    assert rows(read_version(spark, store, "monday")) == rows(first)
    places = [[p.folder for p in _places(spark, store, v)] for v in ("monday", "tuesday")]
    assert len(places[1]) == 16 and 1 <= sum(a != b for a, b in zip(*places)) <= 3
    # Nothing changes, and the version stands beside the others.
    assert rows(write_version(changes.limit(0), store, "wednesday", "tuesday")) == rows(second)
    with pytest.raises(Exception, match="(?i)exists"):
        write_version(changes, store, "monday")
    assert rows(read_version(spark, store, "monday")) == rows(first)


def test_fields_of_records_and_empty_stores(spark, tmp_path):
    store, keys = str(tmp_path / "store"), ("key", "field")
    fields = spark.createDataFrame([("u1", "age", b"1"), ("u1", "zip", b"2"), ("u2", "age", b"3")], "key string, field string, value binary")
    empty = write_version(fields.limit(0), store, "empty", keys=keys, buckets=4)
    assert empty.count() == 0 and empty.columns == fields.columns
    write_version(fields, store, "full", "empty", keys)
    changed = write_version(fields.limit(1).selectExpr("key", "field", "binary('9') AS value"), store, "changed", "full", keys)
    assert sorted((r.key, r.field, bytes(r.value)) for r in changed.collect()) == [("u1", "age", b"9"), ("u1", "zip", b"2"), ("u2", "age", b"3")]
