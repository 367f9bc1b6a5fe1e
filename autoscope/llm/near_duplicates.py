"""Near-duplicate documents by one-permutation MinHash, confirmed on full shingle sets.

1. One hash of every shingle both picks a bin and competes in it; empty bins
   borrow from full ones (optimal densification). The bins are cut into bands.
2. Texts with equal shingle sets are one class, known by its lowest id.
3. Classes that share a band are candidates. A bucket gives a star of edges
   from its lowest id, not all pairs, and edges whose sketches are far apart
   are dropped. What hangs together then is a cluster: all links are inside
   clusters.
4. The texts of clusters are compared in full. A cluster too large for one
   task is cut into blocks, twice with different cuts, which joins most of what
   is linked. Links between the parts that are left can only join texts that
   share one of their rarest shingles, so only such texts meet again. Pages of
   one template share frequent shingles only and don't.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autoscope.llm.components import connected_components
from autoscope.llm.hashing import hash_words, mix, runs, shingle_set, slices, text_bytes
from autoscope.session import materialize

BAND_ROWS = 6
# A pair at the threshold shares no band with this probability.
MISS = 1e-6
# Candidates whose estimated similarity is below this share of the threshold are chance.
SKETCH_SHARE = 0.5
# 8 MB.
FILTER_BITS = 1 << 26
BLOCK_DOCS, BLOCK_SHINGLES = 1024, 1_000_000
# Shingles are counted in so many slots, whatever their number (8 MB).
COUNT_SLOTS = 1 << 20


def band_count(similarity: float) -> int:
    return math.ceil(math.log(MISS) / math.log(1 - similarity**BAND_ROWS))


def bin_minima(shingles: np.ndarray, bins: int, order: np.ndarray) -> np.ndarray:
    """One value for each bin, from a sorted non-empty set.

    ``order[i, j]`` ranks bin j among the lenders of bin i: an empty bin takes
    the value of the full bin that it ranks first, so similar sets borrow alike.
    """
    at = ((shingles >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
    first = np.concatenate(([0], np.flatnonzero(at[1:] != at[:-1]) + 1))
    full = at[first].astype(np.int64)
    values = np.zeros(bins, np.uint64)
    values[full] = shingles[first]
    if len(full) < bins:
        empty = np.ones(bins, bool)
        empty[full] = False
        empty = np.flatnonzero(empty)
        values[empty] = values[full[np.argmin(order[np.ix_(empty, full)], axis=1)]]
    return values


def _signatures(shingle: int, bands: int):
    bins = bands * BAND_ROWS
    order = np.random.default_rng(11).integers(0, 1 << 32, (bins, bins), dtype=np.uint32)
    salt = mix(np.arange(1, bands + 1, dtype=np.uint64))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                words = hash_words(text_bytes(part.column("text")))
                rows: list[tuple] = []
                for i in range(part.num_rows):
                    own = shingle_set(words.hashes[words.first[i] : words.first[i + 1]], shingle)
                    if not len(own):
                        rows.append((0, None, None, None))
                        continue
                    digest = np.array([mix(own).sum(), mix(own ^ salt[0]).sum()], np.uint64).tobytes()
                    values = mix(bin_minima(own, bins, order))
                    keys = salt
                    for row in values.reshape(bands, BAND_ROWS).T:
                        keys = mix(keys * np.uint64(31) + row)
                    rows.append((len(own), digest, keys.view(np.int64), values.astype(np.uint8).tobytes()))
                n, digests, keys, sketches = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pa.array(n, pa.int64()),
                        pa.array(digests, pa.binary()),
                        pa.array(keys, pa.list_(pa.int64())),
                        pa.array(sketches, pa.binary()),
                    ],
                    ["id", "n_shingles", "digest", "bands", "sketch"],
                )

    return sign


def linked_labels(sets: list[np.ndarray], similarity: Fraction) -> np.ndarray:
    """For each set the lowest index that it is linked with, directly or through others."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    renumbered = np.cumsum(counts > 1) - 1
    column, owner = renumbered[column[shared]], owner[shared]
    by_column = np.argsort(column, kind="stable")
    column, owner = column[by_column], owner[by_column]
    common = np.zeros((n, n), np.float32)
    width = 4096
    for start in range(0, int((counts > 1).sum()), width):
        a, b = np.searchsorted(column, (start, start + width))
        table = np.zeros((n, width), np.float32)
        table[owner[a:b], column[a:b] - start] = 1
        common += table @ table.T
    sizes = np.array([len(s) for s in sets])
    both = common.astype(np.int64)
    links = both * similarity.denominator >= (sizes[:, None] + sizes[None] - both) * similarity.numerator
    np.fill_diagonal(links, True)
    labels = np.arange(n)
    while True:
        lower = np.where(links, labels[None], n).min(axis=1)
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def _shingle_sets(batch: pa.RecordBatch, shingle: int) -> Iterator[np.ndarray]:
    for part in slices(batch, "text", 1 << 20):
        words = hash_words(text_bytes(part.column("text")))
        yield from (shingle_set(words.hashes[a:b], shingle) for a, b in zip(words.first, words.first[1:]))


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (mix(shingles) % np.uint64(COUNT_SLOTS)).astype(np.int64)


def rarest(shingles: np.ndarray, counts: np.ndarray, similarity: Fraction) -> np.ndarray:
    """So many of a set's rarest shingles that every set similar enough has one of them among its own rarest.

    Two such sets share at least the threshold's part of either one. Were all
    shared shingles outside the rarest ones of one set, too few would be left.
    This holds for any order that all sets are sorted by, so shared slots of
    ``counts`` cost time but no link.
    """
    n = len(shingles)
    least = -(-n * similarity.numerator // similarity.denominator)
    return shingles[np.lexsort((shingles, counts[_slots(shingles)]))[: n - least + 1]]


def _rare_shingles(texts: DataFrame, shingle: int, similarity: Fraction) -> DataFrame:
    """``id, part, component, size, rare`` for the rows ``id, part, component, text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNT_SLOTS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount(_slots(np.concatenate(list(_shingle_sets(part, shingle)))), minlength=COUNT_SLOTS)
        used = np.flatnonzero(total)
        for a in range(0, len(used), 100_000):
            own = used[a : a + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(total[own])], ["slot", "n"])

    found = texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNT_SLOTS, np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = list(_shingle_sets(part, shingle))
                rare = [rarest(own, shared.value, similarity).view(np.int64) for own in sets]
                yield pa.RecordBatch.from_arrays(
                    [*part.select(["id", "part", "component"]).columns, pa.array([len(x) for x in sets], pa.int64()), pa.array(rare, pa.list_(pa.int64()))],
                    ["id", "part", "component", "size", "rare"],
                )

    return texts.select("id", "part", "component", "text").mapInArrow(
        pick, "id long, part long, component long, size long, rare array<long>"
    )


def _link_groups(rows: DataFrame, shingle: int, similarity: Fraction) -> DataFrame:
    """``id, root`` for the rows ``group, id, text``: the lowest id linked within the group."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, roots = [], []
        for table in runs(batches, "group"):
            own = table.column("id").to_numpy()
            order = np.argsort(own, kind="stable")
            sets: list[np.ndarray] = []
            for batch in table.select(["text"]).combine_chunks().to_batches():
                sets += _shingle_sets(batch, shingle)
            own = own[order]
            ids.append(own)
            roots.append(own[linked_labels([sets[i] for i in order], similarity)])
            if len(ids) == 1000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (ids, roots)], ["id", "root"])
                ids, roots = [], []
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (ids, roots)], ["id", "root"])

    spread = rows.select("group", "id", "text").repartition("group").sortWithinPartitions("group")
    return spread.mapInArrow(link, "id long, root long")


def _blocks(seed: int, count: Column) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(seed)), count)


def _likely(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``docs`` without most rows whose id is not in ``members``, so that their texts are not shuffled.

    Hashed ids are marked in ``FILTER_BITS`` bits, whatever their number, so
    the table sent to every executor has a fixed size. The more members there
    are, the more other rows pass; none of the members is left out.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    marks = members.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = docs.withColumn("_bucket", bucket).join(F.broadcast(marks), "_bucket")
    return held.where(byte.bitwiseAND(F.call_function("shiftleft", F.lit(1), (bit % 8).cast("int"))) != 0).select(docs.columns)


def _candidates(classes: DataFrame, similarity: float) -> DataFrame:
    """``id, centre``: star edges of the buckets, without those between unlike sketches."""
    buckets = classes.select("id", F.explode("bands").alias("key"))
    centres = buckets.groupBy("key").agg(F.min("id").alias("centre"), F.count("*").alias("n")).where("n > 1")
    edges = buckets.join(centres.select("key", "centre"), "key").where("id != centre").select("id", "centre").distinct()
    sketches = classes.select("id", "sketch")
    pairs = edges.join(sketches, "id").join(
        sketches.select(F.col("id").alias("centre"), F.col("sketch").alias("other")), "centre"
    )
    least = similarity * SKETCH_SHARE

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (
                    np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                    for c in ("sketch", "other")
                )
                yield batch.select(["id", "centre"]).filter(pa.array((a == b).mean(axis=1) >= least))

    return pairs.mapInArrow(near, "id long, centre long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle: int = 5, similarity: float = 0.8
) -> DataFrame:
    """``id_col, n_shingles, component_id, kept`` for every row of ``docs``.

    Words are separated by white space and A-Z count as a-z. Two documents
    are linked if their sets of ``shingle``-word runs have a Jaccard
    similarity of at least ``similarity``; ``component_id`` is the lowest id
    reachable over links. A text with fewer words is one run of all of them.
    Null and empty texts have no shingles and are linked with nothing. Equal
    texts are always linked. Ids are whole numbers and not null; rows that
    repeat an id are taken as further copies of it. Other columns are ignored.
    """
    exact = Fraction(similarity).limit_denominator(10_000)
    bands = band_count(similarity)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = materialize(
        docs.mapInArrow(
            _signatures(shingle, bands), "id long, n_shingles long, digest binary, bands array<long>, sketch binary"
        ),
        "signatures",
    )
    lowest = signed.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("class"))
    lowest = materialize(lowest, "classes")
    # Read once for each of the joins that find the candidates.
    classes = materialize(signed.join(lowest.select(F.col("class").alias("id")), "id").dropDuplicates(["id"]), "class_signatures")
    clusters = connected_components(_candidates(classes, similarity), "id", "centre")
    members = materialize(
        clusters.join(classes.select("id", "n_shingles"), "id"), "clusters"
    )
    sizes = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    )
    texts = _likely(docs, members).join(members.join(sizes, "component").select("id", "component", "blocks"), "id").dropDuplicates(["id"])
    texts = materialize(texts, "cluster_texts")

    def linked(rows: DataFrame, *group) -> DataFrame:
        return _link_groups(rows.withColumn("group", F.xxhash64("component", *group)), shingle, exact)

    roots = materialize(linked(texts, _blocks(1, F.col("blocks"))), "links")
    large = texts.where("blocks > 1")
    if large.limit(1).count():
        roots = _join_blocks(large, roots, linked, shingle, exact)
    found = (
        signed.select("id", "n_shingles", "digest")
        .join(lowest, "digest", "left")
        .join(roots.select(F.col("id").alias("class"), "root"), "class", "left")
    )
    component = F.coalesce("root", "class", "id")
    return found.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept")
    )


def _join_blocks(large: DataFrame, roots: DataFrame, linked, shingle: int, similarity: Fraction) -> DataFrame:
    """``roots`` with the parts of clusters that were cut into blocks joined over all their links."""
    again = materialize(linked(large, F.lit("again"), _blocks(2, F.col("blocks"))), "links")
    parts = materialize(connected_components(roots.unionByName(again), "id", "root"), "parts")
    placed = large.select("id", "component").join(parts.select("id", F.col("component").alias("part")), "id")
    divided = placed.groupBy("component").agg(F.min("part").alias("a"), F.max("part").alias("b")).where("a != b")
    open_ids = placed.join(divided.select("component"), "component", "left_semi").select("id", "part")
    texts = materialize(large.select("id", "component", "text").join(open_ids, "id"), "divided_clusters")
    met = _meetings(_rare_shingles(texts, shingle, similarity))
    last = linked(texts.select("id", "text").join(met, "id"), "block", "visit")
    last = materialize(last, "links")
    joined = connected_components(parts.select("id", F.col("component").alias("root")).unionByName(last), "id", "root")
    return joined.withColumnRenamed("component", "root")


def _meetings(rare: DataFrame) -> DataFrame:
    """``id, component, block, visit``: groups in which texts of different parts meet if they share a rare shingle.

    The texts with one shingle are cut into blocks. Those outside their
    largest part also visit every other block.
    """
    share = F.greatest(F.lit(1 / BLOCK_DOCS), F.col("size") / BLOCK_SHINGLES)
    holders = rare.select("id", "part", share.alias("share"), F.col("component").alias("cluster"), F.explode("rare").alias("rare"))
    holders = materialize(holders.select("id", "part", "share", F.xxhash64("cluster", "rare").alias("component")), "rare_shingles")
    by_part = holders.groupBy("component", "part").agg(
        F.sum("share").alias("share"), F.bit_xor(F.xxhash64("id")).alias("a"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("b")
    )
    shared = by_part.groupBy("component").agg(
        F.count("*").alias("parts"),
        F.max_by("part", F.struct("share", "part")).alias("main"),
        F.ceil(F.sum("share")).alias("blocks"),
        F.greatest(F.ceil(F.sum("share") - F.max("share")), F.lit(1)).alias("visits"),
        F.bit_xor("a").alias("a"),
        F.bit_xor("b").alias("b"),
    ).where("parts > 1")
    # Copies share many rare shingles; the same texts need to meet once.
    once = shared.groupBy("a", "b").agg(F.min(F.struct("component", "main", "blocks", "visits")).alias("x")).select("x.*")
    members = holders.join(materialize(once, "shared_shingles"), "component").withColumn("own", _blocks(3, F.col("blocks")))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    home = members.select("id", "component", F.col("own").alias("block"), every("visits").alias("visit"))
    guests = members.where("part != main and blocks > 1").withColumn("visit", _blocks(4, F.col("visits")))
    guests = guests.select("id", "component", "own", "visit", every("blocks").alias("block")).where("block != own")
    return home.unionByName(guests.drop("own"))


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """The group of copies that every document belongs to, on three-word shingles."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return near_duplicates(docs, shingle=3, similarity=0.85)
