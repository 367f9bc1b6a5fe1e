"""Finding benchmark items inside training documents.

Every document is read in windows as long as an item; one that is shorter
than the item is a single window. A window and an item
are compared by 64-bit SimHash fingerprints of their weighted shingles; the
fingerprints of items are indexed by blocks of bits, one more than the radius
allows to differ, so every item within the radius agrees in a block. Exact
weighted similarity then decides.

A window that reaches the similarity must hold at least that share of an
item's shingles, so only windows that do, counted with running sums, get a
fingerprint; this leaves nothing out.

Documents are never shuffled. Items go to the executors in parts of bounded
size, and each part is held against all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autoscope.llm.hashing import PUNCTUATION, hash_words, mix, slices, text_bytes, windows

SHINGLE = 5
# Windows at a similarity of 0.8 differ from their item in about ten of 64 bits, and rarely in twenty.
RADIUS = 20
# Bytes of items sent to the executors at once.
PART_BYTES = 16 << 20


def fingerprints(shingles: np.ndarray) -> np.ndarray:
    """The SimHash of each row of shingles; a repeated shingle weighs as often as it occurs."""
    bits = np.unpackbits(mix(shingles)[..., None].view(np.uint8), axis=-1)
    heavy = 2 * bits.sum(axis=-2, dtype=np.int32) > shingles.shape[-1]
    return np.packbits(heavy, axis=-1).view(np.uint64)[..., 0]


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared shingles over all shingles, each counted as often as it occurs."""
    values, place = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = np.bincount(place[: len(a)], minlength=len(values)), np.bincount(place[len(a) :], minlength=len(values))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


class FingerprintIndex:
    """Finds all fingerprints within a Hamming distance of ``radius``."""

    def __init__(self, prints: np.ndarray, radius: int = RADIUS):
        self.prints, self.radius = prints, radius
        cuts = np.linspace(0, 64, radius + 2).astype(int)
        self.blocks = [(np.uint64(a), np.uint64((1 << int(b - a)) - 1)) for a, b in zip(cuts, cuts[1:])]
        self.tables = []
        for shift, mask in self.blocks:
            key = (prints >> shift) & mask
            order = np.argsort(key, kind="stable")
            self.tables.append((key[order], order))

    def near(self, fingerprint: np.uint64) -> np.ndarray:
        """Indices of the fingerprints within the radius."""
        found = np.zeros(len(self.prints), bool)
        for (shift, mask), (keys, order) in zip(self.blocks, self.tables):
            a, b = np.searchsorted(keys, [(fingerprint >> shift) & mask, ((fingerprint >> shift) & mask) + np.uint64(1)])
            found[order[a:b]] = True
        found = np.flatnonzero(found)
        return found[np.bitwise_count(self.prints[found] ^ fingerprint) <= self.radius]


class ItemIndex:
    """Benchmark items by their length, ready to be looked for in texts."""

    def __init__(self, ids: list[int], texts: list[str | None], similarity: float):
        self.similarity = similarity
        words = hash_words(text_bytes(pa.array(texts, pa.string())), PUNCTUATION)
        by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
        for item, a, b in zip(ids, words.first, words.first[1:]):
            if b - a >= SHINGLE:
                by_length.setdefault(int(b - a), []).append((item, windows(words.hashes[a:b], SHINGLE)))
        self.lengths = {
            n: ([i for i, _ in own], [s for _, s in own], FingerprintIndex(fingerprints(np.stack([s for _, s in own]))))
            for n, own in by_length.items()
        }
        every = [(s, np.full(len(s), n)) for n, own in by_length.items() for _, s in own]
        pairs = np.unique(np.stack([np.concatenate(x).astype(np.uint64) for x in zip(*every)]), axis=1) if every else np.zeros((2, 0), np.uint64)
        self.shingles, self.owners = pairs  # sorted by shingle, then by the length of the items that hold it
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.shingles >> np.uint64(42)] = True

    def find(self, words: np.ndarray) -> dict[int, tuple[float, int, int]]:
        """For each item in a text: the best similarity, and the window's first word and length."""
        found: dict[int, tuple[float, int, int]] = {}
        own = windows(words, SHINGLE)
        maybe = np.flatnonzero(self.seen[own >> np.uint64(42)])
        low, high = np.searchsorted(self.shingles, own[maybe]), np.searchsorted(self.shingles, own[maybe], "right")
        maybe, low, high = maybe[high > low], low[high > low], high[high > low]
        if not len(maybe):
            return found
        at = np.repeat(maybe, high - low)
        length = self.owners[np.concatenate([np.arange(a, b) for a, b in zip(low, high)])].astype(int)
        for n in np.unique(length):
            items, shingles, index = self.lengths[n]
            least = math.ceil(self.similarity * (n - SHINGLE + 1) - 1e-9)
            size = min(n - SHINGLE + 1, len(own))
            hits = at[length == n]
            if len(hits) < least:
                continue
            # Windows that start near a hit and hold enough of them.
            starts = np.unique((hits[:, None] - np.arange(size)).ravel())
            starts = starts[(starts >= 0) & (starts <= len(own) - size)]
            starts = starts[np.searchsorted(hits, starts + size) - np.searchsorted(hits, starts) >= least]
            for start, fingerprint in zip(starts, fingerprints(own[starts[:, None] + np.arange(size)]) if len(starts) else ()):
                for k in index.near(fingerprint):
                    if found.get(items[k], (0,))[0] < 1:
                        score = weighted_similarity(own[start : start + size], shingles[k])
                        if score >= self.similarity and score > found.get(items[k], (0,))[0]:
                            found[items[k]] = (score, int(start), size + SHINGLE - 1)
        return found


def _one_case(text: Column) -> Column:
    """``text`` in lower case, with the letter that becomes two in capitals written as two."""
    return F.replace(F.lower(text), F.lit("ß"), F.lit("ss"))


def _parts(benchmark: DataFrame, id_col: str, text_col: str, similarity: float) -> Iterator[ItemIndex]:
    """Indexes over runs of items of at most ``PART_BYTES``, or one item."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(id_col, _one_case(F.col(text_col))).where(F.col(text_col).isNotNull()).toLocalIterator():
        if texts and size + len(row[1]) > PART_BYTES:
            yield ItemIndex(ids, texts, similarity)
            ids, texts, size = [], [], 0
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
    yield ItemIndex(ids, texts, similarity)


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    similarity: float = 0.8,
) -> DataFrame:
    """``id_col, item_col, similarity, start_word, n_words`` for every benchmark item found in a document.

    Words are letters and digits, whatever their case. The similarity is that of
    the most similar window on five-word shingles. Items of fewer than five
    words can't be told from ordinary text and match nothing, as do null and
    empty texts. Items that are equal all match. Other columns are ignored.
    """
    fields = docs.select(id_col).schema
    fields = fields.add(item_col, benchmark.schema[item_col].dataType)
    for name, kind in (("similarity", "double"), ("start_word", "long"), ("n_words", "long")):
        fields = fields.add(name, kind)
    spark = docs.sparkSession

    def search(index) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "_text", 1 << 20):
                    words = hash_words(text_bytes(part.column("_text")), PUNCTUATION)
                    rows = [
                        (i, item, *match)
                        for i, (a, b) in enumerate(zip(words.first, words.first[1:]))
                        for item, match in index.value.find(words.hashes[a:b]).items()
                    ]
                    if rows:
                        at, items, *rest = zip(*rows)
                        yield pa.RecordBatch.from_arrays(
                            [part.column(0).take(pa.array(at)), pa.array(items), *map(pa.array, rest)], fields.names
                        )

        return docs.select(id_col, _one_case(F.col(text_col)).alias("_text")).mapInArrow(find, fields)

    parts = [spark.sparkContext.broadcast(x) for x in _parts(benchmark, item_col, item_text_col, similarity)]
    return reduce(DataFrame.unionByName, map(search, parts))


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; options as for ``benchmark_matches``.

    Ids may be null or shared by different texts.
    """
    keyed = docs.withColumn("_key", F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")))
    found = benchmark_matches(keyed, benchmark, id_col="_key", text_col=text_col, **options).select("_key").distinct()
    return keyed.join(found, "_key", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return benchmark_matches(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet"))
