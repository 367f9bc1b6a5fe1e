"""Hashing the words of many texts at once, with numpy over Arrow's own buffers.

Words are runs of bytes between separators, in UTF-8; A-Z count as a-z. The
hash of a word is a polynomial over its bytes, taken from running sums, so no
text is turned into Python strings and there is no loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
# Bytes hashed at once; each takes some forty bytes of memory meanwhile.
_PIECE = 1 << 17

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: ASCII characters other than letters and digits.
PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_VALUES = _byte_values()


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole number (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Texts(NamedTuple):
    """UTF-8 bytes of consecutive texts; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


def text_bytes(column: pa.Array) -> Texts:
    """The bytes of a string column; nulls are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def slices(batch: pa.RecordBatch, column: str | int, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with at most so many bytes of text, or one row."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes, dtype=np.int64) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


class Words(NamedTuple):
    """Word hashes of consecutive texts; those of text i are ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray


def hash_words(texts: Texts, separators: np.ndarray = WHITE_SPACE, head: int | None = None) -> Words:
    """The hashes of all words, in order, or of their first ``head`` bytes."""
    data, offsets = texts
    hashes, places = [], []
    a = 0
    while a < len(data):
        b = a + _PIECE
        while b < len(data) and not separators[data[b]]:  # end a piece at a separator
            ahead = np.flatnonzero(separators[data[b : b + _PIECE]])
            b += int(ahead[0]) if len(ahead) else _PIECE
        piece = data[a:b]
        n = len(piece)
        inside = ~separators[piece]
        edges = np.zeros(n + 1, bool)  # where a text begins
        edges[offsets[np.searchsorted(offsets, a) : np.searchsorted(offsets, a + n, "right")] - a] = True
        edges[0] = edges[n] = True
        starts = np.flatnonzero(inside & (edges[:-1] | np.concatenate(([True], ~inside[:-1]))))
        ends = np.flatnonzero(inside & (edges[1:] | np.concatenate((~inside[1:], [True])))) + 1
        if head:
            ends = np.minimum(ends, starts + head)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_VALUES[piece] * _powers(_BASE, n), out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * _powers(_INVERSE, n)[starts]))
        places.append(starts + a)
        a = b
    if not hashes:
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    return Words(np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets))


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """The hashes of all runs of ``size`` words."""
    n = max(len(words) - size + 1, 0)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + words[i : i + n]
    return mix(total)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct shingles of one text; a shorter text is one shingle, an empty one has none."""
    return np.unique(windows(words, min(size, len(words)))) if len(words) else words[:0]


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The tables of rows with equal ``key`` from batches that are sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if held and held[-1].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if a:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)
