"""Exact top-k partners of vectors, found by scoring only blocks that can hold one.

Scores: ``dot`` (a . b), ``sum_norm`` (a . b / (|a| + |b|), which favours
long vectors) and ``cosine``. For each left vector the k best right vectors
are returned, ties going to the higher right id.

Vectors are sorted and cut into blocks: by length, or for the cosine by their
angle to the diagonal. The ends of a block then bound every score it can
give: a . b is at most |a| |b|, and two angles to the same line differ by no
more than the angle between the vectors. A few likely partners are scored
first, so each vector has a k-th score to beat, and blocks that can't reach it
are never sent to its task. The others are scored with array arithmetic,
likely ones first, and skipped as soon as the k-th score is out of reach.
A matrix product first tells which pairs can be among the k best; only those
are scored exactly. There components are added in their order, as a plain sum
does, so equal vectors tie exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autoscope.session import materialize

METRICS = ("dot", "sum_norm", "cosine")
# Vectors in a block (two give a score table of 32 MB), and numbers in one: long vectors make smaller blocks.
BLOCK, BLOCK_NUMBERS = 2048, 1 << 18
# Neighbouring blocks that go to a task together, as powers of two: 16 of the left side, 64 of the right.
LEFT_BITS, RIGHT_BITS = 4, 6
# Vectors that are compared with a block at once, so that the table of results stays in the processor's cache.
ROWS = 128
# Vectors that are scored first.
SEEDS = 2048

BLOCK_COLUMNS = "block long, low double, high double, ids array<long>, places array<double>, vecs array<double>"


def _sorted_blocks(vectors: DataFrame, metric: str, size: int) -> DataFrame:
    """``id, vec`` as one row per block of neighbours in the order of ``places``, longest or least angle first."""
    norm = F.sqrt(F.aggregate("vec", F.lit(0.0), lambda total, x: total + x * x))
    if metric == "cosine":
        # A vector without a direction has no cosine.
        vectors = vectors.where(norm > 0)
        along = F.aggregate("vec", F.lit(0.0), lambda total, x: total + x) / (norm * F.sqrt(F.size("vec")))
        place = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), along)))
    else:
        place = -norm

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            if not batch.num_rows:
                continue
            width = _width(batch.column("vec").value_lengths())
            rows = max(1, min(size, BLOCK_NUMBERS // max(width, 1)))
            for start in range(0, batch.num_rows, rows):
                ids, vecs, places = batch.slice(start, rows).columns
                row = [number, places[0].as_py(), places[-1].as_py(), ids.to_numpy(), places.to_numpy(), vecs.flatten().to_numpy()]
                lists = [pa.array([x], pa.list_(t)) for x, t in zip(row[3:], (pa.int64(), pa.float64(), pa.float64()))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), *[pa.array([x], pa.float64()) for x in row[1:3]], *lists], names
                )
                number += 1

    names = [c.split()[0] for c in BLOCK_COLUMNS.split(", ")]
    placed = vectors.withColumn("place", place).repartitionByRange("place", "id").sortWithinPartitions("place", "id")
    return materialize(placed.mapInArrow(cut, BLOCK_COLUMNS), "vector_blocks")


def _width(lengths: pa.Array) -> int:
    widths = lengths.unique().to_pylist()
    if len(widths) > 1:
        raise ValueError("all vectors must have the same length")
    return widths[0]


def _vectors(row: dict) -> np.ndarray:
    return np.asarray(row["vecs"]).reshape(len(row["ids"]), -1)


def _norms(vectors: np.ndarray) -> np.ndarray:
    squares = np.zeros(len(vectors))
    for i in range(vectors.shape[1]):
        squares += vectors[:, i] * vectors[:, i]
    return np.sqrt(squares)


def _scaled(dots: np.ndarray, na: np.ndarray, nb: np.ndarray, metric: str) -> np.ndarray:
    """Scores from dot products and the lengths of the vectors; -inf where undefined."""
    if metric == "dot":
        return dots
    scale = na + nb if metric == "sum_norm" else na * nb
    return np.divide(dots, scale, out=np.full_like(dots, -np.inf), where=scale != 0)


def _rough_scores(a: np.ndarray, b: np.ndarray, metric: str) -> tuple[np.ndarray, np.ndarray]:
    """The scores of all rows of ``a`` with all of ``b`` but for rounding, and the most that rounding changes in each row."""
    if a.shape[1] != b.shape[1]:
        raise ValueError("all vectors must have the same length")
    na, nb = _norms(a), _norms(b)
    # No score is larger than this.
    most = {"dot": na * nb.max(initial=0), "sum_norm": na, "cosine": np.ones(len(a))}[metric]
    return _scaled(a @ b.T, na[:, None], nb, metric), most * 1e-9


def _scores(a: np.ndarray, b: np.ndarray, metric: str) -> np.ndarray:
    """The score of each row of ``a`` with the same row of ``b``."""
    dots = np.zeros(len(a))
    for i in range(a.shape[1]):
        dots += a[:, i] * b[:, i]
    return _scaled(dots, _norms(a), _norms(b), metric)


def _bounds(places: np.ndarray, low: np.ndarray, high: np.ndarray, metric: str) -> np.ndarray:
    """The most that each vector at ``places`` can score with one between ``low`` and ``high``, rounding included."""
    places = places[:, None]
    if metric == "cosine":
        most = np.cos(np.maximum(0, np.maximum(low - places, places - high)))
    else:
        most = places * low
        if metric == "sum_norm":
            most = np.divide(most, -places - low, out=np.zeros_like(most), where=most != 0)
    return most + np.abs(most) * 1e-9 + 1e-12


def _kth(scores: np.ndarray, k: int) -> np.ndarray:
    """The k-th highest score of each row, -inf if there are fewer."""
    if scores.shape[1] < k:
        return np.full(len(scores), -np.inf)
    return np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]


def _with_needed(left: DataFrame, right: DataFrame, k: int, metric: str) -> DataFrame:
    """``left`` with the score that each vector's k-th partner has at least, and the groups of right blocks to search."""
    # Four numbers for a block of vectors: 16 MB for a billion.
    ends = right.select("block", "low", "high", F.size("ids").alias("n")).orderBy("low", "block").toArrow()
    block, low, high, sizes = (ends[c].to_numpy() for c in ends.column_names)
    if len(block) <= 1 << RIGHT_BITS:
        # A task can search all of so few, and skips what it needn't score by itself.
        groups = F.array(*[F.lit(int(g)) for g in np.unique(block >> RIGHT_BITS)]).cast("array<long>")
        floors = F.transform("places", lambda _: F.lit(float("-inf")))
        # Columns of their own, since both sides may be the same table.
        own = [F.col(c).alias(c) for c in left.columns]
        return left.select(*own).withColumns({"floors": floors, "needed": groups})
    # The longest vectors are likely partners of all; for the cosine, some of every direction are.
    enough = int(np.searchsorted(np.cumsum(sizes), SEEDS)) + 1
    likely = block[:enough] if metric != "cosine" else block[:: max(1, len(block) // max(8, enough))]
    rows = right.where(F.col("block").isin(likely.tolist())).select("ids", "vecs").toArrow().to_pylist()
    each = math.ceil(SEEDS / len(rows)) if rows else 0
    seeds = [(np.array(r["ids"][:each]), _vectors(r)[:each]) for r in rows]
    shared = left.sparkSession.sparkContext.broadcast((block >> RIGHT_BITS, low, high, seeds))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, low, high, seeds = shared.value
        ids = np.concatenate([i for i, _ in seeds]) if seeds else None
        for batch in batches:
            floors, needed = [], []
            for row in batch.to_pylist():
                least, places = np.full(len(row["ids"]), -np.inf), np.array(row["places"])
                if seeds:
                    scores, rounding = _rough_scores(_vectors(row), np.concatenate([v for _, v in seeds]), metric)
                    # Whether a vector may be its own partner or not, this is no more than its k-th score.
                    scores[np.array(row["ids"])[:, None] == ids] = -np.inf
                    least = _kth(scores, k) - rounding
                reached = np.zeros(len(low), bool)
                for start in range(0, len(low), 4096):
                    part = slice(start, start + 4096)
                    reached[part] = (_bounds(places, low[part], high[part], metric) >= least[:, None]).any(axis=0)
                floors.append(least)
                needed.append(np.unique(groups[reached]))
            lists = pa.array(floors, pa.list_(pa.float64())), pa.array(needed, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists], [*batch.schema.names, "floors", "needed"])

    planned = left.mapInArrow(plan, f"{BLOCK_COLUMNS}, floors array<double>, needed array<long>")
    return materialize(planned, "planned_blocks")


def _reaching(a: np.ndarray, b: np.ndarray, least: np.ndarray, metric: str) -> np.ndarray:
    """Which rows of ``b`` can score ``least`` with each row of ``a``, rounding included.

    The score is at least t if the dot product less t times the scale is not
    negative, which is a matrix product of slightly longer vectors.
    """
    na, nb, one = _norms(a), _norms(b), np.ones(len(b))
    most = {"dot": na * nb.max(initial=0), "sum_norm": na, "cosine": np.ones(len(a))}[metric]
    t = np.maximum(least, -most) - most * 1e-9
    scales = {"dot": ([-t], [one]), "sum_norm": ([-t * na, -t], [one, nb]), "cosine": ([-t * na], [nb])}[metric]
    return np.column_stack((a, *scales[0])) @ np.column_stack((b, *scales[1])).T >= 0


def _best(
    own: np.ndarray, others: np.ndarray, ids: np.ndarray, partners: np.ndarray, least: np.ndarray, k: int, metric: str, include_self: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, partner and score of all pairs that reach ``least`` and may be among a row's k best."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for start in range(0, len(own), ROWS):
        part = slice(start, start + ROWS)
        vectors, floors = own[part], least[part].copy()
        new = np.flatnonzero(np.isneginf(floors))
        if len(new):
            rough, rounding = _rough_scores(vectors[new], others, metric)
            if not include_self:
                rough[ids[part][new][:, None] == partners] = -np.inf
            floors[new] = _kth(rough, k) - rounding
        row, column = np.nonzero(_reaching(vectors, others, floors, metric))
        score = _scores(vectors[row], others[column], metric)
        good = (score >= floors[row]) & (score > -np.inf)
        if not include_self:
            good &= ids[part][row] != partners[column]
        found.append((row[good] + start, partners[column[good]], score[good]))
    return tuple(map(np.concatenate, zip(*found)))


def _ranked(row: np.ndarray, partner: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((-partner, -score, row))
    row, partner, score = row[order], partner[order], score[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], partner[first], score[first]


def _group_scorer(k: int, metric: str, include_self: bool):
    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        others = [(np.array(r["ids"]), _vectors(r), r["low"], r["high"]) for r in right.to_pylist()]
        for row in left.to_pylist():
            ids, own, places, least = np.array(row["ids"]), _vectors(row), np.array(row["places"]), np.array(row["floors"])
            ends = np.array([o[2:] for o in others]).reshape(-1, 2)
            bounds = _bounds(places, ends[:, 0], ends[:, 1], metric)
            held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
            for at in np.argsort(-bounds.mean(axis=0), kind="stable"):
                partners, vectors = others[at][:2]
                open_rows = np.flatnonzero(bounds[:, at] >= least)
                row, partner, score = _best(own[open_rows], vectors, ids[open_rows], partners, least[open_rows], k, metric, include_self)
                if not len(row):
                    continue
                held = _ranked(*map(np.concatenate, zip(held, (open_rows[row], partner, score))), k)
                # Rows with k partners have a new score to beat: that of the last one.
                count = np.bincount(held[0], minlength=len(ids))
                full = count == k
                least[full] = np.maximum(least[full], held[2][np.cumsum(count)[full] - 1])
            found.append([ids[held[0]], *held[1:]])
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        types = pa.int64(), pa.int64(), pa.float64()
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["id", "partner_id", "score"])

    return best


def top_k_partners(
    left: DataFrame,
    right: DataFrame | None = None,
    *,
    k: int = 5,
    metric: str = "sum_norm",
    id_col: str = "item_id",
    vec_col: str = "features",
    right_id_col: str | None = None,
    include_self: bool = True,
    block: int = BLOCK,
) -> DataFrame:
    """Top-k right partners per left vector: ``id, rank, partner_id, score``.

    ``right`` defaults to ``left`` (item-to-item neighbours). With
    ``include_self=False`` a row is never its own partner (same id). Vectors
    of different lengths are an error. A pair without a defined score (two
    zero norms) is no partner.
    """
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; use one of {METRICS}")

    def blocks(side: DataFrame, name: str) -> DataFrame:
        vectors = side.where(F.col(vec_col).isNotNull()).select(
            F.col(name).cast("long").alias("id"), F.col(vec_col).cast("array<double>").alias("vec")
        )
        return _sorted_blocks(vectors, metric, block)

    a = blocks(left, id_col)
    b = a if right is None else blocks(right, right_id_col or id_col)
    planned = _with_needed(a, b, k, metric)
    group, part = F.shiftright("block", LEFT_BITS).alias("a"), F.shiftright("block", RIGHT_BITS).alias("b")
    searches = planned.select(group, F.explode("needed").alias("b"), "ids", "places", "vecs", "floors")
    # Each group of right blocks goes to every group of left blocks that needs it, once.
    wanted = planned.select(group, F.explode("needed").alias("b")).distinct()
    sent = b.select(part, "ids", "vecs", "low", "high").join(wanted, "b")
    scored = (
        searches.groupBy("a", "b")
        .cogroup(sent.groupBy("a", "b"))
        .applyInArrow(_group_scorer(k, metric, include_self), "id long, partner_id long, score double")
    )
    order = Window.partitionBy("id").orderBy(F.desc("score"), F.desc("partner_id"))
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("id", F.col("rank").cast("int"), "partner_id", "score")
