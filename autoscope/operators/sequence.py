"""Previous / next row of an ordered series, without one task per series.

``lag``/``lead`` over ``Window.partitionBy(vin)`` put a whole vehicle in one
task; a vehicle that sends a third of all frames would then stall the job.
Here the series is cut into time buckets: the window runs per
``(keys, bucket)``, and the first (or last) row of each bucket takes its
neighbour from the adjacent non-empty bucket. Those edge rows come from a
per-bucket aggregate (partially aggregated before the shuffle) and a small
window over buckets, joined back on ``(keys, bucket)``. The result equals a
window over the whole series; the work per task is bounded by the rows of
one vehicle in one bucket, which the sample rate bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_MS = 600_000

_B = "_seq_bucket"
_IN = "_seq_in"
_EDGE = "_seq_is_edge"
_CROSS = "_seq_cross"
_LAST = "_seq_last"


def with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    out: str,
    *,
    direction: str = "prev",
    time_col: str = "ts",
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Add ``out``: a struct of ``carry`` from the previous or next row.

    Rows are ordered within each ``keys`` group by ``order`` ascending with
    nulls first, then by the ``carry`` columns, so rows that tie on the whole
    order carry equal values. ``out`` is null when there is no such row.
    ``time_col`` must be non-null and be the first order column; it picks
    the bucket.
    """
    if direction not in ("prev", "next"):
        raise ValueError("direction must be 'prev' or 'next'")
    full = list(order) + [c for c in carry if c not in order]
    if full[0] != time_col:
        raise ValueError("the time column must lead the order")
    shift = F.lag if direction == "prev" else F.lead
    pick = F.max_by if direction == "prev" else F.min_by

    d = df.withColumn(_B, F.floor(F.col(time_col) / F.lit(bucket_ms)).cast("bigint"))
    part = [*keys, _B]
    val = F.struct(*[F.col(c) for c in carry])
    w = Window.partitionBy(*part).orderBy(*[F.col(c).asc_nulls_first() for c in full])
    inner = (
        d.withColumn(_IN, shift(val, 1).over(w))
        .withColumn(_EDGE, shift(F.lit(1), 1).over(w).isNull())
    )
    edges = d.groupBy(*part).agg(pick(val, F.struct(*[F.col(c) for c in full])).alias(_LAST))
    wb = Window.partitionBy(*keys).orderBy(_B)
    cross = edges.select(*part, shift(F.col(_LAST), 1).over(wb).alias(_CROSS))
    joined = inner.join(cross, part, "left")
    return joined.withColumn(
        out, F.when(F.col(_EDGE), F.col(_CROSS)).otherwise(F.col(_IN))
    ).drop(_B, _IN, _EDGE, _CROSS)
