"""Histograms and column statistics.

Buckets follow ``numpy.arange``-style edges: ``lo + k * width`` in double
while below ``stop``. Bucket k holds ``edge_k <= v < edge_k+1`` and the last
bucket is closed. Counting is one partially-aggregated ``groupBy`` over a
bucket index computed by expression; several widths share one scan by
exploding the widths. The bucket grid (bounded by the parameters, not by the
data) is joined in so empty buckets report 0.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

def arange_edges(lo: float, stop: float, width: float) -> list[float]:
    """Edges ``lo + k * width`` (double arithmetic) for k >= 0 while below ``stop``."""
    edges, k = [], 0
    while True:
        e = lo + k * width
        if e >= stop:
            return edges
        edges.append(e)
        k += 1


def _fixed_bucket(v: Column, lo: Column, width: Column, nb: Column) -> Column:
    """Bucket index for ``lo + k*width`` edges, consistent with the double edges.

    ``floor((v - lo) / width)`` can be off by one next to an edge because the
    edges themselves are rounded; compare against the recomputed edges and
    step once to land exactly where ``edge_k <= v < edge_k+1`` puts it.
    """
    k0 = F.floor((v - lo) / width)
    k1 = F.when(v < lo + k0 * width, k0 - 1).otherwise(k0)
    k = F.when(v >= lo + (k1 + 1) * width, k1 + 1).otherwise(k1)
    last_edge = lo + nb * width
    # v on the last edge joins the last bucket; beyond it is out of range.
    return (
        F.when(v.isNull() | F.isnan(v), None)
        .when((v < lo) | (v > last_edge), None)
        .when(v == last_edge, nb - 1)
        .when(k >= nb, None)
        .otherwise(k)
        .cast("int")
    )


def histogram_fixed_width(
    spark: SparkSession, values: DataFrame, col: str, lo: float, stop: float, widths: Sequence[float]
) -> DataFrame:
    """Counts per ``(width, bucket)`` for each width: ``width, bucket, lo, hi, n``."""
    grid_rows = []
    for w in widths:
        edges = arange_edges(lo, stop, w)
        for k in range(len(edges) - 1):
            grid_rows.append((float(w), k, float(edges[k]), float(edges[k + 1]), len(edges) - 1))
    grid = spark.createDataFrame(
        grid_rows,
        T.StructType([
            T.StructField("width", T.DoubleType()),
            T.StructField("bucket", T.IntegerType()),
            T.StructField("lo", T.DoubleType()),
            T.StructField("hi", T.DoubleType()),
            T.StructField("nb", T.IntegerType()),
        ]),
    )
    nbs = {float(w): len(arange_edges(lo, stop, w)) - 1 for w in widths}
    spec = F.array(*[F.struct(F.lit(float(w)).alias("w"), F.lit(nbs[float(w)]).alias("nb")) for w in widths])
    v = F.col(col).cast("double")
    exploded = values.select(v.alias("_v")).where(F.col("_v").isNotNull()).select(
        "_v", F.explode(spec).alias("_s")
    )
    counts = (
        exploded.select(
            F.col("_s.w").alias("width"),
            _fixed_bucket(F.col("_v"), F.lit(float(lo)), F.col("_s.w"), F.col("_s.nb")).alias("bucket"),
        )
        .where(F.col("bucket").isNotNull())
        .groupBy("width", "bucket")
        .count()
    )
    # There are no more counts than buckets of the requested widths: bounded by parameters.
    return grid.join(F.broadcast(counts), ["width", "bucket"], "left").select(
        "width", "bucket", "lo", "hi", F.coalesce("count", F.lit(0)).cast("bigint").alias("n")
    )


def edge_bucket(v: Column, edges: Sequence[float]) -> Column:
    """Bucket index for explicit edges; last bucket closed; others null."""
    n = len(edges) - 1
    expr = F.when(v.isNull() | F.isnan(v.cast("double")), None)
    expr = expr.when((v < F.lit(edges[0])) | (v > F.lit(edges[-1])), None)
    for k in range(n):
        expr = expr.when(v < F.lit(edges[k + 1]), F.lit(k))
    return expr.otherwise(F.lit(n - 1)).cast("int")


def histogram_edges(
    spark: SparkSession, values: DataFrame, col: str, edges: Sequence[float], labels: Sequence[str]
) -> DataFrame:
    """Counts per labelled bucket of explicit edges: ``bucket, lo, hi, label, n``."""
    if len(labels) != len(edges) - 1:
        raise ValueError("one label per bucket")
    grid = spark.createDataFrame(
        [(k, float(edges[k]), float(edges[k + 1]), labels[k]) for k in range(len(labels))],
        "bucket int, lo double, hi double, label string",
    )
    counts = (
        values.select(edge_bucket(F.col(col).cast("double"), edges).alias("bucket"))
        .where(F.col("bucket").isNotNull())
        .groupBy("bucket")
        .count()
    )
    # One count per labelled bucket at most.
    return grid.join(F.broadcast(counts), "bucket", "left").select(
        "bucket", "lo", "hi", "label", F.coalesce("count", F.lit(0)).cast("bigint").alias("n")
    )


def covariance_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sample covariance (divisor n - 1) of every ordered column pair: ``i, j, cov``.

    One aggregation computes the upper triangle; the lower is mirrored.
    """
    cols = list(cols)
    aggs = []
    for a in range(len(cols)):
        for b in range(a, len(cols)):
            aggs.append(F.covar_samp(cols[a], cols[b]).alias(f"c_{a}_{b}"))
    row = df.agg(*aggs)
    entries = []
    for a in range(len(cols)):
        for b in range(len(cols)):
            lo_, hi_ = min(a, b), max(a, b)
            entries.append(F.struct(F.lit(cols[a]).alias("i"), F.lit(cols[b]).alias("j"), F.col(f"c_{lo_}_{hi_}").alias("cov")))
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def vector_moments(df: DataFrame, vec_col: str, width: int) -> DataFrame:
    """Mean and sample covariance of the positions of a vector column: ``i, j, n, mean_i, mean_j, cov``.

    A vector counts if it has ``width`` elements that are all finite numbers.
    All ``width * width`` rows are there, with null means if no vector counts
    and null covariances (divisor n - 1) below two. Every task multiplies its
    vectors in batches and passes on one table of products about its own mean,
    row by row, so the rows of all tables are added up in many tasks.
    """
    if width < 1:
        raise ValueError("vectors need a width of 1 at least")

    def merged(one: tuple, other: tuple) -> tuple:
        """Count, mean and products of two disjoint sets of vectors; the products are all rows, or those of row ``i``."""
        (n, mean, products, i), (m, mean2, products2, _) = one, other
        apart = mean2 - mean
        between = np.outer(apart, apart) if i is None else apart[i] * apart
        return n + m, mean + apart * (m / (n + m)), products + products2 + between * (n * m / (n + m)), i

    def of_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            vectors = batch.column(0)
            values = vectors.filter(pc.equal(pc.list_value_length(vectors), width)).flatten()
            table = values.to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
            table = table[np.isfinite(table).all(axis=1)]
            if len(table):
                mean = table.mean(axis=0)
                own = len(table), mean, (table - mean).T @ (table - mean), None
                total = own if total is None else merged(total, own)
        if total:
            n, mean, products, _ = total
            columns = [np.arange(width, dtype=np.int32), np.full(width, n), [mean.tobytes()] * width, [r.tobytes() for r in products]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["i", "n", "mean", "products"])

    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, tuple] = {}
        for batch in batches:
            for i, n, mean, products in zip(*[c.to_pylist() for c in batch.columns]):
                own = n, np.frombuffer(mean), np.frombuffer(products), i
                totals[i] = merged(totals[i], own) if i in totals else own
        for n, mean, products, i in totals.values():
            lists = [pa.array([x], pa.list_(pa.float64())) for x in (mean, products)]
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([n]), *lists], ["i", "n", "mean", "products"])

    rows = df.select(F.col(vec_col).cast("array<double>")).mapInArrow(of_vectors, "i int, n long, mean binary, products binary")
    sums = rows.repartition("i").mapInArrow(of_rows, "i int, n long, mean array<double>, products array<double>")
    positions = df.sparkSession.range(width).select(F.col("id").cast("int").alias("i")).join(sums, "i", "left")
    pairs = positions.withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(width - 1))))
    return pairs.select(
        "i", "j", F.coalesce("n", F.lit(0)).alias("n"),
        F.get("mean", "i").alias("mean_i"), F.get("mean", "j").alias("mean_j"),
        F.when(F.col("n") > 1, F.get("products", "j") / (F.col("n") - 1)).alias("cov"),
    )


def column_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, min and max of each column in one pass: ``signal, n, mean, min, max``."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.avg(c).alias(f"a{i}"),
            F.min(c).alias(f"lo{i}"),
            F.max(c).alias(f"hi{i}"),
        ]
    row = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("signal"),
            F.col(f"n{i}").cast("bigint").alias("n"),
            F.col(f"a{i}").cast("double").alias("mean"),
            F.col(f"lo{i}").cast("double").alias("min"),
            F.col(f"hi{i}").cast("double").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def histograms_fixed_width(spark: SparkSession, df: DataFrame, specs) -> DataFrame:
    """Several fixed-width histograms from one scan: ``histogram, width, bucket, lo, hi, n``.

    ``specs`` is a list of ``(name, value, keep, lo, stop, widths)`` where
    ``value`` is a Column and ``keep`` an optional Column filter. Each frame
    is expanded into one entry per (histogram, width) it feeds, bucketed,
    and all counts come out of a single partially-aggregated ``groupBy``.
    """
    grid_rows, entries = [], []
    for name, value, keep, lo, stop, widths in specs:
        for w in widths:
            edges = arange_edges(lo, stop, w)
            nb = len(edges) - 1
            grid_rows += [(name, float(w), k, float(edges[k]), float(edges[k + 1])) for k in range(nb)]
            v = value.cast("double") if keep is None else F.when(keep, value.cast("double"))
            entries.append(
                F.struct(
                    F.lit(name).alias("h"), F.lit(float(w)).alias("w"), F.lit(float(lo)).alias("lo"),
                    F.lit(nb).alias("nb"), v.alias("v"),
                )
            )
    grid = spark.createDataFrame(grid_rows, "histogram string, width double, bucket int, lo double, hi double")
    e = df.select(F.explode(F.array(*entries)).alias("e")).where(F.col("e.v").isNotNull())
    counts = (
        e.select(
            F.col("e.h").alias("histogram"),
            F.col("e.w").alias("width"),
            _fixed_bucket(F.col("e.v"), F.col("e.lo"), F.col("e.w"), F.col("e.nb")).alias("bucket"),
        )
        .where(F.col("bucket").isNotNull())
        .groupBy("histogram", "width", "bucket")
        .count()
    )
    # There are no more counts than requested buckets: bounded by the parameters.
    return grid.join(F.broadcast(counts), ["histogram", "width", "bucket"], "left").select(
        "histogram", "width", "bucket", "lo", "hi", F.coalesce("count", F.lit(0)).cast("bigint").alias("n")
    )
