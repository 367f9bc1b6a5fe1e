"""Dropping the lines that a site repeats on many of its pages.

For every host, the pages that hold a line are divided by the host's pages.
Lines above a ratio are boilerplate of that site and are dropped from its
pages. Pages with equal text count once, both above and below the line, so a
page that was merely crawled many times doesn't make its own text
boilerplate.

Near copies of a page share most of its lines too. What tells them from
boilerplate is the rest of the pages: around boilerplate it differs, so the
pages that hold the line have many different samples of their word triples,
while near copies have few.

Lines travel as 64-bit hashes and are counted before they are shuffled. The
lines above the ratio are few for each host (at most the lines of a page
divided by the ratio); they are written to the shared folder as one array for
each host and joined back to the pages, whose text is only moved if that
table is too large to be sent to every executor, which Spark decides by its
size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autoscope.session import materialize

# Lines on more than this share of a host's pages don't count as text by which its pages differ.
WIDESPREAD = 0.1
# Word triples are sampled as those whose hash is nearest to either end of the range, before and after this change of bits.
FLIPPED = 0x5555555555555555


def _line_hashes(text: Column) -> Column:
    return F.transform(F.split(text, "\n", -1), lambda x: F.xxhash64(F.trim(x)))


def _host(host_col: str) -> Column:
    return F.coalesce(F.col(host_col).cast("string"), F.lit(""))


def frequent_lines(docs: DataFrame, host_col: str, text_col: str, *, max_ratio: float, min_pages: int) -> DataFrame:
    """``host, line, count, total`` for the lines that are on more than ``max_ratio`` of a host's pages."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    pages = docs.select(
        _host(host_col).alias("host"),
        F.xxhash64(text).alias("page"),
        F.array_distinct(_line_hashes(text)).alias("lines"),
    ).where(F.length(F.trim(text)) > 0)
    # One row for each text of a host; every copy has the same lines.
    pages = pages.groupBy("host", "page").agg(F.first("lines").alias("lines"))
    # A null line stands for the page itself, so one count gives lines and totals.
    counted = (
        pages.select("host", F.explode(F.concat(F.array(F.lit(None).cast("long")), "lines")).alias("line"))
        .groupBy("host", "line")
        .count()
        .where(F.col("count") >= min_pages)
    )
    totals = counted.where(F.col("line").isNull()).select("host", F.col("count").alias("total"))
    common = counted.where(F.col("line").isNotNull() & (F.col("line") != F.xxhash64(F.lit(""))))
    return common.join(totals, "host").where(F.col("count") > F.col("total") * F.lit(max_ratio))


def boilerplate_lines(
    docs: DataFrame, host_col: str, text_col: str, *, max_ratio: float, min_pages: int
) -> DataFrame:
    """``host, lines``: the hashes of the frequent lines whose pages differ in the rest of their text."""
    frequent = materialize(
        frequent_lines(docs, host_col, text_col, max_ratio=max_ratio, min_pages=min_pages), "frequent_lines"
    )
    by_host = frequent.groupBy("host").agg(
        F.collect_list("line").alias("frequent"),
        F.collect_list(F.when(F.col("count") > F.col("total") * WIDESPREAD, F.col("line"))).alias("widespread"),
    )
    pages = docs.select(_host(host_col).alias("host"), F.col(text_col).alias("text")).join(by_host, "host")
    pages = pages.withColumn("lines", F.array_intersect(_line_hashes(F.col("text")), "frequent")).where(F.size("lines") > 0)
    rest = F.filter(F.split("text", "\n", -1), lambda x: ~F.array_contains("widespread", F.xxhash64(F.trim(x))))
    pages = pages.select("host", "lines", F.split(F.trim(F.array_join(rest, " ")), r"\s+", -1).alias("words"))
    words = F.col("words")
    triples = F.transform(words, lambda x, i: F.xxhash64(x, F.get(words, i + 1), F.get(words, i + 2)))
    pages = pages.select("host", "lines", triples.alias("triples"))
    flipped = F.transform("triples", lambda x: x.bitwiseXOR(F.lit(FLIPPED)))
    samples = {"a": F.array_min("triples"), "b": F.array_max("triples"), "c": F.array_min(flipped), "d": F.array_max(flipped)}
    differing = (
        pages.select("host", F.explode("lines").alias("line"), *[x.alias(n) for n, x in samples.items()])
        .groupBy("host", "line")
        .agg(F.greatest(*map(F.approx_count_distinct, samples)).alias("differing"))
    )
    return (
        frequent.join(differing, ["host", "line"])
        .where(F.col("differing") * 2 > F.col("count"))
        .groupBy("host")
        .agg(F.collect_list("line").alias("lines"))
    )


def drop_site_lines(
    docs: DataFrame,
    host_col: str = "source",
    text_col: str = "text",
    *,
    max_ratio: float = 0.01,
    min_pages: int = 5,
) -> DataFrame:
    """``docs`` without their sites' boilerplate lines, with ``n_dropped_lines``.

    A line is dropped if it is on more than ``max_ratio`` of the host's pages
    and on at least ``min_pages`` of them, unless these are near copies of one
    another; spaces around it don't matter.
    Empty lines are kept. Rows without a host form one site. A null text
    stays null; a page may end up empty. Rows are neither lost nor merged,
    and a column named ``n_dropped_lines`` is replaced.
    """
    found = materialize(
        boilerplate_lines(docs, host_col, text_col, max_ratio=max_ratio, min_pages=min_pages), "site_lines"
    ).select(F.col("host").alias("_host"), F.col("lines").alias("_drop"))
    joined = docs.withColumn("_host", _host(host_col)).join(found, "_host", "left")
    lines = F.split(F.col(text_col), "\n", -1)
    kept = F.filter(lines, lambda x: ~F.array_contains(F.col("_drop"), F.xxhash64(F.trim(x))))
    out = joined.withColumn("_kept", F.when(F.col("_drop").isNotNull(), kept))
    return out.withColumns(
        {
            text_col: F.when(F.col("_kept").isNull(), F.col(text_col)).otherwise(F.array_join("_kept", "\n")),
            "n_dropped_lines": F.coalesce(F.size(lines) - F.size("_kept"), F.lit(0)),
        }
    ).select(*[c for c in docs.columns if c != "n_dropped_lines"], "n_dropped_lines")


def documents_without_site_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the lines that its source repeats."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "source", "text")
    return drop_site_lines(docs).select("doc_id", "source", "n_dropped_lines", "text")
