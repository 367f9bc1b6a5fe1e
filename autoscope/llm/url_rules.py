"""Judging urls by prefix rules with a sort-merge range join.

A rule names a host and a path; it fits urls of that host and its subdomains
whose path starts with the rule's, and the longest fitting rule wins. With
the labels of a host reversed (``www.example.com`` -> ``com.example.www.``),
the hosts under a rule form one interval of keys, and the intervals of two
rules are either nested or apart. So rule hosts and url hosts are sorted
together and swept once: each rule host opens an interval with the stack of
rules that are active in it, each end of an interval restores the stack
around it, and a url takes the stack of the last boundary before it.

Urls are spread by a salt next to their top-level label, and the boundaries
go to every salt. The rows of one host, however many, are therefore sorted in
many tasks, and no table is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Sorts after every label that can follow a dot.
_AFTER = "\U0010ffff"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The labels of ``host`` from last to first, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules from ``(verdict, "host/path")`` pairs as a table of ``rule, verdict``."""
    return spark.createDataFrame([(r, v) for v, r in rules], "rule string, verdict string")


def _boundaries(rules: DataFrame) -> DataFrame:
    """``key, stack`` at each start and end of a rule host's interval.

    The stack lists the rules of the host and of all hosts around it. A host
    has few labels, so each looks up its parents by equality.
    """
    by_host = (
        rules.select(
            host_key(F.translate(F.substring_index("rule", "/", 1), UPPER, LOWER)).alias("host"),
            F.struct(
                F.length("rule").alias("length"),
                F.expr("substr(rule, length(substring_index(rule, '/', 1)) + 1)").alias("path"),
                F.col("rule"),
                F.col("verdict"),
            ).alias("r"),
        )
        .groupBy("host")
        .agg(F.sort_array(F.collect_set("r"), asc=False).alias("own"))
    )
    labels = F.split(F.col("host"), r"\.", -1)
    around = by_host.select(
        "host",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.size(labels) - 1),
                lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")),
            )
        ).alias("parent"),
    )
    chains = (
        around.join(by_host.withColumnRenamed("host", "parent"), "parent")
        .groupBy("host")
        .agg(
            F.flatten(F.collect_list("own")).alias("inside"),
            F.flatten(F.collect_list(F.when(F.col("parent") != F.col("host"), F.col("own")))).alias("outside"),
        )
    )
    return chains.select(
        F.inline(
            F.array(
                F.struct(F.col("host").alias("key"), F.col("inside").alias("stack")),
                F.struct(F.concat("host", F.lit(_AFTER)).alias("key"), F.col("outside").alias("stack")),
            )
        )
    )


def judge_urls(
    pages: DataFrame, rules: DataFrame, url_col: str = "url", *, default: str = "allow", salts: int = 64
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` for each row.

    ``rules`` has ``rule`` (host, slash, path prefix) and ``verdict``. A url
    that no rule fits, a null url and one without ``://`` get ``default`` and
    a null rule. Repeated rows stay repeated, and columns of ``pages`` named
    like the results are replaced. ``salts`` is the number of groups that the
    urls of one top-level label are spread over.
    """
    names = ["host", "path", "rule", "verdict"]
    carried = [c for c in pages.columns if c not in names]
    urls = pages.select(
        F.struct(*carried).alias("_row"),
        url_host(F.col(url_col)).alias("host"),
        url_path(F.col(url_col)).alias("path"),
        F.pmod(F.hash(F.monotonically_increasing_id()), F.lit(salts)).alias("_salt"),
    ).withColumn("_key", host_key(F.col("host")))
    bounds = _boundaries(rules).select(
        F.col("key").alias("_key"), "stack", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_salt")
    )
    swept = urls.unionByName(bounds, allowMissingColumns=True)
    top = F.substring_index("_key", ".", 1)
    # At equal keys the boundary comes first: a rule holds for its own host.
    order = Window.partitionBy(top, "_salt").orderBy("_key", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    active = F.last("stack", ignorenulls=True).over(order)
    found = swept.withColumn("_active", active).where(F.col("_row").isNotNull())
    fits = F.filter("_active", lambda r: F.col("path").startswith(r["path"]))
    found = found.withColumn("_best", F.array_max(fits))
    return found.select(
        "_row.*",
        "host",
        "path",
        F.col("_best")["rule"].alias("rule"),
        F.coalesce(F.col("_best")["verdict"], F.lit(default)).alias("verdict"),
    )


#: The hosts and paths that pages are taken from or kept out of.
PAGE_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """The rule and verdict of every page's url."""
    pages = spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, PAGE_RULES)).select("page_id", "host", "path", "rule", "verdict")
