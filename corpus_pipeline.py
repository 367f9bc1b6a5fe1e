"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the stage before it kept and returns
those it keeps, with the same columns; the last one returns sequences. Every
stage's result is written to the shared folder, so a failure costs no earlier
stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autoscope.llm.decontamination import decontaminate
from autoscope.llm.language import identify, learn_languages
from autoscope.llm.line_dedup import drop_site_lines
from autoscope.llm.near_duplicates import near_duplicates
from autoscope.llm.packing import pack_documents, word_tokenizer
from autoscope.session import materialize


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised with enough certainty."""
    model = learn_languages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    # The given columns stay as they are, whatever their names.
    row = docs.select(F.struct(*docs.columns).alias("_row"), F.col("text").alias("_read"))
    return identify(row, model, "_read").where(~F.col("lang_rejected")).select("_row.*")


def without_site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats; those with no text left are dropped."""
    cleaned = drop_site_lines(docs).where(F.length(F.trim("text")) > 0)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    # Ids may be missing or shared by different texts, so rows get a key, which must be the same whenever it is read.
    keyed = materialize(docs.withColumn("_key", F.monotonically_increasing_id()), "keyed_documents")
    # The copies are written first: Spark then knows their size, and moves no text if they are few.
    copies = materialize(near_duplicates(keyed, "_key").where(~F.col("kept")).select("_key"), "copies")
    return keyed.join(copies, "_key", "left_anti").select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 4096."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("language identification", known_languages),
    ("site line removal", without_site_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark_items),
    ("sequence packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, over all documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
