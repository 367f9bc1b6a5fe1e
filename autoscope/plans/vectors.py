"""Jobs over stored embedding vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from autoscope.operators.histogram import vector_moments


def vector_covariance(spark: SparkSession, base: str, width: int = 64) -> DataFrame:
    """Means and covariances of all pairs of positions in the stored embeddings of ``width`` numbers."""
    return vector_moments(spark.read.parquet(f"{base}/embeddings.parquet"), "embedding", width)
