"""autoscope: Spark-native analytics for vehicle telemetry, ratings-based
recommendation and point-of-interest ingestion.

Every operator takes and returns DataFrames; the heavy lifting (scans,
windows, joins, aggregates, model fitting, streams) runs on Spark.
"""

__all__ = ["session"]
