"""Streaming jobs that read a whole table as a stream and return their final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from autoscope.operators import clicks as C
from autoscope.session import job_dir
from autoscope.sources.tables import TELEMETRY, read_table, table_path
from autoscope.streaming import clicks as S
from autoscope.streaming import vehicles as V


def hourly_click_trends(spark: SparkSession, base: str) -> DataFrame:
    """The fifty most clicked items of every hour, from the click log read as a stream."""
    out = job_dir(spark, "hourly_click_trends")
    files, partitions = S.log_intake(read_table(spark, base, "click_messages"))
    log = S.read_click_stream(spark, S.single_file_glob(table_path(base, "click_messages")), files_per_trigger=files)
    counts = S.start_hourly_counts(
        log, f"{out}/counts", f"{out}/checkpoint", available_now=True, log_partitions=partitions
    )
    counts.awaitTermination()
    return C.hourly_trends(spark.read.parquet(f"{out}/counts"), read_table(spark, base, "movies"))


def vehicle_state_stream(spark: SparkSession, base: str) -> DataFrame:
    """The last known value of every signal of each vehicle, from the frames read as a stream."""
    out = job_dir(spark, "vehicle_state")
    frames = spark.readStream.schema(TELEMETRY).parquet(S.single_file_glob(table_path(base, "telemetry")))
    V.start_state_stream(frames, f"{out}/states", f"{out}/checkpoint", available_now=True).awaitTermination()
    return V.current_states(spark.read.parquet(f"{out}/states"))
