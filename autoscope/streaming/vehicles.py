"""Frame stream -> the current state of every vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from autoscope.operators.telemetry import vehicle_state

BATCH_SECONDS = 5


def start_state_stream(frames: DataFrame, out: str, checkpoint: str, *, available_now: bool = False) -> StreamingQuery:
    """Keep the state of every vehicle and write the states that each micro-batch changes.

    Spark holds one row of maxima per vehicle, so no frame comes too late to
    count and none has to be kept. A batch that runs again overwrites its own
    folder.
    """

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    w = vehicle_state(frames).writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=f"{BATCH_SECONDS} seconds")
    return w.start()


def current_states(written: DataFrame) -> DataFrame:
    """The latest written state of each vehicle, from the folders of ``start_state_stream``."""
    columns = [c for c in written.columns if c not in ("vin", "batch_id")]
    return written.groupBy("vin").agg(F.max_by(F.struct(*columns), "batch_id").alias("state")).select("vin", "state.*")
