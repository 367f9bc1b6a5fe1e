"""Click stream -> unseen-neighbour recommendations and hourly counts, each message handled once.

The stream reads the message log with a declared schema from the earliest
message. Copies of messages handled before are dropped by their offsets,
which Spark keeps in the query's state, and each micro-batch goes to
``foreachBatch``. There the look-up lists are read afresh (so republished
lists apply from the next batch without a restart), clicks are decoded,
rejects go to a quarantine, and results are written to a folder named by the
batch id. A retried batch overwrites its own folder
and the checkpoint records finished batches, so a restart neither loses nor
repeats a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from autoscope.operators import clicks as C
from autoscope.operators import recommend as M
from autoscope.session import settings
from autoscope.sources.tables import CLICK_MESSAGES

# Intake cap of the click stream: records per second per log partition.
MAX_RATE_PER_PARTITION = 8000
BATCH_SECONDS = 5
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
ADAPTIVE = "spark.sql.adaptive.enabled"
# Log partitions whose offsets one task checks; every such task starts a Python process in each micro-batch.
LOG_PARTITIONS_PER_TASK = 4


def single_file_glob(path: str) -> str:
    """Watch one file through a glob of its own name (file sources watch folders or globs)."""
    p = path.rstrip("/")
    return f"{p[:-1]}[{p[-1]}]"


def intake_options(
    fmt: str, options: dict | None = None, log_partitions: int = 1, files_per_trigger: int | None = None
) -> dict:
    """Source options that start at the earliest message and cap a micro-batch, unless ``options`` says otherwise."""
    if fmt == "kafka":
        most = MAX_RATE_PER_PARTITION * BATCH_SECONDS * log_partitions
        return {"startingOffsets": "earliest", "maxOffsetsPerTrigger": str(most)} | (options or {})
    return ({"maxFilesPerTrigger": str(files_per_trigger)} if files_per_trigger else {}) | (options or {})


def log_intake(log: DataFrame) -> tuple[int, int]:
    """How many files of ``log`` a micro-batch may take, and the number of log partitions.

    So many files, whichever they are, keep every log partition under the
    intake cap. It is at least one, since a file is read whole.
    """
    held = log.groupBy("_metadata.file_path", "topic", "partition").count()
    most, partitions = held.agg(F.max("count"), F.count_distinct(F.struct("topic", "partition"))).first()
    return max(1, MAX_RATE_PER_PARTITION * BATCH_SECONDS // (most or 1)), max(1, partitions)


def read_click_stream(
    spark: SparkSession,
    path: str | None = None,
    *,
    fmt: str = "parquet",
    options: dict | None = None,
    log_partitions: int = 1,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """The click log as a stream, earliest first, with a declared schema.

    For a Kafka source (``fmt='kafka'``) the intake cap becomes
    ``maxOffsetsPerTrigger = 8000 * 5 s * partitions``; file sources cap by
    files per trigger, for which ``log_intake`` gives the same rate.
    """
    r = spark.readStream.format(fmt)
    opts = intake_options(fmt, options, log_partitions, files_per_trigger)
    if fmt == "kafka":
        s = r.options(**opts).load()
        return s.select(
            "topic", "partition", "offset", F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"), "timestamp",
        )
    return r.schema(CLICK_MESSAGES).options(**opts).load(path)


def recommend_batch(
    messages: DataFrame, neighbours: DataFrame, rated: DataFrame, dedupe: bool = True
) -> tuple[DataFrame, DataFrame]:
    """(recommendations, rejects) for one batch of messages (deduplicated by key, unless they are distinct already)."""
    clicks = C.parse_clicks(messages, dedupe)
    recs = M.recommend_unseen(clicks, neighbours, rated)
    return recs, C.rejected_clicks(messages, dedupe)


class NewOffsets(StatefulProcessor):
    """Lets each message of a log partition through once.

    The offsets seen so far are kept as intervals. A log is read almost in
    order, so they grow together: the state is about one interval for each
    gap that is still open, however many messages or batches there were.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "starts array<long>, ends array<long>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        intervals = self.seen.get() if self.seen.exists() else ([], [])
        starts, ends = (np.array(x, np.int64) for x in intervals)
        for frame in rows:
            frame = frame.drop_duplicates("offset")
            offsets = frame["offset"].to_numpy()
            before = np.searchsorted(starts, offsets, "right")
            fresh = offsets > np.concatenate(([np.iinfo(np.int64).min], ends))[before]
            starts, ends = joined_intervals(np.concatenate((starts, offsets[fresh])), np.concatenate((ends, offsets[fresh])))
            yield frame[fresh]
        self.seen.update((starts.tolist(), ends.tolist()))


class NewMessages(NewOffsets):
    """``NewOffsets`` for messages that ``packed`` has put together."""

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        frames = (pa.ipc.open_stream(part).read_pandas() for frame in rows for part in frame["messages"])
        return super().handleInputRows(key, frames, timerValues)


def packed(messages: DataFrame) -> DataFrame:
    """``topic, partition, messages``: whole messages of a log partition in Arrow's stream format, some thousand in a row.

    Spark hands its rows to a function with state one by one, which would take far longer than checking their offsets.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = pa.table([batch["topic"], batch["partition"], np.arange(batch.num_rows)], ["topic", "partition", "row"])
            logs = logs.group_by(["topic", "partition"], use_threads=False).aggregate([("row", "list")])
            parts = []
            for places in logs["row_list"]:
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema) as out:
                    out.write_batch(batch.take(places.values))
                parts.append(sink.getvalue().to_pybytes())
            yield from logs.select(["topic", "partition"]).append_column("messages", pa.array(parts, pa.binary())).to_batches()

    return messages.mapInArrow(run, "topic string, partition int, messages binary")


def joined_intervals(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Disjoint intervals of whole numbers in order, with neighbours made one."""
    order = np.argsort(starts)
    starts, ends = starts[order], ends[order]
    apart = starts[1:] > ends[:-1] + 1
    return starts[np.concatenate(([True], apart))[: len(starts)]], ends[np.concatenate((apart, [True]))[: len(ends)]]


def new_messages(messages: DataFrame) -> DataFrame:
    """The stream ``messages`` without copies of messages that it has had before, however late they come."""
    logs = packed(messages).groupBy("topic", "partition")
    return logs.transformWithStateInPandas(NewMessages(), messages.schema, "append", "none")


def start_handling_once(
    messages: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    *,
    available_now: bool = False,
    log_partitions: int | None = None,
) -> StreamingQuery:
    """Call ``handle(new_messages, batch_id)`` for each micro-batch, with every message in one batch only.

    Spark keeps the offsets of handled messages in the query's own state, so
    late messages count and late copies don't, also after a restart. A batch
    may be handled again after a failure, with the same messages, so
    ``handle`` must overwrite what it wrote under the same id.

    With ``log_partitions``, only as many tasks check offsets as that many
    log partitions need. A checkpoint keeps the number it began with.
    """
    spark = messages.sparkSession
    handling = {name: spark.conf.get(name) for name in (SHUFFLE_PARTITIONS, ADAPTIVE)}
    # State of one's own needs this store; a query takes the settings when it starts.
    starting = {STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}
    if log_partitions:
        starting[SHUFFLE_PARTITIONS] = str(-(-log_partitions // LOG_PARTITIONS_PER_TASK))

    def run(batch: DataFrame, batch_id: int) -> None:
        # Checking offsets takes a few fixed tasks; what is done with the messages takes as many as their number asks for.
        with settings(batch.sparkSession, handling):
            fresh = batch.repartition("topic", "partition", "offset").persist()
            try:
                handle(fresh, batch_id)
            finally:
                fresh.unpersist()

    w = new_messages(messages).writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=f"{BATCH_SECONDS} seconds")
    with settings(spark, starting):
        return w.start()


def start_recommendation_stream(
    messages: DataFrame,
    lookups: Callable[[SparkSession], tuple[DataFrame, DataFrame]],
    out: str,
    quarantine: str,
    checkpoint: str,
    *,
    available_now: bool = False,
    log_partitions: int | None = None,
) -> StreamingQuery:
    """Start the recommendation stream.

    ``lookups(spark)`` returns ``(neighbours, rated)`` as of now; it is called
    once per micro-batch.
    """

    def recommend(fresh: DataFrame, batch_id: int) -> None:
        recs, rejects = recommend_batch(fresh, *lookups(fresh.sparkSession), dedupe=False)
        recs.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        rejects.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")

    return start_handling_once(messages, recommend, checkpoint, available_now=available_now, log_partitions=log_partitions)


def start_hourly_counts(
    messages: DataFrame, out: str, checkpoint: str, *, available_now: bool = False, log_partitions: int | None = None
) -> StreamingQuery:
    """Keep click counts per hour, item and user under ``out``; ``C.hourly_trends`` ranks them."""

    def count(fresh: DataFrame, batch_id: int) -> None:
        C.hourly_counts(C.parse_clicks(fresh, dedupe=False)).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return start_handling_once(messages, count, checkpoint, available_now=available_now, log_partitions=log_partitions)


def publish_messages(recs: DataFrame) -> DataFrame:
    """Keyless JSON messages ``{"userId": …, "items": […]}`` for an output topic."""
    return recs.select(
        F.lit(None).cast("string").alias("key"),
        F.to_json(F.struct(F.col("user_id").alias("userId"), F.col("recs").alias("items"))).alias("value"),
    )


def start_publish_stream(
    recs_stream: DataFrame, out: str, checkpoint: str, *, fmt: str = "json", options: dict | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Publish recommendation rows as keyless JSON messages to a topic-like sink.

    With ``fmt='kafka'`` pass ``kafka.bootstrap.servers`` and ``topic`` in
    ``options``; the default writes JSON files with exactly-once file-sink
    semantics.
    """
    w = publish_messages(recs_stream).writeStream.format(fmt).options(**(options or {}))
    w = w.option("checkpointLocation", checkpoint)
    if fmt != "kafka":
        w = w.option("path", out)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=f"{BATCH_SECONDS} seconds")
    return w.start()
