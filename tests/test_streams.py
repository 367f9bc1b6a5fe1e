"""The click stream delivers every message once, however late it or a copy of it arrives."""

from datetime import datetime

import numpy as np
import pandas as pd

from autoscope.operators import clicks as C
from autoscope.operators import recommend as M
from autoscope.sources.tables import CLICK_MESSAGES, read_table
from autoscope.streaming import clicks as S


def test_late_files_copies_and_restart(spark, sf0001, tmp_path):
    messages = read_table(spark, sf0001, "click_messages")
    rows = messages.orderBy("timestamp", ascending=False).toPandas()
    quarter = len(rows) // 4 + 1
    log = tmp_path / "log"

    def put(name, part):
        spark.createDataFrame(part, messages.schema).coalesce(1).write.mode("append").parquet(str(log / name))

    neighbours = spark.createDataFrame([(i, 1, i + 1) for i in range(1, 4000)], "item_id long, rank int, neighbour_id long")
    rated = spark.createDataFrame([(0, 0)], "user_id long, item_id long")
    out, held, mark = (str(tmp_path / x) for x in ("out", "rejected", "mark"))

    def run():
        stream = S.read_click_stream(spark, f"{log}/*", files_per_trigger=1)
        S.start_recommendation_stream(stream, lambda s: (neighbours, rated), out, held, mark, available_now=True).awaitTermination()

    # The newest messages come first, the oldest last, after a restart and with a late copy of the first ones.
    put("a", rows[:quarter])
    put("b", rows[quarter : 2 * quarter])
    run()
    put("c", rows[2 * quarter : 3 * quarter])
    put("d", rows[3 * quarter :])
    put("e", rows[:50])
    run()
    want = M.recommend_unseen(C.parse_clicks(messages), neighbours, rated)
    got = spark.read.parquet(out).select(want.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    keys = spark.read.parquet(held).select(*C.MESSAGE_KEY)
    assert keys.count() == keys.distinct().count() == C.rejected_clicks(messages).count()


def test_vehicle_state_over_late_files_and_a_restart(spark, sf0001, tmp_path):
    from autoscope.operators.telemetry import vehicle_state
    from autoscope.sources.tables import TELEMETRY
    from autoscope.streaming import vehicles as V

    frames = read_table(spark, sf0001, "telemetry")
    middle = frames.approxQuantile("ts", [0.5], 0.01)[0]
    states, mark = str(tmp_path / "states"), str(tmp_path / "mark")
    # The newer half comes first; the older one, and the newer again, after a restart.
    for arriving in (["new"], ["old", "again"]):
        for name in arriving:
            part = frames.where(f"ts < {middle} or ts is null" if name == "old" else f"ts >= {middle}")
            part.write.parquet(str(tmp_path / "log" / name))
        stream = spark.readStream.schema(TELEMETRY).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/log/*")
        V.start_state_stream(stream, states, mark, available_now=True).awaitTermination()
    got = V.current_states(spark.read.parquet(states))
    assert sorted(map(str, got.collect())) == sorted(map(str, vehicle_state(frames).collect()))


def test_intake_is_capped_by_partitions_or_files():
    assert S.intake_options("kafka", log_partitions=3) == {"startingOffsets": "earliest", "maxOffsetsPerTrigger": "120000"}
    assert S.intake_options("kafka", {"startingOffsets": "latest"})["startingOffsets"] == "latest"
    assert S.intake_options("parquet", files_per_trigger=2) == {"maxFilesPerTrigger": "2"}
    assert S.intake_options("parquet") == {}


def test_batches_take_as_many_files_as_the_intake_cap_allows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "MAX_RATE_PER_PARTITION", 8)
    # Made-up clicks: ten files, each with ten messages of one log partition and five of another.
    for n in range(10):
        rows = [("clicks", p, n * 10 + i, None, f"{i}_{n}", datetime(2026, 5, 1, n)) for p, m in ((0, 10), (1, 5)) for i in range(m)]
        spark.createDataFrame(rows, CLICK_MESSAGES).coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
    files, partitions = S.log_intake(spark.read.parquet(f"{tmp_path}/log"))
    assert (files, partitions) == (4, 2)

    sizes, tasks = [], []

    def handle(fresh, batch_id):
        sizes.append(fresh.count())
        tasks.append(fresh.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    log = S.read_click_stream(spark, f"{tmp_path}/log", files_per_trigger=files)
    S.start_handling_once(log, handle, f"{tmp_path}/mark", available_now=True, log_partitions=partitions).awaitTermination()
    assert sizes == [60, 60, 30]
    assert set(tasks) == {spark.conf.get("spark.sql.shuffle.partitions")}
    # One task is enough for the offsets of two log partitions.
    assert len([p for p in (tmp_path / "mark" / "state" / "0").iterdir() if p.name.isdigit()]) == 1


class Held:
    """A value that a stateful operator keeps, without a stream around it."""

    value = None

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def test_handled_offsets_are_few_intervals_after_many_batches():
    filter_ = S.NewOffsets()
    filter_.seen = Held()
    offsets = np.random.default_rng(4).permutation(np.arange(-50, 5000))
    passed = []
    for batch in np.array_split(np.concatenate((offsets, offsets[::7], offsets)), 300):
        frames = [pd.DataFrame({"offset": part}) for part in np.array_split(batch, 2)]
        passed += [o for f in filter_.handleInputRows(("log", 0), iter(frames), None) for o in f["offset"]]
    assert sorted(passed) == sorted(offsets)
    assert filter_.seen.value == ([-50], [4999])
