"""Hand-worked cases on small rows built by the tests (all values are made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from autoscope.operators import clicks as C
from autoscope.operators import histogram as H
from autoscope.operators import keyed as K
from autoscope.operators import recommend as M
from autoscope.operators import telemetry as TM
from autoscope.sources.tables import TELEMETRY

BASE_MS = 1_600_000_000_000


def frames(spark, rows):
    """rows: dicts of telemetry columns; the rest are null."""
    names = [f.name for f in TELEMETRY.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], TELEMETRY)


def test_trips_worked_example(spark):
    # Offsets in seconds with flag / odometer (metres); blanks are null.
    spec = [(0, 1, None), (1, None, 10000), (300, 1, None), (301, None, 12500), (601, 1, None),
            (602, None, 12600), (660, 1, None), (661, 0, None), (662, None, 15900), (720, None, None)]
    rows = [{"vin": "V1", "ts": BASE_MS + s * 1000, "drivingCycleFlag": f,
             "drivingCycleMileage": None if m is None else float(m)} for s, f, m in spec]
    t = TM.trips(frames(spark, rows), bucket_ms=60_000).orderBy("start_ts").collect()
    assert [(r.start_ts - BASE_MS) // 1000 for r in t] == [0, 601]
    assert [(r.end_ts - BASE_MS) // 1000 for r in t] == [300, 720]
    assert [r.minutes for r in t] == pytest.approx([5.0, 119 / 60])
    assert [r.distance_km for r in t] == pytest.approx([2.5, 3.3])
    assert [r.distance_delta for r in t] == pytest.approx([0.002, 0.003])


def test_acceleration_worked_example(spark):
    speeds = [36, 54, 250, 18, 90, 90]
    rows = [{"vin": "V1", "ts": BASE_MS + i * 1000, "carSpeed": float(s)} for i, s in enumerate(speeds)]
    acc = TM.acceleration(frames(spark, rows), bucket_ms=2000).orderBy("ts").collect()
    assert [r.acc for r in acc] == pytest.approx([5.0, -5.0, 0.0])


def test_acceleration_crosses_buckets_like_one_window(spark):
    rows = [{"vin": v, "ts": BASE_MS + i * 7919 % 100_000 + j, "carSpeed": float((i * 37) % 120)}
            for v in ("A", "B") for i in range(60) for j in (0,)]
    f = frames(spark, rows)
    small = sorted(TM.acceleration(f, bucket_ms=1000).collect())
    one = sorted(TM.acceleration(f, bucket_ms=10**12).collect())
    assert small == one


def test_speed_with_next_gear(spark):
    rows = [{"vin": "V1", "ts": BASE_MS + 1, "carSpeed": 10.0}, {"vin": "V1", "ts": BASE_MS + 2, "gearBox": 2},
            {"vin": "V1", "ts": BASE_MS + 3, "carSpeed": 20.0}, {"vin": "V1", "ts": BASE_MS + 4, "carSpeed": 30.0}]
    out = TM.speed_with_next_gear(frames(spark, rows), bucket_ms=2).orderBy("ts").collect()
    assert [(r.carSpeed, r.gear) for r in out] == [(10.0, 2), (20.0, None), (30.0, 0)]


def test_fixed_width_histogram(spark):
    vals = [-1.0, 0.0, 9.99, 10.0, 69.9, 70.0, 70.1, 75.0, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    h = H.histogram_fixed_width(spark, df, "x", 0.0, 80.0, [10.0]).orderBy("bucket").collect()
    assert [r.n for r in h] == [2, 1, 0, 0, 0, 0, 2]


def test_fixed_width_edges_are_the_double_edges(spark):
    edges = H.arange_edges(-8.0, 5.0, 0.2)
    vals = edges + [e + 1e-12 for e in edges] + [e - 1e-12 for e in edges]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = {r.bucket: r.n for r in H.histogram_fixed_width(spark, df, "x", -8.0, 5.0, [0.2]).collect()}
    want = {k: 0 for k in range(len(edges) - 1)}
    for v in vals:
        if edges[0] <= v <= edges[-1]:
            k = max(i for i in range(len(edges) - 1) if edges[i] <= v) if v < edges[-1] else len(edges) - 2
            want[k] += 1
    assert got == want


def test_covariance_and_means(spark):
    df = spark.createDataFrame([(4.0, 2.0, 3.0), (5.0, 6.0, 1.0), (2.0, 4.0, 7.0), (3.0, 6.0, 5.0)], "a double, b double, c double")
    cov = {(r.i, r.j): r.cov * 3 for r in H.covariance_matrix(df, ["a", "b", "c"]).collect()}
    assert cov[("a", "a")] == pytest.approx(5) and cov[("a", "b")] == pytest.approx(1)
    assert cov[("a", "c")] == pytest.approx(-10) and cov[("b", "b")] == pytest.approx(11)
    assert cov[("b", "c")] == pytest.approx(-2) and cov[("c", "c")] == pytest.approx(20)
    means = {r.signal: r.mean for r in H.column_summary(df, ["a", "b", "c"]).collect()}
    assert means == pytest.approx({"a": 3.5, "b": 4.5, "c": 4.0})


def test_local_time_round_trip(spark):
    df = frames(spark, [{"vin": "V1", "ts": 1565949669096}])
    r = TM.local_time(df).first()
    assert r.local_text == "2019-08-16 18:01:09.096" and r.back_ts == 1565949669096


def test_click_decoding(spark):
    # Made-up click messages.
    vals = ["7_9", "7_9_x", "79", "7_", "_15", "a_b", "3.5_2", " 12_34 ", '{"userId": 5, "movieId": 6}',
            '{"userId": "5", "movieId": 6}', "", None]
    rows = [("t", 0, i, None, v, None) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, key string, value string, timestamp timestamp")
    ok = {r.offset: (r.user_id, r.item_id) for r in C.parse_clicks(df).collect()}
    assert ok == {0: (7, 9), 1: (7, 9), 7: (12, 34), 8: (5, 6)}
    assert C.rejected_clicks(df).count() == len(vals) - 4


def test_recommend_unseen(spark):
    nb = spark.createDataFrame([(1, r, n) for r, n in enumerate([4, 2, 1, 3], 1)], "item_id bigint, rank int, neighbour_id bigint")
    rated = spark.createDataFrame([(7, 2), (7, 3)], "user_id bigint, item_id bigint")
    clicks = spark.createDataFrame(
        [("t", 0, 1, 7, 1), ("t", 0, 2, 8, 1), ("t", 0, 3, 7, 99)],
        "topic string, partition int, offset long, user_id bigint, item_id bigint",
    )
    out = {r.offset: r.recs for r in M.recommend_unseen(clicks, nb, rated).collect()}
    assert out == {1: [4, 1], 2: [4, 2, 1, 3], 3: []}


def test_error_metrics(spark):
    df = spark.createDataFrame([(4.0, 1.0), (1.0, 5.0), (3.0, 3.0), (4.5, 4.0)], "prediction double, rating double")
    r = M.error_metrics(df).first()
    assert r.rmse == pytest.approx(2.512469, abs=1e-6) and r.mae == pytest.approx(1.875)
    assert (r.false_positives, r.false_negatives) == (1, 1)


def test_kv_upsert_and_hash_lookup(spark):
    old = spark.createDataFrame([("a", "1"), ("b", "2")], "key string, value string")
    new = spark.createDataFrame([("b", "3"), ("c", "4")], "key string, value string")
    assert sorted(map(tuple, K.upsert(old, new).collect())) == [("a", "1"), ("b", "3"), ("c", "4")]
    store = spark.createDataFrame([("k", "f", b"1"), ("k", "g", b"2")], "key string, field string, value binary")
    req = spark.createDataFrame([("k",), ("missing",)], "key string")
    got = {r.key: (r.fields, r.all_fields) for r in K.hash_lookup(req, store, ["f", "zz"]).collect()}
    assert got["k"][0] == {"f": b"1"} and got["k"][1] == {"f": b"1", "g": b"2"}
    assert got["missing"] == ({}, {})


def test_latest_versions_keeps_deleted_newest(spark):
    cells = spark.createDataFrame([("d", "v", "t", "x", 1), ("d", "v", "t", None, 2), ("d", "v", "t", None, 2)],
                                  "DATE string, VIN string, CARTYPE string, DATA string, version long")
    r = K.latest_versions(cells, ["DATE", "VIN", "CARTYPE"]).collect()
    assert [(x.DATA, x.version) for x in r] == [(None, 2)]


def test_flag_trips_close_at_latest_frame(spark):
    rows = [{"vin": "V", "ts": BASE_MS + s * 1000, "drivingCycleFlag": f} for s, f in
            [(0, 1), (100, 1), (400, 0), (401, 1), (700, 1), (1001, 1), (1500, None)]]
    t = TM.flag_trips(frames(spark, rows), bucket_ms=100_000).orderBy("start_ts").collect()
    assert [((r.start_ts - BASE_MS) // 1000, (r.end_ts - BASE_MS) // 1000) for r in t] == [(0, 100), (401, 700), (1001, 1500)]
    m = TM.trip_mean_acceleration(frames(spark, rows + [{"vin": "V", "ts": BASE_MS + 500_000, "carSpeed": 10.0},
                                                        {"vin": "V", "ts": BASE_MS + 501_000, "carSpeed": 13.6}]),
                                  bucket_ms=100_000).orderBy("start_ts").collect()
    assert [r.samples for r in m] == [0, 1, 0]
    assert m[1].mean_acc == pytest.approx(1.0)


def test_report_equals_single_histograms(spark, sf0001):
    from autoscope.plans import telemetry as P

    rep = P.telemetry_histogram_report(spark, sf0001)
    got = {(r.histogram, r.width, r.bucket): r.n for r in rep.collect()}
    for name, job, has_width in [("intake_temp", P.hist_intake_temp, False), ("fuel", P.hist_fuel, True),
                                 ("speed", P.hist_speed, True), ("engine_speed", P.hist_engine_speed, True),
                                 ("gear", P.hist_gear, False), ("acceleration", P.hist_acceleration, True),
                                 ("trip_duration", P.trip_duration_histogram, False)]:
        for r in job(spark, sf0001).collect():
            w = r.width if has_width else (10.0 if name == "intake_temp" else (1.0 if name == "gear" else None))
            assert got[(name, w, r.bucket)] == r.n, (name, r)


def test_local_time_ignores_the_session_zone(spark):
    # 2019-03-09 18:30 UTC is 02:30 on 2019-03-10 at UTC+8, a wall-clock time New York skips.
    ms = 1552156200123
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = TM.local_time(frames(spark, [{"vin": "V1", "ts": ms}])).first()
        hours = TM.distinct_hours(frames(spark, [{"vin": "V1", "ts": ms, "timestamp": None}])).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r.local_text == "2019-03-10 02:30:00.123" and r.back_ts == ms
    assert hours == []


def test_far_off_time_does_not_widen_a_range_join(spark):
    # Made up for the test: one time in microseconds instead of milliseconds.
    rows = [{"vin": "V", "ts": BASE_MS + 1000 * i, "carSpeed": 10.0} for i in range(5)]
    rows.append({"vin": "V", "ts": BASE_MS * 1000, "carSpeed": 10.0})
    trip = spark.createDataFrame([("V", BASE_MS, BASE_MS * 1000)], "vin string, start_ts long, end_ts long")
    assert TM.frames_in_intervals(frames(spark, rows), trip).count() == 4


def test_rejected_clicks_are_kept(spark, sf0001, tmp_path):
    from autoscope.operators.clicks import rejected_clicks
    from autoscope.plans.ratings import click_message_parse
    from autoscope.sources.tables import read_table

    click_message_parse(spark, sf0001, str(tmp_path / "rejected"))
    kept = spark.read.parquet(str(tmp_path / "rejected"))
    assert kept.count() == rejected_clicks(read_table(spark, sf0001, "click_messages")).count() > 0


def test_hit_report_equals_lists_made_by_hand(spark, sf0001):
    import collections

    from autoscope.operators.ratings import key_hash_bucket
    from autoscope.operators.recommend import hit_report
    from autoscope.sources.tables import read_table

    r = read_table(spark, sf0001, "ratings").withColumn("t", key_hash_bucket("user_id", "item_id", 5) == 0)
    near = spark.createDataFrame([(i, i + d) for i in range(5000) for d in range(5)], "item_id long, neighbour_id long")
    got = hit_report(r.where("not t"), r.where("t"), near).first()
    rows = r.collect()
    counts = collections.Counter(x.item_id for x in rows if not x.t)
    popular = sorted(counts, key=lambda i: (-counts[i], i))
    seen, later, last = collections.defaultdict(set), collections.defaultdict(set), {}
    for x in rows:
        (later if x.t else seen)[x.user_id].add(x.item_id)
        if not x.t:
            last[x.user_id] = max(last.get(x.user_id, (0, 0)), (x.rated_at, x.item_id))
    trials = seen.keys() & later.keys()
    lists = {u: [i for i in popular if i not in seen[u]][:5] for u in trials}
    model = sum(bool({last[u][1] + d for d in range(5)} & later[u]) for u in trials)
    assert tuple(got) == (len(trials), model, sum(bool(set(lists[u]) & later[u]) for u in trials))


def test_cells_of_any_version_are_split(spark, tmp_path):
    from autoscope.plans.keyed import split_records_by_version
    from autoscope.sources.tables import VEHICLE_CELLS

    # Made up for the test: a version without a rule of its own, a cell without a version, a deleted cell.
    cells = ['{"fw":"4.2","a":7}', '{"a":8}', None]
    rows = [("20260501", f"V{i}", "T", data, 1) for i, data in enumerate(cells)]
    spark.createDataFrame(rows, VEHICLE_CELLS).write.parquet(str(tmp_path / "vehicle_cells.parquet"))
    tokens = {(r.VIN, r.token) for r in split_records_by_version(spark, str(tmp_path)).collect()}
    assert {("V0", "7"), ("V1", "8")} <= tokens and not any(vin == "V2" for vin, _ in tokens)
