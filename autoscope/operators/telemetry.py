"""Vehicle telemetry: typed view, signal extracts, acceleration, trips.

Frames are sparse: each carries only some signals. Series operations
(previous / next frame of a vehicle) go through
:func:`autoscope.operators.sequence.with_neighbour`, which splits every
vehicle into time buckets so a vehicle with a large share of the frames is
spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autoscope.functions.columns import (
    is_finite,
    local_date_of_ms,
    local_date_of_ts,
    local_hour_of_ts,
    local_text_of_ms,
    parse_local_text,
    trunc_toward_zero,
)
from autoscope.operators.sequence import DEFAULT_BUCKET_MS, with_neighbour
from autoscope.session import materialize

SIGNAL_TYPES = [
    ("vin", "string"),
    ("ts", "bigint"),
    ("timestamp", "timestamp"),
    ("lat", "double"),
    ("lon", "double"),
    ("carSpeed", "double"),
    ("intakeTemperatureSize", "double"),
    ("meterInstantaneousFuelConsumption", "double"),
    ("drivingCycleMileage", "double"),
    ("drivingCycleFlag", "int"),
    ("engineSpeed", "double"),
    ("gearBox", "int"),
    ("coolWaterTemp", "double"),
]

# Speeds at or above this are sensor faults (km/h).
SPEED_LIMIT = 250.0
# Gap between driving frames that separates two trips (ms).
TRIP_GAP_MS = 300_000
# Time buckets that a range join expands together.
BUCKETS_PER_SPAN = 144
# Plausible longitudinal acceleration (m/s^2).
ACC_MIN, ACC_MAX = -8.0, 5.0

MILEAGE = "drivingCycleMileage"
FLAG = "drivingCycleFlag"


def typed(frames: DataFrame) -> DataFrame:
    """Thirteen columns cast to their types; odometer metres -> km.

    A value that cannot be cast becomes null. The odometer is truncated to
    whole metres, then divided by 1000.
    """
    cols = []
    for name, typ in SIGNAL_TYPES:
        c = F.col(name).try_cast(typ)
        if name == MILEAGE:
            c = (F.col(name).try_cast("bigint") / F.lit(1000.0)).cast("double")
        cols.append(c.alias(name))
    return frames.select(*cols)


def valid_speed(frames: DataFrame) -> DataFrame:
    """Frames with a time and a plausible speed (null, NaN and >= 250 out)."""
    return frames.where(
        F.col("ts").isNotNull() & is_finite("carSpeed") & (F.col("carSpeed") < SPEED_LIMIT)
    )


def signal_filters() -> dict[str, Column]:
    """The per-signal extract predicates, by metric name."""
    return {
        "intake": F.col("intakeTemperatureSize").isNotNull(),
        "fuel": F.col("meterInstantaneousFuelConsumption").isNotNull(),
        "speed": is_finite("carSpeed") & (F.col("carSpeed") < SPEED_LIMIT),
        "engine": F.col("engineSpeed").isNotNull(),
        "gear": F.col("gearBox").isNotNull(),
        "coolant": F.col("coolWaterTemp").isNotNull() | F.col("lat").isNotNull(),
    }


def coolant_with_position(frames: DataFrame) -> DataFrame:
    """Frames with a coolant reading or a latitude, as plotted with position."""
    return frames.where(signal_filters()["coolant"]).select(
        "vin", "ts", "timestamp", "coolWaterTemp", "lat", "lon"
    )


def _acc(prev: str) -> Column:
    # (delta speed / delta ms) * 1000 / 3.6: km/h per ms to m/s^2, in this order.
    return (
        F.try_divide(F.col("carSpeed") - F.col(f"{prev}.carSpeed"), (F.col("ts") - F.col(f"{prev}.ts")).cast("double"))
        * F.lit(1000)
        / F.lit(3.6)
    )


def acceleration(
    frames: DataFrame, *, keys=("vin",), bucket_ms: int = DEFAULT_BUCKET_MS, keep_first: bool = False
) -> DataFrame:
    """Acceleration between consecutive valid speed frames of each series.

    The 250 km/h filter runs before the previous frame is chosen. The first
    frame of a series gives no value, or with ``keep_first`` that since speed
    0 at time 0; equal times give none. Rows with ``-8 <= acc <= 5`` are kept.
    Returns ``keys + [ts, carSpeed, acc]``.
    """
    keys = list(keys)
    v = valid_speed(frames).select(*keys, "ts", "carSpeed")
    v = with_neighbour(v, keys, ["ts", "carSpeed"], ["ts", "carSpeed"], "_prev", bucket_ms=bucket_ms)
    if keep_first:
        start = F.struct(F.lit(0).cast("long").alias("ts"), F.lit(0.0).alias("carSpeed"))
        v = v.withColumn("_prev", F.coalesce("_prev", start))
    acc = _acc("_prev")
    return (
        v.where(F.col("_prev").isNotNull())
        .select(*keys, "ts", "carSpeed", acc.alias("acc"))
        .where(F.col("acc").between(ACC_MIN, ACC_MAX))
    )


def speed_with_next_gear(frames: DataFrame, *, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Each speed frame with the gear of the vehicle's next speed-or-gear frame.

    Null when that frame has no gear; 0 on the vehicle's last frame.
    """
    f = frames.where(
        F.col("ts").isNotNull() & (F.col("carSpeed").isNotNull() | F.col("gearBox").isNotNull())
    ).select("vin", "ts", "carSpeed", "gearBox")
    f = with_neighbour(
        f, ["vin"], ["ts", "carSpeed", "gearBox"], ["gearBox"], "_next", direction="next", bucket_ms=bucket_ms
    )
    gear = F.when(F.col("_next").isNull(), F.lit(0)).otherwise(F.col("_next.gearBox"))
    return f.where(F.col("carSpeed").isNotNull()).select("vin", "ts", "carSpeed", gear.cast("int").alias("gear"))


def vehicle_maxima(frames: DataFrame) -> DataFrame:
    """Latest time and highest odometer (km) of each vehicle over all frames."""
    return frames.groupBy("vin").agg(
        F.max("ts").alias("max_ts"), (F.max(MILEAGE) / F.lit(1000.0)).alias("max_km")
    )


def _close_trips(starts: DataFrame, maxima: DataFrame, replace_small_end: bool) -> DataFrame:
    """Turn start rows into trips.

    ``starts`` has ``vin, start_ts, start_km, prev_end_ts, prev_end_km``: the
    last kept frame before each start closes the previous trip. The number of
    starts per vehicle is bounded by its time span / gap, so this window per
    vehicle stays small whatever the frame count.
    """
    w = Window.partitionBy("vin").orderBy("start_ts")
    nxt = F.lead(F.struct("prev_end_ts", "prev_end_km"), 1).over(w)
    t = starts.select("vin", "start_ts", "start_km", nxt.alias("_n")).join(maxima, "vin", "left")
    closed_by_max = F.col("_n").isNull()
    if replace_small_end:
        closed_by_max = closed_by_max | (F.col("_n.prev_end_km") < 1)
    return t.select(
        "vin",
        "start_ts",
        F.when(closed_by_max, F.col("max_ts")).otherwise(F.col("_n.prev_end_ts")).alias("end_ts"),
        "start_km",
        F.when(closed_by_max, F.col("max_km")).otherwise(F.col("_n.prev_end_km")).alias("end_km"),
    )


def driving_frames(frames: DataFrame, *, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Frames of a drive, with ``next_m``, the odometer of the vehicle's next flag or odometer frame.

    Both that value and the frame's flag are neither null nor 0.
    """
    f = frames.where(F.col("ts").isNotNull() & (F.col(FLAG).isNotNull() | F.col(MILEAGE).isNotNull())).select(
        "vin", "ts", MILEAGE, FLAG
    )
    f = with_neighbour(f, ["vin"], ["ts", MILEAGE, FLAG], [MILEAGE], "_nx", direction="next", bucket_ms=bucket_ms)
    f = f.withColumn("next_m", F.col(f"_nx.{MILEAGE}")).drop("_nx")
    kept = f.where(
        F.col("next_m").isNotNull() & (F.col("next_m") != 0) & F.col(FLAG).isNotNull() & (F.col(FLAG) != 0)
    )
    # What follows reads these frames twice (rows and bucket edges); a written copy
    # computes them once and cuts their lineage.
    return materialize(kept, "trip_frames")


def trips(frames: DataFrame, *, gap_ms: int = TRIP_GAP_MS, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Driving trips from flag and odometer frames.

    Frames with a time and a flag or odometer are ordered per vehicle; each
    takes the odometer of the next such frame. Frames whose next odometer
    and flag are both non-zero are kept. A trip starts at the first kept
    frame and after every gap over ``gap_ms``; it ends at the last kept frame
    before the next start. A vehicle's last trip, or one ending under 1 km,
    ends at the vehicle's largest time and odometer over all frames.

    Returns ``vin, start_ts, end_ts, start_km, end_km, minutes, distance_km,
    distance_delta`` (the last is the whole-km difference / 1000).
    """
    kept = driving_frames(frames, bucket_ms=bucket_ms)
    kept = with_neighbour(kept, ["vin"], ["ts", MILEAGE, FLAG, "next_m"], ["ts", "next_m"], "_pv", bucket_ms=bucket_ms)
    starts = kept.where(F.col("_pv").isNull() | ((F.col("ts") - F.col("_pv.ts")) > gap_ms)).select(
        "vin",
        F.col("ts").alias("start_ts"),
        (F.col("next_m") / F.lit(1000.0)).alias("start_km"),
        F.col("_pv.ts").alias("prev_end_ts"),
        (F.col("_pv.next_m") / F.lit(1000.0)).alias("prev_end_km"),
    )
    return closed_trips(_close_trips(starts, vehicle_maxima(frames), replace_small_end=True))


def closed_trips(ends: DataFrame) -> DataFrame:
    """Trips with their duration and distance, from ``vin, start_ts, end_ts, start_km, end_km``."""
    return ends.select(
        "vin",
        "start_ts",
        "end_ts",
        "start_km",
        "end_km",
        ((F.col("end_ts") - F.col("start_ts")) / F.lit(60000.0)).alias("minutes"),
        (F.col("end_km") - F.col("start_km")).alias("distance_km"),
        ((trunc_toward_zero("end_km") - trunc_toward_zero("start_km")) / F.lit(1000.0)).alias("distance_delta"),
    )


def flag_trips(frames: DataFrame, *, gap_ms: int = TRIP_GAP_MS, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Trips from driving-flag frames alone: ``vin, start_ts, end_ts``.

    Active frames have a time and a non-zero flag; gaps over ``gap_ms`` cut
    trips; the last trip ends at the vehicle's latest frame of any kind.
    """
    a = frames.where(F.col("ts").isNotNull() & F.col(FLAG).isNotNull() & (F.col(FLAG) != 0)).select("vin", "ts")
    a = with_neighbour(a, ["vin"], ["ts"], ["ts"], "_pv", bucket_ms=bucket_ms)
    starts = a.where(F.col("_pv").isNull() | ((F.col("ts") - F.col("_pv.ts")) > gap_ms)).select(
        "vin",
        F.col("ts").alias("start_ts"),
        F.lit(None).cast("double").alias("start_km"),
        F.col("_pv.ts").alias("prev_end_ts"),
        F.lit(None).cast("double").alias("prev_end_km"),
    )
    return _close_trips(starts, vehicle_maxima(frames), replace_small_end=False).select("vin", "start_ts", "end_ts")


def frames_in_intervals(
    frames: DataFrame, intervals: DataFrame, *, bucket_ms: int = DEFAULT_BUCKET_MS
) -> DataFrame:
    """Range join: frames with ``start_ts < ts < end_ts`` of an interval of their vehicle.

    Intervals are expanded over the time buckets they span and joined on
    ``(vin, bucket)``, then filtered exactly; a hot vehicle is spread over its
    buckets instead of pairing every frame with every interval. Only spans of
    buckets in which the vehicle has frames are expanded, so one frame with a
    wrong, far-off time doesn't blow an interval up. Returns the frame columns
    plus ``start_ts, end_ts``.
    """
    b = "_rj_bucket"

    def bucket(ms):
        return F.floor(F.col(ms) / bucket_ms).cast("bigint")

    def span(of):
        return F.floor(of / BUCKETS_PER_SPAN).cast("bigint")

    fr = frames.where(F.col("ts").isNotNull()).withColumn(b, bucket("ts"))
    held = fr.groupBy("vin").agg(F.collect_set(span(F.col(b))).alias("_held"))
    first, last = bucket("start_ts"), bucket("end_ts")
    inside = F.filter("_held", lambda s: (s >= span(first)) & (s <= span(last)))
    iv = intervals.where(F.col("end_ts") > F.col("start_ts") + 1).join(held, "vin")
    iv = iv.select("vin", "start_ts", "end_ts", F.explode(inside).alias("_span"))
    opens = F.col("_span") * BUCKETS_PER_SPAN
    steps = F.sequence(F.greatest(first, opens), F.least(last, opens + (BUCKETS_PER_SPAN - 1)))
    iv = iv.select("vin", "start_ts", "end_ts", F.explode(steps).alias(b))
    return (
        fr.join(iv, ["vin", b])
        .where((F.col("ts") > F.col("start_ts")) & (F.col("ts") < F.col("end_ts")))
        .drop(b)
    )


def trip_mean_acceleration(
    frames: DataFrame, trip_table: DataFrame | None = None, *, bucket_ms: int = DEFAULT_BUCKET_MS
) -> DataFrame:
    """Mean acceleration over the valid speed frames strictly inside each trip (flag trips by default).

    The series restarts per trip, so each trip's first inner frame gives no
    value. ``samples`` counts kept values; ``mean_acc`` is null when none.
    """
    t = flag_trips(frames, bucket_ms=bucket_ms) if trip_table is None else trip_table
    # Read twice, for the frames inside and for the result: one small row per trip.
    t = materialize(t.select("vin", "start_ts", "end_ts"), "trip_bounds")
    inside = frames_in_intervals(valid_speed(frames).select("vin", "ts", "carSpeed"), t, bucket_ms=bucket_ms)
    # Read twice by the series step (rows and bucket edges): write the range join once.
    inside = materialize(inside, "trip_inner_frames")
    acc = acceleration(inside, keys=("vin", "start_ts"), bucket_ms=bucket_ms)
    stats = acc.groupBy("vin", "start_ts").agg(F.count("acc").alias("samples"), F.avg("acc").alias("mean_acc"))
    return t.join(stats, ["vin", "start_ts"], "left").select(
        "vin",
        "start_ts",
        "end_ts",
        F.coalesce(F.col("samples"), F.lit(0)).cast("bigint").alias("samples"),
        "mean_acc",
    )


def gps_centroid(frames: DataFrame) -> DataFrame:
    """Mean position per vehicle over frames with a latitude, rounded to 6 places first."""
    return (
        frames.where(F.col("lat").isNotNull())
        .groupBy("vin")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(F.round("lon", 6)).alias("lon"),
            F.avg(F.round("lat", 6)).alias("lat"),
        )
    )


def daily_distance(frames: DataFrame) -> DataFrame:
    """Odometer spread per vehicle and UTC+8 day of ``timestamp``, in km."""
    return (
        frames.where(F.col("timestamp").isNotNull() & F.col(MILEAGE).isNotNull())
        .groupBy("vin", local_date_of_ts("timestamp").alias("day"))
        .agg(((F.max(MILEAGE) - F.min(MILEAGE)) / F.lit(1000.0)).alias("distance_km"))
    )


def vehicle_daily_summary(frames: DataFrame, trip_table: DataFrame | None = None) -> DataFrame:
    """Per vehicle and UTC+8 day of ``ts``: odometer spread, trips started, minutes and km."""
    if trip_table is None:
        trip_table = trips(frames)
    odo = (
        frames.where(F.col("ts").isNotNull() & F.col(MILEAGE).isNotNull() & (F.col(MILEAGE) != 0))
        .groupBy("vin", local_date_of_ms("ts").alias("day"))
        .agg(((F.max(MILEAGE) - F.min(MILEAGE)) / F.lit(1000.0)).alias("odometer_km"))
    )
    per_day = trip_table.groupBy("vin", local_date_of_ms("start_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("minutes").alias("trip_minutes"),
        F.sum("distance_km").alias("trip_km"),
    )
    return odo.join(per_day, ["vin", "day"], "left").select(
        "vin",
        "day",
        "odometer_km",
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
        F.coalesce("trip_minutes", F.lit(0.0)).alias("trip_minutes"),
        F.coalesce("trip_km", F.lit(0.0)).alias("trip_km"),
    )


def hourly_activity(laid_out: DataFrame) -> DataFrame:
    """Frames, distinct vehicles and mean valid speed per ``year, month, day, hour``."""
    parts = [F.col(p).cast("int").alias(p) for p in ("year", "month", "day", "hour")]
    speed = F.when(signal_filters()["speed"], F.col("carSpeed"))
    # One row per vehicle and hour first: no count of distinct ids over raw frames.
    per_vehicle = laid_out.groupBy(*parts, "vin").agg(
        F.count(F.lit(1)).alias("frames"), F.sum(speed).alias("total"), F.count(speed).alias("n")
    )
    return per_vehicle.groupBy("year", "month", "day", "hour").agg(
        F.sum("frames").alias("frames"),
        F.count("vin").alias("vehicles"),
        F.try_divide(F.sum("total"), F.sum("n")).alias("mean_speed"),
    )


def vehicle_state(frames: DataFrame) -> DataFrame:
    """The last known value of every signal of each vehicle, over frames in any order.

    A signal's value is that of the latest frame which reports it (the largest
    of several at the same time), so late and repeated frames change nothing
    that is newer. Position is taken from one frame. Every column is a
    maximum, which makes this fit for batches and streams alike.
    """

    def last(valid: Column, *columns: str) -> Column:
        return F.max(F.when(F.col("ts").isNotNull() & valid, F.struct("ts", *columns)))

    states = [last(F.col("lat").isNotNull() & F.col("lon").isNotNull(), "lat", "lon").alias("_position")]
    signals = [(n, t) for n, t in SIGNAL_TYPES if n not in ("vin", "ts", "timestamp", "lat", "lon")]
    for name, _ in signals:
        valid = signal_filters()["speed"] if name == "carSpeed" else is_finite(name)
        states.append(last(valid, name).alias(name))
    return frames.groupBy("vin").agg(F.max("ts").alias("last_ts"), *states).select(
        "vin", "last_ts", "_position.lat", "_position.lon", *[F.col(n)[n].alias(n) for n, _ in signals]
    )


def daily_metrics(frames: DataFrame) -> DataFrame:
    """Every value of the nine daily metrics of one day's frames: ``metric, value``.

    The frames are taken for themselves: no trip or acceleration reaches
    into another day.
    """
    filters = signal_filters()
    plain = {
        "temperature": ("intake", "intakeTemperatureSize"),
        "fuelConsume": ("fuel", "meterInstantaneousFuelConsumption"),
        "speed": ("speed", "carSpeed"),
        "engineSpeed": ("engine", "engineSpeed"),
        "gearBox": ("gear", "gearBox"),
    }
    values = F.array(*[
        F.when(filters[f], F.struct(F.lit(metric).alias("metric"), F.col(c).cast("double").alias("value")))
        for metric, (f, c) in plain.items()
    ])
    signals = frames.select(F.explode(F.filter(values, lambda v: v.isNotNull())).alias("v")).select("v.*")

    def named(metric: str, rows: DataFrame, column: str) -> DataFrame:
        return rows.select(F.lit(metric).alias("metric"), F.col(column).alias("value"))

    driven = frames.where(F.col(MILEAGE).isNotNull()).groupBy("vin").agg(
        ((F.max(MILEAGE) - F.min(MILEAGE)) / F.lit(1000.0)).alias("km")
    )
    cut = materialize(trips(frames).select("distance_km", "minutes"), "day_trips")
    return (
        signals.unionByName(named("accelerate", acceleration(frames), "acc"))
        .unionByName(named("driveDisPerDay", driven, "km"))
        .unionByName(named("driveDisPerTrip", cut, "distance_km"))
        .unionByName(named("driveTimePerTrip", cut, "minutes"))
    )


def old_and_new_metrics(frames: DataFrame) -> DataFrame:
    """One day's accelerations and trip distances by two rules: ``metric, new, old``, one value in each row.

    The old rules also count each vehicle's first sample, as if it had stood
    still at time 0, and take a trip's distance from whole kilometres.
    """
    cut = materialize(trips(frames).select("distance_km", "distance_delta"), "day_trips")
    kinds = [
        ("accelerate", "new", acceleration(frames), "acc"),
        ("accelerate", "old", acceleration(frames, keep_first=True), "acc"),
        ("driveDisPerTrip", "new", cut, "distance_km"),
        ("driveDisPerTrip", "old", cut, "distance_delta"),
    ]
    rows = [
        df.select(F.lit(metric).alias("metric"), *[(F.col(c) if r == rule else F.lit(None).cast("double")).alias(r) for r in ("new", "old")])
        for metric, rule, df, c in kinds
    ]
    return reduce(DataFrame.unionByName, rows)


def first_vehicles(frames: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` smallest distinct vehicle ids (a top-k report)."""
    return frames.select("vin").distinct().orderBy("vin").limit(n)


def first_vehicles_profile(frames: DataFrame, n: int = 10, *, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Acceleration samples of the first ``n`` vehicles in id order."""
    chosen = first_vehicles(frames, n)
    # ``chosen`` has at most n rows by construction, so broadcasting it is safe.
    sel = frames.join(F.broadcast(chosen), "vin", "left_semi")
    return acceleration(sel, bucket_ms=bucket_ms)


def distinct_hours(frames: DataFrame) -> DataFrame:
    """Hours of the day (UTC+8) present in ``timestamp``."""
    return frames.where(F.col("timestamp").isNotNull()).select(local_hour_of_ts("timestamp").alias("hour")).distinct()


def local_time(frames: DataFrame) -> DataFrame:
    """Epoch ms rendered as UTC+8 text and date, and parsed back."""
    f = frames.where(F.col("ts").isNotNull()).select("vin", "ts", local_text_of_ms("ts").alias("local_text"))
    return f.select(
        "vin",
        "ts",
        "local_text",
        F.to_date(F.substring("local_text", 1, 10)).alias("local_date"),
        parse_local_text("local_text").alias("back_ts"),
    )
