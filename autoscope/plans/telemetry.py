"""Telemetry jobs over the ``telemetry`` table (and stored geocoding answers).

Each job takes the session and the folder holding the tables. Jobs that
write put their output in a fresh folder under the session's shared
checkpoint folder and return what they wrote, read back, so the returned
DataFrame does not recompute the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autoscope.functions import json as J
from autoscope.functions.columns import local_date_of_ms, local_text_of_ms
from autoscope.functions.registry import register_time_functions
from autoscope.operators import histogram as H
from autoscope.operators import telemetry as TM
from autoscope.operators.nearest import nearest_place
from autoscope.operators.trip_log import add_day, current_trips
from autoscope.session import job_dir, materialize
from autoscope.sources.files import read_merged_parquet
from autoscope.sources.tables import TELEMETRY, read_table, table_path

# Histogram settings of the telemetry dashboard: (start, stop, widths).
INTAKE_HIST = (0.0, 80.0, [10.0])
FUEL_HIST = (0.0, 21.0, [1.0, 1.5, 2.0, 2.5, 3.0])
SPEED_HIST = (0.0, 200.0, [1.25, 2.5, 5.0])
ACC_HIST = (-8.0, 5.0, [0.2, 0.3, 0.4, 0.5])
ENGINE_HIST = (0.0, 4000.0, [100.0, 200.0, 300.0, 400.0])
# Gear positions 0..11; gears 10 and 11 share the last bucket.
GEAR_EDGES = [float(g) for g in range(12)]
GEAR_LABELS = [str(g) for g in range(11)]
# Distance bands in km, for daily and per-trip distance.
DISTANCE_EDGES = [0, 0.5, 1, 2, 5, 10, 20, 50, 100, 4000]
DISTANCE_LABELS = ["0-0.5km", "0.5-1km", "1-2km", "2-5km", "5-10km", "10-20km", "20-50km", "50-100km", ">100km"]
# Trip duration bands in minutes.
DURATION_EDGES = [0, 1, 5, 10, 30, 60, 120, 300, 3000]
DURATION_LABELS = ["0-1min", "1-5min", "5-10min", "10-30min", "30-60min", "60-120min", "120-300min", ">300min"]

HOUR_PARTS = ["year", "month", "day", "hour"]
ENGINE_SIGNALS = ["engineSpeed", "meterInstantaneousFuelConsumption", "intakeTemperatureSize"]


def frames(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "telemetry")


def telemetry_typed(spark: SparkSession, base: str) -> DataFrame:
    return TM.typed(frames(spark, base))


def vehicle_maxima(spark: SparkSession, base: str) -> DataFrame:
    return TM.vehicle_maxima(frames(spark, base))


def gps_centroid(spark: SparkSession, base: str) -> DataFrame:
    return TM.gps_centroid(frames(spark, base))


def daily_distance(spark: SparkSession, base: str) -> DataFrame:
    return TM.daily_distance(frames(spark, base))


def speed_with_next_gear(spark: SparkSession, base: str) -> DataFrame:
    return TM.speed_with_next_gear(frames(spark, base))


def acceleration_samples(spark: SparkSession, base: str) -> DataFrame:
    return TM.acceleration(frames(spark, base))


def trips_by_drive_flag(spark: SparkSession, base: str) -> DataFrame:
    return TM.flag_trips(frames(spark, base))


def trip_mean_acceleration(spark: SparkSession, base: str) -> DataFrame:
    return TM.trip_mean_acceleration(frames(spark, base))


def trip_mean_acceleration_by_odometer_trips(spark: SparkSession, base: str) -> DataFrame:
    """Mean acceleration inside the trips of the trip table, to set beside that of the flag trips."""
    f = frames(spark, base)
    return TM.trip_mean_acceleration(f, TM.trips(cast_signals(f)))


def first_vehicles_profile(spark: SparkSession, base: str) -> DataFrame:
    return TM.first_vehicles_profile(frames(spark, base))


def distinct_hours(spark: SparkSession, base: str) -> DataFrame:
    return TM.distinct_hours(frames(spark, base))


def telemetry_local_time(spark: SparkSession, base: str) -> DataFrame:
    return TM.local_time(frames(spark, base))


def _engine_frames(spark: SparkSession, base: str) -> DataFrame:
    f = frames(spark, base)
    cond = None
    for c in ENGINE_SIGNALS:
        ok = F.col(c).isNotNull() & ~F.isnan(c)
        cond = ok if cond is None else cond & ok
    return f.where(cond).select(*ENGINE_SIGNALS)


def signal_covariance(spark: SparkSession, base: str) -> DataFrame:
    return H.covariance_matrix(_engine_frames(spark, base), ENGINE_SIGNALS)


def signal_column_means(spark: SparkSession, base: str) -> DataFrame:
    return H.column_summary(_engine_frames(spark, base), ENGINE_SIGNALS)


def vehicle_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    return TM.vehicle_daily_summary(frames(spark, base))


# ---------------------------------------------------------------- histograms


def hist_intake_temp(spark: SparkSession, base: str) -> DataFrame:
    lo, stop, widths = INTAKE_HIST
    h = H.histogram_fixed_width(spark, frames(spark, base), "intakeTemperatureSize", lo, stop, widths)
    return h.select("bucket", "lo", "hi", "n")


def hist_fuel(spark: SparkSession, base: str) -> DataFrame:
    lo, stop, widths = FUEL_HIST
    return H.histogram_fixed_width(spark, frames(spark, base), "meterInstantaneousFuelConsumption", lo, stop, widths)


def hist_speed(spark: SparkSession, base: str) -> DataFrame:
    lo, stop, widths = SPEED_HIST
    speeds = frames(spark, base).where(TM.signal_filters()["speed"])
    return H.histogram_fixed_width(spark, speeds, "carSpeed", lo, stop, widths)


def hist_acceleration(spark: SparkSession, base: str) -> DataFrame:
    lo, stop, widths = ACC_HIST
    return H.histogram_fixed_width(spark, TM.acceleration(frames(spark, base)), "acc", lo, stop, widths)


def hist_engine_speed(spark: SparkSession, base: str) -> DataFrame:
    lo, stop, widths = ENGINE_HIST
    return H.histogram_fixed_width(spark, frames(spark, base), "engineSpeed", lo, stop, widths)


def hist_gear(spark: SparkSession, base: str) -> DataFrame:
    return H.histogram_edges(spark, frames(spark, base), "gearBox", GEAR_EDGES, GEAR_LABELS)


def hist_daily_distance(spark: SparkSession, base: str) -> DataFrame:
    d = TM.daily_distance(frames(spark, base))
    return H.histogram_edges(spark, d, "distance_km", DISTANCE_EDGES, DISTANCE_LABELS)


def hist_trip_distance(spark: SparkSession, base: str) -> DataFrame:
    t = TM.trips(frames(spark, base))
    return H.histogram_edges(spark, t, "distance_km", DISTANCE_EDGES, DISTANCE_LABELS)


def trip_duration_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Raw frames -> trips -> minutes -> eight duration bands."""
    t = TM.trips(frames(spark, base))
    return H.histogram_edges(spark, t, "minutes", DURATION_EDGES, DURATION_LABELS)


def telemetry_histogram_report(spark: SparkSession, base: str) -> DataFrame:
    """Every dashboard histogram in one table.

    Columns: ``histogram, width, bucket, lo, hi, label, n``; ``width`` is null
    for labelled-edge histograms and ``label`` is null for fixed widths.
    The trip table is computed once and shared by the distance and duration
    histograms.
    """
    f = frames(spark, base)
    # Read by two histograms: written once (a small table, one row per trip).
    t = materialize(TM.trips(f).select("minutes", "distance_km"), "report_trips")
    speed_ok = TM.signal_filters()["speed"]
    # Gear positions as unit-width buckets over edges 0..11: the last bucket holds 10 and 11.
    gear_spec = (0.0, 12.0, [1.0])
    signals = H.histograms_fixed_width(
        spark,
        f,
        [
            ("intake_temp", F.col("intakeTemperatureSize"), None, *INTAKE_HIST),
            ("fuel", F.col("meterInstantaneousFuelConsumption"), None, *FUEL_HIST),
            ("speed", F.col("carSpeed"), speed_ok, *SPEED_HIST),
            ("engine_speed", F.col("engineSpeed"), None, *ENGINE_HIST),
            ("gear", F.col("gearBox"), None, *gear_spec),
        ],
    ).select(
        "histogram", "width", "bucket", "lo", "hi",
        F.when(F.col("histogram") == "gear", F.col("bucket").cast("string")).alias("label"), "n",
    )

    def fixed(name, df, col, spec):
        lo, stop, widths = spec
        return H.histogram_fixed_width(spark, df, col, lo, stop, widths).select(
            F.lit(name).alias("histogram"), "width", "bucket", "lo", "hi", F.lit(None).cast("string").alias("label"), "n"
        )

    def edged(name, df, col, edges, labels):
        return H.histogram_edges(spark, df, col, edges, labels).select(
            F.lit(name).alias("histogram"), F.lit(None).cast("double").alias("width"), "bucket", "lo", "hi", "label", "n"
        )

    parts = [
        signals,
        fixed("acceleration", TM.acceleration(f), "acc", ACC_HIST),
        edged("daily_distance", TM.daily_distance(f), "distance_km", DISTANCE_EDGES, DISTANCE_LABELS),
        edged("trip_distance", t, "distance_km", DISTANCE_EDGES, DISTANCE_LABELS),
        edged("trip_duration", t, "minutes", DURATION_EDGES, DURATION_LABELS),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- writing jobs


def cast_signals(df: DataFrame) -> DataFrame:
    """Cast every signal to its type, keeping the odometer in metres."""
    return df.select(*[F.col(n).try_cast(t).alias(n) for n, t in TM.SIGNAL_TYPES])


def write_trip_table(trip_rows: DataFrame, out: str, salts: int = 4) -> None:
    """Write trips into one folder per UTC+8 day of ``start_ts``.

    Dynamic partition overwrite replaces exactly the days present in this
    run, so re-running a day rewrites that day only. Rows are spread over
    ``salts`` writers per day: a day folder gets at most that many files and
    no day is written by a single task.
    """
    salt = F.pmod(F.xxhash64("vin", "start_ts"), F.lit(salts))
    (
        trip_rows.withColumn("day", local_date_of_ms("start_ts"))
        .repartition(F.col("day"), salt)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(out)
    )


def trip_table_daily(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Trips of the whole table, written as a day-partitioned trip table."""
    out = out or job_dir(spark, "trip_table")
    raw = cast_signals(read_merged_parquet(spark, table_path(base, "telemetry")))
    write_trip_table(TM.trips(raw), out)
    cols = ["vin", "start_ts", "end_ts", "start_km", "end_km", "minutes", "distance_km", "distance_delta"]
    return spark.read.parquet(out).select(*cols)


def signal_extracts(spark: SparkSession, base: str, out: str | None = None, salts: int = 4) -> DataFrame:
    """Per-signal extracts, one output folder per metric and UTC+8 day.

    Each metric is written with its own columns under ``metric=<name>/day=<d>``;
    the coolant extract is sorted by vehicle and time within its files. The
    returned table counts frames and vehicles per metric and day, read back
    from what was written.
    """
    out = out or job_dir(spark, "signal_extracts")
    f = frames(spark, base).where(F.col("ts").isNotNull())
    columns = {
        "intake": ["vin", "ts", "timestamp", "intakeTemperatureSize"],
        "fuel": ["vin", "ts", "timestamp", "meterInstantaneousFuelConsumption"],
        "speed": ["vin", "ts", "timestamp", "carSpeed"],
        "engine": ["vin", "ts", "timestamp", "engineSpeed"],
        "gear": ["vin", "ts", "timestamp", "gearBox"],
        "coolant": ["vin", "ts", "timestamp", "coolWaterTemp", "lat", "lon"],
    }
    for metric, pred in TM.signal_filters().items():
        (
            f.where(pred)
            .select(*columns[metric], local_date_of_ms("ts").alias("day"))
            # A bounded number of writers, and so of files, per day.
            .repartition("day", F.pmod(F.xxhash64("vin", "ts"), F.lit(salts)))
            .sortWithinPartitions("day", "vin", "ts")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(f"{out}/metric={metric}")
        )
    back = spark.read.option("basePath", out).parquet(*[f"{out}/metric={m}" for m in columns])
    return back.groupBy("metric", F.col("day").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("vin").alias("vehicles")
    )


def with_hour_parts(spark: SparkSession, f: DataFrame) -> DataFrame:
    """Frames with the ``year, month, day, hour`` of ``timestamp`` on a UTC+8 clock.

    Time parts come from the registered SQL functions ``getYear``,
    ``getMonth``, ``getDay`` and ``getHour`` applied to the UTC+8 text of
    ``timestamp``.
    """
    register_time_functions(spark)
    text = F.when(F.col("timestamp").isNotNull(), local_text_of_ms(F.floor(F.unix_micros("timestamp") / 1000)))
    return f.select(
        "*",
        F.call_function("getYear", text).alias("year"),
        F.call_function("getMonth", text).alias("month"),
        F.call_function("getDay", text).alias("day"),
        F.call_function("getHour", text).alias("hour"),
    )


def write_hourly_layout(spark: SparkSession, f: DataFrame, out: str, salts: int = 8) -> DataFrame:
    """Write frames partitioned by year, month, day and hour (UTC+8) and read them back.

    Rows are spread over ``salts`` writers per hour so one busy hour never
    lands in a single task; each hour folder gets at most ``salts`` files.
    """
    salt = F.pmod(F.xxhash64("vin", "ts", "carSpeed", "lat"), F.lit(salts))
    laid = with_hour_parts(spark, f).repartition(*[F.col(p) for p in HOUR_PARTS], salt)
    laid.write.mode("overwrite").partitionBy(*HOUR_PARTS).parquet(out)
    return spark.read.parquet(out)


def telemetry_hourly_layout(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Rewrite telemetry into hour folders; returns the frames in each."""
    back = write_hourly_layout(spark, frames(spark, base), out or job_dir(spark, "hourly_layout"))
    return back.groupBy(*[F.col(p).cast("int").alias(p) for p in HOUR_PARTS]).agg(F.count(F.lit(1)).alias("n"))


def vehicle_hourly_activity(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Frames, vehicles and mean speed per hour, read from the hour folders and checked against the raw frames.

    An hour whose figures differ between the two is an error.
    """
    f = frames(spark, base)
    back = write_hourly_layout(spark, f, out or job_dir(spark, "hourly_layout"))
    stored = materialize(TM.hourly_activity(back), "hourly_activity")
    raw = TM.hourly_activity(with_hour_parts(spark, f))
    both = stored.withColumn("side", F.lit(1)).unionByName(raw.withColumn("side", F.lit(-1)))

    def gap(of):
        return F.abs(F.sum(of * F.col("side")))

    # Means of floating-point speeds depend on the order of their sums.
    off = gap(F.col("frames")) + gap(F.col("vehicles")) + gap(F.coalesce("mean_speed", F.lit(-1e6))) > 1e-6
    differing = both.groupBy(*HOUR_PARTS).agg(off.alias("off")).where("off").limit(10).collect()
    if differing:
        raise RuntimeError(f"hour folders differ from the raw frames, first in {differing}")
    return stored


def daily_batch(spark: SparkSession, days: dict[str, str], out: str) -> DataFrame:
    """The daily metrics of each day's folder, written one output per day and metric.

    ``days`` maps a date to the plain folder with that day's frames. Days are
    processed one by one, as they are when each new day arrives; a day that is
    run again replaces its old outputs. Returns the number of values and their
    mean (NaN left out) per day and metric.
    """
    for day, folder in days.items():
        values = TM.daily_metrics(cast_signals(spark.read.schema(TELEMETRY).parquet(folder)))
        values.write.mode("overwrite").partitionBy("metric").parquet(f"{out}/day={day}")
    written = spark.read.schema("value double, day date, metric string").parquet(out)
    value = F.when(~F.isnan("value"), F.col("value"))
    return written.groupBy("day", "metric").agg(F.count("value").alias("n"), F.avg(value).alias("mean"))


def trip_table_by_day(spark: SparkSession, days: dict[str, str], store: str) -> DataFrame:
    """The trip table after one run for each day's folder, in the order of the names in ``days``."""
    for day, folder in sorted(days.items()):
        add_day(cast_signals(spark.read.schema(TELEMETRY).parquet(folder)), store, day)
    return current_trips(spark, store)


def old_batch_comparison(spark: SparkSession, days: dict[str, str], out: str) -> DataFrame:
    """Number and mean of each day's accelerations and trip distances, by today's rules and by the old ones.

    ``days`` is as for ``daily_batch``. A metric without any value on a day has no row.
    """
    for day, folder in days.items():
        values = TM.old_and_new_metrics(cast_signals(spark.read.schema(TELEMETRY).parquet(folder)))
        values.write.mode("overwrite").parquet(f"{out}/day={day}")
    written = spark.read.schema("metric string, new double, old double, day date").parquet(out)
    figures = [f(c) for c in ("new", "old") for f in (F.count, lambda c: F.avg(F.when(~F.isnan(c), F.col(c))))]
    names = ["n", "mean", "old_n", "old_mean"]
    found = written.groupBy("day", "metric").agg(*[f.alias(name) for f, name in zip(figures, names)])
    return found.where((F.col("n") > 0) | (F.col("old_n") > 0))


def telemetry_csv_export(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the coolant-with-position extract as header CSV, read it back as strings."""
    out = out or job_dir(spark, "coolant_csv")
    TM.coolant_with_position(frames(spark, base)).write.mode("overwrite").option("header", True).csv(out)
    return spark.read.option("header", True).csv(out)


def vehicle_region_enrichment(spark: SparkSession, base: str) -> DataFrame:
    """Each located vehicle's mean position, region from stored geocoding, latest temperature."""
    cent = TM.gps_centroid(frames(spark, base)).select(
        "vin",
        "lat",
        "lon",
        F.format_string("%.1f,%.1f", F.round("lon", 1), F.round("lat", 1)).alias("cell"),
    )
    geo = read_table(spark, base, "geo_responses").withColumn("_v", J.parse("body"))
    ok = J.scalar_text_at(F.col("_v"), "$.status") == "1"
    regeo = (
        geo.where((F.col("service") == "regeo") & ok)
        .select(
            F.col("request").alias("cell"),
            "fetched_at",
            J.string_at(F.col("_v"), "$.regeocode.addressComponent.province").alias("province"),
            J.string_at(F.col("_v"), "$.regeocode.addressComponent.city").alias("city"),
            J.string_at(F.col("_v"), "$.regeocode.addressComponent.adcode").alias("adcode"),
        )
        .groupBy("cell")
        .agg(F.max_by(F.struct("province", "city", "adcode"), "fetched_at").alias("r"))
        .select("cell", "r.*")
    )
    temp = F.trim(J.scalar_text_at(F.col("_v"), "$.lives[0].temperature"))
    weather = (
        geo.where((F.col("service") == "weather") & ok)
        .select(F.col("request").alias("adcode"), "fetched_at", temp.try_cast("double").alias("temperature"))
        .where(F.col("temperature").isNotNull())
        .groupBy("adcode")
        .agg(F.max_by("temperature", F.struct("fetched_at", "temperature")).alias("temperature"))
    )
    return (
        cent.join(regeo, "cell", "left")
        .join(weather, "adcode", "left")
        .select("vin", "lat", "lon", "province", "city", "adcode", "temperature")
    )


def nearest_dealer_per_vehicle(spark: SparkSession, base: str) -> DataFrame:
    """The stored dealer that is nearest to each located vehicle's mean position, and how far it is."""
    located = TM.gps_centroid(frames(spark, base)).select("vin", "lat", "lon").where("lat IS NOT NULL AND lon IS NOT NULL")
    # Read on every level of the search: one small row per vehicle.
    located = materialize(located, "vehicle_positions")
    dealers = read_table(spark, base, "shops").where("is4S").select("id", "lat", "lon")
    return nearest_place(located, dealers, "vin").withColumnRenamed("place_id", "dealer_id")


def vehicle_trip_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per vehicle: trips, minutes driven, km driven and the longest trip, over the whole trip table.

    A fleet-level roll-up of the trip table (one row per vehicle with at
    least one trip), partially aggregated before the shuffle.
    """
    t = TM.trips(frames(spark, base))
    return t.groupBy("vin").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("minutes").alias("minutes"),
        F.sum("distance_km").alias("distance_km"),
        F.max("distance_km").alias("longest_km"),
    )
