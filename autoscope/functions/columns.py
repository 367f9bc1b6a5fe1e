"""Column expressions for times, numbers, locations and keys.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation. Times are computed from epoch arithmetic so results do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
# The sources' local clock is UTC+8.
LOCAL_OFFSET_HOURS = 8
# Shape of local time text: date, time, optional milliseconds.
LOCAL_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,3})?$"


def trim_space(text: Column) -> Column:
    """``text`` without white space of any kind at its ends."""
    return F.trim(text, F.lit(" \t\n\x0b\f\r\u00a0\u3000"))


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_of(ts) -> Column:
    """Epoch milliseconds of a TIMESTAMP column (truncating sub-millisecond)."""
    return F.floor(F.unix_micros(_c(ts)) / 1000).cast("bigint")


def local_ms(ms, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    return _c(ms) + F.lit(offset_hours * MS_PER_HOUR)


def local_date_of_ms(ms, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Calendar date of an epoch-ms instant on a UTC+offset clock."""
    return F.date_from_unix_date(F.floor(local_ms(ms, offset_hours) / MS_PER_DAY).cast("int"))


def local_date_of_ts(ts, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    return local_date_of_ms(epoch_ms_of(ts), offset_hours)


def local_hour_of_ms(ms, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    return F.pmod(F.floor(local_ms(ms, offset_hours) / MS_PER_HOUR), F.lit(24)).cast("int")


def local_hour_of_ts(ts, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    return local_hour_of_ms(epoch_ms_of(ts), offset_hours)


def local_text_of_ms(ms, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Render epoch ms as ``yyyy-MM-dd HH:mm:ss.SSS`` on a UTC+offset clock."""
    lm = local_ms(ms, offset_hours)
    in_day = F.pmod(lm, F.lit(MS_PER_DAY))

    def two(x):
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        local_date_of_ms(ms, offset_hours).cast("string"), F.lit(" "),
        two(F.floor(in_day / MS_PER_HOUR)), F.lit(":"),
        two(F.floor(F.pmod(in_day, F.lit(MS_PER_HOUR)) / 60_000)), F.lit(":"),
        two(F.floor(F.pmod(in_day, F.lit(60_000)) / 1000)), F.lit("."),
        F.lpad(F.pmod(in_day, F.lit(1000)).cast("string"), 3, "0"),
    )


def parse_local_text(text, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Epoch ms of ``yyyy-MM-dd HH:mm:ss[.SSS]`` text read on a UTC+offset clock.

    Parsed as TIMESTAMP_NTZ (zone-free) and converted by arithmetic; text
    that does not parse gives null.
    """
    t = _c(text)
    # Zone-free parse (no session time zone, so no daylight-saving gaps); text of another shape gives null.
    ntz = F.when(t.rlike(LOCAL_TEXT_PATTERN), F.to_timestamp_ntz(t, F.lit("yyyy-MM-dd HH:mm:ss[.SSS]")))
    day = F.unix_date(ntz.cast("date")).cast("bigint")
    frac_ms = F.date_format(ntz, "SSS").cast("bigint")
    return (
        day * MS_PER_DAY
        + F.hour(ntz).cast("bigint") * MS_PER_HOUR
        + F.minute(ntz).cast("bigint") * 60_000
        + F.second(ntz).cast("bigint") * 1000
        + frac_ms
        - F.lit(offset_hours * MS_PER_HOUR)
    ).cast("bigint")


def trunc_toward_zero(x) -> Column:
    x = _c(x)
    return F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).cast("double")


def is_finite(x) -> Column:
    x = _c(x)
    return x.isNotNull() & ~F.isnan(x)


def parse_location(text) -> Column:
    """``"lon,lat"`` to ``struct<lon double, lat double>``; null unless both parse.

    Longitude comes first. Exactly two comma-separated decimal numbers are
    accepted.
    """
    t = trim_space(_c(text))
    ok = t.rlike(r"^\s*[-+]?(\d+\.?\d*|\.\d+)\s*,\s*[-+]?(\d+\.?\d*|\.\d+)\s*$")
    parts = F.split(t, ",")
    lon = trim_space(F.get(parts, 0)).try_cast("double")
    lat = trim_space(F.get(parts, 1)).try_cast("double")
    return F.when(ok & lon.isNotNull() & lat.isNotNull(), F.struct(lon.alias("lon"), lat.alias("lat")))


def id_list_text(ids) -> Column:
    """``[1,2,3]``: an id array rendered without spaces."""
    return F.concat(F.lit("["), F.array_join(_c(ids).cast("array<string>"), ","), F.lit("]"))
