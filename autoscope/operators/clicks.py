"""Click messages: decode, quarantine, de-duplicate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autoscope.functions import json as J
from autoscope.functions.columns import trim_space

MESSAGE_KEY = ["topic", "partition", "offset"]
_INT_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _json_int(v: Column, path: str) -> Column:
    return F.when(J.kind(v, path).isin(*_INT_KINDS), F.try_variant_get(v, path, "bigint"))


def decode(messages: DataFrame) -> DataFrame:
    """Add ``user_id, item_id`` (null when rejected) and ``reject_reason``.

    The trimmed value is either a JSON object with integer ``userId`` and
    ``movieId``, or text containing ``_`` whose first two tokens are
    non-empty digit strings (further tokens ignored). The value is parsed
    once into staged columns, so the JSON text is read a single time.
    """
    d = messages.withColumn("_val", trim_space(F.col("value")))
    # Only text that opens with a brace can be a JSON object; the rest never reaches the parser.
    d = d.withColumn("_v", F.when(F.col("_val").startswith("{"), J.parse(F.col("_val"))))
    d = d.withColumn("_obj", F.coalesce(F.col("_v").isNotNull() & J.is_object(F.col("_v")), F.lit(False)))
    toks = F.split(F.col("_val"), "_")
    t0, t1 = F.get(toks, 0), F.get(toks, 1)
    d = d.withColumn("_t0", t0).withColumn("_t1", t1)
    digits = F.col("_t0").rlike(r"^[0-9]+$") & F.col("_t1").rlike(r"^[0-9]+$")
    has_sep = F.col("_val").contains("_")
    d = d.withColumn(
        "_u", F.when(F.col("_obj"), _json_int(F.col("_v"), "$.userId")).when(has_sep & digits, F.col("_t0").try_cast("bigint"))
    ).withColumn(
        "_i", F.when(F.col("_obj"), _json_int(F.col("_v"), "$.movieId")).when(has_sep & digits, F.col("_t1").try_cast("bigint"))
    )
    reason = (
        F.when(F.col("value").isNull() | (F.col("_val") == ""), F.lit("empty"))
        .when(F.col("_obj") & (F.col("_u").isNull() | F.col("_i").isNull()), F.lit("json_without_integer_ids"))
        .when(~F.col("_obj") & ~has_sep, F.lit("no_separator"))
        .when(~F.col("_obj") & ~F.coalesce(digits, F.lit(False)), F.lit("non_numeric_ids"))
        .when(F.col("_u").isNull() | F.col("_i").isNull(), F.lit("id_out_of_range"))
    )
    d = d.withColumn("reject_reason", reason)
    return d.withColumn("user_id", F.when(F.col("reject_reason").isNull(), F.col("_u"))).withColumn(
        "item_id", F.when(F.col("reject_reason").isNull(), F.col("_i"))
    ).drop("_val", "_v", "_obj", "_t0", "_t1", "_u", "_i")


def parse_clicks(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Accepted clicks, one per message key: ``topic, partition, offset, user_id, item_id, event_time``."""
    m = messages.dropDuplicates(MESSAGE_KEY) if dedupe else messages
    d = decode(m)
    return d.where(F.col("reject_reason").isNull()).select(
        *MESSAGE_KEY, "user_id", "item_id", F.col("timestamp").alias("event_time")
    )


def hourly_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per full hour of ``event_time``, item and user."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / 3600) * 3600)
    return clicks.groupBy(hour.alias("hour"), "item_id", "user_id").agg(F.count(F.lit(1)).alias("clicks"))


def hourly_trends(counts: DataFrame, movies: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most clicked items of every hour with titles; ties go to the smaller id.

    ``counts`` may hold several rows for an hour, item and user, as a stream
    leaves them.
    """
    per_user = counts.groupBy("hour", "item_id", "user_id").agg(F.sum("clicks").alias("clicks"))
    items = per_user.groupBy("hour", "item_id").agg(F.sum("clicks").alias("clicks"), F.count("user_id").alias("users"))
    order = Window.partitionBy("hour").orderBy(F.desc("clicks"), "item_id")
    top = items.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n)
    return top.join(movies.select("item_id", "title"), "item_id", "left").select(
        "hour", "rank", "item_id", "title", "clicks", "users"
    )


def rejected_clicks(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Rejected messages with their offsets and reason (the quarantine)."""
    m = messages.dropDuplicates(MESSAGE_KEY) if dedupe else messages
    return decode(m).where(F.col("reject_reason").isNotNull()).select(
        *MESSAGE_KEY, "value", "timestamp", "reject_reason"
    )
