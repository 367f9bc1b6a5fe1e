"""Named SQL functions and record splitters.

Time parts are registered as SQL functions (``CREATE TEMPORARY FUNCTION …
RETURN``), so SQL and DataFrame code call them by name and they still
compile to built-in expressions rather than Python. Functions of the caller's
own, for SQL or for splitting records, are plain Python and run on batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType

# Text timestamps, with or without milliseconds.
TIME_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSS]"
# The accepted shape; anything else gives null instead of failing. Parsing is zone-free.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,3})?$"

TIME_PARTS = {
    "getYear": "year",
    "getMonth": "month",
    "getDay": "dayofmonth",
    "getHour": "hour",
}


def register_time_functions(spark: SparkSession) -> list[str]:
    """Register ``getYear``, ``getMonth``, ``getDay``, ``getHour``: text -> int.

    They take the place of functions that had these names before.
    """
    for name, part in TIME_PARTS.items():
        # A function in Python can't be replaced by one in SQL, only dropped.
        spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {name}")
        spark.sql(
            f"CREATE TEMPORARY FUNCTION {name}(t STRING) RETURNS INT "
            f"RETURN CASE WHEN t RLIKE '{TIME_TEXT_PATTERN}' "
            f"THEN {part}(to_timestamp_ntz(t, '{TIME_TEXT_FORMAT}')) END"
        )
    return list(TIME_PARTS)


def register_functions(
    spark: SparkSession, functions: Mapping[str, Callable[[str], object]], returns: DataType | str = IntegerType()
) -> list[str]:
    """Register every function of a text in ``functions`` for SQL, under its name in the mapping.

    A null text gives null without a call. A name that is registered already
    gets the new function. Each distinct text of a batch is computed once.
    """

    def batched(function: Callable[[str], object]) -> Callable[[pa.Array], pa.Array]:
        def run(texts: pa.Array) -> pa.Array:
            known = texts.dictionary_encode()
            results = [None if text is None else function(text) for text in known.dictionary.to_pylist()]
            return pa.array(results).take(known.indices)

        # Spark takes the kind of function from these.
        run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
        return run

    for name, function in functions.items():
        spark.udf.register(name, F.arrow_udf(batched(function), returns))
    return list(functions)


def call(name: str, *cols) -> Column:
    """Call a registered function by name."""
    return F.call_function(name, *cols)


def expand_by_version(
    df: DataFrame,
    version_col: str,
    record_col: str,
    splitters: Mapping[str, str],
    default: str | None = None,
) -> DataFrame:
    """Split each record with the splitter chosen by its version.

    ``splitters`` maps a version prefix to a regular-expression delimiter;
    the longest matching prefix wins and ``default`` applies otherwise (no
    default: the record yields nothing). One output row per non-empty token,
    with ``pos`` its 0-based position.
    """
    v = F.coalesce(F.col(version_col).cast("string"), F.lit(""))
    chosen = None
    for prefix in sorted(splitters, key=len, reverse=True):
        cond = v.startswith(prefix)
        chosen = F.when(cond, F.lit(splitters[prefix])) if chosen is None else chosen.when(cond, F.lit(splitters[prefix]))
    delim = chosen.otherwise(F.lit(default)) if chosen is not None else F.lit(default)
    tokens = F.filter(F.split(F.col(record_col), delim), lambda t: F.length(t) > 0)
    return df.select("*", F.posexplode(F.when(delim.isNotNull(), tokens)).alias("pos", "token"))


def split_by_format(
    records: DataFrame,
    splitters: Mapping[str, Callable[[str], Iterable[str]]],
    format_col: str = "format",
    record_col: str = "record",
) -> DataFrame:
    """One row per token of each record, split by the function that ``splitters`` has for its format.

    Adds ``pos``, counted from 0, and ``token`` to the other columns. Records
    without a text, or of a format without a splitter, give no rows;
    ``unsplit_records`` returns the latter. Columns named ``pos`` or
    ``token`` are replaced.
    """
    kept = [c for c in records.columns if c not in ("pos", "token", format_col, record_col)]
    fields = records.select(*kept).schema.add("pos", "integer").add("token", "string")
    known = records.where(F.col(format_col).isin(*splitters) & F.col(record_col).isNotNull())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, tokens = [], [], []
            for row, (kind, record) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                for place, token in enumerate(splitters[kind](record)):
                    rows.append(row)
                    places.append(place)
                    tokens.append(token)
            others = [c.take(pa.array(rows, pa.int64())) for c in batch.columns[2:]]
            yield pa.RecordBatch.from_arrays([*others, pa.array(places, pa.int32()), pa.array(tokens, pa.string())], fields.names)

    return known.select(format_col, record_col, *kept).mapInArrow(run, fields)


def unsplit_records(records: DataFrame, splitters: Mapping[str, object], format_col: str = "format") -> DataFrame:
    """The records whose format is unknown or has no splitter, unchanged."""
    return records.where(~F.coalesce(F.col(format_col).isin(*splitters), F.lit(False)))
