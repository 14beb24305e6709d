"""Scalar column expressions: all built-in Spark functions, no Python UDFs.

They stay inside whole-stage code generation, so they cost nothing extra in
the plans that use them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text layouts for a bar time, as (shape of the whole field, Spark pattern).
# The regular expression guards the shape so that a pattern never accepts a prefix.
TIME_FORMATS = [
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}$", "MM/dd/yyyy HH:mm:ss"),
]

# A plain decimal number: optional sign, digits, optional fraction; no exponent or grouping.
PLAIN_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"

BYTE_ORDER_MARK = "﻿"


def symbol_from_file_name(file_name: Column) -> Column:
    """The file name up to its first dot, or the whole name when it has none.

    ``AAA.US_D1.csv`` and ``AAA.csv`` give ``AAA``; ``9021.T.csv`` gives ``9021``.
    Case, spaces, plus signs and leading zeros are kept.
    """
    return F.substring_index(file_name, ".", 1)


def symbol_from_path(path: Column) -> Column:
    """Symbol from a full file path or URI, as found in ``_metadata.file_path``."""
    base = F.substring_index(path, "/", -1)
    decoded = F.url_decode(F.regexp_replace(base, r"\+", "%2B"))
    return symbol_from_file_name(decoded)


def nan_to_null(c: Column) -> Column:
    """NaN becomes null so that missing values have one representation."""
    return F.nanvl(c, F.lit(None).cast("double"))


def parse_time(field: Column) -> Column:
    """Parse a trimmed time field in the first accepted layout that matches it whole.

    Returns null for text in no accepted layout and for impossible dates.
    Times are read in the session time zone, which jobs pin to UTC.
    """
    attempts = [F.when(field.rlike(shape), F.try_to_timestamp(field, F.lit(fmt))) for shape, fmt in TIME_FORMATS]
    return F.coalesce(*attempts)


def is_plain_decimal(field: Column) -> Column:
    return field.rlike(PLAIN_DECIMAL)


def to_number(field: Column) -> Column:
    """Empty text is null; a plain decimal becomes a double; anything else is null."""
    return F.when(is_plain_decimal(field), field.cast("double"))


def clean_line(line: Column) -> Column:
    """Strip a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^" + BYTE_ORDER_MARK, ""), "\r$", "")


def split_fields(line: Column) -> Column:
    """Comma-separated fields with the spaces around each removed."""
    return F.transform(F.split(line, ",", -1), lambda f: F.trim(f))


def is_weekday(ts: Column) -> Column:
    """True Monday to Friday for the calendar day of ``ts`` in the session zone (UTC)."""
    return F.weekday(ts) < 5


def utc_iso_millis(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` text of a timestamp in the session zone (UTC)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def bar_json(*, symbol: Column, timeframe: Column | None, ts: Column, prices: dict[str, Column]) -> Column:
    """One flat JSON object per bar; null fields are written as null, never omitted."""
    fields = [symbol.alias("symbol")]
    if timeframe is not None:
        fields.append(timeframe.alias("timeframe"))
    fields.append(utc_iso_millis(ts).alias("ts"))
    fields.extend(prices[name].alias(name) for name in ["open", "high", "low", "close", "volume"])
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
