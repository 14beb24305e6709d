"""Column-level building blocks (scalar expressions)."""

from tickframe.functions.columns import (
    bar_json,
    clean_line,
    is_plain_decimal,
    is_weekday,
    nan_to_null,
    parse_time,
    split_fields,
    symbol_from_file_name,
    symbol_from_path,
    to_number,
    utc_iso_millis,
)

__all__ = [
    "bar_json",
    "clean_line",
    "is_plain_decimal",
    "is_weekday",
    "nan_to_null",
    "parse_time",
    "split_fields",
    "symbol_from_file_name",
    "symbol_from_path",
    "to_number",
    "utc_iso_millis",
]
