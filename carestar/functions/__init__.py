"""Column expressions shared by the operators: strict parsers, keys and stamps."""

from carestar.functions.columns import (
    DATE_TEXT,
    DECIMAL_TEXT,
    INT_TEXT,
    failed_parse,
    month_start,
    namespaced_key,
    parse_date,
    parse_decimal,
    parse_int,
    parse_long,
    prefixed_key,
    utc_midnight,
)

__all__ = [
    "DATE_TEXT",
    "DECIMAL_TEXT",
    "INT_TEXT",
    "failed_parse",
    "month_start",
    "namespaced_key",
    "parse_date",
    "parse_decimal",
    "parse_int",
    "parse_long",
    "prefixed_key",
    "utc_midnight",
]
