"""Scalar column builders.

All of these are built-in Spark expressions, so they stay inside whole-stage codegen.
Hospital extracts arrive as text; the parsers here are strict on purpose: a value either
has exactly the declared shape and is valid, or it parses to NULL, and ``failed_parse``
tells a missing value apart from a malformed one so that quarantine rules can flag the
latter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text shapes: ISO calendar date, signed integer, plain signed decimal.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INT_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column, trim: bool = False) -> Column:
    """Text ``yyyy-mm-dd`` to a date; anything else, impossible dates included, is NULL."""
    c = _c(c)
    if trim:
        c = F.trim(c)
    # same as the shape of DATE_TEXT, but cheaper: the cast takes only digits between the dashes and
    # rejects impossible dates; the places of dashes and last digit rule out what else it takes
    shape = (
        (F.octet_length(c) == 10)
        & (F.substring(c, 5, 1) == "-")
        & (F.substring(c, 8, 1) == "-")
        & F.substring(c, 10, 1).between("0", "9")
    )
    return F.when(shape, c.try_cast("date"))


def parse_int(c: str | Column, trim: bool = False) -> Column:
    """Plain signed digits to a 32-bit int; out of range or malformed is NULL."""
    c = _c(c)
    if trim:
        c = F.trim(c)
    return F.when(c.rlike(INT_TEXT), c.try_cast("int"))


def parse_long(c: str | Column, trim: bool = False) -> Column:
    """Plain signed digits to a 64-bit integer, so registry numbers above 2^31 survive."""
    c = _c(c)
    if trim:
        c = F.trim(c)
    return F.when(c.rlike(INT_TEXT), c.try_cast("long"))


def parse_decimal(c: str | Column, trim: bool = False) -> Column:
    """Plain decimal text to a double; thousands separators, currency signs and text fail."""
    c = _c(c)
    if trim:
        c = F.trim(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def failed_parse(raw: str | Column, parsed: Column) -> Column:
    """True when a value was present but did not parse."""
    return _c(raw).isNotNull() & parsed.isNull()


def namespaced_key(local_id: str | Column, source: str | Column) -> Column:
    """``id-source``, NULL when either part is NULL, so ids local to a hospital stay apart."""
    return F.concat(_c(local_id), F.lit("-"), _c(source))


def prefixed_key(
    local_id: str | Column,
    source: str | Column,
    prefixes: dict[str, str],
    default: str,
) -> Column:
    """Prefix an id by its source, e.g. ``H1-`` for one hospital and ``H2-`` for any other."""
    src = _c(source)
    prefix = None
    for tag, p in prefixes.items():
        prefix = F.when(src == tag, F.lit(p)) if prefix is None else prefix.when(src == tag, F.lit(p))
    prefix = F.lit(default) if prefix is None else prefix.otherwise(F.lit(default))
    return F.concat(prefix, _c(local_id))


def utc_midnight(day: str | Column) -> Column:
    """Timestamp of 00:00 UTC on a date, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(_c(day)).cast("long") * F.lit(86400))


def month_start(day: str | Column) -> Column:
    """First day of a date's month (NULL stays NULL)."""
    return F.trunc(_c(day), "month")
