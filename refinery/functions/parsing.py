"""Lenient parsing of delivered text into typed columns.

Deliveries arrive as text, and the jobs must keep going when a field is
unreadable: every parser here turns text it cannot read into NULL instead of
raising, which is what Spark's ANSI mode would otherwise do. Each parser is a
plain Column expression, so it stays inside whole-stage code generation and
is pushed into the scan like any other projection.

The accepted shapes are fixed by a regular expression before the cast, so the
result does not depend on the engine's own cast leniency (Spark and DuckDB
disagree on ``2006.0`` and ``1e3`` when cast straight to an integer).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-number text: optional surrounding spaces and sign, then digits.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# Year text: optional spaces and sign, digits, an optional fraction that is
# discarded (2004.0 and 2004.7 both mean 2004), optional spaces.
YEAR_TEXT = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"
# Decimal text: optional sign, digits with an optional fraction (or a bare
# fraction), an optional exponent, optional surrounding spaces.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Local time text of exactly the form yyyy-MM-dd HH:mm:ss, no zone.
LOCAL_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Empty or white space only, by the Unicode rule.
BLANK_TEXT = r"(?U)^\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integer(c: Column | str, to: str = "bigint") -> Column:
    """Whole-number text to an integer type; anything else, or overflow, is NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), F.trim(c).try_cast(to))


def parse_year(c: Column | str, to: str = "int") -> Column:
    """Year text to an integer, truncating a fraction; anything else is NULL."""
    # regexp_extract gives '' when the text does not match, which try_cast turns into NULL.
    return F.regexp_extract(_col(c), YEAR_TEXT, 1).try_cast(to)


def parse_float32(c: Column | str) -> Column:
    """Decimal text to a 32-bit float; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast("float"))


def parse_local_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to TIMESTAMP_NTZ.

    Any other text (date only, fractional seconds, a ``T`` separator,
    slashes, junk) or an impossible time such as February 30 is NULL. The
    result carries no zone, so the session time zone cannot shift a date.
    """
    c = _col(c)
    return F.when(c.rlike(LOCAL_TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def parse_local_date(c: Column | str) -> Column:
    """The calendar date of ``yyyy-MM-dd HH:mm:ss`` text, else NULL."""
    return parse_local_timestamp(c).cast("date")


def is_blank(c: Column | str) -> Column:
    """True for a non-null value that is empty or only white space."""
    return _col(c).rlike(BLANK_TEXT)


def to_cents(c: Column | str) -> Column:
    """A dollar (or million) amount with two decimals as a whole number of cents."""
    return F.round(_col(c) * 100).try_cast("bigint")


def cents_sum(c: Column | str) -> Column:
    """Sum of two-decimal amounts, exact on the cents, returned as a double.

    Adding doubles gives an order-dependent result, so two runs with a
    different partitioning could disagree in the last bit. Summing whole
    cents as 64-bit integers is exact, associative and cheaper than a
    DECIMAL sum; NULLs are skipped and an all-NULL group gives NULL.
    """
    return (F.sum(to_cents(c)) / F.lit(100.0)).cast("double")


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds for TIMESTAMP_NTZ columns.

    Computed on wall-clock values, so a daylight-saving change in the session
    time zone cannot stretch or shrink a trip.
    """
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1e6)


def minutes_between(start: Column, end: Column) -> Column:
    """``end - start`` in minutes (seconds / 60) for TIMESTAMP_NTZ columns."""
    return seconds_between(start, end) / F.lit(60.0)


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in hours (seconds / 3600) for TIMESTAMP_NTZ columns."""
    return seconds_between(start, end) / F.lit(3600.0)
