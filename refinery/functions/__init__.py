"""Column expressions and helpers shared by every job."""

from refinery.functions.joins import broadcast_if_bounded
from refinery.functions.parsing import (
    cents_sum,
    hours_between,
    is_blank,
    minutes_between,
    parse_float32,
    parse_integer,
    parse_local_date,
    parse_local_timestamp,
    parse_year,
    seconds_between,
    to_cents,
)

__all__ = [
    "broadcast_if_bounded",
    "cents_sum",
    "hours_between",
    "is_blank",
    "minutes_between",
    "parse_float32",
    "parse_integer",
    "parse_local_date",
    "parse_local_timestamp",
    "parse_year",
    "seconds_between",
    "to_cents",
]
