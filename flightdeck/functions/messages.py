"""Space-separated topic messages.

Fields are joined by one space and split on each single space, so an empty
field stays in place and the fields after it keep their positions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightdeck.functions.values import (
    empty_to_null,
    is_airport_code,
    to_date_strict,
    to_double_or_null,
    two_decimals,
)

# The nine fields of a flight message, in message order.
FLIGHT_FIELDS = [
    "origin", "dest", "flight_date", "carrier", "flight_num",
    "sched_dep", "dep_time", "dep_delay", "arr_delay",
]
DELAY_FIELDS = ("dep_delay", "arr_delay")


def encode(*parts: Column) -> Column:
    """Join fields with single spaces; a null field becomes an empty string."""
    return F.concat_ws(" ", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])


def encode_flight(prefix: str = "") -> Column:
    """The nine-field message of a flights row; delays with two decimals."""
    parts = []
    for name in FLIGHT_FIELDS:
        c = F.col(prefix + name)
        if name in DELAY_FIELDS:
            c = two_decimals(c)
        elif name == "flight_date":
            c = F.date_format(c, "yyyy-MM-dd")
        parts.append(c)
    return encode(*parts)


def split_fields(text: Column) -> Column:
    """Split message text on every single space, keeping empty fields."""
    return F.split(text, " ", -1)


def decode_flight_columns(parts: Column) -> list[Column]:
    """Typed flight columns from the split parts of a flight message."""
    cols = []
    for i, name in enumerate(FLIGHT_FIELDS):
        raw = F.get(parts, i)
        if name in DELAY_FIELDS:
            cols.append(to_double_or_null(empty_to_null(raw)).alias(name))
        elif name == "flight_date":
            cols.append(to_date_strict(raw).alias(name))
        else:
            cols.append(empty_to_null(raw).alias(name))
    return cols


def is_valid_flight_message(parts: Column) -> Column:
    """Nine fields, airport codes first and second, a real date third."""
    return (
        (F.size(parts) == len(FLIGHT_FIELDS))
        & is_airport_code(F.get(parts, 0))
        & is_airport_code(F.get(parts, 1))
        & to_date_strict(F.get(parts, 2)).isNotNull()
    )
