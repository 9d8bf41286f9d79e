"""Checks and conversions of single values, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An airport code: exactly three characters, each an upper-case letter or digit.
AIRPORT_CODE = r"^[A-Z0-9]{3}\z"
# A calendar date written yyyy-MM-dd with all digits present.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A scheduled time written HHmm with exactly four digits.
FOUR_DIGITS = r"^[0-9]{4}\z"
# A decimal number, with or without an exponent.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def is_airport_code(code: Column) -> Column:
    """True for a three-character upper-case alphanumeric code, false otherwise
    (also for null)."""
    return F.coalesce(code.rlike(AIRPORT_CODE), F.lit(False))


def to_date_strict(text: Column) -> Column:
    """A yyyy-MM-dd text as a date; null when the text is not a real date."""
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))


def to_double_or_null(text: Column) -> Column:
    """A number as a double; null when empty, not a number, NaN or infinite."""
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def empty_to_null(text: Column) -> Column:
    """Null for an empty string, the text otherwise."""
    return F.nullif(text, F.lit(""))


def two_decimals(value: Column) -> Column:
    """A number written with exactly two decimals, halves away from zero;
    negative zero is written 0.00."""
    return value.cast("decimal(38,2)").cast("string")
