"""Departure slots and clock times from scheduled HHmm text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightdeck.functions.values import FOUR_DIGITS


def has_four_digit_time(hhmm: Column) -> Column:
    """True when a scheduled time is exactly four digits."""
    return F.coalesce(hhmm.rlike(FOUR_DIGITS), F.lit(False))


def am_or_pm(hhmm: Column) -> Column:
    """'AM' when the hour (first two digits) is below 12, else 'PM'; 1200 and
    2400 are PM."""
    return F.when(F.substring(hhmm, 1, 2).cast("int") < 12, F.lit("AM")).otherwise(F.lit("PM"))


def clock_time(hhmm: Column) -> Column:
    """HHmm written HH:mm; 2400 becomes 24:00."""
    return F.concat(F.substring(hhmm, 1, 2), F.lit(":"), F.substring(hhmm, 3, 2))
