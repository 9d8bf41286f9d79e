"""Best flight per route, date and departure slot, and lookups on it."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.slots import am_or_pm, clock_time, has_four_digit_time

BEST_KEY = ["airport_from", "airport_to", "given_date", "am_or_pm"]
BEST_COLUMNS = BEST_KEY + ["carrier", "flight_num", "departure_time", "arr_delay"]


def in_year(df: DataFrame, year: int | None, date_col: str = "flight_date") -> DataFrame:
    """Rows whose date falls in ``year`` (all rows when it is None).

    A plain date range, so it reaches the Parquet scan as a pushed filter.
    """
    if year is None:
        return df
    start, end = datetime.date(year, 1, 1), datetime.date(year, 12, 31)
    return df.where(F.col(date_col).between(F.lit(start), F.lit(end)))


def best_flights(flights: DataFrame, year: int | None = None) -> DataFrame:
    """For every (origin, dest, date, AM/PM slot) the flight with the lowest
    arrival delay; ties go to the smaller carrier, then flight number, then
    departure time, compared as text (missing values last).

    Rows without an arrival delay or without a four-digit scheduled time are
    skipped. The arg-min is ``min(struct(...))``, an aggregate that Spark
    combines map-side before the shuffle on the four key columns.
    """
    rows = in_year(flights, year).where(
        F.col("arr_delay").isNotNull() & has_four_digit_time(F.col("sched_dep"))
    )
    candidate = F.struct(
        F.col("arr_delay").alias("arr_delay"),
        F.col("carrier").isNull().alias("no_carrier"),
        F.col("carrier").alias("carrier"),
        F.col("flight_num").isNull().alias("no_flight_num"),
        F.col("flight_num").alias("flight_num"),
        clock_time(F.col("sched_dep")).alias("departure_time"),
    )
    best = rows.groupBy(
        F.col("origin").alias("airport_from"),
        F.col("dest").alias("airport_to"),
        F.col("flight_date").alias("given_date"),
        am_or_pm(F.col("sched_dep")).alias("am_or_pm"),
    ).agg(F.min(candidate).alias("best"))
    return best.select(
        *BEST_KEY,
        F.col("best.carrier").alias("carrier"),
        F.col("best.flight_num").alias("flight_num"),
        F.col("best.departure_time").alias("departure_time"),
        F.col("best.arr_delay").alias("arr_delay"),
    )


def best_of(best: DataFrame) -> DataFrame:
    """The best flights overall from those of several sets of flights."""
    return best_flights(best.select(
        F.col("airport_from").alias("origin"), F.col("airport_to").alias("dest"), F.col("given_date").alias("flight_date"),
        "carrier", "flight_num", F.replace("departure_time", F.lit(":"), F.lit("")).alias("sched_dep"), "arr_delay",
    ))


def day_best(best: DataFrame) -> DataFrame:
    """Per route and date, the better of the AM and PM best flights; AM wins
    a tie. At most two rows per group, so the arg-min stays cheap."""
    candidate = F.struct(
        F.col("arr_delay").alias("arr_delay"),
        F.col("am_or_pm").alias("am_or_pm"),
        F.col("carrier").alias("carrier"),
        F.col("flight_num").alias("flight_num"),
        F.col("departure_time").alias("departure_time"),
    )
    out = best.groupBy("airport_from", "airport_to", "given_date").agg(
        F.min(candidate).alias("b")
    )
    return out.select(
        "airport_from", "airport_to", "given_date",
        F.col("b.am_or_pm").alias("am_or_pm"),
        F.col("b.carrier").alias("carrier"),
        F.col("b.flight_num").alias("flight_num"),
        F.col("b.departure_time").alias("departure_time"),
        F.col("b.arr_delay").alias("arr_delay"),
    )


def _route_day(best: DataFrame, origin: str, dest: str,
               date: datetime.date | str) -> DataFrame:
    return best.where(
        (F.col("airport_from") == F.lit(origin))
        & (F.col("airport_to") == F.lit(dest))
        & (F.col("given_date") == F.lit(date).cast("date"))
    )


def best_flight_on_day(best: DataFrame, origin: str, dest: str,
                       date: datetime.date | str) -> DataFrame:
    """The best flight of a whole day from origin to dest: the AM or PM row
    with the lower arrival delay, AM winning a tie. One row or none."""
    return day_best(_route_day(best, origin, dest, date)).select(*BEST_COLUMNS)


def best_flight_in_slot(best: DataFrame, origin: str, dest: str,
                        date: datetime.date | str, slot: str) -> DataFrame:
    """The best flight from origin to dest on a date in one slot, or no row."""
    return _route_day(best, origin, dest, date).where(F.col("am_or_pm") == F.lit(slot)) \
        .select(*BEST_COLUMNS)


def compare_best_flights(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Keys on which two tables of best flights, each with one row per key, do not agree.

    ``state`` is ``missing`` (only in ``current``), ``unsupported`` (only in ``stored``) or
    ``changed``. The values of both follow, as ``stored_`` and ``current_`` columns. Two
    nulls are equal."""
    values = [c for c in BEST_COLUMNS if c not in BEST_KEY]
    old = stored.select(*BEST_KEY, F.struct(*values).alias("stored"))
    new = current.select(*BEST_KEY, F.struct(*values).alias("current"))
    both = old.join(new, BEST_KEY, "full").where(~F.col("stored").eqNullSafe(F.col("current")))
    state = F.when(F.col("stored").isNull(), "missing").when(F.col("current").isNull(), "unsupported").otherwise("changed")
    return both.select(*BEST_KEY, state.alias("state"),
                       *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("stored", "current") for c in values])
