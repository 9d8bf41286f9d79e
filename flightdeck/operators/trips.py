"""Two-leg trips X -> Y -> Z built from best flights.

A trip pairs a first leg X -> Y on day d with a second leg Y -> Z on day
d + gap. Both are equi-joins on the connecting airport and the shifted date,
so Spark plans a shuffle (or, for a small side, a broadcast chosen at run time
by adaptive execution from measured sizes) and never a Cartesian product. A
hub that is the connection of many trips on one day makes one join key hot;
adaptive skew-join handling splits such partitions.

Far more trips come out than legs go in. Adaptive execution sizes the tasks of a
join by its legs and so makes few and long ones; ``tasks`` sets their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.operators.best import BEST_COLUMNS, day_best, in_year

LEG_FIELDS = ["carrier", "flight_num", "departure_time", "arr_delay"]


def _leg(best: DataFrame, prefix: str, with_slot: bool) -> DataFrame:
    cols = [
        F.col("airport_from").alias(f"{prefix}_from"),
        F.col("airport_to").alias(f"{prefix}_to"),
        F.col("given_date").alias(f"{prefix}_date"),
    ]
    if with_slot:
        cols.append(F.col("am_or_pm").alias(f"{prefix}_slot"))
    cols += [F.col(c).alias(f"{prefix}_{c}") for c in LEG_FIELDS]
    return best.select(*cols)


def _trip_columns(with_slot: bool) -> list:
    cols = [
        F.col("first_from").alias("origin"),
        F.col("first_to").alias("via"),
        F.col("second_to").alias("dest"),
    ]
    for leg in ("first", "second"):
        cols.append(F.col(f"{leg}_date"))
        if with_slot:
            cols.append(F.col(f"{leg}_slot"))
        cols += [F.col(f"{leg}_{c}") for c in LEG_FIELDS]
    cols.append((F.col("first_arr_delay") + F.col("second_arr_delay")).alias("total_arr_delay"))
    return cols


def pair_legs(first: DataFrame, second: DataFrame, gap_days: int | str,
              with_slot: bool = False, tasks: int | None = None) -> DataFrame:
    """Join first legs to second legs leaving the connecting airport
    ``gap_days`` later (a number, or the name of a column of ``first``).

    With ``tasks`` the first legs are dealt over that many tasks by connecting
    airport and date, and adaptive execution neither merges nor splits these."""
    gap = F.col(gap_days) if isinstance(gap_days, str) else F.lit(gap_days)
    a = _leg(first, "first", with_slot).withColumn("onward_date", F.date_add(F.col("first_date"), gap))
    b = _leg(second, "second", with_slot)
    if tasks:
        a = a.repartition(tasks, "first_to", "onward_date")
    joined = a.join(
        b,
        (F.col("second_from") == F.col("first_to"))
        & (F.col("second_date") == F.col("onward_date")),
        "inner",
    )
    return joined.drop("onward_date")


def two_leg_trips(best: DataFrame, gap_days: int = 2, year: int | None = None,
                  first_slot: str = "AM", second_slot: str = "PM", tasks: int | None = None) -> DataFrame:
    """Every trip of a best ``first_slot`` flight X -> Y on day d and a best
    ``second_slot`` flight Y -> Z on day d + gap_days. Z may equal X; a
    missing leg gives no trip. With ``year`` both legs must fall in it."""
    legs = in_year(best, year, "given_date").select(*BEST_COLUMNS)
    first = legs.where(F.col("am_or_pm") == F.lit(first_slot))
    second = legs.where(F.col("am_or_pm") == F.lit(second_slot))
    return pair_legs(first, second, gap_days, tasks=tasks).select(*_trip_columns(False))


def two_leg_trips_daily_best(best: DataFrame, gap_days: int = 2,
                             year: int | None = None, tasks: int | None = None) -> DataFrame:
    """Trips whose legs are each the best flight of the whole day (AM or PM,
    AM winning a tie), with the slot of each leg."""
    daily = day_best(in_year(best, year, "given_date"))
    return pair_legs(daily, daily, gap_days, with_slot=True, tasks=tasks).select(*_trip_columns(True))


def answer_trip_requests(requests: DataFrame, best: DataFrame) -> DataFrame:
    """For each request (request_id, origin, via, dest, start_date, gap_days)
    with all four trip fields present, its best AM leg origin -> via on the
    start date and best PM leg via -> dest ``gap_days`` later. Codes match
    exactly; a request with a missing leg gives no row, and repeated
    requests each get their own row.

    Each request meets at most one best flight per leg, because the best
    table has one row per route, date and slot; the joins are equi-joins on
    that full key.
    """
    asked = requests.where(
        F.col("origin").isNotNull() & F.col("via").isNotNull()
        & F.col("dest").isNotNull() & F.col("start_date").isNotNull()
        & F.col("gap_days").isNotNull()
    ).select("request_id", "origin", "via", "dest", "start_date", "gap_days")
    first = _leg(best.where(F.col("am_or_pm") == "AM"), "first", False)
    second = _leg(best.where(F.col("am_or_pm") == "PM"), "second", False)
    with_first = asked.join(
        first,
        (F.col("first_from") == F.col("origin"))
        & (F.col("first_to") == F.col("via"))
        & (F.col("first_date") == F.col("start_date")),
        "inner",
    )
    both = with_first.join(
        second,
        (F.col("second_from") == F.col("via"))
        & (F.col("second_to") == F.col("dest"))
        & (F.col("second_date") == F.date_add(F.col("start_date"), F.col("gap_days"))),
        "inner",
    )
    return both.select(F.col("request_id"), *_trip_columns(False))


def connection_load(best: DataFrame, gap_days: int = 2) -> DataFrame:
    """How many trips of :func:`two_leg_trips` pass through each airport per day: via, day, trips.

    ``day`` is that of the first leg. Every first leg into an airport meets every second
    leg out of it ``gap_days`` later, so the numbers of both are multiplied and no trip
    is built."""
    arriving = best.where("am_or_pm = 'AM'").groupBy(F.col("airport_to").alias("via"), F.col("given_date").alias("day")).count()
    leaving = best.where("am_or_pm = 'PM'").groupBy(
        F.col("airport_from").alias("via"), F.date_sub("given_date", gap_days).alias("day")).agg(F.count("*").alias("onward"))
    return arriving.join(leaving, ["via", "day"]).select("via", "day", (F.col("count") * F.col("onward")).alias("trips"))


def best_stopovers(requests: DataFrame, best: DataFrame) -> DataFrame:
    """The best trip for each request (request_id, origin, dest, start_date, gap_days) by any stopover.

    Of all trips with a first leg on the start date and a second one ``gap_days`` later, the
    one with the lowest total delay wins, ties by stopover. ``stopovers`` is how many there
    were. A request with a missing value or without a trip gives no row; codes match exactly.

    Equal requests are answered once. Only legs that leave or reach an asked airport on
    an asked day take part, and the trips of a request are reduced where they are joined."""
    asked = ["origin", "dest", "start_date", "gap_days"]
    trips_asked = requests.select(*asked).dropna().distinct()
    first = _leg(best.where("am_or_pm = 'AM'"), "first", False)
    second = _leg(best.where("am_or_pm = 'PM'"), "second", False)
    ends = trips_asked.select(F.col("dest").alias("second_to"), F.expr("date_add(start_date, gap_days)").alias("second_date"))
    second = second.join(ends.distinct(), ["second_to", "second_date"], "left_semi")
    out = trips_asked.join(first, (F.col("first_from") == F.col("origin")) & (F.col("first_date") == F.col("start_date")))
    met = out.join(second, (F.col("second_from") == F.col("first_to")) & (F.col("second_to") == F.col("dest"))
                   & (F.col("second_date") == F.expr("date_add(start_date, gap_days)")))
    trip = F.struct(*_trip_columns(False))
    order = F.struct(F.col("first_arr_delay") + F.col("second_arr_delay"), F.col("first_to"))
    answers = met.groupBy(*asked).agg(F.min_by(trip, order).alias("trip"), F.count("*").alias("stopovers"))
    return requests.select("request_id", *asked).join(answers, asked).select("request_id", "trip.*", "stopovers")
