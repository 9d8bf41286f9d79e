"""Delays that an aircraft carries from one flight to its next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions.slots import has_four_digit_time

#: Order of an aircraft's flights on one day.
DAY_ORDER = ["sched_dep", "carrier", "flight_num", "origin", "dest", "dep_time", "dep_delay", "arr_delay"]


def turns(flights: DataFrame) -> DataFrame:
    """Each flight followed by the aircraft's very next one, where that leaves from the same airport.

    ``flights`` has ``tail_num`` besides the columns of the flights table. Left out are
    flights without one, without a departure delay or without a planned time; repeated rows
    count once. Returns ``airport``, ``overnight`` (the next flight is on another day),
    ``arr_delay`` of the first flight, if it has one, and ``dep_delay`` of the next.

    Flights are ordered within each aircraft's day, and then only the ends of its days are
    matched. So a placeholder that thousands of aircraft share as their number makes no
    group larger than a day.
    """
    flown = flights.where((F.col("tail_num") != "") & F.col("dep_delay").isNotNull() & has_four_digit_time(F.col("sched_dep")))
    flown = flown.select("tail_num", "flight_date", F.struct(*DAY_ORDER).alias("flight")).distinct()

    day = Window.partitionBy("tail_num", "flight_date").orderBy("flight")
    by_day = flown.select(F.lit(False).alias("overnight"), F.col("flight").alias("last"), F.lead("flight").over(day).alias("next"))
    ends = flown.groupBy("tail_num", "flight_date").agg(F.min("flight").alias("first"), F.max("flight").alias("last"))
    days = Window.partitionBy("tail_num").orderBy("flight_date")
    by_night = ends.select(F.lit(True).alias("overnight"), "last", F.lead("first").over(days).alias("next"))
    met = by_day.unionByName(by_night).where(F.col("last.dest") == F.col("next.origin"))
    return met.select(F.col("last.dest").alias("airport"), "overnight", "last.arr_delay", "next.dep_delay").where("arr_delay IS NOT NULL")


def delay_handover(flights: DataFrame) -> DataFrame:
    """Per airport, by day and overnight: number of turns, mean delays in and out, late arrivals and how many of them left late."""
    late_in = F.col("arr_delay") > 0
    return turns(flights).groupBy("airport", "overnight").agg(
        F.count("*").alias("turns"),
        F.avg("arr_delay").alias("arr_delay"),
        F.avg("dep_delay").alias("dep_delay"),
        F.count_if(late_in).alias("late_in"),
        F.count_if(late_in & (F.col("dep_delay") > 0)).alias("late_out"),
    )
