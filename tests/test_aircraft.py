"""Delays handed over between an aircraft's flights. All flights are made up for the tests."""

import datetime

from flightdeck.operators.aircraft import delay_handover

SCHEMA = ("tail_num string, origin string, dest string, flight_date date, carrier string, flight_num string, sched_dep string, "
          "dep_time string, dep_delay double, arr_delay double")


def flight(tail, origin, dest, day, sched, dep_delay, arr_delay):
    return tail, origin, dest, datetime.date(2008, 1, day), "C1", "7", sched, None, dep_delay, arr_delay


def test_turns_by_day_and_overnight(spark):
    rows = [
        flight("N1", "AAA", "BBB", 1, "0600", 0.0, 10.0),
        flight("N1", "BBB", "CCC", 1, "0900", 5.0, None),     # late in, late out
        flight("N1", "BBB", "CCC", 1, "0900", 5.0, None),     # the same line again
        flight("N1", "CCC", "BBB", 3, "0700", 1.0, 2.0),      # no arrival delay before it
        flight("N1", "BBB", "AAA", 9, "0500", -3.0, 1.0),     # a week later, late in only
        flight("N1", "CCC", "AAA", 9, "0900", 4.0, 1.0),      # from elsewhere than the last stop
        flight("N2", "AAA", "BBB", 1, "0600", 0.0, -2.0),
        flight("N2", "BBB", "AAA", 1, "0700", None, 1.0),     # never left
        flight("N2", "BBB", "AAA", 1, "0800", 6.0, 1.0),
        flight("", "AAA", "BBB", 1, "0600", 0.0, 9.0),
        flight(None, "BBB", "AAA", 1, "0700", 0.0, 9.0),
        flight("N3", "AAA", "BBB", 1, "630", 0.0, 9.0),
        flight("N3", "BBB", "AAA", 1, "0700", 0.0, 9.0),
    ]
    found = {tuple(r) for r in delay_handover(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {("BBB", False, 2, 4.0, 5.5, 1, 1), ("BBB", True, 1, 2.0, -3.0, 1, 0)}
    assert delay_handover(spark.createDataFrame([], SCHEMA)).count() == 0
