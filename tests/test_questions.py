import contextlib
import datetime
import io

import pytest

import brute
from datasets import tables
from flightdeck.operators import best as best_ops
from flightdeck.operators import delays, trips
from flightdeck.sources.lines import FLIGHTS_SCHEMA
from flightdeck.plans import questions

D = datetime.date
# Hand-made flights covering ties, missing delays, both slots and a year boundary.
EDGE = [
    ("AAA", "BBB", D(2008, 3, 4), "C1", "10", "0600", "0558", -2.0, -5.0),
    ("AAA", "BBB", D(2008, 3, 4), "C2", "20", "1159", "1203", 4.0, -5.0),
    ("AAA", "BBB", D(2008, 3, 4), "C1", "11", "1200", "1200", 0.0, -9.0),
    ("AAA", "BBB", D(2008, 3, 4), "C2", "21", "0700", None, None, None),
    ("BBB", "CCC", D(2008, 3, 6), "C1", "30", "1830", "1840", 10.0, 12.0),
    ("BBB", "CCC", D(2008, 3, 6), "C2", "40", "2400", "0006", 6.0, 3.0),
    ("BBB", "CCC", D(2008, 3, 5), "C2", "41", "1500", "1500", 0.0, -20.0),
    ("BBB", "AAA", D(2008, 3, 4), "C1", "50", "0900", "0930", 30.0, None),
    ("CCC", "DDD", D(2007, 12, 31), "C3", "60", "0800", "0800", 0.0, 1.0),
    ("CCC", "DDD", D(2008, 1, 1), "C3", "61", "0800", "0801", 1.0, 2.0),
]


@pytest.fixture()
def edge(spark):
    return spark.createDataFrame(EDGE, FLIGHTS_SCHEMA)


def test_rounded_means_and_rankings(edge):
    got = {r.carrier: r.arr_delay for r in delays.carrier_arrival_delay(edge).collect()}
    assert got == {"C2": -7.33, "C1": -0.67, "C3": 1.5}
    by_origin = delays.lowest_means_per_airport(delays.origin_carrier_departure_delay(edge),
                                                "carrier", "dep_delay").collect()
    assert [(r.airport, r.carrier, r.dep_delay, r.rank) for r in
            sorted(by_origin, key=lambda r: (r.airport, r.rank))] == [
        ("AAA", "C1", -1.0, 1), ("AAA", "C2", 4.0, 2), ("BBB", "C2", 3.0, 1),
        ("BBB", "C1", 20.0, 2), ("CCC", "C3", 0.5, 1)]
    routes = {(r.airport, r.airport_to): r.arr_delay
              for r in delays.route_arrival_delay(edge).collect()}
    assert routes == {("AAA", "BBB"): -6.33, ("BBB", "CCC"): -1.67, ("CCC", "DDD"): 1.5}


def test_halves_round_away_from_zero(spark):
    rows = [("AAA", "BBB", D(2008, 1, 1), "C1", "1", "0100", None, None, 2.0)] + \
           [("AAA", "BBB", D(2008, 1, 1), "C1", "1", "0100", None, None, 1.0)] * 199
    rows += [("AAA", "BBB", D(2008, 1, 1), "C2", "1", "0100", None, None, -2.0)] + \
            [("AAA", "BBB", D(2008, 1, 1), "C2", "1", "0100", None, None, -1.0)] * 199
    rows += [("AAA", "BBB", D(2008, 1, 1), "C3", "1", "0100", None, None, -1.0),
             ("AAA", "BBB", D(2008, 1, 1), "C3", "1", "0100", None, None, 0.0),
             ("AAA", "BBB", D(2008, 1, 1), "C3", "1", "0100", None, None, 0.0),
             ("AAA", "BBB", D(2008, 1, 1), "C3", "1", "0100", None, None, 0.0),
             ("AAA", "BBB", D(2008, 1, 1), "C3", "1", "0100", None, None, 0.0)] * 1
    df = spark.createDataFrame(rows, FLIGHTS_SCHEMA)
    got = {r.carrier: r.arr_delay for r in delays.carrier_arrival_delay(df).collect()}
    assert got == {"C1": 1.01, "C2": -1.01, "C3": -0.2}
    zero = spark.createDataFrame(
        [("AAA", "BBB", D(2008, 1, 1), "C4", "1", "0100", None, None, -1.0)]
        + [("AAA", "BBB", D(2008, 1, 1), "C4", "1", "0100", None, None, 0.0)] * 299, FLIGHTS_SCHEMA)
    value = delays.carrier_arrival_delay(zero).first().arr_delay
    assert value == 0.0 and str(value) == "0.0"


def test_best_flights_lookups_and_trips(edge):
    best = best_ops.best_flights(edge)
    rows = {(r.airport_from, r.airport_to, r.given_date, r.am_or_pm):
            (r.carrier, r.flight_num, r.departure_time, r.arr_delay) for r in best.collect()}
    assert rows[("AAA", "BBB", D(2008, 3, 4), "AM")] == ("C1", "10", "06:00", -5.0)
    assert rows[("AAA", "BBB", D(2008, 3, 4), "PM")] == ("C1", "11", "12:00", -9.0)
    day = best_ops.best_flight_on_day(best, "AAA", "BBB", "2008-03-04").collect()
    assert [(r.carrier, r.flight_num, r.arr_delay) for r in day] == [("C1", "11", -9.0)]
    trip = trips.two_leg_trips(best).collect()
    assert len(trip) == 1
    t = trip[0]
    assert (t.first_flight_num, t.second_carrier, t.second_flight_num, t.second_departure_time,
            t.total_arr_delay) == ("10", "C2", "40", "24:00", -2.0)
    assert best_ops.in_year(edge, 2008).count() == 9


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_best_flights_and_trips_match_brute_force(spark, scale):
    import pyarrow.parquet as pq

    lines = pq.read_table(f"{tables(scale)}/ontime_lines.parquet").column("line").to_pylist()
    expected = brute.best_flights(brute.flights(lines))
    flights = questions._flights(spark, tables(scale))
    best = best_ops.best_flights(flights).cache()
    got = {(r.airport_from, r.airport_to, r.given_date, r.am_or_pm):
           (r.carrier, r.flight_num, r.departure_time, r.arr_delay) for r in best.collect()}
    assert got == expected
    got_trips = {tuple(r) for r in trips.two_leg_trips(best).collect()}
    assert got_trips == brute.two_leg_trips(expected)


def test_means_match_brute_force(spark):
    import pyarrow.parquet as pq

    lines = pq.read_table(f"{tables('odd')}/ontime_lines.parquet").column("line").to_pylist()
    rows = brute.flights(lines)
    flights = questions._flights(spark, tables("odd"))
    got = {(r.airport, r.airport_to): r.dep_delay
           for r in delays.route_departure_delay(flights).collect()}
    assert got == brute.means(rows, lambda r: (r[0], r[1]), 7)
    got = {r.carrier: r.arr_delay for r in delays.carrier_arrival_delay(flights).collect()}
    assert got == brute.means(rows, lambda r: r[3], 8)


def test_trip_requests_match_exact_codes(spark, edge):
    best = best_ops.best_flights(edge)
    requests = spark.createDataFrame(
        [(1, "AAA", "BBB", "CCC", D(2008, 3, 4), 2),
         (2, "AAA", "BBB", "CCC", D(2008, 3, 4), 2),     # the same trip again
         (3, "aaa", "BBB", "CCC", D(2008, 3, 4), 2),     # lower case finds nothing
         (4, " AAA", "BBB", "CCC", D(2008, 3, 4), 2),    # leading space finds nothing
         (5, "AAA", None, "CCC", D(2008, 3, 4), 2),
         (6, "AAA", "BBB", "CCC", None, 2),
         (7, "AAA", "BBB", "CCC", D(2008, 3, 4), 1)],
        "request_id long, origin string, via string, dest string, start_date date, gap_days int")
    got = trips.answer_trip_requests(requests, best).collect()
    assert sorted(r.request_id for r in got) == [1, 2, 7]
    assert {r.request_id: r.total_arr_delay for r in got} == {1: -2.0, 2: -2.0, 7: -25.0}


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_means_are_rounded_once_from_the_exact_mean(spark):
    def mean(*values):
        rows = [("AAA", "BBB", D(2008, 1, 1), None, None, None, None, None, v) for v in values]
        return delays.carrier_arrival_delay(spark.createDataFrame(rows, FLIGHTS_SCHEMA)).first().arr_delay

    assert mean(0.004, 0.004, 0.010) == 0.01
    assert mean(-0.004, -0.004, -0.010) == -0.01
    assert mean(0.01, 0.0) == 0.01 and mean(0.014999) == 0.01
    assert str(mean(-0.004)) == "0.0"


def test_the_hub_is_the_only_stopover(spark, edge):
    requests = [(1, "AAA", "CCC", D(2008, 3, 4), 2), (2, "AAA", "CCC", D(2008, 3, 4), 2), (3, "AAA", "CCC", D(2008, 3, 4), 1),
                (4, "AAA", None, D(2008, 3, 4), 2), (5, "aaa", "CCC", D(2008, 3, 4), 2), (6, "AAA", "CCC", D(2008, 3, 4), 3)]
    asked = spark.createDataFrame(requests, "request_id long, origin string, dest string, start_date date, gap_days int")
    found = trips.best_stopovers(asked, best_ops.best_flights(edge)).collect()
    assert sorted((r.request_id, r.via, r.total_arr_delay, r.stopovers) for r in found) == [
        (1, "BBB", -2.0, 1), (2, "BBB", -2.0, 1), (3, "BBB", -25.0, 1)]


def test_flights_of_one_year_are_read_from_its_folder(spark, scratch):
    from flightdeck.plans.ingest import write_flights

    lines = spark.read.parquet(f"{tables('sf0.001')}/ontime_lines.parquet")
    flights, _ = write_flights(lines, scratch + "/f", 2008)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        flights.explain("formatted")
    assert "PartitionFilters: [isnotnull(year" in plan.getvalue()
    assert {r[0].year for r in flights.select("flight_date").distinct().collect()} == {2008}
