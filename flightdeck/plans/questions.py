"""The on-time questions as batch jobs, from raw lines to saved results.

1.1 busiest airports; 1.2 carriers with the lowest arrival delay; 2.1 best
carriers per origin; 2.2 best destinations per origin; 2.4 mean arrival delay
per route; 3.2 best flights and two-leg trips. Means are rounded to two
decimals before ranking, and every ranking has a total order.

Each job takes a folder of tables, writes its result under a new folder of the
session's shared checkpoint directory, and returns the result read back.
Lookup jobs take their parameters as arguments; when an airport or route is not
given, the job looks up the busiest origin (and its busiest route), so the
lookup returns rows for any delivery.
"""

from __future__ import annotations

import datetime
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.operators import best as best_ops
from flightdeck.functions.slots import am_or_pm, has_four_digit_time
from flightdeck.operators import aircraft, delays, traffic, trips
from flightdeck.plans.ingest import ingest_flights
from flightdeck.sinks import changes
from flightdeck.sources.lines import FLAG_FIELDS, FLIGHTS_SQL, TAIL_FIELD, flights_from_lines
from flightdeck.workspace import job_folder, read_table


def _flights(spark: SparkSession, tables: str) -> DataFrame:
    """Flights computed lazily from raw lines, fused into the job's plan."""
    return flights_from_lines(read_table(spark, tables, "ontime_lines"))


def _save(df: DataFrame, job: str) -> DataFrame:
    spark = df.sparkSession
    out = job_folder(spark, job)
    df.write.parquet(out)
    return spark.read.parquet(out)


def busiest_origin(flights: DataFrame) -> str | None:
    """The origin with the most departures, ties to the smaller code."""
    row = (
        flights.groupBy("origin").count()
        .orderBy(F.col("count").desc(), F.col("origin").asc()).select("origin").first()
    )
    return row["origin"] if row else None


def busiest_route_from(flights: DataFrame, origin: str) -> tuple[str, str] | None:
    """The most flown route from ``origin``, ties to the smaller destination."""
    row = (
        flights.where(F.col("origin") == origin).groupBy("dest").count()
        .orderBy(F.col("count").desc(), F.col("dest").asc()).select("dest").first()
    )
    return (origin, row["dest"]) if row else None


# -- 1.1 airport popularity ---------------------------------------------------

def airport_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Flights in plus out per airport, saved as a result table."""
    return _save(traffic.airport_traffic(_flights(spark, tables)), "airport_traffic")


def top_airports(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Question 1.1: the k busiest airports, from a freshly loaded flights table."""
    flights = ingest_flights(spark, tables)
    return _save(traffic.top_airports(traffic.airport_traffic(flights), k), "top_airports")


def rank_airports(spark: SparkSession, tables: str) -> DataFrame:
    """Every airport ranked by traffic, also written as 'count airport' lines."""
    ranked = _save(traffic.rank_airports(traffic.airport_traffic(_flights(spark, tables))),
                   "rank_airports")
    out = job_folder(spark, "rank_airports_text")
    ranked.orderBy("rank").select(
        F.concat_ws(" ", F.col("flights").cast("string"), F.col("airport")).alias("value")
    ).coalesce(1).write.text(out)
    return ranked


def rank_airports_collapsed(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct traffic counts ranked, one representative airport per count."""
    return _save(
        traffic.rank_airports_collapsed(traffic.airport_traffic(_flights(spark, tables))),
        "rank_airports_collapsed",
    )


# -- 1.2 carriers ---------------------------------------------------------------

def carrier_arrival_delay(spark: SparkSession, tables: str) -> DataFrame:
    """Rounded mean arrival delay per carrier, saved as a result table."""
    return _save(delays.carrier_arrival_delay(_flights(spark, tables)), "carrier_arrival_delay")


def top_carriers_by_arrival(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Question 1.2: the k carriers with the lowest rounded mean arrival delay."""
    flights = ingest_flights(spark, tables)
    means = delays.carrier_arrival_delay(flights)
    return _save(delays.lowest_means(means, "carrier", "arr_delay", k), "top_carriers_by_arrival")


def carrier_cancellation_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Share of cancelled and of diverted flights per carrier and month."""
    flights = flights_from_lines(read_table(spark, tables, "ontime_lines"), more=FLAG_FIELDS)
    return _save(delays.cancellation_rate(flights), "carrier_cancellation_rate")


def carrier_delay_like_for_like(spark: SparkSession, tables: str) -> DataFrame:
    """Each carrier's arrival delay beside that of its rivals on the same routes,
    since question 1.2 favours carriers that fly easy ones."""
    return _save(delays.like_for_like(_flights(spark, tables)), "carrier_delay_like_for_like")


def aircraft_delay_handover(spark: SparkSession, tables: str) -> DataFrame:
    """How far an aircraft's late arrival carries over to its next departure, per airport, by day and overnight."""
    flights = flights_from_lines(read_table(spark, tables, "ontime_lines"), more=TAIL_FIELD)
    return _save(aircraft.delay_handover(flights), "aircraft_delay_handover")


# -- 2.1 carriers per origin --------------------------------------------------

def origin_carrier_departure_delay(spark: SparkSession, tables: str) -> DataFrame:
    """Rounded mean departure delay per origin and carrier, saved for the
    per-origin queries."""
    return _save(delays.origin_carrier_departure_delay(_flights(spark, tables)),
                 "origin_carrier_departure_delay")


def top_carriers_at_origin(spark: SparkSession, tables: str, airport: str | None = None,
                           k: int = 10) -> DataFrame:
    """Question 2.1 for one airport (default: the busiest origin)."""
    flights = ingest_flights(spark, tables)
    airport = airport or busiest_origin(flights)
    means = delays.origin_carrier_departure_delay(flights)
    return delays.lowest_means_at(means, airport, "carrier", "dep_delay", k)


def top_carriers_by_origin(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Question 2.1 for every origin at once."""
    means = delays.origin_carrier_departure_delay(_flights(spark, tables))
    return _save(delays.lowest_means_per_airport(means, "carrier", "dep_delay", k),
                 "top_carriers_by_origin")


# -- 2.2 destinations per origin ----------------------------------------------

def route_departure_delay(spark: SparkSession, tables: str) -> DataFrame:
    """Rounded mean departure delay per directed route, saved."""
    return _save(delays.route_departure_delay(_flights(spark, tables)), "route_departure_delay")


def top_destinations_from_origin(spark: SparkSession, tables: str, airport: str | None = None,
                                 k: int = 10) -> DataFrame:
    """Question 2.2 for one airport (default: the busiest origin)."""
    flights = ingest_flights(spark, tables)
    airport = airport or busiest_origin(flights)
    means = delays.route_departure_delay(flights)
    return delays.lowest_means_at(means, airport, "airport_to", "dep_delay", k)


def top_destinations_by_origin(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Question 2.2 for every origin at once."""
    means = delays.route_departure_delay(_flights(spark, tables))
    return _save(delays.lowest_means_per_airport(means, "airport_to", "dep_delay", k),
                 "top_destinations_by_origin")


# -- 2.4 routes -----------------------------------------------------------------

def route_arrival_delay(spark: SparkSession, tables: str) -> DataFrame:
    """Question 2.4: rounded mean arrival delay per directed route, saved."""
    return _save(delays.route_arrival_delay(_flights(spark, tables)), "route_arrival_delay")


def route_delay_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Mean arrival delay per directed route and month beside the route's mean
    over all months, to see whether question 2.4's answers hold across the period."""
    return _save(delays.route_delay_by_month(_flights(spark, tables)), "route_delay_by_month")


def route_arrival_lookup(spark: SparkSession, tables: str, origin: str | None = None,
                         dest: str | None = None) -> DataFrame:
    """Mean arrival delay of one directed route (default: the busiest route
    of the busiest origin)."""
    flights = ingest_flights(spark, tables)
    if origin is None or dest is None:
        route = busiest_route_from(flights, origin or busiest_origin(flights))
        origin, dest = route if route else ("", "")
    return delays.route_delay(delays.route_arrival_delay(flights), origin, dest)


# -- 3.2 best flights and trips -------------------------------------------------

def best_flights(spark: SparkSession, tables: str, year: int | None = None) -> DataFrame:
    """Best flight per route, date and slot, saved as a result table."""
    return _save(best_ops.best_flights(_flights(spark, tables), year), "best_flights")


def _busiest_route_day(flights: DataFrame):
    """Parameters for the lookups: the busiest route, and on it the date and
    slot with the most flights that can be a best flight."""
    route = busiest_route_from(flights, busiest_origin(flights))
    if route is None:
        return "", "", datetime.date(1970, 1, 1), "AM"
    eligible = flights.where(
        (F.col("origin") == route[0]) & (F.col("dest") == route[1])
        & F.col("arr_delay").isNotNull() & has_four_digit_time(F.col("sched_dep"))
    )
    row = (
        eligible.groupBy("flight_date", am_or_pm(F.col("sched_dep")).alias("slot")).count()
        .orderBy(F.col("count").desc(), F.col("flight_date").asc(), F.col("slot").asc()).first()
    )
    if row is None:
        return route[0], route[1], datetime.date(1970, 1, 1), "AM"
    return route[0], route[1], row["flight_date"], row["slot"]


def best_flight_on_day(spark: SparkSession, tables: str, origin: str | None = None,
                       dest: str | None = None, date=None) -> DataFrame:
    """Best flight of a whole day from origin to dest, AM winning a tie."""
    flights = ingest_flights(spark, tables)
    if origin is None or dest is None or date is None:
        origin, dest, date, _ = _busiest_route_day(flights)
    best = best_ops.best_flights(flights)
    return best_ops.best_flight_on_day(best, origin, dest, date)


def best_flight_in_slot(spark: SparkSession, tables: str, origin: str | None = None,
                        dest: str | None = None, date=None, slot: str | None = None) -> DataFrame:
    """Best flight from origin to dest on a date in one slot (default: the
    busiest route, date and slot)."""
    flights = ingest_flights(spark, tables)
    if origin is None or dest is None or date is None or slot is None:
        origin, dest, date, slot = _busiest_route_day(flights)
    best = best_ops.best_flights(flights)
    return best_ops.best_flight_in_slot(best, origin, dest, date, slot)


def _saved_best(spark: SparkSession, tables: str, year: int | None = None) -> DataFrame:
    """Best flights materialised once, so both legs of a trip read them."""
    return _save(best_ops.best_flights(_flights(spark, tables), year), "best_flights")


def _trip_tasks(spark: SparkSession) -> int:
    """Tasks for a join that gives all trips: every shuffle partition stays one, however few the legs."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def two_leg_trips(spark: SparkSession, tables: str, gap_days: int = 2,
                  year: int | None = None) -> DataFrame:
    """Question 3.2 for every trip: best AM leg, then best PM leg gap_days later."""
    best = _saved_best(spark, tables, year)
    return trips.two_leg_trips(best, gap_days, year, tasks=_trip_tasks(spark))


def two_leg_trips_daily_best(spark: SparkSession, tables: str, gap_days: int = 2,
                             year: int | None = None) -> DataFrame:
    """Two-leg trips where each leg is the best flight of its whole day."""
    best = _saved_best(spark, tables, year)
    return trips.two_leg_trips_daily_best(best, gap_days, year, tasks=_trip_tasks(spark))


def hub_connection_load(spark: SparkSession, tables: str) -> DataFrame:
    """Number of two-leg trips through each connecting airport per day: what makes trip joins skewed."""
    return _save(trips.connection_load(_saved_best(spark, tables)), "hub_connection_load")


def best_stopover_answers(spark: SparkSession, tables: str) -> DataFrame:
    """Question 3.2 with the stopover left open: the best trip for every request
    by any airport, stored by request id."""
    answers = trips.best_stopovers(read_table(spark, tables, "trip_requests"), _saved_best(spark, tables))
    out = job_folder(spark, "best_stopover_answers")
    changes.upsert(answers, out, ["request_id"])
    return changes.latest(spark, out, ["request_id"])


def trip_request_answers(spark: SparkSession, tables: str) -> DataFrame:
    """Answers to every trip request at once, saved keyed by request id."""
    best = _saved_best(spark, tables)
    requests = read_table(spark, tables, "trip_requests")
    return _save(trips.answer_trip_requests(requests, best), "trip_request_answers")


def answer_book(spark: SparkSession, tables: str) -> DataFrame:
    """The answers to all questions in one table: question, subject, item, rank and value.

    The lines are loaded once, counting those dropped, and each answer is saved as a result
    table of its own too. The subject is the origin airport or the id of a trip request."""
    flights = ingest_flights(spark, tables, "answer_book")
    popularity = _save(traffic.airport_traffic(flights), "airport_traffic")
    best = _save(best_ops.best_flights(flights), "best_flights")
    answers = {
        "top_airports": traffic.top_airports(popularity),
        "top_carriers_by_arrival": delays.lowest_means(delays.carrier_arrival_delay(flights), "carrier", "arr_delay"),
        "top_carriers_by_origin": delays.lowest_means_per_airport(
            delays.origin_carrier_departure_delay(flights), "carrier", "dep_delay"),
        "top_destinations_by_origin": delays.lowest_means_per_airport(
            delays.route_departure_delay(flights), "airport_to", "dep_delay"),
        "route_arrival_delay": delays.route_arrival_delay(flights),
        "rank_airports": traffic.rank_airports(popularity),
        "trip_request_answers": trips.answer_trip_requests(read_table(spark, tables, "trip_requests"), best),
    }
    saved = {job: _save(rows, job) for job, rows in answers.items()}

    def entries(question: str, job: str, subject: str, item: str, rank: str, value: str) -> DataFrame:
        return saved[job].selectExpr(f"'{question}' AS question", f"{subject} AS subject", f"{item} AS item",
                                     f"CAST({rank} AS int) AS rank", f"CAST({value} AS double) AS value")

    book = [
        entries("1.1", "top_airports", "''", "airport", "rank", "flights"),
        entries("1.2", "top_carriers_by_arrival", "''", "carrier", "rank", "arr_delay"),
        entries("2.1", "top_carriers_by_origin", "airport", "carrier", "rank", "dep_delay"),
        entries("2.2", "top_destinations_by_origin", "airport", "airport_to", "rank", "dep_delay"),
        entries("2.4", "route_arrival_delay", "airport", "airport_to", "NULL", "arr_delay"),
        entries("3.1", "rank_airports", "''", "airport", "rank", "flights"),
        entries("3.2", "trip_request_answers", "CAST(request_id AS string)", "concat_ws(' ', origin, via, dest)", "NULL",
                "total_arr_delay"),
    ]
    return _save(functools.reduce(DataFrame.unionByName, book), "answer_book")


# -- DuckDB SQL stating what the jobs return, over the raw table views ---------

_WITH_FLIGHTS = f"WITH flights AS ({FLIGHTS_SQL})"


def _rounded(metric: str) -> str:
    """Two-decimal mean, halves away from zero, from the exact hundredths sum."""
    s = f"sum(CAST(round({metric} * 100) AS BIGINT))"
    n = f"count({metric})"
    return (f"(CASE WHEN {s} < 0 THEN -((2 * abs({s}) + {n}) // (2 * {n})) "
            f"ELSE (2 * abs({s}) + {n}) // (2 * {n}) END) / 100.0")


AIRPORT_TRAFFIC_SQL = f"""{_WITH_FLIGHTS}
SELECT airport, count(*) AS flights
FROM (SELECT origin AS airport FROM flights UNION ALL SELECT dest FROM flights)
GROUP BY airport"""

TOP_AIRPORTS_SQL = f"""WITH traffic AS ({AIRPORT_TRAFFIC_SQL})
SELECT CAST(row_number() OVER (ORDER BY flights DESC, airport DESC) AS INT) AS rank, airport, flights
FROM traffic ORDER BY flights DESC, airport DESC LIMIT 10"""

RANK_AIRPORTS_SQL = f"""WITH traffic AS ({AIRPORT_TRAFFIC_SQL})
SELECT CAST(row_number() OVER (ORDER BY flights DESC, airport DESC) AS INT) AS rank, flights, airport
FROM traffic"""

RANK_AIRPORTS_COLLAPSED_SQL = f"""WITH traffic AS ({AIRPORT_TRAFFIC_SQL})
SELECT CAST(row_number() OVER (ORDER BY flights DESC) AS INT) AS rank, flights, min(airport) AS airport
FROM traffic GROUP BY flights"""

CARRIER_ARRIVAL_DELAY_SQL = f"""{_WITH_FLIGHTS}
SELECT carrier, {_rounded('arr_delay')} AS arr_delay
FROM flights WHERE arr_delay IS NOT NULL GROUP BY carrier"""

TOP_CARRIERS_BY_ARRIVAL_SQL = f"""WITH means AS ({CARRIER_ARRIVAL_DELAY_SQL})
SELECT CAST(row_number() OVER (ORDER BY arr_delay, carrier) AS INT) AS rank, carrier, arr_delay
FROM means ORDER BY arr_delay, carrier LIMIT 10"""

ORIGIN_CARRIER_DEPARTURE_DELAY_SQL = f"""{_WITH_FLIGHTS}
SELECT origin AS airport, carrier, {_rounded('dep_delay')} AS dep_delay
FROM flights WHERE dep_delay IS NOT NULL GROUP BY origin, carrier"""

TOP_CARRIERS_BY_ORIGIN_SQL = f"""WITH means AS ({ORIGIN_CARRIER_DEPARTURE_DELAY_SQL})
SELECT airport, carrier, dep_delay, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY airport ORDER BY dep_delay, carrier) AS INT) AS rank
  FROM means) WHERE rank <= 10"""

ROUTE_DEPARTURE_DELAY_SQL = f"""{_WITH_FLIGHTS}
SELECT origin AS airport, dest AS airport_to, {_rounded('dep_delay')} AS dep_delay
FROM flights WHERE dep_delay IS NOT NULL GROUP BY origin, dest"""

TOP_DESTINATIONS_BY_ORIGIN_SQL = f"""WITH means AS ({ROUTE_DEPARTURE_DELAY_SQL})
SELECT airport, airport_to, dep_delay, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY airport ORDER BY dep_delay, airport_to) AS INT) AS rank
  FROM means) WHERE rank <= 10"""

ROUTE_ARRIVAL_DELAY_SQL = f"""{_WITH_FLIGHTS}
SELECT origin AS airport, dest AS airport_to, {_rounded('arr_delay')} AS arr_delay
FROM flights WHERE arr_delay IS NOT NULL GROUP BY origin, dest"""

_BUSIEST_ORIGIN = """(SELECT origin FROM flights GROUP BY origin
                      ORDER BY count(*) DESC, origin LIMIT 1)"""

TOP_CARRIERS_AT_ORIGIN_SQL = f"""{_WITH_FLIGHTS}, means AS (
  SELECT origin AS airport, carrier, {_rounded('dep_delay')} AS dep_delay
  FROM flights WHERE dep_delay IS NOT NULL GROUP BY origin, carrier)
SELECT airport, carrier, dep_delay,
       CAST(row_number() OVER (ORDER BY dep_delay, carrier) AS INT) AS rank
FROM means WHERE airport = {_BUSIEST_ORIGIN}
ORDER BY dep_delay, carrier LIMIT 10"""

TOP_DESTINATIONS_FROM_ORIGIN_SQL = f"""{_WITH_FLIGHTS}, means AS (
  SELECT origin AS airport, dest AS airport_to, {_rounded('dep_delay')} AS dep_delay
  FROM flights WHERE dep_delay IS NOT NULL GROUP BY origin, dest)
SELECT airport, airport_to, dep_delay,
       CAST(row_number() OVER (ORDER BY dep_delay, airport_to) AS INT) AS rank
FROM means WHERE airport = {_BUSIEST_ORIGIN}
ORDER BY dep_delay, airport_to LIMIT 10"""

BEST_FLIGHTS_SQL = f"""{_WITH_FLIGHTS}, eligible AS (
  SELECT origin AS airport_from, dest AS airport_to, flight_date AS given_date,
         CASE WHEN CAST(sched_dep[1:2] AS INT) < 12 THEN 'AM' ELSE 'PM' END AS am_or_pm,
         carrier, flight_num, sched_dep[1:2] || ':' || sched_dep[3:4] AS departure_time, arr_delay
  FROM flights
  WHERE arr_delay IS NOT NULL AND regexp_full_match(sched_dep, '[0-9]{{4}}'))
SELECT airport_from, airport_to, given_date, am_or_pm, carrier, flight_num, departure_time, arr_delay
FROM (SELECT *, row_number() OVER (
        PARTITION BY airport_from, airport_to, given_date, am_or_pm
        ORDER BY arr_delay, carrier NULLS LAST, flight_num NULLS LAST, departure_time) AS pick
      FROM eligible)
WHERE pick = 1"""

TWO_LEG_TRIPS_SQL = f"""WITH best AS ({BEST_FLIGHTS_SQL})
SELECT a.airport_from AS origin, a.airport_to AS via, b.airport_to AS dest,
       a.given_date AS first_date, a.carrier AS first_carrier, a.flight_num AS first_flight_num,
       a.departure_time AS first_departure_time, a.arr_delay AS first_arr_delay,
       b.given_date AS second_date, b.carrier AS second_carrier, b.flight_num AS second_flight_num,
       b.departure_time AS second_departure_time, b.arr_delay AS second_arr_delay,
       a.arr_delay + b.arr_delay AS total_arr_delay
FROM best a JOIN best b
  ON b.airport_from = a.airport_to AND b.given_date = a.given_date + INTERVAL 2 DAY
WHERE a.am_or_pm = 'AM' AND b.am_or_pm = 'PM'"""

TRIP_REQUEST_ANSWERS_SQL = f"""WITH best AS ({BEST_FLIGHTS_SQL})
SELECT r.request_id, a.airport_from AS origin, a.airport_to AS via, b.airport_to AS dest,
       a.given_date AS first_date, a.carrier AS first_carrier, a.flight_num AS first_flight_num,
       a.departure_time AS first_departure_time, a.arr_delay AS first_arr_delay,
       b.given_date AS second_date, b.carrier AS second_carrier, b.flight_num AS second_flight_num,
       b.departure_time AS second_departure_time, b.arr_delay AS second_arr_delay,
       a.arr_delay + b.arr_delay AS total_arr_delay
FROM trip_requests r
JOIN best a ON a.airport_from = r.origin AND a.airport_to = r.via
           AND a.given_date = r.start_date AND a.am_or_pm = 'AM'
JOIN best b ON b.airport_from = r.via AND b.airport_to = r.dest
           AND b.given_date = r.start_date + r.gap_days AND b.am_or_pm = 'PM'"""

_DAY_BEST = f"""WITH best AS ({BEST_FLIGHTS_SQL}),
day AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY airport_from, airport_to, given_date
                               ORDER BY arr_delay, am_or_pm) AS pick FROM best) WHERE pick = 1)"""

TWO_LEG_TRIPS_DAILY_BEST_SQL = f"""{_DAY_BEST}
SELECT a.airport_from AS origin, a.airport_to AS via, b.airport_to AS dest,
       a.given_date AS first_date, a.am_or_pm AS first_slot, a.carrier AS first_carrier,
       a.flight_num AS first_flight_num, a.departure_time AS first_departure_time,
       a.arr_delay AS first_arr_delay, b.given_date AS second_date, b.am_or_pm AS second_slot,
       b.carrier AS second_carrier, b.flight_num AS second_flight_num,
       b.departure_time AS second_departure_time, b.arr_delay AS second_arr_delay,
       a.arr_delay + b.arr_delay AS total_arr_delay
FROM day a JOIN day b
  ON b.airport_from = a.airport_to AND b.given_date = a.given_date + INTERVAL 2 DAY"""

_BUSIEST_ROUTE = f"""busiest AS (SELECT {_BUSIEST_ORIGIN} AS o),
route AS (SELECT f.origin, f.dest FROM flights f, busiest
          WHERE f.origin = busiest.o GROUP BY f.origin, f.dest
          ORDER BY count(*) DESC, f.dest LIMIT 1)"""

ROUTE_ARRIVAL_LOOKUP_SQL = f"""{_WITH_FLIGHTS}, {_BUSIEST_ROUTE}
SELECT m.origin AS airport, m.dest AS airport_to, {_rounded('m.arr_delay')} AS arr_delay
FROM flights m JOIN route r ON m.origin = r.origin AND m.dest = r.dest
WHERE m.arr_delay IS NOT NULL GROUP BY m.origin, m.dest"""

_LOOKUP_KEY = f"""{_BUSIEST_ROUTE},
lookup AS (
  SELECT f.origin, f.dest, f.flight_date,
         CASE WHEN CAST(f.sched_dep[1:2] AS INT) < 12 THEN 'AM' ELSE 'PM' END AS slot
  FROM flights f JOIN route r ON f.origin = r.origin AND f.dest = r.dest
  WHERE f.arr_delay IS NOT NULL AND regexp_full_match(f.sched_dep, '[0-9]{{4}}')
  GROUP BY ALL ORDER BY count(*) DESC, f.flight_date, slot LIMIT 1)"""

BEST_FLIGHT_IN_SLOT_SQL = f"""{_WITH_FLIGHTS}, {_LOOKUP_KEY},
best AS ({BEST_FLIGHTS_SQL.replace(_WITH_FLIGHTS + ", ", "WITH ", 1)})
SELECT b.* FROM best b JOIN lookup k
  ON b.airport_from = k.origin AND b.airport_to = k.dest AND b.given_date = k.flight_date
 AND b.am_or_pm = k.slot"""

BEST_FLIGHT_ON_DAY_SQL = f"""{_WITH_FLIGHTS}, {_LOOKUP_KEY},
best AS ({BEST_FLIGHTS_SQL.replace(_WITH_FLIGHTS + ", ", "WITH ", 1)})
SELECT airport_from, airport_to, given_date, am_or_pm, carrier, flight_num, departure_time,
       arr_delay
FROM (SELECT b.*, row_number() OVER (ORDER BY b.arr_delay, b.am_or_pm) AS pick
      FROM best b JOIN lookup k
        ON b.airport_from = k.origin AND b.airport_to = k.dest AND b.given_date = k.flight_date)
WHERE pick = 1"""


ROUTE_DELAY_BY_MONTH_SQL = f"""{_WITH_FLIGHTS}, route AS ({ROUTE_ARRIVAL_DELAY_SQL.replace(_WITH_FLIGHTS, "")})
SELECT f.origin AS airport, f.dest AS airport_to, CAST(date_trunc('month', f.flight_date) AS DATE) AS month,
       {_rounded('f.arr_delay')} AS arr_delay, count(*) AS flights, any_value(r.arr_delay) AS route_arr_delay
FROM flights f JOIN route r ON r.airport = f.origin AND r.airport_to = f.dest
WHERE f.arr_delay IS NOT NULL GROUP BY ALL"""

HUB_CONNECTION_LOAD_SQL = f"""
SELECT via, first_date AS day, count(*) AS trips FROM ({TWO_LEG_TRIPS_SQL}) GROUP BY ALL"""

BEST_STOPOVER_ANSWERS_SQL = f"""WITH best AS ({BEST_FLIGHTS_SQL})
SELECT * EXCLUDE (pick) FROM (
  SELECT r.request_id, a.airport_from AS origin, a.airport_to AS via, b.airport_to AS dest,
         a.given_date AS first_date, a.carrier, a.flight_num, a.departure_time, a.arr_delay,
         b.given_date AS second_date, b.carrier, b.flight_num, b.departure_time, b.arr_delay,
         a.arr_delay + b.arr_delay AS total_arr_delay, count(*) OVER (PARTITION BY r.request_id) AS stopovers,
         row_number() OVER (PARTITION BY r.request_id ORDER BY a.arr_delay + b.arr_delay, a.airport_to) AS pick
  FROM trip_requests r
  JOIN best a ON a.airport_from = r.origin AND a.given_date = r.start_date AND a.am_or_pm = 'AM'
  JOIN best b ON b.airport_from = a.airport_to AND b.airport_to = r.dest
             AND b.given_date = r.start_date + r.gap_days AND b.am_or_pm = 'PM')
WHERE pick = 1"""

_FLAGGED = FLIGHTS_SQL.replace("AS arr_delay", """AS arr_delay,
       TRY_CAST(f[40] AS DOUBLE) AS cancelled, TRY_CAST(f[42] AS DOUBLE) AS diverted""")
CARRIER_CANCELLATION_RATE_SQL = f"""WITH flights AS ({_FLAGGED})
SELECT carrier, CAST(date_trunc('month', flight_date) AS DATE) AS month, count(*) AS flights,
       count(*) FILTER (cancelled = 1) AS cancelled, count(*) FILTER (diverted = 1) AS diverted,
       avg(cancelled) FILTER (cancelled IN (0, 1)) AS cancelled_share,
       avg(diverted) FILTER (diverted IN (0, 1)) AS diverted_share
FROM flights GROUP BY ALL"""

AIRCRAFT_DELAY_HANDOVER_SQL = f"""WITH flown AS (
  SELECT DISTINCT * FROM ({FLIGHTS_SQL.replace("AS arr_delay", "AS arr_delay, f[10] AS tail_num")})
  WHERE tail_num <> '' AND dep_delay IS NOT NULL AND regexp_full_match(sched_dep, '[0-9]{{4}}')),
turns AS (
  SELECT dest, arr_delay AS delay_in, flight_date, lead(origin) OVER w AS next_origin,
         lead(flight_date) OVER w AS next_date, lead(dep_delay) OVER w AS delay_out
  FROM flown WINDOW w AS (PARTITION BY tail_num ORDER BY flight_date NULLS FIRST, sched_dep NULLS FIRST,
    carrier NULLS FIRST, flight_num NULLS FIRST, origin NULLS FIRST, dest NULLS FIRST, dep_time NULLS FIRST,
    dep_delay NULLS FIRST, arr_delay NULLS FIRST))
SELECT dest AS airport, next_date <> flight_date AS overnight, count(*) AS turns, avg(delay_in) AS arr_delay,
       avg(delay_out) AS dep_delay, count(*) FILTER (delay_in > 0) AS late_in,
       count(*) FILTER (delay_in > 0 AND delay_out > 0) AS late_out
FROM turns WHERE dest = next_origin AND delay_in IS NOT NULL GROUP BY ALL"""

CARRIER_DELAY_LIKE_FOR_LIKE_SQL = f"""{_WITH_FLIGHTS},
arrived AS (SELECT origin, dest, coalesce(carrier, '') AS carrier, arr_delay FROM flights WHERE arr_delay IS NOT NULL),
own AS (SELECT origin, dest, carrier, count(*) AS n, sum(arr_delay) AS s FROM arrived GROUP BY ALL),
rivals AS (SELECT o.origin, o.dest, o.carrier, avg(a.arr_delay) AS mean FROM own o JOIN arrived a
           ON a.origin = o.origin AND a.dest = o.dest AND a.carrier <> o.carrier GROUP BY ALL)
SELECT nullif(carrier, '') AS carrier,
       CAST(coalesce(sum(n) FILTER (mean IS NOT NULL), 0) AS BIGINT) AS matched,
       CAST(coalesce(sum(n) FILTER (mean IS NULL), 0) AS BIGINT) AS unmatched,
       sum(s) FILTER (mean IS NOT NULL) / sum(n) FILTER (mean IS NOT NULL) AS arr_delay,
       sum(n * mean) / sum(n) FILTER (mean IS NOT NULL) AS rivals_arr_delay
FROM own LEFT JOIN rivals USING (origin, dest, carrier) GROUP BY carrier"""

ANSWER_BOOK_SQL = f"""
SELECT '1.1' AS question, '' AS subject, airport AS item, rank, CAST(flights AS DOUBLE) AS value FROM ({TOP_AIRPORTS_SQL})
UNION ALL SELECT '1.2', '', carrier, rank, arr_delay FROM ({TOP_CARRIERS_BY_ARRIVAL_SQL})
UNION ALL SELECT '2.1', airport, carrier, rank, dep_delay FROM ({TOP_CARRIERS_BY_ORIGIN_SQL})
UNION ALL SELECT '2.2', airport, airport_to, rank, dep_delay FROM ({TOP_DESTINATIONS_BY_ORIGIN_SQL})
UNION ALL SELECT '2.4', airport, airport_to, NULL, arr_delay FROM ({ROUTE_ARRIVAL_DELAY_SQL})
UNION ALL SELECT '3.1', '', airport, rank, flights FROM ({RANK_AIRPORTS_SQL})
UNION ALL SELECT '3.2', CAST(request_id AS VARCHAR), concat_ws(' ', origin, via, dest), NULL, total_arr_delay
FROM ({TRIP_REQUEST_ANSWERS_SQL})"""
