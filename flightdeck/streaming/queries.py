"""Stream jobs run over a folder of tables, start to finish.

Each function reads a table of the folder as a file stream, runs the job with
an available-now trigger and a fresh checkpoint and output folder, and returns
the job's final stored result. In production the same job functions of
:mod:`flightdeck.streaming.jobs` take a Kafka stream
(:func:`flightdeck.sources.topics.read_topic`) or a ``binaryFile`` stream of
the landing folder instead, and a longer-running trigger.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.functions.values import to_date_strict
from flightdeck.plans.ingest import ingest_flights
from flightdeck.plans.messages import PUBLISH_FLIGHT_MESSAGES_SQL
from flightdeck.plans.questions import BEST_STOPOVER_ANSWERS_SQL, TRIP_REQUEST_ANSWERS_SQL
from flightdeck.sources.topics import DECODED_FLIGHTS_SQL, result_messages_sql
from flightdeck.sinks import changes
from flightdeck.sinks.results import LIVE_REPORTS, read_live_report
from flightdeck.sinks.topics import Topics
from flightdeck.sources.lines import FLIGHTS_SQL
from flightdeck.streaming import history, jobs, trips
from flightdeck.workspace import job_folder, table_path

#: Bytes of new files that a micro-batch takes. Each batch has a fixed cost and tells
#: whole results, so their number should follow the amount of data, not that of its files.
BATCH_SIZE = 1 << 30


def table_stream(spark: SparkSession, tables: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The Parquet table ``name`` of a folder, read as a stream of new files.

    A micro-batch takes about :data:`BATCH_SIZE` bytes of them, or ``files_per_batch``."""
    schema = spark.read.parquet(table_path(tables, name)).schema
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_SIZE)
    return (
        # As a pattern, the path fits both a single file and a folder of part files.
        spark.readStream.schema(schema)
        .option(*limit)
        .parquet(f"{tables.rstrip('/')}/{name}.parque[t]")
    )


def _columns(rows: DataFrame | None, spark: SparkSession, schema: str) -> DataFrame:
    """The columns of ``schema``; no rows if nothing was stored."""
    if rows is None:
        return spark.createDataFrame([], schema)
    return rows.select(*[field.split(" ")[0] for field in schema.split(", ")])


def _stored(spark: SparkSession, path: str, keys: list[str], schema: str, order=("change",)) -> DataFrame:
    return _columns(changes.latest(spark, path, keys, order), spark, schema)


def _written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return _columns(changes.outputs(spark, path), spark, schema)


def stream_top_airports(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Running airport traffic from the flight topic; the final top k."""
    out = job_folder(spark, "stream_top_airports")
    records = table_stream(spark, tables, "feed_records")
    jobs.finish(jobs.top_airports_stream(records, f"{out}/table", f"{out}/checkpoint", k))
    return _stored(spark, f"{out}/table", [], "rank int, airport string, flights bigint")


def stream_top_carriers(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Running mean arrival delay per carrier; the final k lowest."""
    out = job_folder(spark, "stream_top_carriers")
    records = table_stream(spark, tables, "feed_records")
    jobs.finish(jobs.top_carriers_stream(records, f"{out}/table", f"{out}/checkpoint", k))
    return _stored(spark, f"{out}/table", [],
                   "rank int, carrier string, arr_delay double, flights bigint")


def _top_per_origin(spark: SparkSession, tables: str, name: str, job: str,
                    origins=None, k: int = 10) -> DataFrame:
    out = job_folder(spark, job)
    records = table_stream(spark, tables, "feed_records")
    jobs.finish(jobs.top_per_origin_stream(records, name, f"{out}/table", f"{out}/checkpoint",
                                           Topics(f"{out}/topics"), origins=origins, k=k))
    return _stored(spark, f"{out}/table", [],
                   f"airport string, {name} string, dep_delay double, rank int")


def stream_top_carriers_by_origin(spark: SparkSession, tables: str, origins=None,
                                  k: int = 10) -> DataFrame:
    """Running per-origin top k carriers by mean departure delay."""
    return _top_per_origin(spark, tables, "carrier", "stream_top_carriers_by_origin", origins, k)


def stream_top_destinations_by_origin(spark: SparkSession, tables: str, origins=None,
                                      k: int = 10) -> DataFrame:
    """Running per-origin top k destinations by mean departure delay."""
    return _top_per_origin(spark, tables, "airport_to", "stream_top_destinations_by_origin",
                           origins, k)


def stream_route_arrival_delay(spark: SparkSession, tables: str, routes=None) -> DataFrame:
    """Running mean arrival delay of watched routes, upserted per batch."""
    out = job_folder(spark, "stream_route_arrival_delay")
    records = table_stream(spark, tables, "feed_records")
    jobs.finish(jobs.route_arrival_stream(records, f"{out}/table", f"{out}/checkpoint", routes))
    return _stored(spark, f"{out}/table", ["airport", "airport_to"],
                   "airport string, airport_to string, arr_delay double")


BEST_SCHEMA = ("airport_from string, airport_to string, given_date date, am_or_pm string, "
               "carrier string, flight_num string, departure_time string, arr_delay double")


def stream_best_flights(spark: SparkSession, tables: str, keys=None,
                        year: int | None = None) -> DataFrame:
    """Running best flight per route, date and slot, upserted per batch."""
    out = job_folder(spark, "stream_best_flights")
    records = table_stream(spark, tables, "feed_records")
    jobs.finish(jobs.best_flights_stream(records, f"{out}/table", f"{out}/checkpoint", keys,
                                         year, Topics(f"{out}/topics")))
    return _stored(spark, f"{out}/table", jobs.BEST_KEY, BEST_SCHEMA)


def stream_ingest_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Raw lines cleaned and published as flight messages, batch by batch."""
    out = job_folder(spark, "stream_ingest_lines")
    lines = table_stream(spark, tables, "ontime_lines")
    jobs.finish(jobs.ingest_lines_stream(lines, out, f"{out}/checkpoint"))
    return Topics(f"{out}/topics").published(spark, "ontime_flights") \
        .select(F.decode("value", "UTF-8").alias("value"))


def stream_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of each micro-batch of topic messages."""
    out = job_folder(spark, "stream_token_counts")
    records = table_stream(spark, tables, "feed_records", files_per_batch=1)
    jobs.finish(jobs.token_counts_stream(records, f"{out}/counts", f"{out}/checkpoint"))
    return _written(spark, f"{out}/counts", "batch_id bigint, token string, count bigint")


def stream_peek(spark: SparkSession, tables: str) -> DataFrame:
    """Record count and a sample of up to ten values per micro-batch."""
    out = job_folder(spark, "stream_peek")
    records = table_stream(spark, tables, "feed_records", files_per_batch=1)
    jobs.finish(jobs.peek_stream(records, f"{out}/peek", f"{out}/checkpoint"))
    return _written(spark, f"{out}/peek", "batch_id bigint, records bigint, sample array<string>")


def topk_report_text(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The latest per-origin top-k carrier report, one text line per entry."""
    out = job_folder(spark, "topk_report_text")
    records = table_stream(spark, tables, "feed_records")
    jobs.finish(jobs.topk_report_stream(records, f"{out}/reports", f"{out}/checkpoint", k))
    report = _stored(spark, f"{out}/reports", [], "line string, position bigint")
    return report.orderBy("position").select("line")


def stream_archive_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Newly listed archives extracted into lines, batch by batch."""
    out = job_folder(spark, "stream_archive_ingest")
    listing = table_stream(spark, tables, "ontime_archives", files_per_batch=1)
    jobs.finish(jobs.archive_ingest_stream(listing, out, f"{out}/checkpoint"))
    return _written(spark, f"{out}/lines", "archive string, member string, line string")


def _store_snapshots(records: DataFrame, topic: str, names: list[str], out: str) -> DataFrame:
    """Keep the table in ``out`` equal to a topic's newest whole snapshot, to the end of the topic."""
    spark = records.sparkSession
    jobs.finish(jobs.snapshot_store_stream(records, topic, names, f"{out}/table", f"{out}/checkpoint"))
    jobs.serve_waiting(spark, f"{out}/table", names)
    return _stored(spark, f"{out}/table", [], ", ".join(f"{n} string" for n in names[:-1]) + f", {names[-1]} double")


def store_carrier_departure_topk(spark: SparkSession, tables: str) -> DataFrame:
    """airport_carrier_departure kept equal to the newest whole snapshot of
    the per-origin top-carrier topic."""
    return _store_snapshots(table_stream(spark, tables, "feed_records"), "carrier_departure_top",
                            ["airport", "carrier", "dep_delay"], job_folder(spark, "airport_carrier_departure"))


def store_destination_departure_topk(spark: SparkSession, tables: str) -> DataFrame:
    """airport_airport_departure kept equal to the newest whole snapshot of
    the per-origin top-destination topic."""
    return _store_snapshots(table_stream(spark, tables, "feed_records"), "destination_departure_top",
                            ["airport", "airport_to", "dep_delay"], job_folder(spark, "airport_airport_departure"))


def _store_routes(records: DataFrame, out: str) -> DataFrame:
    keys = ["airport", "airport_to"]
    jobs.finish(jobs.latest_store_stream(records, "route_arrival", [*keys, "arr_delay"], "arr_delay", keys,
                                         f"{out}/table", f"{out}/checkpoint"))
    return _stored(records.sparkSession, f"{out}/table", keys, "airport string, airport_to string, arr_delay double",
                   jobs.MESSAGE_ORDER)


def store_route_arrival(spark: SparkSession, tables: str) -> DataFrame:
    """Route arrival-delay messages upserted into airport_airport_arrival."""
    return _store_routes(table_stream(spark, tables, "feed_records"), job_folder(spark, "airport_airport_arrival"))


def _best_message_types(df: DataFrame) -> DataFrame:
    return df.withColumn("given_date", to_date_strict(F.col("given_date"))) \
        .where(F.col("given_date").isNotNull())


def report_live(records: DataFrame, out: str, year: int = 2008) -> DataFrame:
    """Keep four readable reports in ``out`` beside the running results, from its checkpoints.

    Returns the values in the lines of all reports: ``report``, ``heading``, ``label``,
    ``value`` and ``position``."""
    spark = records.sparkSession
    table, checkpoint, report = ({name: f"{out}/{kind}/{name}" for name in LIVE_REPORTS} for kind in ("tables", "checkpoints", "reports"))
    running = [
        jobs.top_airports_stream(records, table["airports"], checkpoint["airports"], report=report["airports"]),
        jobs.top_per_origin_stream(records, "airport_to", table["destinations"], checkpoint["destinations"],
                                   report=report["destinations"]),
        jobs.route_arrival_stream(records, table["routes"], checkpoint["routes"], report=report["routes"]),
        jobs.best_flights_stream(records, table["flights"], checkpoint["flights"], year=year, report=report["flights"]),
    ]
    for query in running:
        jobs.finish(query)
    reports = [read_live_report(_stored(spark, path, [], "heading string, position int, line string"), name)
               for name, path in report.items()]
    return functools.reduce(DataFrame.unionByName, reports)


def live_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Readable reports of the busiest airports, best destinations, route delays and best flights, kept beside the live results."""
    return report_live(table_stream(spark, tables, "feed_records"), job_folder(spark, "live_reports"))


def live_answers_from_history(spark: SparkSession, tables: str, cutover: str = "2008-01-01") -> DataFrame:
    """Running answers to questions 1.1 to 2.4 that start from the loaded flights and go on with the topic."""
    out = job_folder(spark, "live_answers_from_history")
    loaded = ingest_flights(spark, tables)
    jobs.finish(history.running_answers_stream(table_stream(spark, tables, "feed_records"), loaded, cutover, out))
    return _stored(spark, f"{out}/answers", [], "question string, subject string, item string, rank int, value double")


def arrival_delay_forecast(spark: SparkSession, tables: str, cutover: str = "2008-01-01") -> DataFrame:
    """Expected arrival delay of every flight on the topic at its departure, learnt from the loaded flights."""
    out = job_folder(spark, "arrival_delay_forecast")
    loaded = ingest_flights(spark, tables)
    jobs.finish(history.forecast_stream(table_stream(spark, tables, "feed_records"), loaded, cutover, out))
    return _written(spark, f"{out}/forecasts", "partition int, offset bigint, forecast double")


TRIP_SCHEMA = "request_id bigint, origin string, via string, dest string, " + ", ".join(
    f"{leg}_date date, {leg}_carrier string, {leg}_flight_num string, {leg}_departure_time string, {leg}_arr_delay double"
    for leg in ("first", "second")) + ", total_arr_delay double"


def live_trip_answers(spark: SparkSession, tables: str) -> DataFrame:
    """The best two-leg trip for every request, kept current while flight lines and requests arrive."""
    out = job_folder(spark, "live_trip_answers")
    jobs.finish(trips.trip_answers_stream(table_stream(spark, tables, "ontime_lines"),
                                          table_stream(spark, tables, "trip_requests"), out))
    return _stored(spark, f"{out}/answers", ["request_id"], TRIP_SCHEMA)


# -- DuckDB SQL for the final results of the stream jobs -----------------------

_DECODED = f"WITH decoded AS ({DECODED_FLIGHTS_SQL})"

STREAM_TOP_AIRPORTS_SQL = f"""{_DECODED}, traffic AS (
  SELECT airport, count(*) AS flights
  FROM (SELECT origin AS airport FROM decoded UNION ALL SELECT dest FROM decoded)
  GROUP BY airport)
SELECT CAST(row_number() OVER (ORDER BY flights DESC, airport DESC) AS INT) AS rank, airport, flights
FROM traffic ORDER BY flights DESC, airport DESC LIMIT 10"""

STREAM_TOP_CARRIERS_SQL = f"""{_DECODED}, means AS (
  SELECT carrier, avg(arr_delay) AS arr_delay, count(*) AS flights
  FROM decoded WHERE arr_delay IS NOT NULL GROUP BY carrier)
SELECT CAST(row_number() OVER (ORDER BY arr_delay, carrier) AS INT) AS rank, carrier, arr_delay,
       flights
FROM means ORDER BY arr_delay, carrier LIMIT 10"""

STREAM_TOP_CARRIERS_BY_ORIGIN_SQL = f"""{_DECODED}, means AS (
  SELECT origin AS airport, carrier, avg(dep_delay) AS dep_delay
  FROM decoded WHERE dep_delay IS NOT NULL GROUP BY origin, carrier)
SELECT airport, carrier, dep_delay, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY airport ORDER BY dep_delay, carrier) AS INT)
         AS rank FROM means) WHERE rank <= 10"""

STREAM_TOP_DESTINATIONS_BY_ORIGIN_SQL = f"""{_DECODED}, means AS (
  SELECT origin AS airport, dest AS airport_to, avg(dep_delay) AS dep_delay
  FROM decoded WHERE dep_delay IS NOT NULL GROUP BY origin, dest)
SELECT airport, airport_to, dep_delay, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY airport ORDER BY dep_delay, airport_to) AS INT)
         AS rank FROM means) WHERE rank <= 10"""

STREAM_ROUTE_ARRIVAL_DELAY_SQL = f"""{_DECODED}
SELECT origin AS airport, dest AS airport_to, avg(arr_delay) AS arr_delay
FROM decoded WHERE arr_delay IS NOT NULL GROUP BY origin, dest"""

_STREAM_BEST = f"""{_DECODED}, eligible AS (
  SELECT origin AS airport_from, dest AS airport_to, flight_date AS given_date,
         CASE WHEN CAST(sched_dep[1:2] AS INT) < 12 THEN 'AM' ELSE 'PM' END AS am_or_pm,
         carrier, flight_num, sched_dep[1:2] || ':' || sched_dep[3:4] AS departure_time, arr_delay
  FROM decoded WHERE arr_delay IS NOT NULL AND regexp_full_match(sched_dep, '[0-9]{{4}}')),
streamed AS (
  SELECT airport_from, airport_to, given_date, am_or_pm, carrier, flight_num, departure_time,
         arr_delay
  FROM (SELECT *, row_number() OVER (
          PARTITION BY airport_from, airport_to, given_date, am_or_pm
          ORDER BY arr_delay, carrier NULLS LAST, flight_num NULLS LAST, departure_time) AS pick
        FROM eligible) WHERE pick = 1)"""

STREAM_BEST_FLIGHTS_SQL = f"""{_STREAM_BEST}
SELECT * FROM streamed"""

STREAM_UPSERT_BEST_FLIGHT_STORE_SQL = f"""{_STREAM_BEST},
new AS (SELECT airport_from, airport_to, given_date, am_or_pm, carrier, flight_num,
               departure_time, CAST(arr_delay AS DECIMAL(12, 2)) AS arr_delay
        FROM streamed WHERE given_date BETWEEN DATE '2008-01-01' AND DATE '2008-12-31'),
stored AS (SELECT DISTINCT airport_from, airport_to, given_date, am_or_pm, carrier, flight_num,
                  departure_time, arr_delay FROM best_flight_store)
SELECT * FROM new
UNION ALL
SELECT s.* FROM stored s ANTI JOIN new n
  ON s.airport_from = n.airport_from AND s.airport_to = n.airport_to
 AND s.given_date = n.given_date AND s.am_or_pm = n.am_or_pm"""

STREAM_INGEST_LINES_SQL = PUBLISH_FLIGHT_MESSAGES_SQL


def _newest_snapshot_sql(topic: str, names: list[str], number: str) -> str:
    parsed = result_messages_sql(topic, names, number)
    return f"""WITH parsed AS ({parsed})
SELECT {", ".join(names)} FROM parsed
WHERE timestamp = (SELECT max(timestamp) FROM parsed)"""


def _latest_per_key_sql(topic: str, names: list[str], number: str, keys: list[str],
                        convert: str = "") -> str:
    parsed = result_messages_sql(topic, names, number)
    return f"""WITH parsed AS ({parsed}), typed AS (SELECT * {convert} FROM parsed)
SELECT {", ".join(names)} FROM (
  SELECT *, row_number() OVER (PARTITION BY {", ".join(keys)}
                               ORDER BY timestamp DESC, "offset" DESC) AS pick FROM typed)
WHERE pick = 1"""


STORE_CARRIER_DEPARTURE_TOPK_SQL = _newest_snapshot_sql(
    "carrier_departure_top", ["airport", "carrier", "dep_delay"], "dep_delay")

STORE_DESTINATION_DEPARTURE_TOPK_SQL = _newest_snapshot_sql(
    "destination_departure_top", ["airport", "airport_to", "dep_delay"], "dep_delay")

STORE_ROUTE_ARRIVAL_SQL = _latest_per_key_sql(
    "route_arrival", ["airport", "airport_to", "arr_delay"], "arr_delay",
    ["airport", "airport_to"])

STORE_BEST_FLIGHTS_SQL = _latest_per_key_sql(
    "best_flights",
    ["airport_from", "airport_to", "given_date", "am_or_pm", "carrier", "flight_num",
     "departure_time", "arr_delay"], "arr_delay",
    ["airport_from", "airport_to", "given_date", "am_or_pm"],
    "REPLACE (TRY_CAST(given_date AS DATE) AS given_date)",
).replace("WHERE pick = 1", "WHERE pick = 1 AND given_date IS NOT NULL")

LIVE_REPORTS_SQL = f"""
SELECT 'airports' AS report, '' AS heading, airport AS label, CAST(flights AS DOUBLE) AS value, rank AS position
FROM ({STREAM_TOP_AIRPORTS_SQL})
UNION ALL SELECT 'destinations', airport, airport_to, dep_delay, rank FROM ({STREAM_TOP_DESTINATIONS_BY_ORIGIN_SQL})
UNION ALL SELECT 'routes', '', airport || ' -> ' || airport_to, arr_delay, NULL FROM ({STREAM_ROUTE_ARRIVAL_DELAY_SQL})
UNION ALL SELECT 'flights', '', concat(airport_from, ' -> ', airport_to, ' on ', strftime(given_date, '%Y-%m-%d'),
                                       ': Flight: ', carrier, ' ', flight_num, ' at ', departure_time), arr_delay, NULL
FROM ({STREAM_BEST_FLIGHTS_SQL}) WHERE year(given_date) = 2008"""


_FLIGHT_NAMES = "origin, dest, flight_date, carrier, flight_num, sched_dep, dep_time, dep_delay, arr_delay"
_PAST_AND_LIVE = f"""SELECT {_FLIGHT_NAMES} FROM ({FLIGHTS_SQL}) WHERE flight_date < DATE '2008-01-01'
UNION ALL SELECT {_FLIGHT_NAMES} FROM ({DECODED_FLIGHTS_SQL}) WHERE flight_date >= DATE '2008-01-01'"""

LIVE_ANSWERS_FROM_HISTORY_SQL = f"""
SELECT '1.1' AS question, '' AS subject, airport AS item, rank, CAST(flights AS DOUBLE) AS value
FROM ({STREAM_TOP_AIRPORTS_SQL})
UNION ALL SELECT '1.2', '', carrier, rank, arr_delay FROM ({STREAM_TOP_CARRIERS_SQL})
UNION ALL SELECT '2.1', airport, carrier, rank, dep_delay FROM ({STREAM_TOP_CARRIERS_BY_ORIGIN_SQL})
UNION ALL SELECT '2.2', airport, airport_to, rank, dep_delay FROM ({STREAM_TOP_DESTINATIONS_BY_ORIGIN_SQL})
UNION ALL SELECT '2.4', airport, airport_to, NULL, arr_delay FROM ({STREAM_ROUTE_ARRIVAL_DELAY_SQL})
""".replace(DECODED_FLIGHTS_SQL, _PAST_AND_LIVE)

LIVE_TRIP_ANSWERS_SQL = f"""SELECT * FROM ({TRIP_REQUEST_ANSWERS_SQL})
UNION ALL SELECT * EXCLUDE (stopovers) FROM ({BEST_STOPOVER_ANSWERS_SQL})
WHERE request_id IN (SELECT request_id FROM trip_requests WHERE via IS NULL)"""
