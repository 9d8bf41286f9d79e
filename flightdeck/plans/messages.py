"""Flight messages: publishing loaded flights and decoding the flight topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.functions.messages import encode_flight
from flightdeck.operators.best import in_year
from flightdeck.sinks.topics import Topics
from flightdeck.sources.lines import FLIGHTS_SQL, flights_from_lines
from flightdeck.sources.topics import DECODED_FLIGHTS_SQL, decode_flights
from flightdeck.workspace import job_folder, read_table


def flight_messages(flights: DataFrame) -> DataFrame:
    """One nine-field message per flight row: value."""
    return flights.select(encode_flight().alias("value"))


def publish_flight_messages(spark: SparkSession, tables: str, topic: str = "ontime_flights",
                            year: int | None = None) -> DataFrame:
    """Encode the flights loaded from raw lines and publish them, without keys,
    to the flights topic (a folder topic under the job's output here)."""
    flights = in_year(flights_from_lines(read_table(spark, tables, "ontime_lines")), year)
    topics = Topics(job_folder(spark, "publish_flight_messages"))
    topics.publish(flight_messages(flights), topic)
    return topics.published(spark, topic).select(F.decode("value", "UTF-8").alias("value"))


def publish_flight_messages_2008(spark: SparkSession, tables: str, year: int = 2008) -> DataFrame:
    """The flight messages of one year, published to that year's own topic."""
    return publish_flight_messages(spark, tables, f"ontime_flights_{year}", year)


def decode_flight_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Flight messages of the topic records as typed flight rows."""
    return decode_flights(read_table(spark, tables, "feed_records"))


# -- DuckDB SQL stating what the jobs return -----------------------------------

PUBLISH_FLIGHT_MESSAGES_SQL = f"""
SELECT concat_ws(' ', coalesce(origin, ''), coalesce(dest, ''),
                 coalesce(strftime(flight_date, '%Y-%m-%d'), ''), coalesce(carrier, ''),
                 coalesce(flight_num, ''), coalesce(sched_dep, ''), coalesce(dep_time, ''),
                 coalesce(CAST(CAST(dep_delay AS DECIMAL(18, 2)) AS VARCHAR), ''),
                 coalesce(CAST(CAST(arr_delay AS DECIMAL(18, 2)) AS VARCHAR), '')) AS value
FROM ({FLIGHTS_SQL})"""

PUBLISH_FLIGHT_MESSAGES_2008_SQL = f"""
SELECT value FROM (
  SELECT concat_ws(' ', coalesce(origin, ''), coalesce(dest, ''),
                   coalesce(strftime(flight_date, '%Y-%m-%d'), ''), coalesce(carrier, ''),
                   coalesce(flight_num, ''), coalesce(sched_dep, ''), coalesce(dep_time, ''),
                   coalesce(CAST(CAST(dep_delay AS DECIMAL(18, 2)) AS VARCHAR), ''),
                   coalesce(CAST(CAST(arr_delay AS DECIMAL(18, 2)) AS VARCHAR), '')) AS value,
         flight_date
  FROM ({FLIGHTS_SQL}))
WHERE flight_date BETWEEN DATE '2008-01-01' AND DATE '2008-12-31'"""

DECODE_FLIGHT_MESSAGES_SQL = DECODED_FLIGHTS_SQL
