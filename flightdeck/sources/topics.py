"""Message topics: Kafka, or Parquet folders holding Kafka-shaped records.

A topic record has the columns a Kafka source returns: topic, partition,
offset, timestamp, key, value. ``read_topic`` passes the format and options
straight to Spark, so a Kafka cluster works when its connector is on the
classpath; a Parquet folder of such records stands in for a topic in tests.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.functions import messages
from flightdeck.functions.values import to_double_or_null

RECORD_SCHEMA = (
    "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
)
FLIGHTS_TOPIC = "ontime_flights"


def read_topic(spark: SparkSession, fmt: str, options: Mapping[str, str],
               stream: bool = True, path: str | None = None) -> DataFrame:
    """Records of a topic, as a stream (default) or a batch.

    For ``fmt='kafka'`` pass e.g. ``{'kafka.bootstrap.servers': ...,
    'subscribe': 'ontime_flights', 'startingOffsets': 'earliest'}``. For a
    file-backed topic pass ``fmt='parquet'`` and ``path``.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.format(fmt).options(**options)
    if fmt != "kafka":
        reader = reader.schema(RECORD_SCHEMA)
    return reader.load(path) if path else reader.load()


def utf8_text(value: Column) -> Column:
    """Bytes as text; invalid UTF-8 becomes replacement characters instead of an error."""
    return F.make_valid_utf8(value.cast("string"))


def of_topic(records: DataFrame, topic: str) -> DataFrame:
    """Records of one topic with the value decoded as UTF-8 text."""
    return records.where(F.col("topic") == topic).select(
        "partition", "offset", "timestamp", utf8_text(F.col("value")).alias("text")
    )


def decode_flights(records: DataFrame, topic: str = FLIGHTS_TOPIC) -> DataFrame:
    """Flight messages of a topic as typed rows: partition, offset and the nine
    flight columns. Messages without nine fields, two airport codes and a real
    date are dropped; replayed messages are kept.

    Each message is split once; an ``inline`` generator carries the typed row
    and its validity, so the filter does not split the message again."""
    parts = F.col("_parts")
    row = F.struct(
        messages.is_valid_flight_message(parts).alias("_ok"),
        *messages.decode_flight_columns(parts),
    )
    return (
        of_topic(records, topic)
        .select("partition", "offset", messages.split_fields(F.col("text")).alias("_parts"))
        .select("partition", "offset", F.inline(F.array(row)))
        .where(F.col("_ok"))
        .drop("_ok")
    )


def decode_results(records: DataFrame, topic: str, names: list[str],
                   number: str) -> DataFrame:
    """Result messages of a topic split on single spaces into ``names``; rows
    with another field count or a non-numeric ``number`` field are dropped.
    Keeps partition, offset and timestamp for ordering."""
    parts = F.col("_parts")
    cols = []
    for i, name in enumerate(names):
        raw = F.get(parts, i)
        cols.append((to_double_or_null(raw) if name == number else raw).alias(name))
    row = F.struct((F.size(parts) == len(names)).alias("_ok"), *cols)
    return (
        of_topic(records, topic)
        .select("partition", "offset", "timestamp",
                messages.split_fields(F.col("text")).alias("_parts"))
        .select("partition", "offset", "timestamp", F.inline(F.array(row)))
        .where(F.col("_ok") & F.col(number).isNotNull())
        .drop("_ok")
    )


# DuckDB SQL for the decoded flight messages over a view ``feed_records``.
DECODED_FLIGHTS_SQL = """
SELECT partition, "offset",
       nullif(p[1], '') AS origin, nullif(p[2], '') AS dest, TRY_CAST(p[3] AS DATE) AS flight_date,
       nullif(p[4], '') AS carrier, nullif(p[5], '') AS flight_num, nullif(p[6], '') AS sched_dep,
       nullif(p[7], '') AS dep_time,
       CASE WHEN isnan(TRY_CAST(p[8] AS DOUBLE)) THEN NULL ELSE TRY_CAST(p[8] AS DOUBLE) END
           AS dep_delay,
       CASE WHEN isnan(TRY_CAST(p[9] AS DOUBLE)) THEN NULL ELSE TRY_CAST(p[9] AS DOUBLE) END
           AS arr_delay
FROM (SELECT partition, "offset", string_split(decode(value), ' ') AS p
      FROM feed_records WHERE topic = 'ontime_flights')
WHERE len(p) = 9 AND regexp_full_match(p[1], '[A-Z0-9]{3}')
  AND regexp_full_match(p[2], '[A-Z0-9]{3}')
  AND regexp_full_match(p[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(p[3] AS DATE) IS NOT NULL
"""


def result_messages_sql(topic: str, names: list[str], number: str) -> str:
    """DuckDB SQL for parsed result messages of one topic, with timestamp and offset."""
    cols = ", ".join(
        (f"TRY_CAST(p[{i + 1}] AS DOUBLE) AS {n}" if n == number else f"p[{i + 1}] AS {n}")
        for i, n in enumerate(names)
    )
    return f"""
SELECT {cols}, timestamp, "offset" FROM (
  SELECT string_split(decode(value), ' ') AS p, timestamp, "offset"
  FROM feed_records WHERE topic = '{topic}')
WHERE len(p) = {len(names)} AND TRY_CAST(p[{names.index(number) + 1}] AS DOUBLE) IS NOT NULL
  AND NOT isnan(TRY_CAST(p[{names.index(number) + 1}] AS DOUBLE))
"""
