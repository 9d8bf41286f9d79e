"""Raw on-time CSV lines to the typed flights table.

A raw line is kept when it parses as a CSV record with at least 37 fields, is
not a header, names two valid airport codes and a real flight date. Every
dropped line gets the first reason that applies, so a bad delivery shows up in
the reject counts instead of silently shrinking the results.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.functions import csvtext
from flightdeck.functions.values import (
    empty_to_null,
    is_airport_code,
    to_date_strict,
    to_double_or_null,
)

MIN_FIELDS = 37

# Reasons for dropping a raw line, in the order they are tested.
REJECT_REASONS = ("malformed", "header", "bad_airport", "bad_date")

# Columns of the flights table, in order.
FLIGHT_COLUMNS = [
    "origin", "dest", "flight_date", "carrier", "flight_num",
    "sched_dep", "dep_time", "dep_delay", "arr_delay",
]
FLIGHTS_SCHEMA = (
    "origin string, dest string, flight_date date, carrier string, flight_num string, "
    "sched_dep string, dep_time string, dep_delay double, arr_delay double"
)


@dataclasses.dataclass(frozen=True)
class Layout:
    """Positions of the flight fields in a raw CSV record, counted from 0."""

    flight_date: int = 5
    carrier: int = 8
    flight_num: int = 10
    origin: int = 11
    dest: int = 17
    sched_dep: int = 23
    dep_time: int = 24
    dep_delay: int = 25
    arr_delay: int = 36


ONTIME_LAYOUT = Layout()
# Positions of the flags that tell whether a flight was cancelled or diverted.
FLAG_FIELDS = {"cancelled": 39, "diverted": 41}
# Position of the number on the aircraft's tail.
TAIL_FIELD = {"tail_num": 9}


def parse_lines(lines: DataFrame, line_col: str = "line", layout: Layout = ONTIME_LAYOUT,
                keep: tuple[str, ...] = (), more: Mapping[str, int] | None = None) -> DataFrame:
    """Every raw line with its flight columns and ``reject_reason`` (null when
    the line is kept). Columns named in ``keep`` are carried along. ``more``
    names further fields by their position; they are returned as text.

    The needed fields are cut out once, in their own projection. The typed row is
    then produced by an ``inline`` generator, which keeps a later filter on
    ``reject_reason`` from being rewritten in terms of the line and so
    evaluating the regular expressions again for every column it reads.
    """
    # The first field tells a header, the last required one whether there are enough.
    positions = sorted({0, MIN_FIELDS - 1, *dataclasses.astuple(layout), *(more or {}).values()})
    split = lines.select(*keep, csvtext.pick_fields(F.col(line_col), positions).alias("_fields"))

    def field(position: int) -> Column:
        return F.get("_fields", F.lit(positions.index(position)))

    text = {
        name: empty_to_null(field(getattr(layout, name)))
        for name in ("origin", "dest", "carrier", "flight_num", "sched_dep", "dep_time")
    }
    flight_date = to_date_strict(field(layout.flight_date))
    reject_reason = (
        F.when(field(MIN_FIELDS - 1).isNull(), F.lit("malformed"))
        .when(field(0) == "Year", F.lit("header"))
        .when(
            ~is_airport_code(field(layout.origin)) | ~is_airport_code(field(layout.dest)),
            F.lit("bad_airport"),
        )
        .when(flight_date.isNull(), F.lit("bad_date"))
    )
    row = F.struct(
        text["origin"].alias("origin"),
        text["dest"].alias("dest"),
        flight_date.alias("flight_date"),
        text["carrier"].alias("carrier"),
        text["flight_num"].alias("flight_num"),
        text["sched_dep"].alias("sched_dep"),
        text["dep_time"].alias("dep_time"),
        to_double_or_null(empty_to_null(field(layout.dep_delay))).alias("dep_delay"),
        to_double_or_null(empty_to_null(field(layout.arr_delay))).alias("arr_delay"),
        *[field(position).alias(name) for name, position in (more or {}).items()],
        reject_reason.alias("reject_reason"),
    )
    return split.select(*keep, F.inline(F.array(row)))


def flights_from_lines(lines: DataFrame, line_col: str = "line",
                       layout: Layout = ONTIME_LAYOUT,
                       more: Mapping[str, int] | None = None) -> DataFrame:
    """The flights table: one row per kept raw line, repeats included, with the
    text of any fields that ``more`` names by position."""
    return (
        parse_lines(lines, line_col, layout, more=more)
        .where(F.col("reject_reason").isNull())
        .select(*FLIGHT_COLUMNS, *(more or {}))
    )


def valid_airports(flights: DataFrame) -> DataFrame:
    """Flights whose origin and destination are both airport codes (three
    upper-case letters or digits). Loading already applies this rule; use it
    for flights that come from elsewhere."""
    return flights.where(is_airport_code(F.col("origin")) & is_airport_code(F.col("dest")))


def read_flights(spark, path: str, layout: Layout = ONTIME_LAYOUT) -> DataFrame:
    """Flights from raw CSV files in a folder or glob, read as text lines.

    Reading lines (not ``read.csv``) keeps every row, so malformed lines are
    counted by :func:`reject_counts` instead of vanishing."""
    return flights_from_lines(spark.read.text(path).withColumnRenamed("value", "line"),
                              "line", layout)


def reject_counts(lines: DataFrame, line_col: str = "line",
                  layout: Layout = ONTIME_LAYOUT) -> DataFrame:
    """Number of dropped raw lines per reason, one row per reason that occurs."""
    return (
        parse_lines(lines, line_col, layout)
        .where(F.col("reject_reason").isNotNull())
        .groupBy(F.col("reject_reason").alias("reason"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def reject_metrics(parsed: DataFrame) -> list[Column]:
    """Observable counts of dropped lines per reason, for ``DataFrame.observe``
    while the kept rows are written in the same pass."""
    return [
        F.count_if(F.col("reject_reason") == reason).alias(reason) for reason in REJECT_REASONS
    ]


def normalize_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines re-written with minimal CSV quoting; malformed lines unchanged.

    The line is tokenised once; the rewrite reads the tokens from their own
    projection."""
    others = [c for c in lines.columns if c != line_col]
    tokens = lines.select(*others, F.col(line_col).alias("_line"),
                          csvtext.raw_fields(F.col(line_col)).alias("_raw"))
    return tokens.select(
        *others, csvtext.rewrite_tokens(F.col("_line"), F.col("_raw")).alias(line_col)
    ).select(*lines.columns)


# DuckDB SQL for the flights table over a view ``ontime_lines``: the same
# record rules, with RE2 regular expressions, as an independent check.
_SQL_FIELD = '"(?:[^"]|"")*"|[^,"]*'
PARSED_LINES_SQL = f"""
SELECT CASE WHEN regexp_full_match(line, '(?:{_SQL_FIELD})(?:,(?:{_SQL_FIELD}))*')
            THEN list_transform(regexp_extract_all(',' || line, ',({_SQL_FIELD})', 1),
                                lambda x: CASE WHEN starts_with(x, '"')
                                          THEN replace(x[2:-2], '""', '"') ELSE x END)
       END AS f
FROM ontime_lines
"""
CLASSIFIED_LINES_SQL = f"""
SELECT f,
       CASE WHEN f IS NULL OR len(f) < 37 THEN 'malformed'
            WHEN f[1] = 'Year' THEN 'header'
            WHEN NOT coalesce(regexp_full_match(f[12], '[A-Z0-9]{{3}}')
                              AND regexp_full_match(f[18], '[A-Z0-9]{{3}}'), false)
                 THEN 'bad_airport'
            WHEN NOT coalesce(regexp_full_match(f[6], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'), false)
                 OR try_strptime(f[6], '%Y-%m-%d') IS NULL THEN 'bad_date'
       END AS reason
FROM ({PARSED_LINES_SQL})
"""
FLIGHTS_SQL = f"""
SELECT nullif(f[12], '') AS origin, nullif(f[18], '') AS dest,
       TRY_CAST(f[6] AS DATE) AS flight_date, nullif(f[9], '') AS carrier,
       nullif(f[11], '') AS flight_num, nullif(f[24], '') AS sched_dep,
       nullif(f[25], '') AS dep_time,
       CASE WHEN isnan(TRY_CAST(f[26] AS DOUBLE)) THEN NULL ELSE TRY_CAST(f[26] AS DOUBLE) END
           AS dep_delay,
       CASE WHEN isnan(TRY_CAST(f[37] AS DOUBLE)) THEN NULL ELSE TRY_CAST(f[37] AS DOUBLE) END
           AS arr_delay
FROM ({CLASSIFIED_LINES_SQL})
WHERE reason IS NULL
"""
REJECT_COUNTS_SQL = f"""
SELECT reason, count(*) AS lines FROM ({CLASSIFIED_LINES_SQL})
WHERE reason IS NOT NULL GROUP BY reason
"""
