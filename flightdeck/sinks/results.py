"""Saving aggregates for later jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.values import two_decimals


def write_results(df: DataFrame, path: str, fmt: str = "parquet",
                  keys: Sequence[str] | None = None, value: str | None = None) -> None:
    """Write an aggregate table. ``fmt='parquet'`` (the default) keeps types;
    ``fmt='text'`` writes the layout older query jobs read: the key fields
    joined by a space, a tab, then the value (two decimals for doubles)."""
    if fmt != "text":
        df.write.format(fmt).save(path)
        return
    keys = list(keys or df.columns[:-1])
    value = value or df.columns[-1]
    v = F.col(value)
    text = two_decimals(v) if dict(df.dtypes)[value] in ("double", "float") else v.cast("string")
    df.select(F.concat(F.concat_ws(" ", *keys), F.lit("\t"), text).alias("value")).write.text(path)


def report_lines(df: DataFrame, layout: str) -> DataFrame:
    """Readable report lines (column ``line``) for one of the result layouts:

    * ``top``: ``rank. name value`` for a ranked list (rank, then a name and
      a value column);
    * ``per_origin``: ``AIRPORT rank name value`` for per-origin rankings
      (airport, a name column, a value column, rank);
    * ``route``: ``FROM -> TO value`` for per-route means;
    * ``flight``: ``FROM -> TO date slot carrier number HH:mm delay`` for best
      flights.
    Values are written with two decimals. The lines are not ordered; order
    them by the returned sort columns when writing a single report file.
    """
    if layout == "top":
        rank, name, value = df.columns[:3]
        line = F.format_string("%d. %s %.2f", F.col(rank), F.col(name), F.col(value).cast("double"))
        keys = [F.col(rank).alias("_k1"), F.lit("").alias("_k2")]
    elif layout == "per_origin":
        airport, name, value, rank = df.columns[:4]
        line = F.format_string("%s %2d %s %.2f", F.col(airport), F.col(rank), F.col(name),
                               F.col(value).cast("double"))
        keys = [F.col(airport).alias("_k1"), F.lpad(F.col(rank).cast("string"), 10, "0").alias("_k2")]
    elif layout == "route":
        origin, dest, value = df.columns[:3]
        line = F.format_string("%s -> %s %.2f", F.col(origin), F.col(dest), F.col(value).cast("double"))
        keys = [F.col(origin).alias("_k1"), F.col(dest).alias("_k2")]
    elif layout == "flight":
        line = F.format_string(
            "%s -> %s %s %s %s %s %s %.2f", F.col("airport_from"), F.col("airport_to"),
            F.date_format("given_date", "yyyy-MM-dd"), F.col("am_or_pm"), F.col("carrier"),
            F.col("flight_num"), F.col("departure_time"), F.col("arr_delay").cast("double"))
        keys = [F.concat_ws(" ", "airport_from", "airport_to").alias("_k1"),
                F.concat_ws(" ", F.col("given_date").cast("string"), "am_or_pm").alias("_k2")]
    else:
        raise ValueError(f"unknown report layout {layout!r}")
    return df.select(line.alias("line"), *keys)


#: The live reports: what a line with a value looks like, its label and the value.
LIVE_REPORTS = {
    "airports": r"(?s)^(.*) (\S+)$",
    "destinations": r"(?s)^\((.*): (\S+)\)$",
    "routes": r"(?s)^(.*): (\S+)$",
    "flights": r"(?s)^(.*)\. Arrival Delay: (\S+)$",
}


def live_report(rows: DataFrame, report: str) -> DataFrame:
    """Readable lines of a running result, in order: ``heading`` they stand under, ``position`` and ``line``.

    ``airports`` and ``destinations`` are ranked, and each origin has a heading, at position
    0. ``routes`` and ``flights`` are in the order of their text and have no position. A
    missing carrier or flight number is left empty."""

    def text(*parts: str) -> Column:
        """Columns by name and, after an apostrophe, literal text."""
        return F.concat(*[F.lit(p[1:]) if p[0] == "'" else F.coalesce(F.col(p).cast("string"), F.lit("")) for p in parts])

    none, unranked = F.lit(""), F.lit(None).cast("int")
    if report == "airports":
        heading, position, line = none, F.col("rank"), text("airport", "' ", "flights")
    elif report == "destinations":
        heading, position, line = F.col("airport"), F.col("rank"), text("'(", "airport_to", "': ", "dep_delay", "')")
    elif report == "routes":
        heading, position, line = none, unranked, text("airport", "' -> ", "airport_to", "': ", "arr_delay")
    elif report == "flights":
        heading, position, line = none, unranked, text(
            "airport_from", "' -> ", "airport_to", "' on ", "given_date", "': Flight: ", "carrier", "' ", "flight_num",
            "' at ", "departure_time", "'. Arrival Delay: ", "arr_delay")
    else:
        raise ValueError(f"unknown report {report!r}")
    lines = rows.select(heading.alias("heading"), position.cast("int").alias("position"), line.alias("line"))
    if report == "destinations":
        lines = lines.unionByName(rows.select("airport").distinct().select(
            F.col("airport").alias("heading"), F.lit(0).alias("position"), text("'--- ", "airport", "' ---").alias("line")))
    order = ["heading", "position", "line"]
    return lines.repartitionByRange(*order).sortWithinPartitions(*order)


def read_live_report(lines: DataFrame, report: str) -> DataFrame:
    """The values in the lines of a live report, as ``(report, heading, label, value, position)``."""
    pattern = LIVE_REPORTS[report]
    return lines.where(F.col("line").rlike(pattern)).select(
        F.lit(report).alias("report"), "heading", F.regexp_extract("line", pattern, 1).alias("label"),
        F.regexp_extract("line", pattern, 2).cast("double").alias("value"), "position")
