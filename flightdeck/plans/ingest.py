"""Ingest jobs: raw on-time lines to the cleaned, year-partitioned flights table.

Each job reads the named tables from a folder (``tables``), writes its results
under a new folder of the session's shared checkpoint directory, and returns
its result as a DataFrame read back from what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flightdeck.sources.lines import (
    FLIGHT_COLUMNS,
    FLIGHTS_SCHEMA,
    REJECT_REASONS,
    normalize_lines,
    parse_lines,
    reject_counts,
    reject_metrics,
)
from flightdeck.workspace import job_folder, read_table


def write_flights(lines: DataFrame, out: str, year: int | None = None) -> tuple[DataFrame, dict[str, int]]:
    """Parse raw lines once, write the kept rows as a flights table
    partitioned by flight year, and count the dropped lines per reason in the
    same pass (``observe``). Returns the written table, or the part of it for
    one ``year``, and the counts."""
    parsed = parse_lines(lines)
    observation = Observation("rejected_lines")
    kept = (
        parsed.observe(observation, *reject_metrics(parsed))
        .where(F.col("reject_reason").isNull())
        .select(*FLIGHT_COLUMNS, F.year("flight_date").alias("year"))
    )
    kept.write.partitionBy("year").parquet(f"{out}/flights")
    counts = {reason: int(observation.get.get(reason, 0)) for reason in REJECT_REASONS}
    spark = lines.sparkSession
    spark.createDataFrame(
        [(r, n) for r, n in counts.items() if n > 0], "reason string, lines bigint"
    ).coalesce(1).write.parquet(f"{out}/rejects")
    flights = spark.read.schema(f"{FLIGHTS_SCHEMA}, year int").parquet(f"{out}/flights")
    if year is not None:
        flights = flights.where(F.col("year") == year)
    return flights.select(*FLIGHT_COLUMNS), counts


def ingest_flights(spark: SparkSession, tables: str, job: str = "flights", year: int | None = None) -> DataFrame:
    """Load the raw lines of ``tables`` into a new flights table; read it, or one ``year`` of it."""
    out = job_folder(spark, job)
    flights, _ = write_flights(read_table(spark, tables, "ontime_lines"), out, year)
    return flights


def load_flights(spark: SparkSession, tables: str) -> DataFrame:
    """Raw on-time lines to the nine-column flights table, written partitioned
    by flight year, with dropped lines counted by reason."""
    return ingest_flights(spark, tables, "load_flights")


def flight_reject_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Number of raw lines dropped by loading, per reason: reason, lines."""
    out = job_folder(spark, "flight_reject_counts")
    reject_counts(read_table(spark, tables, "ontime_lines")).write.parquet(out)
    return spark.read.parquet(out)


def normalize_csv_members(spark: SparkSession, tables: str) -> DataFrame:
    """Raw lines re-written as UTF-8 with minimal quoting, one output folder
    per archive member; no row or field is dropped.

    Each member's folder holds the part files of the tasks that read its
    lines, so a very large member is still written by many tasks at once."""
    out = job_folder(spark, "normalize_csv_members")
    lines = read_table(spark, tables, "ontime_lines")
    normalize_lines(lines).select("archive", "member", "line").write.parquet(f"{out}/table")
    table = spark.read.parquet(f"{out}/table")
    table.write.partitionBy("archive", "member").option("encoding", "UTF-8").text(f"{out}/csv")
    return table
