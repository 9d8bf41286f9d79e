"""Batch ingest of monthly archives from a landing folder.

The listing comes from ``binaryFile`` on a real landing folder
(:func:`flightdeck.sources.archives.read_landing`) or from a table holding the
same columns. Extraction runs once and is written as a table; the lines, the
per-archive report and the flights are all read from that written table, so
no archive is decompressed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.plans.ingest import write_flights
from flightdeck.sources.lines import FLIGHT_COLUMNS as FLIGHTS_SCHEMA_COLUMNS
from flightdeck.sources.lines import FLIGHTS_SCHEMA
from flightdeck.sources import archives
from flightdeck.workspace import job_folder, read_parquet_or_none, read_table


def _listing(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "ontime_archives")


def list_archives(spark: SparkSession, tables: str, prefix: str | None = None) -> DataFrame:
    """ZIP archives waiting in the landing listing, with their sizes."""
    return archives.list_archives(_listing(spark, tables), prefix)


def extract_to(listing: DataFrame, out: str, members: str = "*.csv",
               encoding: str = "utf-8") -> tuple[DataFrame, DataFrame]:
    """Expand the archives of a listing once into ``out``; return the lines of
    good members and the per-archive report, both read from what was written."""
    spark = listing.sparkSession
    archives.expand_archives(listing, members, encoding).write.parquet(f"{out}/expanded")
    expanded = spark.read.parquet(f"{out}/expanded")
    archives.archive_lines(expanded).write.parquet(f"{out}/lines")
    archives.ingest_report(expanded).write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/lines"), spark.read.parquet(f"{out}/report")


def extract_archive_lines(spark: SparkSession, tables: str, members: str = "*.csv",
                          encoding: str = "utf-8") -> DataFrame:
    """Every line of every matching member of every archive that opens; bad
    members and archives give no lines and do not stop the others."""
    lines, _ = extract_to(_listing(spark, tables), job_folder(spark, "extract_archive_lines"),
                          members, encoding)
    return lines


def archive_ingest_report(spark: SparkSession, tables: str, members: str = "*.csv",
                          encoding: str = "utf-8") -> DataFrame:
    """Per archive: matching members, failed members, lines, status, message."""
    _, report = extract_to(_listing(spark, tables), job_folder(spark, "archive_ingest_report"),
                           members, encoding)
    return report


def ingest_archives(listing: DataFrame, target: str, members: str = "*.csv",
                    encoding: str = "utf-8") -> DataFrame:
    """Load the archives of a listing that ``target`` has not loaded yet.

    ``target`` keeps a flights table partitioned by load run and year, the
    per-archive reports, the reject counts and a ledger of loaded archives.
    A run writes everything into its own ``run=<id>`` folders and commits by
    appending the archives it could open to the ledger last; readers
    (:func:`loaded_flights`) only see committed runs. Archives already in the
    ledger are skipped, so running again adds nothing, one that could not be
    opened is tried again until a repaired file lies at its path, and a run that stopped
    before committing is simply redone. Returns the flights added by this run.
    """
    spark = listing.sparkSession
    ledger = read_parquet_or_none(spark, f"{target}/ledger")
    new = listing
    if ledger is not None:
        new = listing.join(ledger.select(F.col("archive").alias("path")), "path", "left_anti")
    if new.isEmpty():
        return spark.createDataFrame([], FLIGHTS_SCHEMA)
    work = job_folder(spark, "archive_ingest_run")
    run = work.rsplit("/", 1)[-1]
    lines, report = extract_to(new, work, members, encoding)
    flights, _ = write_flights(lines, f"{work}/load")
    flights.withColumn("year", F.year("flight_date")) \
        .write.partitionBy("year").parquet(f"{target}/flights/run={run}")
    report.write.parquet(f"{target}/reports/run={run}")
    spark.read.schema("reason string, lines bigint").parquet(f"{work}/load/rejects") \
        .write.parquet(f"{target}/rejects/run={run}")
    opened = report.where("status = 'OK' OR members > 0")
    opened.select("archive", F.lit(run).alias("run")) \
        .write.mode("append").parquet(f"{target}/ledger")
    return spark.read.schema(f"{FLIGHTS_SCHEMA}, year int") \
        .parquet(f"{target}/flights/run={run}").select(*FLIGHTS_SCHEMA_COLUMNS)


def loaded_flights(spark: SparkSession, target: str) -> DataFrame:
    """All flights of committed ingest runs in ``target``."""
    ledger = read_parquet_or_none(spark, f"{target}/ledger")
    if ledger is None:
        return spark.createDataFrame([], FLIGHTS_SCHEMA)
    runs = ledger.select("run").distinct()
    flights = spark.read.parquet(f"{target}/flights")
    return flights.join(runs, "run", "left_semi").select(*FLIGHTS_SCHEMA_COLUMNS)


def archive_to_flights(spark: SparkSession, tables: str) -> DataFrame:
    """New archives of the landing listing to a cleaned flights table."""
    return ingest_archives(_listing(spark, tables), job_folder(spark, "archive_to_flights"))


# DuckDB SQL for the archive listing over a view ``ontime_archives``.
LIST_ARCHIVES_SQL = """
SELECT path, length FROM ontime_archives WHERE suffix(path, '.zip') AND length > 0"""
