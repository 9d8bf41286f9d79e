"""Jobs over saved popularity counts ('AIRPORT<TAB>COUNT' text results)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.operators.ranking import rank_small, top_k
from flightdeck.operators.traffic import popularity_order
from flightdeck.sinks import changes
from flightdeck.sources.saved import airport_counts, parse_counts
from flightdeck.workspace import job_folder, read_table


def read_saved_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Saved count lines as file, key, flights."""
    return parse_counts(read_table(spark, tables, "saved_counts"))


def top_airports_from_saved(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The k busiest airports of the saved counts, counts compared as numbers."""
    counts = airport_counts(read_saved_counts(spark, tables))
    return top_k(counts, popularity_order(), k).select(
        F.col("rank").cast("int"), "airport", "flights"
    )


def rank_saved_airports(spark: SparkSession, tables: str) -> DataFrame:
    """Every valid airport of the saved counts ranked, also written as
    'count airport' text lines for the distribution check."""
    counts = airport_counts(read_saved_counts(spark, tables))
    ranked = rank_small(counts, popularity_order()).select(
        F.col("rank").cast("int"), "flights", "airport"
    )
    out = job_folder(spark, "rank_saved_airports")
    ranked.write.parquet(f"{out}/table")
    table = spark.read.parquet(f"{out}/table")
    table.orderBy("rank").select(
        F.concat_ws(" ", F.col("flights").cast("string"), "airport").alias("value")
    ).coalesce(1).write.text(f"{out}/text")
    return table


def load_saved_counts_table(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the valid saved counts into a keyed serving table (key airport)
    and return the stored rows."""
    counts = airport_counts(read_saved_counts(spark, tables))
    one_per_key = counts.groupBy("airport").agg(F.max("flights").alias("flights"))
    table = job_folder(spark, "saved_counts_table")
    changes.upsert(one_per_key, table, ["airport"])
    return changes.latest(spark, table, ["airport"])


# -- DuckDB SQL stating what the jobs return, over a view ``saved_counts`` -----

READ_SAVED_COUNTS_SQL = """
SELECT file,
       CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1)
            ELSE line END AS key,
       CASE WHEN strpos(line, chr(9)) > 0
                 AND regexp_full_match(substr(line, strpos(line, chr(9)) + 1), '[0-9]+')
            THEN TRY_CAST(substr(line, strpos(line, chr(9)) + 1) AS BIGINT) END AS flights
FROM saved_counts"""

_VALID_SAVED = f"""SELECT DISTINCT key AS airport, flights FROM ({READ_SAVED_COUNTS_SQL})
WHERE regexp_full_match(key, '[A-Z0-9]{{3}}') AND flights IS NOT NULL"""

TOP_AIRPORTS_FROM_SAVED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY flights DESC, airport DESC) AS INT) AS rank, airport, flights
FROM ({_VALID_SAVED}) ORDER BY flights DESC, airport DESC LIMIT 10"""

RANK_SAVED_AIRPORTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY flights DESC, airport DESC) AS INT) AS rank, flights, airport
FROM ({_VALID_SAVED})"""

LOAD_SAVED_COUNTS_TABLE_SQL = f"""
SELECT airport, max(flights) AS flights FROM ({_VALID_SAVED}) GROUP BY airport"""
