"""Saved text results of earlier jobs: 'KEY<TAB>VALUE' lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.functions.values import is_airport_code

DIGITS = r"^[0-9]+\z"


def read_text_results(spark: SparkSession, path: str) -> DataFrame:
    """Saved result files as rows of (file, line)."""
    return spark.read.text(path).select(F.input_file_name().alias("file"), F.col("value").alias("line"))


def parse_counts(saved: DataFrame, value_name: str = "flights") -> DataFrame:
    """Split saved lines at the first tab: file, key (text before the tab, kept
    exactly; the whole line when there is no tab) and the value after it as a
    bigint when it is all decimal digits, else null. No row is dropped."""
    line = F.col("line")
    tab = F.instr(line, "\t")
    after = F.when(tab > 0, F.substring(line, tab + 1, F.length(line)))
    value = F.when(after.rlike(DIGITS), after.try_cast("bigint"))
    return saved.select(
        "file",
        F.substring_index(line, "\t", 1).alias("key"),
        value.alias(value_name),
    )


def airport_counts(parsed: DataFrame) -> DataFrame:
    """Saved counts whose key is an airport code and whose count is present,
    one row per distinct (airport, flights)."""
    return (
        parsed.where(is_airport_code(F.col("key")) & F.col("flights").isNotNull())
        .select(F.col("key").alias("airport"), "flights")
        .distinct()
    )


def parse_results(saved: DataFrame, names: list[str], number: str | None = None,
                  number_type: str = "double") -> DataFrame:
    """Saved result lines ('KEY FIELDS<TAB>VALUE', fields separated by any
    whitespace) as named columns; ``number`` names the column to convert,
    null when it does not parse. Lines with another field count are dropped."""
    parts = F.split(F.trim(F.col("line")), r"\s+")
    cols = []
    for i, name in enumerate(names):
        raw = F.get(parts, i)
        cols.append((raw.try_cast(number_type) if name == number else raw).alias(name))
    return saved.where(F.size(parts) == len(names)).select(*cols)
