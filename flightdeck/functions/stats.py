"""Aggregate expressions for delay means.

A mean is rounded once, from an exact sum: delays are added up in whole millionths
of a minute and the ratio is rounded with integer arithmetic. A mean rounded this way
never depends on the order in which partial sums were added, and a rounded zero is
always positive zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_COLUMN = "_sum_millionths"
COUNT_COLUMN = "_count"


def millionths(value: Column) -> Column:
    """A delay in whole millionths of a minute; finer digits are rounded off."""
    return F.round(value * 1_000_000).cast("decimal(20,0)")


def mean_parts(metric: str) -> list[Column]:
    """Aggregates a rounded mean is made from: the sum of the metric in
    millionths and the count of its non-null values."""
    return [
        F.sum(millionths(F.col(metric))).alias(SUM_COLUMN),
        F.count(F.col(metric)).alias(COUNT_COLUMN),
    ]


def rounded_mean() -> Column:
    """The mean of :func:`mean_parts` rounded to two decimals, halves away from
    zero: sign(s) * floor((2|s| + u) / 2u) hundredths, where u is the count
    times the millionths in a hundredth."""
    s, u = SUM_COLUMN, f"(10000 * {COUNT_COLUMN})"
    magnitude = f"((2 * abs({s}) + {u}) div (2 * {u}))"
    return F.expr(f"(CASE WHEN {s} < 0 THEN -{magnitude} ELSE {magnitude} END) / 100.0D")
