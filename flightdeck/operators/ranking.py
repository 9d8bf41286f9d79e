"""Ordering, top-k and ranks.

Every order here is total: the value first, then the key, so results never
depend on arrival order. A global top-k plans as ``TakeOrderedAndProject``
(a bounded heap per task, then one merge of k rows per task); a per-group
top-k plans as ``WindowGroupLimit`` below the window, so only k rows per
group and task reach the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column]


def top_k(df: DataFrame, order: Order, k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order`` with a 1-based rank column."""
    first = df.orderBy(*order).limit(k)
    # At most k rows are left, so numbering them in one task is cheap.
    return first.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Order, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group in ``order``, with a 1-based rank."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def rank_small(df: DataFrame, order: Order, rank_col: str = "rank") -> DataFrame:
    """Number every row of a small table in ``order``, ties getting distinct ranks.

    Use only on tables of bounded size, such as one row per airport or per
    distinct count: the numbering runs in one task.
    """
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
