"""Watch lists: keep only rows whose key is on a list given by the user."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Watch lists up to this many keys are broadcast to every task; longer lists
# are joined with a shuffle like any other table.
BROADCAST_KEYS = 100_000


def watch_frame(spark: SparkSession, values: Sequence, columns: Sequence[str],
                types: Sequence[str] | None = None) -> DataFrame:
    """A watch list as a DataFrame with the given columns (strings by default)."""
    types = list(types or ["string"] * len(columns))
    rows = [tuple(v) if isinstance(v, (tuple, list)) else (v,) for v in values]
    return spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(columns, types)))


def filter_keys(df: DataFrame, values: Sequence | None, columns: Sequence[str],
                types: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``df`` whose ``columns`` match an entry of ``values``; all rows
    when ``values`` is None. A semi-join, so ``df`` keeps its own columns and
    a row matches at most once; the list is broadcast only while its length
    is below ``BROADCAST_KEYS``."""
    if values is None:
        return df
    keys = watch_frame(df.sparkSession, values, columns, types).distinct()
    if len(values) <= BROADCAST_KEYS:
        keys = F.broadcast(keys)
    return df.join(keys, list(columns), "left_semi")
