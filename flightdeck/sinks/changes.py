"""Serving tables and stream outputs as plain Parquet folders that only ever grow.

Every change writes its rows into a new partition, named after the stream and batch that
made it and its time. Readers take what counts now: for a table with a key, the newest row
of each key; for the outputs of a stream, those of the newest attempt at each batch. So a
batch that runs again after a failure changes nothing, nobody waits for anybody, and nothing
is overwritten while somebody reads it.

A change may hold the whole table (``whole``); whatever came before it is then never read
again and may be deleted.
"""

from __future__ import annotations

import re
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.workspace import read_parquet_or_none

#: Partition columns, outermost first. ``change`` is the time in nanoseconds.
PARTITIONS = ["whole", "writer", "batch", "change"]
#: Batches of a stream after which a table with a key is written whole again.
MERGE_EVERY = 100


def append(rows: DataFrame, path: str, writer: str = "job", batch: int | None = None, whole: bool = False,
           partition_by: str | None = None) -> str:
    """Add the rows of one change; returns the new folder. ``batch`` is a stream's batch number,
    ``partition_by`` a column to divide the folder further by."""
    now = time.time_ns()
    folder = f"{path}/whole={str(whole).lower()}/writer={writer}/batch={now if batch is None else batch}/change={now}"
    rows.write.parquet(folder, partitionBy=partition_by)
    return folder


def outputs(spark: SparkSession, path: str) -> DataFrame | None:
    """All rows that were ever added, each batch once; None if there are none."""
    rows = read_parquet_or_none(spark, path)
    if rows is None:
        return None
    made = ["writer", "batch", "change"]
    newest = rows.groupBy("writer", "batch").agg(F.max("change").alias("change"))
    # One row per batch. A shuffle would take all rows of a batch to one task.
    return rows.join(F.broadcast(newest), made, "left_semi").drop(*PARTITIONS)


def latest(spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str] = ("change",)) -> DataFrame | None:
    """The newest row of each key by ``order``; None if nothing was ever added.

    Without ``keys``, the rows of the newest whole change.
    """
    rows = read_parquet_or_none(spark, path)
    if rows is None:
        return None
    # File names tell of whole changes without rows, too.
    whole = [re.search(r"/whole=true/.*/change=(\d+)/", name) for name in rows.inputFiles()]
    start = max((int(found[1]) for found in whole if found), default=None)
    if start is not None:
        rows = rows.where((F.col("change") >= start) if keys else (F.col("change") == start))
    if not keys:
        return rows.drop(*PARTITIONS)
    columns = [c for c in rows.columns if c not in PARTITIONS]
    rest = [c for c in columns if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct(*order, "change")).alias("_newest"))
    return newest.select(*[F.col(c) if c in keys else F.col(f"_newest.{c}").alias(c) for c in columns])


def upsert(rows: DataFrame, path: str, keys: Sequence[str], writer: str = "job", batch: int | None = None,
           order: Sequence[str] = ("change",)) -> None:
    """Add rows that replace those with the same key, one per key.

    A stream also writes the whole table now and then, so that readers find few changes.
    """
    append(rows, path, writer, batch)
    if batch is not None and batch % MERGE_EVERY == MERGE_EVERY - 1:
        append(latest(rows.sparkSession, path, keys, order), path, writer, batch, whole=True)


def replace(rows: DataFrame, path: str, writer: str = "job", batch: int | None = None) -> None:
    """Make ``rows`` the whole table."""
    append(rows, path, writer, batch, whole=True)


def replace_groups(rows: DataFrame, path: str, keys: Sequence[str], groups: DataFrame | None) -> None:
    """Replace all rows of each of the ``groups`` (default: of every group) with ``rows``."""
    stored = latest(rows.sparkSession, path, keys)
    if stored is not None and groups is not None:
        rows = stored.join(groups.distinct(), groups.columns, "left_anti").unionByName(rows)
    replace(rows, path)
