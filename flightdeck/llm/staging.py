"""Intermediate tables and grouped work that several corpus jobs share."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.workspace import job_folder


def staged(rows: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps then start from files that every executor can read, whatever was lost
    meanwhile, and nothing before them is computed twice.
    """
    path = job_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def in_blocks(rows: DataFrame, group: str, item: str, weight: Column, most: int) -> DataFrame:
    """Deal groups into blocks of bounded weight so that any two items of a group share one.

    A group that weighs up to ``most`` is one block. A heavier one is cut into parts by
    a hash of ``item``, with a block for each pair of parts. Groups of one item are left
    out. The result has the columns of ``rows`` and the number ``block``.
    """
    parts = rows.groupBy(group).agg(F.ceil(F.sum(weight) / F.lit(most / 2)).alias("parts"), F.count("*").alias("items"))
    parts = parts.where("items > 1").select(group, F.when(F.col("parts") <= 2, 1).otherwise(F.col("parts")).alias("parts"))
    own = F.pmod(F.xxhash64(item), "parts")
    return (
        rows.join(parts, group)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .withColumn("block", F.xxhash64(group, F.least(own, "other"), F.greatest(own, "other")))
        .drop("parts", "other")
    )


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroup sorted batches so that no run of rows with equal ``key`` is cut."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        if held and batch[key].iloc[0] == batch[key].iloc[-1] == held[-1][key].iloc[-1]:
            held.append(batch)
            continue
        batch = pd.concat([*held, batch], ignore_index=True)
        last = batch[key] == batch[key].iloc[-1]
        if not last.all():
            yield batch[~last]
        held = [batch[last]]
    if held:
        yield pd.concat(held, ignore_index=True)
