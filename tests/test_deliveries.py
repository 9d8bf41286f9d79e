"""Repeated deliveries of archives against a plain reading of the rules."""

import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import brute
from datasets import tables
from flightdeck.plans import deliveries
from flightdeck.sources.archives import _expand
from flightdeck.streaming import jobs


def loaded(scale):
    """Per archive its deliveries in order, each as (run_id, {member: flights, or None if unreadable})."""
    found = {}
    for row in pq.read_table(f"{tables(scale)}/archive_deliveries.parquet").to_pylist():
        if not row["path"].endswith(".zip") or not row["length"]:
            continue
        lines, failed = {}, set()
        for part in _expand(row["path"], row["content"], "*.csv", "utf-8"):
            if part["kind"] == "line":
                lines.setdefault(part["member"], []).append(part["line"])
            elif part["kind"] == "member":
                lines.setdefault(part["member"], [])
                failed |= {part["member"]} if part["failed"] else set()
        members = {name: None if name in failed else brute.flights(text) for name, text in lines.items()}
        found.setdefault(row["path"], []).append((row["found_at"], row["run_id"], members))
    return {path: [d[1:] for d in sorted(ds, key=lambda d: d[:2])] for path, ds in found.items()}


def changes_by_definition(scale):
    rows, final = [], Counter()
    for path, runs in loaded(scale).items():
        current, before = {}, Counter()
        for run_id, members in runs:
            current |= {name: flights for name, flights in members.items() if flights is not None}
            after = Counter(tuple(f) for flights in current.values() for f in flights)
            rows.append((run_id, path, (after - before).total(), (before - after).total(), after.total()))
            before = after
        final += before
    return sorted(rows), final


def test_each_delivery_adds_and_withdraws(spark):
    rows, final = changes_by_definition("sf0.001")
    found = deliveries.delivery_changes(spark, tables("sf0.001")).collect()
    assert sorted((r.run_id, r.archive, r.added, r.withdrawn, r.flights) for r in found) == rows
    assert any(r.withdrawn for r in found) and any(not r.added for r in found)
    assert Counter(map(tuple, deliveries.stream_deliveries_to_flights(spark, tables("sf0.001")).collect())) == final


@pytest.mark.parametrize("seed", [1, 2])
def test_order_and_repeats_of_deliveries_make_no_difference(spark, scratch, seed):
    _, final = changes_by_definition("sf0.001")
    table = pq.read_table(f"{tables('sf0.001')}/archive_deliveries.parquet")
    order = [*range(table.num_rows), 0, 1]
    random.Random(seed).shuffle(order)
    third = -(-len(order) // 3)
    os.makedirs(f"{scratch}/in")

    def take_up(parts):
        for part in parts:
            pq.write_table(table.take(order[part * third : (part + 1) * third]), f"{scratch}/in/part-{part}.parquet")
        schema = spark.read.parquet(f"{scratch}/in").schema
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
        jobs.finish(deliveries.deliveries_stream(stream, f"{scratch}/table", f"{scratch}/ck"))

    take_up([0, 1])
    take_up([2])  # goes on from the checkpoint
    assert Counter(map(tuple, deliveries.current_flights(spark, f"{scratch}/table").drop("year").collect())) == final


def test_recording_runs_again_adds_nothing(spark, scratch):
    rows = spark.read.parquet(f"{tables('sf0.001')}/archive_deliveries.parquet")
    first = deliveries.record_runs(rows.where("run_mode = 'batch'"), f"{scratch}/history").count()
    whole = deliveries.record_runs(rows, f"{scratch}/history").collect()
    assert deliveries.record_runs(rows, f"{scratch}/history").collect() == whole
    assert 0 < first < len(whole) == rows.where("path LIKE '%.zip' AND length > 0").count()
    assert whole == sorted(whole, key=lambda r: (-r.found_at.timestamp(), -r.run_id, r.archive))
    assert {r.status for r in whole} == {"OK", "ERROR"}
