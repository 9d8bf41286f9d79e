"""Streams that stop between storing a batch and finishing it, and tables in several files."""

import datetime
import os

import pyarrow.parquet as pq
import pytest

from datasets import tables
from flightdeck.sinks import changes
from flightdeck.sources.topics import RECORD_SCHEMA
from flightdeck.streaming import jobs, queries

JOBS = {
    "airports": ([], lambda r, t, c: jobs.top_airports_stream(r, t, c)),
    "carriers": ([], lambda r, t, c: jobs.top_carriers_stream(r, t, c)),
    "per_origin": ([], lambda r, t, c: jobs.top_per_origin_stream(r, "carrier", t, c)),
    "routes": (["airport", "airport_to"], lambda r, t, c: jobs.route_arrival_stream(r, t, c)),
    "best": (jobs.BEST_KEY, lambda r, t, c: jobs.best_flights_stream(r, t, c)),
}


def topic(folder, parts):
    os.makedirs(folder)
    t = pq.read_table(f"{tables('sf0.001')}/feed_records.parquet")
    step = -(-t.num_rows // 3)
    for i in parts:
        pq.write_table(t.slice(i * step, step), f"{folder}/part-{i}.parquet")
    return lambda more: [pq.write_table(t.slice(i * step, step), f"{folder}/part-{i}.parquet") for i in more]


def stream(spark, folder):
    return spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def rows(spark, path, keys):
    found = changes.latest(spark, path, keys).collect()
    return sorted([[round(v, 9) if isinstance(v, float) else v for v in row] for row in found], key=repr)


@pytest.mark.parametrize("name", JOBS)
def test_stop_after_the_write(spark, scratch, monkeypatch, name):
    keys, job = JOBS[name]
    topic(f"{scratch}/whole", [0, 1, 2])
    jobs.finish(job(stream(spark, f"{scratch}/whole"), f"{scratch}/expected", f"{scratch}/ck0"))

    add = topic(f"{scratch}/topic", [0, 1])
    append = changes.append
    done = []

    def fail_after(*args, **options):
        done.append(append(*args, **options))
        if len(done) == 2:
            raise RuntimeError("stopped right after the write")

    monkeypatch.setattr(changes, "append", fail_after)
    with pytest.raises(Exception, match="stopped right after"):
        jobs.finish(job(stream(spark, f"{scratch}/topic"), f"{scratch}/table", f"{scratch}/ck"))
    monkeypatch.setattr(changes, "append", append)
    add([2])
    jobs.finish(job(stream(spark, f"{scratch}/topic"), f"{scratch}/table", f"{scratch}/ck"))
    assert rows(spark, f"{scratch}/table", keys) == rows(spark, f"{scratch}/expected", keys)


def test_a_new_checkpoint_loses_nothing(spark, scratch):
    keys = ["airport", "airport_to"]
    for i in (0, 1):
        # Result messages made up for the test.
        record = ("route_arrival", 0, i, None, None, f"AAA B0{i} 1.5".encode())
        spark.createDataFrame([record], RECORD_SCHEMA).write.parquet(f"{scratch}/topic{i}")
        jobs.finish(jobs.latest_store_stream(
            stream(spark, f"{scratch}/topic{i}"), "route_arrival", [*keys, "arr_delay"], "arr_delay", keys,
            f"{scratch}/table", f"{scratch}/ck{i}"))
    stored = changes.latest(spark, f"{scratch}/table", keys, jobs.MESSAGE_ORDER)
    assert sorted(r.airport_to for r in stored.collect()) == ["B00", "B01"]


def test_table_of_several_files(spark, scratch):
    source = spark.read.parquet(f"{tables('sf0.001')}/feed_records.parquet")
    source.repartition(3).write.parquet(f"{scratch}/tables/feed_records.parquet")
    got = queries.stream_top_airports(spark, f"{scratch}/tables").collect()
    assert got and sorted(got) == sorted(queries.stream_top_airports(spark, tables("sf0.001")).collect())


@pytest.mark.parametrize(("size", "batches"), [(queries.BATCH_SIZE, 1), (1, 3)])
def test_batches_follow_the_size_of_files_not_their_number(spark, scratch, monkeypatch, size, batches):
    monkeypatch.setattr(queries, "BATCH_SIZE", size)
    monkeypatch.setattr(queries, "job_folder", lambda spark, job: f"{scratch}/{job}")
    for i in range(3):
        # Flight messages made up for the test.
        record = ("ontime_flights", 0, i, None, None, f"AAA B0{i} 2008-01-02 C1 {i} 0600 0600 1.00 4.00".encode())
        spark.createDataFrame([record], RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/tables/feed_records.parquet")
    got = queries.stream_top_airports(spark, f"{scratch}/tables").collect()
    assert [(r.airport, r.flights) for r in got] == [("AAA", 3), ("B02", 1), ("B01", 1), ("B00", 1)]
    (writer,) = os.listdir(f"{scratch}/stream_top_airports/table/whole=true")
    assert len(os.listdir(f"{scratch}/stream_top_airports/table/whole=true/{writer}")) == batches


def test_landing_stream_and_invalid_text(spark, scratch):
    os.makedirs(f"{scratch}/landing")
    with open(f"{scratch}/landing/a.zip", "wb") as f:
        f.write(b"no archive")
    jobs.finish(jobs.archive_ingest_stream(
        jobs.landing_stream(spark, f"{scratch}/landing"), f"{scratch}/out", f"{scratch}/ck"))
    assert changes.outputs(spark, f"{scratch}/out/reports").first().status == "ERROR"

    # One message is no valid UTF-8; made up for the test.
    records = [("t", 0, 0, None, None, b"\xff x"), ("t", 0, 1, None, None, b"y")]
    spark.createDataFrame(records, RECORD_SCHEMA).write.parquet(f"{scratch}/topic")
    jobs.finish(jobs.token_counts_stream(stream(spark, f"{scratch}/topic"), f"{scratch}/counts", f"{scratch}/ck2"))
    counts = changes.outputs(spark, f"{scratch}/counts")
    assert sorted(r.token for r in counts.collect()) == ["x", "y", "�"]


def test_a_snapshot_is_served_when_its_end_has_come(spark, scratch):
    """Result messages made up for the test: one snapshot in two parts, the second with its end."""
    names, at = ["airport", "carrier", "dep_delay"], datetime.datetime(2008, 1, 1)
    parts = [[b"AAA C1 1.5"], [b"BBB C2 2.5", b"end-of-snapshot 2"]]
    for i, part in enumerate(parts):
        rows = [("t", 0, 10 * i + j, at, None, value) for j, value in enumerate(part)]
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        jobs.finish(jobs.snapshot_store_stream(stream(spark, f"{scratch}/topic"), "t", names, f"{scratch}/table", f"{scratch}/ck"))
        served = changes.latest(spark, f"{scratch}/table", [])
        assert (served.count() if served is not None else 0) == 2 * i
