import datetime

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import brute
from datasets import tables
from flightdeck.functions.messages import encode_flight
from flightdeck.plans import messages, saved
from flightdeck.sources.lines import FLIGHT_COLUMNS, flights_from_lines
from flightdeck.sources.saved import parse_counts
from flightdeck.sources.topics import decode_flights


def test_saved_counts_parse_and_rank_numerically(spark):
    # Saved result lines made up for the test, junk keys included.
    rows = [("f1", "GDE\t6000"), ("f1", "AAA\t900"), ("f2", "\t12"), ("f2", " QK\t7"),
            ("f2", "Origin\t3"), ("f3", "BBB\tabc"), ("f3", "no tab here"), ("f3", "CCC\t0900")]
    df = parse_counts(spark.createDataFrame(rows, "file string, line string"))
    got = {(r.key, r.flights) for r in df.collect()}
    assert got == {("GDE", 6000), ("AAA", 900), ("", 12), (" QK", 7), ("Origin", 3),
                   ("BBB", None), ("no tab here", None), ("CCC", 900)}


def test_top_airports_from_saved_matches_brute_force(spark):
    lines = pq.read_table(f"{tables('sf0.01')}/saved_counts.parquet").column("line").to_pylist()
    valid = {}
    for line in lines:
        key, _, value = line.partition("\t")
        if brute.is_code(key) and "\t" in line and value.isdigit() and value.isascii():
            valid[key] = int(value)
    expected = sorted(valid.items(), key=lambda kv: (-kv[1], [-ord(c) for c in kv[0]]))[:10]
    got = saved.top_airports_from_saved(spark, tables("sf0.01")).orderBy("rank").collect()
    assert [(r.airport, r.flights) for r in got] == expected
    assert [r.rank for r in got] == list(range(1, 11))


def test_messages_round_trip(spark):
    flights = flights_from_lines(spark.read.parquet(f"{tables('odd')}/ontime_lines.parquet"))
    records = flights.select(
        F.lit("ontime_flights").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(None).cast("binary").alias("key"), F.encode(encode_flight(), "UTF-8").alias("value"))
    back = decode_flights(records).select(*FLIGHT_COLUMNS)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, flights.collect()), key=repr)


def test_decode_keeps_positions_and_drops_bad_messages(spark):
    # Flight messages made up for the test, some of them malformed.
    values = ["AAA BBB 2008-03-04 C1 10 0600  -2.00 -5.00",      # empty dep_time
              "AAA BBB 2008-03-04 C1 10 0600 0558 abc NaN",
              "AAA BBB 2008-03-04 C1 10 0600 0558 1.00",          # eight fields
              "AAAA BBB 2008-03-04 C1 10 0600 0558 1.00 2.00",
              "AAA BBB 2008-02-30 C1 10 0600 0558 1.00 2.00"]
    records = spark.createDataFrame(
        [("ontime_flights", 0, i, datetime.datetime(2008, 1, 1), None, v.encode())
         for i, v in enumerate(values)],
        "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    got = decode_flights(records).orderBy("offset").collect()
    assert [(r.offset, r.dep_time, r.dep_delay, r.arr_delay) for r in got] == [
        (0, None, -2.0, -5.0), (1, "0558", None, None)]


def test_decode_matches_brute_force(spark):
    t = pq.read_table(f"{tables('sf0.01')}/feed_records.parquet").to_pylist()
    expected = 0
    for r in t:
        if r["topic"] != "ontime_flights":
            continue
        parts = r["value"].decode().split(" ")
        if len(parts) == 9 and brute.is_code(parts[0]) and brute.is_code(parts[1]) and brute.to_date(parts[2]):
            expected += 1
    assert messages.decode_flight_messages(spark, tables("sf0.01")).count() == expected


def test_read_topic_from_a_folder_in_batch_and_stream(spark, scratch):
    from flightdeck.sources.topics import RECORD_SCHEMA, read_topic
    from flightdeck.streaming import jobs

    # Flight messages made up for the test.
    rows = [("ontime_flights", 0, i, datetime.datetime(2008, 1, 1), None,
             f"AAA BBB 2008-03-0{i + 1} C1 1{i} 0600 0600 1.00 2.00".encode()) for i in range(3)]
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(f"{scratch}/topic")
    batch = read_topic(spark, "parquet", {}, stream=False, path=f"{scratch}/topic")
    assert decode_flights(batch).count() == 3
    stream = read_topic(spark, "parquet", {"maxFilesPerTrigger": "1"}, path=f"{scratch}/topic")
    assert stream.isStreaming
    jobs.finish(jobs.token_counts_stream(stream, f"{scratch}/counts", f"{scratch}/ck"))
    from flightdeck.sinks import changes

    counts = {r.token: r["count"] for r in changes.outputs(spark, f"{scratch}/counts").collect()}
    assert counts["AAA"] == 3 and counts["0600"] == 6
