import os

import pyarrow.parquet as pq

import brute
from datasets import tables
from flightdeck.operators import delays
from flightdeck.operators.watch import filter_keys
from flightdeck.sinks import changes
from flightdeck.sinks.results import write_results
from flightdeck.sinks.topics import Topics
from flightdeck.sources.lines import flights_from_lines, read_flights
from flightdeck.sources.saved import parse_results
from flightdeck.streaming import jobs


def test_filter_keys_single_and_composite(spark):
    df = spark.createDataFrame([("AAA", "BBB", 1), ("AAA", "CCC", 2), ("BBB", "AAA", 3)],
                               "origin string, dest string, n int")
    assert sorted(r.n for r in filter_keys(df, ["AAA"], ["origin"]).collect()) == [1, 2]
    assert [r.n for r in filter_keys(df, [("BBB", "AAA"), ("BBB", "AAA")],
                                     ["origin", "dest"]).collect()] == [3]
    assert filter_keys(df, None, ["origin"]).count() == 3
    assert filter_keys(df, [], ["origin"]).count() == 0


def test_text_export_reads_back(spark, scratch):
    flights = flights_from_lines(spark.read.parquet(f"{tables('odd')}/ontime_lines.parquet"))
    means = delays.origin_carrier_departure_delay(flights)
    write_results(means, f"{scratch}/text", "text", ["airport", "carrier"], "dep_delay")
    lines = spark.read.text(f"{scratch}/text").withColumnRenamed("value", "line")
    assert lines.where(lines.line.contains("-0.00")).count() == 0
    back = parse_results(lines, ["airport", "carrier", "dep_delay"], "dep_delay")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, means.collect()))


def test_read_flights_from_csv_files(spark, scratch):
    lines = pq.read_table(f"{tables('odd')}/ontime_lines.parquet").column("line").to_pylist()
    os.makedirs(f"{scratch}/csv")
    with open(f"{scratch}/csv/part.csv", "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    got = sorted(map(tuple, read_flights(spark, f"{scratch}/csv").collect()), key=repr)
    assert got == sorted(brute.flights(lines), key=repr)


def test_line_stream_publishes_every_kept_line(spark, scratch):
    lines = pq.read_table(f"{tables('sf0.001')}/ontime_lines.parquet").column("line").to_pylist()
    os.makedirs(f"{scratch}/in")
    third = len(lines) // 3
    for i, chunk in enumerate([lines[:third], lines[third:2 * third], lines[2 * third:]]):
        with open(f"{scratch}/in/part-{i}.csv", "w", encoding="utf-8") as f:
            f.write("\n".join(chunk) + "\n")
    out = f"{scratch}/out"
    jobs.finish(jobs.ingest_lines_stream(jobs.line_stream(spark, f"{scratch}/in"), out,
                                         f"{scratch}/ck"))
    published = Topics(f"{out}/topics").published(spark, "ontime_flights")
    assert published.count() == len(brute.flights(lines))
    rejects = changes.outputs(spark, f"{out}/rejects")
    assert sum(r["lines"] for r in rejects.collect()) == sum(brute.rejects(lines).values())
    # Running again from the same checkpoint finds nothing new and publishes nothing.
    jobs.finish(jobs.ingest_lines_stream(jobs.line_stream(spark, f"{scratch}/in"), out,
                                         f"{scratch}/ck"))
    assert Topics(f"{out}/topics").published(spark, "ontime_flights").count() == published.count()


def test_line_stream_holds_no_batch_in_memory(spark, scratch):
    held = []

    class Watched(Topics):
        def publish(self, *args, **kwargs):
            super().publish(*args, **kwargs)
            held.append(set(spark.sparkContext._jsc.getPersistentRDDs()) - before)

    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/part.csv", "w", encoding="utf-8") as f:
        f.write("made up for the test\n")
    before = set(spark.sparkContext._jsc.getPersistentRDDs())
    jobs.finish(jobs.ingest_lines_stream(jobs.line_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ck",
                                         topics=Watched(f"{scratch}/topics")))
    assert held == [set()]
    assert [(r.reason, r.lines, r.batch_id) for r in changes.outputs(spark, f"{scratch}/out/rejects").collect()] == [("malformed", 1, 0)]


def test_report_layouts(spark):
    import datetime

    from flightdeck.sinks.results import report_lines

    top = spark.createDataFrame([(1, "C1", -1.5)], "rank int, carrier string, arr_delay double")
    assert report_lines(top, "top").first().line == "1. C1 -1.50"
    per = spark.createDataFrame([("AAA", "C2", 3.0, 2)],
                                "airport string, carrier string, dep_delay double, rank int")
    assert report_lines(per, "per_origin").first().line == "AAA  2 C2 3.00"
    route = spark.createDataFrame([("AAA", "BBB", 0.255)],
                                  "airport string, airport_to string, arr_delay double")
    assert report_lines(route, "route").first().line == "AAA -> BBB 0.26"
    flight = spark.createDataFrame(
        [("AAA", "BBB", datetime.date(2008, 3, 4), "PM", "C1", "11", "24:00", -9.0)],
        "airport_from string, airport_to string, given_date date, am_or_pm string, "
        "carrier string, flight_num string, departure_time string, arr_delay double")
    assert report_lines(flight, "flight").first().line == "AAA -> BBB 2008-03-04 PM C1 11 24:00 -9.00"


def test_valid_airports_and_route_delay(spark):
    from flightdeck.sources.lines import valid_airports

    df = spark.createDataFrame([("AAA", "BBB"), ("AAAA", "BBB"), ("aaa", "BBB"), (None, "BBB")],
                               "origin string, dest string")
    assert [tuple(r) for r in valid_airports(df).collect()] == [("AAA", "BBB")]
    means = spark.createDataFrame([("AAA", "BBB", 1.0), ("BBB", "AAA", 2.0)],
                                  "airport string, airport_to string, arr_delay double")
    assert [r.arr_delay for r in delays.route_delay(means, "BBB", "AAA").collect()] == [2.0]
    assert delays.route_delay(means, "AAA", "CCC").count() == 0


def test_numbers(spark):
    from pyspark.sql import functions as F

    from flightdeck.functions.values import to_double_or_null

    texts = ["12.50", "-3", ".5", "1e2", " 7 ", "12d", "1f", "NaN", "Infinity", "", "abc", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(to_double_or_null(F.col("t")))
    assert [r[0] for r in rows.collect()] == [12.5, -3.0, 0.5, 100.0, 7.0] + [None] * 7
