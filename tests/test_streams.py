import pyarrow.parquet as pq

from datasets import tables
from flightdeck.operators import delays
from flightdeck.sinks import changes
from flightdeck.sources.topics import RECORD_SCHEMA, decode_flights
from flightdeck.streaming import jobs


def split_topic(scale, folder, parts=3):
    """Copy the topic records into several files, one micro-batch each."""
    t = pq.read_table(f"{tables(scale)}/feed_records.parquet")
    step = (t.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), f"{folder}/part-{i}.parquet")
    return t


def topic_stream(spark, folder):
    return (spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", 1)
            .parquet(folder))


def test_stream_equals_batch_and_survives_restart(spark, scratch):
    src = f"{scratch}/topic"
    import os
    os.makedirs(src)
    t = pq.read_table(f"{tables('sf0.01')}/feed_records.parquet")
    half = t.num_rows // 2
    pq.write_table(t.slice(0, half // 2), f"{src}/part-0.parquet")
    pq.write_table(t.slice(half // 2, half - half // 2), f"{src}/part-1.parquet")
    target, ck = f"{scratch}/table", f"{scratch}/ck"
    jobs.finish(jobs.top_per_origin_stream(topic_stream(spark, src), "carrier", target, ck))
    assert len(os.listdir(f"{target}/whole=true")) == 1
    # Restart from the checkpoint after more data arrived.
    pq.write_table(t.slice(half, t.num_rows - half), f"{src}/part-2.parquet")
    jobs.finish(jobs.top_per_origin_stream(topic_stream(spark, src), "carrier", target, ck))
    stored = changes.latest(spark, target, [])
    batch = delays.lowest_means_per_airport(
        delays.origin_carrier_departure_delay(
            decode_flights(spark.read.parquet(f"{tables('sf0.01')}/feed_records.parquet")),
            rounded=False), "carrier", "dep_delay")
    got = {(r.airport, r.carrier): (r.rank, r.dep_delay) for r in stored.collect()}
    want = {(r.airport, r.carrier): (r.rank, r.dep_delay) for r in batch.collect()}
    assert got.keys() == want.keys()
    for key in want:
        assert got[key][0] == want[key][0]
        assert abs(got[key][1] - want[key][1]) < 1e-9


def test_best_flights_stream_replay_changes_nothing(spark, scratch):
    src = f"{scratch}/topic"
    import os
    os.makedirs(src)
    t = split_topic("sf0.01", src, 3)
    # The same records delivered again in a later file.
    pq.write_table(t.slice(0, 500), f"{src}/part-9.parquet")
    target = f"{scratch}/best"
    jobs.finish(jobs.best_flights_stream(topic_stream(spark, src), target, f"{scratch}/ck"))
    stored = {tuple(r) for r in changes.latest(spark, target, jobs.BEST_KEY).collect()}
    from flightdeck.operators.best import best_flights

    batch = best_flights(decode_flights(spark.read.parquet(f"{tables('sf0.01')}/feed_records.parquet")))
    assert stored == {tuple(r) for r in batch.collect()}


def test_snapshot_store_keeps_only_newest_snapshot(spark, scratch):
    import datetime
    import os

    os.makedirs(f"{scratch}/topic")
    t1, t2 = datetime.datetime(2008, 1, 1), datetime.datetime(2008, 1, 2)

    # Result messages made up for the test, one with a non-numeric mean.
    def rec(off, ts, value):
        return ("carrier_departure_top", 0, off, ts, None, value.encode())
    files = [
        [rec(0, t1, "AAA C1 1.5"), rec(1, t1, "AAA C2 2.5")],
        [rec(2, t2, "AAA C1 0.5"), rec(3, t2, "AAA C3 x")],      # second row is not a number
        [rec(4, t2, "BBB C9 3.0")],                              # same snapshot, next batch
        [rec(0, t1, "AAA C1 1.5")],                              # an older snapshot replayed
    ]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(f"{scratch}/topic/f{i}")
    stream = (spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(f"{scratch}/topic"))
    target = f"{scratch}/table"
    jobs.finish(jobs.snapshot_store_stream(stream, "carrier_departure_top",
                                           ["airport", "carrier", "dep_delay"], target, f"{scratch}/ck"))
    # The newest snapshot may still go on, so the one before it is served until the run ends.
    assert {r.dep_delay for r in changes.latest(spark, target, []).collect()} == {1.5, 2.5}
    jobs.serve_waiting(spark, target, ["airport", "carrier", "dep_delay"])
    got = {(r.airport, r.carrier, r.dep_delay)
           for r in changes.latest(spark, target, []).collect()}
    assert got == {("AAA", "C1", 0.5), ("BBB", "C9", 3.0)}


def test_token_counts_sum_to_whole_table(spark, scratch):
    import os
    from collections import Counter

    os.makedirs(f"{scratch}/topic")
    t = split_topic("sf0.001", f"{scratch}/topic", 3)
    out = f"{scratch}/counts"
    jobs.finish(jobs.token_counts_stream(topic_stream(spark, f"{scratch}/topic"), out,
                                         f"{scratch}/ck"))
    counts = changes.outputs(spark, out)
    got = Counter()
    for r in counts.collect():
        got[r.token] += r["count"]
    want = Counter(tok for v in t.column("value").to_pylist() for tok in v.decode().split(" "))
    assert got == want
    assert counts.select("batch_id").distinct().count() == 3


def test_carrier_pushed_out_of_top_k_leaves_the_table(spark, scratch):
    import datetime
    import os

    os.makedirs(f"{scratch}/topic")
    ts = datetime.datetime(2008, 1, 1)

    def rec(off, carrier, dep):
        # Invented flight messages: origin, dest, date, carrier, number, times, delays.
        value = f"AAA BBB 2008-01-01 {carrier} 1 0600 0600 {dep} 0.00"
        return ("ontime_flights", 0, off, ts, None, value.encode())

    batches = [[rec(0, "C1", "1.00"), rec(1, "C2", "5.00")],
               [rec(2, "C3", "-3.00")]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(f"{scratch}/topic/f{i}")
    stream = (spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(f"{scratch}/topic"))
    target = f"{scratch}/table"
    jobs.finish(jobs.top_per_origin_stream(stream, "carrier", target, f"{scratch}/ck", k=2))
    assert {(r.carrier, r.rank) for r in changes.latest(spark, target, []).collect()} == {("C3", 1), ("C1", 2)}


def test_live_reports_go_on_after_a_stop_and_outlast_empty_results(spark, scratch):
    import datetime
    import os

    from flightdeck.streaming.queries import report_live

    # Invented flight messages: origin, dest, date, carrier, number, times, delays.
    def deliver(part, *values):
        rows = [("ontime_flights", 0, 10 * part + i, datetime.datetime(2008, 1, 1), None, v.encode()) for i, v in enumerate(values)]
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(f"{scratch}/topic/f{part}")

    def report():
        stream = (spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", "true").parquet(f"{scratch}/topic"))
        return {tuple(r) for r in report_live(stream, f"{scratch}/out").collect()}

    os.makedirs(f"{scratch}/topic")
    deliver(0, "not a flight")
    assert report() == set()
    deliver(1, "AAA BBB 2008-01-02 C1 7 0600 0600 1.00 4.00")
    first = report()
    assert first == {
        ("airports", "", "AAA", 1.0, 2), ("airports", "", "BBB", 1.0, 1), ("destinations", "AAA", "BBB", 1.0, 1),
        ("routes", "", "AAA -> BBB", 4.0, None),
        ("flights", "", "AAA -> BBB on 2008-01-02: Flight: C1 7 at 06:00", 4.0, None)}
    deliver(2, "AAA BBB 2008-01-02 C1 8 0700 0700 2.00 -1.00")
    assert {r[2:4] for r in report()} == {
        ("AAA", 2.0), ("BBB", 2.0), ("BBB", 1.5), ("AAA -> BBB", 1.5), ("AAA -> BBB on 2008-01-02: Flight: C1 8 at 07:00", -1.0)}
    lines = [r.line for r in changes.latest(spark, f"{scratch}/out/reports/destinations", []).orderBy("heading", "position").collect()]
    assert lines == ["--- AAA ---", "(BBB: 1.5)"]
    changes.replace(changes.latest(spark, f"{scratch}/out/tables/routes", []).limit(0), f"{scratch}/empty")
    jobs.rewrite_report(spark, f"{scratch}/empty", [], "routes", f"{scratch}/out/reports/routes", "job", 9)
    assert changes.latest(spark, f"{scratch}/out/reports/routes", []).first().line == "AAA -> BBB: 1.5"
