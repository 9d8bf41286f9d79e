"""Trips kept current while lines and requests arrive in any order."""

import glob
import os

import pyarrow as pa
import pyarrow.parquet as pq

from datasets import tables
from flightdeck.plans.questions import best_stopover_answers, trip_request_answers
from flightdeck.sinks import changes
from flightdeck.streaming import jobs, trips


def test_answers_do_not_depend_on_the_order_of_arrival(spark, scratch):
    folder = tables("sf0.001")
    names = ["ontime_lines", "trip_requests"]
    sources = {name: f"{scratch}/{name}" for name in names}
    parts = {}
    for name, source in sources.items():
        os.makedirs(source)
        rows = pq.read_table(f"{folder}/{name}.parquet")
        half = rows.num_rows // 2
        parts[name] = rows.slice(half), rows.slice(0, half)

    def run():
        streams = [spark.readStream.schema(spark.read.parquet(f"{folder}/{name}.parquet").schema)
                   .option("maxFilesPerTrigger", 1).parquet(sources[name]) for name in names]
        jobs.finish(trips.trip_answers_stream(*streams, f"{scratch}/out"))
        found = changes.latest(spark, f"{scratch}/out/answers", ["request_id"])
        return {} if found is None else {r.request_id: r for r in found.collect()}

    late, early = parts["trip_requests"]
    pq.write_table(late, f"{sources['trip_requests']}/0.parquet")
    assert run() == {}
    pq.write_table(parts["ontime_lines"][0], f"{sources['ontime_lines']}/0.parquet")
    before = run()
    # The rest, and some lines once more, after a stop.
    pq.write_table(pa.concat_tables([parts["ontime_lines"][1], parts["ontime_lines"][0].slice(0, 500)]),
                   f"{sources['ontime_lines']}/1.parquet")
    pq.write_table(early, f"{sources['trip_requests']}/1.parquet")
    after = run()
    assert all(after[i].total_arr_delay <= r.total_arr_delay for i, r in before.items())

    open_via = {r.request_id for r in spark.read.parquet(f"{folder}/trip_requests.parquet").where("via IS NULL").collect()}
    want = {r.request_id: r for r in trip_request_answers(spark, folder).collect()}
    want |= {r.request_id: r for r in best_stopover_answers(spark, folder).drop("stopovers").collect() if r.request_id in open_via}
    assert after == want and want


def test_a_batch_writes_few_files_for_each_month(spark, scratch, monkeypatch):
    monkeypatch.setattr(trips, "MONTH_FILES", 1)
    # Flight lines made up for the test, on routes that lie in many partitions.
    lines = []
    for i in range(60):
        fields = [""] * 40
        for position, value in {0: "2008", 5: f"2008-0{1 + i % 2}-03", 8: "C1", 10: str(i), 11: f"A{i:02d}", 17: f"B{i:02d}", 23: "0700", 36: "1.00"}.items():
            fields[position] = value
        lines.append((",".join(fields),))
    spark.createDataFrame(lines, "line string").write.parquet(f"{scratch}/lines")
    requests = "request_id long, origin string, via string, dest string, start_date date, gap_days int"
    spark.createDataFrame([], requests).write.parquet(f"{scratch}/requests")
    jobs.finish(trips.trip_answers_stream(spark.readStream.schema("line string").parquet(f"{scratch}/lines"),
                                          spark.readStream.schema(requests).parquet(f"{scratch}/requests"), f"{scratch}/out"))
    assert changes.outputs(spark, f"{scratch}/out/legs").count() == 60
    assert len(glob.glob(f"{scratch}/out/legs/**/*.parquet", recursive=True)) == 2
