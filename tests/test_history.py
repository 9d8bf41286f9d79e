"""Live jobs that start from loaded flights."""

import os

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from datasets import tables
from flightdeck.sinks import changes
from flightdeck.sources.lines import flights_from_lines
from flightdeck.sources.topics import RECORD_SCHEMA, decode_flights
from flightdeck.streaming import history, jobs

CUTOVER = "2008-01-01"


def feed(spark, folder):
    return spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def test_answers_resume_after_a_stop_and_read_the_past_once(spark, scratch):
    source = f"{scratch}/topic"
    os.makedirs(source)
    records = pq.read_table(f"{tables('sf0.001')}/feed_records.parquet")
    half = records.num_rows // 2
    loaded = flights_from_lines(spark.read.parquet(f"{tables('sf0.001')}/ontime_lines.parquet"))
    pq.write_table(records.slice(0, half), f"{source}/part-0.parquet")
    jobs.finish(history.running_answers_stream(feed(spark, source), loaded, CUTOVER, f"{scratch}/out"))
    pq.write_table(records.slice(half), f"{source}/part-1.parquet")
    # After the stop the loaded flights are not asked again.
    jobs.finish(history.running_answers_stream(feed(spark, source), loaded.where(F.lit(False)), CUTOVER, f"{scratch}/out"))

    names = ["origin", "dest", "carrier", "dep_delay", "arr_delay", "flight_date"]
    both = loaded.where(F.col("flight_date") < CUTOVER).select(names).unionByName(
        decode_flights(spark.read.parquet(source)).where(F.col("flight_date") >= CUTOVER).select(names))
    want = history.answers_of(history.answer_sums(both)).collect()
    got = changes.latest(spark, f"{scratch}/out/answers", []).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, want)) and {r.question for r in got} == {"1.1", "1.2", "2.1", "2.2", "2.4"}


def test_answers_stand_before_the_first_message(spark, scratch):
    os.makedirs(f"{scratch}/topic")
    loaded = flights_from_lines(spark.read.parquet(f"{tables('sf0.001')}/ontime_lines.parquet"))
    jobs.finish(history.running_answers_stream(feed(spark, f"{scratch}/topic"), loaded, CUTOVER, f"{scratch}/out"))
    assert changes.latest(spark, f"{scratch}/out/answers", []).where("question = '1.1'").count() == 10


def test_forecast_is_as_good_as_simple_ones(spark):
    past = flights_from_lines(spark.read.parquet(f"{tables('sf0.01')}/ontime_lines.parquet")).where(F.col("flight_date") < CUTOVER)
    live = decode_flights(spark.read.parquet(f"{tables('sf0.01')}/feed_records.parquet")) \
        .where((F.col("flight_date") >= CUTOVER) & F.col("dep_delay").isNotNull())
    found = history.forecast(live, history.delay_gains(past)).toPandas()
    assert len(found) == live.count() and np.isfinite(found["forecast"]).all()
    known = past.toPandas().dropna(subset=["arr_delay", "dep_delay"])
    known["gain"] = known["arr_delay"] - known["dep_delay"]
    mean, found = known["gain"].mean(), found.dropna(subset=["arr_delay"])

    def error(forecast):
        return np.sqrt(np.mean((forecast - found["arr_delay"]) ** 2))

    simple = [error(found["dep_delay"] + mean)]
    for keys in (["carrier"], ["origin", "dest"]):
        gains = found[keys].merge(known.groupby(keys)["gain"].mean().reset_index(), "left", keys)["gain"].fillna(mean)
        simple.append(error(found["dep_delay"] + gains.to_numpy()))
    assert error(found["forecast"]) <= 1.01 * min(simple)


def test_forecast_of_odd_flights(spark):
    past = spark.createDataFrame(
        [("AAA", "BBB", "C1", 0.0, 10.0), ("AAA", "BBB", None, 5.0, 15.0), ("AAA", "CCC", "C1", None, 900.0),
         ("AAA", "CCC", "C1", float("inf"), float("inf"))],
        "origin string, dest string, carrier string, dep_delay double, arr_delay double")
    gains = history.delay_gains(past)
    live = spark.createDataFrame([("AAA", "BBB", "C1", 1.0), ("XXX", "YYY", None, 2.0), ("XXX", "YYY", "C9", 3.0)],
                                 "origin string, dest string, carrier string, dep_delay double")
    assert sorted(round(r.forecast, 9) for r in history.forecast(live, gains).collect()) == [11, 12, 13]
    assert history.forecast(live, history.delay_gains(past.where("false"))).count() == 0
