import contextlib
import datetime
import io

from pyspark.sql import functions as F

import brute
from flightdeck.operators import best as best_ops
from flightdeck.operators import trips
from flightdeck.plans import questions
from flightdeck.sources.lines import FLIGHTS_SCHEMA

D = datetime.date


def hub_flights(n=60):
    """Invented flights where one hub is the connection of most trips."""
    rows = []
    for i in range(n):
        code = f"S{i:02d}"
        rows.append((code, "HUB", D(2008, 5, 1), "C1", str(i), "0700", None, 0.0, float(i % 7)))
        rows.append(("HUB", code, D(2008, 5, 3), "C2", str(100 + i), "1500", None, 0.0, float(i % 5)))
        rows.append((code, f"T{i:02d}", D(2008, 5, 1), "C3", str(200 + i), "0800", None, 0.0, 1.0))
        rows.append((f"T{i:02d}", "S00", D(2008, 5, 3), "C3", str(300 + i), "1300", None, 0.0, 2.0))
    return rows


def test_hub_trips_are_split_and_complete(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rows = hub_flights()
        flights = spark.createDataFrame(rows, FLIGHTS_SCHEMA).repartition(8)
        best = best_ops.best_flights(flights).cache()
        result = trips.two_leg_trips(best)
        got = {tuple(r) for r in result.collect()}
        expected = brute.two_leg_trips(brute.best_flights(rows))
        assert got == expected and len(got) >= 60 * 60
        buffer = io.StringIO()
        with contextlib.redirect_stdout(buffer):
            result.explain()
        plan = buffer.getvalue()
        assert "isFinalPlan=true" in plan and "skew=true" in plan
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_all_trips_are_built_in_many_tasks_from_few_legs(spark, monkeypatch):
    rows = hub_flights()
    best = best_ops.best_flights(spark.createDataFrame(rows, FLIGHTS_SCHEMA))
    monkeypatch.setattr(questions, "_saved_best", lambda *_: best)
    got = questions.two_leg_trips(spark, "unused").collect()
    assert {tuple(r) for r in got} == brute.two_leg_trips(brute.best_flights(rows))
    for job in (questions.two_leg_trips, questions.two_leg_trips_daily_best):
        tasks = job(spark, "unused").select(F.spark_partition_id().alias("task")).distinct().count()
        assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))
