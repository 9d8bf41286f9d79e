"""Two-leg trips kept current while flight lines and trip requests arrive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightdeck.operators.best import best_flights, best_of
from flightdeck.operators.trips import answer_trip_requests, best_stopovers
from flightdeck.sinks import changes
from flightdeck.sources.lines import flights_from_lines
from flightdeck.streaming.jobs import start

REQUEST = ["request_id", "origin", "via", "dest", "start_date", "gap_days"]
SECOND_DATE = "date_add(start_date, gap_days)"
#: Files that a batch writes for the flights of a month, at most.
MONTH_FILES = 8


def touched_requests(requests: DataFrame, legs: DataFrame) -> DataFrame:
    """The requests whose answer may change with ``legs``: a first leg leaves their origin on
    the start date, or a second one reaches their destination on its day."""
    leaving = legs.where("am_or_pm = 'AM'").select(F.col("airport_from").alias("origin"), F.col("given_date").alias("start_date"))
    reaching = legs.where("am_or_pm = 'PM'").select(F.col("airport_to").alias("dest"), F.col("given_date").alias("_second_date"))
    return (
        requests.join(leaving.distinct(), ["origin", "start_date"], "left_semi").select(REQUEST)
        .unionByName(requests.withColumn("_second_date", F.expr(SECOND_DATE))
                     .join(reaching.distinct(), ["dest", "_second_date"], "left_semi").select(REQUEST))
        .distinct()
    )


def answer_requests(requests: DataFrame, best: DataFrame) -> DataFrame:
    """The best trip for each request, by its stopover or, where ``via`` is null, by any."""
    anywhere = best_stopovers(requests.where(F.col("via").isNull()), best).drop("stopovers")
    return answer_trip_requests(requests, best).unionByName(anywhere)


def trip_answers_stream(lines: DataFrame, requests: DataFrame, out: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Keep the best trip of every request in the table ``out/answers``, keyed by request_id.

    Each batch takes new raw ``lines`` and new ``requests``. It saves the batch's best
    flights by month, and answers the new requests and those that a new flight may improve.
    For this it reads only the months on which these requests travel. Lines and requests
    may come in any order and again."""
    spark = lines.sparkSession
    arriving = lines.select("line").unionByName(requests.select(REQUEST), allowMissingColumns=True)

    def on_batch(batch: DataFrame, batch_id: int, writer: str) -> None:
        found = best_flights(flights_from_lines(batch.where(F.col("request_id").isNull()).select("line")))
        # Dealt out by month, else every task writes a file for each of the months.
        monthly = found.withColumn("month", F.trunc("given_date", "month")).repartition("month", F.pmod(F.hash("airport_from"), F.lit(MONTH_FILES)))
        legs_folder = changes.append(monthly, f"{out}/legs", writer, batch_id, partition_by="month")
        asked_folder = changes.append(batch.where(F.col("request_id").isNotNull()).select(REQUEST), f"{out}/requests", writer, batch_id)
        legs = changes.outputs(spark, f"{out}/legs")
        if legs is None:
            return
        new_legs = spark.read.schema(found.schema).parquet(legs_folder)
        touched = touched_requests(changes.outputs(spark, f"{out}/requests"), new_legs) \
            .unionByName(spark.read.parquet(asked_folder)).distinct().persist()
        first, last = touched.agg(F.min(F.expr(f"least(start_date, {SECOND_DATE})")),
                                  F.max(F.expr(f"greatest(start_date, {SECOND_DATE})"))).first()
        if first is not None:
            months = F.col("month").between(F.lit(first.replace(day=1)), F.lit(last))
            best = best_of(legs.where(months)).persist()
            changes.upsert(answer_requests(touched, best), f"{out}/answers", ["request_id"], writer, batch_id)
            best.unpersist()
        touched.unpersist()

    return start(arriving, on_batch, f"{out}/checkpoint", "append", trigger)
