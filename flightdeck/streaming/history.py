"""Live jobs that build on the flights loaded in batch.

Both jobs summarise the loaded flights once, save that summary in their folder and start
from it after every stop, so going live never means replaying the past.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightdeck.sinks import changes
from flightdeck.sources.topics import decode_flights
from flightdeck.streaming.jobs import start

ANSWER_KEY = ["question", "subject", "item"]
#: Flights that the mean of a carrier or route must outweigh before it is trusted by half.
DOUBT = 20


def saved_once(summary: DataFrame, path: str) -> DataFrame:
    """The table at ``path``; if nothing was saved there yet, ``summary`` is."""
    saved = changes.latest(summary.sparkSession, path, [])
    if saved is None:
        changes.replace(summary, path)
        saved = changes.latest(summary.sparkSession, path, [])
    return saved


# -- running answers --------------------------------------------------------------

def answer_sums(flights: DataFrame) -> DataFrame:
    """What the answers to all questions are made from, added up in one pass: question,
    subject, item, total and flights.

    1.1 counts flights per airport. The others add up delays: on arrival per carrier (1.2)
    and route (2.4), on departure per origin and carrier (2.1) or destination (2.2). Sums
    of separate sets of flights may be added. Their number is bounded by that of code pairs."""
    def part(question: str, subject: Column, item: str, value: Column) -> Column:
        return F.struct(F.lit(question).alias("question"), subject.alias("subject"), F.col(item).alias("item"),
                        value.cast("double").alias("value"))

    nobody, origin = F.lit(""), F.col("origin")
    parts = F.array(
        part("1.1", nobody, "origin", F.lit(1)), part("1.1", nobody, "dest", F.lit(1)),
        part("1.2", nobody, "carrier", F.col("arr_delay")), part("2.1", origin, "carrier", F.col("dep_delay")),
        part("2.2", origin, "dest", F.col("dep_delay")), part("2.4", origin, "dest", F.col("arr_delay")),
    )
    return (flights.select(F.inline(parts)).where(F.col("value").isNotNull())
            .groupBy(*ANSWER_KEY).agg(F.sum("value").alias("total"), F.count("*").alias("flights")))


def answers_of(sums: DataFrame, k: int = 10) -> DataFrame:
    """Answers from any number of :func:`answer_sums`: question, subject, item, rank and value.

    The k busiest airports, the k lowest unrounded means per subject, and the mean delay of
    every route, which has no rank."""
    popularity, routes = F.col("question") == "1.1", F.col("question") == "2.4"
    values = sums.groupBy(*ANSWER_KEY).agg(F.sum("total").alias("total"), F.sum("flights").alias("flights")) \
        .select(*ANSWER_KEY, F.when(popularity, F.col("total")).otherwise(F.col("total") / F.col("flights")).alias("value"))
    order = Window.partitionBy("question", "subject").orderBy(
        F.when(popularity, -F.col("value")).otherwise(F.col("value")), F.when(popularity, F.col("item")).desc(), "item")
    ranked = values.withColumn("rank", F.row_number().over(order)).where(routes | (F.col("rank") <= k))
    return ranked.select(*ANSWER_KEY, F.when(~routes, F.col("rank")).cast("int").alias("rank"), "value")


def running_answers_stream(records: DataFrame, loaded: DataFrame, cutover: str, out: str, k: int = 10,
                           trigger: Mapping | None = None) -> StreamingQuery:
    """Keep the answers to all questions current in ``out/answers``.

    They cover the ``loaded`` flights dated before ``cutover`` and the topic's flights dated
    on or after it. The answers of the loaded flights alone stand there before the first batch."""
    past = saved_once(answer_sums(loaded.where(F.col("flight_date") < F.lit(cutover).cast("date"))), f"{out}/history")
    saved_once(answers_of(past, k), f"{out}/answers")
    live = decode_flights(records).where(F.col("flight_date") >= F.lit(cutover).cast("date"))

    def on_batch(sums: DataFrame, batch_id: int, writer: str) -> None:
        changes.replace(answers_of(past.unionByName(sums), k), f"{out}/answers", writer, batch_id)

    return start(answer_sums(live), on_batch, f"{out}/checkpoint", "complete", trigger)


# -- forecasts --------------------------------------------------------------------

def delay_gains(flights: DataFrame) -> DataFrame:
    """How much delay flights gain on the way: level, carrier, origin, dest and gain.

    On level ``all`` that is the mean over all flights, on level ``carrier`` that of each
    carrier, and on level ``route`` how far each route differs from what its carriers lead
    to expect. Carriers and routes with few flights are drawn towards the mean. Flights
    without both delays as finite numbers are left out."""
    gain = F.col("arr_delay") - F.col("dep_delay")
    sums = flights.where(F.abs(gain) < float("inf")).groupBy("carrier", "origin", "dest") \
        .agg(F.sum(gain).alias("gain"), F.count("*").alias("flights"))
    overall = sums.agg((F.sum("gain") / F.sum("flights")).alias("overall")).where("overall IS NOT NULL")
    per_carrier = sums.groupBy("carrier").agg(F.sum("gain").alias("sum"), F.sum("flights").alias("n")) \
        .join(F.broadcast(overall)) \
        .select("carrier", ((F.col("sum") + DOUBT * F.col("overall")) / (F.col("n") + DOUBT)).alias("expected"))
    known = per_carrier.withColumnRenamed("carrier", "_carrier")
    per_route = sums.join(known, F.col("carrier").eqNullSafe(F.col("_carrier"))).groupBy("origin", "dest") \
        .agg((F.sum(F.col("gain") - F.col("flights") * F.col("expected")) / (F.sum("flights") + DOUBT)).alias("gain"))
    none = F.lit(None).cast("string")
    return (
        overall.select(F.lit("all").alias("level"), none.alias("carrier"), none.alias("origin"), none.alias("dest"),
                       F.col("overall").alias("gain"))
        .unionByName(per_carrier.select(F.lit("carrier").alias("level"), "carrier", none.alias("origin"), none.alias("dest"),
                                        F.col("expected").alias("gain")))
        .unionByName(per_route.select(F.lit("route").alias("level"), none.alias("carrier"), "origin", "dest", "gain"))
    )


def forecast(flights: DataFrame, gains: DataFrame) -> DataFrame:
    """``flights`` with ``forecast``, the arrival delay to expect from the delay at departure.

    Without any history there are no rows."""
    overall = gains.where("level = 'all'").select("gain").first()
    if overall is None:
        return flights.withColumn("forecast", F.lit(0.0)).where(F.lit(False))
    carriers = gains.where("level = 'carrier'").select(F.col("carrier").alias("_carrier"), F.col("gain").alias("_carrier_gain"))
    routes = gains.where("level = 'route'").select("origin", "dest", F.col("gain").alias("_route_gain"))
    expected = F.coalesce("_carrier_gain", F.lit(overall["gain"])) + F.coalesce("_route_gain", F.lit(0.0))
    return (
        flights.join(carriers, F.col("carrier").eqNullSafe(F.col("_carrier")), "left").join(routes, ["origin", "dest"], "left")
        .select(*[flights[c] if c not in ("origin", "dest") else F.col(c) for c in flights.columns],
                (F.col("dep_delay") + expected).alias("forecast"))
    )


def forecast_stream(records: DataFrame, loaded: DataFrame, cutover: str, out: str,
                    trigger: Mapping | None = None) -> StreamingQuery:
    """Forecast the arrival delay of the topic's flights that left on or after ``cutover``.

    Learns once from the ``loaded`` flights before it. Adds one row per record to
    ``out/forecasts``: partition, offset and forecast."""
    day = F.lit(cutover).cast("date")
    gains = saved_once(delay_gains(loaded.where(F.col("flight_date") < day)), f"{out}/gains")
    departed = decode_flights(records).where((F.col("flight_date") >= day) & F.col("dep_delay").isNotNull()) \
        .select("partition", "offset", "carrier", "origin", "dest", "dep_delay")

    def on_batch(flights: DataFrame, batch_id: int, writer: str) -> None:
        changes.append(forecast(flights, gains).select("partition", "offset", "forecast"), f"{out}/forecasts", writer, batch_id)

    return start(departed, on_batch, f"{out}/checkpoint", "append", trigger)
