"""Mean delays by carrier, origin and route, and their top-k lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions.stats import COUNT_COLUMN, SUM_COLUMN, mean_parts, rounded_mean
from flightdeck.functions.values import to_double_or_null
from flightdeck.operators.ranking import top_k, top_k_per_group


def mean_by(flights: DataFrame, keys: dict[str, str], metric: str,
            rounded: bool = True, count_col: str | None = None) -> DataFrame:
    """Mean of ``metric`` per group, skipping rows where it is null.

    ``keys`` maps output names to flights columns. With ``rounded`` the mean
    is rounded to two decimals, halves away from zero, from the exact mean;
    otherwise it is the plain double mean. ``count_col`` names an optional
    column with the number of values in each mean. The aggregation is a hash
    aggregate with map-side partial sums, so only one row per group and task
    is shuffled.
    """
    present = flights.where(F.col(metric).isNotNull())
    grouped = present.groupBy(*[F.col(src).alias(dst) for dst, src in keys.items()])
    extra = [F.count(F.lit(1)).alias(count_col)] if count_col else []
    if rounded:
        out = grouped.agg(*mean_parts(metric), *extra)
        out = out.withColumn(metric, rounded_mean()).drop(SUM_COLUMN, COUNT_COLUMN)
    else:
        out = grouped.agg(F.avg(metric).alias(metric), *extra)
    return out.select(*keys.keys(), metric, *([count_col] if count_col else []))


def carrier_arrival_delay(flights: DataFrame, rounded: bool = True) -> DataFrame:
    """Mean arrival delay per carrier: carrier, arr_delay."""
    return mean_by(flights, {"carrier": "carrier"}, "arr_delay", rounded)


def origin_carrier_departure_delay(flights: DataFrame, rounded: bool = True) -> DataFrame:
    """Mean departure delay per origin and carrier: airport, carrier, dep_delay."""
    return mean_by(flights, {"airport": "origin", "carrier": "carrier"}, "dep_delay", rounded)


def route_departure_delay(flights: DataFrame, rounded: bool = True) -> DataFrame:
    """Mean departure delay per directed route: airport, airport_to, dep_delay."""
    return mean_by(flights, {"airport": "origin", "airport_to": "dest"}, "dep_delay", rounded)


def route_arrival_delay(flights: DataFrame, rounded: bool = True) -> DataFrame:
    """Mean arrival delay per directed route: airport, airport_to, arr_delay."""
    return mean_by(flights, {"airport": "origin", "airport_to": "dest"}, "arr_delay", rounded)


def route_delay_by_month(flights: DataFrame) -> DataFrame:
    """Mean arrival delay per directed route and calendar month beside that of all
    its months: airport, airport_to, month, arr_delay, flights, route_arr_delay.

    The sums of a route's months add up to those of the route, so the flights are
    grouped once. Both means are rounded as in :func:`mean_by`."""
    route = ["airport", "airport_to"]
    monthly = flights.where(F.col("arr_delay").isNotNull()).groupBy(
        F.col("origin").alias("airport"), F.col("dest").alias("airport_to"),
        F.trunc("flight_date", "month").alias("month"),
    ).agg(*mean_parts("arr_delay"))
    whole = Window.partitionBy(*route)
    parts = monthly.select(
        *route, "month", rounded_mean().alias("arr_delay"), F.col(COUNT_COLUMN).alias("flights"),
        *[F.sum(part).over(whole).alias(part) for part in (SUM_COLUMN, COUNT_COLUMN)],
    )
    return parts.select(*route, "month", "arr_delay", "flights", rounded_mean().alias("route_arr_delay"))


def like_for_like(flights: DataFrame) -> DataFrame:
    """Each carrier's mean arrival delay beside that of its rivals on the same routes.

    A flight is matched if another carrier flies its route, in that direction. Returns
    carrier, matched, unmatched (numbers of flights), arr_delay (mean over the matched
    ones) and rivals_arr_delay: for each of these the mean of all other carriers' flights
    on the route, averaged. A missing carrier counts as one of its own.

    Sums per route and carrier are enough: the rivals' are the route's without the carrier's."""
    route = ["origin", "dest"]
    own = flights.where(F.col("arr_delay").isNotNull()).groupBy(*route, "carrier").agg(
        F.sum("arr_delay").alias("delay"), F.count("*").alias("flights"))
    whole = Window.partitionBy(*route)
    others = own.select("carrier", "delay", "flights", (F.sum("delay").over(whole) - F.col("delay")).alias("others_delay"),
                        (F.sum("flights").over(whole) - F.col("flights")).alias("others"))
    rival = F.when(F.col("others") > 0, F.col("flights") * F.col("others_delay") / F.nullif("others", F.lit(0)))
    matched = F.when(F.col("others") > 0, F.col("flights"))
    return others.groupBy("carrier").agg(
        F.coalesce(F.sum(matched), F.lit(0)).alias("matched"),
        F.sum(F.when(F.col("others") > 0, 0).otherwise(F.col("flights"))).alias("unmatched"),
        (F.sum(F.when(F.col("others") > 0, F.col("delay"))) / F.sum(matched)).alias("arr_delay"),
        (F.sum(rival) / F.sum(matched)).alias("rivals_arr_delay"),
    )


def cancellation_rate(flights: DataFrame) -> DataFrame:
    """Shares of cancelled and diverted flights per carrier and calendar month.

    ``flights`` has the fields ``cancelled`` and ``diverted`` as text: 1 sets a flag, 0
    clears it, anything else leaves it unknown. A share is taken over the flights whose
    flag is known, and null if there are none."""
    flags = ("cancelled", "diverted")
    known = {flag: to_double_or_null(F.col(flag)) for flag in flags}
    counted = flights.withColumns({flag: F.when(value.isin(0, 1), value.cast("int")) for flag, value in known.items()})
    return counted.groupBy("carrier", F.trunc("flight_date", "month").alias("month")).agg(
        F.count("*").alias("flights"),
        *[F.count_if(F.col(flag) == 1).alias(flag) for flag in flags],
        *[F.avg(flag).alias(f"{flag}_share") for flag in flags],
    )


def lowest_means(means: DataFrame, name: str, metric: str, k: int = 10) -> DataFrame:
    """The k lowest means, ties by ``name`` ascending: rank, name, metric."""
    ranked = top_k(means, (F.col(metric).asc(), F.col(name).asc()), k)
    return ranked.select(F.col("rank").cast("int"), name, metric, *[
        c for c in means.columns if c not in (name, metric)
    ])


def lowest_means_per_airport(means: DataFrame, name: str, metric: str, k: int = 10,
                             airports: Sequence[str] | None = None) -> DataFrame:
    """For each airport (or only the listed ones), its k lowest means, ties by
    ``name`` ascending: airport, name, metric, rank."""
    if airports is not None:
        means = means.where(F.col("airport").isin(list(airports)))
    ranked = top_k_per_group(means, ["airport"], (F.col(metric).asc(), F.col(name).asc()), k)
    return ranked.select("airport", name, metric, F.col("rank").cast("int"))


def lowest_means_at(means: DataFrame, airport: str, name: str, metric: str,
                    k: int = 10) -> DataFrame:
    """The k lowest means of one airport: airport, name, metric, rank."""
    one = means.where(F.col("airport") == F.lit(airport))
    ranked = top_k(one, (F.col(metric).asc(), F.col(name).asc()), k)
    return ranked.select("airport", name, metric, F.col("rank").cast("int"))


def route_delay(means: DataFrame, origin: str, dest: str) -> DataFrame:
    """The row of a per-route means table for one directed route, or no row."""
    return means.where((F.col("airport") == F.lit(origin)) & (F.col("airport_to") == F.lit(dest)))
