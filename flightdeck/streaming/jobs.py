"""Streaming jobs over the flight topic, the raw-line source and the landing folder.

Each job is one Structured Streaming query with a checkpoint, so a stopped
job resumes where it left off. Running aggregates keep all history in the
state store with no watermark: a late message simply updates its key and
replayed messages count again, as the topic delivers them. Ranking and
storing happen in ``foreachBatch`` on the aggregate's output:

* per-airport, per-carrier and per-origin aggregates have a bounded number
  of keys (codes and code pairs), so they run in ``complete`` mode and every
  batch re-ranks the whole result;
* best flights are keyed by date, an unbounded key set, so they run in
  ``update`` mode, keep their state in RocksDB instead of memory, and only
  changed keys are upserted.

``foreachBatch`` may run again for a batch after a failure. All sinks allow for that
(:mod:`flightdeck.sinks.changes`): readers see each batch once. Topics may hold its messages
twice, as on any cluster. Streams start with ``trigger`` (default: process what is
available, then stop); pass e.g. ``{"processingTime": "1 second"}`` to keep a job running.
"""

from __future__ import annotations

import datetime
import functools
import json
from contextlib import contextmanager
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightdeck.functions.messages import encode, encode_flight, split_fields
from flightdeck.functions.slots import am_or_pm
from flightdeck.operators import delays
from flightdeck.operators.best import BEST_COLUMNS, BEST_KEY, best_flights, in_year
from flightdeck.operators.ranking import top_k
from flightdeck.operators.watch import filter_keys
from flightdeck.operators.traffic import airport_traffic, popularity_order
from flightdeck.sinks import changes
from flightdeck.sinks.results import live_report, report_lines
from flightdeck.sinks.topics import END, Topics
from flightdeck.sources import archives as archive_source
from flightdeck.sources.lines import parse_lines, reject_metrics, FLIGHT_COLUMNS
from flightdeck.sources.topics import decode_flights, decode_results, of_topic, utf8_text

AVAILABLE_NOW = {"availableNow": True}
MESSAGE_ORDER = ["timestamp", "offset"]
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession):
    """Streams started inside keep their state in RocksDB, for keys that outgrow memory."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def start(df: DataFrame, on_batch: Callable[[DataFrame, int, str], None], checkpoint: str,
          mode: str = "complete", trigger: Mapping | None = None) -> StreamingQuery:
    """Start ``df`` with a foreachBatch sink and a checkpoint.

    ``on_batch`` gets each batch with its number and the id that the checkpoint
    gives the stream."""
    spark = df.sparkSession

    @functools.cache
    def stream_id() -> str:
        return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]

    def run(batch: DataFrame, batch_id: int) -> None:
        on_batch(batch, batch_id, stream_id())

    writer = (
        df.writeStream.outputMode(mode)
        .foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(**dict(trigger or AVAILABLE_NOW))
    )
    return writer.start()


def finish(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def _watched(df: DataFrame, spark: SparkSession, values: Sequence | None,
             columns: Sequence[str]) -> DataFrame:
    """Keep rows on a watch list, before any state is kept for them."""
    return filter_keys(df, values, columns)


def rewrite_report(spark: SparkSession, table: str, keys: Sequence[str], report: str, path: str | None,
                   writer: str, batch_id: int) -> None:
    """Write the live report (:func:`live_report`) of a running result's table anew.

    Without a ``path`` there is no report, and an empty table leaves the last one in place.
    A report tells the whole table, so watch lists should keep those of routes and flights short."""
    rows = None if path is None else changes.latest(spark, table, keys)
    if rows is not None and not rows.isEmpty():
        changes.replace(live_report(rows, report), path, writer, batch_id)


# -- running rankings -------------------------------------------------------------

def top_airports_stream(records: DataFrame, target: str, checkpoint: str, k: int = 10,
                        trigger: Mapping | None = None, report: str | None = None) -> StreamingQuery:
    """Running flights in plus out per airport; after every batch the whole
    top k (rank, airport, flights) replaces the table at ``target`` and is
    written as a readable ``report``, if that is given."""
    counts = airport_traffic(decode_flights(records))

    def on_batch(df: DataFrame, batch_id: int, writer: str) -> None:
        top = top_k(df, popularity_order(), k)
        changes.replace(top.select(F.col("rank").cast("int"), "airport", "flights"), target, writer, batch_id)
        rewrite_report(records.sparkSession, target, [], "airports", report, writer, batch_id)

    return start(counts, on_batch, checkpoint, "complete", trigger)


def top_carriers_stream(records: DataFrame, target: str, checkpoint: str, k: int = 10,
                        trigger: Mapping | None = None) -> StreamingQuery:
    """Running unrounded mean arrival delay and message count per carrier;
    after every batch the k lowest means replace the table at ``target``."""
    flights = decode_flights(records)
    means = delays.mean_by(flights, {"carrier": "carrier"}, "arr_delay", rounded=False,
                           count_col="flights")

    def on_batch(df: DataFrame, batch_id: int, writer: str) -> None:
        top = top_k(df, (F.col("arr_delay").asc(), F.col("carrier").asc()), k)
        changes.replace(top.select(F.col("rank").cast("int"), "carrier", "arr_delay", "flights"),
                        target, writer, batch_id)

    return start(means, on_batch, checkpoint, "complete", trigger)


def top_per_origin_stream(records: DataFrame, name: str, target: str | None, checkpoint: str,
                          topics: Topics | None = None, topic: str | None = None,
                          origins: Sequence[str] | None = None, k: int = 10,
                          trigger: Mapping | None = None, report: str | None = None) -> StreamingQuery:
    """Running unrounded mean departure delay per (origin, ``name``) for the
    watched origins. After every batch the k lowest per origin are published to
    ``topics`` as a snapshot of 'airport name dep_delay' messages, and replace the
    table at ``target``; either may be left out. Means keep all history, so an
    entry can leave and re-enter the top k. The table of destinations can also be
    written as a readable ``report``."""
    spark = records.sparkSession
    source = "carrier" if name == "carrier" else "dest"
    flights = _watched(decode_flights(records), spark, origins, ["origin"])
    means = delays.mean_by(flights, {"airport": "origin", name: source}, "dep_delay",
                           rounded=False)

    def on_batch(df: DataFrame, batch_id: int, writer: str) -> None:
        top = delays.lowest_means_per_airport(df, name, "dep_delay", k).persist()
        if topics is not None:
            messages = top.select(encode(F.col("airport"), F.col(name), F.col("dep_delay")).alias("value"))
            topics.publish(messages, topic or f"{name}_departure_top", writer, batch_id, snapshot=True)
        if target is not None:
            changes.replace(top, target, writer, batch_id)
            rewrite_report(spark, target, [], "destinations", report, writer, batch_id)
        top.unpersist()

    return start(means, on_batch, checkpoint, "complete", trigger)


def route_arrival_stream(records: DataFrame, target: str | None, checkpoint: str,
                         routes: Sequence[tuple[str, str]] | None = None,
                         topics: Topics | None = None, topic: str = "route_arrival",
                         trigger: Mapping | None = None, report: str | None = None) -> StreamingQuery:
    """Running unrounded mean arrival delay of the watched directed routes;
    each batch publishes and upserts only the routes that changed, and writes
    the whole table as a readable ``report``, if that is given."""
    spark = records.sparkSession
    flights = _watched(decode_flights(records), spark, routes, ["origin", "dest"])
    means = delays.mean_by(flights, {"airport": "origin", "airport_to": "dest"}, "arr_delay",
                           rounded=False)
    store = _publish_and_upsert(topics, topic, target, ["airport", "airport_to"], "routes", report)
    return start(means, store, checkpoint, "update", trigger)


def _publish_and_upsert(topics: Topics | None, topic: str, target: str | None,
                        keys: list[str], layout: str, report: str | None) -> Callable[[DataFrame, int, str], None]:
    """Sink that publishes changed rows, all columns in order, and upserts them; either may be
    left out. The table can be written as a readable ``report`` too."""
    def on_batch(df: DataFrame, batch_id: int, writer: str) -> None:
        rows = df.persist()
        if topics is not None:
            topics.publish(rows.select(encode(*map(F.col, rows.columns)).alias("value")), topic, writer, batch_id)
        if target is not None:
            changes.upsert(rows, target, keys, writer, batch_id)
            rewrite_report(df.sparkSession, target, keys, layout, report, writer, batch_id)
        rows.unpersist()

    return on_batch


def best_flights_stream(records: DataFrame, target: str | None, checkpoint: str,
                        keys: Sequence[tuple] | None = None, year: int | None = None,
                        topics: Topics | None = None, topic: str = "best_flights",
                        decimal_delay: bool = False,
                        trigger: Mapping | None = None, report: str | None = None) -> StreamingQuery:
    """Running best flight per route, date and slot for the watched keys
    (route, date, slot), optionally within one year. Each batch publishes
    the changed best flights and upserts them into the table at ``target``
    (which may already hold rows); either may be left out. The table can be
    written as a readable ``report`` after each batch. A replayed message
    never changes a best flight; a late one updates its key."""
    flights = in_year(decode_flights(records).select(*FLIGHT_COLUMNS), year)
    if keys is not None:
        # Filter the flights before the aggregate, so unwatched keys keep no state.
        flights = filter_keys(
            flights.withColumn("_slot", am_or_pm(F.col("sched_dep"))),
            [(a, b, d if isinstance(d, datetime.date) else datetime.date.fromisoformat(str(d)), s)
             for a, b, d, s in keys],
            ["origin", "dest", "flight_date", "_slot"], ["string", "string", "date", "string"],
        ).drop("_slot")
    best = best_flights(flights).select(*BEST_COLUMNS)
    if decimal_delay:
        best = best.withColumn("arr_delay", F.col("arr_delay").cast("decimal(12,2)"))
    with state_on_disk(records.sparkSession):
        return start(best, _publish_and_upsert(topics, topic, target, BEST_KEY, "flights", report), checkpoint, "update", trigger)


# -- stateless streams ------------------------------------------------------------

def ingest_lines_stream(lines: DataFrame, out: str, checkpoint: str,
                        topic: str = "ontime_flights", topics: Topics | None = None,
                        trigger: Mapping | None = None) -> StreamingQuery:
    """Clean each new raw line and publish its flight message to ``topics``
    (default: the folder ``out/topics``). Per batch the dropped lines, counted
    by reason, are added to ``out/rejects``; they are counted while the kept ones
    are published, so each line is parsed once and none is held."""
    parsed = parse_lines(lines)
    topics = topics or Topics(f"{out}/topics")

    def on_batch(df: DataFrame, batch_id: int, writer: str) -> None:
        dropped = Observation("dropped_lines")
        kept = df.observe(dropped, *reject_metrics(df)).where(F.col("reject_reason").isNull())
        topics.publish(kept.select(encode_flight().alias("value")), topic, writer, batch_id)
        counts = [(reason, lines, batch_id) for reason, lines in dropped.get.items() if lines]
        changes.append(df.sparkSession.createDataFrame(counts, "reason string, lines bigint, batch_id bigint").coalesce(1),
                       f"{out}/rejects", writer, batch_id)

    return start(parsed, on_batch, checkpoint, "append", trigger)


def token_counts_stream(records: DataFrame, out: str, checkpoint: str,
                        trigger: Mapping | None = None) -> StreamingQuery:
    """Per micro-batch, occurrences of each space-separated token of the
    message values, added to ``out``; no state across batches."""
    tokens = records.select(
        F.explode(split_fields(utf8_text(F.col("value")))).alias("token")
    )

    def on_batch(df: DataFrame, batch_id: int, writer: str) -> None:
        changes.append(
            df.groupBy("token").agg(F.count(F.lit(1)).alias("count"))
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .select("batch_id", "token", "count"),
            out, writer, batch_id,
        )

    return start(tokens, on_batch, checkpoint, "append", trigger)


def peek_stream(records: DataFrame, out: str, checkpoint: str, n: int = 10,
                trigger: Mapping | None = None) -> StreamingQuery:
    """Per non-empty micro-batch: its record count and up to ``n`` values."""
    values = records.select(utf8_text(F.col("value")).alias("value"))
    spark = records.sparkSession

    def on_batch(df: DataFrame, batch_id: int, writer: str) -> None:
        df = df.persist()
        count = df.count()
        if count:
            sample = [r["value"] for r in df.limit(n).collect()]
            changes.append(spark.createDataFrame(
                [(batch_id, count, sample)], "batch_id bigint, records bigint, sample array<string>"
            ), out, writer, batch_id)
        df.unpersist()

    return start(values, on_batch, checkpoint, "append", trigger)


def topk_report_stream(records: DataFrame, out: str, checkpoint: str, k: int = 10,
                       origins: Sequence[str] | None = None,
                       trigger: Mapping | None = None) -> StreamingQuery:
    """After each non-empty batch, rewrite a readable per-origin report of the
    k carriers with the lowest running mean departure delay: the lines of the
    newest change at ``out``, in order of ``position``."""
    spark = records.sparkSession
    flights = _watched(decode_flights(records), spark, origins, ["origin"])
    means = delays.mean_by(flights, {"airport": "origin", "carrier": "carrier"}, "dep_delay",
                           rounded=False)

    def on_batch(df: DataFrame, batch_id: int, writer: str) -> None:
        df = df.persist()
        if not df.count():
            return
        top = delays.lowest_means_per_airport(df, "carrier", "dep_delay", k)
        # At most k lines per origin; one file keeps the report readable.
        lines = report_lines(top, "per_origin").repartition(1).sortWithinPartitions("_k1", "_k2")
        changes.replace(lines.select("line", F.monotonically_increasing_id().alias("position")), out, writer, batch_id)
        df.unpersist()

    return start(means, on_batch, checkpoint, "complete", trigger)


def archive_ingest_stream(listing: DataFrame, out: str, checkpoint: str,
                          members: str = "*.csv", encoding: str = "utf-8",
                          trigger: Mapping | None = None) -> StreamingQuery:
    """Extract each newly listed archive; per batch, its lines are added to
    ``out/lines`` and one report row per archive to ``out/reports``. A bad
    archive is reported, never fatal."""

    spark = listing.sparkSession

    def on_batch(df: DataFrame, batch_id: int, writer: str) -> None:
        expanded = archive_source.expand_archives(df, members, encoding)
        expanded = spark.read.parquet(changes.append(expanded, f"{out}/expanded", writer, batch_id))
        changes.append(archive_source.archive_lines(expanded), f"{out}/lines", writer, batch_id)
        changes.append(archive_source.ingest_report(expanded), f"{out}/reports", writer, batch_id)

    return start(listing, on_batch, checkpoint, "append", trigger)


# -- result topics to serving tables ------------------------------------------------

def snapshot_store_stream(records: DataFrame, topic: str, names: list[str], target: str,
                          checkpoint: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Keep the table at ``target`` equal to the newest whole snapshot of a
    result topic (all messages sharing one publish timestamp). The last of
    ``names`` is a number, the others are the key.

    Messages wait beside the table until their snapshot is whole: its last
    message has come with as many as it tells, or a later snapshot has begun. At
    the end of a run that took all there was, :func:`serve_waiting` serves the last one."""
    ends = of_topic(records, topic).where(F.col("text").startswith(f"{END} ")).select(
        *[F.lit(None).cast("string").alias(name) for name in names[:-1]], F.lit(None).cast("double").alias(names[-1]),
        "partition", "offset", "timestamp", F.split("text", " ")[1].cast("long").alias("size"))
    rows = decode_results(records, topic, names, names[-1]).select(
        *names, "partition", "offset", "timestamp", F.lit(None).cast("long").alias("size"))

    def on_batch(df: DataFrame, batch_id: int, writer: str) -> None:
        changes.append(df, f"{target}-waiting", writer, batch_id)
        serve_waiting(records.sparkSession, target, names, writer, batch_id, last=False)

    return start(rows.unionByName(ends), on_batch, checkpoint, "append", trigger)


def serve_waiting(spark: SparkSession, target: str, names: list[str], writer: str = "job",
                  batch_id: int | None = None, last: bool = True) -> None:
    """Replace the table at ``target`` with the newest whole snapshot that waits beside it.

    With ``last`` nothing more is to come, and the newest snapshot counts as whole."""
    waiting = changes.outputs(spark, f"{target}-waiting")
    served = changes.latest(spark, target, [])
    if served is not None:
        since = served.agg(F.max("timestamp")).first()[0]
        waiting = waiting if waiting is None or since is None else waiting.where(F.col("timestamp") >= F.lit(since))
    if waiting is None:
        return
    came = F.count_distinct(F.when(F.col("size").isNull(), F.struct("partition", "offset")))
    known = waiting.groupBy("timestamp").agg((came >= F.max("size")).alias("whole")).orderBy(F.desc("timestamp")).limit(2).collect()
    whole = [row["timestamp"] for at, row in enumerate(known) if last or at or row["whole"]]
    if whole:
        rows = waiting.where(F.col("timestamp").eqNullSafe(F.lit(whole[0])) & F.col("size").isNull())
        rows = rows.groupBy(*names[:-1]).agg(F.max_by(names[-1], "offset").alias(names[-1]), F.max("timestamp").alias("timestamp"))
        changes.replace(rows, target, writer, batch_id)


def latest_store_stream(records: DataFrame, topic: str, names: list[str], number: str,
                        keys: Sequence[str], target: str, checkpoint: str,
                        convert: Callable[[DataFrame], DataFrame] | None = None,
                        trigger: Mapping | None = None) -> StreamingQuery:
    """Upsert result messages into the table at ``target``. Per key the message
    with the greatest (timestamp, offset) ever seen wins (:data:`MESSAGE_ORDER`),
    so a replayed one changes nothing."""
    parsed = decode_results(records, topic, names, number)
    if convert is not None:
        parsed = convert(parsed)

    def on_batch(df: DataFrame, batch_id: int, writer: str) -> None:
        changes.upsert(df.select(*names, *MESSAGE_ORDER), target, keys, writer, batch_id, MESSAGE_ORDER)

    return start(parsed, on_batch, checkpoint, "append", trigger)


def line_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Lines of new text files appearing in a folder, as a stream of ``line``."""
    return (spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(folder)
            .withColumnRenamed("value", "line"))


def landing_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """New ZIP archives appearing under a landing folder, as a listing stream."""
    return (spark.readStream.format("binaryFile")
            .schema("path string, modificationTime timestamp, length bigint, content binary")
            .option("pathGlobFilter", "*.zip")
            .option("recursiveFileLookup", "true").option("maxFilesPerTrigger", files_per_batch)
            .load(folder).withColumnRenamed("modificationTime", "modification_time"))
