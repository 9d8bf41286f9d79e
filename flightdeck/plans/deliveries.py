"""Archives that are delivered more than once: repaired, revised or spoiled later.

A landing folder may get a new file under an old name. For every member of an archive the
newest delivery that can be read in full counts, in whatever order the deliveries are taken
up. Nothing loaded is rewritten for that: each load keeps its flights beside a small list of the members
it could read, and readers join the flights with the newest entry for each member.

Deliveries are rows of ``run_id``, ``run_mode``, ``found_at`` and the columns of a landing
listing; ``run_id`` and ``path`` tell them apart.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightdeck.sinks import changes
from flightdeck.sources import archives
from flightdeck.sources.lines import FLIGHT_COLUMNS, FLIGHTS_SCHEMA, parse_lines
from flightdeck.streaming import jobs
from flightdeck.streaming.queries import table_stream
from flightdeck.workspace import job_folder, read_table

DELIVERY = ["run_id", "archive"]


def open_deliveries(deliveries: DataFrame, out: str) -> DataFrame:
    """Expand each delivery once, into the new folder ``out``; the rows of
    :func:`flightdeck.sources.archives.expand_archives`, where ``archive`` is run and path."""
    # A delivery listed twice is opened once; this also spreads the archives over the tasks.
    once = deliveries.dropDuplicates(["run_id", "path"])
    named = once.withColumn("path", F.concat_ws(" ", F.col("run_id").cast("string"), "path"))
    archives.expand_archives(named).write.parquet(out)
    return deliveries.sparkSession.read.parquet(out)


def by_run(rows: DataFrame) -> DataFrame:
    """Take ``archive`` apart into ``run_id`` and ``archive``."""
    run = F.split_part("archive", F.lit(" "), F.lit(1))
    rest = [c for c in rows.columns if c != "archive"]
    return rows.select(run.cast("long").alias("run_id"), F.expr("substring(archive, instr(archive, ' ') + 1)").alias("archive"), *rest)


def delivery_reports(deliveries: DataFrame, opened: DataFrame) -> DataFrame:
    """The report of every archive of every run, with the run's mode and time."""
    runs = deliveries.select("run_id", F.col("path").alias("archive"), "run_mode", "found_at").distinct()
    report = by_run(archives.ingest_report(opened)).join(runs, DELIVERY)
    return report.select("run_id", "run_mode", "found_at", "archive", "members", "failed_members", "lines", "status", "message")


def readable_members(deliveries: DataFrame, opened: DataFrame) -> DataFrame:
    """``(run_id, archive, member, found_at)`` where every member of that name could be read in full."""
    runs = deliveries.select("run_id", F.col("path").alias("archive"), "found_at").distinct()
    members = opened.where("kind = 'member'").groupBy("archive", "member").agg(F.max("failed").alias("failed"))
    return by_run(members.where("NOT failed")).drop("failed").join(runs, DELIVERY)


# -- the flights table kept current -------------------------------------------------

def deliveries_stream(deliveries: DataFrame, target: str, checkpoint: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Load every new delivery under ``target``: its flights by year, the members that could
    be read, a report, and the dropped lines by reason. See :func:`current_flights`."""

    def on_batch(df: DataFrame, batch_id: int, writer: str) -> None:
        opened = open_deliveries(df, job_folder(df.sparkSession, "deliveries_opened"))
        load = F.lit(f"{writer} {batch_id}").alias("load")
        lines = parse_lines(by_run(archives.archive_lines(opened)), keep=("run_id", "archive", "member"))
        kept = lines.where("reject_reason IS NULL").select("*", load, F.year("flight_date").alias("year")).drop("reject_reason")
        changes.append(kept, f"{target}/flights", writer, batch_id, partition_by="year")
        dropped = lines.where("reject_reason IS NOT NULL").groupBy(*DELIVERY, F.col("reject_reason").alias("reason"))
        changes.append(dropped.agg(F.count("*").alias("lines")), f"{target}/rejects", writer, batch_id)
        changes.append(delivery_reports(df, opened), f"{target}/reports", writer, batch_id)
        # Last, since it makes the flights count.
        changes.append(readable_members(df, opened).select("*", load), f"{target}/members", writer, batch_id)

    return jobs.start(deliveries, on_batch, checkpoint, "append", trigger)


def current_flights(spark: SparkSession, target: str) -> DataFrame:
    """The flights of the newest readable delivery of each member, with their ``year``."""
    members = changes.outputs(spark, f"{target}/members")
    if members is None:
        return spark.createDataFrame([], f"{FLIGHTS_SCHEMA}, year int")
    newest = members.groupBy("archive", "member").agg(F.max(F.struct("found_at", "run_id", "load")).alias("n"))
    newest = newest.select("archive", "member", "n.run_id", "n.load")
    flights = changes.outputs(spark, f"{target}/flights")
    return flights.join(newest, ["archive", "member", "run_id", "load"], "left_semi").select(*FLIGHT_COLUMNS, "year")


def stream_deliveries_to_flights(spark: SparkSession, tables: str) -> DataFrame:
    """All deliveries taken up as a stream; the flights that count in the end, written by year."""
    out = job_folder(spark, "stream_deliveries_to_flights")
    jobs.finish(deliveries_stream(table_stream(spark, tables, "archive_deliveries"), f"{out}/loaded", f"{out}/checkpoint"))
    current_flights(spark, f"{out}/loaded").write.partitionBy("year").parquet(f"{out}/flights")
    return spark.read.schema(f"{FLIGHTS_SCHEMA}, year int").parquet(f"{out}/flights").select(*FLIGHT_COLUMNS)


# -- history ------------------------------------------------------------------------

def record_runs(deliveries: DataFrame, target: str) -> DataFrame:
    """Add the report of every archive of these runs to the history at ``target``; returns
    the whole history, newest first. Recording a run again adds no rows."""
    spark = deliveries.sparkSession
    opened = open_deliveries(deliveries, job_folder(spark, "deliveries_opened"))
    changes.upsert(delivery_reports(deliveries, opened), target, DELIVERY)
    return changes.latest(spark, target, DELIVERY).orderBy(F.desc("found_at"), F.desc("run_id"), "archive")


def archive_ingest_history(spark: SparkSession, tables: str) -> DataFrame:
    """Status of every archive in every batch and stream run, newest first."""
    return record_runs(read_table(spark, tables, "archive_deliveries"), job_folder(spark, "archive_ingest_history"))


def delivery_changes(spark: SparkSession, tables: str) -> DataFrame:
    """For every delivery, how many flights it added to those of its archive and withdrew
    from them, and how many there are afterwards.

    A member's flights come with the delivery that holds them and go with the next one
    that can be read. Rows that come and go with the same delivery cancel out."""
    deliveries = read_table(spark, tables, "archive_deliveries")
    opened = open_deliveries(deliveries, job_folder(spark, "deliveries_opened"))
    following = F.lead("run_id").over(Window.partitionBy("archive", "member").orderBy("found_at", "run_id"))
    members = readable_members(deliveries, opened).select("*", following.alias("next_run")).drop("found_at")
    lines = parse_lines(by_run(archives.archive_lines(opened)), keep=("run_id", "archive", "member"))
    flights = lines.where("reject_reason IS NULL").join(members, [*DELIVERY, "member"])
    moves = flights.select("archive", *FLIGHT_COLUMNS, F.explode(F.array(
        F.struct("run_id", F.lit(1).alias("by")), F.struct(F.col("next_run").alias("run_id"), F.lit(-1).alias("by")))).alias("m"))
    net = moves.where("m.run_id IS NOT NULL").groupBy("archive", "m.run_id", *FLIGHT_COLUMNS).agg(F.sum("m.by").alias("by"))
    moved = net.groupBy(*DELIVERY).agg(F.sum(F.greatest("by", F.lit(0))).alias("added"), F.sum(F.greatest(-F.col("by"), F.lit(0))).alias("withdrawn"))
    runs = delivery_reports(deliveries, opened).select("run_id", "archive", "found_at").join(moved, DELIVERY, "left").fillna(0, ["added", "withdrawn"])
    so_far = Window.partitionBy("archive").orderBy("found_at", "run_id")
    return runs.select("*", F.sum(F.col("added") - F.col("withdrawn")).over(so_far).alias("flights"))
