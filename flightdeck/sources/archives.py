"""Monthly ZIP archives of on-time CSV files.

The landing folder is read with Spark's ``binaryFile`` source (one row per
file: path, modification time, length, content). Spark packs small files into
partitions up to ``spark.sql.files.maxPartitionBytes`` and gives a large file
a task of its own, so a task holds a bounded amount of archive bytes.

Extraction runs in ``mapInPandas``: a ZIP cannot be split, so each archive is
expanded by one Python task with the standard ``zipfile`` module. Members are
decoded incrementally and lines are yielded in bounded batches, so memory does
not grow with the size of a member. Next to the lines, the task emits one
status row per matching member and one per archive; a member that fails part
way through is marked failed and its lines are removed afterwards with an
anti-join on (archive, member), so a failed member contributes no lines.
"""

from __future__ import annotations

import codecs
import fnmatch
import io
import re
import sys
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The extractor runs in Python tasks; ship this module's code with it so the
# tasks do not need the package installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_COLUMNS = ["path", "modification_time", "length", "content"]

# Rows emitted by extraction: 'line' rows carry text; 'member' rows carry the
# status of one matching member; 'archive' rows the status of one archive.
EXTRACT_SCHEMA = (
    "archive string, kind string, member string, member_no long, line_no long, line string, "
    "failed boolean, message string"
)

LINE_BREAK = re.compile(r"\r\n|\r|\n")
CHUNK_BYTES = 1 << 20
BATCH_ROWS = 8192


def read_landing(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Files under a landing folder as a listing: path, modification_time,
    length, content. The content column is only read when selected."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(root)
        .withColumnRenamed("modificationTime", "modification_time")
        .select(*LISTING_COLUMNS)
    )


def list_archives(listing: DataFrame, prefix: str | None = None) -> DataFrame:
    """ZIP archives of a listing: paths ending '.zip' with a positive length,
    optionally under ``prefix``. Archives are not opened: path, length."""
    cond = F.col("path").endswith(".zip") & (F.col("length") > 0)
    if prefix:
        cond = cond & F.col("path").startswith(prefix)
    return listing.where(cond).select("path", "length")


def _lines_of(stream, encoding: str) -> Iterator[str]:
    """Decode a binary stream and split it at LF, CRLF or CR. Nothing after
    the last line break gives no line."""
    decoder = codecs.getincrementaldecoder(encoding)(errors="strict")
    pending = ""
    while True:
        chunk = stream.read(CHUNK_BYTES)
        final = not chunk
        text = pending + decoder.decode(chunk, final=final)
        held = ""
        if not final and text.endswith("\r"):
            # A CR at the end of a chunk may be the first half of a CRLF.
            text, held = text[:-1], "\r"
        pieces = LINE_BREAK.split(text)
        if final:
            yield from pieces[:-1]
            if pieces[-1]:
                yield pieces[-1]
            return
        pending = pieces.pop() + held
        yield from pieces


def _expand(path: str, content: bytes, members: str, encoding: str) -> Iterator[dict]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        entries = [entry for entry in archive.infolist() if not entry.is_dir()]
    except Exception as err:  # whatever a broken archive raises, the others go on
        yield {"archive": path, "kind": "archive", "failed": True,
               "message": f"cannot open archive: {err}"}
        return
    for number, entry in enumerate(entries):
        name = entry.filename
        if not fnmatch.fnmatchcase(name, members):
            continue
        message = None
        count = 0
        try:
            with archive.open(entry) as stream:
                for n, line in enumerate(_lines_of(stream, encoding)):
                    count = n + 1
                    yield {"archive": path, "kind": "line", "member": name,
                           "member_no": number, "line_no": n, "line": line}
        except Exception as err:  # damaged, encrypted or wrongly encoded: only this member fails
            message = f"{name}: {type(err).__name__}: {err}"
        # The member's status row carries its line count in ``line_no``.
        yield {"archive": path, "kind": "member", "member": name,
               "member_no": number, "line_no": count,
               "failed": message is not None, "message": message}
    yield {"archive": path, "kind": "archive", "failed": False, "message": None}


COLUMNS = ["archive", "kind", "member", "member_no", "line_no", "line", "failed", "message"]


def _frame(rows: list[dict]) -> pd.DataFrame:
    """A batch of extraction rows with explicit column types, so that a column
    that happens to be all null keeps its type."""
    data = {c: pd.Series([r.get(c) for r in rows], dtype=object) for c in COLUMNS}
    data["member_no"] = pd.array([r.get("member_no") for r in rows], dtype="Int64")
    data["line_no"] = pd.array([r.get("line_no") for r in rows], dtype="Int64")
    data["failed"] = pd.array([r.get("failed") for r in rows], dtype="boolean")
    return pd.DataFrame(data, columns=COLUMNS)


def _extractor(members: str, encoding: str):
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[dict] = []
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for row in _expand(path, bytes(content), members, encoding):
                    rows.append(row)
                    if len(rows) >= BATCH_ROWS:
                        yield _frame(rows)
                        rows = []
        if rows:
            yield _frame(rows)

    return extract


def expand_archives(listing: DataFrame, members: str = "*.csv",
                    encoding: str = "utf-8") -> DataFrame:
    """Lines and status rows of every archive in a listing (see module doc)."""
    archives = listing.where(
        F.col("path").endswith(".zip") & (F.col("length") > 0)
    ).select("path", "content")
    return archives.mapInPandas(_extractor(members, encoding), EXTRACT_SCHEMA)


def archive_lines(expanded: DataFrame) -> DataFrame:
    """The lines of all members that decoded completely: archive, member, line."""
    failed = expanded.where((F.col("kind") == "member") & F.col("failed")) \
        .select("archive", "member_no")
    lines = expanded.where(F.col("kind") == "line")
    return lines.join(failed, ["archive", "member_no"], "left_anti") \
        .select("archive", "member", "line")


def ingest_report(expanded: DataFrame) -> DataFrame:
    """Per archive: matching members, failed members (ascending), lines kept,
    status 'OK' or 'ERROR', and a message explaining an error.

    Built from the status rows alone (one per member and per archive), which
    carry each member's line count, so the lines are not read again."""
    status = expanded.where(F.col("kind") != "line")
    is_member = F.col("kind") == "member"
    failed_member = is_member & F.col("failed")
    report = status.groupBy("archive").agg(
        F.count_if(is_member).cast("int").alias("members"),
        F.sort_array(F.collect_list(F.when(failed_member, F.col("member")))).alias("failed_members"),
        F.count_if((F.col("kind") == "archive") & F.col("failed")).alias("_archive_failed"),
        F.coalesce(F.sum(F.when(is_member & ~F.col("failed"), F.col("line_no"))), F.lit(0))
        .cast("bigint").alias("lines"),
        F.concat_ws("; ", F.collect_list(F.when(F.col("failed"), F.col("message"))))
        .alias("_messages"),
    )
    error = (F.col("_archive_failed") > 0) | (F.size("failed_members") > 0)
    return report.select(
        "archive",
        "members",
        "failed_members",
        "lines",
        F.when(error, F.lit("ERROR")).otherwise(F.lit("OK")).alias("status"),
        F.when(error, F.col("_messages")).otherwise(F.lit("")).alias("message"),
    )
