"""Where jobs write their results.

Every job writes under one shared folder that all executors and the Spark driver
can reach: the session's ``spark.checkpoint.dir``. On a cluster that setting
must name shared storage (HDFS, an object store). Only a ``local[...]`` session
without the setting gets a fresh temporary folder of its own, so tests and
laptops work without configuration. Each run of a job writes into a new folder,
so a job never overwrites data that another run may be reading.
"""

from __future__ import annotations

import datetime
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set for local sessions only."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="flightdeck-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job``."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/flightdeck/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


def read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(folder, name))
