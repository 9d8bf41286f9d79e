"""Publishing messages to topics.

A topic lives on a Kafka cluster or, for tests and single runs, in a folder of records with
the columns of a Kafka source. Both may hold the messages of a batch twice after a failure.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.sinks import changes
from flightdeck.sources.topics import RECORD_SCHEMA, read_topic

#: Last message of a snapshot, followed by its number of messages.
END = "end-of-snapshot"


@dataclass(frozen=True)
class Topics:
    """Where topics lie: a ``folder``, or a cluster given by ``kafka`` (options of Spark's Kafka source and sink)."""

    folder: str | None = None
    kafka: Mapping[str, str] = field(default_factory=dict)

    def publish(self, values: DataFrame, topic: str, writer: str = "job", batch: int | None = None,
                snapshot: bool = False) -> None:
        """Publish the string column ``value``, without keys.

        The messages of a ``snapshot`` count only together; a last one tells how many they are.
        """
        values = values.select("value")
        if snapshot:
            values = values.unionByName(values.agg(F.concat(F.lit(f"{END} "), F.count("*").cast("string")).alias("value")))
        if self.folder is None:
            values.write.format("kafka").options(**self.kafka).option("topic", topic).save()
            return
        records = values.select(
            F.lit(topic).alias("topic"),
            F.lit(0).alias("partition"),
            F.monotonically_increasing_id().alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(None).cast("binary").alias("key"),
            F.encode("value", "UTF-8").alias("value"),
        )
        changes.append(records, f"{self.folder}/{topic}", writer, batch)

    def stream(self, spark: SparkSession, topic: str) -> DataFrame:
        """The records of a topic as a stream, from its start."""
        if self.folder is None:
            return read_topic(spark, "kafka", {"subscribe": topic, "startingOffsets": "earliest", **self.kafka})
        # A file stream needs its folder to exist.
        changes.append(spark.createDataFrame([], RECORD_SCHEMA), f"{self.folder}/{topic}", "reader", 0)
        return read_topic(spark, "parquet", {"recursiveFileLookup": "true"}, path=f"{self.folder}/{topic}")

    def published(self, spark: SparkSession, topic: str) -> DataFrame:
        """All records of a folder's topic, those of each batch once."""
        found = changes.outputs(spark, f"{self.folder}/{topic}")
        return spark.createDataFrame([], RECORD_SCHEMA) if found is None else found
