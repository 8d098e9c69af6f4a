"""Publish to and ingest from topics, backed by Kafka or by a directory when no broker is available.

Both backends return records matching `RECORD_SCHEMA` and accept messages with `kafka_topic`, `line_no` and `line`.
"""

import json
from collections.abc import Iterable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources.inputs import BATCH_BYTES, OFFSET_KEYS, RECORD_SCHEMA
from footfall.sources.storage import SharedPath

RECORD_COLUMNS = (*OFFSET_KEYS, "timestamp_ms", "payload")

# Maximum Kafka records per trigger. A larger backlog is split across micro-batches.
BATCH_RECORDS = 200_000_000


class Topics(Protocol):
    def publish(self, messages: DataFrame, reset: bool) -> None:
        """Publish messages to their topics. If `reset` is true, overwrite the contents of those topics."""

    def read(self, topics: Sequence[str]) -> DataFrame:
        """Read the current records of the given topics as a batch."""

    def stream(self, topics: Sequence[str]) -> DataFrame:
        """Stream records from the given topics, starting at the earliest offset."""


class FolderTopics:
    """Topics stored as one Parquet directory each. Each has a single partition, so offsets define message order.

    Record timestamps are null because there is no broker to assign them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = SharedPath(spark, folder)

    def publish(self, messages: DataFrame, reset: bool) -> None:
        first_offset = F.lit(0)
        if not reset:
            # One row per topic, so this is small enough to broadcast.
            max_offsets = (
                self._load(self.spark.read)
                .groupBy("kafka_topic")
                .agg(F.max("kafka_offset").alias("end"))
            )
            messages = messages.join(F.broadcast(max_offsets), "kafka_topic", "left")
            first_offset = F.coalesce(F.col("end") + 1, first_offset)
        records = messages.select(
            "kafka_topic",
            F.lit(0).alias("kafka_partition"),
            (first_offset + F.col("line_no")).alias("kafka_offset"),
            F.lit(None).cast("bigint").alias("timestamp_ms"),
            F.col("line").cast("binary").alias("payload"),
        )
        writer = records.write.mode("overwrite" if reset else "append").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("kafka_topic").parquet(str(self.folder))

    def read(self, topics: Sequence[str]) -> DataFrame:
        return self._load(self.spark.read).where(F.col("kafka_topic").isin(*topics))

    def stream(self, topics: Sequence[str]) -> DataFrame:
        reader = self.spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES)
        return self._load(reader).where(F.col("kafka_topic").isin(*topics))

    def _load(self, reader) -> DataFrame:
        self.folder.make_folder()
        return (
            reader.schema(RECORD_SCHEMA)
            .parquet(str(self.folder))
            .select(*RECORD_COLUMNS)
        )


class KafkaTopics:
    """Topics on a Kafka cluster. Requires the spark-sql-kafka package.

    Tasks publish in parallel, so line order is preserved only within a file split.
    """

    def __init__(self, spark: SparkSession, bootstrap_servers: str, **options: str):
        self.spark = spark
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **options}

    def publish(self, messages: DataFrame, reset: bool) -> None:
        if reset:
            raise ValueError(
                "Spark cannot empty a Kafka topic; use the cluster's admin tools, then append"
            )
        records = messages.select(
            F.col("kafka_topic").alias("topic"), F.col("line").alias("value")
        )
        records.write.format("kafka").option("kafka.acks", "all").options(
            **self.options
        ).save()

    def read(self, topics: Sequence[str]) -> DataFrame:
        return self._load(self.spark.read, topics)

    def stream(self, topics: Sequence[str]) -> DataFrame:
        return self._load(
            self.spark.readStream.option("maxOffsetsPerTrigger", BATCH_RECORDS), topics
        )

    def after(
        self,
        offsets: Iterable[tuple[str, int, int]],
        topics: Sequence[str],
        partitions: int,
    ) -> "KafkaTopics":
        """Return a copy that starts just after each (topic, partition, offset), skipping ingested records.

        Spark requires a starting offset for every partition, hence the `partitions` count. -2 means earliest.
        """
        starting_offsets = {
            topic: dict.fromkeys(range(partitions), -2) for topic in topics
        }
        for topic, partition, offset in offsets:
            starting_offsets[topic][partition] = offset + 1
        options = self.options | {"startingOffsets": json.dumps(starting_offsets)}
        return KafkaTopics(
            self.spark, options.pop("kafka.bootstrap.servers"), **options
        )

    def _load(self, reader, topics: Sequence[str]) -> DataFrame:
        kafka_reader = reader.format("kafka").options(
            subscribe=",".join(topics), startingOffsets="earliest"
        )
        return from_kafka(kafka_reader.options(**self.options).load())


def from_kafka(df: DataFrame) -> DataFrame:
    """Map Kafka source rows to the record schema. Kafka's missing-timestamp sentinel, -1, becomes null."""
    return df.select(
        F.col("topic").alias("kafka_topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.nullif(F.unix_millis("timestamp"), F.lit(-1)).alias("timestamp_ms"),
        F.col("value").alias("payload"),
    )
