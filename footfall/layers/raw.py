"""The raw layer: messages exactly as delivered, with Kafka and ingestion metadata."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import from_epoch_millis
from footfall.sources.inputs import OFFSET_KEYS

RAW_COLUMNS = ("ingest_ts", *OFFSET_KEYS, "kafka_ts", "raw")

# Sentinel partition and offset for messages loaded from a file.
NO_POSITION = -1


def ingest_timestamp(ingest_time: datetime | None) -> Column:
    """Return `ingest_time`, defaulting to the current batch timestamp, truncated to milliseconds."""
    return F.date_trunc(
        "millisecond", F.lit(ingest_time) if ingest_time else F.current_timestamp()
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Decode the timestamp and payload of Kafka records. Invalid UTF-8 bytes are replaced with U+FFFD."""
    return records.select(
        *OFFSET_KEYS,
        from_epoch_millis(F.col("timestamp_ms")).alias("kafka_ts"),
        F.coalesce(F.make_valid_utf8(F.col("payload").cast("string")), F.lit("")).alias(
            "raw"
        ),
    )


def raw_from_records(
    records: DataFrame, ingest_time: datetime | None = None
) -> DataFrame:
    """Convert Kafka records to raw rows. A missing Kafka timestamp defaults to the ingestion time."""
    decoded = decode_records(records).withColumn(
        "ingest_ts", ingest_timestamp(ingest_time)
    )
    return decoded.withColumn("kafka_ts", F.coalesce("kafka_ts", "ingest_ts")).select(
        *RAW_COLUMNS
    )


def raw_from_lines(lines: DataFrame, ingest_time: datetime | None = None) -> DataFrame:
    """Convert file lines to raw rows with placeholder Kafka metadata."""
    return lines.select(
        ingest_timestamp(ingest_time).alias("ingest_ts"),
        F.lit("").alias("kafka_topic"),
        F.lit(NO_POSITION).alias("kafka_partition"),
        F.lit(NO_POSITION).cast("bigint").alias("kafka_offset"),
        ingest_timestamp(ingest_time).alias("kafka_ts"),
        F.col("line").alias("raw"),
    )


def deduplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Keep the first delivery per topic, partition and offset, with counts of `deliveries` and distinct `payloads`.

    More than one payload means the offset was reused. Rows loaded from files have no offset and are all kept.
    """
    has_offset = F.col("kafka_offset") >= 0
    per_payload = (
        raw.where(has_offset)
        .groupBy(*OFFSET_KEYS, "raw")
        .agg(
            F.min(F.struct("ingest_ts", "kafka_ts")).alias("arrival"),
            F.count("*").alias("deliveries"),
        )
    )
    per_offset = per_payload.groupBy(*OFFSET_KEYS).agg(
        F.min(F.struct("arrival.*", "raw")).alias("first"),
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("payloads"),
    )
    file_messages = raw.where(~has_offset).withColumns(
        {"deliveries": F.lit(1), "payloads": F.lit(1)}
    )
    return file_messages.unionByName(
        per_offset.select(*OFFSET_KEYS, "first.*", "deliveries", "payloads")
    )
