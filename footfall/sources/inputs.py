"""Input tables and their schemas. Each table is a file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.storage import SharedPath

RAW_SCHEMA = (
    "ingest_ts timestamp, kafka_topic string, kafka_partition int, kafka_offset bigint, "
    "kafka_ts timestamp, raw string"
)
RECORD_SCHEMA = "kafka_topic string, kafka_partition int, kafka_offset bigint, timestamp_ms bigint, payload binary"
SERIES_SCHEMA = (
    "metric string, instance_name string, topic string, topic_partition string, consumergroup string, "
    "dag_id string, task_id string"
)
SAMPLE_SCHEMA = f"{SERIES_SCHEMA}, sample_ts timestamp, sample_value double"

SCHEMAS = {
    "browser_raw": RAW_SCHEMA,
    "location_raw": RAW_SCHEMA,
    "device_raw": RAW_SCHEMA,
    "geo_raw": RAW_SCHEMA,
    "topic_messages": RECORD_SCHEMA,
    "source_lines": "line_id bigint, file_name string, line_text string",
    "metric_samples": SAMPLE_SCHEMA,
    "statsd_lines": "received_ts timestamp, instance_name string, line_text string",
    "alert_rules": (
        "rule_name string, metric string, divisor_metric string, rule_kind string, comparison string, "
        "threshold double, hold_seconds int, interval_seconds int, no_data_state string"
    ),
}

# Key columns that identify a Kafka partition and a record within it.
PARTITION_KEYS = ["kafka_topic", "kafka_partition"]
OFFSET_KEYS = [*PARTITION_KEYS, "kafka_offset"]

# A backlog larger than this is split across multiple micro-batches.
BATCH_BYTES = 64 * 1024**3


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_input(
    spark: SparkSession, data_dir: str, table_name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    table_path = SharedPath(spark, data_dir) / f"{table_name}.parquet"
    # The file stream source accepts a directory or glob pattern, but not a single file path.
    location = (
        f"{data_dir}/{{{table_path.name}}}" if table_path.is_file() else str(table_path)
    )
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(location)
    )
