"""Query wrappers for the streaming jobs.

Each query streams the current files of a directory's input tables into new tables under `spark.checkpoint.dir`
and returns the stored result once the stream has caught up.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.example import LOAD_TIME, START_OF_MARCH
from footfall.functions.times import floor_time
from footfall.layers.feeds import BROWSER, DEVICE, FEEDS, GEO, TOPICS
from footfall.layers.opening import derive_layers, open_layers
from footfall.layers.tables import TYPED_TABLES
from footfall.layers.warehouse import Warehouse
from footfall.operators.frames import union_with_label
from footfall.operators.lookups import bloom_semi_join, bloom_anti_join
from footfall.plans.loads import compact_typed, copy_raw
from footfall.sources.inputs import PARTITION_KEYS, read_input, stream_input
from footfall.sources.storage import scratch_path, stage
from footfall.streaming.alerts import LiveAlertStates
from footfall.streaming.counts import LiveEventCounts
from footfall.streaming.entities import LiveEnrichedEvents, LiveVisits
from footfall.streaming.running import await_all
from footfall.streaming.sessions import LiveSessions


def live_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit table built from the device and geo streams."""
    return _catch_up_and_read(
        LiveVisits(scratch_path(spark, "stream")),
        data_dir,
        DEVICE.raw_name,
        GEO.raw_name,
    )


def live_enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events enriched with their latest page and visit context from the four streams."""
    job = LiveEnrichedEvents(scratch_path(spark, "stream"))
    return _catch_up_and_read(job, data_dir, *[feed.raw_name for feed in FEEDS])


def live_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and purchases per five-minute window, deduplicating redelivered and corrected events."""
    return _catch_up_and_read(
        LiveEventCounts(scratch_path(spark, "stream")), data_dir, BROWSER.raw_name
    )


def live_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize visits using a 30-minute inactivity gap, including sessions that are still open."""
    return _catch_up_and_read(
        LiveSessions(scratch_path(spark, "stream")), data_dir, BROWSER.raw_name
    )


def live_alert_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each alert rule for every series of its metric."""
    job = LiveAlertStates(
        scratch_path(spark, "stream"), read_input(spark, data_dir, "alert_rules")
    )
    return _catch_up_and_read(job, data_dir, "metric_samples")


def _catch_up_and_read(job, data_dir: str, *input_names: str) -> DataFrame:
    job.start(
        *[stream_input(job.folder.spark, data_dir, name) for name in input_names]
    ).awaitTermination()
    return job.read()
