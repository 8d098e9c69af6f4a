"""Predefined data quality reports."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.example import LOAD_TIME
from footfall.layers.feeds import BROWSER, FEEDS
from footfall.layers.lineage import trace_events
from footfall.layers.opening import open_layers
from footfall.layers.warehouse import Warehouse
from footfall.operators.frames import union_with_label
from footfall.plans import loads
from footfall.quality import profiles

_UNKNOWN_EVENT_ID = "aaaaaaaa-aaaa-aaaa-aaaa-aaaaaaaaaaaa"


def quality_summary(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Store and return the quality summary: twenty counts covering raw messages through to the base mart."""
    return loads.load_summary(
        Warehouse.scratch(spark), load_time, source=open_layers(spark, data_dir)
    )


def raw_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows, keyed rows, distinct keys and the maximum versions per key in each raw table."""
    layers = open_layers(spark, data_dir)
    return union_with_label(
        "table_name",
        {feed.raw_name: profiles.key_profile(layers.raw(feed), feed) for feed in FEEDS},
    )


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and mistyped values for each feed's JSON fields, including unexpected fields."""
    layers = open_layers(spark, data_dir)
    raw_df = union_with_label(
        "table_name", {feed.raw_name: layers.raw(feed) for feed in FEEDS}
    )
    return profiles.field_profile(raw_df, "table_name")


def timestamp_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mixed-format event timestamp strings with their parsed values, or null if unparseable."""
    return profiles.timestamp_profile(
        open_layers(spark, data_dir).raw(BROWSER), "event_timestamp"
    )


def traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile a feed's event count, column cardinalities, and distribution of event types and pages."""
    return profiles.traffic_profile(open_layers(spark, data_dir))
