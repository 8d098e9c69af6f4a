"""Predefined queries for the tables and marts of each layer.

Queries that build a table write it to a new warehouse under `spark.checkpoint.dir` and return the stored rows.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.example import LOAD_TIME
from footfall.layers import marts
from footfall.layers.entities import EVENT, VISIT, Entity
from footfall.layers.feeds import BROWSER, DEVICE, FEEDS, GEO, LOCATION, Feed
from footfall.layers.opening import derive_layers, open_layers
from footfall.layers.raw import deduplicate_deliveries
from footfall.layers.tables import quarantine_table, typed_table
from footfall.layers.typed import get_latest_versions, repair_latest_versions
from footfall.layers.warehouse import Warehouse
from footfall.operators.frames import from_rows, union_with_label, top_rows
from footfall.session import run_concurrently
from footfall.sources.inputs import OFFSET_KEYS


def deduplicated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw messages without redeliveries, with payload counts that reveal reused Kafka offsets."""
    layers = open_layers(spark, data_dir)
    return union_with_label(
        "table_name",
        {feed.raw_name: deduplicate_deliveries(layers.raw(feed)) for feed in FEEDS},
    )


def first_messages(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the `count` messages with the lowest offsets in each raw table."""
    layers = open_layers(spark, data_dir)
    sort_order = [
        F.asc(name)
        for name in (
            "kafka_offset",
            "kafka_partition",
            "kafka_ts",
            "kafka_topic",
            "raw",
        )
    ]
    raw_by_table = {
        feed.raw_name: layers.raw(feed).select(*OFFSET_KEYS, "kafka_ts", "raw")
        for feed in FEEDS
    }
    return union_with_label(
        "table_name",
        {
            name: top_rows(raw, sort_order, count, "place")
            for name, raw in raw_by_table.items()
        },
    )


def typed_browser_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest parsed browser message for each event, with quality flags."""
    return _build_typed_table(spark, data_dir, BROWSER)


def typed_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest parsed location (page and campaign) message for each event."""
    return _build_typed_table(spark, data_dir, LOCATION)


def typed_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest parsed device message for each visit, with quality flags."""
    return _build_typed_table(spark, data_dir, DEVICE)


def typed_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest parsed geo message for each visit, with quality flags."""
    return _build_typed_table(spark, data_dir, GEO)


def quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four quarantine tables and return every delivery with a parse error, with its error reasons."""
    layers = derive_layers(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    write_tasks = [
        partial(warehouse.replace, quarantine_table(feed), layers.quarantine(feed))
        for feed in FEEDS
    ]
    quarantine_dfs = run_concurrently(spark, write_tasks)
    return union_with_label(
        "table_name",
        {feed.quarantine_name: df for feed, df in zip(FEEDS, quarantine_dfs)},
    )


def shop_visits(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Build the visit table from device and geo data, flagging visits where either is missing."""
    return Warehouse.scratch(spark).replace(
        VISIT.table, derive_layers(spark, data_dir, load_time).visits()
    )


def shop_events(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Build the event table from browser and location data, flagging events with no location."""
    return Warehouse.scratch(spark).replace(
        EVENT.table, derive_layers(spark, data_dir, load_time).events()
    )


def repaired_visits(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Return visits with unparseable user IDs and coordinates forward-filled from earlier messages."""
    return _build_repaired_entity(spark, data_dir, VISIT, load_time)


def repaired_events(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Return events with unparseable timestamps and visit IDs forward-filled from earlier messages."""
    return _build_repaired_entity(spark, data_dir, EVENT, load_time)


def enriched_events(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Return every event enriched with the user, device and geo attributes of its visit."""
    return open_layers(spark, data_dir, load_time).enriched()


def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, visits and users per day, country, device, browser and traffic source."""
    return open_layers(spark, data_dir).mart(marts.TRAFFIC)


def daily_pages(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Count page views and visits per day and page."""
    return open_layers(spark, data_dir, load_time).mart(marts.PAGES)


def daily_marks(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Count events per day and quality flag, including the flags on their visits."""
    return open_layers(spark, data_dir, load_time).mart(marts.DQ_ERRORS)


def visit_days(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Summarize each identified user's visits per day: duration, events, pages, country, device and UTM tags."""
    return open_layers(spark, data_dir, load_time).mart(marts.VISIT_DAYS)


def daily_campaigns(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Count events, users, visits, page views, purchases and cart additions per day and campaign."""
    return open_layers(spark, data_dir, load_time).mart(marts.CAMPAIGNS)


def event_lookup(
    spark: SparkSession, data_dir: str, event_id: str | None = None
) -> DataFrame:
    """Look up one event with its visit's latest device and country. Defaults to the last ingested event."""
    layers = open_layers(spark, data_dir)
    if event_id is None:
        event = top_rows(
            layers.typed(BROWSER), [F.desc("src_ingest_ts"), F.desc("event_id")], 1
        )
    else:
        event = layers.events("event_id", "click_id").where(
            F.col("event_id") == event_id.lower()
        )
    key_rows = event.select("event_id", "click_id").collect()
    event_keys = from_rows(spark, key_rows, "event_id string, click_id string")
    # Filter on the collected click_id to avoid joining against all visits.
    visit = layers.visit_context("device_type", "geo_country").where(
        F.col("click_id").isin([row[1] for row in key_rows])
    )
    return event_keys.join(visit, "click_id", "left").select("event_id", *visit.columns)


def _build_typed_table(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    latest_versions = get_latest_versions(
        derive_layers(spark, data_dir).versions(feed), feed
    )
    return Warehouse.scratch(spark).replace(typed_table(feed), latest_versions)


def _build_repaired_entity(
    spark: SparkSession, data_dir: str, entity: Entity, load_time: datetime
) -> DataFrame:
    layers = derive_layers(spark, data_dir)
    repaired_dfs = [
        repair_latest_versions(layers.versions(feed), feed) for feed in entity.feeds
    ]
    return entity.assemble(*repaired_dfs, load_time)
