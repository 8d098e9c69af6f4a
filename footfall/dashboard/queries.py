"""Predefined dashboard queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.dashboard import charts, serving, sketches
from footfall.dashboard.filters import Filters
from footfall.example import (
    FIRST_WEEK_OF_MARCH,
    LOAD_TIME,
    MAIN_MARKETS,
    SECOND_WEEK_OF_MARCH,
)
from footfall.layers import marts
from footfall.layers.access import DateRange
from footfall.layers.feeds import BROWSER, LOCATION
from footfall.layers.opening import derive_layers, open_layers
from footfall.layers.typed import type_messages
from footfall.layers.warehouse import Warehouse
from footfall.operators.frames import top_rows
from footfall.plans import loads
from footfall.sources.storage import SharedPath, scratch_path, stage


def headline_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event, user and visit counts, events per visit and page conversion."""
    layers = open_layers(spark, data_dir)
    events = layers.events("click_id", "page_url_path")
    return charts.headline_metrics(
        charts.visit_activity(events, layers.visit_context("user_domain_id"))
    )


def visit_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounce rate and the share of visits that reach the confirmation page."""
    events = open_layers(spark, data_dir).events("click_id", "page_url_path")
    return charts.engagement_metrics(charts.visit_activity(events))


def filtered_dashboard(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = Filters(**MAIN_MARKETS),
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Return the KPI tiles and four charts with the given filters applied."""
    return charts.refresh_charts(open_layers(spark, data_dir, load_time), filters)


def served_datasets(
    spark: SparkSession,
    data_dir: str,
    days: DateRange = FIRST_WEEK_OF_MARCH,
    landed_before: datetime = SECOND_WEEK_OF_MARCH,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Summarise the datasets served for `days` by a scratch warehouse with messages ingested since its last run."""
    layers = derive_layers(spark, data_dir)
    warehouse = Warehouse.scratch(spark).initialise()
    loads.copy_raw(layers.landed(before=landed_before), warehouse, "before-the-run")
    loads.refresh_all(warehouse, load_time)
    loads.copy_raw(layers.landed(since=landed_before), warehouse, "after-the-run")
    return serving.dataset_overview(warehouse, days)


def events_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events in five-minute and hourly buckets for the traffic line chart."""
    return charts.events_over_time(open_layers(spark, data_dir).events("event_ts"))


def events_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per device type."""
    return _count_events_by(spark, data_dir, "device_type", charts.MAX_DEVICES)


def events_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per country for the map chart."""
    return _count_events_by(spark, data_dir, "geo_country", charts.MAX_COUNTRIES)


def campaign_table(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Rank campaigns by event count across all dates."""
    return charts.campaign_table(
        open_layers(spark, data_dir, load_time).mart(marts.CAMPAIGNS)
    )


def page_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most viewed pages as a funnel."""
    return charts.page_funnel(open_layers(spark, data_dir).mart(marts.PAGES))


def rows_by_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events in each of the four layers, showing the effect of key validation and deduplication."""
    return charts.rows_by_layer(open_layers(spark, data_dir))


def page_step_conversion(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Return the visit conversion between consecutive rows of the daily page mart, ranked by pageviews."""
    return charts.step_conversion(
        open_layers(spark, data_dir, load_time).mart(marts.PAGES)
    )


def latest_traffic(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the most recent daily traffic rows as a sanity check after a load."""
    order = [
        F.desc("event_date"),
        *charts.descending_order("events", *marts.TRAFFIC_GROUP[1:]),
    ]
    return top_rows(
        open_layers(spark, data_dir).mart(marts.TRAFFIC), order, count, "place"
    )


def busiest_campaign_days(
    spark: SparkSession, data_dir: str, count: int = 10, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Return the top rows of the daily campaign mart by event count."""
    order = charts.descending_order("clicks", "event_date", *marts.CAMPAIGN)
    return top_rows(
        open_layers(spark, data_dir, load_time).mart(marts.CAMPAIGNS),
        order,
        count,
        "place",
    )


def unique_rollup(
    spark: SparkSession,
    data_dir: str,
    sketch_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Estimate distinct users and visits per day, week, month and overall, using only daily sketches.

    The sketches are written to `sketch_dir`, a new directory that is under `spark.checkpoint.dir` by default.
    """
    path = (
        SharedPath(spark, sketch_dir)
        if sketch_dir
        else scratch_path(spark, "daily-sketches")
    )
    return sketches.roll_up_sketches(
        stage(
            sketches.build_daily_sketches(open_layers(spark, data_dir, load_time)), path
        )
    )


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate event-to-ingestion delays per day, for sizing the late-data window."""
    return sketches.delivery_delays(
        type_messages(open_layers(spark, data_dir).raw(BROWSER), BROWSER)
    )


def frequent_urls(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find the full page URLs that account for at least `share` of events, among a long tail of one-off URLs."""
    events_with_url = (
        open_layers(spark, data_dir).typed(LOCATION).where(F.col("page_url") != "")
    )
    heavy_hitters = sketches.find_frequent_values(events_with_url, "page_url", share)
    return heavy_hitters.withColumnsRenamed(
        {"estimate": "events_estimate", "total": "total_events"}
    )


def _count_events_by(
    spark: SparkSession, data_dir: str, column: str, limit: int
) -> DataFrame:
    layers = open_layers(spark, data_dir)
    activity = charts.visit_activity(
        layers.events("click_id"), layers.visit_context(column)
    )
    return charts.count_events_by(activity, column, limit)
