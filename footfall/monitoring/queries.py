"""Predefined monitoring queries."""

from pyspark.sql import DataFrame, SparkSession

from footfall.layers.feeds import FEEDS
from footfall.layers.opening import open_layers
from footfall.monitoring import alerts, lag, panels, series, statsd
from footfall.operators.frames import union_all
from footfall.sources.inputs import read_input


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-second counter rates over one and five minutes, handling counter resets and missed scrapes."""
    return panels.counter_rates(read_input(spark, data_dir, "metric_samples"))


def gauge_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gauge's value per minute, forward-filled over missed scrapes for up to five minutes."""
    return panels.gauge_values(read_input(spark, data_dir, "metric_samples"))


def task_mean_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scheduled task's mean duration over the last five minutes."""
    return panels.task_durations(read_input(spark, data_dir, "metric_samples"))


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages per second for each topic, excluding the broker's internal topics."""
    return panels.topic_rates(read_input(spark, data_dir, "metric_samples"))


def latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each series, with a flag for stale series."""
    return series.latest_values(read_input(spark, data_dir, "metric_samples"))


def broker_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return broker, topic, partition and consumer group counts and total lag per instance and minute."""
    return panels.broker_stats(read_input(spark, data_dir, "metric_samples"))


def server_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each database server's memory and CPU usage percentages per minute."""
    return panels.server_load(read_input(spark, data_dir, "metric_samples"))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every threshold breach in the metric history that lasted long enough to fire its rule."""
    return alerts.find_alert_episodes(
        read_input(spark, data_dir, "metric_samples"),
        read_input(spark, data_dir, "alert_rules"),
    )


def no_data_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a rule received no data from an instance, with the rule's no-data state."""
    rules = read_input(spark, data_dir, "alert_rules")
    return alerts.find_no_data_periods(
        read_input(spark, data_dir, "metric_samples"), rules
    )


def statsd_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the schedulers' StatsD lines into metric names, labels and values."""
    return statsd.parse_lines(read_input(spark, data_dir, "statsd_lines"))


def scheduler_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scheduler slots, queues, heartbeats, outcomes and durations per minute from raw StatsD lines."""
    return statsd.aggregate_per_minute(statsd_metrics(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag between the broker and the landed data, and the missing offset count, per partition."""
    layers = open_layers(spark, data_dir)
    landed_records = union_all(layers.raw(feed) for feed in FEEDS)
    return lag.partition_lag(
        read_input(spark, data_dir, "topic_messages"), landed_records
    )
