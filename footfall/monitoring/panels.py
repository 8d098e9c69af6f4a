"""Per-minute dashboard panels for the databases, brokers and schedulers."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import MICROS, MINUTE
from footfall.monitoring import metric_names as names
from footfall.monitoring.series import (
    LABELS,
    SERIES_KEYS,
    TARGET_KEYS,
    evaluate_per_minute,
    gauge_value,
    rate,
)

RATE_WINDOWS_SECONDS = (MINUTE, 5 * MINUTE)


def counter_rates(
    samples: DataFrame, windows: tuple[int, ...] = RATE_WINDOWS_SECONDS
) -> DataFrame:
    """Compute each counter's per-second rate over each window."""
    counters = samples.where(_is_counter())
    aggregations = {str(seconds): rate(seconds) for seconds in windows}
    rates = evaluate_per_minute(counters, **aggregations).unpivot(
        [*SERIES_KEYS, "eval_ts"], list(aggregations), "window", "per_second"
    )
    window_seconds = F.col("window").cast("int").alias("window_seconds")
    return rates.where(F.isnotnull("per_second")).select(
        *SERIES_KEYS, window_seconds, "eval_ts", "per_second"
    )


def gauge_values(samples: DataFrame) -> DataFrame:
    """Return the latest value per minute of each gauge, such as memory, queued tasks, parts or consumer group lag."""
    return evaluate_per_minute(samples.where(~_is_counter()), level=gauge_value()).drop(
        "hour"
    )


def task_durations(samples: DataFrame) -> DataFrame:
    """Compute each scheduled task's run rate and mean duration over the last five minutes."""
    rates = evaluate_per_minute(
        samples.where(F.col("metric").isin(names.TASK_SECONDS, names.TASK_RUNS)),
        rate=rate(),
    )
    pivoted_rates = rates.groupBy(*TARGET_KEYS, "eval_ts").agg(
        F.max(_when_metric(names.TASK_RUNS, "rate")).alias("runs_per_second"),
        F.max(_when_metric(names.TASK_SECONDS, "rate")).alias("busy"),
    )
    complete_rates = pivoted_rates.where(
        F.isnotnull("runs_per_second") & F.isnotnull("busy")
    )
    return complete_rates.withColumn(
        "mean_seconds", F.try_divide("busy", "runs_per_second")
    ).drop("busy")


def topic_rates(samples: DataFrame) -> DataFrame:
    """Compute messages per second for each non-internal topic, summed across partitions and instances."""
    is_user_topic = F.isnull("topic") | ~F.col("topic").startswith(
        names.INTERNAL_TOPIC_PREFIX
    )
    rates = evaluate_per_minute(
        samples.where((F.col("metric") == names.TOPIC_OFFSET) & is_user_topic),
        rate=rate(),
    )
    return (
        rates.where(F.isnotnull("rate"))
        .groupBy("topic", "eval_ts")
        .agg(
            F.sum("rate").alias("messages_per_second"),
            F.count("*").alias("series_count"),
        )
    )


def broker_stats(samples: DataFrame) -> DataFrame:
    """Return the broker, topic, partition and consumer group counts and the total lag reported by each instance."""
    broker_samples = samples.where(
        F.col("metric").isin(names.BROKERS, names.TOPIC_PARTITIONS, names.CONSUMER_LAG)
    )
    topic_or_group = F.coalesce(
        _when_metric(names.TOPIC_PARTITIONS, "topic"),
        _when_metric(names.CONSUMER_LAG, "consumergroup"),
    )
    subtotals = (
        evaluate_per_minute(broker_samples, level=gauge_value())
        .groupBy("instance_name", "eval_ts", "metric", topic_or_group.alias("subject"))
        .agg(F.sum("level").alias("level"))
    )
    return subtotals.groupBy("instance_name", "eval_ts").agg(
        F.sum(_when_metric(names.BROKERS, "level")).alias("brokers"),
        F.count(_when_metric(names.TOPIC_PARTITIONS, "subject")).alias("topics"),
        F.sum(_when_metric(names.TOPIC_PARTITIONS, "level")).alias("total_partitions"),
        F.count(_when_metric(names.CONSUMER_LAG, "subject")).alias("consumer_groups"),
        F.sum(_when_metric(names.CONSUMER_LAG, "level")).alias("total_lag"),
    )


def server_load(samples: DataFrame) -> DataFrame:
    """Compute each database server's memory usage and one-minute CPU usage as percentages."""
    metric = F.col("metric")
    is_core_metric = metric.startswith(names.CORE_PREFIX)
    is_load_metric = is_core_metric | metric.isin(
        names.MEMORY_USED, names.MEMORY_TOTAL, names.CPU_MICROSECONDS
    )
    server_samples = samples.where(is_load_metric & F.coalesce(*LABELS).isNull())
    memory_used, memory_total = (
        F.max(_when_metric(name, "level"))
        for name in (names.MEMORY_USED, names.MEMORY_TOTAL)
    )
    single_core_pct = F.max(_when_metric(names.CPU_MICROSECONDS, "rate")) / (
        MICROS / 100
    )
    usage = (
        evaluate_per_minute(server_samples, level=gauge_value(), rate=rate(MINUTE))
        .groupBy("instance_name", "eval_ts")
        .agg(
            F.try_divide(100 * memory_used, memory_total).alias("memory_pct"),
            F.try_divide(single_core_pct, F.count_if(is_core_metric)).alias("cpu_pct"),
        )
    )
    return usage.where(F.coalesce("memory_pct", "cpu_pct").isNotNull())


def _is_counter() -> Column:
    metric = F.col("metric")
    has_suffix = reduce(or_, map(metric.endswith, names.COUNTER_SUFFIXES))
    return (
        has_suffix
        | metric.startswith(names.COUNTER_PREFIX)
        | (metric == names.TOPIC_OFFSET)
    )


def _when_metric(metric: str, column: str) -> Column:
    return F.when(F.col("metric") == metric, F.col(column))
