"""Threshold alerts: a rule evaluates each series of its metric at a fixed interval and fires on a sustained breach.

Rules are stored in a table, so any number of them can be evaluated in one pass over the samples.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.monitoring.series import (
    SERIES_KEYS,
    TARGET_KEYS,
    evaluate_at_steps,
    explode_by_hour,
    filter_finite,
    gauge_value,
    latest_sample_time,
    rate,
)
from footfall.operators.spans import merge_runs

# Identifies a (rule, series) pair. The interval is determined by the rule and included so that it survives grouping.
ALERT_KEYS = ("rule_name", "interval_seconds", *TARGET_KEYS)


def match_samples_to_rules(samples: DataFrame, rules: DataFrame) -> DataFrame:
    """Join finite samples to active rules, as either the rule's `sample_value` or a percent rule's `divisor`."""
    metrics = F.array(
        "metric", F.when(F.col("rule_kind") == "percent", F.col("divisor_metric"))
    )
    operands = _active_rules(rules).select(
        "rule_name", "interval_seconds", F.posexplode(metrics).alias("role", "metric")
    )
    value = F.col("sample_value")
    is_divisor = F.col("role") == 1
    operand_columns = (
        F.when(~is_divisor, value).alias("sample_value"),
        F.when(is_divisor, value).alias("divisor"),
    )
    return (
        filter_finite(samples)
        .join(operands, "metric")
        .select(*ALERT_KEYS, "sample_ts", *operand_columns)
    )


def evaluate_rules(hourly_samples: DataFrame, rules: DataFrame) -> DataFrame:
    """Evaluate matched, hour-bucketed samples into one row per alert and check. `breach` is null if there is no value."""
    deduplicated = hourly_samples.groupBy(*ALERT_KEYS, "hour", "sample_ts").agg(
        F.max("sample_value").alias("sample_value"), F.max("divisor").alias("divisor")
    )
    evaluations = evaluate_at_steps(
        deduplicated,
        ALERT_KEYS,
        F.col("interval_seconds"),
        level=gauge_value(),
        rate=rate(),
        divisor=gauge_value("divisor"),
    )
    kind = F.col("rule_kind")
    comparison = F.col("comparison")
    threshold = F.col("threshold")
    value = (
        F.when(kind == "gauge", F.col("level"))
        .when(kind == "rate", F.col("rate"))
        .when(kind == "percent", F.try_divide(100 * F.col("level"), "divisor"))
    )
    is_breach = ((comparison == ">") & (value > threshold)) | (
        (comparison == "<") & (value < threshold)
    )
    with_rules = evaluations.join(rules.drop("interval_seconds"), "rule_name")
    return with_rules.select(
        *ALERT_KEYS,
        "hour",
        "eval_ts",
        F.when(value.isNotNull(), is_breach).alias("breach"),
    )


def merge_hourly_runs(checks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive checks into spans within each hour. This pre-aggregation leaves few spans to sort per key."""
    return merge_runs(
        _checks_to_spans(checks), [*keys, "hour"], F.col("interval_seconds")
    )


def firing_time(pending_at: str) -> Column:
    """Return the first check time at which a breach starting at `pending_at` has lasted for the rule's hold time."""
    interval = F.col("interval_seconds")
    delay_seconds = F.ceil(F.greatest("hold_seconds", F.lit(0)) / interval) * interval
    return F.timestamp_seconds(F.unix_seconds(pending_at) + delay_seconds)


def last_check_time(timestamp: Column) -> Column:
    """Return the time of the rule's last check at or before `timestamp`."""
    interval = F.col("interval_seconds")
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / interval) * interval)


def find_alert_episodes(samples: DataFrame, rules: DataFrame) -> DataFrame:
    """Return every run of consecutive breaches that lasted long enough to fire."""
    checks = evaluate_rules(
        explode_by_hour(match_samples_to_rules(samples, rules)), rules
    )
    breach_runs = merge_runs(
        merge_hourly_runs(checks.where("breach"), ALERT_KEYS),
        ALERT_KEYS,
        F.col("interval_seconds"),
    )
    episodes = breach_runs.join(rules.drop("interval_seconds"), "rule_name").select(
        "rule_name",
        *SERIES_KEYS,
        F.col("span_start").alias("pending_at"),
        firing_time("span_start").alias("firing_at"),
        F.col("span_end").alias("last_breach_at"),
    )
    return episodes.where(F.col("firing_at") <= F.col("last_breach_at"))


def find_no_data_periods(samples: DataFrame, rules: DataFrame) -> DataFrame:
    """Return runs of checks with no value from an instance, for rules whose `no_data_state` is not OK.

    An instance is monitored from its first sample to the latest sample overall. Empty checks are never generated:
    periods are the gaps between runs of checks with data, so even a years-long outage takes one row.
    """
    rules = _active_rules(rules).where(F.col("no_data_state") != "OK")
    keys = ("rule_name", "interval_seconds", "instance_name")
    now = latest_sample_time(samples)

    checks = evaluate_rules(
        explode_by_hour(match_samples_to_rules(samples, rules)), rules
    )
    checks_with_data = (
        checks.where(F.isnotnull("breach")).select(*keys, "hour", "eval_ts").distinct()
    )

    # Add a sentinel check just outside each end of the monitored range to detect leading and trailing gaps.
    first_seen = (
        filter_finite(samples)
        .groupBy("metric", "instance_name")
        .agg(F.min("sample_ts").alias("since"))
    )
    before_first_sample = F.timestamp_micros(F.unix_micros("since") - 1)
    sentinel_times = F.array(
        last_check_time(before_first_sample), _add_intervals(last_check_time(now), 1)
    )
    sentinels = first_seen.join(rules, "metric").select(
        *keys, F.explode(sentinel_times).alias("eval_ts")
    )
    spans = (
        merge_hourly_runs(checks_with_data, keys)
        .drop("hour")
        .unionByName(_checks_to_spans(sentinels))
    )

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("span_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = spans.select(
        *keys,
        _add_intervals(F.max("span_end").over(preceding_window), 1).alias(
            "first_check"
        ),
        _add_intervals(F.col("span_start"), -1).alias("last_check"),
    )
    periods = gaps.where(F.col("first_check") <= F.least("last_check", now))
    duration_seconds = F.unix_seconds("last_check") - F.unix_seconds("first_check")
    return periods.join(rules.drop("interval_seconds"), "rule_name").select(
        "rule_name",
        "instance_name",
        "first_check",
        "last_check",
        (F.floor(duration_seconds / F.col("interval_seconds")) + 1).alias("checks"),
        F.col("no_data_state").alias("alert_state"),
        (duration_seconds >= F.col("hold_seconds")).alias("held"),
    )


def _checks_to_spans(checks: DataFrame) -> DataFrame:
    return checks.withColumns(
        {"span_start": F.col("eval_ts"), "span_end": F.col("eval_ts")}
    ).drop("eval_ts")


def _active_rules(rules: DataFrame) -> DataFrame:
    return rules.where(F.col("interval_seconds") > 0)


def _add_intervals(check_time: Column, count: int) -> Column:
    return F.timestamp_seconds(
        F.unix_seconds(check_time) + count * F.col("interval_seconds")
    )
