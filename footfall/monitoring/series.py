"""Resample irregular metric samples at regular intervals.

A series is identified by its metric, instance and labels. Each evaluation uses the series' samples from the
last five minutes. Work is therefore partitioned by series and evaluation `hour`, with a five-minute overlap
from the previous hour. This bounds how much of a series a task holds, however long its history is.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import HOUR, MICROS, MINUTE, seconds_between

LABELS = ("topic", "topic_partition", "consumergroup", "dag_id", "task_id")
TARGET_KEYS = ("instance_name", *LABELS)
SERIES_KEYS = ("metric", *TARGET_KEYS)

LOOKBACK_SECONDS = 5 * MINUTE


def filter_finite(samples: DataFrame) -> DataFrame:
    """Drop samples whose value is null, NaN or infinite."""
    return samples.where(F.abs("sample_value") < float("inf"))


def explode_by_hour(samples: DataFrame) -> DataFrame:
    """Emit each sample once for every epoch `hour` in which it falls within the lookback window."""
    first_second, last_second = _lookback_bounds()
    return samples.withColumn(
        "hour",
        F.explode(
            F.sequence(F.floor(first_second / HOUR), F.floor(last_second / HOUR))
        ),
    )


def evaluate_per_minute(samples: DataFrame, **aggregations: Column) -> DataFrame:
    """Evaluate the aggregations for each series at every whole minute with a finite sample in the lookback window."""
    return evaluate_at_steps(
        explode_by_hour(filter_finite(samples).distinct()),
        SERIES_KEYS,
        F.lit(MINUTE),
        **aggregations,
    )


def evaluate_at_steps(
    samples: DataFrame,
    keys: Sequence[str],
    step_seconds: Column,
    **aggregations: Column,
) -> DataFrame:
    """Evaluate the named aggregations per series at each step-aligned `eval_ts` with a sample in its lookback window.

    Expects deduplicated samples from `explode_by_hour`, and aggregations built with `gauge_value` or `rate`.
    Requires a single shuffle.
    """
    series_window = Window.partitionBy(*keys, "hour").orderBy("sample_ts")
    value = F.col("sample_value")
    previous_value = F.lag("sample_value").over(series_window)
    with_deltas = samples.withColumns(
        {
            "previous_ts": F.lag("sample_ts").over(series_window),
            "increase": F.when(value < previous_value, value).otherwise(
                value - previous_value
            ),
        }
    )
    first_second, last_second = _lookback_bounds()
    hour_start = F.col("hour") * HOUR
    first_step = F.ceil(F.greatest(first_second, hour_start) / step_seconds)
    last_step = F.floor(F.least(last_second, hour_start + HOUR - 1) / step_seconds)
    exploded = with_deltas.withColumn(
        "check",
        F.explode(F.when(first_step <= last_step, F.sequence(first_step, last_step))),
    )
    with_eval_ts = exploded.withColumn(
        "eval_ts", F.timestamp_seconds(F.col("check") * step_seconds)
    )
    return with_eval_ts.groupBy(*keys, "hour", "eval_ts").agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )


def gauge_value(column: str = "sample_value") -> Column:
    """Build an aggregate expression for a gauge's latest non-null value."""
    return F.max_by(column, F.when(F.isnotnull(column), F.col("sample_ts")))


def rate(window_seconds: int = LOOKBACK_SECONDS) -> Column:
    """Build an aggregate expression for a counter's per-second rate between the window's first and last samples.

    A decrease is treated as a counter reset. The rate is not extrapolated, and is null with fewer than two samples.
    """
    if not 0 < window_seconds <= LOOKBACK_SECONDS:
        raise ValueError(
            f"a rate's window is 1 to {LOOKBACK_SECONDS} seconds, not {window_seconds}"
        )

    def when_in_window(ts_column: str, value_column: str) -> Column:
        age_micros = F.unix_micros("eval_ts") - F.unix_micros(ts_column)
        return F.when(age_micros < window_seconds * MICROS, F.col(value_column))

    elapsed = seconds_between(
        F.min(when_in_window("sample_ts", "sample_ts")), F.max("sample_ts")
    )
    return F.try_divide(F.sum(when_in_window("previous_ts", "increase")), elapsed)


def latest_sample_time(samples: DataFrame) -> Column:
    """Return the timestamp of the latest finite sample, which is used as the current time."""
    return filter_finite(samples).agg(F.max("sample_ts")).scalar()


def latest_values(samples: DataFrame) -> DataFrame:
    """Return each series' latest finite sample, flagged as `stale` if it is outside the lookback window."""
    latest = (
        filter_finite(samples)
        .groupBy(*SERIES_KEYS)
        .agg(F.max("sample_ts").alias("sample_ts"), gauge_value().alias("sample_value"))
    )
    return latest.withColumn(
        "stale",
        seconds_between("sample_ts", latest_sample_time(samples)) >= LOOKBACK_SECONDS,
    )


def _lookback_bounds() -> tuple[Column, Column]:
    """Return the first and last epoch seconds whose lookback window includes the sample."""
    has_fraction = F.pmod(F.unix_micros("sample_ts"), F.lit(MICROS)) > 0
    first_second = F.unix_seconds("sample_ts") + has_fraction.cast("int")
    return first_second, first_second + LOOKBACK_SECONDS - 1
