"""Approximate aggregations using fixed-size sketches, where an exact result would shuffle every value."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import seconds_between, utc_date
from footfall.layers.access import Layers

# 2**14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8 percent.
SKETCH_BITS = 14

DELAY_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# A frequent-items sketch with n counters has a maximum error of this factor / n, as a fraction of all rows.
_FREQUENT_ITEMS_ERROR_FACTOR = 3.5
_MERGE_GROUPS = 256


def build_daily_sketches(layers: Layers) -> DataFrame:
    """Build daily event counts and mergeable HLL sketches of users and visits. Skips events without a timestamp."""
    timestamped_events = layers.events("click_id", "event_ts", "event_date").where(
        F.col("event_ts").isNotNull()
    )
    visit_days = timestamped_events.groupBy("click_id", "event_date").count()
    return (
        visit_days.join(layers.visit_context("user_domain_id"), "click_id", "left")
        .groupBy("event_date")
        .agg(
            F.sum("count").alias("events"),
            F.hll_sketch_agg("user_domain_id", SKETCH_BITS).alias("users"),
            F.hll_sketch_agg("click_id", SKETCH_BITS).alias("visits"),
        )
    )


def roll_up_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and visits per day, week, month and overall. Each ID counts once per period."""
    day = F.col("event_date")
    starts = {
        "day": day,
        "week": F.trunc(day, "week"),
        "month": F.trunc(day, "month"),
        "all": F.lit(None),
    }
    periods = daily_sketches.withColumns(starts).unpivot(
        ["events", "users", "visits"], list(starts), "grain", "period_start"
    )

    def estimate_distinct(sketch_column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_column)).alias(
            f"{sketch_column}_estimate"
        )

    return periods.groupBy("grain", "period_start").agg(
        F.sum("events").alias("events"),
        estimate_distinct("users"),
        estimate_distinct("visits"),
    )


def delivery_delays(messages: DataFrame) -> DataFrame:
    """Estimate event-to-ingestion delay percentiles per ingestion date for typed browser messages."""
    delays = messages.where(F.col("event_ts").isNotNull()).select(
        utc_date("ingest_ts").alias("ingest_date"),
        seconds_between("event_ts", "ingest_ts").alias("delay"),
    )
    quantiles = F.percentile_approx(
        "delay", list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return delays.groupBy("ingest_date").agg(
        F.count("*").alias("messages"),
        *[quantiles[index].alias(name) for index, name in enumerate(DELAY_QUANTILES)],
        F.max("delay").alias("max_seconds"),
    )


def find_frequent_values(df: DataFrame, column: str, share: float) -> DataFrame:
    """Find, in one pass, every value that occurs in at least `share` of the rows, and none below `share / 2`.

    Each result has an `estimate` of its row count and the `total` row count. The estimate is accurate to
    within `share / 4` of the total.
    """
    num_counters = F.lit(math.ceil(_FREQUENT_ITEMS_ERROR_FACTOR / (share / 4)))
    # Merge the per-task sketches in groups first, so that no single task has to merge them all.
    groups = df.withColumn("group", F.spark_partition_id() % _MERGE_GROUPS).groupBy(
        "group"
    )
    sketch = F.call_function("approx_top_k_accumulate", F.col(column), num_counters)
    partial_sketches = groups.agg(sketch.alias("sketch"), F.count("*").alias("rows"))
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    candidates = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(math.ceil(2 / share))
    )
    summary = partial_sketches.groupBy(F.lit(True)).agg(
        candidates.alias("candidates"), F.sum("rows").alias("total")
    )
    estimates = summary.select(
        F.inline("candidates").alias(column, "estimate"), "total"
    )
    return estimates.where(F.col("estimate") >= 0.75 * share * F.col("total"))
