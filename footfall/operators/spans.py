"""Gaps-and-islands operators that merge nearby time spans into runs, such as sessions or alert episodes.

A span is a row with `span_start` and `span_end`. Each key's spans are sorted in a single task, so their count
should be bounded by the time range rather than by event volume. `to_spans` produces such spans.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import MICROS, period_number


def to_spans(
    df: DataFrame, keys: Sequence[str], timestamp_col: str, gap_seconds: int
) -> DataFrame:
    """Aggregate timestamps into one span per key and `period` of `gap_seconds`, with the row count in `rows`.

    No gap within a period can exceed `gap_seconds`, so this pre-aggregation does not change the runs.
    """
    return df.groupBy(
        *keys, period_number(timestamp_col, gap_seconds).alias("period")
    ).agg(
        F.min(timestamp_col).alias("span_start"),
        F.max(timestamp_col).alias("span_end"),
        F.count("*").alias("rows"),
    )


def number_runs(
    spans_df: DataFrame, keys: Sequence[str], gap_seconds: Column | int
) -> DataFrame:
    """Add a 1-based `run_no` per key. A gap of more than `gap_seconds` after all earlier spans starts a new run."""
    window = Window.partitionBy(*keys).orderBy("span_start")
    max_previous_end = F.max("span_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("span_start") - F.unix_micros(max_previous_end)
    is_new_run = F.when(
        gap_micros <= F.lit(gap_seconds).cast("bigint") * MICROS, 0
    ).otherwise(1)
    flagged_df = spans_df.withColumn("_opens_run", is_new_run)
    return flagged_df.withColumn("run_no", F.sum("_opens_run").over(window)).drop(
        "_opens_run"
    )


def merge_runs(
    spans_df: DataFrame,
    keys: Sequence[str],
    gap_seconds: Column | int,
    *agg_exprs: Column
) -> DataFrame:
    """Merge each run into a single span and compute `agg_exprs` over its input spans."""
    runs = number_runs(spans_df, keys, gap_seconds).groupBy(*keys, "run_no")
    bounds = (
        F.min("span_start").alias("span_start"),
        F.max("span_end").alias("span_end"),
    )
    return runs.agg(*bounds, *agg_exprs).drop("run_no")
