"""Inactivity-based sessionization. Visits have no timeout, so sessions are derived from users and event times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import MINUTE
from footfall.operators.spans import number_runs, to_spans
from footfall.sources.storage import stage

INACTIVITY_SECONDS = 30 * MINUTE


def sessionize_events(
    events: DataFrame, visit_users: DataFrame, gap_seconds: int = INACTIVITY_SECONDS
) -> DataFrame:
    """Return one row per user session, splitting on gaps longer than `gap_seconds`.

    To avoid sorting events, they are pre-aggregated to one span per visit and time bucket before the join to
    `visit_users` on click_id. The number of buckets per user is bounded by the time range, regardless of event volume.
    """
    valid_events = events.where(F.isnotnull("click_id") & F.isnotnull("event_ts"))
    known_users = visit_users.where(F.isnotnull("user_domain_id"))
    spans = stage(
        to_spans(valid_events, ["click_id"], "event_ts", gap_seconds).join(
            known_users, "click_id"
        )
    )

    period_keys = ["user_domain_id", "period"]
    bounds = (
        F.min("span_start").alias("span_start"),
        F.max("span_end").alias("span_end"),
    )
    numbered_periods = number_runs(
        spans.groupBy(*period_keys).agg(*bounds), ["user_domain_id"], gap_seconds
    )
    return (
        spans.join(
            numbered_periods.select(*period_keys, F.col("run_no").alias("session_no")),
            period_keys,
        )
        .groupBy("user_domain_id", "session_no")
        .agg(
            F.min("span_start").alias("session_start"),
            F.max("span_end").alias("session_end"),
            F.sum("rows").alias("events"),
            F.count_distinct("click_id").alias("visits"),
        )
    )
