"""Weekly cohort retention: how many new users return and purchase in subsequent weeks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import utc_date
from footfall.layers.shop import PURCHASE

COLUMNS = ("click_id", "event_ts", "event_type")


def weekly_cohorts(events: DataFrame, visit_users: DataFrame) -> DataFrame:
    """Return one row per cohort and week with at least one active user. Weeks start on Monday, in UTC.

    Events are pre-aggregated by visit and week before the join to `visit_users` on click_id.
    Both windows then have at most one row per week in each partition, regardless of user activity or cohort size.
    """
    week = F.trunc(utc_date("event_ts"), "week").alias("week")
    has_purchase = F.bool_or(F.col("event_type") == PURCHASE).alias("bought")
    visit_weeks = (
        events.dropna(subset=["click_id", "event_ts"])
        .groupBy("click_id", week)
        .agg(has_purchase)
    )
    with_user = visit_weeks.join(
        visit_users.where(F.isnotnull("user_domain_id")), "click_id"
    )
    user_weeks = with_user.groupBy("user_domain_id", "week").agg(
        F.bool_or("bought").alias("bought")
    )

    with_cohort = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_domain_id"))
    )
    week_no = (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no")
    cohort_weeks = with_cohort.groupBy("cohort_week", week_no).agg(
        F.count("*").alias("active_users"), F.count_if("bought").alias("buyers")
    )
    # Every user is active in their cohort's first week, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    retention = (F.col("active_users") / cohort_size).alias("retention")
    return cohort_weeks.select(
        "cohort_week",
        "week_no",
        cohort_size.alias("cohort_users"),
        "active_users",
        "buyers",
        retention,
    )
