"""Hourly traffic forecasting based on daily and weekly seasonality."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import HOUR

DAY_HOURS = 24
WEEK_HOURS = 168


def forecast_next_week(
    events: DataFrame, training_start: datetime, training_weeks: int
) -> DataFrame:
    """Fit on the weeks from `training_start` and return forecast and actual hourly event counts for the next week.

    The baseline is an hour-of-day profile scaled by a day-of-week factor. The historical hour-of-week mean is
    shrunk towards that baseline to the extent that week-to-week noise explains the residuals. Only the count
    aggregation scans the events; the window functions run on one row per hour.
    """
    training_hours = training_weeks * WEEK_HOURS
    start_epoch = int(training_start.timestamp())
    hour, count = F.col("hour"), F.col("count")
    hourly_counts = events.groupBy(
        F.floor((F.unix_seconds("event_ts") - start_epoch) / HOUR).alias("hour")
    ).count()
    hour_spine = events.sparkSession.range(
        training_hours + WEEK_HOURS, numPartitions=1
    ).toDF("hour")
    filled_counts = hour_spine.join(hourly_counts, "hour", "left").fillna({"count": 0})

    training_count = F.when(hour < training_hours, count)
    hour_of_week_stats = filled_counts.groupBy((hour % WEEK_HOURS).alias("slot")).agg(
        F.avg(training_count).alias("usual"),
        (F.variance(training_count) / training_weeks).alias("noise"),
        F.max(F.when(hour >= training_hours, count)).alias("actual_events"),
    )
    hour_of_week = F.col("slot")
    mean = F.col("usual")
    baseline = F.col("base")
    week_window = Window.partitionBy()
    hour_of_day_mean = F.avg(mean).over(Window.partitionBy(hour_of_week % DAY_HOURS))
    weekday_factor = F.try_divide(
        F.avg(mean).over(Window.partitionBy(F.floor(hour_of_week / DAY_HOURS))),
        F.avg(mean).over(week_window),
    )
    fitted = hour_of_week_stats.coalesce(1).withColumn(
        "base", hour_of_day_mean * F.coalesce(weekday_factor, F.lit(0.0))
    )
    baseline_mse = F.avg((mean - baseline) ** 2).over(week_window)
    history_weight = F.greatest(
        1 - F.try_divide(F.avg("noise").over(week_window), baseline_mse), F.lit(0.0)
    )
    return fitted.select(
        F.timestamp_seconds(start_epoch + (training_hours + hour_of_week) * HOUR).alias(
            "hour_start"
        ),
        "actual_events",
        ((1 - history_weight) * baseline + history_weight * mean).alias(
            "forecast_events"
        ),
    )


def root_mean_squared_error(forecast: DataFrame) -> float:
    return forecast.agg(
        F.sqrt(F.avg((F.col("forecast_events") - F.col("actual_events")) ** 2))
    ).first()[0]
