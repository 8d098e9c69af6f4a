"""Chart datasets. Every sort is a total ordering, so row limits give deterministic results."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.dashboard.filters import Filters
from footfall.functions.counting import total
from footfall.functions.formatting import rounded_percent
from footfall.functions.times import HOUR, MINUTE, floor_time
from footfall.layers.access import Layers
from footfall.layers.feeds import BROWSER
from footfall.layers.marts import CAMPAIGN, EVENTS_ENRICHED, PAGES
from footfall.layers.shop import CONFIRMATION, HOME
from footfall.layers.tables import EVENTS, LAYERS, QUALITY_SUMMARY
from footfall.layers.warehouse import Warehouse
from footfall.operators.frames import union_with_label, top_rows
from footfall.operators.ordered import with_previous_and_earliest
from footfall.sources.storage import stage

# Row limit for each chart.
MAX_TIME_BUCKETS = 10_000
MAX_DEVICES = 100
MAX_COUNTRIES = 500
MAX_CAMPAIGNS = 100
MAX_FUNNEL_STEPS = 20

# ISO 8601 durations mapped to seconds. Each is a multiple of the finest grain.
TIME_GRAINS = {"PT5M": 5 * MINUTE, "PT1H": HOUR}


def descending_order(metric: str, *tiebreakers: str) -> list[Column]:
    """Return a sort order of `metric` descending, then `tiebreakers` ascending with nulls last."""
    return [F.desc(metric), *map(F.asc_nulls_last, tiebreakers)]


def visit_activity(
    events: DataFrame, visit_context: DataFrame | None = None
) -> DataFrame:
    """Count events per visit and join the visit context, if given. Events without a visit share one row.

    Aggregating before the join reduces each hot visit to one row, which avoids join skew.
    """
    counts = [F.count("*").alias("events")]
    if "page_url_path" in events.columns:
        path = F.col("page_url_path")
        counts += [
            F.count_if(path == HOME).alias("at_home"),
            F.count_if(path == CONFIRMATION).alias("confirmed"),
        ]
    activity = events.groupBy("click_id").agg(*counts)
    return (
        activity
        if visit_context is None
        else activity.join(visit_context, "click_id", "left")
    )


def headline_metrics(activity: DataFrame) -> DataFrame:
    """Compute event, user and visit counts, events per visit, and conversion (confirmation / home page events)."""
    return activity.agg(
        total("events").alias("total_events"),
        F.count_distinct("user_domain_id").alias("unique_users"),
        F.count("click_id").alias("unique_sessions"),
        F.try_divide(F.sum("events"), F.count("click_id")).alias("events_per_visit"),
        F.coalesce(
            F.try_divide(F.sum("confirmed"), F.sum("at_home")), F.lit(0.0)
        ).alias("conversion"),
    )


def engagement_metrics(activity: DataFrame) -> DataFrame:
    """Compute counts and rates of bounced (single-event) and converted (reached confirmation) visits."""
    counts = activity.where(F.isnotnull("click_id")).agg(
        F.count("*").alias("visits"),
        F.count_if(F.col("events") == 1).alias("bounced_visits"),
        F.count_if(F.col("confirmed") > 0).alias("converted_visits"),
    )
    rates = {"bounce_rate": "bounced_visits", "visit_conversion": "converted_visits"}
    return counts.withColumns(
        {rate: F.try_divide(numerator, "visits") for rate, numerator in rates.items()}
    )


def count_events_by(activity: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the top `limit` values of a visit column by event count."""
    return top_rows(
        activity.groupBy(column).agg(F.sum("events").alias("events")),
        descending_order("events", column),
        limit,
    )


def events_over_time(events: DataFrame, limit: int = MAX_TIME_BUCKETS) -> DataFrame:
    """Count events per time bucket at each grain. Events without a timestamp share a null bucket."""
    base_counts = events.groupBy(
        floor_time("event_ts", min(TIME_GRAINS.values())).alias("start")
    ).count()

    def roll_up(seconds: int) -> DataFrame:
        buckets = base_counts.groupBy(
            floor_time("start", seconds).alias("bucket_start")
        )
        return top_rows(
            buckets.agg(F.sum("count").alias("events")),
            descending_order("events", "bucket_start"),
            limit,
        )

    return union_with_label(
        "grain", {grain: roll_up(seconds) for grain, seconds in TIME_GRAINS.items()}
    )


def campaign_table(daily_campaigns: DataFrame, limit: int = MAX_CAMPAIGNS) -> DataFrame:
    """Return the top campaigns by event count. Users and visits are sums of daily counts, not distinct counts."""
    metrics = {"clicks": "clicks", "users": "uniq_users", "sessions": "uniq_sessions"}
    campaigns = daily_campaigns.where(F.col("utm_source").isNotNull()).groupBy(
        *CAMPAIGN
    )
    totals = campaigns.agg(
        *[F.sum(daily_column).alias(name) for name, daily_column in metrics.items()]
    )
    return top_rows(totals, descending_order("clicks", *CAMPAIGN), limit)


def page_funnel(daily_pages: DataFrame, max_steps: int = MAX_FUNNEL_STEPS) -> DataFrame:
    """Return the most viewed pages, with pageviews as a percentage of the top page's."""
    pages = daily_pages.groupBy("page_url_path").agg(
        F.sum("pageviews").alias("pageviews")
    )
    funnel = top_rows(
        pages, descending_order("pageviews", "page_url_path"), max_steps, "step_no"
    )
    first_step_views = F.first("pageviews").over(Window.orderBy("step_no"))
    return funnel.withColumn(
        "pct_of_first", 100 * F.col("pageviews") / first_step_views
    )


def step_conversion(daily_pages: DataFrame) -> DataFrame:
    """Add each daily page row's visits as a percentage of the previous row's, ordered by pageviews descending."""
    steps = with_previous_and_earliest(
        daily_pages,
        [],
        descending_order("pageviews", "event_date", "page_url_path"),
        F.col("uniq_clicks"),
    )
    conversion = rounded_percent(F.col("uniq_clicks"), F.col("previous"))
    return steps.select(*daily_pages.columns, conversion.alias("conversion_pct"))


def rows_by_layer(layers: Layers) -> DataFrame:
    """Count events in each layer, with labels that sort from raw to mart.

    For a warehouse, the counts come from the stored quality summary and so reflect its last run.
    """
    table_names = (
        BROWSER.raw_name,
        BROWSER.typed_name,
        EVENTS.name,
        EVENTS_ENRICHED.name,
    )
    labels = [f"{position} · {layer}" for position, layer in enumerate(LAYERS, start=1)]
    if isinstance(layers, Warehouse):
        label = F.coalesce(
            *[
                F.when(F.col("table_name") == name, text)
                for name, text in zip(table_names, labels)
            ]
        )
        row_counts = layers.read(QUALITY_SUMMARY).where("check_name = 'total_rows'")
        return row_counts.select(
            label.alias("layer_label"), F.col("check_value").alias("row_count")
        ).dropna()
    tables = (
        layers.raw(BROWSER),
        layers.typed(BROWSER),
        layers.events("event_id"),
        layers.enriched("event_id"),
    )
    counts = [df.agg(F.count("*").alias("row_count")) for df in tables]
    return union_with_label("layer_label", dict(zip(labels, counts)))


def refresh_charts(layers: Layers, filters: Filters = Filters()) -> DataFrame:
    """Build five charts as (chart, label, amount) rows. A filter applies only if a chart's mart has its column."""
    events = layers.shared(
        layers.events(
            "click_id", "browser_name", *PAGES.event_columns, days=filters.days
        )
    )
    visit_context = layers.visit_context("user_domain_id", "device_type", "geo_country")
    activity = stage(
        filters.apply(visit_activity(filters.apply(events), visit_context))
    )
    kpi_columns = ("total_events", "unique_users", "events_per_visit", "conversion")
    charts = {
        "kpi": headline_metrics(activity).unpivot([], kpi_columns, "label", "amount"),
        "device": count_events_by(activity, "device_type", MAX_DEVICES),
        "country": count_events_by(activity, "geo_country", MAX_COUNTRIES),
        "funnel": page_funnel(filters.apply(PAGES.over(events))).select(
            "page_url_path", "pageviews"
        ),
        "layers": filters.apply(rows_by_layer(layers)),
    }
    return union_with_label(
        "chart", {name: df.toDF("label", "amount") for name, df in charts.items()}
    )
