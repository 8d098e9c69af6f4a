"""Serve dashboard data from a persisted warehouse's catalog views and stored quality summary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.dashboard.charts import rows_by_layer
from footfall.layers import marts
from footfall.layers.access import ALL_DAYS, DateRange, filter_range
from footfall.layers.catalog import VIEW_LAYER
from footfall.layers.tables import QUALITY_SUMMARY
from footfall.layers.warehouse import Warehouse
from footfall.operators.frames import union_with_label

# The aggregate expression that summarises each view.
HEADLINE_METRICS = {
    marts.EVENTS_ENRICHED.name: "count(DISTINCT user_domain_id)",
    marts.TRAFFIC.name: "sum(uniq_clicks)",
    marts.PAGES.name: "sum(pageviews)",
    marts.DQ_ERRORS.name: "sum(rows_cnt)",
    marts.VISIT_DAYS.name: "sum(events_count)",
    marts.CAMPAIGNS.name: "sum(uniq_users)",
}


def read_view(warehouse: Warehouse, view: str, days: DateRange = ALL_DAYS) -> DataFrame:
    """Read a view through the SQL catalog. Event partitions outside `days` are pruned."""
    return filter_range(warehouse.catalog.read(VIEW_LAYER, view), "event_date", *days)


def dataset_overview(warehouse: Warehouse, days: DateRange = ALL_DAYS) -> DataFrame:
    """Return each view's daily row count and headline metric, plus the layer chart. Reads no raw or typed tables."""

    def summarise_by_day(view: str) -> DataFrame:
        grouped = read_view(warehouse, view, days).groupBy(
            F.col("event_date").cast("string").alias("label")
        )
        return grouped.agg(
            F.count("*").alias("row_count"),
            F.expr(HEADLINE_METRICS[view]).alias("amount"),
        )

    layer_counts = rows_by_layer(warehouse).selectExpr(
        "layer_label AS label", "1L AS row_count", "row_count AS amount"
    )
    return union_with_label(
        "dataset",
        {
            **{view: summarise_by_day(view) for view in HEADLINE_METRICS},
            QUALITY_SUMMARY.name: layer_counts,
        },
    )
