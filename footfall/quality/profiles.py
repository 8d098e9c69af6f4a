"""Data profiling for feeds, including issues that type conversion silently ignores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.counting import total
from footfall.functions.json_fields import (
    parse_json_object,
    with_pushdown_barrier,
    string_field_or_null,
    with_json_fields,
)
from footfall.functions.parsing import parse_timestamp
from footfall.layers.access import Layers
from footfall.layers.feeds import Feed
from footfall.layers.typed import type_messages
from footfall.sources.storage import stage

CARDINALITY_COLUMNS = (
    "click_id",
    "user_domain_id",
    "geo_country",
    "device_type",
    "utm_source",
    "utm_medium",
)
DISTRIBUTION_COLUMNS = ("event_type", "page_url_path")


def key_profile(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row of key statistics that explain the row count difference between raw and typed tables."""
    key_counts_df = type_messages(raw_df, feed).groupBy(feed.key).count()
    version_count = F.when(F.col(feed.key).isNotNull(), F.col("count"))
    return key_counts_df.agg(
        total("count").alias("stg_rows"),
        total(version_count).alias("keyed_rows"),
        F.count(feed.key).alias("distinct_keys"),
        F.coalesce(F.max(version_count), F.lit(0)).alias("most_versions"),
    )


def field_profile(raw_df: DataFrame, table_col: str) -> DataFrame:
    """Count how often each top-level JSON field is a non-empty string, empty, null, another type or missing.

    `table_col` identifies each row's source table. `raw_df` is expected to combine only a few raw tables.
    """
    parsed_df = raw_df.select(
        table_col,
        with_pushdown_barrier(parse_json_object(F.col("raw"))).alias("fields"),
    )
    fields_df = parsed_df.select(
        table_col,
        F.isnotnull("fields").alias("readable"),
        F.posexplode_outer("fields").alias("at", "field_name", "value"),
    )
    json_type = F.schema_of_variant("value")
    categories = ("texts", "empty_texts", "json_nulls", "other_types")
    category = (
        F.when(
            json_type == "STRING",
            F.when(F.col("value").cast("string") == "", "empty_texts").otherwise(
                "texts"
            ),
        )
        .when(json_type != "VOID", "other_types")
        .otherwise("json_nulls")
    )
    # Count each message only at its first field, so one pass yields both field counts and table totals.
    is_first_field = F.coalesce("at", F.lit(0)) == 0
    counts_df = stage(
        fields_df.withColumn("kind", category)
        .groupBy(table_col, "field_name")
        .agg(
            *[F.count_if(F.col("kind") == name).alias(name) for name in categories],
            F.count("*").alias("present"),
            F.count_if(is_first_field & F.col("readable")).alias("objects"),
            F.count_if(~F.col("readable")).alias("broken"),
        )
    )
    totals_df = counts_df.groupBy(table_col).agg(
        F.sum("objects").alias("readable"), F.sum("broken").alias("unreadable")
    )
    profile_df = counts_df.where(F.col("field_name").isNotNull()).join(
        F.broadcast(totals_df), table_col
    )
    missing_count = (F.col("readable") - F.col("present")).alias("absent")
    return profile_df.select(
        table_col, "field_name", *categories, missing_count, "unreadable"
    )


def timestamp_profile(raw_df: DataFrame, field: str) -> DataFrame:
    """Return each distinct string in a timestamp field with its parsed value and message count."""
    raw_timestamp = F.coalesce(
        string_field_or_null(F.col("message")[field], F.col("raw"), field), F.lit("")
    )
    messages_df = with_json_fields(raw_df, "raw", {field: "string"}, "message")
    counts_df = messages_df.groupBy(raw_timestamp.alias("ts_text")).agg(
        F.count("*").alias("messages")
    )
    return counts_df.select(
        "ts_text", parse_timestamp(F.col("ts_text")).alias("event_ts"), "messages"
    )


def traffic_profile(layers: Layers) -> DataFrame:
    """Compute the event count, the cardinality of six columns and the distribution of two others in one pass."""
    columns = (*CARDINALITY_COLUMNS, *DISTRIBUTION_COLUMNS)
    events_df = layers.enriched(*columns).withColumn("events", F.lit(""))
    value_counts_df = (
        events_df.unpivot([], events_df.columns, "column", "value")
        .groupBy("column", "value")
        .count()
    )
    zero_counts_df = layers.spark.range(1).select(
        F.explode(F.lit(["events", *CARDINALITY_COLUMNS])), F.lit(None), F.lit(0)
    )
    column, value = F.col("column"), F.col("value")
    is_distribution = column.isin(*DISTRIBUTION_COLUMNS)
    is_cardinality = column.isin(*CARDINALITY_COLUMNS)
    return (
        value_counts_df.union(zero_counts_df)
        .groupBy(
            F.when(is_distribution, column)
            .when(is_cardinality, "distinct")
            .otherwise("total")
            .alias("measure"),
            F.when(is_distribution, value).otherwise(column).alias("label"),
        )
        .agg(
            F.sum(
                F.when(is_cardinality, value.isNotNull().cast("int")).otherwise(
                    F.col("count")
                )
            ).alias("amount")
        )
    )
