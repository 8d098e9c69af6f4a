"""Predefined queries that run the batch jobs.

Each query runs its job on a directory's raw messages in a new warehouse under `spark.checkpoint.dir` and
returns the stored output. The input directory is not modified. Queries that initialise their warehouse leave
its four databases, named `warehouse_<id>_<layer>`, in the session catalog.
"""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.example import LOAD_TIME, MID_FEBRUARY, START_OF_MARCH
from footfall.layers.access import DerivedLayers
from footfall.layers.entities import EVENT, VISIT, Entity
from footfall.layers.feeds import GEO, FieldKind
from footfall.layers.marts import TRAFFIC_GROUP
from footfall.layers.opening import derive_layers, open_layers
from footfall.layers.typed import type_messages
from footfall.layers.warehouse import Warehouse
from footfall.plans import loads
from footfall.plans.gated_run import run_gated
from footfall.sources.storage import stage


def gated_run_report(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Return the step results of the batch pipeline, which stops before the summary if there are orphan events."""
    return run_gated(_create_raw_warehouse(spark, data_dir), load_time).to_frame(spark)


def upserted_visits(
    spark: SparkSession,
    data_dir: str,
    first_load: datetime = START_OF_MARCH,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Return the visit table after upserting two disjoint message batches. The later batch takes precedence."""
    return _upsert_in_two_loads(
        derive_layers(spark, data_dir, load_time), VISIT, first_load
    )


def upserted_events(
    spark: SparkSession,
    data_dir: str,
    first_load: datetime = START_OF_MARCH,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Return the event table after upserting two disjoint message batches. The later batch takes precedence."""
    return _upsert_in_two_loads(
        derive_layers(spark, data_dir, load_time), EVENT, first_load
    )


def refreshed_daily_traffic(
    spark: SparkSession, data_dir: str, first_load: datetime = START_OF_MARCH
) -> DataFrame:
    """Return the refreshed daily traffic table with each group's event count from before the refresh."""
    layers = derive_layers(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    # Wrap the join keys in a struct to make the join null-safe.
    join_key = F.struct(*TRAFFIC_GROUP).alias("group")
    initial_df = loads.refresh_daily_traffic(
        warehouse, layers.landed(before=first_load)
    )
    before_df = stage(
        initial_df.select(join_key, F.col("events").alias("events_before"))
    )
    return (
        loads.refresh_daily_traffic(warehouse, layers)
        .select("*", join_key)
        .join(before_df, "group", "left")
        .drop("group")
    )


def retyped_latitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each visit before and after replaying the raw geo messages with latitude typed as an integer."""
    warehouse = loads.copy_raw(
        open_layers(spark, data_dir), Warehouse.scratch(spark), feeds=[GEO]
    )
    loads.load_typed(warehouse, [GEO])
    before_df = stage(
        warehouse.typed(GEO).select(
            "click_id", F.col("geo_latitude").alias("latitude_before")
        )
    )

    strict_feed = GEO.retyped(geo_latitude=FieldKind.INTEGER)
    loads.load_typed(warehouse, [strict_feed])
    after_df = warehouse.typed(strict_feed).select(
        "click_id", "geo_latitude", "parse_errors"
    )
    quarantined_by_visit = type_messages(
        warehouse.quarantine(strict_feed), strict_feed
    ).groupBy("click_id")
    quarantine_counts_df = quarantined_by_visit.agg(F.count("*").alias("quarantined"))
    return (
        before_df.join(after_df, "click_id")
        .join(quarantine_counts_df, "click_id", "left")
        .fillna({"quarantined": 0})
    )


def _create_raw_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return loads.copy_raw(
        open_layers(spark, data_dir), Warehouse.scratch(spark).initialise()
    )


def _upsert_in_two_loads(
    layers: DerivedLayers, entity: Entity, first_load: datetime
) -> DataFrame:
    warehouse = Warehouse.scratch(layers.spark)
    for batch in (layers.landed(before=first_load), layers.landed(since=first_load)):
        warehouse.merge(
            entity.table, batch.assembled(entity, batch.load_time), batch.load_time
        )
    return warehouse.read(entity.table)
