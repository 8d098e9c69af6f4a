"""Batch loads that build each warehouse layer from the previous one. Every load is safe to rerun."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.errors import CheckFailed
from footfall.layers.access import Layers
from footfall.layers.entities import ENTITIES, Entity
from footfall.layers.feeds import FEEDS, Feed
from footfall.layers.marts import TRAFFIC
from footfall.layers.tables import (
    DAILY_TRAFFIC,
    QUALITY_SUMMARY,
    quarantine_table,
    raw_table,
    typed_table,
)
from footfall.layers.typed import (
    MESSAGE_STORAGE_LEVEL,
    filter_valid_keys,
    filter_quarantined,
    type_messages,
    get_latest_persisted_versions,
)
from footfall.layers.warehouse import Warehouse
from footfall.plans import progress
from footfall.quality.counts import summary
from footfall.session import run_concurrently
from footfall.sources.splits import small_splits


def copy_raw(
    source: Layers,
    warehouse: Warehouse,
    load_id: str = "import",
    feeds: Sequence[Feed] = FEEDS,
) -> Warehouse:
    """Append the raw messages from `source` to the warehouse as a single load."""
    copy_jobs = [
        partial(warehouse.append, raw_table(feed), source.raw(feed), load_id)
        for feed in feeds
    ]
    with small_splits(source.spark):
        run_concurrently(warehouse.spark, copy_jobs)
    return warehouse


def has_raw_rows(warehouse: Warehouse) -> bool:
    return not all(warehouse.raw(feed).isEmpty() for feed in FEEDS)


def load_typed(warehouse: Warehouse, feeds: Sequence[Feed] = FEEDS) -> None:
    """Parse the raw rows once and overwrite the typed and quarantine tables. Raw tables are not modified.

    To backfill all history after changing a typing rule, pass the feed with the new rule.
    """

    def load_feed(feed: Feed) -> None:
        table = typed_table(feed)
        raw_parts = warehouse.parts(raw_table(feed))
        messages_df = type_messages(
            warehouse.scan(raw_table(feed), raw_parts), feed
        ).persist(MESSAGE_STORAGE_LEVEL)
        outputs = {
            table: get_latest_persisted_versions(
                filter_valid_keys(messages_df, feed), feed
            ),
            quarantine_table(feed): filter_quarantined(messages_df),
        }
        progress.set_marks(warehouse, table, {})
        try:
            run_concurrently(
                warehouse.spark,
                [partial(warehouse.replace, *output) for output in outputs.items()],
            )
        finally:
            messages_df.unpersist()
        progress.set_marks(warehouse, table, {feed: raw_parts})

    with small_splits(warehouse.spark):
        run_concurrently(warehouse.spark, [partial(load_feed, feed) for feed in feeds])


def compact_typed(warehouse: Warehouse) -> None:
    """Remove superseded versions left in the typed tables by streaming queries. Stop those queries first."""
    run_concurrently(
        warehouse.spark, [partial(warehouse.compact, feed) for feed in FEEDS]
    )


def load_entities(
    warehouse: Warehouse, load_time: datetime, full_refresh: bool = True
) -> None:
    """Build visits and events from the typed tables.

    If `full_refresh` is false, rows are upserted, so entities are retained after their raw messages are removed.
    """

    def load_entity(entity: Entity) -> None:
        typed_watermarks = {
            feed: progress.mark(warehouse, typed_table(feed), feed)
            for feed in entity.feeds
        }
        entity_df = warehouse.assembled(entity, load_time)
        progress.set_marks(warehouse, entity.table, {})
        if full_refresh:
            warehouse.replace(entity.table, entity_df)
        else:
            warehouse.merge(entity.table, entity_df, load_time)
        progress.set_marks(warehouse, entity.table, typed_watermarks)

    run_concurrently(
        warehouse.spark, [partial(load_entity, entity) for entity in ENTITIES]
    )


def write_summary(
    warehouse: Warehouse, load_time: datetime, source: Layers | None = None
) -> DataFrame:
    return warehouse.replace(
        QUALITY_SUMMARY, summary(source or warehouse, load_time.astimezone(UTC).date())
    )


def load_summary(
    warehouse: Warehouse, load_time: datetime, source: Layers | None = None
) -> DataFrame:
    """Overwrite the quality summary and raise `CheckFailed` if it is empty."""
    summary_df = write_summary(warehouse, load_time, source)
    if summary_df.isEmpty():
        raise CheckFailed(f"{QUALITY_SUMMARY} is empty after its load")
    return summary_df


def read_ordered_summary(warehouse: Warehouse) -> DataFrame:
    """Read the stored summary for display, sorted by layer, table and check, and numbered from 1."""
    row_number = F.row_number().over(
        Window.partitionBy("check_date").orderBy("layer", "table_name", "check_name")
    )
    return (
        warehouse.read(QUALITY_SUMMARY)
        .select(row_number.alias("place"), "*")
        .orderBy("place")
    )


def refresh_daily_traffic(
    warehouse: Warehouse, source: Layers | None = None
) -> DataFrame:
    """Overwrite the daily traffic mart. All days are recomputed because late-arriving data can affect any day."""
    return warehouse.replace(DAILY_TRAFFIC, (source or warehouse).mart(TRAFFIC))


def refresh_all(warehouse: Warehouse, load_time: datetime) -> Warehouse:
    """Overwrite every layer downstream of raw. Orphan events are counted but do not fail the refresh."""
    load_typed(warehouse)
    load_entities(warehouse, load_time)
    load_summary(warehouse, load_time)
    return warehouse


def rebuild(warehouse: Warehouse, load_time: datetime) -> Warehouse:
    """Refresh all layers. Raise `CheckFailed` if there are no raw rows, to avoid wiping downstream tables."""
    if not has_raw_rows(warehouse):
        raise CheckFailed("all raw tables are empty; land some messages first")
    return refresh_all(warehouse, load_time)
