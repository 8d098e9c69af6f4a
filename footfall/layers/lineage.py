"""Row-level lineage for individual events across the warehouse tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.layers.entities import EVENT, VISIT, Entity
from footfall.layers.tables import typed_table
from footfall.layers.warehouse import Warehouse
from footfall.operators.frames import from_rows, union_with_label


def trace_events(warehouse: Warehouse, event_ids: Iterable[str]) -> DataFrame:
    """Look up each event and its visit in the six keyed tables. Event IDs are case-insensitive.

    Key filters are pushed down to the scan, where Bloom filters and page indexes skip all but a few pages.
    """
    normalized_ids = sorted({event_id.lower() for event_id in event_ids})
    click_id_by_event = dict(
        warehouse.events("event_id", "click_id")
        .where(F.col("event_id").isin(normalized_ids))
        .collect()
    )
    event_lineage = _lookup_entity(
        warehouse, EVENT, {event_id: event_id for event_id in normalized_ids}
    )
    return event_lineage.union(
        _lookup_entity(
            warehouse,
            VISIT,
            {event_id: click_id_by_event.get(event_id) for event_id in normalized_ids},
        )
    )


def _lookup_entity(
    warehouse: Warehouse, entity: Entity, key_by_event: dict[str, str | None]
) -> DataFrame:
    key = F.col(entity.table.key)
    tables = {
        str(typed_table(feed)): warehouse.typed(feed).select(
            key, "src_ingest_ts", "parse_errors", "src_raw"
        )
        for feed in entity.feeds
    }
    entity_df = warehouse.read(entity.table)
    tables[str(entity.table)] = entity_df.select(
        key, "dds_update_ts", "ods_parse_errors", F.lit(None).cast("string")
    )

    key_filter = key.isin([value for value in set(key_by_event.values()) if value])
    detail_columns = ("version_ts", "marks", "src_raw")
    matches_by_table = {
        name: table.where(key_filter).toDF("lookup_key", *detail_columns)
        for name, table in tables.items()
    }
    lookup_rows = [
        (event_id, name, value)
        for event_id, value in key_by_event.items()
        for name in tables
    ]
    lookups = from_rows(
        warehouse.spark,
        lookup_rows,
        "event_id string, table_name string, lookup_key string",
    )
    joined = lookups.join(
        union_with_label("table_name", matches_by_table),
        ["table_name", "lookup_key"],
        "left",
    )
    return joined.select(
        *lookups.columns, F.isnotnull("version_ts").alias("found"), *detail_columns
    )
