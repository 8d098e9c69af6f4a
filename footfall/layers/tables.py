"""Warehouse table definitions: schemas, keys and partitioning."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.times import month_id, utc_date
from footfall.layers.feeds import FEEDS, SQL_TYPES, Feed
from footfall.sources.inputs import RAW_SCHEMA

LAYERS = ("stg", "ods", "dds", "dm")


@dataclass(frozen=True)
class Table:
    """A Parquet table in `<layer>/<name>`, partitioned by the UTC month of `month_of`.

    `divided_by` optionally adds subpartitions that are written and overwritten independently. It is either
    `load_id`, which makes loads idempotent, or a date column, which enables partition pruning in SQL.
    `hidden` columns are stored for internal use by jobs and not exposed to readers. Rows are written without
    a shuffle unless `gathered_by_day` is set.
    """

    layer: str
    name: str
    schema: str
    month_of: str
    key: str | None = None
    divided_by: str | None = None
    hidden: str = ""
    gathered_by_day: bool = False

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def types(self) -> dict[str, str]:
        return _parse_column_types(self.schema)

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.types)

    @property
    def partitions(self) -> dict[str, str]:
        subpartition = (
            {self.divided_by: self.types.get(self.divided_by, "string")}
            if self.divided_by
            else {}
        )
        return {"month_id": "int"} | subpartition

    @property
    def stored_types(self) -> dict[str, str]:
        return self.types | _parse_column_types(self.hidden) | self.partitions

    @property
    def stored_schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.stored_types.items()
        )

    def schema_of(self, columns: Iterable[str]) -> str:
        return ", ".join(f"{column} {self.types[column]}" for column in columns)

    def day(self) -> Column:
        return (
            F.col(self.month_of)
            if self.types[self.month_of] == "date"
            else utc_date(self.month_of)
        )

    def month(self) -> Column:
        return month_id(self.day())


def _parse_column_types(schema: str) -> dict[str, str]:
    return dict(column.split() for column in schema.split(", ") if column)


def raw_table(feed: Feed) -> Table:
    return Table("stg", feed.raw_name, RAW_SCHEMA, "ingest_ts", divided_by="load_id")


def typed_table(feed: Feed) -> Table:
    """Define a feed's typed table: the latest version per key, plus streaming appends since the last compaction.

    Feeds with an event time are partitioned by it. Rows keep their ingestion layout, except in a repetitive
    feed, whose versions must be co-located by key.
    """
    columns = [f"{field.column} {SQL_TYPES[field.kind]}" for field in feed.fields]
    time_column = "src_ingest_ts"
    if "event_ts" in feed.columns:
        columns.insert(feed.columns.index("event_ts") + 1, "event_date date")
        time_column = "event_date"
    columns += [
        "src_ingest_ts timestamp",
        "src_raw string",
        "parse_errors array<string>",
    ]
    offset_schema = "kafka_partition int, kafka_offset bigint"
    return Table(
        "ods",
        feed.typed_name,
        ", ".join(columns),
        time_column,
        feed.key,
        "load_id",
        offset_schema,
        feed.repetitive,
    )


def quarantine_table(feed: Feed) -> Table:
    schema = f"{RAW_SCHEMA}, error_reason string"
    return Table("ods", feed.quarantine_name, schema, "ingest_ts", divided_by="load_id")


VISITS = Table(
    "dds",
    "click",
    "click_id string, user_domain_id string, user_custom_id string, device_type string, "
    "device_is_mobile smallint, os_name string, os string, os_timezone string, geo_country string, "
    "geo_region_name string, geo_timezone string, geo_latitude double, geo_longitude double, "
    "ip_address string, dds_update_ts timestamp, ods_parse_errors array<string>",
    month_of="dds_update_ts",
    key="click_id",
    divided_by="load_id",
)
EVENTS = Table(
    "dds",
    "event",
    "event_id string, event_ts timestamp, event_date date, event_type string, click_id string, "
    "page_url string, page_url_path string, referer_url string, referer_medium string, utm_medium string, "
    "utm_source string, utm_content string, utm_campaign string, browser_name string, "
    "browser_user_agent string, browser_language string, dds_update_ts timestamp, "
    "ods_parse_errors array<string>",
    month_of="event_date",
    key="event_id",
    divided_by="event_date",
    gathered_by_day=True,
)
QUALITY_SUMMARY = Table(
    "dm",
    "dq_summary",
    "check_date date, layer string, table_name string, check_name string, check_value bigint",
    month_of="check_date",
)
DAILY_TRAFFIC = Table(
    "dm",
    "daily_traffic",
    "event_date date, geo_country string, device_type string, browser_name string, utm_source string, "
    "utm_medium string, events bigint, uniq_clicks bigint, uniq_users bigint",
    month_of="event_date",
)

RAW_TABLES = tuple(raw_table(feed) for feed in FEEDS)
TYPED_TABLES = tuple(typed_table(feed) for feed in FEEDS)
QUARANTINE_TABLES = tuple(quarantine_table(feed) for feed in FEEDS)
ENTITY_TABLES = (VISITS, EVENTS)

# These tables are created at initialisation. The others are created on first write.
REQUIRED_TABLES = (*RAW_TABLES, *TYPED_TABLES, *QUARANTINE_TABLES, *ENTITY_TABLES)
ALL_TABLES = (*REQUIRED_TABLES, QUALITY_SUMMARY, DAILY_TRAFFIC)
