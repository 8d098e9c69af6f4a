"""The entity layer: visits and events, each built by joining two typed feeds."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.marks import concat_quality_flags, build_quality_flags
from footfall.functions.times import utc_date
from footfall.layers.feeds import BROWSER, DEVICE, GEO, LOCATION, Feed
from footfall.layers.tables import EVENTS, VISITS, Table


def assemble_visits(
    device: DataFrame, geo: DataFrame, load_time: datetime
) -> DataFrame:
    """Full outer join device and geo into one row per visit. Only the device's parse errors are carried over."""
    joined = device.select(
        *DEVICE.columns, "parse_errors", F.lit(True).alias("has_device")
    ).join(geo.select(*GEO.columns, F.lit(True).alias("has_geo")), "click_id", "full")
    quality_flags = build_quality_flags(
        {
            "device_not_found": F.isnull("has_device"),
            "geo_not_found": F.isnull("has_geo"),
            "geo_country_missing": F.isnull("geo_country"),
        }
    )
    derived_columns = {
        "dds_update_ts": F.lit(load_time),
        "ods_parse_errors": concat_quality_flags("parse_errors", quality_flags),
    }
    return joined.withColumns(derived_columns).select(*VISITS.columns)


def assemble_events(
    browser: DataFrame, location: DataFrame, load_time: datetime
) -> DataFrame:
    """Left join browser events to their page and traffic source data. Unmatched locations are dropped."""
    joined = browser.select(*BROWSER.columns, "parse_errors").join(
        location.select(*LOCATION.columns, F.lit(True).alias("has_location")),
        "event_id",
        "left",
    )
    quality_flags = build_quality_flags(
        {"location_not_found": F.isnull("has_location")}
    )
    derived_columns = {
        "event_date": event_date(load_time),
        "dds_update_ts": F.lit(load_time),
        "ods_parse_errors": concat_quality_flags("parse_errors", quality_flags),
    }
    return joined.withColumns(derived_columns).select(*EVENTS.columns)


def event_date(load_time: datetime) -> Column:
    """Return the UTC date of `event_ts`, falling back to the load time when it is null."""
    return utc_date(F.coalesce("event_ts", F.lit(load_time)))


@dataclass(frozen=True)
class Entity:
    """An entity table, its source feeds and the function that joins them."""

    table: Table
    feeds: tuple[Feed, Feed]
    assemble: Callable[[DataFrame, DataFrame, datetime], DataFrame]


VISIT = Entity(VISITS, (DEVICE, GEO), assemble_visits)
EVENT = Entity(EVENTS, (BROWSER, LOCATION), assemble_events)
ENTITIES = (VISIT, EVENT)
