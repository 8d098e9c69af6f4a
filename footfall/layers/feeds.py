"""Definitions of the shop's four message feeds: fields, keys, and topic, file and table names."""

from dataclasses import dataclass, replace
from enum import Enum, auto


class FieldKind(Enum):
    """The logical type that a JSON field is parsed as."""

    TEXT = auto()
    ID = auto()
    TIMESTAMP = auto()
    DECIMAL = auto()
    INTEGER = auto()
    FLAG = auto()


SQL_TYPES = {
    FieldKind.TEXT: "string",
    FieldKind.ID: "string",
    FieldKind.TIMESTAMP: "timestamp",
    FieldKind.DECIMAL: "double",
    FieldKind.INTEGER: "bigint",
    FieldKind.FLAG: "smallint",
}


@dataclass(frozen=True)
class Field:
    name: str
    kind: FieldKind = FieldKind.TEXT
    stored_as: str | None = None

    @property
    def column(self) -> str:
        return self.stored_as or self.name

    @property
    def mark(self) -> str | None:
        """The quality flag set when this field fails to parse. TEXT and FLAG fields are optional and have none."""
        return (
            None
            if self.kind in (FieldKind.TEXT, FieldKind.FLAG)
            else f"bad_{self.name}"
        )


@dataclass(frozen=True)
class Feed:
    """The definition of one message type. The first field is the business key.

    A `repetitive` feed sends many duplicate payloads. The setting only affects the processing strategy.
    """

    name: str
    typed_name: str
    fields: tuple[Field, ...]
    repetitive: bool = False

    @property
    def topic(self) -> str:
        return f"{self.name}_events"

    @property
    def file_name(self) -> str:
        return f"{self.topic}.jsonl"

    @property
    def raw_name(self) -> str:
        return f"{self.name}_raw"

    @property
    def quarantine_name(self) -> str:
        return f"{self.typed_name}_errors"

    @property
    def key(self) -> str:
        return self.fields[0].column

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(field.column for field in self.fields)

    def retyped(self, **kinds: FieldKind) -> "Feed":
        """Return a copy of the feed with the given fields' kinds overridden."""
        unknown_fields = kinds.keys() - {field.name for field in self.fields}
        if unknown_fields:
            raise ValueError(
                f"feed {self.name} has no field {', '.join(sorted(unknown_fields))}"
            )
        fields = tuple(
            replace(field, kind=kinds.get(field.name, field.kind))
            for field in self.fields
        )
        return replace(self, fields=fields)


BROWSER = Feed(
    "browser",
    "browser_event",
    (
        Field("event_id", FieldKind.ID),
        Field("event_timestamp", FieldKind.TIMESTAMP, stored_as="event_ts"),
        Field("event_type"),
        Field("click_id", FieldKind.ID),
        Field("browser_name"),
        Field("browser_user_agent"),
        Field("browser_language"),
    ),
)
LOCATION = Feed(
    "location",
    "location_event",
    (
        Field("event_id", FieldKind.ID),
        Field("page_url"),
        Field("page_url_path"),
        Field("referer_url"),
        Field("referer_medium"),
        Field("utm_medium"),
        Field("utm_source"),
        Field("utm_content"),
        Field("utm_campaign"),
    ),
)
DEVICE = Feed(
    "device",
    "device_by_click",
    (
        Field("click_id", FieldKind.ID),
        Field("os"),
        Field("os_name"),
        Field("os_timezone"),
        Field("device_type"),
        Field("device_is_mobile", FieldKind.FLAG),
        Field("user_custom_id"),
        Field("user_domain_id", FieldKind.ID),
    ),
    repetitive=True,
)
GEO = Feed(
    "geo",
    "geo_by_click",
    (
        Field("click_id", FieldKind.ID),
        Field("geo_latitude", FieldKind.DECIMAL),
        Field("geo_longitude", FieldKind.DECIMAL),
        Field("geo_country"),
        Field("geo_timezone"),
        Field("geo_region_name"),
        Field("ip_address"),
    ),
    repetitive=True,
)

FEEDS = (BROWSER, LOCATION, DEVICE, GEO)
TOPICS = tuple(feed.topic for feed in FEEDS)
