"""Maintain visits and enriched events from messages that arrive independently, late and out of order.

The state store holds the latest message per key and feed. Each micro-batch emits its updated keys, which are
parsed and assembled by the same code as the batch loads.
"""

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.layers.access import DerivedLayers, enrich_events
from footfall.layers.feeds import BROWSER, DEVICE, GEO, LOCATION, Feed
from footfall.layers.tables import EVENTS, VISITS
from footfall.layers.typed import RAW_ORDER, type_messages
from footfall.operators.frames import union_all
from footfall.operators.skew import find_hot_keys, sample_for_hot_keys
from footfall.session import run_concurrently
from footfall.sources.storage import SharedPath
from footfall.streaming.live_table import LiveTable
from footfall.streaming.running import start_stateful

LIVE_FACT_COLUMNS = (
    "event_id",
    "event_ts",
    "event_type",
    "click_id",
    "page_url_path",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "browser_name",
)
LIVE_CONTEXT_COLUMNS = ("user_domain_id", "device_type", "geo_country")
_STORED_EVENT_COLUMNS = (*LIVE_FACT_COLUMNS, "ods_parse_errors")


class LiveVisits:
    """Maintain the visit table from the device and geo streams."""

    def __init__(self, folder: SharedPath):
        self.folder = folder
        self._visits = LiveTable(folder / "visits", VISITS.schema, [VISITS.key])

    def start(
        self, device: DataFrame, geo: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return start_stateful(
            latest_messages({DEVICE: device, GEO: geo}),
            self.folder,
            self._apply,
            interval,
        )

    def read(self) -> DataFrame:
        return self._visits.read()

    def _apply(self, updates: DataFrame, batch_id: int) -> None:
        self._visits.upsert(_derive_layers(updates).visits(), batch_id)


class LiveEnrichedEvents:
    """Maintain events enriched with visit context from all four streams.

    Events and contexts are stored separately and joined on read, as in the batch view. A batch therefore writes
    only its updated keys and reads no history, and a late context applies to all of its visit's events at once.
    """

    def __init__(self, folder: SharedPath):
        self.folder = folder
        context_schema = VISITS.schema_of(
            ("click_id", *LIVE_CONTEXT_COLUMNS, "ods_parse_errors")
        )
        self._contexts = LiveTable(folder / "contexts", context_schema, ["click_id"])
        self._events = LiveTable(
            folder / "events", EVENTS.schema_of(_STORED_EVENT_COLUMNS), ["event_id"]
        )

    def start(
        self,
        browser: DataFrame,
        location: DataFrame,
        device: DataFrame,
        geo: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        streams = {BROWSER: browser, LOCATION: location, DEVICE: device, GEO: geo}
        return start_stateful(
            latest_messages(streams), self.folder, self._apply, interval
        )

    def read(self) -> DataFrame:
        hot_visits = find_hot_keys(
            sample_for_hot_keys(self._events.versions()), "click_id"
        )
        enriched = enrich_events(self._events.read(), self._contexts.read(), hot_visits)
        return enriched.select(
            *LIVE_FACT_COLUMNS, *LIVE_CONTEXT_COLUMNS, "parse_errors"
        )

    def _apply(self, updates: DataFrame, batch_id: int) -> None:
        layers = _derive_layers(updates)
        changes = {
            self._contexts: layers.visits(),
            self._events: layers.events(*_STORED_EVENT_COLUMNS),
        }
        run_concurrently(
            layers.spark,
            [partial(table.upsert, df, batch_id) for table, df in changes.items()],
        )


def latest_messages(streams: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return one row per business key, with a column per feed holding the key's latest raw row.

    The max aggregate needs no watermark and is independent of arrival order. It is also partially aggregated
    before the shuffle, so a hot key shuffles only one row per task.
    """
    keyed_messages = union_all(
        type_messages(raw, feed).select(
            F.lit(feed.key).alias("key_name"),
            F.col(feed.key).alias("key"),
            F.lit(feed.name).alias("feed"),
            F.struct(*RAW_ORDER).alias("message"),
        )
        for feed, raw in streams.items()
    )
    latest_cols = [
        F.max(F.when(F.col("feed") == feed.name, F.col("message"))).alias(feed.name)
        for feed in streams
    ]
    return (
        keyed_messages.where(F.isnotnull("key"))
        .groupBy("key_name", "key")
        .agg(*latest_cols)
    )


def _derive_layers(updates: DataFrame) -> DerivedLayers:
    def get_raw_messages(feed: Feed) -> DataFrame:
        return updates.where(F.isnotnull(feed.name)).select(f"{feed.name}.*")

    return DerivedLayers(updates.sparkSession, get_raw_messages, datetime.now(UTC))
