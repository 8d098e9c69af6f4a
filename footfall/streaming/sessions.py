"""Streaming sessionization of visits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.behaviour.sessions import INACTIVITY_SECONDS
from footfall.layers.feeds import BROWSER
from footfall.layers.typed import type_messages
from footfall.operators.spans import merge_runs, to_spans
from footfall.sources.storage import SharedPath
from footfall.streaming.live_table import LiveTable
from footfall.streaming.repeats import first_sightings
from footfall.streaming.running import start_stateful


class LiveSessions:
    """Split each visit's activities into sessions wherever inactivity exceeds `gap_seconds`.

    Spark's built-in session windows emit a session only after the watermark closes it, and then drop late
    rows. Here, streaming state is used only to deduplicate redelivered activities. Each batch writes sessions
    for its new activities without reading history. Sessions from different batches are merged on read and
    during compaction, so an activity that arrives weeks late can still merge two sessions.
    """

    def __init__(self, folder: SharedPath, gap_seconds: int = INACTIVITY_SECONDS):
        self.folder = folder
        self.gap_seconds = gap_seconds
        schema = (
            "click_id string, span_start timestamp, span_end timestamp, rows bigint"
        )
        self._sessions = LiveTable(
            folder / "sessions", schema, ["click_id"], combine=self._chained
        )

    def start(self, browser: DataFrame, interval: str | None = None) -> StreamingQuery:
        activities = (
            type_messages(browser, BROWSER)
            .select("event_id", "click_id", "event_ts")
            .dropna()
        )
        return start_stateful(
            first_sightings(activities).drop("event_id"),
            self.folder,
            self._apply,
            interval,
        )

    def read(self) -> DataFrame:
        return self._sessions.read().toDF(
            "click_id", "session_start", "session_end", "activities"
        )

    def _apply(self, activities: DataFrame, batch_id: int) -> None:
        self._sessions.upsert(
            self._chained(
                to_spans(activities, ["click_id"], "event_ts", self.gap_seconds)
            ),
            batch_id,
        )

    def _chained(self, spans: DataFrame) -> DataFrame:
        return merge_runs(
            spans, ["click_id"], self.gap_seconds, F.sum("rows").alias("rows")
        )
