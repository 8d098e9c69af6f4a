"""Streaming event counts per event-time window. Each event is counted once, using its latest version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.times import MINUTE, floor_time
from footfall.layers.feeds import BROWSER
from footfall.layers.shop import PURCHASE
from footfall.layers.typed import RAW_ORDER, type_messages
from footfall.operators.frames import union_all
from footfall.sources.storage import SharedPath
from footfall.streaming.live_table import LiveTable
from footfall.streaming.repeats import batch_time
from footfall.streaming.running import start_stateful


class LiveEventCounts:
    """Maintain event and purchase counts per window by applying deltas.

    An event's `slot` is its window and purchase flag. When a correction changes the slot, the previous count
    must be retracted. The state store tracks the slot each event was first counted in, and a small table
    tracks events that have changed slot since, so no batch has to scan the full event history.
    """

    def __init__(self, folder: SharedPath, window_seconds: int = 5 * MINUTE):
        self.folder = folder
        self.window_seconds = window_seconds
        moved_schema = "event_id string, moved_to struct<window_start: timestamp, is_purchase: boolean>"
        self._moved = LiveTable(folder / "moved", moved_schema, ["event_id"])
        counts_schema = "window_start timestamp, events bigint, purchases bigint"
        self._counts = LiveTable(
            folder / "counts", counts_schema, ["window_start"], combine=_sum_deltas
        )

    def start(self, browser: DataFrame, interval: str | None = None) -> StreamingQuery:
        slot = F.struct(
            floor_time("event_ts", self.window_seconds).alias("window_start"),
            (F.col("event_type") == PURCHASE).alias("is_purchase"),
        )
        tracking_cols = {"slot": slot, "batch": batch_time()}
        versions = (
            type_messages(browser, BROWSER)
            .where(F.isnotnull("event_id"))
            .withColumns(tracking_cols)
        )
        events = versions.groupBy("event_id").agg(
            F.max(F.struct(*RAW_ORDER, "slot"))["slot"].alias("slot"),
            F.max(F.struct(-F.col("batch"), *RAW_ORDER, "slot"))["slot"].alias(
                "first_slot"
            ),
            (F.min("batch") == F.max("batch")).alias("is_new"),
        )
        return start_stateful(events, self.folder, self._apply, interval)

    def read(self) -> DataFrame:
        window_end = F.timestamp_seconds(
            F.unix_seconds("window_start") + self.window_seconds
        )
        return self._counts.read().select(
            "window_start", window_end.alias("window_end"), "events", "purchases"
        )

    def _apply(self, updates: DataFrame, batch_id: int) -> None:
        existing = updates.where(~F.col("is_new"))
        prev_moves = self._moved.lookup(existing.select("event_id"), before=batch_id)
        prev_slot = F.coalesce("moved_to", "first_slot")
        moves = (
            existing.join(prev_moves, "event_id", "left")
            .withColumn("counted", prev_slot)
            .where("counted != slot")
        )
        self._moved.upsert(
            moves.select("event_id", F.col("slot").alias("moved_to")), batch_id
        )

        differences = union_all(
            [
                _to_deltas(updates.where("is_new"), "slot", 1),
                _to_deltas(moves, "slot", 1),
                _to_deltas(moves, "counted", -1),
            ]
        )
        self._counts.upsert(_sum_deltas(differences), batch_id)


def _sum_deltas(differences: DataFrame) -> DataFrame:
    by_window = differences.groupBy("window_start")
    totals = by_window.agg(
        F.sum("events").alias("events"), F.sum("purchases").alias("purchases")
    )
    return totals.where("events != 0 OR purchases != 0")


def _to_deltas(events: DataFrame, slot_col: str, sign: int) -> DataFrame:
    valid_slots = events.select(f"{slot_col}.*").where(F.isnotnull("window_start"))
    purchase_delta = F.when(F.col("is_purchase"), sign).otherwise(0)
    return valid_slots.select(
        "window_start", F.lit(sign).alias("events"), purchase_delta.alias("purchases")
    )
