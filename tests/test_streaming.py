"""Tests that streaming results match batch results across micro-batch boundaries, restarts and replays."""

import random
from collections.abc import Callable
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.crosscheck import build_reference_sql
from footfall.layers.feeds import BROWSER, DEVICE, GEO
from footfall.plans import loads
from footfall.sources.inputs import SCHEMAS, read_input, stream_input
from footfall.sources.storage import scratch_path
from footfall.streaming.alerts import LiveAlertStates
from footfall.streaming.counts import LiveEventCounts
from footfall.streaming.entities import LiveEnrichedEvents, LiveVisits
from footfall.streaming.sessions import LiveSessions
from tests.comparing import assert_same_rows, run_duckdb_sql, to_sorted_tuples
from tests.made_up import (
    parse_utc,
    make_edge_case_tables,
    make_browser_message,
    make_device_message,
    make_df,
    landed,
    make_uuid,
    write_inputs,
)

NUM_BATCHES = 3


@pytest.fixture
def folder(spark):
    return scratch_path(spark, "stream")


@pytest.fixture
def arrive(spark, tmp_path):
    """Append a batch of input rows and run a job from its checkpoint until all available data is processed."""
    part_ids = iter(range(100))

    def run_batch(
        start_query: Callable[..., StreamingQuery], **tables: list[tuple]
    ) -> None:
        input_dir = write_inputs(tmp_path, tables, next(part_ids))
        start_query(
            *[stream_input(spark, input_dir, name) for name in tables]
        ).awaitTermination()

    return run_batch


@pytest.fixture
def in_batches(arrive, monkeypatch):
    """Stream the edge-case tables to a job in micro-batches. The second fails before its commit and is replayed."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_failure(writer, handler):
        def process_then_fail(batch_df, batch_id):
            handler(batch_df, batch_id)
            raise OSError("stopped before the commit")

        return original_foreach_batch(writer, process_then_fail)

    def run_batches(
        start_query: Callable[..., StreamingQuery], *table_names: str
    ) -> None:
        tables = make_edge_case_tables()
        for batch_id in range(NUM_BATCHES):
            batch_tables = {
                name: tables[name][batch_id::NUM_BATCHES] for name in table_names
            }
            if batch_id == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="before the commit"
                ):
                    patch.setattr(
                        DataStreamWriter, "foreachBatch", foreach_batch_with_failure
                    )
                    arrive(start_query, **batch_tables)
            else:
                arrive(start_query, **batch_tables)

    return run_batches


@pytest.fixture
def expected(awkward_dir):
    return lambda query_name: run_duckdb_sql(
        build_reference_sql(query_name), awkward_dir
    )


def test_visits(in_batches, expected, folder):
    in_batches(LiveVisits(folder).start, DEVICE.raw_name, GEO.raw_name)
    visits_df = LiveVisits(folder).read()
    assert_same_rows(
        visits_df.drop("dds_update_ts"),
        expected("shop_visits").drop_columns("dds_update_ts"),
    )
    assert visits_df.where(F.isnull("dds_update_ts")).isEmpty()
    assert "RocksDB" in (folder / "checkpoint/offsets/0").read_text()


def test_late_visit_context_enriches_events_without_rewriting_them(
    spark, arrive, folder
):
    job = LiveEnrichedEvents(folder)
    batches = (
        (
            [landed(make_browser_message(1)), landed(make_browser_message(2, visit=2))],
            [],
        ),
        ([], [landed(make_device_message(1))]),
        ([], [landed(make_device_message(1), offset=1)]),
    )
    for browser_rows, device_rows in batches:
        arrive(
            job.start,
            browser_raw=browser_rows,
            location_raw=[],
            device_raw=device_rows,
            geo_raw=[],
        )
    assert to_sorted_tuples(job.read().select("event_id", "device_type")) == [
        (make_uuid(1), "Mobile"),
        (make_uuid(2), None),
    ]
    assert [
        spark.read.parquet(f"{folder}/events/changes/{batch_id}").count()
        for batch_id in range(3)
    ] == [2, 0, 0]


def test_event_counts(in_batches, expected, folder):
    in_batches(LiveEventCounts(folder).start, BROWSER.raw_name)
    assert_same_rows(LiveEventCounts(folder).read(), expected("live_event_counts"))


def test_timestamp_corrections_move_event_between_windows(arrive, folder):
    job = LiveEventCounts(folder)
    expected_windows = {
        "10:04:59": "10:00",
        "broken": None,
        "11:05:00": "11:05",
        "10:00:00": "10:00",
    }
    for offset, (event_time, window) in enumerate(expected_windows.items()):
        arrive(
            job.start,
            browser_raw=[
                landed(
                    make_browser_message(1, time=f"2025-02-15 {event_time}"),
                    offset=offset,
                )
            ],
        )
        counts = to_sorted_tuples(job.read().select("window_start", "events"))
        assert counts == ([(parse_utc(f"2025-02-15 {window}"), 1)] if window else [])


def test_sessions(in_batches, expected, folder):
    in_batches(LiveSessions(folder).start, BROWSER.raw_name)
    assert_same_rows(LiveSessions(folder).read(), expected("live_sessions"))


def test_late_event_merges_two_sessions(arrive, folder):
    job = LiveSessions(folder)
    start = parse_utc("2025-02-15 10:00")
    for minutes, expected_count in (([0, 60], 2), ([30], 1)):
        arrive(
            job.start,
            browser_raw=[
                landed(make_browser_message(n, time=f"{start + timedelta(minutes=n)}"))
                for n in minutes
            ],
        )
        assert job.read().count() == expected_count
    assert to_sorted_tuples(job.read()) == [
        (make_uuid(1), start, start + timedelta(hours=1), 3)
    ]


def test_alert_states(spark, awkward_dir, in_batches, expected, folder):
    rules_df = read_input(spark, awkward_dir, "alert_rules")
    in_batches(LiveAlertStates(folder, rules_df).start, "metric_samples")
    assert_same_rows(
        LiveAlertStates(folder, rules_df).read(), expected("live_alert_states")
    )


def test_alert_states_roll_up_old_hours_and_replay_them_only_for_late_samples(
    spark, arrive, folder, rows_read
):
    start = parse_utc("2025-03-01")
    rules_df = make_df(
        spark,
        [("high", "m", None, "gauge", ">", 5, 600, 300, "OK")],
        SCHEMAS["alert_rules"],
    )
    job = LiveAlertStates(folder, rules_df)

    def ingest_and_count_reads(values_by_minute: dict[int, int]) -> int:
        rows = [
            ("m", "a", *[None] * 5, start + timedelta(minutes=minute), value)
            for minute, value in values_by_minute.items()
        ]
        return rows_read(lambda: arrive(job.start, metric_samples=rows))

    def read_alert_states() -> list[tuple]:
        return to_sorted_tuples(
            job.read().select("alert_state", "pending_at", "times_fired")
        )

    # For 100 hours, the metric exceeds the threshold in the first 15 minutes of each hour, except for a missed
    # scrape in hour 7. It then stays above the threshold.
    end_minute = 100 * 60
    pending_at = start + timedelta(hours=100)
    ingest_and_count_reads(
        {
            minute: 9 * (minute % 60 < 15 or minute >= end_minute)
            for minute in range(0, end_minute + 300, 5)
            if minute != 425
        }
    )
    assert read_alert_states() == [("firing", pending_at, 100)]
    assert ingest_and_count_reads({end_minute + 300: 9}) < 100
    assert read_alert_states() == [("firing", pending_at, 100)]
    assert ingest_and_count_reads({425: 9, end_minute + 305: 0}) > 100
    assert read_alert_states() == [("normal", None, 101)]


@pytest.mark.parametrize(
    "make_job", [LiveEnrichedEvents, LiveSessions, LiveEventCounts]
)
def test_small_batch_does_not_rescan_history(arrive, folder, rows_read, make_job):
    def ingest_and_count_reads(event_ids: range) -> int:
        event_times = {
            n: f"{parse_utc('2025-02-15') + timedelta(minutes=5 * n)}"
            for n in event_ids
        }
        tables = {
            "browser_raw": [
                landed(make_browser_message(n, n, event_time))
                for n, event_time in event_times.items()
            ]
        }
        if make_job is LiveEnrichedEvents:
            tables |= {
                "location_raw": [],
                "device_raw": [landed(make_device_message(n)) for n in event_ids],
                "geo_raw": [],
            }
        return rows_read(lambda: arrive(make_job(folder).start, **tables))

    assert ingest_and_count_reads(range(5000)) >= 5000
    assert ingest_and_count_reads(range(4998, 5002)) < 100
