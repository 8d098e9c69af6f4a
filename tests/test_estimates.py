"""Validate sketches and trained models against exact results, simple baselines and held-out data."""

import json
import math
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cache

import numpy as np
import pytest

from footfall.behaviour import forecast, robots
from footfall.behaviour import queries as behaviour
from footfall.crosscheck import build_reference_sql
from footfall.dashboard import queries as dashboard
from footfall.dashboard.sketches import find_frequent_values
from footfall.example import TRAINING_START
from tests.comparing import records, run_duckdb_sql
from tests.made_up import parse_utc, make_df

INPUT_FIXTURES = ["large_dir", "awkward_dir"]


@cache
def exact(name: str, data_dir: str) -> list[dict]:
    return records(run_duckdb_sql(build_reference_sql(name), data_dir))


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


@pytest.fixture(params=INPUT_FIXTURES)
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = build_reference_sql(
        "timed",
        timed="SELECT ingest_ts, event_ts FROM typed_messages WHERE event_ts IS NOT NULL",
    )
    messages_by_date = group_rows(
        records(run_duckdb_sql(sql, data_dir)), lambda row: row["ingest_ts"].date()
    )
    actual = dashboard.delivery_delays(spark, data_dir).collect()
    assert sorted(row.ingest_date for row in actual) == sorted(messages_by_date)
    for row in actual:
        delays = sorted(
            (message["ingest_ts"] - message["event_ts"]).total_seconds()
            for message in messages_by_date[row.ingest_date]
        )
        assert (row.messages, row.max_seconds) == (len(delays), delays[-1])
        for quantile, value in (
            (0.5, row.p50_seconds),
            (0.95, row.p95_seconds),
            (0.99, row.p99_seconds),
        ):
            min_rank = max(math.floor((quantile - 0.005) * len(delays)), 1)
            assert (
                value
                in delays[
                    min_rank - 1 : math.ceil((quantile + 0.005) * len(delays)) + 1
                ]
            )


def assert_frequent_items(actual: list, exact_counts: Counter) -> None:
    total = exact_counts.total()
    estimates = {value: estimate for value, estimate, _ in actual}
    assert {reported_total for _, _, reported_total in actual} == {total}
    assert {
        value for value, count in exact_counts.items() if count >= 0.001 * total
    } <= estimates.keys()
    assert all(
        exact_counts[value] >= 0.0005 * total >= abs(exact_counts[value] - estimate)
        for value, estimate in estimates.items()
    )


def test_frequent_urls(spark, data_dir):
    exact_counts = Counter(
        row["page_url"] for row in exact("typed_locations", data_dir) if row["page_url"]
    )
    assert_frequent_items(
        dashboard.frequent_urls(spark, data_dir).collect(), exact_counts
    )


def test_frequent_values_when_long_tail_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 1000 < 20 THEN id % 1000 WHEN id % 2003 < 20 THEN -(id % 2003) - 1 ELSE id END"
    df = spark.range(400_000).selectExpr(f"string({value_expr}) AS value")
    assert_frequent_items(
        find_frequent_values(df, "value", 0.001).collect(),
        Counter(df.toArrow()["value"].to_pylist()),
    )


def test_page_conversion_probabilities_satisfy_transition_equations(spark, data_dir):
    pages_by_path = {
        row.page_url_path: row
        for row in behaviour.page_conversion_chances(spark, data_dir).collect()
    }
    transitions = group_rows(
        exact("page_transitions", data_dir), lambda transition: transition["from_path"]
    )
    assert pages_by_path.keys() == transitions.keys() - {None}
    for path, page in pages_by_path.items():
        expected_probability = sum(
            transition["share"] * pages_by_path[transition["to_path"]].chance
            for transition in transitions[path]
            if transition["to_path"]
        )
        assert page.chance == pytest.approx(
            1 if path == "/confirmation" else expected_probability, abs=1e-11
        )
        assert page.pageviews == sum(
            transition["moves"] for transition in transitions[path]
        )


def test_forecast_has_no_data_leakage_from_target_week(spark):
    def run_forecast(event_hours: list[int]) -> list[float]:
        events_df = make_df(
            spark,
            [(TRAINING_START + timedelta(hours=hour),) for hour in event_hours],
            "event_ts timestamp",
        )
        forecast_df = forecast.forecast_next_week(events_df, TRAINING_START, 3)
        return [
            row.forecast_events for row in forecast_df.orderBy("hour_start").collect()
        ]

    weekly_peak_hours = [5, 173, 341] * 4
    expected = [4 * (hour == 5) for hour in range(168)]
    assert (
        run_forecast(weekly_peak_hours)
        == run_forecast([*weekly_peak_hours, -1, 504, 509, 700])
        == expected
    )


def test_detects_each_robot_type_without_flagging_humans(spark):
    irregular_gaps = [5, 40, 12, 95, 8, 31, 210, 17]

    def make_visit_events(
        name: str,
        gaps: list[float],
        follows_links: bool = True,
        user_agent: str = "Lumora/1",
    ) -> list[tuple]:
        timestamps = [
            parse_utc("2025-02-15") + timedelta(seconds=float(seconds))
            for seconds in np.cumsum(gaps)
        ]
        return [
            (
                name,
                event_ts,
                f"{name}{n}",
                f"/p{n}/",
                f"https://shop.example/p{n - 1}/" if follows_links else "",
                user_agent,
            )
            for n, event_ts in enumerate(timestamps)
        ]

    # The visits and their user agents are synthetic.
    rows = [
        *make_visit_events("shopper", irregular_gaps * 5),
        *make_visit_events("private shopper", irregular_gaps * 3, follows_links=False),
        *make_visit_events("double click", [0.2] * 3),
        *make_visit_events("robot: rapid", [gap / 300 for gap in irregular_gaps * 3]),
        *make_visit_events("robot: regular", [30] * 24),
        *make_visit_events(
            "robot: sleepless", [gap * 40 for gap in irregular_gaps * 8]
        ),
        *make_visit_events("robot: declared", [1], user_agent="ExampleBot/2.1"),
    ]
    schema = "click_id string, event_ts timestamp, " + ", ".join(
        f"{name} string" for name in robots.COLUMNS[2:]
    )
    predictions = {
        row.click_id: row.is_robot
        for row in robots.score_visits(make_df(spark, rows, schema)).collect()
    }
    assert predictions == {row[0]: row[0].startswith("robot") for row in rows}
