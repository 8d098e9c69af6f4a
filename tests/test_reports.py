"""Tests of behaviour, quality and chart queries on small synthetic inputs with hand-computed expected values."""

from datetime import date, timedelta

from footfall.behaviour import attribution, paths, retention
from footfall.dashboard import charts
from footfall.layers.raw import deduplicate_deliveries
from footfall.quality.profiles import field_profile
from footfall.sources.inputs import RAW_SCHEMA
from tests.comparing import to_sorted_tuples
from tests.made_up import parse_utc, make_df, landed

DAY = date(2025, 3, 1)


def at_minute(minute: int):
    return parse_utc("2025-03-01") + timedelta(minutes=minute)


def make_page_views(spark, **visits: list[tuple[int, str]]):
    rows = [
        (visit_id, at_minute(minute), f"{visit_id}{position}", path)
        for visit_id, page_views in visits.items()
        for position, (minute, path) in enumerate(page_views)
    ]
    return make_df(
        spark,
        rows[::-1],
        "click_id string, event_ts timestamp, event_id string, page_url_path string",
    )


def test_funnel_steps_require_strictly_increasing_timestamps(spark):
    page_views_df = make_page_views(
        spark,
        detour=[
            (0, "/cart"),
            (1, "/home"),
            (2, "/help"),
            (3, "/product/7"),
            (4, "/cart"),
        ],
        backwards=[(0, "/home"), (1, "/cart"), (2, "/products")],
        same_moment=[(0, "/home"), (0, "/product")],
        no_home=[(0, "/Home"), (1, "/product")],
    )
    assert to_sorted_tuples(
        paths.ordered_funnel(page_views_df, paths.checkout_steps())
    ) == [
        (1, "/home", 3, None, 1),
        (2, "/product", 2, 2 / 3, 2 / 3),
        (3, "/cart", 1, 1 / 2, 1 / 3),
        (4, "/payment", 0, 0, 0),
        (5, "/confirmation", 0, None, 0),
    ]


def test_transitions_include_entries_exits_and_reloads_and_yield_conversion_probabilities(
    spark,
):
    page_views_df = make_page_views(
        spark,
        a=[(0, "/x"), (0, "/x"), (0, "/confirmation")],
        b=[(0, "/x"), (1, "/y")],
        c=[(0, "/y")],
    )
    transitions_df = paths.compute_transitions(page_views_df)
    assert set(to_sorted_tuples(transitions_df)) == {
        *[
            (None, "/x", 2, 2 / 3),
            (None, "/y", 1, 1 / 3),
            ("/y", None, 2, 1),
            ("/confirmation", None, 1, 1),
        ],
        *[("/x", page, 1, 1 / 3) for page in ("/x", "/y", "/confirmation")],
    }
    conversion_by_page = {
        page: (count, round(probability, 12))
        for page, count, probability in paths.compute_conversion_probabilities(
            transitions_df
        ).collect()
    }
    assert conversion_by_page == {"/x": (3, 0.5), "/y": (2, 0), "/confirmation": (1, 1)}


def test_attribution_uses_touchpoints_at_or_before_purchase_time(spark):
    events = [
        *[
            ("1", "u", 0, "pageview", "first"),
            ("2", "u", 1, "pageview", ""),
            ("3", "u", 2, "purchase", None),
        ],
        *[("4", "u", 2, "pageview", "tied"), ("5", "u", 3, "pageview", "later")],
        *[("6", "v", 0, "purchase", "own"), ("7", None, 0, "purchase", "no user")],
    ]
    schema = ", ".join(
        f"{name} {'timestamp' if name == 'event_ts' else 'string'}"
        for name in attribution.COLUMNS
    )
    events_df = make_df(
        spark,
        [(*event[:2], at_minute(event[2]), *event[3:], "", "") for event in events],
        schema,
    )
    attributed_df = attribution.attribute_purchases(events_df).select(
        "event_id", "first_source", "last_source"
    )
    assert to_sorted_tuples(attributed_df) == [
        ("3", "first", "tied"),
        ("6", "own", "own"),
        ("7", None, None),
    ]


def test_cohort_weeks_start_at_midnight_on_monday_and_omit_inactive_weeks(spark):
    sunday = parse_utc("2025-03-02 23:59:59")
    monday = parse_utc("2025-03-03")
    events = [
        ("a1", sunday, "pageview"),
        ("b1", sunday, "Purchase"),
        ("c1", monday, "purchase"),
        ("c1", None, ""),
    ]
    events += [
        (visit_id, parse_utc("2025-03-12"), "purchase")
        for visit_id in ("a1", "a2", "a2", "unknown", None)
    ]
    cohorts_df = retention.weekly_cohorts(
        make_df(
            spark, events, "click_id string, event_ts timestamp, event_type string"
        ),
        make_df(
            spark,
            [("a1", "a"), ("a2", "a"), ("b1", "b"), ("c1", "c")],
            "click_id string, user_domain_id string",
        ),
    )
    first_week = date(2025, 2, 24)
    assert to_sorted_tuples(cohorts_df) == [
        (first_week, 0, 2, 2, 0, 1),
        (first_week, 2, 2, 1, 1, 0.5),
        (monday.date(), 0, 1, 1, 1, 1),
    ]


def test_charts_break_ties_by_label_with_nulls_last(spark):
    pages = [
        (DAY, None, 5, 1),
        (DAY, "/b", 5, 0),
        (DAY, "/a", 5, 1),
        (DAY, "/top", 40, 32),
    ]
    daily_df = make_df(
        spark,
        pages,
        "event_date date, page_url_path string, pageviews bigint, uniq_clicks bigint",
    )
    assert to_sorted_tuples(charts.page_funnel(daily_df, 3)) == [
        (1, "/top", 40, 100),
        (2, "/a", 5, 12.5),
        (3, "/b", 5, 12.5),
    ]
    # 1/32 is 3.125%, which rounds half to even. Conversion is null when the previous step has no visits.
    conversion_by_page = dict(
        charts.step_conversion(daily_df)
        .select("page_url_path", "conversion_pct")
        .collect()
    )
    assert conversion_by_page == {"/top": None, "/a": 3.12, "/b": 0, None: None}
    activity_df = make_df(
        spark,
        [(None, 2), ("US", 1), ("US", 1), ("DE", 2)],
        "geo_country string, events bigint",
    )
    assert to_sorted_tuples(charts.count_events_by(activity_df, "geo_country", 2)) == [
        ("DE", 2),
        ("US", 2),
    ]


def test_deduplication_keeps_first_delivery_per_offset_and_all_file_rows(spark):
    rows = [
        landed("b", "2025-02-01"),
        landed("c", "2025-02-01"),
        *[landed("a", "2025-02-02")] * 2,
    ]
    rows += [
        landed("other", partition=1),
        *[landed("file", offset=-1, partition=-1)] * 2,
    ]
    deduplicated_df = deduplicate_deliveries(make_df(spark, rows, RAW_SCHEMA)).select(
        "raw", "deliveries", "payloads"
    )
    assert to_sorted_tuples(deduplicated_df) == [
        ("b", 4, 3),
        ("file", 1, 1),
        ("file", 1, 1),
        ("other", 1, 1),
    ]


def test_field_profile_counts_each_message_once_per_field(spark):
    messages = [
        '{"a": " "}',
        '{"\\u0061": ""}',
        '{"a": null, "b": {"a": 1}}',
        "{}",
        "[1]",
        '{"a": 1},"x"] junk',
    ]
    profile_df = field_profile(
        make_df(
            spark, [("t", message) for message in messages], "name string, raw string"
        ),
        "name",
    )
    assert to_sorted_tuples(profile_df) == [
        ("t", "a", 1, 1, 1, 0, 1, 2),
        ("t", "b", 0, 0, 0, 1, 3, 2),
    ]
