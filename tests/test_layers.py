"""Tests for message parsing and entity assembly on small inputs. The corrupted messages are synthetic."""

import json
from datetime import date
from hashlib import sha256

from footfall.example import LOAD_TIME
from footfall.layers import marts
from footfall.layers.entities import assemble_visits
from footfall.layers.feeds import BROWSER, DEVICE, FEEDS, GEO, LOCATION
from footfall.layers.opening import derive_layers
from footfall.layers.queries import event_lookup
from footfall.layers.raw import raw_from_records
from footfall.layers.typed import repair_latest_versions, type_messages
from footfall.sources.inputs import RECORD_SCHEMA
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.made_up import (
    make_browser_message,
    make_device_message,
    make_df,
    make_geo_message,
    landed,
    make_layers,
    location,
    make_uuid,
)


def test_string_fields_accept_only_json_strings(spark):
    strings = [
        '"plain"',
        '" padded "',
        '"12"',
        '"-1.5e3"',
        '"true"',
        '"[1]"',
        '"{}"',
        '"\\"q\\""',
        '"a\\tb"',
        '"null"',
    ]
    non_strings = [
        "12",
        "-1.5e3",
        "1e400",
        "true",
        "null",
        '["a"]',
        '{"page_url": "a"}',
    ]
    rows = [
        landed(f'{{"page_url": {value}}}', offset=index)
        for index, value in enumerate(strings + non_strings)
    ]
    typed_df = type_messages(
        make_layers(spark, location=rows).raw(LOCATION), LOCATION
    ).orderBy("kafka_offset")
    assert [row.page_url for row in typed_df.collect()] == [
        *map(json.loads, strings),
        *[""] * len(non_strings),
    ]


def test_parses_only_strictly_valid_json_objects(spark):
    valid_json = json.dumps(location(1))
    unclosed_json = valid_json[:-1]
    well_formed = [
        valid_json,
        f" \n{valid_json}\t",
        unclosed_json + ', "nested": {"a": "}"}}',
        unclosed_json + ', "_bad": "x"}',
    ]
    malformed = [
        unclosed_json,
        valid_json + "}",
        valid_json + valid_json,
        valid_json + " x",
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
    ]
    malformed += [
        unclosed_json + suffix
        for suffix in (
            ",}",
            ', "a": NaN}',
            ', "a": 01}',
            ', "a": "\t"}',
            ", a: 1}",
            "/**/}",
        )
    ]
    malformed += [
        valid_json + ',"end of message"] junk',
        f'{valid_json},"{sha256(valid_json.encode()).hexdigest()}"]',
    ]
    layers = make_layers(
        spark,
        location=[landed(text) for text in well_formed + malformed + ["", "null", "7"]],
    )
    assert sorted(row.src_raw for row in layers.versions(LOCATION).collect()) == sorted(
        well_formed
    )


def test_flag_fields_accept_only_digits_or_booleans(spark):
    cases = {"0": 0, "true": 1, '"007"': 7, '0, "b": -0': 0} | dict.fromkeys(
        ["-0", ' -0, "a-1": 1', "1.0", "1e0"]
    )
    rows = [
        landed(f'{{"device_is_mobile": {token}}}', offset=index)
        for index, token in enumerate(cases)
    ]
    typed_df = type_messages(
        make_layers(spark, device=rows).raw(DEVICE), DEVICE
    ).orderBy("kafka_offset")
    assert [row.device_is_mobile for row in typed_df.collect()] == list(cases.values())


def test_malformed_message_is_quarantined_with_all_error_codes_for_its_feed(spark):
    layers = make_layers(spark, **{feed.name: [landed("{cut off")] for feed in FEEDS})
    assert [layers.quarantine(feed).first().error_reason for feed in FEEDS] == [
        "bad_event_id,bad_event_timestamp,bad_click_id",
        "bad_event_id",
        "bad_click_id,bad_user_domain_id",
        "bad_click_id,bad_geo_latitude,bad_geo_longitude",
    ]
    assert all(layers.typed(feed).isEmpty() for feed in FEEDS)


def test_valid_key_with_invalid_field_is_deduplicated_in_typed_layer_but_not_in_quarantine(
    spark,
):
    layers = make_layers(
        spark, browser=[landed(make_browser_message(1, time="yesterday"))] * 2
    )
    assert to_sorted_tuples(
        layers.typed(BROWSER).select("event_date", "parse_errors")
    ) == [(date(2025, 2, 15), ["bad_event_timestamp"])]
    assert layers.quarantine(BROWSER).count() == 2
    assert layers.events().first().event_date == LOAD_TIME.date()


def test_latest_version_is_selected_by_time_partition_offset_and_raw_text(spark):
    rows = [
        *(
            landed(make_geo_message(1, "old"), "2025-02-01", 9, 9),
            landed(make_geo_message(1, "time"), "2025-02-02", 0, 0),
        ),
        *(
            landed(make_geo_message(2, "old"), offset=9),
            landed(make_geo_message(2, "partition"), partition=1),
        ),
        *(
            landed(make_geo_message(3, "old"), offset=1),
            landed(make_geo_message(3, "offset"), offset=2**40),
        ),
        *(landed(make_geo_message(4, "ｚ")), landed(make_geo_message(4, "a"))),
    ]
    latest_df = make_layers(spark, geo=rows).typed(GEO).orderBy("click_id")
    # The full-width letter is JSON-escaped, and a backslash sorts before any lowercase letter.
    assert [row.geo_country for row in latest_df.collect()] == [
        "time",
        "partition",
        "offset",
        "a",
    ]


def test_visits_missing_device_or_geo_are_kept_and_flagged(spark):
    layers = make_layers(
        spark,
        device=[
            landed(make_device_message(1, user_domain_id="?")),
            landed(make_device_message(3)),
        ],
        geo=[
            landed(make_geo_message(2, geo_latitude="north")),
            landed(make_geo_message(3, country=None)),
        ],
    )
    assert to_sorted_tuples(
        layers.visits().select(
            "click_id", "device_type", "geo_country", "ods_parse_errors"
        )
    ) == [
        (
            make_uuid(1),
            "Mobile",
            None,
            ["bad_user_domain_id", "geo_not_found", "geo_country_missing"],
        ),
        (make_uuid(2), None, "DE", ["device_not_found"]),
        (make_uuid(3), "Mobile", "", []),
    ]


def test_enrichment_keeps_unmatched_events_and_drops_unmatched_locations(spark):
    layers = make_layers(
        spark,
        browser=[
            landed(make_browser_message(1, visit=1)),
            landed(make_browser_message(2, visit=9)),
            landed(make_browser_message(3, click_id=None)),
        ],
        location=[landed(location(2)), landed(location(3)), landed(location(4))],
        geo=[landed(make_geo_message(1))],
    )
    assert to_sorted_tuples(
        layers.enriched("event_id", "geo_country", "parse_errors")
    ) == [
        (make_uuid(1), "DE", ["location_not_found", "device_not_found"]),
        (make_uuid(2), None, []),
        (make_uuid(3), None, ["bad_click_id"]),
    ]


def test_repair_recovers_older_value_but_keeps_parse_error(spark):
    layers = make_layers(
        spark,
        device=[
            landed(make_device_message(1, user=7)),
            landed({"click_id": make_uuid(1)}, offset=1),
        ],
    )
    visit = assemble_visits(
        repair_latest_versions(layers.versions(DEVICE), DEVICE),
        layers.typed(GEO),
        LOAD_TIME,
    ).first()
    assert (visit.user_domain_id, visit.device_type, visit.ods_parse_errors[0]) == (
        make_uuid(7),
        "",
        "bad_user_domain_id",
    )


def test_visit_day_duration_counts_minute_boundaries_crossed(spark):
    timestamps = ("2025-02-15 00:00:59", "2025-02-15 00:01:01")
    layers = make_layers(
        spark,
        browser=[
            landed(make_browser_message(n, time=event_ts))
            for n, event_ts in enumerate(timestamps)
        ],
        device=[landed(make_device_message(1))],
    )
    visit_day = layers.mart(marts.VISIT_DAYS).first()
    assert (
        visit_day.session_duration_min,
        visit_day.pages_visited,
        visit_day.countries,
        visit_day.utm_source_last,
    ) == (1, [], [], "")


def test_salted_enrichment_matches_view(spark, awkward_dir, monkeypatch):
    layers = derive_layers(spark, awkward_dir)
    monkeypatch.setattr(layers, "hot_visits", lambda: [make_uuid(0), make_uuid(44)])
    assert_same_rows(layers.enriched(), layers.mart(marts.EVENTS_ENRICHED))


def test_event_lookup_is_case_insensitive(spark, awkward_dir):
    latest_event = event_lookup(spark, awkward_dir).first()
    assert event_lookup(
        spark, awkward_dir, latest_event.event_id.upper()
    ).collect() == [latest_event]
    assert event_lookup(spark, awkward_dir, "unknown").isEmpty()


def test_invalid_utf8_bytes_are_replaced_on_ingestion(spark):
    raw_df = raw_from_records(
        make_df(spark, [("topic", 0, 0, None, b"a\xffb")], RECORD_SCHEMA), LOAD_TIME
    )
    assert to_sorted_tuples(raw_df.select("kafka_ts", "raw")) == [
        (LOAD_TIME, "a\N{REPLACEMENT CHARACTER}b")
    ]
