"""Tests for file deliveries, topics and the CLI. The malformed lines are synthetic."""

import json
from pathlib import Path

import pytest

from footfall.cli import main
from footfall.layers.feeds import FEEDS
from footfall.sources.topics import FolderTopics, KafkaTopics, from_kafka
from tests.comparing import to_sorted_tuples
from tests.made_up import (
    parse_utc,
    make_browser_message,
    make_device_message,
    make_df,
    make_geo_message,
    location,
    make_uuid,
)


def write_delivery(folder: Path, **content_by_feed: str) -> str:
    folder.mkdir()
    for feed in FEEDS:
        if feed.name in content_by_feed:
            (folder / feed.file_name).write_bytes(content_by_feed[feed.name].encode())
    (folder / "browser_events.jsonl.bak").write_text("stray")
    return str(folder)


def write_shop_delivery(folder: Path, *browser_messages: dict) -> str:
    enrichment_messages = {
        "location": location(1),
        "device": make_device_message(1),
        "geo": make_geo_message(1),
    }
    content_by_feed = {
        name: json.dumps(message) for name, message in enrichment_messages.items()
    }
    return write_delivery(
        folder, browser="\n".join(map(json.dumps, browser_messages)), **content_by_feed
    )


def read_topic_messages(topics: FolderTopics, topic: str) -> list[tuple[int, str]]:
    return sorted(
        (row.kafka_offset, row.payload.decode())
        for row in topics.read([topic]).collect()
    )


@pytest.fixture
def topics(spark, tmp_path):
    return FolderTopics(spark, str(tmp_path / "topics"))


def test_converts_kafka_rows_to_records(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    missing_ts_sentinel = parse_utc("1969-12-31 23:59:59.999")
    rows = [
        (None, b"a", "t", 1, 2, parse_utc("1970-01-01 00:00:01.5")),
        (None, None, "t", 1, 3, missing_ts_sentinel),
    ]
    assert to_sorted_tuples(from_kafka(make_df(spark, rows, schema))) == [
        ("t", 1, 2, 1_500, b"a"),
        ("t", 1, 3, None, None),
    ]
    with pytest.raises(ValueError, match="admin tools"):
        KafkaTopics(spark, "broker.example:9092").publish(spark.range(0), reset=True)


def test_kafka_read_resumes_after_last_ingested_offsets(spark):
    resumed = KafkaTopics(spark, "broker.example:9092").after(
        [("a", 1, 41)], ["a", "b"], partitions=2
    )
    assert json.loads(resumed.options["startingOffsets"]) == {
        "a": {"0": -2, "1": 42},
        "b": {"0": -2, "1": -2},
    }


def test_cli_runs_streaming_jobs(spark, tmp_path, small_dir, capsys):
    topic_args = ("--topics", str(tmp_path / "topics"))
    assert (
        main(
            [
                "publish",
                "--files",
                write_shop_delivery(tmp_path / "files", make_browser_message(1)),
                *topic_args,
            ],
            spark,
        )
        == 0
    )
    assert (
        main(
            ["stream", "visits", "--folder", str(tmp_path / "visits"), *topic_args],
            spark,
        )
        == 0
    )
    assert (
        f"|{make_uuid(1)}|{make_uuid(1)}||Mobile|"
        in capsys.readouterr().out.replace(" ", "")
    )
    assert (
        main(["deduplicate", "--folder", str(tmp_path / "records"), *topic_args], spark)
        == 0
    )
    assert (
        main(
            ["watch", "--folder", str(tmp_path / "alerts"), "--data", small_dir], spark
        )
        == 0
    )
    assert "normal" in capsys.readouterr().out
