"""Test the shuffle and write volume of warehouse jobs relative to the input message size."""

import random

import pytest
from pyspark.sql import functions as F

from footfall.example import LOAD_TIME
from footfall.layers.entities import EVENT
from footfall.layers.tables import EVENTS
from footfall.plans import loads
from footfall.sources.inputs import SCHEMAS
from footfall.sources.storage import stage
from tests.comparing import to_sorted_tuples
from tests.made_up import (
    parse_utc,
    make_browser_message,
    make_device_message,
    make_geo_message,
    landed,
    make_layers,
    make_uuid,
    write_inputs,
)

MESSAGES, PADDING = 200, 20_000


@pytest.fixture(scope="module")
def long_messages(tmp_path_factory) -> str:
    # Synthetic random padding compresses poorly, so every copy of a message shows up in the byte counts.
    rng = random.Random(1)
    messages = [
        make_browser_message(n + 1, extra=rng.randbytes(PADDING // 2).hex())
        for n in range(MESSAGES)
    ]
    rows = [
        landed(message, "2025-03-05" if n % 2 else "2025-02-15")
        for n, message in enumerate(messages)
    ]
    tables = {
        "browser_raw": [*rows, rows[1]],
        "device_raw": [landed(make_device_message(1))],
        "geo_raw": [landed(make_geo_message(1))],
    }
    return write_inputs(
        tmp_path_factory.mktemp("long"), dict.fromkeys(SCHEMAS, []) | tables
    )


@pytest.fixture
def copies_made(stages_of):
    """Return a function that runs an action and reports its shuffle and output bytes as multiples of the total message size."""

    def measure(action) -> tuple[float, float]:
        stage_bytes = [
            (stage.shuffleWriteBytes(), stage.outputBytes())
            for stage in stages_of(action)
        ]
        return tuple(
            sum(byte_counts) / (MESSAGES * PADDING) for byte_counts in zip(*stage_bytes)
        )

    return measure


def test_completes_pending_rewrite_from_earlier_release(spark, warehouse):
    def make_events(*numbers: int):
        return make_layers(
            spark, browser=[landed(make_browser_message(number)) for number in numbers]
        ).assembled(EVENT, LOAD_TIME)

    warehouse.replace(EVENTS, make_events(1, 2))
    stage(
        warehouse.scan(EVENTS).where(F.col("event_id") == make_uuid(1)),
        warehouse.root / "_work/job-1/rows/kept",
    )
    warehouse._journal(EVENTS).write(
        {
            "job": "job-1",
            "folders": list(warehouse.parts(EVENTS)),
            "whole_months": False,
        }
    )
    assert to_sorted_tuples(warehouse.events("event_id")) == [(make_uuid(1),)]
    assert to_sorted_tuples(
        warehouse.upsert(EVENTS, make_events(3)).select("event_id")
    ) == [(make_uuid(1),), (make_uuid(3),)]
