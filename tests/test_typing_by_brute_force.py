"""Fuzz tests comparing message parsing with a pure-Python reference implementation on synthetic corrupted input."""

import json
import random
import re
from datetime import UTC, datetime, timedelta

import pytest

from footfall.layers.feeds import FEEDS, Feed, FieldKind
from footfall.layers.typed import type_messages
from tests.comparing import records
from tests.made_up import make_edge_case_message, make_df

NUM_MESSAGES = 10_000
FUZZ_FRAGMENTS = (
    *'{}[]",:\\ \t\n\0.-+eE019TZé',
    "\\u00e9",
    "\\n",
    '""',
    "null",
    "true",
    "{}",
    ',"x":{"y":[]}',
    "",
)


class DuplicateKeyError(Exception):
    """Raised when a message has duplicate JSON keys, for which the parsed result is undefined."""


def corrupt_text(rng: random.Random, text: str) -> str:
    for _ in range(rng.randrange(3)):
        position = rng.choice(
            (rng.randint(0, len(text)), rng.randint(0, len(text)), len(text))
        )
        text = (
            text[:position]
            + rng.choice(FUZZ_FRAGMENTS)
            + text[position + rng.randrange(2) :]
        )
    return text


def parse_message(text: str) -> dict:
    def reject_constant(constant: str):
        raise ValueError(constant)

    def reject_duplicate_keys(pairs: list) -> dict:
        if len(dict(pairs)) < len(pairs):
            raise DuplicateKeyError
        return dict(pairs)

    try:
        message = json.loads(
            text,
            parse_constant=reject_constant,
            object_pairs_hook=reject_duplicate_keys,
        )
    except ValueError:
        return {}
    return message if isinstance(message, dict) else {}


def parse_timestamp(text: str) -> datetime | None:
    if re.fullmatch(r"[0-9]{10}", text):
        return datetime.fromtimestamp(int(text), UTC)
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d([ T](?!24)\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:[0-5]\d)?)?",
        text,
    ):
        return None
    try:
        ts = datetime.fromisoformat(text)
    except ValueError:
        return None
    ts = ts if ts.tzinfo else ts.replace(tzinfo=UTC)
    return (
        ts
        if 1900 <= ts.year <= 2299 and abs(ts.utcoffset()) <= timedelta(hours=18)
        else None
    )


def parse_value(value, kind: FieldKind):
    text = value if isinstance(value, str) else ""
    if kind is FieldKind.ID:
        return (
            text.lower()
            if re.sub("[0-9a-fA-F]", "0", text)
            == "00000000-0000-0000-0000-000000000000"
            else None
        )
    if kind is FieldKind.TIMESTAMP:
        return parse_timestamp(text)
    if kind is FieldKind.DECIMAL:
        try:
            return float(text) if set(text) <= set("0123456789+-.eE") else None
        except ValueError:
            return None
    if kind is FieldKind.FLAG:
        return (
            int(value)
            if (isinstance(value, int) or text.isdigit()) and 0 <= int(value) <= 255
            else None
        )
    # An unpaired surrogate cannot be encoded as UTF-8 and is stored as a question mark.
    return text.encode(errors="replace").decode()


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_fuzzed_messages_match_reference_parser(spark, feed: Feed):
    rng = random.Random(feed.name)
    payloads = [
        corrupt_text(rng, make_edge_case_message(rng, feed.name))
        for _ in range(NUM_MESSAGES)
    ]
    for row in records(
        type_messages(
            make_df(spark, [(payload,) for payload in payloads], "raw string"), feed
        )
    ):
        try:
            message = parse_message(row["raw"])
        except DuplicateKeyError:
            continue
        expected = [
            parse_value(message.get(field.name), field.kind) for field in feed.fields
        ]
        assert [row[column] for column in feed.columns] == expected, row["raw"]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_pathological_messages_do_not_fail_job(spark, feed: Feed):
    values = (
        "[" * 5_000 + "]" * 5_000,
        "9" * 30_000,
        '"' + "9" * 30_000 + 'x"',
        "1e999999999999",
        '{"a":1,"a":2}',
    )
    raw_rows = [
        (f'{{"{field.name}": {value}}}',) for field in feed.fields for value in values
    ]
    parsed_rows = records(type_messages(make_df(spark, raw_rows, "raw string"), feed))
    assert [row["parse_errors"][0] for row in parsed_rows] == [
        feed.fields[0].mark
    ] * len(raw_rows)
