"""All addresses, numbers and secrets in this module are synthetic test data."""

import hashlib
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.identifiers import BASE_KINDS, find_base_spans
from footfall.llm.personal_data import find_personal_data
from footfall.llm.queries import personal_data_spans
from tests.llm.corpora import (
    make_frame,
    sort_rows,
    random_text,
    with_conflicting_columns,
)


def find_spans_by_reference_regex(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn_check(value):
        doubled = [
            (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[digit]
            for digit in extract_digits(value)[-2::-2]
        ]
        return (
            13 <= len(extract_digits(value)) <= 19
            and (sum(extract_digits(value)[::-2]) + sum(doubled)) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", passes_luhn_check),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = [
    *"a@._-+ (0é",
    "b.c",
    "x@y.z",
    "1.2",
    "256",
    "0007",
    "4111 1111 1111 1111",
    "+1 555 0100",
    "555",
]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_linear_time_search_matches_reference_regex(text):
    assert find_base_spans(text) == find_spans_by_reference_regex(text)


def test_patterns_bootstrapped_from_seeds_find_unseen_identifiers(spark):
    rng = random.Random(1)
    first_hop_numbers, second_hop_numbers = (
        [f"0{area} 555 01{n:02}" for n in range(20)] for area in (30, 40)
    )
    pii_lines = [
        f"call {number}"
        for number in (*(f"+1 202 555 01{n:02}" for n in range(90)), *first_hop_numbers)
    ]
    pii_lines += [
        f"fax {number}" for number in (*first_hop_numbers, second_hop_numbers[0])
    ]
    pii_lines += [f"customer K-{n:05}" for n in range(12)]
    pii_lines += [f"password={rng.randbytes(24).hex()}" for _ in range(30)] + [
        "password=hunter2"
    ]
    non_pii_lines = [
        f"invoice {second_hop_numbers[1]}",
        "call room-101b",
        "in 1999-2004",
        f"checksum {rng.randbytes(20).hex()}",
    ]
    texts = [
        f"{random_text(rng, 5)} {line} {random_text(rng, 5)}"
        for line in (*pii_lines, *non_pii_lines, f"see {first_hop_numbers[0]}")
    ]
    seeds = make_frame(
        spark,
        [("customer", f"K-{n:05}") for n in range(10)],
        "kind string, value string",
    )
    findings = find_personal_data(make_frame(spark, list(enumerate(texts))), seeds)

    discovered = dict(findings.values.select("value", "kind").collect())
    assert discovered == {
        **dict.fromkeys([*first_hop_numbers, second_hop_numbers[0]], "phone"),
        **dict.fromkeys(["K-00010", "K-00011"], "customer"),
        "hunter2": "secret",
    }
    spans = dict(findings.by_document().collect())
    assert [len(spans[doc_id]) for doc_id in range(len(texts))] == [1] * len(
        pii_lines
    ) + [0] * len(non_pii_lines) + [1]
    (last_span,) = spans[len(texts) - 1]
    assert (
        last_span.kind,
        texts[-1][last_span.start : last_span.end],
        last_span.base,
    ) == ("phone", first_hop_numbers[0], False)


def test_query_includes_all_base_spans(spark, sample_dir):
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = personal_data_spans(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = [
            ":".join(map(str, span))
            for span in find_spans_by_reference_regex(texts[row.doc_id])
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in BASE_KINDS] == [
            ",".join(expected).count(kind) for kind in BASE_KINDS
        ]
        assert set(expected) <= set(row.spans.split(","))


def test_handles_edge_case_rows(spark):
    long_text = (
        "a" * 500_000
        + " "
        + "1" * 500_000
        + " "
        + "a@" * 100_000
        + " "
        + "1 " * 100_000
        + "x "
    )
    rows = [
        (1, None),
        (2, ""),
        (None, "😀 a@10.0.0.1!"),
        (3, long_text + "b@c.de"),
        *[(4, "at 10.0.0.2")] * 1100,
        (4, "no"),
    ]
    docs = with_conflicting_columns(make_frame(spark, rows))
    findings = find_personal_data(docs)
    assert sort_rows(
        (doc_id, [span[:3] for span in spans])
        for doc_id, spans in findings.by_document().collect()
    ) == sort_rows(
        [
            (1, []),
            (2, []),
            (None, [("email", 2, 12), ("ip", 4, 12)]),
            (3, [("email", len(long_text), len(long_text) + 6)]),
        ]
        + [(4, [("ip", 3, 11)])] * 1100
        + [(4, [])]
    )
    assert findings.redacted().dtypes == docs.dtypes
    redacted = {row.text for row in findings.redacted().collect()}
    assert redacted == {None, "", "😀 <email>!", long_text + "<email>", "at <ip>", "no"}


def test_handles_empty_input(spark):
    assert find_personal_data(make_frame(spark, [])).by_document().collect() == []
