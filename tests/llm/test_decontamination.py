import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import edit_matching
from footfall.llm.decontamination import LeakRule, drop_contaminated, find_leaks
from footfall.llm.edit_matching import PieceIndex, closest_match
from footfall.llm.queries import benchmark_leaks
from tests.llm.corpora import (
    apply_random_edits,
    make_frame,
    sort_rows,
    reference_split_words,
    random_text,
    collect_sorted,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def min_edit_distance_by_dp(pattern, text) -> tuple[int, int]:
    column = list(range(len(pattern) + 1))
    candidates = [(column[-1], 0)]
    for end, text_symbol in enumerate(text, 1):
        previous, column = column, [0]
        for i, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    previous[i] + (pattern_symbol != text_symbol),
                    previous[i + 1] + 1,
                    column[i] + 1,
                )
            )
        candidates.append((column[-1], end))
    return min(candidates)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_bit_vector_edit_distance_matches_dp_reference(pattern, text):
    assert closest_match(pattern, text) == min_edit_distance_by_dp(pattern, text)


@pytest.mark.parametrize("rate", [0, 0.2, 0.5])
def test_piece_index_finds_all_matches(rate):
    rng = random.Random(1)
    items, texts = (
        [rng.choices("abcd", k=rng.randrange(size)) for _ in range(60)]
        for size in (16, 50)
    )
    expected = [
        (text_idx, item_idx, *best_match)
        for text_idx, words in enumerate(texts)
        for item_idx, pattern in enumerate(items)
        if pattern
        and (best_match := min_edit_distance_by_dp(pattern, words))[0]
        <= rate * len(pattern)
    ]
    index = PieceIndex(pa.array(map(" ".join, items)), rate, min_words=1)
    assert sorted(index.matches(pa.array(map(" ".join, texts)))) == expected


def test_shared_prefix_alone_does_not_trigger_edit_distance_computation(monkeypatch):
    rng = random.Random(3)
    prefix = "which of the following is"
    compared_patterns = []
    suffixes = [random_text(rng, rng.randrange(20, 50)) for _ in range(3000)]
    texts = [
        f"{random_text(rng, n)} {prefix} {apply_random_edits(rng, suffixes[n], n % 6)} {random_text(rng, n % 3)}"
        for n in range(60)
    ]
    texts += [
        f"{random_text(rng, 50)} {prefix} {random_text(rng, 50)}" for _ in range(60)
    ]
    items = [f"{prefix} {suffix}" for suffix in suffixes]

    def closest_match_spy(pattern, text):
        compared_patterns.append(pattern)
        return closest_match(pattern, text)

    monkeypatch.setattr(edit_matching, "closest_match", closest_match_spy)
    matches = PieceIndex(pa.array(items), error_rate=0.2, min_words=5).matches(
        pa.array(texts)
    )
    assert sorted(matches) == [
        (n, n, *min_edit_distance_by_dp(items[n].split(), texts[n].split()))
        for n in range(60)
    ]
    assert len(compared_patterns) < len(texts)


def test_finds_edited_items_with_small_block_size(spark):
    rng = random.Random(2)
    items = [random_text(rng, rng.randrange(10, 90)) for _ in range(12)]
    texts = [
        f"{random_text(rng, 9)} {apply_random_edits(rng, items[n % 12], n // 8).title()}. {random_text(rng, 9)}"
        for n in range(96)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        pattern = items[doc_id % 12].split()
        distance, end = min_edit_distance_by_dp(pattern, reference_split_words(text))
        leaks = [(doc_id % 12, distance, len(pattern), end)] * (
            distance <= len(pattern) // 5
        )
        expected.append((doc_id, bool(leaks), leaks))
    docs = make_frame(spark, list(enumerate(texts)))
    benchmark = make_frame(spark, list(enumerate(items)), ITEMS_SCHEMA)
    assert (
        sorted(find_leaks(docs, benchmark, LeakRule(block_bytes=1200)).collect())
        == expected
    )
    assert {row[1] for row in expected} == {True, False}


def test_benchmark_leaks_flags_documents_containing_an_item(spark, sample_dir):
    docs, items = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet").collect()
        for name in ("documents", "benchmark")
    )
    exact_match_ids = {
        doc.doc_id
        for doc in docs
        if any(item.text.lower() in doc.text.lower() for item in items)
    }
    flagged = {
        row.doc_id: row.leaks[0]
        for row in benchmark_leaks(spark, sample_dir).collect()
        if row.contaminated
    }
    assert exact_match_ids and exact_match_ids <= flagged.keys()
    texts, patterns = (
        {row[0]: reference_split_words(row.text) for row in rows}
        for rows in (docs, items)
    )
    for doc_id, leak in flagged.items():
        assert min_edit_distance_by_dp(patterns[leak.item_id], texts[doc_id]) == (
            leak.distance,
            leak.end_word,
        )


def test_handles_edge_case_rows(spark):
    item = "What is the capital of France?"
    items = [
        (1, item),
        (1, item),
        (None, "ha " * 20),
        (2, None),
        (3, ""),
        (4, "Yes."),
        (5, "?"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "Yes."),
        (None, f"{item} {item}"),
        (4, item),
        (4, item),
        (4, "clean"),
    ]
    docs = with_conflicting_columns(
        make_frame(spark, [*rows, (5, "ha " * 100_000 + item)])
    )
    benchmark = with_conflicting_columns(make_frame(spark, items, ITEMS_SCHEMA))
    leaks = sort_rows(
        (row.doc_id, [tuple(leak) for leak in row.leaks])
        for row in find_leaks(docs, benchmark).collect()
    )
    first_match = [(1, 0, 6, 6)]
    assert leaks == sort_rows(
        [
            (1, []),
            (2, []),
            (3, []),
            (None, first_match),
            (4, first_match),
            (4, first_match),
            (4, []),
        ]
        + [(5, [(None, 0, 20, 20), (1, 0, 6, 100_006)])]
    )
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.dtypes == docs.dtypes
    assert collect_sorted(clean_docs.select("doc_id", "text")) == [
        (1, None),
        (2, ""),
        (3, "Yes."),
        (4, "clean"),
    ]


def test_handles_empty_inputs(spark):
    docs = make_frame(spark, [(1, "a b c d e")])
    benchmark = make_frame(spark, [(1, "a b c d e")], ITEMS_SCHEMA)
    assert find_leaks(docs.limit(0), benchmark).collect() == []
    assert collect_sorted(find_leaks(docs, benchmark.limit(0))) == [(1, False, [])]
