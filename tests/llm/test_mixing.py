import random
from collections import Counter

import pytest

from footfall.llm.mixing import plan_mix
from footfall.llm.plain_sql import SOURCE_SIZES
from footfall.llm.queries import source_mix
from tests.comparing import assert_same_rows, run_duckdb_sql
from tests.llm.corpora import (
    make_frame,
    random_text,
    collect_sorted,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, source string, n_chars bigint"


def make_rows_with_sizes(sizes_by_source: dict[str | None, list[int]]) -> list[tuple]:
    rng = random.Random(1)
    texts = [
        (random_text(rng, size), source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return [
        (doc_id, text, source, len(text)) for doc_id, (text, source) in enumerate(texts)
    ]


def sum_words_by(rows, column: str | int, count_words) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row[column]] += count_words(row)
    return totals


def test_redistributes_excess_from_capped_sources_and_meets_word_budgets_exactly(
    spark, many_tasks
):
    # In code point order, the sources have weights 5, 2, 1, 5, 2 and share a 6,000-word budget. "B" is capped at 200,
    # which leaves 580 words for each of the other ten units of weight.
    rows = make_rows_with_sizes(
        {
            "B": [10] * 10,
            "a": [7] * 100,
            "z": [9] * 100,
            "é": [30] * 50,
            None: [8] * 100,
        }
    )
    mix = plan_mix(make_frame(spark, rows, SCHEMA), (5, 2, 1), volume=1.5, max_epochs=2)
    shares = mix.shares().collect()
    documents = mix.documents().collect()
    targets = {"B": 200, "a": 1160, "z": 580, "é": 2900, None: 1160}
    assert {row.source: row.target for row in shares} == pytest.approx(targets)
    assert sum_words_by(shares, "source", lambda row: row.taken) == targets
    assert all(
        row.taken // row.size - row.target // row.source_size in (0, 1)
        for row in shares
    )
    output_word_counts = sum_words_by(
        documents, "doc_id", lambda row: len(row.text.split())
    )
    assert output_word_counts == sum_words_by(shares, "doc_id", lambda row: row.taken)
    assert all(
        rows[row.doc_id][1].startswith(row.text) and row.n_chars == len(row.text)
        for row in documents
    )


def test_sampling_depends_on_seed_but_not_row_order(spark):
    rows = make_rows_with_sizes({"a": [5] * 200, "b": [5] * 20, "unnamed": [5]})

    def collect_shares(input_rows, seed):
        return collect_sorted(
            plan_mix(
                make_frame(spark, input_rows, SCHEMA),
                {"a": 1, "b": 1, "absent": 9},
                seed=seed,
            ).shares()
        )

    shares = collect_shares(rows, 1)
    assert shares == collect_shares(rows[::-1], 1) != collect_shares(rows, 2)
    assert sum_words_by(shares, 5, lambda row: row[4]) == Counter({"a": 705, "b": 400})


def test_query_word_counts_match_reference_sql(spark, sample_dir):
    result = source_mix(spark, sample_dir)
    assert_same_rows(
        result.select("doc_id", "size", "source_size"),
        run_duckdb_sql(SOURCE_SIZES, sample_dir),
    )
    rows = result.collect()
    assert sum_words_by(rows, "source", lambda row: row.taken) == pytest.approx(
        {r.source: r.target for r in rows}, abs=0.5
    )
    assert all(row.taken <= 2 * row.size for row in rows)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "empty", None),
        (2, " \t\n", "empty", 3),
        (None, "a\vb\N{NO-BREAK SPACE}c", None, None),
    ]
    rows += [(3, "one two three four", "copies", 18)] * 1200 + [
        (4, "word\n" * 200_001, "long", 0)
    ]
    docs = with_conflicting_columns(make_frame(spark, rows, SCHEMA))
    mix = plan_mix(
        docs,
        {"empty": 5, None: 4, "copies": 7300, "long": 100_000},
        107_304 / 204_803,
        max_epochs=2,
    )
    assert sum_words_by(
        mix.shares().collect(), "doc_id", lambda row: row.taken
    ) == Counter({None: 4, 3: 7200, 4: 100_000})
    assert mix.documents().dtypes == docs.dtypes
    lengths = Counter(
        (row.doc_id, len(row.text), row.place) for row in mix.documents().collect()
    )
    assert lengths == {
        (None, 5, "extra"): 2,
        (3, 18, "extra"): 1200,
        (3, 7, "extra"): 1200,
        (4, 499_999, "extra"): 1,
    }


def test_handles_empty_input(spark):
    mix = plan_mix(make_frame(spark, [], SCHEMA), (1,))
    assert mix.shares().collect() == mix.documents().collect() == []
