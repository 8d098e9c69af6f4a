import random
import tracemalloc
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import near_duplicates, overlaps
from footfall.llm.darts import WeightedSets, compute_signatures
from footfall.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from footfall.llm.queries import duplicate_classes
from tests.llm.corpora import (
    apply_random_edits,
    make_frame,
    sort_rows,
    reference_split_words,
    random_text,
    collect_sorted,
    with_conflicting_columns,
)


def clusters_by_brute_force(texts: dict[int, str]) -> dict[int, int]:
    shingle_counts = {}
    for doc_id, text in texts.items():
        words = reference_split_words(text)
        shingle_counts[doc_id] = Counter(
            zip(*[words[n:] for n in range(5)])
        ) or Counter([tuple(words) or text])
    cluster_ids = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(texts, 2):
        overlap = sum(
            min(shingle_counts[left][shingle], shingle_counts[right][shingle])
            for shingle in shingle_counts[left].keys() & shingle_counts[right].keys()
        )
        if Fraction(
            overlap,
            shingle_counts[left].total() + shingle_counts[right].total() - overlap,
        ) >= Fraction(4, 5):
            low, high = sorted((cluster_ids[left], cluster_ids[right]))
            cluster_ids = {
                doc_id: low if label == high else label
                for doc_id, label in cluster_ids.items()
            }
    return cluster_ids


@pytest.mark.parametrize("scale", [0.05, 1, 300])
def test_signature_match_rate_estimates_weighted_jaccard_similarity(scale):
    rng = np.random.default_rng(1)
    weights = rng.exponential(scale, (2, 40)) * (rng.random((2, 40)) < 0.9)
    set_ids, elements = np.nonzero(weights)
    signatures = compute_signatures(
        WeightedSets(set_ids, elements.astype(np.uint64), weights[set_ids, elements]),
        3,
        8192,
    )
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        weights.min(0).sum() / weights.max(0).sum(), abs=0.02
    )
    assert np.isfinite(signatures[:2]).all() and np.isinf(signatures[2]).all()


def test_sketching_many_short_texts_uses_bounded_memory():
    tracemalloc.start()
    SimilarityConfig().sketch(pa.array(map(str, range(10_000))))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 50 * 2**20


def test_clusters_match_brute_force(spark, many_tasks, monkeypatch):
    monkeypatch.setattr(overlaps, "BLOCK_SETS", 16)
    rng = random.Random(2)
    original = random_text(rng, 200)
    passage = random_text(rng, 90)
    repeated_phrase = random_text(rng, 9) + " "
    boundary_text = random_text(rng, 54)
    texts = [apply_random_edits(rng, original, rng.randrange(1, 8)) for _ in range(120)]
    edit_chain = [random_text(rng, 150)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    shared_prefix_texts = [
        f"{passage} {random_text(rng, rng.randrange(5, 40))}" for _ in range(80)
    ]
    texts += (
        edit_chain
        + shared_prefix_texts
        + [apply_random_edits(rng, text, 1) for text in shared_prefix_texts[:20]]
    )
    texts += [
        repeated_phrase * 10,
        repeated_phrase * 11,
        repeated_phrase * 30,
        boundary_text,
        " ".join(boundary_text.split()[:44]),
        boundary_text.upper() + "!",
    ]
    rng.shuffle(texts)
    expected = clusters_by_brute_force(dict(enumerate(texts)))
    result = find_near_duplicate_clusters(make_frame(spark, list(enumerate(texts))))
    assert collect_sorted(result) == sort_rows(
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in expected.items()
    )


def test_large_clusters_and_shared_passages_generate_few_candidate_pairs(
    spark, monkeypatch
):
    rng = random.Random(3)
    pair_counts = []
    real_linked = near_duplicates._linked
    original = random_text(rng, 200)
    passage = random_text(rng, 100)
    texts = [apply_random_edits(rng, original, 1) for _ in range(1500)] + [
        original
    ] * 1500
    texts += [f"{passage} {random_text(rng, 25)}" for _ in range(1500)]

    def spy_linked(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return real_linked(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_linked", spy_linked)
    result = find_near_duplicate_clusters(make_frame(spark, list(enumerate(texts))))
    assert {row.doc_id: row.class_id for row in result.collect()} == {
        n: 0 if n < 3000 else n for n in range(4500)
    }
    assert sum(pair_counts) < 10 * len(texts)


def test_similarity_join_on_near_threshold_sets_is_exact_without_enumerating_pairs(
    spark, monkeypatch
):
    rng = random.Random(5)
    block_assignments = []
    real_seats = overlaps._seats
    sets = [
        {*rng.sample(range(40), 37), *range(100 + 3 * node, 103 + 3 * node)}
        for node in range(700)
    ]
    expected_edges = {
        (left, right)
        for left, right in combinations(range(700), 2)
        if len(sets[left] & sets[right]) >= 37
    }

    def spy_seats(*args):
        block_assignments.append(real_seats(*args))
        return block_assignments[0]

    monkeypatch.setattr(overlaps, "_seats", spy_seats)
    nodes = spark.range(700).selectExpr(
        "id AS node", "id AS component", "40 AS weight", "0 AS home"
    )
    shingles = make_frame(
        spark, list(enumerate(map(list, sets))), "node bigint, shingles array<bigint>"
    )
    actual_edges = {
        (right, left)
        for left, right in overlaps.find_component_edges(
            nodes, shingles, 37 / 43
        ).collect()
    }
    assert (
        expected_edges
        and actual_edges <= expected_edges
        and {*sum(actual_edges, ())} == {*sum(expected_edges, ())}
    )
    assert block_assignments[0].count() <= 3 * len(sets)


def test_query_matches_brute_force(spark, small_dir):
    texts = dict(
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    result = duplicate_classes(spark, small_dir)
    assert dict(
        result.select("doc_id", "class_id").collect()
    ) == clusters_by_brute_force(texts)


def test_handles_edge_case_rows(spark):
    rng = random.Random(4)
    long_text = random_text(rng, 200_000)
    unique_text = random_text(rng, 30)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "One."),
        (4, "One."),
        (None, "one"),
        (4, "two"),
        (None, unique_text),
    ]
    docs = with_conflicting_columns(
        make_frame(
            spark, [*rows, (6, long_text), (5, apply_random_edits(rng, long_text, 50))]
        )
    )
    assert collect_sorted(find_near_duplicate_clusters(docs)) == sort_rows(
        [
            (1, 1, True),
            (2, 1, False),
            (3, 3, True),
            *[(4, 4, True)] * 3,
            (None, 4, False),
            (None, None, True),
        ]
        + [(5, 5, True), (6, 5, False)]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted(deduplicated.select("doc_id", "key")) == sort_rows(
        (doc_id, "extra") for doc_id in (1, 3, 4, 4, None, 5)
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_frame(spark, [])).collect() == []


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=80)
