"""Tests of the generic operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.operators.absorption import absorption_probabilities
from footfall.operators.components import connected_components
from footfall.operators.lookups import semi_join, bloom_semi_join, bloom_anti_join
from footfall.operators.ordered import with_previous_and_earliest
from footfall.operators.skew import find_hot_keys, salted_join
from footfall.operators.spans import merge_runs, to_spans
from tests.comparing import assert_same_rows, records, to_sorted_tuples
from tests.made_up import parse_utc, make_df


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("share_with_value", [1.0, 0.3, 0.01])
def test_previous_and_earliest_values_cross_range_boundaries(
    spark, many_tasks, monkeypatch, keys, share_with_value
):
    monkeypatch.setattr("footfall.operators.ordered.SHORTEST_RANGE", 9)
    rng = random.Random(1)
    group_keys = [
        rng.choice(["hot"] * 6 + ["a", "z", None, f"rare{position}"])
        for position in range(400)
    ]
    rows = [
        (key, position, position if rng.random() < share_with_value else None)
        for position, key in enumerate(group_keys)
    ]
    expected, values_by_key = {}, defaultdict(list)
    for key, position, value in reversed(rows):
        preceding = values_by_key[key if keys else "all"]
        expected[position] = (
            (preceding[-1], preceding[0]) if preceding else (None, None)
        )
        if value is not None:
            preceding.append(value)
    result_df = with_previous_and_earliest(
        make_df(spark, rows, "key string, place int, value int"),
        keys,
        [F.desc("place")],
        F.col("value"),
    )
    assert sorted(
        (row.place, (row.previous, row.earliest)) for row in result_df.collect()
    ) == sorted(expected.items())


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot", [[], ["hot", "unmatched", "unknown"]])
def test_salted_join_matches_unsalted_join(spark, how, hot):
    keys = ["hot"] * 50 + ["a", "b", "unmatched", None, None]
    facts_df = make_df(
        spark,
        [(key, position) for position, key in enumerate(keys)],
        "key string, place int",
    )
    lookup_df = make_df(
        spark,
        [("hot", 1), ("hot", 2), ("a", 3), ("unknown", 4), (None, 5)],
        "key string, value int",
    )
    assert_same_rows(
        salted_join(facts_df, lookup_df, "key", "place", hot, how),
        facts_df.join(lookup_df, "key", how),
    )
    assert find_hot_keys(facts_df, "key") == ["hot"]


@pytest.mark.parametrize("filter_words", [1, 2**20])
def test_semi_join_is_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr("footfall.operators.lookups.FILTER_WORDS", filter_words)
    rows = [
        (a, b, "payload") for a in (None, *range(30)) for b in (None, *range(9))
    ] * 2
    lookup_keys = [row[:2] for row in rows[::7]]
    result_df = semi_join(
        make_df(spark, rows, "a int, b int, c string"),
        make_df(spark, lookup_keys, "a int, b int"),
    )
    assert Counter(to_sorted_tuples(result_df)) == Counter(
        row for row in rows if row[:2] in lookup_keys
    )


def test_gap_equal_to_threshold_does_not_split_run(spark):
    start = parse_utc("1969-12-31 23:59:50")
    timestamps = [
        start + timedelta(seconds=seconds)
        for seconds in (0, 0, 30, 60, 90.000001, 100, 500)
    ]
    spans_df = to_spans(
        make_df(spark, [("k", ts) for ts in timestamps], "key string, time timestamp"),
        ["key"],
        "time",
        30,
    )
    runs = records(
        merge_runs(spans_df, ["key"], 30, F.sum("rows").alias("rows")).orderBy(
            "span_start"
        )
    )
    assert [(run["span_start"], run["span_end"], run["rows"]) for run in runs] == [
        (timestamps[0], timestamps[3], 4),
        (timestamps[4], timestamps[5], 2),
        (timestamps[6], timestamps[6], 1),
    ]


def test_connected_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(2)
    shuffled_nodes = rng.sample(range(100, 200), 100)
    components = [list(range(70)), shuffled_nodes, list(range(200, 260))]
    edges = [edge for chain in components[:2] for edge in zip(chain, chain[1:])]
    edges += [(230, leaf) for leaf in components[2]] + [(0, 69), (1, 0), (999, 999)]
    result_df = connected_components(make_df(spark, edges, "a int, b int"), "a", "b")
    assert sorted(to_sorted_tuples(result_df)) == sorted(
        (node, min(component))
        for component in components
        for node in sorted(component)[1:]
    )


def solve_linear_system(transitions: list[tuple]) -> dict[str, float]:
    state_index = {
        state: i
        for i, state in enumerate(
            sorted({source for source, _, _ in transitions} - {"goal"})
        )
    }
    coefficients = np.eye(len(state_index))
    rhs = np.zeros(len(state_index))
    for source, destination, probability in transitions:
        if source != "goal" and destination == "goal":
            rhs[state_index[source]] += probability
        elif source != "goal" and destination is not None:
            coefficients[state_index[source], state_index[destination]] -= probability
    return dict(zip(state_index, np.linalg.solve(coefficients, rhs)))


def make_cyclic_markov_chain() -> list[tuple]:
    rng = random.Random(3)
    core_states = [f"core{i}" for i in range(25)]
    weights = {
        state: {
            destination: rng.randint(1, 9)
            for destination in rng.sample([*core_states, "goal", None], 12)
        }
        for state in core_states
    }
    weights["core0"] |= {"line0": 1, "lost0": 1}
    weights |= {
        f"line{n}": {f"line{n + 1}": 200, f"line{n}": 50, None: 1} for n in range(150)
    }
    weights |= {
        "line150": {"goal": 1},
        "goal": {"core1": 1, None: 1},
        "exit": {None: 1},
    }
    weights |= {
        f"ring{n}": {f"ring{(n + 1) % 3}": 500, "goal" if n else None: 1}
        for n in range(3)
    }
    weights |= {
        f"lost{n}": {f"lost{(n + 1) % 3}": 9_000, f"lost{(n + 2) % 3}": 9_000, None: 1}
        for n in range(3)
    }
    return [
        (state, destination, weight / sum(out_edges.values()))
        for state, out_edges in weights.items()
        for destination, weight in out_edges.items()
    ]


TRANSITIONS_SCHEMA = "source string, destination string, share double"


def test_absorption_probabilities_match_linear_solver(spark):
    transitions = make_cyclic_markov_chain()
    probabilities = dict(
        absorption_probabilities(
            make_df(spark, transitions, TRANSITIONS_SCHEMA), "goal"
        ).collect()
    )
    assert probabilities == pytest.approx(solve_linear_system(transitions), abs=1e-10)
    assert [probabilities[state] for state in ("exit", "lost0", "lost1", "lost2")] == [
        0,
        0,
        0,
        0,
    ]


def test_large_slowly_absorbing_chain_converges_within_50_iterations(spark, caplog):
    rng, transitions = random.Random(5), []
    for group, size in enumerate([3] * 300 + [7] * 300):
        absorption_rate, success_rate = rng.uniform(0.02, 0.05), rng.random()
        for state in (states := [f"group{group}-{member}" for member in range(size)]):
            transitions += [
                (state, destination, (1 - absorption_rate) / (size - 1))
                for destination in states
                if destination != state
            ]
            transitions += [
                (state, "goal", absorption_rate * success_rate),
                (state, None, absorption_rate * (1 - success_rate)),
            ]
    pages = [None, *(f"page{i}" for i in range(100)), "goal"]
    transitions += [
        (pages[i], pages[i + direction], 0.5)
        for i in range(1, 101)
        for direction in (-1, 1)
    ]
    with caplog.at_level("DEBUG", "footfall.operators.absorption"):
        probabilities = dict(
            absorption_probabilities(
                make_df(spark, transitions, TRANSITIONS_SCHEMA), "goal"
            ).collect()
        )
    assert probabilities == pytest.approx(solve_linear_system(transitions), abs=1e-9)
    assert len(caplog.records) < 50


@pytest.mark.parametrize("wanted", [[], [None], [0, 7, 7, 299, 1000]])
def test_bloom_joins_are_complementary_with_no_false_negatives(spark, wanted):
    keys = [*range(300), 7, None, None]
    df, lookup_df = (
        make_df(spark, [(key,) for key in key_values], "key bigint")
        for key_values in (keys, wanted)
    )
    result_dfs = (bloom_semi_join(df, lookup_df), bloom_anti_join(df, lookup_df))
    semi_counts, anti_counts = (
        Counter(row.key for row in result_df.collect()) for result_df in result_dfs
    )
    assert semi_counts + anti_counts == Counter(keys)
    assert anti_counts.keys().isdisjoint(wanted) and semi_counts.total() < 10
