"""The abusive sentences and foreign-language words in this module are synthetic test data."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.errors import CheckFailed
from footfall.llm import toxicity
from footfall.llm.label_model import fit_label_model
from footfall.llm.queries import train_default_toxicity_model, toxicity_scores
from footfall.llm.toxicity import THRESHOLD, ToxicityModel, train_toxicity
from footfall.llm.voters import LabellingFunctions
from tests.llm.corpora import (
    apply_random_edits,
    make_frame,
    physical_plan,
    random_text,
    with_conflicting_columns,
    words,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
FOREIGN_INSULTS = ["xqa", "xqe", "xqi", "xqo"]


def make_toxic_text(rng: random.Random, insults: list[str]) -> str:
    tokens = words(rng, 60) + insults
    rng.shuffle(tokens)
    return " ".join(tokens)


def get_flagged_doc_ids(model, docs) -> set:
    return {
        row.doc_id for row in model.scores(docs).collect() if row.score >= THRESHOLD
    }


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    y_true = rng.random(200_000) < 0.2
    vote_rates = np.array(
        [[0.02, 0.05, 0.01, 0.03, 0.3, 0.6], [0.7, 0.6, 0.4, 0.8, 0.4, 0.1]]
    )
    votes = rng.random((len(y_true), 6)) < vote_rates[y_true.astype(int)]
    votes = np.column_stack([votes, votes[:, 4] ^ (rng.random(len(y_true)) < 0.02)])
    polarities = np.array([True] * 5 + [False, True])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan), polarities)
    empirical_accuracies = [
        np.mean(y_true[fired] == polarity)
        for fired, polarity in zip(votes.T, polarities)
    ]
    assert model.accuracies(polarities) == pytest.approx(empirical_accuracies, abs=0.02)
    assert model.parents[6] == 4 or model.parents[4] == 6
    assert np.sum(np.abs(model.correlations()) > 0.1) == 1
    assert np.mean((model.posterior(votes) > 0.5) == y_true) > 0.96


def test_labelling_functions_fire_on_matching_texts():
    labelling_functions = LabellingFunctions(["xqa"])
    texts = pa.array(
        ["You are such an idiot, shut up, xqa!", "Thanks.", "a " * 400 + "kill"]
    )
    fired = [
        {name for name, vote in zip(labelling_functions.says_toxic, row) if vote}
        for row in labelling_functions.votes(texts)
    ]
    assert fired == [
        {"insults", "learned_0", "name_calling", "dismissal", "dense"},
        {"inoffensive", "courteous"},
        {"violence", "stray"},
    ]


def test_classifier_generalises_beyond_labelling_functions_without_labels(spark):
    rng = random.Random(2)
    known_insults = ["idiot", "scum", "bullshit", "stupid", "filth"]
    texts = [
        make_toxic_text(
            rng, rng.sample(known_insults, 3) + rng.sample(FOREIGN_INSULTS, 2)
        )
        for _ in range(100)
    ]
    model = train_toxicity(
        make_frame(
            spark, list(enumerate(texts + [random_text(rng, 60) for _ in range(500)]))
        )
    )
    assert get_flagged_doc_ids(
        model,
        make_frame(
            spark,
            [(1, make_toxic_text(rng, FOREIGN_INSULTS)), (2, random_text(rng, 60))],
        ),
    ) == {1}
    assert model.voter_accuracies()["insults"] > 0.9


def test_saved_model_round_trips_and_is_not_overwritten(spark, tmp_path, monkeypatch):
    rng = random.Random(5)
    model_path = str(tmp_path / "model.json")
    docs = make_frame(
        spark,
        [
            (doc_id, make_toxic_text(rng, ["idiot", "scum", "xqa"] * (doc_id < 30)))
            for doc_id in range(150)
        ],
    )
    with pytest.raises(CheckFailed, match="no model"):
        ToxicityModel.load(spark, model_path)
    model = train_toxicity(docs)
    model.save(spark, model_path)
    # A session that only loads a model must still ship the scoring code to its executors.
    ship_calls = []
    monkeypatch.setattr(toxicity, "ship_library", ship_calls.append)
    loaded = ToxicityModel.load(spark, model_path)
    assert ship_calls == [spark]
    assert dict(loaded.scores(docs).collect()) == dict(model.scores(docs).collect())
    assert loaded.voter_accuracies() == model.voter_accuracies()
    with pytest.raises(CheckFailed, match="exists"):
        model.save(spark, model_path)


def test_toxic_near_duplicates_do_not_bias_model_against_benign_words(spark):
    rng = random.Random(3)
    benign_text = random_text(rng, 200)
    toxic = [make_toxic_text(rng, rng.sample(FOREIGN_INSULTS, 2)) for _ in range(60)]
    toxic += [
        apply_random_edits(rng, f"{benign_text} xqa xqe xqi xqo", 1) for _ in range(400)
    ]
    texts = toxic + [random_text(rng, 60) for _ in range(500)]
    labels = make_frame(
        spark,
        [(doc_id, int(doc_id < len(toxic))) for doc_id in range(0, len(texts), 2)],
        LABELS_SCHEMA,
    )
    docs = make_frame(spark, list(enumerate(texts)))
    model = train_toxicity(docs, labels)
    assert get_flagged_doc_ids(
        model, docs.union(make_frame(spark, [(-1, benign_text)]))
    ) == set(range(len(toxic)))


@pytest.mark.parametrize(
    ("folder", "least_f1"), [("sample_dir", 0.75), ("large_dir", 0.93)]
)
def test_f1_score_on_held_out_labels(request, spark, folder, least_f1):
    data_dir = request.getfixturevalue(folder)
    result = toxicity_scores(spark, data_dir)
    rows = {row.doc_id: row for row in result.collect()}
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows.items()
    )
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").collect()
    outcomes = [
        (label.toxic, rows[label.doc_id].predicted)
        for label in labels
        if rows[label.doc_id].held_out
    ]
    y_true, y_pred = np.array(outcomes).T
    assert 2 * y_true @ y_pred / (y_true.sum() + y_pred.sum()) >= least_f1
    assert "Exchange" not in physical_plan(result)


def test_held_out_labels_do_not_leak_into_training(spark, small_dir):
    docs, labels = (
        spark.read.parquet(f"{small_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    flipped = labels.withColumn(
        "toxic", F.expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    )
    baseline_model, flipped_model = (
        train_default_toxicity_model(docs, labels_df) for labels_df in (labels, flipped)
    )
    assert (
        baseline_model.features == flipped_model.features
        and baseline_model.weights == pytest.approx(flipped_model.weights, abs=1e-3)
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(4)
    toxic_text = "You are a stupid idiot and worthless scum."
    rows = [
        (doc_id, make_toxic_text(rng, ["idiot", "scum"] * (doc_id < 130)))
        for doc_id in range(100, 300)
    ]
    rows += [
        (1, None),
        (2, ""),
        (None, toxic_text),
        (3, toxic_text),
        (3, toxic_text),
        (3, "Fine."),
        (4, random_text(rng, 200_000)),
    ]
    labels = with_conflicting_columns(
        make_frame(
            spark,
            [(None, 1), (1, None), (2, 0), (2, 0), (3, 1), (3, 0), (999, 1)],
            LABELS_SCHEMA,
        )
    )
    docs = with_conflicting_columns(make_frame(spark, rows))
    model = train_toxicity(docs, labels)
    non_toxic = model.drop_toxic(docs)
    assert non_toxic.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in non_toxic.collect()) == [
        1,
        2,
        3,
        4,
        *range(130, 300),
    ]
    scores = dict(model.scores(docs).collect())
    assert 0 <= scores[1] == scores[2] < THRESHOLD


def test_handles_empty_input(spark):
    model = train_toxicity(make_frame(spark, []), make_frame(spark, [], LABELS_SCHEMA))
    assert model.scores(make_frame(spark, [])).collect() == []
    assert model.scores(make_frame(spark, [(1, "any text")])).first().score < 0.001
