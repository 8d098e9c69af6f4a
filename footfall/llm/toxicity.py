"""Toxicity scoring with weak supervision, based on Ratner et al., "Data Programming" (2016).

1. A lexicon of discriminative terms, in any language, is learned from the available labels.
2. Labelling functions built from that lexicon, hand-written lexicons and phrase patterns vote on every document.
3. A generative label model estimates the functions' accuracies and correlations from the counts of all vote
   patterns, and converts votes into the probability that a document is toxic.
4. A logistic regression is trained on those soft labels. Its terms are reselected from both labelled and
   unlabelled documents, so it also covers words that no labelling function uses.

A score depends only on the text, and scoring requires no shuffle.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.errors import CheckFailed
from footfall.llm.corpus import doc_id, deterministic_uniform, clean_text
from footfall.llm.label_model import LabelModel, fit_label_model
from footfall.llm.near_duplicates import SimilarityConfig
from footfall.llm.tasks import Columns, map_texts, map_slices, ship_library, slice_batch
from footfall.llm.terms import (
    select_covering_terms,
    find_terms,
    select_discriminative_terms,
)
from footfall.llm.voters import ABUSIVE_TERMS, LabellingFunctions
from footfall.llm.words import lengths_to_offsets, split_words
from footfall.operators.frames import empty_frame
from footfall.sources.storage import SharedPath, stage, temporary_stages

THRESHOLD = 0.7

_REG_PARAM = 2e-5
_POOLED_FEATURES = 7
# Examples that collide in any of these single-hash LSH bands are near-duplicates, and only one of them is kept.
_DEDUP_SIMILARITY = SimilarityConfig(bands=6, band_size=1)


@dataclass(frozen=True)
class TermFeaturizer:
    """Term-frequency features, plus pooled counts over the discriminative (`telling`) and hand-written terms.

    Pooling gives a rare term a baseline contribution equal to the average of the other terms.
    """

    telling: Sequence[str]

    @property
    def terms(self) -> list[str]:
        return list(dict.fromkeys([*self.telling, *ABUSIVE_TERMS]))

    def entries(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the texts' sparse feature matrix in COO format: rows, columns and values."""
        words = split_words(texts)
        terms = self.terms
        n_texts = len(texts)
        text_idx, term_idx = find_terms(words, terms)
        pair_keys, counts = np.unique(
            text_idx * len(terms) + term_idx, return_counts=True
        )
        rows, columns = np.divmod(pair_keys, len(terms))
        pooled = [np.log1p(words.lengths) / 5]
        for mask in (columns < len(self.telling), columns >= len(self.telling)):
            total = np.bincount(rows[mask], counts[mask], n_texts)
            distinct = np.bincount(rows[mask], minlength=n_texts)
            pooled += [
                np.log1p(total),
                np.log1p(distinct),
                np.log1p(200 * total / np.maximum(words.lengths, 1)),
            ]
        pooled_columns, pooled_rows = np.divmod(
            np.arange(_POOLED_FEATURES * n_texts), n_texts
        )
        return (
            np.concatenate([pooled_rows, rows]),
            np.concatenate([pooled_columns, columns + _POOLED_FEATURES]),
            np.concatenate([*pooled, np.log1p(counts) / 4]),
        )

    def vectors(self, texts: pa.Array) -> Columns:
        """Return the features as sparse MLlib vectors in Spark's internal `VectorUDT` representation."""
        rows, columns, values = self.entries(texts)
        size = _POOLED_FEATURES + len(self.terms)
        order = np.argsort(rows, kind="stable")
        indices_by_row = np.split(order, lengths_to_offsets(np.bincount(rows))[1:-1])
        return [
            [
                (0, size, columns[indices].tolist(), values[indices].tolist())
                for indices in indices_by_row
            ]
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier, with the labelling functions and label model that produced its training labels."""

    features: TermFeaturizer
    weights: np.ndarray
    intercept: float
    voters: LabellingFunctions
    label_model: LabelModel

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "ToxicityModel":
        """Load a model written by `save`."""
        if not (text := SharedPath(spark, location).read_text()):
            raise CheckFailed(f"there is no model at {location}")
        saved = json.loads(text)
        featurizer = TermFeaturizer(**saved["features"])
        labelling_fns = LabellingFunctions(**saved["voters"])
        if featurizer.terms != saved["terms"]:
            raise CheckFailed(
                f"the model at {location} was trained with other hand-written lexicons"
            )
        label_model = LabelModel(
            **{name: np.array(values) for name, values in saved["label_model"].items()}
        )
        ship_library(spark)
        return cls(
            featurizer,
            np.array(saved["weights"]),
            saved["intercept"],
            labelling_fns,
            label_model,
        )

    def save(self, spark: SparkSession, location: str) -> None:
        """Write the model to a new JSON file, so that later crawls are scored consistently."""
        file = SharedPath(spark, location)
        if file.exists():
            raise CheckFailed(f"{location} exists")
        file.write_text(
            json.dumps(
                asdict(self) | {"terms": self.features.terms}, default=np.ndarray.tolist
            )
        )

    def score(self, text: Column) -> Column:
        """Return a column with the probability that each text is toxic."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            chunks = slice_batch(pa.record_batch({"text": texts}))
            return pa.array(
                np.concatenate(
                    [[], *(self._probabilities(chunk["text"]) for chunk in chunks)]
                )
            )

        return toxicity(text)

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `score`. Null text is treated as empty, and rows are scored independently."""
        return docs.select(doc_id(), self.score(clean_text()).alias("score"))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below the threshold, preserving all columns."""
        return docs.where(self.score(clean_text()) < threshold)

    def voter_accuracies(self) -> dict[str, float]:
        """Return each labelling function's accuracy as estimated by the label model."""
        polarities = self.voters.says_toxic
        return dict(
            zip(
                polarities,
                self.label_model.accuracies(
                    np.array(list(polarities.values()))
                ).tolist(),
            )
        )

    def _probabilities(self, texts: pa.Array) -> np.ndarray:
        rows, columns, values = self.features.entries(texts)
        log_odds = self.intercept + np.bincount(
            rows, self.weights[columns] * values, len(texts)
        )
        return np.exp(-np.logaddexp(0, -log_odds))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    max_labelled: int = 30_000,
    max_unlabelled: int = 30_000,
    max_terms: int = 2000,
) -> ToxicityModel:
    """Train a toxicity model on a corpus, with optional `labels` (`doc_id`, and `toxic` as 0 or 1) for a subset.

    The lexicon and classifier are fitted on a hash-based sample of at most `max_labelled` labelled and
    `max_unlabelled` other documents, with near-duplicates removed, and each learns at most `max_terms`
    terms. Votes are counted over all documents.

    Labels with a null id or value are ignored, and multiple labels for an id are averaged. Null text is treated as
    empty, and other columns are ignored. Without labels, only the hand-written labelling functions provide
    supervision. If the corpus is empty, every text scores close to 0.
    """
    with temporary_stages(docs.sparkSession):
        labelled = _with_labels(docs, labels, max_labelled)
        examples = _build_training_examples(
            labelled,
            max_unlabelled / max(docs.count(), 1),
            max_labelled + max_unlabelled,
        )
        return _fit(labelled, examples, max_terms)


def _fit(labelled: DataFrame, examples: DataFrame, max_terms: int) -> ToxicityModel:
    labelling_fns = LabellingFunctions(
        select_covering_terms(examples.where("label IS NOT NULL"), max_terms)
    )
    label_model = _fit_label_model(labelled, labelling_fns)

    def predict_soft_labels(batch: pa.RecordBatch) -> Columns:
        return [
            batch["text"],
            label_model.posterior(labelling_fns.votes(batch["text"])),
        ]

    train_df = stage(
        map_slices(
            examples.select("text"), predict_soft_labels, "text string, label double"
        )
    )
    featurizer = TermFeaturizer(
        list(
            dict.fromkeys(
                [
                    *labelling_fns.learned,
                    *select_discriminative_terms(train_df, max_terms),
                ]
            )
        )
    )
    return ToxicityModel(
        featurizer, *_fit_classifier(train_df, featurizer), labelling_fns, label_model
    )


def _with_labels(docs: DataFrame, labels: DataFrame | None, limit: int) -> DataFrame:
    if labels is None:
        labels = empty_frame(docs.sparkSession, "doc_id bigint, toxic int")
    valid_labels = labels.select(doc_id(), F.col("toxic").cast("double")).dropna()
    sample = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("toxic").alias("label"))
        .orderBy(deterministic_uniform("doc_id"))
        .limit(limit)
    )
    return docs.select(doc_id(), clean_text().alias("text")).join(
        F.broadcast(stage(sample)), "doc_id", "left"
    )


def _build_training_examples(
    labelled: DataFrame, unlabelled_fraction: float, limit: int
) -> DataFrame:
    """Sample `text` and `label` rows, dropping near-duplicates, which would make their words look discriminative."""
    candidates = labelled.select(
        deterministic_uniform("doc_id", "text").alias("lot"), "label", "text"
    )
    filtered_df = candidates.where(
        F.isnotnull("label") | (F.col("lot") < unlabelled_fraction)
    )
    sample = stage(filtered_df.withColumn("example", F.monotonically_increasing_id()))

    sketches = map_texts(
        sample, _DEDUP_SIMILARITY.sketch, "weight bigint, buckets array<bigint>"
    )
    rank = F.struct(F.isnull("label").alias("unlabelled"), "lot", "example")
    bucket_entries = sketches.select(
        rank.alias("rank"), F.explode("buckets").alias("bucket")
    )
    top_rank_counts = (
        bucket_entries.groupBy("bucket")
        .agg(F.min("rank").alias("rank"))
        .groupBy("rank")
        .count()
    )
    deduplicated_ids = (
        top_rank_counts.where(F.col("count") == _DEDUP_SIMILARITY.bands)
        .orderBy("rank")
        .limit(limit)
        .select("rank.example")
    )
    return sample.join(F.broadcast(stage(deduplicated_ids)), "example").select(
        "text", "label"
    )


def _fit_label_model(
    labelled: DataFrame, labelling_fns: LabellingFunctions
) -> LabelModel:
    """Fit the label model, collecting only vote pattern counts, whose size is bounded by the number of functions."""
    polarities = np.array(list(labelling_fns.says_toxic.values()))
    bit_masks = 1 << np.arange(len(polarities))
    df = labelled.select(F.round("label").alias("label"), "text")
    patterns = map_texts(
        df, lambda texts: [labelling_fns.votes(texts) @ bit_masks], "pattern bigint"
    )
    counts = patterns.groupBy("pattern", "label").count().toArrow()
    pattern, label, count = (
        counts[name].to_numpy() for name in ("pattern", "label", "count")
    )
    order = np.lexsort([label, pattern])
    return fit_label_model(
        pattern[order, None] & bit_masks > 0, count[order], label[order], polarities
    )


def _fit_classifier(
    train_df: DataFrame, featurizer: TermFeaturizer
) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept. An example with soft label p is weighted p as toxic and 1 - p as non-toxic."""
    if train_df.isEmpty():
        return np.zeros(_POOLED_FEATURES + len(featurizer.terms)), -10.0
    vectors = map_texts(
        train_df, featurizer.vectors, StructType().add("features", VectorUDT())
    )
    p_toxic = F.col("label") * (1 - 2e-4) + 1e-4
    weighted_labels = F.posexplode(F.array(1 - p_toxic, p_toxic)).alias(
        "label", "share"
    )
    examples = (
        stage(vectors)
        .select("features", weighted_labels)
        .coalesce(train_df.sparkSession.sparkContext.defaultParallelism)
    )
    model = LogisticRegression(
        weightCol="share", regParam=_REG_PARAM, standardization=False, maxIter=60
    ).fit(examples)
    return model.coefficients.toArray(), model.intercept
