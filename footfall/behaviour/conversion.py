"""Conversion model that predicts from a visit's first event and context whether it reaches the confirmation page."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.layers.shop import CONFIRMATION

EVENT_FEATURES = (
    "page_url_path",
    "referer_medium",
    "utm_medium",
    "utm_source",
    "utm_content",
    "utm_campaign",
    "browser_name",
)
VISIT_FEATURES = ("device_type", "os_name", "geo_country")
EVENT_COLUMNS = ("click_id", "event_ts", "event_id", *EVENT_FEATURES)

# Feature hashing keeps the model size fixed regardless of page and campaign cardinality.
HASHED_FEATURES = 2**14
# Precision of the Gaussian prior on each weight (L2 regularization). Keeps rare and unseen values near the base rate.
PRIOR_PRECISION = 20.0
_PROBABILITY_EPSILON = 1e-9


def build_visit_features(events: DataFrame, visit_context: DataFrame) -> DataFrame:
    """Return one row per visit with its start time (`began`), first-event features, context and `converted` label."""
    valid_events = events.where(F.isnotnull("click_id") & F.isnotnull("event_ts"))
    visits = valid_events.groupBy("click_id").agg(
        F.min(
            F.struct(F.col("event_ts").alias("began"), "event_id", *EVENT_FEATURES)
        ).alias("first"),
        F.bool_or(F.col("page_url_path").eqNullSafe(CONFIRMATION)).alias("converted"),
    )
    return (
        visits.select("click_id", "converted", "first.*")
        .drop("event_id")
        .join(visit_context, "click_id", "left")
    )


def train(visit_features: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the hashed features."""
    feature_columns = [*EVENT_FEATURES, *VISIT_FEATURES]
    hasher = FeatureHasher(
        inputCols=feature_columns, outputCol="features", numFeatures=HASHED_FEATURES
    )
    # Add-one smoothing: one featureless example per class keeps the base log-odds finite for any input.
    smoothing_rows = visit_features.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label")
    )
    examples = visit_features.withColumn(
        "label", F.col("converted").cast("double")
    ).unionByName(smoothing_rows, True)
    regression = LogisticRegression(
        regParam=PRIOR_PRECISION / examples.count(),
        standardization=False,
        maxIter=50,
        tol=1e-4,
        family="binomial",
    )
    return PipelineModel([hasher, regression.fit(hasher.transform(examples))])


def score(model: PipelineModel, visit_features: DataFrame) -> DataFrame:
    """Return each visit's label and predicted conversion `probability`."""
    probability = vector_to_array("probability")[1]
    clipped = F.least(
        F.greatest(probability, F.lit(_PROBABILITY_EPSILON)),
        F.lit(1 - _PROBABILITY_EPSILON),
    )
    return model.transform(visit_features).select(
        "click_id", "converted", clipped.alias("probability")
    )


def log_loss(predictions: DataFrame) -> float | None:
    likelihood = F.when(F.col("converted"), F.col("probability")).otherwise(
        1 - F.col("probability")
    )
    return predictions.agg(F.avg(-F.log(likelihood))).first()[0]
