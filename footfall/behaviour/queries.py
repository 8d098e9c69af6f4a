"""Predefined visitor behaviour queries.

Queries that fit a model save their artifacts to `model_dir`, with a `report.json` of holdout metrics where
available. `model_dir` must be a new directory and defaults to one under `spark.checkpoint.dir`.
"""

import json
import logging
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.behaviour import (
    attribution,
    conversion,
    forecast,
    identity,
    paths,
    retention,
    robots,
    sessions,
)
from footfall.example import TRAINING_END, TRAINING_START
from footfall.layers.marts import TRAFFIC
from footfall.layers.opening import open_layers
from footfall.sources.storage import SharedPath, scratch_path, stage

log = logging.getLogger(__name__)


def inactivity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, splitting on gaps of more than 30 minutes regardless of visit ID."""
    layers = open_layers(spark, data_dir)
    return sessions.sessionize_events(
        layers.events("click_id", "event_ts"), layers.visit_context("user_domain_id")
    )


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visits that reach the home, product, cart, payment and confirmation pages in that order."""
    layers = open_layers(spark, data_dir)
    page_views = paths.filter_page_views(layers.events(*paths.VIEW_COLUMNS))
    return paths.ordered_funnel(page_views, paths.checkout_steps(), layers.hot_visits())


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page-to-page transitions within visits, including entries and exits."""
    return paths.compute_transitions(
        paths.filter_page_views(
            open_layers(spark, data_dir).events(*paths.VIEW_COLUMNS)
        )
    )


def page_conversion_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of reaching confirmation from each page, based on observed transitions."""
    return paths.compute_conversion_probabilities(page_transitions(spark, data_dir))


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the user's first-touch and last-touch traffic sources."""
    return attribution.attribute_purchases(
        open_layers(spark, data_dir).enriched(*attribution.COLUMNS)
    )


def identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cookie-level users by shared accounts, to count people rather than browsers."""
    return identity.resolve_identities(
        open_layers(spark, data_dir).visit_context("user_domain_id", "user_custom_id")
    )


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into cohorts by first-seen week and count weekly active users and buyers."""
    layers = open_layers(spark, data_dir)
    return retention.weekly_cohorts(
        layers.events(*retention.COLUMNS), layers.visit_context("user_domain_id")
    )


def robot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's bot score and the underlying signals."""
    return robots.score_visits(open_layers(spark, data_dir).events(*robots.COLUMNS))


def human_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily traffic mart, excluding visits classified as bots."""
    layers = open_layers(spark, data_dir)
    events = layers.shared(
        layers.events(*dict.fromkeys(robots.COLUMNS + TRAFFIC.event_columns))
    )
    human_events = robots.exclude_robot_events(
        events, robots.score_visits(events), layers.hot_visits()
    )
    return TRAFFIC.over(human_events, layers.visit_context(*TRAFFIC.visit_columns))


def conversion_probabilities(
    spark: SparkSession,
    data_dir: str,
    training_end: datetime = TRAINING_END,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a conversion model on visits that started before `training_end` and score the remaining visits."""
    layers = open_layers(spark, data_dir)
    folder = _resolve_model_dir(spark, model_dir)
    visit_context = layers.visit_context(*conversion.VISIT_FEATURES)
    visit_features = stage(
        conversion.build_visit_features(
            layers.events(*conversion.EVENT_COLUMNS), visit_context
        )
    )
    is_training = F.col("began") < training_end
    conversion.train(visit_features.where(is_training)).save(str(folder / "model"))
    predictions = conversion.score(
        PipelineModel.load(str(folder / "model")), visit_features.where(~is_training)
    )
    _report_metrics(folder, held_out_log_loss=conversion.log_loss(predictions))
    return predictions


def hourly_forecast(
    spark: SparkSession,
    data_dir: str,
    training_start: datetime = TRAINING_START,
    training_weeks: int = 3,
    model_dir: str | None = None,
) -> DataFrame:
    """Return forecast and actual hourly event counts for the week after the training period."""
    events = open_layers(spark, data_dir).events("event_ts")
    folder = _resolve_model_dir(spark, model_dir)
    predictions = stage(
        forecast.forecast_next_week(events, training_start, training_weeks),
        folder / "forecast",
    )
    _report_metrics(folder, held_out_rmse=forecast.root_mean_squared_error(predictions))
    return predictions


def _resolve_model_dir(spark: SparkSession, model_dir: str | None) -> SharedPath:
    return SharedPath(spark, model_dir) if model_dir else scratch_path(spark, "model")


def _report_metrics(folder: SharedPath, **errors: float | None) -> None:
    (folder / "report.json").write_text(json.dumps(errors))
    log.info("%s: %s", folder, errors)
