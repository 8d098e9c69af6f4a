"""Bot detection based on visit length, event timing, navigation order and user agent."""

from collections.abc import Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import HOUR, period_number, seconds_between
from footfall.operators.ordered import with_previous_and_earliest
from footfall.operators.skew import salted_join
from footfall.sources.storage import stage

COLUMNS = (
    "click_id",
    "event_ts",
    "event_id",
    "page_url_path",
    "referer_url",
    "browser_user_agent",
)

ROBOT_AGENT = r"(?i)bot[/;)-]|\bbot\b|crawl|spider|scraper|headless"
ROBOT_THRESHOLD = 0.5

# Each weight is the maximum score its signal can produce alone. The order weight is below the threshold
# because some real users' browsers never send a referer.
SIGNAL_WEIGHTS = {
    "length_signal": 0.8,
    "pace_signal": 0.8,
    "order_signal": 0.45,
    "agent_signal": 0.9,
}


def score_visits(events: DataFrame, threshold: float = ROBOT_THRESHOLD) -> DataFrame:
    """Compute each visit's metrics, four signals in [0, 1], and their combined `robot_score`.

    * length: hundreds of events, or more active hours than is plausible for a human
    * pace: mostly sub-second or near-constant gaps between events
    * order: page changes whose referer does not match the previous page
    * agent: most events have a bot user agent

    The pace and order signals are downweighted for visits too short to measure them reliably.
    """
    pace = F.greatest(
        _scale_signal("rapid_share", 0.3, 0.8), _scale_signal("pause_spread", 0.4, 0.1)
    )
    signals = {
        "length_signal": F.greatest(
            _scale_signal(F.log10("events"), 2, 3),
            _scale_signal("active_hours", 10, 24),
        ),
        "pace_signal": pace * _scale_signal("pauses", 4, 15),
        "order_signal": _scale_signal("unlinked_share", 0.4, 0.9)
        * _scale_signal("page_changes", 3, 12),
        "agent_signal": _scale_signal("robot_agent_share", 0.25, 0.75),
    }
    human_score = reduce(
        mul, [1 - weight * F.col(signal) for signal, weight in SIGNAL_WEIGHTS.items()]
    )
    scored = (
        _compute_visit_metrics(events)
        .withColumns(signals)
        .withColumn("robot_score", F.round(1 - human_score, 6))
    )
    return scored.withColumn("is_robot", F.col("robot_score") >= threshold)


def exclude_robot_events(
    events: DataFrame, scores: DataFrame, hot_visits: Sequence[str] = ()
) -> DataFrame:
    """Filter out events from visits classified as bots."""
    robot_visits = stage(scores.where("is_robot").select("click_id", "is_robot"))
    flagged = salted_join(
        events, robot_visits, "click_id", "event_id", hot_visits, "left"
    )
    return flagged.where(F.isnull("is_robot")).select(*events.columns)


def _compute_visit_metrics(events: DataFrame) -> DataFrame:
    is_robot_agent = F.col("browser_user_agent").rlike(ROBOT_AGENT)
    visit_events = events.where(F.isnotnull("click_id")).select(
        *COLUMNS[:-1], is_robot_agent.alias("declared")
    )
    with_previous = with_previous_and_earliest(
        visit_events,
        ["click_id"],
        ["event_ts", "event_id"],
        F.struct("event_ts", "page_url_path"),
    )
    gap_seconds = seconds_between("previous.event_ts", "event_ts")
    is_same_hour = period_number("event_ts", HOUR).eqNullSafe(
        period_number("previous.event_ts", HOUR)
    )
    is_page_change = gap_seconds.isNotNull() & (
        F.col("page_url_path") != F.col("previous.page_url_path")
    )
    is_referer_mismatch = F.when(
        is_page_change, ~F.col("referer_url").contains(F.col("previous.page_url_path"))
    )
    return with_previous.groupBy("click_id").agg(
        F.count("*").alias("events"),
        F.count_if(~is_same_hour).alias("active_hours"),
        F.count(gap_seconds).alias("pauses"),
        F.avg((gap_seconds < 1).cast("int")).alias("rapid_share"),
        F.round(F.stddev(F.log1p(gap_seconds)), 6).alias("pause_spread"),
        F.count_if(is_page_change).alias("page_changes"),
        F.avg(is_referer_mismatch.cast("int")).alias("unlinked_share"),
        F.avg(F.col("declared").cast("int")).alias("robot_agent_share"),
    )


def _scale_signal(
    metric: Column | str, human_value: float, robot_value: float
) -> Column:
    """Scale a metric linearly from 0 at `human_value` to 1 at `robot_value`, clamped to [0, 1]. Nulls map to 0."""
    metric = F.col(metric) if isinstance(metric, str) else metric
    return F.least(
        F.greatest((metric - human_value) / (robot_value - human_value), F.lit(0.0)),
        F.lit(1.0),
    )
