"""Path analysis: funnels, page transitions and conversion probabilities."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.layers.shop import (
    CART,
    CONFIRMATION,
    HOME,
    PAGEVIEW,
    PAYMENT,
    PRODUCT_PREFIX,
)
from footfall.operators.absorption import absorption_probabilities
from footfall.operators.frames import prepend_literals, union_all
from footfall.operators.ordered import with_previous_and_earliest
from footfall.operators.skew import salted_join
from footfall.sources.storage import stage

VIEW_COLUMNS = ("click_id", "event_ts", "event_id", "event_type", "page_url_path")


def filter_page_views(events: DataFrame) -> DataFrame:
    """Return page views that have a visit ID, a timestamp and a non-empty path."""
    is_valid = (
        F.isnotnull("click_id")
        & F.isnotnull("event_ts")
        & (F.col("page_url_path") != "")
    )
    return events.where(is_valid & (F.col("event_type") == PAGEVIEW)).drop("event_type")


def checkout_steps() -> dict[str, Column]:
    path = F.col("page_url_path")
    steps = (HOME, PRODUCT_PREFIX, CART, PAYMENT, CONFIRMATION)
    return {
        step: path.startswith(step) if step == PRODUCT_PREFIX else path == step
        for step in steps
    }


def ordered_funnel(
    page_views: DataFrame, steps: Mapping[str, Column], hot_visits: Sequence[str] = ()
) -> DataFrame:
    """Count the visits that reach each funnel step in order, with strictly increasing timestamps.

    A step is reached at its earliest page view after the previous step. This takes one join and one min
    aggregation per step, which avoids collecting or sorting a visit's page views.
    """
    matched_steps = F.array(
        *[
            F.when(condition, step_no)
            for step_no, condition in enumerate(steps.values(), start=1)
        ]
    )
    step_views = stage(
        page_views.select(
            "click_id", "event_ts", "event_id", F.explode(matched_steps).alias("step")
        ).dropna()
    )
    counts, reached = [], None
    for step_no, name in enumerate(steps, start=1):
        candidates = step_views.where(F.col("step") == step_no)
        if reached is not None:
            joined = salted_join(
                candidates, reached, "click_id", "event_id", hot_visits
            )
            candidates = joined.where(F.col("event_ts") > F.col("reached_ts"))
        reached = candidates.groupBy("click_id").agg(
            F.min("event_ts").alias("reached_ts")
        )
        counts.append(
            prepend_literals(
                reached.agg(F.count("reached_ts").alias("visits")),
                step_no=step_no,
                step_name=name,
            )
        )
    step_window = Window.orderBy("step_no")
    return union_all(counts).withColumns(
        {
            "share_of_previous": F.try_divide(
                "visits", F.lag("visits").over(step_window)
            ),
            "share_of_first": F.try_divide(
                "visits", F.first("visits").over(step_window)
            ),
        }
    )


def compute_transitions(page_views: DataFrame) -> DataFrame:
    """Compute page transition counts and probabilities. Entries have a null `from_path`, exits a null `to_path`."""
    path = F.col("page_url_path")
    with_previous = with_previous_and_earliest(
        page_views, ["click_id"], ["event_ts", "event_id"], path
    )
    transition_key = (F.col("previous").alias("from_path"), path.alias("to_path"))
    edge_counts = stage(
        with_previous.groupBy(*transition_key).agg(F.count("*").alias("moves"))
    )

    # Each page view is entered and left exactly once, so a page's exits are its inbound minus outbound transitions.
    inbound = edge_counts.select("to_path", "moves", F.lit(0))
    outbound = edge_counts.select("from_path", F.lit(0), "moves")
    flows = inbound.union(outbound).toDF("from_path", "arrived", "went_on")
    page_counts = flows.groupBy("from_path").agg(
        F.sum("arrived").alias("arrived"), F.sum("went_on").alias("went_on")
    )
    exits = page_counts.select(
        "from_path", F.lit(None), (F.col("arrived") - F.col("went_on")).alias("moves")
    )
    transitions = edge_counts.union(exits.where(F.col("moves") > 0))

    # Page paths are never empty, so '' is a safe sentinel for null in the join key.
    join_key = F.coalesce("from_path", F.lit("")).alias("origin")
    totals = page_counts.select(
        join_key, F.greatest("arrived", "went_on").alias("leaving")
    )
    with_totals = salted_join(
        transitions.select("*", join_key), totals, "origin", "to_path"
    )
    return with_totals.select(
        *edge_counts.columns, (F.col("moves") / F.col("leaving")).alias("share")
    )


def compute_conversion_probabilities(
    transitions: DataFrame, goal_path: str = CONFIRMATION
) -> DataFrame:
    """Compute the probability of reaching `goal_path` from each page, treating the transitions as a Markov chain."""
    outbound = stage(transitions.where(F.isnotnull("from_path")))
    edges = outbound.select(
        F.col("from_path").alias("source"),
        F.col("to_path").alias("destination"),
        "share",
    )
    probabilities = absorption_probabilities(edges, goal_path).withColumnRenamed(
        "source", "page_url_path"
    )
    page_counts = outbound.groupBy(F.col("from_path").alias("page_url_path")).agg(
        F.sum("moves").alias("pageviews")
    )
    probability = F.when(F.col("page_url_path") == goal_path, 1.0).otherwise(
        F.col("chance")
    )
    return page_counts.join(probabilities, "page_url_path", "left").withColumn(
        "chance", probability
    )
