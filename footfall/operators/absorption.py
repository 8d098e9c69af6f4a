"""Absorption probabilities for Markov chains of any size: how likely a walk is to reach a target before it ends.

Plain fixed-point iteration would take hundreds of iterations to converge. Two optimisations reduce that, and
both run as joins and aggregations regardless of data size:

* Pass-through (low out-degree) states are bypassed by path doubling, so a path or ladder graph of n takes about log n iterations.
* Each iteration starts from the combination of recent results that minimises the residual. This is Anderson
  acceleration, which for linear equations converges like GMRES (Walker and Ni, 2011). Only the residuals' inner
  products and maximum are collected to the driver for it.
"""

import logging
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.errors import CheckFailed
from footfall.operators.skew import hot_keys_from_counts, salted_join
from footfall.sources.storage import stage, make_alternating_stager

TOLERANCE = 1e-13

_MAX_PASS_THROUGH_PATHS = 4
# Stop bypassing states once the number of transitions has grown by this factor.
_MAX_TRANSITION_GROWTH = 4
_SWEEPS_PER_PASS = 4
_HISTORY_SIZE = 24

log = logging.getLogger(__name__)


def absorption_probabilities(transitions: DataFrame, target: str) -> DataFrame:
    """Compute each non-target `source`'s probability (`chance`) of reaching the target; exactly 0 if unreachable.

    `transitions` has `source`, `destination` and `share`. A null destination ends the walk. Every other destination
    must be the target or a source, and every walk must be able to end. Raises CheckFailed if convergence stalls.
    """
    transitions = _bypass_pass_through_states(
        transitions.where(F.col("source") != target), target
    )
    states = stage(
        _states(transitions, target).selectExpr(
            "source", "direct / (1 - stay) AS direct", "stay"
        )
    )
    # Self-loops only delay the next transition, so renormalise over the transitions that leave the state.
    onward_transitions = salted_join(
        transitions.where(_is_onward_transition(target)),
        states,
        "source",
        "destination",
    )
    return _iterate_to_convergence(
        states,
        stage(
            onward_transitions.selectExpr(
                "source", "destination", "share / (1 - stay) AS share"
            )
        ),
    )


def _iterate_to_convergence(states: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run Anderson-accelerated iteration, tracking each state's recent `results` and residuals (`misses`).

    Both stay exactly 0 for states that cannot reach the target.
    """
    checkpoint = make_alternating_stager(states.sparkSession)
    hot_keys = hot_keys_from_counts(
        transitions.groupBy("destination").count(), "destination"
    )
    history = states.selectExpr(
        "source",
        "array()::array<double> AS results",
        "array()::array<double> AS misses",
    )
    estimate, gram_matrix, squared_norms = F.lit(0.0), np.zeros((0, 0)), []
    for iteration in count(1):
        with_estimate = history.withColumn("start", estimate)
        probabilities = with_estimate.selectExpr("source", "start AS chance")
        for _ in range(_SWEEPS_PER_PASS):
            probabilities = _sweep(states, transitions, probabilities, hot_keys)
        new_entries = {
            "results": F.col("chance"),
            "misses": F.col("chance") - F.col("start"),
        }
        history_columns = [
            F.slice(F.array_prepend(name, entry), 1, _HISTORY_SIZE).alias(name)
            for name, entry in new_entries.items()
        ]
        history = checkpoint(
            with_estimate.join(probabilities, "source").select(
                "source", *history_columns
            )
        )

        history_length = min(iteration, _HISTORY_SIZE)
        residual_exprs = [
            "max(abs(misses[0]))",
            *(f"sum(misses[0] * misses[{lag}])" for lag in range(history_length)),
        ]
        max_residual, *inner_products = history.selectExpr(*residual_exprs).first()
        log.debug("pass %d moved a chance by %s", iteration, max_residual)
        if not max_residual or max_residual <= TOLERANCE:
            return history.selectExpr(
                "source", "least(greatest(results[0], 0D), 1D) AS chance"
            )
        squared_norms.append(inner_products[0])
        if np.argmin(squared_norms) < iteration - 2 * _HISTORY_SIZE:
            raise CheckFailed(
                f"the chances stalled after {iteration} passes, {max_residual:g} away from their equations"
            )
        gram_matrix = np.pad(gram_matrix, (1, 0))[:history_length, :history_length]
        gram_matrix[0] = gram_matrix[:, 0] = inner_products
        estimate = F.expr(
            " + ".join(
                f"{w!r}D * results[{lag}]"
                for lag, w in enumerate(_min_norm_weights(gram_matrix))
            )
        )


def _min_norm_weights(gram_matrix: np.ndarray) -> list[float]:
    """Return the weights, summing to 1, that minimise the norm of a combination of vectors with this Gram matrix."""
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms) + 1e-12 * np.eye(len(gram_matrix))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return (weights / weights.sum()).tolist()


def _sweep(
    states: DataFrame, transitions: DataFrame, probabilities: DataFrame, hot_keys: list
) -> DataFrame:
    """Run one Jacobi sweep: sum each state's direct probability and the weighted probabilities of its successors."""
    joined = salted_join(
        transitions,
        probabilities.withColumnRenamed("source", "destination"),
        "destination",
        "source",
        hot_keys,
    )
    contributions = joined.selectExpr("source", "share * chance AS part").union(
        states.select("source", "direct")
    )
    return contributions.groupBy("source").agg(F.sum("part").alias("chance"))


def _is_onward_transition(target: str) -> Column:
    return (F.col("destination") != target) & (F.col("destination") != F.col("source"))


def _states(transitions: DataFrame, target: str) -> DataFrame:
    """Compute each state's target (`direct`) and self-loop (`stay`) probabilities and onward out-degree (`ways`)."""

    def sum_share_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("share")).otherwise(0.0))

    return transitions.groupBy("source").agg(
        sum_share_if(F.col("destination") == target).alias("direct"),
        sum_share_if(F.col("destination") == F.col("source")).alias("stay"),
        F.count_if(_is_onward_transition(target)).alias("ways"),
    )


def _bypass_pass_through_states(transitions: DataFrame, target: str) -> DataFrame:
    """Build an equivalent chain with no transitions between pass-through states, as far as iteration and growth limits allow."""
    checkpoint = make_alternating_stager(transitions.sparkSession)
    initial_count = transitions.count()
    for iteration in range(1, initial_count.bit_length() + 8):
        pass_through_states = (
            _states(transitions, target)
            .where(F.col("ways") <= _MAX_PASS_THROUGH_PATHS)
            .select("source", "stay")
        )
        flagged = salted_join(
            transitions, pass_through_states, "source", "destination", how="left"
        )
        outgoing = flagged.where(
            "stay IS NOT NULL AND destination IS DISTINCT FROM source"
        )
        next_hops = outgoing.selectExpr(
            "source AS via", "destination AS beyond", "share / (1 - stay) AS part"
        )
        via = F.when(
            F.isnotnull("stay") & _is_onward_transition(target), F.col("destination")
        )
        joined = salted_join(
            flagged.withColumn("via", via), next_hops, "via", "source", how="left"
        )
        if joined.where(F.isnotnull("part") & (F.col("share") > TOLERANCE)).isEmpty():
            break
        rerouted = joined.selectExpr(
            "source",
            "if(part IS NULL, destination, beyond) AS destination",
            "share",
            "part",
        )
        transitions = checkpoint(
            rerouted.groupBy("source", "destination").agg(
                F.expr("sum(share * coalesce(part, 1)) AS share")
            )
        )
        log.debug("pass %d skipped passages", iteration)
        if transitions.count() > _MAX_TRANSITION_GROWTH * initial_count:
            break
    return transitions
