"""A generative model that combines votes from noisy labelling functions (LFs) into a latent label probability.

Given the label, each LF fires with a probability that depends on at most one other LF. These dependencies
form a maximum-likelihood tree (Chow and Liu, 1968), so correlated LFs are not double-counted.
The tree and probabilities are fitted by expectation maximisation (EM) on the counts of distinct vote patterns.
"""

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 300
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters. `fires[label, lf, parent_vote]` is an LF's firing probability. The root has parent -1."""

    prior: np.ndarray
    rates: np.ndarray
    parents: np.ndarray
    fires: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        parent_votes = np.where(
            self.parents >= 0, votes[:, self.parents], False
        ).astype(int)
        fire_probs = self.fires[:, np.arange(votes.shape[1]), parent_votes]
        log_joint = (
            np.log(np.where(votes, fire_probs, 1 - fire_probs)).sum(axis=2)
            + np.log(self.prior)[:, None]
        )
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))

    def accuracies(self, polarities: np.ndarray) -> np.ndarray:
        """Return each LF's accuracy when it fires. `polarities` holds the label that each LF votes for."""
        joint = self.prior[:, None] * self.rates
        return joint[polarities.astype(int), np.arange(len(polarities))] / joint.sum(
            axis=0
        )

    def correlations(self) -> np.ndarray:
        """Return the increase in each LF's firing probability when its parent fires, controlling for the label."""
        return self.prior @ (self.fires[:, :, 1] - self.fires[:, :, 0])


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, polarities: np.ndarray
) -> LabelModel:
    """Fit the model to distinct vote patterns and their counts. `labels` is NaN for unlabelled rows.

    EM is initialised by majority vote, with each LF voting for its label in `polarities`. Labelled rows are optional.
    If present, they are given at least as much total weight as the unlabelled rows, so that the latent label
    cannot drift to another concept that the LFs agree on, such as spam.
    """
    has_label = ~np.isnan(labels)
    weights = counts * np.where(
        has_label, max(counts[~has_label].sum() / max(counts[has_label].sum(), 1), 1), 1
    )
    posterior = 1 / (1 + np.exp(1 - 2 * votes @ np.where(polarities, 1, -1)))
    for _ in range(_MAX_ITERATIONS):
        soft_labels = np.where(has_label, labels, posterior)
        model = _maximize_likelihood(
            votes.astype(float), weights * np.stack([1 - soft_labels, soft_labels])
        )
        posterior, prev_posterior = model.posterior(votes), posterior
        if np.all(np.abs(posterior - prev_posterior) < _TOLERANCE):
            break
    return model


def _maximize_likelihood(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Run the M-step, where `weights[label, row]` is the weight of each row under each label."""
    totals = weights.sum(axis=1)
    pair_counts = np.stack(
        [votes.T @ (votes * row_weights[:, None]) for row_weights in weights]
    )
    fire_counts = np.diagonal(pair_counts, axis1=1, axis2=2)
    # Smooth with one pseudo-count at the next coarser rate to keep every probability away from 0 and 1.
    marginal_rates = (fire_counts.sum(axis=0) + 0.5) / (totals.sum() + 1)
    rates = (fire_counts + marginal_rates) / (totals[:, None] + 1)
    parent_counts = np.stack([totals[:, None] - fire_counts, fire_counts], axis=-1)[
        :, :, None, :
    ].clip(0)
    joint_counts = np.stack(
        [fire_counts[:, None, :] - pair_counts, pair_counts], axis=-1
    ).clip(0, parent_counts)
    base_rates = rates[:, None, :, None].clip(1e-12, 1 - 1e-12)
    fire_probs = ((joint_counts + base_rates) / (parent_counts + 1)).clip(
        1e-12, 1 - 1e-12
    )

    gain = joint_counts * np.log(fire_probs / base_rates) + (
        parent_counts - joint_counts
    ) * np.log((1 - fire_probs) / (1 - base_rates))
    parents = _maximum_spanning_tree(gain.sum(axis=(0, 3)))
    tree_probs = np.where(
        parents[:, None] >= 0,
        fire_probs[:, parents, np.arange(len(parents))],
        base_rates[:, 0],
    )
    return LabelModel((totals + 0.5) / (totals.sum() + 1), rates, parents, tree_probs)


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree, using Prim's algorithm."""
    parents = np.full(len(weights), -1)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        crossing_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, child = np.unravel_index(
            crossing_weights.argmax(), crossing_weights.shape
        )
        parents[child], in_tree[child] = parent, True
    return parents
