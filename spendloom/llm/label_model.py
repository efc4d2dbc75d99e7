"""A generative model of labelling function (LF) votes, given a mostly unobserved label.

Each LF depends on the label and on one other LF. The dependency tree maximises conditional mutual
information (Chow and Liu, 1968), so correlated LFs are not double-counted. The tree, firing rates
and class balance are fitted jointly by expectation-maximisation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from spendloom.llm.learning import sigmoid

# Pseudo-count per class, in which every LF fires at its marginal rate.
_SMOOTHING = 1.0


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model, where `joint[y, i, j, a, b]` is P(LF i = a, LF j = b | label = y)."""

    prior: float
    joint: np.ndarray
    parents: np.ndarray
    says_positive: np.ndarray

    @property
    def firing_rates(self) -> np.ndarray:
        """The probability that each LF fires, given label 0 and given label 1."""
        return np.einsum("yiib->yi", self.joint[:, :, :, 1])

    @property
    def accuracies(self) -> np.ndarray:
        """The probability that each LF is correct when it fires."""
        negative, positive = self.firing_rates * [[1 - self.prior], [self.prior]]
        return np.where(self.says_positive, positive, negative) / (positive + negative)

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between LFs, conditional on the label."""
        rates = self.firing_rates
        class_priors = np.array([1 - self.prior, self.prior])
        class_covariances = (
            self.joint[:, :, :, 1, 1] - rates[:, :, None] * rates[:, None, :]
        )
        std = np.sqrt(class_priors @ (rates * (1 - rates)))
        correlations = np.tensordot(class_priors, class_covariances, 1) / np.outer(
            std, std
        )
        np.fill_diagonal(correlations, 1)
        return correlations

    def posterior(self, fired: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        votes = fired.astype(np.int64)
        log_odds = np.full(len(votes), np.log(self.prior / (1 - self.prior)))
        for lf, parent in enumerate(self.parents):
            pair_joint = self.joint[:, lf, parent]
            if parent == lf:
                likelihood = pair_joint.sum(axis=2)[:, votes[:, lf]]
            else:
                conditional = pair_joint / pair_joint.sum(axis=1, keepdims=True)
                likelihood = conditional[:, votes[:, lf], votes[:, parent]]
            log_odds += np.log(likelihood[1] / likelihood[0])
        return sigmoid(log_odds)


def fit_label_model(
    fired: np.ndarray,
    counts: np.ndarray,
    known_labels: np.ndarray,
    says_positive: np.ndarray,
    max_iterations: int = 200,
) -> LabelModel:
    """Fit the model to distinct vote patterns, weighted by their text `counts`.

    `known_labels` holds each row's label, or NaN if it is unlabelled. Known labels stay fixed and
    anchor the classes; unlabelled rows are initialised by majority vote.
    """
    margin = fired @ np.where(says_positive, 1.0, -1.0)
    posterior = np.where(np.isnan(known_labels), sigmoid(2 * margin - 1), known_labels)
    for _ in range(max_iterations):
        model = _estimate_parameters(
            fired, counts * (1 - posterior), counts * posterior, says_positive
        )
        previous = posterior
        posterior = np.where(
            np.isnan(known_labels), model.posterior(fired), known_labels
        )
        if np.abs(posterior - previous).max(initial=0) < 1e-4:
            break
    return model


def _estimate_parameters(
    fired: np.ndarray,
    negative_counts: np.ndarray,
    positive_counts: np.ndarray,
    says_positive: np.ndarray,
) -> LabelModel:
    n_lfs = fired.shape[1]
    one_hot = (
        np.stack([~fired, fired], axis=2).reshape(len(fired), 2 * n_lfs).astype(float)
    )
    counts = negative_counts + positive_counts
    marginals = (counts @ one_hot + 0.5) / (counts.sum() + 1)
    joint = np.stack(
        [
            (
                (one_hot.T * weights) @ one_hot
                + _SMOOTHING * np.outer(marginals, marginals)
            )
            / (weights.sum() + _SMOOTHING)
            for weights in (negative_counts, positive_counts)
        ]
    )
    joint = joint.reshape(2, n_lfs, 2, n_lfs, 2).transpose(0, 1, 3, 2, 4)
    prior = (positive_counts.sum() + 0.5) / (counts.sum() + 1)
    independent_joint = joint.sum(axis=4, keepdims=True) * joint.sum(
        axis=3, keepdims=True
    )
    mutual_info = np.einsum(
        "y,yijab->ij", [1 - prior, prior], joint * np.log(joint / independent_joint)
    )
    return LabelModel(
        float(prior), joint, _maximum_spanning_tree(mutual_info), says_positive
    )


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree. The root, 0, is its own parent."""
    parents = np.zeros(len(weights), np.int64)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, node = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[node], in_tree[node] = parent, True
    return parents
