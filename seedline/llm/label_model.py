"""A generative label model for noisy, correlated labeling functions (LFs) and a latent binary label.

Conditional on the label, each LF depends on one parent LF in the tree that captures the most mutual
information (Chow and Liu, 1968), so correlated LFs are not double-counted. The model is fitted to vote
pattern counts with expectation maximization (EM). Labeled rows stabilize the fit but are optional.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ITERATIONS = 20

# Additive smoothing: the pseudocount added to each cell of a contingency table.
_SMOOTHING = 0.05


@dataclass(frozen=True, eq=False)
class LabelModel:
    """A Chow-Liu tree model of LF votes, conditional on the label.

    ``joint[y, i, a, j, b]`` is the probability, given label y, that LF i outputs a and LF j outputs b. An LF
    outputs 1 when it votes and 0 when it abstains. ``leanings`` holds each LF's polarity (the label it votes
    for) and ``parents`` its parent in the tree; the first LF is the root and is its own parent.
    """

    prior: float
    joint: np.ndarray
    parents: np.ndarray
    leanings: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        row_counts: np.ndarray,
        labels: np.ndarray,
        leanings: np.ndarray,
    ) -> LabelModel:
        """Fit the model to the patterns in ``votes``, given their ``row_counts`` and ``labels`` (NaN if unknown)."""
        # Initialize a margin of three votes to probability 1; any uncertainty would let the other label's
        # tree absorb that pattern.
        probs = np.clip(votes @ (2 * leanings - 1) / 3, 0, 1)
        for _ in range(ITERATIONS):
            model = cls._estimate(
                votes, row_counts, np.where(np.isnan(labels), probs, labels), leanings
            )
            probs = model.posterior(votes)
        return model

    @classmethod
    def _estimate(
        cls,
        votes: np.ndarray,
        row_counts: np.ndarray,
        probs: np.ndarray,
        leanings: np.ndarray,
    ) -> LabelModel:
        one_hot = (
            np.stack([1 - votes, votes], axis=2)
            .reshape(len(votes), 2 * len(leanings))
            .astype(float)
        )
        weights = np.stack([row_counts * (1 - probs), row_counts * probs])
        counts = (
            np.stack([(one_hot.T * weight) @ one_hot for weight in weights])
            + _SMOOTHING
        )
        totals = weights.sum(axis=1) + 4 * _SMOOTHING
        joint = (counts / totals[:, None, None]).reshape(
            2, len(leanings), 2, len(leanings), 2
        )
        prior = totals[1] / totals.sum()
        return cls(
            prior,
            joint,
            _maximum_spanning_tree(_conditional_mutual_information(joint, prior)),
            leanings,
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each vote pattern."""
        log_odds = np.full(len(votes), np.log(self.prior / (1 - self.prior)))
        for lf, parent in enumerate(self.parents):
            pair_joint = self.joint[:, lf, :, parent, :]
            if lf == parent:
                likelihood = pair_joint.sum(axis=2)[:, votes[:, lf]]
            else:
                likelihood = (pair_joint / pair_joint.sum(axis=1, keepdims=True))[
                    :, votes[:, lf], votes[:, parent]
                ]
            log_odds += np.log(likelihood[1] / likelihood[0])
        return 0.5 + 0.5 * np.tanh(log_odds / 2)

    def coverages(self) -> np.ndarray:
        """Return, per label and LF, the fraction of all rows that have that label and receive the LF's vote."""
        return np.einsum("yiib->yi", self.joint[:, :, 1]) * np.array(
            [[1 - self.prior], [self.prior]]
        )

    def accuracies(self) -> np.ndarray:
        """Return each LF's accuracy on the rows where it does not abstain."""
        coverages = self.coverages()
        return coverages[self.leanings, np.arange(len(self.leanings))] / coverages.sum(
            axis=0
        )

    def correlations(self) -> np.ndarray:
        """Return each LF's correlation with its parent, controlling for the label."""
        lfs = np.arange(len(self.parents))
        class_priors = np.array([1 - self.prior, self.prior])
        rates = self.coverages() / class_priors[:, None]
        covariance = class_priors @ (
            self.joint[:, lfs, 1, self.parents, 1] - rates * rates[:, self.parents]
        )
        variance = class_priors @ (rates * (1 - rates))
        return covariance / np.sqrt(variance * variance[self.parents])


def _conditional_mutual_information(joint: np.ndarray, prior: float) -> np.ndarray:
    """Return the mutual information of each pair of LFs, conditional on the label."""
    marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
        axis=2, keepdims=True
    )
    return np.einsum(
        "y,yiajb->ij", [1 - prior, prior], joint * np.log(joint / marginal_product)
    )


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at the first node (Prim's algorithm)."""
    parents = np.zeros(len(edge_weights), int)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
