"""A generative model of noisy labeling functions (LFs) given a latent binary label (Ratner et al., 2016).

Each LF's probability of voting depends on the label and on at most one other LF. The dependencies form a
maximum-likelihood forest (Chow and Liu, 1968), so correlated LFs are not double-counted. The probabilities and the
forest are fitted jointly by expectation-maximisation on the counts of the distinct vote patterns, which are few
regardless of corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Smoothing prior: each LF starts with one pseudo-vote that is correct with this probability.
PRIOR_ACCURACY = 0.7
MAX_STEPS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _pair_counts(votes: np.ndarray, label_weights: np.ndarray) -> np.ndarray:
    """Return weighted co-occurrence counts, indexed by [label, LF i, LF j, whether i votes, whether j votes]."""
    one_hot = np.stack([1 - votes, votes], axis=2).reshape(
        len(votes), 2 * votes.shape[1]
    )
    counts = np.stack(
        [one_hot.T @ (one_hot * weights[:, None]) for weights in label_weights]
    )
    return counts.reshape(2, votes.shape[1], 2, votes.shape[1], 2).transpose(
        0, 1, 3, 2, 4
    )


def _fit_dependency_forest(counts: np.ndarray, edge_penalty: float) -> np.ndarray:
    """Return each LF's parent in the maximum spanning forest. A root is its own parent.

    Only edges whose log-likelihood gain exceeds ``edge_penalty`` are considered.
    """
    counts = counts + 1e-9
    expected = (
        counts.sum(3, keepdims=True)
        * counts.sum(4, keepdims=True)
        / counts.sum((3, 4), keepdims=True)
    )
    gains = (counts * np.log(counts / expected)).sum((0, 3, 4))
    parents = np.arange(len(gains))
    best_gains = np.full(len(gains), edge_penalty)
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        lf_idx = np.argmax(np.where(unvisited, best_gains, -np.inf))
        unvisited[lf_idx] = False
        improved = unvisited & (gains[lf_idx] > best_gains)
        parents[improved], best_gains[improved] = lf_idx, gains[lf_idx, improved]
    return parents


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model for weak supervision.

    ``chances[label, LF, parent vote]`` is the conditional probability of a vote, and ``prior`` is P(label = 1).
    ``accuracies`` holds each LF's accuracy when it votes, and ``correlations`` the correlations between LFs
    conditional on the label.
    """

    prior: float
    parents: np.ndarray
    chances: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        is_positive_lf: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
    ) -> LabelModel:
        """Fit to vote patterns that occur ``counts`` times, with ``labels`` that are 0, 1 or NaN for unknown.

        Known labels are optional. They define the meaning of the latent label, so the total weight of the unlabeled
        rows is capped at that of the labeled rows.
        """
        votes = votes.astype(float)
        is_labeled = ~np.isnan(labels)
        weights = counts.astype(float)
        if is_labeled.any() and not is_labeled.all():
            weights[~is_labeled] *= min(
                1.0, weights[is_labeled].sum() / weights[~is_labeled].sum()
            )
        posteriors = np.where(
            is_labeled,
            labels,
            sigmoid(3 * (votes @ np.where(is_positive_lf, 1, -1) - 1)),
        )
        # Fit conditionally independent LFs first, so dependencies only capture what the label does not explain.
        for edge_penalty in (np.inf, np.log(weights.sum() + 1)):
            for _ in range(MAX_STEPS):
                model = cls._estimate(
                    votes,
                    is_positive_lf,
                    np.stack([1 - posteriors, posteriors]) * weights,
                    edge_penalty,
                )
                previous_posteriors = posteriors
                posteriors = np.where(is_labeled, labels, model.posterior(votes))
                if np.allclose(previous_posteriors, posteriors, atol=1e-4):
                    break
        return model

    @classmethod
    def _estimate(
        cls,
        votes: np.ndarray,
        is_positive_lf: np.ndarray,
        label_weights: np.ndarray,
        edge_penalty: float,
    ) -> LabelModel:
        pair_counts = _pair_counts(votes, label_weights)
        lf_indices = np.arange(votes.shape[1])
        parents = _fit_dependency_forest(pair_counts, edge_penalty)
        priors = (label_weights.sum(1) + [1.0, 0.5]) / (label_weights.sum() + 1.5)
        pseudo_counts = np.where(
            is_positive_lf == np.arange(2)[:, None], PRIOR_ACCURACY, 1 - PRIOR_ACCURACY
        )
        observed = pair_counts[:, parents, lf_indices]
        observed = np.where(
            (parents == lf_indices)[:, None, None],
            observed.sum(2, keepdims=True),
            observed,
        )
        vote_probs = (observed[..., 1] + pseudo_counts[..., None]) / (
            observed.sum(3) + (pseudo_counts + priors[:, None])[..., None]
        )

        vote_counts = label_weights @ votes
        correct_counts = np.where(is_positive_lf, vote_counts[1], vote_counts[0])
        scatter_matrix = (
            pair_counts[..., 1, 1].sum(0)
            - (vote_counts.T / np.maximum(label_weights.sum(1), 1e-9)) @ vote_counts
        )
        scale = np.sqrt(np.maximum(np.diag(scatter_matrix), 1e-9))
        accuracies = (correct_counts + PRIOR_ACCURACY) / (vote_counts.sum(0) + 1)
        return cls(
            float(priors[1]),
            parents,
            vote_probs,
            accuracies,
            scatter_matrix / np.outer(scale, scale),
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        votes = votes.astype(np.int64)
        vote_probs = self.chances[:, np.arange(votes.shape[1]), votes[:, self.parents]]
        log_likelihoods = np.log(np.where(votes, vote_probs, 1 - vote_probs)).sum(2)
        return sigmoid(
            np.log(self.prior / (1 - self.prior))
            + log_likelihoods[1]
            - log_likelihoods[0]
        )
