"""A generative label model that combines noisy, correlated votes into a probability of toxicity.

Each voter fires with a probability conditioned on the latent label and on at most one other voter, its parent.
These dependencies form the forest that maximises conditional mutual information (Chow and Liu, 1968), so
correlated voters are not double-counted. The probabilities and the forest are fitted jointly by
expectation-maximisation. Known labels anchor the fit but are optional: where the votes cannot distinguish a second
class from a dependency, the voters' prior `trust` resolves the ambiguity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from flatstar.llm.common.logistic import sigmoid

PSEUDO_COUNT = 0.05
# Weight of the initial label estimate relative to the model's log-odds in each iteration.
PRIOR_WEIGHT = 0.2
MAX_ITERATIONS = 500
CONVERGENCE_TOLERANCE = 1e-4


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model, where `joint[y, a, b, i, j]` is P(label = y, vote i = a, vote j = b)."""

    joint: np.ndarray
    parents: np.ndarray  # -1 for a voter that depends only on the label

    @property
    def accuracies(self) -> np.ndarray:
        """Each voter's precision: the probability that a text is toxic given that the voter fires."""
        p_fired = self._single[:, 1]
        return p_fired[1] / p_fired.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """The voters' correlation matrix after controlling for the label."""
        p_fired = self._single[:, 1]
        prior = self._prior[:, None, None]
        covariance = (
            self.joint[:, 1, 1] - p_fired[:, :, None] * p_fired[:, None, :] / prior
        ).sum(axis=0)
        std = np.sqrt((p_fired - p_fired**2 / self._prior[:, None]).sum(axis=0))
        return covariance / np.outer(std, std)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of toxicity for each row of 0/1 `votes`."""
        return sigmoid(self.log_odds(votes))

    def log_odds(self, votes: np.ndarray) -> np.ndarray:
        marginals, prior = self._single, self._prior
        log_odds = np.full(len(votes), np.log(prior[1] / prior[0]))
        for voter, parent in enumerate(self.parents):
            if parent < 0:
                likelihood = marginals[:, votes[:, voter], voter] / prior[:, None]
            else:
                likelihood = self.joint[
                    :, votes[:, voter], votes[:, parent], voter, parent
                ]
                likelihood = likelihood / marginals[:, votes[:, parent], parent]
            log_odds += np.log(likelihood[1] / likelihood[0])
        return log_odds

    @property
    def _single(self) -> np.ndarray:
        return self.joint[..., 0].sum(axis=2)

    @property
    def _prior(self) -> np.ndarray:
        return self._single[..., 0].sum(axis=1)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, trust: np.ndarray
) -> LabelModel:
    """Fit the model on distinct rows of 0/1 `votes`, weighted by `counts`. `labels` is NaN for unlabelled rows."""
    is_unlabelled = np.isnan(labels)
    prior = 1 - np.prod(1 - votes * trust, axis=1)
    posterior = np.where(is_unlabelled, prior, labels)
    prior_logits = PRIOR_WEIGHT * np.log((prior + 0.1) / (1.1 - prior))
    one_hot_votes = np.stack([1 - votes, votes]).astype(np.float64)
    for _ in range(MAX_ITERATIONS):
        weighted_votes = (
            np.stack([1 - posterior, posterior])[:, None, :, None]
            * counts[:, None]
            * one_hot_votes
        )
        expected_counts = (
            weighted_votes.transpose(0, 1, 3, 2)[:, :, None] @ one_hot_votes
            + PSEUDO_COUNT
        )
        joint = expected_counts / expected_counts[..., 0, 0].sum()
        model = LabelModel(joint, _dependency_forest(joint, counts.sum()))
        previous = posterior
        posterior = np.where(
            is_unlabelled, sigmoid(model.log_odds(votes) + prior_logits), labels
        )
        if (
            np.abs(posterior - previous) @ counts
            <= CONVERGENCE_TOLERANCE * counts.sum()
        ):
            break
    return model


def _dependency_forest(joint: np.ndarray, n_texts: int) -> np.ndarray:
    """Build the forest with Prim's algorithm, using only edges whose mutual information exceeds the BIC penalty."""
    p_i = joint.sum(axis=2, keepdims=True)
    p_j = joint.sum(axis=1, keepdims=True)
    mutual_info = (
        joint * np.log(joint * p_i.sum(axis=1, keepdims=True) / (p_i * p_j))
    ).sum(axis=(0, 1, 2))
    parents = np.full(len(mutual_info), -1)
    best_weights = np.full(len(mutual_info), np.log(n_texts + 2) / (n_texts + 1))
    unvisited = np.ones(len(mutual_info), dtype=bool)
    while unvisited.any():
        voter = np.flatnonzero(unvisited)[best_weights[unvisited].argmax()]
        unvisited[voter] = False
        improved = unvisited & (mutual_info[voter] > best_weights)
        parents[improved], best_weights[improved] = voter, mutual_info[voter, improved]
    return parents
