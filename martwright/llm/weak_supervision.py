"""Weak supervision: training on labeling function votes, without hand-labeled data.

A labeling function votes 1 (positive), -1 (negative) or 0 (abstain). Both models are fitted on
small summaries computed in Spark: vote pattern counts and a bounded sample of examples.
"""

from dataclasses import dataclass

import numpy as np

FEATURE_SLOTS = 1 << 15

# Prior probabilities of a negative, abstain and positive vote (columns) for the negative and
# positive class (rows). This breaks the symmetry, fixing which latent class is the positive one.
_VOTE_PRIORS = np.array([[0.30, 0.65, 0.05], [0.005, 0.445, 0.55]])

# Prior strength in pseudo-counts: a fraction of the candidate count, plus a constant.
_EXPECTATION_SHARE, _EXPECTATION_COUNT = 0.1, 20

# Initial log-odds penalty for a candidate with no positive votes.
_UNSUPPORTED_PENALTY = 6.0

_MAX_STEPS = 200
_TOLERANCE = 1e-5
_PENALTY = 2.0


@dataclass(frozen=True)
class LabelModel:
    """A Dawid-Skene (1979) model of conditionally independent labeling functions.

    Unlike in the original model, abstentions are not negative evidence. A gazetteer has limited
    coverage, and the names it misses would otherwise be learned as the negative class.

    Attributes:
        prevalence: the positive rate among candidates that are not known positives.
        reliabilities: vote probabilities, indexed by labeling function, latent class and vote + 1.
    """

    prevalence: float
    reliabilities: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, known_pos: np.ndarray, counts: np.ndarray
    ) -> "LabelModel":
        """Fit the model to vote patterns and their counts using expectation-maximization."""
        one_hot_votes = _one_hot(votes)
        pseudo_count = (_EXPECTATION_SHARE * counts.sum() + _EXPECTATION_COUNT) / 2
        model = cls(0.5, np.tile(_VOTE_PRIORS, (votes.shape[1], 1, 1)))
        for _ in range(_MAX_STEPS):
            n_pos = counts * model.posterior(votes, known_pos)
            vote_counts = np.einsum(
                "cp,plv->lcv", [counts - n_pos, n_pos], one_hot_votes
            )
            vote_counts += pseudo_count * _VOTE_PRIORS
            pos_rate = (n_pos[~known_pos].sum() + pseudo_count) / (
                counts[~known_pos].sum() + 2 * pseudo_count
            )
            prev = model
            model = cls(pos_rate, vote_counts / vote_counts.sum(axis=2, keepdims=True))
            if np.abs(model.reliabilities - prev.reliabilities).max() < _TOLERANCE:
                break
        return model

    def log_odds(self) -> tuple[float, np.ndarray]:
        """Return the prior log odds and the log-likelihood ratio per labeling function and vote."""
        ratios = self.reliabilities[:, 1] / self.reliabilities[:, 0]
        ratios[:, 1] = 1
        return np.log(self.prevalence / (1 - self.prevalence)), np.log(ratios)

    def posterior(self, votes: np.ndarray, known_pos: np.ndarray) -> np.ndarray:
        """Return P(positive): 1 for known positives, and 0 for others with no positive vote."""
        bias, log_ratios = self.log_odds()
        probs = _sigmoid(bias + np.einsum("plv,lv->p", _one_hot(votes), log_ratios))
        return np.where(known_pos, 1.0, probs * (votes > 0).any(axis=1))


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression on votes and hashed features, trained on a label model's soft labels.

    Weights are initialized from the label model and regularized toward it. With few examples the
    classifier agrees with that model; with many it learns words that no labeling function covers.
    """

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        label_model: LabelModel,
        votes: np.ndarray,
        known_pos: np.ndarray,
        features: np.ndarray,
    ) -> "SpanClassifier":
        """Minimize L2-regularized cross-entropy, with safe step sizes from a curvature bound."""
        bias, log_ratios = label_model.log_odds()
        biases = [bias - _UNSUPPORTED_PENALTY, bias, bias]
        init = np.concatenate((np.zeros(FEATURE_SLOTS), biases, log_ratios.ravel()))
        targets = label_model.posterior(votes, known_pos)
        indices = _weight_indices(votes, known_pos, features)
        n_active = indices.shape[1]
        curvature = (
            np.bincount(indices.ravel(), minlength=len(init)) * n_active / 4 + _PENALTY
        )
        weights = lookahead = init
        for step in range(_MAX_STEPS if len(indices) else 0):
            errors = np.repeat(
                _sigmoid(lookahead[indices].sum(axis=1)) - targets, n_active
            )
            grad = np.bincount(indices.ravel(), errors, len(init)) + _PENALTY * (
                lookahead - init
            )
            weights, prev_weights = lookahead - grad / curvature, weights
            lookahead = weights + (weights - prev_weights) * step / (step + 3)
        return cls(weights.astype(np.float32))

    def score(self, votes: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return P(positive) for candidates that are not known positives."""
        indices = _weight_indices(votes, np.zeros(len(votes), bool), features)
        return _sigmoid(self.weights[indices].sum(axis=1, dtype=np.float64))


def _weight_indices(
    votes: np.ndarray, known_pos: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Return the indices of the active weights for each span.

    Spans without a positive vote, spans with one and known positives have separate bias terms.
    """
    bias_indices = FEATURE_SLOTS + np.where(known_pos, 2, (votes > 0).any(axis=1))
    vote_indices = FEATURE_SLOTS + 3 + 3 * np.arange(votes.shape[1]) + (votes + 1)
    return np.column_stack((features, bias_indices, vote_indices))


def _one_hot(votes: np.ndarray) -> np.ndarray:
    return np.eye(3)[votes + 1]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
