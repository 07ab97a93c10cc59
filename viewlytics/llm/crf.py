"""A linear-chain conditional random field (CRF) over batches of concatenated sequences.

Label 0 is "outside", and every sequence is implicitly padded with an outside token at both ends.
Each timestep is vectorized across all sequences in the batch.
"""

from dataclasses import dataclass

import numpy as np

from viewlytics.llm.arrays import HashIndex
from viewlytics.llm.descent import minimize

OUTSIDE_LABEL = 0


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF parameterized by ``weights[feature, label]`` and ``transitions[label, next label]``."""

    features: HashIndex
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, hashes: np.ndarray) -> np.ndarray:
        """Compute per-label emission scores. Each column of ``hashes`` holds a token's features."""
        scores = np.zeros((hashes.shape[1], len(self.transitions)))
        for feature_hashes in hashes:
            tokens, feature_ids = self.features.find(feature_hashes)
            scores[tokens] += self.weights[feature_ids]
        return scores

    def surely_outside(self, emissions: np.ndarray) -> np.ndarray:
        """Return a mask of tokens whose best label is outside regardless of neighbouring labels.

        Segments between these tokens can be decoded independently.
        """
        trans = self.transitions
        max_gain = (trans - trans[:, :1]).max(axis=0) + (trans - trans[:1]).max(axis=1)
        return (emissions + max_gain <= emissions[:, :1]).all(axis=1)

    def viterbi(self, emissions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Decode the most likely labels. ``bounds`` holds the sequence starts and the final end."""
        timesteps = _indices_by_timestep(bounds)
        scores = emissions.copy()
        backpointers = np.zeros(emissions.shape, np.int16)
        scores[bounds[:-1]] += self.transitions[OUTSIDE_LABEL]
        for tokens in timesteps[1:]:
            path_scores = scores[tokens - 1][:, :, None] + self.transitions
            backpointers[tokens] = path_scores.argmax(axis=1)
            scores[tokens] += path_scores.max(axis=1)
        labels = np.zeros(len(scores), np.intp)
        last_idx = bounds[1:] - 1
        labels[last_idx] = (
            scores[last_idx] + self.transitions[:, OUTSIDE_LABEL]
        ).argmax(axis=1)
        for tokens in reversed(timesteps[1:]):
            labels[tokens - 1] = backpointers[tokens, labels[tokens]]
        return labels


def train_crf(
    hashes: np.ndarray,
    labels: np.ndarray,
    bounds: np.ndarray,
    label_count: int,
    *,
    l2: float = 0.1,
    iterations: int = 80,
) -> LinearChainCRF:
    """Fit a CRF by maximising the conditional likelihood of ``labels``. No sequence may be empty."""
    features = HashIndex(hashes.ravel())
    feature_ids = np.searchsorted(features.hashes, hashes)
    timesteps = _indices_by_timestep(bounds)
    first_idx = bounds[:-1]
    last_idx = bounds[1:] - 1
    prev_labels = np.roll(labels, 1)
    prev_labels[first_idx] = OUTSIDE_LABEL
    observed_counts = np.zeros((label_count, label_count))
    np.add.at(observed_counts, (prev_labels, labels), 1)
    np.add.at(observed_counts, (labels[last_idx], OUTSIDE_LABEL), 1)
    one_hot_labels = np.eye(label_count)[labels]

    # The parameter matrix stacks the transitions on top of the feature weights.
    def compute_gradient(params: np.ndarray) -> np.ndarray:
        transitions = params[:label_count]
        weights = params[label_count:]
        emissions = sum(weights.take(ids, axis=0) for ids in feature_ids)
        marginals, expected_counts = _forward_backward(
            emissions, transitions, timesteps, first_idx, last_idx
        )
        grads = [
            np.bincount(
                feature_ids.ravel(), np.tile(errors, len(feature_ids)), len(features)
            )
            for errors in (marginals - one_hot_labels).T
        ]
        return (
            np.vstack([expected_counts - observed_counts, np.transpose(grads)])
            + l2 * params
        )

    initial_params = np.zeros((label_count + len(features), label_count))
    params = minimize(compute_gradient, initial_params, iterations, first_step=0.3)
    return LinearChainCRF(features, params[label_count:], params[:label_count])


def _indices_by_timestep(bounds: np.ndarray) -> list[np.ndarray]:
    """Group token indices by timestep: every sequence's first token, then its second, and so on."""
    tokens = bounds[:-1]
    ends = bounds[1:]
    timesteps = []
    while len(tokens):
        timesteps.append(tokens)
        has_next = tokens + 1 < ends
        tokens = tokens[has_next] + 1
        ends = ends[has_next]
    return timesteps


def _forward_backward(
    emissions: np.ndarray,
    transitions: np.ndarray,
    timesteps: list[np.ndarray],
    first_idx: np.ndarray,
    last_idx: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label marginals and expected transition counts."""

    def normalize(rows: np.ndarray) -> np.ndarray:
        return rows / rows.sum(axis=1, keepdims=True)

    exp_emit = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    exp_trans = np.exp(transitions)
    alpha = np.empty_like(exp_emit)
    beta = np.empty_like(exp_emit)
    alpha[first_idx] = normalize(exp_trans[OUTSIDE_LABEL] * exp_emit[first_idx])
    for tokens in timesteps[1:]:
        alpha[tokens] = normalize(alpha[tokens - 1] @ exp_trans * exp_emit[tokens])
    beta[last_idx] = exp_trans[:, OUTSIDE_LABEL]
    expected_counts = np.zeros_like(exp_trans)
    for tokens in reversed(timesteps[1:]):
        weighted_beta = exp_emit[tokens] * beta[tokens]
        prev_alpha = alpha[tokens - 1]
        prev_beta = weighted_beta @ exp_trans.T
        beta[tokens - 1] = normalize(prev_beta)
        expected_counts += exp_trans * (
            prev_alpha.T
            @ (weighted_beta / (prev_alpha * prev_beta).sum(axis=1, keepdims=True))
        )
    marginals = normalize(alpha * beta)
    expected_counts[OUTSIDE_LABEL] += marginals[first_idx].sum(axis=0)
    expected_counts[:, OUTSIDE_LABEL] += marginals[last_idx].sum(axis=0)
    return marginals, expected_counts
