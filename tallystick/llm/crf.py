"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001).

Each item in a sequence is a list of feature names and has a boolean label.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

FeatureSequence = Sequence[Sequence[str]]

# Training is vectorized across all sequences, so longer ones are split into chunks of this length.
_MAX_CHAIN_LENGTH = 128
_LEARNING_RATE = 0.5


class LinearChainCRF(NamedTuple):
    """Model parameters: feature weights for the true label, and transition scores between labels.

    Sequences are implicitly padded with a false label at both ends.
    """

    weights: dict[str, float]
    transitions: list[list[float]]

    def best_labels(self, items: FeatureSequence) -> list[bool]:
        """Return the highest-scoring label sequence using Viterbi decoding. Ties resolve to false."""
        (false_to_false, false_to_true), (true_to_false, true_to_true) = (
            self.transitions
        )
        false_score = 0.0
        true_score = -np.inf
        backpointers = []
        for features in items:
            to_false = (false_score + false_to_false, true_score + true_to_false)
            to_true = (false_score + false_to_true, true_score + true_to_true)
            backpointers.append((to_false[1] > to_false[0], to_true[1] > to_true[0]))
            false_score = max(to_false)
            true_score = max(to_true) + sum(
                self.weights.get(name, 0.0) for name in features
            )
        labels = [true_score + true_to_false > false_score + false_to_false]
        for best_previous in reversed(backpointers):
            labels.append(best_previous[labels[-1]])
        return labels[-2::-1]


def _compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on ``scores[step, chain]`` and return the true-label and pairwise marginals."""

    def normalize(values: np.ndarray) -> np.ndarray:
        return values / (values[..., :1] + values[..., 1:])

    exp_transitions = np.exp(transitions)
    emissions = np.stack([np.ones_like(scores), np.exp(scores)], axis=-1)
    forward = normalize(emissions)
    backward = np.ones_like(emissions)
    for step in range(1, len(scores)):
        forward[step] = normalize(forward[step - 1] @ exp_transitions * emissions[step])
        backward[-step - 1] = normalize(
            (backward[-step] * emissions[-step]) @ exp_transitions.T
        )
    pairwise = (
        forward[:-1, :, :, None]
        * exp_transitions
        * (backward * emissions)[1:, :, None, :]
    )
    return normalize(forward * backward)[..., 1], pairwise / pairwise.sum(
        axis=(2, 3), keepdims=True
    )


def fit_crf(
    sequences: Iterable[tuple[FeatureSequence, Sequence[bool]]],
    num_steps: int = 100,
    l2_penalty: float = 1.0,
) -> LinearChainCRF:
    """Fit a CRF by maximizing the conditional log-likelihood minus ``l2_penalty`` times half the squared L2 norm.

    Runs ``num_steps`` iterations of full-batch AdaGrad.
    """
    # Pack the sequences into the columns of one matrix, padding each with a forced false label at both ends.
    column, row, positions, labels, features = 0, 1, [], [], []
    for items, item_labels in sequences:
        for start in range(0, len(items), _MAX_CHAIN_LENGTH):
            length = min(_MAX_CHAIN_LENGTH, len(items) - start)
            if row + length > _MAX_CHAIN_LENGTH + 1:
                column, row = column + 1, 1
            positions += [(row + offset, column) for offset in range(length)]
            row += length + 1
        labels += item_labels
        features += items
    if not positions:
        return LinearChainCRF({}, [[0.0, 0.0], [0.0, 0.0]])

    feature_index: dict[str, int] = {}
    feature_ids = np.array(
        [
            feature_index.setdefault(name, len(feature_index))
            for names in features
            for name in names
        ],
        np.intp,
    )
    item_ids = np.repeat(np.arange(len(features)), [len(names) for names in features])
    coords = tuple(np.array(positions).T)
    labels = np.array(labels, np.intp)
    scores = np.full((_MAX_CHAIN_LENGTH + 2, column + 1), -np.inf)
    label_matrix = np.zeros(scores.shape, np.intp)
    item_mask = np.zeros(scores.shape, bool)
    label_matrix[coords], item_mask[coords] = labels, True
    transition_mask = item_mask[:-1] | item_mask[1:]
    transition_counts = np.bincount(
        (2 * label_matrix[:-1] + label_matrix[1:])[transition_mask], minlength=4
    )

    parameters = np.zeros(len(feature_index) + 4)
    weights = parameters[:-4]
    transitions = parameters[-4:].reshape(2, 2)
    squared_grad_sum = np.full(len(parameters), 1e-9)
    for _ in range(num_steps):
        scores[coords] = np.bincount(item_ids, weights[feature_ids], len(features))
        marginals, pair_marginals = _compute_marginals(scores, transitions)
        weight_grad = np.bincount(
            feature_ids, (labels - marginals[coords])[item_ids], len(feature_index)
        )
        grad = (
            np.append(
                weight_grad,
                transition_counts - pair_marginals[transition_mask].sum(axis=0).ravel(),
            )
            - l2_penalty * parameters
        )
        squared_grad_sum += grad**2
        parameters += _LEARNING_RATE * grad / np.sqrt(squared_grad_sum)
    return LinearChainCRF(
        dict(zip(feature_index, weights.tolist())), transitions.tolist()
    )
