"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) tagging."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from keelsync.llm.common.optimize import fit_weights, sum_by_feature

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

_RIDGE = 0.3
_ITERATIONS = 80


class LinearChainCrf(NamedTuple):
    """Emission weights per (feature, tag) and transition weights per (tag, next tag).

    Every sequence is implicitly padded with an OUTSIDE token at both ends.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, feature_columns: Iterable[np.ndarray]) -> np.ndarray:
        return sum(self.weights.take(column, axis=0) for column in feature_columns)

    def decode(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tags for the sequences that start at `offsets`.

        Most tokens are provably OUTSIDE on the best path, so Viterbi only runs on the rest.
        """
        candidates = np.flatnonzero(self._may_be_tagged(emissions))
        is_segment_start = (np.diff(candidates, prepend=-2) > 1) | np.isin(
            candidates, offsets
        )
        segment_offsets = np.append(np.flatnonzero(is_segment_start), len(candidates))
        tags = np.full(len(emissions), OUTSIDE, np.int8)
        tags[candidates] = viterbi(
            emissions[candidates], self.transitions, segment_offsets
        )
        return tags

    def _may_be_tagged(self, emissions: np.ndarray) -> np.ndarray:
        """Return a mask of tokens in any segment that could outscore its all-OUTSIDE tagging."""
        relative = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        begin, inside = (
            emissions[:, tag] + relative[:, tag].max() for tag in (BEGIN, INSIDE)
        )
        gains = np.maximum(begin, inside) - emissions[:, OUTSIDE]
        prefix_sums = np.concatenate(([0.0], np.cumsum(gains, dtype=np.float64)))
        suffix_max = np.maximum.accumulate(prefix_sums[:0:-1])[::-1]
        prefix_min = np.minimum.accumulate(prefix_sums[:-1])
        return suffix_max - prefix_min + relative[:, OUTSIDE].max() >= 0


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring tags for non-empty sequences, vectorized across sequences."""
    scores = np.zeros(emissions.shape)
    backpointers = np.zeros(emissions.shape, np.int8)
    positions = offsets[:-1]
    last_positions = offsets[1:] - 1
    scores[positions] = transitions[OUTSIDE] + emissions[positions]
    is_last = np.zeros(len(emissions), bool)
    is_last[last_positions] = True
    steps = []
    while len(positions := positions[~is_last[positions]] + 1):
        candidates = scores[positions - 1, :, None] + transitions
        backpointers[positions], scores[positions] = (
            candidates.argmax(axis=1),
            candidates.max(axis=1) + emissions[positions],
        )
        steps.append(positions)
    tags = np.zeros(len(emissions), np.int8)
    tags[last_positions] = (scores[last_positions] + transitions[:, OUTSIDE]).argmax(
        axis=1
    )
    for positions in reversed(steps):
        tags[positions - 1] = backpointers[positions, tags[positions]]
    return tags


def fit_chain_crf(
    features: np.ndarray, tags: np.ndarray, feature_count: int
) -> LinearChainCrf:
    """Maximise the likelihood of `tags[sequence, position]` given `features[sequence, position, :]`."""
    columns = np.ascontiguousarray(features.T, np.intp)
    tags = tags.T
    one_hot = np.eye(len(TAGS))[tags]
    padded_tags = np.pad(tags, ((1, 1), (0, 0)), constant_values=OUTSIDE)
    observed_transitions = np.zeros((len(TAGS), len(TAGS)))
    np.add.at(observed_transitions, (padded_tags[:-1], padded_tags[1:]), 1)
    counts = np.append(
        np.bincount(columns.ravel(), minlength=feature_count), one_hot.sum((0, 1))
    )

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        model = LinearChainCrf(*np.split(parameters, [feature_count]))
        emissions = model.emissions(columns)
        log_partition, marginals, expected_transitions = forward_backward(
            emissions, model.transitions
        )
        score = (emissions * one_hot).sum() + (
            model.transitions * observed_transitions
        ).sum()
        weight_gradient = sum_by_feature(columns, marginals - one_hot, feature_count)
        return log_partition - score, np.concatenate(
            [weight_gradient, expected_transitions - observed_transitions]
        )

    fitted = fit_weights(loss, counts, len(TAGS), _RIDGE, _ITERATIONS)
    return LinearChainCrf(
        fitted[:feature_count].astype(np.float32), fitted[feature_count:]
    )


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log partition function, tag marginals and expected transition counts.

    `emissions` is indexed as `[position, sequence, tag]`.
    """
    boundary = np.broadcast_to(np.eye(len(TAGS))[OUTSIDE], emissions[:1].shape)
    factors = np.concatenate([boundary, np.exp(emissions), boundary])
    transition_factors = np.exp(transitions)
    forward = factors.copy()
    normalizers = np.ones((*factors.shape[:2], 1))
    for position in range(1, len(factors)):
        forward[position] *= forward[position - 1] @ transition_factors
        normalizers[position] = np.einsum("ct->c", forward[position])[:, None]
        forward[position] /= normalizers[position]
    backward = np.ones_like(factors)
    pairwise_sums = np.zeros_like(transition_factors)
    for position in reversed(range(1, len(factors))):
        message = factors[position] * backward[position] / normalizers[position]
        backward[position - 1] = message @ transition_factors.T
        pairwise_sums += forward[position - 1].T @ message
    return (
        np.log(normalizers).sum(),
        (forward * backward)[1:-1],
        pairwise_sums * transition_factors,
    )
