"""A generative model of labeling function (LF) votes, conditioned on a text's latent label.

Each vote depends on the label and on at most one other vote. For each label these dependencies form
a Chow-Liu forest over the LFs, so correlated LFs are not double-counted. Accuracies, forests and
labels are estimated jointly by expectation maximisation.
"""

from typing import NamedTuple

import numpy as np

from keelsync.llm.common.optimize import sigmoid

_ITERATIONS = 30
_SMOOTHING = 0.01
_INDEPENDENCE_SHRINKAGE = 0.01
_INITIAL_LOG_ODDS_PER_VOTE = 5.0
_MIN_NORMALIZED_MUTUAL_INFO = 0.1
_MIN_TOTAL_LABEL_WEIGHT = 20


class LabelModel(NamedTuple):
    """Pairwise vote counts and LF dependencies for each label.

    `counts[label, i, j, a, b]` is the weighted count of texts on which LFs i and j vote a and b.
    `parents[label]` holds the index of each LF's parent, or its own index if it is a root.
    """

    counts: np.ndarray
    parents: np.ndarray
    says_toxic: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is toxic, for each row of votes."""
        return sigmoid(self._log_joint(1, votes) - self._log_joint(0, votes))

    def accuracies(self) -> np.ndarray:
        """Return the estimated accuracy of each LF, excluding abstentions."""
        clean, toxic = np.einsum("yii->yi", self.counts[..., 1, 1])
        return np.where(self.says_toxic, toxic, clean) / (clean + toxic)

    def correlations(self) -> np.ndarray:
        """Return the correlations between LFs after conditioning on the label."""
        return _compute_pooled_correlations(self.counts)

    def _log_joint(self, label: int, votes: np.ndarray) -> np.ndarray:
        log_joint = np.full(len(votes), np.log(self.counts[label, 0, 0].sum()))
        for lf_index, parent in enumerate(self.parents[label]):
            table = self.counts[label, parent, lf_index]
            if parent == lf_index:
                table = np.broadcast_to(table.sum(axis=0), table.shape)
            conditional_probs = table / table.sum(axis=1, keepdims=True)
            log_joint += np.log(conditional_probs)[votes[:, parent], votes[:, lf_index]]
        return log_joint


def fit_label_model(
    votes: np.ndarray,
    text_counts: np.ndarray,
    labels: np.ndarray,
    is_toxic_lf: np.ndarray,
) -> LabelModel:
    """Fit the model to distinct rows of votes, each with a text count and a label or NaN.

    Known labels anchor the meaning of the classes. However few there are, they are upweighted to
    dominate the unlabelled texts, which would otherwise drift to the class that best fits their
    votes. The first iteration uses only labelled rows, or falls back to a weighted vote if the
    labels do not cover both classes.
    """
    has_label = ~np.isnan(labels)
    label_weight = max(
        1.0,
        _MIN_TOTAL_LABEL_WEIGHT
        * text_counts[~has_label].sum()
        / max(text_counts[has_label].sum(), 1),
    )
    weights = text_counts * np.where(has_label, label_weight, 1.0)
    p_toxic = _init_posteriors(votes, weights, is_toxic_lf)
    step_weights = weights * has_label if {0, 1} <= set(labels[has_label]) else weights
    for _ in range(_ITERATIONS):
        p_toxic = np.where(has_label, labels, p_toxic)
        counts = np.stack(
            [_count_vote_pairs(votes, step_weights * p) for p in (1 - p_toxic, p_toxic)]
        )
        model = LabelModel(
            counts, np.stack(list(map(_build_dependency_forest, counts))), is_toxic_lf
        )
        p_toxic, step_weights = model.posterior(votes), weights
    return model


def _init_posteriors(
    votes: np.ndarray, weights: np.ndarray, is_toxic_lf: np.ndarray
) -> np.ndarray:
    """Return initial posteriors from a vote that downweights correlated LFs and favours clean."""
    redundancy = (
        _compute_pooled_correlations(_count_vote_pairs(votes, weights)[None]) ** 2
    ).sum(axis=0)
    margin = votes @ (np.where(is_toxic_lf, 1, -1) / np.maximum(redundancy, 1))
    return sigmoid(_INITIAL_LOG_ODDS_PER_VOTE * (margin - 0.5))


def _compute_pooled_correlations(counts: np.ndarray) -> np.ndarray:
    """Return the pooled within-class correlation matrix of the votes."""
    both = counts[..., 1, 1]
    totals = counts.sum(axis=(3, 4))
    first = both + counts[..., 1, 0]
    second = both + counts[..., 0, 1]
    covariance = (both - first * second / totals).sum(axis=0)
    stddev = np.sqrt(np.maximum(np.diag(covariance), _SMOOTHING))
    return covariance / np.outer(stddev, stddev)


def _count_vote_pairs(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Build a weighted contingency table for each pair of LFs.

    Counts are smoothed towards independence, so unseen combinations of common votes remain likely.
    """
    both = (votes.T * weights) @ votes
    only_first = np.diag(both)[:, None] - both
    neither = weights.sum() - both - only_first - only_first.T
    table = np.array([[neither, only_first.T], [only_first, both]]).transpose(
        2, 3, 0, 1
    )

    rates = (np.diag(both) + _SMOOTHING) / (weights.sum() + 2 * _SMOOTHING)
    marginals = np.column_stack([1 - rates, rates])
    independent = np.einsum("ia,jb->ijab", marginals, marginals)
    return (
        np.maximum(table, 0)
        + (1 + _INDEPENDENCE_SHRINKAGE * weights.sum()) * independent
    )


def _build_dependency_forest(counts: np.ndarray) -> np.ndarray:
    """Build a Chow-Liu forest by running Prim's algorithm on the mutual information between LFs.

    Weak edges are pruned, since they could absorb agreement that the label should explain.
    """
    totals = counts.sum(axis=(2, 3), keepdims=True)
    expected = (
        counts.sum(axis=3, keepdims=True) * counts.sum(axis=2, keepdims=True) / totals
    )
    mutual_info = (counts * np.log(counts / expected)).sum(axis=(2, 3))
    entropies = np.diag(mutual_info)
    gains = (
        mutual_info
        - _MIN_NORMALIZED_MUTUAL_INFO * np.minimum.outer(entropies, entropies)
        - 1
    )
    parents = np.arange(len(gains))
    visited = parents == 0
    while not visited.all():
        frontier = np.where(np.outer(visited, ~visited), gains, -np.inf)
        parent, child = np.unravel_index(frontier.argmax(), frontier.shape)
        parents[child], visited[child] = (
            parent if gains[parent, child] > 0 else child
        ), True
    return parents
