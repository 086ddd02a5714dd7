"""A conditional random field (CRF) over a page's DOM tree.

Each node is boilerplate, content or mixed. Node features define a unary potential for each state,
and pairwise parent-child potentials propagate evidence through the tree. A short line inside an
article thus tends to be labelled content, and a long comment in a comment section boilerplate.
"""

from typing import NamedTuple

import numpy as np

from keelsync.llm.common.optimize import fit_weights, sum_by_feature
from keelsync.llm.html_text.dom import Forest
from keelsync.llm.html_text.features import FEATURE_COUNT, KINDS, feature_columns, kinds

BOILERPLATE, MIXED, CONTENT = STATES = range(3)

_STATE_MISMATCH_MASK = 1 - np.eye(len(STATES))
_RIDGE = 1.0
_ITERATIONS = 80


class Beliefs(NamedTuple):
    """Marginals, indexed as `nodes[node, state]` and `edges[node, parent_state, state]`."""

    nodes: np.ndarray
    edges: np.ndarray
    log_partition: float


class TreeModel(NamedTuple):
    """CRF parameters: `weights[feature, state]`, `couplings[child_kind, parent_state, state]`."""

    weights: np.ndarray
    couplings: np.ndarray

    def content_marginals(self, forest: Forest) -> np.ndarray:
        """Return the probability that each node's entire subtree is content."""
        potentials = self.potentials(feature_columns(forest))
        return sum_product(forest, potentials, self.couplings[kinds(forest)]).nodes[
            :, CONTENT
        ]

    def potentials(self, features: np.ndarray) -> np.ndarray:
        return sum(self.weights.take(indices, axis=0) for indices in features)


def sum_product(
    forest: Forest, potentials: np.ndarray, couplings: np.ndarray
) -> Beliefs:
    """Compute exact marginals from log potentials by upward-downward message passing per level."""
    parent = forest.nodes.parent
    log_beliefs = potentials.copy()
    edges = np.exp(couplings)
    for level in reversed(forest.levels):
        log_scale = log_beliefs[level].max(axis=1, keepdims=True)
        joint = edges[level] * np.exp(log_beliefs[level] - log_scale)[:, None, :]
        message = np.einsum("nps->np", joint)
        edges[level] = joint / message[:, :, None]
        np.add.at(log_beliefs, parent[level], np.log(message) + log_scale)

    roots = forest.offsets[:-1]
    nodes = np.empty_like(log_beliefs)
    log_partitions = np.logaddexp.reduce(log_beliefs[roots], axis=1)
    nodes[roots], edges[roots] = np.exp(log_beliefs[roots] - log_partitions[:, None]), 0
    for level in forest.levels:
        edges[level] = joint = edges[level] * nodes[parent[level], :, None]
        nodes[level] = np.einsum("nps->ns", joint)
    return Beliefs(nodes, edges, log_partitions.sum())


def fit_tree_model(forest: Forest, is_content: np.ndarray) -> TreeModel:
    """Fit the CRF by maximising the likelihood of the node states derived from the leaf labels.

    An auxiliary loss makes each node's unary potentials predict its state on their own, and
    couplings between matching parent and child states are fixed at zero. Otherwise a small
    per-paragraph bias would accumulate and cause long articles to be misclassified.
    """
    labels = np.zeros(len(forest), bool)
    labels[forest.leaves] = is_content
    num_content = forest.subtree_sums(labels)
    num_blocks = forest.subtree_sums(forest.nodes.chars > 0)
    states = np.select(
        [num_content == 0, num_content < num_blocks], [BOILERPLATE, MIXED], CONTENT
    )

    features = feature_columns(forest)
    kind = kinds(forest)
    observed = np.eye(len(STATES))[states]
    kind_mask = np.eye(KINDS)[kind].T * (forest.nodes.depth > 0)
    observed_edges = np.einsum(
        "kn,np,ns->kps", kind_mask, observed[forest.nodes.parent], observed
    )
    counts = np.append(
        np.bincount(features.ravel(), minlength=FEATURE_COUNT), observed_edges.sum(2)
    )

    def unpack(parameters: np.ndarray) -> TreeModel:
        weights, couplings = np.split(parameters, [FEATURE_COUNT])
        return TreeModel(weights, couplings.reshape(observed_edges.shape))

    def compute_loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        model = unpack(parameters)
        potentials = model.potentials(features)
        beliefs = sum_product(forest, potentials, model.couplings[kind])
        log_totals = np.logaddexp.reduce(potentials, axis=1, keepdims=True)
        errors = beliefs.nodes + np.exp(potentials - log_totals) - 2 * observed
        score = (
            2 * (potentials * observed).sum() + (model.couplings * observed_edges).sum()
        )
        edge_errors = (
            np.einsum("kn,nps->kps", kind_mask, beliefs.edges) - observed_edges
        )
        gradient = [
            sum_by_feature(features, errors, FEATURE_COUNT),
            *(edge_errors * _STATE_MISMATCH_MASK),
        ]
        return beliefs.log_partition + log_totals.sum() - score, np.concatenate(
            gradient
        )

    return unpack(
        fit_weights(compute_loss_and_gradient, counts, len(STATES), _RIDGE, _ITERATIONS)
    )
