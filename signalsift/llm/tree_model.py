"""A tree-structured conditional random field, with exact sum-product marginals and the log-likelihood gradient.

A node's state is scored by its feature weights plus a pairwise potential between its parent's state and its own,
which depends on the edge kind. Trees are processed in batches, one depth level at a time.
"""

from typing import NamedTuple

import numpy as np

NUM_STATES = 3
NUM_FEATURES = 1 << 14
NUM_EDGE_KINDS = 16
# All weights share one matrix: a row per feature, then a row per (edge kind, parent state) pair.
WEIGHTS_SHAPE = (NUM_FEATURES + NUM_EDGE_KINDS * NUM_STATES, NUM_STATES)

LEARNING_RATE = 0.3
L2_PENALTY = 0.05
MAX_GRADIENT = 10.0


class Forest(NamedTuple):
    """Per-node arrays: parent index (-1 for roots), depth, kind of the edge to the parent, and feature indices."""

    parent: np.ndarray
    depth: np.ndarray
    edge_kind: np.ndarray
    features: np.ndarray


def _softmax_with_logsumexp(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax and log-sum-exp of the scores along the last axis."""
    max_score = scores.max(axis=-1, keepdims=True)
    exp_scores = np.exp(scores - max_score)
    total = exp_scores.sum(axis=-1, keepdims=True)
    return exp_scores / total, (max_score + np.log(total))[..., 0]


def pair_marginals(forest: Forest, weights: np.ndarray) -> np.ndarray:
    """Return joint probabilities indexed by ``[node, parent state, node state]``. Roots use parent state 0."""
    edge_weights = weights[NUM_FEATURES:].reshape(
        NUM_EDGE_KINDS, NUM_STATES, NUM_STATES
    )
    scores = weights[forest.features].sum(axis=1)
    levels = np.split(
        np.argsort(forest.depth, kind="stable"), np.bincount(forest.depth).cumsum()[:-1]
    )
    probs = np.empty((len(scores), NUM_STATES, NUM_STATES))
    # Upward pass: marginalise out each node's subtree to get its probabilities conditional on the parent state.
    for depth, nodes in reversed(list(enumerate(levels))):
        probs[nodes], message = _softmax_with_logsumexp(
            edge_weights[forest.edge_kind[nodes]] + scores[nodes, None, :]
        )
        if depth:
            np.add.at(scores, forest.parent[nodes], message)
    # Downward pass: multiply by the parent's marginal to account for the rest of the tree.
    probs[levels[0], 1:] = 0
    for nodes in levels[1:]:
        probs[nodes] *= probs[forest.parent[nodes]].sum(axis=1)[:, :, None]
    return probs


def likelihood_gradient(
    forest: Forest, states: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the gradient of the true states' log-likelihood: observed minus expected counts for each weight."""
    residuals = -pair_marginals(forest, weights)
    residuals[
        np.arange(len(states)),
        np.where(forest.parent < 0, 0, states[forest.parent]),
        states,
    ] += 1
    node_residuals = residuals.sum(axis=1)
    gradient = np.zeros(WEIGHTS_SHAPE)
    edge_rows = (
        NUM_FEATURES + forest.edge_kind[:, None] * NUM_STATES + np.arange(NUM_STATES)
    )
    weight_rows = np.hstack([forest.features, edge_rows]).ravel()
    for state in range(NUM_STATES):
        counts = np.hstack(
            [
                np.repeat(node_residuals[:, [state]], forest.features.shape[1], axis=1),
                residuals[:, :, state],
            ]
        )
        gradient[:, state] = np.bincount(weight_rows, counts.ravel(), len(gradient))
    return gradient


def train_adagrad(
    weights: np.ndarray, examples: list[tuple[Forest, np.ndarray]], epochs: int
) -> np.ndarray:
    """Train on labelled forests with AdaGrad and return the weights averaged over the second half of the epochs."""
    weights = weights.copy()
    squared_grad_sum = np.ones(WEIGHTS_SHAPE)
    avg_weights = np.zeros(WEIGHTS_SHAPE)
    for epoch in range(epochs):
        for forest, states in examples:
            gradient = (
                likelihood_gradient(forest, states, weights) - L2_PENALTY * weights
            )
            # Clip the gradient: one misclassified subtree can have thousands of nodes and would dominate other steps.
            gradient = gradient.clip(-MAX_GRADIENT, MAX_GRADIENT)
            squared_grad_sum += gradient**2
            weights += LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
            if epoch >= epochs // 2:
                avg_weights += weights / (len(examples) * (epochs - epochs // 2))
    return avg_weights
