"""Vectorized tree ensemble scoring, run on executors one batch of points at a time."""

from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa

# A tree's nodes in preorder, as (weighted output, feature index, threshold, left, right). A leaf's children are -1.
Nodes = list[tuple[float, int, float, int, int]]


def predict_probabilities(
    points: pa.Array, trees: Sequence[Nodes], features: Sequence[tuple[int, int | None]]
) -> pa.Array:
    """Reproduce MLlib's probabilities for the one-hot-expanded points. Each feature is (axis, level code or None)."""
    if not len(points):
        return pa.array([], pa.float64())
    if points.flatten().null_count:
        raise ValueError("A row that lacks a numeric feature cannot be scored.")
    axis_values = points.flatten().to_numpy().reshape(len(points), -1).T.copy()

    @cache
    def compute_left_mask(feature_index: int, threshold: float) -> np.ndarray:
        axis, level_code = features[feature_index]
        return (
            (
                axis_values[axis]
                if level_code is None
                else axis_values[axis] == level_code
            )
            <= threshold
        ).view(np.uint8)

    scores = np.zeros(len(points))
    for nodes in trees:
        # Evaluate bottom-up: each split selects the leaf index from its left or right subtree.
        leaves = list(np.arange(len(nodes), dtype=np.min_scalar_type(len(nodes))))
        for node_index, (_, feature_index, threshold, left, right) in reversed(
            list(enumerate(nodes))
        ):
            if left >= 0:
                leaves[node_index] = (
                    compute_left_mask(feature_index, threshold)
                    * (leaves[left] ^ leaves[right])
                    ^ leaves[right]
                )
        scores += np.take([output for output, *_ in nodes], leaves[0])
    with np.errstate(over="ignore"):
        return pa.array(1 - 1 / (1 + np.exp(2 * scores)))
