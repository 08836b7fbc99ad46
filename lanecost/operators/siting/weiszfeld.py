"""Executor-side geometric median solver for grid summaries of bounded size."""

import numpy as np
import pyarrow as pa

_TARGET_GAP = 1e-5


def compute_median_offsets(summaries: pa.Array, max_iterations: int) -> pa.Array:
    """Return the geometric median and a lower bound on mean distance (``floor``) for each list of (x, y, weight).

    Runs Weiszfeld's algorithm on all lists at once, with points as complex numbers. The bound comes
    from the dual problem, where any vectors of at most unit norm with zero weighted sum are feasible.
    """
    group_ids = np.repeat(
        np.arange(len(summaries)), summaries.value_lengths().to_numpy()
    )
    x, y, weight = (
        np.asarray(summaries.flatten().field(name), float)
        for name in ("x", "y", "weight")
    )
    points = x + 1j * y
    weight = weight / np.bincount(group_ids, weight)[group_ids]

    def weighted_mean(values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(summaries), values.dtype)
        np.add.at(sums, group_ids, weight * values)
        return sums

    centroid = weighted_mean(points)
    # Clamp distances to a tiny fraction of the spread to avoid division by zero when an iterate hits a point.
    min_distance = np.maximum(
        weighted_mean(np.abs(points - centroid[group_ids])) * _TARGET_GAP / 10, 1e-150
    )
    median = centroid.copy()
    lower_bound = np.zeros(len(summaries))
    for _ in range(max_iterations):
        offsets = points - median[group_ids]
        distances = np.abs(offsets)
        inv_distances = 1 / np.maximum(distances, min_distance[group_ids])
        neg_gradient = weighted_mean(offsets * inv_distances)
        dual = (
            weighted_mean(distances**2 * inv_distances)
            - (neg_gradient.conj() * (centroid - median)).real
        ) / (1 + np.abs(neg_gradient))
        lower_bound = np.maximum(lower_bound, dual)
        unconverged = weighted_mean(distances) > lower_bound * (1 + _TARGET_GAP)
        if not unconverged.any():
            break
        median[unconverged] += (
            neg_gradient[unconverged] / weighted_mean(inv_distances)[unconverged]
        )
        points, weight, group_ids = (
            values[unconverged[group_ids]] for values in (points, weight, group_ids)
        )
    return pa.StructArray.from_arrays(
        [median.real.copy(), median.imag.copy(), lower_bound], ["x", "y", "floor"]
    )
