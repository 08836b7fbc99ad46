"""Task-local k-nearest-neighbour search within a single cell of bounded size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Batch the probes (query points) so that each distance matrix fits in the CPU cache.
_PROBES_PER_BATCH = 64


def find_nearest_members(
    probes: pa.Table, members: pa.Table, numeric_axes: int, k: int
) -> pa.Table:
    """Append ``found``: each probe's ``k`` nearest members as (squared_gap, key...), with ties broken by key."""
    members = members.sort_by(
        [("order_id", "ascending"), ("order_item_id", "ascending")]
    )
    k = min(k, len(members))
    probe_points = _to_axis_major_array(probes)
    member_points = _to_axis_major_array(members)
    neighbour_indices = np.empty((len(probes), k), np.int64)
    neighbour_sq_distances = np.empty((len(probes), k))
    for batch in _iter_spatial_batches(
        probe_points[:numeric_axes], np.arange(len(probes))
    ):
        batch_points = probe_points[:, batch]
        candidate_indices = _prune_candidates(
            batch_points, member_points, numeric_axes, k
        )
        sq_distances = _squared_gaps(
            batch_points, member_points.take(candidate_indices, axis=1), numeric_axes
        )
        rows = np.arange(len(sq_distances))
        for rank in range(k):
            nearest = sq_distances.argmin(axis=1)
            neighbour_indices[batch, rank], neighbour_sq_distances[batch, rank] = (
                candidate_indices[nearest],
                sq_distances[rows, nearest],
            )
            sq_distances[rows, nearest] = np.inf
    neighbour_keys = members.select(["order_id", "order_item_id"]).take(
        neighbour_indices.ravel()
    )
    neighbours = pa.StructArray.from_arrays(
        [
            pa.array(neighbour_sq_distances.ravel()),
            *(column.combine_chunks() for column in neighbour_keys.columns),
        ],
        names=["squared_gap", "neighbour_order_id", "neighbour_item_id"],
    )
    offsets = pa.array(np.arange(len(probes) + 1) * k, pa.int32())
    return probes.append_column("found", pa.ListArray.from_arrays(offsets, neighbours))


def _to_axis_major_array(table: pa.Table) -> np.ndarray:
    return (
        table["point"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), -1)
        .T.copy()
    )


def _iter_spatial_batches(
    numeric_coords: np.ndarray, rows: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of row indices by recursively splitting at the median of the widest numeric axis."""
    if len(rows) <= _PROBES_PER_BATCH:
        yield rows
        return
    if len(numeric_coords):
        with np.errstate(over="ignore", invalid="ignore"):
            split_axis = np.ptp(numeric_coords.take(rows, axis=1), axis=1).argmax()
        rows = rows[numeric_coords[split_axis, rows].argpartition(len(rows) // 2)]
    for half in np.split(rows, [len(rows) // 2]):
        yield from _iter_spatial_batches(numeric_coords, half)


def _prune_candidates(
    probes: np.ndarray, members: np.ndarray, numeric_axes: int, k: int
) -> np.ndarray:
    """Return indices of members close enough to the probes' bounding box to be among any probe's ``k`` nearest."""
    probe_coords = probes[:numeric_axes]
    member_coords = members[:numeric_axes]
    with np.errstate(over="ignore", invalid="ignore"):
        clipped_coords = member_coords.clip(
            probe_coords.min(axis=1, keepdims=True),
            probe_coords.max(axis=1, keepdims=True),
        )
        lower_bounds = np.square(member_coords - clipped_coords).sum(axis=0)
        shortlist_size = min(len(lower_bounds), 2 * _PROBES_PER_BATCH + k)
        shortlist = members.take(
            lower_bounds.argpartition(shortlist_size - 1)[:shortlist_size], axis=1
        )
        upper_bound = np.partition(
            _squared_gaps(probes, shortlist, numeric_axes), k - 1
        )[:, k - 1].max()
        # Negate the comparison so that a NaN bound never prunes a candidate.
        return np.flatnonzero(~(lower_bounds > upper_bound * (1 + 1e-9)))


def _squared_gaps(
    probes: np.ndarray, members: np.ndarray, numeric_axes: int
) -> np.ndarray:
    """Compute pairwise squared distances. A category mismatch adds 2, or 1 if either is the reference level 0."""
    indicator_mismatches = np.zeros((probes.shape[1], members.shape[1]), np.int16)
    for probe_values, member_values in zip(
        probes[numeric_axes:], members[numeric_axes:]
    ):
        indicator_mismatches += np.not_equal.outer(
            probe_values, member_values
        ) * np.add.outer(probe_values > 0, member_values > 0, dtype=np.int16)
    sq_distances = indicator_mismatches.astype(float)
    with np.errstate(over="ignore"):
        for probe_values, member_values in zip(
            probes[:numeric_axes], members[:numeric_axes]
        ):
            difference = np.subtract.outer(probe_values, member_values)
            sq_distances += np.square(difference, out=difference)
    return np.minimum(sq_distances, np.finfo(float).max, out=sq_distances)
