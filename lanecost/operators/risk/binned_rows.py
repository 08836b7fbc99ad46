"""Executor-side gradient boosting routines that operate on bounded-size blocks of binned rows.

A row has one active level per categorical feature, or two if it is interpolated, so a block needs one or two
columns per feature axis regardless of the number of one-hot indicators. Columns hold *slots* (bin indices): the
1-based index of the last split candidate on the axis that the row's input exceeds, or 0 if there is none.

Rows with identical slots are indistinguishable to any tree, so each block deduplicates them and keeps their counts.
Slots are dictionary-encoded as their dense rank on the axis, which usually fits in one byte.
"""

import gc
import pickle
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa

# Fixed-point unit for residuals, which makes their sums exact and order-independent.
RESIDUAL_UNIT = 2.0**-24
_ROWS_PER_BLOCK = 60_000
# Low bits of a packed 64-bit residual sum that hold the row count. Enough, as blocks have < 2 * _ROWS_PER_BLOCK rows.
_COUNT_BITS = 18
_ROWS_PER_SORT = 16 * _ROWS_PER_BLOCK
_MAX_GC_OBJECTS = 20_000
# Minimum rows per cell for aggregating two columns in one pass with a joint histogram.
_ROWS_PER_PAIR = 2

# Per-axis rank columns, per-axis rank-to-slot lookups, the label shared by all rows (-1 or 1),
# per-row occurrence counts, and per-row scores from the trees applied so far.
Block = tuple[list[np.ndarray], list[np.ndarray], int, np.ndarray, np.ndarray]
# An axis, and the first and last slot routed to the right child.
Split = tuple[int, int, int]
# Keyed by 1-based node ID. Node n has children 2n and 2n + 1.
Splits = dict[int, Split]
# A tree's splits and its outputs, indexed by node ID.
Tree = tuple[Splits, np.ndarray]


def encode_inputs_by_axis(rows: pa.RecordBatch, numeric_axes: int) -> list[np.ndarray]:
    """Encode each row's one or two inputs per axis as complex numbers, which sort by level code, then by value.

    Numeric features use code 1, and code 0 means no input.
    """
    points, neighbours = (
        rows[name].flatten().to_numpy().reshape(len(rows), -1).T
        for name in ("point", "neighbour_point")
    )
    blend, inputs = rows["blend"].to_numpy(), []
    for axis, (start, end) in enumerate(zip(points, neighbours)):
        differs = start != end
        if axis < numeric_axes:
            inputs.append(
                _encode_as_complex(
                    [1], [np.where(differs, start + blend * (end - start), start)]
                )
            )
        else:
            inputs.append(
                _encode_as_complex([start, end * differs], [1 - blend * differs, blend])
            )
    return inputs


def bin_batches(
    batches: Iterable[pa.RecordBatch],
    numeric_axes: int,
    candidates: Sequence[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Bin each batch in chunks and serialize the slots into one binary value per chunk and label."""
    chunks = (
        batch.slice(start, _ROWS_PER_BLOCK)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BLOCK)
    )
    for chunk in chunks:
        labels = chunk["label"].to_numpy()
        for label in np.unique(labels):
            columns = []
            for inputs, thresholds in zip(
                encode_inputs_by_axis(chunk.filter(labels == label), numeric_axes),
                candidates,
            ):
                slots = np.searchsorted(thresholds, inputs)
                slots[np.append(0, thresholds.real)[slots] != inputs.real] = 0
                columns.append(
                    _drop_unused_columns(slots).astype(
                        np.min_scalar_type(len(thresholds))
                    )
                )
            yield pa.record_batch(
                {"packed": [pickle.dumps((columns, 2 * int(label) - 1))]}
            )


def into_blocks(packed: Iterable[tuple[bytes]]) -> Iterator[Block]:
    """Concatenate packed batches with the same label and column layout, then split them into blocks of similar rows.

    Rows interpolated on the same axes need no second column for the others, and many splits route them to one child.
    """

    def count_rows(batches: list) -> int:
        return sum(columns[0].shape[1] for columns, _ in batches)

    def build_blocks(batches: list) -> Iterator[Block]:
        batch_columns, signs = zip(*batches)
        columns = [np.hstack(axis) for axis in zip(*batch_columns)]
        interpolated_masks = sorted(
            (axis[1] > 0 for axis in columns if len(axis) > 1),
            key=np.count_nonzero,
            reverse=True,
        )
        sort_order = np.lexsort([columns[0][0], *interpolated_masks])
        for row_indices in np.array_split(
            sort_order, max(1, len(sort_order) // _ROWS_PER_BLOCK)
        ):
            distinct, counts = _deduplicate_with_counts(
                [
                    _drop_unused_columns(_take_unchecked(axis, row_indices))
                    for axis in columns
                ]
            )
            ranks, slots = map(list, zip(*map(_dense_rank_slots, distinct)))
            yield ranks, slots, signs[0], counts, np.zeros(len(counts))

    buffers = defaultdict(list)
    for (payload,) in packed:
        columns, sign = pickle.loads(payload)
        group_key = sign, *map(len, columns)
        buffers[group_key].append((columns, sign))
        if count_rows(buffers[group_key]) >= _ROWS_PER_SORT:
            yield from build_blocks(buffers.pop(group_key))
    for batches in buffers.values():
        yield from build_blocks(batches)


def add_trees(block: Block, trees: Iterable[Tree]) -> Block:
    """Return the block with the trees' predictions added to its scores."""
    _freeze_gc_objects()
    return *block[:-1], _predict_scores(block, trees)


def histograms(
    blocks: Iterable[Block],
    pending: Sequence[Tree],
    splits: Splits,
    nodes: list[int],
    widths: list[int],
) -> Iterator[np.ndarray]:
    """Yield row counts and residual sums by slot for the given nodes, with all axes concatenated.

    The blocks' scores do not yet include the ``pending`` trees. No split uses slot 0, so slot 0 of the
    first axis stores the totals across all the given nodes instead.
    """
    _freeze_gc_objects()
    *axis_offsets, width = accumulate(widths, initial=0)
    sums = np.zeros((2, len(nodes), width), np.int64)
    totals = np.zeros(2, np.int64)
    node_to_index = np.full(
        2 * max(splits, default=0) + 2, len(nodes), np.min_scalar_type(len(nodes))
    )
    node_to_index[nodes] = range(len(nodes))
    for columns, slots, sign, counts, scores in blocks:
        node_indices = np.broadcast_to(
            _route_to_leaves(columns, slots, splits, node_to_index), len(scores)
        )
        if not (is_selected := node_indices < len(nodes)).all():
            row_indices = np.flatnonzero(is_selected)
            *columns, counts, scores, node_indices = (
                _take_unchecked(values, row_indices)
                for values in (*columns, counts, scores, node_indices)
            )
        packed_residuals = _pack_residuals(
            sign, _predict_scores((columns, slots, sign, counts, scores), pending)
        )
        packed_residuals *= counts
        # Slots absent from this block map to the empty cell after its last rank.
        present_slots = np.concatenate(
            [offset + axis.astype(np.intp) for offset, axis in zip(axis_offsets, slots)]
        )
        ranks = np.full(width, len(present_slots))
        ranks[present_slots] = np.arange(len(present_slots))
        block_sums = _take_unchecked(
            _build_rank_histograms(
                columns,
                list(map(len, slots)),
                node_indices,
                len(nodes),
                packed_residuals,
            ),
            ranks,
        )
        sums[0] += block_sums & (2**_COUNT_BITS - 1)
        sums[1] += block_sums >> _COUNT_BITS
        totals += divmod(packed_residuals.sum(), 2**_COUNT_BITS)[::-1]
    sums = sums.transpose(0, 2, 1)
    sums[:, 0] = totals[:, None]
    yield sums


def _drop_unused_columns(slots: np.ndarray) -> np.ndarray:
    return slots[: 1 + slots[1:].any()]


def _deduplicate_with_counts(
    columns: list[np.ndarray],
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the distinct rows and their occurrence counts."""
    table = pa.table(
        {
            f"{axis}_{n}": column
            for axis, axis_columns in enumerate(columns)
            for n, column in enumerate(axis_columns)
        }
    )
    grouped = table.group_by(table.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    distinct = [
        np.vstack([grouped[f"{axis}_{n}"] for n in range(len(axis_columns))])
        for axis, axis_columns in enumerate(columns)
    ]
    return distinct, _downcast_counts(grouped["count_all"].to_numpy())


def _dense_rank_slots(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each slot's dense rank and the sorted distinct slots."""
    is_present = np.bincount(slots.ravel()) > 0
    return _take_unchecked(
        _downcast_counts(is_present.cumsum() - is_present), slots
    ), _downcast_counts(np.flatnonzero(is_present))


def _build_rank_histograms(
    columns: list[np.ndarray],
    sizes: list[int],
    node_indices: np.ndarray,
    node_count: int,
    packed_residuals: np.ndarray,
) -> np.ndarray:
    """Sum packed residuals by node and rank, with all axes concatenated. Each node's last cell stays empty."""
    *axis_offsets, width = accumulate(sizes, initial=0)
    sums = np.zeros((node_count, width + 1), np.int64)
    node_offsets = node_indices.astype(np.min_scalar_type(sums.size)) * (width + 1)
    remaining = [
        (column, sizes[axis], axis_offsets[axis])
        for axis in np.argsort(sizes)
        for column in columns[axis]
    ]
    while remaining:
        column, size, start = remaining.pop()
        if not remaining or node_count * size * remaining[0][1] * _ROWS_PER_PAIR > len(
            packed_residuals
        ):
            np.add.at(
                sums.ravel()[start:],
                (column + node_offsets).astype(np.intp),
                packed_residuals,
            )
            continue
        other_column, other_size, other_start = remaining.pop(0)
        joint_histogram = np.zeros((node_count, other_size, size), np.int64)
        cell_indices = (
            node_indices.astype(np.min_scalar_type(joint_histogram.size)) * other_size
            + other_column
        ) * size + column
        np.add.at(
            joint_histogram.ravel(), cell_indices.astype(np.intp), packed_residuals
        )
        sums[:, start : start + size] += np.einsum("noc->nc", joint_histogram)
        sums[:, other_start : other_start + other_size] += np.einsum(
            "noc->no", joint_histogram
        )
    return sums


def _predict_scores(block: Block, trees: Iterable[Tree]) -> np.ndarray:
    columns, slots, *_, scores = block
    for splits, outputs in trees:
        node_ids = np.arange(len(outputs), dtype=np.min_scalar_type(len(outputs)))
        scores = scores + _take_unchecked(
            outputs, _route_to_leaves(columns, slots, splits, node_ids)
        )
    return scores


def _pack_residuals(sign: int, scores: np.ndarray) -> np.ndarray:
    """Pack each row's fixed-point residual into the high bits of an int64, with a count of 1 in the low bits."""
    residuals = 2 * sign * scores
    with np.errstate(over="ignore"):
        np.exp(residuals, out=residuals)
    residuals += 1
    np.divide(4 / RESIDUAL_UNIT * sign, residuals, out=residuals)
    packed_residuals = np.rint(residuals, out=residuals).astype(np.int64)
    packed_residuals <<= _COUNT_BITS
    packed_residuals += 1
    return packed_residuals


def _route_to_leaves(
    columns: list[np.ndarray],
    slots: list[np.ndarray],
    splits: Splits,
    node_values: np.ndarray,
    node_id: int = 1,
) -> np.ndarray:
    """Return ``node_values`` at each row's leaf, or one scalar for all. Splits select between their subtrees' results."""
    if node_id not in splits:
        return node_values[node_id]
    axis, first_slot, last_slot = splits[node_id]
    low = bisect_left(slots[axis].data, first_slot)
    high = bisect_left(slots[axis].data, last_slot + 1)
    if high - low in (0, len(slots[axis])):
        return _route_to_leaves(
            columns, slots, splits, node_values, 2 * node_id + (high > low)
        )
    left = _route_to_leaves(columns, slots, splits, node_values, 2 * node_id)
    right = _route_to_leaves(columns, slots, splits, node_values, 2 * node_id + 1)
    if high == len(slots[axis]):
        in_range = columns[axis] >= low
    else:
        # Ranks are unsigned, so those below ``low`` wrap around and fail the upper bound check.
        in_range = (
            columns[axis] == low
            if high - low == 1
            else columns[axis] - low < high - low
        )
    goes_right = in_range[0] | in_range[1] if len(in_range) > 1 else in_range[0]
    leaf_values = goes_right.view(np.uint8) * (left ^ right)
    leaf_values ^= left
    return leaf_values


def _take_unchecked(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Gather along the last axis. Indices must be in range; bounds checking would cost more than the gather."""
    return values.take(places, axis=-1, mode="wrap")


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max()))


def _freeze_gc_objects() -> None:
    """Exempt live objects from GC: workers collect after every task, and scanning loaded modules dominates short tasks."""
    if len(gc.get_objects()) > _MAX_GC_OBJECTS:
        gc.collect()
        gc.freeze()


def _encode_as_complex(codes: Sequence, values: Sequence) -> np.ndarray:
    encoded = np.empty(np.shape(values), complex)
    encoded.real, encoded.imag = codes, values
    return encoded
