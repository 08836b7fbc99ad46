"""Multikey quicksort (Bentley and Sedgewick, 1997) of the suffixes in a buffer, using 8-byte keys."""

import numpy as np

KEY_BYTES = 8
_ROWS_PER_CHUNK = 8192


def sliding_key_view(data: np.ndarray | bytes, dtype: str) -> np.ndarray:
    """Return a view whose element ``i`` is the 8 bytes at offset ``i``, read as an integer."""
    return np.ndarray((len(data) - KEY_BYTES + 1,), dtype, data, strides=(1,))


def sort_suffixes(data: np.ndarray, starts: np.ndarray, limit: int) -> np.ndarray:
    """Return the indices that sort the suffixes at ``starts`` by their first ``limit`` bytes.

    ``data`` must extend at least ``KEY_BYTES`` past those bytes. Each range is partitioned three ways
    around a pivot key, and only the equal partition advances to the next key. All unsorted ranges
    are processed together so that each step is vectorized.
    """
    all_keys = sliding_key_view(data, ">u8")
    rng = np.random.default_rng(0)
    order, pending = np.empty(len(starts), np.int64), np.arange(len(starts))
    low = np.array([0])
    size = np.array([len(starts)])
    depth = np.array([0])
    while True:
        finished = (size < 2) | (depth >= limit)
        is_sorted = finished.repeat(size)
        sorted_idx = np.flatnonzero(is_sorted)
        order[
            sorted_idx + (low - size.cumsum() + size)[finished].repeat(size[finished])
        ] = pending[sorted_idx]
        pending, low, size, depth = (
            pending[~is_sorted],
            low[~finished],
            size[~finished],
            depth[~finished],
        )
        if not len(pending):
            return order

        range_offsets = size.cumsum() - size
        keys = all_keys[starts[pending] + depth.repeat(size)].astype(np.uint64)
        pivots = keys[range_offsets + rng.integers(size)].repeat(size)
        masks = keys < pivots, keys == pivots, keys > pivots
        num_less, num_equal, num_greater = (
            np.add.reduceat(mask, range_offsets, dtype=np.int64) for mask in masks
        )
        pending = np.concatenate([pending.compress(mask) for mask in masks])
        low = np.concatenate([low, low + num_less, low + num_less + num_equal])
        size = np.concatenate([num_less, num_equal, num_greater])
        depth = np.concatenate([depth, depth + KEY_BYTES, depth])


def common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each pair of suffixes, capped at ``limit`` bytes."""
    windows = np.lib.stride_tricks.sliding_window_view(data, limit + 1)
    lengths = np.empty(len(left), np.int64)
    for start in range(0, len(left), _ROWS_PER_CHUNK):
        chunk = slice(start, start + _ROWS_PER_CHUNK)
        mismatches = windows[left[chunk]] != windows[right[chunk]]
        mismatches[:, limit] = True
        lengths[chunk] = mismatches.argmax(axis=1)
    return lengths


def suffix_array(
    data: np.ndarray, starts: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix sort order and each suffix's LCP length with its predecessor (0 for the first)."""
    order = sort_suffixes(data, starts, limit)
    lcp = np.zeros(len(order), np.int64)
    lcp[1:] = common_prefix_lengths(data, starts[order[:-1]], starts[order[1:]], limit)
    return order, lcp
