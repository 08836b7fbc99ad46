"""Tests for the executor-side gradient boosting steps against reference per-bin sums."""

import gc
import pickle

import numpy as np
import pyarrow as pa

from lanecost.operators.risk import binned_rows

SPLIT_CANDIDATES = [1 + 1j * np.array([0.5, 1.5, 2.5])]


def make_blocks(prices, labels):
    points = pa.FixedSizeListArray.from_arrays(prices.astype(float), 1)
    input_batch = pa.record_batch(
        dict(
            point=points,
            neighbour_point=points,
            blend=np.zeros(len(prices)),
            label=labels,
        )
    )
    packed_batches = binned_rows.bin_batches([input_batch], 1, SPLIT_CANDIDATES)
    return list(
        binned_rows.into_blocks(batch["packed"].to_pylist() for batch in packed_batches)
    )


def test_histograms_apply_trees_missing_from_cached_scores():
    prices, labels = np.random.default_rng(3).integers(0, [[4], [2]], (2, 1000))
    tree = {1: (0, 2, 3)}, np.array([0, 0, -0.25, 0.75])
    splits = {1: (0, 1, 3), 3: (0, 3, 3)}
    (histogram,) = binned_rows.histograms(
        make_blocks(prices, labels), [tree], splits, [6, 7], [4]
    )

    signs = 2 * labels - 1
    scores = np.where(prices >= 2, 0.75, -0.25)
    residuals = np.rint(
        4 / binned_rows.RESIDUAL_UNIT * signs / (1 + np.exp(2 * signs * scores))
    )
    expected = np.zeros((2, 4, 2))
    for price, node_index in ((1, 0), (2, 0), (3, 1)):
        expected[:, price, node_index] = (prices == price).sum(), residuals[
            prices == price
        ].sum()
    expected[:, 0] = expected.sum(axis=(1, 2))[:, None]
    assert histogram.tolist() == expected.tolist()


def test_large_batch_of_max_residuals_sums_exactly_in_bounded_blocks():
    blocks = make_blocks(np.ones(300_000), np.zeros(300_000, int))
    assert max(len(scores) for *_, scores in blocks) < 120_000
    (histogram,) = binned_rows.histograms(
        blocks, [({}, np.array([0, 1000.0]))], {}, [1], [4]
    )
    assert histogram[:, 1, 0].tolist() == [
        300_000,
        -4 / binned_rows.RESIDUAL_UNIT * 300_000,
    ]


def test_histogram_pass_excludes_most_objects_from_gc_scans():
    gc.unfreeze()
    objects_before = len(gc.get_objects())
    list(
        binned_rows.histograms(
            make_blocks(np.ones(10), np.zeros(10, int)), [], {}, [1], [4]
        )
    )
    objects_after = len(gc.get_objects())
    gc.unfreeze()
    assert objects_after < objects_before / 100


def test_rows_for_all_nodes_in_a_level_are_selected_in_one_scan(monkeypatch):
    blocks = make_blocks(np.repeat(range(4), [1, 2, 3, 4]), np.ones(10, int))
    calls = []
    original_flatnonzero = np.flatnonzero
    monkeypatch.setattr(
        np, "flatnonzero", lambda mask: calls.append(mask) or original_flatnonzero(mask)
    )
    (histogram,) = binned_rows.histograms(
        blocks, [], {1: (0, 2, 3), 2: (0, 1, 3), 3: (0, 3, 3)}, [7, 5], [4]
    )
    assert histogram[0].tolist() == [[6, 6], [0, 2], [0, 0], [4, 0]]
    assert len(calls) == 1


def test_rows_with_identical_bins_are_deduplicated_and_weighted_by_count():
    blocks = make_blocks(
        np.arange(1000) % 4 + np.linspace(0, 0.4, 1000), np.ones(1000, int)
    )
    assert [len(scores) for *_, scores in blocks] == [4]
    (histogram,) = binned_rows.histograms(blocks, [], {}, [1], [4])
    assert histogram[0, :, 0].tolist() == [1000, 250, 250, 250]
    assert np.array_equal(histogram[1], histogram[0] * 2 / binned_rows.RESIDUAL_UNIT)


def test_duplicates_count_towards_block_size_limit():
    block_sizes = [
        int(row_counts.sum())
        for *_, row_counts, _ in make_blocks(
            np.ones(1_200_000), np.zeros(1_200_000, int)
        )
    ]
    assert sum(block_sizes) == 1_200_000 and max(block_sizes) < 120_000


def test_regrouping_interpolated_rows_into_compact_blocks_preserves_histograms():
    rng = np.random.default_rng(8)
    bin_counts = [32, 9, 12, 1000]
    num_rows = 130_000
    numeric_bins = [
        rng.integers(0, num_bins, (1, num_rows), np.uint8)
        for num_bins in bin_counts[:3]
    ]
    categorical_bins = rng.integers(
        [[0], [500]], [[500], [1000]], (2, num_rows), np.uint16
    )
    categorical_bins[0, ::2], categorical_bins[1, ::2] = (
        rng.integers(0, 20, num_rows // 2) * 50,
        0,
    )
    features = [*numeric_bins, categorical_bins]
    blocks = list(binned_rows.into_blocks([(pickle.dumps((features, -1)),)]))
    assert [(len(ranks[3]), ranks[3].itemsize) for ranks, *_ in blocks] == [
        (1, 1),
        (2, 2),
    ]

    splits = {
        1: (3, 401, 800),
        2: (0, 7, 31),
        3: (3, 410, 440),
        5: (3, 50, 50),
        6: (1, 0, 8),
    }
    nodes = [4, 7, 11, 13]
    leaf_values = np.arange(14) / 8
    row_nodes = np.ones(num_rows, int)
    for node, (feature_index, first_bin, last_bin) in splits.items():
        goes_right = (
            (first_bin <= features[feature_index])
            & (features[feature_index] <= last_bin)
        ).any(axis=0)
        row_nodes = np.where(row_nodes == node, 2 * node + goes_right, row_nodes)
    residuals = np.rint(
        -4 / binned_rows.RESIDUAL_UNIT / (1 + np.exp(-2 * leaf_values[row_nodes]))
    )
    (histogram,) = binned_rows.histograms(
        blocks, [(splits, leaf_values)], splits, nodes, bin_counts
    )
    is_candidate = np.concatenate([np.arange(num_bins) > 0 for num_bins in bin_counts])
    for node_index, node in enumerate(nodes):
        for actual, weights in zip(
            histogram[:, :, node_index],
            (row_nodes == node, residuals * (row_nodes == node)),
        ):
            expected = [
                sum(np.bincount(bins, weights, num_bins) for bins in feature)
                for feature, num_bins in zip(features, bin_counts)
            ]
            assert np.array_equal(
                actual[is_candidate], np.concatenate(expected)[is_candidate]
            )
