"""Gradient boosting with logistic loss (Friedman, 2001) whose cost does not grow with the number of one-hot indicators.

The algorithm matches MLlib's ``GBTClassifier``, but MLlib scans every indicator of every row at each level
of each tree. Here, rows are binned once and cached on the executors. Each level takes one aggregation over
the few active features per row, and only the smaller of two siblings is aggregated (histogram subtraction).
The root histogram is speculatively partitioned by its likely splits, which often yields its children's too.
"""

import json
import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from lanecost.functions.draws import RandomStream
from lanecost.operators.risk import binned_rows
from lanecost.operators.risk.binned_rows import RESIDUAL_UNIT, Split, Splits, Tree
from lanecost.operators.risk.features import LABEL, FeatureLayout
from lanecost.sources.schemas import ITEM_KEY
from lanecost.sources.scratch import get_checkpoint_folder, new_scratch_path
from lanecost.sources.tables import create_small_dataframe

ROW_KEY = [*ITEM_KEY, "copy_no"]

# Bins per feature and the sample size for estimating their quantile boundaries, as in MLlib.
_BINS = 32
_QUANTILE_SAMPLE = 10_000
_MIN_ROWS_PER_TASK = 100_000
_HISTOGRAMS_PER_MERGE = 64
# Each speculative root split doubles the histograms in the first pass, but each row is still aggregated once.
_ROOT_GUESSES = 3
# Caching scores transfers every block twice, which costs more than reapplying one tree in each pass.
_CACHE_INTERVAL_TREES = 2
# Checkpoint interval in trees. Each cached RDD of scores depends on the previous one, so this truncates the lineage.
_TREES_PER_LINEAGE = 25 * _CACHE_INTERVAL_TREES
_NODE_SCHEMA = """treeID int, nodeData struct<id: int, prediction: double, impurity: double,
    impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""

# Pickle the module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(binned_rows)


class _Node(NamedTuple):
    """A node's row count and mean target, plus the split and per-row gain for internal nodes."""

    rows: int
    mean: float
    feature: int = -1
    threshold: float = math.nan
    gain: float = -1.0


class _Tree(NamedTuple):
    nodes: dict[int, _Node]
    splits: Splits
    leading_at_root: list[Split]
    weight: float

    def for_tasks(self) -> Tree:
        outputs = np.zeros(max(self.nodes) + 1)
        outputs[list(self.nodes)] = [
            self.weight * node.mean for node in self.nodes.values()
        ]
        return self.splits, outputs


def fit_boosted_trees(
    balanced_df: DataFrame,
    layout: FeatureLayout,
    trees: int,
    max_depth: int,
    learning_rate: float,
    seed: int,
    tasks: int | None = None,
) -> str:
    """Fit boosted trees on all materialized rows from ``smote_balance`` and return the saved model's scratch path.

    The result is independent of both the input partitioning and ``tasks``.
    """
    if trees < 1 or max_depth < 0 or not 0 < learning_rate <= 1:
        raise ValueError(
            "Boosting needs a tree, a depth of 0 or more, and a learning rate above 0 and up to 1."
        )
    spark = balanced_df.sparkSession
    row_count = balanced_df.count()
    tasks = tasks or choose_tasks_per_level(spark, row_count)
    input_exprs = [
        "point",
        "coalesce(neighbour_point, point) AS neighbour_point",
        "coalesce(blend, 0D) AS blend",
    ]
    sample_filter = f"{RandomStream('bins', seed).below(max(row_count, 1), *ROW_KEY)} < {_QUANTILE_SAMPLE}"
    candidates = _find_split_candidates(
        balanced_df.filter(sample_filter).selectExpr(*input_exprs).toArrow(),
        len(layout.numeric),
    )
    slots = _build_slot_table(candidates, layout)
    to_bins = partial(
        binned_rows.bin_batches, numeric_axes=len(layout.numeric), candidates=candidates
    )
    packed_df = balanced_df.selectExpr(*input_exprs, f"{LABEL} AS label").mapInArrow(
        to_bins, "packed binary"
    )
    scored_rdd = packed_df.repartition(tasks).rdd.mapPartitions(binned_rows.into_blocks)
    get_checkpoint_folder(spark)

    ensemble, pending, cached_rdds = [], [], []
    try:
        for index in range(trees):
            if index % _CACHE_INTERVAL_TREES == 0:
                scored_rdd = scored_rdd.map(
                    partial(
                        binned_rows.add_trees,
                        trees=[tree.for_tasks() for tree in pending],
                    )
                )
                # Blocks are already pickled. A serialized storage level would decompress them on every pass.
                cached_rdds.append(
                    scored_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
                )
                if index and index % _TREES_PER_LINEAGE == 0:
                    scored_rdd.checkpoint()
                pending = []
            # The first tree has weight 1 and is fitted to the labels, which equal half the initial residuals.
            unit, weight = (
                (RESIDUAL_UNIT, learning_rate) if index else (RESIDUAL_UNIT / 2, 1.0)
            )
            guesses = (
                _predict_root_splits(ensemble) if ensemble and max_depth > 1 else []
            )
            ensemble.append(
                _Tree(
                    *_grow(cached_rdds[-1], pending, slots, max_depth, unit, guesses),
                    weight,
                )
            )
            pending.append(ensemble[-1])
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    parameters = {
        "maxIter": trees,
        "maxDepth": max_depth,
        "stepSize": float(learning_rate),
        "seed": seed,
    }
    return _save_as_mllib_model(spark, ensemble, len(layout.names), parameters)


def choose_tasks_per_level(spark: SparkSession, row_count: int, fits: int = 1) -> int:
    """Choose up to one task per core, minimum 2. Tasks have a fixed overhead, so concurrent ``fits`` get fewer each."""
    return max(
        2,
        min(
            spark.sparkContext.defaultParallelism,
            row_count // (fits * _MIN_ROWS_PER_TASK),
        ),
    )


def _find_split_candidates(sample: pa.Table, numeric_axes: int) -> list[np.ndarray]:
    """Return each axis's sorted thresholds, encoded like its inputs. The sample is used only to choose thresholds."""
    if not len(sample):
        raise ValueError("There are no rows to learn from.")
    candidates = []
    for inputs in binned_rows.encode_inputs_by_axis(
        pa.concat_batches(sample.to_batches()), numeric_axes
    ):
        axis_thresholds = []
        for code in np.unique(inputs.real[inputs.real > 0]):
            values = inputs.imag[inputs.real == code]
            values = np.append(
                values[np.isfinite(values)], np.zeros(len(sample) - len(values))
            )
            axis_thresholds += [
                complex(code, threshold)
                for threshold in _compute_bin_thresholds(values)
            ]
        candidates.append(np.array(axis_thresholds, complex))
    return candidates


def _compute_bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values that give approximately equal-frequency bins."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < _BINS:
        return midpoints
    thresholds = []
    for midpoint, next_rank in zip(midpoints, (counts.cumsum() - counts / 2)[1:]):
        if next_rank > (len(thresholds) + 1) * len(values) / _BINS:
            thresholds.append(midpoint)
    return np.array(thresholds)


def _build_slot_table(
    candidates: Sequence[np.ndarray], layout: FeatureLayout
) -> np.recarray:
    """Map each histogram slot to its feature and threshold. ``above`` counts the same feature's higher slots."""
    features_per_axis = [1] * len(layout.numeric) + [
        len(levels[1:]) for levels in layout.levels.values()
    ]
    records = []
    for axis, (thresholds, feature_offset) in enumerate(
        zip(candidates, accumulate(features_per_axis, initial=0))
    ):
        records.append((axis, 0, 0, -1, math.nan))
        for slot, encoded in enumerate(thresholds, 1):
            slots_above = (
                np.searchsorted(thresholds, complex(encoded.real, math.inf)) - slot
            )
            records.append(
                (
                    axis,
                    slot,
                    slots_above,
                    feature_offset + int(encoded.real) - 1,
                    encoded.imag,
                )
            )
    return np.rec.fromrecords(
        records, names=["axis", "slot", "above", "feature", "threshold"]
    )


def _predict_root_splits(ensemble: Sequence[_Tree]) -> list[Split]:
    """Predict likely root splits. Using a split reduces its gain, so skip the last best one unless it was best twice in a row."""
    top_splits = ensemble[-1].leading_at_root
    best_split_repeated = (
        len(ensemble) > 1 and ensemble[-2].leading_at_root[:1] == top_splits[:1]
    )
    return top_splits[:_ROOT_GUESSES] if best_split_repeated else top_splits[1:]


def _grow(
    blocks: RDD,
    pending: Sequence[_Tree],
    slots: np.recarray,
    max_depth: int,
    unit: float,
    guesses: list[Split],
) -> tuple[dict[int, _Node], Splits, list[Split]]:
    """Grow a regression tree level by level on the residuals of the blocks' scores plus the ``pending`` trees.

    ``guesses`` are speculative root splits and never change the tree. A correct one saves the pass for the root's children.
    """
    splits = {}
    widths = np.bincount(slots.axis).tolist()
    build_histograms = partial(
        binned_rows.histograms,
        pending=[tree.for_tasks() for tree in pending],
        widths=widths,
    )
    reduce_depth = max(
        1, math.ceil(math.log(blocks.getNumPartitions(), _HISTOGRAMS_PER_MERGE))
    )

    def aggregate_histograms(
        tree_splits: Splits, node_ids: list[int]
    ) -> dict[int, np.ndarray]:
        partial_sums = blocks.mapPartitions(
            partial(build_histograms, splits=tree_splits, nodes=node_ids)
        )
        sums = (
            partial_sums.treeReduce(np.add, reduce_depth)
            if reduce_depth > 1
            else sum(partial_sums.collect())
        )
        return dict(zip(node_ids, sums.transpose(2, 0, 1)))

    def make_leaf(row_count: int, residual_sum: int) -> _Node:
        return _Node(int(row_count), float(residual_sum / row_count * unit))

    # The speculative tree applies one guess per level, so the bits of a leaf's ID encode its side of each split.
    leaf_ids = range(2 ** len(guesses), 2 ** (len(guesses) + 1))
    speculative_hists = aggregate_histograms(
        {
            node_id: guesses[node_id.bit_length() - 1]
            for node_id in range(1, leaf_ids.start)
        },
        list(leaf_ids),
    )
    level_hists, totals = {1: sum(speculative_hists.values())}, {
        1: speculative_hists[leaf_ids.start][:, 0]
    }
    nodes, top_splits = {1: make_leaf(*totals[1])}, _find_top_splits(
        level_hists[1], totals[1], slots
    )
    for depth in range(1, max_depth + 1):
        smaller_children = []
        for node_id, histogram in level_hists.items():
            slot_index, gain, right_sums = _find_best_split(
                histogram, totals[node_id], slots
            )
            if gain > 0:
                *_, feature, threshold = slots[slot_index].item()
                splits[node_id] = _split_at(slots, slot_index)
                nodes[node_id] = nodes[node_id]._replace(
                    feature=feature, threshold=threshold, gain=gain * unit**2
                )
                child_totals = {
                    2 * node_id: totals[node_id] - right_sums,
                    2 * node_id + 1: right_sums,
                }
                totals |= child_totals
                nodes |= {
                    child: make_leaf(*sums) for child, sums in child_totals.items()
                }
                smaller_children.append(
                    min(child_totals, key=lambda child: nodes[child].rows)
                )
        if depth == max_depth or not smaller_children:
            break
        if depth == 1 and splits[1] in guesses:
            right_bitmask = leaf_ids.start >> (guesses.index(splits[1]) + 1)
            child_hists = {
                3: sum(
                    histogram
                    for node_id, histogram in speculative_hists.items()
                    if node_id & right_bitmask
                )
            }
        else:
            child_hists = aggregate_histograms(splits, smaller_children)
        level_hists = child_hists | {
            node_id ^ 1: level_hists[node_id // 2] - histogram
            for node_id, histogram in child_hists.items()
        }
    return nodes, splits, top_splits


def _find_best_split(
    histogram: np.ndarray, node_totals: np.ndarray, slots: np.recarray
) -> tuple[int, float, np.ndarray]:
    """Return the first slot index with the highest variance reduction, its gain, and the right child's count and sum."""
    gains, right_sums = _compute_split_gains(histogram, node_totals, slots)
    best_index = int(gains.argmax())
    return best_index, float(gains[best_index]), right_sums[:, best_index]


def _find_top_splits(
    histogram: np.ndarray, node_totals: np.ndarray, slots: np.recarray
) -> list[Split]:
    """Return the best split for each of the top few features, in descending order of gain."""
    gains, _ = _compute_split_gains(histogram, node_totals, slots)
    top_splits = []
    while (
        len(top_splits) <= _ROOT_GUESSES
        and gains[best_index := int(gains.argmax())] > 0
    ):
        top_splits.append(_split_at(slots, best_index))
        gains[slots.feature == slots.feature[best_index]] = 0
    return top_splits


def _split_at(slots: np.recarray, place: int) -> Split:
    axis, slot, slots_above, *_ = slots[place].item()
    return axis, slot, slot + slots_above


def _compute_split_gains(
    histogram: np.ndarray, node_totals: np.ndarray, slots: np.recarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the variance reduction and the right child's count and sum for a split at each slot."""
    cumulative = histogram.cumsum(axis=1)
    right_sums = (
        cumulative[:, np.arange(len(slots)) + slots.above] - cumulative + histogram
    )
    left_sums = node_totals[:, None] - right_sums
    mean_diff = left_sums[1] / np.maximum(left_sums[0], 1) - right_sums[1] / np.maximum(
        right_sums[0], 1
    )
    return (
        np.where(
            slots.slot > 0,
            (left_sums[0] / node_totals[0])
            * (right_sums[0] / node_totals[0])
            * mean_diff**2,
            0,
        ),
        right_sums,
    )


def _save_as_mllib_model(
    spark: SparkSession, trees: Sequence[_Tree], feature_count: int, parameters: dict
) -> str:
    """Write the trees in MLlib's model persistence format so MLlib can load them, and return the path."""
    path = new_scratch_path(spark, "trees")

    def build_metadata(class_name: str, param_map: dict, **extra_metadata: int) -> str:
        base_metadata = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": "risk",
        }
        return json.dumps(
            {
                **base_metadata,
                "paramMap": param_map,
                "defaultParamMap": {},
                **extra_metadata,
            }
        )

    param_map = {**parameters, "impurity": "variance", "lossType": "logistic"}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel",
        param_map,
        numFeatures=feature_count,
        numTrees=len(trees),
    )
    tree_metadata = build_metadata("regression.DecisionTreeRegressionModel", {})
    tree_records = [
        (index, tree_metadata, tree.weight) for index, tree in enumerate(trees)
    ]
    node_records = [
        (index, node)
        for index, tree in enumerate(trees)
        for node in _iter_node_records(tree.nodes)
    ]
    create_small_dataframe(spark, [[model_metadata]], "value string").write.text(
        f"{path}/metadata"
    )
    create_small_dataframe(
        spark, tree_records, "treeID int, metadata string, weights double"
    ).write.parquet(f"{path}/treesMetadata")
    create_small_dataframe(spark, node_records, _NODE_SCHEMA).write.parquet(
        f"{path}/data"
    )
    return path


def _iter_node_records(nodes: dict[int, _Node]) -> Iterator[tuple]:
    """Yield node records with MLlib's preorder IDs. Sums of squares and impurities are NaN, as gains do not need them."""
    preorder_ids = {
        node_id: index for index, node_id in enumerate(sorted(nodes, key=bin))
    }
    for node_id, preorder_id in preorder_ids.items():
        row_count, mean, feature, threshold, gain = nodes[node_id]
        children = preorder_ids.get(2 * node_id, -1), preorder_ids.get(
            2 * node_id + 1, -1
        )
        split = feature, [threshold] if feature >= 0 else [], -1
        yield preorder_id, mean, math.nan, [
            float(row_count),
            row_count * mean,
            math.nan,
        ], row_count, gain, *children, split
