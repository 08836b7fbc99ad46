"""Stratified random train/test split with exact sizes.

Each row's key is hashed, and the rows with the lowest hashes in each class form the test set.
Histograms locate each class's cutoff, so the dataset is never sorted or shuffled:
each row is assigned by comparing it with that cutoff.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit, struct, when

from lanecost.functions.columns import with_derived_columns, named_columns
from lanecost.functions.draws import DEFAULT_SEED, RandomStream
from lanecost.operators.risk.features import LABEL
from lanecost.sources.schemas import ITEM_KEY

TEST_SHARE = Fraction(1, 5)

_SORT_COLUMNS = ["_draw", *ITEM_KEY]
_BITS_PER_HISTOGRAM = 11
_MAX_BOUNDARY_ROWS = 20_000


def compute_holdout_sizes(
    negatives: int, positives: int, test_share: Fraction = TEST_SHARE
) -> tuple[int, int]:
    """Return the test row count per class. The total is rounded up and the positive count is rounded half up."""
    row_count = negatives + positives
    test_size = math.ceil(row_count * test_share)
    test_positives = math.floor(
        Fraction(test_size * positives, max(row_count, 1)) + Fraction(1, 2)
    )
    return test_size - test_positives, test_positives


def stratified_split(
    df: DataFrame, test_share: Fraction = TEST_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``split`` column of ``train`` or ``test``. Deterministic for a given input and seed."""
    hashed = with_derived_columns(df, _draw=RandomStream("split", seed).bits(*ITEM_KEY))
    is_test = lit(False)
    for cutoff_row in _find_test_cutoff_rows(
        hashed.select(LABEL, *_SORT_COLUMNS), test_share
    ):
        boundary = [
            lit(cutoff_row[name]).cast(hashed.schema[name].dataType).alias(name)
            for name in _SORT_COLUMNS
        ]
        is_test |= (col(LABEL) == cutoff_row[LABEL]) & (
            struct(*_SORT_COLUMNS) <= struct(*boundary)
        )
    return with_derived_columns(
        hashed, split=when(is_test, "test").otherwise("train")
    ).drop("_draw")


def _find_test_cutoff_rows(hashed: DataFrame, test_share: Fraction) -> list[Row]:
    """Find the last test row of each class by radix selection on the leading bits of the hash."""
    ranks = None
    for shift in range(64 - _BITS_PER_HISTOGRAM, 0, -_BITS_PER_HISTOGRAM):
        leading_bits = f"shiftright(_draw, {shift})"
        histogram = sorted(
            hashed.groupBy(LABEL, *named_columns(bucket=leading_bits)).count().collect()
        )
        if ranks is None:
            class_counts = (
                sum(count for label, _, count in histogram if label == target_label)
                for target_label in (0, 1)
            )
            ranks = {
                label: test_size
                for label, test_size in enumerate(
                    compute_holdout_sizes(*class_counts, test_share)
                )
                if test_size
            }
        cutoff_buckets = {}
        for label, bucket, count in histogram:
            if label in ranks and label not in cutoff_buckets:
                if ranks[label] <= count:
                    cutoff_buckets[label] = bucket, count
                else:
                    ranks[label] -= count
        bucket_filters = (
            f"({LABEL} = {label} AND {leading_bits} = {bucket})"
            for label, (bucket, _) in cutoff_buckets.items()
        )
        hashed = hashed.filter(" OR ".join(["false", *bucket_filters]))
        if sum(count for _, count in cutoff_buckets.values()) <= _MAX_BOUNDARY_ROWS:
            break
    candidates = sorted(hashed.collect())
    return [
        [row for row in candidates if row[LABEL] == label][rank - 1]
        for label, rank in ranks.items()
    ]
