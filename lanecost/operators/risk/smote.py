"""Class balancing by synthetic minority oversampling (SMOTE: Chawla, Bowyer, Hall and Kegelmeyer, 2002)."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lanecost.concurrency import run_concurrently
from lanecost.functions.columns import (
    Sql,
    with_derived_columns,
    comma_separated,
    named_columns,
)
from lanecost.functions.draws import DEFAULT_SEED, RandomStream
from lanecost.operators.ordering import with_row_number
from lanecost.operators.partitioning import repartition_for_compute
from lanecost.operators.risk.features import (
    LABEL,
    Encoding,
    FeatureLayout,
    count_by_class,
)
from lanecost.operators.risk.neighbours import (
    NEIGHBOUR_COUNT,
    NEIGHBOUR_KEY,
    find_approximate_neighbours,
)
from lanecost.sources.schemas import ITEM_KEY
from lanecost.sources.scratch import materialize

_COPIES_PER_RUN = 1_000


def smote_balance(
    train: DataFrame,
    layout: Encoding,
    neighbour_count: int = NEIGHBOUR_COUNT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Oversample the minority class until both classes are the same size. Original rows have ``copy_no`` 0.

    Each synthetic row interpolates, with weight ``blend``, from a random minority row's ``point`` to
    a same-class ``neighbour_point`` from ``find_approximate_neighbours``. No rows are added if the
    minority class has fewer than two rows.
    """
    originals = layout.with_point(train).select(*ITEM_KEY, LABEL, "point")
    padded_originals = with_derived_columns(
        originals,
        copy_no="0",
        neighbour_order_id="string(NULL)",
        neighbour_item_id="bigint(NULL)",
        neighbour_point="cast(NULL AS array<double>)",
        blend="double(NULL)",
    )
    class_counts = count_by_class(train)
    minority_count, majority_count = sorted(class_counts)
    if minority_count < 2 or minority_count == majority_count:
        return padded_originals

    minority = materialize(
        originals.filter(f"{LABEL} = {class_counts.index(minority_count)}").hint(
            "rebalance"
        ),
        "minority",
    )
    sampled, neighbours = run_concurrently(
        train.sparkSession,
        lambda: _sample_with_replacement(
            minority, minority_count, majority_count - minority_count, seed
        ),
        lambda: find_approximate_neighbours(minority, layout, neighbour_count),
    )
    neighbour_points = minority.select(*ITEM_KEY, "point").toDF(
        *NEIGHBOUR_KEY, "neighbour_point"
    )
    # Explode after the neighbour joins so that they do not have to shuffle the copies.
    copies = _explode_copies(
        sampled.join(neighbours.join(neighbour_points, NEIGHBOUR_KEY), ITEM_KEY),
        minority_count,
        majority_count - minority_count,
    )
    sampled_rank = f"int({RandomStream('neighbour', seed).below(min(neighbour_count, minority_count - 1), 'base', 'copy_no')}) + 1"
    paired = copies.filter(f"neighbour_rank = {sampled_rank}")
    synthetic = with_derived_columns(
        paired, blend=RandomStream("blend", seed).uniform("base", "copy_no")
    )
    return padded_originals.union(synthetic.select(*padded_originals.columns))


def store_for_training(balanced: DataFrame, layout: Encoding) -> DataFrame:
    """Materialize the balanced rows, dropping the neighbour keys, which are large and unused in training.

    Points are stored as one column per dimension, which Parquet writes and reads faster than arrays.
    """
    point_columns = ("point", "neighbour_point")
    axes = range(layout.dimensions)
    other_columns = balanced.drop(*NEIGHBOUR_KEY, *point_columns).columns
    axis_exprs = (
        f"{name}[{axis}] AS {name}_{axis}" for name in point_columns for axis in axes
    )
    materialized = materialize(
        balanced.selectExpr(*other_columns, *axis_exprs), "balanced"
    )
    start, end = (
        f"array({comma_separated([f'{name}_{axis}' for axis in axes])})"
        for name in point_columns
    )
    return materialized.selectExpr(
        *other_columns,
        f"{start} AS point",
        f"nvl2(blend, {end}, NULL) AS neighbour_point",
    )


def _sample_with_replacement(
    df: DataFrame, row_count: int, sample_size: int, seed: int
) -> DataFrame:
    """Sample with replacement, returning each sampled row once with its row number ``base`` and count ``copies``."""
    samples = df.sparkSession.range(sample_size).selectExpr(
        f"{RandomStream('base', seed).below(row_count, 'id')} + 1 AS base"
    )
    sample_counts = samples.groupBy("base").agg(*named_columns(copies="int(count(*))"))
    return with_row_number(df, "base", *ITEM_KEY).join(sample_counts, "base")


def _explode_copies(sampled: DataFrame, row_count: int, sample_size: int) -> DataFrame:
    """Explode each row into ``copies`` rows, with ``copy_no`` starting at 1."""
    # With a tiny minority class each row is sampled many times, so generate its copies in chunks.
    chunks = sampled.selectExpr(
        "*", f"explode(sequence(1, copies, {_COPIES_PER_RUN})) AS run_start"
    )
    if sample_size > row_count * _COPIES_PER_RUN:
        chunks = repartition_for_compute(chunks, "base", "run_start", work=sample_size)
    copy_numbers = (
        f"sequence(run_start, least(run_start + {_COPIES_PER_RUN - 1}, copies))"
    )
    return chunks.selectExpr(*sampled.columns, f"explode({copy_numbers}) AS copy_no")


def _interpolate(start: Sql, end: Sql) -> Sql:
    return f"{start} + blend * ({end} - {start})"


def with_interpolated_numerics(balanced: DataFrame, layout: Encoding) -> DataFrame:
    """Add a column for each numeric feature, interpolating the values for synthetic rows."""
    numeric_exprs = {
        name: f"nvl2(blend, {_interpolate(f'point[{axis}]', f'neighbour_point[{axis}]')}, point[{axis}])"
        for axis, name in enumerate(layout.numeric)
    }
    return with_derived_columns(balanced, **numeric_exprs)


def with_interpolated_vector(balanced: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Add the full ``features`` vector for training. Interpolated one-hot indicators are not rounded."""
    start = layout.widen("point")
    end = layout.widen("neighbour_point")
    vector = f"nvl2(blend, zip_with({start}, {end}, (a, b) -> {_interpolate('a', 'b')}), {start})"
    return balanced.withColumn("features", array_to_vector(expr(vector)))
