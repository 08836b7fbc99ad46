"""Test stratified splitting, nearest-neighbour search and SMOTE against brute-force implementations."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pytest import approx

from lanecost.operators.risk import cell_search, neighbours, smote, split
from lanecost.operators.risk.features import (
    CATEGORICAL_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    FeatureLayout,
    LevelTable,
    count_by_class,
    build_model_frame,
)
from lanecost.operators.scalars import with_scalars
from lanecost.sources.scratch import materialize
from tests.builders import facts
from tests.compare import assert_same_rows, collect_plan_metrics


def make_labelled_rows(spark, negatives, positives):
    return spark.range(negatives + positives).selectExpr(
        "string(id div 3) AS order_id",
        "id % 3 AS order_item_id",
        f"int(id >= {negatives}) AS {LABEL}",
    )


def one_hot_encode(df):
    pdf = df.toPandas().set_index("order_id").sort_index()
    return pd.get_dummies(
        pdf[NUMERIC_FEATURES + CATEGORICAL_FEATURES], drop_first=True
    ).astype(float)


def compute_pairwise_distances(vectors):
    matrix = vectors.to_numpy()
    distances = np.sqrt(((matrix[:, None] - matrix) ** 2).sum(axis=2))
    np.fill_diagonal(distances, np.inf)
    return pd.DataFrame(distances, vectors.index, vectors.index)


@pytest.fixture(scope="module")
def frame(spark):
    """Build a model DataFrame with integer-valued numeric features so that distances tie exactly.

    A third of the rows have duplicate features; some others differ only in their categorical features.
    """
    rng = np.random.default_rng(10)

    def sample_categoricals():
        return {name: str(rng.choice(list("abcd"))) for name in CATEGORICAL_FEATURES}

    def sample_numerics():
        return {
            "distance_km": float(int(rng.exponential(30))),
            "price": float(rng.integers(15)),
        }

    rows = [
        *(sample_numerics() | sample_categoricals() for _ in range(330)),
        *(sample_categoricals() for _ in range(70)),
        *[{"price": 3.0}] * 200,
    ]
    rows += [{"price": 1e6}, {"distance_km": 9000.0}]
    return build_model_frame(
        facts(
            spark,
            *({**rows[n], LABEL: int(n % 4 == 0)} for n in rng.permutation(len(rows))),
        )
    )


@pytest.mark.parametrize(
    "classes, held_out",
    [
        ((90, 10), (18, 2)),
        ((3, 3), (1, 1)),
        ((15, 5), (3, 1)),
        ((1, 1), (0, 1)),
        ((7, 0), (2, 0)),
        ((0, 0), (0, 0)),
    ],
)
def test_split_has_exact_sizes(spark, classes, held_out):
    assert (
        count_by_class(
            split.stratified_split(make_labelled_rows(spark, *classes)).where(
                "split = 'test'"
            )
        )
        == held_out
    )


def test_split_is_uniform_and_independent_of_partitioning_and_search_depth(
    spark, monkeypatch
):
    df = make_labelled_rows(spark, 9000, 1000)
    baseline = split.stratified_split(df).collect()
    assert np.mean(
        np.reshape([row.split == "test" for row in baseline], (10, -1)), axis=1
    ) == approx([0.2] * 10, abs=0.05)
    assert split.stratified_split(df, seed=1).collect() != baseline
    monkeypatch.setattr(split, "_BITS_PER_HISTOGRAM", 3)
    monkeypatch.setattr(split, "_MAX_BOUNDARY_ROWS", 50)
    assert_same_rows(split.stratified_split(df.repartition(7)).collect(), baseline)


def test_all_encodings_produce_identical_vectors(frame):
    layout = FeatureLayout.fit(frame)
    expected = one_hot_encode(frame)
    assert layout.names == list(expected.columns)
    assert np.array_equal(
        [
            row.features
            for row in layout.with_vector(frame).orderBy("order_id").collect()
        ],
        expected,
    )
    by_list, by_join = (
        encoder.with_point(frame).select("order_id", "point")
        for encoder in (layout, LevelTable.fit(frame))
    )
    assert_same_rows(by_join.collect(), by_list.collect())
    weights = np.arange(len(layout.names)) + 1.0
    scores = (
        layout.with_linear_score(layout.with_point(frame), "score", [-2, *weights])
        .orderBy("order_id")
        .collect()
    )
    assert [row.score for row in scores] == approx(list(expected @ weights - 2))


def test_encodes_high_cardinality_categoricals(spark, frame):
    categories_df = spark.range(100_100).selectExpr(
        "format_string('%06d', id) AS product_category_name"
    )
    df = with_scalars(categories_df, frame.drop("product_category_name").limit(1))
    last_row = (
        LevelTable.fit(df)
        .with_indicators(df)
        .where("product_category_name = '100099'")
        .first()
    )
    assert last_row[-3:] == (100_104, [100_103], ["product_category_name_100099"])


def test_comparisons_grow_subquadratically_when_categoricals_dominate(
    spark, monkeypatch
):
    pair_counts = []
    original_share_out = neighbours._share_out

    def count_pairs(visits, members):
        searches = visits.select("cell").union(members.select("cell"))
        pair_counts.append(
            searches.join(members.groupBy("cell").count(), "cell")
            .groupBy()
            .sum("count")
            .first()[0]
        )
        return original_share_out(visits, members)

    monkeypatch.setattr(neighbours, "_share_out", count_pairs)
    code_exprs = ", ".join(
        f"pmod(xxhash64(id, {axis}), {levels})"
        for axis, levels in enumerate([5, 70, 27, 27])
    )
    point_expr = f"array(pmod(hash(id), 100) / 1e4, {code_exprs}) AS point"
    for row_count in (10_000, 40_000):
        items_df = spark.range(row_count).selectExpr(
            "string(id) AS order_id", "1L AS order_item_id", point_expr
        )
        neighbours.find_nearest_neighbours(
            items_df, FeatureLayout(["price"], dict.fromkeys("abcd", [])), capacity=256
        )
    assert pair_counts[1] < 7 * pair_counts[0] and pair_counts[1] < 0.25 * 40_000**2


def test_multi_cell_search_matches_brute_force(frame, monkeypatch):
    monkeypatch.setattr(neighbours, "_PROBES_PER_TASK", 30)
    layout = FeatureLayout.fit(frame)
    expected = [
        (order_id, 1, rank, neighbour_id, 1, distance)
        for order_id, distances in compute_pairwise_distances(
            one_hot_encode(frame)
        ).iterrows()
        for rank, (neighbour_id, distance) in enumerate(
            distances.sort_values(kind="stable")[:5].items(), 1
        )
    ]
    assert_same_rows(
        neighbours.find_nearest_neighbours(
            layout.with_point(frame), layout, capacity=16
        ).collect(),
        expected,
    )


def test_approximate_search_has_high_recall(frame):
    layout = FeatureLayout.fit(frame)
    distances = compute_pairwise_distances(one_hot_encode(frame))
    points_df = layout.with_point(frame)
    actual = neighbours.find_nearest_neighbours(
        points_df, layout, certainty=0.9, capacity=128
    ).collect()
    assert (
        len({(row.order_id, row.neighbour_order_id) for row in actual})
        == len(actual)
        == 5 * len(distances)
    )
    assert [row.gap for row in actual] == approx(
        [distances.at[row.order_id, row.neighbour_order_id] for row in actual]
    )
    fifth_nearest_distance = distances.apply(
        lambda column: column.nsmallest(5).iloc[-1]
    )
    assert (
        np.mean([row.gap <= fifth_nearest_distance[row.order_id] for row in actual])
        > 0.95
    )


def test_smote_interpolates_between_minority_neighbours(frame):
    layout = FeatureLayout.fit(frame)
    vectors = one_hot_encode(frame)
    balanced_df = smote.smote_balance(frame, layout)
    rows = smote.with_interpolated_vector(
        smote.with_interpolated_numerics(balanced_df, layout), layout
    ).collect()
    distances = compute_pairwise_distances(
        vectors.loc[sorted({row.order_id for row in rows if row[LABEL]})]
    )
    assert (
        sum(row[LABEL] for row in rows) * 2
        == len(rows)
        == len({(row.order_id, row.copy_no) for row in rows})
    )
    assert sum(row.copy_no == 0 for row in rows) == len(vectors)
    for row in rows:
        expected = vectors.loc[row.order_id]
        if row.copy_no:
            assert (
                distances.at[row.order_id, row.neighbour_order_id]
                <= distances[row.order_id].nsmallest(5).iloc[-1]
            )
            expected = expected + row.blend * (
                vectors.loc[row.neighbour_order_id] - expected
            )
        assert list(row.features) == approx(list(expected))
        assert [row[name] for name in NUMERIC_FEATURES] == list(row.features)[:5]
    assert np.quantile(
        [row.blend for row in rows if row.copy_no], [0.1, 0.5, 0.9]
    ) == approx([0.1, 0.5, 0.9], abs=0.1)
    assert_same_rows(
        smote.smote_balance(frame.repartition(5), layout).collect(),
        balanced_df.collect(),
        tolerance=0,
    )


@pytest.mark.parametrize(
    "classes, balanced", [((2, 2500), (2500, 2500)), ((4, 1), (4, 1)), ((3, 3), (3, 3))]
)
def test_smote_oversamples_either_class_with_at_least_two_rows(
    spark, classes, balanced
):
    items = (
        {LABEL: label, "price": float(n)}
        for label in (0, 1)
        for n in range(classes[label])
    )
    df = build_model_frame(facts(spark, *items))
    result_df = smote.smote_balance(df, FeatureLayout.fit(df))
    assert count_by_class(result_df.dropDuplicates(["order_id", "copy_no"])) == balanced


def test_neighbours_resolved_within_own_cell_are_not_shuffled(spark):
    items_df = spark.range(3000).selectExpr(
        "'a' AS order_id", "id AS order_item_id", "array(double(id)) AS point"
    )
    neighbours_df = neighbours.find_nearest_neighbours(
        items_df, FeatureLayout(["price"], {})
    )
    assert sum(collect_plan_metrics(neighbours_df, "shuffleRecordsWritten")) < 3 * 3000
    assert len(neighbours_df.collect()) == 5 * 3000
    assert (
        max(row.gap for row in neighbours_df.collect() if 3 <= row.order_item_id < 2997)
        == 3
    )


def test_cell_search_is_exact_and_prunes_most_pairs(monkeypatch):
    points = (
        np.random.default_rng(4).integers(0, [300, 100, 3], (3000, 3)).astype(float)
    )
    cell = pa.table(
        dict(order_id=["o"] * 3000, order_item_id=range(3000), point=points.tolist())
    )
    pair_counts = []
    compute_squared_distances = cell_search._squared_gaps

    def count_and_compare(probes, members, numeric_axes):
        pair_counts.append(probes.shape[1] * members.shape[1])
        return compute_squared_distances(probes, members, numeric_axes)

    monkeypatch.setattr(cell_search, "_squared_gaps", count_and_compare)
    actual = cell_search.find_nearest_members(cell, cell, 2, 6)["found"].to_pylist()
    expected = compute_squared_distances(points.T, points.T, 2).argsort(kind="stable")[
        :, :6
    ]
    assert [
        [member["neighbour_item_id"] for member in members] for members in actual
    ] == expected.tolist()
    assert sum(pair_counts) < 3000**2 / 4


def test_smote_generates_rows_without_rescanning_majority_class(frame):
    train_df = materialize(frame, "train")
    synthetic_df = smote.smote_balance(train_df, FeatureLayout.fit(train_df)).where(
        "copy_no > 0"
    )
    assert synthetic_df.inputFiles() and set(synthetic_df.inputFiles()).isdisjoint(
        train_df.inputFiles()
    )


def test_smote_generates_rows_after_last_shuffle(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        }
    )
    df = spark.range(20_000).selectExpr(
        "string(id) AS order_id",
        "1L AS order_item_id",
        "double(id) AS price",
        f"int(id < 100) AS {LABEL}",
    )
    balanced_df = smote.smote_balance(df, FeatureLayout(["price"], {}))
    assert sum(collect_plan_metrics(balanced_df, "shuffleRecordsWritten")) < 5_000
    assert count_by_class(balanced_df) == (19_900, 19_900)


def test_training_rows_are_stored_without_arrays_and_read_back_unchanged(spark, frame):
    layout = FeatureLayout.fit(frame)
    balanced_df = smote.smote_balance(frame, layout)
    stored_df = smote.store_for_training(balanced_df, layout)
    assert not any(
        dtype.startswith("array")
        for _, dtype in spark.read.parquet(*stored_df.inputFiles()).dtypes
    )
    assert_same_rows(
        stored_df.collect(),
        balanced_df.select(*stored_df.columns).collect(),
        tolerance=0,
    )
