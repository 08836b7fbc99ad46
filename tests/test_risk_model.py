"""Test risk model training, scoring and evaluation on synthetic items with a known signal."""

from collections import defaultdict
from datetime import datetime
from threading import Barrier

import numpy as np
import pytest
from pyspark import RDD
from pyspark.errors import PythonException
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql.functions import expr, lit
from pytest import approx

from lanecost.errors import MissingInputError, UnusableDataError
from lanecost.jobs import training
from lanecost.operators import linear
from lanecost.operators.risk import (
    boosting,
    drift,
    logistic,
    metrics,
    requests,
    scoring,
)
from lanecost.operators.risk.features import LABEL, FeatureLayout, build_model_frame
from lanecost.operators.risk.model import BoostingSettings, RiskModel
from lanecost.operators.risk.smote import smote_balance, with_interpolated_vector
from lanecost.sources.outputs import Output
from lanecost.sources.scratch import materialize
from lanecost.sources.tables import create_small_dataframe
from lanecost.sources.workspace import FACTS, RISK_MODEL, Workspace
from lanecost.streaming.feeds import FileStreamSource
from lanecost.streaming.requests import LIVE_SCORES, stream_scores
from tests.builders import BEFORE, facts, table, values
from tests.compare import assert_same_rows

SMALL_MODEL_SETTINGS = BoostingSettings(trees=4, max_depth=3)
SCORED_SCHEMA = f"{LABEL} int, probability double"


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic facts whose problem rate increases with distance and is much higher in state CC."""
    rng = np.random.default_rng(11)
    rows = []
    for n in range(1500):
        distance_km = rng.uniform(1, 3000)
        state = str(rng.choice(["AA", "BB", "CC"]))
        is_problem = rng.random() < 0.02 + distance_km / 15_000 + 0.5 * (state == "CC")
        item = dict(
            distance_km=distance_km,
            customer_state=state,
            price=rng.uniform(5, 300),
            order_id=f"o{n // 2}",
        )
        purchase_ts = datetime(2018, 1 + n % 5, 1)
        rows.append(
            dict(
                item,
                order_item_id=n % 2,
                purchase_ts=purchase_ts,
                is_problem_order=int(is_problem),
            )
        )
    return materialize(facts(spark, *rows), "planted")


@pytest.fixture(scope="module")
def trained(spark, planted, tmp_path_factory):
    workspace = Workspace(spark, tmp_path_factory.mktemp("trained"))
    workspace.table(FACTS).replace(planted)
    return workspace, training.train_risk_model(workspace, SMALL_MODEL_SETTINGS).first()


@pytest.fixture(scope="module")
def model(trained):
    return training.load_risk_model(trained[0])


@pytest.fixture
def sent(spark):
    rows = [
        dict(request_id=1, distance_km=2900.0, price=80.0, customer_state="CC"),
        dict(request_id=1, distance_km=2900.0, price=80.0, customer_state="CC"),
        dict(request_id=2, customer_state="AA"),
        dict(request_id=3, customer_state="never seen"),
        dict(request_id=4, price=10_000.01),
    ]
    return [
        table(spark, "score_requests", dict(row, requested_at=BEFORE)) for row in rows
    ]


def test_auc_gives_ties_half_credit_and_requires_both_classes(spark):
    scored_df = create_small_dataframe(
        spark, [(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], SCORED_SCHEMA
    )
    assert metrics.roc_auc(scored_df).first() == (2, 2, 0.875)
    assert metrics.roc_auc(scored_df.where(f"{LABEL} = 1")).first() == (2, 0, None)
    assert metrics.roc_auc(scored_df.limit(0)).first() == (0, 0, None)


def test_risk_tier_lower_bounds_are_exclusive(spark):
    scored_df = create_small_dataframe(
        spark,
        [(0, value) for value in (0.07, 0.15, 0.151, 0.5, 0.51, None)],
        SCORED_SCHEMA,
    )
    decisions_df = scoring.with_decisions(scored_df)
    assert values(decisions_df, "risk_tier") == [
        "LOW",
        "MEDIUM",
        "HIGH",
        "HIGH",
        "HIGH",
        None,
    ]
    assert values(decisions_df, "predicted") == [0, 0, 0, 0, 1, None]


def test_reports_handle_unpredicted_classes_and_empty_tiers(spark):
    scored_df = create_small_dataframe(
        spark, [(0, 0.01), (0, 0.02), (0, 0.2), (1, 0.3)], SCORED_SCHEMA
    )
    assert_same_rows(
        metrics.classification_report(scored_df, [50]).collect(),
        [
            (50, "0", 0.75, 1.0, 6 / 7, 3, 0.75),
            (50, "1", 0.0, 0.0, 0.0, 1, 0.75),
            (50, "macro", 0.375, 0.5, 3 / 7, 4, 0.75),
            (50, "weighted", 0.5625, 0.75, 9 / 14, 4, 0.75),
        ],
    )
    assert_same_rows(
        metrics.summarize_risk_tiers(scored_df).collect(),
        [
            ("LOW", 2, 0, 0.015, 0.0, 0.0),
            ("MEDIUM", 0, 0, None, None, 0.0),
            ("HIGH", 2, 1, 0.25, 0.5, 1.0),
        ],
    )


def test_training_learns_signal_and_reloaded_model_reproduces_metrics(trained, model):
    workspace, summary = trained
    scored_df = materialize(training.score_history(workspace), "scored")
    holdout_df = scoring.with_decisions(scored_df.where("split = 'test'"))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol=LABEL, numBins=0
    )
    assert (
        summary.model_rows,
        summary.test_rows,
        summary.train_rows,
        summary.trees,
    ) == (1500, 300, 1200, 4)
    assert (
        summary.balanced_rows
        == 2 * scored_df.where(f"split = 'train' AND {LABEL} = 0").count()
    )
    assert 0.75 < summary.auc == model.auc == approx(evaluator.evaluate(holdout_df))
    assert summary.accuracy == approx(
        values(holdout_df, f"avg(int(predicted = {LABEL}))")[0]
    )


def test_feature_importance_is_mean_gain_per_split(trained, model):
    ranked = sorted(trained[0].read(training.FEATURE_IMPORTANCE).collect())
    assert ranked[0].feature == "customer_state_CC"
    assert [row.gain for row in ranked] == sorted(
        (row.gain for row in ranked), reverse=True
    )
    assert (
        sum(row.split_count for row in ranked)
        == (model.trees.totalNumNodes - SMALL_MODEL_SETTINGS.trees) / 2
    )

    gains, nodes = defaultdict(list), [
        tree._java_obj.rootNode() for tree in model.trees.trees
    ]
    for node in (node for node in nodes if node.numDescendants()):
        gains[model.layout.names[node.split().featureIndex()]].append(
            node.gain() * node.impurityStats().rawCount()
        )
        nodes += node.leftChild(), node.rightChild()
    assert {row.feature: row.gain for row in ranked} == approx(
        {name: np.mean(split_gains) for name, split_gains in gains.items()}
    )


def test_trees_are_independent_of_partitioning_and_later_boosting_rounds(planted):
    features_df = build_model_frame(planted)
    layout = FeatureLayout.fit(features_df)
    balanced_df = materialize(smote_balance(features_df, layout), "balanced")
    truncated_model = RiskModel.fit(
        balanced_df, layout, SMALL_MODEL_SETTINGS
    ).first_trees(2)
    two_tree_model = RiskModel.fit(
        balanced_df.repartition(5), layout, BoostingSettings(trees=2, max_depth=3)
    )
    assert values(truncated_model.score(features_df), "probability") == values(
        two_tree_model.score(features_df), "probability"
    )

    sampled_model = RiskModel.fit(
        balanced_df,
        layout,
        BoostingSettings(trees=1, max_depth=1, tasks=2, max_rows=500),
    )
    row_counts = [
        fitted.trees.trees[0]._java_obj.rootNode().impurityStats().rawCount()
        for fitted in (two_tree_model, sampled_model)
    ]
    assert row_counts == [balanced_df.count(), approx(500, rel=0.15)]


def test_trees_match_mllib_without_one_hot_expansion(planted, monkeypatch):
    features_df = build_model_frame(planted)
    layout = FeatureLayout.fit(features_df)
    balanced_df = materialize(smote_balance(features_df, layout), "balanced")
    vectors_df = with_interpolated_vector(balanced_df, layout)
    mllib_gbt = GBTClassifier(labelCol=LABEL, maxIter=23, maxDepth=3).fit(vectors_df)
    monkeypatch.delattr(FeatureLayout, "widen")
    custom_gbt = RiskModel.fit(
        balanced_df, layout, BoostingSettings(trees=23, max_depth=3, tasks=3)
    ).trees
    actual, expected = (
        [row.probability[1] for row in gbt.transform(vectors_df).collect()]
        for gbt in (custom_gbt, mllib_gbt)
    )
    assert actual == approx(expected, abs=1e-6)
    gains = (
        [tree._java_obj.rootNode().gain() for tree in gbt.trees]
        for gbt in (custom_gbt, mllib_gbt)
    )
    assert next(gains) == approx(next(gains), abs=1e-6)


def test_scores_match_mllib_without_one_hot_expansion(planted, model, monkeypatch):
    features_df = build_model_frame(planted)
    non_finite_distance = expr(
        "array(double('Infinity'), double('NaN'), double('-Infinity'))[order_month % 3]"
    )
    input_df = features_df.union(
        features_df.withColumns(
            {"distance_km": non_finite_distance, "customer_state": lit("never seen")}
        )
    )
    vectors_df = model.layout.with_vector(input_df)
    monkeypatch.delattr(FeatureLayout, "widen")
    for risk_model in (model, model.first_trees(1)):
        expected = [
            row.probability[1]
            for row in risk_model.trees.transform(vectors_df).collect()
        ]
        assert values(risk_model.score(input_df), "probability") == approx(
            expected, abs=1e-12
        )
    with pytest.raises(PythonException, match="lacks a numeric feature"):
        model.score(features_df.withColumn("price", lit(None))).collect()


def test_training_uses_all_rows_of_large_dataset(spark):
    balanced_df = spark.range(2_200_000).selectExpr(
        *(
            "string(id) AS order_id",
            "1L AS order_item_id",
            "0 AS copy_no",
            f"int(id % 10 > 6) AS {LABEL}",
        ),
        *(
            "array(double(id % 10)) AS point",
            "cast(NULL AS array<double>) AS neighbour_point",
            "double(NULL) AS blend",
        ),
    )
    fitted = RiskModel.fit(
        balanced_df,
        FeatureLayout(["price"], {}),
        BoostingSettings(trees=1, max_depth=2),
    )
    root = fitted.trees.trees[0]._java_obj.rootNode()
    assert (
        root.impurityStats().rawCount(),
        root.split().threshold(),
        root.numDescendants(),
    ) == (2_200_000, 6.5, 2)


def test_jobs_raise_descriptive_errors_for_missing_or_unusable_input(
    spark, planted, tmp_path
):
    workspace = Workspace(spark, tmp_path)
    with pytest.raises(MissingInputError, match="processed_orders"):
        training.train_risk_model(workspace)
    workspace.table(FACTS).replace(planted.where(f"{LABEL} = 0"))
    with pytest.raises(UnusableDataError, match="both classes"):
        training.train_risk_model(workspace)
    with pytest.raises(MissingInputError, match="risk_model"):
        training.load_risk_model(workspace)


def test_requests_are_deduplicated_and_explained_by_feature_ablation(model, sent):
    validated_df = requests.validate_requests(
        sent[0].union(sent[1]).union(sent[2]).union(sent[3]).union(sent[4])
    )
    high_risk, baseline, unseen, rejected = sorted(
        requests.score_requests(validated_df, model.score).collect()
    )
    assert high_risk.probability > baseline.probability and baseline[1:] == unseen[1:]
    assert rejected == (4, "rejected", None, None, None, None)

    high_risk_df = validated_df.where("request_id = 1")
    factors = scoring.rank_factors(
        scoring.with_factors(high_risk_df, model.score), ["request_id"]
    ).collect()
    assert factors == sorted(
        factors, key=lambda factor: (-abs(factor.change), factor.feature)
    )
    assert [factor.feature for factor in factors[:3]] == high_risk.top_factors
    for factor in factors:
        ablated_df = high_risk_df.drop(factor.feature).selectExpr(
            "*", f"{factor.baseline} AS {factor.feature}"
        )
        assert (
            factor.change
            == high_risk.probability - model.score(ablated_df).first().probability
        )
        assert factor.direction == ("increased" if factor.change > 0 else "decreased")


def test_streaming_scores_match_batch_scores_without_duplicates(
    trained, model, sent, tmp_path
):
    workspace = trained[0]
    input_dir = f"{tmp_path}/inbox"
    for batch_df in (sent[0].union(sent[4]), sent[1].union(sent[2])):
        batch_df.write.mode("append").parquet(input_dir)
        stream_scores(
            workspace, FileStreamSource(input_dir, state_partitions=2), model
        ).awaitTermination()
    columns = ["request_id", "status", "probability", "risk_tier"]
    expected_df = requests.score_requests(
        requests.validate_requests(workspace.spark.read.parquet(input_dir)), model.score
    )
    assert_same_rows(
        workspace.read(LIVE_SCORES).select(*columns).collect(),
        expected_df.select(*columns).collect(),
    )


def test_worklist_selects_riskiest_item_with_ties_broken_by_item_id(spark):
    items = [("a", 3, 1.0, 0.2), ("a", 2, 2.0, 0.2), ("a", 1, 4.0, 0.1)]
    schema = "order_id string, order_item_id bigint, freight_value double, probability double"
    scored_df = create_small_dataframe(spark, items, schema)
    assert scoring.build_order_worklist(scored_df).collect() == [
        ("a", 3, 7.0, 0.2, 2, "HIGH")
    ]


def test_calibration_matches_isotonic_regression_on_holdout_set(trained):
    pdf = training.calibrate_risk_model(trained[0]).toPandas()
    label_stats = (
        pdf[pdf.split == "test"].groupby("probability")[LABEL].agg(["sum", "count"])
    )
    cum_positives, cum_counts = (
        np.concatenate([[0], label_stats[name].cumsum()]) for name in ("sum", "count")
    )
    isotonic_fit = [
        max(
            (
                (cum_positives[n + 1 :] - cum_positives[start])
                / (cum_counts[n + 1 :] - cum_counts[start])
            ).min()
            for start in range(n + 1)
        )
        for n in range(len(label_stats))
    ]
    assert list(pdf.calibrated) == approx(
        np.interp(pdf.probability, label_stats.index, isotonic_fit)
    )
    model_path = (
        Output(trained[0].spark, f"{trained[0].path(RISK_MODEL)}/calibration")
        .current()
        .path
    )
    assert IsotonicRegressionModel.load(model_path).predict(
        float(pdf.probability[0])
    ) == approx(pdf.calibrated[0])


def test_drift_computes_smoothed_psi_over_deciles_and_categories(spark):
    def expected_psi(reference_counts, request_counts):
        m, r = (
            (np.array(counts) + 0.5) / (sum(counts) + 0.5 * len(counts))
            for counts in (reference_counts, request_counts)
        )
        return approx(sum((r - m) * np.log(r / m)))

    prices = [10.0] * 6 + [20.0, 30.0, 40.0, 50.0, 60.0]
    features_df = build_model_frame(
        facts(
            spark,
            *({"price": p, "customer_state": "AA" if p < 50 else "BB"} for p in prices),
        )
    )
    request_rows = [(10.0, "AA"), (20.5, "aa"), (30.0, None), (999.0, "BB")]
    requests_df = table(
        spark,
        "score_requests",
        *(dict(request_id=int(p), price=p, customer_state=s) for p, s in request_rows),
    )
    requests_df = requests.validate_requests(requests_df)
    drift_by_feature = {
        row.feature: row[1:]
        for row in drift.compute_population_stability(
            features_df, requests_df
        ).collect()
    }
    assert len(drift_by_feature) == 9
    assert drift_by_feature["price"] == (
        6,
        11,
        4,
        expected_psi([6, 1, 1, 1, 1, 1], [1, 0, 2, 0, 0, 1]),
    )
    assert drift_by_feature["customer_state"] == (
        3,
        11,
        4,
        expected_psi([9, 2, 0], [1, 1, 2]),
    )
    assert drift_by_feature["distance_km"] == (2, 11, 4, expected_psi([11, 0], [0, 4]))
    no_reference_drift_df = drift.compute_population_stability(
        features_df.limit(0), requests_df
    )
    assert [row[1:] for row in no_reference_drift_df.collect()] == [(1, 0, 4, None)] * 9


def test_linear_model_converges_with_high_cardinality_feature(spark):
    df = spark.range(15_000).selectExpr(
        "id % 7 / 7 AS x", "string(id % 5000) AS kind", "3 * x + id % 4 AS label"
    )
    layout = FeatureLayout.fit(df, ["x"], ["kind"])
    weights = linear.fit_linear(
        df, layout, linear.SQUARED_LOSS, penalty=1e-6, intercept=0
    )
    scored_pdf = layout.with_linear_score(
        layout.with_point(df), "score", weights
    ).toPandas()
    errors = (scored_pdf.score - scored_pdf.label) / len(scored_pdf)
    assert [errors.sum(), errors @ scored_pdf.x] == approx(
        [0, -2e-6 * weights[1]], abs=1e-10
    )
    assert list(errors.groupby(scored_pdf.kind).sum())[1:] == approx(
        -2e-6 * weights[2:], abs=1e-10
    )


def test_logistic_model_minimizes_regularized_loss(planted):
    features_df = build_model_frame(planted)
    pdf = features_df.toPandas()
    numeric_pdf = pdf[
        ["distance_km", "price", "freight_value", "payment_installments", "order_month"]
    ]
    scaled_pdf = ((numeric_pdf - numeric_pdf.mean()) / numeric_pdf.std(ddof=0)).fillna(
        0
    )
    x = np.column_stack(
        [
            np.ones(len(pdf)),
            scaled_pdf,
            pdf.customer_state == "BB",
            pdf.customer_state == "CC",
        ]
    )
    ridge = np.diag([0] + [0.01] * 7)
    weights = np.zeros(8)
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - pdf[LABEL]) / len(x) + ridge @ weights
        weights -= np.linalg.solve((x.T * p * (1 - p)) @ x / len(x) + ridge, gradient)
    coefficients = sorted(logistic.compute_logistic_coefficients(features_df).collect())
    assert [row.coefficient for row in coefficients] == approx(weights, abs=1e-4)
    assert (coefficients[0][:2], coefficients[-1][:2]) == (
        (-1, "intercept"),
        (6, "customer_state_CC"),
    )
    assert (
        logistic.compute_logistic_coefficients(
            features_df.where(f"{LABEL} = 1")
        ).collect()
        == []
    )


def make_priced_rows(spark):
    return spark.range(700).selectExpr(
        *(
            "string(id) AS order_id",
            "1L AS order_item_id",
            "0 AS copy_no",
            f"int(id % 10 > id % 7) AS {LABEL}",
        ),
        *(
            "array(double(id % 10)) AS point",
            "cast(NULL AS array<double>) AS neighbour_point",
            "double(NULL) AS blend",
        ),
    )


def test_cached_blocks_are_deserialized_and_can_spill_to_disk(spark, monkeypatch):
    storage_levels, original_grow = [], boosting._grow

    def spy_grow(blocks, *args):
        storage_levels.append(blocks.getStorageLevel())
        return original_grow(blocks, *args)

    monkeypatch.setattr(boosting, "_grow", spy_grow)
    RiskModel.fit(
        make_priced_rows(spark),
        FeatureLayout(["price"], {}),
        BoostingSettings(trees=1, max_depth=1),
    )
    assert [(level.deserialized, level.useDisk) for level in storage_levels] == [
        (True, True)
    ]


def test_stratified_split_and_feature_layout_fit_run_concurrently(trained, monkeypatch):
    barrier = Barrier(2, timeout=20)

    def wait_and_interrupt(*_, **__):
        barrier.wait()
        raise InterruptedError

    monkeypatch.setattr(training, "stratified_split", wait_and_interrupt)
    monkeypatch.setattr(FeatureLayout, "fit", wait_and_interrupt)
    with pytest.raises(InterruptedError):
        training.train_risk_model(trained[0], SMALL_MODEL_SETTINGS)


def test_long_fit_does_not_reapply_early_trees(spark, monkeypatch):
    def fit():
        return RiskModel.fit(
            make_priced_rows(spark),
            FeatureLayout(["price"], {}),
            BoostingSettings(trees=9, max_depth=1),
        )

    def spy_for_tasks(tree):
        weights.append(tree.weight)
        return original_for_tasks(tree)

    expected = fit()
    weights = []
    original_for_tasks = boosting._Tree.for_tasks
    monkeypatch.setattr(boosting, "_TREES_PER_LINEAGE", 4)
    monkeypatch.setattr(boosting._Tree, "for_tasks", spy_for_tasks)
    assert fit().nodes == expected.nodes
    # Only the first tree has weight 1. It is sent to the executors once while pending and once more for caching.
    assert weights.count(1.0) == 2


def test_training_materializes_only_columns_required_by_boosting(trained, monkeypatch):
    def interrupt_fit(balanced_df, *_):
        raise InterruptedError(set(balanced_df.columns))

    monkeypatch.setattr(RiskModel, "fit", interrupt_fit)
    with pytest.raises(InterruptedError) as exc_info:
        training.train_risk_model(trained[0], SMALL_MODEL_SETTINGS)
    assert exc_info.value.args[0] == {
        *boosting.ROW_KEY,
        LABEL,
        "point",
        "neighbour_point",
        "blend",
    }


def test_speculative_root_splits_reduce_passes_without_changing_trees(
    spark, monkeypatch
):
    df = spark.range(3000).selectExpr(
        *("string(id) AS order_id", "1L AS order_item_id", "0 AS copy_no"),
        f"int(id % 2 + id div 2 % 2 + id div 4 % 2 > id % 5 - 1) AS {LABEL}",
        "cast(array(id % 2, id div 2 % 2, id div 4 % 2) AS array<double>) AS point",
        *("cast(NULL AS array<double>) AS neighbour_point", "double(NULL) AS blend"),
    )
    collect_calls, original_collect = [], RDD.collect
    monkeypatch.setattr(
        RDD, "collect", lambda rdd: collect_calls.append(rdd) or original_collect(rdd)
    )

    def fit_and_count_passes():
        collect_calls.clear()
        fitted = RiskModel.fit(
            df,
            FeatureLayout(["a", "b", "c"], {}),
            BoostingSettings(trees=10, max_depth=2),
        )
        return fitted.nodes, len(collect_calls)

    nodes, passes_with_speculation = fit_and_count_passes()
    assert passes_with_speculation <= 17
    monkeypatch.setattr(boosting, "_ROOT_GUESSES", 0)
    assert fit_and_count_passes() == (nodes, 20)
