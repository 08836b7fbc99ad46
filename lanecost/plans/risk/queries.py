"""Queries that predict and explain late or cancelled orders."""

from pyspark.sql import DataFrame, SparkSession

from lanecost.jobs import training
from lanecost.operators.partitioning import repartition_for_compute
from lanecost.operators.risk import (
    features,
    logistic,
    model,
    neighbours,
    requests,
    scoring,
    smote,
    split,
)
from lanecost.operators.risk.drift import compute_population_stability
from lanecost.operators.risk.features import (
    FRAME_INPUTS,
    LABEL,
    NUMERIC_FEATURES,
    LevelTable,
)
from lanecost.plans.workspaces import fact_columns, open_workspace
from lanecost.sources.schemas import ITEM_KEY
from lanecost.sources.workspace import RISK_MODEL, Workspace


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine features known at purchase time and the problem label for each usable item."""
    return features.build_model_frame(fact_columns(spark, data_dir, *FRAME_INPUTS))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count problem and non-problem rows to show the class imbalance that oversampling must correct."""
    return features.compute_class_distribution(model_frame(spark, data_dir))


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted levels of the four categorical features, with each level's row count and problem rate."""
    return features.build_category_vocabulary(model_frame(spark, data_dir))


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the model frame as numeric features and named one-hot indicators."""
    model_df = _load_reusable_model_frame(spark, data_dir)
    return features.one_hot_features(model_df, LevelTable.fit(model_df))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the model frame 80/20 with exact sizes, stratified by label."""
    return split.stratified_split(_load_reusable_model_frame(spark, data_dir)).select(
        *ITEM_KEY, LABEL, "split"
    )


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact five nearest neighbours of each problem item within its class."""
    return neighbours.find_nearest_neighbours(*_load_problem_points(spark, data_dir))


def approx_minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours of each problem item within its class, with at least 90% recall."""
    return neighbours.find_approximate_neighbours(
        *_load_problem_points(spark, data_dir)
    )


def smote_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the training set with SMOTE, interpolating synthetic minority rows between neighbours."""
    model_df = _load_reusable_model_frame(spark, data_dir)
    level_table = LevelTable.fit(model_df)
    balanced_df = smote.smote_balance(
        split.stratified_split(model_df).filter("split = 'train'"), level_table
    )
    return smote.with_interpolated_numerics(balanced_df, level_table).select(
        *ITEM_KEY,
        "copy_no",
        *neighbours.NEIGHBOUR_KEY,
        "blend",
        *NUMERIC_FEATURES,
        LABEL,
    )


def train_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the classifier that predicts late or cancelled orders."""
    return training.train_risk_model(open_workspace(spark, data_dir))


def holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's precision, recall, F1 and accuracy on the holdout set."""
    return open_workspace(spark, data_dir).read(training.HOLDOUT_REPORT)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's ten most important features."""
    return model.feature_importance(
        spark, open_workspace(spark, data_dir).path(RISK_MODEL)
    )


def item_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every historical item with the saved model and flag the holdout rows."""
    return scoring.with_decisions(
        training.score_history(open_workspace(spark, data_dir))
    )


def risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's scores alongside probabilities calibrated to observed problem rates."""
    return training.calibrate_risk_model(open_workspace(spark, data_dir))


def open_order_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a worklist of undelivered orders with their predicted risk."""
    workspace = open_workspace(spark, data_dir)
    open_items = features.build_model_frame(workspace.facts().filter(scoring.IS_OPEN))
    return scoring.build_order_worklist(
        training.load_risk_model(workspace).score(open_items)
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate scoring requests and apply the feature encoding used in training."""
    return requests.encode_request_features(
        _load_validated_requests(spark, data_dir),
        LevelTable.fit(model_frame(spark, data_dir)),
    )


def unseen_request_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categorical levels in the requests that are absent from the model frame."""
    known_levels = features.unpivot_feature_levels(
        model_frame(spark, data_dir)
    ).distinct()
    return requests.find_unseen_levels(
        _load_validated_requests(spark, data_dir), known_levels
    )


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the model frame and accepted requests, to indicate when to retrain."""
    return compute_population_stability(
        _load_reusable_model_frame(spark, data_dir),
        _load_validated_requests(spark, data_dir).filter(requests.IS_ACCEPTED),
    )


def score_order_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score planned shipments with the saved model, adding a risk tier and the top risk factors."""
    risk_model = training.load_risk_model(open_workspace(spark, data_dir))
    return requests.score_requests(
        _load_repartitioned_requests(spark, data_dir), risk_model.score
    )


def risk_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each accepted request's risk by resetting one feature at a time to a baseline."""
    risk_model = training.load_risk_model(open_workspace(spark, data_dir))
    accepted_df = _load_repartitioned_requests(spark, data_dir).filter(
        requests.IS_ACCEPTED
    )
    return scoring.rank_factors(
        scoring.with_factors(accepted_df, risk_model.score), ["request_id"]
    )


def logistic_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and odds ratios of a logistic regression risk model."""
    return logistic.compute_logistic_coefficients(
        _load_reusable_model_frame(spark, data_dir)
    )


def _load_reusable_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_model_frame(
        fact_columns(spark, data_dir, *FRAME_INPUTS, reread=True)
    )


def _load_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.validate_requests(Workspace(spark, data_dir).read("score_requests"))


def _load_repartitioned_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_compute(
        _load_validated_requests(spark, data_dir), "request_id"
    )


def _load_problem_points(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, LevelTable]:
    model_df = _load_reusable_model_frame(spark, data_dir)
    level_table = LevelTable.fit(model_df)
    return level_table.with_point(model_df.filter(f"{LABEL} = 1")), level_table
