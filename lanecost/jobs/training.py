"""Train, evaluate and package the risk model, and use it to score the stored facts."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame

from lanecost.concurrency import run_concurrently
from lanecost.errors import UnusableDataError
from lanecost.operators.risk.calibration import fit_calibration
from lanecost.operators.risk.features import (
    LABEL,
    FeatureLayout,
    count_by_class,
    build_model_frame,
)
from lanecost.operators.risk.metrics import classification_report, roc_auc
from lanecost.operators.risk.model import (
    BoostingSettings,
    RiskModel,
    feature_importance,
)
from lanecost.operators.risk.scoring import CLASS_PCT
from lanecost.operators.risk.smote import smote_balance, store_for_training
from lanecost.operators.risk.split import stratified_split
from lanecost.sources.outputs import Output, Version
from lanecost.sources.schemas import ITEM_KEY
from lanecost.sources.scratch import materialize
from lanecost.sources.tables import create_small_dataframe
from lanecost.sources.workspace import RISK_MODEL, Workspace

log = logging.getLogger(__name__)

HOLDOUT_REPORT = "holdout_report"
FEATURE_IMPORTANCE = "feature_importance"

_SUMMARY_SCHEMA = (
    "model_rows bigint, problem_share double, test_rows bigint, train_rows bigint, balanced_rows bigint, "
    "feature_count int, trees int, auc double, accuracy double"
)


def train_risk_model(
    workspace: Workspace, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Train the model and save its package, holdout report and top features. Return a one-row summary."""
    dataset = build_model_frame(workspace.facts())
    split, layout = run_concurrently(
        workspace.spark,
        lambda: stratified_split(dataset, seed=settings.seed),
        lambda: FeatureLayout.fit(dataset),
    )
    train = split.filter("split = 'train'")
    train_counts = count_by_class(train)
    if not all(train_counts):
        raise UnusableDataError(
            "Training needs both classes, but has {:,} sound and {:,} problem items.".format(
                *train_counts
            )
        )

    balanced = store_for_training(
        smote_balance(train, layout, seed=settings.seed), layout
    )
    balanced_counts = count_by_class(balanced)
    log.info(
        "Training rows by class: %s before balancing, %s after.",
        train_counts,
        balanced_counts,
    )
    model = RiskModel.fit(balanced, layout, settings)

    holdout_scores = materialize(
        model.score(split.filter("split = 'test'")).select(LABEL, "probability"),
        "held-out",
    )
    positives, negatives, auc = roc_auc(holdout_scores).first()
    model_version = _publish(workspace, replace(model, auc=auc), split)
    run_concurrently(
        workspace.spark,
        lambda: workspace.table(HOLDOUT_REPORT).replace(
            classification_report(holdout_scores, [CLASS_PCT])
        ),
        lambda: workspace.table(FEATURE_IMPORTANCE).replace(
            feature_importance(workspace.spark, model_version.path)
        ),
    )
    log.info(
        "Saved the risk model, with a held-out area under the ROC curve of %s.", auc
    )

    total_rows = sum(train_counts) + positives + negatives
    summary = (
        total_rows,
        (train_counts[1] + positives) / total_rows,
        positives + negatives,
        sum(train_counts),
        sum(balanced_counts),
        len(layout.names),
        model.trees.getNumTrees,
        auc,
        workspace.read(HOLDOUT_REPORT).first().accuracy,
    )
    return create_small_dataframe(workspace.spark, [summary], _SUMMARY_SCHEMA)


def load_risk_model(workspace: Workspace) -> RiskModel:
    """Load the saved model package, raising an error if none exists."""
    return RiskModel.load(workspace.spark, workspace.path(RISK_MODEL))


def copy_risk_model(source: Workspace, target: Workspace) -> None:
    """Copy the model package to another workspace without retraining."""
    _publish(target, load_risk_model(source), _load_split(source))


def score_history(workspace: Workspace) -> DataFrame:
    """Score every model input row with the saved model, returning its key, label, ``split`` and ``probability``.

    Items keep the split assigned during training, regardless of later updates. Items added since are marked ``new``.
    """
    dataset = (
        build_model_frame(workspace.facts())
        .join(_load_split(workspace), ITEM_KEY, "left")
        .fillna("new", ["split"])
    )
    return (
        load_risk_model(workspace)
        .score(dataset)
        .select(*ITEM_KEY, LABEL, "split", "probability")
    )


def calibrate_risk_model(workspace: Workspace) -> DataFrame:
    """Fit a calibrator on the holdout set, save it in the model directory and apply it to all rows."""
    scored = materialize(score_history(workspace), "scored")
    calibrator = fit_calibration(scored.filter("split = 'test'"))
    Output(workspace.spark, f"{workspace.path(RISK_MODEL)}/calibration").publish(
        calibrator.save
    )
    return calibrator.transform(scored)


def _publish(workspace: Workspace, model: RiskModel, split: DataFrame) -> Version:
    def save(path: str) -> None:
        model.save(path)
        split.select(*ITEM_KEY, "split").write.parquet(f"{path}/split")

    return workspace.output(RISK_MODEL).publish(save)


def _load_split(workspace: Workspace) -> DataFrame:
    return workspace.spark.read.parquet(f"{workspace.path(RISK_MODEL)}/split")
