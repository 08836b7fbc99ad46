"""Test policy projections against known results and simulation trials against independent sampling."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pytest import approx

from lanecost.operators.policy import baseline
from lanecost.operators.policy.freight import estimate_freight
from lanecost.plans.policy import queries
from tests.builders import BEFORE, facts, table, values

BASELINES = {
    "rare": (0.3, 0.0, 30.0, 20.0),
    "busy": (12.0, 0.99, 10.0, 190.0),
    "huge": (3e9, 0.1, 35.0, 70.0),
    "free": (5.0, 0.1, 0.0, 0.0),
    "unpriced": (5.0, 0.1, 30.0, None),
}


def make_scenarios(spark, *thresholds):
    rows = (
        dict(scenario_id=n, threshold=threshold, drop_rate=5.0, profit_margin=10.0)
        for n, threshold in enumerate(thresholds)
    )
    return table(spark, "policy_scenarios", *rows)


@pytest.mark.parametrize("days, months", [(10, 1), (728.9, 728 / 30.4), (None, 1)])
def test_span_is_at_least_one_month(spark, days, months):
    timestamps = [BEFORE, BEFORE + timedelta(days=days)] if days else [None]
    facts_df = facts(
        spark, *({"purchase_ts": ts, "freight_value": 0.0} for ts in timestamps)
    )
    assert baseline.compute_span_and_freight(facts_df).first() == (approx(months), 20)


def test_freight_estimates_outperform_mean_baseline_on_test_set(spark, odd_dir):
    estimates_pdf = queries.freight_estimates(spark, odd_dir).toPandas()
    assert set(estimates_pdf.role) == {"train", "test", "free", "unknown"}
    assert (estimates_pdf.estimated_freight > 0).all()
    train_pdf, test_pdf = (
        estimates_pdf[estimates_pdf.role == role] for role in ("train", "test")
    )
    baseline_mae = (
        (test_pdf.freight_value - train_pdf.freight_value.mean()).abs().mean()
    )
    assert (
        test_pdf.freight_value - test_pdf.estimated_freight
    ).abs().mean() < 0.75 * baseline_mae


def test_freight_training_excludes_holdout_and_free_shipments(spark):
    excluded_rows = [
        {"freight_value": 500.0, "purchase_ts": datetime(2018, 10, 1)},
        {"freight_value": 0.0, "price": -1e300},
    ]
    products_df = table(spark, "products")
    assert set(
        values(
            estimate_freight(facts(spark, *excluded_rows), products_df),
            "estimated_freight",
        )
    ) == {20}
    facts_df = facts(
        spark,
        *excluded_rows,
        {"freight_value": 4.0},
        {"freight_value": 9.0, "purchase_ts": None}
    )
    assert set(
        values(estimate_freight(facts_df, products_df), "estimated_freight")
    ) == {6}
