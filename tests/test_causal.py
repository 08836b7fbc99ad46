"""Test the closed-form estimators against explicit least squares on the full design matrix."""

import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from lanecost.operators.causal import matching, robustness
from lanecost.operators.causal.matching import estimate_matched_effect
from lanecost.sources.tables import create_small_dataframe
from tests.builders import facts, make_did_fact, table

DID_CELLS = [(0, 0), (0, 1), (1, 0), (1, 1)]


def make_design_matrix(pdf):
    return np.column_stack([np.ones(len(pdf)), pdf.treated, pdf.post, pdf.treated_post])


def make_panel(assign_treatment):
    rng = np.random.default_rng(5)
    rows = []
    for _ in range(700):
        product = int(rng.integers(50))
        month = int(rng.integers(8))
        seller = (product + int(rng.random() < 0.2) * (1 + product % 3)) % 6
        treated = assign_treatment(rng, seller, month)
        price = (
            7.0 * product
            + 30 * seller
            + 5 * month
            - 9 * treated * (month >= 4)
            + 4 * treated
            + rng.normal()
        )
        purchase_ts = datetime(2017 + month // 4, 1 + month % 4, 1)
        rows.append(
            make_did_fact(
                treated, 0, price, product_id=f"p{product}", seller_id=f"s{seller}"
            )
            | {"purchase_ts": purchase_ts}
        )
    return rows


def test_matching_removes_composition_bias(spark):
    rng = np.random.default_rng(6)
    rows = []
    for _ in range(6000):
        is_expensive, post = rng.random(2) < 0.5
        treated = rng.random() < (0.6 if is_expensive and post else 0.2)
        price = 50.0 + 100 * is_expensive + 5 * treated * post + rng.normal()
        rows.append(
            make_did_fact(
                treated,
                post,
                price,
                product_category_name="dear" if is_expensive else "cheap",
            )
        )
    estimates = {
        row.method: row
        for row in estimate_matched_effect(
            facts(spark, *rows), table(spark, "products")
        ).collect()
    }
    assert estimates["unmatched"].effect > 30 and estimates["unmatched"].imbalance > 0.5
    matched = estimates["matched"]
    assert (
        matched.effect == approx(5, abs=4 * matched.std_error)
        and matched.std_error < 0.1
    )
    assert (matched.strata, matched.treated_share, matched.imbalance) == approx(
        (2, 1, 0), abs=1e-9
    )


def test_matching_excludes_outliers_outside_caliper(spark, monkeypatch):
    inliers = [(f"o{n}", *DID_CELLS[n % 4], 10.0, 0.0) for n in range(4000)]
    outliers = [
        (f"x{n}", *cell, 99.0 * n**2, 50.0 + 10 * n) for n, cell in enumerate(DID_CELLS)
    ]
    schema = "order_id string, treated int, post int, price double, log_odds double"
    monkeypatch.setattr(
        matching,
        "with_propensity",
        lambda *_: create_small_dataframe(spark, inliers + outliers, schema),
    )
    matched = (
        estimate_matched_effect(facts(spark), table(spark, "products"))
        .where("method = 'matched'")
        .first()
    )
    assert (matched.strata, matched.treated_items, matched.effect) == (1, 1000, 0)


def test_placebo_standard_errors_are_numerically_stable_at_high_prices(spark):
    def estimate_placebo(price_offset):
        cells = [(0, 1, 10), (0, 2, 12), (1, 1, 20), (1, 2, 27)]
        rows = (
            make_did_fact(
                treated,
                0,
                price_offset + price + noise,
                purchase_ts=datetime(2017, month, 5),
            )
            for treated, month, price in cells
            for noise in (-1, 1)
        )
        return (
            robustness.estimate_placebo_effects(facts(spark, *rows))
            .select("effect", "std_error")
            .collect()
        )

    assert estimate_placebo(0.0) == [(approx(5), approx(2))]
    assert estimate_placebo(1e9) == [(approx(5), approx(2))]
