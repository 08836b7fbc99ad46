"""Test cleaning, joins and cost calculations against known results."""

from datetime import datetime, timedelta

import pytest
from pytest import approx

from lanecost.jobs.costing import run_corridor_costing, store_facts
from lanecost.operators import cleaning, quality
from lanecost.operators.facts import (
    cost_to_serve,
    with_delivery_flags,
    processed_orders,
)
from lanecost.operators.master import master_table
from lanecost.sources.tables import create_small_dataframe
from lanecost.sources.workspace import Workspace
from tests.builders import table
from tests.compare import assert_same_rows


def payment(order, number, value, payment_type="voucher"):
    return dict(
        order_id=order,
        payment_sequential=number,
        payment_value=value,
        payment_type=payment_type,
        payment_installments=1,
    )


def point(zip_prefix, lat, lng):
    return dict(
        geolocation_zip_code_prefix=zip_prefix, geolocation_lat=lat, geolocation_lng=lng
    )


def item(order, number=1, seller="s", price=50.0):
    return dict(
        order_id=order,
        order_item_id=number,
        seller_id=seller,
        price=price,
        freight_value=20.0,
    )


def order(order_id, customer="c", bought="2018-01-01"):
    return dict(
        order_id=order_id, customer_id=customer, order_purchase_timestamp=bought
    )


@pytest.fixture
def read(spark):
    rows_by_table = {
        "market_orders": [
            order("fine"),
            order("undated", bought=None),
            order("unreadable", bought="x"),
            order("lost", customer="d"),
        ],
        "order_items": [
            item("fine", 2, seller=None),
            *map(item, ["fine", "orphan", "undated", "unreadable", "lost"]),
        ],
        "order_payments": [
            payment("fine", 1, 70.0),
            payment("fine", 1, 70.0),
            payment("fine", 2, 70.0),
        ],
        "products": [],
        "customers": [
            dict(customer_id="c", customer_zip_code_prefix=1, customer_state="AA"),
            dict(customer_id="d"),
        ],
        "sellers": [dict(seller_id="s", seller_zip_code_prefix=2, seller_state="BB")],
        "geolocation": [
            point(1, 0.0, 0.0),
            point(1, 0.0, 0.0),
            point(2, 0.0, 1.0),
            point(None, 5.0, 5.0),
        ],
    }
    return lambda name: table(spark, name, *rows_by_table[name])


def test_primary_payment_takes_all_columns_from_same_row(spark):
    payments = [
        payment("a", 3, 50.0),
        payment("a", 2, 50.0, None),
        payment("a", 1, None),
        payment("b", 1, None),
    ]
    primary_df = cleaning.primary_payment(table(spark, "order_payments", *payments))
    assert_same_rows(
        primary_df.collect(), [("a", None, 1, 50.0), ("b", "voucher", 1, None)]
    )


def test_centroids_include_duplicates_and_ignore_nulls(spark):
    points = [
        point(1, 0.0, None),
        point(1, 0.0, None),
        point(1, 3.0, None),
        point(None, 1e300, 2.0),
    ]
    centroids_df = cleaning.zip_centroids(table(spark, "geolocation", *points))
    assert_same_rows(
        centroids_df.collect(), [(1, 1.0, None), (None, 1e300, 2.0)], tolerance=0
    )


def test_master_table_has_one_row_per_item_of_valid_orders(read):
    rows = (
        master_table(read)
        .select("order_id", "order_item_id", "customer_lat", "seller_lng")
        .collect()
    )
    assert_same_rows(
        rows,
        [
            ("fine", 1, 0.0, 1.0),
            ("fine", 2, 0.0, None),
            ("unreadable", 1, 0.0, 1.0),
            ("lost", 1, None, 1.0),
        ],
    )


def test_distance_filter_does_not_cause_plan_explosion(read):
    long_distance_df = processed_orders(master_table(read)).filter("distance_km > 100")
    assert [row.distance_km for row in long_distance_df.collect()] == approx(
        [111.319491] * 2
    )


def test_store_facts_reports_dropped_and_remaining_counts(spark, read, tmp_path):
    assert store_facts(Workspace(spark, tmp_path, read)) == {
        "dropped": 2,
        "remaining": 2,
    }


def test_empty_input_produces_empty_report(spark, tmp_path):
    workspace = Workspace(spark, tmp_path, lambda name: table(spark, name))
    assert run_corridor_costing(workspace).collect() == []
    assert store_facts(workspace) == {"dropped": 0, "remaining": 0}


def test_return_cost_applies_only_to_cancelled_items(spark):
    estimated_ts = datetime(2018, 1, 1)
    rows = [
        ("canceled", None, estimated_ts, 50.0, 20.0),
        ("delivered", estimated_ts + timedelta(days=1), estimated_ts, 50.0, 20.0),
        ("Canceled", None, estimated_ts, 0.0, 20.0),
        (None, estimated_ts, None, 50.0, None),
    ]
    schema = (
        "order_status string, delivered_ts timestamp_ntz, estimated_ts timestamp_ntz, "
        "price double, freight_value double"
    )
    costs_df = cost_to_serve(
        with_delivery_flags(create_small_dataframe(spark, rows, schema))
    )
    assert costs_df.select(
        "is_problem_order", "cost_to_serve", "cost_pct_of_order"
    ).collect() == [
        (1, 50.0, 1.0),
        (1, 20.0, 0.4),
        (0, 20.0, None),
        (0, None, None),
    ]


def test_item_outcome_uses_first_matching_rule(read):
    assert_same_rows(
        quality.classify_item_outcomes(read).select("order_id", "outcome").collect(),
        [
            ("orphan", "no_order"),
            ("undated", "no_purchase_time"),
            ("lost", "customer_unlocated"),
            ("fine", "seller_unlocated"),
            ("unreadable", "missing_feature"),
            ("fine", "modelled"),
        ],
    )


def test_audit_counts_nulls_and_failures_separately(spark):
    rows_by_table = {
        "market_orders": [
            dict(order_id="a", order_purchase_timestamp="soon"),
            dict(order_id="b", customer_id="gone"),
        ],
        "order_items": [
            dict(order_id="a", price=0.0, freight_value=0.0),
            dict(order_id="A", price=5.0, freight_value=-1.0),
            dict(order_id="A"),
        ],
        "geolocation": [
            point(1, 90.0, 0.0),
            point(1, -90.5, 0.0),
            *[point(1, None, 0.0)] * 3,
        ],
    }
    audit = quality.raw_data_audit(
        lambda name: table(spark, name, *rows_by_table.get(name, []))
    ).collect()
    assert len(audit) == 17
    assert_same_rows(
        [row for row in audit if row.failed_rows],
        [
            ("market_orders", "order_purchase_timestamp", "unreadable", 2, 1, 1),
            ("market_orders", "customer_id", "orphan", 2, 1, 1),
            ("order_items", "order_id", "orphan", 3, 0, 2),
            ("order_items", "price", "not_positive", 3, 1, 1),
            ("order_items", "freight_value", "negative", 3, 1, 1),
            ("geolocation", "geolocation_lat", "out_of_range", 5, 3, 1),
            ("geolocation", "*", "repeated", 5, 0, 2),
        ],
    )


def test_reconciliation_tolerance_is_exactly_one_brl(spark):
    items_df = table(spark, "order_items", *map(item, "abcd"))
    paid_amounts = [("a", 71.0), ("a", 71.0), ("b", 71.01), ("c", None), ("e", 0.0)]
    payments = [payment(order_id, 1, value) for order_id, value in paid_amounts]
    findings_df = quality.payment_reconciliation(
        items_df, table(spark, "order_payments", *payments)
    )
    assert_same_rows(
        findings_df.select("order_id", "gap_cents", "finding").collect(),
        [
            ("b", 101, "overpaid"),
            ("c", -7000, "underpaid"),
            ("d", -7000, "no_payment"),
            ("e", 0, "no_items"),
        ],
    )
