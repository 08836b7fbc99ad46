"""Test the physical plan properties that determine whether a query scales."""

import re

import pytest

from lanecost.operators.causal import matching
from lanecost.operators.cleaning import ORDER_TIMESTAMP_COLUMNS
from lanecost.operators.master import attach_lookups, master_table
from lanecost.plans.catalog import all_queries
from lanecost.plans.workspaces import open_workspace
from lanecost.sources.scratch import materialize
from lanecost.sources.workspace import Workspace
from lanecost.streaming import items
from lanecost.streaming.feeds import FileStreamSource
from tests.compare import assert_same_rows

# These queries are pure DataFrame transformations of the inputs or stored facts, so one plan covers all their work.
SINGLE_PLAN_QUERIES = """
    master_table route_distances raw_data_audit payment_reconciliation worst_corridor_items worst_corridor_sellers
    corridor_monthly_trend seller_scorecard overdue_orders one_hot_features unseen_request_levels did_placebo_dates
    did_bootstrap did_by_category threshold_grid basket_threshold_impact subsidised_items margin_impact_histogram
""".split()
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}
LOW_SKEW_THRESHOLD_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_executed_plan(df) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("start", [items.stream_facts, items.stream_corridors])
def test_stream_uses_skew_join_for_hot_seller_key(
    spark, odd_dir, tmp_path, configure, monkeypatch, start
):
    plans = []

    def join_and_capture_plan(batch_df, lookups):
        joined_df = attach_lookups(batch_df, lookups)
        joined_df.collect()
        plans.append(get_executed_plan(joined_df))
        return joined_df

    monkeypatch.setattr(items, "attach_lookups", join_and_capture_plan)
    workspace = Workspace(spark, tmp_path / "workspace", Workspace(spark, odd_dir).read)
    workspace.read("order_items").repartition(4).write.parquet(f"{tmp_path}/inbox")
    lookups = items.prepare_lookups(workspace)
    configure(LOW_SKEW_THRESHOLD_CONF)
    start(workspace, FileStreamSource(f"{tmp_path}/inbox"), lookups).awaitTermination()
    assert len(plans) == 1 and "Join(skew=true) [seller_id#" in plans[0]


def test_matching_joins_products_once(spark, tiny_dir, tmp_path, monkeypatch):
    plans = []

    def capture_plan_and_materialize(df, label):
        plans.append(get_executed_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(matching, "materialize", capture_plan_and_materialize)
    (tmp_path / "tables").symlink_to(tiny_dir)
    estimates = all_queries()["did_matched_effect"](
        spark, f"{tmp_path}/tables"
    ).collect()
    assert plans[0].count("Join [product_id#") == 1
    workspace = open_workspace(spark, tiny_dir)
    assert_same_rows(
        estimates,
        matching.estimate_matched_effect(
            workspace.facts(), workspace.read("products")
        ).collect(),
    )


def test_top_sellers_use_partial_window_group_limit_before_shuffle(spark, tiny_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(all_queries()["worst_corridor_sellers"](spark, tiny_dir)),
    )


def test_master_table_uses_skew_join_for_every_skewed_key(spark, configure):
    def skew_key(key, remainder):
        return f"if(id % 3 = {remainder}, 0, id) AS {key}"

    column_exprs = {
        "order_items": [
            skew_key("order_id", 0),
            skew_key("product_id", 1),
            skew_key("seller_id", 2),
            "id AS order_item_id",
        ],
        "market_orders": ["id AS order_id", skew_key("customer_id", 0)],
        "order_payments": ["id AS order_id", "id AS payment_sequential"],
        "products": ["id AS product_id"],
        "customers": ["id AS customer_id", skew_key("customer_zip_code_prefix", 0)],
        "sellers": ["id AS seller_id", skew_key("seller_zip_code_prefix", 0)],
        "geolocation": [
            "id AS geolocation_zip_code_prefix",
            "1D AS geolocation_lat",
            "1D AS geolocation_lng",
        ],
    }
    filler_columns = {
        "order_items": "price freight_value",
        "market_orders": " ".join(["order_status", *ORDER_TIMESTAMP_COLUMNS.values()]),
        "order_payments": "payment_type payment_installments payment_value",
        "products": "product_category_name",
        "customers": "customer_city customer_state",
        "sellers": "seller_city seller_state",
    }

    def read_table(name):
        filler_exprs = (
            f"md5(string(id)) AS {column}"
            for column in filler_columns.get(name, "").split()
        )
        return materialize(
            spark.range(0, 30_000, 1, 4).selectExpr(*column_exprs[name], *filler_exprs),
            name,
        )

    configure(LOW_SKEW_THRESHOLD_CONF)
    joined_df = master_table(read_table)
    assert len(joined_df.toArrow()) == 30_000
    skew_join_keys = set(
        re.findall(r"Join\(skew=true\) \[(\w+)#", get_executed_plan(joined_df))
    )
    zip_prefix_keys = {"customer_zip_code_prefix", "seller_zip_code_prefix"}
    assert skew_join_keys == {
        "order_id",
        "product_id",
        "seller_id",
        "customer_id",
        *zip_prefix_keys,
    }
