"""Test incremental table maintenance: storage size and monthly backfills."""

from datetime import datetime
from pathlib import Path

import pytest

from lanecost.jobs import backfill
from lanecost.operators.corridors import corridor_summary, get_worst_corridors
from lanecost.plans.updates import queries
from lanecost.sources.monthly_table import MonthlyTable
from lanecost.sources.scratch import materialize
from lanecost.sources.workspace import Workspace
from tests.builders import facts, table
from tests.compare import connect_duckdb


def test_stored_keys_are_compressed(spark, tmp_path):
    orders_df = spark.range(0, 50_000, 1, 1).selectExpr("md5(string(id)) AS order_id")
    orders_table = Workspace(spark, tmp_path).table("market_orders")
    versions = (
        orders_table.replace(orders_df),
        orders_table.append(orders_df),
        orders_table.upsert(orders_df, ["order_id"]),
    )
    for df in (
        materialize(orders_df, "orders"),
        *(spark.read.parquet(version.path) for version in versions),
    ):
        assert df.count() == 50_000
        assert (
            sum(
                Path(uri.removeprefix("file://")).stat().st_size
                for uri in df.inputFiles()
            )
            < 50_000 * 22
        )


def test_reloading_month_leaves_other_partitions_unchanged(spark, tmp_path):
    facts_df = facts(
        spark,
        *({"purchase_ts": datetime(2018, month, 28)} for month in (1, 2, 2, 3)),
        {"purchase_ts": None},
    )
    monthly_table = MonthlyTable(spark, str(tmp_path))

    def list_files(month):
        active_files = (
            Path(uri.removeprefix("file://"))
            for uri in monthly_table.read().inputFiles()
        )
        return {
            (file, file.stat().st_mtime_ns)
            for file in active_files
            if file.match(f"purchase_month={month}/*")
        }

    assert backfill.latest_months(facts_df, 2) == ["2018-02", "2018-03"]
    backfill.load_history(monthly_table, facts_df, without=["2018-02"])
    backfill.load_month(monthly_table, facts_df, "2018-02")
    other_files = list_files("2018-0[13]")
    february_files = list_files("2018-02")
    backfill.load_month(monthly_table, facts_df, "2018-02")
    backfill.load_month(monthly_table, facts_df, "unknown")
    assert (
        len(other_files) == 2
        and list_files("2018-0[13]") == other_files
        and list_files("2018-02").isdisjoint(february_files)
    )
    totals_df = backfill.monthly_totals(monthly_table.read()).select(
        "purchase_month", "item_count"
    )
    assert dict(totals_df.collect()) == {
        "2018-01": 1,
        "2018-02": 2,
        "2018-03": 1,
        "unknown": 1,
    }

    # Corrupt the other partitions' files so that the read fails if it opens any of them.
    for file, _ in other_files:
        file.write_bytes(b"not parquet")
    assert len(monthly_table.read("2018-02").collect()) == 2
