"""Test the end-to-end pipeline from CSV files to reports and model, via the CLI and the library API."""

import logging
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from lanecost.operators.risk.model import BoostingSettings
from lanecost.plans.catalog import all_queries
from lanecost.plans.workspaces import open_workspace
from lanecost.sources.schemas import FACT_INPUTS
from lanecost.sources.tables import input_path
from lanecost.sources.workspace import Workspace
from tests.builders import write_csv_export
from tests.compare import assert_matches_sql, connect_duckdb
from tests.definitions import build_sql_definition

SMALL_MODEL_SETTINGS = BoostingSettings(trees=2, max_depth=2)


@pytest.fixture
def raw_dir(tiny_dir, tmp_path):
    return write_csv_export(tiny_dir, tmp_path / "raw")


def test_queries_on_raw_inputs_reuse_cached_facts_until_input_changes(
    spark, tiny_dir, tmp_path
):
    for name in FACT_INPUTS:
        shutil.copyfile(input_path(tiny_dir, name), input_path(tmp_path, name))
    initial_workspace = open_workspace(spark, str(tmp_path))
    assert open_workspace(spark, str(tmp_path)).root == initial_workspace.root
    pq.write_table(
        pq.read_table(input_path(tiny_dir, "order_items"))[:10],
        input_path(tmp_path, "order_items"),
    )
    assert open_workspace(spark, str(tmp_path)).root != initial_workspace.root
    assert len(list(Path(tmp_path).iterdir())) == len(FACT_INPUTS)


def test_cli_lists_and_runs_queries(command, spark, tiny_dir, tmp_path, capsys):
    assert command("list") == 0
    assert set(all_queries()) <= set(capsys.readouterr().out.split())
    assert (
        command("query", "zip_centroids", tiny_dir, "--output", tmp_path / "result")
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"),
        build_sql_definition("zip_centroids"),
        tiny_dir,
    )


def test_cli_stream_processes_available_files(command, spark, tiny_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copyfile(
        input_path(tiny_dir, "order_payments"), tmp_path / "inbox" / "payments.parquet"
    )
    assert command("stream", "payments", tmp_path / "inbox", tmp_path / "out") == 0
    live_df = (
        Workspace(spark, tmp_path / "out")
        .read("live_payments")
        .drop("payment_sequential", "payment_count")
    )
    assert_matches_sql(live_df, build_sql_definition("primary_payment"), tiny_dir)
