"""Queries that preview the stored tables after applying monthly loads and the order change feed.

These queries operate on scratch copies, so they can preview a feed without modifying a workspace.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lanecost.concurrency import map_concurrently
from lanecost.jobs import backfill
from lanecost.jobs.costing import store_facts, summarize_corridors
from lanecost.jobs.training import copy_risk_model
from lanecost.plans.facts.queries import clean_orders, master_table
from lanecost.plans.risk.queries import item_risk_scores, open_order_risk
from lanecost.plans.workspaces import open_workspace, create_scratch_workspace
from lanecost.sources.monthly_table import MonthlyTable
from lanecost.sources.schemas import CORRIDOR_KEY, EXPORT_SCHEMAS, ITEM_KEY
from lanecost.sources.scratch import new_scratch_path
from lanecost.sources.workspace import Workspace


def fact_month_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the facts by month (history, then each of the last three months) and return control totals."""
    table = MonthlyTable(spark, new_scratch_path(spark, backfill.FACTS_BY_MONTH))
    backfill.load_all(table, open_workspace(spark, data_dir).facts())
    return backfill.monthly_totals(table.read())
