"""Resolve the stored fact table, corridor report and model that a query reads."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lanecost.jobs.costing import store_facts, summarize_corridors
from lanecost.jobs.training import HOLDOUT_REPORT, train_risk_model
from lanecost.operators.facts import costed_items, processed_orders
from lanecost.operators.master import ItemLookups, attach_lookups
from lanecost.sources.files import Location, digest
from lanecost.sources.schemas import FACT_INPUTS
from lanecost.sources.scratch import (
    get_application_folder,
    materialize,
    new_scratch_path,
)
from lanecost.sources.tables import input_path
from lanecost.sources.workspace import CORRIDOR_REPORT, FACTS, RISK_MODEL, Workspace

_PRODUCERS = {
    FACTS: store_facts,
    CORRIDOR_REPORT: summarize_corridors,
    RISK_MODEL: train_risk_model,
    HOLDOUT_REPORT: train_risk_model,
}


class OnDemandWorkspace(Workspace):
    """A workspace that lazily builds a missing fact table, report or model on first access."""

    def read(self, name: str) -> DataFrame:
        self._produce_if_missing(name)
        return super().read(name)

    def path(self, name: str) -> str:
        self._produce_if_missing(name)
        return super().path(name)

    def _produce_if_missing(self, name: str) -> None:
        if name in _PRODUCERS and self.output(name).latest() is None:
            _PRODUCERS[name](self)


def open_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """Return the workspace for ``data_dir``.

    A refresh's output directory is used as is, and a query fails if a required stage has not run there.
    Plain Parquet inputs are treated as read-only. They get an application-scoped scratch workspace,
    so queries share one fact table and one model, as they would after a refresh. Changing an input
    file results in a new scratch workspace.
    """
    workspace = Workspace(spark, data_dir)
    if workspace.table("order_items").latest():
        return workspace
    input_digest = digest(
        [
            Location(spark, input_path(data_dir, table)).fingerprint()
            for table in FACT_INPUTS
        ]
    )
    return OnDemandWorkspace(
        spark,
        f"{get_application_folder(spark)}/workspace-{input_digest}",
        workspace.read,
    )


def fact_columns(
    spark: SparkSession, data_dir: str, *columns: str, reread: bool = False
) -> DataFrame:
    """Select fact columns for a query that does not need the fact table to be stored.

    Reads the stored table if there is one. For plain Parquet inputs without one, only the requested
    columns are derived, so Spark can prune unneeded joins. Set ``reread`` to materialize the derived
    columns if the query scans them more than once.
    """
    workspace = open_workspace(spark, data_dir)
    if not isinstance(workspace, OnDemandWorkspace) or workspace.output(FACTS).latest():
        return workspace.facts().select(*columns)
    lookups = ItemLookups.from_tables(workspace.read)
    if "product_category_name" not in columns:
        # Spark does not know that the products join key is unique, so it cannot prune this join itself.
        lookups = replace(lookups, products=None)
    build_facts = processed_orders if "distance_km" in columns else costed_items
    facts_df = build_facts(
        attach_lookups(workspace.read("order_items"), lookups)
    ).select(*columns)
    return materialize(facts_df, "facts") if reread else facts_df


def create_scratch_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """Create an empty scratch workspace over the inputs in ``data_dir``, for queries that modify stored data."""
    return Workspace(
        spark, new_scratch_path(spark, "workspace"), Workspace(spark, data_dir).read
    )
