"""The shared output folder where jobs publish their results and read those of upstream jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lanecost.session import apply_skew_settings
from lanecost.sources.files import Location
from lanecost.sources.outputs import Output
from lanecost.sources.reports import read_corridor_report
from lanecost.sources.schemas import INPUT_SCHEMAS
from lanecost.sources.stored_table import StoredTable
from lanecost.sources.tables import TableReader, read_input

CATALOG = "catalog"
CENTROIDS = "zip_centroids"
FACTS = "processed_orders"
CORRIDOR_REPORT = "corridor_summary"
RISK_MODEL = "risk_model"
MARGIN_SUMMARY = "margin_at_risk"


class Workspace:
    """Named tables, reports and models under one root folder.

    Input tables that have not been loaded into the workspace fall back to ``inputs``, which by default reads
    ``<root>/<name>.parquet``.
    """

    def __init__(
        self, spark: SparkSession, root: str, inputs: TableReader | None = None
    ):
        apply_skew_settings(spark)
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._inputs = inputs or partial(read_input, spark, self.root)

    def output(self, name: str) -> Output:
        """Return a handle for publishing the named report or model."""
        return Output(self.spark, f"{self.root}/{name}")

    def table(self, name: str) -> StoredTable:
        """Return a handle for writing the named table."""
        return StoredTable(self.spark, f"{self.root}/{name}")

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows, including merged updates for ``market_orders``. Raise if it is missing."""
        if name == "market_orders" and (merged := self.merged_orders()).latest():
            return merged.read()
        return self.read_as_loaded(name)

    def read_as_loaded(self, name: str) -> DataFrame:
        """Like ``read``, but return ``market_orders`` as exported, without merged updates."""
        table = self.table(name)
        version = table.latest()
        return (
            self._inputs(name)
            if version is None and name in INPUT_SCHEMAS
            else table.read(version)
        )

    def path(self, name: str) -> str:
        """Return the path of a report's or model's current version. Raise if none has been published."""
        return self.output(name).current().path

    def merged_orders(self) -> StoredTable:
        """Return the table of orders with updates merged in. Each newly loaded export gets its own table."""
        export_version = self.table("market_orders").latest()
        return self.table(
            f"merged_orders/export-{export_version.number if export_version else 0}"
        )

    def superseded(self) -> list[str]:
        """List the version folders that are no longer referenced, across all outputs."""
        tables = [
            *map(self.table, Location(self.spark, self.root).names()),
            self.merged_orders(),
        ]
        return [
            folder
            for table in tables
            if table.latest()
            for folder in table.superseded()
        ]

    def facts(self) -> DataFrame:
        """Read the item fact table."""
        return self.read(FACTS)

    def corridors(self) -> DataFrame:
        """Read the saved corridor report."""
        return read_corridor_report(self.spark, self.path(CORRIDOR_REPORT))
