"""Facts partitioned by purchase month, so each month can be loaded or read independently."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lanecost.functions.columns import with_derived_columns
from lanecost.functions.timestamps import month_label
from lanecost.sources.outputs import Output, Version
from lanecost.sources.tables import create_small_dataframe

UNKNOWN_MONTH = "unknown"

_PARTITION_PREFIX = "purchase_month="


def with_purchase_month(facts: DataFrame) -> DataFrame:
    """Add the partition column: ``yyyy-MM``, or ``unknown`` if the purchase timestamp is null."""
    return with_derived_columns(
        facts,
        purchase_month=f"coalesce({month_label('purchase_ts')}, '{UNKNOWN_MONTH}')",
    )


class MonthlyTable(Output):
    """A Parquet table partitioned by ``purchase_month``. Each partition comes from the latest load that wrote it."""

    def replace(self, rows: DataFrame) -> Version:
        """Overwrite the entire table with ``rows``."""
        return self._write(rows, earlier={})

    def load_months(self, rows: DataFrame) -> Version:
        """Add or overwrite the month partitions present in ``rows``, leaving other partitions unchanged."""
        return self._write(rows, earlier=self._versions_by_month(self.current()))

    def read(self, month: str | None = None) -> DataFrame:
        """Read the entire table, or only the partition for ``month``."""
        current = self.current()
        schema = StructType.fromJson(current.notes["schema"])
        partitions_by_path = defaultdict(list)
        for stored_month, name in self._versions_by_month(current).items():
            if month in (None, stored_month):
                partitions_by_path[f"{self.folder.path}/{name}"].append(
                    _PARTITION_PREFIX + stored_month
                )
        version_dfs = (
            self.spark.read.schema(schema)
            .option("basePath", base)
            .parquet(*(f"{base}/{name}" for name in partitions))
            for base, partitions in partitions_by_path.items()
        )
        return reduce(
            DataFrame.unionByName,
            version_dfs,
            create_small_dataframe(self.spark, [], schema),
        )

    def _write(self, rows: DataFrame, earlier: dict[str, str]) -> Version:
        # Rebalance to coalesce small partitions into few files and split large ones across tasks.
        writer = rows.hint("rebalance", "purchase_month").write.partitionBy(
            "purchase_month"
        )
        return self.publish(
            writer.parquet, schema=rows.schema.jsonValue(), earlier=earlier
        )

    def _versions_by_month(self, version: Version) -> dict[str, str]:
        partitions = (
            name
            for name in (self.folder / version.name).names()
            if name.startswith(_PARTITION_PREFIX)
        )
        return version.notes["earlier"] | {
            name.removeprefix(_PARTITION_PREFIX): version.name for name in partitions
        }
