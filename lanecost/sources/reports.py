"""Readers and writers for the reports consumed outside Spark: the corridor CSV and the margin JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from lanecost.sources.csv_files import read_written_csv, write_csv
from lanecost.sources.schemas import CORRIDOR_KEY

CORRIDOR_SCHEMA = (
    "product_category_name string, customer_state string, total_orders bigint, "
    "avg_cost_to_serve double, avg_cost_pct double, problem_rate double"
)
MARGIN_SCHEMA = (
    "dataset_months double, avg_monthly_orders double, current_problem_rate double, "
    "avg_reverse_cost double, avg_order_value double, median_impact double, "
    "percentile_5 double, percentile_95 double, n_sims int"
)


def write_corridor_report(corridors: DataFrame, path: str) -> None:
    """Write the corridors as CSV, globally sorted across part files by descending ``avg_cost_pct``."""
    write_csv(corridors.orderBy(desc_nulls_last("avg_cost_pct"), *CORRIDOR_KEY), path)


def read_corridor_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a corridor report. Key columns are never null, so empty key fields are read as empty strings."""
    return read_written_csv(spark, path, CORRIDOR_SCHEMA).fillna("", CORRIDOR_KEY)


def write_margin_summary(summary: DataFrame, path: str) -> None:
    """Write the one-row summary as a single JSON object, including null fields."""
    summary.repartition(1).write.json(path, ignoreNullFields=False)


def read_margin_summary(spark: SparkSession, path: str) -> DataFrame:
    """Read a margin summary from single-line or pretty-printed JSON."""
    return spark.read.schema(MARGIN_SCHEMA).json(path, multiLine=True)
