"""Attach table-level scalars, such as a total or a cutoff, to every row."""

from pyspark.sql import DataFrame


def with_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Append the columns of the single-row DataFrame ``scalars`` to every row of ``df``.

    Spark evaluates ``scalars`` once as a scalar subquery and inlines the values, which avoids a join.
    The job fails if it has more than one row.
    """
    scalar_struct = scalars.selectExpr("struct(*)").scalar().alias("_figures")
    return df.select("*", scalar_struct).select("*", "_figures.*").drop("_figures")
