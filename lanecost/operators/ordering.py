"""Globally ordered window operations that avoid moving the table into a single partition.

Rows are range-partitioned into ordered blocks, window functions run within each block, and only
one summary row per block is combined across blocks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from lanecost.functions.columns import Sql, with_derived_columns, named_columns
from lanecost.operators.partitioning import get_shuffle_partitions
from lanecost.sources.scratch import materialize


def assign_range_blocks(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition into blocks of roughly equal size and add a ``block`` ID that follows the sort order.

    The sort key must be unique, since ties share a block. Range boundaries are sampled and may
    differ between evaluations: use the result only once in a plan, or materialize it.
    """
    return with_derived_columns(
        df.repartitionByRange(*order_by), block="spark_partition_id()"
    )


def repartition_by_block(blocks: DataFrame) -> DataFrame:
    """Repartition by ID for windows over ``block``, since hash collisions could put several blocks in one task."""
    return blocks.repartitionById(get_shuffle_partitions(blocks), "block")


def exclusive_running_sum(value_expr: Sql, window: Sql) -> Sql:
    """Build a running sum that excludes the current row, over a window such as ``ORDER BY block``."""
    return (
        f"(sum({value_expr}) OVER ({window} ROWS UNBOUNDED PRECEDING) - {value_expr})"
    )


def with_row_number(
    df: DataFrame, output_col: str, *order_by: Column | str
) -> DataFrame:
    """Add a global, 1-based row number in the given sort order."""
    return with_running_total(df, output_col, "1", *order_by)


def with_running_total(
    df: DataFrame, output_col: str, value_expr: Sql, *order_by: Column | str
) -> DataFrame:
    """Add a global running total of ``value_expr`` in the given sort order, including the current row."""
    blocks = materialize(assign_range_blocks(df, *order_by), "blocks")
    block_totals = blocks.groupBy("block").agg(
        *named_columns(size=f"sum({value_expr})")
    )
    # Safe to broadcast: one row per shuffle partition, regardless of table size.
    offsets = broadcast(
        block_totals.select(
            "block",
            *named_columns(offset=exclusive_running_sum("size", "ORDER BY block")),
        )
    )
    running_window = (
        Window.partitionBy("block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = col("offset") + F.sum(expr(value_expr)).over(running_window)
    return (
        repartition_by_block(blocks)
        .join(offsets, "block")
        .withColumn(output_col, running_total)
        .drop("block", "offset")
    )
