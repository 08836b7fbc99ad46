"""Compute each source's target word count for a mix. All steps operate on one row per source."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    least,
    lit,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

# Weights keyed by source, or a sequence assigned cyclically to the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]


def source_targets(
    source_sizes: DataFrame, weights: Weights, budget_ratio: float, max_epochs: float
) -> DataFrame:
    """Add ``source_no`` and ``target`` to rows of ``source`` and ``source_size``.

    A budget of ``budget_ratio`` times the total word count is allocated by weight. Each target is capped
    at ``max_epochs`` times its source's size, and the excess is redistributed to the other sources.
    A source without a weight has a target of zero.
    """
    if (
        not weights
        or min(weights.values() if isinstance(weights, Mapping) else weights) < 0
    ):
        raise ValueError("Give one weight or more, none of them negative.")
    sources = source_sizes.withColumn(
        "source_no", row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    )
    sources = sources.withColumns(
        {
            "weight": _source_weight(weights),
            "cap": col("source_size") * float(max_epochs),
        }
    )

    # Water-filling: sources saturate in order of cap / weight. The remaining budget per unit of weight rises
    # after each saturated source and falls after each unsaturated one, so its maximum is the correct level.
    saturation_order = Window.orderBy(
        try_divide("cap", "weight").asc_nulls_last(), "source_no"
    )
    preceding_rows = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = F.sum("source_size").over(all_rows) * float(
        budget_ratio
    ) - zeroifnull(F.sum("cap").over(preceding_rows))
    remaining_weight = F.sum("weight").over(all_rows) - zeroifnull(
        F.sum("weight").over(preceding_rows)
    )
    levels = sources.withColumn(
        "level", when(col("weight") > 0, try_divide(remaining_words, remaining_weight))
    )
    target = least("cap", col("weight") * zeroifnull(F.max("level").over(all_rows)))
    return levels.select("source", "source_no", "source_size", target.alias("target"))


def _source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        return lit([float(weight) for weight in weights])[
            col("source_no") % len(weights)
        ]
    matches = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return coalesce(*matches, lit(0.0))
