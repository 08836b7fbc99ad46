"""Maintain a copy of the facts partitioned by purchase month, loading one month at a time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from lanecost.functions.columns import named_columns
from lanecost.functions.numeric import total
from lanecost.sources.monthly_table import (
    UNKNOWN_MONTH,
    MonthlyTable,
    with_purchase_month,
)
from lanecost.sources.scratch import materialize

FACTS_BY_MONTH = "facts_by_month"


def latest_months(facts: DataFrame, count: int) -> list[str]:
    """Return the latest ``count`` purchase months in the facts, oldest first."""
    months = (
        with_purchase_month(facts)
        .select("purchase_month")
        .filter(f"purchase_month != '{UNKNOWN_MONTH}'")
    )
    return sorted(
        row.purchase_month
        for row in months.distinct().orderBy(desc("purchase_month")).take(count)
    )


def filter_by_months(facts: DataFrame, months: Sequence[str]) -> DataFrame:
    """Filter the facts to the given purchase months."""
    return (
        with_purchase_month(facts)
        .filter(col("purchase_month").isin(list(months)))
        .drop("purchase_month")
    )


def load_history(
    table: MonthlyTable, facts: DataFrame, without: Sequence[str] = ()
) -> None:
    """Overwrite the table with the facts, excluding the months in ``without``."""
    table.replace(
        with_purchase_month(facts).filter(~col("purchase_month").isin(list(without)))
    )


def load_month(table: MonthlyTable, facts: DataFrame, month: str) -> None:
    """Load one month's partition idempotently, so that reloading creates no duplicates."""
    table.load_months(with_purchase_month(filter_by_months(facts, [month])))


def load_all(
    table: MonthlyTable, facts: DataFrame, num_recent_months: int = 3
) -> list[str]:
    """Load the history in one write, then each recent month separately. Return the recent months."""
    recent_months = latest_months(facts, num_recent_months)
    load_history(table, facts, without=recent_months)
    recent_facts = materialize(filter_by_months(facts, recent_months), "recent-months")
    for month in recent_months:
        load_month(table, recent_facts, month)
    return recent_months


def monthly_totals(facts: DataFrame) -> DataFrame:
    """Compute monthly control totals for reconciling the stored table with its source."""
    return facts.groupBy("purchase_month").agg(
        *named_columns(
            item_count="count(*)",
            order_count="count(DISTINCT order_id)",
            problem_items="sum(is_problem_order)",
            revenue=total("price"),
            total_cost=total("cost_to_serve"),
        )
    )
