"""Aggregate and rank corridors (product category and customer state pairs) by cost to serve."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last, expr

from lanecost.functions.columns import with_derived_columns, double, named_columns
from lanecost.functions.exact_sums import mean_of_parts, split_exactly, sum_parts
from lanecost.functions.formatting import format_money, format_percent
from lanecost.operators.ordering import with_row_number
from lanecost.operators.scalars import with_scalars
from lanecost.sources.schemas import CORRIDOR_KEY

# Corridors with fewer items are too noisy to report.
MIN_ITEMS = 5
# Corridors with a cost ratio at or above this quantile are flagged as the worst.
WORST_QUANTILE = 0.9

HAS_CORRIDOR_KEY = "product_category_name IS NOT NULL AND customer_state IS NOT NULL"


def compute_corridor_contributions(facts: DataFrame, sign: int = 1) -> DataFrame:
    """Compute each item's contribution to its corridor totals. Use ``sign=-1`` to retract items."""
    return facts.filter(HAS_CORRIDOR_KEY).select(
        *CORRIDOR_KEY,
        *named_columns(
            items=f"bigint({sign})",
            problems=f"bigint({sign} * is_problem_order)",
            costs=f"bigint(nvl2(cost_to_serve, {sign}, 0))",
            ratios=f"bigint(nvl2(cost_pct_of_order, {sign}, 0))",
            cost_parts=split_exactly(f"{sign} * cost_to_serve"),
            ratio_parts=split_exactly(f"{sign} * cost_pct_of_order"),
        ),
    )


def aggregate_corridor_totals(contributions: DataFrame) -> DataFrame:
    """Sum contributions and previous totals, which share a schema, by corridor.

    Full, incremental and streaming runs all use this aggregation and produce identical results.
    """
    count_exprs = {
        name: f"sum({name})" for name in ("items", "problems", "costs", "ratios")
    }
    sum_exprs = {name: sum_parts(name) for name in ("cost_parts", "ratio_parts")}
    return contributions.groupBy(*CORRIDOR_KEY).agg(
        *named_columns(**count_exprs, **sum_exprs)
    )


def compute_corridor_means(totals: DataFrame, min_items: int = MIN_ITEMS) -> DataFrame:
    """Compute the report metrics. ``total_orders`` counts items, and ``avg_cost_pct`` is a mean of ratios."""
    return totals.filter(f"items >= {min_items}").select(
        *CORRIDOR_KEY,
        *named_columns(
            total_orders="items",
            avg_cost_to_serve=mean_of_parts("cost_parts", "costs"),
            avg_cost_pct=mean_of_parts("ratio_parts", "ratios"),
            problem_rate="problems / items",
        ),
    )


def corridor_summary(facts: DataFrame, min_items: int = MIN_ITEMS) -> DataFrame:
    """Return item count, mean cost, mean cost ratio and problem rate for corridors with at least ``min_items``."""
    return compute_corridor_means(
        aggregate_corridor_totals(compute_corridor_contributions(facts)), min_items
    )


def rank_corridors(corridors: DataFrame) -> DataFrame:
    """Add ``cost_rank``, starting at 1 for the highest cost ratio. Ties are broken by corridor key."""
    ranked_df = with_row_number(
        corridors, "cost_rank", desc_nulls_last("avg_cost_pct"), *CORRIDOR_KEY
    )
    return ranked_df.withColumn("cost_rank", expr("int(cost_rank)")).orderBy(
        "cost_rank"
    )


def get_top_corridors(corridors: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the first ``top_n`` rows of ``rank_corridors`` without a full sort."""
    top_corridors = corridors.orderBy(
        desc_nulls_last("avg_cost_pct"), *CORRIDOR_KEY
    ).limit(top_n)
    order_by = "avg_cost_pct DESC NULLS LAST, product_category_name, customer_state"
    return with_derived_columns(
        top_corridors, cost_rank=f"row_number() OVER (ORDER BY {order_by})"
    )


def format_corridors(ranked_df: DataFrame) -> DataFrame:
    """Format the amounts and percentages of ranked corridors for display."""
    return ranked_df.select(
        *named_columns(
            cost_rank="cost_rank",
            category="product_category_name",
            customer_state="customer_state",
            total_orders="total_orders",
            avg_cost=format_money("avg_cost_to_serve"),
            cost_pct=format_percent("avg_cost_pct"),
            problem_pct=format_percent("problem_rate"),
        )
    )


def summarize_states(corridors: DataFrame) -> DataFrame:
    """Aggregate corridors by state, using the unweighted mean of their cost ratios."""
    return corridors.groupBy("customer_state").agg(
        *named_columns(
            corridors="count(*)",
            total_orders="sum(total_orders)",
            avg_cost_pct="avg(avg_cost_pct)",
        )
    )


def rank_states(states: DataFrame) -> DataFrame:
    """Add ``state_rank``, starting at 1 for the highest cost ratio. Ties are broken alphabetically."""
    return with_derived_columns(
        states,
        state_rank="row_number() OVER (ORDER BY avg_cost_pct DESC NULLS LAST, customer_state)",
    )


def count_corridors(
    corridors: DataFrame, quantile: float = WORST_QUANTILE
) -> DataFrame:
    """Return one row with the cost ratio cutoff at ``quantile``, the corridor count and the count at or above the cutoff."""
    return _with_cutoff(corridors, quantile).agg(
        *named_columns(
            cutoff="max(cutoff)",
            corridor_count="count(*)",
            worst_count="count_if(avg_cost_pct >= cutoff)",
        )
    )


def flag_worst_corridors(
    corridors: DataFrame, quantile: float = WORST_QUANTILE
) -> DataFrame:
    """Add ``is_worst``, true when the cost ratio is at or above the quantile, including ties."""
    flagged_df = with_derived_columns(
        _with_cutoff(corridors, quantile),
        is_worst="coalesce(avg_cost_pct >= cutoff, false)",
    )
    return flagged_df.drop("cutoff")


def get_worst_corridors(
    corridors: DataFrame, quantile: float = WORST_QUANTILE
) -> DataFrame:
    """Return the worst corridors with the summary columns from ``count_corridors``."""
    return with_scalars(corridors, count_corridors(corridors, quantile)).filter(
        "avg_cost_pct >= cutoff"
    )


def worst_corridor_items(
    facts: DataFrame, corridors: DataFrame, quantile: float = WORST_QUANTILE
) -> DataFrame:
    """Filter facts to the items in the worst corridors, which a policy change there would affect."""
    worst_keys = (
        flag_worst_corridors(corridors, quantile)
        .filter("is_worst")
        .select(*CORRIDOR_KEY)
    )
    return facts.join(worst_keys, CORRIDOR_KEY, "left_semi")


def _with_cutoff(corridors: DataFrame, quantile: float) -> DataFrame:
    # The exact percentile buffers one value per corridor, so memory does not grow with the item count.
    return with_scalars(
        corridors,
        corridors.agg(
            *named_columns(cutoff=f"percentile(avg_cost_pct, {double(quantile)})")
        ),
    )
