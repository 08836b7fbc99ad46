"""Cluster-robust and bootstrap standard errors that account for correlated items and skewed prices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lanecost.functions.columns import (
    Sql,
    with_derived_columns,
    comma_separated,
    named_columns,
)
from lanecost.functions.draws import DEFAULT_SEED, RandomStream, unit_poisson_quantile
from lanecost.operators.causal.design import CELL_SIGN, side_by_side, with_residuals
from lanecost.operators.causal.regression import with_effect
from lanecost.operators.partitioning import repartition_for_compute
from lanecost.operators.scalars import with_scalars
from lanecost.sources.tables import create_small_dataframe

CLUSTER_COLUMNS = {
    "order": "order_id",
    "seller": "seller_id",
    "customer_zip": "customer_zip_code_prefix",
}
BOOTSTRAP_REPLICATES = 500


def sandwich_standard_error(
    sum_of_squares: Sql, cluster_count: Sql, row_count: Sql
) -> Sql:
    """Build SQL for a cluster-robust standard error with the usual small-sample correction; null if undefined."""
    correction = f"try_divide({cluster_count}, {cluster_count} - 1) * try_divide({row_count} - 1, {row_count} - 4)"
    return f"if({cluster_count} > 1 AND {row_count} > 4, sqrt({sum_of_squares} * {correction}), NULL)"


def compute_clustered_errors(df: DataFrame, moments: DataFrame) -> DataFrame:
    """Compute robust standard errors at item level and clustered by order, seller and customer zip prefix.

    A row's influence on the effect is its residual divided by its cell's size, times the cell's
    sign. The sandwich variance is the sum of the squared per-cluster influence totals.
    """
    cluster_structs = [
        f"struct('{name}' AS cluster_by, string({key}) AS cluster)"
        for name, key in CLUSTER_COLUMNS.items()
    ]
    # Item-level errors need no grouping: a single dummy cluster sums the squared influences directly.
    cluster_structs.append("struct('item' AS cluster_by, '' AS cluster)")
    influences = with_residuals(df, moments).selectExpr(
        f"{CELL_SIGN} * residual / n AS influence",
        f"inline(array({comma_separated(cluster_structs)}))",
    )
    clusters = influences.groupBy("cluster_by", "cluster").agg(
        *named_columns(
            members="if(cluster_by = 'item', count(*), 1)",
            squares="if(cluster_by = 'item', sum(influence * influence), pow(sum(influence), 2))",
        )
    )
    level_totals = clusters.groupBy("cluster_by").agg(
        *named_columns(cluster_count="sum(members)", squares="sum(squares)")
    )
    cluster_levels = create_small_dataframe(
        df.sparkSession, zip(["item", *CLUSTER_COLUMNS]), "cluster_by string"
    )
    all_level_totals = cluster_levels.join(level_totals, "cluster_by", "left").fillna(
        0, ["cluster_count"]
    )
    return with_scalars(
        all_level_totals, with_effect(side_by_side(moments)).select("effect", "n_obs")
    ).selectExpr(
        "cluster_by",
        "cluster_count",
        "effect",
        f"nvl2(effect, {sandwich_standard_error('squares', 'cluster_count', 'n_obs')}, NULL) AS std_error",
        "try_divide(effect, std_error) AS t_value",
    )


def bootstrap(
    df: DataFrame,
    moments: DataFrame,
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row with the effect, standard error and 95% confidence interval from a Poisson bootstrap.

    Each order gets a Poisson(1) weight in each replicate. Resamples are never materialized: every
    task aggregates its weighted orders into two rows of partial sums per replicate.
    """
    measures = {
        "n0": "1 - treated",
        "n1": "treated",
        "amount0": "(1 - treated) * price",
        "amount1": "treated * price",
    }
    rng = RandomStream("bootstrap", seed)
    orders = df.groupBy("order_id", "post").agg(
        *named_columns(
            **{name: f"sum(double({expr}))" for name, expr in measures.items()}
        )
    )
    orders = orders.selectExpr(f"{rng.bits('order_id')} AS ticket", "post", *measures)
    orders = repartition_for_compute(
        orders, "ticket", work=replicates * sum(cell.n for cell in moments.collect())
    )
    weighted_orders = with_derived_columns(
        orders.selectExpr("*", f"explode(sequence(1, {replicates})) AS replicate"),
        level=rng.uniform("ticket", "replicate"),
        weight=unit_poisson_quantile("level"),
    )
    period_totals = weighted_orders.groupBy("replicate", "post").agg(
        *named_columns(**{name: f"sum(weight * {name})" for name in measures})
    )
    gap_expr = "try_divide(amount1, n1) - try_divide(amount0, n0)"
    estimates = period_totals.groupBy("replicate").agg(
        *named_columns(
            estimate=f"max(if(post = 1, {gap_expr}, NULL)) - max(if(post = 0, {gap_expr}, NULL))"
        )
    )
    summary = estimates.agg(
        *named_columns(
            std_error="stddev_samp(estimate)",
            ci_low="percentile(estimate, 0.025D)",
            ci_high="percentile(estimate, 0.975D)",
        )
    )
    return with_scalars(
        summary, with_effect(side_by_side(moments)).select("effect")
    ).select(
        "effect", lit(replicates).alias("replicates"), "std_error", "ci_low", "ci_high"
    )
