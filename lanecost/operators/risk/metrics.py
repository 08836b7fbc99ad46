"""Binary classification metrics for the predicted ``probability`` of a problem item."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lanecost.functions.columns import (
    Sql,
    with_derived_columns,
    comma_separated,
    named_columns,
)
from lanecost.functions.numeric import safe_divide, total
from lanecost.operators.ordering import (
    assign_range_blocks,
    repartition_by_block,
    exclusive_running_sum,
)
from lanecost.operators.risk.features import LABEL
from lanecost.operators.risk.scoring import CUTOFFS_PCT, TIERS, risk_tier
from lanecost.sources.tables import create_small_dataframe


def roc_auc(
    scored_df: DataFrame, group_cols: Sequence[str] = (), score_col: str = "probability"
) -> DataFrame:
    """Return ``positives``, ``negatives`` and the exact area under the ROC curve, ``auc``, for each group.

    Uses the Mann-Whitney U statistic: each positive counts 1 per lower-scored negative and 0.5 per tied one.
    Pairs are counted within each score range block first, then across blocks.
    """
    score_counts = scored_df.groupBy(*group_cols, score_col).agg(
        *named_columns(positives=f"sum({LABEL})", negatives=f"sum(1 - {LABEL})")
    )
    lower_negatives_in_block = exclusive_running_sum(
        "negatives",
        f"PARTITION BY {comma_separated([*group_cols, 'block'])} ORDER BY {score_col}",
    )
    partitioned_df = repartition_by_block(
        assign_range_blocks(score_counts, *group_cols, score_col)
    )
    pair_counts = with_derived_columns(
        partitioned_df, wins=f"positives * ({lower_negatives_in_block} + negatives / 2)"
    )
    block_totals = pair_counts.groupBy(*group_cols, "block").agg(
        *named_columns(
            positives="sum(positives)", negatives="sum(negatives)", wins="sum(wins)"
        )
    )
    cross_block_window = (
        f"PARTITION BY {comma_separated(group_cols)} ORDER BY block"
        if group_cols
        else "ORDER BY block"
    )
    return (
        with_derived_columns(
            block_totals, lower=exclusive_running_sum("negatives", cross_block_window)
        )
        .groupBy(*group_cols)
        .agg(
            *named_columns(
                positives=total("positives"),
                negatives=total("negatives"),
                auc="try_divide(sum(wins + double(positives) * lower), double(sum(positives)) * sum(negatives))",
            )
        )
    )


def classification_report(
    scored_df: DataFrame, cutoffs_pct: Sequence[int] = CUTOFFS_PCT
) -> DataFrame:
    """Return per-class precision, recall and F1, their macro and weighted averages, and accuracy at each cutoff.

    The confusion matrices for all cutoffs are computed in a single pass. Zero divided by zero gives 0.
    """

    def build_confusion_matrix(cutoff: int) -> Sql:
        is_predicted_positive = f"probability > {cutoff} / 100"
        return f"""struct({cutoff} AS cutoff_pct,
            count_if({LABEL} = 0) AS support0, count_if({LABEL} = 0 AND NOT {is_predicted_positive}) AS right0,
            count_if({LABEL} = 1) AS support1, count_if({LABEL} = 1 AND {is_predicted_positive}) AS right1)"""

    def build_report_row(name: str, metric_template: Sql, support: Sql) -> Sql:
        metric_exprs = [
            f"{metric_template.format(metric)} AS {metric}"
            for metric in ("precision", "recall", "f1")
        ]
        return f"struct('{name}' AS row_name, {comma_separated(metric_exprs)}, {support} AS support, accuracy)"

    class_metrics = {}
    for label, other_label in ((0, 1), (1, 0)):
        predicted_count = f"(right{label} + support{other_label} - right{other_label})"
        class_metrics[f"precision_{label}"] = safe_divide(
            f"right{label}", predicted_count
        )
        class_metrics[f"recall_{label}"] = safe_divide(
            f"right{label}", f"support{label}"
        )
        class_metrics[f"f1_{label}"] = safe_divide(
            f"2 * right{label}", f"{predicted_count} + support{label}"
        )
    report_rows = [
        build_report_row("0", "{0}_0", "support0"),
        build_report_row("1", "{0}_1", "support1"),
        build_report_row("macro", "({0}_0 + {0}_1) / 2", "items"),
        build_report_row(
            "weighted",
            safe_divide("{0}_0 * support0 + {0}_1 * support1", "items"),
            "items",
        ),
    ]
    confusion_matrices = scored_df.selectExpr(
        f"array({comma_separated([build_confusion_matrix(cutoff) for cutoff in cutoffs_pct])}) AS matrices"
    )
    metrics_df = with_derived_columns(
        confusion_matrices.selectExpr("inline(matrices)"),
        items="support0 + support1",
        accuracy=safe_divide("right0 + right1", "items"),
        **class_metrics,
    )
    return metrics_df.selectExpr(
        "cutoff_pct", f"inline(array({comma_separated(report_rows)}))"
    )


def summarize_risk_tiers(scored_df: DataFrame) -> DataFrame:
    """Return each risk tier's item and problem counts, average score, problem rate and share of all problems."""
    tier_stats = scored_df.groupBy(
        *named_columns(risk_tier=risk_tier("probability"))
    ).agg(
        *named_columns(
            item_count="count(*)",
            problem_count=f"sum({LABEL})",
            avg_score="avg(probability)",
        )
    )
    all_tiers = create_small_dataframe(
        scored_df.sparkSession, zip(TIERS), "risk_tier string"
    )
    return with_derived_columns(
        all_tiers.join(tier_stats, "risk_tier", "left").fillna(
            0, ["item_count", "problem_count"]
        ),
        problem_rate="try_divide(problem_count, item_count)",
        problem_share="try_divide(problem_count, sum(problem_count) OVER ())",
    )
