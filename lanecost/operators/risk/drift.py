"""Feature drift between scoring requests and the baseline data that the model was built on."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from lanecost.functions.columns import with_derived_columns, double, named_columns
from lanecost.operators.ordering import with_running_total
from lanecost.operators.risk.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from lanecost.sources.tables import create_small_dataframe

_QUANTILE_BINS = 10
# Added to every bin count to keep the logarithm finite for empty bins.
_SMOOTHING = double(0.5)


def compute_population_stability(
    baseline_df: DataFrame, requests_df: DataFrame
) -> DataFrame:
    """Return the population stability index ``psi``, ``bin_count`` and both row counts for each ``feature``.

    Numeric features are binned at the baseline deciles, with boundary values in the lower bin. Each
    baseline category gets its own bin, and all other values share one extra bin. A PSI above 0.25 is
    commonly taken as a reason to retrain. It is null if either input is empty.
    """
    boundaries = compute_decile_boundaries(baseline_df)
    combined_df = _with_source_indicators(baseline_df, in_model=1).union(
        _with_source_indicators(requests_df, in_model=0)
    )
    # Include these bins even when empty. The null bin holds categories that are absent from the baseline.
    required_bins = [
        (name, str(bin_index), 0, 0)
        for name in NUMERIC_FEATURES
        for bin_index in range(len(boundaries[name]) + 1)
    ]
    required_bins += [(name, None, 0, 0) for name in CATEGORICAL_FEATURES]
    required_bins = create_small_dataframe(
        baseline_df.sparkSession,
        required_bins,
        "feature string, bin string, modelled long, sent long",
    )

    bin_exprs = {
        name: " + ".join(
            [
                "0",
                *(f"int({name} > {double(boundary)})" for boundary in boundaries[name]),
            ]
        )
        for name in boundaries
    }
    binned_df = combined_df.withColumns(
        {name: expr(f"string({bin_expr})") for name, bin_expr in bin_exprs.items()}
    )
    value_counts = _aggregate_bin_counts(
        binned_df.unpivot(["modelled", "sent"], None, "feature", "bin")
    )
    has_own_bin = col("feature").isin(NUMERIC_FEATURES) | (col("modelled") > 0)
    bin_counts = _aggregate_bin_counts(
        value_counts.withColumn("bin", when(has_own_bin, col("bin"))).unionByName(
            required_bins
        )
    )

    def smoothed_proportion(count_col: str) -> str:
        return f"({count_col} + {_SMOOTHING}) / sum({count_col} + {_SMOOTHING}) OVER (PARTITION BY feature)"

    return (
        with_derived_columns(
            bin_counts, m=smoothed_proportion("modelled"), r=smoothed_proportion("sent")
        )
        .groupBy("feature")
        .agg(
            *named_columns(
                bin_count="int(count(*))",
                model_rows="sum(modelled)",
                request_rows="sum(sent)",
                psi="if(sum(modelled) > 0 AND sum(sent) > 0, sum((r - m) * ln(r / m)), NULL)",
            )
        )
    )


def compute_decile_boundaries(df: DataFrame) -> dict[str, list[float]]:
    """Return the exact deciles of each numeric feature, sorted and deduplicated."""
    row_count = df.count()
    numeric_df = df.select(*(col(name).cast("double") for name in NUMERIC_FEATURES))
    value_counts = (
        numeric_df.unpivot([], NUMERIC_FEATURES, "feature", "value")
        .groupBy("feature", "value")
        .count()
    )
    # Every feature has the same row count, so one global running total modulo that count gives per-feature ranks.
    ranked_df = with_derived_columns(
        with_running_total(value_counts, "through", "count", "feature", "value"),
        before=f"(through - count) % {row_count or 1}",
    )
    decile_ranks = [
        -(-decile * row_count // _QUANTILE_BINS) for decile in range(1, _QUANTILE_BINS)
    ]
    boundary_rows = ranked_df.filter(
        " OR ".join(f"{rank} - before BETWEEN 1 AND count" for rank in decile_ranks)
    ).collect()
    return {
        name: sorted(row.value for row in boundary_rows if row.feature == name)
        for name in NUMERIC_FEATURES
    }


def _with_source_indicators(df: DataFrame, in_model: int) -> DataFrame:
    return with_derived_columns(
        df.select(*NUMERIC_FEATURES, *CATEGORICAL_FEATURES),
        modelled=str(in_model),
        sent=str(1 - in_model),
    )


def _aggregate_bin_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("feature", "bin").agg(
        *named_columns(modelled="sum(modelled)", sent="sum(sent)")
    )
