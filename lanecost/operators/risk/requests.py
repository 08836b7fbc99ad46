"""Validation, encoding and scoring of risk requests for planned shipments."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from lanecost.functions.columns import Sql, with_derived_columns, named_columns
from lanecost.operators.partitioning import deduplicate_by_key
from lanecost.operators.risk.features import (
    NUMERIC_FEATURES,
    LevelTable,
    unpivot_feature_levels,
    fill_unknown,
)
from lanecost.operators.risk.scoring import Scorer, with_decisions, with_factors
from lanecost.operators.scalars import with_scalars


class Limits(NamedTuple):
    """Inclusive valid range of a numeric field and its default when missing."""

    lowest: int
    highest: int
    default: int


IS_ACCEPTED = "status = 'accepted'"
# Valid ranges and defaults for numeric request fields.
REQUEST_LIMITS = {
    "price": Limits(1, 10_000, default=120),
    "freight_value": Limits(0, 1_000, default=25),
    "distance_km": Limits(1, 5_000, default=450),
    "payment_installments": Limits(1, 24, default=2),
    "order_month": Limits(1, 12, default=7),
}


def if_accepted(value: Sql) -> Sql:
    """Build a SQL expression that returns ``value`` for accepted requests and null otherwise."""
    return f"if({IS_ACCEPTED}, {value}, NULL)"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``, fill defaults and add a validation ``status``. Supports streaming input."""
    defaults = {name: limits.default for name, limits in REQUEST_LIMITS.items()}
    in_range = " AND ".join(
        f"{name} BETWEEN {low} AND {high}"
        for name, (low, high, _) in REQUEST_LIMITS.items()
    )
    filled = fill_unknown(deduplicate_by_key(requests, "request_id")).fillna(defaults)
    return with_derived_columns(
        filled, status=f"if({in_range}, 'accepted', 'rejected')"
    )


def encode_request_features(validated: DataFrame, layout: LevelTable) -> DataFrame:
    """Encode validated requests with the training feature layout. Rejected requests get null indicators."""
    return layout.with_indicators(validated).select(
        "request_id",
        "status",
        *NUMERIC_FEATURES,
        "feature_count",
        *named_columns(
            hot_positions=if_accepted("hot_positions"),
            hot_names=if_accepted("hot_names"),
        ),
    )


def score_requests(
    validated: DataFrame, scorer: Scorer, factor_count: int = 3
) -> DataFrame:
    """Return each request's probability, predicted class, risk tier and top factors, all null if rejected."""
    scored = with_factors(validated.filter(IS_ACCEPTED), scorer).selectExpr(
        "request_id",
        "status",
        "probability",
        f"slice(factors.feature, 1, {factor_count}) AS top_factors",
    )
    rejected = validated.filter(f"NOT {IS_ACCEPTED}").select("request_id", "status")
    return with_decisions(
        scored.unionByName(rejected, allowMissingColumns=True)
    ).select(
        "request_id", "status", "probability", "predicted", "risk_tier", "top_factors"
    )


def find_unseen_levels(validated: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Find out-of-vocabulary categorical levels, which a model would silently score as the reference level."""
    levels = (
        unpivot_feature_levels(validated, "requested_at")
        .groupBy("feature", "level")
        .agg(
            *named_columns(
                request_count="count(*)",
                first_seen="min(requested_at)",
                last_seen="max(requested_at)",
            )
        )
    )
    unseen = levels.join(vocabulary, ["feature", "level"], "left_anti")
    return with_scalars(
        unseen, validated.selectExpr("count(*) AS requests")
    ).selectExpr(
        "feature",
        "level",
        "request_count",
        "request_count / requests AS request_share",
        "first_seen",
        "last_seen",
    )
