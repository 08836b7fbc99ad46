"""Baseline aggregates over the whole fact table, shared by all projections."""

from pyspark.sql import DataFrame

from lanecost.functions.columns import double, named_columns
from lanecost.functions.timestamps import floor_days
from lanecost.operators.facts import PAID_FREIGHT

DAYS_PER_MONTH = 30.4
# Assumed shipping cost per item when there are no items with paid freight.
FALLBACK_FREIGHT = 20.0

DATASET_MONTHS = f"greatest({floor_days('min(purchase_ts)', 'max(purchase_ts)')} / {double(DAYS_PER_MONTH)}, 1D)"
MEAN_PAID_FREIGHT = f"coalesce(avg({PAID_FREIGHT}), {double(FALLBACK_FREIGHT)})"


def compute_dataset_span(facts: DataFrame) -> DataFrame:
    """Return one row with ``dataset_months``, the months from the first to the last purchase (at least 1)."""
    return facts.agg(*named_columns(dataset_months=DATASET_MONTHS))


def compute_mean_paid_freight(facts: DataFrame) -> DataFrame:
    """Return one row with ``assumed_freight``, the imputed cost of a free shipment."""
    return facts.agg(*named_columns(assumed_freight=MEAN_PAID_FREIGHT))


def compute_span_and_freight(facts: DataFrame) -> DataFrame:
    """Compute ``dataset_months`` and ``assumed_freight`` in a single scan."""
    return facts.agg(
        *named_columns(dataset_months=DATASET_MONTHS, assumed_freight=MEAN_PAID_FREIGHT)
    )
