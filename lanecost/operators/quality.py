"""Data quality checks on an export: rule violations, item attrition and payment reconciliation."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from lanecost.functions.columns import (
    Sql,
    with_derived_columns,
    comma_separated,
    named_columns,
)
from lanecost.functions.geodesy import is_valid_coordinate
from lanecost.functions.numeric import to_cents, safe_divide, total
from lanecost.functions.timestamps import parse_timestamp
from lanecost.operators.cleaning import ORDER_TIMESTAMP_COLUMNS
from lanecost.operators.facts import CUSTOMER_POINT, SELLER_POINT
from lanecost.operators.master import ItemLookups
from lanecost.operators.risk.features import HAS_MODEL_INPUTS
from lanecost.sources.tables import TableReader, create_small_dataframe

# Differences between billed and paid amounts up to this many cents are ignored.
PAYMENT_TOLERANCE_CENTS = 100

MODELLED = "modelled"
# Reasons for excluding an item from the model, in order of precedence.
EXCLUSION_RULES = {
    "no_order": "has_purchase_text IS NULL",
    "no_purchase_time": "NOT has_purchase_text",
    "customer_unlocated": f"NOT {is_valid_coordinate(*CUSTOMER_POINT)}",
    "seller_unlocated": f"NOT {is_valid_coordinate(*SELLER_POINT)}",
    "missing_feature": f"NOT {HAS_MODEL_INPUTS}",
}


class Field(NamedTuple):
    """A column of a raw table."""

    table: str
    column: str


class ValueRule(NamedTuple):
    """A column validation rule whose ``broken`` predicate matches invalid values."""

    column: str
    name: str
    broken: Sql


# Maps each parent key to the foreign keys that reference it.
FOREIGN_KEYS = {
    Field("market_orders", "order_id"): [
        Field("order_items", "order_id"),
        Field("order_payments", "order_id"),
        Field("order_reviews", "order_id"),
    ],
    Field("products", "product_id"): [Field("order_items", "product_id")],
    Field("sellers", "seller_id"): [Field("order_items", "seller_id")],
    Field("customers", "customer_id"): [Field("market_orders", "customer_id")],
    Field("geolocation", "geolocation_zip_code_prefix"): [
        Field("customers", "customer_zip_code_prefix"),
        Field("sellers", "seller_zip_code_prefix"),
    ],
}
VALUE_RULES = {
    "market_orders": [
        ValueRule(raw_col, "unreadable", f"{parse_timestamp(raw_col)} IS NULL")
        for raw_col in ORDER_TIMESTAMP_COLUMNS.values()
    ],
    "order_items": [
        ValueRule("price", "not_positive", "price <= 0"),
        ValueRule("freight_value", "negative", "freight_value < 0"),
    ],
    "geolocation": [
        ValueRule("geolocation_lat", "out_of_range", "abs(geolocation_lat) > 90")
    ],
}
DUPLICATE_CHECK_TABLES = ["order_payments", "order_reviews", "geolocation"]


def raw_data_audit(read_table: TableReader) -> DataFrame:
    """Return the total, null and failed row counts for each table, column and rule."""
    check_results = [
        *(
            _check_foreign_keys(read_table, parent_key, foreign_keys)
            for parent_key, foreign_keys in FOREIGN_KEYS.items()
        ),
        *(
            _check_value_rules(table, read_table(table), rules)
            for table, rules in VALUE_RULES.items()
        ),
        *(
            _check_duplicates(table, read_table(table))
            for table in DUPLICATE_CHECK_TABLES
        ),
    ]
    columns = [
        "table_name",
        "column_name",
        "rule",
        "row_count",
        "null_rows",
        "failed_rows",
    ]
    return reduce(DataFrame.union, check_results).toDF(*columns)


def _check_foreign_keys(
    read_table: TableReader, parent_key: Field, foreign_keys: list[Field]
) -> DataFrame:
    """Count orphan rows with one aggregation instead of joins, so hot keys are pre-aggregated before the shuffle."""
    fields = enumerate([parent_key, *foreign_keys])
    tagged_keys = (
        read_table(field.table).selectExpr(f"{field.column} AS value", f"{n} AS source")
        for n, field in fields
    )
    count_exprs = {
        f"uses{n}": f"count_if(source = {n})" for n in range(len(foreign_keys) + 1)
    }
    finding_exprs = [
        f"""struct('{foreign_key.table}', '{foreign_key.column}', 'orphan', {total(f"uses{n}")},
            {total(f"if(value IS NULL, uses{n}, 0)")}, {total(f"if(value IS NULL OR uses0 > 0, 0, uses{n})")})"""
        for n, foreign_key in enumerate(foreign_keys, 1)
    ]
    return _explode_findings(
        reduce(DataFrame.union, tagged_keys)
        .groupBy("value")
        .agg(*named_columns(**count_exprs)),
        finding_exprs,
    )


def _check_value_rules(table: str, df: DataFrame, rules: list[ValueRule]) -> DataFrame:
    finding_exprs = [
        f"""struct('{table}', '{rule.column}', '{rule.name}', count(*), count_if({rule.column} IS NULL),
            count_if({rule.column} IS NOT NULL AND {rule.broken}))"""
        for rule in rules
    ]
    return _explode_findings(df, finding_exprs)


def _explode_findings(df: DataFrame, finding_exprs: list[Sql]) -> DataFrame:
    return df.selectExpr(
        f"array({comma_separated(finding_exprs)}) AS findings"
    ).selectExpr("inline(findings)")


def _check_duplicates(table: str, df: DataFrame) -> DataFrame:
    row_counts = df.groupBy(*df.columns).agg(*named_columns(copies="count(*)"))
    return row_counts.selectExpr(
        f"'{table}'", "'*'", "'repeated'", total("copies"), "0L", total("copies - 1")
    )


def classify_item_outcomes(read_table: TableReader) -> DataFrame:
    """Label each raw item with an ``outcome``: the first match in ``EXCLUSION_RULES``, or ``modelled``."""
    items = read_table("order_items")
    lookups = ItemLookups.from_tables(read_table)
    undated_orders = read_table("market_orders").filter(
        "order_purchase_timestamp IS NULL"
    )
    orders = with_derived_columns(lookups.orders, has_purchase_text="true").unionByName(
        undated_orders.selectExpr("order_id", "false AS has_purchase_text"),
        allowMissingColumns=True,
    )
    joined = items.join(lookups.sellers, "seller_id", "left").join(
        orders, "order_id", "left"
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in EXCLUSION_RULES.items()
    )
    return joined.selectExpr(
        *items.columns, f"CASE {when_clauses} ELSE '{MODELLED}' END AS outcome"
    )


def summarize_attrition(outcomes: DataFrame) -> DataFrame:
    """Aggregate item count, item share and revenue by outcome, zero-filling outcomes with no items."""
    all_outcomes = create_small_dataframe(
        outcomes.sparkSession, zip([*EXCLUSION_RULES, MODELLED]), "outcome string"
    )
    outcome_totals = outcomes.groupBy("outcome").agg(
        *named_columns(item_count="count(*)", price_total="sum(price)")
    )
    item_share = safe_divide("item_count", "sum(item_count) OVER ()")
    summary = all_outcomes.join(outcome_totals, "outcome", "left").fillna(0)
    return summary.selectExpr(
        "outcome", "item_count", f"{item_share} AS item_share", "price_total"
    )


def payment_reconciliation(
    items: DataFrame,
    payments: DataFrame,
    tolerance_cents: int = PAYMENT_TOLERANCE_CENTS,
) -> DataFrame:
    """Return orders with no items, no payments, or payments outside the tolerance of price plus freight."""

    def to_cents_or_zero(amount_col: str) -> Sql:
        return f"coalesce({to_cents(amount_col)}, 0)"

    billed = items.selectExpr(
        "order_id",
        f"{to_cents_or_zero('price')} + {to_cents_or_zero('freight_value')} AS billed",
    )
    paid = payments.selectExpr(
        "order_id", "payment_sequential", f"{to_cents_or_zero('payment_value')} AS paid"
    )
    entries = billed.unionByName(paid.distinct(), allowMissingColumns=True)
    orders = with_derived_columns(
        entries.groupBy("order_id").agg(
            *named_columns(billed="sum(billed)", paid="sum(paid)")
        ),
        billed_cents="coalesce(billed, 0)",
        paid_cents="coalesce(paid, 0)",
        gap_cents="paid_cents - billed_cents",
        finding=f"""CASE
            WHEN billed IS NULL THEN 'no_items'
            WHEN paid IS NULL THEN 'no_payment'
            WHEN gap_cents > {tolerance_cents} THEN 'overpaid'
            WHEN gap_cents < -{tolerance_cents} THEN 'underpaid' END""",
    )
    return orders.filter("finding IS NOT NULL").drop("billed", "paid")
