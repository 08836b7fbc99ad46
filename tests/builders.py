"""Test data builders. All IDs, locations and amounts are synthetic."""

import csv
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lanecost.sources.schemas import EXPORT_SCHEMAS, INPUT_SCHEMAS
from lanecost.sources.tables import input_path, create_small_dataframe

BEFORE = datetime(2017, 6, 1)
AFTER = datetime(2018, 6, 1)

_DEFAULT_FACT = {
    "order_item_id": ("bigint", 1),
    "product_id": ("string", "p"),
    "seller_id": ("string", "s"),
    "price": ("double", 100.0),
    "freight_value": ("double", 10.0),
    "purchase_ts": ("timestamp_ntz", BEFORE),
    "product_category_name": ("string", "lamps"),
    "customer_zip_code_prefix": ("bigint", 1),
    "customer_state": ("string", "AA"),
    "seller_state": ("string", "AA"),
    "payment_type": ("string", "voucher"),
    "payment_installments": ("int", 1),
    "customer_lat": ("double", 0.0),
    "customer_lng": ("double", 0.0),
    "seller_lat": ("double", 0.0),
    "seller_lng": ("double", 0.0),
    "distance_km": ("double", 100.0),
    "is_problem_order": ("int", 0),
    "cost_to_serve": ("double", 10.0),
    "cost_pct_of_order": ("double", 0.1),
}
_TABLE_KEYS = {
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": [],
    "geolocation": [],
    "order_updates": ["update_id", "order_id", "changed_at", "received_at"],
    "score_requests": ["request_id", "requested_at"],
    "policy_scenarios": ["scenario_id", "threshold", "drop_rate", "profit_margin"],
    "warehouse_costs": [
        "warehouse_state",
        "monthly_running_cost",
        "monthly_stocking_cost",
    ],
    "haul_rates": ["from_km", "parcel_base", "parcel_per_kg", "bulk_per_kg"],
}
_TABLES_ALLOWING_DUPLICATES = {
    "order_payments",
    "order_reviews",
    "geolocation",
    "order_updates",
    "score_requests",
}
_EDGE_CASE_CATEGORIES = [
    "",
    " ",
    'a "b", c',
    "line\r\nbreak",
    "back\\slash'",
    "#",
    "～",
    "\U0001f4e6",
]


def table(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    """Build a DataFrame with the named input table's schema. Omitted columns are null."""
    schema = StructType.fromDDL(INPUT_SCHEMAS[name])
    return create_small_dataframe(
        spark, ([row.get(column) for column in schema.names] for row in rows), schema
    )


def facts(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build item facts with defaults for omitted columns. Rows without an ``order_id`` get a unique one."""
    schema = ", ".join(
        [
            "order_id string",
            *(f"{name} {data_type}" for name, (data_type, _) in _DEFAULT_FACT.items()),
        ]
    )
    records = (
        [
            row.get("order_id", f"o{i:06d}"),
            *(row.get(name, default) for name, (_, default) in _DEFAULT_FACT.items()),
        ]
        for i, row in enumerate(rows)
    )
    return create_small_dataframe(spark, records, schema)


def make_did_fact(treated: int, post: int, price: float | None, **overrides) -> dict:
    """Build a fact row for one group and period of the free-shipping difference-in-differences analysis."""
    return {
        "price": price,
        "freight_value": 0.0 if treated else 10.0,
        "purchase_ts": AFTER if post else BEFORE,
        **overrides,
    }


def values(df: DataFrame, expression: str) -> list:
    """Evaluate a SQL expression for every row and collect the results into a list."""
    return [row[0] for row in df.selectExpr(expression).collect()]


def write_csv_export(source: str, target: Path) -> str:
    """Write the export tables as CSV files in reversed column order, and return the new folder."""
    target.mkdir()
    for name in EXPORT_SCHEMAS:
        arrow_table = pq.read_table(input_path(source, name))
        with open(target / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(file, arrow_table.column_names[::-1])
            writer.writeheader()
            writer.writerows(arrow_table.to_pylist())
    return str(target)


def write_dirty_copy(source: str, target: Path) -> None:
    """Copy the tables in random row order, injecting nulls, duplicates, edge-case strings and seller key skew."""
    rng = np.random.default_rng(7)
    for name in INPUT_SCHEMAS:
        original = pq.read_table(input_path(source, name))
        if name in _TABLES_ALLOWING_DUPLICATES:
            # Rows sharing a key must stay identical, so deduplicate first and add duplicates after corrupting values.
            original = original.group_by(
                original.column_names, use_threads=False
            ).aggregate([])
        columns = {
            column: np.array(cells, object)
            for column, cells in original.to_pydict().items()
        }
        for column, cells in columns.items():
            if column in ("product_category_name", "customer_state", "payment_type"):
                edge_case_indices = np.flatnonzero(rng.random(len(cells)) < 0.08)
                cells[edge_case_indices] = [
                    _EDGE_CASE_CATEGORIES[index % len(_EDGE_CASE_CATEGORIES)]
                    for index in edge_case_indices
                ]
            if (name, column) == ("order_items", "seller_id"):
                cells[rng.random(len(cells)) < 1 / 3] = cells[0]
            if (
                column not in _TABLE_KEYS.get(name, original.column_names[:1])
                and name != "sellers"
            ):
                cells[rng.random(len(cells)) < 0.015] = None
        indices = rng.permutation(len(original))
        if name in _TABLES_ALLOWING_DUPLICATES:
            indices = rng.permutation(
                np.concatenate(
                    [indices, indices[: len(indices) // 20], np.repeat(indices[0], 200)]
                )
            )
        dirty_table = pa.table(
            {column: list(cells) for column, cells in columns.items()},
            schema=original.schema,
        )
        pq.write_table(dirty_table.take(indices), input_path(str(target), name))
