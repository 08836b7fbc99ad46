"""Item features available at purchase time, and their numeric encoding."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json, lit

from lanecost.functions.columns import (
    Sql,
    with_derived_columns,
    comma_separated,
    named_columns,
)
from lanecost.sources.schemas import ITEM_KEY
from lanecost.sources.scratch import materialize

NUMERIC_FEATURES = [
    "distance_km",
    "price",
    "freight_value",
    "payment_installments",
    "order_month",
]
CATEGORICAL_FEATURES = [
    "payment_type",
    "product_category_name",
    "customer_state",
    "seller_state",
]
LABEL = "is_problem_order"
# The fact columns that ``build_model_frame`` reads.
FRAME_INPUTS = [
    *ITEM_KEY,
    *CATEGORICAL_FEATURES,
    *NUMERIC_FEATURES[:-1],
    "purchase_ts",
    LABEL,
]

_REQUIRED_COLUMNS = [
    "customer_state",
    "seller_state",
    "price",
    "freight_value",
    "payment_installments",
    "purchase_ts",
]
HAS_MODEL_INPUTS = (
    "(" + " AND ".join(f"{column} IS NOT NULL" for column in _REQUIRED_COLUMNS) + ")"
)


def fill_unknown(df: DataFrame) -> DataFrame:
    """Fill null payment types and product categories with ``unknown``."""
    return df.fillna("unknown", ["payment_type", "product_category_name"])


def build_model_frame(facts: DataFrame, *extra_columns: Sql) -> DataFrame:
    """Select the key, nine features, label and any ``extra_columns`` from facts that have all required inputs."""
    valid_df = with_derived_columns(
        fill_unknown(facts.filter(HAS_MODEL_INPUTS)), order_month="month(purchase_ts)"
    )
    return valid_df.selectExpr(
        *ITEM_KEY, *CATEGORICAL_FEATURES, *NUMERIC_FEATURES, LABEL, *extra_columns
    )


def compute_class_distribution(df: DataFrame) -> DataFrame:
    """Return the row count and proportion of each observed label."""
    counts = df.groupBy(LABEL).agg(*named_columns(item_count="count(*)"))
    return with_derived_columns(
        counts, item_share="item_count / sum(item_count) OVER ()"
    )


def count_by_class(df: DataFrame, label_col: str = LABEL) -> tuple[int, int]:
    """Return the row counts for label 0 and label 1."""
    return tuple(
        df.selectExpr(
            f"count_if({label_col} = 0)", f"count_if({label_col} = 1)"
        ).first()
    )


def unpivot_feature_levels(
    df: DataFrame, *id_columns: str, features: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Unpivot categorical columns into (``feature``, ``level``) rows, dropping null levels."""
    return df.unpivot(list(id_columns), list(features), "feature", "level").filter(
        "level IS NOT NULL"
    )


def build_category_vocabulary(df: DataFrame) -> DataFrame:
    """Index each feature's levels in code point order, with their item count and problem rate."""
    grouped_levels = unpivot_feature_levels(df, LABEL).groupBy("feature", "level")
    return grouped_levels.agg(
        *named_columns(item_count="count(*)", problem_rate=f"avg({LABEL})")
    ).selectExpr(
        "feature",
        "level",
        "row_number() OVER (PARTITION BY feature ORDER BY level) - 1 AS position",
        "item_count",
        "problem_rate",
    )


@dataclass(frozen=True)
class FeatureLayout:
    """Feature vector layout: numeric features, then one-hot indicators with each first level dropped.

    Rows are encoded as a compact ``point`` array of numeric values and one level code per categorical
    feature, and are expanded only when a model needs the full vector. Code 0 sets no indicator. It
    represents the first (reference) level as well as unseen and null values.
    """

    numeric: list[str]
    levels: dict[str, list[str]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric: Sequence[str] = NUMERIC_FEATURES,
        categorical: Sequence[str] = CATEGORICAL_FEATURES,
    ) -> "FeatureLayout":
        """Collect the distinct levels of each categorical feature to define a model's one-hot inputs."""
        level_rows = (
            unpivot_feature_levels(df, features=categorical).distinct().collect()
        )
        levels = {
            name: sorted(row.level for row in level_rows if row.feature == name)
            for name in categorical
        }
        return cls(list(numeric), levels)

    @property
    def dimensions(self) -> int:
        """The length of the ``point`` array."""
        return len(self.numeric) + len(self.levels)

    @property
    def names(self) -> list[str]:
        """The input names, in feature vector order."""
        indicators = (
            f"{name}_{level}"
            for name, levels in self.levels.items()
            for level in levels[1:]
        )
        return [*self.numeric, *indicators]

    @property
    def inputs(self) -> list[tuple[int, int | None]]:
        """The (point axis, level code) of each input, in feature vector order. Numeric inputs have code None."""
        levels_by_axis = enumerate(self.levels.values(), len(self.numeric))
        indicators = (
            (axis, code)
            for axis, levels in levels_by_axis
            for code in range(1, len(levels))
        )
        return [*((axis, None) for axis in range(len(self.numeric))), *indicators]

    def with_point(self, df: DataFrame) -> DataFrame:
        """Add the ``point`` array of numeric values and level codes."""
        level_arrays = {
            f"_{name}_levels": _typed_literal(levels, "array<string>")
            for name, levels in self.levels.items()
        }
        code_exprs = [
            f"greatest(array_position(_{name}_levels, {name}) - 1, 0)"
            for name in self.levels
        ]
        point_expr = f"array({comma_separated([f'double({value})' for value in (*self.numeric, *code_exprs)])})"
        return with_derived_columns(df, **level_arrays, point=point_expr).drop(
            *level_arrays
        )

    def widen(self, point: Sql = "point") -> Sql:
        """Return SQL that expands a compact point into the full one-hot encoded feature array."""
        blocks = [f"slice({point}, 1, {len(self.numeric)})"]
        for code, _, size in self._blocks(point):
            full_one_hot = f"concat(array_repeat(0D, {code}), array(1D), array_repeat(0D, {size} - {code}))"
            blocks.append(f"slice({full_one_hot}, 2, {size})")
        return f"concat({comma_separated(blocks)})"

    def hot_positions(self, point: Sql = "point") -> list[Sql]:
        """Return SQL for the position of each categorical feature's active indicator, null if none is set."""
        return [
            f"if({code} > 0, {offset - 1} + {code}, NULL)"
            for code, offset, _ in self._blocks(point)
        ]

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add ``features`` as a dense vector, which gives trees the fastest lookup by index."""
        return (
            self.with_point(df)
            .withColumn("features", array_to_vector(expr(self.widen())))
            .drop("point")
        )

    def with_linear_score(
        self, points: DataFrame, output_col: str, weights: Sequence[float]
    ) -> DataFrame:
        """Add a linear model's output to rows that have a ``point``. The intercept is the first weight."""
        numeric_terms = [
            f"_weights[{axis + 1}] * point[{axis}]" for axis in range(len(self.numeric))
        ]
        categorical_terms = [
            f"coalesce(_weights[{position} + 1], 0D)"
            for position in self.hot_positions()
        ]
        weighted_df = with_derived_columns(
            points, _weights=_typed_literal(list(map(float, weights)), "array<double>")
        )
        return with_derived_columns(
            weighted_df,
            **{
                output_col: " + ".join(
                    ["_weights[0]", *numeric_terms, *categorical_terms]
                )
            },
        ).drop("_weights")

    def _blocks(self, point: Sql) -> list[tuple[Sql, int, int]]:
        """Return (level code expression, vector offset, indicator count) for each categorical feature."""
        blocks, offset = [], len(self.numeric)
        for axis, levels in enumerate(self.levels.values(), len(self.numeric)):
            blocks.append((f"int({point}[{axis}])", offset, len(levels[1:])))
            offset += len(levels[1:])
        return blocks


@dataclass(frozen=True)
class LevelTable:
    """Join-based version of the ``FeatureLayout`` encoding for jobs without a model. Supports any cardinality.

    ``codes`` has one row per ``feature`` and non-reference ``level``, and ``sizes`` counts those rows by feature.
    """

    numeric: list[str]
    sizes: dict[str, int]
    codes: DataFrame

    @classmethod
    def fit(cls, df: DataFrame) -> "LevelTable":
        """Build the code lookup table from the distinct levels in ``df``."""
        code_expr = "row_number() OVER (PARTITION BY feature ORDER BY level) - 1"
        codes = materialize(
            with_derived_columns(
                unpivot_feature_levels(df).distinct(), code=code_expr
            ).filter("code > 0"),
            "levels",
        )
        sizes = dict.fromkeys(CATEGORICAL_FEATURES, 0) | dict(
            codes.groupBy("feature").count().collect()
        )
        return cls(NUMERIC_FEATURES, sizes, codes)

    @property
    def dimensions(self) -> int:
        """The length of the ``point`` array."""
        return len(self.numeric) + len(self.sizes)

    def with_point(self, df: DataFrame) -> DataFrame:
        """Add the ``point`` array of numeric values and level codes."""
        values = [*self.numeric, *(f"coalesce(_{name}_code, 0)" for name in self.sizes)]
        point_expr = f"array({comma_separated([f'double({value})' for value in values])}) AS point"
        return self._with_codes(df).selectExpr(*df.columns, point_expr)

    def with_indicators(self, df: DataFrame) -> DataFrame:
        """Add ``feature_count`` and the ``hot_positions`` and ``hot_names`` of the active indicators."""
        *offsets, feature_count = accumulate(
            self.sizes.values(), initial=len(self.numeric)
        )
        position_exprs = [
            f"{offset - 1} + _{name}_code" for name, offset in zip(self.sizes, offsets)
        ]
        name_exprs = [
            f"nvl2(_{name}_code, concat('{name}_', {name}), NULL)"
            for name in self.sizes
        ]
        return self._with_codes(df).selectExpr(
            *df.columns,
            f"{feature_count} AS feature_count",
            f"array_compact(array({comma_separated(position_exprs)})) AS hot_positions",
            f"array_compact(array({comma_separated(name_exprs)})) AS hot_names",
        )

    def _with_codes(self, df: DataFrame) -> DataFrame:
        for name in self.sizes:
            lookup_df = self.codes.filter(f"feature = '{name}'").selectExpr(
                f"level AS {name}", f"code AS _{name}_code"
            )
            df = df.join(lookup_df, name, "left")
        return df


# Both encoders convert rows to points through ``with_point``.
Encoding = FeatureLayout | LevelTable


def one_hot_features(df: DataFrame, layout: LevelTable) -> DataFrame:
    """Return each row's key, numeric features, label and active one-hot indicators."""
    return layout.with_indicators(df).select(
        *ITEM_KEY, *layout.numeric, LABEL, "feature_count", "hot_positions", "hot_names"
    )


def _typed_literal(values: list, data_type: str) -> Column:
    # Use one JSON literal, which Spark constant-folds to an array, instead of one literal per value.
    return from_json(lit(json.dumps(values)), data_type)
