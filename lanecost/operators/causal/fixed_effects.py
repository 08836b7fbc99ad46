"""Estimate the free-shipping effect with product, seller and month fixed effects.

By the Frisch-Waugh-Lovell theorem, it is enough to partial the fixed effects out of the price and
both regressors, then regress the residuals. Product effects are removed exactly by demeaning.
Seller and month effects are estimated by solving a sparse linear system with conjugate gradients.
The matrix and vectors stay in DataFrames, matrix-vector products are computed with joins, and only
dot products are collected to the driver.
"""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from lanecost.errors import NotConvergedError
from lanecost.functions.columns import (
    Sql,
    with_derived_columns,
    double,
    comma_separated,
    named_columns,
)
from lanecost.functions.numeric import total
from lanecost.functions.timestamps import month_label
from lanecost.operators.causal.design import POLICY_DATE, regression_rows
from lanecost.sources.scratch import IterationState, materialize
from lanecost.sources.tables import create_small_dataframe

# The solver stops when the relative error bound of every coefficient is below this threshold.
TOLERANCE = 2e-4
MAX_ROUNDS = 1_000

_VARIABLES = ("treated", "treated_post", "price")
_EACH = range(len(_VARIABLES))
# A regressor is treated as collinear if less than this fraction of its sum of squares remains.
_ABSORPTION_TOLERANCE = 1e-11
# A residual below this fraction of a variable's sum of squares is floating-point noise.
_CONVERGENCE_TOLERANCE = 1e-24
_NODE_COLUMNS = ["node", "items", "diagonal"]
_SCHEMA = (
    "term string, coefficient double, n_obs bigint, product_count bigint, seller_count bigint, "
    "month_count bigint, rounds int"
)


def fit_fixed_effects(
    facts: DataFrame, policy_date: date = POLICY_DATE, max_rounds: int = MAX_ROUNDS
) -> DataFrame:
    """Estimate the ``treated`` and ``treated_post`` coefficients. Unidentified coefficients are null."""
    design_df = regression_rows(
        facts.dropna(subset=["purchase_ts", "product_id"]), policy_date
    )
    system = _System.build(design_df)
    cross_products, rounds = _absorb_fixed_effects(system, max_rounds)
    coefficients = _compute_coefficients(cross_products, system.scale)
    result_rows = [
        (term, value, *system.sizes, rounds)
        for term, value in zip(_VARIABLES, coefficients)
    ]
    return create_small_dataframe(facts.sparkSession, result_rows, _SCHEMA)


@dataclass(frozen=True)
class _System:
    """Normal equations for the seller and month effects (nodes), after demeaning by product."""

    links: DataFrame
    overlaps: DataFrame
    nodes: DataFrame
    within_products: np.ndarray
    scale: np.ndarray
    sizes: tuple[int, int, int, int]

    @classmethod
    def build(cls, df: DataFrame) -> "_System":
        """Build the system. ``links`` counts items per product and node; ``overlaps`` counts them per node pair."""
        df = with_derived_columns(
            df,
            seller="concat('s', seller_id)",
            month=f"concat('m', {month_label('purchase_ts')})",
        )
        sum_exprs = named_columns(
            items="count(*)",
            **{f"sum{i}": f"sum(double({_VARIABLES[i]}))" for i in _EACH},
        )
        cross_product_exprs = [
            f"sum(double({a}) * {b})" for a in _VARIABLES for b in _VARIABLES
        ]
        products = df.groupBy("product_id").agg(
            *sum_exprs,
            *named_columns(crossed=f"array({comma_separated(cross_product_exprs)})"),
        )
        # Every iteration shuffles by product, so replace the long string IDs with numeric surrogate keys.
        products = materialize(
            with_derived_columns(products, product="monotonically_increasing_id()"),
            "products",
        )
        product_means = products.selectExpr(
            "product_id",
            "product",
            "items AS size",
            *(f"sum{i} / items AS mean{i}" for i in _EACH),
        )

        item_nodes = df.selectExpr("*", "explode(array(seller, month)) AS node")
        links = materialize(
            item_nodes.groupBy("product_id", "node")
            .agg(*sum_exprs)
            .join(product_means, "product_id"),
            "links",
        )
        seller_month_counts = df.groupBy("seller", "month").agg(
            *named_columns(items="count(*)")
        )
        overlaps = seller_month_counts.selectExpr(
            "items", "stack(2, seller, month, month, seller) AS (node, other)"
        )
        nodes = links.groupBy("node").agg(
            *named_columns(
                items="sum(items)",
                diagonal="sum(items * (1 - items / size))",
                **{f"target{i}": f"sum(sum{i} - items * mean{i})" for i in _EACH},
            )
        )
        nodes = materialize(nodes, "nodes")

        n_obs, product_count, raw_cross_products, demeaned_cross_products = (
            products.selectExpr(
                total("items"),
                "count(*)",
                _sum_matrix_sql("crossed[{i} * 3 + {j}]"),
                _sum_matrix_sql("crossed[{i} * 3 + {j}] - sum{i} * sum{j} / items"),
            ).first()
        )
        node_counts = nodes.selectExpr(
            "count_if(node LIKE 's%')", "count_if(node LIKE 'm%')"
        ).first()
        return cls(
            links=links.select("product", "node", "items", "size"),
            overlaps=materialize(overlaps, "overlaps"),
            nodes=nodes.filter("diagonal > 0"),
            within_products=np.array(demeaned_cross_products),
            scale=np.diag(raw_cross_products),
            sizes=(n_obs, product_count, *node_counts),
        )

    def with_image(self, state: DataFrame) -> DataFrame:
        """Add an ``image`` column per variable: the system matrix multiplied by its search ``direction``."""
        directions = state.select("node", *(f"direction{i}" for i in _EACH))
        product_means = (
            self.links.join(directions, "node")
            .groupBy("product")
            .agg(
                *named_columns(
                    **{f"mean{i}": f"sum(items * direction{i} / size)" for i in _EACH}
                )
            )
        )
        demeaning_terms = self.links.join(product_means, "product").selectExpr(
            "node", *(f"-items * mean{i} AS part{i}" for i in _EACH)
        )
        overlap_terms = self.overlaps.join(directions, "node").selectExpr(
            "other", *(f"items * direction{i}" for i in _EACH)
        )
        node_sums = (
            demeaning_terms.union(overlap_terms)
            .groupBy("node")
            .agg(*named_columns(**{f"part{i}": f"sum(part{i})" for i in _EACH}))
        )
        matvec_exprs = (f"items * direction{i} + part{i} AS image{i}" for i in _EACH)
        return state.join(node_sums, "node").selectExpr(*state.columns, *matvec_exprs)


def _sum_matrix_sql(entry_template: str) -> Sql:
    """Build SQL for a square matrix of sums, with one row and column per variable."""
    rows = [
        comma_separated([total(entry_template.format(i=i, j=j)) for j in _EACH])
        for i in _EACH
    ]
    return f"array({comma_separated([f'array({row})' for row in rows])})"


class _Step(NamedTuple):
    """One conjugate gradient step for all three variables.

    ``length`` is the step size (alpha), and ``carry`` is the weight of the current search direction
    in the next one (beta). ``explained`` is the resulting reduction in the cross-product matrix.
    """

    length: np.ndarray
    carry: np.ndarray
    explained: np.ndarray

    @classmethod
    def measure(cls, state: DataFrame, scale: np.ndarray) -> "_Step":
        """Compute the step in one aggregation, deriving the next residual norm from the same sums."""
        dot_products = state.selectExpr(
            _sum_matrix_sql("direction{i} * image{j}"),
            _sum_matrix_sql("direction{i} * residual{j}"),
            _sum_matrix_sql("residual{i} * residual{j} / diagonal"),
            _sum_matrix_sql("residual{i} * image{j} / diagonal"),
            _sum_matrix_sql("image{i} * image{j} / diagonal"),
        )
        curvature, direction_dot_residual, *norm_terms = map(
            np.array, dot_products.first()
        )
        norm, cross_term, matvec_norm = map(np.diag, norm_terms)
        is_active = (norm > _CONVERGENCE_TOLERANCE * scale) & (np.diag(curvature) > 0)
        step_size = np.divide(
            np.diag(direction_dot_residual),
            np.diag(curvature),
            out=np.zeros_like(norm),
            where=is_active,
        )
        next_norm = np.maximum(
            norm - 2 * step_size * cross_term + step_size**2 * matvec_norm, 0
        )
        linear_term = step_size[:, None] * direction_dot_residual
        return cls(
            length=step_size,
            carry=np.divide(next_norm, norm, out=np.zeros_like(norm), where=is_active),
            explained=linear_term
            + linear_term.T
            - np.outer(step_size, step_size) * curvature,
        )

    def take(self, state: DataFrame) -> DataFrame:
        """Apply this step and return the updated residuals and search directions."""
        residuals = [
            f"(residual{i} - {double(self.length[i])} * image{i})" for i in _EACH
        ]
        return state.selectExpr(
            *_NODE_COLUMNS,
            *(f"{residuals[i]} AS residual{i}" for i in _EACH),
            *(
                f"{residuals[i]} / diagonal + {double(self.carry[i])} * direction{i} AS direction{i}"
                for i in _EACH
            ),
        )


def _absorb_fixed_effects(system: _System, max_rounds: int) -> tuple[np.ndarray, int]:
    """Partial out all fixed effects and return the residual cross products and the iteration count."""
    state = system.nodes.selectExpr(
        *_NODE_COLUMNS,
        *(f"target{i} AS residual{i}" for i in _EACH),
        *(f"target{i} / diagonal AS direction{i}" for i in _EACH),
    )
    checkpoints = IterationState("effects")
    cross_products = system.within_products
    previous_reduction = np.zeros(len(_VARIABLES))
    for rounds in range(1, max_rounds + 1):
        state = checkpoints.advance(system.with_image(state))
        step = _Step.measure(state, system.scale)
        cross_products = cross_products - step.explained
        reduction = np.diag(step.explained)
        # Estimate the remaining error by assuming the recent reduction rate lasts as many iterations again.
        squared_errors = np.where(
            reduction > 0, rounds * (reduction + previous_reduction) / 2, 0
        )
        if _has_converged(cross_products, squared_errors, system.scale):
            return cross_products, rounds
        state = step.take(state)
        previous_reduction = reduction
    raise NotConvergedError(
        f"The fixed effects did not settle within {max_rounds} iterations."
    )


def _partial_out_weights(
    cross_products: np.ndarray, scale: np.ndarray, term: int
) -> np.ndarray | None:
    """Return weights that partial the other regressor out of ``term``, or None if no variation remains."""
    other_term = 1 - term
    weights = np.eye(len(cross_products))[term]
    if (
        cross_products[other_term, other_term]
        > _ABSORPTION_TOLERANCE * scale[other_term]
    ):
        weights[other_term] = (
            -cross_products[term, other_term] / cross_products[other_term, other_term]
        )
    return (
        weights
        if weights @ cross_products @ weights > _ABSORPTION_TOLERANCE * scale[term]
        else None
    )


def _compute_coefficients(
    cross_products: np.ndarray, scale: np.ndarray
) -> list[float | None]:
    term_weights = (
        _partial_out_weights(cross_products, scale, term) for term in (0, 1)
    )
    return [
        (
            None
            if w is None
            else float(w @ cross_products[:, 2] / (w @ cross_products @ w))
        )
        for w in term_weights
    ]


def _has_converged(
    cross_products: np.ndarray, squared_errors: np.ndarray, scale: np.ndarray
) -> bool:
    """Check whether the estimated remaining error is within tolerance for every coefficient.

    The error in a cross product is bounded by the product of the two variables' errors, so the
    bound is second order and shrinks quickly.
    """
    errors = np.sqrt(np.abs(squared_errors))
    for term, coefficient in enumerate(_compute_coefficients(cross_products, scale)):
        if coefficient is not None:
            weights = _partial_out_weights(cross_products, scale, term)
            residual_ss = weights @ cross_products @ weights
            regressor_error = np.abs(weights) @ errors
            magnitude = max(abs(coefficient), 1e-9 * np.sqrt(scale[2] / scale[term]))
            if (
                regressor_error**2 > TOLERANCE * residual_ss
                or regressor_error * errors[2] > TOLERANCE * residual_ss * magnitude
            ):
                return False
    return True
