"""L2-regularized linear models over numeric and one-hot features, with one solver for any feature count.

Newton's method converges in about five passes. Each pass is one aggregation that collects only the
summed gradient and nonzero Hessian entries to the driver, where conjugate gradients solve for the step.
"""

import math
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from lanecost.errors import NotConvergedError
from lanecost.functions.columns import (
    Sql,
    with_derived_columns,
    comma_separated,
    named_columns,
)
from lanecost.operators.risk.features import FeatureLayout

_MAX_ITERATIONS = 60
# Newton's method converges quadratically, so the step after one this small would be negligible.
_STEP_TOLERANCE = 1e-4
_RESIDUAL_TOLERANCE = 1e-11


class Loss(NamedTuple):
    """Per-row loss and its first two derivatives with respect to the score, as SQL over ``score`` and ``label``."""

    value: Sql
    slope: Sql
    curvature: Sql


SQUARED_LOSS = Loss("pow(score - label, 2) / 2", "score - label", "1D")
LOGISTIC_LOSS = Loss(
    "greatest(score, 0) + log1p(exp(-abs(score))) - label * score",
    "1 / (1 + exp(-score)) - label",
    "1 / (2 + 2 * cosh(score))",
)


class _SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def fit_linear(
    df: DataFrame, layout: FeatureLayout, loss: Loss, penalty: float, intercept: float
) -> np.ndarray:
    """Return the weights, intercept first, that minimize the mean loss plus ``penalty`` times the squared coefficients.

    Optimization starts from the ``intercept``-only model and halves any step that increases the loss.
    """
    weights = np.array([intercept] + [0.0] * len(layout.names))
    ridge = np.array([0.0] + [2 * penalty] * len(layout.names))
    step, best_loss = np.zeros(len(weights)), math.inf
    for _ in range(_MAX_ITERATIONS):
        trial_weights = weights + step
        trial_loss, gradient, hessian = _compute_loss_and_derivatives(
            df, layout, loss, trial_weights
        )
        trial_loss += ridge @ trial_weights**2 / 2
        if trial_loss > best_loss:
            step /= 2
        else:
            weights, best_loss = trial_weights, trial_loss
            step = -_solve_conjugate_gradient(
                hessian, ridge, gradient + ridge * weights
            )
        if np.abs(step).max() < _STEP_TOLERANCE:
            return weights + step
    raise NotConvergedError(
        f"The linear model did not settle within {_MAX_ITERATIONS} passes."
    )


def _solve_conjugate_gradient(
    matrix: _SparseMatrix, ridge: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve ``(matrix + diag(ridge)) @ x = rhs`` using conjugate gradients with a Jacobi preconditioner."""
    size = len(rhs)
    diagonal = ridge + np.bincount(
        matrix.rows, matrix.values * (matrix.rows == matrix.columns), size
    )
    solution = np.zeros(size)
    residual = rhs
    direction = rhs / diagonal
    norm_sq = initial_norm_sq = residual @ direction
    for _ in range(100 + 20 * size):
        if norm_sq <= _RESIDUAL_TOLERANCE**2 * initial_norm_sq:
            return solution
        matvec = ridge * direction + np.bincount(
            matrix.rows, matrix.values * direction[matrix.columns], size
        )
        step_size = norm_sq / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        previous_norm_sq = norm_sq
        norm_sq = residual @ (residual / diagonal)
        direction = residual / diagonal + norm_sq / previous_norm_sq * direction
    raise NotConvergedError(
        "The linear model's inputs are too nearly dependent; raise its penalty."
    )


def _compute_loss_and_derivatives(
    df: DataFrame, layout: FeatureLayout, loss: Loss, weights: np.ndarray
) -> tuple[float, np.ndarray, _SparseMatrix]:
    """Compute the mean loss, its gradient and its Hessian.

    Rows are first aggregated by combination of categorical levels. Within a group, every active
    one-hot feature equals the intercept's input of 1, so it can reuse the intercept's sums.
    """
    scored_df = layout.with_linear_score(layout.with_point(df), "score", weights)
    scored_df = with_derived_columns(
        scored_df, _loss=loss.value, _slope=loss.slope, _curvature=loss.curvature
    )
    dense_features = list(enumerate(["1D", *layout.numeric]))
    sum_exprs = {f"g{i}": f"sum(_slope * {x})" for i, x in dense_features}
    for (i, x), (j, y) in combinations_with_replacement(dense_features, 2):
        sum_exprs[f"h{i}_{j}"] = f"sum(_curvature * {x} * {y})"
    one_hot_indices = {
        f"hot{n}": position for n, position in enumerate(layout.hot_positions())
    }
    group_sums = scored_df.groupBy(*named_columns(**one_hot_indices)).agg(
        *named_columns(items="count(*)", loss="sum(_loss)", **sum_exprs)
    )

    # Pack the gradient, loss and row count into three extra rows of the Hessian to collect them together.
    size = len(weights)
    index_pairs = [(f"{name} + 1", 0) for name in one_hot_indices] + [
        (str(i), i) for i, _ in dense_features
    ]
    entries = [
        (row_idx, col_idx, f"h{i}_{j}")
        for (row_idx, i), (col_idx, j) in combinations_with_replacement(index_pairs, 2)
    ]
    entries += [(size, col_idx, f"g{i}") for col_idx, i in index_pairs]
    entries += [(size + 1, 0, "loss"), (size + 2, 0, "double(items)")]
    structs = [
        f"named_struct('a', {row_idx}, 'b', {col_idx}, 'value', {value})"
        for row_idx, col_idx, value in entries
    ]
    entries_df = group_sums.selectExpr(
        f"inline(array({comma_separated(structs)}))"
    ).dropna(subset=["a", "b"])
    row_idx, col_idx, totals = (
        column.to_numpy()
        for column in entries_df.groupBy("a", "b").sum("value").toArrow().columns
    )
    means = totals / totals[row_idx == size + 2]
    is_hessian = row_idx < size
    is_off_diagonal = (row_idx < size) & (row_idx != col_idx)
    hessian = _SparseMatrix(
        *(
            np.append(original[is_hessian], transposed[is_off_diagonal])
            for original, transposed in (
                (row_idx, col_idx),
                (col_idx, row_idx),
                (means, means),
            )
        )
    )
    return (
        means[row_idx == size + 1].item(),
        np.bincount(col_idx, means * (row_idx == size), size),
        hessian,
    )
