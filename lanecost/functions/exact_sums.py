"""Reproducible floating-point sums, independent of row order and partitioning.

An ordinary sum rounds after every addition, so its last digits vary between runs, which affects
downstream ties, ranks and model splits. This module splits each value into three parts aligned to
fixed binary grids (Demmel and Nguyen, "Fast reproducible floating-point summation", 2013). Addition
within a grid is exact, so totals can be merged and rows subtracted without drift.

This holds for at least a billion values per group, provided their magnitudes sum to less than
2**37. Beyond that, the result is as accurate as an ordinary sum.
"""

from lanecost.functions.columns import Sql, double, comma_separated

_GRID_STEPS = (2.0**-16, 2.0**-40, 2.0**-64)


def split_exactly(value: Sql) -> Sql:
    """Split a double into an array of grid-aligned parts, most significant first."""
    parts, remainder = [], f"({value})"
    for step in _GRID_STEPS:
        # Doubles of this magnitude are one step apart, so adding the shift rounds to the grid.
        shift = double(1.5 * 2.0**52 * step)
        parts.append(f"({remainder} + {shift} - {shift})")
        remainder = f"({remainder} - {parts[-1]})"
    return f"array({comma_separated(parts)})"


def sum_parts(parts: Sql) -> Sql:
    """Sum split values, or their partial sums, element-wise. Nulls are ignored."""
    return f"array(sum({parts}[0]), sum({parts}[1]), sum({parts}[2]))"


def mean_of_parts(parts: Sql, count: Sql) -> Sql:
    """Return the mean of ``count`` values from their summed parts, or null if there are no values."""
    return f"try_divide({parts}[0] + ({parts}[1] + {parts}[2]), {count})"
