"""Numeric helpers shared by the reports."""

from lanecost.functions.columns import Sql


def flag(condition: Sql) -> Sql:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


def total(amount: Sql) -> Sql:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return f"coalesce(sum({amount}), 0)"


def safe_divide(numerator: Sql, denominator: Sql) -> Sql:
    """Divide, returning 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def clip_to_unit(value: Sql) -> Sql:
    """Clip a non-null value to the range [0, 1]."""
    return f"least(greatest({value}, 0D), 1D)"


def to_cents(amount: Sql) -> Sql:
    """Convert a monetary amount to integer cents, rounding half away from zero."""
    return f"(bigint(signum({amount})) * floor(abs({amount}) * 100 + 0.5D))"
