"""Locale-independent number formatting for display."""

from lanecost.functions.columns import Sql


def _format_two_decimals(pattern: str, value: Sql) -> Sql:
    # Round to eight decimal places first so that floating-point error does not affect halfway cases.
    return (
        f"nvl2({value}, format_string('{pattern}', round(round({value}, 8), 2)), NULL)"
    )


def format_money(amount: Sql) -> Sql:
    """Format an amount as currency, e.g. 23.4 as ``BRL 23.40``. Nulls are preserved."""
    return _format_two_decimals("BRL %.2f", amount)


def format_percent(ratio: Sql) -> Sql:
    """Format a ratio as a percentage, e.g. 1.425 as ``142.50%``. Nulls are preserved."""
    return _format_two_decimals("%.2f%%", f"({ratio}) * 100")
