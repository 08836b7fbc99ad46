"""Helpers for aliasing expressions in ``select`` and ``agg``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# A column name or any other Spark SQL expression.
Sql = str


def named_columns(**expressions: Sql | Column) -> list[Column]:
    """Return one aliased column per keyword argument, e.g. ``named_columns(items="count(*)")``."""
    return [
        expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def with_derived_columns(rows: DataFrame, /, **expressions: Sql | Column) -> DataFrame:
    """Append derived columns. Each expression may reference the columns defined before it."""
    if all(isinstance(value, str) for value in expressions.values()):
        return rows.selectExpr(
            "*", *(f"{value} AS `{name}`" for name, value in expressions.items())
        )
    return rows.select("*", *named_columns(**expressions))


def double(value: float) -> Sql:
    """Return a double literal. Spark would parse an unsuffixed ``1.5`` as a decimal."""
    return f"({float(value)!r}D)"


def comma_separated(names: list[str] | tuple[str, ...]) -> Sql:
    """Join names with commas, as in an argument list."""
    return ", ".join(names)
