"""Helpers for passing input columns through a transformation without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

PACKED = "packed"


def pack(rows: DataFrame, *working_columns: Column) -> DataFrame:
    """Pack all input columns into one struct and select it alongside ``working_columns``."""
    return rows.select(struct("*").alias(PACKED), *working_columns)


def packed(name: str) -> Column:
    """Return an input column from the packed struct."""
    return col(PACKED)[name]


def unpack(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the input columns and append ``results``. A result replaces any input column of the same name."""
    result_names = {name.lower() for name in results}
    passthrough = [
        packed(name).alias(name)
        for name in rows.schema[PACKED].dataType.names
        if name.lower() not in result_names
    ]
    return rows.select(
        *passthrough, *(column.alias(name) for name, column in results.items())
    )


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")
