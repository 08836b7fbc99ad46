"""Helpers for plain Parquet I/O and small in-memory DataFrames."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanecost.errors import MissingInputError
from lanecost.sources.files import Location
from lanecost.sources.schemas import INPUT_SCHEMAS

# Reads a table by name, for example ``Workspace.read`` or ``spark.table``.
TableReader = Callable[[str], DataFrame]


def input_path(folder: str, name: str) -> str:
    """Return the Parquet path of an input table, which may be a single file or a folder."""
    return f"{folder}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or folder with the declared schema of the named input table."""
    if not Location(spark, path).exists():
        raise MissingInputError(
            f"The table '{name}' is missing: it has not been loaded, and there is no {path}."
        )
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named table from a folder of Parquet inputs."""
    return read_parquet(spark, input_path(folder, name), name)


def parquet_writer(df: DataFrame) -> Callable[[str], None]:
    """Return a function that writes ``df`` to a new folder. Unlike Snappy, Zstandard compresses unique string keys."""
    return df.write.option("compression", "zstd").parquet


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as model coefficients.

    Converting through Arrow embeds the rows in the query plan, so reading them starts no Python worker.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
