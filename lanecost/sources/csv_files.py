"""Read and write UTF-8 CSV files with headers (RFC 4180), preserving text exactly."""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from lanecost.errors import MissingInputError, UnusableDataError
from lanecost.functions.columns import Sql
from lanecost.sources import csv_ranges
from lanecost.sources.files import Location
from lanecost.sources.tables import create_small_dataframe

SPLIT_BYTES = 128 << 20

# Spark would otherwise escape quotes with a backslash, trim whitespace, and rewrite line breaks inside quotes.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}
_RANGE_SCHEMA = "path string, start long, end long"

# Serialize the parsing code with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(csv_ranges)


def write_csv(df: DataFrame, path: str) -> None:
    """Write one CSV file per partition, each with a header, to a new directory."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_written_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read ``write_csv`` output with the given schema. Its layout is known, and each file is one task's output."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, charToEscapeQuoteEscaping='"', mode="FAILFAST"
    )
    return reader.schema(schema).csv(path, enforceSchema=False)


def read_csv(
    spark: SparkSession, path: str, schema: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read a CSV file or directory, selecting the schema's columns by header name.

    Files may differ in column order and extra columns, and each record may end in LF, CRLF or CR.
    Blank lines are skipped. Empty fields, ``NaN`` and infinities become null. The job fails on any
    other value that cannot be cast to its type, on a record whose field count differs from the header's,
    and on an unclosed quote. Uncompressed files are split into ranges of ``split_bytes``, even if they
    contain multiline records; the split size does not affect the result.
    """
    location = Location(spark, path)
    if not location.exists():
        raise MissingInputError(f"There is no CSV file or folder at {path}.")
    fields = StructType.fromDDL(schema)
    file_sizes = location.data_files()
    columns = fields.names
    ranges = [
        (file, *bounds)
        for file, size in file_sizes.items()
        for bounds in _split_byte_ranges(file, size, split_bytes)
    ]
    num_partitions = sum(file_sizes.values()) // SPLIT_BYTES

    def parallelize_ranges(rows: Iterable[tuple], range_schema: str) -> DataFrame:
        """Create a DataFrame of ranges, repartitioning if the input needs more than the default parallelism."""
        df = create_small_dataframe(spark, rows, range_schema)
        return (
            df.repartition(num_partitions)
            if num_partitions > spark.sparkContext.defaultParallelism
            else df
        )

    def parse_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            records
            for batch in batches
            for part in batch.to_pylist()
            for records in csv_ranges.parse_range(part, columns)
        )

    splits = _propagate_parse_state(
        _probe_ranges(parallelize_ranges(ranges, _RANGE_SCHEMA)), columns
    )
    splits = parallelize_ranges(
        splits,
        f"{_RANGE_SCHEMA}, header array<string>, header_bytes long, starts_inside boolean",
    )
    string_schema = StructType([StructField(name, StringType()) for name in columns])
    return splits.mapInArrow(parse_ranges, string_schema).selectExpr(
        *map(_cast_field, fields)
    )


def _split_byte_ranges(
    file: str, size: int, split_bytes: int
) -> list[tuple[int, int | None]]:
    starts = (
        [0]
        if file.endswith(csv_ranges.COMPRESSED_SUFFIXES)
        else range(0, size, split_bytes)
    )
    return list(zip(starts, [*starts[1:], None]))


def _probe_ranges(ranges_df: DataFrame) -> list[Row]:
    """Collect one small row of probe results per range, sorted by path and start offset."""
    probe_schema = StructType.fromDDL(csv_ranges.PROBE_COLUMNS)
    arrow_type = to_arrow_type(probe_schema)

    @arrow_udf(probe_schema)
    def probe(parts: pa.Array) -> pa.Array:
        return pa.array(
            [csv_ranges.probe_range(**part) for part in parts.to_pylist()], arrow_type
        )

    probed_df = ranges_df.withColumn("found", probe(struct("*"))).select(
        *ranges_df.columns, "found.*"
    )
    return sorted(probed_df.collect(), key=attrgetter("path", "start"))


def _propagate_parse_state(
    probe_results: list[Row], columns: list[str]
) -> Iterator[tuple]:
    """Yield each range with its file's header and whether it starts inside a quoted field."""
    for file, group in groupby(probe_results, attrgetter("path")):
        ranges, in_quotes = list(group), False
        header, header_bytes = ranges[0].header, ranges[0].header_bytes
        if not header:
            continue
        if missing := [name for name in columns if name not in header]:
            raise UnusableDataError(f"{file} lacks the columns {', '.join(missing)}.")
        for part in ranges:
            yield file, part.start, part.end, header, header_bytes, in_quotes
            in_quotes = part.if_inside if in_quotes else part.if_outside


def _cast_field(field: StructField) -> Sql:
    column = field.name
    sql_type = field.dataType.simpleString()
    if field.dataType == StringType():
        return column
    cast_exprs = [f"try_cast({column} AS {sql_type})"]
    if isinstance(field.dataType, IntegralType):
        # Spreadsheets and DataFrame libraries write integers as 3.0 when a column contains nulls.
        cast_exprs.append(
            f"try_cast(regexp_replace({column}, '[.]0*$', '') AS {sql_type})"
        )
    error_expr = f"raise_error(concat('Column {column} needs a {sql_type} but holds: ', {column}))"
    value_expr = (
        f"if({column} IS NULL, NULL, coalesce({', '.join(cast_exprs)}, {error_expr}))"
    )
    if field.dataType == DoubleType():
        value_expr = (
            f"if(abs({value_expr}) < double('Infinity'), {cast_exprs[0]}, NULL)"
        )
    return f"{value_expr} AS {column}"
