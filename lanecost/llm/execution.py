"""Keeping the memory and the disk space of corpus jobs within bounds."""

import ctypes
from collections.abc import Callable, Iterator
from contextlib import suppress
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    call_function,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from lanecost.sources.files import ScratchFolder
from lanecost.sources.scratch import get_application_folder

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FILTER_BITS_PER_KEY = 32
_MAX_FILTER_WORDS = 1 << 22


def use_small_batches(spark: SparkSession) -> None:
    """Hand texts to Python a few megabytes at a time, unless the session has chosen a size.

    A task holds several numbers for each byte of its batch, so Spark's default would take gigabytes.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "2m")


def batch_udf(return_type: str) -> Callable[[Callable], Callable[..., Column]]:
    """Make a column function of one that turns all Arrow arrays of a task into as many arrays of results."""

    def define(
        process: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    ) -> Callable[..., Column]:
        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _release_memory_after(process(batches))

        run.__name__ = process.__name__
        return arrow_udf(run, return_type)

    return define


def map_batches(
    rows: DataFrame,
    process: Callable[[Iterator], Iterator[pa.RecordBatch]],
    columns: str,
) -> DataFrame:
    """``mapInArrow`` for a step that needs much memory while it runs."""
    return rows.mapInArrow(
        lambda batches: _release_memory_after(process(batches)), columns
    )


def _release_memory_after(results: Iterator) -> Iterator:
    """Spark keeps idle Python workers, and their allocators would each hold on to the peak of their last tasks."""
    yield from results
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError, OSError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)


def build_bitmap_filter(keys: DataFrame, *columns: str) -> Column:
    """A test that every row with one of these stored keys passes, and few others, to thin rows out before a join.

    It is a bitmap of the keys' hashes, of 32 MB at most. More keys than suit that size only let more
    other rows through.
    """
    words = min(_MAX_FILTER_WORDS, keys.count() * _FILTER_BITS_PER_KEY // 64 + 1)
    place = pmod(xxhash64(*columns), lit(words * 64)).cast("int")
    word, bit = shiftright(place, 6), place % 64
    filled = (
        keys.groupBy(word)
        .agg(bit_or(call_function("shiftleft", lit(1).cast("long"), bit)))
        .toArrow()
    )
    bitmap = np.zeros(words, np.int64)
    bitmap[filled[0].to_numpy()] = filled[1].to_numpy()
    one_row = keys.sparkSession.createDataFrame(pa.table({"bitmap": [bitmap]}))
    return getbit(one_row.scalar()[word], bit) == 1


class WorkTables:
    """The intermediate tables of one job, in the shared checkpoint folder.

    A stored step survives the loss of any executor, so its shuffle files are released at once.
    Adaptive execution can also split a hot key in a join with a stored aggregate, which it cannot
    do while the aggregate is part of the join's own stage. The tables go when the block is left.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = ScratchFolder(spark, get_application_folder(spark), label)
        self._count = 0

    def __enter__(self) -> Self:
        self._cleanup_before = self._spark.conf.get(_SHUFFLE_CLEANUP)
        self._spark.conf.set(_SHUFFLE_CLEANUP, "true")
        return self

    def __exit__(self, *_) -> None:
        self._spark.conf.set(_SHUFFLE_CLEANUP, self._cleanup_before)
        self._folder.remove()

    def store(self, rows: DataFrame, name: str) -> DataFrame:
        """Compute the rows now and return a scan of them."""
        self._count += 1
        path = f"{self._folder.path}/{self._count}-{name}"
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)
