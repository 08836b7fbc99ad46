"""Explicit partitioning for the few steps where Spark's defaults would cause low parallelism or skew."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_WORK_PER_TASK = 1_000_000_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_compute(df: DataFrame, *key_cols: str, work: int = 0) -> DataFrame:
    """Hash-partition across all cores before a CPU-intensive step; ``work`` is its number of random draws.

    AQE sizes partitions by bytes and would otherwise coalesce these rows into very few tasks.
    """
    num_partitions = max(
        2 * df.sparkSession.sparkContext.defaultParallelism, work // _WORK_PER_TASK
    )
    # Avoid the session's shuffle partition count, or Spark would drop this shuffle as redundant.
    return df.repartition(
        num_partitions + (num_partitions == get_shuffle_partitions(df)), *key_cols
    )


def deduplicate_by_key(df: DataFrame, *key_cols: str) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame by key, assuming rows with the same key are identical.

    Spark deduplicates map-side before the shuffle for batch data, but not for streams. This adds that
    step for streams, so that a heavily duplicated message does not overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                {
                    **{name: batch[name] for name in key_cols},
                    "_row": np.arange(len(batch)),
                }
            )
            yield batch.take(
                indexed_keys.group_by(key_cols)
                .aggregate([("_row", "min")])["_row_min"]
                .to_numpy()
            )

    return (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    ).dropDuplicates(list(key_cols))
