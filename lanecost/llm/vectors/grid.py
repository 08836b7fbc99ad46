"""Distributed search over vector shards and query blocks, both of bounded size."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

ROWS_PER_SHARD = 32_768
QUERIES_PER_BLOCK = 8_192
_MIN_SHARDS = 8

# Takes a shard and a query block and returns each query's top matches as query_id, vec_id and score.
ShardSearch = Callable[[pa.Table, pa.Table], pa.Table]


@dataclass(frozen=True)
class Shards:
    """Sharded rows with ``vec_id``, ``vector``, ``dimension`` and a ``shard`` index in ``[0, count)``."""

    rows: DataFrame
    count: int


def select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, element_type: str = "double"
) -> DataFrame:
    """Select ``vec_id``, ``vector`` and ``dimension`` for rows with a non-null id and a non-empty, finite vector."""
    vector = col(vector_column)
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return df.filter(
        col(id_column).isNotNull() & (size(vector) > 0) & is_finite
    ).select(
        col(id_column).cast("long").alias("vec_id"),
        vector.cast(f"array<{element_type}>").alias("vector"),
        size(vector).alias("dimension"),
    )


def assign_shards(vectors: DataFrame, rows_per_shard: int) -> Shards:
    """Assign shards by hashing the id, so that duplicate vectors do not cause skew."""
    num_shards = max(_MIN_SHARDS, math.ceil(vectors.count() / rows_per_shard))
    return Shards(
        vectors.withColumn("shard", pmod(xxhash64("vec_id"), lit(num_shards))),
        num_shards,
    )


def search_shards(
    shards: Shards,
    queries: DataFrame,
    search_fn: ShardSearch,
    k: int,
    queries_per_block: int,
) -> DataFrame:
    """Search every shard with every query block and return ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Nothing is broadcast or collected. Each (shard, block) pair returns at most ``k`` rows per query.
    """
    num_blocks = max(1, math.ceil(queries.count() / queries_per_block))
    candidates = shards.rows.withColumn(
        "block", explode(sequence(lit(0).cast("long"), lit(num_blocks - 1)))
    )
    query_blocks = queries.withColumns(
        {
            "block": pmod(xxhash64("vec_id"), lit(num_blocks)),
            "shard": explode(sequence(lit(0).cast("long"), lit(shards.count - 1))),
        }
    )

    def search_group(shard: pa.Table, block: pa.Table) -> pa.Table:
        return (
            search_fn(shard, block)
            if shard.num_rows and block.num_rows
            else pa.table({})
        )

    group_keys = ("shard", "block", "dimension")
    score_type = queries.schema["vector"].dataType.elementType.simpleString()
    # Re-alias the columns to avoid ambiguous references when both sides come from the same DataFrame.
    cogrouped = candidates.groupBy(*group_keys).cogroup(
        query_blocks.toDF(*query_blocks.columns).groupBy(*group_keys)
    )
    matches = cogrouped.applyInArrow(
        search_group, f"query_id long, vec_id long, score {score_type}"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
