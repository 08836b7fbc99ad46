"""Approximate nearest neighbour search by inner product, using one vantage-point tree per shard.

Rows are skipped if the id is null, or if the vector is null, empty, all zeros or has a null or
non-finite component. Duplicate rows count once. Only vectors of the same dimension are compared.
Other columns are ignored, and the result is empty if either input is empty.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, exists, lit

from lanecost.llm.vectors import grid
from lanecost.llm.vectors.best_matches import Vectors
from lanecost.llm.vectors.vantage_tree import TREE_COLUMNS, VantageTree

_PROBES = 48
_FACTOR_STEP = 0.75


def build_index(
    vectors: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    rows_per_shard: int = grid.ROWS_PER_SHARD,
    leaf_size: int = 48,
) -> grid.Shards:
    """Index all valid vectors. The index's ``rows`` is a regular DataFrame that can be saved for later searches."""
    shards = grid.assign_shards(
        _nonzero_vectors(vectors, id_column, vector_column), rows_per_shard
    )

    def build_tree(shard: pa.Table) -> pa.Table:
        tree = VantageTree.grow(Vectors.of(shard), leaf_size).to_table()
        for name in ("shard", "dimension"):
            tree = tree.append_column(name, shard[name][: tree.num_rows])
        return tree

    trees = shards.rows.groupBy("shard", "dimension").applyInArrow(
        build_tree, f"{TREE_COLUMNS}, shard long, dimension int"
    )
    return grid.Shards(trees, shards.count)


def nearest_neighbours(
    index: grid.Shards,
    queries: DataFrame,
    k: int,
    *,
    factor: float = 6.0,
    min_recall: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    queries_per_block: int = grid.QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's approximate top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and exact ``score``.

    A query never matches its own id, and ties are broken by the smaller id. The search is exact when
    ``factor`` is 1; larger values prune more of each tree. The recall loss depends on the data, so each task
    first evaluates the factor on a sample of its queries and lowers it until recall reaches ``min_recall``.
    """
    if k < 1 or factor < 1:
        raise ValueError("k and factor must be at least 1.")

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        tree, (query_vectors, _) = (
            VantageTree.from_table(shard),
            Vectors.of(query_block).distinct(),
        )
        return tree.search(
            query_vectors,
            k,
            _tune_factor_for_recall(tree, query_vectors, k, factor, min_recall),
        ).to_table()

    return grid.search_shards(
        index,
        _nonzero_vectors(queries, id_column, vector_column),
        search_shard,
        k,
        queries_per_block,
    )


def recall(approximate_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact matches present in ``approximate_df``, or 1.0 if ``exact_df`` is empty."""
    join_keys = ["query_id", "vec_id"]
    hits = exact_df.select(join_keys).join(
        approximate_df.select(*join_keys, lit(1).alias("hit")).distinct(),
        join_keys,
        "left",
    )
    return hits.agg(coalesce(avg(coalesce("hit", lit(0))), lit(1.0))).first()[0]


def _nonzero_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    return grid.select_valid_vectors(df, id_column, vector_column).filter(
        exists("vector", lambda x: x != 0)
    )


def _tune_factor_for_recall(
    tree: VantageTree, queries: Vectors, k: int, factor: float, min_recall: float
) -> float:
    if factor == 1 or min_recall <= 0:
        return factor
    sampled_queries = queries.take(
        np.random.default_rng(0).permutation(len(queries.ids))[:_PROBES]
    )

    def find_match_pairs(candidate_factor: float) -> set[tuple[int, int]]:
        rows, columns, _ = tree.search(sampled_queries, k, candidate_factor).settle()
        return set(zip(rows.tolist(), columns.tolist()))

    exact_pairs = find_match_pairs(1)
    while factor > 1 and len(find_match_pairs(factor) & exact_pairs) < min_recall * len(
        exact_pairs
    ):
        factor = max(1, factor * _FACTOR_STEP)
    return factor
