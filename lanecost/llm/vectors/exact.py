"""Exact top-k search by inner product, pruned with segment statistics (Hwang, Han and Ahn, 2012).

Split two vectors into segments of equal width. Their squared distance is at least the width times the
summed squared differences of the segments' means and standard deviations, and narrower segments
give a tighter bound. Since ``2 dot(q, x) = |q|^2 + |x|^2 - distance^2``, this gives an upper bound on the score.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, transform, when
from pyspark.sql.types import IntegralType

from lanecost.llm.vectors import grid
from lanecost.llm.vectors.best_matches import TopKAccumulator, Vectors, inner_products

_CANDIDATES_PER_STEP = 128
_REFINEMENT = 4


def quantize(vector: Column | str, scale: float) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null and non-finite components become null."""
    return transform(
        vector, lambda x: when(F.abs(x) < float("inf"), floor(x.cast("double") * scale))
    )


def top_matches(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    rows_per_shard: int = grid.ROWS_PER_SHARD,
    queries_per_block: int = grid.QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` matches by inner product: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Scores are exact integers if both inputs hold integers, and doubles otherwise. A query never
    matches its own id, and ties go to the smaller id. Rows with a null id are dropped, as are vectors
    that are null, empty or contain a null or non-finite component. Duplicate rows count once. Only
    vectors of the same dimension are compared. Other columns are ignored; an empty input gives no matches.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    inputs = vectors, queries
    is_integral = all(
        isinstance(df.schema[vector_column].dataType.elementType, IntegralType)
        for df in inputs
    )
    element_type = "long" if is_integral else "double"
    vectors, queries = (
        grid.select_valid_vectors(df, id_column, vector_column, element_type)
        for df in inputs
    )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return search_shard(Vectors.of(shard), Vectors.of(block).distinct()[0], k)[
            0
        ].to_table()

    return grid.search_shards(
        grid.assign_shards(vectors, rows_per_shard),
        queries,
        search,
        k,
        queries_per_block,
    )


def search_shard(
    candidates: Vectors, queries: Vectors, k: int
) -> tuple[TopKAccumulator, int]:
    """Return the top-k matches and the number of pairs that were fully scored after pruning."""
    candidates, duplicate_rank = candidates.distinct()
    # Among duplicates of a vector, only those with the k + 1 smallest ids can be in the top k.
    candidates = candidates.take(duplicate_rank <= k)
    # Sort by descending norm so that the pruning threshold rises early.
    candidates = candidates.take(np.argsort(-candidates.lengths(), kind="stable"))
    query_vecs = queries.values.astype(float)
    shard_vecs = candidates.values.astype(float)
    widths = _widths(query_vecs.shape[1])
    levels = [
        (segment_statistics(query_vecs, width), segment_statistics(shard_vecs, width))
        for width in widths
    ]

    top_k = TopKAccumulator(queries, candidates, k)
    num_scored = 0
    for start in range(0, len(shard_vecs), _CANDIDATES_PER_STEP):
        rows = np.arange(len(query_vecs))
        columns = np.arange(start, min(start + _CANDIDATES_PER_STEP, len(shard_vecs)))
        for query_stats, candidate_stats in levels:
            meets_threshold = (
                query_stats[rows] @ candidate_stats[columns].T
                >= top_k.floor(rows)[:, None]
            )
            row_mask = meets_threshold.any(axis=1)
            column_mask = meets_threshold.any(axis=0)
            rows = rows[row_mask]
            columns = columns[column_mask]
        row_idx, col_idx = np.nonzero(meets_threshold[row_mask][:, column_mask])
        scores = np.full((len(rows), len(columns)), -np.inf)
        scores[row_idx, col_idx] = inner_products(
            query_vecs, shard_vecs, rows[row_idx], columns[col_idx]
        )
        top_k.offer(rows, columns, scores)
        num_scored += len(row_idx)
    return top_k, num_scored


def segment_statistics(values: np.ndarray, width: int) -> np.ndarray:
    """Compute each vector's segment means and standard deviations, scaled to preserve its norm.

    The distance between two output rows is a lower bound on the distance between the original vectors.
    Because norms are preserved, their inner product is the corresponding upper bound on the score.
    """
    segments = np.pad(values, [(0, 0), (0, -values.shape[1] % width)]).reshape(
        len(values), -1, width
    )
    return np.sqrt(width) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


def _widths(dimension: int) -> list[int]:
    """Return segment widths in descending order, from the full dimension down to 2."""
    widths = [2]
    while widths[-1] < dimension:
        widths.append(min(dimension, widths[-1] * _REFINEMENT))
    return widths[::-1]
