"""Running top-k matches for a block of queries within a single shard."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

# Tolerance relative to the product of the two norms, well above an inner product's rounding error.
_RELATIVE_SLACK = 1e-11
_MAX_BUFFERED_PAIRS = 1_000_000
_COMPONENTS_PER_CHUNK = 1 << 16


class Vectors(NamedTuple):
    """Vector ids and the corresponding matrix, with one vector per row."""

    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Self:
        """Read ``vec_id`` and ``vector`` from a non-empty table whose vectors all have the same dimension."""
        values = table["vector"].combine_chunks().flatten().to_numpy()
        return cls(table["vec_id"].to_numpy(), values.reshape(table.num_rows, -1))

    def take(self, rows: np.ndarray) -> Self:
        """Select rows by index array or boolean mask."""
        return type(self)(self.ids[rows], self.values[rows])

    def lengths(self) -> np.ndarray:
        """Return the L2 norm of each vector."""
        return np.linalg.norm(self.values, axis=1)

    def distinct(self) -> tuple[Self, np.ndarray]:
        """Return deduplicated rows in deterministic order, and each row's zero-based id rank among equal vectors."""
        row_bytes = (
            np.ascontiguousarray(self.values).view(f"V{self.values[0].nbytes}").ravel()
        )
        group_ids = np.unique(row_bytes, return_inverse=True)[1]
        rows = np.unique(
            np.column_stack([group_ids, self.ids]), axis=0, return_index=True
        )[1]
        return self.take(rows), np.arange(len(rows)) - np.searchsorted(
            group_ids[rows], group_ids[rows]
        )


def inner_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute each ``dot(left[rows[i]], right[columns[i]])``. Unlike matmul, equal pairs give identical results."""
    products = np.empty(len(rows), left.dtype)
    chunk_size = max(1, _COMPONENTS_PER_CHUNK // left.shape[1])
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.einsum(
            "ij,ij->i", left[rows[chunk]], right[columns[chunk]]
        )
    return products


class TopKAccumulator:
    """Buffers each query's potential top-k pairs by approximate score, then rescores them exactly."""

    def __init__(self, queries: Vectors, candidates: Vectors, k: int):
        self._queries = queries
        self._candidates = candidates
        self._k = k
        self._slack = _RELATIVE_SLACK * queries.lengths() * candidates.lengths().max()
        self._best_scores = np.full((len(queries.ids), k), -np.inf)
        self._held = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        self._unsettled = 0

    def floor(self, rows: np.ndarray) -> np.ndarray:
        """Return the score threshold below which candidates can safely be pruned, for each given query."""
        return self._best_scores[rows, 0] - self._slack[rows]

    def offer(self, rows: np.ndarray, columns: np.ndarray, scores: np.ndarray) -> None:
        """Add a query-by-candidate score matrix. Pairs scored ``-inf`` are excluded."""
        scores[self._queries.ids[rows, None] == self._candidates.ids[columns]] = -np.inf
        meets_threshold = scores.max(axis=1, initial=-np.inf) >= self.floor(rows)
        rows = rows[meets_threshold]
        scores = scores[meets_threshold]
        merged = np.hstack([self._best_scores[rows], scores])
        self._best_scores[rows] = np.partition(merged, -self._k, axis=1)[:, -self._k :]

        row_idx, col_idx = np.nonzero(
            (scores >= self.floor(rows)[:, None]) & (scores > -np.inf)
        )
        self._held.append((rows[row_idx], columns[col_idx], scores[row_idx, col_idx]))
        self._unsettled += len(row_idx)
        if self._unsettled > _MAX_BUFFERED_PAIRS:
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Trim to the top k and return query rows, candidate rows and exact scores. Ties go to the smaller id."""
        rows, columns, approx_scores = map(np.concatenate, zip(*self._held))
        meets_threshold = approx_scores >= self.floor(rows)
        rows = rows[meets_threshold]
        columns = columns[meets_threshold]
        scores = inner_products(
            self._queries.values, self._candidates.values, rows, columns
        )
        if (
            scores.dtype.kind == "i"
            and (np.abs(approx_scores[meets_threshold]) >= 2.0**63).any()
        ):
            raise OverflowError(
                "An inner product does not fit in 64 bits; scale the vectors down."
            )

        order = np.lexsort((self._candidates.ids[columns], -scores, rows))
        top_k = order[
            np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < self._k
        ]
        self._held, self._unsettled = [(rows[top_k], columns[top_k], scores[top_k])], 0
        return self._held[0]

    def to_table(self) -> pa.Table:
        """Return the top-k pairs as a table of ``query_id``, ``vec_id`` and ``score``."""
        rows, columns, scores = self.settle()
        return pa.table(
            {
                "query_id": self._queries.ids[rows],
                "vec_id": self._candidates.ids[columns],
                "score": scores,
            }
        )
