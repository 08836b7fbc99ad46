"""A vantage-point tree over one shard (Yianilos, 1993), with batched search for a block of queries.

Inner products are not a metric. Scaling a shard into the unit ball and adding one component puts
every vector on the unit sphere, where the nearest point to a query has the largest inner product
(Bachrach et al., 2014). The triangle inequality applies to that distance.

The tree is stored implicitly in the row order. A node is a range of rows whose first half is no farther
from the node's vantage point than its radius, and whose second half is no nearer. The first row of the
second half stores the vantage point's position and the radius.
"""

from collections.abc import Callable
from typing import Self

import numpy as np
import pyarrow as pa

from lanecost.llm.vectors.best_matches import TopKAccumulator, Vectors

TREE_COLUMNS = "position int, vec_id long, vector array<double>, copy_no int, vantage int, radius double"
_NO_NODE = -1
# Tolerance for distances near zero, where the square root loses half of the digits of precision.
_DISTANCE_SLACK = 1e-6


class VantageTree:
    """A vantage-point tree, stored as a shard's rows in tree order."""

    def __init__(
        self,
        rows: Vectors,
        copy_no: np.ndarray,
        vantage: np.ndarray,
        radius: np.ndarray,
    ):
        self._rows = rows
        self._copy_no = copy_no
        self._vantage = vantage
        self._radius = radius

    @classmethod
    def grow(cls, vectors: Vectors, leaf_size: int) -> Self:
        """Build a tree, splitting nodes above ``leaf_size`` at the median distance from a random vantage point."""
        vectors, copy_no = vectors.distinct()
        scaled = vectors.values / vectors.lengths().max()
        points = np.column_stack(
            [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
        )
        order = np.arange(len(points))
        vantage = np.full(len(points), _NO_NODE)
        radius = np.zeros(len(points))
        rng = np.random.default_rng(0)
        ranges = [(0, len(points))]
        while ranges:
            low, high = ranges.pop()
            if high - low > leaf_size:
                middle = (low + high) // 2
                vantage[middle] = order[rng.integers(low, high)]
                distances = _chord_distance(
                    points[order[low:high]] @ points[vantage[middle]]
                )
                by_distance = np.argpartition(distances, middle - low)
                order[low:high], radius[middle] = (
                    order[low:high][by_distance],
                    distances[by_distance[middle - low]],
                )
                ranges += (low, middle), (middle, high)
        vantage = np.where(vantage == _NO_NODE, _NO_NODE, np.argsort(order)[vantage])
        return cls(vectors.take(order), copy_no[order], vantage, radius)

    @classmethod
    def from_table(cls, table: pa.Table) -> Self:
        """Deserialize the output of ``to_table``. Rows may be in any order."""
        table = table.sort_by("position")
        return cls(
            Vectors.of(table),
            *(table[name].to_numpy() for name in ("copy_no", "vantage", "radius"))
        )

    def to_table(self) -> pa.Table:
        """Serialize the tree to a table with the ``TREE_COLUMNS`` schema."""
        num_rows, dimension = self._rows.values.shape
        vectors = pa.FixedSizeListArray.from_arrays(
            self._rows.values.ravel(), dimension
        )
        return pa.table(
            {
                "position": np.arange(num_rows, dtype=np.int32),
                "vec_id": self._rows.ids,
                "vector": vectors.cast(pa.list_(pa.float64())),
                "copy_no": self._copy_no.astype(np.int32),
                "vantage": self._vantage.astype(np.int32),
                "radius": self._radius,
            }
        )

    def search(
        self, queries: Vectors, k: int, pruning_factor: float
    ) -> TopKAccumulator:
        """Find the top ``k`` matches for each query.

        A first pass scans the leaf each query falls into to get an initial k-th distance. The second pass
        prunes a subtree when ``pruning_factor`` times its distance lower bound exceeds the current k-th distance.
        """
        top_k = TopKAccumulator(queries, self._rows, k)
        cosine_scale = 1 / (queries.lengths() * self._rows.lengths().max())

        def visit(
            low: int,
            high: int,
            rows: np.ndarray,
            bounds: np.ndarray,
            should_visit: Callable,
            should_scan: Callable,
        ) -> None:
            visit_mask = should_visit(rows, bounds)
            rows = rows[visit_mask]
            bounds = bounds[visit_mask]
            middle = (low + high) // 2
            if not len(rows):
                return
            if high - low < 2 or self._vantage[middle] == _NO_NODE:
                # Among duplicates of a vector, only those with the k + 1 smallest ids can be in the top k.
                rows = rows[should_scan(bounds)]
                columns = low + np.flatnonzero(self._copy_no[low:high] <= k)
                top_k.offer(
                    rows, columns, queries.values[rows] @ self._rows.values[columns].T
                )
                return
            cosines = (
                queries.values[rows]
                @ self._rows.values[self._vantage[middle]]
                * cosine_scale[rows]
            )
            signed_distance = _chord_distance(cosines) - self._radius[middle]
            visit(
                low,
                middle,
                rows,
                np.maximum(bounds, signed_distance),
                should_visit,
                should_scan,
            )
            visit(
                middle,
                high,
                rows,
                np.maximum(bounds, -signed_distance),
                should_visit,
                should_scan,
            )

        def is_within_search_radius(rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            return pruning_factor * (bounds - _DISTANCE_SLACK) <= _chord_distance(
                top_k.floor(rows) * cosine_scale[rows]
            )

        root = (
            0,
            len(self._radius),
            np.arange(len(cosine_scale)),
            np.zeros(len(cosine_scale)),
        )
        visit(
            *root,
            should_visit=lambda _, bounds: bounds == 0,
            should_scan=lambda bounds: bounds == 0
        )
        visit(
            *root,
            should_visit=is_within_search_radius,
            should_scan=lambda bounds: bounds > 0
        )
        return top_k


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between points on the unit sphere."""
    return np.sqrt(np.maximum(0, 2 - 2 * cosines))
