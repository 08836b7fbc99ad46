"""Spatial index that partitions points into cells of bounded size to avoid all-pairs comparisons.

Cells over capacity are repeatedly split along their widest axis at quantiles of a small sample.
Splits are stored in DataFrames and applied to points with joins, so neither has to fit on one
machine. Dense regions end up with smaller cells.

A point holds numeric features followed by categorical level codes. The squared distance between two
different codes is 2, or 1 if either is the reference level 0, regardless of their numeric difference.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from lanecost.functions.columns import (
    Sql,
    with_derived_columns,
    comma_separated,
    named_columns,
)
from lanecost.functions.draws import RandomStream
from lanecost.sources.schemas import ITEM_KEY
from lanecost.sources.scratch import IterationState, materialize

_MAX_CHILDREN = 8
_SAMPLE_SIZE = 256
# When choosing a split axis, a categorical axis whose values are all distinct counts as this numeric spread.
_LEVEL_WIDTH = 3
_MAX_BROADCAST_CELLS = 4096


@dataclass(frozen=True)
class CellIndex:
    """Points with their assigned ``cell``, and the splits at each depth of the tree.

    A cell ID is the path of child indices from the root. ``extent`` is the squared diagonal of a
    point's parent cell, so the number of points within that squared distance exceeds the cell capacity.
    ``margin`` is a lower bound on the squared distance to any point in another cell.
    """

    points: DataFrame
    cuts_by_depth: list[DataFrame]
    dimensions: int

    @classmethod
    def build(
        cls, points: DataFrame, numeric_axes: int, dimensions: int, capacity: int
    ) -> "CellIndex":
        """Index items by their ``point`` array. At most ``capacity`` items may share one point."""
        state = IterationState("cells")
        points = with_derived_columns(
            points, cell="''", extent="0D", margin="double('Infinity')"
        )
        squared_ranges = [
            f"pow(max(point[{axis}]) - min(point[{axis}]), 2)"
            for axis in range(numeric_axes)
        ]
        extent_expr = " + ".join(
            [*squared_ranges, str(2 * (dimensions - numeric_axes))]
        )
        cuts_by_depth = []
        while True:
            cell_stats = points.groupBy("cell").agg(
                *named_columns(size="count(*)", cell_extent=extent_expr)
            )
            oversized_cells = materialize(
                cell_stats.filter(f"size > {capacity}"), "full-cells"
            )
            depth = len(cuts_by_depth)
            if oversized_cells.isEmpty():
                return cls(points, cuts_by_depth, dimensions)
            cuts = _choose_cuts(
                points,
                _hint_cell_join(oversized_cells, depth),
                numeric_axes,
                dimensions,
                capacity,
            )
            cuts_by_depth.append(_hint_cell_join(materialize(cuts, "cuts"), depth))
            points = state.advance(_assign_child_cells(points, cuts_by_depth[-1]))

    def cells_in_reach(self, probes: DataFrame) -> DataFrame:
        """Return one row per probe and ``cell`` that may contain a point within the squared distance ``reach``.

        The tree is traversed top-down, pruning cells by the sum of their per-axis squared distance bounds.
        """
        axes = range(self.dimensions)
        bound_exprs = [
            f"if(axis = {axis}, greatest(gaps[{axis}], gap), gaps[{axis}])"
            for axis in axes
        ]
        candidate_cells = with_derived_columns(
            probes, cell="''", gaps=f"array_repeat(0D, {self.dimensions})"
        )
        for cuts in self.cuts_by_depth:
            candidate_cells = (
                candidate_cells.join(cuts, "cell", "left")
                .selectExpr(
                    "*", "explode_outer(sequence(0, array_size(cuts))) AS child"
                )
                .selectExpr("*", f"{_squared_distance_bound('child')} AS gap")
                .selectExpr(
                    *probes.columns,
                    "concat_ws('', cell, child) AS cell",
                    f"array({comma_separated(bound_exprs)}) AS gaps",
                )
                .filter(" + ".join(f"gaps[{axis}]" for axis in axes) + " <= reach")
            )
        return candidate_cells.drop("gaps")


def _hint_cell_join(df: DataFrame, depth: int) -> DataFrame:
    """Add a broadcast hint near the root, where the table is small and has too few join keys to shuffle evenly."""
    return broadcast(df) if _MAX_CHILDREN**depth <= _MAX_BROADCAST_CELLS else df


def _squared_distance_bound(child: Sql) -> Sql:
    """Lower-bound the squared distance to a child on the split axis. Only child 0 can hold the reference level."""
    axis_distance = f"greatest(get(cuts, {child} - 1) - point[axis], point[axis] - get(cuts, {child}), 0D)"
    return f"if(by_level, if({axis_distance} > 0, sign(point[axis]) + sign({child}), 0D), pow({axis_distance}, 2))"


def _assign_child_cells(points: DataFrame, cuts: DataFrame) -> DataFrame:
    child_expr = " + ".join(
        f"if(get(cuts, {index}) < point[axis], 1, 0)"
        for index in range(_MAX_CHILDREN - 1)
    )
    sibling_conditions = {
        "0": "child > 0",
        "child - 1": "child > 0",
        "child + 1": "child < array_size(cuts)",
    }
    margin_exprs = [
        f"if({exists}, {_squared_distance_bound(sibling)}, NULL)"
        for sibling, exists in sibling_conditions.items()
    ]
    return with_derived_columns(
        points.join(cuts, "cell", "left"), child=child_expr
    ).selectExpr(
        *ITEM_KEY,
        "point",
        "nvl2(cuts, concat(cell, child), cell) AS cell",
        "coalesce(cell_extent, extent) AS extent",
        f"least(margin, {comma_separated(margin_exprs)}) AS margin",
    )


def _choose_cuts(
    points: DataFrame,
    oversized_cells: DataFrame,
    numeric_axes: int,
    dimensions: int,
    capacity: int,
) -> DataFrame:
    """Choose each oversized cell's split axis and cut points from a sample. All points are still indexed."""
    sample_filter = (
        f"{RandomStream('cuts').uniform(*ITEM_KEY, 'cell')} * size < {_SAMPLE_SIZE}"
    )
    sampled_points = points.join(oversized_cells, "cell").filter(sample_filter)
    cell_samples = sampled_points.groupBy("cell", "size", "cell_extent").agg(
        *named_columns(sample="collect_list(point)")
    )
    # Score numeric axes mainly by interdecile range, so that a few outliers do not decide the split axis.
    # Score categorical axes by the fraction of pairs that differ (Gini impurity).
    spread_expr = "v[int(n * 0.9)] - v[int(n * 0.1)] + (v[n - 1] - v[0]) / 1000"
    impurity_expr = "aggregate(v, 0D, (pairs, code) -> pairs + array_position(v, code) - 1) * 2 / n / n"
    # Keep cut points below the maximum so that each separates some points. Categorical cuts fall between codes.
    return with_derived_columns(
        cell_samples,
        n="size(sample)",
        axes=f"transform(sequence(0, {dimensions - 1}), a -> sort_array(transform(sample, p -> p[a])))",
        widths=f"transform(axes, (v, a) -> if(a < {numeric_axes}, {spread_expr}, {_LEVEL_WIDTH} * {impurity_expr}))",
        axis="int(array_position(widths, array_max(widths))) - 1",
        by_level=f"axis >= {numeric_axes}",
        along="axes[axis]",
        last_below_top="array_position(along, along[n - 1]) - 2",
        children=f"int(least(ceil(1.5D * size / {capacity}), {_MAX_CHILDREN}))",
        cuts="""array_distinct(transform(sequence(1, children - 1),
            i -> along[int(least(i * n div children, last_below_top))] + if(by_level, 0.5D, 0D)))""",
    ).select("cell", "cell_extent", "axis", "by_level", "cuts")
