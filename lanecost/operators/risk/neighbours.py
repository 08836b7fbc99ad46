"""Distributed k-nearest-neighbour search by Euclidean distance over the unscaled one-hot features.

Items are partitioned into cells of bounded size, and each first searches its own cell. A local neighbour
is confirmed if it is closer than every other cell. Otherwise the local results give an upper bound on
the search radius, and the search expands only to the cells within that radius.
"""

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lanecost.functions.columns import (
    with_derived_columns,
    comma_separated,
    named_columns,
)
from lanecost.operators.partitioning import repartition_for_compute
from lanecost.operators.risk import cell_search
from lanecost.operators.risk.cells import CellIndex
from lanecost.operators.risk.features import Encoding
from lanecost.sources.schemas import ITEM_KEY
from lanecost.sources.scratch import materialize

NEIGHBOUR_COUNT = 5
NEIGHBOUR_KEY = ["neighbour_order_id", "neighbour_item_id"]
CELL_CAPACITY = 1024

_PROBES_PER_TASK = 50_000
_FOUND_SCHEMA = "found array<struct<squared_gap: double, neighbour_order_id: string, neighbour_item_id: bigint>>"

# Pickle the search module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(cell_search)


def find_nearest_neighbours(
    items: DataFrame,
    layout: Encoding,
    k: int = NEIGHBOUR_COUNT,
    certainty: float = 1.0,
    capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Return one row per item and ``neighbour_rank``, with the neighbour's key and exact distance ``gap``.

    ``items`` must have the item key and ``point``. Ties are broken by key. ``certainty`` is the minimum
    overall recall, guaranteed for any data. At 1 the result matches a brute-force search. Below 1, only the
    items with the most unconfirmed neighbours search other cells, and none do if the target is already met.
    """
    if capacity <= k:
        raise ValueError("A cell must be able to hold an item and its neighbours.")
    # Adding zero turns -0.0 into 0.0, so that equal points are grouped together.
    point_expr = f"array({comma_separated([f'point[{axis}] + 0D' for axis in range(layout.dimensions)])}) AS point"
    points = items.selectExpr(*ITEM_KEY, point_expr)
    # Only the first k + 1 items with the same point can be selected as neighbours. Spark applies this
    # limit within each task before the shuffle, so heavily duplicated points do not cause skew.
    duplicate_rank_expr = (
        f"row_number() OVER (PARTITION BY point ORDER BY {comma_separated(ITEM_KEY)})"
    )
    capped_points = (
        with_derived_columns(points, copy_rank=duplicate_rank_expr)
        .filter(f"copy_rank <= {k + 1}")
        .drop("copy_rank")
    )
    capped_points = materialize(capped_points, "points")

    index = CellIndex.build(
        capped_points, len(layout.numeric), layout.dimensions, capacity
    )
    exclude_self_expr = "filter(found, f -> f.neighbour_order_id != order_id OR f.neighbour_item_id != order_item_id)"
    distances_expr = f"transform({exclude_self_expr}, f -> struct(sqrt(f.squared_gap) AS gap, f.neighbour_order_id, f.neighbour_item_id))"
    ranked_df = _candidates(index, len(layout.numeric), k, certainty).selectExpr(
        *ITEM_KEY,
        f"posexplode(slice(sort_array({distances_expr}), 1, {k})) AS (index, neighbour)",
    )
    output_columns = [*ITEM_KEY, "neighbour_rank", *NEIGHBOUR_KEY, "gap"]
    neighbours_df = ranked_df.selectExpr(
        *ITEM_KEY, "index + 1 AS neighbour_rank", "neighbour.*"
    ).select(*output_columns)
    return neighbours_df.union(
        _assign_duplicate_neighbours(points, capped_points, k).select(*output_columns)
    )


def find_approximate_neighbours(
    items: DataFrame, layout: Encoding, k: int = NEIGHBOUR_COUNT
) -> DataFrame:
    """Run ``find_nearest_neighbours`` with at least 90% recall, using larger cells to reduce cross-cell searches."""
    return find_nearest_neighbours(
        items, layout, k, certainty=0.9, capacity=3 * CELL_CAPACITY
    )


def _candidates(
    index: CellIndex, numeric_axes: int, k: int, certainty: float
) -> DataFrame:
    """Return one row per item, with its nearest candidates across all searched cells in ``found``, self included."""

    def search_cell(probes, members):
        return cell_search.find_nearest_members(probes, members, numeric_axes, k + 1)

    cells = (
        repartition_for_compute(index.points, "cell")
        if index.cuts_by_depth
        else index.points
    ).groupBy("cell")
    local_results = cells.applyInArrow(
        lambda cell: search_cell(cell, cell), _search_result_schema(index.points)
    )
    if not index.cuts_by_depth:
        return local_results.select(*ITEM_KEY, "found")
    # ``doubts`` counts unconfirmed neighbours. If a cell has too few members, use k + 1 to force a cross-cell search.
    unconfirmed_count_expr = f"if(size(found) > {k}, size(filter(found, f -> f.squared_gap * (1 + 1e-9) >= margin)), {k + 1})"
    local_results = materialize(
        with_derived_columns(local_results, doubts=unconfirmed_count_expr),
        "home-neighbours",
    )
    if (
        threshold := _find_search_expansion_threshold(local_results, k, certainty)
    ) is None:
        return local_results.select(*ITEM_KEY, "found")

    # If a cell has too few members to give a search radius, use the extent of its parent, which had enough.
    sq_radius_expr = f"coalesce(get(found, {k}).squared_gap, extent) * (1 + 1e-9)"
    unresolved_df = local_results.filter(f"doubts >= {threshold}")
    resolved_df = local_results.filter(f"doubts < {threshold}")
    probes = unresolved_df.select(
        *ITEM_KEY, "point", *named_columns(home="cell", reach=sq_radius_expr)
    )
    cross_cell_probes = index.cells_in_reach(probes).filter("cell != home").drop("home")
    salted_probes, replicated_members = _share_out(cross_cell_probes, index.points)
    cogrouped = salted_probes.groupBy("cell", "shard").cogroup(
        replicated_members.groupBy("cell", "shard")
    )
    cross_cell_candidates = cogrouped.applyInArrow(
        search_cell, _search_result_schema(salted_probes)
    ).selectExpr(*ITEM_KEY, "reach", "inline(found)")
    local_candidates = unresolved_df.selectExpr(*ITEM_KEY, "inline(found)")
    all_candidates = local_candidates.union(
        cross_cell_candidates.filter("squared_gap <= reach").drop("reach")
    )
    # Only items that searched other cells have candidates to merge, so only their rows are shuffled.
    return resolved_df.select(*ITEM_KEY, "found").union(
        _nearest_per_item(all_candidates, k + 1)
    )


def _nearest_per_item(found: DataFrame, k: int) -> DataFrame:
    rank_expr = f"row_number() OVER (PARTITION BY {comma_separated(ITEM_KEY)} ORDER BY sqrt(squared_gap), {comma_separated(NEIGHBOUR_KEY)})"
    nearest = (
        with_derived_columns(found, rank=rank_expr)
        .filter(f"rank <= {k}")
        .groupBy(*ITEM_KEY)
    )
    return nearest.agg(
        *named_columns(
            found=f"collect_list(struct(squared_gap, {comma_separated(NEIGHBOUR_KEY)}))"
        )
    )


def _find_search_expansion_threshold(
    local_results: DataFrame, k: int, certainty: float
) -> int | None:
    """Return the lowest unconfirmed-neighbour count that requires a cross-cell search, or None if none is needed."""
    histogram = sorted(local_results.groupBy("doubts").count().collect())
    error_budget = (1 - certainty) * k * sum(item_count for _, item_count in histogram)
    for unconfirmed_count, item_count in histogram:
        error_budget -= unconfirmed_count * item_count
        if error_budget < 0 or unconfirmed_count > k:
            return unconfirmed_count
    return None


def _share_out(visits: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Salt the probes of hot cells into shards to limit skew, replicating the cell's members to each shard."""
    shard_counts = visits.groupBy("cell").agg(
        *named_columns(shards=f"ceil(count(*) / {_PROBES_PER_TASK})")
    )
    shard_counts = materialize(shard_counts, "shards")
    salted_probes = with_derived_columns(
        visits.join(shard_counts, "cell"),
        shard=f"pmod(xxhash64({comma_separated(ITEM_KEY)}), shards)",
    )
    replicated_members = members.join(shard_counts, "cell").selectExpr(
        "cell AS cell", "explode(sequence(0, shards - 1)) AS shard", *ITEM_KEY, "point"
    )
    return salted_probes.drop("shards"), replicated_members.toDF(
        *replicated_members.columns
    )


def _search_result_schema(probes: DataFrame) -> StructType:
    return StructType([*probes.schema.toNullable(), *StructType.fromDDL(_FOUND_SCHEMA)])


def _assign_duplicate_neighbours(
    points: DataFrame, capped_points: DataFrame, k: int
) -> DataFrame:
    """For duplicates excluded from the search, use the first ``k`` items with the same point as neighbours."""
    member_expr = (
        "struct(order_id AS neighbour_order_id, order_item_id AS neighbour_item_id)"
    )
    point_groups = capped_points.groupBy("point").agg(
        *named_columns(members=f"sort_array(collect_list({member_expr}))")
    )
    duplicate_groups = materialize(
        point_groups.filter(f"size(members) > {k}"), "crowded-points"
    )
    excluded_duplicates = points.join(duplicate_groups, "point").filter(
        f"{member_expr} > members[{k}]"
    )
    neighbours_df = excluded_duplicates.selectExpr(
        *ITEM_KEY, f"posexplode(slice(members, 1, {k})) AS (index, member)"
    )
    return neighbours_df.selectExpr(
        *ITEM_KEY, "index + 1 AS neighbour_rank", "member.*", "0D AS gap"
    )
