"""Verify near-duplicate links within candidate groups, using tasks of bounded size.

Each task emits only the links needed to connect its near-duplicates, rather than all matching pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lanecost.llm.execution import WorkTables, batch_udf
from lanecost.llm.near_duplicates.components import LINK_COLUMNS
from lanecost.llm.near_duplicates.pruning import prune_candidates
from lanecost.llm.near_duplicates.sketches import SimilaritySettings, cluster_block

BLOCK_BYTES = 2 << 20
# Shorter texts are counted as this size, which also bounds the number of texts per block.
_MIN_DOCUMENT_BYTES = 2048
# Up to this many blocks of unresolved documents, comparing them directly is cheaper than pruning first.
_FEW_BLOCKS = 4
_DOCUMENT_WEIGHT = f"greatest(length(text), {_MIN_DOCUMENT_BYTES})"
_LINKS_TYPE = pa.list_(pa.struct([("doc_id", pa.int64()), ("parent", pa.int64())]))


def with_block_counts(
    members: DataFrame, block_bytes: int, work: WorkTables
) -> DataFrame:
    """Add ``blocks``, the group's block count, to rows of ``leader``, ``doc_id`` and ``text``.

    Multi-block groups also get ``leading_text``, the hash of one of the leader's texts.
    """
    group_sizes = members.groupBy("leader").agg(
        _blocks(F.sum(expr(_DOCUMENT_WEIGHT)), block_bytes).alias("blocks"),
        F.min(when(col("doc_id") == col("leader"), xxhash64("text"))).alias(
            "leading_text"
        ),
    )
    large_groups = work.store(group_sizes.filter("blocks > 1"), "large-groups")
    return members.join(large_groups, "leader", "left").fillna({"blocks": 1})


def links_within_blocks(
    members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Compare the documents within each block, which fully resolves single-block groups.

    The leader is replicated to every block of its group to connect large clusters of near-duplicates.
    """
    assigned_block = array(_block_id(col("blocks")))
    all_blocks = sequence(lit(0), col("blocks") - 1)
    is_leader = (col("doc_id") == col("leader")) & (
        xxhash64("text") == col("leading_text")
    )
    placed = members.withColumn(
        "row", explode(when(is_leader, all_blocks).otherwise(assigned_block))
    )
    return _compare_tiles(
        placed.withColumns({"column": col("row"), "block": col("row")}), similarity
    )


def links_between_blocks(
    members: DataFrame,
    components: DataFrame,
    similarity: SimilaritySettings,
    block_bytes: int,
    work: WorkTables,
) -> DataFrame | None:
    """Compare the unresolved pairs in multi-block groups, or return ``None`` if there are none.

    Documents in a group's largest component are already connected and are not compared with each other.
    Every other document is unresolved and is compared with the whole group, block by block, so the cost
    scales with the number of unresolved documents. Groups with many of them are first pruned of
    documents that provably have no match.
    """
    large_members = members.filter("blocks > 1").join(components, "doc_id", "left")
    large_members = large_members.select(
        "leader", "doc_id", "text", coalesce("parent", "doc_id").alias("component")
    )
    large_members = work.store(large_members, "large-members")
    layout = _plan_block_layout(large_members, block_bytes, work)
    groups_to_prune = layout.filter(col("stray_blocks") > _FEW_BLOCKS).select("leader")
    if not groups_to_prune.isEmpty():
        candidates = prune_candidates(
            large_members.join(groups_to_prune, "leader", "left_semi"), similarity, work
        )
        large_members = work.store(
            large_members.join(groups_to_prune, "leader", "left_anti").unionByName(
                candidates
            ),
            "large-members",
        )
        layout = _plan_block_layout(large_members, block_bytes, work)
    if layout.isEmpty():
        return None

    unresolved_blocks = col("stray_blocks")
    resolved_blocks = col("settled_blocks")
    is_unresolved = col("component") != col("largest")
    block = when(is_unresolved, _block_id(unresolved_blocks)).otherwise(
        unresolved_blocks + _block_id(resolved_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(is_unresolved, unresolved_blocks + resolved_blocks).otherwise(
            unresolved_blocks
        )
        - 1,
    )
    placed = large_members.join(layout, "leader").withColumns(
        {"block": block, "partner": explode(paired_blocks)}
    )
    tile_coordinates = {
        "row": least("block", "partner"),
        "column": greatest("block", "partner"),
    }
    return _compare_tiles(placed.withColumns(tile_coordinates), similarity)


def _plan_block_layout(
    members: DataFrame, block_bytes: int, work: WorkTables
) -> DataFrame:
    """Return each unresolved group's ``largest`` component and block counts for the documents inside and outside it."""
    component_weights = members.groupBy("leader", "component").agg(
        F.sum(expr(_DOCUMENT_WEIGHT)).alias("weight")
    )
    layout = component_weights.groupBy("leader").agg(
        F.max(struct("weight", "component"))["component"].alias("largest"),
        _blocks(F.sum("weight") - F.max("weight"), block_bytes).alias("stray_blocks"),
        _blocks(F.max("weight"), block_bytes).alias("settled_blocks"),
    )
    return work.store(layout.filter("stray_blocks > 0"), "layout")


def _compare_tiles(placed: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Find each tile's links by comparing a group's block ``row`` with block ``column``, which may be the same block."""

    @batch_udf(f"array<struct<{LINK_COLUMNS}>>")
    def compare(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(
                [_tile_links(tile.values, similarity) for tile in tiles], _LINKS_TYPE
            )
            for tiles in batches
        )

    spark = placed.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    by_tile = placed.repartition(num_partitions, "leader", "row", "column").groupBy(
        "leader", "row", "column"
    )
    tiles = by_tile.agg(
        sort_array(collect_list(struct("block", "doc_id", "text"))).alias("members")
    )
    return tiles.select(inline(compare("members")))


def _tile_links(
    members: pa.StructArray, similarity: SimilaritySettings
) -> list[tuple[int, int]]:
    blocks = members.field("block").to_numpy()
    ids = members.field("doc_id").to_numpy()
    num_probes = int((blocks == blocks[0]).sum())
    labels = cluster_block(
        members.field("text"),
        num_probes,
        0 if num_probes == len(ids) else num_probes,
        similarity,
    )
    min_id_by_label = ids.copy()
    np.minimum.at(min_id_by_label, labels, ids)
    return [
        link
        for link in zip(ids.tolist(), min_id_by_label[labels].tolist())
        if link[0] != link[1]
    ]


def _blocks(weight: Column, block_bytes: int) -> Column:
    return ceil(weight / block_bytes)


def _block_id(blocks: Column) -> Column:
    return pmod(xxhash64("doc_id", "text"), blocks)
