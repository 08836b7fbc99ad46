"""Cluster near-duplicate documents and deduplicate a corpus to one document per cluster.

Two documents are linked if the Jaccard similarity of their word shingle sets meets the threshold.
Words are runs of characters other than ASCII whitespace, with A-Z lowercased; a text shorter than
the shingle width forms a single shingle. Long texts are never truncated.

Texts that are null or have no words, and rows with a null id, are never linked. Rows that share an
id are treated as one document with multiple texts. Empty input produces an empty result.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, row_number

from lanecost.llm.columns import pack, packed, unpack, to_utf8_bytes
from lanecost.llm.execution import (
    WorkTables,
    batch_udf,
    build_bitmap_filter,
    use_small_batches,
)
from lanecost.llm.near_duplicates import verification
from lanecost.llm.near_duplicates.components import connected_components
from lanecost.llm.near_duplicates.overlaps import overlap_groups
from lanecost.llm.near_duplicates.sketches import (
    SKETCH_COLUMNS,
    SimilaritySettings,
    sketch_texts,
)
from lanecost.sources.scratch import materialize


def near_duplicate_clusters(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = verification.BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id in the connected component and identifies the document to keep.
    Rows with a null id have no component and are kept. Other columns are ignored. ``block_bytes``
    controls the size of the text comparison tasks and does not affect the result.
    """
    use_small_batches(documents.sparkSession)
    texts = documents.select(
        col(id_column).cast("long").alias("doc_id"),
        to_utf8_bytes(text_column).alias("text"),
    )

    @batch_udf(SKETCH_COLUMNS)
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (sketch_texts(batch, similarity) for batch in batches)

    with WorkTables(documents.sparkSession, "near-duplicates") as work:
        sketches = work.store(
            texts.select("doc_id", sketch("text").alias("set")).select(
                "doc_id", "set.*"
            ),
            "sketches",
        )
        distinct_sets, duplicate_links = _deduplicate_shingle_sets(
            sketches.filter("doc_id IS NOT NULL AND n_shingles > 0"), work
        )
        groups = overlap_groups(distinct_sets, similarity, work)
        # Deduplicate first: identical rows hash to the same block and would make its size unbounded.
        candidates = texts.filter(build_bitmap_filter(groups, "doc_id")).distinct()
        members = work.store(groups.join(candidates, "doc_id"), "members")
        members = verification.with_block_counts(members, block_bytes, work)

        components = connected_components(
            duplicate_links.union(
                verification.links_within_blocks(members, similarity)
            ),
            work,
        )
        if (
            cross_block_links := verification.links_between_blocks(
                members, components, similarity, block_bytes, work
            )
        ) is not None:
            components = connected_components(components.union(cross_block_links), work)

        clusters = sketches.join(components, "doc_id", "left").selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(parent, doc_id) AS component_id",
            "parent IS NULL AS kept",
        )
        return materialize(clusters, "clusters")


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop near-duplicates, preserving all columns. Among rows sharing an id, keep the one whose text sorts last."""
    clusters = near_duplicate_clusters(
        documents, similarity, id_column=id_column, text_column=text_column
    )
    id_counts = clusters.groupBy("doc_id", "kept").count()
    duplicate_ids = materialize(id_counts.filter("NOT kept OR count > 1"), "losing-ids")
    # Only rows that might be dropped are shuffled; the rest bypass the shuffle.
    maybe_duplicate = col("doc_id").isNotNull() & build_bitmap_filter(
        duplicate_ids, "doc_id"
    )
    rows = pack(documents, col(id_column).cast("long").alias("doc_id"))
    # Apply the window before the join so that heavily duplicated ids are reduced map-side, ahead of the shuffle.
    copy_no = row_number().over(
        Window.partitionBy("doc_id").orderBy(packed(text_column).desc())
    )
    deduplicated = (
        rows.filter(maybe_duplicate)
        .withColumn("copy_no", copy_no)
        .filter("copy_no = 1")
    )
    retained = deduplicated.join(
        duplicate_ids.filter("NOT kept"), "doc_id", "left_anti"
    )
    return unpack(rows.filter(~maybe_duplicate)).union(unpack(retained))


def _deduplicate_shingle_sets(
    sketches: DataFrame, work: WorkTables
) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct shingle set, keyed by its smallest id, and links from its duplicates to that id."""
    by_fingerprint = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        first("sketch").alias("sketch"),
    )
    distinct_sets = work.store(by_fingerprint, "distinct-sets")
    canonical_ids = distinct_sets.filter("copies > 1").select(
        "fingerprint", col("doc_id").alias("parent")
    )
    duplicate_links = (
        sketches.join(canonical_ids, "fingerprint")
        .filter("doc_id > parent")
        .select("doc_id", "parent")
    )
    return distinct_sets, duplicate_links.distinct()
