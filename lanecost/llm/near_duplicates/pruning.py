"""Prune candidates with an exact similarity bound to avoid all-pairs comparison of templated documents.

Sketches cannot distinguish such documents from near-duplicates when they fall just below the threshold.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, first, xxhash64, zeroifnull

from lanecost.llm.execution import WorkTables, batch_udf
from lanecost.llm.near_duplicates.sketches import Shingles, SimilaritySettings
from lanecost.llm.words import list_array

_TEXT_KEY = ["doc_id", "text_hash"]


def prune_candidates(
    members: DataFrame, similarity: SimilaritySettings, work: WorkTables
) -> DataFrame:
    """Return the rows of ``leader``, ``doc_id`` and ``text`` that could still have a match in their group.

    A shingle unique to one document cannot be in any intersection. A document is pruned if its shared
    shingles could not meet the threshold even against the smallest candidate in its group.
    """
    numerator, denominator = similarity.ratio()
    keyed = members.withColumn("text_hash", xxhash64("text"))
    counts = _shingle_counts(
        keyed.select(*_TEXT_KEY, "text").dropDuplicates(_TEXT_KEY), similarity, work
    )
    candidates = keyed.join(
        counts.filter(denominator * col("shared") >= numerator * col("size")), _TEXT_KEY
    )
    min_sizes = work.store(
        candidates.groupBy("leader").agg(F.min("size").alias("smallest")), "smallest"
    )
    min_union_size = col("size") + col("smallest") - col("shared")
    return (
        candidates.join(min_sizes, "leader")
        .filter(denominator * col("shared") >= numerator * min_union_size)
        .select(members.columns)
    )


def _shingle_counts(
    texts: DataFrame, similarity: SimilaritySettings, work: WorkTables
) -> DataFrame:
    """Return each text's shingle set ``size`` and the number of shingles ``shared`` with any other text."""

    @batch_udf("array<long>")
    def hash_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            list_array(
                Shingles(batch, similarity.shingle_words).hashed_sets(), np.int64
            )
            for batch in batches
        )

    shingle_sets = work.store(
        texts.select(*_TEXT_KEY, hash_shingles("text").alias("shingles")),
        "shingle-sets",
    )
    by_shingle = shingle_sets.select(
        *_TEXT_KEY, explode("shingles").alias("shingle")
    ).groupBy("shingle")
    by_shingle = by_shingle.agg(
        count("*").alias("holders"), *(first(name).alias(name) for name in _TEXT_KEY)
    )
    unique_counts = by_shingle.filter("holders = 1").groupBy(*_TEXT_KEY).count()
    size = F.size("shingles").cast("long")
    shared = (size - zeroifnull("count")).alias("shared")
    return work.store(
        shingle_sets.join(unique_counts, _TEXT_KEY, "left").select(
            *_TEXT_KEY, size.alias("size"), shared
        ),
        "shingle-counts",
    )
