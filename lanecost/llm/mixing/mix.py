"""Build a training mix by sampling whole documents up to each source's target into shuffled shards.

Each source is treated as a stream of words: its documents in a seeded order, repeated for each epoch.
A document is sampled if its midpoint falls before the target, so the mix is within half a document
of each target. The stream is split into blocks, and a document is assigned to the shard of the block
containing its first word.

A word is a run of characters other than ASCII whitespace. A null source is treated as a separate
source, and texts that are null or have no words are never sampled. Rows with null or duplicate ids
are treated as ordinary documents, as is each copy of a duplicate row; duplicates are counted, never
collected in a single task. Empty input produces an empty mix. The result depends only on the rows
and settings, not on row order or cluster configuration.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    floor,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from lanecost.llm.columns import PACKED, pack, packed, unpack
from lanecost.llm.mixing.splitting_tree import assign_blocks_to_shards
from lanecost.llm.mixing.targets import Weights, source_targets
from lanecost.operators.partitioning import repartition_for_compute
from lanecost.sources.scratch import materialize

_WORD = r"[^\x20\x09-\x0D]+"
# Duplicate rows share a content key and are distinguished by copy_no.
_CONTENT_KEY = ["text_hash", "rest_hash"]
_ROW_KEY = [*_CONTENT_KEY, "copy_no"]
_COPIES_PER_RUN = 10_000
_ROWS_PER_STRATUM = 250_000
_MIN_STRATUM_BITS = 8


@dataclass(frozen=True)
class MixSettings:
    """Mix settings: ``budget_ratio`` times the corpus size, allocated by weight and capped at ``max_epochs`` per source."""

    weights: Weights
    budget_ratio: float = 1.0
    max_epochs: float = 1.0
    block_words: int = 4096
    shard_words: int = 16_000_000
    min_shards: int = 32
    seed: int = 0


def mix_sources(
    documents: DataFrame, settings: MixSettings, *, label: bool = True
) -> DataFrame:
    """Sample rows of ``doc_id``, ``source`` and ``text``, returning one row per sampled occurrence.

    All columns are preserved; if ``label`` is true, ``epoch`` and ``shard`` are added or replaced. Each
    shard is one partition in shuffled order, so writing the result produces one file per shard.
    """
    rows = _with_content_key(documents)
    plan, num_shards = _build_mix_plan(rows, settings)
    sample_counts = (
        plan.filter("shard IS NOT NULL")
        .groupBy(*_CONTENT_KEY, "repeated", "epoch", "shard")
        .count()
    )
    sampled = _join_packed_rows(
        materialize(sample_counts, "takings"), rows.select(PACKED, *_CONTENT_KEY)
    )
    # Shuffle duplicates as a single row and expand them in the destination shard.
    copy_no = explode(sequence(lit(1), col("count").cast("int")))
    sharded = sampled.repartitionById(num_shards, "shard").withColumn(
        "copy_no", copy_no
    )
    sharded = sharded.sortWithinPartitions(xxhash64(*_ROW_KEY, "epoch"))
    return (
        unpack(sharded, epoch=col("epoch"), shard=col("shard"))
        if label
        else unpack(sharded)
    )


def mix_report(documents: DataFrame, settings: MixSettings) -> DataFrame:
    """Report how ``mix_sources`` samples each row, without shuffling any text.

    Returns ``doc_id``, ``size``, the source's ``source_size`` and ``target``, ``taken`` (words
    sampled, including repeats), ``source``, and the ``shards`` the document is assigned to.
    """
    plan, _ = _build_mix_plan(_with_content_key(documents), settings)
    shards = sort_array(collect_list("shard")).alias("shards")
    per_row = plan.groupBy(
        *_ROW_KEY, "doc_id", "size", "source_size", "target", "source"
    ).agg(shards)
    sampled_words = (col("size") * size("shards")).alias("taken")
    return per_row.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "shards"
    )


def _with_content_key(documents: DataFrame) -> DataFrame:
    """Pack each row and add its word count and a content key covering all columns."""

    def hash_column(name: str, dtype: str) -> Column:
        # Spark cannot hash maps or variants, so cast them to strings.
        return xxhash64(
            packed(name).cast("string")
            if "map<" in dtype or "variant" in dtype
            else packed(name)
        )

    word_count = zeroifnull(regexp_count("text", lit(_WORD))).cast("long")
    rows = pack(
        documents,
        col("doc_id"),
        col("source"),
        word_count.alias("size"),
        xxhash64("text").alias("text_hash"),
    )
    column_hashes = (
        hash_column(name, dtype) for name, dtype in documents.dtypes if name != "text"
    )
    return rows.withColumn("rest_hash", xxhash64(*column_hashes))


def _number_duplicates(rows: DataFrame) -> DataFrame:
    """Drop the text, number duplicate rows with ``copy_no`` and flag them as ``repeated``."""
    counts = materialize(
        rows.groupBy(*_CONTENT_KEY, "doc_id", "source", "size").count(),
        "document-sizes",
    )
    run_start = explode(sequence(lit(2), "count", lit(_COPIES_PER_RUN)))
    runs = repartition_for_compute(
        counts.filter("count > 1").withColumn("run_start", run_start),
        *_CONTENT_KEY,
        "run_start",
    )
    copy_numbers = sequence(
        "run_start", least(col("run_start") + _COPIES_PER_RUN - 1, "count")
    )
    numbered = counts.withColumn("copy_no", lit(1).cast("long")).union(
        runs.select(*counts.columns, explode(copy_numbers))
    )
    return numbered.withColumn("repeated", col("count") > 1).drop("count")


def _join_packed_rows(samples: DataFrame, rows: DataFrame) -> DataFrame:
    """Join each sample to its packed row. Duplicate rows are deduplicated map-side first."""
    duplicate_samples = samples.filter("repeated")
    duplicate_keys = materialize(
        duplicate_samples.select(*_CONTENT_KEY).distinct(), "repeated-rows"
    )
    deduplicated = rows.join(duplicate_keys, _CONTENT_KEY, "left_semi").dropDuplicates(
        _CONTENT_KEY
    )
    return rows.join(samples.filter("NOT repeated"), _CONTENT_KEY).union(
        deduplicated.join(duplicate_samples, _CONTENT_KEY)
    )


def _build_mix_plan(rows: DataFrame, settings: MixSettings) -> tuple[DataFrame, int]:
    """Return the sampling plan and the number of shards.

    The plan has one row per sampled occurrence; an unsampled document has one row with a null shard.
    """
    document_sizes = _number_duplicates(rows)
    source_sizes = document_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    targets = source_targets(
        source_sizes, settings.weights, settings.budget_ratio, settings.max_epochs
    )
    targets = materialize(
        targets.withColumn("quota", ceil(col("target") / settings.block_words)),
        "targets",
    )
    total_words = targets.agg(F.sum("target")).first()[0] or 0
    num_shards = max(settings.min_shards, math.ceil(total_words / settings.shard_words))

    def stream_offset(epoch):
        return epoch * col("source_size") + col("words_before")

    def is_sampled(epoch):
        return (col("size") > 0) & (
            stream_offset(epoch) + col("size") / 2 < col("target")
        )

    epochs = F.filter(
        sequence(lit(0), lit(math.floor(settings.max_epochs))), is_sampled
    )
    samples = _with_word_offsets(document_sizes, targets, settings.seed).withColumn(
        "epoch", explode_outer(epochs)
    )
    # Give unsampled rows distinct negative join keys to avoid skew.
    block = coalesce(
        floor(stream_offset(col("epoch")) / settings.block_words),
        col("order").bitwiseOR(-(2**63)),
    )
    block_assignments = assign_blocks_to_shards(targets, num_shards, settings.seed)
    return (
        samples.withColumn("block", block).join(
            block_assignments, ["source_no", "block"], "left"
        ),
        num_shards,
    )


def _with_word_offsets(
    document_sizes: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Add the source's target and ``words_before``, the document's word offset within its source.

    The leading bits of the sort key split each source into bounded strata, so no task sums an entire source.
    """
    stratum_bits = max(
        _MIN_STRATUM_BITS, (document_sizes.count() // _ROWS_PER_STRATUM).bit_length()
    )
    sort_key = xxhash64(lit(seed), *_ROW_KEY)
    stratum = struct("source", shiftright(sort_key, 64 - stratum_bits).alias("no"))
    keyed = document_sizes.withColumns({"order": sort_key, "stratum": stratum})

    def sum_preceding_words(window):
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    strata = keyed.groupBy("stratum").agg(F.sum("size").alias("size"))
    strata = strata.join(
        targets, col("stratum.source").eqNullSafe(targets["source"])
    ).select(
        "stratum",
        "source_no",
        "source_size",
        "target",
        sum_preceding_words(
            Window.partitionBy("source_no").orderBy("stratum.no")
        ).alias("stratum_start"),
    )
    local_offsets = keyed.withColumn(
        "in_stratum",
        sum_preceding_words(Window.partitionBy("stratum").orderBy("order", *_ROW_KEY)),
    )
    return local_offsets.join(strata, "stratum").withColumn(
        "words_before", col("stratum_start") + col("in_stratum")
    )
