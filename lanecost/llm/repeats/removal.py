"""Find and remove every passage that occurs more than once.

A byte is repeated if it lies in a window of ``min_bytes`` UTF-8 bytes that also occurs at another position,
in the same text or a different one, including overlaps. All occurrences count, including the first, and
matches never cross text boundaries. The result is exact because bytes are compared rather than hashes.

Null text is treated as empty. Rows with null or duplicate ids are processed normally, so duplicate
rows count as repeats of each other. Empty input produces an empty result.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    get,
    length,
    lit,
    nvl,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lanecost.llm.columns import PACKED, pack, packed, unpack, to_utf8_bytes
from lanecost.llm.execution import WorkTables, map_batches, use_small_batches
from lanecost.llm.repeats.buckets import FINDING_COLUMNS, search_buckets
from lanecost.llm.repeats.segments import (
    ANCHOR_BYTES,
    PACKED_SEGMENT_COLUMNS,
    pack_segments,
    sample_keys,
)
from lanecost.operators.ordering import with_row_number
from lanecost.sources.scratch import materialize

BUCKET_BYTES = 12 << 20
# Caps the splitters broadcast to every task at about 55 MB for 200-byte windows.
MAX_BUCKETS = 1 << 18
_SAMPLES_PER_BUCKET = 64
_ROW_KEY = ["id_key", "text_key"]


def find_repeats(
    documents: DataFrame,
    min_bytes: int = 200,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Add or replace the ``repeats`` and ``remainder`` columns.

    ``repeats`` lists the text's maximal repeated spans as ``start`` and ``end`` byte offsets.
    ``remainder`` holds the bytes outside those spans. Each task sorts about ``bucket_bytes`` of segments,
    or more if needed to stay within ``MAX_BUCKETS`` tasks. The bucket size does not affect the result.
    """
    repeats_df = _with_repeats(
        documents, min_bytes, id_column, text_column, bucket_bytes
    )
    return unpack(
        repeats_df,
        repeats=col("repeats"),
        remainder=_bytes_outside_spans(col("repeats")).cast("binary"),
    )


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 200,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove repeated passages from each text and drop rows whose text is removed entirely.

    The output has the same columns as the input. A whole character is removed if any of its bytes is
    repeated, so the text stays valid UTF-8. Null and empty texts are left unchanged.
    """
    repeats_df = _with_repeats(
        documents, min_bytes, id_column, text_column, bucket_bytes
    )
    aligned_df = repeats_df.withColumn(
        "cuts", transform("repeats", _expand_to_char_boundaries)
    )
    remainder_df = aligned_df.withColumn(
        "left", when(size("cuts") > 0, _bytes_outside_spans(col("cuts")))
    )
    updated_row = col(PACKED).withField(
        f"`{text_column}`", coalesce("left", packed(text_column))
    )
    return unpack(
        remainder_df.filter("left IS DISTINCT FROM ''").select(
            updated_row.alias(PACKED)
        )
    )


def _with_repeats(
    documents: DataFrame,
    window: int,
    id_column: str,
    text_column: str,
    bucket_bytes: int,
) -> DataFrame:
    """Return the packed rows with ``bytes`` and ``repeats`` columns."""
    if window < ANCHOR_BYTES:
        raise ValueError(f"min_bytes must be at least {ANCHOR_BYTES}.")
    spark = documents.sparkSession
    use_small_batches(spark)
    # Rows with the same join key have the same text, and therefore the same repeats.
    join_keys = xxhash64(id_column).alias("id_key"), xxhash64(text_column).alias(
        "text_key"
    )
    texts = documents.select(
        *join_keys, to_utf8_bytes(text_column).alias("bytes")
    ).filter(length("bytes") >= window)

    with WorkTables(spark, "repeats") as work_tables:
        splitters = spark.sparkContext.broadcast(
            _choose_splitters(texts, window, bucket_bytes, work_tables)
        )
        packed_segments = map_batches(
            texts,
            lambda batches: pack_segments(batches, window, splitters.value),
            PACKED_SEGMENT_COLUMNS,
        )
        buckets = packed_segments.repartitionById(len(splitters.value) + 1, "bucket")
        findings = map_batches(
            buckets,
            lambda batches: search_buckets(batches, window, splitters.value),
            FINDING_COLUMNS,
        )
        repeats = materialize(
            _merge_spans(
                _resolve_cross_bucket_repeats(work_tables.store(findings, "findings"))
            ),
            "repeats",
        )
    joined_df = pack(documents, *join_keys).join(repeats, _ROW_KEY, "left")
    return joined_df.select(
        PACKED,
        to_utf8_bytes(packed(text_column)).alias("bytes"),
        nvl("repeats", array()).alias("repeats"),
    )


def _bytes_outside_spans(spans: Column) -> Column:
    """Concatenate the parts of ``bytes`` that lie outside the given sorted spans."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length("bytes"))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring("bytes", start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "")


def _expand_to_char_boundaries(span: Column) -> Column:
    """Expand a span of ``bytes`` so that both ends fall on UTF-8 character boundaries."""

    def find_char_boundary(offset: Column, direction: int) -> Column:
        candidates = sequence(offset, offset + 3 * direction)
        boundaries = F.filter(
            candidates,
            lambda pos: ~substring("bytes", pos + 1, 1).between(b"\x80", b"\xbf"),
        )
        return coalesce(get(boundaries, 0), offset)

    return struct(
        find_char_boundary(span["start"], -1).alias("start"),
        find_char_boundary(span["end"], 1).alias("end"),
    )


def _choose_splitters(
    texts: DataFrame, window: int, bucket_bytes: int, work_tables: WorkTables
) -> list[bytes]:
    """Sample the sort keys and choose splitters that range-partition the suffixes into roughly equal buckets."""
    num_rows, num_windows = texts.agg(
        count("*"), F.sum(length("bytes") - window + 1)
    ).first()
    if not num_rows:
        return []
    # The average number of windows per anchor is about half the number of possible anchor positions in a window.
    estimated_segments = num_rows + num_windows / ((window - ANCHOR_BYTES + 2) / 2)
    buckets_by_size = math.ceil(
        (num_windows + estimated_segments * (window - 1)) / bucket_bytes
    )
    num_buckets = min(
        MAX_BUCKETS,
        max(buckets_by_size, texts.sparkSession.sparkContext.defaultParallelism),
    )

    target_samples = num_buckets * _SAMPLES_PER_BUCKET
    row_fraction = min(1, target_samples / num_rows)
    sampled_texts = texts.filter(
        pmod(xxhash64(*_ROW_KEY), lit(2**40)) < row_fraction * 2**40
    )
    sampler = partial(
        sample_keys,
        window=window,
        rate=target_samples / (row_fraction * estimated_segments),
    )
    sampled_keys = work_tables.store(
        sampled_texts.mapInArrow(sampler, "key binary"), "sample"
    )
    step = sampled_keys.count() // num_buckets + 1
    splitters_df = with_row_number(sampled_keys, "number", "key").filter(
        col("number") % step == 0
    )
    return sorted({bytes(row.key) for row in splitters_df.collect()})


def _resolve_cross_bucket_repeats(findings: DataFrame) -> DataFrame:
    """Keep confirmed spans and candidate windows found in multiple buckets. Each bucket reports a window only once."""
    bucket_count = count("*").over(Window.partitionBy("window"))
    cross_bucket_df = (
        findings.filter("window IS NOT NULL")
        .withColumn("buckets", bucket_count)
        .filter("buckets > 1")
    )
    return (
        findings.filter("window IS NULL")
        .drop("window")
        .union(cross_bucket_df.drop("window", "buckets"))
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each row's overlapping or adjacent spans."""
    window_spec = Window.partitionBy(*_ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans.withColumn(
        "opens", (col("start") > coalesce(prev_max_end, lit(-1))).cast("int")
    )
    runs = flagged_df.withColumn("run", F.sum("opens").over(window_spec)).groupBy(
        *_ROW_KEY, "run"
    )
    runs = runs.agg(
        struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return runs.groupBy(*_ROW_KEY).agg(
        sort_array(collect_list("span")).alias("repeats")
    )
