"""Tests for per-source targets, splitting-tree shard assignment and source mixing."""

import math
import re
from collections import Counter, defaultdict
from dataclasses import replace

from pyspark.sql.functions import col, lit, spark_partition_id
from pytest import approx

from lanecost.llm import queries
from lanecost.llm.mixing.mix import mix_report, mix_sources
from lanecost.llm.mixing.splitting_tree import (
    assign_blocks_to_shards,
    sample_hypergeometric,
)
from lanecost.llm.mixing.targets import source_targets
from lanecost.sources.tables import create_small_dataframe
from tests.llm.helpers import WORD_PATTERN, generate_random_text, read_table_rows

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"
SETTINGS = replace(queries.TRAINING_MIX, block_words=40, min_shards=5)


def compute_expected_targets(sizes: dict) -> dict:
    """Allocate the budget by source weight, redistributing any excess until no source exceeds its cap."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}, {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        active_weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: remaining_budget * weight / sum(active_weights.values())
            for name, weight in active_weights.items()
        }
        if not (
            newly_capped := {
                name: 2 * sizes[name]
                for name in targets
                if targets[name] > 2 * sizes[name]
            }
        ):
            return targets | capped
        capped |= newly_capped


def assert_valid_mix_report(report, rows):
    doc_sizes = [
        (doc_id, source, len(WORD_PATTERN.findall(text or "")))
        for doc_id, source, text in rows
    ]
    assert Counter((row.doc_id, row.source, row.size) for row in report) == Counter(
        doc_sizes
    )
    by_source = defaultdict(list)
    for row in report:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in group) for source, group in by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        group = by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], approx(target))
            for row in group
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in group)
        assert (
            abs(sum(row.taken for row in group) - target)
            <= max(row.size for row in group) / 2 + 1e-6
        )


def test_mix_meets_targets_deterministically_with_edge_case_rows(spark):
    sources = ["hot", "hot", "hot", "hot", "Z", "é", "𓀀", "\uffff", None]
    rows = [
        (i, sources[i % 9], generate_random_text(i, 5 + i % 30)) for i in range(400)
    ]
    rows += [rows[0], rows[0], (None, "hot", "no id")]
    rows += [
        (500, "blank", None),
        (501, "blank", " \t"),
        (502, "hot", generate_random_text(1, 900)),
    ]
    docs_df = create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        {"size": lit("mine"), "shard": lit("old")}
    )
    report = mix_report(docs_df, SETTINGS).collect()
    assert_valid_mix_report(report, rows)

    mixed_df = mix_sources(docs_df.repartition(4), SETTINGS)
    plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
    assert mixed_df.columns == ["doc_id", "source", "text", "size", "epoch", "shard"]
    mixed_rows = mixed_df.withColumn("partition", spark_partition_id()).collect()
    assert Counter((row.doc_id, row.shard) for row in mixed_rows) == Counter(
        (r.doc_id, s) for r in report for s in r.shards
    )
    assert all(
        row.partition == row.shard and (row.doc_id, row.source, row.text) in rows
        for row in mixed_rows
    )
    assert (
        sum(a.source != b.source for a, b in zip(mixed_rows, mixed_rows[1:]))
        > len(mixed_rows) / 2
    )


def test_heavily_duplicated_row_is_distributed_evenly_across_shards(spark):
    docs_df = spark.range(60_000).selectExpr(
        "if(id < 25000, 0, id) AS doc_id", "'web' AS source", "'two words' AS text"
    )
    mixed_df = mix_sources(docs_df, replace(SETTINGS, budget_ratio=2, block_words=400))
    counts = (
        mixed_df.groupBy((col("doc_id") == 0).alias("repeated"), "shard")
        .count()
        .collect()
    )
    duplicate_counts = [row["count"] for row in counts if row.repeated]
    assert (
        sum(row["count"] for row in counts) == 120_000
        and sum(duplicate_counts) == 50_000
    )
    assert duplicate_counts == approx([10_000] * 5, rel=0.05)


def test_rows_differing_only_in_extra_columns_remain_distinct(spark):
    extra_values = [
        ("a", None, {"k": 1}),
        (None, "a", {"k": 1}),
        (None, "a", {"k": 2}),
        (None, "a", {"k": 2}),
    ]
    schema = f"{DOCUMENTS_SCHEMA}, count string, repeated string, tags map<string, int>"
    docs_df = spark.createDataFrame(
        [(1, "web", "same text", *extra) for extra in extra_values], schema
    )
    mixed_rows = mix_sources(
        docs_df, replace(SETTINGS, budget_ratio=2), label=False
    ).collect()
    assert Counter(map(str, mixed_rows)) == Counter(map(str, docs_df.collect() * 2))


def test_empty_input_returns_empty_mix(spark):
    assert (
        mix_sources(
            create_small_dataframe(spark, [], DOCUMENTS_SCHEMA), SETTINGS
        ).collect()
        == []
    )


def test_explicit_weights_exclude_unlisted_sources(spark):
    sizes_df = create_small_dataframe(
        spark,
        [("a", 10), ("b", 1000), (None, 1000), ("c", 990)],
        "source string, source_size long",
    )
    targets = source_targets(
        sizes_df, {"a": 5, "b": 3, None: 1}, budget_ratio=0.27, max_epochs=1
    ).collect()
    assert {row.source: row.target for row in targets} == approx(
        {"a": 10, "b": 600, None: 200, "c": 0}
    )


def test_samples_follow_hypergeometric_distribution(spark):
    population, successes, draws = (lit(value).cast("long") for value in (30, 12, 15))
    counts = dict(
        spark.range(20_000)
        .groupBy(sample_hypergeometric(population, successes, draws, col("id")))
        .count()
        .collect()
    )
    for k in range(13):
        expected = 20_000 * math.comb(12, k) * math.comb(18, 15 - k) / math.comb(30, 15)
        assert abs(counts.get(k, 0) - expected) < 4 * math.sqrt(expected) + 2


def test_each_block_is_assigned_once_and_shards_are_balanced(spark):
    quotas = [3000, 0, 1, 1500, 77]
    quotas_df = create_small_dataframe(
        spark, list(enumerate(quotas)), "source_no int, quota long"
    )
    assignments = assign_blocks_to_shards(quotas_df, shards=67, seed=1).collect()
    expected_blocks = [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert sorted((row.source_no, row.block) for row in assignments) == expected_blocks
    assert set(Counter(row.shard for row in assignments).values()) == {68, 69}
    first_source_counts = Counter(
        row.shard for row in assignments if row.source_no == 0
    ).values()
    assert 28 < min(first_source_counts) < max(first_source_counts) - 5 < 57


def test_query_covers_every_document(spark, tiny_dir):
    rows = [
        (row["doc_id"], row["source"], row["text"])
        for row in read_table_rows(tiny_dir, "documents")
    ]
    assert_valid_mix_report(queries.source_mix(spark, tiny_dir).collect(), rows)
