"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lanecost.llm import queries
from lanecost.llm.execution import WorkTables
from lanecost.llm.near_duplicates import verification
from lanecost.llm.near_duplicates.clusters import (
    drop_near_duplicates,
    near_duplicate_clusters,
)
from lanecost.llm.near_duplicates.components import LINK_COLUMNS, connected_components
from lanecost.llm.near_duplicates.overlaps import overlap_groups
from lanecost.llm.near_duplicates.pruning import prune_candidates
from lanecost.llm.near_duplicates.sketches import SimilaritySettings, sketch_texts
from lanecost.sources.tables import create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm.helpers import (
    documents,
    generate_random_text,
    read_table_rows,
    replace_random_words,
)


def brute_force_near_duplicates(rows):
    words = {doc_id: (text or "").encode().lower().split() for doc_id, text in rows}
    shingles = {
        doc_id: {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for doc_id, w in words.items()
    }
    labels = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if (
            shingles[a]
            and labels[a] != labels[b]
            and 100 * len(shingles[a] & shingles[b])
            >= 75 * len(shingles[a] | shingles[b])
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id], doc_id == labels[doc_id])
        for doc_id in shingles
    ]


def test_clusters_match_brute_force_for_large_groups_chains_and_threshold_cases(spark):
    base_text = generate_random_text("base", 120)
    passage = generate_random_text("passage", 70)
    long_text = generate_random_text("long", 30_000)
    chain_words = generate_random_text("ladder", 400).split()
    texts = [None, "", " \n", "", "One two", "one\tTWO ", "one two three", "É a", "é a"]
    texts += [long_text, replace_random_words(long_text, 300, 0)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += ["a b c d e f g", "a b c d e f g h"]
    texts += [
        generate_random_text("edge", 304),
        generate_random_text("edge", 404),
        generate_random_text("miss", 303),
        generate_random_text("miss", 404),
    ]
    texts += [replace_random_words(base_text, i % 5 + 1, i) for i in range(150)] + [
        generate_random_text("copy", 50)
    ] * 80
    texts += [f"{generate_random_text(i, i % 40 + 4)} {passage}" for i in range(120)]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, -5))
    actual = near_duplicate_clusters(
        documents(spark, rows), block_bytes=60_000
    ).collect()
    assert_same_rows(actual, brute_force_near_duplicates(rows))


def test_deduplication_handles_null_ids_duplicate_ids_and_column_collisions(spark):
    text = generate_random_text(1, 50)
    other_text = generate_random_text(2, 50)
    rows = [
        (None, text),
        (None, text),
        (3, text),
        (3, text),
        (4, text),
        (4, other_text),
        (5, other_text),
        (6, None),
    ]
    docs_df = documents(spark, rows).withColumns({"kept": lit(False), "packed": lit(1)})
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(),
        [(None, text), (None, text), (3, text), (6, None)],
    )


def test_heavily_duplicated_id_does_not_skew_tiles(spark, monkeypatch):
    max_tile_sizes = []
    original_compare_tiles = verification._compare_tiles

    def compare_tiles_spy(tiles_df, similarity):
        max_tile_sizes.append(
            tiles_df.groupBy("leader", "row", "column")
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        return original_compare_tiles(tiles_df, similarity)

    monkeypatch.setattr(verification, "_compare_tiles", compare_tiles_spy)
    base_text = generate_random_text("base", 120)
    rows = [(7, base_text)] * 500 + [
        (7, replace_random_words(base_text, 1, i)) for i in range(300)
    ]
    rows += [
        (3, replace_random_words(base_text, 1, "other")),
        (9, generate_random_text(9, 120)),
    ]
    clusters_df = near_duplicate_clusters(documents(spark, rows), block_bytes=60_000)
    assert_same_rows(
        clusters_df.groupBy("doc_id", "component_id").count().collect(),
        [(3, 3, 1), (7, 3, 800), (9, 9, 1)],
    )
    assert max(max_tile_sizes) < 100


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_clusters(documents(spark, [])).collect() == []


def test_hot_sketch_values_do_not_cause_row_explosion(spark):
    base_text = generate_random_text("base", 200)
    passage = generate_random_text("passage", 60)
    texts = [replace_random_words(base_text, 1, i) for i in range(1000)]
    texts += [f"{generate_random_text(i, 300)} {passage}" for i in range(1000)]
    sketches = (
        sketch_texts(pa.array([text.encode() for text in texts]), SimilaritySettings())
        .field("sketch")
        .to_pylist()
    )
    sketches_df = create_small_dataframe(
        spark, list(enumerate(sketches)), "doc_id long, sketch array<long>"
    )
    with WorkTables(spark, "test") as work_tables:
        member_ids = [
            row.doc_id
            for row in overlap_groups(
                sketches_df, SimilaritySettings(), work_tables
            ).collect()
        ]
    assert set(member_ids) == set(range(1000)) and len(member_ids) < 3000


def test_prunes_templated_documents_that_cannot_reach_similarity_threshold(spark):
    template = generate_random_text("template", 94)
    rows = [
        (i, f"{generate_random_text(i, 10 + i % 30)} {template}".encode())
        for i in range(300)
    ]
    candidates_df = create_small_dataframe(
        spark, rows, "doc_id long, text binary"
    ).withColumn("leader", lit(0))
    with WorkTables(spark, "test") as work_tables:
        remaining_ids = {
            row.doc_id
            for row in prune_candidates(
                candidates_df, SimilaritySettings(), work_tables
            ).collect()
        }
    clusters = brute_force_near_duplicates(
        [(doc_id, text.decode()) for doc_id, text in rows]
    )
    assert remaining_ids == {
        doc_id for doc_id, _, component, _ in clusters if component == 0
    }
    assert len(remaining_ids) == 110


def test_connected_components_merge_across_tasks(spark):
    chain = random.Random(1).sample(range(100), 40)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (500, leaf) for leaf in range(200, 260)
    ]
    with WorkTables(spark, "test") as work_tables:
        actual = connected_components(
            create_small_dataframe(spark, edges, LINK_COLUMNS),
            work_tables,
            links_per_task=40,
        ).collect()
    expected = [(node, min(chain)) for node in chain if node != min(chain)]
    expected += [(node, 200) for node in (500, *range(201, 260))]
    assert_same_rows(actual, expected)


def test_query_matches_brute_force(spark, tiny_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(tiny_dir, "documents")
    ]
    assert_same_rows(
        queries.near_duplicates(spark, tiny_dir).collect(),
        brute_force_near_duplicates(rows),
    )
