"""Tests for each stage of the corpus pipeline, using synthetic test cases."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from lanecost.sources.scratch import materialize
from lanecost.sources.tables import create_small_dataframe
from tests.llm.helpers import (
    generate_random_text,
    sha256,
    read_table_rows,
    replace_random_words,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, docs_df, data_dir: str) -> list[list]:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        output_df = materialize(stage(spark, docs_df, data_dir), name)
        assert output_df.dtypes == docs_df.dtypes or stage is corpus_pipeline.tokenize
        docs_df = output_df
        results.append(docs_df.collect())
    return results


@pytest.fixture(scope="module")
def stages(spark, tiny_dir):
    original = generate_random_text("original", 200)
    passage = generate_random_text("passage", 60)
    texts = {
        1: "You stupid idiot, you pathetic worthless loser, disgusting trash, moron, clown and scum.",
        2: original,
        3: replace_random_words(original, 2, 0),
        4: f"{generate_random_text(4, 100)}<{passage}",
        5: f"{passage}>{generate_random_text(5, 100)}",
        6: passage,
        7: None,
        8: "",
        9: generate_random_text(9, 20_000),
        None: generate_random_text("no id", 30),
        **{doc_id: generate_random_text(doc_id, 80) for doc_id in range(10, 40)},
    }
    rows = [
        (doc_id, text, None, "web" if doc_id else None, text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    docs_df = create_small_dataframe(
        spark, [*rows, rows[-1]], DOCUMENTS_SCHEMA
    ).withColumns({"shard": lit("x"), "ids": lit(0)})
    return texts, run_stages(spark, docs_df, tiny_dir)


def test_each_filter_removes_only_targeted_content(stages):
    texts, (non_toxic, deduplicated, trimmed, _, _) = stages
    assert {row.doc_id for row in non_toxic} == texts.keys() - {1}
    assert Counter(row.doc_id for row in deduplicated) == Counter(texts.keys() - {1, 3})
    expected_trimmed = {
        4: f"{generate_random_text(4, 100)}<",
        5: f">{generate_random_text(5, 100)}",
    }
    assert {row.doc_id: row.text for row in trimmed} == {
        doc_id: texts[doc_id] for doc_id in texts.keys() - {1, 3, 6}
    } | expected_trimmed
    assert all(
        row.n_chars == len(row.text) and row.shard == "x" for row in trimmed if row.text
    )


def test_tokenize_stage_consumes_mix_output(stages):
    _, (_, _, trimmed, mixed, tokenized) = stages
    assert set(mixed) <= set(trimmed) and max(Counter(mixed).values()) == 2
    digests = Counter((row.doc_id, row.decoded_sha256) for row in tokenized)
    assert digests == Counter((row.doc_id, sha256(row.text)) for row in mixed)


def test_empty_corpus_produces_empty_output_at_every_stage(spark, tiny_dir):
    assert (
        run_stages(spark, create_small_dataframe(spark, [], DOCUMENTS_SCHEMA), tiny_dir)
        == [[]] * 5
    )


def test_end_to_end_run_retains_most_documents(spark, tiny_dir):
    retained_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, tiny_dir).select("doc_id").collect()
    }
    assert 0.5 < len(retained_ids) / len(read_table_rows(tiny_dir, "documents")) < 0.95
