"""Tests for the toxicity and quality classifiers on held-out documents. The insults and garbled text are synthetic."""

from pathlib import Path

import numpy as np
from pyspark.sql.functions import col, lit
from pytest import approx

from lanecost.llm import queries
from lanecost.llm.classifiers.quality import grade_documents, train_quality
from lanecost.llm.classifiers.toxicity import drop_toxic, score_toxicity, train_toxicity
from lanecost.llm.classifiers.training import SampleLimits, fit_on_sample, is_held_out
from lanecost.llm.tables import read_table
from lanecost.sources.tables import input_path, create_small_dataframe
from tests.llm.helpers import documents, generate_random_text, read_table_rows

INSULT = "You grumbleworm"


def make_paragraph(seed: int, toxic: bool) -> str:
    sentences = [generate_random_text(f"{seed} {index}", 8) for index in range(6)] + [
        "You are welcome"
    ]
    sentences.insert(seed % 7, INSULT if toxic else "Fine")
    return ". ".join(sentences)


def make_graded_text(seed: int) -> str:
    """Generate text with quality grade ``seed % 4``. Lower grades have more garbled words."""
    return " ".join(
        word + "$$" * (index % 3 >= seed % 4)
        for index, word in enumerate(generate_random_text(seed, 60).split())
    )


def held_out_accuracy(predictions, data_dir: str, label_col: str) -> float:
    labels = {
        row["doc_id"]: row[label_col] for row in read_table_rows(data_dir, "labels")
    }
    eval_pairs = [
        (labels[row.doc_id], row.predicted)
        for row in predictions
        if row.held_out and row.doc_id in labels
    ]
    return np.mean(
        [
            np.mean(
                [
                    predicted == value
                    for label, predicted in eval_pairs
                    if label == value
                ]
            )
            for value in (0, 1)
        ]
    )


def test_model_trained_on_document_labels_locates_toxic_sentences(spark):
    rows = [(i, make_paragraph(i, i % 4 == 0)) for i in range(200)] + [
        (200, None),
        (None, INSULT),
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(201)] + [(None, 1), (1, None), (0, 0)]
    model = train_toxicity(
        documents(spark, rows),
        create_small_dataframe(spark, labels, "doc_id long, toxic int"),
    )

    long_text = ". ".join(generate_random_text(i, 10) for i in range(3000))
    test_rows = [(1, make_paragraph(901, True)), (1, f"{long_text}.\n{INSULT}!")]
    test_rows += [(0, make_paragraph(902, False)), (0, None), (0, ""), (0, "")]
    test_df = documents(spark, test_rows).withColumns(
        {"score": lit("old"), "assessment": lit(1)}
    )
    for row in score_toxicity(test_df, model).collect():
        assert (
            row.predicted == row.doc_id
            and 0 <= row.score <= 1
            and (row.text or row.score == 0)
        )
        assert [
            row.text.encode()[span.start : span.end].decode() for span in row.offending
        ] == [INSULT] * row.doc_id
    assert [
        (row.doc_id, row.score) for row in drop_toxic(test_df, model).collect()
    ] == [(0, "old")] * 4


def test_length_alone_does_not_flag_text_as_toxic(spark):
    train_df = documents(
        spark, [(i, make_paragraph(i, i % 4 == 0)) for i in range(200)]
    )
    model = train_toxicity(
        train_df,
        spark.range(200).selectExpr("id AS doc_id", "int(id % 4 = 0) AS toxic"),
    )
    long_text = ". ".join(make_paragraph(i, False) for i in range(1000, 6000))
    scored_df = score_toxicity(
        documents(spark, [(0, long_text), (1, f"{long_text}. {INSULT}! {INSULT}!")]),
        model,
    )
    assert dict(scored_df.select("doc_id", "predicted").collect()) == {0: 0, 1: 1}


def test_quality_model_predicts_ordinal_grades(spark):
    ratings = [(i, i % 4) for i in range(400)] + [
        (None, 1),
        (1, None),
        (2, 99),
        (400, 0),
    ]
    train_df = documents(
        spark, [(i, make_graded_text(i)) for i in range(400)] + [(400, None)]
    )
    model = train_quality(
        train_df,
        create_small_dataframe(spark, ratings, "doc_id long, grade int"),
        grades=4,
    )
    assert (np.diff(model.thresholds) > 0).all()

    test_rows = [(i, make_graded_text(i)) for i in range(1000, 1040)]
    test_rows += [
        (None, None),
        (None, ""),
        (None, ""),
        (None, generate_random_text(1, 50_000)),
    ]
    graded = grade_documents(
        documents(spark, test_rows).withColumn("merit", lit("mine")), model, min_grade=2
    ).collect()
    assert len(graded) == len(test_rows) and all(
        0 <= row.expected_grade <= 3 and row.merit == "mine" for row in graded
    )
    for row in (row for row in graded if row.doc_id):
        assert round(row.expected_grade) == row.doc_id % 4
        assert (row.tail_probability > 0.5) == (row.doc_id % 4 >= 2)


def test_empty_training_set_produces_neutral_models(spark):
    empty_df = documents(spark, [])
    labels_df = create_small_dataframe(spark, [], "doc_id long, toxic int, grade int")
    toxicity_model = train_toxicity(empty_df, labels_df)
    quality_model = train_quality(empty_df, labels_df, grades=3)
    assert (
        score_toxicity(empty_df, toxicity_model).collect()
        == grade_documents(empty_df, quality_model, 1).collect()
        == []
    )
    single_doc_df = documents(spark, [(1, INSULT)])
    assert score_toxicity(single_doc_df, toxicity_model).first().score == 0
    assert grade_documents(
        single_doc_df, quality_model, 1
    ).first().expected_grade == approx(1)


def test_sample_respects_both_limits_and_is_deduplicated(spark):
    docs_df = documents(spark, [(i, f"{i % 30:100}") for i in range(50)])
    labels_df = spark.range(500).selectExpr("id AS doc_id", "1 AS label")
    for limits, expected in (
        (SampleLimits(1, 10**6), 1),
        (SampleLimits(20, 700), 7),
        (SampleLimits(), 30),
    ):
        batch_sizes = fit_on_sample(
            docs_df,
            labels_df,
            lambda batches: np.array([float(len(batch.labels)) for batch in batches]),
            limits,
        )
        assert batch_sizes.sum() == expected


def test_sample_keeps_one_text_per_doc_id(spark):
    docs_df = documents(spark, [(min(i, 3), f"text {i}") for i in range(50)])
    labels_df = spark.range(4).selectExpr("id AS doc_id", "1 AS label")
    assert (
        fit_on_sample(
            docs_df,
            labels_df,
            lambda batches: batches[0].labels.astype(float),
            SampleLimits(),
        ).sum()
        == 4
    )


def test_held_out_accuracy_on_the_corpus(spark, tiny_dir):
    data_dir = str(Path(tiny_dir).with_name("sf0.1"))
    assert (
        held_out_accuracy(
            queries.toxicity_scores(spark, data_dir).collect(), data_dir, "toxic"
        )
        > 0.9
    )
    assert (
        held_out_accuracy(
            queries.quality_grades(spark, data_dir).collect(), data_dir, "quality"
        )
        > 0.97
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tiny_dir, tmp_path):
    flipped_labels = {
        name: col(name).bitwiseXOR(is_held_out("doc_id").cast("int"))
        for name in ("toxic", "quality")
    }
    read_table(spark, tiny_dir, "labels").withColumns(flipped_labels).write.parquet(
        input_path(str(tmp_path), "labels")
    )
    read_table(spark, tiny_dir, "documents").write.parquet(
        input_path(str(tmp_path), "documents")
    )
    for query in (queries.toxicity_scores, queries.quality_grades):
        results = (
            query(spark, data_dir).select("doc_id", "score")
            for data_dir in (tiny_dir, str(tmp_path))
        )
        before, after = (dict(scores_df.collect()) for scores_df in results)
        assert len(before) == len(
            read_table_rows(tiny_dir, "documents")
        ) and before == approx(after)
