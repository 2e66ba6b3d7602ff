"""Test the quality classifier on synthetic prose and deliberately degraded versions of it."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayvalue.llm import quality, queries
from stayvalue.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    create_documents_df,
    generate_words,
    build_rows_with_edge_cases,
)
from tests.rows import create_df

LABELS_SCHEMA = "doc_id long, quality int"
JUNK_TEXT_GENERATORS = (
    lambda words: " | ".join(words),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " ".join([words[0]] * len(words)),
)


def generate_labelled_texts(rng, count):
    word_lists = [generate_words(rng, rng.randint(20, 120)) for _ in range(count)]
    return [
        (
            (JUNK_TEXT_GENERATORS[i % 3](words), 0)
            if i % 4 == 0
            else (" ".join(words) + ".", 1)
        )
        for i, words in enumerate(word_lists)
    ]


def tables(spark, examples):
    docs_df = create_documents_df(spark, enumerate(text for text, _ in examples))
    return docs_df, create_df(
        spark, LABELS_SCHEMA, list(enumerate(label for _, label in examples))
    )


def test_classifies_unseen_texts_and_scores_edge_case_rows(spark, rng):
    model = fit_quality_model(*tables(spark, generate_labelled_texts(rng, 200)))
    unseen_examples = dict(
        [
            *generate_labelled_texts(rng, 100),
            (" ".join(generate_words(rng, 400_000)), 1),
        ]
    )
    rows = build_rows_with_edge_cases(list(unseen_examples))
    docs_df = create_documents_df(spark, rows)
    scored_rows = score_quality(docs_df, model).collect()
    assert sorted(map(str, (row.doc_id for row in scored_rows))) == sorted(
        str(doc_id) for doc_id, _ in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert {row.text for row in filtered_df.collect()} & set(unseen_examples) == {
        text for text, label in unseen_examples.items() if label
    }
    assert score_quality(create_documents_df(spark, []), model).count() == 0


def test_svm_converges_to_known_optimum():
    # For two examples with opposite labels and one feature each, the maximum-margin weights are 1 and -1.
    ratios = np.ones(quality.NUM_FEATURES)
    weights, bias = quality._fit_linear_svm(
        [np.array([0]), np.array([1])], np.array([1.0, -1.0]), ratios, 10, 100, 0
    )
    assert [*weights[:2], bias] == pytest.approx([1, -1, 0], abs=0.03)
    weights, _ = quality._fit_linear_svm(
        [np.array([0]), np.array([1])], np.array([1.0, -1.0]), ratios, 0.25, 100, 0
    )
    assert list(weights[:2]) == [0.25, -0.25]


def test_training_sample_respects_row_and_size_limits(spark, rng):
    docs_df, labels_df = tables(spark, generate_labelled_texts(rng, 60))
    texts_df = docs_df.select("doc_id", "text")
    labels_df = labels_df.toDF("doc_id", "label")
    assert len(quality._sample_training_data(texts_df, labels_df, 25, 10**6, 0)) == 25
    assert (
        700
        < sum(
            quality._sample_training_data(texts_df, labels_df, 25, 1_000, 0)[
                "size"
            ].to_pylist()
        )
        <= 1_000
    )


@pytest.mark.parametrize(
    ("labels", "predicted"),
    [
        ([], 1),
        ([(0, None), (None, 0), (1, 7), (99, 0)], 1),
        ([(0, 0), (0, 0), (2, 0)], 0),
    ],
)
def test_single_class_or_missing_labels_produce_constant_model(
    spark, labels, predicted
):
    docs_df = create_documents_df(
        spark, [(0, "some words"), (1, "other words"), (2, None)]
    )
    model = fit_quality_model(docs_df, create_df(spark, LABELS_SCHEMA, labels))
    assert {row.predicted for row in score_quality(docs_df, model).collect()} == {
        predicted
    }


def test_predicts_held_out_labels_without_leakage(spark, sample, tmp_path):
    labels_df = queries.read_table(spark, sample.folder, "labels")
    scored_rows = queries.quality_scores(spark, sample.folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored_rows
    )
    true_labels = {row.doc_id: row.quality for row in labels_df.collect()}
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        > 0.97
    )

    flipped_labels_df = labels_df.withColumn(
        "quality", F.expr(f"IF({queries.IS_HELD_OUT}, 1 - quality, quality)")
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    texts_df = queries.read_table(spark, sample.folder, "documents").select(
        "doc_id", "text"
    )
    texts_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(queries.quality_scores(spark, tmp_path), scored_rows)
