"""Test the corpus pipeline on a synthetic corpus with one case per stage, such as a fake credential."""

import pytest

import corpus_pipeline
from stayvalue.llm import queries
from stayvalue.llm.byte_bpe import decode_documents
from stayvalue.sources.folders import materialize
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    replace_random_words,
    generate_words,
    sha256,
    add_conflicting_columns,
)
from tests.rows import create_df


def write_tables(spark, output_dir, rows, labels, benchmark_items):
    documents = [
        (doc_id, text, None, "web", text and len(text) or 0) for doc_id, text in rows
    ]
    tables = {
        "documents": (
            "doc_id long, text string, lang string, source string, n_chars long",
            documents,
        ),
        "labels": ("doc_id long, quality int", labels),
        "benchmark": ("item_id long, text string", benchmark_items),
    }
    for name, schema_and_rows in tables.items():
        add_conflicting_columns(create_df(spark, *schema_and_rows)).write.parquet(
            str(output_dir / f"{name}.parquet")
        )


@pytest.fixture
def corpus(spark, rng, tmp_path):
    """Write the input tables and return the expected rows for every stage except the last."""
    words_by_doc_id = {doc_id: generate_words(rng, 150) for doc_id in range(40)}
    benchmark_question = generate_words(rng, 12)
    clean_rows = [
        (doc_id, " ".join(words)) for doc_id, words in words_by_doc_id.items()
    ]
    clean_rows += [
        (40, None),
        (41, ""),
        (42, " ".join(generate_words(rng, 100_000))),
        (None, " ".join(generate_words(rng, 50))),
    ]
    contaminated_rows = [
        (
            50,
            " ".join(
                generate_words(rng, 60) + benchmark_question + generate_words(rng, 60)
            ),
        )
    ]
    text_before_secret = " ".join(generate_words(rng, 80))
    secret_rows = [(51, f"{text_before_secret} password=made-up-1")]
    duplicate_rows = [
        (60, clean_rows[0][1]),
        (61, " ".join(replace_random_words(rng, words_by_doc_id[1], 1))),
        clean_rows[2],
    ]
    low_quality_rows = [
        (70 + i, " | ".join(generate_words(rng, 60))) for i in range(12)
    ]
    labels = [(doc_id, 1) for doc_id in range(42)] + [
        (doc_id, 0) for doc_id, _ in low_quality_rows[:8]
    ]
    write_tables(
        spark,
        tmp_path,
        clean_rows
        + contaminated_rows
        + secret_rows
        + duplicate_rows
        + low_quality_rows,
        labels,
        [(1, " ".join(benchmark_question))],
    )
    return [
        clean_rows + contaminated_rows + secret_rows + duplicate_rows,
        clean_rows + contaminated_rows + secret_rows,
        clean_rows + secret_rows,
        [*clean_rows, (51, f"{text_before_secret} [REDACTED]")],
    ]


def test_each_stage_affects_only_its_target_rows(spark, corpus, tmp_path):
    docs_df = original_df = queries.read_table(spark, tmp_path, "documents")
    for (name, stage), expected in zip(corpus_pipeline.STAGES, corpus, strict=False):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        assert docs_df.dtypes == original_df.dtypes
        assert_same_rows(docs_df.select("doc_id", "text"), expected)
    assert docs_df.filter("n_chars <> length(text)").isEmpty()


def test_output_tokens_decode_to_cleaned_documents(spark, corpus, tmp_path):
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "tokens")])
    tokens_df = spark.read.parquet(str(tmp_path / "tokens"))
    expected = [(doc_id, text or "") for doc_id, text in corpus[-1]]
    assert_same_rows(
        decode_documents(tokens_df, queries.load_bpe_vocabulary()).select(
            "doc_id", "text"
        ),
        expected,
    )
    assert_same_rows(
        tokens_df.select("doc_id", "decoded_sha256"),
        [(doc_id, sha256(text)) for doc_id, text in expected],
    )


def test_handles_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
