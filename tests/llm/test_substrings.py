"""Test substring deduplication against a brute-force index of all word n-grams."""

import pytest

from stayvalue.llm import queries
from stayvalue.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    create_documents_df,
    generate_words,
    sha256,
    build_rows_with_edge_cases,
    split_words,
)


def brute_force_substring_dedup(rows, window_size):
    def get_ngrams(words):
        return [
            (start, tuple(words[start : start + window_size]))
            for start in range(len(words) - window_size + 1)
        ]

    min_doc_id_by_ngram = {}
    for doc_id, text in rows:
        for _, ngram in get_ngrams(split_words(text)) if doc_id is not None else []:
            min_doc_id_by_ngram[ngram] = min(
                min_doc_id_by_ngram.get(ngram, doc_id), doc_id
            )
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            start
            for start, ngram in get_ngrams(words)
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        yield doc_id, len(words), len(removed_positions), " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )


def assert_equals_brute_force(spark, rows, window_size):
    deduplicated_df = remove_repeated_passages(
        create_documents_df(spark, rows), window_size
    )
    assert_same_rows(
        deduplicated_df.drop("removed"), brute_force_substring_dedup(rows, window_size)
    )


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


def test_finds_passages_at_every_alignment_unless_shorter_than_window(spark, rng):
    texts = []
    for first_offset in range(31):
        for second_offset in range(31):
            passage = generate_words(
                rng, 50 if (first_offset + second_offset) % 7 else 49
            )
            texts += [
                " ".join(
                    generate_words(rng, offset)
                    + passage
                    + generate_words(rng, offset % 3)
                )
                for offset in (first_offset, second_offset)
            ]
    assert_equals_brute_force(spark, list(enumerate(texts)), 50)


@pytest.mark.parametrize("window", [1, 5, 12, 20])
def test_handles_overlapping_matches_with_two_word_vocabulary(spark, rng, window):
    texts = [
        " ".join(rng.choices(["a", "A"], [4, 1], k=rng.randint(0, 90)))
        for _ in range(60)
    ]
    assert_equals_brute_force(spark, build_rows_with_edge_cases(texts), window)


def test_handles_common_passage_very_long_text_and_repeats_within_document(spark, rng):
    common_passage = generate_words(rng, 70)
    long_doc = generate_words(rng, 350_000)
    repeated_passage = generate_words(rng, 60)
    word_lists = [
        long_doc,
        repeated_passage + repeated_passage,
        long_doc[-80:] + long_doc[:55],
        *(generate_words(rng, i % 40) + common_passage for i in range(200)),
    ]
    rows = build_rows_with_edge_cases(["\n".join(words) for words in word_lists])
    assert_equals_brute_force(spark, rows, 50)


def test_reports_removed_spans(spark):
    rows = [(1, "a b c d"), (2, "a b c x b c d"), (3, "b  c\td y")]
    spans_by_doc_id = {
        row.doc_id: row.removed
        for row in remove_repeated_passages(
            create_documents_df(spark, rows), 3
        ).collect()
    }
    assert spans_by_doc_id == {1: [], 2: [(0, 3), (4, 7)], 3: [(0, 3)]}
    assert remove_repeated_passages(create_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, sample):
    rows = (
        queries.read_table(spark, sample.folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*id_and_counts, sha256(text))
        for *id_and_counts, text in brute_force_substring_dedup(rows, 50)
    ]
    assert_same_rows(queries.repeated_passages(spark, sample.folder), expected)
