"""Test benchmark contamination detection against a brute-force n-gram lookup."""

import re
from collections import defaultdict

import pytest

from stayvalue.llm import queries
from stayvalue.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    generate_words,
    sha256,
    add_conflicting_columns,
    build_rows_with_edge_cases,
)
from tests.rows import create_df


def create_benchmark_df(spark, items):
    return add_conflicting_columns(create_df(spark, "item_id long, text string", items))


def brute_force_contamination(rows, items, window=10):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            ngram_index[words[start : start + window]].add(item_id)
    ngram_lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = tokenize(text)
        spans = [
            (i, i + n)
            for n in ngram_lengths
            for i in range(len(words) - n + 1)
            if words[i : i + n] in ngram_index
        ]
        matched_positions = {position for span in spans for position in range(*span)}
        item_ids = {
            str(item_id)
            for start, end in spans
            for item_id in ngram_index[words[start:end]]
            if item_id is not None
        }
        yield doc_id, len(words), len(matched_positions), sorted(item_ids), bool(
            matched_positions
        )


def test_finds_passages_regardless_of_case_punctuation_and_position(spark, rng):
    first = generate_words(rng, 30)
    second = generate_words(rng, 10)
    long_doc = generate_words(rng, 350_000)
    items = [
        (2, first),
        (10, first[5:]),
        (3, second),
        (3, second),
        (4, ["one"]),
        (None, ["x", "y"]),
        (5, long_doc[-7:]),
    ]
    items = [(item_id, " ".join(words)) for item_id, words in items] + [
        (6, None),
        (7, "?!"),
    ]
    texts = [
        first,
        first[:9],
        first[20:] + second,
        second[:5],
        second[5:],
        long_doc,
        first[:4] + ["no"] + first[5:14],
    ]
    rows = build_rows_with_edge_cases(
        [" ".join(words) for words in texts] + [", ".join(second).replace("a", "A")]
    )
    docs = create_documents_df(spark, rows)
    expected = list(brute_force_contamination(rows, items))
    assert_same_rows(
        find_contamination(docs, create_benchmark_df(spark, items)).drop("spans"),
        expected,
    )
    clean_df = drop_contaminated(docs, create_benchmark_df(spark, items))
    assert clean_df.columns == docs.columns
    expected_clean = [
        row
        for row, (*_, contaminated) in zip(rows, expected, strict=True)
        if not contaminated
    ]
    assert_same_rows(clean_df.select("doc_id", "text"), expected_clean)


@pytest.mark.parametrize("shingle", [1, 3])
def test_small_vocabulary_overlaps_match_brute_force(spark, rng, shingle):
    def generate_text(max_words):
        return " ".join(rng.choices("abc", k=rng.randint(2, max_words)))

    rows = [(doc_id, generate_text(40)) for doc_id in range(60)]
    items = [(item_id, generate_text(12)) for item_id in range(25)]
    result = find_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, items),
        OverlapConfig(6, shingle),
    )
    assert_same_rows(result.drop("spans"), brute_force_contamination(rows, items, 6))


def test_lower_containment_threshold_allows_word_substitutions(spark):
    rows = [
        (1, "x a b c d e y"),
        (2, "x z b c d e"),
        (3, "a b c d z"),
        (4, "a z c d z"),
        (5, "b c d e"),
    ]
    result = find_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, [(1, "a b c d e")]),
        OverlapConfig(5, 1, 0.8),
    )
    assert {row.doc_id: row.spans for row in result.collect()} == {
        1: [(1, 6)],
        2: [(1, 6)],
        3: [(0, 5)],
        4: [],
        5: [],
    }


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_handles_empty_input(spark, rows, items):
    result = find_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    assert_same_rows(result.drop("spans"), brute_force_contamination(rows, items))


def test_benchmark_overlap_query_matches_brute_force(spark, sample):
    rows = (
        queries.read_table(spark, sample.folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    reference = brute_force_contamination(
        rows, queries.read_table(spark, sample.folder, "benchmark").collect()
    )
    expected = [
        (*fields, len(item_ids), sha256(",".join(item_ids)), contaminated)
        for *fields, item_ids, contaminated in reference
    ]
    assert_same_rows(queries.benchmark_overlap(spark, sample.folder), expected)
