"""Test SetSketch, and check near-duplicate groups against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayvalue.llm import near_duplicates, queries
from stayvalue.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from stayvalue.llm.setsketch import BASE, RATE, estimate_jaccard, sketch_sets
from stayvalue.llm.words import splitmix64
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    replace_random_words,
    generate_words,
    find_connected_components,
    build_rows_with_edge_cases,
    split_words,
)


def build_sketches(*ranges, registers=240):
    elements = splitmix64(
        np.concatenate([np.array(values, np.uint64) for values in ranges])
    )
    return sketch_sets(elements, np.array(list(map(len, ranges))), registers)


def brute_force_near_duplicates(rows, shingle_size):
    def get_shingles(text):
        words = split_words(ascii_lower(text))
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        } - {()}

    def is_similar(left, right):
        sizes = sorted([len(left), len(right)])
        return 5 * sizes[0] >= 4 * sizes[1] > 0 and 9 * len(left & right) >= 4 * sum(
            sizes
        )

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    pairs = combinations([row for row in shingle_sets if row[0] is not None], 2)
    roots = find_connected_components(
        [row[0] for row in rows],
        [(a[0], b[0]) for a, b in pairs if is_similar(a[1], b[1])],
    )
    return [
        (doc_id, len(shingles), roots[doc_id], doc_id == roots[doc_id])
        for doc_id, shingles in shingle_sets
    ]


def test_sketches_merge_by_elementwise_maximum():
    first, second, union, empty = build_sketches(
        range(3), range(2, 900), range(900), range(0)
    )
    assert np.array_equal(np.maximum(first, second), union)
    assert not empty.any()


@pytest.mark.parametrize("size", [1, 50, 100_000])
def test_registers_are_truncated_exponential_minima(size):
    minima = BASE ** -build_sketches(range(size), registers=4096)[0].astype(float)
    assert 1 / (RATE * minima.mean()) == pytest.approx(size, rel=0.06)


@pytest.mark.parametrize(
    ("start", "end"), [(0, 450), (50, 500), (0, 360), (150, 600), (450, 900)]
)
def test_jaccard_estimates_are_unbiased_with_bounded_variance(start, end):
    offsets = range(0, 200_000, 1_000)
    first = build_sketches(*(range(offset, offset + 450) for offset in offsets))
    second = build_sketches(
        *(range(offset + start, offset + end) for offset in offsets)
    )
    estimates = estimate_jaccard(
        first, second, np.full(200, 450), np.full(200, end - start)
    )
    similarity = (min(end, 450) - start) / max(end, 450)
    assert estimates.mean() == pytest.approx(similarity, abs=0.008)
    assert (
        estimates.std() <= 1.15 * (similarity * (1 - similarity) / 240) ** 0.5 + 0.002
    )


@pytest.mark.parametrize("shingle", [2, 5])
def test_groups_match_brute_force_with_skewed_buckets_chains_and_edge_cases(
    spark, rng, shingle
):
    base_doc = generate_words(rng, 120)
    chain = [generate_words(rng, 150)]
    boilerplate = generate_words(rng, 60)
    long_doc = generate_words(rng, 350_000)
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 3))
    texts = chain + [
        replace_random_words(rng, base_doc, rng.randint(1, 20 // shingle))
        for _ in range(150)
    ]
    texts += [
        boilerplate + generate_words(rng, rng.randint(2, 30)) for _ in range(80)
    ] + [boilerplate[:40]] * 30
    texts = [
        " ".join(words)
        for words in [*texts, long_doc, replace_random_words(rng, long_doc, 500)]
    ] + ["One", "É b", "é B", "é b"]
    rng.shuffle(texts)
    rows = build_rows_with_edge_cases(texts)
    result_df = find_near_duplicate_groups(
        create_documents_df(spark, rows), SimilarityConfig(shingle, block_rows=24)
    )
    assert_same_rows(result_df, brute_force_near_duplicates(rows, shingle))


def test_prunes_candidate_pairs_for_templated_pages_without_losing_links(
    spark, rng, monkeypatch
):
    def count_candidate_pairs(groups_df):
        group_pairs_df = groups_df.groupBy("group_id").agg(
            F.expr("count_if(NOT guest) * count(*) AS pairs")
        )
        return group_pairs_df.agg(F.sum("pairs")).first()[0]

    def prune_spy(groups_df, *args):
        pair_counts.append(count_candidate_pairs(groups_df))
        groups_df = original_prune(groups_df, *args)
        pair_counts.append(count_candidate_pairs(groups_df))
        return groups_df

    original_prune = near_duplicates._thinned
    pair_counts = []
    template = generate_words(rng, 104)
    monkeypatch.setattr(near_duplicates, "_thinned", prune_spy)
    # With 100 shared shingles, pages with 3 and 22 unique words have a Jaccard similarity of exactly 0.8.
    pages = [
        template + generate_words(rng, num_unique_words)
        for num_unique_words in [*range(40, 13, -1)] * 20 + [3, 3]
    ]
    pages += [replace_random_words(rng, page, 1) for page in pages[:10]]
    rows = build_rows_with_edge_cases([" ".join(words) for words in pages])
    assert_same_rows(
        find_near_duplicate_groups(
            create_documents_df(spark, rows), SimilarityConfig(block_rows=6)
        ),
        brute_force_near_duplicates(rows, 5),
    )
    assert pair_counts[1] < pair_counts[0] / 10


def test_deduplication_uses_inclusive_threshold_and_keeps_one_document_per_group(spark):
    rows = [
        (1, "a b c d e f g h"),
        (2, "A b c d e f g h i"),
        (3, "p q r s t u v"),
        (4, "p q r s t u v w"),
    ]
    expected = [rows[0], rows[2], rows[3], (5, None), (6, None), (None, rows[0][1])]
    docs_df = create_documents_df(spark, rows + expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, sample):
    rows = (
        queries.read_table(spark, sample.folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        queries.near_duplicates(spark, sample.folder),
        brute_force_near_duplicates(rows, 2),
    )
