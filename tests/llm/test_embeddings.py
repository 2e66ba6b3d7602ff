"""Test embedding near-duplicate detection against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from stayvalue.llm import queries
from stayvalue.llm.embeddings import find_embedding_duplicates
from tests.compare import assert_same_rows
from tests.llm.corpus import find_connected_components, add_conflicting_columns
from tests.rows import create_df

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_embedding_duplicates(rows, threshold=0.98):
    def is_valid(vec_id, vector, label):
        return (
            None not in (vec_id, vector, label)
            and None not in vector
            and 0 < math.hypot(*vector) < math.inf
        )

    unit_vectors = {
        i: np.array(row[1]) / math.hypot(*row[1])
        for i, row in enumerate(rows)
        if is_valid(*row)
    }
    neighbours = [
        [
            rows[j][0]
            for j in unit_vectors
            if i in unit_vectors
            and j != i
            and (label, len(vector)) == (rows[j][2], len(unit_vectors[j]))
            and unit_vectors[i] @ unit_vectors[j] >= threshold
        ]
        for i, (_, vector, label) in enumerate(rows)
    ]
    ids = [row[0] for row in rows]
    roots = find_connected_components(
        ids,
        [
            (src, dst)
            for src, neighbour_ids in zip(ids, neighbours, strict=True)
            for dst in neighbour_ids
        ],
    )
    return [
        (vec_id, len(neighbour_ids), roots[vec_id], vec_id == roots[vec_id])
        for vec_id, neighbour_ids in zip(ids, neighbours, strict=True)
    ]


def generate_random_vectors(count, dim):
    """Generate random embedding rows. In low dimensions, they form many links, often across cell boundaries."""
    vectors = np.random.default_rng(3).normal(size=(count, dim))
    return [
        (vec_id, vector.tolist(), vec_id % 2) for vec_id, vector in enumerate(vectors)
    ]


def test_finds_all_links_across_cells_and_blocks(spark):
    dense_cluster = np.random.default_rng(4).normal([3, 1, 0, 0], 0.25, (250, 4))
    rows = generate_random_vectors(500, 4) + [
        (1_000 + i, vector.tolist(), 0) for i, vector in enumerate(dense_cluster)
    ]
    rows += [(2_000 + i, rows[i % 2 * 600][1], 0) for i in range(60)]
    result_df = find_embedding_duplicates(
        create_df(spark, SCHEMA, rows), label_col="label", cell_rows=20, block_rows=32
    )
    assert_same_rows(result_df, brute_force_embedding_duplicates(rows))


def test_counts_each_link_once_when_small_sample_leaves_oversized_cells(spark):
    dense_cluster = np.random.default_rng(4).normal([3, 1, 0, 0], 0.02, (120, 4))
    rows = generate_random_vectors(700, 4) + [
        (1_000 + i, vector.tolist(), 0) for i, vector in enumerate(dense_cluster)
    ]
    rows += [
        (2_000 + vec_id, vector, label)
        for vec_id, vector, label in generate_random_vectors(300, 3) + rows[:20]
    ]
    embeddings_df = create_df(spark, SCHEMA, rows).selectExpr(
        "vec_id", "embedding", "string(label) AS label"
    )
    result_df = find_embedding_duplicates(
        embeddings_df, label_col="label", cell_rows=8, block_rows=32, sample_rows=30
    )
    assert_same_rows(result_df, brute_force_embedding_duplicates(rows))


def test_reduced_reach_and_small_sample_keep_high_recall_without_false_positives(spark):
    np_rng = np.random.default_rng(5)
    vectors = np.repeat(np_rng.normal(size=(300, 32)), 2, axis=0) + np_rng.normal(
        0, 0.1, (600, 32)
    )
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]
    results = find_embedding_duplicates(
        create_df(spark, SCHEMA, rows), reach=0.3, cell_rows=30, sample_rows=200
    ).collect()
    exact_link_counts = {
        vec_id: count for vec_id, count, *_ in brute_force_embedding_duplicates(rows)
    }
    assert all(row.n_links <= exact_link_counts[row.vec_id] for row in results)
    assert (
        sum(row.n_links for row in results)
        >= 0.95 * sum(exact_link_counts.values())
        > 0
    )


def test_handles_edge_case_vectors(spark):
    vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1e300, 1e300],
        [1e-300, 1e-300],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors + vectors)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
        (23, [1.0, 1.0, 0.0], 1),
    ]
    rows += [
        (None, [1.0, 1.0], 1),
        (30, [-1.0, 5.0], 1),
        (30, [-1.0, 5.0], 1),
        (30, [2.0, 2.0], 1),
    ]
    embeddings_df = add_conflicting_columns(create_df(spark, SCHEMA, rows))
    assert_same_rows(
        find_embedding_duplicates(embeddings_df, label_col="label"),
        brute_force_embedding_duplicates(rows),
    )


def test_cosine_threshold_is_inclusive(spark):
    rows = [
        (1, [1.0, 0.0, 0.0, 0.0], 0),
        (2, [49.0, 9.0, 3.0, 3.0], 0),
        (3, [49.0, -9.0, -3.0, -3.001], 0),
    ]
    expected = [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    assert_same_rows(
        find_embedding_duplicates(create_df(spark, SCHEMA, rows)), expected
    )


def test_rounding_does_not_misclassify_pairs_near_threshold(spark):
    np_rng, rows = np.random.default_rng(6), []
    for pair_id in range(150):
        first, orthogonal = np_rng.normal(size=(2, 96))
        # One dominant component maximises the rounding error in the other components.
        first[0] *= 10 ** (pair_id % 3)
        first /= np.linalg.norm(first)
        orthogonal -= (orthogonal @ first) * first
        cosine = 0.98 + (1e-9 if pair_id % 2 else -1e-9)
        second = cosine * first + math.sqrt(
            1 - cosine**2
        ) * orthogonal / np.linalg.norm(orthogonal)
        rows += [
            (2 * pair_id, first.tolist(), pair_id),
            (2 * pair_id + 1, second.tolist(), pair_id),
        ]
    result_df = find_embedding_duplicates(
        create_df(spark, SCHEMA, rows), label_col="label"
    )
    assert_same_rows(
        result_df.select("vec_id", "n_links"),
        [(vec_id, label % 2) for vec_id, _, label in rows],
    )


@pytest.mark.parametrize("rows", [[], [(1, None, 0)]])
def test_handles_input_without_valid_vectors(spark, rows):
    assert_same_rows(
        find_embedding_duplicates(create_df(spark, SCHEMA, rows)),
        brute_force_embedding_duplicates(rows),
    )


def test_query_matches_brute_force(spark, sample):
    rows = queries.read_table(spark, sample.folder, "embeddings").collect()
    assert_same_rows(
        queries.embedding_groups(spark, sample.folder),
        brute_force_embedding_duplicates(rows),
    )
