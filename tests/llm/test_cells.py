"""Test that splitting shrinks oversized cells while every close pair is still compared exactly once."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from stayvalue.llm import cells
from stayvalue.llm.cells import (
    CellSplitter,
    compute_cell_sizes,
    split_oversized_cells,
    l2_normalize,
)
from tests.rows import create_df

SCHEMA = (
    "label int, width int, cell long, digest long, vector array<double>, guest boolean"
)


def create_single_cell_df(spark, points, guest_ids=()):
    rows = [
        (0, len(point), 0, i, point.tolist(), i in guest_ids)
        for i, point in enumerate(points)
    ]
    return create_df(spark, SCHEMA, rows)


def test_close_pairs_are_compared_once_after_repeated_parallel_splits(
    spark, monkeypatch
):
    monkeypatch.setattr(cells, "ROWS_PER_LANE", 500)
    points = l2_normalize(np.random.default_rng(1).normal(size=(3_000, 3)))
    guest_ids = range(0, 3_000, 5)
    split_df, intermediates = split_oversized_cells(
        create_single_cell_df(spark, points, guest_ids),
        CellSplitter(0.02, cell_rows=3, crowded_rows=12),
    )
    rows_by_cell = defaultdict(list)
    for row in split_df.orderBy("digest").collect():
        rows_by_cell[row.cell].append(row)
    pairs = (pair for rows in rows_by_cell.values() for pair in combinations(rows, 2))
    pair_counts = Counter(
        (left.digest, right.digest)
        for left, right in pairs
        if not (left.guest and right.guest)
    )

    close_pairs = np.argwhere(np.triu(2 - 2 * points @ points.T <= 0.02**2, 1)).tolist()
    assert len(close_pairs) > 300
    assert all(
        pair_counts[left, right] == (left not in guest_ids or right not in guest_ids)
        for left, right in close_pairs
    )
    assert len(intermediates) > 2 and len(rows_by_cell) > cells.MAX_SUBCELLS
    assert pair_counts.total() < 10 * len(points)


def test_near_duplicate_cluster_is_not_replicated(spark):
    points = l2_normalize(
        np.random.default_rng(2).normal([1, 0, 0, 0], 0.001, (200, 4))
    )
    split_df, _ = split_oversized_cells(
        create_single_cell_df(spark, points),
        CellSplitter(0.2, cell_rows=10, crowded_rows=50),
    )
    assert [
        (row.cell, row.hosts, row.size)
        for row in compute_cell_sizes(split_df).collect()
    ] == [(0, 200, 200)]
