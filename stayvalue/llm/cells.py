"""Partition vectors into spherical k-means cells and recursively split oversized cells.

A cell's members are its hosts (vectors whose nearest centroid is the cell's) and its guests (vectors replicated
from other cells because they may link with a host). Centroids fitted on one bounded sample do not scale with the
table, so each oversized cell gets its own, fitted in a task on a sample of its hosts. These centroids stay in a
DataFrame and are never collected to the driver.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayvalue.llm.batches import to_list_array, lengths_to_offsets
from stayvalue.sources.folders import materialize, release, replace_materialized

CELL_KEY = ["label", "width", "cell"]
# Number of vectors multiplied by the centroid matrix at a time.
MATMUL_BATCH_ROWS = 512
KMEANS_ITERATIONS = 10
SAMPLES_PER_CENTROID = 10
# Maximum subcells per split, and target rows per lane (a salt bucket used to assign members to subcells).
MAX_SUBCELLS = 128
ROWS_PER_LANE = 8192
# A split is accepted only if at most this fraction of the cell's pairs remains to be compared.
MAX_REMAINING_PAIR_RATIO = 0.75


def matrix(vectors: pa.Array, width: int = 1) -> np.ndarray:
    """Convert vectors to zero-padded float64 rows, each scaled by a power of two so squaring cannot overflow."""
    lengths = vectors.value_lengths().to_numpy()
    rows = np.zeros((len(vectors), lengths.max(initial=width)))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def l2_normalize(rows: np.ndarray) -> np.ndarray:
    """Scale each row to unit length."""
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_kmeans(points: np.ndarray, num_cells: int) -> np.ndarray:
    """Fit unit-length centroids to ``points``, which must be normalized and in random order."""
    centroids = points[:num_cells].copy()
    chunks = np.array_split(points, math.ceil(len(points) / MATMUL_BATCH_ROWS))
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(
            sums,
            np.concatenate([(chunk @ centroids.T).argmax(axis=1) for chunk in chunks]),
            points,
        )
        is_nonzero = np.linalg.norm(sums, axis=1) > 0
        centroids[is_nonzero] = l2_normalize(sums[is_nonzero])
    return centroids


def assign_cells(
    points: np.ndarray, centroids: np.ndarray, margin: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's home (nearest) cell and a mask of the cells it is assigned to.

    The mask covers the home cell and every cell whose boundary with it is within ``margin`` of the vector.
    """
    similarities = points[:, : centroids.shape[1]] @ centroids.T
    home_cells = similarities.argmax(axis=1)
    centroid_distances = np.sqrt(
        np.maximum(2 - 2 * centroids[home_cells] @ centroids.T, 0)
    )
    return (
        home_cells,
        similarities.max(axis=1, keepdims=True) - similarities
        <= margin * centroid_distances + 1e-7,
    )


def mask_to_cell_lists(mask: np.ndarray) -> pa.Array:
    """Convert each row of a boolean mask to a list of cell indices."""
    return to_list_array(np.nonzero(mask)[1], lengths_to_offsets(mask.sum(axis=1)))


def compute_cell_sizes(members: DataFrame, keys: list[str] = CELL_KEY) -> DataFrame:
    """Count each cell's ``hosts`` and total ``size`` including guests, and estimate the ``pairs`` involving a host."""
    sizes = members.groupBy(*keys).agg(
        F.expr("count_if(NOT guest) AS hosts"), F.count("*").alias("size")
    )
    return sizes.withColumn("pairs", F.expr("hosts * (size - hosts / 2)"))


@dataclass(frozen=True)
class CellSplitter:
    """Split cells with more than ``crowded_rows`` hosts into subcells of about ``cell_rows`` hosts.

    Two members within ``distance`` of each other, at least one a host, are still compared in exactly one subcell.
    """

    distance: float
    cell_rows: int
    crowded_rows: int
    seed: int = 0

    def fit(self, sample: pa.Table) -> pa.Table:
        """Fit a cell's subcell centroids and return them as one row, flattened into ``centres``."""
        sample = sample.sort_by("draw")
        num_subcells = min(
            math.ceil(sample["hosts"][0].as_py() / self.cell_rows), MAX_SUBCELLS
        )
        centroids = spherical_kmeans(
            l2_normalize(matrix(sample["vector"].combine_chunks())), num_subcells
        )
        return sample.select([*CELL_KEY, "lanes"])[:1].append_column(
            "centres", pa.array([centroids.ravel()])
        )

    def place(self, members: pa.Table, centroid_table: pa.Table) -> pa.Table:
        """Add each member's nearest subcell (``own_part``) and all subcells it is assigned to (``parts``)."""
        members = members.drop_columns("lane")
        points = l2_normalize(matrix(members["vector"].combine_chunks()))
        centroids = (
            centroid_table["centres"][0].values.to_numpy().reshape(-1, points.shape[1])
        )
        home_subcells, subcell_mask = assign_cells(points, centroids, self.distance)
        # Two linked hosts would each be copied to the other's subcell, so only replicate to lower-numbered subcells.
        subcell_mask &= members["guest"].to_numpy()[:, None] | (
            np.arange(len(centroids)) <= home_subcells[:, None]
        )
        return members.append_column("own_part", pa.array(home_subcells)).append_column(
            "parts", mask_to_cell_lists(subcell_mask)
        )


def _extended(df: DataFrame, columns: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(columns)]).toNullable()


def _assign_subcells(
    members: DataFrame, oversized_cells: DataFrame, splitter: CellSplitter
) -> DataFrame:
    """Materialize the members of ``oversized_cells`` with the columns added by ``CellSplitter.place``."""
    oversized_members = members.join(oversized_cells, CELL_KEY).withColumns(
        {
            "draw": F.xxhash64(F.lit(splitter.seed), "cell", "digest"),
            "lanes": F.ceil(F.col("size") / ROWS_PER_LANE),
        }
    )
    sample = oversized_members.filter(
        f"NOT guest AND pmod(draw, hosts) < {MAX_SUBCELLS * SAMPLES_PER_CENTROID}"
    )
    samples_by_cell = sample.select(
        *CELL_KEY, "hosts", "lanes", "draw", "vector"
    ).groupBy(*CELL_KEY)
    schema = _extended(
        oversized_members.select(*CELL_KEY, "lanes"), "centres array<double>"
    )
    centroids = materialize(
        samples_by_cell.applyInArrow(lambda group: splitter.fit(group), schema),
        "centres",
    )

    salted_members = oversized_members.select(
        *members.columns, F.pmod("draw", "lanes").alias("lane")
    )
    salted_centroids = centroids.selectExpr(
        *CELL_KEY, "explode(sequence(0L, lanes - 1)) AS lane", "centres"
    )
    schema = _extended(members, "own_part long, parts array<long>")
    cogrouped = salted_members.groupBy(*CELL_KEY, "lane").cogroup(
        salted_centroids.groupBy(*CELL_KEY, "lane")
    )
    return replace_materialized(
        centroids,
        cogrouped.applyInArrow(lambda left, right: splitter.place(left, right), schema),
        "parts",
    )


def split_oversized_cells(
    members: DataFrame, splitter: CellSplitter
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the members reassigned to smaller cells, and the temporary tables to release after reading them.

    ``members`` must have the ``CELL_KEY`` columns, a ``digest`` that is unique within a cell, a ``vector`` and a
    ``guest`` flag. Cells that do not benefit from splitting, such as one cluster of near-duplicates, are unchanged.
    """
    finalized_dfs, temp_tables = [], []
    while True:
        oversized_cells = materialize(
            compute_cell_sizes(members).filter(F.col("hosts") > splitter.crowded_rows),
            "crowded",
        )
        if oversized_cells.isEmpty():
            release(oversized_cells)
            return reduce(DataFrame.unionByName, finalized_dfs, members), temp_tables
        assignments = _assign_subcells(members, oversized_cells, splitter)
        subcell_members = assignments.withColumn("part", F.explode("parts")).withColumn(
            "guest", F.expr("guest OR part <> own_part")
        )
        pair_counts = (
            compute_cell_sizes(subcell_members, [*CELL_KEY, "part"])
            .groupBy(*CELL_KEY)
            .agg(F.sum("pairs").alias("pairs_after"))
        )
        accepted_splits = materialize(
            pair_counts.join(oversized_cells, CELL_KEY).filter(
                f"pairs_after <= {MAX_REMAINING_PAIR_RATIO} * pairs"
            ),
            "helped",
        )
        release(oversized_cells)
        temp_tables += [assignments, accepted_splits]
        finalized_dfs.append(members.join(accepted_splits, CELL_KEY, "left_anti"))
        split_members = subcell_members.join(
            accepted_splits, CELL_KEY, "left_semi"
        ).withColumn("cell", F.xxhash64("cell", "part"))
        members = split_members.select(*members.columns)
