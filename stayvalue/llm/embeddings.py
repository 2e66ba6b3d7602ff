"""Deduplicate embeddings using spherical k-means cells and tiled cosine similarity, keeping one vector per group.

Based on Abbas et al., "SemDeDup" (2023), but also finds the pairs across cell boundaries that SemDeDup misses.
If two linked vectors are in different cells, one lies within half the linking distance of the boundary
between them, so it is replicated to the other cell as a guest. Oversized cells are split recursively, so the
number of cells grows with the table.

Vectors are shuffled to their cells quantized to int8 and prefiltered with a threshold that allows for the
quantization error. Only vectors with a candidate match are joined back to their full values and compared in
double precision.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayvalue.distributed.components import connected_components
from stayvalue.llm.batches import (
    from_byte_buffer,
    quoted_col,
    lengths_to_offsets,
    to_byte_buffer,
)
from stayvalue.llm.cells import (
    CELL_KEY,
    MATMUL_BATCH_ROWS,
    SAMPLES_PER_CENTROID,
    CellSplitter,
    split_oversized_cells,
    mask_to_cell_lists,
    matrix,
    assign_cells,
    spherical_kmeans,
    l2_normalize,
)
from stayvalue.llm.sampling import bounded_sample
from stayvalue.llm.tiles import assign_tiles, label_local_components, with_components
from stayvalue.sources.folders import materialize, release, replace_materialized

# A cell is split when its host count exceeds the target cell size by more than this factor.
OVERSIZED_CELL_FACTOR = 8
PREFILTER_COLUMNS = ["tile", "left", "inner", "digest"]


def _quantize_int8(rows: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Scale each row to the full int8 range and return it as a binary value with the padding removed."""
    quantized = np.rint(rows * (127 / np.abs(rows).max(axis=1, keepdims=True))).astype(
        np.int8
    )
    unpadded = quantized[np.arange(rows.shape[1]) < lengths[:, None]]
    return from_byte_buffer(unpadded.tobytes(), lengths_to_offsets(lengths)).cast(
        pa.binary()
    )


def _fit_centroids(
    distinct_df: DataFrame, cell_rows: int, sample_rows: int, seed: int
) -> np.ndarray:
    """Fit enough centroids to split the largest label into cells of ``cell_rows``, capped at one per ten samples."""
    total_rows, max_label_rows = (
        distinct_df.groupBy("label").count().agg(F.sum("count"), F.max("count")).first()
    )
    sample = bounded_sample(
        distinct_df.select("digest", "vector"), total_rows or 0, sample_rows, seed
    ).toArrow()
    if not len(sample):
        return np.ones((1, 1))
    num_cells = math.ceil(
        min(max_label_rows / cell_rows, len(sample) / SAMPLES_PER_CENTROID)
    )
    return spherical_kmeans(
        l2_normalize(matrix(sample["vector"].combine_chunks())), num_cells
    )


def _assign_to_cells(
    distinct_df: DataFrame, centroids: np.ndarray, margin: float
) -> DataFrame:
    """Add ``home`` (nearest cell), ``cells`` (home plus all within ``margin``) and ``rounded`` (quantized vector)."""
    broadcast_centroids = distinct_df.sparkSession.sparkContext.broadcast(centroids)

    @F.arrow_udf("STRUCT<home: BIGINT, cells: ARRAY<BIGINT>, rounded: BINARY>")
    def assign_and_quantize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        centroids = broadcast_centroids.value
        width = broadcast_centroids.value.shape[1]
        for vectors in batches:
            for start in range(0, len(vectors), MATMUL_BATCH_ROWS):
                chunk = vectors.slice(start, MATMUL_BATCH_ROWS)
                rows = l2_normalize(matrix(chunk, width))
                home_cells, cell_mask = assign_cells(rows, centroids, margin)
                cells = mask_to_cell_lists(cell_mask)
                quantized = _quantize_int8(rows, chunk.value_lengths().to_numpy())
                yield pa.StructArray.from_arrays(
                    [pa.array(home_cells), cells, quantized],
                    ["home", "cells", "rounded"],
                )

    return distinct_df.withColumn("place", assign_and_quantize("vector")).select(
        *distinct_df.columns, "place.*"
    )


def _find_similar_pairs(
    tile: pa.Table, vectors: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tile's host indices and a host-by-member mask of pairs with cosine similarity >= ``threshold``."""
    is_left = tile["left"].to_numpy()
    is_inner = tile["inner"].to_numpy()
    hosts = np.flatnonzero(is_left)
    norms = np.linalg.norm(vectors, axis=1)
    is_similar = vectors[hosts] @ vectors.T / np.outer(norms[hosts], norms) >= threshold
    return hosts, is_similar & (
        ~is_left | (is_inner & (hosts[:, None] < np.arange(len(tile))))
    )


def _prefilter_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the members that may have a link in the tile, based on quantized vectors. There are no false negatives."""
    data, _ = to_byte_buffer(tile["rounded"].combine_chunks())
    vectors = np.frombuffer(data, np.int8).reshape(len(tile), -1).astype(float)
    # Quantization changes each component by at most 0.5, which bounds the angular error of every vector.
    max_angle_error = math.asin(
        min(math.sqrt(vectors.shape[1]) / 2 / np.linalg.norm(vectors, axis=1).min(), 1)
    )
    hosts, is_similar = _find_similar_pairs(
        tile,
        vectors,
        math.cos(min(math.acos(threshold) + 2 * max_angle_error, math.pi)) - 1e-9,
    )
    is_candidate = is_similar.any(axis=0)
    is_candidate[hosts] |= is_similar.any(axis=1)
    return tile.select(PREFILTER_COLUMNS).filter(is_candidate)


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked vector's number of ``links`` in the tile and the smallest id in its local component."""
    tile = tile.sort_by("vec_id")
    ids, copy_counts, home_cells = (
        tile[name].to_numpy() for name in ("vec_id", "copies", "home")
    )
    hosts, is_linked = _find_similar_pairs(
        tile, matrix(tile["vector"].combine_chunks()), threshold
    )

    # Two vectors that are guests in each other's cell are compared twice. Count them only in the lower-numbered cell.
    host_cells = tile["cells"].combine_chunks().take(hosts)
    cell_ids = host_cells.flatten().to_numpy()
    cell_mask = np.zeros((len(hosts), cell_ids.max(initial=home_cells.max()) + 1), bool)
    cell_mask[host_cells.value_parent_indices().to_numpy(), cell_ids] = True
    is_linked &= ~(cell_mask[:, home_cells] & (home_cells < home_cells[hosts, None]))

    link_counts = copy_counts[hosts] @ is_linked
    link_counts[hosts] += is_linked @ copy_counts
    src, dst = np.nonzero(is_linked)
    roots = ids[label_local_components(hosts[src], dst, len(tile))]
    return pa.table(
        {"digest": tile["digest"], "vec_id": ids, "links": link_counts, "root": roots}
    ).filter(link_counts > 0)


def _find_similarity_links(
    assignments: DataFrame, threshold: float, splitter: CellSplitter, block_rows: int
) -> DataFrame:
    """Split cells into tiles, prefilter each tile and return the combined ``_compare_tile`` results."""
    members = assignments.withColumn("cell", F.explode("cells")).selectExpr(
        "label",
        "length(rounded) AS width",
        "cell",
        "digest",
        "vector",
        "rounded",
        "cell <> home AS guest",
    )
    members, temp_tables = split_oversized_cells(members, splitter)
    tiles = assign_tiles(
        members.drop("vector"), CELL_KEY, "digest", F.lit(1 / block_rows)
    ).drop("guest")
    candidates = materialize(
        tiles.groupBy("tile").applyInArrow(
            lambda tile: _prefilter_tile(tile, threshold),
            tiles.select(*PREFILTER_COLUMNS).schema,
        ),
        "plausible",
    )
    release(*temp_tables)
    candidate_vectors = candidates.join(
        assignments.select("digest", "vec_id", "copies", "home", "cells", "vector"),
        "digest",
    )
    candidate_vectors = candidate_vectors.withColumn(
        "cells", F.when(F.col("left"), F.col("cells"))
    ).groupBy("tile")
    schema = "digest array<long>, vec_id long, links long, root long"
    return replace_materialized(
        candidates,
        candidate_vectors.applyInArrow(
            lambda tile: _compare_tile(tile, threshold), schema
        ),
        "links",
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
    reach: float = 1.0,
    cell_rows: int = 512,
    block_rows: int = 1024,
    sample_rows: int = 40_000,
    seed: int = 0,
) -> DataFrame:
    """Link vectors of the same label and dimension whose double-precision cosine similarity is at least ``threshold``.

    Returns for each row ``vec_id``, ``n_links`` (number of other rows linked directly), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether ``vec_id`` equals ``component_id``).

    Top-level centroids are fitted on at most ``sample_rows`` vectors, and subcell centroids on about 1,280 from
    the oversized cell, but every vector is indexed. With ``reach`` 1 no link is missed regardless of the
    centroids, so ``cell_rows`` and ``block_rows`` only affect speed and memory. A lower ``reach`` replicates
    vectors to fewer neighbouring cells, and 0 only compares within cells.

    A row has no links if its id, label or vector is null, or its vector is empty, all zeros or has a null or
    non-finite element. A row with a null id has no component and is kept. Duplicate rows link with each
    other, and rows that share an id belong to the same component.
    """
    vectors_df = embeddings.select(
        quoted_col(id_col).cast("long").alias("vec_id"),
        (quoted_col(label_col) if label_col else F.lit(0)).alias("label"),
        quoted_col(vector_col).alias("vector"),
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & _is_valid_vector(F.col("vector"))
    )
    hashes = (F.xxhash64(F.lit(salt), "label", "vector") for salt in (0, 1))
    vectors_df = vectors_df.withColumn("digest", F.when(is_valid, F.array(*hashes)))
    distinct_df = materialize(
        vectors_df.filter("digest IS NOT NULL")
        .groupBy("digest", "label", "vector")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")),
        "vectors",
    )

    centroids = _fit_centroids(distinct_df, cell_rows, sample_rows, seed)
    distance = reach * math.sqrt(2 - 2 * threshold)
    assignments = replace_materialized(
        distinct_df, _assign_to_cells(distinct_df, centroids, distance / 2), "cells"
    )
    similarity_links = _find_similarity_links(
        assignments,
        threshold,
        CellSplitter(distance, cell_rows, OVERSIZED_CELL_FACTOR * cell_rows, seed),
        block_rows,
    )

    exact_duplicate_links = assignments.selectExpr(
        "digest", "vec_id", "copies - 1 AS links"
    )
    link_totals = materialize(
        exact_duplicate_links.unionByName(similarity_links.drop("root"))
        .groupBy("digest")
        .agg(F.min("vec_id").alias("first_id"), F.sum("links").alias("links"))
        .filter("links > 0"),
        "totals",
    )
    row_link_counts = vectors_df.select("vec_id", "digest").join(
        link_totals, "digest", "left"
    )
    exact_duplicate_edges = row_link_counts.filter("first_id IS NOT NULL").select(
        "vec_id", "first_id"
    )
    components = connected_components(
        similarity_links.select("vec_id", "root").union(exact_duplicate_edges)
    )
    release(assignments, similarity_links)
    return with_components(
        row_link_counts.selectExpr("vec_id", "coalesce(links, 0) AS n_links"),
        "vec_id",
        components,
    )
