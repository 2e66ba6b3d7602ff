"""Exact geospatial k-nearest-neighbour search that avoids all-pairs comparisons in dense areas.

Targets are indexed in a hierarchical grid of cubic cells. Each cell keeps its highest-scoring targets
and defers the rest to a finer grid. A query descends only into cells that could contain a target nearer
than its current neighbours, so its cost grows logarithmically with the number of nearby targets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayvalue.distributed.groups import top_n_per_group
from stayvalue.functions.geo import cartesian_km, distance_km
from stayvalue.sources.folders import materialize, release

MAX_TARGETS_PER_CELL = 64
SPLITS_PER_SIDE = 4
# Cells under a metre wide cover a single address, so they keep all their targets and are not subdivided.
MIN_CELL_SIDE_KM = 0.001
# Distances in kilometres are rounded to this many decimal places when ranking neighbours.
DISTANCE_DECIMALS = 9
AXES = ("x", "y", "z")
QUERY_COLUMNS = ["lon", "lat", "min_score"]


def _grid_cell(side_km: float) -> Column:
    return F.struct(
        *(F.floor(F.col(f"target_{axis}") / side_km).alias(axis) for axis in AXES)
    )


def _distance_to_cell(side_km: float) -> Column:
    """Return the Euclidean distance from a query to a cell, a lower bound on the great-circle distance."""
    squared_distances = [
        f"pow(greatest(cube.{axis} * {side_km}D - {axis}, {axis} - (cube.{axis} + 1) * {side_km}D, 0), 2)"
        for axis in AXES
    ]
    return F.expr(f"sqrt({' + '.join(squared_distances)}) - 1e-6")


def find_nearest_neighbours(
    queries_df: DataFrame,
    targets_df: DataFrame,
    k: int,
    max_km: float,
    targets_per_cell: int = MAX_TARGETS_PER_CELL,
) -> DataFrame:
    """For each distinct query, find the ``k`` nearest targets within ``max_km`` that score above ``min_score``.

    ``queries_df`` has ``lon``, ``lat`` and ``min_score``; ``targets_df`` has ``lon``, ``lat``, ``score``
    and a unique ``target``. The result adds ``target``, ``score``, ``distance_km`` and the rank ``place``
    to the query columns. Distance ties are broken by ascending ``target``.
    """
    # Among targets with the same position and score, only the k smallest can ever be selected.
    eligible_df = top_n_per_group(
        targets_df, ["lon", "lat", "score"], ["target"], k, "_place"
    ).withColumns(cartesian_km())
    remaining_df = eligible_df.selectExpr(
        "target",
        "score",
        *(f"{name} AS target_{name}" for name in ("lon", "lat", *AXES)),
    )

    side_km = 2.0 * max_km
    query_cells_df = (
        queries_df.select(*QUERY_COLUMNS).distinct().withColumns(cartesian_km())
    )
    for axis in AXES:
        cell_range = f"sequence(floor(({axis} - {max_km}D) / {side_km}D), floor(({axis} + {max_km}D) / {side_km}D))"
        query_cells_df = query_cells_df.withColumn(
            f"cube_{axis}", F.explode(F.expr(cell_range))
        )
    query_cells_df = query_cells_df.select(
        *QUERY_COLUMNS,
        *AXES,
        F.struct(*(F.col(f"cube_{axis}").alias(axis) for axis in AXES)).alias("cube"),
    )

    neighbours_df, previous_dfs = None, []
    while True:
        remaining_df = remaining_df.withColumn("cube", _grid_cell(side_km))
        if side_km < MIN_CELL_SIDE_KM:
            return _select_nearest_candidates(
                _compute_candidate_distances(query_cells_df, remaining_df),
                neighbours_df,
                k,
                max_km,
            )
        top_targets_df = materialize(
            top_n_per_group(
                remaining_df,
                ["cube"],
                [F.desc("score"), "target"],
                targets_per_cell,
                "_place",
            ),
            "cubes",
        )
        distances_df = _compute_candidate_distances(query_cells_df, top_targets_df)
        neighbours_df = _select_nearest_candidates(
            distances_df, neighbours_df, k, max_km
        )
        is_last_in_full_cell = f"_place = {targets_per_cell}"
        if top_targets_df.filter(is_last_in_full_cell).isEmpty():
            return neighbours_df

        neighbours_df = materialize(neighbours_df, "neighbours")
        remaining_df = materialize(
            remaining_df.join(top_targets_df, "target", "left_anti"), "targets"
        )
        side_km /= SPLITS_PER_SIDE
        child_cells_df = remaining_df.select(
            F.col("cube").alias("outer_cube"), _grid_cell(side_km).alias("cube")
        ).distinct()
        search_radius_df = neighbours_df.filter(f"place = {k}").select(
            *QUERY_COLUMNS, "distance_km"
        )
        # Remaining targets score no higher than the cell's last kept target, so descend only if that one qualified.
        next_level_df = (
            distances_df.filter(is_last_in_full_cell)
            .selectExpr(*QUERY_COLUMNS, *AXES, "cube AS outer_cube")
            .join(search_radius_df, QUERY_COLUMNS, "left")
            .join(child_cells_df, "outer_cube")
            .filter(
                _distance_to_cell(side_km) <= F.coalesce("distance_km", F.lit(max_km))
            )
        )
        query_cells_df = materialize(
            next_level_df.select(*QUERY_COLUMNS, *AXES, "cube"), "visits"
        )
        release(top_targets_df, *previous_dfs)
        previous_dfs = [neighbours_df, remaining_df, query_cells_df]
        if query_cells_df.isEmpty():
            return neighbours_df


def _compute_candidate_distances(
    query_cells_df: DataFrame, targets_df: DataFrame
) -> DataFrame:
    candidates_df = query_cells_df.join(targets_df, "cube").filter("score > min_score")
    return candidates_df.withColumn(
        "distance_km", distance_km("lon", "lat", "target_lon", "target_lat")
    )


def _select_nearest_candidates(
    distances_df: DataFrame, neighbours_df: DataFrame | None, k: int, max_km: float
) -> DataFrame:
    candidates_df = distances_df.filter(F.col("distance_km") <= max_km).select(
        *QUERY_COLUMNS, "target", "score", "distance_km"
    )
    if neighbours_df is not None:
        candidates_df = candidates_df.unionByName(neighbours_df.drop("place"))
    return top_n_per_group(
        candidates_df,
        QUERY_COLUMNS,
        [F.rint(F.col("distance_km") * 10**DISTANCE_DECIMALS), "target"],
        k,
        "place",
    )
