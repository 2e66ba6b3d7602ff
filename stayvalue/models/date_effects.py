"""Separate each listing's price level from the effects of the dates on which it was priced.

Levels and effects are fitted to log prices by least squares with an L2 penalty on the effects. After eliminating
the levels, a region's effects solve a linear system with one row per date. That system is a sum over listings,
so each task pre-aggregates its own listings and only partial sums, sized by the number of dates, are merged per region.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayvalue.models.fitting import with_log_price
from stayvalue.schemas import LISTING_KEY
from stayvalue.sources.folders import materialize


def _build_partial_normal_equations(listings: DataFrame) -> DataFrame:
    """Build the partial normal equations for each region's listings within each batch."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            region_codes = batch["search_city"].dictionary_encode().indices.to_numpy()
            starts = np.flatnonzero(np.diff(region_codes, prepend=-1))
            days_per_region, matrices, targets = [], [], []
            for start, stop in zip(starts, [*starts[1:], len(batch)], strict=True):
                nights = batch["nights"][start:stop]
                counts = nights.value_lengths().to_numpy()
                day, log_price = (
                    column.to_numpy() for column in nights.flatten().flatten()
                )
                listing_idx = np.repeat(np.arange(len(counts)), counts)
                unique_days, day_idx = np.unique(day, return_inverse=True)
                incidence = np.zeros((len(counts), len(unique_days)))
                incidence[listing_idx, day_idx] = 1
                days_per_region.append(unique_days)
                matrices.append(
                    (
                        np.diag(incidence.sum(axis=0))
                        - (incidence.T / counts) @ incidence
                    ).ravel()
                )
                targets.append(
                    np.bincount(
                        day_idx,
                        log_price
                        - (np.bincount(listing_idx, log_price) / counts)[listing_idx],
                    )
                )
            yield pa.record_batch(
                {
                    "search_city": batch["search_city"].take(starts),
                    "days": days_per_region,
                    "matrix": matrices,
                    "target": targets,
                }
            )

    schema = "search_city STRING, days ARRAY<INT>, matrix ARRAY<DOUBLE>, target ARRAY<DOUBLE>"
    return listings.sortWithinPartitions("search_city").mapInArrow(
        aggregate_batches, schema
    )


def _solve_date_effects(partial_equations: DataFrame) -> DataFrame:
    """Sum each region's partial normal equations incrementally and solve for its date effects."""

    def solve_region(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        day_to_index: dict[int, int] = {}
        matrix, target = np.zeros((0, 0)), np.zeros(0)
        for batch in batches:
            for days, partial_matrix, partial_target in zip(
                batch["days"], batch["matrix"], batch["target"], strict=True
            ):
                indices = [
                    day_to_index.setdefault(day, len(day_to_index))
                    for day in days.as_py()
                ]
                if num_new_days := len(day_to_index) - len(target):
                    matrix = np.pad(matrix, (0, num_new_days))
                    target = np.pad(target, (0, num_new_days))
                matrix[
                    np.ix_(indices, indices)
                ] += partial_matrix.values.to_numpy().reshape(len(indices), -1)
                target[indices] += partial_target.values.to_numpy()
        effects = np.linalg.solve(matrix + np.eye(len(day_to_index)), target)
        yield pa.record_batch(
            {
                "search_city": pa.repeat(key[0], len(day_to_index)),
                "day": pa.array(list(day_to_index), pa.int32()),
                "effect": effects,
            }
        )

    return partial_equations.groupBy("search_city").applyInArrow(
        solve_region, "search_city STRING, day INT, effect DOUBLE"
    )


def compute_adjusted_prices(valid_rates: DataFrame) -> DataFrame:
    """Return each listing's geometric mean price, both unadjusted and adjusted for its region's date effects."""
    prices = with_log_price(valid_rates).select(
        *LISTING_KEY, F.unix_date("check_in_date").alias("day"), "log_price"
    )
    prices = materialize(prices, "log-prices")
    # Range partitioning keeps a small region in one task and splits a large one across as many as it needs.
    listings = (
        prices.repartitionByRange(*LISTING_KEY)
        .groupBy(*LISTING_KEY)
        .agg(F.collect_list(F.struct("day", "log_price")).alias("nights"))
        .select("search_city", "nights")
    )
    return (
        prices.join(
            _solve_date_effects(_build_partial_normal_equations(listings)),
            ["search_city", "day"],
        )
        .groupBy(*LISTING_KEY)
        .agg(
            F.expr("count(*) AS nights"),
            F.expr("exp(avg(log_price)) AS plain_price"),
            F.expr("exp(avg(log_price - effect)) AS adjusted_price"),
        )
    )
