"""Bootstrap confidence intervals that show how sensitive a hotel's value is to the sampled dates."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayvalue.functions.money import MEDIUM_DATES


def value_intervals(
    hotel_nights: DataFrame,
    confidence_level: float = 0.9,
    n_resamples: int = 1_000,
    min_nights: int = MEDIUM_DATES,
    seed: int = 42,
) -> DataFrame:
    """Return a percentile bootstrap interval for the mean night value of each hotel with at least ``min_nights`` nights.

    A hotel has one value per date, so its values fit in a single row. They are sorted and then resampled with an
    RNG seeded from the hotel id, which makes the interval independent of partitioning.
    """

    @F.arrow_udf("ARRAY<DOUBLE>")
    def bootstrap_interval(samples: pa.Array, seeds: pa.Array) -> pa.Array:
        tail_index = int((1 - confidence_level) / 2 * n_resamples + 0.5)
        bounds = []
        for sample, hotel_seed in zip(
            samples, seeds.to_numpy().astype(np.uint64), strict=True
        ):
            values = sample.values.to_numpy()
            rng = np.random.default_rng(hotel_seed)
            resample_indices = rng.integers(
                len(values), size=(len(values), n_resamples), dtype=np.int32
            )
            means = np.sort(values.take(resample_indices).mean(axis=0))
            bounds.append(
                means[[tail_index, -1 - tail_index]].clip(values[0], values[-1])
            )
        return pa.array(bounds, pa.list_(pa.float64()))

    return (
        hotel_nights.groupBy("hotel_id")
        .agg(
            F.count("*").alias("nights"),
            F.avg("night_value").alias("mean_value"),
            F.sort_array(F.collect_list("night_value")).alias("sample"),
        )
        .filter(f"nights >= {min_nights}")
        .withColumn(
            "bounds", bootstrap_interval("sample", F.xxhash64(F.lit(seed), "hotel_id"))
        )
        .selectExpr(
            "hotel_id",
            "nights",
            "mean_value",
            "bounds[0] AS low_value",
            "bounds[1] AS high_value",
        )
    )
