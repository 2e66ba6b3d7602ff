"""Compute per-hotel price statistics and remove high-price outliers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayvalue.distributed.groups import with_group_aggregates
from stayvalue.distributed.quantiles import prepare_exact_quantiles
from stayvalue.functions.outliers import (
    IQR_WIDTH,
    SIGMA_WIDTH,
    iqr_outlier,
    sigma_outlier,
    whisker_bounds,
)
from stayvalue.schemas import HOTEL_KEY, LOCATION_KEY

STATS_COLUMNS = [
    "prices",
    "mean_price",
    "std",
    "min_price",
    "q1",
    "median_price",
    "q3",
    "max_price",
    "w_min",
    "w_max",
]


def _prepare_stats_aggregates(
    nights: DataFrame, key: Sequence[str] = HOTEL_KEY
) -> tuple[DataFrame, list[Column]]:
    prepared, quartiles = prepare_exact_quantiles(
        nights, key, "adj_total", [0.25, 0.5, 0.75]
    )
    # Special-case constant prices to keep floating-point summation error out of the mean and standard deviation.
    is_constant = "min(adj_total) = max(adj_total)"
    return prepared, [
        F.expr("count(adj_total) AS prices"),
        F.expr(f"IF({is_constant}, min(adj_total), avg(adj_total)) AS mean_price"),
        F.expr(
            f"IF({is_constant} AND count(adj_total) > 1, 0, stddev_samp(adj_total)) AS std"
        ),
        F.expr("min(adj_total) AS min_price"),
        F.expr("max(adj_total) AS max_price"),
        *(
            F.get(quartiles, index).alias(name)
            for index, name in enumerate(["q1", "median_price", "q3"])
        ),
    ]


def _with_whiskers(stats: DataFrame, iqr_width: float) -> DataFrame:
    w_min, w_max = whisker_bounds("mean_price", "q1", "q3", iqr_width)
    return stats.withColumns({"w_min": w_min, "w_max": w_max})


def compute_rate_stats(nights: DataFrame, iqr_width: float = IQR_WIDTH) -> DataFrame:
    """Compute the price count, mean, sample standard deviation, exact quartiles and whiskers per hotel key."""
    prepared, aggregates = _prepare_stats_aggregates(nights)
    return _with_whiskers(
        prepared.groupBy(*HOTEL_KEY).agg(*aggregates), iqr_width
    ).select(*HOTEL_KEY, *STATS_COLUMNS)


def attach_rate_stats(
    nights: DataFrame, iqr_width: float = IQR_WIDTH, key: Sequence[str] = HOTEL_KEY
) -> DataFrame:
    """Add the hotel key's price statistics to each night. Skewed keys are split by listing."""
    prepared, aggregates = _prepare_stats_aggregates(nights, key)
    with_stats = with_group_aggregates(prepared, key, LOCATION_KEY, *aggregates)
    return _with_whiskers(with_stats, iqr_width).select(*nights.columns, *STATS_COLUMNS)


def flag_outliers(
    nights: DataFrame,
    iqr_width: float = IQR_WIDTH,
    sigma_width: float = SIGMA_WIDTH,
    key: Sequence[str] = HOTEL_KEY,
) -> DataFrame:
    """Add price statistics, the IQR and sigma outlier flags, and ``kept``, which is false only if both are set.

    The statistics include the night being tested, so no nights are dropped for a hotel with ten or fewer prices.
    """
    flags = {
        "is_outlier_m1": iqr_outlier("adj_total", "w_max"),
        "is_outlier_m2": sigma_outlier("adj_total", "mean_price", "std", sigma_width),
    }
    flagged = attach_rate_stats(nights, iqr_width, key).withColumns(flags)
    return flagged.withColumn("kept", F.expr("is_outlier_m1 + is_outlier_m2 < 2"))


def drop_outliers(flagged: DataFrame) -> DataFrame:
    """Filter out outliers and drop the statistics and flag columns."""
    return flagged.filter("kept").drop(
        *STATS_COLUMNS, "is_outlier_m1", "is_outlier_m2", "kept"
    )
