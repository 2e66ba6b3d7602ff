"""Sensitivity analysis for outlier rules, and checks for outliers that remain after a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayvalue.distributed.groups import salted_join
from stayvalue.distributed.quantiles import prepare_exact_quantiles
from stayvalue.functions.money import MEDIUM_DATES
from stayvalue.functions.outliers import iqr_outlier, sigma_outlier, whisker_bounds
from stayvalue.operators.outliers import attach_rate_stats, compute_rate_stats
from stayvalue.operators.tables import drop_missing, union_batches
from stayvalue.schemas import HOTEL_KEY, LOCATION_KEY
from stayvalue.sources.folders import materialize, release, replace_materialized

# Number of outlier tests (IQR and sigma) that must flag a night under each rule.
MIN_FLAGS_BY_RULE = {"both": 2, "either": 1}
# Above this mean-to-median ratio, the mean is skewed by a few expensive nights.
MAX_MEAN_MEDIAN_RATIO = 1.25


def sweep_outlier_thresholds(
    nights: DataFrame,
    iqr_multipliers: Sequence[float] = (1.0, 1.5, 3.0),
    sigma_multipliers: Sequence[float] = (2.0, 2.5, 3.0),
) -> DataFrame:
    """Compute the dropped night count and the mean of hotel mean prices for each multiplier pair and rule.

    All parameter combinations are evaluated in a single pass. Nights are pre-aggregated by hotel and
    flag pattern, so only these few aggregates are replicated across the parameter grid.
    """
    iqr_flags = [
        iqr_outlier("adj_total", whisker_bounds("mean_price", "q1", "q3", k)[1])
        for k in iqr_multipliers
    ]
    sigma_flags = [
        sigma_outlier("adj_total", "mean_price", "std", k) for k in sigma_multipliers
    ]
    totals_by_flags = (
        attach_rate_stats(drop_missing(nights, ["adj_total"]))
        .groupBy(
            *HOTEL_KEY,
            F.array(*iqr_flags).alias("by_iqr"),
            F.array(*sigma_flags).alias("by_sigma"),
        )
        .agg(F.count("*").alias("nights"), F.sum("adj_total").alias("total"))
    )
    param_cols = ["iqr_k", "sigma_k", "rule"]
    grid_sql = ", ".join(
        f"({iqr_k}D AS iqr_k, {sigma_k}D AS sigma_k, '{rule}' AS rule, "
        f"{iqr_idx} AS iqr_no, {sigma_idx} AS sigma_no, {min_flags} AS needed)"
        for iqr_idx, iqr_k in enumerate(iqr_multipliers)
        for sigma_idx, sigma_k in enumerate(sigma_multipliers)
        for rule, min_flags in MIN_FLAGS_BY_RULE.items()
    )
    per_hotel = (
        totals_by_flags.selectExpr("*", f"inline(array({grid_sql}))")
        .selectExpr("*", "by_iqr[iqr_no] + by_sigma[sigma_no] < needed AS kept")
        .groupBy(*param_cols, *HOTEL_KEY)
        .agg(
            F.expr("sum(IF(kept, 0, nights)) AS dropped"),
            F.expr(
                "sum(total) FILTER (WHERE kept) / sum(nights) FILTER (WHERE kept) AS price"
            ),
        )
    )
    param_grid = nights.sparkSession.sql(
        f"SELECT inline(array({grid_sql}))"
    ).selectExpr(*param_cols, "0L AS dropped")
    return (
        per_hotel.unionByName(param_grid, allowMissingColumns=True)
        .groupBy(*param_cols)
        .agg(
            F.expr("sum(dropped) AS nights_dropped"),
            F.expr("count_if(dropped > 0) AS hotels_affected"),
            F.expr("avg(price) AS mean_hotel_price"),
        )
    )


def flag_inflated_hotels(
    filtered_nights: DataFrame,
    min_prices: int = MEDIUM_DATES,
    max_ratio: float = MAX_MEAN_MEDIAN_RATIO,
) -> DataFrame:
    """Flag a hotel as a ``candidate`` for exclusion if its mean-to-median price ratio is high after outlier removal."""
    prices = materialize(
        drop_missing(filtered_nights, ["adj_total"]).select(*HOTEL_KEY, "adj_total"),
        "kept",
    )
    prices, median = prepare_exact_quantiles(prices, HOTEL_KEY, "adj_total", [0.5])
    return (
        prices.groupBy(*HOTEL_KEY)
        .agg(
            F.count("*").alias("prices"),
            F.avg("adj_total").alias("mean_price"),
            median[0].alias("median_price"),
            F.max("adj_total").alias("max_price"),
        )
        .selectExpr(
            "*", "IF(median_price > 0, mean_price / median_price, NULL) AS inflation"
        )
        .selectExpr(
            "*",
            f"(prices >= {min_prices} AND inflation > {max_ratio}D) IS TRUE AS candidate",
        )
    )


def trim_outliers_iteratively(nights: DataFrame) -> DataFrame:
    """Remove outliers until none remain, and summarize the dropped and retained nights per hotel.

    A hotel has converged once its maximum price is not an outlier, so each pass reads only the nights
    of hotels that changed in the previous pass.
    """

    def is_outlier(price_col: str) -> Column:
        return (
            iqr_outlier(price_col, "w_max")
            + sigma_outlier(price_col, "mean_price", "std")
            == 2
        )

    remaining = drop_missing(nights, ["adj_total"])
    stats_by_pass = []
    while True:
        stats = materialize(compute_rate_stats(remaining), "statistics").withColumn(
            "passes", F.lit(len(stats_by_pass))
        )
        stats_by_pass.append(stats)
        unconverged = stats.filter(is_outlier("max_price"))
        if unconverged.isEmpty():
            release(remaining)
            break
        trimmed = salted_join(remaining, unconverged, HOTEL_KEY, LOCATION_KEY).filter(
            ~is_outlier("adj_total")
        )
        remaining = replace_materialized(
            remaining, trimmed.select(*HOTEL_KEY, *LOCATION_KEY, "adj_total"), "trimmed"
        )

    initial_counts = stats_by_pass[0].selectExpr(
        *HOTEL_KEY, "prices AS prices_at_start"
    )
    return (
        union_batches(*stats_by_pass)
        .filter(~is_outlier("max_price"))
        .join(initial_counts, HOTEL_KEY)
        .selectExpr(
            *HOTEL_KEY,
            "passes",
            "prices_at_start - prices AS nights_dropped",
            "prices AS nights_kept",
            "mean_price",
            "max_price",
        )
    )
