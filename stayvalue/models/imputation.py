"""Impute each listing's price for every date searched in its region.

The estimated log price is a listing level plus a date effect. Both are leave-one-out: the effect comes from
the region's other listings and the level from the listing's other nights. An observed price therefore never
leaks into its own estimate, and the errors on observed nights are true held-out errors.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayvalue.distributed.groups import salted_join, with_group_aggregates
from stayvalue.functions.money import MEDIUM_DATES
from stayvalue.models.fitting import mean_abs_log_error, log_to_price, with_log_price
from stayvalue.schemas import LISTING_KEY, NIGHT_KEY
from stayvalue.sources.folders import materialize

# Pseudo-count that shrinks date effects toward zero, equivalent to this many extra listings with no effect.
EFFECT_SHRINKAGE = 1.0
# Fallback estimate when the whole table has only one observed night.
DEFAULT_PRICE = 150.0


def _aggregate_listing_prices(nights: DataFrame) -> DataFrame:
    """Aggregate each listing into a ``prices`` map (bounded by the number of dates) and its ``mean_log`` price."""
    return (
        with_log_price(nights)
        .groupBy(*LISTING_KEY)
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("check_in_date", "adj_total"))
            ).alias("prices"),
            F.avg("log_price").alias("mean_log"),
        )
    )


def _with_peer_level(listings: DataFrame) -> DataFrame:
    """Add ``peer_level``, the mean level of the region's other listings, falling back to all other listings."""
    totals = F.expr("struct(sum(mean_log) AS logs, count(*) AS listings)")
    peer_means = [
        f"try_divide({group}.logs - mean_log, {group}.listings - 1)"
        for group in ("region", "overall")
    ]
    return (
        with_group_aggregates(
            listings, ["search_city"], LISTING_KEY, totals.alias("region")
        )
        .withColumn("overall", listings.agg(totals).scalar())
        .selectExpr(
            *listings.columns,
            f"coalesce({', '.join(peer_means)}, {math.log(DEFAULT_PRICE)}D) AS peer_level",
        )
    )


def impute_nightly_prices(nights: DataFrame) -> DataFrame:
    """Return ``estimated_price`` and a nullable ``observed_price`` for each listing and each date in its region."""
    listings = materialize(_aggregate_listing_prices(nights), "listings")
    deviation = "ln(observed_price) - mean_log"
    weight = "IF(observed_price IS NULL, 0, 1 - 1 / size(prices))"
    date_totals = (
        listings.selectExpr("*", "explode(prices) AS (check_in_date, observed_price)")
        .groupBy("search_city", "check_in_date")
        .agg(
            F.expr(f"sum({deviation}) AS deviations"),
            F.expr(f"sum({weight}) AS weights"),
        )
    )
    grid = (
        salted_join(
            _with_peer_level(listings), date_totals, ["search_city"], LISTING_KEY
        )
        .selectExpr("*", "try_element_at(prices, check_in_date) AS observed_price")
        .selectExpr(
            "*",
            f"(deviations - coalesce({deviation}, 0)) / (weights - {weight} + {EFFECT_SHRINKAGE}D) AS effect",
        )
        .selectExpr(
            *NIGHT_KEY,
            "observed_price",
            "peer_level",
            "effect",
            "ln(observed_price) - effect AS level",
        )
    )

    # Compute the leave-one-out median by indexing into the listing's sorted levels, skipping the current row's.
    by_level = Window.partitionBy(*LISTING_KEY).orderBy(F.asc_nulls_last("level"))
    full_window = by_level.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = grid.withColumns(
        {
            "levels": F.collect_list("level").over(full_window),
            "own": F.row_number().over(by_level) - 1,
        }
    ).selectExpr("*", "size(levels) - IF(level IS NULL, 0, 1) AS others")
    median_indices = "(others - 1) DIV 2", "others DIV 2"
    low, high = (
        f"get(levels, int({index}) + IF({index} >= own, 1, 0))"
        for index in median_indices
    )
    estimate = log_to_price(
        F.expr(f"coalesce(({low} + {high}) / 2, peer_level) + effect")
    )
    return ranked.select(
        *NIGHT_KEY, "observed_price", estimate.alias("estimated_price")
    )


def fill_errors(filled: DataFrame, min_nights: int = MEDIUM_DATES) -> DataFrame:
    """Return a single row with the held-out errors of the model and of a leave-one-out geometric-mean baseline."""
    window = Window.partitionBy(*LISTING_KEY)
    scored = (
        filled.filter("observed_price IS NOT NULL")
        .withColumns(
            {
                "nights": F.count("*").over(window),
                "log_sum": F.sum(F.log("observed_price")).over(window),
            }
        )
        .filter(f"nights >= {max(min_nights, 2)}")
        .selectExpr(
            "*", "exp((log_sum - ln(observed_price)) / (nights - 1)) AS baseline_price"
        )
    )
    return scored.agg(
        F.count("*").alias("nights"),
        mean_abs_log_error("estimated_price", "observed_price").alias("model_error"),
        mean_abs_log_error("baseline_price", "observed_price").alias("baseline_error"),
    )
