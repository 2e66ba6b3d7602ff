"""Forecast listing prices for dates that have not been searched.

Log price is modelled as a listing level plus a regional seasonal curve (an annual harmonic and a weekend
indicator). Both components use robust estimators, so that hotel price spikes and one-off regional events
do not carry over into the forecast.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayvalue.analysis.prices import IS_WEEKEND
from stayvalue.models.fitting import (
    clip,
    mean_abs_log_error,
    log_to_price,
    with_log_price,
)
from stayvalue.schemas import HOTEL_KEY, LISTING_KEY
from stayvalue.sources.folders import materialize

ANNUAL_PHASE = f"unix_date(check_in_date) * {math.tau / 365.25}D"
# SQL expression of each seasonal term, mapped to the prior standard deviation of its coefficient.
CURVE_TERMS = {
    f"sin({ANNUAL_PHASE})": 0.1,
    f"cos({ANNUAL_PHASE})": 0.1,
    f"IF({IS_WEEKEND}, 1D, 0D)": 0.15,
}
# Typical standard deviation of log prices: for a single night, and for a region's date effect around its curve.
NIGHT_NOISE, DATE_NOISE = 0.08, 0.02
# Clipping threshold for a night's deviation from its listing's median log price.
MAX_DEVIATION = 0.4
# Cauchy scale per iteration, from loose to tight. A residual of this many standard deviations halves a date's weight.
CAUCHY_SCALE_SCHEDULE = (16, 10, 6, 4, 3, 2, 2, 2, 2, 2)


def _fit_curve(samples_col: str) -> Column:
    """Fit a Cauchy-weighted ridge regression to each region's array of ``[*terms, effect, weight]`` samples."""
    penalty = np.diag(np.array([*CURVE_TERMS.values(), 1.0]) ** -2)

    def fit_region(samples: np.ndarray) -> np.ndarray:
        *terms, effects, weights = samples.T
        design = np.column_stack([*terms, np.ones_like(effects)])
        variance = NIGHT_NOISE**2 / weights + DATE_NOISE**2
        residuals = effects
        for scale in CAUCHY_SCALE_SCHEDULE:
            weighted_design = design.T / (variance + (residuals / scale) ** 2)
            coefficients = np.linalg.solve(
                weighted_design @ design + penalty, weighted_design @ effects
            )
            residuals = effects - design @ coefficients
        return coefficients[:-1]

    @F.arrow_udf("ARRAY<DOUBLE>")
    def fit_curves_udf(batch: pa.Array) -> pa.Array:
        curves = [
            fit_region(samples.values.flatten().to_numpy().reshape(len(samples), -1))
            for samples in batch
        ]
        return pa.array(curves, pa.list_(pa.float64()))

    return fit_curves_udf(samples_col)


def _evaluate_curve() -> Column:
    return F.expr(
        f"coalesce({' + '.join(f'curve[{index}] * {term}' for index, term in enumerate(CURVE_TERMS))}, 0)"
    )


def fit_price_model(
    nights: DataFrame, max_deviation: float = MAX_DEVIATION
) -> DataFrame:
    """Fit the model on nights with a positive price and return it as a DataFrame that can be saved like any table.

    The ``part`` column gives the row type: a seasonal curve (``region``) or a price level (``listing``,
    ``hotel`` or ``all``). The coarser levels are fallbacks for unseen listings.
    When fitting curves, log prices are clipped to within ``max_deviation`` of the listing's median.
    """
    prices = with_log_price(nights)
    by_listing = Window.partitionBy(*LISTING_KEY)
    curves = (
        prices.withColumns(
            {
                "usual": F.median("log_price").over(by_listing),
                "nights": F.count("*").over(by_listing),
            }
        )
        .filter("nights > 1")
        .groupBy("search_city", "check_in_date")
        .agg(
            F.sum(clip(F.expr("log_price - usual"), max_deviation)).alias("deviation"),
            F.expr("sum(1 - 1 / nights) AS weight"),
        )
        .groupBy("search_city")
        .agg(
            F.expr(
                f"sort_array(collect_list(array({', '.join(CURVE_TERMS)}, deviation / weight, weight))) AS calendar"
            )
        )
        .select(
            F.lit("region").alias("part"),
            "search_city",
            _fit_curve("calendar").alias("curve"),
        )
    )
    curves = materialize(curves, "curves")
    levels = (
        prices.join(curves, "search_city", "left")
        .groupBy(*LISTING_KEY)
        .agg(
            F.median(F.col("log_price") - _evaluate_curve()).alias("level"),
            F.sum("log_price").alias("log_sum"),
            F.count("*").alias("nights"),
        )
        .groupingSets([LISTING_KEY, HOTEL_KEY, []], *LISTING_KEY)
        .agg(
            F.expr("sum(level * nights) / sum(nights) AS level"),
            F.expr("sum(log_sum) / sum(nights) AS baseline"),
        )
        .selectExpr(
            "*",
            "CASE WHEN city IS NOT NULL THEN 'listing' WHEN chain_code IS NOT NULL THEN 'hotel' ELSE 'all' END AS part",
        )
    )
    return levels.unionByName(curves, allowMissingColumns=True)


def predict_prices(model: DataFrame, nights: DataFrame) -> DataFrame:
    """Add ``predicted_price`` and the geometric-mean ``baseline_price`` to each (listing, date) row."""
    global_level = model.filter("part = 'all'")
    joined = (
        nights.join(
            model.filter("part = 'listing'").select(*LISTING_KEY, "level", "baseline"),
            LISTING_KEY,
            "left",
        )
        .join(
            model.filter("part = 'hotel'").selectExpr(
                *HOTEL_KEY, "level AS hotel_level"
            ),
            HOTEL_KEY,
            "left",
        )
        .join(
            model.filter("part = 'region'").select("search_city", "curve"),
            "search_city",
            "left",
        )
        .withColumn(
            "overall", global_level.select(F.struct("level", "baseline")).scalar()
        )
    )
    return joined.select(
        *nights.columns,
        log_to_price(F.coalesce("baseline", "overall.baseline")).alias(
            "baseline_price"
        ),
        log_to_price(
            F.coalesce("level", "hotel_level", "overall.level") + _evaluate_curve()
        ).alias("predicted_price"),
    )


def forecast_errors(predictions: DataFrame) -> DataFrame:
    """Return a single row with the model and baseline errors on nights with a known price."""
    return predictions.agg(
        F.count("*").alias("nights"),
        mean_abs_log_error("predicted_price", "adj_total").alias("model_error"),
        mean_abs_log_error("baseline_price", "adj_total").alias("baseline_error"),
    )
