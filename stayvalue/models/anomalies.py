"""Detect price anomalies by comparing each offer with the expected price for its hotel, date, room and rate.

The log price is decomposed into additive effects by median polish: each effect in turn is the median residual
after subtracting the others. Medians are robust to the outliers that the score is meant to detect.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayvalue.models.fitting import clip, log_to_price
from stayvalue.operators.rates import search_region, with_key_and_price
from stayvalue.schemas import HOTEL_KEY
from stayvalue.sources.folders import materialize

OFFER_COLUMNS = [
    "search_code",
    *HOTEL_KEY,
    "name",
    "check_in_date",
    "room",
    "rate_type",
    "currency",
    "total",
    "adj_total",
]
# The name disambiguates hotels that share a central number. Region and date capture area-wide events.
FACTOR_KEYS = {
    "hotel": [*HOTEL_KEY, "name"],
    "date": ["search_city", "check_in_date"],
    "product": ["room", "rate_type"],
}
FITTING_ORDER = ["hotel", "product", "date", "hotel"]
# Ratio of standard deviation to median absolute deviation (MAD) for a normal distribution.
MAD_TO_SIGMA = 1.4826
# Lower bounds for the robust standard deviation and for prices, which may be zero or negative.
LEAST_SCATTER, LEAST_PRICE = 0.01, 0.01


def _binned_median(log_amount: Column, limit: float) -> Column:
    """Return the median of values binned to 0.001 and clipped to ``limit``. Bounded cardinality makes any group size safe."""
    return F.median(F.rint(clip(log_amount, limit) * 1000)) / 1000


def _with_expected_log_price(
    offers: DataFrame, effects: dict[str, DataFrame]
) -> DataFrame:
    """Add ``expected``, the sum of the given effects."""
    for factor, effect_df in effects.items():
        offers = offers.join(effect_df, factor)
    return offers.withColumn(
        "expected", sum((F.col(f"{factor}_effect") for factor in effects), F.lit(0.0))
    )


def compute_anomaly_scores(
    rates: DataFrame,
    regions: DataFrame,
    threshold: float = 8.0,
    log_limit: float = 25.0,
) -> DataFrame:
    """Return one row per distinct priced offer, across all rate types, with its ``expected_price`` in dollars.

    ``score`` is the absolute log ratio of actual to expected price, in robust standard deviations.
    ``verdict`` is ``too_high`` or ``too_low`` if the score exceeds ``threshold``, otherwise ``normal``. Log ratios
    are clipped to ``log_limit`` during fitting, but not during scoring.
    """
    distinct_offers = (
        with_key_and_price(rates)
        .filter("adj_total IS NOT NULL")
        .select(*OFFER_COLUMNS)
        .distinct()
    )
    # The fitting passes read only these four numeric columns.
    fit_columns = {
        factor: F.xxhash64(*columns) for factor, columns in FACTOR_KEYS.items()
    }
    fit_columns["log_price"] = F.log(F.greatest("adj_total", F.lit(LEAST_PRICE)))
    offers = materialize(
        search_region(distinct_offers, regions).withColumns(fit_columns), "offers"
    )
    residual = F.col("log_price") - F.col("expected")
    effects: dict[str, DataFrame] = {}
    for factor in FITTING_ORDER:
        effects.pop(factor, None)
        effect = _binned_median(residual, log_limit).alias(f"{factor}_effect")
        effects[factor] = materialize(
            _with_expected_log_price(offers, effects).groupBy(factor).agg(effect),
            "effects",
        )

    fitted_offers = _with_expected_log_price(offers, effects)
    median_abs_residual = _binned_median(F.abs(residual), log_limit)
    robust_stddev = fitted_offers.agg(
        F.greatest(median_abs_residual * MAD_TO_SIGMA, F.lit(LEAST_SCATTER))
    ).scalar()
    verdict = (
        F.when(F.col("score") <= threshold, "normal")
        .when(residual > 0, "too_high")
        .otherwise("too_low")
    )
    return fitted_offers.withColumn("score", F.abs(residual) / robust_stddev).select(
        "search_city",
        *OFFER_COLUMNS,
        log_to_price("expected").alias("expected_price"),
        "score",
        verdict.alias("verdict"),
    )
