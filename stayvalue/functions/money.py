"""Currency conversion, rounding and cents-per-point valuation."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayvalue.functions.parsing import as_column

# Exchange rates, in US dollars per unit of currency.
USD_RATES = {"CAD": 0.78}
# Minimum date counts for medium and high confidence, and the number of dates sampled per collection run.
MEDIUM_DATES = 8
HIGH_DATES = 20
SAMPLED_DATES = 25


def to_usd(
    amount: Column | str,
    currency: Column | str,
    fx_rates: Mapping[str, float] = USD_RATES,
) -> Column:
    """Convert an amount to USD using ``fx_rates``. Unlisted and null currencies are treated as USD."""
    factors = [
        F.when(as_column(currency) == code, float(rate))
        for code, rate in fx_rates.items()
    ]
    return as_column(amount) * F.coalesce(*factors, F.lit(1.0))


def round_cents(amount: Column | str) -> Column:
    """Round to two decimal places by scaling the double and rounding half to even: 0.575 gives 0.57."""
    return F.rint(as_column(amount) * 100) / 100


def night_value(price: Column | str, points: Column | str) -> Column:
    """Return the unrounded cash price in cents per point, or null if ``points`` is zero or null."""
    return F.try_divide(as_column(price) * 100, points)


def cents_per_point(price: Column | str, points: Column | str) -> Column:
    """Return the cash price in cents per point, rounded to two decimal places."""
    return round_cents(night_value(price, points))


def confidence_band(
    num_dates: Column | str,
    min_medium: int = MEDIUM_DATES,
    min_high: int = HIGH_DATES,
    cap: int | None = SAMPLED_DATES,
) -> Column:
    """Return the confidence band of an average, based on the number of dates it covers.

    A count above ``cap`` cannot come from a single collection run and is classified as ``Low``. Pass
    ``cap=None`` when valuing several runs together.
    """
    date_count = as_column(num_dates)
    band = (
        F.when(date_count >= min_high, "High")
        .when(date_count >= min_medium, "Medium")
        .otherwise("Low")
    )
    return band if cap is None else F.when(date_count > cap, "Low").otherwise(band)
