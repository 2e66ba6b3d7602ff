"""Resolve award tier notices into a single calendar, and use it to price consecutive nights."""

from pyspark.sql import DataFrame

from stayvalue.analysis.stays import (
    with_award_points,
    notice_rejection_reason,
    tier_periods,
)
from stayvalue.operators.values import compute_night_values
from stayvalue.session import run_concurrently
from stayvalue.sources.published import store
from stayvalue.sources.warehouse import Warehouse
from stayvalue.valuation import Rules, Valuation


def resolve_tier_calendar(notices: DataFrame, output: str) -> DataFrame:
    """Write each hotel's ``tier_periods``, and write rejected notices with their reason to ``invalid_notices``."""
    invalid = notices.withColumn("reason", notice_rejection_reason()).filter(
        "reason IS NOT NULL"
    )
    return run_concurrently(
        notices.sparkSession,
        lambda: store(tier_periods(notices), f"{output}/tier_periods"),
        lambda: store(invalid, f"{output}/invalid_notices"),
    )[0]


def load_daily_award_nights(tables: Warehouse, rules: Rules = Rules()) -> DataFrame:
    """Return the cash price and award points for every hotel night in the daily rates."""
    valuation = Valuation(tables, rates=tables.daily_rates, rules=rules)
    nights = compute_night_values(valuation.hotels, valuation.kept, carry=["category"])
    nightly_prices = nights.select("hotel_id", "category", "check_in_date", "price")
    return with_award_points(
        nightly_prices, tier_periods(tables.award_calendar), tables.award_chart
    )
