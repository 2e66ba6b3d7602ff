"""Statistical estimation and machine learning queries."""

from pyspark.sql import DataFrame, SparkSession

from stayvalue.jobs import learn
from stayvalue.models.anomalies import compute_anomaly_scores
from stayvalue.models.bootstrap import value_intervals
from stayvalue.models.date_effects import compute_adjusted_prices
from stayvalue.sources.folders import new_scratch_path
from stayvalue.sources.warehouse import Warehouse
from stayvalue.valuation import Valuation


def date_adjusted_hotel_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Adjust each listing's price level for regional date effects so that listings are comparable."""
    return compute_adjusted_prices(Valuation.of(spark, folder).kept)


def bootstrap_value_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 90% bootstrap confidence interval for each hotel's cents per point."""
    return value_intervals(Valuation.of(spark, folder).hotel_nights)


def predict_nightly_price(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Forecast prices for November onward from earlier dates, reducing the number of searches needed."""
    output = output or new_scratch_path(spark, "forecast")
    return learn.forecast_prices(Valuation.of(spark, folder), output)


def fill_missing_nights(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return an observed or imputed price for every listing on every date searched in its region."""
    output = output or new_scratch_path(spark, "fill")
    return learn.impute_missing_prices(Valuation.of(spark, folder), output)


def predict_award_category(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict each hotel's award category to identify hotels categorized too low or too high."""
    output = output or new_scratch_path(spark, "categories")
    return learn.suggest_categories(Valuation.of(spark, folder), output)


def hotel_price_segments(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster hotels into five segments by price level and volatility."""
    output = output or new_scratch_path(spark, "segments")
    return learn.segment_hotels(Valuation.of(spark, folder), output)


def learned_property_matching(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Link each rate record to a catalog hotel using only its name, address and coordinates."""
    output = output or new_scratch_path(spark, "links")
    return learn.link_hotels(Valuation.of(spark, folder), output)


def price_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each priced offer with its expected price and a flag for likely supplier errors."""
    warehouse = Warehouse(spark, folder)
    return compute_anomaly_scores(warehouse.room_rates, warehouse.search_regions)
