"""Queries that rank hotels and dates by redemption value."""

from pyspark.sql import DataFrame, SparkSession

from stayvalue.analysis import rankings, redemptions
from stayvalue.analysis.catalog import category_moves, build_category_history
from stayvalue.operators.offers import flatten_offers
from stayvalue.operators.properties import build_properties, parse_placemarks
from stayvalue.session import run_concurrently
from stayvalue.sources.warehouse import Warehouse
from stayvalue.valuation import Valuation


def top_hotels_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five redemptions per region, including ties."""
    return rankings.get_top_per_region(Valuation.of(spark, folder))


def value_by_region_brand_category(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate cents per point by region, brand and award category, with all subtotals."""
    return rankings.build_value_cube(Valuation.of(spark, folder))


def award_tier_values(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each hotel's off-peak, standard and peak value, and its percentile within its category."""
    valuation = Valuation.of(spark, folder)
    return rankings.compute_tier_values(valuation.hotels, valuation.tables.award_chart)


def points_price_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hotels on each region's Pareto frontier of points required versus cash saved."""
    return rankings.find_pareto_frontier(Valuation.of(spark, folder).hotels)


def better_value_nearby(spark: SparkSession, folder: str) -> DataFrame:
    """For each hotel, find the three nearest hotels within 10 km that give more cents per point."""
    return rankings.find_better_value_nearby(Valuation.of(spark, folder).hotels)


def _hotel_values_per_collection(tables: Warehouse) -> list[DataFrame]:
    """Compute hotel values separately from the flat rates and from the newer stored responses."""
    newer_valuation = Valuation(tables, rates=flatten_offers(tables.offer_responses))
    return run_concurrently(
        tables.spark, lambda: Valuation(tables).hotels, lambda: newer_valuation.hotels
    )


def value_rank_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each hotel's value and overall rank between the two collections."""
    return rankings.compare_rankings(
        *_hotel_values_per_collection(Warehouse(spark, folder))
    )


def confidence_band_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how stable the values in each confidence band are between the two collections."""
    return rankings.compute_band_reliability(
        *_hotel_values_per_collection(Warehouse(spark, folder))
    )


def category_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize how award category changes affect cents per point."""
    tables = Warehouse(spark, folder)
    history_df = build_category_history(parse_placemarks(tables.catalog_files))
    return category_moves(Valuation(tables).hotels, history_df, tables.award_chart)


def cash_or_points(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend paying with points or cash for each hotel night."""
    valuation = Valuation.of(spark, folder)
    return redemptions.recommend_payment_method(
        valuation.hotel_nights, valuation.overall
    )


def monthly_point_values(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot each hotel's cents per point by month to show the best time of year to redeem."""
    return redemptions.compute_monthly_values(Valuation.of(spark, folder).hotel_nights)


def best_redemption_by_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hotel with the most cents per point for each region, date and points budget."""
    valuation = Valuation.of(spark, folder)
    return redemptions.find_best_nights_by_budget(
        valuation.hotel_nights, valuation.tables.award_chart
    )


def value_at_fetch_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cents per point for each quote using the award category as of its fetch time."""
    tables = Warehouse(spark, folder)
    placemarks_df = build_properties(
        tables.catalog_files, tables.award_chart, tables.brand_chains
    )
    return redemptions.compute_point_in_time_values(
        redemptions.response_quotes(tables.offer_responses), placemarks_df
    )
