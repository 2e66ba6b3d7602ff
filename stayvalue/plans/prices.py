"""Queries that analyze cash prices and the effects of outlier removal."""

from pyspark.sql import DataFrame, SparkSession

from stayvalue.analysis import outliers, prices, sketches
from stayvalue.jobs.loads import track_coverage
from stayvalue.operators.rates import get_flexible_offers, get_priced_rates
from stayvalue.sources.folders import new_scratch_path
from stayvalue.sources.warehouse import Warehouse
from stayvalue.valuation import Valuation


def outlier_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare 18 outlier threshold settings by the number of nights dropped and the resulting average price."""
    return outliers.sweep_outlier_thresholds(Valuation.of(spark, folder).nights)


def exclusion_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find exclusion list candidates: hotels whose average price is still inflated after outlier removal."""
    return outliers.flag_inflated_hotels(Valuation.of(spark, folder).kept)


def repeated_outlier_trimming(spark: SparkSession, folder: str) -> DataFrame:
    """Remove outliers iteratively until convergence to catch spikes masked by larger ones."""
    return outliers.trim_outliers_iteratively(Valuation.of(spark, folder).nights)


def regional_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a price index per region and date to distinguish regional events from single-hotel spikes."""
    return prices.compute_price_index(Valuation.of(spark, folder).flagged)


def flexible_rate_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the premium of flexible rates over other rates for the same room, which inflates point values."""
    return prices.compute_flexible_premium(Warehouse(spark, folder).room_rates)


def tax_and_fee_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute taxes and fees as a share of the cash price, by region and chain."""
    warehouse = Warehouse(spark, folder)
    return prices.compute_tax_and_fee_share(
        get_flexible_offers(warehouse.room_rates), warehouse.search_regions
    )


def weekend_price_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each hotel's weekend and weekday prices to show when points are worth the most."""
    return prices.compute_weekend_premium(Valuation.of(spark, folder).kept)


def availability_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive searched dates on which a listing had no flexible rate available."""
    return prices.find_date_gaps(Valuation.of(spark, folder).nights)


def nightly_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect changes in each hotel night's lowest price between consecutive fetches."""
    warehouse = Warehouse(spark, folder)
    return prices.detect_price_changes(
        get_priced_rates(warehouse.room_rates), warehouse.search_regions
    )


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate price percentiles of all flexible offers, per chain and check-in month."""
    return sketches.compute_price_quantiles(
        get_priced_rates(Warehouse(spark, folder).room_rates)
    )


def approx_hotel_coverage(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate daily and cumulative distinct counts of priced hotels and hotel nights from stored daily sketches."""
    output = output or new_scratch_path(spark, "coverage")
    return track_coverage(Warehouse(spark, folder).room_rates, output, "all")


def frequent_hotel_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find skewed hotel keys that account for at least 1% of all rates, such as phone numbers with no digits."""
    return sketches.find_frequent_keys(
        get_priced_rates(Warehouse(spark, folder).room_rates)
    )
