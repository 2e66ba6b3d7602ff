"""Queries that run a single valuation step over a whole table so its output can be inspected.

Steps that parse or normalize a single value return one row per distinct input, with the
transformed value and its row count.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayvalue.functions import money, parsing, text
from stayvalue.operators import (
    offers,
    outliers,
    properties,
    rates,
    requests,
    tables,
    values,
)
from stayvalue.schemas import HOTEL_KEY, LISTING_KEY, NIGHT_KEY, RATES
from stayvalue.sources.responses import decode_responses
from stayvalue.sources.warehouse import Warehouse
from stayvalue.valuation import Valuation


def _count_by_raw_value(df: DataFrame, column: str, result_expr: Column) -> DataFrame:
    return df.groupBy(column).agg(result_expr, F.count("*").alias("occurrences"))


def _rates(warehouse: Warehouse) -> DataFrame:
    return tables.blanks_to_null(warehouse.room_rates)


def _clean_catalog(warehouse: Warehouse) -> DataFrame:
    return tables.blanks_to_null(warehouse.hotel_catalog)


def _read_hotel_entries(spark: SparkSession, folder: str) -> DataFrame:
    return decode_responses(Warehouse(spark, folder).offer_responses).select(
        "response_id", F.inline("entries")
    )


def _read_offer_entries(spark: SparkSession, folder: str) -> DataFrame:
    return _read_hotel_entries(spark, folder).select(
        "response_id", F.explode("offers").alias("offer")
    )


def request_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Build a search request for each stored check-in date and search code."""
    warehouse = Warehouse(spark, folder)
    return requests.request_grid(
        warehouse.search_dates, warehouse.search_regions, warehouse.brand_chains
    )


def project_address(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the address fields, by position, from each hotel entry in the responses."""
    return offers.project_address(_read_hotel_entries(spark, folder)).drop(
        "hotel", "offers"
    )


def project_room(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the room category and bed details from each offer in the responses."""
    return offers.project_room(_read_offer_entries(spark, folder)).drop("offer")


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Union the offers from both collections, keeping duplicates."""
    warehouse = Warehouse(spark, folder)
    newer_offers_df = offers.flatten_offers(warehouse.offer_responses, carry=[])
    return tables.union_batches(_rates(warehouse).select(*RATES.names), newer_offers_df)


def filter_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Filter to flexible rates in the United States and Canada, keeping duplicates."""
    return tables.blanks_to_null(
        rates.filter_rates(Warehouse(spark, folder).room_rates)
    )


def dedupe_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate offers without filtering by rate type or country."""
    return rates.dedupe_offers(_rates(Warehouse(spark, folder)))


def search_region(spark: SparkSession, folder: str) -> DataFrame:
    """Join each rate to the region of its search code."""
    warehouse = Warehouse(spark, folder)
    return rates.search_region(_rates(warehouse), warehouse.search_regions)


def filter_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Filter to properties in the United States and Canada, keeping duplicates."""
    return tables.blanks_to_null(
        properties.filter_properties(Warehouse(spark, folder).hotel_catalog)
    )


def drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Drop properties with no phone number, which is required for the join key."""
    return tables.drop_missing(
        _clean_catalog(Warehouse(spark, folder)), ["phone_number"]
    )


def award_points(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the points required per night for every property worldwide."""
    warehouse = Warehouse(spark, folder)
    categories_df = _clean_catalog(warehouse).select(
        "hotel_id", "name", parsing.parse_category("category").alias("category")
    )
    return properties.award_points(categories_df, warehouse.award_chart)


def brand_chain_code(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the chain code for every property worldwide."""
    warehouse = Warehouse(spark, folder)
    return properties.brand_chain_code(
        _clean_catalog(warehouse).select("hotel_id", "name", "brand"),
        warehouse.brand_chains,
    )


def attach_rate_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Add the price statistics of its hotel key to each night."""
    return outliers.attach_rate_stats(Valuation.of(spark, folder).nights)


def iqr_outlier(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nights priced above their hotel's IQR-based upper whisker."""
    return (
        Valuation.of(spark, folder)
        .flagged.filter("is_outlier_m1 = 1")
        .select(*NIGHT_KEY, "adj_total", "w_max")
    )


def sigma_outlier(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nights priced more than three standard deviations above their hotel's mean."""
    flagged_df = Valuation.of(spark, folder).flagged
    return flagged_df.filter("is_outlier_m2 = 1").select(
        *NIGHT_KEY, "adj_total", "mean_price", "std"
    )


def drop_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nights that remain after outlier removal."""
    return Valuation.of(spark, folder).kept


def date_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the check-in dates per listing after outlier removal."""
    return Valuation.of(spark, folder).coverage.select(*LISTING_KEY, "num_dates")


def average_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average price per hotel key after outlier removal, rounded to the cent."""
    return Valuation.of(spark, folder).hotel_keys.select(*HOTEL_KEY, "avg_min_rate")


def exclude_names(spark: SparkSession, folder: str) -> DataFrame:
    """Remove manually excluded hotels from the catalogue."""
    warehouse = Warehouse(spark, folder)
    return values.exclude_names(_clean_catalog(warehouse), warehouse.excluded_hotels)


def street_number(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the street number from each distinct street in the rates."""
    return _count_by_raw_value(
        Warehouse(spark, folder).room_rates,
        "street",
        text.street_number("street").alias("street_num"),
    )


def rate_label(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the rate label from each distinct room description in the responses."""
    descriptions_df = _read_offer_entries(spark, folder).select(
        offers.room_description().alias("description")
    )
    return _count_by_raw_value(
        descriptions_df,
        "description",
        text.rate_label("description").alias("rate_type"),
    )


def format_city(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each distinct city name in the rates."""
    return _count_by_raw_value(
        Warehouse(spark, folder).room_rates,
        "city",
        text.format_city("city").alias("tidy_city"),
    )


def normalize_phone(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each distinct phone number in the rates for use as a join key."""
    phone_key = text.normalize_phone("phone_number").alias("formatted_phone")
    return _count_by_raw_value(
        Warehouse(spark, folder).room_rates, "phone_number", phone_key
    )


def parse_category(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the category number from each distinct category string in the catalogue."""
    category_number = parsing.parse_category("category").alias("category_number")
    return _count_by_raw_value(
        Warehouse(spark, folder).hotel_catalog, "category", category_number
    )


def to_usd(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each offer's total price to USD."""
    return _rates(Warehouse(spark, folder)).select(
        "name",
        "check_in_date",
        "currency",
        "total",
        money.to_usd("total", "currency").alias("adj_total"),
    )
