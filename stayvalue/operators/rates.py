"""Reduce flattened offers to the lowest USD price per listing and date."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayvalue.distributed.partitions import deduplicate_by_input_size
from stayvalue.functions.money import USD_RATES, to_usd
from stayvalue.functions.text import format_city, normalize_phone
from stayvalue.operators.tables import blanks_to_null, drop_missing
from stayvalue.schemas import (
    HOTEL_RESULT_KEY,
    HOTEL_NIGHT_KEY,
    LISTING_KEY,
    NIGHT_KEY,
    LOCATION_KEY,
    RATES,
)

# Award nights are cancellable, so points are valued against the cancellable cash rate.
FLEXIBLE_RATE = "Flexible Rate"
# Supported countries, as spelled by the rate supplier.
RATE_COUNTRIES = ("US", "CA")


def matches_rate_filter(
    rate_type: str = FLEXIBLE_RATE, countries: Sequence[str] = RATE_COUNTRIES
) -> Column:
    """Check for an exact match on rate type and country. The comparison is case- and whitespace-sensitive."""
    return (F.col("rate_type") == rate_type) & F.col("country").isin(*countries)


def filter_rates(
    rates: DataFrame,
    rate_type: str = FLEXIBLE_RATE,
    countries: Sequence[str] = RATE_COUNTRIES,
) -> DataFrame:
    """Filter offers to the given rate type and countries."""
    return rates.filter(matches_rate_filter(rate_type, countries))


def dedupe_offers(rates: DataFrame) -> DataFrame:
    """Deduplicate on the twenty rate columns. An offer returned by two different searches keeps both rows."""
    return deduplicate_by_input_size(rates.select(*RATES.names), HOTEL_RESULT_KEY)


def get_flexible_offers(
    rates: DataFrame,
    rate_type: str = FLEXIBLE_RATE,
    countries: Sequence[str] = RATE_COUNTRIES,
) -> DataFrame:
    """Return the deduplicated flexible offers from flattened rates, with blanks converted to null."""
    return dedupe_offers(blanks_to_null(filter_rates(rates, rate_type, countries)))


def search_region(rates: DataFrame, regions: DataFrame) -> DataFrame:
    """Add each search code's region as ``search_city``, null for unknown codes."""
    return rates.join(
        regions.select("search_code", "search_city"), "search_code", "left"
    )


def get_priced_rates(
    rates: DataFrame,
    rate_type: str = FLEXIBLE_RATE,
    countries: Sequence[str] = RATE_COUNTRIES,
    fx_rates: Mapping[str, float] = USD_RATES,
) -> DataFrame:
    """Return the flexible rates with the join key ``formatted_phone`` and the USD price ``adj_total``."""
    return with_key_and_price(filter_rates(rates, rate_type, countries), fx_rates)


def with_key_and_price(
    rates: DataFrame, fx_rates: Mapping[str, float] = USD_RATES
) -> DataFrame:
    """Convert blanks to null and add ``formatted_phone`` and ``adj_total``, regardless of rate type."""
    return blanks_to_null(rates).withColumns(
        {
            "formatted_phone": normalize_phone("phone_number"),
            "adj_total": to_usd("total", "currency", fx_rates),
        }
    )


def with_listing_key(priced_rates: DataFrame, regions: DataFrame) -> DataFrame:
    """Complete each rate's listing key by adding its region and normalising its city."""
    return search_region(priced_rates, regions).withColumn("city", format_city("city"))


def get_cheapest_nightly_rates(rates: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per listing and date with the minimum ``adj_total`` and any ``extra_aggs``.

    Rates with a missing key column are dropped. Nights without any price are kept with a null ``adj_total``.
    """
    return (
        drop_missing(rates, NIGHT_KEY)
        .groupBy(*NIGHT_KEY)
        .agg(F.min("adj_total").alias("adj_total"), *extra_aggs)
    )


def cluster_by_listing(nights: DataFrame) -> DataFrame:
    """Repartition and sort by listing before writing, so downstream partial aggregation reduces shuffle size."""
    return nights.repartition(*LISTING_KEY).sortWithinPartitions(
        "formatted_phone", "chain_code", *LOCATION_KEY
    )


def get_lowest_quotes(priced_rates: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the lowest USD ``price`` per hotel night within each ``group_cols`` group."""
    valid_rates = drop_missing(priced_rates, [*HOTEL_NIGHT_KEY, "adj_total"])
    return valid_rates.groupBy(*group_cols, *HOTEL_NIGHT_KEY).agg(
        F.min("adj_total").alias("price")
    )
