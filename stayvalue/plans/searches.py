"""Queries on search code yield, overlap, redundancy and coverage gaps."""

from pyspark.sql import DataFrame, SparkSession

from stayvalue.analysis import searches
from stayvalue.operators.rates import get_priced_rates
from stayvalue.sources.warehouse import Warehouse
from stayvalue.valuation import Valuation


def address_layout_census(spark: SparkSession, folder: str) -> DataFrame:
    """Count the address layouts in responses. Fields are read by position, so schema drift would be silent."""
    return searches.count_address_layouts(Warehouse(spark, folder).offer_responses)


def search_code_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Count failed searches and returned offers per search code."""
    tables = Warehouse(spark, folder)
    return searches.summarize_search_yield(
        tables.offer_responses, tables.search_regions
    )


def search_code_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of search codes that return the same hotels, which wastes requests and duplicates report rows."""
    tables = Warehouse(spark, folder)
    return searches.compute_search_code_overlap(
        searches.get_search_site_pairs(get_priced_rates(tables.room_rates)),
        tables.search_regions,
    )


def reduced_search_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Select a set of search codes that covers every hotel and contains no redundant code."""
    tables = Warehouse(spark, folder)
    return searches.select_covering_search_codes(
        searches.get_search_site_pairs(get_priced_rates(tables.room_rates)),
        tables.search_regions,
    )


def nearest_search_code(spark: SparkSession, folder: str) -> DataFrame:
    """Find each property's nearest search centre within the search radius, or null if none covers it."""
    valuation = Valuation.of(spark, folder)
    return searches.find_nearest_search_centres(
        valuation.properties, valuation.tables.search_regions
    )
