"""Valuation queries for each stage from flat rate tables to cents per point and the final report."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from stayvalue.functions.money import confidence_band
from stayvalue.jobs import editions, report
from stayvalue.operators.outliers import compute_rate_stats
from stayvalue.operators.rates import get_cheapest_nightly_rates, get_flexible_offers
from stayvalue.operators.values import duplicate_keys, sort_by_value
from stayvalue.schemas import LISTING_KEY, NIGHT_KEY
from stayvalue.sources.folders import materialize, new_scratch_path
from stayvalue.sources.warehouse import Warehouse
from stayvalue.valuation import Valuation


def normalize_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return flexible rates with their region, USD price, normalized city and phone key."""
    return Valuation.of(spark, folder).normalized.select(
        "search_code",
        *LISTING_KEY,
        "name",
        "street",
        "zip_code",
        "lon",
        "lat",
        "check_in_date",
        "adj_total",
        "fetched_at",
    )


def nightly_cheapest_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cheapest flexible USD price per listing and check-in date."""
    return get_cheapest_nightly_rates(Valuation.of(spark, folder).normalized)


def hotel_rate_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean, standard deviation, exact quartiles and whiskers of nightly prices per hotel key."""
    return compute_rate_stats(Valuation.of(spark, folder).nights)


def flag_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each nightly rate with both outlier flags and whether it is included in the valuation."""
    return Valuation.of(spark, folder).flagged.select(
        *NIGHT_KEY,
        "adj_total",
        "mean_price",
        "std",
        "w_max",
        "is_outlier_m1",
        "is_outlier_m2",
        "kept",
    )


def listing_average_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listing's date count, confidence band and hotel key's average price, excluding outliers."""
    return Valuation.of(spark, folder).listings.withColumn(
        "confidence", confidence_band("num_dates")
    )


def listing_point_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return cents per point for each listing and matching property, retaining unmatched listings."""
    return Valuation.of(spark, folder).matched


def hotel_point_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return one point value per catalog hotel, deduplicated across regions and repeated matches."""
    return Valuation.of(spark, folder).hotels


def duplicate_hotel_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the catalog join by returning every row whose hotel key occurs more than once."""
    return duplicate_keys(materialize(Valuation.of(spark, folder).matched, "matched"))


def overall_point_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average value of one point across all hotels."""
    return Valuation.of(spark, folder).overall


def redemption_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the report and its audit, and return hotels ranked by average cents per point with a confidence band."""
    output = output or new_scratch_path(spark, "report")
    return sort_by_value(report.publish_report(Valuation.of(spark, folder), output))


def publish_report_html(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the report as an HTML table and return its rows, numbered in output order."""
    output = output or new_scratch_path(spark, "page")
    return report.publish_html(Valuation.of(spark, folder).report, output)


def raw_inputs_to_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the report from stored responses and KML files via the two intermediate CSV tables."""
    warehouse = Warehouse(spark, folder)
    output = output or new_scratch_path(spark, "run")
    return report.run_from_raw(
        warehouse,
        warehouse.offer_responses,
        warehouse.catalog_files,
        output,
        uuid.uuid4().hex,
    )


def publish_current_edition(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish an edition from the flat tables, then one from raw inputs, summarizing the three outputs after each.

    Both editions use the same output paths, the default award chart and no hotel exclusions.
    """
    source = Warehouse(spark, folder)
    output = output or new_scratch_path(spark, "edition")
    required_tables = ("search_regions", "brand_chains", "hotel_catalog")
    warehouse = Warehouse(
        spark, **{name: getattr(source, name) for name in required_tables}
    )
    editions.publish_edition(
        warehouse,
        get_flexible_offers(source.room_rates),
        Valuation(warehouse).properties,
        output,
    )
    old_df = materialize(
        editions.summarize_edition(spark, output), "figures"
    ).selectExpr("'old' AS edition", "*")
    editions.publish_from_raw(
        warehouse, source.offer_responses, source.catalog_files, output
    )
    return old_df.unionByName(
        editions.summarize_edition(spark, output).selectExpr("'new' AS edition", "*")
    )
