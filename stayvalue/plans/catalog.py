"""Queries over the hotel catalog, its KML exports and their history."""

from pyspark.sql import DataFrame, SparkSession

from stayvalue.analysis.catalog import build_category_history, diff_catalog
from stayvalue.jobs import catalog
from stayvalue.operators import properties
from stayvalue.sources.folders import new_scratch_path
from stayvalue.sources.published import store
from stayvalue.sources.warehouse import Warehouse


def parse_placemarks(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all placemarks from well-formed KML files, mapping values to columns by position."""
    return properties.parse_placemarks(Warehouse(spark, folder).catalog_files)


def enrich_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the stored US and Canadian properties with numeric category, award points and chain code."""
    warehouse = Warehouse(spark, folder)
    return properties.enrich_properties(
        warehouse.hotel_catalog, warehouse.award_chart, warehouse.brand_chains
    )


def build_property_table(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the enriched US and Canadian properties from all KML files to CSV and read them back."""
    warehouse = Warehouse(spark, folder)
    output = output or new_scratch_path(spark, "properties")
    return catalog.build_property_table(warehouse, warehouse.catalog_files, output)


def catalog_rejects(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the KML files and placemarks that fail validation, with the rejection reason."""
    warehouse = Warehouse(spark, folder)
    output = output or new_scratch_path(spark, "rejects")
    return catalog.validate_exports(warehouse, warehouse.catalog_files, output)


def upsert_property_catalog(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert each hotel's latest placemark into the stored catalog and return the result."""
    warehouse = Warehouse(spark, folder)
    output = output or new_scratch_path(spark, "catalog")
    return catalog.upsert_catalog(
        warehouse.hotel_catalog, warehouse.catalog_files, output
    )


def catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the exports against the catalog: added or missing hotels, and changed names, brands, categories or phones."""
    return diff_catalog(
        Warehouse(spark, folder).hotel_catalog, parse_placemarks(spark, folder)
    )


def category_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return each hotel's award category history with validity periods (SCD Type 2)."""
    output = output or new_scratch_path(spark, "category-history")
    return store(
        build_category_history(parse_placemarks(spark, folder)),
        f"{output}/category_history",
    )
