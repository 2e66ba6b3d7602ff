"""Build properties from placemarks and the stored catalogue, enriched with award points and chain codes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayvalue.distributed.groups import first_row_per_group
from stayvalue.functions.parsing import parse_category, parse_number
from stayvalue.functions.text import normalize_phone
from stayvalue.operators.tables import blanks_to_null
from stayvalue.schemas import POINTS
from stayvalue.sources.kml import scan_placemarks

# One-based position of each column in a placemark's values. Positions 6, 8, 9 and 20 are unused.
VALUE_POSITIONS = {
    "brand": 1,
    "hotel_id": 2,
    "lon": 3,
    "lat": 4,
    "category": 5,
    "website_url": 7,
    "localization": 10,
    "property_type": 11,
    "address": 12,
    "city": 13,
    "postal_code": 14,
    "country": 15,
    "phone_number": 16,
    "rating": 17,
    "reviews": 18,
    "state": 19,
    "description": 21,
}
VALUE_COUNT = 21
# Supported countries, as spelled in the catalogue.
PROPERTY_COUNTRIES = ("USA", "Canada")
# Sort columns that order placemark versions from oldest to newest.
EDITION_ORDER = ["exported_at", "file_id", "position"]


def expand_placemark_values(
    raw_placemarks: DataFrame, positions: Mapping[str, int] = VALUE_POSITIONS
) -> DataFrame:
    """Expand positional placemark values into named columns. Missing trailing values become null."""
    value_exprs = [
        f"get(`values`, {position - 1}) AS {name}"
        for name, position in positions.items()
    ]
    return (
        raw_placemarks.filter("position > 0")
        .selectExpr(
            "file_id",
            "position",
            "exported_at",
            "size(`values`) AS value_count",
            "name",
            *value_exprs,
        )
        .withColumns(
            {name: parse_number(name) for name in ("lon", "lat") if name in positions}
        )
    )


def parse_placemarks(files: DataFrame) -> DataFrame:
    """Parse well-formed KML files into one row per placemark with the catalogue columns."""
    return expand_placemark_values(scan_placemarks(files))


def is_identified() -> Column:
    """Check that a placemark has a hotel id and the expected value count, which rules out shifted columns."""
    return F.expr(f"value_count = {VALUE_COUNT} AND hotel_id IS NOT NULL")


def get_latest_placemarks(
    placemarks: DataFrame, per: Sequence[str] = ("hotel_id",)
) -> DataFrame:
    """Return the latest identified placemark for each hotel, by export time rather than arrival time."""
    return first_row_per_group(
        placemarks.filter(is_identified()),
        per,
        [F.desc(name) for name in EDITION_ORDER],
    )


def filter_properties(
    properties: DataFrame, countries: Sequence[str] = PROPERTY_COUNTRIES
) -> DataFrame:
    """Filter to properties whose country exactly matches one of ``countries``."""
    return properties.filter(F.col("country").isin(*countries))


def award_points(properties: DataFrame, award_chart: DataFrame) -> DataFrame:
    """Add off-peak, standard and peak points by numeric ``category``, null if it is not in the award chart."""
    return properties.join(
        award_chart.select("category", *POINTS.names), "category", "left"
    ).select(*properties.columns, *POINTS.names)


def brand_chain_code(properties: DataFrame, brands: DataFrame) -> DataFrame:
    """Add ``chain_code`` by exact match on ``brand``, null for unknown brands."""
    return properties.join(
        brands.select("brand", "chain_code"), "brand", "left"
    ).select(*properties.columns, "chain_code")


def enrich_properties(
    catalog: DataFrame,
    award_chart: DataFrame,
    brands: DataFrame,
    countries: Sequence[str] = PROPERTY_COUNTRIES,
) -> DataFrame:
    """Filter to ``countries``, parse the category, and add award points and chain code. Duplicates are kept."""
    cleaned = blanks_to_null(filter_properties(catalog, countries)).withColumn(
        "category", parse_category("category")
    )
    return brand_chain_code(award_points(cleaned, award_chart), brands)


def build_properties(
    files: DataFrame,
    award_chart: DataFrame,
    brands: DataFrame,
    countries: Sequence[str] = PROPERTY_COUNTRIES,
) -> DataFrame:
    """Parse and enrich the properties in all KML files, keeping each row's source file and position."""
    return enrich_properties(parse_placemarks(files), award_chart, brands, countries)


def with_hotel_key(properties: DataFrame) -> DataFrame:
    """Add ``formatted_phone``, the join key between properties and rates."""
    return properties.withColumn("formatted_phone", normalize_phone("phone_number"))
