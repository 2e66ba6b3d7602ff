"""Join priced listings to properties, compute cents per point and format the report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayvalue.distributed.groups import (
    first_row_per_group,
    many_to_many_join,
    salted_join,
    with_group_aggregates,
)
from stayvalue.functions.money import (
    SAMPLED_DATES,
    cents_per_point,
    confidence_band,
    night_value,
)
from stayvalue.operators.averages import average_price
from stayvalue.operators.properties import with_hotel_key
from stayvalue.operators.rates import get_lowest_quotes
from stayvalue.operators.tables import drop_missing
from stayvalue.schemas import HOTEL_KEY, LISTING_KEY, LOCATION_KEY
from stayvalue.sources.folders import materialize

PROPERTY_COLUMNS = [
    "hotel_id",
    "name",
    "property_city",
    "brand",
    "category",
    "lon",
    "lat",
    "standard_points",
]


def get_keyed_properties(properties: DataFrame) -> DataFrame:
    """Return properties with a non-null hotel key, selecting only the columns needed for valuation."""
    keyed_properties = drop_missing(
        with_hotel_key(properties), HOTEL_KEY
    ).withColumnRenamed("city", "property_city")
    return keyed_properties.select(*HOTEL_KEY, *PROPERTY_COLUMNS)


def match_properties(coverage: DataFrame, properties: DataFrame) -> DataFrame:
    """Left join listings to properties on the hotel key, adding cents per point as ``value``.

    ``coverage`` is the output of ``date_coverage``. Each key's average price is computed in the same pass.
    Unmatched listings are kept with ``matched`` set to false. Duplicate properties cause join fan-out.
    """
    candidates = get_keyed_properties(properties).withColumn("matched", F.lit(True))
    return many_to_many_join(
        coverage, candidates, HOTEL_KEY, LOCATION_KEY, "left", [average_price()]
    ).select(
        *(*LISTING_KEY, "num_dates", "avg_min_rate"),
        F.expr("matched IS NOT NULL AS matched"),
        *PROPERTY_COLUMNS,
        cents_per_point("avg_min_rate", "standard_points").alias("value"),
    )


def property_values(averages: DataFrame, properties: DataFrame) -> DataFrame:
    """Return one row per property with a priced hotel key, including the key's aggregates and ``value``.

    All listings with the same key share one average, so each row represents ``listings`` rows of
    ``match_properties``. Using this result avoids the many-to-many join of listings and properties.
    """
    priced_properties = get_keyed_properties(properties).join(averages, HOTEL_KEY)
    return priced_properties.withColumn(
        "value", cents_per_point("avg_min_rate", "standard_points")
    )


def compute_overall_value(valued_properties: DataFrame) -> DataFrame:
    """Return a single row with the count of valued listing-property pairs and their mean cents per point."""
    return drop_missing(valued_properties, ["value"]).selectExpr(
        "coalesce(sum(listings), 0) AS valued_rows",
        "sum(rint(value * 100) * listings) / sum(listings) / 100 AS mean_value",
    )


def compute_hotel_values(valued_properties: DataFrame) -> DataFrame:
    """Deduplicate to one row per hotel ID, preferring the listing with the most dates, then the highest value."""
    tie_breakers = [
        "search_city",
        *HOTEL_KEY,
        "category",
        "brand",
        "name",
        "lon",
        "lat",
    ]
    order_by = [
        F.desc("num_dates"),
        F.desc("value"),
        *map(F.asc_nulls_last, tie_breakers),
    ]
    return first_row_per_group(
        drop_missing(valued_properties, ["hotel_id", "value"]), ["hotel_id"], order_by
    ).select(
        *(
            "hotel_id",
            "name",
            "brand",
            "category",
            "search_city",
            *HOTEL_KEY,
            "lon",
            "lat",
        ),
        *("standard_points", "num_dates", "avg_min_rate", "value"),
    )


def compute_night_values(
    hotels: DataFrame, inlier_nights: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return one row per hotel and date with the hotel key's lowest non-outlier ``price`` and its ``night_value``."""
    projected_hotels = materialize(
        hotels.select("hotel_id", "search_city", "standard_points", *carry, *HOTEL_KEY),
        "hotels",
    )
    nights = salted_join(
        projected_hotels, get_lowest_quotes(inlier_nights, []), HOTEL_KEY, ["hotel_id"]
    )
    return nights.select(
        *(
            "hotel_id",
            "search_city",
            "check_in_date",
            "price",
            "standard_points",
            *carry,
        ),
        night_value("price", "standard_points").alias("night_value"),
    )


def duplicate_keys(matched: DataFrame) -> DataFrame:
    """Return matched rows with a duplicate hotel key, with the row count per key as ``key_rows``."""
    with_counts = with_group_aggregates(
        matched, HOTEL_KEY, [*LOCATION_KEY, "hotel_id"], F.count("*").alias("key_rows")
    )
    return with_counts.filter("key_rows > 1").select("name", *HOTEL_KEY, "key_rows")


def exclude_names(df: DataFrame, names: DataFrame | Sequence[str]) -> DataFrame:
    """Drop rows whose ``name`` exactly matches one of ``names`` (a DataFrame or list). Null names are kept."""
    if isinstance(names, DataFrame):
        return df.join(names.select("name"), "name", "left_anti").select(*df.columns)
    return df.filter(F.col("name").isNull() | ~F.col("name").isin(*names))


def select_report_columns(
    df: DataFrame, confidence_cap: int | None = SAMPLED_DATES
) -> DataFrame:
    """Select the hotel key followed by the eight report columns. The city comes from the property, not the listing."""
    return df.withColumn(
        "confidence", confidence_band("num_dates", cap=confidence_cap)
    ).selectExpr(
        *HOTEL_KEY,
        *("name AS hotel", "search_city AS region", "property_city AS city_town"),
        *("brand", "category", "standard_points", "value", "confidence"),
    )


def sort_by_value(
    df: DataFrame, tie_breakers: Sequence[str] = ("hotel", "region")
) -> DataFrame:
    """Sort by value in descending order, with nulls last."""
    return df.orderBy(F.desc_nulls_last("value"), *tie_breakers)
