"""Validation and change tracking for catalog exports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayvalue.functions.money import cents_per_point
from stayvalue.functions.parsing import parse_category
from stayvalue.functions.text import normalize_phone
from stayvalue.operators.properties import (
    VALUE_COUNT,
    award_points,
    brand_chain_code,
    get_latest_placemarks,
    expand_placemark_values,
)
from stayvalue.operators.tables import blanks_to_null, drop_missing

TRACKED_FIELDS = ["name", "brand", "category", "phone"]
# Rejection reasons for placemarks with the expected value count, each mapped to the column checked for null.
MISSING_REASONS = {
    "no_name": "name",
    "no_hotel_id": "hotel_id",
    "no_phone": "phone_number",
    "bad_category": "standard_points",
    "unknown_brand": "chain_code",
}


def find_rejected_records(
    scanned: DataFrame, award_chart: DataFrame, brands: DataFrame
) -> DataFrame:
    """Return one row per validation error in a scanned file or placemark. File-level errors have position 0."""
    file_errors = scanned.filter("position = 0").selectExpr(
        "file_id",
        "position",
        "IF(broken_kml IS NULL, 'empty_file', 'bad_file') AS reason",
        "name",
    )
    placemarks = expand_placemark_values(scanned).withColumn(
        "category", parse_category("category")
    )
    null_checks = F.array(
        *(
            F.when(F.isnull(column), reason)
            for reason, column in MISSING_REASONS.items()
        )
    )
    # An unexpected value count means the columns may be misaligned, so skip the null checks.
    reasons = F.when(F.col("value_count") == VALUE_COUNT, null_checks).otherwise(
        F.lit(["wrong_value_count"])
    )
    validated = brand_chain_code(
        award_points(placemarks, award_chart), brands
    ).withColumn("reason", F.explode(reasons))
    return file_errors.unionByName(
        drop_missing(validated, ["reason"]).select(*file_errors.columns)
    )


def _normalize_tracked_fields(catalog: DataFrame) -> DataFrame:
    """Normalize the tracked fields as strings so that formatting differences do not count as changes."""
    return drop_missing(blanks_to_null(catalog), ["hotel_id"]).withColumns(
        {
            "category": parse_category("category").cast("string"),
            "phone": normalize_phone("phone_number"),
        }
    )


def diff_catalog(catalog: DataFrame, placemarks: DataFrame) -> DataFrame:
    """Diff the catalog against the latest placemarks, returning added hotels, missing hotels and changed fields."""
    old = (
        _normalize_tracked_fields(catalog)
        .groupBy("hotel_id")
        .agg(
            F.struct(*(F.min(name).alias(name) for name in TRACKED_FIELDS)).alias("old")
        )
    )
    new = _normalize_tracked_fields(get_latest_placemarks(placemarks)).select(
        "hotel_id", F.struct(*TRACKED_FIELDS).alias("new")
    )
    in_both = "old IS NOT NULL AND new IS NOT NULL"
    change_exprs = [
        f"NOT ({in_both}), IF(old IS NULL, 'added', 'missing'), NULL, NULL",
        *(
            f"{in_both} AND old.{name} IS DISTINCT FROM new.{name}, '{name}', old.{name}, new.{name}"
            for name in TRACKED_FIELDS
        ),
    ]
    return (
        old.join(new, "hotel_id", "full")
        .selectExpr(
            "hotel_id",
            f"stack({len(change_exprs)}, {', '.join(change_exprs)}) AS (applies, change, old_value, new_value)",
        )
        .filter("applies")
        .drop("applies")
    )


def build_category_history(placemarks: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each hotel's award category, using export times as validity bounds.

    Placemarks are deduplicated first, so each window partition has at most one row per export.
    """
    categorized = drop_missing(
        placemarks.withColumn("category", parse_category("category")), ["category"]
    )
    export_window = Window.partitionBy("hotel_id").orderBy("exported_at")
    periods = (
        get_latest_placemarks(categorized, per=["hotel_id", "exported_at"])
        .withColumn("moved", F.col("category") != F.lag("category").over(export_window))
        .withColumn("run", F.count_if("moved").over(export_window))
        .groupBy("hotel_id", "run", "category")
        .agg(F.min("exported_at").alias("valid_from"), F.count("*").alias("exports"))
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy("hotel_id").orderBy("run"))
    return periods.select(
        "hotel_id", "valid_from", valid_to.alias("valid_to"), "category", "exports"
    )


def category_moves(
    hotels: DataFrame, category_history: DataFrame, award_chart: DataFrame
) -> DataFrame:
    """Compute mean hotel value at the old and new award prices per (valuation category, current category) pair."""
    current_categories = category_history.filter("valid_to IS NULL").selectExpr(
        "hotel_id", "category AS new_category"
    )
    new_points = award_chart.selectExpr(
        "category AS new_category", "standard_points AS new_points"
    )
    return (
        hotels.join(current_categories, "hotel_id")
        .join(new_points, "new_category", "left")
        .groupBy(F.col("category").alias("old_category"), "new_category")
        .agg(
            F.count("*").alias("hotels"),
            F.max("standard_points").alias("old_points"),
            F.max("new_points").alias("new_points"),
            F.avg("value").alias("mean_old_value"),
            F.avg(cents_per_point("avg_min_rate", "new_points")).alias(
                "mean_new_value"
            ),
        )
    )
