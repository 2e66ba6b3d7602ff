"""Hotel rankings by value per point: overall, per region, per category and among nearby hotels."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayvalue.distributed.groups import top_n_per_group, many_to_many_join, salted_join
from stayvalue.distributed.neighbours import find_nearest_neighbours
from stayvalue.distributed.ordered import with_rank
from stayvalue.distributed.quantiles import prepare_exact_quantiles
from stayvalue.functions.geo import is_valid_coordinate
from stayvalue.functions.money import cents_per_point, confidence_band, round_cents
from stayvalue.operators.tables import drop_missing
from stayvalue.operators.values import exclude_names, select_report_columns
from stayvalue.schemas import HOTEL_KEY, LOCATION_KEY
from stayvalue.sources.folders import materialize
from stayvalue.valuation import Valuation


def _get_reported_properties(valuation: Valuation) -> DataFrame:
    return exclude_names(
        drop_missing(valuation.property_values, ["value"]),
        valuation.tables.excluded_hotels,
    )


def get_top_per_region(valuation: Valuation, places: int = 5) -> DataFrame:
    """Return the distinct report rows ranked in the top ``places`` of their region. Ties share a rank."""
    report_cols = [
        "name",
        "property_city",
        "brand",
        "category",
        "standard_points",
        "value",
    ]
    properties = (
        _get_reported_properties(valuation).select(*HOTEL_KEY, *report_cols).distinct()
    )
    # Properties with the same key appear in the same regions, so only each key's top N can rank in any region.
    candidates = top_n_per_group(
        properties, HOTEL_KEY, [F.desc("value")], places, "key_rank", ties=True
    )
    joined = many_to_many_join(valuation.coverage, candidates, HOTEL_KEY, LOCATION_KEY)
    report_rows = (
        select_report_columns(joined, valuation.rules.confidence_cap)
        .drop(*HOTEL_KEY)
        .distinct()
    )
    return top_n_per_group(
        report_rows, ["region"], [F.desc("value")], places, "value_rank", ties=True
    )


def build_value_cube(valuation: Valuation) -> DataFrame:
    """Build a cube of report value statistics by region, brand and category. A null dimension marks a subtotal.

    Listings and properties are aggregated before the join, so the full report is never materialized.
    """
    is_high_confidence = (
        confidence_band("num_dates", cap=valuation.rules.confidence_cap) == "High"
    )
    listing_counts = valuation.coverage.groupBy(
        *HOTEL_KEY, F.col("search_city").alias("region")
    ).agg(
        F.count("*").alias("listings"),
        F.count_if(is_high_confidence).alias("high_listings"),
    )
    property_counts = (
        _get_reported_properties(valuation)
        .groupBy(*HOTEL_KEY, "brand", "category", "value")
        .count()
    )
    dimensions = ["region", "brand", "category"]
    grouping_sets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    histogram = (
        salted_join(listing_counts, property_counts, HOTEL_KEY, ["region"])
        .groupingSets(
            [["value", *subset] for subset in grouping_sets], "value", *dimensions
        )
        .agg(
            F.expr("sum(listings * count) AS report_rows"),
            F.expr("sum(high_listings * count) AS high_rows"),
        )
        .select(
            F.struct(*dimensions).alias("cell"), "value", "report_rows", "high_rows"
        )
    )
    histogram, median = prepare_exact_quantiles(
        materialize(histogram, "cube"), ["cell"], "value", [0.5], weight="report_rows"
    )
    metrics = {
        "report_rows": F.sum("report_rows"),
        "high_confidence_rows": F.sum("high_rows"),
        "mean_value": F.expr("sum(value * report_rows) / sum(report_rows)"),
        "median_value": median[0],
        "min_value": F.min("value"),
        "max_value": F.max("value"),
    }
    cells = histogram.groupBy("cell").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return cells.select("cell.*", *metrics)


def compute_tier_values(hotels: DataFrame, award_chart: DataFrame) -> DataFrame:
    """Compute each hotel's value at the three award tiers and the share of its category with equal or lower value."""
    hotels = materialize(
        hotels.select("hotel_id", "category", "avg_min_rate", "value"), "hotels"
    )
    categories = (
        hotels.groupBy("category")
        .agg(F.count("*").alias("peers"))
        .join(award_chart, "category", "left")
    )
    return (
        with_rank(hotels, ["category"], "value", "place")
        .join(categories, "category")
        .select(
            *("hotel_id", "category", "avg_min_rate"),
            cents_per_point("avg_min_rate", "off_peak_points").alias("off_peak_value"),
            F.col("value").alias("standard_value"),
            cents_per_point("avg_min_rate", "peak_points").alias("peak_value"),
            F.expr("(peers - place + 1) / peers AS category_standing"),
        )
    )


def find_pareto_frontier(hotels: DataFrame) -> DataFrame:
    """Return the Pareto-optimal hotels in each region, minimizing points and maximizing cash price.

    The award chart has few distinct point values, so each region's frontier is small. Hotels are
    compared with the frontier rather than with each other, which avoids a self-join.
    """
    frontier_key = ["search_city", "standard_points", "avg_min_rate"]
    hotels = materialize(hotels.select("hotel_id", *frontier_key, "value"), "hotels")
    lower_points_window = (
        Window.partitionBy("search_city")
        .orderBy("step_points")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    frontier = (
        hotels.groupBy("search_city", F.col("standard_points").alias("step_points"))
        .agg(F.max("avg_min_rate").alias("step_rate"))
        .withColumn("cheaper_rate", F.max("step_rate").over(lower_points_window))
        .filter("cheaper_rate IS NULL OR step_rate > cheaper_rate")
    )
    is_weakly_dominated = "standard_points >= step_points AND avg_min_rate <= step_rate"
    dominated_counts = (
        salted_join(hotels, frontier, ["search_city"], ["hotel_id"])
        .groupBy("search_city", "step_points", "step_rate")
        .agg(
            F.expr(
                f"count_if({is_weakly_dominated} AND (standard_points > step_points OR avg_min_rate < step_rate))"
            )
        )
        .toDF(*frontier_key, "hotels_beaten")
    )
    return hotels.join(dominated_counts, frontier_key).select(
        *hotels.columns, "hotels_beaten"
    )


def find_better_value_nearby(
    hotels: DataFrame, k: int = 3, max_km: float = 10.0
) -> DataFrame:
    """For each hotel, find the ``k`` nearest hotels within ``max_km`` that give more cents per point."""
    geolocated = materialize(
        hotels.filter(is_valid_coordinate()).select("hotel_id", "lon", "lat", "value"),
        "hotels",
    )
    queries = geolocated.withColumnRenamed("value", "min_score")
    targets = geolocated.withColumnsRenamed({"hotel_id": "target", "value": "score"})
    return queries.join(
        find_nearest_neighbours(queries, targets, k, max_km),
        ["lon", "lat", "min_score"],
    ).selectExpr(
        "hotel_id",
        "place",
        "target AS other_hotel_id",
        "distance_km",
        "min_score AS value",
        "score AS other_value",
    )


def compare_rankings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rank two snapshots of hotel values and return each hotel's old rank, new rank and rank change."""

    def rank_hotels(hotels: DataFrame, prefix: str) -> DataFrame:
        values = materialize(
            hotels.selectExpr("hotel_id", f"value AS {prefix}_value"), "hotels"
        )
        return with_rank(values, [], f"{prefix}_value", f"{prefix}_rank")

    return (
        rank_hotels(old, "old")
        .join(rank_hotels(new, "new"), "hotel_id", "full")
        .selectExpr(
            "hotel_id",
            "old_value",
            "new_value",
            "old_rank",
            "new_rank",
            "old_rank - new_rank AS places_gained",
        )
    )


def compute_band_reliability(
    old: DataFrame, new: DataFrame, tolerance: float = 0.1
) -> DataFrame:
    """Summarize hotel value changes between two snapshots, grouped by the older snapshot's confidence band.

    ``steady_share`` is the share of hotels whose value changed by at most ``tolerance`` cents per point.
    """
    joined = old.join(new.selectExpr("hotel_id", "value AS new_value"), "hotel_id")
    abs_change = round_cents(F.abs(F.col("new_value") - F.col("value")))
    return joined.groupBy(confidence_band("num_dates").alias("confidence")).agg(
        F.count("*").alias("hotels"),
        F.avg(abs_change).alias("mean_change"),
        F.max(abs_change).alias("max_change"),
        F.avg((abs_change <= tolerance).cast("int")).alias("steady_share"),
    )
