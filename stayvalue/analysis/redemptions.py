"""Nightly point values and recommendations for when and where to redeem points."""

import calendar
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayvalue.distributed.groups import first_row_per_group
from stayvalue.distributed.ordered import as_of_join
from stayvalue.functions.money import night_value
from stayvalue.operators.offers import flatten_offers
from stayvalue.operators.properties import with_hotel_key
from stayvalue.operators.rates import get_lowest_quotes
from stayvalue.operators.requests import FIRST_CHECK_IN, LAST_CHECK_IN
from stayvalue.operators.tables import drop_missing
from stayvalue.schemas import HOTEL_KEY, HOTEL_NIGHT_KEY
from stayvalue.sources.folders import materialize
from stayvalue.valuation import Rules

QUOTE_COLUMNS = ["response_id", *HOTEL_NIGHT_KEY, "fetched_at", "price"]


def recommend_payment_method(nights: DataFrame, overall_stats: DataFrame) -> DataFrame:
    """Recommend ``points`` for nights with an above-average point value, and ``cash`` otherwise."""
    is_above_average = (
        F.col("night_value") > overall_stats.select("mean_value").scalar()
    )
    return nights.drop("search_city").withColumn(
        "advice", F.when(is_above_average, "points").otherwise("cash")
    )


def compute_monthly_values(
    nights: DataFrame, start: date = FIRST_CHECK_IN, end: date = LAST_CHECK_IN
) -> DataFrame:
    """Pivot each hotel's mean night value by month for a season of up to 12 months, plus ``other_months``."""
    months = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    if not 0 < len(months) <= 12:
        raise ValueError(
            "columns are named after months, so a season must have one to twelve"
        )
    month_filters = {
        calendar.Month(month % 12 + 1).name.lower(): f"month_no = {month}"
        for month in months
    }
    month_filters["other_months"] = f"month_no NOT BETWEEN {months[0]} AND {months[-1]}"
    monthly_means = [
        F.expr(f"avg(IF({condition}, night_value, NULL)) AS {name}")
        for name, condition in month_filters.items()
    ]
    return (
        nights.selectExpr(
            "*", "year(check_in_date) * 12 + month(check_in_date) - 1 AS month_no"
        )
        .groupBy("hotel_id")
        .agg(F.count("*").alias("nights"), *monthly_means)
    )


def find_best_nights_by_budget(nights: DataFrame, award_chart: DataFrame) -> DataFrame:
    """Return the highest-value night per region, date and budget, using each standard award price as a budget."""
    group_cols = ["search_city", "check_in_date"]
    order_by = [
        F.rint(F.col("night_value") * 1e9).desc(),
        "standard_points",
        "hotel_id",
    ]
    budgets = award_chart.agg(F.collect_set("standard_points")).scalar()
    affordable = (
        first_row_per_group(nights, [*group_cols, "standard_points"], order_by)
        .withColumn("budgets", budgets)
        .withColumn("budget", F.explode("budgets"))
        .filter("standard_points <= budget")
    )
    return first_row_per_group(affordable, [*group_cols, "budget"], order_by).select(
        *group_cols, "budget", "hotel_id", "price", "standard_points", "night_value"
    )


def response_quotes(responses: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return the lowest flexible-rate USD price for each response and hotel night."""
    passthrough_cols = ["response_id", "fetched_at"]
    return get_lowest_quotes(
        rules.priced(flatten_offers(responses, passthrough_cols)), passthrough_cols
    ).select(*QUOTE_COLUMNS)


def compute_point_in_time_values(quotes: DataFrame, placemarks: DataFrame) -> DataFrame:
    """Value each quote using the latest enriched placemark for its hotel key as of the fetch time."""
    placemark_versions = drop_missing(with_hotel_key(placemarks), HOTEL_KEY).select(
        *HOTEL_KEY,
        F.col("exported_at").alias("fetched_at"),
        F.struct(
            "file_id", "position", "hotel_id", "category", "standard_points"
        ).alias("event"),
    )
    joined = as_of_join(
        materialize(quotes, "quotes"),
        materialize(placemark_versions, "editions"),
        HOTEL_KEY,
        "fetched_at",
    )
    return joined.select(
        *QUOTE_COLUMNS, "event.hotel_id", "event.category", "event.standard_points"
    ).withColumn("night_value", night_value("price", "standard_points"))
