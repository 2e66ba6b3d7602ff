"""Queries on the award tier calendar and multi-night stays."""

from pyspark.sql import DataFrame, SparkSession

from stayvalue.analysis import stays
from stayvalue.jobs.stays import load_daily_award_nights, resolve_tier_calendar
from stayvalue.sources.folders import new_scratch_path
from stayvalue.sources.warehouse import Warehouse


def resolve_award_calendar(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Resolve overlapping and revised notices into each hotel's off-peak, standard and peak periods."""
    output = output or new_scratch_path(spark, "calendar")
    return resolve_tier_calendar(Warehouse(spark, folder).award_calendar, output)


def multi_night_stay_values(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cash price, points and cents per point for every stay of two, three, five or seven nights."""
    return stays.compute_stay_values(load_daily_award_nights(Warehouse(spark, folder)))


def spend_points_balance(
    spark: SparkSession, folder: str, balance: int = stays.POINTS_BALANCE
) -> DataFrame:
    """Choose which nights of each week-long stay to pay with points, minimizing cash due within the balance."""
    return stays.find_cheapest_payment_plans(
        load_daily_award_nights(Warehouse(spark, folder)), balance
    )
