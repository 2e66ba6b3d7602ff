"""Build the award tier calendar and price multi-night stays in cash and points."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayvalue.distributed.groups import with_group_aggregates
from stayvalue.functions.money import night_value

TIERS = ("off_peak", "standard", "peak")
STAY_LENGTHS = (2, 3, 5, 7)
POINTS_BALANCE = 100_000
# Payment plans are enumerated exhaustively, and their number doubles with each night.
MAX_STAY_NIGHTS = 14


def notice_rejection_reason() -> Column:
    """Return the reason a notice fails validation, or null if it is valid."""
    return (
        F.when(F.coalesce("hotel_id", F.lit("")) == "", "no_hotel_id")
        .when(F.expr("(first_date <= last_date) IS NOT TRUE"), "bad_dates")
        .when(~F.coalesce("tier", F.lit("")).isin(*TIERS), "unknown_tier")
    )


def tier_periods(notices_df: DataFrame) -> DataFrame:
    """Resolve notices into maximal same-tier periods per hotel. Where valid notices overlap, the latest wins.

    A tier can change only at the start or end of a notice, so only those boundary dates are evaluated,
    regardless of notice length. The number of calendar days therefore bounds the size of each window partition.
    """
    intervals_df = (
        notices_df.filter(notice_rejection_reason().isNull())
        .groupBy(
            "hotel_id",
            F.unix_date("first_date").alias("opens"),
            (F.unix_date("last_date") + 1).alias("closes"),
        )
        .agg(F.max(F.struct("published_at", "notice_id", "tier")).alias("notice"))
    )
    boundaries = F.array_union(F.collect_set("opens"), F.collect_set("closes")).alias(
        "turns"
    )
    hotel_window = Window.partitionBy("hotel_id").orderBy("day")
    return (
        with_group_aggregates(intervals_df, ["hotel_id"], ["opens"], boundaries)
        .withColumn(
            "day",
            F.expr("explode(filter(turns, turn -> turn BETWEEN opens AND closes))"),
        )
        .groupBy("hotel_id", "day")
        .agg(F.expr("max(IF(day < closes, notice, NULL)).tier AS tier"))
        .withColumn("tier_before", F.lag("tier").over(hotel_window))
        .filter("tier IS DISTINCT FROM tier_before")
        .withColumn("days", F.lead("day").over(hotel_window) - F.col("day"))
        .filter("tier IS NOT NULL")
        .withColumn("first_date", F.date_from_unix_date("day"))
        .selectExpr(
            "hotel_id",
            "first_date",
            "date_add(first_date, days - 1) AS last_date",
            "tier",
            "days",
        )
    )


def with_award_points(
    nights_df: DataFrame, periods_df: DataFrame, award_chart_df: DataFrame
) -> DataFrame:
    """Look up each hotel night's ``points`` by ``category`` and that day's tier, defaulting to the standard tier."""
    # Union periods with nights and forward-fill per hotel to avoid a range join.
    period_starts_df = periods_df.selectExpr(
        "hotel_id", "first_date AS check_in_date", "struct(last_date, tier) AS period"
    )
    latest_period = F.max("period").over(
        Window.partitionBy("hotel_id").orderBy("check_in_date")
    )
    tier = F.expr("IF(check_in_date <= period.last_date, period.tier, 'standard')")
    return (
        nights_df.join(award_chart_df, "category")
        .unionByName(period_starts_df, allowMissingColumns=True)
        .withColumn("period", latest_period)
        .filter("price IS NOT NULL")
        .withColumn(
            "points",
            F.coalesce(
                *(F.when(tier == name, F.col(f"{name}_points")) for name in TIERS)
            ),
        )
        .select("hotel_id", "check_in_date", "price", "points")
    )


def _build_stays(nights_df: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Return each hotel's runs of consecutive nights of the given lengths, as a ``stay`` array with ``cash_total``."""
    lookahead_window = (
        Window.partitionBy("hotel_id")
        .orderBy("check_in_date")
        .rowsBetween(0, max(lengths) - 1)
    )
    return (
        nights_df.withColumn(
            "ahead",
            F.collect_list(F.struct("check_in_date", "price", "points")).over(
                lookahead_window
            ),
        )
        .withColumn("nights", F.explode(F.lit(sorted(set(lengths)))))
        .filter(
            "datediff(get(ahead, nights - 1).check_in_date, check_in_date) = nights - 1"
        )
        .withColumn("stay", F.expr("slice(ahead, 1, nights)"))
        .withColumn(
            "cash_total",
            F.expr("aggregate(stay, 0D, (total, night) -> total + night.price)"),
        )
    )


def compute_stay_values(
    nights_df: DataFrame, lengths: Sequence[int] = STAY_LENGTHS
) -> DataFrame:
    """Compute total cash, total points and cents per point for each stay, given ``with_award_points`` output."""
    return (
        _build_stays(nights_df, lengths)
        .withColumn(
            "points_total",
            F.expr("aggregate(stay, 0L, (total, night) -> total + night.points)"),
        )
        .select("hotel_id", "check_in_date", "nights", "cash_total", "points_total")
        .withColumn("stay_value", night_value("cash_total", "points_total"))
    )


def find_cheapest_payment_plans(
    nights_df: DataFrame, balance: int = POINTS_BALANCE, length: int = 7
) -> DataFrame:
    """Find the payment plan that minimizes cash due for each stay of ``length`` nights, within the points ``balance``.

    ``nights_df`` is the output of ``with_award_points``. ``payment`` has one letter per night: P for points,
    C for cash. Ties are broken by the fewest points spent.
    """
    if balance < 0 or not 0 < length <= MAX_STAY_NIGHTS:
        raise ValueError(
            f"the balance must not be negative, and a stay must have 1 to {MAX_STAY_NIGHTS} nights"
        )

    def build_plan(cash: Column, points: Column, payment: Column) -> Column:
        return F.struct(
            cash.alias("cash_due"),
            points.cast("long").alias("points_spent"),
            payment.alias("payment"),
        )

    def extend_plans(plans: Column, night: Column) -> Column:
        def pay_with_cash(plan: Column) -> Column:
            return build_plan(
                plan.cash_due + night.price,
                plan.points_spent,
                F.concat(plan.payment, F.lit("C")),
            )

        def pay_with_points(plan: Column) -> Column:
            return build_plan(
                plan.cash_due,
                plan.points_spent + night.points,
                F.concat(plan.payment, F.lit("P")),
            )

        affordable_plans = F.filter(
            plans, lambda plan: plan.points_spent + night.points <= balance
        )
        return F.concat(
            F.transform(plans, pay_with_cash),
            F.transform(affordable_plans, pay_with_points),
        )

    best_plan = F.array_min(
        F.aggregate(
            "stay", F.array(build_plan(F.lit(0.0), F.lit(0), F.lit(""))), extend_plans
        )
    )
    plans_df = _build_stays(nights_df, [length]).select(
        "hotel_id", "check_in_date", "cash_total", F.inline(F.array(best_plan))
    )
    return plans_df.select(
        "hotel_id", "check_in_date", "cash_total", "payment", "points_spent", "cash_due"
    )
