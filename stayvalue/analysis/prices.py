"""Cash price analysis by date, rate type, region and fetch time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayvalue.distributed.ordered import with_previous
from stayvalue.distributed.quantiles import prepare_exact_quantiles
from stayvalue.functions.money import to_usd
from stayvalue.functions.parsing import finite
from stayvalue.operators.rates import (
    FLEXIBLE_RATE,
    RATE_COUNTRIES,
    get_lowest_quotes,
    search_region,
)
from stayvalue.operators.tables import drop_missing
from stayvalue.schemas import HOTEL_KEY, LISTING_KEY, SERIES_KEY
from stayvalue.sources.folders import materialize

# Composite key that identifies offers for the same room within a single search.
ROOM_MATCH_KEY = [
    "search_code",
    "fetched_at",
    "chain_code",
    "name",
    "check_in_date",
    "room",
    "beds",
    "bed_type",
    "currency",
]
# Friday and Saturday nights, with Monday as day 0.
IS_WEEKEND = "weekday(check_in_date) IN (4, 5)"


def compute_price_index(flagged_nights: DataFrame) -> DataFrame:
    """Compute the median ratio of nightly price to hotel median price per region and date."""
    group_cols = ["search_city", "check_in_date"]
    ratios = flagged_nights.filter("adj_total > 0 AND median_price > 0").selectExpr(
        *group_cols, "kept", "adj_total / median_price AS ratio"
    )
    ratios, median = prepare_exact_quantiles(
        materialize(ratios, "ratios"), group_cols, "ratio", [0.5]
    )
    return ratios.groupBy(*group_cols).agg(
        F.count("*").alias("listings"),
        F.expr("count_if(NOT kept) AS outliers"),
        median[0].alias("price_index"),
    )


def compute_flexible_premium(
    rates: DataFrame, flexible_label: str = FLEXIBLE_RATE
) -> DataFrame:
    """Compare the flexible rate with each other rate for the same room, aggregated by chain and rate label."""
    valid_rates = rates.filter(
        F.col("country").isin(*RATE_COUNTRIES) & (finite("total") > 0)
    )
    is_flexible = F.col("rate_type") == flexible_label
    # Each window partition has one row per rate type for a single search and room.
    return (
        drop_missing(valid_rates, ["chain_code", "name", "check_in_date", "rate_type"])
        .groupBy(*ROOM_MATCH_KEY, "rate_type")
        .agg(F.min("total").alias("total"))
        .withColumn(
            "flexible_total",
            F.min(F.when(is_flexible, F.col("total"))).over(
                Window.partitionBy(*ROOM_MATCH_KEY)
            ),
        )
        .filter(~is_flexible & F.isnotnull("flexible_total"))
        .groupBy("chain_code", "rate_type")
        .agg(
            F.expr("count(*) AS pairs"),
            F.expr("count_if(total < flexible_total) AS cheaper_pairs"),
            F.expr("avg(flexible_total / total) AS mean_ratio"),
        )
    )


def compute_tax_and_fee_share(offers: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute taxes and fees as a share of the total USD price of distinct offers, per region and chain."""
    return (
        search_region(
            offers.filter("chain_code IS NOT NULL AND base > 0 AND total >= base"),
            regions,
        )
        .filter("search_city IS NOT NULL")
        .withColumns({name: to_usd(name, "currency") for name in ("base", "total")})
        .groupBy("search_city", "chain_code")
        .agg(
            F.expr("count(*) AS offers"),
            F.expr("avg(base) AS mean_base"),
            F.expr("avg(total) AS mean_total"),
            F.expr("sum(total - base) / sum(total) AS extras_share"),
        )
    )


def compute_weekend_premium(filtered_nights: DataFrame) -> DataFrame:
    """Compute the mean weekend price, mean weekday price and their ratio for each hotel key."""
    return (
        drop_missing(filtered_nights, ["adj_total"])
        .groupBy(*HOTEL_KEY)
        .agg(
            F.expr(f"count_if({IS_WEEKEND}) AS weekend_nights"),
            F.expr(f"count_if(NOT {IS_WEEKEND}) AS weekday_nights"),
            F.expr(f"avg(IF({IS_WEEKEND}, adj_total, NULL)) AS weekend_price"),
            F.expr(f"avg(IF({IS_WEEKEND}, NULL, adj_total)) AS weekday_price"),
        )
        .withColumn("premium", F.try_divide("weekend_price", "weekday_price"))
    )


def find_date_gaps(nights: DataFrame) -> DataFrame:
    """Find date ranges that are missing from a listing but present for other listings in its region.

    Gaps are derived from adjacent rows, which avoids generating a row per missing date. Each window
    partition has at most one row per date.
    """
    region_window = Window.partitionBy("search_city").orderBy("check_in_date")
    full_region_window = region_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    calendar = (
        nights.select("search_city", "check_in_date")
        .distinct()
        .withColumns(
            {
                "day_no": F.row_number().over(region_window).cast("long"),
                "day_before": F.lag("check_in_date").over(region_window),
                "day_after": F.lead("check_in_date").over(region_window),
                "first_day": F.min("check_in_date").over(full_region_window),
                "last_day": F.max("check_in_date").over(full_region_window),
                "days": F.count("*").over(full_region_window),
            }
        )
    )
    listing_window = Window.partitionBy(*LISTING_KEY).orderBy("day_no")
    sequenced_nights = nights.join(
        calendar, ["search_city", "check_in_date"]
    ).withColumns(
        {
            "previous_no": F.lag("day_no", default=0).over(listing_window),
            "gap_start": F.coalesce(
                F.lag("day_after").over(listing_window), "first_day"
            ),
            "next_no": F.lead("day_no").over(listing_window),
        }
    )
    preceding_gap_sql = "gap_start, day_before, day_no - previous_no - 1"
    trailing_gap_sql = "day_after, last_day, IF(next_no IS NULL, days - day_no, 0)"
    gaps = sequenced_nights.selectExpr(
        *LISTING_KEY,
        f"stack(2, {preceding_gap_sql}, {trailing_gap_sql}) AS (first_date, last_date, missed_dates)",
    )
    return gaps.filter("missed_dates > 0")


def detect_price_changes(priced_rates: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the quotes whose price differs from the previous fetch in the same series."""
    quotes = get_lowest_quotes(priced_rates, ["search_code", "fetched_at"])
    changes = with_previous(
        quotes, SERIES_KEY, "fetched_at", ["price", "fetched_at"]
    ).filter("price <> previous.price")
    return search_region(changes, regions).selectExpr(
        *(*SERIES_KEY, "fetched_at", "search_city", "price"),
        "previous.price AS previous_price",
        "previous.fetched_at AS previous_fetched_at",
    )
