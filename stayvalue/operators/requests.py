"""Build the search requests for a collection run and identify those still pending."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayvalue.functions.money import SAMPLED_DATES
from stayvalue.schemas import REQUEST_KEY

# Inclusive date range from which check-in dates are sampled.
FIRST_CHECK_IN = date(2021, 5, 1)
LAST_CHECK_IN = date(2021, 12, 31)
# Parameters shared by every search: all rates for hotels within this radius, using the LIGHT view.
SEARCH_RADIUS_KM = 50
BEST_RATE_ONLY = False
VIEW_NAME = "LIGHT"


def sample_dates(
    spark: SparkSession,
    start: date = FIRST_CHECK_IN,
    end: date = LAST_CHECK_IN,
    num_samples: int = SAMPLED_DATES,
    seed: int = 42,
) -> DataFrame:
    """Sample check-in dates uniformly with replacement. Each date is deterministic given ``draw_no`` and the seed."""
    if end < start:
        raise ValueError(f"the season ends on {end}, before it starts on {start}")
    offset = F.pmod(
        F.xxhash64(F.lit(seed).cast("long"), "id"), F.lit((end - start).days + 1)
    )
    return spark.range(1, num_samples + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("draw_no"),
        F.date_add(F.lit(start), offset.cast("int")).alias("check_in"),
    )


def _cross_join_dates(search_codes: DataFrame, dates: DataFrame) -> DataFrame:
    """Cross join search codes with sampled dates. The dates cover one season, so they fit in a single array."""
    dates_array = dates.agg(F.collect_list(F.struct("draw_no", "check_in"))).scalar()
    return search_codes.select("search_code", dates_array.alias("calendar")).select(
        "search_code", F.inline("calendar")
    )


def _searched_chain_codes(brands: DataFrame) -> Column:
    return (
        brands.filter("searched")
        .agg(F.array_join(F.sort_array(F.collect_set("chain_code")), ","))
        .scalar()
    )


def request_grid(
    dates: DataFrame,
    search_codes: DataFrame,
    brands: DataFrame,
    radius: int = SEARCH_RADIUS_KM,
) -> DataFrame:
    """Build one request per sampled date and search code, including the request parameters."""
    return _cross_join_dates(search_codes, dates).select(
        "draw_no",
        *REQUEST_KEY,
        F.lit(radius).alias("radius"),
        _searched_chain_codes(brands).alias("chains"),
        F.lit(BEST_RATE_ONLY).alias("best_rate_only"),
        F.lit(VIEW_NAME).alias("view_name"),
    )


def open_requests(
    dates: DataFrame, search_codes: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Return planned requests with no successful attempt, along with their attempt count and last attempt time."""
    planned = _cross_join_dates(
        search_codes, dates.groupBy("check_in").agg(F.min("draw_no").alias("draw_no"))
    )
    attempt_stats = attempts.groupBy(*REQUEST_KEY).agg(
        F.count("*").alias("attempts"),
        F.max("fetched_at").alias("last_attempt_at"),
        F.every("failed").alias("unanswered"),
    )
    return (
        planned.join(attempt_stats, REQUEST_KEY, "left")
        .filter("unanswered IS NOT FALSE")
        .selectExpr(
            *REQUEST_KEY,
            "draw_no",
            "coalesce(attempts, 0) AS attempts",
            "last_attempt_at",
        )
    )
