"""Summary statistics over the rates, computed in a single pass with fixed-size sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayvalue.functions.parsing import utc_date
from stayvalue.operators.tables import drop_missing
from stayvalue.schemas import HOTEL_KEY, HOTEL_NIGHT_KEY

PERCENTILES = (25, 50, 75, 99)
# The relative rank error of a percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1_000
# Distinct counts are exact up to 2 ** SKETCH_LG_NOM_ENTRIES, with an error of about 0.8% above that.
SKETCH_LG_NOM_ENTRIES = 14
# Each day is pre-aggregated into this many partial sketches, so no single task merges the sketches of all others.
SKETCHES_PER_DAY = 256


def compute_price_quantiles(priced_df: DataFrame) -> DataFrame:
    """Compute approximate price percentiles per chain and check-in month. Each is an observed price."""
    quantiles = F.percentile_approx(
        "adj_total", [percent / 100 for percent in PERCENTILES], RANK_ACCURACY
    )
    return (
        drop_missing(priced_df, ["chain_code", "check_in_date", "adj_total"])
        .groupBy("chain_code", F.trunc("check_in_date", "month").alias("month"))
        .agg(
            F.count("*").alias("offers"),
            *(
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(PERCENTILES)
            ),
        )
    )


def build_daily_sketches(priced_df: DataFrame) -> DataFrame:
    """Build partial row counts and theta sketches of priced hotels and hotel nights per UTC fetch date."""
    return (
        drop_missing(priced_df, HOTEL_NIGHT_KEY)
        .groupBy(
            utc_date("fetched_at").alias("fetch_day"),
            (F.spark_partition_id() % SKETCHES_PER_DAY).alias("part"),
        )
        .agg(
            F.count("*").alias("rate_rows"),
            F.theta_sketch_agg(F.xxhash64(*HOTEL_KEY), SKETCH_LG_NOM_ENTRIES).alias(
                "hotels"
            ),
            F.theta_sketch_agg(
                F.xxhash64(*HOTEL_NIGHT_KEY), SKETCH_LG_NOM_ENTRIES
            ).alias("hotel_nights"),
        )
        .drop("part")
    )


def compute_cumulative_coverage(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct counts of hotels and hotel nights from the daily sketches.

    A day may have any number of sketches. The unpartitioned window sees only one row per day.
    """
    sketch_cols = ["hotels", "hotel_nights"]
    daily_df = sketches_df.groupBy("fetch_day").agg(
        F.sum("rate_rows").alias("rate_rows"),
        *(
            F.theta_union_agg(name, SKETCH_LG_NOM_ENTRIES).alias(name)
            for name in sketch_cols
        ),
    )
    cumulative_window = Window.orderBy("fetch_day")
    sketches = {name: F.col(name) for name in sketch_cols}
    sketches |= {
        f"{name}_so_far": F.theta_union_agg(name, SKETCH_LG_NOM_ENTRIES).over(
            cumulative_window
        )
        for name in sketch_cols
    }
    return daily_df.select(
        "fetch_day",
        "rate_rows",
        *(
            F.theta_sketch_estimate(sketch).alias(name)
            for name, sketch in sketches.items()
        ),
    )


def find_frequent_keys(priced_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the hotel keys that account for at least ``min_share`` of all rows.

    Partial aggregation shuffles only one count per key and task, which is cheap enough
    to compute exact counts.
    """
    counts_df = (
        drop_missing(priced_df, HOTEL_KEY)
        .groupBy(*HOTEL_KEY)
        .agg(F.count("*").alias("estimated_rows"))
    )
    with_total_df = counts_df.withColumn(
        "total_rows", counts_df.agg(F.sum("estimated_rows")).scalar()
    )
    return with_total_df.filter(
        F.col("estimated_rows") / F.col("total_rows") >= min_share
    )
