"""Date counts per listing and average prices per hotel key.

Average prices often land on half a cent, where floating-point summation order would determine the
rounding. Prices are therefore summed as decimals, in whole hundredths of a cent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayvalue.distributed.groups import with_group_aggregates
from stayvalue.schemas import HOTEL_KEY, LISTING_KEY, LOCATION_KEY

UNITS_PER_CENT = 100
# Placeholder prices this large have no cent precision and could overflow a decimal sum.
MAX_EXACT_PRICE = "1e18"


def date_coverage(
    nights: DataFrame, listing_key: Sequence[str] = LISTING_KEY
) -> DataFrame:
    """Return each listing's price sums and ``num_dates``, which includes nights with a null price."""
    is_exact = f"abs(adj_total) < {MAX_EXACT_PRICE}"
    price_units = f"rint(IF({is_exact}, adj_total, 0) * {100 * UNITS_PER_CENT})"
    return nights.groupBy(*listing_key).agg(
        F.expr("count(*) AS num_dates"),
        F.expr("count(adj_total) AS prices"),
        F.expr(f"sum(CAST({price_units} AS DECIMAL(24, 0))) AS price_units"),
        F.expr(f"sum(IF({is_exact}, NULL, adj_total)) AS oversized_prices"),
    )


def average_price() -> Column:
    """Return the mean price aggregate over ``date_coverage`` rows, rounded half to even to cents."""
    total = "sum(price_units)"
    divisor = f"(nullif(sum(prices), 0) * {UNITS_PER_CENT})"
    # The mean modulo two cents lies in [0, 2), where doubles round ties exactly.
    remainder = f"pmod({total}, 2 * {divisor})"
    cents = f"CAST(({total} - {remainder}) / {divisor} AS DOUBLE) + rint(CAST({remainder} AS DOUBLE) / {divisor})"
    return F.expr(
        f"({cents}) / 100 + coalesce(try_divide(sum(oversized_prices), sum(prices)), 0) AS avg_min_rate"
    )


def average_rate(coverage: DataFrame) -> DataFrame:
    """Return the average price and number of ``listings`` for each hotel key.

    ``search_city`` and ``num_dates`` come from the listing with the most dates.
    """
    return coverage.groupBy(*HOTEL_KEY).agg(
        average_price(),
        F.expr("count(*) AS listings"),
        F.expr("max(num_dates) AS num_dates"),
        F.expr("min(struct(-num_dates, search_city)).search_city AS search_city"),
    )


def with_hotel_average_rate(coverage: DataFrame) -> DataFrame:
    """Return each listing with its own date count and the average price across its hotel key."""
    return with_group_aggregates(
        coverage, HOTEL_KEY, LOCATION_KEY, average_price()
    ).select(*LISTING_KEY, "num_dates", "avg_min_rate")
