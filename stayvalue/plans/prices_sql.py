"""DuckDB SQL reference implementations of the price queries."""

from stayvalue.plans.collection_sql import FLEXIBLE_OFFERS
from stayvalue.plans.fragments_sql import (
    HOTEL_KEY_SQL,
    LISTING_KEY_SQL,
    NIGHT_KEY_SQL,
    SERIES_KEY_SQL,
    exceeds_bound,
    convert_to_usd,
    all_not_null,
)
from stayvalue.plans.valuation_sql import (
    KEPT_PRICES,
    NIGHTS,
    NORMALIZED_RATES,
    NIGHTS_WITH_OUTLIER_TESTS,
)

THRESHOLD_SWEEP = f"""
WITH settings AS (
    FROM (SELECT unnest([1, 1.5, 3])::DOUBLE AS iqr_k), (SELECT unnest([2, 2.5, 3])::DOUBLE AS sigma_k),
         (SELECT unnest(['both', 'either']) AS rule)
), tested AS (
    SELECT *, {exceeds_bound("adj_total", "mean_price + iqr_k * (q3 - q1)")} AS by_iqr,
           {exceeds_bound("adj_total", "mean_price + sigma_k * std")} AS by_sigma,
           if(rule = 'both', by_iqr AND by_sigma, by_iqr OR by_sigma) AS dropped
    FROM ({NIGHTS_WITH_OUTLIER_TESTS}), settings WHERE adj_total IS NOT NULL
), hotels AS (
    SELECT iqr_k, sigma_k, rule, {HOTEL_KEY_SQL}, count(*) FILTER (dropped) AS lost,
           avg(adj_total) FILTER (NOT dropped) AS price
    FROM tested GROUP BY ALL
)
SELECT iqr_k, sigma_k, rule, coalesce(sum(lost), 0)::BIGINT AS nights_dropped,
       count(*) FILTER (lost > 0) AS hotels_affected, avg(price) AS mean_hotel_price
FROM settings LEFT JOIN hotels USING (iqr_k, sigma_k, rule) GROUP BY ALL
"""

INFLATED_HOTELS = f"""
SELECT *, if(median_price > 0, mean_price / median_price, NULL) AS inflation,
       coalesce(prices >= 8 AND inflation > 1.25, false) AS candidate
FROM (SELECT {HOTEL_KEY_SQL}, count(*) AS prices, avg(adj_total) AS mean_price, median(adj_total) AS median_price,
             max(adj_total) AS max_price
      FROM ({KEPT_PRICES}) GROUP BY ALL)
"""

ITERATIVE_TRIMMING = f"""
WITH RECURSIVE trimmed AS (
    SELECT {HOTEL_KEY_SQL}, 0 AS passes, count(*) AS at_start, list(adj_total) AS prices
    FROM ({NIGHTS}) WHERE adj_total IS NOT NULL GROUP BY {HOTEL_KEY_SQL}
    UNION ALL
    SELECT {HOTEL_KEY_SQL}, passes + 1, at_start, list_filter(prices, lambda price: NOT {exceeds_bound("price", "bound")})
    FROM (SELECT *, list_avg(prices) + greatest(3 * list_stddev_samp(prices), 1.5 * (
                        list_aggregate(prices, 'quantile_cont', 0.75)
                        - list_aggregate(prices, 'quantile_cont', 0.25))) AS bound
          FROM trimmed)
    WHERE {exceeds_bound("list_max(prices)", "bound")}
)
SELECT {HOTEL_KEY_SQL}, passes, at_start - len(prices) AS nights_dropped, len(prices) AS nights_kept,
       list_avg(prices) AS mean_price, list_max(prices) AS max_price
FROM trimmed QUALIFY passes = max(passes) OVER (PARTITION BY {HOTEL_KEY_SQL})
"""

PRICE_INDEX = f"""
SELECT search_city, check_in_date, count(*) AS listings, count(*) FILTER (NOT kept) AS outliers,
       median(adj_total / median_price) AS price_index
FROM ({NIGHTS_WITH_OUTLIER_TESTS}) WHERE adj_total > 0 AND median_price > 0 GROUP BY ALL
"""

FLEXIBLE_PREMIUM = f"""
WITH lowest AS (
    SELECT (search_code, fetched_at, name, check_in_date, room, beds, bed_type, currency) AS same_room,
           chain_code, rate_type, min(total) AS price
    FROM room_rates
    WHERE country IN ('US', 'CA') AND isfinite(total) AND total > 0
      AND {all_not_null("chain_code, name, check_in_date, rate_type")}
    GROUP BY ALL
)
SELECT chain_code, rate_type, count(*) AS pairs, count(*) FILTER (price < flexible) AS cheaper_pairs,
       avg(flexible / price) AS mean_ratio
FROM (SELECT *, min(price) FILTER (rate_type = 'Flexible Rate') OVER (PARTITION BY same_room, chain_code) AS flexible
      FROM lowest)
WHERE rate_type <> 'Flexible Rate' AND flexible IS NOT NULL GROUP BY ALL
"""

EXTRAS_SHARE = f"""
SELECT search_city, chain_code, count(*) AS offers, avg({convert_to_usd("base")}) AS mean_base,
       avg({convert_to_usd("total")}) AS mean_total,
       sum({convert_to_usd("total")} - {convert_to_usd("base")}) / sum({convert_to_usd("total")}) AS extras_share
FROM ({FLEXIBLE_OFFERS}) JOIN search_regions USING (search_code)
WHERE chain_code IS NOT NULL AND base > 0 AND total >= base GROUP BY ALL
"""

WEEKEND_PREMIUM = f"""
SELECT {HOTEL_KEY_SQL}, count(*) FILTER (weekend) AS weekend_nights, count(*) FILTER (NOT weekend) AS weekday_nights,
       avg(adj_total) FILTER (weekend) AS weekend_price, avg(adj_total) FILTER (NOT weekend) AS weekday_price,
       weekend_price / nullif(weekday_price, 0) AS premium
FROM (SELECT *, dayname(check_in_date) IN ('Friday', 'Saturday') AS weekend FROM ({KEPT_PRICES})) GROUP BY {HOTEL_KEY_SQL}
"""

COVERAGE_GAPS = f"""
WITH nights AS ({NIGHTS}), calendar AS (
    SELECT DISTINCT search_city, check_in_date,
           dense_rank() OVER (PARTITION BY search_city ORDER BY check_in_date) AS day_no
    FROM nights
), missed AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY {LISTING_KEY_SQL} ORDER BY day_no) AS run
    FROM (SELECT DISTINCT {LISTING_KEY_SQL} FROM nights) JOIN calendar USING (search_city) ANTI JOIN nights USING ({NIGHT_KEY_SQL})
)
SELECT {LISTING_KEY_SQL}, min(check_in_date) AS first_date, max(check_in_date) AS last_date, count(*) AS missed_dates
FROM missed GROUP BY {LISTING_KEY_SQL}, run
"""

QUOTES_WITH_PREVIOUS = f"""
SELECT *, lag(price) OVER series AS previous_price, lag(fetched_at) OVER series AS previous_fetched_at
FROM (SELECT {SERIES_KEY_SQL}, fetched_at, search_city, min(adj_total) AS price
      FROM ({NORMALIZED_RATES}) WHERE {all_not_null(f"{HOTEL_KEY_SQL}, check_in_date, adj_total")} GROUP BY ALL)
WINDOW series AS (PARTITION BY {SERIES_KEY_SQL} ORDER BY fetched_at)
"""

PRICE_CHANGES = f"SELECT * FROM ({QUOTES_WITH_PREVIOUS}) WHERE price <> previous_price"

FREQUENT_KEYS = f"""
SELECT {HOTEL_KEY_SQL}, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM ({NORMALIZED_RATES}) WHERE {all_not_null(HOTEL_KEY_SQL)} GROUP BY {HOTEL_KEY_SQL} QUALIFY estimated_rows * 100 >= total_rows
"""
