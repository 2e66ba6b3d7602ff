"""Brute-force DuckDB SQL reference implementations of the ranking queries."""

from stayvalue.plans.catalog_sql import CATEGORY_HISTORY, ENRICHED_PLACEMARKS
from stayvalue.plans.collection_sql import TIMED_OFFERS
from stayvalue.plans.fragments_sql import (
    HOTEL_KEY_SQL,
    IS_FLEXIBLE,
    convert_to_usd,
    great_circle_km,
    has_valid_coordinates,
    phone_key,
    cents_per_point,
    all_not_null,
)
from stayvalue.plans.valuation_sql import (
    CONFIDENCE,
    HOTEL_VALUES,
    KEPT_PRICES,
    OVERALL_VALUE,
    REPORT,
)

TOP_PER_REGION = f"""
SELECT *, (rank() OVER (PARTITION BY region ORDER BY value DESC))::INTEGER AS value_rank
FROM (SELECT DISTINCT * FROM ({REPORT})) QUALIFY value_rank <= 5
"""

VALUE_CUBE = f"""
SELECT region, brand, category, count(*) AS report_rows, count(*) FILTER (confidence = 'High') AS high_confidence_rows,
       avg(value) AS mean_value, median(value) AS median_value, min(value) AS min_value, max(value) AS max_value
FROM ({REPORT}) GROUP BY CUBE (region, brand, category) HAVING count(*) > 0
"""

TIER_VALUES = f"""
SELECT hotel_id, h.category, avg_min_rate, {cents_per_point("avg_min_rate", "off_peak_points")} AS off_peak_value,
       value AS standard_value, {cents_per_point("avg_min_rate", "peak_points")} AS peak_value,
       cume_dist() OVER (PARTITION BY h.category ORDER BY value) AS category_standing
FROM ({HOTEL_VALUES}) AS h JOIN award_chart AS a ON a.category = h.category
"""

PARETO_FRONTIER = f"""
WITH hotels AS ({HOTEL_VALUES}), beats AS (
    SELECT a.hotel_id AS winner, b.hotel_id AS loser FROM hotels AS a JOIN hotels AS b USING (search_city)
    WHERE a.standard_points <= b.standard_points AND a.avg_min_rate >= b.avg_min_rate
      AND (a.standard_points < b.standard_points OR a.avg_min_rate > b.avg_min_rate)
)
SELECT hotel_id, search_city, standard_points, avg_min_rate, value, count(loser) AS hotels_beaten
FROM hotels LEFT JOIN beats ON winner = hotel_id WHERE hotel_id NOT IN (SELECT loser FROM beats) GROUP BY ALL
"""

BETTER_NEARBY = f"""
WITH hotels AS (FROM ({HOTEL_VALUES}) AS h WHERE {has_valid_coordinates("h")})
SELECT hotel_id,
       (row_number() OVER (PARTITION BY hotel_id ORDER BY round(distance_km, 9), other_hotel_id))::INTEGER AS place,
       other_hotel_id, distance_km, value, other_value
FROM (SELECT a.hotel_id, b.hotel_id AS other_hotel_id, {great_circle_km("a", "b")} AS distance_km, a.value,
             b.value AS other_value
      FROM hotels AS a JOIN hotels AS b ON b.value > a.value)
WHERE distance_km <= 10 QUALIFY place <= 3
"""

HOTEL_RANKS = f"SELECT hotel_id, value, rank() OVER (ORDER BY value DESC) AS place FROM ({HOTEL_VALUES})"

RANK_SHIFTS = f"""
SELECT hotel_id, a.value AS old_value, b.value AS new_value, a.place AS old_rank, b.place AS new_rank,
       a.place - b.place AS places_gained
FROM ({HOTEL_RANKS}) AS a FULL JOIN (WITH room_rates AS ({TIMED_OFFERS}) {HOTEL_RANKS}) AS b USING (hotel_id)
"""

CONFIDENCE_BAND_RELIABILITY = f"""
SELECT {CONFIDENCE} AS confidence, count(*) AS hotels, avg(moved) AS mean_change, max(moved) AS max_change,
       count(*) FILTER (moved <= 0.1::DOUBLE) / count(*) AS steady_share
FROM (SELECT a.num_dates, round(abs(a.value - b.value), 2) AS moved
      FROM ({HOTEL_VALUES}) AS a JOIN (WITH room_rates AS ({TIMED_OFFERS}) {HOTEL_VALUES}) AS b USING (hotel_id))
GROUP BY confidence
"""

CATEGORY_TRANSITIONS = f"""
SELECT h.category AS old_category, c.category AS new_category, count(*) AS hotels, h.standard_points AS old_points,
       a.standard_points AS new_points, avg(value) AS mean_old_value,
       avg({cents_per_point("avg_min_rate", "a.standard_points")}) AS mean_new_value
FROM ({HOTEL_VALUES}) AS h JOIN ({CATEGORY_HISTORY}) AS c USING (hotel_id)
LEFT JOIN award_chart AS a ON a.category = c.category
WHERE valid_to IS NULL GROUP BY ALL
"""

HOTEL_NIGHTS = f"""
SELECT hotel_id, search_city, check_in_date, price, standard_points, price * 100 / standard_points AS night_value
FROM ({HOTEL_VALUES})
JOIN (SELECT {HOTEL_KEY_SQL}, check_in_date, min(adj_total) AS price FROM ({KEPT_PRICES}) GROUP BY ALL) USING ({HOTEL_KEY_SQL})
"""

PAYMENT_ADVICE = f"""
SELECT * EXCLUDE (search_city), if(night_value > (SELECT mean_value FROM ({OVERALL_VALUE})), 'points', 'cash') AS advice
FROM ({HOTEL_NIGHTS})
"""

MONTHLY_VALUES = f"""
SELECT hotel_id, count(*) AS nights,
       avg(night_value) FILTER (period = '2021-05') AS may, avg(night_value) FILTER (period = '2021-06') AS june,
       avg(night_value) FILTER (period = '2021-07') AS july, avg(night_value) FILTER (period = '2021-08') AS august,
       avg(night_value) FILTER (period = '2021-09') AS september,
       avg(night_value) FILTER (period = '2021-10') AS october,
       avg(night_value) FILTER (period = '2021-11') AS november,
       avg(night_value) FILTER (period = '2021-12') AS december,
       avg(night_value) FILTER (period NOT BETWEEN '2021-05' AND '2021-12') AS other_months
FROM (SELECT *, strftime(check_in_date, '%Y-%m') AS period FROM ({HOTEL_NIGHTS})) GROUP BY hotel_id
"""

BEST_BY_BUDGET = f"""
SELECT search_city, check_in_date, budget, hotel_id, price, standard_points, night_value
FROM ({HOTEL_NIGHTS}) JOIN (SELECT DISTINCT standard_points AS budget FROM award_chart) ON standard_points <= budget
QUALIFY row_number() OVER (
    PARTITION BY search_city, check_in_date, budget ORDER BY round(night_value, 9) DESC, standard_points, hotel_id) = 1
"""

RESPONSE_QUOTES = f"""
SELECT response_id, chain_code, {phone_key("phone_number")} AS formatted_phone, check_in_date, fetched_at,
       min({convert_to_usd("total")}) AS price
FROM ({TIMED_OFFERS}) WHERE {IS_FLEXIBLE} AND {all_not_null("chain_code, phone_number, check_in_date, total")} GROUP BY ALL
"""

VALUES_AS_OF_FETCH = f"""
SELECT q.*, hotel_id, category, standard_points, price * 100 / nullif(standard_points, 0) AS night_value
FROM ({RESPONSE_QUOTES}) AS q
LEFT JOIN ({ENRICHED_PLACEMARKS}) AS p
  ON p.chain_code = q.chain_code AND {phone_key("phone_number")} = formatted_phone AND exported_at <= fetched_at
QUALIFY row_number() OVER (
    PARTITION BY response_id, q.chain_code, formatted_phone, check_in_date
    ORDER BY exported_at DESC, file_id DESC, position DESC) = 1
"""
