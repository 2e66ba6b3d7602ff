"""DuckDB SQL equivalents of the valuation queries."""

from stayvalue.defaults import AWARD_CHART
from stayvalue.plans.catalog_sql import ENRICHED_PROPERTIES, PLACEMARKS
from stayvalue.plans.collection_sql import FLEXIBLE_OFFERS, TIMED_OFFERS
from stayvalue.plans.fragments_sql import (
    HOTEL_KEY_SQL,
    IS_FLEXIBLE,
    LISTING_KEY_SQL,
    NIGHT_KEY_SQL,
    exceeds_bound,
    clean_columns,
    convert_to_usd,
    phone_key,
    cents_per_point,
    all_not_null,
    normalize_city,
)
from stayvalue.schemas import RATES

CONFIDENCE = """CASE WHEN num_dates BETWEEN 20 AND 25 THEN 'High'
                     WHEN num_dates BETWEEN 8 AND 19 THEN 'Medium' ELSE 'Low' END"""
NOT_EXCLUDED = "(name IS NULL OR name NOT IN (SELECT name FROM excluded_hotels))"
IS_BEST_ROW_OF_HOTEL = f"""row_number() OVER (
    PARTITION BY hotel_id
    ORDER BY num_dates DESC, value DESC, search_city, {HOTEL_KEY_SQL}, category, brand, name, lon, lat) = 1"""

NORMALIZED_RATES = f"""
SELECT search_code, search_city, {normalize_city("city")} AS city, chain_code,
       {phone_key("phone_number")} AS formatted_phone,
       name, street, zip_code, r.lon, r.lat, check_in_date, {convert_to_usd("total")} AS adj_total, fetched_at
FROM (SELECT {clean_columns(RATES)}, fetched_at FROM room_rates WHERE {IS_FLEXIBLE}) AS r
LEFT JOIN search_regions USING (search_code)
"""

NIGHTS = f"SELECT {NIGHT_KEY_SQL}, min(adj_total) AS adj_total FROM ({NORMALIZED_RATES}) WHERE {all_not_null(NIGHT_KEY_SQL)} GROUP BY ALL"

STATISTICS_FROM_NIGHTS = f"""
SELECT *, mean_price - 1.5 * (q3 - q1) AS w_min, mean_price + 1.5 * (q3 - q1) AS w_max
FROM (SELECT {HOTEL_KEY_SQL}, count(adj_total) AS prices, avg(adj_total) AS mean_price, stddev_samp(adj_total) AS std,
             min(adj_total) AS min_price, quantile_cont(adj_total, 0.25) AS q1, median(adj_total) AS median_price,
             quantile_cont(adj_total, 0.75) AS q3, max(adj_total) AS max_price
      FROM nights GROUP BY ALL)
"""

HOTEL_STATISTICS = f"WITH nights AS ({NIGHTS}) {STATISTICS_FROM_NIGHTS}"

NIGHTS_WITH_OUTLIER_TESTS = f"""
WITH nights AS ({NIGHTS})
SELECT *, {exceeds_bound("adj_total", "w_max")}::INTEGER AS is_outlier_m1,
       {exceeds_bound("adj_total", "mean_price + 3 * std")}::INTEGER AS is_outlier_m2,
       is_outlier_m1 = 0 OR is_outlier_m2 = 0 AS kept
FROM nights JOIN ({STATISTICS_FROM_NIGHTS}) USING ({HOTEL_KEY_SQL})
"""

FLAGGED_NIGHTS = f"""
SELECT {NIGHT_KEY_SQL}, adj_total, mean_price, std, w_max, is_outlier_m1, is_outlier_m2, kept FROM ({NIGHTS_WITH_OUTLIER_TESTS})
"""

KEPT_PRICES = f"SELECT {NIGHT_KEY_SQL}, adj_total FROM ({NIGHTS_WITH_OUTLIER_TESTS}) WHERE kept AND adj_total IS NOT NULL"

LISTING_AVERAGES = f"""
WITH kept_nights AS (SELECT *, round_even(adj_total * 10000, 0)::HUGEINT AS units FROM ({NIGHTS_WITH_OUTLIER_TESTS}) WHERE kept)
SELECT {LISTING_KEY_SQL}, num_dates, avg_min_rate, {CONFIDENCE} AS confidence
FROM (SELECT {LISTING_KEY_SQL}, count(DISTINCT check_in_date) AS num_dates FROM kept_nights GROUP BY ALL)
JOIN (SELECT {HOTEL_KEY_SQL}, round_even(sum(units)::DOUBLE / (count(units) * 100), 0) / 100 AS avg_min_rate
      FROM kept_nights GROUP BY ALL) USING ({HOTEL_KEY_SQL})
"""

KEYED_PROPERTIES = f"SELECT *, {phone_key('phone_number')} AS formatted_phone FROM ({ENRICHED_PROPERTIES})"

LISTING_VALUES = f"""
SELECT l.* EXCLUDE (confidence), p.brand IS NOT NULL AS matched, hotel_id, name, p.city AS property_city, brand,
       category, lon, lat, standard_points, {cents_per_point("avg_min_rate", "standard_points")} AS value
FROM ({LISTING_AVERAGES}) AS l LEFT JOIN ({KEYED_PROPERTIES}) AS p USING ({HOTEL_KEY_SQL})
"""

HOTEL_VALUES = f"""
SELECT hotel_id, name, brand, category, search_city, {HOTEL_KEY_SQL}, lon, lat, standard_points, num_dates, avg_min_rate, value
FROM ({LISTING_VALUES}) WHERE value IS NOT NULL AND hotel_id IS NOT NULL AND {NOT_EXCLUDED}
QUALIFY {IS_BEST_ROW_OF_HOTEL}
"""

DUPLICATE_KEYS = f"""
SELECT name, {HOTEL_KEY_SQL}, count(*) OVER (PARTITION BY {HOTEL_KEY_SQL}) AS key_rows FROM ({LISTING_VALUES}) QUALIFY key_rows > 1
"""

OVERALL_VALUE = f"SELECT count(value) AS valued_rows, avg(value) AS mean_value FROM ({LISTING_VALUES})"

KEYED_REPORT = f"""
SELECT {HOTEL_KEY_SQL}, name AS hotel, search_city AS region, property_city AS city_town, brand, category, standard_points,
       value, {CONFIDENCE} AS confidence
FROM ({LISTING_VALUES}) WHERE value IS NOT NULL AND {NOT_EXCLUDED}
"""

REPORT = f"SELECT * EXCLUDE ({HOTEL_KEY_SQL}) FROM ({KEYED_REPORT})"

REPORT_FROM_RAW_INPUTS = (
    f"WITH room_rates AS ({TIMED_OFFERS}), hotel_catalog AS ({PLACEMARKS}) {REPORT}"
)

REPORT_LINES = f"""
SELECT row_number() OVER (ORDER BY value DESC, html) AS line_no, value, html
FROM (SELECT value,
             [hotel, region, city_town, brand, category::VARCHAR, standard_points::VARCHAR,
              printf('%.2f', value), confidence] AS texts,
             [concat('<td>', replace(replace(replace(cell, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '</td>')
              FOR cell IN texts] AS cells,
             '<tr>' || array_to_string(cells, '') || '</tr>' AS html
      FROM ({REPORT}))
"""

OUTPUT_METRICS = f"""
SELECT output, coalesce(section, '') AS section, count(*) AS row_count, avg(figure) AS mean_figure
FROM (SELECT 'rates' AS output, search_code AS section, total AS figure FROM ({FLEXIBLE_OFFERS})
      UNION ALL SELECT 'properties', brand, standard_points FROM ({ENRICHED_PROPERTIES})
      UNION ALL SELECT 'report', region, value FROM ({REPORT}))
GROUP BY ALL
"""

EDITION_METRICS = f"""
WITH award_chart(category, off_peak_points, standard_points, peak_points) AS (VALUES {str(AWARD_CHART)[1:-1]}),
     excluded_hotels AS (SELECT '' AS name WHERE false)
SELECT 'old' AS edition, * FROM ({OUTPUT_METRICS})
UNION ALL
SELECT 'new', * FROM (WITH room_rates AS ({TIMED_OFFERS}), hotel_catalog AS ({PLACEMARKS}) {OUTPUT_METRICS})
"""
