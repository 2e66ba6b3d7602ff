"""DuckDB SQL reference implementations of the data quality queries."""

from stayvalue.plans.fragments_sql import (
    HOTEL_KEY_SQL,
    LISTING_KEY_SQL,
    NIGHT_KEY_SQL,
    all_not_null,
)
from stayvalue.plans.valuation_sql import (
    FLAGGED_NIGHTS,
    KEYED_PROPERTIES,
    LISTING_AVERAGES,
    LISTING_VALUES,
    NIGHTS,
    NORMALIZED_RATES,
    REPORT,
)
from stayvalue.schemas import CATALOG, DOUBLE, ROOM_RATES

INPUT_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, {position} AS position,
               '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count,
               count({field.name}) {f"FILTER (NOT isnan({field.name}))" if field.dataType == DOUBLE else ""}
               AS non_null_count
        FROM {table}"""
    for table, schema in {"room_rates": ROOM_RATES, "hotel_catalog": CATALOG}.items()
    for position, field in enumerate(schema, start=1)
)

RULE_VIOLATIONS = """
SELECT search_code, rule, count(*) FILTER (broken) AS bad_rows, count(*) FILTER (broken) / count(*) AS share
FROM (SELECT search_code,
             unnest(['unknown_search_code', 'no_listing_key', 'no_date', 'no_price', 'implausible_price',
                     'unconverted_currency']) AS rule,
             unnest([search_city IS NULL,
                     '' IN (coalesce(chain_code, ''), coalesce(phone_number, ''), coalesce(city, '')),
                     check_in_date IS NULL,
                     total IS NULL OR NOT isfinite(total),
                     isfinite(total) AND (total <= 0 OR (isfinite(base) AND total < base)),
                     coalesce(currency, '') NOT IN ('USD', 'CAD')]) AS broken
      FROM room_rates LEFT JOIN search_regions USING (search_code))
GROUP BY search_code, rule HAVING bad_rows > 0
"""

RATE_LABELS = """
SELECT label AS rate_type, count(*) AS rate_rows, count(*) / sum(count(*)) OVER () AS share,
       count(DISTINCT search_code) AS search_codes,
       CASE WHEN label = 'Flexible Rate' THEN 'kept'
            WHEN regexp_replace(label, '[^A-Za-z]', '', 'g') ILIKE 'flexiblerate%' THEN 'near_miss'
            ELSE 'other' END AS verdict
FROM (SELECT search_code, coalesce(rate_type, '') AS label FROM room_rates WHERE country IN ('US', 'CA'))
GROUP BY label
"""

ROW_FUNNEL = f"""
SELECT 1 AS stage_no, 'raw' AS stage, count(*) AS row_count FROM room_rates
UNION ALL SELECT 2, 'flexible', count(*) FROM ({NORMALIZED_RATES})
UNION ALL SELECT 3, 'keyed', count(*) FROM ({NORMALIZED_RATES}) WHERE {all_not_null(NIGHT_KEY_SQL)}
UNION ALL SELECT 4, 'nights', count(*) FROM ({NIGHTS})
UNION ALL SELECT 5, 'kept_nights', count(*) FROM ({FLAGGED_NIGHTS}) WHERE kept
UNION ALL SELECT 6, 'listings', count(*) FROM ({LISTING_AVERAGES})
UNION ALL SELECT 7, 'joined', count(*) FROM ({LISTING_VALUES})
UNION ALL SELECT 8, 'valued', count(value) FROM ({LISTING_VALUES})
UNION ALL SELECT 9, 'reported', count(*) FROM ({REPORT})
"""

UNVALUED_LISTINGS = f"""
SELECT {LISTING_KEY_SQL}, num_dates, avg_min_rate,
       CASE WHEN NOT matched THEN 'no_property' WHEN avg_min_rate IS NULL THEN 'no_price' ELSE 'no_points' END AS reason
FROM ({LISTING_VALUES}) GROUP BY ALL HAVING count(value) = 0
"""

UNPRICED_PROPERTIES = f"""
SELECT hotel_id, name, brand, chain_code,
       CASE WHEN chain_code IS NULL THEN 'unknown_brand'
            WHEN chain_code NOT IN (SELECT chain_code FROM brand_chains WHERE searched) THEN 'chain_not_searched'
            WHEN phone_number IS NULL THEN 'no_phone'
            ELSE 'no_rates' END AS reason
FROM ({KEYED_PROPERTIES}) ANTI JOIN ({LISTING_AVERAGES}) USING ({HOTEL_KEY_SQL})
"""

KEY_COLLISIONS = f"""
SELECT {HOTEL_KEY_SQL}, count(DISTINCT (zip_code, street)) FILTER ({all_not_null("zip_code, street")}) AS addresses,
       count(DISTINCT name) AS names, count(DISTINCT search_city) AS regions, count(*) AS rate_rows,
       min(adj_total) AS low_price, max(adj_total) AS high_price
FROM ({NORMALIZED_RATES}) WHERE {all_not_null(HOTEL_KEY_SQL)} GROUP BY ALL HAVING addresses >= 2
"""

CURRENCY_EXPOSURE = f"""
WITH converted AS (FROM room_rates WHERE currency IN ('USD', 'CAD'))
SELECT {HOTEL_KEY_SQL}, count(*) AS nights, count(*) FILTER (a.adj_total IS DISTINCT FROM t.adj_total) AS exposed_nights,
       count(*) - count(t.adj_total) AS unsupported_nights,
       avg(a.adj_total) AS mean_price, avg(t.adj_total) AS trusted_mean_price
FROM ({NIGHTS}) AS a LEFT JOIN (WITH room_rates AS (FROM converted) {NIGHTS}) AS t USING ({NIGHT_KEY_SQL})
WHERE a.adj_total IS NOT NULL GROUP BY ALL HAVING exposed_nights > 0
"""
