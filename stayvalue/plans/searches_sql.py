"""DuckDB SQL reference implementations of the search queries."""

from stayvalue.plans.catalog_sql import ENRICHED_PROPERTIES
from stayvalue.plans.collection_sql import ATTEMPTS, FLAT_OFFERS, HOTEL_ENTRIES
from stayvalue.plans.fragments_sql import (
    IS_FLEXIBLE,
    great_circle_km,
    has_valid_coordinates,
    all_not_null,
)
from stayvalue.plans.valuation_sql import NORMALIZED_RATES

DEDUPED_RESPONSES_CTE = "delivered AS (SELECT DISTINCT * FROM offer_responses)"

ADDRESS_LAYOUTS = f"""
WITH {DEDUPED_RESPONSES_CTE}
SELECT coalesce(array_to_string(members, ','), '') AS layout, count(*) AS entries,
       sum(coalesce(json_array_length(entry, '$.offers'), 0))::BIGINT AS offers,
       count(DISTINCT search_code) AS search_codes, bool_and(usable) AS usable, min(fetched_at) AS first_seen_at
FROM (WITH offer_responses AS (FROM delivered) {HOTEL_ENTRIES}) GROUP BY layout
"""

SEARCH_YIELD = f"""
WITH {DEDUPED_RESPONSES_CTE}, counted AS (
    SELECT response_id, count(*) AS found, count(*) FILTER ({IS_FLEXIBLE}) AS flexible
    FROM (WITH offer_responses AS (FROM delivered) {FLAT_OFFERS}) GROUP BY response_id
)
SELECT search_code, search_city, count(response_id) AS responses, count(kind) AS failed,
       count(response_id) FILTER (kind IS NULL AND found IS NULL) AS without_offers,
       count(DISTINCT check_in) FILTER (kind IS NULL) AS dates_answered,
       coalesce(sum(found), 0)::BIGINT AS offers, coalesce(sum(flexible), 0)::BIGINT AS flexible_offers
FROM ({ATTEMPTS}) LEFT JOIN counted USING (response_id) FULL JOIN search_regions USING (search_code)
GROUP BY ALL
"""

SITES_BY_SEARCH_CODE = f"""
SELECT DISTINCT search_code, search_city, [chain_code, zip_code, street] AS site
FROM ({NORMALIZED_RATES}) WHERE {all_not_null("chain_code, zip_code, street")}
"""

CODE_OVERLAP = f"""
WITH finds AS (SELECT *, count(*) OVER (PARTITION BY search_code) AS sites FROM ({SITES_BY_SEARCH_CODE}))
SELECT a.search_code AS code_a, b.search_code AS code_b, a.sites AS sites_a, b.sites AS sites_b, count(*) AS shared,
       count(*) / (a.sites + b.sites - count(*)) AS jaccard,
       coalesce(a.search_city = b.search_city, false) AS same_region
FROM finds AS a JOIN finds AS b ON a.site = b.site AND a.search_code < b.search_code
GROUP BY a.search_code, b.search_code, a.sites, b.sites, same_region
"""

NEAREST_CENTRES = f"""
SELECT hotel_id, p.lon, p.lat, search_code, search_city,
       if(search_code IS NULL, NULL, {great_circle_km("p", "c")}) AS distance_km
FROM (SELECT DISTINCT hotel_id, lon, lat FROM ({ENRICHED_PROPERTIES}) AS e
      WHERE hotel_id IS NOT NULL AND {has_valid_coordinates("e")}) AS p
LEFT JOIN (FROM search_regions AS r WHERE {has_valid_coordinates("r")}) AS c ON {great_circle_km("p", "c")} <= 50
QUALIFY row_number() OVER (PARTITION BY hotel_id, p.lon, p.lat ORDER BY round(distance_km, 9), search_code) = 1
"""
